"""Data skew tests using synthetic hot accounts with too many rows for a pairwise join to finish."""

from dataclasses import replace

from pyspark.sql.functions import input_file_name

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    FileStreamSource,
    alert,
    at,
    make_cash_out,
    column,
    make_event,
    make_df,
    transfer,
)
from txnwatch import DEFAULT_RULES
from txnwatch.operators.backtests import compute_rule_change_impact
from txnwatch.operators.evaluation import find_missed_fraud
from txnwatch.operators.networks import find_layering_chains
from txnwatch.operators.watchlist import build_watchlist, find_watchlist_hits
from txnwatch.plans.networks_sql import LAYERING_CHAINS_SQL
from txnwatch.schemas import STORED_ALERT_SCHEMA, TYPE_PATTERN
from txnwatch.sources.tables import EVENTS
from txnwatch.storage import materialize
from txnwatch.streaming.runtime import Run, append_to_files

HOT_KEY_ROWS = 20_000


def make_hot_account_events() -> list[dict]:
    transfers = [transfer("payer", "mule", n / 1000) for n in range(HOT_KEY_ROWS)]
    return [
        *transfers,
        *(
            make_cash_out("mule", 100 + n / 1000, 92 + n % 2 * 8)
            for n in range(HOT_KEY_ROWS)
        ),
    ]


def test_computes_rule_change_impact_without_join_explosion(spark):
    stricter_rules = replace(DEFAULT_RULES, cash_out_share=0.95)
    impact_df = compute_rule_change_impact(
        materialize(make_df(spark, make_hot_account_events())), stricter_rules
    )
    half_pair_count = HOT_KEY_ROWS * HOT_KEY_ROWS // 2
    assert (
        "TYPE_PATTERN",
        half_pair_count,
        half_pair_count,
        0,
        0,
        0,
    ) in impact_df.collect()


def test_finds_last_alert_before_missed_fraud_without_join_explosion(spark):
    fraud_events = [
        make_event("payer", seconds, is_fraud=1) for seconds in (110.5, 900)
    ]
    missed_df = find_missed_fraud(
        materialize(make_df(spark, [*make_hot_account_events(), *fraud_events]))
    )
    times_df = missed_df.select("event_time", "last_alert_time")
    assert_same_rows(times_df, [(at(110.5), at(110.5)), (at(900), at(119.999))])


def test_prunes_hub_with_no_path_to_cash_out(spark):
    hub_events = [
        transfer(*edge, n / 1000)
        for n in range(HOT_KEY_ROWS)
        for edge in (("A", "hub"), ("hub", "B"))
    ]
    chain_events = [
        transfer("victim", "first"),
        transfer("first", "second", 1),
        make_cash_out("second", 2),
    ]
    chains_df = find_layering_chains(
        materialize(make_df(spark, [*hub_events, *chain_events]))
    )
    assert_same_rows(
        chains_df.select("source_account", "hops"), [("victim", 2), ("first", 1)]
    )


def test_chains_match_sql_with_frontier_broadcast_disabled(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("txnwatch.operators.networks._BROADCAST_FRONTIER", 0)
    chains_df = find_layering_chains(EVENTS.read(spark, awkward_dir))
    assert_matches_sql(chains_df, LAYERING_CHAINS_SQL, awkward_dir)


def test_skewed_watchlist_join_is_split_across_tasks(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    source = FileStreamSource(session, folder)
    for _ in range(3):
        source.deliver([transfer("A", "mule", n) for n in range(1000)])
    alerts_df = make_df(
        session,
        [alert(account_dest="mule", rule_triggered=TYPE_PATTERN)],
        STORED_ALERT_SCHEMA,
    )
    hits_df = find_watchlist_hits(
        source.stream, materialize(build_watchlist(alerts_df))
    )
    append_to_files(
        hits_df, f"{folder}/hits", Run(f"{folder}/checkpoint")
    ).awaitTermination()
    rows_per_file_df = (
        spark.read.parquet(f"{folder}/hits").groupBy(input_file_name()).count()
    )
    assert column(rows_per_file_df, "count") == [1000] * 3
