"""Test the skew-handling primitives against brute-force implementations on random rows.

Thresholds are lowered so that a few hundred rows exercise the same code paths as billions would.
"""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, substring

from tests.compare import assert_same_rows
from tests.rows import alert, make_df, get_physical_plan
from txnwatch.operators import cooldown
from txnwatch.primitives import graphs, lanes, scans
from txnwatch.primitives.interval_join import (
    TILE_KEY,
    JoinSide,
    interval_join,
    assign_tiles,
)
from txnwatch.primitives.numbering import add_global_rank
from txnwatch.primitives.partners import aggregate_matches
from txnwatch.primitives.sessions import merge_spans
from txnwatch.schemas import STORED_ALERT_SCHEMA

LEG_SCHEMA = "transaction_id long, account string, ms long, bar double, copies long"


def generate_legs(seed: int, count: int = 150) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            transaction_id,
            rng.choice(["hot", "hot", "a", ""]),
            rng.choice([100, rng.randrange(-150, 400), rng.randrange(-3, 8) * 50]),
            float(rng.randint(-2, 6)),
            rng.choice([1, 1, 3]),
        )
        for transaction_id in range(count)
    ]


def brute_force_matches(
    left_rows: list[tuple], right_rows: list[tuple], within: int
) -> list[tuple]:
    return [
        (a, b)
        for a in left_rows
        for b in right_rows
        if a[1] == b[1] and 0 <= b[2] - a[2] <= within and b[3] >= a[3]
    ]


def side(spark, rows: list[tuple], prefix: str) -> JoinSide:
    names = (
        f"{prefix}_id",
        "account",
        f"{prefix}_ms",
        f"{prefix}_bar",
        f"{prefix}_copies",
    )
    return JoinSide(
        spark.createDataFrame(rows, LEG_SCHEMA).toDF(*names), f"{prefix}_ms"
    )


@pytest.mark.parametrize("within", [0, 100])
def test_interval_join_matches_each_pair_exactly_once(spark, within):
    left_rows = generate_legs(1) + generate_legs(1)[:20]
    right_rows = generate_legs(2)
    meets_threshold = col("b_bar") >= col("a_bar")
    sides = side(spark, left_rows, "a"), side(spark, right_rows, "b")
    pairs = interval_join(*sides, within, meets_threshold, rows_per_stripe=8).select(
        "a_id", "b_id"
    )
    assert_same_rows(
        pairs,
        [(a[0], b[0]) for a, b in brute_force_matches(left_rows, right_rows, within)],
    )


def test_skewed_timestamp_is_split_into_small_tiles(spark):
    skewed_rows = [(transaction_id, "hot", 0, 1.0, 1) for transaction_id in range(1000)]
    left_df, _ = assign_tiles(
        side(spark, skewed_rows, "a"),
        side(spark, skewed_rows, "b"),
        100,
        rows_per_stripe=100,
    )
    assert left_df.groupBy(*TILE_KEY).count().agg(F.max("count")).first()[0] < 150


@pytest.mark.parametrize("within, rows_per_stripe", [(0, 1000), (100, 1000), (149, 8)])
def test_aggregate_matches_equals_brute_force(spark, within, rows_per_stripe):
    left_rows = generate_legs(3)
    right_rows = generate_legs(4)
    pairs = brute_force_matches(left_rows, right_rows, within)
    expected = []
    for row in left_rows:
        if matches := [b for a, b in pairs if a == row]:
            expected.append(
                (*row, True, sum(b[4] for b in matches), min(b[2] for b in matches))
            )
    for row in right_rows:
        if match_count := sum(a[4] for a, b in pairs if b == row):
            expected.append((*row, False, match_count, None))
    inputs = (
        spark.createDataFrame(rows, LEG_SCHEMA) for rows in (left_rows, right_rows)
    )
    assert_same_rows(aggregate_matches(*inputs, within, rows_per_stripe), expected)


def test_aggregate_matches_counts_pairs_without_materializing_them(spark):
    count = 30_000
    df = spark.range(count).selectExpr(
        "id AS transaction_id",
        "'hot' AS account",
        "id AS ms",
        "1D AS bar",
        "1L AS copies",
    )
    totals = aggregate_matches(df, df, 300_000).groupBy("asks").sum("partners")
    assert_same_rows(
        totals, [(is_left, count * (count + 1) // 2) for is_left in (False, True)]
    )


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(5)
    key_times = {
        (rng.choice(["hot", "hot", "a", None]), rng.randint(-200, 200))
        for _ in range(300)
    }
    rows = [(key, ms, ms % 7) for key, ms in key_times]
    return rows, spark.createDataFrame(rows, "key string, ms long, value long")


def test_cumulative_sums_carry_across_time_slices(points):
    rows, df = points
    preceding = [[v for k, m, v in rows if k == key and m < ms] for key, ms, _ in rows]
    expected = [
        (*row, sum(values) if values else None) for row, values in zip(rows, preceding)
    ]
    aggregates = {"before": scans.total("value")}
    assert_same_rows(
        scans.add_cumulative_aggregates(df, ["key"], slice_ms=16, **aggregates),
        expected,
    )
    assert_same_rows(
        scans.Ordered.by(df, ["key"], ["ms"]).running(**aggregates).rows, expected
    )


@pytest.mark.parametrize("short, long", [(1, 2), (7, 10)])
def test_rolling_windows_exclude_lower_bound(points, short, long):
    rows, df = points
    expected = [
        (
            *(key, ms, value),
            max(v for k, m, v in rows if k == key and ms - short < m <= ms),
            sum(v for k, m, v in rows if k == key and ms - long < m <= ms),
            max((m for k, m, _ in rows if k == key and m < ms), default=None),
        )
        for key, ms, value in rows
    ]
    windows = [
        (short, {"top": scans.max_aggregate("value")}),
        (long, {"sum": scans.total("value")}),
    ]
    assert_same_rows(scans.add_rolling_aggregates(df, ["key"], windows), expected)


def test_rolling_aggregate_partition_size_stays_bounded_as_input_grows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    df = session.range(900_000).selectExpr("id % 1000 AS key", "id AS ms", "1 AS value")
    rolling_df = scans.add_rolling_aggregates(
        df, ["key"], [(60_000, {"sum": scans.total("value")})]
    )
    sizes = [
        size for _, size in rolling_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 900_000 and max(sizes) < 220_000


def test_sessions_merge_across_blocks_but_not_across_adjacent_spans(spark):
    starts = [*range(0, 1000), 1001, *range(2000, 2010, 2)]
    spans = [("a", start, start + 2, 1) for start in starts]
    df = spark.createDataFrame(
        spans, "key string, start_ms long, end_ms long, spans long"
    )
    expected = [("a", 0, 1001, 1000), *spans[1000:]]
    assert_same_rows(merge_spans(df, ["key"], longest_ms=2, spans=F.sum), expected)


def test_ranks_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked, count = add_global_rank(session.range(500), [desc("id")], "place")
    assert count == 500 and ranked.rdd.getNumPartitions() > 1
    assert_same_rows(ranked, [(n, 500 - n) for n in range(500)])


def test_salted_joins_do_not_drop_or_duplicate_rows(points):
    rows, df = points
    key_counts = {key: sum(row[0] == key for row in rows) for key, _, _ in rows}
    expected = [(key, ms, key_counts[key]) for key, ms, _ in rows]
    summary = df.groupBy("key").agg(
        F.count("*").alias("count"), lanes.salt_bitmask("ms")
    )
    joined = lanes.join_group_summary(df, summary, ["key"], by="ms")
    assert_same_rows(joined.select("key", "ms", "count"), expected)

    assert len(lanes.find_hot_keys(df, ["key"], hot_rows=100)) == 1
    joined = lanes.join_key_counts(df, summary, "key", hot_rows=100)
    assert_same_rows(
        joined.select("key", "ms", "count"), [row for row in expected if row[0]]
    )


def test_connected_components_on_long_path_and_large_star(spark):
    path = [(f"p{n}", f"p{n + 1}") for n in range(300)]
    star = [("s", f"s{n}") for n in range(300)]
    edges = spark.createDataFrame(
        [*path, *star, ("x", "x"), (None, "x")], "x string, y string"
    )
    components = graphs.connected_components(
        graphs.to_undirected_edges(edges, "x", "y")
    )
    sizes = (
        components.groupBy("component", substring("node", 1, 1))
        .count()
        .drop("component")
    )
    assert_same_rows(sizes, [("p", 301), ("s", 301)])


def test_bfs_terminates_on_cycle_and_breaks_ties_by_smallest_origin(spark):
    cycle = [(n, (n + 1) % 12) for n in range(12)]
    edges = spark.createDataFrame([*cycle, (20, 1)], "node long, target long")
    start_nodes = spark.createDataFrame([(0, 0), (20, 20)], "node long, origin long")
    visited = graphs.breadth_first_search(start_nodes, edges)
    assert_same_rows(visited, [(20, 20, 0), *((n, 0, n) for n in range(12))])


@pytest.mark.parametrize("seconds", [10, 170])
def test_cooldown_matches_sequential_reference_across_batches(spark, seconds):
    rng = random.Random(6)
    duration = timedelta(seconds=seconds)
    times = sorted(rng.choice([0, 700, 5000]) + rng.randrange(600) for _ in range(1500))
    alerts = [
        alert(rng.choice("HHHHHHHHAB"), time, id=n) for n, time in enumerate(times)
    ]

    expected, last_sent, suppressed = [], {}, {}
    for row in alerts:
        key, time = row["account_orig"], row["detected_at"]
        if key in last_sent and time < last_sent[key] + duration:
            suppressed[key] += 1
        else:
            expected.append(
                (row["id"], key, row["rule_triggered"], time, suppressed.get(key, 0))
            )
            last_sent[key], suppressed[key] = time, 0

    notifications, state = [], []
    for batch in (alerts[:700], alerts[700:]):
        inputs = make_df(spark, batch, STORED_ALERT_SCHEMA), make_df(
            spark, state, cooldown.COOLDOWN_STATE_SCHEMA
        )
        cooldowns_df = cooldown.compute_cooldowns(*inputs, duration)
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(cooldowns_df))
        checkpointed_df = cooldowns_df.checkpoint()
        notifications += cooldown.build_notifications(checkpointed_df).collect()
        state = [
            row.asDict()
            for row in cooldown.get_latest_cooldowns(checkpointed_df).collect()
        ]
    assert_same_rows(notifications, expected)
