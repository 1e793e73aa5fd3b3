"""Graph analysis of money mule accounts and their networks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.functions.columns import all_not_null, record
from txnwatch.functions.times import floor_to_interval, from_millis, to_millis
from txnwatch.operators.tracing import PAIR_INPUT_COLUMNS, find_paired_transactions
from txnwatch.operators.transactions import (
    deduplicate_transactions,
    is_cash_out,
    is_fraud,
    is_outflow,
    is_transfer,
)
from txnwatch.primitives.graphs import (
    TraversalSteps,
    breadth_first_search,
    connected_components,
    personalized_pagerank,
    to_undirected_edges,
)
from txnwatch.primitives.interval_join import JoinSide, interval_join
from txnwatch.primitives.lanes import join_group_summary, salt_bitmask
from txnwatch.storage import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

# Broadcast a frontier of up to this many rows to avoid shuffling the transfers.
_BROADCAST_FRONTIER = 10_000


def _materialize_distinct_outflows(events: DataFrame) -> DataFrame:
    """Materialize deduplicated outflows, which pairing reads twice: to detect skewed buckets and to process them."""
    return materialize(
        deduplicate_transactions(events.filter(is_outflow()), *PAIR_INPUT_COLUMNS)
    )


def profile_mule_accounts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize senders, inflows, outflows and cash-out speed per receiver in TYPE_PATTERN pairs.

    Each transaction is counted once, even if it is duplicated or appears in several pairs.
    """
    is_inflow, amount = col("asks"), col("amount")
    return (
        find_paired_transactions(
            _materialize_distinct_outflows(events), rules, "name_orig", "amount"
        )
        .groupBy("account")
        .agg(
            count_distinct(when(is_inflow, col("name_orig"))).alias("senders"),
            count_if(is_inflow).alias("transfers"),
            count_if(~is_inflow).alias("cash_outs"),
            F.sum(when(is_inflow, amount)).alias("amount_in"),
            F.sum(when(~is_inflow, amount)).alias("amount_out"),
            F.min(col("first_answer_ms") - col("ms")).alias("fastest_ms"),
            from_millis(F.max(when(~is_inflow, col("ms")))).alias("last_cash_out"),
        )
    )


def find_mule_rings(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find connected components of accounts linked by TYPE_PATTERN alerts; ``ring_id`` is the smallest account."""
    paired_transfers = find_paired_transactions(
        _materialize_distinct_outflows(events), rules, "name_orig"
    ).filter("asks")
    edges = materialize(to_undirected_edges(paired_transfers, "name_orig", "account"))
    # Count each edge once, at its smaller endpoint.
    edge_counts = edges.groupBy(col("a").alias("node")).count()
    members = connected_components(edges)
    rings = (
        members.join(edge_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            count("*").alias("ring_size"),
            F.sum("count").alias("ring_links"),
            salt_bitmask("node"),
        )
    )
    return join_group_summary(members, rings, ["component"], by="node").select(
        col("node").alias("account"), "ring_id", "ring_size", "ring_links"
    )


def _prune_frontier(frontier: DataFrame, within_ms: int) -> DataFrame:
    """Drop dominated payments among those from the same account that lead to the same cash-out.

    A transfer's time window overlaps a time bucket only as a prefix or a suffix. So if it contains
    a large enough payment, it also contains one that exceeds all earlier, or all later, payments
    in that bucket.
    """
    amount = col("amount")
    bucket_window = Window.partitionBy(
        "sender", "origin", floor_to_interval("ms", within_ms + 1)
    )
    dominated = [
        amount
        <= F.max(amount).over(
            bucket_window.orderBy(time_order, amount.desc()).rowsBetween(
                *_PRECEDING_FRAME
            )
        )
        for time_order in (asc("ms"), desc("ms"))
    ]
    is_redundant = coalesce(dominated[0] & dominated[1], lit(False))
    return frontier.withColumn("is_redundant", is_redundant).filter(
        ~col("is_redundant")
    )


def find_layering_chains(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pair each transfer with every cash-out reachable through any number of further transfers.

    Every hop must meet the time limit and minimum share of TYPE_PATTERN. ``hops`` is the number of
    transfers in the shortest chain. The search runs backwards from the cash-outs and joins transfers
    only to the current frontier, so it never builds edges that do not lead to a cash-out.
    """
    outflows = _materialize_distinct_outflows(
        events.filter(all_not_null("amount", "event_time"))
    )
    fields = {
        "id": col("transaction_id"),
        "sender": col("name_orig"),
        "ms": to_millis("event_time"),
        "amount": col("amount"),
    }
    node_columns = [value.alias(name) for name, value in fields.items()]
    transfers = outflows.filter(is_transfer()).select(
        col("name_dest").alias("account"), *node_columns
    )
    meets_min_share = col("next_amount") >= col("amount") * rules.cash_out_share

    def find_upstream_transfers(
        frontier: DataFrame, use_broadcast: bool = False
    ) -> DataFrame:
        payments = frontier.selectExpr(
            "sender AS account", "ms AS next_ms", "amount AS next_amount", "origin"
        )
        if use_broadcast:
            within_window = (col("next_ms") - col("ms")).between(0, rules.cash_out_ms)
            pairs = transfers.join(broadcast(payments), "account").filter(
                within_window & meets_min_share
            )
        else:
            sides = JoinSide(transfers, "ms"), JoinSide(payments, "next_ms")
            pairs = interval_join(*sides, rules.cash_out_ms, meets_min_share)
        return pairs.select(*fields, "origin")

    cash_outs = outflows.filter(is_cash_out()).select(
        *node_columns, record(**fields).alias("origin")
    )
    steps = TraversalSteps(find_upstream_transfers(cash_outs))
    while frontier_size := steps.last.count():
        frontier = _prune_frontier(steps.last, rules.cash_out_ms)
        upstream = find_upstream_transfers(
            frontier, frontier_size <= _BROADCAST_FRONTIER
        ).distinct()
        steps.add(upstream.join(steps.all, ["id", "origin"], "left_anti"))
    return steps.all.select(
        col("id").alias("transfer_id"),
        col("origin.id").alias("cash_out_id"),
        (col("hops") + 1).alias("hops"),
        col("sender").alias("source_account"),
        col("origin.sender").alias("cash_out_account"),
        (col("origin.ms") - col("ms")).alias("duration_ms"),
    )


def _build_transfer_edges(transfers: DataFrame) -> DataFrame:
    """Materialize one edge per sender and receiver, with its total amount and a fraud flag."""
    return materialize(
        transfers.groupBy(
            col("name_orig").alias("node"), col("name_dest").alias("target")
        ).agg(F.sum("amount").alias("amount"), F.max(is_fraud()).alias("has_fraud"))
    )


def _get_known_mules(edges: DataFrame) -> DataFrame:
    return edges.filter("has_fraud").select(col("target").alias("node")).distinct()


def fraud_distance(events: DataFrame) -> DataFrame:
    """Return every account downstream of a fraudulent transfer's receiver, with its distance in hops."""
    edges = _build_transfer_edges(
        events.filter(is_transfer() & all_not_null("name_orig", "name_dest"))
    )
    mules = _get_known_mules(edges).withColumn("origin", col("node"))
    return breadth_first_search(mules, edges.select("node", "target")).select(
        col("node").alias("account"), "hops", col("origin").alias("nearest_mule")
    )


def propagate_risk(
    events: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score account risk with personalized PageRank seeded from known mules and weighted by amount sent.

    Scores sum to 1. The result is empty if there are no known mules.
    """
    is_valid_transfer = (
        is_transfer() & (col("amount") > 0) & (col("name_orig") != col("name_dest"))
    )
    edges = _build_transfer_edges(
        deduplicate_transactions(
            events.filter(is_valid_transfer),
            "name_orig",
            "name_dest",
            "amount",
            "is_fraud",
        )
    )
    sent_totals = edges.groupBy("node").agg(
        F.sum("amount").alias("sent"), salt_bitmask("target")
    )
    weighted_edges = join_group_summary(
        edges, sent_totals, ["node"], by="target"
    ).select("node", "target", (col("amount") / col("sent")).alias("share"))
    mules = materialize(_get_known_mules(edges))
    all_nodes = edges.select(explode(array("node", "target")).alias("node"))
    return (
        all_nodes.filter(lit(not mules.isEmpty()))
        .withColumn("score", lit(0.0))
        .unionByName(personalized_pagerank(weighted_edges, mules, iterations, damping))
        .groupBy(col("node").alias("account"))
        .agg(F.sum("score").alias("score"))
    )
