"""Classify page URLs using allow/block rules and link-graph host reputation.

The rules provide trusted and blocked seed hosts. Trust propagates along links as personalised
PageRank (TrustRank). Distrust propagates along reversed links, penalising hosts that link to
blocked hosts (Anti-TrustRank). URLs that match no rule are classified by their host's two scores.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from txnwatch.functions.columns import (
    explode_structs,
    evaluate_once,
    record,
    sum_or_zero,
)
from txnwatch.llm.expressions import constant, coalesce_empty
from txnwatch.primitives.lanes import SaltedRows, join_group_summary, salt_bitmask
from txnwatch.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ANCHOR_PATTERN = r"(?i)<a\s[^<>]*"
_HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s]+)"""

# Checkpoint the scores at this interval to limit recomputation after an executor is lost.
_STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class ReputationSettings:
    """Settings for reputation propagation and the blocking threshold.

    A host is blocked if its distrust exceeds ``trust_factor`` times its trust. Only the ratio is
    used: a host's distrust is split among the hosts linking to it, so a large enough link farm
    would evade any absolute threshold. A host with zero trust is thus blocked by any distrust.
    After ``steps`` iterations, the residual score mass is ``damping ** (steps + 1)`` of the total.
    """

    damping: float = 0.85
    steps: int = 20
    trust_factor: float = 2.0

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.steps < 0:
            raise ValueError(
                "damping must be in [0, 1), and steps must not be negative"
            )


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """``(rule, verdict)`` from a short list such as ``{"example.net/en/": "allow"}``."""
    entries = explode(constant(dict(verdicts), "map<string, string>"))
    return spark.range(1, numPartitions=1).select(entries.alias("rule", "verdict"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_host() -> Column:
    return _ascii_lower(regexp_extract(coalesce_empty("url"), _URL_PATTERN, 1)).alias(
        "host"
    )


def _path() -> Column:
    return regexp_extract(coalesce_empty("url"), _URL_PATTERN, 2).alias("path")


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, longest matching ``rule`` and verdict.

    A rule is a host and a path prefix, such as ``example.net/en/``. It matches URLs on that host
    or its subdomains whose path starts with the prefix. Ties on length go to the longer host, and
    a rule listed with both verdicts blocks. Rules with a null field are ignored.
    """
    domain = substring_index("rule", "/", 1)
    parsed_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(domain).alias("domain"),
        record(
            length=length("rule"),
            host_length=length(domain),
            verdict=col("verdict"),
            rule=col("rule"),
            path=substr("rule", length(domain) + 1),
        ).alias("entry"),
    )
    max_depth = parsed_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = array(
        *(substring_index("host", ".", -depth - 1) for depth in range(max_depth))
    )

    parsed_urls = pages.select("page_id", _extract_host(), _path())
    rules_by_host = (
        parsed_urls.groupBy("host")
        .agg(salt_bitmask("page_id"))
        .withColumn("domain", explode(array_distinct(host_suffixes)))
        .join(parsed_rules, "domain")
        .groupBy("host", "lanes")
        .agg(collect_set("entry").alias("entries"))
    )
    best_match = array_max(
        F.filter("entries", lambda entry: startswith("path", entry.path))
    )
    return join_group_summary(
        parsed_urls, rules_by_host, ["host"], "left", by="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        best_match.rule.alias("rule"),
        best_match.verdict.alias("verdict"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct ``(host, target)`` edges for anchors that link to another host."""

    def extract_target_host(anchor: Column) -> Column:
        return _ascii_lower(regexp_extract(anchor, _HREF_HOST_PATTERN, 1))

    targets = array_distinct(
        transform(
            regexp_extract_all("html", lit(_ANCHOR_PATTERN), 0), extract_target_host
        )
    )
    return (
        pages.select(_extract_host(), evaluate_once(targets).alias("targets"))
        .select("host", explode("targets").alias("target"))
        .filter((col("host") != "") & ~col("target").isin("", col("host")))
        .distinct()
    )


def _round_score(score: Column) -> Column:
    """Round to nine significant digits to hide summation-order noise without zeroing low scores."""
    return format_string("%.8e", score).cast("double")


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
    per_link: bool = False,
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` for hosts reachable from ``(host, verdict)`` seeds.

    Both random walks run together on a graph with two nodes per host, one with its edges reversed.
    Walks end at dangling nodes. Each seed has a restart weight of one, or with ``per_link`` one
    per outgoing edge, so the score a neighbour receives is independent of the seed's out-degree.
    """

    def build_node(host_col: str, verdict: Column | str) -> Column:
        return record(host=col(host_col), verdict=verdict)

    edges = materialize(
        links.select(
            explode_structs(
                record(node=build_node(src, verdict), target=build_node(dst, verdict))
                for verdict, src, dst in (
                    (ALLOW, "host", "target"),
                    (BLOCK, "target", "host"),
                )
            )
        )
    )
    edge_weights = edges.groupBy("node").agg(
        (settings.damping / count("*")).alias("share"), salt_bitmask("target")
    )
    weighted_edges = materialize(
        join_group_summary(edges, edge_weights, ["node"], by="target")
    )
    graph = SaltedRows(weighted_edges, "node", by="target")
    seed_nodes = seeds.select(
        build_node("host", col("verdict")).alias("node")
    ).distinct()
    seed_weight = lit(1)
    if per_link:
        seed_nodes = seed_nodes.join(edges.groupBy("node").count(), "node", "left")
        seed_weight = coalesce("count", seed_weight)
    scores = restart_scores = materialize(
        seed_nodes.select("node", (seed_weight * (1 - settings.damping)).alias("score"))
    )
    for step in range(1, settings.steps + 1):
        contributions = graph.join(scores).select("target", col("score") * col("share"))
        scores = (
            restart_scores.union(contributions)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.groupBy("node.host").agg(
        *(
            _round_score(sum_or_zero("score", col("node.verdict") == verdict)).alias(
                name
            )
            for verdict, name in ((ALLOW, "trust"), (BLOCK, "distrust"))
        )
    )


def _select_seed_hosts(
    page_verdicts: DataFrame, links: DataFrame, rules: DataFrame
) -> DataFrame:
    """Select seeds by the majority verdict of a host's pages, or its root URL if it has none."""
    root_urls = links.select(format_string("://%s/", "target").alias("url")).distinct()
    root_verdicts = apply_rules(root_urls.withColumn("page_id", lit(0)), rules)
    majority_cases = (
        when(2 * count_if(col("verdict") == verdict) > count("*"), verdict)
        for verdict in (ALLOW, BLOCK)
    )
    crawled_hosts = page_verdicts.groupBy("host").agg(
        coalesce(*majority_cases).alias("verdict")
    )
    uncrawled_hosts = root_verdicts.select("host", "verdict").join(
        crawled_hosts, "host", "left_anti"
    )
    return crawled_hosts.union(uncrawled_hosts).dropna()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
    crawl: DataFrame | None = None,
) -> DataFrame:
    """Return the ``apply_rules`` output with a non-null ``verdict`` and both host scores.

    Links are extracted from the ``(url, html)`` of a wider ``crawl`` if given, else from ``pages``.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path spans from there to the next ``?`` or ``#``. Both are empty if the URL is null or lacks
    ``://``. Such pages are allowed by default, as are pages whose host is unreachable from the
    seeds. Null HTML yields no links. Duplicate rows are preserved, and other columns are ignored.
    """
    page_verdicts = materialize(apply_rules(pages, rules))
    links = materialize(extract_host_links(pages if crawl is None else crawl))
    reputation = compute_host_reputation(
        links, _select_seed_hosts(page_verdicts, links, rules), settings, per_link=True
    )
    host_scores = reputation.join(
        page_verdicts.groupBy("host").agg(salt_bitmask("page_id")), "host"
    )
    is_suspect = col("distrust") > settings.trust_factor * col("trust")
    return (
        join_group_summary(page_verdicts, host_scores, ["host"], "left", by="page_id")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", coalesce("verdict", when(is_suspect, BLOCK), lit(ALLOW)))
    )
