"""Near-duplicate document clustering using locality-sensitive hashing on DartMinHash signatures.

Documents that share a bucket in any band are candidates, and are connected by an edge if their
exact similarity meets the threshold. Each connected component is a cluster, identified by
``class_id``. Clusters are computed without generating all pairs within a bucket:

1. Deduplicate exact copies, keeping one representative.
2. Compare each bucket's members with a pivot, merge connected clusters, and remove the pivot from
   the bucket. A bucket is resolved once it holds a single cluster, which usually takes one pass.
3. Rebucket the remaining documents by their rarest shingles (prefix filtering). This loses no
   edges, and separates documents that only share boilerplate or a common ancestor.
4. Repeat step 2 with more pivots each pass until every bucket is resolved, so no edge is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from txnwatch.llm import darts
from txnwatch.llm.batches import limit_batch_size
from txnwatch.llm.expressions import coalesce_empty, hash_uniform, exclude_documents
from txnwatch.primitives.graphs import connected_components, to_undirected_edges
from txnwatch.primitives.lanes import SaltedRows, join_group_summary, salt_bitmask
from txnwatch.storage import materialize

# Per-pass growth factor for the number of pivots per bucket, starting with the third pass.
_PIVOT_GROWTH = 64.0


@dataclass(frozen=True)
class SimilaritySettings:
    """LSH settings. By default, a pair at the threshold shares a bucket 99.99% of the time."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.band_size) < 1:
            raise ValueError("sizes must be positive")


def near_duplicate_classes(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the cluster's smallest id) and ``class_size`` (its row count).

    Case and whitespace are ignored. Null texts and texts with no words form one cluster. Duplicate
    rows count as exact copies. Rows with a null id are not clustered, and get a null ``class_id``
    and a size of 1. Empty input returns an empty result, and other columns are not read.
    """
    limit_batch_size(documents.sparkSession)
    texts = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    sketch = darts.sketch(
        "text", settings.shingle_words, settings.bands, settings.band_size
    )
    digest = unhex(sha2(coalesce_empty("text"), 256))
    sketches = materialize(
        texts.select("doc_id", digest.alias("digest"), sketch.alias("sketch")).select(
            "doc_id", "digest", "sketch.*"
        )
    )
    clusters = materialize(
        _label_by_min_id(sketches.select("doc_id", "digest"), "digest")
    )
    exact_duplicates = materialize(
        clusters.filter(col("doc_id") != col("class_id")).select("doc_id")
    )

    members = _get_bucket_members(
        exclude_documents(sketches, exact_duplicates).drop("digest").distinct()
    )
    for components in _resolve_buckets(members, texts, settings):
        clusters = materialize(_relabel_clusters(clusters, components))

    null_id_rows = documents.filter(col("doc_id").isNull()).select(
        "doc_id", "doc_id", lit(1)
    )
    assignments = clusters.select("doc_id", col("class_id").alias("component"))
    return _label_by_min_id(assignments, "component").union(null_id_rows)


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster.

    Ties are broken by the smallest text. Rows with a null id are kept, as are all columns.
    """
    is_representative = col("doc_id") == col("class_id")
    duplicate_ids = materialize(
        near_duplicate_classes(documents, settings)
        .filter(col("class_size") > 1)
        .groupBy("doc_id")
        .agg(bool_or(is_representative).alias("leads"), F.count("*").alias("rows"))
        .filter(~col("leads") | (col("rows") > 1))
        .drop("rows")
    )
    retained = exclude_documents(documents, duplicate_ids)
    tied_ids = duplicate_ids.filter("leads")
    if tied_ids.isEmpty():
        return retained
    deduplicated = (
        documents.select("doc_id", struct("*").alias("row"))
        .join(tied_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", coalesce_empty("row.text")).alias("row"))
    )
    return retained.union(deduplicated.select("row.*"))


def _label_by_min_id(df: DataFrame, group_col: str) -> DataFrame:
    group_stats = df.groupBy(group_col).agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        salt_bitmask("doc_id"),
    )
    return join_group_summary(df, group_stats, [group_col], by="doc_id").drop(group_col)


def _relabel_clusters(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        SaltedRows(df, "class_id", by="doc_id")
        .join(components.withColumnRenamed("node", "class_id"), "left")
        .withColumn("class_id", coalesce("component", "class_id"))
        .drop("component")
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, class_id, weight, shared)`` for buckets with multiple members.

    ``shared`` is an upper bound on a document's weighted overlap with another cluster.
    """
    entries = sketches.select(explode("buckets").alias("bucket"), "doc_id", "weight")
    candidate_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), salt_bitmask("doc_id"))
        .filter(col("size") > 1)
        .drop("size")
    )
    members = materialize(
        join_group_summary(entries, candidate_buckets, ["bucket"], by="doc_id")
    )
    return members.withColumns({"class_id": col("doc_id"), "shared": col("weight")})


def _resolve_buckets(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> Iterator[DataFrame]:
    """Yield the cluster merges, as ``(node, component)``, for each pass that finds edges."""
    texts = materialize(
        texts.join(_distinct_doc_ids(members), "doc_id", "left_semi").distinct()
    )
    for step, num_pivots in enumerate(
        chain([0, 0], (_PIVOT_GROWTH**power for power in count(1)))
    ):
        members = _get_unresolved_members(members, num_pivots, settings)
        if step == 1 and not members.isEmpty():
            texts = materialize(
                texts.join(_distinct_doc_ids(members), "doc_id", "left_semi")
            )
            members = _get_unresolved_members(
                _rebucket_by_prefix(members, texts, settings), num_pivots, settings
            )
        if members.isEmpty():
            return
        edges = materialize(
            _verify_pairs(_generate_pivot_pairs(members, settings), texts, settings)
        )
        members = members.filter(~col("is_pivot"))
        if not edges.isEmpty():
            components = connected_components(edges)
            members = _relabel_clusters(members, components)
            yield components


def _distinct_doc_ids(members: DataFrame) -> DataFrame:
    return materialize(members.select("doc_id").distinct())


def _can_reach_threshold(
    overlap: Column, weight_a: Column, weight_b: Column, threshold: float
) -> Column:
    """Check whether the overlap meets the threshold for two documents of the given weights.

    A small tolerance prevents rounding errors from causing false negatives.
    """
    return overlap * (1 + threshold) >= (weight_a + weight_b) * threshold * (1 - 1e-12)


def _get_unresolved_members(
    members: DataFrame, num_pivots: float, settings: SimilaritySettings
) -> DataFrame:
    """Materialize the members that may still gain an edge in their bucket, adding ``is_pivot``.

    The member with the least unshared weight is always a pivot, as it is most likely the original.
    About ``num_pivots`` more are sampled from outside the bucket's largest cluster.
    """
    pivot_rank = struct(
        (col("weight") - col("shared")).alias("own"), "weight", "doc_id"
    )
    bucket_stats = (
        members.groupBy("bucket", "class_id")
        .agg(
            F.count("*").alias("size"),
            F.min(pivot_rank).alias("central"),
            F.min("weight").alias("lightest"),
            salt_bitmask("doc_id"),
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "class_id")).class_id.alias("largest"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
            F.min("central").doc_id.alias("central"),
            F.min("lightest").alias("lightest"),
            bit_or("lanes").alias("lanes"),
        )
        .filter(col("outsiders") > 0)
    )
    is_sampled = (col("class_id") != col("largest")) & (
        hash_uniform("doc_id", lit(num_pivots)) * col("outsiders") < num_pivots
    )
    return materialize(
        join_group_summary(members, bucket_stats, ["bucket"], by="doc_id")
        .filter(
            _can_reach_threshold(
                col("shared"), col("weight"), col("lightest"), settings.threshold
            )
        )
        .withColumn("is_pivot", (col("doc_id") == col("central")) | is_sampled)
        .select("bucket", "doc_id", "class_id", "weight", "shared", "is_pivot")
    )


def _rebucket_by_prefix(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Rebucket documents using prefix filtering, with one bucket for each of their rarest shingles.

    Two similar documents both land in the bucket of their rarest common shingle, and share nothing
    rarer. ``shared`` therefore tightens to the suffix weight starting at that shingle, and a
    document is only added to buckets where that bound can still meet the threshold.
    """
    shingles = materialize(
        texts.join(members.select("doc_id", "class_id").distinct(), "doc_id").select(
            "doc_id",
            "class_id",
            inline(darts.weighted_shingles("text", settings.shingle_words)),
        )
    )
    spans_clusters = F.min("class_id") < F.max("class_id")
    doc_frequencies = (
        shingles.groupBy("shingle")
        .agg(
            when(spans_clusters, F.count("*")).alias("documents"),
            salt_bitmask("doc_id"),
        )
        .filter(col("documents").isNotNull())
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("documents"), "shingle"
    )
    suffix_weight = F.sum("weight").over(frequency_window).alias("shared")
    return materialize(
        join_group_summary(shingles, doc_frequencies, ["shingle"], by="doc_id")
        .select(col("shingle").alias("bucket"), "doc_id", suffix_weight)
        .join(members.select("doc_id", "class_id", "weight").distinct(), "doc_id")
        .filter(
            _can_reach_threshold(
                col("shared"), col("weight"), col("shared"), settings.threshold
            )
        )
    )


def _generate_pivot_pairs(
    members: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Pair each pivot with its buckets' members from other clusters, pruning by overlap bound."""
    pivots = members.filter("is_pivot").select(
        "bucket", struct("doc_id", "class_id", "weight", "shared").alias("pivot")
    )
    max_overlap = least("shared", "pivot.shared")
    return materialize(
        SaltedRows(members, "bucket", by="doc_id")
        .join(pivots)
        .filter(col("class_id") != col("pivot.class_id"))
        .filter(~col("is_pivot") | (col("doc_id") > col("pivot.doc_id")))
        .filter(
            _can_reach_threshold(
                max_overlap, col("weight"), col("pivot.weight"), settings.threshold
            )
        )
        .select(
            "doc_id",
            "class_id",
            col("pivot.doc_id").alias("pivot_id"),
            col("pivot.class_id").alias("pivot_class"),
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return edges between clusters for the pairs whose exact similarity meets the threshold."""
    matches = (
        SaltedRows(pairs, "pivot_id", by="doc_id")
        .join(texts.toDF("pivot_id", "pivot_text"))
        .join(texts, "doc_id")
        .filter(
            darts.similarity("text", "pivot_text", settings.shingle_words)
            >= settings.threshold
        )
    )
    return to_undirected_edges(matches, "class_id", "pivot_class")
