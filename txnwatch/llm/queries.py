"""Predefined corpus queries, each taking ``(spark, data_dir)``.

Each query applies one operator with its default settings to a full table in the data directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    sha2,
    size,
    sort_array,
    struct,
)

from txnwatch.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    quality,
    sharding,
    warc,
)
from txnwatch.llm.expressions import word_count
from txnwatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from txnwatch.storage import materialize, create_temp_directory

# The default mix assigns these weights round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def _digest(parts: Column) -> Column:
    return sha2(array_join(parts, ","), 256)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its assigned shard."""
    return sharding.assign_shards(DOCUMENTS.read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and target shards under the default mix."""
    documents = DOCUMENTS.read(spark, data_dir)
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), size=col("size")
    )
    join_key = struct("doc_id", "source").alias("identity")
    sampled = (
        plan.mix(sizes.select("doc_id", "source").distinct())
        .groupBy(join_key)
        .agg(sort_array(collect_list("shard")).alias("shards"))
    )
    shards = coalesce("shards", array())
    return (
        plan.with_targets(sizes)
        .select("*", join_key)
        .join(sampled, "identity", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the model."""
    documents = DOCUMENTS.read(spark, data_dir)
    model = quality.train_quality_model(documents, LABELS.read(spark, data_dir))
    return quality.score_quality(documents, model)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, labelled by its smallest id."""
    clusters = near_duplicates.near_duplicate_classes(DOCUMENTS.read(spark, data_dir))
    return clusters.select("doc_id", "class_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document match the benchmark, and which items they match."""
    contamination = decontamination.compute_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the matching notices."""
    return licenses.scan_licenses(DOCUMENTS.read(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    path = f"{create_temp_directory(spark, 'warc')}/archive"
    warc.write_archive(PAGES.read(spark, data_dir), path)
    return warc.read_archive(spark, path).drop("payload")
