"""End-to-end tests on a synthetic corpus with low-quality, duplicate and contaminated documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import prose, table, with_conflicting_columns, write_corpus
from tests.rows import column
from txnwatch.llm.tables import DOCUMENTS
from txnwatch.storage import materialize


def test_each_stage_removes_only_its_target_documents(spark, folder):
    item = prose(-1000, 12)
    clean = {n: prose(n, 100) for n in range(60)} | {60: prose(60, 30_000)}
    low_quality = {n: prose(n).replace(" ", "### ") for n in range(100, 130)} | {
        130: None,
        131: "",
    }
    duplicates = {200: clean[0], 201: f"{clean[1]} and so on"}
    contaminated = {300: f"{prose(300)} {item}"}
    texts = clean | low_quality | duplicates | contaminated
    rows = [
        (n, text, None, ["a", "b", None][n % 3])
        for n, text in [*texts.items(), (5, clean[5])]
    ]
    labels = [(n, int(n in clean)) for n in [*range(40), *range(100, 120)]]
    data_dir = write_corpus(
        folder, documents=rows, labels=labels, benchmark=[(0, item)]
    )

    docs = input_df = with_conflicting_columns(table(spark, DOCUMENTS, rows))
    stage_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = materialize(stage(spark, docs, data_dir))
        stage_ids[name] = column(docs, "doc_id")

    assert stage_ids["quality"] == sorted([5, *clean, *duplicates, *contaminated])
    assert stage_ids["near_duplicates"] == [*clean, *contaminated]
    assert stage_ids["decontamination"] == [*clean]
    assert (
        set(Counter(stage_ids["mixing"]).values()) == {1, 2}
        and stage_ids["sharding"] == stage_ids["mixing"]
    )
    assert len(set(column(docs, "shard"))) > 30


def test_empty_corpus_produces_no_shards(spark, folder):
    shards = corpus_pipeline.run(spark, write_corpus(folder))
    assert shards.columns == [*DOCUMENTS.schema.names, "shard"] and shards.isEmpty()
