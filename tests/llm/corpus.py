"""Helpers to build synthetic documents and compare results with SQL over the corpus tables."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from tests.compare import assert_same_rows
from tests.rows import make_df
from txnwatch.llm.tables import CORPUS_TABLES, DOCUMENTS
from txnwatch.sources.tables import InputTable

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """row slot shard epoch block end size weight target ticket words place shingle
bucket class_id sketch digest measures lines value paths layout turns host path verdict uri payload
kind owner start""".split()
)


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "ther",
        "on",
        "ing",
        "ü",
        "ed",
        "mi",
        "sto",
        "ra",
        "el",
        "qua",
        "so",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def table(
    spark: SparkSession, table_def: InputTable, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the table's schema, padding short tuples with nulls."""
    return make_df(
        spark,
        [dict(zip(table_def.schema.names, row)) for row in rows],
        table_def.schema,
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOCUMENTS, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def write_corpus(folder: str, **rows_by_table: Iterable[tuple]) -> str:
    for table_def in CORPUS_TABLES:
        records = [
            dict(zip(table_def.schema.names, row))
            for row in rows_by_table.get(table_def.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table_def.schema)),
            table_def.path(folder),
        )
    return folder


def assert_leading_columns_match_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the leading columns of ``df`` match the result of the SQL query."""
    with duckdb.connect() as connection:
        for table_def in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {table_def.name} AS FROM '{table_def.path(data_dir)}'"
            )
        expected = connection.sql(sql)
        assert df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(df.select(expected.columns), expected.fetchall())
