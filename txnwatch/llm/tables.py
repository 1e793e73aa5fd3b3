"""Schema definitions for the corpus tables in a data directory."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from txnwatch.sources.tables import InputTable

_ID = LongType()
_LABEL = IntegerType()
_TEXT = StringType()


def _define_table(name: str, **columns) -> InputTable:
    return InputTable(
        name, StructType([StructField(*column) for column in columns.items()])
    )


DOCUMENTS = _define_table(
    "documents", doc_id=_ID, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_ID
)
LABELS = _define_table("labels", doc_id=_ID, quality=_LABEL, toxic=_LABEL)
BENCHMARK = _define_table("benchmark", item_id=_ID, text=_TEXT)
PAGES = _define_table("pages", page_id=_ID, url=_TEXT, html=_TEXT)
CONVERSATIONS = _define_table(
    "conversations", conv_id=_ID, turn=_ID, role=_TEXT, text=_TEXT
)

CORPUS_TABLES = (DOCUMENTS, LABELS, BENCHMARK, PAGES, CONVERSATIONS)
