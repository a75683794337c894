"""Schemas for the corpus tables in a data directory."""

from pyspark.sql.types import ArrayType, DoubleType, StructType

from txnrisk.sources.tables import Table


def _table(name: str, **column_types) -> Table:
    schema = StructType()
    for column, data_type in column_types.items():
        schema.add(column, data_type)
    return Table(name, schema)


DOCUMENTS = _table(
    "documents",
    doc_id="long",
    text="string",
    lang="string",
    source="string",
    n_chars="long",
)

# Binary (0 or 1) labels for a subset of the documents.
LABELS = _table("labels", doc_id="long", quality="integer", toxic="integer")

# Test items that must not leak into training text.
BENCHMARK = _table("benchmark", item_id="long", text="string")

PAGES = _table("pages", page_id="long", url="string", html="string")

EMBEDDINGS = _table("embeddings", vec_id="long", embedding=ArrayType(DoubleType()))

CONVERSATIONS = _table(
    "conversations", conv_id="long", turn="long", role="string", text="string"
)
