"""Corpus table schemas, readers, and helpers for building row keys and updating text."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tilltrail.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def select_id_and_bytes(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Select ``doc_id`` and binary ``text``, the document format that Python tasks expect."""
    return docs.select(col("doc_id").cast("bigint"), to_utf8_bytes(text).alias("text"))


def doc_order_key() -> Column:
    """Return a sort key that orders documents by ``doc_id``, with nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def row_key(text_hash: Column | None = None) -> Column:
    """Build a join key from the order key and text hash, so results join back even with null or duplicate ids."""
    text_hash = xxhash64(to_utf8_bytes()) if text_hash is None else text_hash
    return struct(doc_order_key().alias("id"), text_hash.alias("text_hash"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if that column exists."""
    updated_docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated_docs.withColumn("n_chars", coalesce(length, "n_chars"))
