"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tilltrail.llm import packing, pii, simhash, suffix_dedup, toxicity
from tilltrail.llm.pii_examples import create_synthetic_examples
from tilltrail.llm.queries import PACKING_TOKENIZER, fit_toxicity_model
from tilltrail.llm.tables import read_corpus_table, get_tokenizer_path
from tilltrail.sources.folders import OwnedFolder, ensure_shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar fitted to the labels in `sf_dir`. Empty texts are kept."""
    return toxicity.drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash group. Duplicate rows share a group, as do all blank texts."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document. Fully duplicated documents are dropped."""
    return suffix_dedup.remove_duplicate_passages(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, numbers, credentials and names with their PII type. Preserves all rows and null texts."""
    return pii.redact_pii(docs, pii.train_pii_model(create_synthetic_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2,048 tokens. A null or empty text produces only the end-of-text token."""
    return packing.pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the session's shared folder."""
    output_folder = OwnedFolder(spark, ensure_shared_folder(spark), "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_folder.path}/{name}")
        docs = spark.read.parquet(f"{output_folder.path}/{name}")
    return docs
