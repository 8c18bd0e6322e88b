"""Predefined queries over corpus tables. Each takes a SparkSession and a data directory and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tilltrail.functions.columns import aliased_columns
from tilltrail.llm import (
    bit_sliced,
    language_model,
    packing,
    pii,
    sentence_pieces,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from tilltrail.llm.pii_examples import create_synthetic_examples
from tilltrail.llm.pii_patterns import PATTERN_KINDS
from tilltrail.llm.piece_transducer import PieceTransducer
from tilltrail.llm.tables import read_corpus_table, get_tokenizer_path
from tilltrail.llm.toxicity_training import train_toxicity_model
from tilltrail.sources.folders import generate_work_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        *aliased_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for each vector whose id is divisible by 50."""
    vectors = bit_sliced.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return bit_sliced.search(
        bit_sliced.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards. ``slot`` is its position within the shard.

    The sharding strategy (``law``) is based on bytes rather than keys, so ``grown_shard`` is always null.
    """
    assignments = sharding.assign_shards(
        _read_documents(spark, data_dir),
        generate_work_path(spark, "slot-map"),
        shards=24,
    )
    layout_columns = aliased_columns(
        law="'bytes'", shard="shard", slot="position", grown_shard="int(NULL)"
    )
    return assignments.select(
        "doc_id", "size", "text_crc32", *layout_columns, "virtual_slot", "map_version"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings shared with an earlier document, and hash the rest."""
    return suffix_dedup.find_duplicate_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        *aliased_columns(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match count per pattern, a digest of the matches, and all spans as ``kind:start:end``."""

    def format_spans_expr(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detections = pii.detect_pii(
        _read_documents(spark, data_dir),
        pii.train_pii_model(create_synthetic_examples(spark)),
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.by_pattern AND s.kind = '{kind}')))"
        for kind in PATTERN_KINDS
    }
    digest_expr = f"sha2({format_spans_expr('filter(spans, s -> s.by_pattern)')}, 256)"
    return detections.select(
        "doc_id",
        *aliased_columns(
            **count_exprs, base_sha256=digest_expr, spans=format_spans_expr("spans")
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), its thresholded prediction, and whether its label was held out."""
    docs = _read_documents(spark, data_dir)
    return toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir)).select(
        "doc_id",
        coalesce(_is_label_held_out(), lit(True)).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "matched_clauses",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each document segment."""
    return packing.pack_documents(
        _read_documents(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on six of seven folds."""
    return language_model.score_documents(
        _read_documents(spark, data_dir), held_out=_in_fold(2, of=7)
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    transducer = PieceTransducer.load(get_tokenizer_path(PIECE_MODEL))
    return sentence_pieces.encode_documents(
        _read_documents(spark, data_dir), transducer
    ).select(
        "doc_id", *aliased_columns(n_tokens="bigint(size(ids))"), "ids", "round_trip"
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on two thirds of the labels in ``data_dir``, holding out the rest for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(~_is_label_held_out()))


def _is_label_held_out() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
