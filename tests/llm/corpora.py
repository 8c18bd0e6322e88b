"""Small test corpora. All texts, including any PII and insults, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tilltrail.llm.tables import SCHEMAS

# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "id",
        "position",
        "spans",
        "bytes",
        "size",
        "length",
        "rank",
        "count",
        "_lane",
    ),
    *(
        "text_hash",
        "fingerprint",
        "component",
        "verdict",
        "score",
        "toxic",
        "held_out",
        "ids",
        "sketch",
        "odd.name",
    ),
)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra to vé ña ze bu 語".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers null IDs and texts; empty, blank and very long texts; one ID with two texts; duplicate rows; and extreme IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\v\f"),
    (5, generate_text(1, 60)),
    (6, generate_text(2, 30_000)),
    (7, generate_text(3, 40)),
    (7, generate_text(3, 40)),
    (7, f"{generate_text(3, 40)} {generate_text(4, 40)}"),
    (8, "One"),
    (9, "É É\x00😀 <|endoftext|> " + "z" * 3000),
    (-(2**63), "TWO words"),
    (2**62, f"{generate_text(5, 50)} {generate_text(2, 25)}"),
    (None, generate_text(6, 50)),
    (None, f"{generate_text(1, 30)} {generate_text(7, 90)}"),
    (None, None),
]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with multiple partitions from (id, text) pairs."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.array([None] * len(rows), pa.string()),
            "source": pa.array(["web"] * len(rows), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in rows], pa.int64()
            ),
        }
    )
    return spark.createDataFrame(table, SCHEMAS["documents"]).repartition(3)


def create_edge_case_documents_df(spark, rows=tuple(EDGE_CASE_ROWS)):
    """Create a documents DataFrame with extra columns to test for name collisions."""
    return create_documents_df(spark, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def create_embeddings_df(spark, rows):
    """Create an embeddings DataFrame from (id, vector) pairs."""
    ids, embeddings = ([row[index] for row in rows] for index in range(2))
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in ("components", "key", "score")}
    )


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)
