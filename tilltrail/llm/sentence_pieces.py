"""SentencePiece encoding and decoding of DataFrames using a compiled :class:`PieceTransducer`."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tilltrail.llm.batches import map_chunks, ship_package
from tilltrail.llm.piece_transducer import PieceTransducer
from tilltrail.llm.tables import select_id_and_bytes
from tilltrail.llm.word_cache import CACHED_CHUNK_BYTES, WordCache

_DECODE_BATCH_SIZE = 256


def encode_documents(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Encode every row, including those with a null or duplicate id, into ``doc_id``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. This holds unless the text contains U+2581, which
    SentencePiece treats as a space. Null or empty texts produce no token ids, and long texts are not truncated.
    """
    broadcast_transducer = docs.sparkSession.sparkContext.broadcast(transducer)
    cache = WordCache(lambda words: broadcast_transducer.value.encode_words(words))

    def encode(chunk: pa.RecordBatch) -> dict:
        ids = cache.encode_texts(*broadcast_transducer.value.words(chunk["text"]))
        decoded = _decode(broadcast_transducer.value, ids).cast(chunk["text"].type)
        return {
            "doc_id": chunk["doc_id"],
            "ids": ids,
            "round_trip": pc.equal(decoded, chunk["text"]),
        }

    texts = select_id_and_bytes(docs, make_valid_utf8("text"))
    return map_chunks(
        texts,
        encode,
        "doc_id bigint, ids array<int>, round_trip boolean",
        CACHED_CHUNK_BYTES,
    )


def decode_documents(encoded_docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``. Control, null and unknown ids are skipped."""
    ship_package(encoded_docs.sparkSession)
    broadcast_transducer = encoded_docs.sparkSession.sparkContext.broadcast(transducer)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(broadcast_transducer.value, ids)

    return encoded_docs.select("doc_id", decode("ids").alias("text"))


def _decode(transducer: PieceTransducer, ids: pa.Array) -> pa.Array:
    batch_starts = range(0, len(ids), _DECODE_BATCH_SIZE)
    return pa.concat_arrays(
        [
            transducer.decode(ids[start : start + _DECODE_BATCH_SIZE])
            for start in batch_starts
        ]
    )
