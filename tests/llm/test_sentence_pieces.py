"""Test the transducer against the SentencePiece library."""

import random
import time
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import sort_rows, create_edge_case_documents_df
from tests.support.frames import collect_sorted
from tilltrail.llm import queries, word_cache
from tilltrail.llm.piece_transducer import PieceTransducer
from tilltrail.llm.sentence_pieces import decode_documents, encode_documents
from tilltrail.llm.tables import get_tokenizer_path


def read_model():
    return ModelProto.FromString(
        Path(get_tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    )


@pytest.fixture(scope="module")
def transducer():
    return PieceTransducer(read_model())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(queries.PIECE_MODEL))


def assert_matches_sentencepiece(transducer, processor):
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(id_).replace("▁", " ") for id_ in range(len(processor))
    ]
    fragments = pieces + [" ", "  ", "\n", "▁", "🦀", "Á", "a"] * 1000
    texts = ["", " ", " " * 70 + "x", "a" * 999, "".join(rng.choices("aenr", k=900))]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(4000)]
    cache = word_cache.WordCache(transducer.encode_words)
    for batch in (texts[:2500], texts[1500:]):
        ids = cache.encode_texts(*transducer.words(pa.array(batch).cast(pa.binary())))
        assert ids.to_pylist() == processor.encode(batch)
        assert transducer.decode(ids).to_pylist() == [
            processor.decode(row) for row in ids.to_pylist()
        ]


@pytest.mark.parametrize("cache_bytes", [0, 2**30])
def test_shortest_path_matches_bpe_encoding(
    transducer, library, monkeypatch, cache_bytes
):
    monkeypatch.setattr(word_cache, "_MAX_CACHE_BYTES", cache_bytes)
    assert_matches_sentencepiece(transducer, library)


def test_shortest_path_matches_unigram_encoding():
    model, rng = read_model(), random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = False
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randrange(3000, 15_000) / 1024
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert_matches_sentencepiece(PieceTransducer(model), processor)


def test_encodes_long_unsplittable_runs_within_time_limit(transducer, library):
    texts = ["a" * 100_000, " " * 30_000]
    start_time = time.process_time()
    ids = word_cache.WordCache(transducer.encode_words).encode_texts(
        *transducer.words(pa.array(texts, pa.binary()))
    )
    assert (
        ids.to_pylist() == library.encode(texts)
        and time.process_time() - start_time < 10
    )


def test_rejects_unsupported_model():
    model = read_model()
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="drops blanks"):
        PieceTransducer(model)


def test_decodes_special_and_invalid_token_ids(transducer, library):
    word_id = library.piece_to_id("▁the")
    byte_id = library.piece_to_id("<0xE2>")
    valid_ids = [[1, word_id, word_id, 2], [byte_id, word_id], [0], [1]]
    ids = pa.array([*valid_ids, [None, -5, word_id, 10**6], None], pa.list_(pa.int32()))
    assert transducer.decode(ids).to_pylist() == [
        *map(library.decode, valid_ids),
        "the",
        "",
    ]


def test_matches_sentencepiece_on_sample_documents(
    spark, sample_dir, sample_rows, library
):
    expected_ids = library.encode([text for _, text in sample_rows])
    assert collect_sorted(queries.sentence_piece_ids(spark, sample_dir)) == [
        (doc_id, len(ids), ids, True)
        for (doc_id, _), ids in zip(sample_rows, expected_ids)
    ]


def test_edge_case_input_round_trips(spark, transducer, library, awkward_rows):
    encoded_df = encode_documents(
        create_edge_case_documents_df(spark, awkward_rows), transducer
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, library.encode(text or ""), True) for doc_id, text in awkward_rows
    )
    assert sort_rows(decode_documents(encoded_df, transducer).collect()) == sort_rows(
        (i, text or "") for i, text in awkward_rows
    )
