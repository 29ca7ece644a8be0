"""Test the text similarity models used by the matcher."""

from __future__ import annotations

import sys
from importlib.util import find_spec
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.made_up import TINY_CONFIG, make_2d_word_model, write_tables
from tieout import SentenceModel, SuppliedEmbeddings, TrigramModel, WordVectorModel
from tieout.operators.search import PartnerSearch
from tieout.scratch import short_lived
from tieout.sources.tables import read_table
from tieout.text.sentence_models import (
    DistributedModel,
    make_chunked_encoder,
    load_sentence_transformer,
)


def compute_similarities(spark, model, pairs):
    pairs_df = spark.createDataFrame(
        list(pairs), "description_bank string, description_check string"
    )
    return {
        (row[0], row[1]): row.text_score for row in model.compare(pairs_df).collect()
    }


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture
def onnx_model(tmp_path):
    """Write a minimal ONNX embedding lookup model and its tokenizer, and return the model path."""
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "FUEL": 1, "PUMP": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    embedding_table = encode_protobuf_message(
        (1, 3),
        (1, 3),
        (2, 1),
        (8, "table"),
        (9, np.diag([1, 3, 4]).astype("<f4").tobytes()),
    )
    gather_node = encode_protobuf_message(
        (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    graph = encode_protobuf_message(
        (1, gather_node),
        (2, "lookup"),
        (5, embedding_table),
        (11, encode_value_info("input_ids", 7)),
        (12, encode_value_info("states", 1)),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf_message(
            (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
        )
    )
    return str(tmp_path / "model.onnx")


@pytest.mark.concurrent
def test_vocabulary_join_fallback_matches_broadcast_results(spark, odd_dir, odd_run):
    join_model = WordVectorModel(
        read_table(spark, odd_dir, "word_vectors"), broadcast_words=5
    )
    assert join_model.vocabulary is None
    assert_same_rows(
        join_model.embed(odd_run.residual), odd_run.model.embed(odd_run.residual)
    )
    assert_same_rows(
        PartnerSearch(odd_run.residual, join_model, TINY_CONFIG).matches(odd_run.lags),
        odd_run.scored,
    )


@pytest.mark.concurrent
def test_normalization_keeps_only_vocabulary_tokens_and_preserves_scores(spark):
    normalized_by_text = {
        "North #4711 EAST": "east north",
        "east-north REF99": "east north",
        "east north east": "east east north",
        "east " * 5000 + "WEST": "east " * 5000 + "west",
        "<empty>": "",
        None: "",
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in normalized_by_text], "description string"
    )
    model = make_2d_word_model(spark)
    assert (
        dict(
            texts_df.select(
                "description", model.scorer(texts_df).gist("description")
            ).collect()
        )
        == normalized_by_text
    )
    scores = compute_similarities(
        spark,
        model,
        [
            (text, "slope")
            for text in (*normalized_by_text, *normalized_by_text.values())
        ],
    )
    assert all(
        scores[text, "slope"] == scores[normalized, "slope"]
        for text, normalized in normalized_by_text.items()
    )


@pytest.mark.parametrize("broadcast_words", [0, 10])
@pytest.mark.concurrent
def test_out_of_vocabulary_text_gets_zero_vector_without_fallback_token(
    spark, broadcast_words
):
    word_vectors_df = spark.createDataFrame(
        [("k", [3.0, 4.0])], "word string, embedding array<float>"
    )
    texts_df = spark.createDataFrame(
        [("K-k",), ("\u212a",), (None,)], "description string"
    )
    expected = [("K-k", 2, [0.6, 0.8]), ("\u212a", 0, [0.0, 0.0]), ("", 0, [0.0, 0.0])]
    assert_same_rows(
        WordVectorModel(word_vectors_df, broadcast_words).embed(texts_df), expected
    )


@pytest.mark.concurrent
def test_zero_nan_and_missing_embeddings_score_zero(spark):
    vectors = [
        ("a", [2.0, 0.0]),
        ("b", [-3.0, 4.0]),
        ("", [1.0, 0.0]),
        ("zero", [0.0, 0.0]),
        ("nan", [np.nan, 1.0]),
    ]
    model = SuppliedEmbeddings(
        spark.createDataFrame(vectors, "description string, embedding array<double>")
    )
    expected = {
        ("a", "b"): -0.6,
        (None, "a"): 1.0,
        ("a", "zero"): 0.0,
        ("nan", "b"): 0.0,
        ("unlisted", "a"): 0.0,
    }
    assert compute_similarities(spark, model, expected) == pytest.approx(expected)


@pytest.mark.concurrent
def test_trigrams_ignore_case_and_punctuation(spark):
    expected = {
        ("A-b  C!", "a b c"): 1.0,
        ("abcd", "abc"): 2 / 12**0.5,
        (None, None): 0.0,
        ("aaaa", "aaaaaa"): 1.0,
    }
    assert compute_similarities(spark, TrigramModel(), expected) == pytest.approx(
        expected
    )


def test_chunked_encoder_does_not_truncate_long_text():
    def encode_letter_frequencies(chunks):
        assert len(chunks) <= 4 and max(map(len, chunks)) <= 10
        return np.array(
            [
                [chunk.count(letter) / max(len(chunk), 1) for letter in "ab"]
                for chunk in chunks
            ]
        )

    vectors = make_chunked_encoder(
        encode_letter_frequencies, lambda text: len(text) <= 10
    )(["a" * 30 + "b" * 50, "b", "", " " * 50])
    assert vectors == pytest.approx(np.array([[3 / 8, 5 / 8], [0, 1], [0, 0], [0, 0]]))


def test_sentence_transformer_chunks_only_texts_over_max_seq_length(monkeypatch):
    encoded_texts = []

    def encode(texts):
        encoded_texts.extend(texts)
        return np.ones((len(texts), 2))

    # Stub the sentence_transformers package with a model that tokenizes on whitespace.
    model = SimpleNamespace(
        encode=encode, max_seq_length=4, tokenizer=SimpleNamespace(encode=str.split)
    )
    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer={"tiny": model}.get),
    )
    text_at_limit = " ".join(["x" * 500] * 4)
    assert load_sentence_transformer("tiny")(
        [text_at_limit, "a b c d e f"]
    ) == pytest.approx(np.ones((2, 2)))
    assert encoded_texts == [text_at_limit, "a b ", "c d e f"]


def test_driver_local_model_is_distributed_to_executors(spark, onnx_model, monkeypatch):
    monkeypatch.chdir(Path(onnx_model).parent)
    model = SentenceModel.named("model.onnx")
    texts_df = spark.sql("SELECT 'FUEL PUMP' AS description")
    with short_lived(spark):
        model.embed(texts_df)
    Path("model.onnx").write_bytes(b"")
    assert model.embed(texts_df).first().embedding == pytest.approx([0, 0.6, 0.8])


def test_distributed_model_dirs_with_same_name_do_not_collide(spark, tmp_path):
    def load_encoder(model_dir: str):
        vector = np.loadtxt(f"{model_dir}/pooling/vector.txt") * (
            str(tmp_path) not in model_dir
        )
        return lambda texts: np.tile(vector, (len(texts), 1))

    for version, vector in enumerate([(0.6, 0.8), (1.0, 0.0)]):
        (tmp_path / f"{version}/model/pooling").mkdir(parents=True)
        np.savetxt(tmp_path / f"{version}/model/pooling/vector.txt", vector)
        model = DistributedModel(load_encoder, tmp_path / f"{version}/model")
        assert model.embed(
            spark.sql("SELECT '' AS description")
        ).first().embedding == pytest.approx(vector)


def test_model_without_tokenizer_fails_fast(tmp_path):
    (tmp_path / "model.onnx").touch()
    with pytest.raises(FileNotFoundError, match="tokenizer.json"):
        SentenceModel.named(str(tmp_path / "model.onnx"))


@pytest.mark.skipif(
    find_spec("sentence_transformers") is not None, reason="the package is installed"
)
def test_missing_optional_dependency_error_includes_package_name():
    with pytest.raises(ImportError, match="needs sentence-transformers"):
        load_sentence_transformer("any-model")
