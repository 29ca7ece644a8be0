"""Batch inference with pretrained sentence encoders. Each distinct text is embedded once."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from tieout.arrays import normalize_rows
from tieout.session import get_parallelism
from tieout.sources.shipping import distribute_files
from tieout.text.model import EmbeddingModel, distinct_descriptions

Encoder = Callable[[Sequence[str]], np.ndarray]

# Maximum sequence length for an ONNX model whose tokenizer file does not specify one.
DEFAULT_TOKEN_LIMIT = 512
TOKENIZER_FILE = "tokenizer.json"


class SentenceModel(EmbeddingModel):
    """A model supplied by the caller. `load` runs once per Python worker and returns the encoder.

    The encoder receives full texts. If it truncates long inputs, wrap it with `make_chunked_encoder`.
    """

    def __init__(self, load: Callable[[], Encoder], batch_size: int = 256):
        self._load, self._batch_size = load, batch_size

    @staticmethod
    def named(name: str) -> SentenceModel:
        """The model in an `.onnx` file, or else the sentence-transformers model of that name or folder.

        Files that the driver has are shipped to the executors. Any other name is left for each executor to find.
        """
        load = load_onnx if name.endswith(".onnx") else load_sentence_transformer
        path = Path(name).absolute()
        if not path.exists():
            return SentenceModel(partial(load, name))
        if path.is_dir():
            return DistributedModel(load, path.resolve())
        # Large exports store their weights in external data files such as model.onnx_data.
        weight_files = [
            file
            for file in path.parent.iterdir()
            if file.name.startswith(path.name) and file != path
        ]
        return DistributedModel(
            load, path, [path.with_name(TOKENIZER_FILE), *weight_files]
        )

    def embed(self, descriptions: DataFrame) -> DataFrame:
        load = partial(
            _load_normalized_encoder, self._loader(descriptions.sparkSession)
        )
        embed_udf = predict_batch_udf(
            load, return_type=ArrayType(DoubleType()), batch_size=self._batch_size
        )
        texts = distinct_descriptions(descriptions).repartition(
            get_parallelism(descriptions.sparkSession)
        )
        return texts.withColumn("embedding", embed_udf("description"))

    def _loader(self, spark: SparkSession) -> Callable[[], Encoder]:
        return self._load


class DistributedModel(SentenceModel):
    """A model whose `path` and `sidecar_files` only need to exist on the driver.

    The files are distributed once per application, on first use. `load` receives the path of the executor's copy.
    """

    def __init__(
        self,
        load: Callable[[str], Encoder],
        path: Path,
        sidecar_files: Sequence[Path] = (),
        batch_size: int = 256,
    ):
        super().__init__(partial(_load_local_encoder, load, path.name), batch_size)
        self._files = [path, *sidecar_files]
        self._archives = {}
        if missing := [str(file) for file in self._files if not file.exists()]:
            raise FileNotFoundError(f"the model lacks {', '.join(missing)}")

    def _loader(self, spark: SparkSession) -> Callable[[], Encoder]:
        app_id = spark.sparkContext.applicationId
        if app_id not in self._archives:
            self._archives[app_id] = distribute_files(spark, self._files)
        return partial(self._load, self._archives[app_id])


def make_chunked_encoder(
    encoder: Encoder, is_within_limit: Callable[[str], bool]
) -> Encoder:
    """Wrap `encoder` to handle texts of any length. Embeddings of texts within the limit are unchanged.

    A longer text is recursively split in half, at a space if possible, until every chunk is within the limit. Its
    embedding is the length-weighted mean of the chunk embeddings.
    """

    def split(text: str) -> list[str]:
        if len(text) < 2 or is_within_limit(text):
            return [text]
        split_index = (
            text.rfind(" ", len(text) // 4, len(text) // 2) + 1 or len(text) // 2
        )
        return split(text[:split_index]) + split(text[split_index:])

    def encode(texts: Sequence[str]) -> np.ndarray:
        chunks_by_text = [split(text) for text in texts]
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        weights = [
            [len(chunk) / len(text) if text else 1]
            for text, text_chunks in zip(texts, chunks_by_text)
            for chunk in text_chunks
        ]
        vectors = [
            encoder(chunks[start : start + len(texts)])
            for start in range(0, len(chunks), len(texts))
        ]
        return np.add.reduceat(
            np.concatenate(vectors) * weights,
            np.cumsum([0, *map(len, chunks_by_text[:-1])]),
        )

    return encode


def load_sentence_transformer(name: str) -> Encoder:
    """Needs the optional `sentence-transformers` package on every executor."""
    try:
        from sentence_transformers import SentenceTransformer
    except ImportError as error:
        raise ImportError(
            f"the model {name!r} needs sentence-transformers on every executor"
        ) from error
    model = SentenceTransformer(name)
    return make_chunked_encoder(
        model.encode,
        lambda text: len(model.tokenizer.encode(text)) <= model.max_seq_length,
    )


def load_onnx(model_path: str) -> Encoder:
    """A transformer exported to ONNX, with `tokenizer.json` beside it, pooled by the mean of its tokens.

    Needs the optional `onnxruntime` and `tokenizers` packages on every executor.
    """
    try:
        import onnxruntime
        from tokenizers import Tokenizer
    except ImportError as error:
        raise ImportError(
            f"the model {model_path!r} needs onnxruntime and tokenizers on every executor"
        ) from error
    tokenizer = Tokenizer.from_file(
        os.path.join(os.path.dirname(model_path), TOKENIZER_FILE)
    )
    token_limit = (tokenizer.truncation or {}).get("max_length", DEFAULT_TOKEN_LIMIT)
    tokenizer.no_truncation()
    tokenizer.enable_padding()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_path, options, providers=["CPUExecutionProvider"]
    )
    fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def encode(texts: Sequence[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch(list(texts))
        inputs = {
            name: np.array(
                [getattr(encoding, field) for encoding in encodings], np.int64
            )
            for name, field in fields.items()
        }
        hidden_states = session.run(
            None, {node.name: inputs[node.name] for node in session.get_inputs()}
        )[0]
        mask = inputs["attention_mask"][:, :, None]
        return (hidden_states * mask).sum(axis=1) / np.maximum(mask.sum(axis=1), 1)

    return make_chunked_encoder(
        encode, lambda text: len(tokenizer.encode(text)) <= token_limit
    )


def _load_local_encoder(
    load: Callable[[str], Encoder], name: str, archive: str
) -> Encoder:
    return load(os.path.join(SparkFiles.get(archive), name))


def _load_normalized_encoder(load: Callable[[], Encoder]) -> Encoder:
    encoder = load()
    return lambda texts: normalize_rows(encoder(list(texts)))
