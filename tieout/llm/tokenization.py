"""Byte-level BPE encoding and decoding, implemented as tree reductions over adjacent spans.

A text is pre-tokenized into pieces with the vocabulary's regex. Each piece is recursively halved, and adjacent
encodings are merged at their boundaries (see `byte_pairs`). A text longer than one *segment* is also split at fixed
byte offsets, regardless of piece boundaries. Its segments are encoded in parallel and Spark merges them level by level,
so no single task does all the merging for a very large text. Decoding concatenates with the same kind of tree.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.arrays import chunk_by_load, expand_ranges
from tieout.llm.byte_pairs import BytePairEncoder, PackedByteStrings
from tieout.llm.rows import pack_rows, unpack_rows, text_or_empty
from tieout.llm.splitting import RegexSplitter
from tieout.llm.words import limit_arrow_batch_size
from tieout.scratch import materialize
from tieout.session import get_parallelism

# Matches contractions; runs of letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Shape of the reduction tree: bytes or token ids per leaf, and children per node.
SEGMENT_SIZE = 65_536
FAN_IN = 8

# Bytes of text encoded per batch. Encoding needs roughly 20 times this much working memory.
MAX_BYTES_PER_BATCH = 2**21

# Pieces per batch when pre-tokenizing a long text.
MAX_PIECES_PER_BATCH = 2**12

# The vocabulary is broadcast, so the total size of its tokens is capped.
MAX_VOCABULARY_BYTES = 2**26

# This byte never occurs in UTF-8, so no multi-byte token contains it and no merge can cross it.
_PIECE_SEPARATOR = b"\xff"
_SPAN_SCHEMA = "struct<data binary, marks binary>"


class _TreeReduction(NamedTuple):
    """The stages of a tree reduction. `alone` is the single-step path for values that fit in one segment."""

    alone: Callable[[Column], Column]
    segments: Callable[[Column], Column]
    leaf: Callable[[Column], Column]
    parent: Callable[[Column], Column]
    root: Callable[[Column], Column]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file with one Base64 token and its rank per line. Executors do not need the file."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """BPE tokenizer whose merge `ranks` also serve as token ids. There are no special tokens.

    Results do not depend on `segment` or `fan_in`.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        segment: int = SEGMENT_SIZE,
        fan_in: int = FAN_IN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "the vocabulary must have every single byte, and no rank twice"
            )
        if any(
            _PIECE_SEPARATOR in token and token != _PIECE_SEPARATOR for token in ranks
        ):
            raise ValueError("the vocabulary has a token that cannot occur in UTF-8")
        if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to broadcast")
        if segment < 1 or fan_in < 2:
            raise ValueError("segment must be positive, and fan_in at least 2")
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._pattern = pattern
        self._segment = segment
        self._fan_in = fan_in

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text`, adding its full UTF-8 length as `n_bytes` and its token `ids`.

        Each regex match is encoded independently. Null or empty text yields no ids, and invalid UTF-8 is replaced
        with U+FFFD. All rows, including duplicates, and all other columns are preserved.
        """
        limit_arrow_batch_size(docs.sparkSession)
        text = F.make_valid_utf8(text_or_empty())
        packed = pack_rows(
            docs,
            text.alias("value"),
            F.octet_length(text).cast("long").alias("n_bytes"),
        )
        encoded = self._reduce(
            packed,
            "n_bytes",
            _build_encode_reduction(self._ranks, self._pattern, self._segment),
        )
        return unpack_rows(encoded.withColumnRenamed("value", "ids"), "n_bytes", "ids")

    def decode(self, df: DataFrame, size: str | None = None) -> DataFrame:
        """Decode `ids` into the binary column `decoded`, which is null for a null array or any null or unknown id.

        Rows are classified as long or short by their number of ids. If `ids` is computed rather than stored, pass a
        cheaper column such as `n_bytes` as `size` to avoid evaluating it twice.
        """
        limit_arrow_batch_size(df.sparkSession)
        length = F.col(size) if size else F.size("ids")
        packed = pack_rows(
            df,
            F.col("ids").cast("array<int>").alias("value"),
            F.nvl(length, F.lit(0)).alias("length"),
        )
        decoded = self._reduce(
            packed, "length", _build_decode_reduction(self._ranks, self._segment)
        )
        return unpack_rows(decoded.withColumnRenamed("value", "decoded"), "decoded")

    def _reduce(self, df: DataFrame, size: str, reduction: _TreeReduction) -> DataFrame:
        """Apply `reduction` to each row's `value`. Deeper trees start first, so all finish in the same iteration."""
        is_long = F.col(size) > self._segment
        value = F.col("value")
        fan_in = self._fan_in
        short_df = df.filter(~is_long).withColumn("value", reduction.alone(value))
        segment_cols = {
            "value": reduction.segments(value),
            "number": F.monotonically_increasing_id(),
        }
        long_df = materialize(
            df.filter(is_long)
            .withColumns(segment_cols)
            .withColumn("leaves", F.size("value"))
        )
        max_leaves = long_df.agg(F.max("leaves")).first()[0]
        if max_leaves is None:
            return short_df

        num_partitions = get_parallelism(df.sparkSession)
        level_width = fan_in
        nodes = None
        while level_width < max_leaves:
            level_width *= fan_in
        while level_width > 1:
            parent_width = level_width // fan_in
            level_df = long_df.filter(
                F.col("leaves").between(
                    parent_width + 1 if parent_width > 1 else 1, level_width
                )
            )
            segments = level_df.select(
                "number", F.posexplode("value").alias("place", "value")
            )
            leaves = segments.repartition(num_partitions, "number", "place").withColumn(
                "value", reduction.leaf(value)
            )
            siblings = (leaves if nodes is None else nodes.union(leaves)).groupBy(
                "number", F.expr(f"place div {fan_in}")
            )
            children = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
            nodes = (
                siblings.agg(children)
                .toDF(*segments.columns)
                .withColumn("value", reduction.parent(value))
            )
            level_width = parent_width
        roots = nodes.select("number", reduction.root(value).alias("value"))
        return short_df.unionByName(
            long_df.drop("value", "leaves")
            .join(roots.hint("merge"), "number")
            .drop("number")
        )


def _build_encode_reduction(
    ranks: Broadcast, pattern: str, segment: int
) -> _TreeReduction:
    """Build the tree reduction for encoding.

    Each node is a `_SPAN_SCHEMA` struct: a span of the text's bytes, with `_PIECE_SEPARATOR` before each piece, and
    its token boundary marks.
    """
    splitter = RegexSplitter(pattern)

    def make_udf(
        return_type: str, func: Callable[[BytePairEncoder, pa.Array], pa.Array]
    ) -> Callable[[Column], Column]:
        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(partial(func, BytePairEncoder(ranks.value)), batches)

        return F.arrow_udf(process_batches, return_type)

    @F.arrow_udf("array<int>")
    def encode_short_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(ranks.value)
        for texts in batches:
            for chunk in chunk_by_load(
                pc.binary_length(texts).to_numpy(), MAX_BYTES_PER_BATCH
            ):
                yield _encode_texts(splitter, encoder, texts[chunk])
        pa.default_memory_pool().release_unused()

    @F.arrow_udf("array<binary>")
    def split_segments(texts: pa.Array) -> pa.Array:
        delimited = (_delimit_pieces(splitter, text.as_py()) for text in texts)
        segments = [
            [
                text[start : start + segment]
                for start in range(0, len(text) or 1, segment)
            ]
            for text in delimited
        ]
        return pa.array(segments, pa.list_(pa.binary()))

    leaf = make_udf(_SPAN_SCHEMA, _build_leaf_spans)
    parent = make_udf(_SPAN_SCHEMA, _merge_child_spans)
    return _TreeReduction(
        encode_short_texts,
        split_segments,
        leaf,
        parent,
        root=make_udf("array<int>", _spans_to_token_ids),
    )


def _delimit_pieces(splitter: RegexSplitter, text: str) -> bytes:
    batches = batched(splitter.one_by_one(text), MAX_PIECES_PER_BATCH)
    return b"".join(
        _PIECE_SEPARATOR + _PIECE_SEPARATOR.join(map(str.encode, pieces))
        for pieces in batches
    )


def _encode_texts(
    splitter: Callable[[str], list[str]], encoder: BytePairEncoder, texts: pa.Array
) -> pa.Array:
    pieces_by_text = [pa.array(splitter(text.as_py()), pa.binary()) for text in texts]
    pieces = (
        pa.chunked_array(pieces_by_text, pa.binary())
        .combine_chunks()
        .dictionary_encode()
    )
    distinct_pieces = PackedByteStrings.of(pieces.dictionary)
    ids = encoder.ids(distinct_pieces, encoder.marks(distinct_pieces)).take(
        pieces.indices
    )
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.cumsum([0, *map(len, pieces_by_text)])), ids.values
    )


def _build_leaf_spans(encoder: BytePairEncoder, segments: pa.Array) -> pa.Array:
    data, offsets = PackedByteStrings.of(segments)
    marks = encoder.marks(
        PackedByteStrings(
            data, np.union1d(offsets, np.flatnonzero(data == ord(_PIECE_SEPARATOR)))
        )
    )
    return _to_span_array(data, marks, offsets)


def _merge_child_spans(encoder: BytePairEncoder, families: pa.Array) -> pa.Array:
    """Reduce each list of sibling spans in `families` to one span by repeatedly merging adjacent pairs."""
    (data, offsets), (marks, _) = map(
        PackedByteStrings.of, families.flatten().flatten()
    )
    group_offsets = np.cumsum([0, *families.value_lengths().to_numpy()])
    width = 1
    group_idx, child_idx = expand_ranges(group_offsets[:-1], group_offsets[1:])
    while (
        merge_mask := (child_idx - group_offsets[group_idx]) % (2 * width) == width
    ).any():
        mids = child_idx[merge_mask]
        stops = np.minimum(child_idx + width, group_offsets[group_idx + 1])[merge_mask]
        marks = encoder.joined(
            data, marks, offsets[mids - width], offsets[mids], offsets[stops]
        )
        width = 2 * width
    return _to_span_array(data, marks, offsets[group_offsets])


def _spans_to_token_ids(encoder: BytePairEncoder, texts: pa.Array) -> pa.Array:
    (data, offsets), (marks, _) = map(PackedByteStrings.of, texts.flatten())
    is_content = data != ord(_PIECE_SEPARATOR)
    piece_offsets = np.flatnonzero(np.append(~is_content, True))
    ids = encoder.ids(
        PackedByteStrings(
            data[is_content], piece_offsets - np.arange(len(piece_offsets))
        ),
        marks[is_content],
    )
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(piece_offsets, offsets)), ids.values
    )


def _to_span_array(
    data: np.ndarray, marks: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.StructArray.from_arrays(
        [PackedByteStrings(values, offsets).as_arrow() for values in (data, marks)],
        ["data", "marks"],
    )


def _build_decode_reduction(ranks: Broadcast, segment: int) -> _TreeReduction:
    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(ranks.value.keys(), pa.binary())
        vocab_ids = pa.array(ranks.value.values(), pa.int32())
        for ids in batches:
            token_bytes = tokens.take(pc.index_in(ids.flatten(), vocab_ids))
            offsets = np.cumsum(
                [0, *ids.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
            )
            yield pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
            )

    def split_segments(ids: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(ids), F.lit(1)), F.lit(segment))
        return F.transform(starts, lambda start: F.slice(ids, start, segment))

    def concat_children(children: Column) -> Column:
        return F.aggregate(
            children, F.lit(b""), lambda acc, child: F.concat(acc, child)
        )

    return _TreeReduction(
        alone=decode_ids,
        segments=split_segments,
        leaf=decode_ids,
        parent=concat_children,
        root=lambda x: x,
    )
