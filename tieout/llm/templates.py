"""Build sliding windows over templated text, where numbers, names and units are replaced by typed placeholders."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tieout.arrays import matrix_to_lists
from tieout.llm.bloom import may_contain
from tieout.llm.words import (
    WordChunk,
    hash_strings,
    limit_arrow_batch_size,
    iter_word_chunks,
    rolling_hashes,
    extract_words,
)

# Scripts without spaces between words: Thai and Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"

# A run of letters, or a single letter of an unspaced script. The ASCII branch is only a fast path.
WORD_PATTERN = rf"(?:[a-zA-Z]++|(?=[^\x00-\x7F])[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]++)++|\p{{L}}\p{{M}}*+"

# A word, a number with its separators, or a unit symbol. Other punctuation is ignored.
TOKEN_PATTERN = WORD_PATTERN + r"|\p{Nd}+(?:[.,]\p{Nd}+){0,8}|[\p{Sc}%°]"

# A token keeps its trailing space or hyphen only if a word or number follows directly, so runs end at punctuation.
JOINERS = " -"
TOKEN_WITH_JOINER_PATTERN = rf"(?:{TOKEN_PATTERN})(?:[{JOINERS}](?=[\p{{L}}\p{{Nd}}]))?"

# Token kinds. Pronouns get a placeholder because they change when names are substituted.
PLAIN, NUMBER, NAME, UNIT, PRONOUN = range(5)
PLACEHOLDERS = ("", "<number>", "<name>", "<unit>", "<pronoun>")

# A window with fewer plain words would match any numeric table, so it is compared by its literal values instead.
MIN_PLAIN_WORDS = 2

# English words for numbers and for units of length, mass, volume, time, money, temperature and ratio.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    degree degrees celsius fahrenheit percent
""".split()
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

# English words that are capitalised at the start of a sentence and should not be classified as names.
SENTENCE_OPENERS = """
    the an this that these those there it we you if when while after before then so and but or in on at for from to
    of with by each every all some how what which who why where is are was were do does did can find calculate given
""".split()


def tokens_of(text: Column) -> Column:
    """Tokenize the text, preserving case and trailing joiners."""
    return extract_words(text, TOKEN_WITH_JOINER_PATTERN)


def build_template_windows(
    texts: DataFrame, widths: Sequence[int], *, wanted: Broadcast | None = None
) -> DataFrame:
    """Return one row per sliding window over `tokens` for each of the `widths`, passing other columns through.

    Each text is processed in two modes: token by token, and `joined`, where consecutive names or consecutive numbers
    are merged into one token. A name is a capitalised word. The first mode also emits each window with names treated
    as plain words, for case-insensitive matching.

    Each row has the template hash (`window`), the window's `position` and the text's `length` in that mode, the index
    of its `first_token` in the text, and the lowercased `values` and the `kinds` of its tokens. If `wanted` is given,
    only windows that pass this broadcast Bloom filter are returned.
    """
    limit_arrow_batch_size(texts.sparkSession)
    passthrough_fields = [field for field in texts.schema if field.name != "tokens"]
    window_schema = StructType.fromDDL(
        "window long, joined boolean, position long, length int, first_token long, "
        "values array<string>, kinds array<tinyint>"
    )
    schema = StructType(passthrough_fields + window_schema.fields)

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("tokens")
            for chunk in iter_word_chunks(batch["tokens"]):
                for row_indices, *columns in _windows(chunk, widths, wanted):
                    yield pa.RecordBatch.from_arrays(
                        [*passthrough.take(row_indices).columns, *columns], schema.names
                    )

    return texts.mapInArrow(generate_windows, schema)


def _classify_tokens(tokens: pa.Array, values: pa.Array) -> np.ndarray:
    def is_in(words: Sequence[str]) -> pa.Array:
        return pc.is_in(values, pa.array(words, values.type))

    is_capitalised = pc.and_not(pc.utf8_is_title(tokens), pc.utf8_is_upper(tokens))
    masks_by_kind = {
        NUMBER: pc.or_(
            pc.match_substring_regex(values, r"^\p{Nd}"), is_in(NUMBER_WORDS)
        ),
        UNIT: pc.or_(
            pc.match_substring_regex(values, r"^[\p{Sc}%°]"), is_in(UNIT_WORDS)
        ),
        PRONOUN: is_in(PRONOUNS),
        NAME: pc.and_not(is_capitalised, is_in(SENTENCE_OPENERS)),
    }
    conditions = [
        mask.to_numpy(zero_copy_only=False) for mask in masks_by_kind.values()
    ]
    return np.select(conditions, list(masks_by_kind), PLAIN).astype(np.int8)


def _template_hashes(
    token_hashes: np.ndarray,
    is_plain: np.ndarray,
    fallback_hashes: np.ndarray,
    width: int,
) -> np.ndarray:
    plain_prefix_sums = np.append(0, np.cumsum(is_plain))
    has_enough_plain_words = (
        plain_prefix_sums[width:] - plain_prefix_sums[:-width] >= MIN_PLAIN_WORDS
    )
    return np.where(
        has_enough_plain_words, rolling_hashes(token_hashes, width), fallback_hashes
    )


def _windows(
    chunk: WordChunk, widths: Sequence[int], wanted: Broadcast | None
) -> Iterator[tuple]:
    if not len(chunk.codes):
        return
    tokens = pc.utf8_rtrim(chunk.vocabulary, JOINERS)
    values = pc.utf8_lower(tokens)
    kinds = _classify_tokens(tokens, values)[chunk.codes]
    literal_hashes = hash_strings(values.to_numpy(zero_copy_only=False))[chunk.codes]
    is_plain, is_name = kinds == PLAIN, kinds == NAME
    masked_hashes = np.where(
        is_plain, literal_hashes, hash_strings(PLACEHOLDERS)[kinds]
    )

    # The last token of a text has no joiner, so runs never cross text boundaries.
    has_joiner = pc.not_equal(tokens, chunk.vocabulary).to_numpy(zero_copy_only=False)[
        chunk.codes
    ]
    continues_run = (has_joiner & (is_name | (kinds == NUMBER)))[:-1] & (
        kinds[:-1] == kinds[1:]
    )
    run_bounds = np.flatnonzero(np.concatenate([[True], ~continues_run, [True]]))
    run_starts = run_bounds[:-1]
    token_bounds = np.arange(len(kinds) + 1)
    text_bounds = np.append(0, np.cumsum(chunk.lengths))

    def build_columns(
        hashes: np.ndarray,
        width: int,
        joined: bool,
        candidates: np.ndarray | None = None,
    ) -> tuple:
        bounds = run_bounds if joined else token_bounds
        starts = np.arange(len(hashes)) if candidates is None else candidates
        if wanted:
            starts = starts[
                may_contain(
                    wanted.value, hashes if candidates is None else hashes[candidates]
                )
            ]
        starts = starts[
            chunk.owners[bounds[starts]] == chunk.owners[bounds[starts + width - 1]]
        ]
        text_indices = chunk.owners[bounds[starts]]
        positions = starts[:, None] + np.arange(width)
        kind_lists = matrix_to_lists(kinds[bounds[positions]])
        window_values = _spelled(
            values,
            chunk.codes,
            bounds[positions.ravel()],
            bounds[positions.ravel() + 1],
        )
        text_starts = np.searchsorted(bounds, text_bounds)
        return (
            text_indices + chunk.rows.start,
            hashes[starts].view(np.int64),
            np.full(len(starts), joined),
            starts - text_starts[text_indices],
            np.diff(text_starts)[text_indices].astype(np.int32),
            bounds[starts] - text_bounds[text_indices],
            pa.ListArray.from_arrays(kind_lists.offsets, window_values),
            kind_lists,
        )

    for width in widths:
        fallback_hashes = rolling_hashes(literal_hashes, width)
        window_hashes = _template_hashes(
            masked_hashes, is_plain, fallback_hashes, width
        )
        caseless_hashes = _template_hashes(
            np.where(is_name, literal_hashes, masked_hashes),
            is_plain | is_name,
            fallback_hashes,
            width,
        )
        yield build_columns(window_hashes, width, False)
        yield build_columns(
            caseless_hashes,
            width,
            False,
            candidates=np.flatnonzero(caseless_hashes != window_hashes),
        )
        fallback_hashes = rolling_hashes(
            _hash_token_spans(literal_hashes, run_bounds), width
        )
        # Invert the hashes so that joined windows do not match token-by-token windows.
        yield build_columns(
            ~_template_hashes(
                masked_hashes[run_starts], is_plain[run_starts], fallback_hashes, width
            ),
            width,
            True,
        )


def _hash_token_spans(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each token span between consecutive `bounds`."""
    positions = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    return np.add.reduceat(hashes * (2 * positions + 1).astype(np.uint64), bounds[:-1])


def _spelled(
    values: pa.Array, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join the token values in each [start, end) span with spaces."""
    offsets = np.append(0, np.cumsum(ends - starts))
    token_indices = np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], ends - starts
    )
    spans = pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.take(codes[token_indices])
    )
    return pc.binary_join(spans, pa.scalar(" ", values.type))
