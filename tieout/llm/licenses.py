"""License notice detection using n-gram matching and diagonal voting.

Word trigrams from the corpus are joined to template trigrams on their hash. Each match votes for a diagonal, the
offset at which the template would start in the text. Neighbouring diagonals are merged to allow for inserted and
deleted words, and each merged span is verified by its word-level edit distance from the template.

A diagonal that matches every trigram of its template is an exact match. Only documents with enough votes for a fuzzy
match are tokenised again to compute the edit distance. A Bloom filter selects those documents during the scan, which
avoids shuffling the remaining texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tieout.llm.bloom import build_filter, may_contain_column
from tieout.llm.diagonals import merge_diagonals
from tieout.llm.license_templates import TEMPLATES, Template
from tieout.llm.rows import doc_key, text_or_empty
from tieout.llm.words import ascii_lower, word_ngrams, word_count, extract_words
from tieout.operators.frames import union_by_name
from tieout.scratch import materialize

# Matches runs of anything but ASCII punctuation, space and controls. Java tests listed characters much faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
NGRAM_SIZE = 3

# Encode each word as one character from the first private-use plane, so that `levenshtein` counts word edits.
FIRST_SYMBOL = 0xF0000
UNKNOWN_WORD_SYMBOL = "?"

# Broadcast threshold on the total template length. Larger template sets fall back to a shuffle join.
BROADCAST_CHARACTERS = 5_000_000


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per verified license span in each distinct document.

    The columns are doc_id, doc_key, `template` (index into `templates`), label, first_word, last_word (zero-based,
    inclusive) and similarity. Each occurrence of an exact phrase is a separate span, even if occurrences overlap.
    A fuzzy match must share a trigram with the template; its span is the shortest with the minimum edit distance.
    """
    templates_df = _template_table(docs.sparkSession, templates)
    template_ngrams = templates_df.select(
        "template", "edits", _explode_ngrams("place", "gram")
    )
    if sum(len(template.text) for template in templates) <= BROADCAST_CHARACTERS:
        template_ngrams = F.broadcast(template_ngrams)
        templates_df = F.broadcast(templates_df)
    doc_words = docs.select(
        doc_key(),
        extract_words(ascii_lower(text_or_empty()), WORD_PATTERN).alias("words"),
    )
    doc_ngrams = doc_words.select("doc_key", _explode_ngrams("position", "run"))
    # Join on the hash. Checking word equality with a range predicate keeps the words out of the join key.
    join_condition = (F.xxhash64("run") == F.xxhash64("gram")) & F.col("run").between(
        F.col("gram"), F.col("gram")
    )
    diagonals = (
        doc_ngrams.join(template_ngrams, join_condition)
        .groupBy(
            "doc_key", "template", "edits", F.expr("position - place").alias("diagonal")
        )
        .agg(F.size(F.collect_set("position")).alias("votes"))
    )
    passages = (
        merge_diagonals(diagonals, ["doc_key", "template"], drift=F.col("edits"))
        .groupBy("doc_key", "template", "edits", "passage")
        .agg(
            F.sum("votes").alias("all_votes"),
            F.max("votes").alias("best_votes"),
            F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("start"),
        )
    )
    return _verify_passages(passages.join(templates_df, ["template", "edits"]), docs)


def license_report(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per document with doc_id, n_words, ordered `spans`, sorted distinct `labels` and `score`.

    The score is the highest span similarity, or 0 if the document has no spans.
    """
    span = F.struct("first_word", "last_word", "template", "label", "similarity")
    matches = (
        find_licenses(docs, templates)
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    word_counts = docs.select(
        doc_key(), word_count(text_or_empty(), WORD_PATTERN).alias("n_words")
    )
    report = word_counts.join(matches, "doc_key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    score = F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score")
    return report.select(
        "doc_key.doc_id",
        "n_words",
        "spans",
        distinct_labels(F.col("spans")).alias("labels"),
        score,
    )


def distinct_labels(spans: Column) -> Column:
    """Return the sorted distinct labels of an array of spans."""
    return F.sort_array(F.array_distinct(spans["label"]))


def _explode_ngrams(position_col: str, ngram_col: str) -> Column:
    return F.posexplode(word_ngrams(F.col("words"), NGRAM_SIZE)).alias(
        position_col, ngram_col
    )


def _template_table(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Build a DataFrame of each template's words, encoded text (`wording`) and maximum edit distance (`edits`)."""
    rows = []
    for template_id, template in enumerate(templates):
        words = _split(template.text)
        if len(words) < NGRAM_SIZE:
            raise ValueError(
                f"a template needs at least {NGRAM_SIZE} words, got {template.text!r}"
            )
        symbols = {
            word: chr(FIRST_SYMBOL + code)
            for code, word in enumerate(dict.fromkeys(words))
        }
        encoded, *required = (
            "".join(map(symbols.get, _split(text)))
            for text in (template.text, *template.required)
        )
        max_edits = math.floor(round(len(words) * (1 - template.min_similarity), 9))
        rows.append((template_id, template.label, words, encoded, required, max_edits))
    schema = StructType.fromDDL(
        "template int, label string, words array<string>, wording string, required array<string>, edits int"
    )
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, to_arrow_type(schema))), schema
    )


def _split(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _verify_passages(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """Return spans that match exactly or within the edit limit. Each edit removes at most `NGRAM_SIZE` votes."""
    length = F.length("wording")
    start = F.col("start").cast("long")
    max_votes = length - (NGRAM_SIZE - 1)
    candidates = materialize(
        passages.where(F.col("all_votes") >= max_votes - NGRAM_SIZE * F.col("edits"))
    )
    is_exact = F.col("best_votes") == max_votes
    exact = candidates.where(is_exact).withColumn(
        "span", _span(F.lit(0), length, start)
    )
    fuzzy = _with_context(candidates.where(~is_exact & (F.col("edits") > 0)), docs)
    cols = ["doc_key", "template", "label", "wording", "edits"]
    spans = union_by_name(
        exact.select(*cols, "span"),
        fuzzy.select(*cols, F.explode(_closest_span()).alias("span")),
    )
    return spans.where("span.distance <= edits").select(
        "doc_key.doc_id",
        "doc_key",
        "template",
        "label",
        "span.first_word",
        F.expr("span.first_word + span.size - 1").alias("last_word"),
        (1 - F.col("span.distance") / length).alias("similarity"),
    )


def _span(distance: Column, size: Column, first_word: Column) -> Column:
    return F.struct(
        distance.alias("distance"), size.alias("size"), first_word.alias("first_word")
    )


def _with_context(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each passage's encoded context window (`spelled`) and its starting word index (`offset`).

    The window covers every word that a match on the passage's highest-voted diagonal could include.
    """

    def encode_word(word: Column) -> Column:
        position = F.array_position("words", word).cast("int")
        return F.when(position > 0, F.substring("wording", position, 1)).otherwise(
            UNKNOWN_WORD_SYMBOL
        )

    start, max_edits = F.col("start"), F.col("edits")
    offset = F.greatest(start - max_edits, F.lit(0))
    end = start + F.length("wording") + max_edits
    passage_struct = F.struct(
        "*", offset.alias("offset"), (end - offset).alias("reach")
    )
    by_doc = materialize(
        passages.groupBy("doc_key").agg(
            F.collect_list(passage_struct).alias("passages")
        )
    )
    texts = _prefilter_docs(docs, by_doc).join(by_doc, "doc_key")
    doc_words = texts.select(
        "passages",
        extract_words(ascii_lower(text_or_empty()), WORD_PATTERN).alias("text"),
    )
    contexts = F.transform(
        "passages",
        lambda p: p.withField("near", F.slice("text", p["offset"] + 1, p["reach"])),
    )
    encoded = doc_words.select(F.inline(contexts)).withColumn(
        "spelled", F.array_join(F.transform("near", encode_word), "")
    )
    return encoded.drop("words", "near").distinct()


def _prefilter_docs(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `doc_key` and `text` for documents in `candidates`, plus rare Bloom filter false positives."""
    texts = docs.select(doc_key(), "text")
    key_hash = F.xxhash64("doc_key")
    if candidates.isEmpty():
        return texts.limit(0)
    return texts.where(
        may_contain_column(
            build_filter(candidates.select(key_hash.alias("hash")), "hash"), key_hash
        )
    )


def _closest_span() -> Column:
    """Find the span of `spelled` closest to the template among those containing all required phrases.

    Returns a single-element array, or an empty array if no span qualifies.
    """
    size = F.length("spelled")
    margin = 2 * F.col("edits")

    def find_template_word_positions(first: Column, last: Column) -> Column:
        return F.filter(
            F.sequence(first, last),
            lambda pos: F.substring("spelled", pos, 1) != UNKNOWN_WORD_SYMBOL,
        )

    def score_span(first: Column, last: Column) -> Column:
        candidate = F.substring("spelled", first, last - first + 1)
        span = _span(
            F.levenshtein(candidate, "wording"),
            F.length(candidate),
            (F.col("offset") + first - 1).cast("long"),
        )
        has_valid_length = F.abs(last - first + 1 - F.length("wording")) <= F.col(
            "edits"
        )
        return F.when(
            has_valid_length
            & F.forall("required", lambda phrase: F.contains(candidate, phrase)),
            span,
        )

    starts = find_template_word_positions(F.lit(1), F.least(margin + 1, size))
    ends = find_template_word_positions(F.greatest(size - margin, F.lit(1)), size)
    spans = F.flatten(
        F.transform(
            starts,
            lambda first: F.transform(ends, lambda last: score_span(first, last)),
        )
    )
    return F.array_compact(F.array(F.array_min(spans)))
