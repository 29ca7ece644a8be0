"""Language identification using word frequencies with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is scored
by the mean log frequency of its known character n-grams, at the highest order with a match. A known feature missing
from a language gets a fixed low frequency. The prediction is the language with the highest total score for the text.

Small models are broadcast so that texts are scored without a shuffle. Larger models are joined to the words.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.arrays import expand_ranges
from tieout.llm.rows import pack_rows, unpack_rows, text_or_empty
from tieout.llm.words import (
    WordChunk,
    hash_strings,
    limit_arrow_batch_size,
    iter_word_chunks,
    rolling_hashes,
    same_owner_mask,
    extract_words,
)
from tieout.operators.frames import union_by_name
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize, inline_or_materialize, release

UNDETERMINED = "und"

# Letters and combining marks. Long runs, as in scripts without spaces, are split into words of up to 40 characters.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,39}"

# Sentinel `order` for whole words. A character n-gram's order is its length.
WHOLE_WORD_ORDER = 0

# Fallback frequency for a feature that is missing from a language's model.
UNSEEN_FREQUENCY = 1e-7

# Maximum number of scores (words x languages) that a task computes at a time.
SCORES_PER_CHUNK = 2_000_000


def train_language_model(
    docs: DataFrame, longest_gram: int = 4, rows_per_language: int = 5000
) -> DataFrame:
    """Count words and n-grams in texts labelled with `lang`, and return (lang, order, feature, frequency).

    Languages with more than `rows_per_language` labelled rows are downsampled to about that many by hashing id and
    text. This bounds the model size, since every word and n-gram in the training sample is retained. Frequencies
    are normalized per language and order, with a floor of `UNSEEN_FREQUENCY`.
    """
    if min(rows_per_language, longest_gram) < 1:
        raise ValueError("rows_per_language and longest_gram must be positive")
    labelled = docs.select(F.col("lang").cast("string"), "doc_id", "text").filter(
        F.col("lang") != UNDETERMINED
    )
    with_counts = join_lookup(
        labelled, inline_or_materialize(labelled.groupBy("lang").count()), ["lang"]
    )
    sample = with_counts.filter(
        F.pmod(F.xxhash64("doc_id", "text"), "count") < rows_per_language
    )
    words = sample.select("lang", F.explode(_words()).alias("feature"))
    word_counts = materialize(
        words.groupBy("lang", F.lit(WHOLE_WORD_ORDER).alias("order"), "feature").count()
    )
    ngram_counts = materialize(
        word_counts.selectExpr("lang", "count", "concat(' ', feature, ' ') AS padded")
        .selectExpr(
            "*", f"explode(sequence(1, least({longest_gram}, length(padded)))) AS order"
        )
        .selectExpr("*", "explode(sequence(1, length(padded) - order + 1)) AS start")
        .groupBy(
            "lang", "order", F.expr("substring(padded, start, order)").alias("feature")
        )
        .agg(F.sum("count").alias("count"))
    )
    counts = union_by_name(word_counts, ngram_counts).filter(F.col("feature") != " ")
    totals = materialize(
        counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    frequency = F.greatest(
        F.col("count") / F.col("total"), F.lit(UNSEEN_FREQUENCY)
    ).alias("frequency")
    model = materialize(
        join_lookup(counts, totals, ["lang", "order"]).select(
            "lang", "order", "feature", frequency
        )
    )
    release(word_counts, ngram_counts, totals)
    return model


def identify_languages(
    docs: DataFrame, model: DataFrame, max_broadcast_rows: int = 5_000_000
) -> DataFrame:
    """Add the predicted language `lang_pred` and its confidence `score` from 0 to 1, based only on `text`.

    Texts with no letters get `und` and score 0, as do all texts if the model is empty. Ties go to the first language
    in code point order, and a text in an unknown script scores 1 / number of languages. Models with up to
    `max_broadcast_rows` rows are broadcast, at 16 bytes per row. Larger models use joins and give the same results.
    """
    if model.count() > max_broadcast_rows:
        return unpack_rows(_predict_with_joins(docs, model), "lang_pred", "score")
    limit_arrow_batch_size(docs.sparkSession)
    predictions = pack_rows(docs, _build_predictor(model)(_words()).alias("prediction"))
    return unpack_rows(predictions.select("row", "prediction.*"), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: DataFrame,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    relabel: bool = False,
) -> DataFrame:
    """Return rows whose predicted language is in `languages` (default: any known) with a score above `min_score`.

    Rows are unchanged unless `relabel` is set, which overwrites `lang`, including nulls, with the prediction.
    An empty model cannot distinguish languages, so it only filters out texts with no letters.
    """
    if model.isEmpty():
        return docs.filter(text_or_empty().rlike(WORD_PATTERN))
    scored = identify_languages(pack_rows(docs, F.col("text")), model).filter(
        F.col("score") > min_score
    )
    if relabel:
        scored = scored.withColumn(
            "row", F.col("row").withField("lang", F.col("lang_pred"))
        )
    return unpack_rows(
        scored
        if languages is None
        else scored.filter(F.col("lang_pred").isin(*languages))
    )


def _words() -> Column:
    return extract_words(F.lower(text_or_empty()), WORD_PATTERN)


def _predict_with_joins(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Return packed rows with `lang_pred` and `score`. Joins on a full-row hash to avoid skew from duplicate texts."""
    n_languages, default_lang, max_order = model.agg(
        F.count_distinct("lang"), F.min("lang"), F.max("order")
    ).first()
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest")
    texts = docs.select(digest, "text").distinct()
    counts = materialize(
        texts.select("digest", F.explode(_words()).alias("word"))
        .groupBy("digest", "word")
        .count()
    )
    ranked = (
        join_lookup(
            counts,
            _compute_gains_with_joins(
                counts.select("word").distinct(), model, max_order
            ),
            ["word"],
        )
        .groupBy("digest", "lang")
        .agg(F.round(-F.sum(F.col("count") * F.col("gain")), 9).alias("loss"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("loss", "lang"))).alias("ranked"))
    )
    packed = pack_rows(docs, digest, F.size(_words()).alias("words")).join(
        ranked, "digest", "left"
    )
    losses = F.coalesce("ranked.loss", F.array())
    losses = F.concat(losses, F.array_repeat(F.lit(0.0), n_languages - F.size(losses)))
    odds = F.aggregate(
        losses,
        F.lit(0.0),
        lambda acc, loss: acc + F.exp((losses[0] - loss) / F.sqrt("words")),
    )
    has_words = F.col("words") > 0
    best_lang = F.coalesce(F.col("ranked.lang")[0], F.lit(default_lang))
    return packed.select(
        "row",
        F.when(has_words, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_words, 1 / odds).otherwise(0.0).alias("score"),
    )


def _compute_gains_with_joins(
    words: DataFrame, model: DataFrame, max_order: int
) -> DataFrame:
    """Return (word, lang, gain) for the distinct `words`, backing off to shorter n-grams for unmatched words."""
    gains = model.withColumn(
        "gain", F.log(F.col("frequency") / UNSEEN_FREQUENCY).cast("float")
    )
    unmatched, scored = words, []
    for order in (WHOLE_WORD_ORDER, *range(max_order, 0, -1)):
        ngrams = F.regexp_extract_all(
            F.expr("concat(' ', word, ' ')"), F.lit(f"(?=(.{{{order}}}))."), 1
        )
        features = F.posexplode(
            F.array("word") if order == WHOLE_WORD_ORDER else ngrams
        ).alias("start", "feature")
        unmatched = materialize(unmatched)
        matches = join_lookup(
            unmatched.select("word", features),
            gains.filter(F.col("order") == order),
            ["feature"],
        )
        match_counts = matches.groupBy("word").agg(
            F.count_distinct("start").alias("features")
        )
        sums = (
            matches.groupBy("word", "lang")
            .agg(F.sum("gain").alias("gain"))
            .join(match_counts, "word")
        )
        scored.append(
            materialize(sums.selectExpr("word", "lang", "gain / features AS gain"))
        )
        unmatched = unmatched.join(scored[-1], "word", "anti")
    return union_by_name(*scored)


def _build_predictor(model: DataFrame):
    """Broadcast the model and return an Arrow UDF that maps word lists to a (lang_pred, score) struct."""
    broadcast_model = model.sparkSession.sparkContext.broadcast(
        vars(_Scorer.of(model.toArrow()))
    )

    def predict(word_lists: pa.Array) -> pa.Array:
        scorer = _Scorer(**broadcast_model.value)
        words_per_chunk = SCORES_PER_CHUNK // max(
            len(scorer.languages), scorer.longest_gram, 1
        )
        return pa.concat_arrays(
            [
                scorer.predict(chunk)
                for chunk in iter_word_chunks(word_lists, words_per_chunk)
            ]
        )

    # Mark the UDF nondeterministic so that the optimizer does not evaluate it a second time for a filter.
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()


@dataclass(frozen=True)
class _Scorer:
    """A model sorted by feature hash: feature `keys[i]` has the log frequency `gains[i]` in language `owners[i]`.

    Gains are log ratios relative to `UNSEEN_FREQUENCY`, so a missing entry contributes zero.
    """

    languages: list[str]
    longest_gram: int
    keys: np.ndarray
    owners: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, model: pa.Table) -> _Scorer:
        features = model["feature"].to_numpy()
        orders = model["order"].to_numpy()
        keys = hash_strings(features)
        max_order = int(orders.max(initial=0))
        for order in range(1, max_order + 1):
            keys[orders == order] = rolling_hashes(
                _code_points(features[orders == order]), order
            )[::order]
        languages = model["lang"].unique().sort()
        lang_ids = pc.index_in(model["lang"], languages).to_numpy()
        gains = np.log(model["frequency"].to_numpy() / UNSEEN_FREQUENCY).astype(
            np.float32
        )
        sort_idx = np.argsort(keys)
        return cls(
            languages.tolist(),
            max_order,
            keys[sort_idx],
            lang_ids[sort_idx].astype(np.int32),
            gains[sort_idx],
        )

    def predict(self, chunk: WordChunk) -> pa.StructArray:
        n_texts = len(chunk.lengths)
        lang_ids = np.full(n_texts, len(self.languages))
        scores = np.zeros(n_texts)
        if self.languages:
            has_words = chunk.lengths > 0
            word_gains = self._word_gains(
                chunk.vocabulary.to_numpy(zero_copy_only=False)
            )
            sums = np.array(
                [
                    np.bincount(chunk.owners, gains[chunk.codes], n_texts)[has_words]
                    for gains in word_gains
                ]
            )
            # Words are not independent, so scale the log odds to grow only with the square root of the word count.
            odds = np.exp((sums - sums.max(axis=0)) / np.sqrt(chunk.lengths[has_words]))
            lang_ids[has_words], scores[has_words] = sums.argmax(axis=0), 1 / odds.sum(
                axis=0
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _word_gains(self, words: np.ndarray) -> np.ndarray:
        """Return a (languages, words) gain matrix, backing off to shorter n-grams for unmatched words."""
        gains, has_match = self._mean_gains(
            hash_strings(words), np.arange(len(words)), len(words)
        )
        unmatched = np.flatnonzero(~has_match)
        for order in range(self.longest_gram, 0, -1):
            padded = [f" {word} " for word in words[unmatched]]
            word_ids = np.repeat(
                np.arange(len(padded)), np.fromiter(map(len, padded), int)
            )
            starts = np.flatnonzero(same_owner_mask(word_ids, order))
            ngram_hashes = rolling_hashes(_code_points(padded), order)[starts]
            gains[:, unmatched], has_match = self._mean_gains(
                ngram_hashes, word_ids[starts], len(padded)
            )
            unmatched = unmatched[~has_match]
        return gains

    def _mean_gains(
        self, features: np.ndarray, word_ids: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its known features, and a mask of words that have any."""
        unique_features, inverse = np.unique(features, return_inverse=True)
        starts, stops = (
            np.searchsorted(self.keys, unique_features, side)[inverse]
            for side in ("left", "right")
        )
        feature_idx, entry_idx = expand_ranges(starts, stops)
        flat_idx = (
            self.owners[entry_idx].astype(np.int64) * n_words + word_ids[feature_idx]
        )
        sums = np.bincount(
            flat_idx, self.gains[entry_idx], len(self.languages) * n_words
        ).reshape(len(self.languages), n_words)
        match_counts = np.bincount(word_ids[stops > starts], minlength=n_words)
        return sums / np.maximum(match_counts, 1), match_counts > 0


def _code_points(strings: Collection[str]) -> np.ndarray:
    return np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
