"""Queries that run each corpus operator on a full table from a data directory and summarize the result per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm import quality
from tieout.llm.clustering import cluster_vectors, quantize
from tieout.llm.decontamination import flag_contaminated
from tieout.llm.language import identify_languages, train_language_model
from tieout.llm.license_templates import BASE_PHRASES, TEMPLATES
from tieout.llm.licenses import distinct_labels, license_report
from tieout.llm.mixing import cyclic_weights, plan_mix
from tieout.llm.rows import text_or_empty
from tieout.llm.sharding import assign_shards, text_group_key, stored_bytes
from tieout.llm.simhash import find_near_duplicate_groups
from tieout.llm.spelling import count_words, group_variants, extract_word_occurrences
from tieout.llm.tokenization import Tokenizer, read_ranks
from tieout.llm.urls import ALLOW, BLOCK, classify_urls, create_rule_table
from tieout.llm.warc import read_pages, write_archive
from tieout.scratch import new_scratch_path
from tieout.sources.tables import read_table

SHARDS = 8
FOLDS = 5
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Shorter words are too often one edit from an unrelated word, and rarer ones are mostly noise.
MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (`taken`) for a corpus-sized mix with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails the base policy and whether it passes the standard one."""
    evaluated = quality.apply_policy(
        quality.build_quality_ledger(read_table(spark, data_dir, "documents")),
        quality.STANDARD,
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, (~quality.BASE.keeps()).alias("base_failed"), "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the `held_out` fold (20%) and documents with a null id."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to host reputation if none matches."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards, co-locating identical texts. The text column is not shuffled."""
    output_cols = ["doc_id", "size", "text_crc32"]
    checksum = F.crc32(text_or_empty().cast("binary"))
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", stored_bytes(), checksum, text_group_key()).toDF(
        *output_cols, "copy_of"
    )
    return assign_shards(
        doc_sizes, SHARDS, order=output_cols, size=F.col("size"), group=F.col("copy_of")
    ).selectExpr(
        *output_cols,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the index, and return payload sizes and digests."""
    archive_dir = new_scratch_path(spark, "warc")
    pages = read_pages(
        write_archive(read_table(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    return pages.selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, plus the match count and start positions of the three base phrases."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )
    return license_report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        F.concat_ws(",", distinct_labels(base_spans)).alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 16 clusters in three iterations, and return distances, inertias and centroid digests."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), dimensions=64, scale=64
    )
    assignments, centroids = cluster_vectors(vectors, clusters=16, rounds=3)
    global_window = Window.partitionBy()
    all_inertias_present = F.bool_and(F.col("inertia").isNotNull()).over(global_window)
    summary = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.when(all_inertias_present, F.try_sum("inertia").over(global_window)).alias(
            "inertia"
        ),
        _hash_numeric_array("centroid").alias("centroid_sha256"),
    )
    return assignments.join(F.broadcast(summary), "cluster").select(
        *assignments.columns, *summary.columns[1:]
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `common_spellings` on the words of all documents."""
    return common_spellings(
        extract_word_occurrences(
            read_table(spark, data_dir, "documents"), MIN_WORD_LENGTH
        )
    )


def common_spellings(occurrences: DataFrame) -> DataFrame:
    """Map each long, frequent `word` to a canonical spelling one edit away and at least five times as frequent."""
    return group_variants(
        count_words(occurrences, MIN_WORD_LENGTH, MIN_WORD_COUNT), dominance=5
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded bytes.

    The vocabulary is read from `RANKS_FILE` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
    """
    tokenizer = Tokenizer(
        spark,
        read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
        ),
    )
    encoded = tokenizer.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")
    return tokenizer.decode(encoded, size="n_bytes").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hash_numeric_array("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _hash_numeric_array(column: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(column).cast("array<string>")), 256)
