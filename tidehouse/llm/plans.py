"""Entry points that run each operator on a directory of Parquet tables, taking ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Each plan returns a report in which digests replace large outputs.
Plans that train a model hold out documents by a hash of their id, so the report can be used for evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    substring_index,
)

from tidehouse.llm.decontamination import find_contamination
from tidehouse.llm.language_id import LanguageIdentifier
from tidehouse.llm.near_duplicates import NearDuplicateDetector
from tidehouse.llm.ngram_model import score_documents
from tidehouse.llm.packing import SequencePacker
from tidehouse.llm.quality_classifier import QualityClassifier
from tidehouse.llm.quality_rules import QualityRules
from tidehouse.llm.statistics import with_statistics
from tidehouse.llm.suffix_dedup import remove_repeats
from tidehouse.llm.tasks import store
from tidehouse.llm.tokenizing import tokenize_into_pieces
from tidehouse.llm.toxicity import ToxicityScorer
from tidehouse.llm.warc import WarcWriter, build_capture_index, read_warc
from tidehouse.warehouse.folders import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return a column that is true where ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes covered by 50-byte substrings of earlier documents, and a digest of the rest."""
    deduped = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_length=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, its prediction at a 0.3 threshold, and similar examples."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(4, 2), "text"
    )
    scorer = ToxicityScorer.fit(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out(4, 2))
    )
    return scorer.score(docs).select(
        "doc_id", "held_out", "score", _prediction_column(0.3), "evidence"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under an interpolated trigram model and a unigram baseline."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), train_on=~held_out(5, 1), order=3
    )
    return scores.select(
        "doc_id",
        held_out(5, 1),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's record metadata."""
    archive_dir = create_scratch_folder(spark).path
    WarcWriter(min_revisit_bytes=0).write(
        read_table(spark, data_dir, "pages"), archive_dir
    )
    return build_capture_index(read_warc(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's most likely language and its probability."""
    docs = read_table(spark, data_dir, "documents")
    return (
        train_language_identifier(docs)
        .predict(docs)
        .select("doc_id", held_out(4, 2), "lang_pred", "score")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component and whether it is kept as the representative."""
    return NearDuplicateDetector(shingle_words=5, percent=75).groups(
        read_table(spark, data_dir, "documents")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the training sequences, with a checksum of its token ids."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base statistics and whether it passes the base rules and its group's outlier bounds."""
    evaluated = QualityRules().judge(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and a digest of the matched ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and its prediction at a 0.5 threshold."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(3, 1), "text"
    )
    doc_stats = store(with_statistics(docs).drop("text"))
    examples = doc_stats.filter("NOT held_out").join(
        _read_labels(spark, data_dir, "quality"), "doc_id"
    )
    classifier = QualityClassifier.fit(examples)
    return classifier.score(doc_stats).select(
        "doc_id", "held_out", "score", _prediction_column(0.5)
    )


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on three of the four document folds."""
    return LanguageIdentifier.fit(docs.filter(~held_out(4, 2)))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return SequencePacker(SEQUENCE_TOKENS).place(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one ``label`` per labelled ``doc_id``, resolving conflicting labels to 1."""
    labels = read_table(spark, data_dir, "labels").filter(col(label_col).isNotNull())
    return labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))


def _prediction_column(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
