"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Null and
empty texts are filtered out in the first stage. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, octet_length, size, struct, when

from tidehouse.llm import plans
from tidehouse.llm.decontamination import remove_contaminated
from tidehouse.llm.near_duplicates import NearDuplicateDetector
from tidehouse.llm.suffix_dedup import remove_repeats
from tidehouse.llm.tasks import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return plans.train_language_identifier(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group and deduplicate identical rows."""
    return NearDuplicateDetector(shingle_words=5, percent=75).remove(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, respecting character boundaries.

    ``n_chars`` is recomputed for modified documents, and any that become empty are dropped. Documents with no
    duplicate spans pass through unchanged, even if their text is null.
    """
    metadata = struct("*").alias("rest")
    input_df = docs.select("doc_id", "text", metadata, isnull("text").alias("is_null"))
    input_df = input_df.withColumn("rest", col("rest").dropFields("text"))
    deduped_df = remove_repeats(input_df, min_length=50, whole_characters=True)
    is_modified = size("spans") > 0
    text = when(~col("is_null"), col("kept_bytes").cast("string"))
    updates = {
        "text": text,
        "n_chars": when(is_modified, length(text)).otherwise(col("rest.n_chars")),
    }
    retained_df = deduped_df.filter(~is_modified | (octet_length("kept_bytes") > 0))
    return retained_df.select(
        *(updates.get(name, col("rest")[name]).alias(name) for name in docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from the benchmark, or an entire item shorter than ten words."""
    return remove_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece to a training sequence and offset."""
    return plans.build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
