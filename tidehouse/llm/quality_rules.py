"""Quality rules with adaptive thresholds per language and source.

Typical word length and punctuation ratio vary across languages and sites. Each metric is therefore summarized
in a quantile sketch per language and source, and a document fails if it lies far outside its group's
interquartile range (IQR). Unlike a fixed percentile cutoff, these bounds drop nothing from a group without outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from tidehouse.llm.quantile_sketch import QuantileSketches
from tidehouse.llm.statistics import smoothed_ratio, with_statistics
from tidehouse.llm.tasks import store, storing
from tidehouse.operators.skew import Lookup


@dataclass(frozen=True)
class QualityMetric:
    """The ratio of two statistics, evaluated on a log scale.

    ``floor`` is added to the ratio so that much smaller differences are negligible. ``damping`` smooths the
    ratio for short texts. Only high values count as outliers unless ``two_sided`` is set.
    """

    name: str
    part: str
    whole: str
    floor: float
    damping: int = 1
    two_sided: bool = False

    def value(self) -> Column:
        """Return the expression that computes this metric from the statistics columns."""
        return smoothed_ratio(self.part, self.whole, self.damping) + self.floor


QUALITY_METRICS = (
    QualityMetric("word_length", "word_chars", "n_words", floor=1, two_sided=True),
    QualityMetric("symbols", "n_symbols", "n_words", floor=0.1, damping=10),
    QualityMetric("punctuation", "n_punctuation", "word_chars", floor=0.03, damping=50),
    QualityMetric("capitals", "n_capitals", "word_chars", floor=0.1, damping=50),
    QualityMetric("digits", "n_digits", "word_chars", floor=0.15, damping=50),
    QualityMetric("top_word", "n_top_word", "n_words", floor=0.1, damping=10),
    QualityMetric("duplicate_lines", "n_dup_lines", "n_lines", floor=0.25, damping=5),
)


@dataclass(frozen=True)
class QualityRules:
    """Global base rules plus per-metric outlier bounds (Tukey fences) learned from the corpus.

    Each bound lies ``reach`` times the log-scale IQR beyond its quartile, with the ratio between the quartiles
    clamped to at least ``min_spread``. A source with fewer than ``min_documents`` in a language falls back to
    the language's bounds, and a language below that threshold falls back to the corpus-wide bounds.
    """

    measures: tuple[QualityMetric, ...] = QUALITY_METRICS
    reach: float = 3.0
    min_spread: float = 1.3
    min_documents: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``source``, the text statistics and the rule results for each row.

        ``base_failed`` flags too few words or too many repeated words, ``outliers`` lists the out-of-bounds
        metrics, and ``kept`` is true if both checks pass. Null or empty text fails the base rules.
        A null language or source forms its own group. Duplicate rows are counted and evaluated individually.
        Other columns are ignored.
        """
        stats_df = store(
            with_statistics(docs.select("doc_id", "lang", "source", "text")).drop(
                "text"
            )
        )
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        flagged_df = stats_df.withColumn(
            "base_failed", (col("n_words") < self.min_words) | too_repetitive
        )

        bounds = self.fences(flagged_df.filter(~col("base_failed")))
        bounds_by_metric = map_from_entries(
            collect_list(struct("measure", struct("low", "high")))
        )
        group_key = struct("lang", "source").alias("group")
        bounds = Lookup(
            bounds.groupBy(group_key).agg(bounds_by_metric.alias("fences")), "group"
        )
        joined_df = bounds.attach(
            flagged_df.select("*", group_key), spread_by=["doc_id"]
        )

        outliers = array_compact(
            array(*(when(_is_outlier(metric), metric.name) for metric in self.measures))
        )
        result_df = joined_df.select(*flagged_df.columns, outliers.alias("outliers"))
        return result_df.withColumn(
            "kept", ~col("base_failed") & (size("outliers") == 0)
        )

    def fences(self, stats_df: DataFrame) -> DataFrame:
        """Compute ``low`` and ``high`` bounds per ``lang``, ``source`` and ``measure`` from text statistics."""
        metric_structs = [
            struct(lit(m.name).alias("measure"), m.value().alias("value"))
            for m in self.measures
        ]
        # Wrap the language in a struct to make the join key null-safe.
        values_df = stats_df.select(
            struct("lang").alias("language"), "source", inline(array(*metric_structs))
        )
        with storing(stats_df.sparkSession) as materialize:
            keys = ["measure", "language", "source"]
            by_source = QuantileSketches(
                materialize(QuantileSketches.of(values_df, keys, "value").bins), keys
            )
            joined_df = (
                _quartiles(by_source, "own", self.min_documents)
                .join(
                    _quartiles(
                        by_source.merged(keys[:2]), "of_language", self.min_documents
                    ),
                    keys[:2],
                )
                .join(_quartiles(by_source.merged(keys[:1]), "of_corpus", 0), keys[:1])
            )
            quartiles = coalesce("own", "of_language", "of_corpus")
            margin = F.pow(
                greatest(quartiles["upper"] / quartiles["lower"], lit(self.min_spread)),
                self.reach,
            )
            low = quartiles["lower"] / margin
            high = quartiles["upper"] * margin
            return store(
                joined_df.select(
                    "language.lang",
                    "source",
                    "measure",
                    low.alias("low"),
                    high.alias("high"),
                )
            )


def _quartiles(
    sketches: QuantileSketches, output_col: str, min_count: int
) -> DataFrame:
    quartiles = when(col("count") >= min_count, struct("lower", "upper"))
    return sketches.quantiles({"lower": 0.25, "upper": 0.75}).select(
        *sketches.keys, quartiles.alias(output_col)
    )


def _is_outlier(metric: QualityMetric) -> Column:
    bounds = try_element_at("fences", lit(metric.name))
    return (metric.value() > bounds["high"]) | (
        metric.value() < bounds["low"]
    ) & metric.two_sided
