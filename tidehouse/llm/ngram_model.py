"""Document scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of each order.
The mixture weights depend on a *bucket*: the length of the longest context seen in training and its log2-binned count.

The weights are fitted by expectation-maximisation on leave-one-out counts, obtained by subtracting each training
document's counts from the corpus counts. Tokens are then aggregated into a histogram with one cell per combination
of bucket and log2-binned estimates, so fitting needs no further pass over the data.
The n-gram counts are never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidehouse.llm import arrays
from tidehouse.llm.shards import (
    SHARD_BYTES,
    KeyAggregation,
    Columns,
    Shard,
    ShardedCorpus,
    lookup_key_results,
)
from tidehouse.llm.tasks import store, storing
from tidehouse.llm.text import TextBatch
from tidehouse.session import union_all

MAX_ORDER = 5

_SCORE_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"
# Number of log2 bins used to discretise counts and estimates.
_LOG2_BUCKETS = 48
_START, _END = 1, 2
_TOKENS_PER_BYTE = 0.2


def score_documents(
    docs: DataFrame, train_on: Column, order: int = 3, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Train a model on the documents where ``train_on`` is true, then score all documents.

    Tokens are whitespace-separated, ASCII-lowercased words, followed by one end token. Each output row has
    ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the model's
    log10 probability ``score``, and the ``base_score`` of a unigram baseline with add-0.5 smoothing.
    All out-of-vocabulary words share one probability. N-grams are identified by 63-bit fingerprints.

    A null text is treated as empty (end token only), and a null ``train_on`` as false. Duplicate rows are counted
    and scored individually. Both scores are 0 if there are no training documents. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    flagged_docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        train_on.eqNullSafe(True).alias("trained_on"),
    )
    with storing(docs.sparkSession) as materialize:
        shards = ShardedCorpus(
            flagged_docs, materialize, shard_bytes, prepare=_split_into_words
        )
        # Count one order at a time so that only one order's shuffle files are on disk.
        counts = [
            materialize(shards.take(_ngram_count_aggregation(length)))
            for length in range(1, order + 1)
        ]
        total_tokens, vocab_size = (
            counts[0].agg(F.sum("sum_of_answers"), F.sum("nonzero_answers")).first()
        )
        model = _NgramModel(order, total_tokens or 0, vocab_size or 0)

        ngram_counts = union_all(counts)
        cells = shards.visit(ngram_counts, model.held_out_cells, model.cell_schema)
        histogram = materialize(
            cells.groupBy("bucket", "cell").agg(
                *(F.sum(name).alias(name) for name in cells.columns[2:])
            )
        )
        weights = model.learn_weights(histogram.toArrow().sort_by("cell"))
        scores = store(
            shards.visit(ngram_counts, partial(model.score, weights), _SCORE_SCHEMA)
        )
    return scores.withColumn("train_tokens", lit(model.tokens).cast("long"))


def fit_mixture_weights(
    bucket: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    prior: np.ndarray,
    max_iterations: int = 100,
) -> np.ndarray:
    """Fit per-bucket mixture weights by EM to maximise the likelihood of the held-out tokens.

    Each row of ``estimates`` holds every estimator's probability for ``token_counts`` tokens in a ``bucket``.
    ``prior`` holds pseudo-counts per bucket and estimator; 0 excludes the estimator from that bucket.
    """
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(max_iterations):
        responsibilities = weights[bucket] * estimates
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        expected = prior + np.column_stack(
            [np.bincount(bucket, resp, len(prior)) for resp in responsibilities.T]
        )
        prev_weights = weights
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < 1e-5:
            break
    return weights


def _split_into_words(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the ``text`` column with dictionary-encoded word hashes."""
    words = TextBatch.of(rows["text"]).lower().split()
    hashes = pa.ListArray.from_arrays(
        words.offsets, pa.array(words.hashes).dictionary_encode()
    )
    return rows.drop_columns("text").append_column("words", hashes)


class _Tokens:
    """The concatenated tokens of all documents in a shard."""

    def __init__(self, shard: Shard) -> None:
        words = shard.rows["words"]
        word_counts = np.diff(words.offsets).astype(np.int64)
        self.offsets = arrays.lengths_to_offsets(word_counts + 1)
        self.document = arrays.sequence_indices(self.offsets)
        self.trained_on = shard.rows["trained_on"].to_numpy(zero_copy_only=False)[
            self.document
        ]
        # Left-pad each document with start tokens so that n-grams never cross document boundaries.
        doc_starts = (
            arrays.lengths_to_offsets(word_counts + MAX_ORDER)[:-1] + MAX_ORDER - 1
        )
        self._places = arrays.concat_ranges(doc_starts, word_counts + 1)
        self._padded = np.full(self._places[-1] + 1, _START, np.uint64)
        self._padded[arrays.concat_ranges(doc_starts, word_counts)] = (
            words.values.dictionary_decode()
        )
        self._padded[doc_starts + word_counts] = _END

    def ngrams(self, length: int) -> np.ndarray:
        """Return the fingerprint of the n-gram ending at each token."""
        return arrays.low_bits(
            arrays.window_hashes(self._padded, length)[self._places - length + 1]
        )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self.offsets[:-1])


def _ngram_count_aggregation(length: int) -> KeyAggregation:
    def extract_ngrams(shard: Shard) -> Columns:
        tokens = _Tokens(shard)
        return {
            "key": tokens.ngrams(length),
            "count": tokens.trained_on.astype(np.int64),
        }

    return KeyAggregation(
        f"count_{length}",
        extract_ngrams,
        {"count": np.add},
        lambda count: count,
        _TOKENS_PER_BYTE,
    )


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    """Bin each value by its absolute base-2 exponent, reserving the last bin for zero."""
    return np.where(
        values > 0,
        np.minimum(np.abs(np.frexp(values)[1] - 1), _LOG2_BUCKETS - 2),
        _LOG2_BUCKETS - 1,
    )


@dataclass(frozen=True)
class _NgramModel:
    """An n-gram model's ``order``, training token count (``tokens``) and vocabulary size (``distinct``)."""

    order: int
    tokens: int
    distinct: int

    @property
    def cell_schema(self) -> str:
        """The histogram schema: bucket, cell key, token count and the sum of each estimate over the cell's tokens."""
        return "bucket long, cell long, tokens long, " + ", ".join(
            f"sum_{n} double" for n in range(self.order + 1)
        )

    def held_out_cells(self, shard: Shard, ngram_counts: Columns) -> pa.Table:
        """Build the histogram of a shard's training tokens using leave-one-document-out counts."""
        tokens, counts = _Tokens(shard), []
        for length in range(1, self.order + 1):
            sort_idx, _, ngram_idx = arrays.group_hashes(tokens.ngrams(length))
            in_doc_counts = np.diff(
                arrays.run_offsets(ngram_idx[sort_idx], tokens.document[sort_idx])
            )
            count = ngram_counts[f"count_{length}"][ngram_idx]
            count[sort_idx] -= np.repeat(in_doc_counts, in_doc_counts)
            counts.append(count * tokens.trained_on)
        bucket, estimates = (
            values[..., tokens.trained_on] for values in self._estimates(tokens, counts)
        )
        cell_key = bucket
        for estimate in estimates[1:]:
            cell_key = cell_key * _LOG2_BUCKETS + _log2_bucket(estimate)
        cells, cell_idx, token_counts = np.unique(
            cell_key, return_inverse=True, return_counts=True
        )
        sums = {
            f"sum_{n}": np.bincount(cell_idx, estimate).astype(float)
            for n, estimate in enumerate(estimates)
        }
        return pa.table(
            {
                "bucket": cells // _LOG2_BUCKETS**self.order,
                "cell": cells,
                "tokens": token_counts,
            }
            | sums
        )

    def learn_weights(self, histogram: pa.Table) -> np.ndarray:
        """Fit each bucket's mixture weights. Empty buckets get uniform weights over the orders with a seen context."""
        token_counts = histogram["tokens"].to_numpy()
        means = np.column_stack(
            [
                histogram[f"sum_{n}"].to_numpy() / token_counts
                for n in range(self.order + 1)
            ]
        )
        max_seen_order = np.arange((self.order + 1) * _LOG2_BUCKETS) // _LOG2_BUCKETS
        prior = (np.arange(self.order + 1) <= max_seen_order[:, None]).astype(float)
        return fit_mixture_weights(
            histogram["bucket"].to_numpy(), means, token_counts, prior
        )

    def score(
        self, weights: np.ndarray, shard: Shard, ngram_counts: Columns
    ) -> pa.Table:
        """Score the documents in a shard."""
        tokens = _Tokens(shard)
        counts = [
            lookup_key_results(ngram_counts[f"count_{n}"], tokens.ngrams(n))
            for n in range(1, self.order + 1)
        ]
        bucket, estimates = self._estimates(tokens, counts)
        baseline_probs = (counts[0] + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        return pa.table(
            {
                "doc_id": shard.rows["doc_id"],
                "trained_on": shard.rows["trained_on"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": tokens.per_document((counts[0] > 0).astype(np.int64)),
                "base_score": tokens.per_document(np.log10(baseline_probs)),
                "score": tokens.per_document(
                    np.log10(np.einsum("tn,nt->t", weights[bucket], estimates))
                ),
            }
        )

    def _estimates(
        self, tokens: _Tokens, counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and its probability under every order, where order 0 is uniform."""
        bucket = np.zeros(len(tokens.document), np.int64)
        estimates = np.full((self.order + 1, len(bucket)), 1 / (self.distinct + 1))
        context_count = np.full(len(bucket), self.tokens)
        for length, count in enumerate(counts, 1):
            estimates[length] = count / np.maximum(context_count, 1)
            bucket = np.where(
                context_count > 0,
                length * _LOG2_BUCKETS + _log2_bucket(context_count),
                bucket,
            )
            # Each n-gram is the next token's context. The start context's count equals the end token's count.
            context_count = np.roll(count, 1)
            context_count[tokens.offsets[:-1]] = counts[0][tokens.offsets[1:] - 1]
        return bucket, estimates
