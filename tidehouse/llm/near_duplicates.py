"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are first collapsed into one *node*, so exact duplicates cost one signature.
Nodes whose signatures match in a band share an LSH *bucket*. The pairs within a bucket are never enumerated:

1. Each member is compared only with the bucket's centre. This connects a component of near duplicates
   of any size with a linear number of comparisons.
2. A bucket is resolved if its other members then all belong to one component. Edges among the members of the
   remaining buckets are found by an exact prefix filter (Xiao et al., 2008), which also prunes the large
   buckets caused by shared boilerplate.
3. When many nodes share a prefix shingle, as in a cluster of texts just below the similarity threshold, they are
   compared by blocked matrix multiplication, and only a spanning forest of the edges is emitted.

Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidehouse.llm import arrays
from tidehouse.llm.components import (
    connected_components,
    union_find,
    replace_with_roots,
)
from tidehouse.llm.shards import (
    KeyAggregation,
    Columns,
    Shard,
    ShardedCorpus,
    lookup_key_results,
)
from tidehouse.llm.super_minhash import MAX_SLOTS, ShingleSets, compute_signatures
from tidehouse.llm.tasks import annotate, map_groups, map_texts, store, storing
from tidehouse.llm.text import TextBatch
from tidehouse.session import Materializer, union_all

# Maximum number of nodes sharing a prefix shingle for which candidate pairs are enumerated.
MAX_PAIRWISE_SIZE = 16
BLOCK_BYTES = 2**20
# Per-row overhead added to each text's size, which also bounds the number of rows in a block.
_ROW_BYTES = 1024


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default ``bands`` and ``band_slots``, the LSH false negative rate is about 1 in 200,000
    at exactly 75 percent similarity, and 1 in 20 million at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_slots: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or not 0 < self.bands * self.band_slots <= MAX_SLOTS
        ):
            raise ValueError(
                f"need a similarity of 1 to 100 percent and 1 to {MAX_SLOTS} signature slots"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in its connected
        component) and ``kept`` (whether the two ids are equal).

        Texts that are null or have no words match nothing. Duplicate rows get the same result, and rows that
        share only a ``doc_id`` are each grouped by their own text. A ``component_id`` is null only if every
        ``doc_id`` in the component is null. Other columns are ignored.
        """
        return self._grouped(docs).select(
            "doc_id", "n_shingles", "component_id", "kept"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return the ``kept`` documents with all their columns, retaining one copy of any duplicate rows."""
        kept_keys = (
            self._grouped(docs)
            .filter("kept")
            .groupBy(struct("doc_id", "text_hash").alias("key"))
            .count()
        )
        rows = docs.select(_row_key().alias("key"), struct("*").alias("row")).join(
            store(kept_keys), "key"
        )
        # Deduplicate separately from the join so that Spark can still split the join's skewed partitions.
        deduped = (
            rows.filter("count > 1")
            .groupBy("key.doc_id", "key.text_hash")
            .agg(first("row").alias("row"))
        )
        return rows.filter("count = 1").select("row.*").union(deduped.select("row.*"))

    def _grouped(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(_row_key().alias("key"), "text")
        with storing(docs.sparkSession) as materialize:
            annotated = annotate(
                texts, self._sketch, "size long, digest binary, bands array<long>"
            )
            sketches = materialize(
                annotated.drop("text").withColumn("node", monotonically_increasing_id())
            )
            distinct_sets = materialize(
                sketches.filter("size > 0")
                .groupBy("digest")
                .agg(
                    F.min("node").alias("node"),
                    F.min("key.doc_id").alias("first_doc_id"),
                )
            )
            members = materialize(
                _shared_buckets(
                    sketches.join(distinct_sets, "node", "left_semi"), materialize
                )
            )
            candidate_nodes = sketches.join(members, "node", "left_semi").select(
                "key", "node"
            )
            node_texts = materialize(
                texts.join(candidate_nodes, "key").drop("key").dropDuplicates(["node"])
            )

            centre_pairs = members.filter(
                self._sizes_allow(F.col("size"), F.col("centre_size"))
            )
            edges = materialize(
                self._confirmed(centre_pairs.select("node", "centre"), node_texts)
            )
            roots = connected_components(edges, materialize)
            unresolved = node_texts.join(
                _find_unresolved_nodes(members, roots, materialize), "node"
            )
            prefixes = self._shared_prefixes(unresolved, materialize)
            edges = edges.union(
                self._confirmed(
                    self._matches(prefixes.filter("NOT crowded")), node_texts
                )
            )
            if not prefixes.filter("crowded").isEmpty():
                tiles = _build_comparison_tiles(
                    prefixes.filter("crowded"), node_texts, materialize
                )
                edges = edges.union(
                    map_groups(
                        tiles, "tile", self._spanning_links, "left long, right long"
                    )
                )
            roots = connected_components(edges, materialize)

            # Wrap the id in a struct so that components with a null id are not dropped.
            label = struct(F.min("first_doc_id").alias("component_id")).alias("name")
            labelled = _join_key_aggregate(
                replace_with_roots(distinct_sets, "node", roots),
                "node",
                label,
                materialize,
            ).select("digest", "name.*")
            rows = sketches.select("key.*", F.col("size").alias("n_shingles"), "digest")
            empty_docs = rows.filter("n_shingles = 0").withColumn(
                "component_id", F.col("doc_id")
            )
            result = union_all(
                [rows.filter("n_shingles > 0").join(labelled, "digest"), empty_docs]
            ).drop("digest")
            return store(
                result.withColumn(
                    "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
                )
            )

    def _sketch(self, texts: TextBatch) -> pa.RecordBatch:
        shingles = ShingleSets.of(texts, self.shingle_words)
        signatures = compute_signatures(shingles, self.bands * self.band_slots)
        bands = arrays.window_hashes(arrays.mix64(signatures.ravel()), self.band_slots)[
            :: self.band_slots
        ]
        return pa.record_batch(
            {
                "size": shingles.sizes,
                "digest": [xxhash.xxh3_128_digest(keys) for keys in shingles.each()],
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(signatures) + 1) * self.bands, arrays.low_bits(bands)
                ),
            }
        )

    def _sizes_allow(self, size: Column, other_size: Column) -> Column:
        return self._is_similar(least(size, other_size), size, other_size)

    def _is_similar[Number: (Column, np.ndarray)](
        self, overlap: Number, size: Number, other_size: Number
    ) -> Number:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _confirmed(self, candidates: DataFrame, node_texts: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

        def verify_pairs(pairs: pa.RecordBatch) -> pa.RecordBatch:
            left, right = (
                ShingleSets.of(TextBatch.of(pairs[col]), self.shingle_words)
                for col in ("text", "other_text")
            )
            overlaps = [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(left.each(), right.each())
            ]
            return pairs.select(["left", "right"]).filter(
                self._is_similar(np.array(overlaps), left.sizes, right.sizes)
            )

        pairs = (
            candidates.toDF("left", "right")
            .filter(F.col("left") != F.col("right"))
            .distinct()
        )
        for side, text_col in (("left", "text"), ("right", "other_text")):
            pairs = pairs.join(
                node_texts.select(
                    F.col("node").alias(side), F.col("text").alias(text_col)
                ),
                side,
            )
        return map_texts(pairs, verify_pairs, "left long, right long")

    def _shared_prefixes(
        self, unresolved: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return prefix shingles per node, such that any two similar nodes in different components share one.

        With shingles ordered rarest first, the overlap of two sets is bounded by either set's ``left_over``, its
        shingle count from the first common shingle onward. That shingle must therefore be in a ``short`` prefix of
        the smaller set and a longer prefix of the larger. ``crowded`` flags hot shingles shared by more than
        ``MAX_PAIRWISE_SIZE`` nodes, and ``first`` is the minimum node id for the shingle.
        """
        shards = ShardedCorpus(unresolved, materialize)
        reducers = {
            "holders": np.add,
            "first_group": np.minimum,
            "last_group": np.maximum,
        }
        doc_freqs = shards.take(
            KeyAggregation(
                "holders",
                self._shingle_facts,
                reducers,
                _count_cross_group_members,
                0.2,
            )
        )
        schema = "shingle long, node long, root long, size long, left_over long"
        is_short = self._is_similar(F.col("left_over"), F.col("size"), F.col("size"))
        prefixes = materialize(
            shards.visit(doc_freqs, self._prefixes, schema).withColumn(
                "short", is_short
            )
        )
        stats = struct(
            (count("*") > MAX_PAIRWISE_SIZE).alias("crowded"),
            F.min("node").alias("first"),
        )
        stats = when(bool_or("short") & (F.min("root") != F.max("root")), stats).alias(
            "about"
        )
        return materialize(
            _join_key_aggregate(prefixes, "shingle", stats, materialize).select(
                *prefixes.columns, "about.*"
            )
        )

    def _matches(self, prefixes: DataFrame) -> DataFrame:
        """Return candidate pairs that share a prefix shingle and pass the positional filter."""
        can_match = self._is_similar(
            least("a.left_over", "b.left_over"), F.col("a.size"), F.col("b.size")
        )
        pairs = prefixes.filter("short").alias("a").join(prefixes.alias("b"), "shingle")
        candidates = pairs.filter("a.root != b.root AND a.size <= b.size").filter(
            can_match
        )
        return candidates.select(
            least("a.node", "b.node"), greatest("a.node", "b.node")
        )

    def _spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the edges between a tile's two blocks, or within its single block."""
        shingles = ShingleSets.of(TextBatch.of(tile["text"]), self.shingle_words)
        blocks = tile["block"].to_numpy()
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        left_idx, right_idx = self._is_similar(
            shingles.overlaps(left, right),
            shingles.sizes[left, None],
            shingles.sizes[right],
        ).nonzero()
        node_ids = tile["node"].to_numpy()
        return pa.table(
            list(union_find(node_ids[left[left_idx]], node_ids[right[right_idx]])),
            ["left", "right"],
        )

    def _shingle_facts(self, shard: Shard) -> Columns:
        shingles = ShingleSets.of(shard.texts, self.shingle_words)
        roots = np.repeat(shard.rows["root"].to_numpy(), shingles.sizes)
        return {
            "key": shingles.keys,
            "holders": np.ones_like(roots),
            "first_group": roots,
            "last_group": roots,
        }

    def _prefixes(self, shard: Shard, key_results: Columns) -> pa.Table:
        shingles = ShingleSets.of(shard.texts, self.shingle_words)
        doc_freqs = lookup_key_results(key_results["holders"], shingles.keys)
        keys, row_idx, doc_freqs = (
            values[doc_freqs > 0]
            for values in (
                shingles.keys,
                arrays.sequence_indices(shingles.offsets),
                doc_freqs,
            )
        )
        keys = keys[np.lexsort((keys, doc_freqs, row_idx))]
        remaining = np.searchsorted(row_idx, row_idx, "right") - np.arange(len(row_idx))
        sizes = shingles.sizes[row_idx]
        in_prefix = self._is_similar(remaining, sizes, remaining)
        nodes = shard.rows.select(["node", "root"]).take(row_idx[in_prefix])
        columns = [
            keys[in_prefix],
            *nodes.columns,
            sizes[in_prefix],
            remaining[in_prefix],
        ]
        return pa.table(columns, ["shingle", "node", "root", "size", "left_over"])


def _row_key() -> Column:
    """Build a join key that identifies a row's text even if its ``doc_id`` is null or not unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _count_cross_group_members(
    holders: np.ndarray, first_group: np.ndarray, last_group: np.ndarray
) -> np.ndarray:
    return holders * (first_group != last_group)


def _join_key_aggregate(
    df: DataFrame, key: str, agg_expr: Column, materialize: Materializer
) -> DataFrame:
    """Join a per-key aggregate onto each row, dropping rows whose aggregate is null.

    The aggregates are materialized first because Spark only splits skewed partitions when joining two plain inputs.
    """
    return df.join(materialize(df.groupBy(key).agg(agg_expr).dropna()), key)


def _shared_buckets(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of multi-node buckets with their bucket's ``centre``, the node with the most collisions."""
    members = nodes.select("node", "size", explode("bands").alias("band"))
    colliding = _join_key_aggregate(
        members, "band", nullifzero(count("*") - 1).alias("others"), materialize
    )
    with_collisions = materialize(
        colliding.withColumn(
            "collisions", F.sum("others").over(Window.partitionBy("node"))
        )
    )
    with_centre = _join_key_aggregate(
        with_collisions,
        "band",
        F.max(struct("collisions", "node", "size")).alias("best"),
        materialize,
    )
    return with_centre.selectExpr(
        "band", "node", "size", "best.node AS centre", "best.size AS centre_size"
    )


def _find_unresolved_nodes(
    members: DataFrame, roots: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each ``node`` and ``root`` that shares a bucket with another component, ignoring bucket centres."""
    non_centres = members.filter("node != centre").select(
        "band", "node", F.col("node").alias("root")
    )
    spans_components = when(F.min("root") != F.max("root"), True).alias("divided")
    return (
        _join_key_aggregate(
            replace_with_roots(non_centres, "root", roots),
            "band",
            spans_components,
            materialize,
        )
        .select("node", "root")
        .distinct()
    )


def _build_comparison_tiles(
    hot_prefixes: DataFrame, node_texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Partition each cluster of nodes sharing hot shingles into blocks, with one ``tile`` per block pair to compare.

    The last blocks are reserved for the cluster's largest component and are never compared with each other.
    """
    clusters = connected_components(
        hot_prefixes.select(F.col("node").alias("left"), F.col("first").alias("right")),
        materialize,
    )
    nodes = (
        hot_prefixes.select("node", "root")
        .distinct()
        .join(clusters.withColumnRenamed("root", "crowd"), "node")
    )
    texts = materialize(node_texts.join(nodes, "node"))
    component_sizes = texts.groupBy("crowd", "root").agg(
        F.sum(octet_length("text") + _ROW_BYTES).alias("bytes")
    )
    layouts = component_sizes.groupBy("crowd").agg(
        max_by("root", "bytes").alias("largest"),
        ceil((F.sum("bytes") - F.max("bytes")) / BLOCK_BYTES).alias("first_blocks"),
        ceil(F.max("bytes") / BLOCK_BYTES).alias("last_blocks"),
    )
    in_largest = F.col("root") == F.col("largest")
    first_blocks = F.col("first_blocks")
    node_hash = xxhash64("node")
    block = when(in_largest, first_blocks + pmod(node_hash, "last_blocks")).otherwise(
        pmod(node_hash, first_blocks)
    )
    paired_blocks = sequence(
        lit(0), first_blocks + when(in_largest, 0).otherwise(F.col("last_blocks")) - 1
    )
    assigned = texts.join(materialize(layouts), "crowd").select(
        "*", block.alias("block"), explode(paired_blocks).alias("partner")
    )
    tile_key = concat_ws(
        "/", "crowd", least("block", "partner"), greatest("block", "partner")
    )
    return assigned.select(tile_key.alias("tile"), "block", "node", "text")
