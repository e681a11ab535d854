"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round
hashes every shingle into one bin, and each bin keeps the minimum value from the earliest round.
After as many rounds as there are bins, each further round sends all shingles to a single bin, which
guarantees that every bin is filled. Two sketches match in a bin with probability equal to the
Jaccard similarity. The Chernoff bounds of independent MinHash hold, but a long text needs only one
round.

1. Identical shingle sets are deduplicated into one *node*.
2. Nodes that match in a band share a bucket. Buckets with the same minimum node form a *group*.
3. Each group is verified on the full sets, emitting only enough edges to connect its components.
4. A group too large for one task is verified in blocks, which resolves its largest component. Nodes
   with too many unique shingles to reach the threshold are pruned, and the remaining nodes outside
   that component are compared with all others in tiles (block pairs). Buckets are never capped, and
   candidate pairs are never materialized as rows.

Shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from attemptlake.llm.columns import passthrough_struct
from attemptlake.llm.copies import (
    collapse_duplicates,
    get_representative_rows,
    with_min_ids,
)
from attemptlake.llm.ragged import (
    from_binary,
    offsets_from_lengths,
    row_indices,
    positions_in_row,
    row_sums,
    span_indices,
    to_binary,
)
from attemptlake.llm.texts import (
    map_texts,
    mix64,
    ngram_hashes,
    split_words,
    struct_of,
    word_hashes,
)
from attemptlake.llm.tiles import assign_block, explode_tiles
from attemptlake.operators.components import connected_components
from attemptlake.operators.salting import broadcast_or_salted_join, salted_join
from attemptlake.workspace import ScratchDir, checkpoint_df

# A node's weight is its shingle count plus this overhead, which bounds the nodes per block.
_NODE_WEIGHT = 256
_BLOCK_WEIGHT = 1 << 20
_BUCKET_ROWS_PER_SALT = 1000
_HASHES_PER_BATCH = 100_000
_VARIANT_EXPR = "xxhash64(text) as variant"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Uses the widest bands for which a pair exactly at ``threshold`` has a false negative probability
    of at most ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 256
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if not 0 < self.sketch_size <= 1 << 14 or not self.band_width:
            raise ValueError("this size of sketch can't reach the miss rate")

    @property
    def band_width(self) -> int:
        """Number of bins per LSH band."""
        size = self.sketch_size
        widths = range(1, size + 1)
        valid_widths = [
            w
            for w in widths
            if (1 - self.threshold**w) ** (size // w) <= self.miss_rate
        ]
        return max(valid_widths, default=0)


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = _BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``text`` is ASCII-lowercased and split on ASCII whitespace; a text shorter than a shingle counts
    as one shingle. Two documents match if the exact Jaccard similarity of their shingle sets is at
    least the threshold. ``component_id`` is the minimum ``doc_id`` in the component, and that
    document is marked ``kept``. ``block_weight`` is the approximate limit on shingles per block.

    Rows with a null ``doc_id``, a null text or no words match nothing and are kept. Duplicate rows
    get identical results, and different texts sharing a ``doc_id`` are matched independently. Other
    columns are ignored, and empty input returns an empty result.
    """
    return _near_duplicates_with_variant(docs, similarity, block_weight).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the minimum id in each ``near_duplicates`` component, unchanged.

    Repeated rows are deduplicated. Different texts sharing a ``doc_id`` are evaluated
    independently, and all those that ``near_duplicates`` keeps are returned.
    """
    join_keys = ["doc_id", "variant"]
    duplicates = checkpoint_df(
        _near_duplicates_with_variant(docs, similarity, _BLOCK_WEIGHT)
        .where("doc_id is not null")
        .groupBy(*join_keys, "kept")
        .count()
        .where("not kept or count > 1")
    )
    keyed_docs = docs.select(
        passthrough_struct(docs), col("doc_id").cast("long"), expr(_VARIANT_EXPR)
    )
    flagged = broadcast_or_salted_join(
        keyed_docs, duplicates, join_keys, ["doc_id"], "left"
    )
    deduplicated = flagged.where("kept is null")
    if not duplicates.where("kept").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.where("kept").dropDuplicates(join_keys)
        )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    ngrams = ngram_hashes(word_hashes(words), offsets, shingle_words)
    is_shingle = positions_in_row(offsets) >= shingle_words - 1
    is_shingle[offsets[1:][np.diff(offsets) > 0] - 1] = True
    shingles = ngrams[is_shingle]
    offsets = offsets_from_lengths(row_sums(is_shingle, offsets))
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = (shingles != np.roll(shingles, 1)) | (
        positions_in_row(offsets) == 0
    )
    return shingles[is_first_occurrence], offsets_from_lengths(
        row_sums(is_first_occurrence, offsets)
    )


def compute_sketches(
    shingles: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` bins for each shingle set, one per row.

    Each bin stores its round number in bits 48 and up. Later rounds therefore never overwrite
    earlier ones, so many rounds can be batched for small sets.
    """
    empty_bin = np.iinfo(np.int64).max
    bins = np.full((len(offsets) - 1, size), empty_bin)
    salts = mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    set_indices, next_round = row_indices(offsets), 0
    while len(shingles):
        num_rounds = min(
            max(1, _HASHES_PER_BATCH // len(shingles)), size - next_round % size
        )
        rounds = np.arange(next_round, next_round + num_rounds)[:, None]
        hashes = (mix64(shingles + salts[rounds]) >> np.uint64(1)).view(np.int64)
        bin_indices = (
            (hashes & 0xFFFFFFF) * size >> 28 if next_round < size else rounds - size
        )
        values = rounds << 48 | hashes >> 15
        np.minimum.at(
            bins.ravel(), (set_indices * size + bin_indices).ravel(), values.ravel()
        )
        next_round += num_rounds
        has_empty_bins = (bins.max(axis=1) == empty_bin)[set_indices]
        shingles = shingles[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
    return bins


def similar_components(
    shingles: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Label each set in a block with its connected component in the Jaccard similarity graph.

    Skips pairs that are already connected, and pairs that would miss the threshold even if one set
    contained every shingle that the other shares with any set in the block.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    codes, uniques = pd.factorize(shingles)
    is_shared = np.bincount(codes)[codes] > 1
    sizes = np.diff(offsets)
    shared_counts = row_sums(is_shared, offsets)
    codes = codes[is_shared]
    shared_offsets = offsets_from_lengths(shared_counts)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return denominator * overlap >= numerator * (size_sum - overlap)

    labels = np.arange(len(sizes))
    in_current_set = np.zeros(len(uniques), bool)
    candidates = np.flatnonzero(meets_threshold(shared_counts, sizes + shared_counts))
    for i, current in enumerate(candidates[:-1]):
        others = candidates[i + 1 :]
        others = others[labels[others] != labels[current]]
        max_overlaps = np.minimum(shared_counts[others], shared_counts[current])
        others = others[meets_threshold(max_overlaps, sizes[others] + sizes[current])]
        if len(others):
            current_codes = codes[shared_offsets[current] : shared_offsets[current + 1]]
            in_current_set[current_codes] = True
            hits = in_current_set[
                codes[span_indices(shared_offsets[others], shared_counts[others])]
            ]
            in_current_set[current_codes] = False
            overlaps = row_sums(hits, offsets_from_lengths(shared_counts[others]))
            matches = others[meets_threshold(overlaps, sizes[others] + sizes[current])]
            should_merge = np.zeros(len(labels), bool)
            should_merge[labels[matches]] = True
            labels[should_merge[labels]] = labels[current]
    return labels


def _near_duplicates_with_variant(
    docs: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Compute the ``near_duplicates`` result with an extra ``variant`` column (the text hash)."""
    texts = docs.selectExpr("cast(doc_id as long) as id", _VARIANT_EXPR, "text")
    with ScratchDir(docs.sparkSession) as scratch:
        signature_col = map_texts(
            "text",
            lambda batch: _compute_signatures(batch, similarity),
            "n_shingles long, fingerprint binary, buckets array<long>",
        )
        signatures = scratch.keep(
            texts.withColumn("of", signature_col).select("id", "variant", "of.*")
        )
        valid_signatures = signatures.where("n_shingles > 0 and id is not null")
        nodes = collapse_duplicates(
            valid_signatures.groupBy("fingerprint", "n_shingles", "buckets"), scratch
        )
        members = scratch.keep(_candidate_group_members(nodes, scratch))
        candidates = get_representative_rows(members, nodes, texts, scratch)
        components = _CandidateVerifier(
            candidates, members, similarity, block_weight, scratch
        ).components()

        min_ids = with_min_ids(nodes, components).select("fingerprint", "least_id")
        doc_fingerprints = signatures.selectExpr(
            "id as doc_id", "variant", "n_shingles", "fingerprint"
        )
        joined = salted_join(
            doc_fingerprints, min_ids, ["fingerprint"], ["doc_id"], "left"
        )
        component_id = when(col("doc_id").isNotNull(), coalesce("least_id", "doc_id"))
        return checkpoint_df(
            joined.select(
                "doc_id",
                "variant",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def _compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    band_width = similarity.band_width
    num_bands = similarity.sketch_size // band_width
    bins = compute_sketches(shingles, offsets, similarity.sketch_size)[
        :, : num_bands * band_width
    ]
    buckets = (
        mix64(bins.astype(np.uint64)).reshape(-1, band_width).sum(axis=1).view(np.int64)
    )
    sets = (shingles[start:stop] for start, stop in pairwise(offsets.tolist()))
    return struct_of(
        n_shingles=np.diff(offsets),
        fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        buckets=pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_bands, buckets
        ),
    )


def _as_lists(sets: pa.Array) -> pa.Array:
    shingles, offsets = from_binary(sets, np.int64)
    return pa.ListArray.from_arrays(offsets, shingles.copy())


def _candidate_group_members(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return distinct (``group``, ``node``, ``weight``) rows for nodes that share an LSH bucket."""
    weight = (col("n_shingles") + _NODE_WEIGHT).alias("weight")
    node_buckets = nodes.select("node", weight, explode("buckets").alias("bucket"))
    shared_buckets = scratch.keep(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("group"), count("*").alias("size"))
        .where("size > 1")
        .select(
            "bucket", "group", ceil(col("size") / _BUCKET_ROWS_PER_SALT).alias("salts")
        )
    )
    hot_buckets = shared_buckets.where("salts > 1").select("bucket", "salts")
    salted_nodes = broadcast_or_salted_join(
        node_buckets, hot_buckets, ["bucket"], ["node"], "left"
    ).withColumn("salt", assign_block("node", coalesce("salts", lit(1))))
    salted_buckets = shared_buckets.selectExpr(
        "bucket", "group", "explode(sequence(0, salts - 1)) as salt"
    )
    return (
        salted_nodes.join(salted_buckets, ["bucket", "salt"])
        .select("group", "node", "weight")
        .distinct()
    )


class _CandidateVerifier:
    """Resolves candidate groups into components. Shingle sets are stored only for candidates."""

    def __init__(
        self,
        candidates: DataFrame,
        members: DataFrame,
        similarity: SimilarityConfig,
        block_weight: int,
        scratch: ScratchDir,
    ):
        self._members = members
        self._threshold = similarity.threshold
        self._block_weight = block_weight
        self._scratch = scratch
        shingle_words = similarity.shingle_words
        shingles = map_texts(
            "text",
            lambda batch: to_binary(*shingle_sets(batch, shingle_words)),
            "binary",
        )
        self._sets = scratch.keep(candidates.select("node", shingles.alias("shingles")))

    def components(self) -> DataFrame:
        """Return every ``node`` that has a verified match, with its ``component``."""
        num_blocks = ceil(F.sum("weight") / self._block_weight).alias("blocks")
        large_groups = self._scratch.keep(
            self._members.groupBy("group").agg(num_blocks).where("blocks > 1")
        )
        num_large_groups = large_groups.count()
        members = broadcast_or_salted_join(
            self._members, large_groups, ["group"], ["node"], "left", num_large_groups
        )

        # Partition large groups twice so that fragments of the largest component overlap and merge.
        num_blocks = coalesce("blocks", lit(1))
        pass_id = col("deal")
        tiled = members.withColumn(
            "deal", expr("explode(if(blocks > 1, array(0, 1), array(0)))")
        )
        tiled = tiled.withColumn(
            "tile", pass_id * num_blocks + assign_block("node", num_blocks, pass_id)
        )
        initial_components = connected_components(
            self._links(tiled), "node", "component"
        )
        if not num_large_groups:
            return initial_components
        initial_components = self._scratch.keep(initial_components)
        remaining_edges = self._links(
            self._open_tiles(members.where("blocks > 1"), initial_components)
        )
        return connected_components(
            initial_components.unionByName(remaining_edges), "node", "component"
        )

    def _open_tiles(
        self, members: DataFrame, initial_components: DataFrame
    ) -> DataFrame:
        """Build tiles comparing nodes outside a group's largest component to it and each other."""
        labelled = self._scratch.keep(
            self._linkable(members)
            .join(initial_components, "node", "left")
            .select(
                "group",
                "node",
                "weight",
                coalesce("component", "node").alias("component"),
            )
        )
        layouts = self._scratch.keep(
            labelled.groupBy("group", "component")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("group")
            .agg(
                F.max(struct("weight", "component"))["component"].alias("main"),
                ceil(F.max("weight") / self._block_weight).alias("main_blocks"),
                ceil((F.sum("weight") - F.max("weight")) / self._block_weight).alias(
                    "strays"
                ),
            )
            .where("strays > 0")
        )
        is_residual = col("component") != col("main")
        residual_blocks = col("strays")
        main_blocks = col("main_blocks")
        block = when(is_residual, assign_block("node", residual_blocks)).otherwise(
            residual_blocks + assign_block("node", main_blocks)
        )
        blocks_to_compare = when(is_residual, residual_blocks + main_blocks).otherwise(
            residual_blocks
        )
        members_with_layout = broadcast_or_salted_join(
            labelled, layouts, ["group"], ["node"]
        )
        return members_with_layout.withColumn(
            "tile", explode_tiles(block, blocks_to_compare)
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune members that provably cannot reach the threshold, without pairwise comparisons.

        A shingle unique to one node cannot be in any intersection. This gives an upper bound
        (``reach``) on the size of a node's matches, which excludes texts that only share a long
        passage.
        """
        unpack_udf = arrow_udf(_as_lists, "array<long>")
        unshared_counts = (
            self._sets.join(members, "node", "semi")
            .select("node", explode(unpack_udf("shingles")).alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("unshared"))
        )
        size = col("weight") - _NODE_WEIGHT
        # Add a tolerance of 0.5 so that rounding errors never prune a true match.
        max_overlap = size - zeroifnull("unshared") + 0.5
        candidates = self._scratch.keep(
            members.join(unshared_counts, "node", "left")
            .where(max_overlap >= size * self._threshold)
            .withColumns(
                {"size": size, "reach": max_overlap * (1 + 1 / self._threshold) - size}
            )
        )
        bound_aggs = [
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        ]
        group_bounds = self._scratch.keep(candidates.groupBy("group").agg(*bound_aggs))
        candidates_with_bounds = broadcast_or_salted_join(
            candidates, group_bounds, ["group"], ["node"]
        )
        return candidates_with_bounds.where(
            "least_size <= reach and size <= most_reach"
        )

    def _links(self, tiled: DataFrame) -> DataFrame:
        """Return edges from non-root nodes to their component roots, per ``group`` and ``tile``."""
        threshold = self._threshold

        def compute_edges(tile: pa.Table) -> pa.Table:
            nodes = tile["node"].to_numpy()
            roots = nodes[
                similar_components(*from_binary(tile["shingles"], np.int64), threshold)
            ]
            return pa.table(
                {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
            )

        tiled_sets = tiled.select("group", "tile", "node").join(self._sets, "node")
        return tiled_sets.groupBy("group", "tile").applyInArrow(
            compute_edges, "node long, component long"
        )
