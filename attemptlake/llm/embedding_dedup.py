"""Near-duplicate detection for embeddings, prefiltered by binary codes of randomly rotated vectors.

The codes follow Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical
Error Bound" (2024). A unit vector is randomly rotated and quantized to its sign bits. Its inner
product with that code is stored as a correction factor: dividing by it makes the inner product of
the code and any query vector an unbiased estimate of their cosine similarity, with known variance.
Query vectors are quantized to four bits per coordinate with stochastic rounding.

1. Identical vectors are deduplicated into one *node*.
2. Random-hyperplane LSH buckets the nodes into cells in several independent hash tables. The number
   of planes grows with the number of vectors to keep cells small. Oversized cells are split into
   tiles.
3. Only the codes are shuffled, a few tables per pass. A pair becomes a candidate if its upper
   confidence bound reaches the threshold, and is assigned to the first table in which it collides.
4. Full vectors are joined to the candidates only, and their cosine similarities are recomputed in
   double precision. Each tile emits counts and enough links to connect its nodes, so pairs are
   never materialized as rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, coalesce, col, expr, lit, posexplode

from attemptlake.llm.copies import (
    collapse_duplicates,
    get_representative_rows,
    with_min_ids,
)
from attemptlake.llm.ragged import from_binary, to_binary
from attemptlake.llm.shuffles import with_shuffle_cleanup
from attemptlake.llm.texts import struct_of
from attemptlake.llm.tiles import assign_block, tile_to_blocks, explode_tiles
from attemptlake.operators.components import connected_components, label_components
from attemptlake.operators.salting import broadcast_or_salted_join, salted_join
from attemptlake.workspace import ScratchDir, checkpoint_df

_CODE_TYPE = (
    "fingerprint binary, dimensions int, cells array<int>, "
    "signs binary, factor float, levels binary, lowest float, step float"
)
_CELL_KEY = ["dimensions", "table", "cell"]
_TILE_KEY = [*_CELL_KEY, "tile"]
_CANDIDATE_SCHEMA = "dimensions int, table int, cell int, tile long, node long, copies long, partners binary"
_MAX_QUANTIZATION_LEVEL = 15
_MAX_PLANES = 31
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors with a random rotation and hyperplanes that tasks derive from the seed."""

    tables: int
    planes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        cell_size: int,
        threshold: float,
        miss_rate: float,
        seed: int = 0,
    ) -> Quantizer:
        """Create a quantizer with enough planes for ``cell_size`` and tables for ``miss_rate``."""
        planes = min(math.ceil(math.log2(max(2, num_vectors / cell_size))), _MAX_PLANES)
        miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** planes
        return cls(
            math.ceil(math.log(miss_rate, miss_prob)) if miss_prob else 1, planes, seed
        )

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Encode the rows of a matrix, which must be finite and nonzero."""
        count, dimensions = vectors.shape
        bits = 64 * math.ceil(dimensions / 64)
        rng = np.random.default_rng([self.seed, dimensions])
        basis, upper_triangular = np.linalg.qr(rng.standard_normal((bits, dimensions)))
        normalized = _rescale_vectors(vectors)
        normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
        rotated = normalized @ (basis * np.sign(upper_triangular.diagonal())).T

        min_values = rotated.min(axis=1)
        step = np.ptp(rotated, axis=1) / _MAX_QUANTIZATION_LEVEL
        exact_levels = (rotated - min_values[:, None]) / step[:, None]
        levels = np.minimum(
            exact_levels + rng.random(bits), _MAX_QUANTIZATION_LEVEL
        ).astype(np.uint8)
        hash_bits = (
            normalized @ rng.standard_normal((dimensions, self.tables * self.planes))
            > 0
        )
        cells = hash_bits.reshape(-1, self.planes) @ (
            1 << np.arange(self.planes, dtype=np.int32)
        )
        return struct_of(
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, vectors), pa.binary()),
            dimensions=np.full(count, dimensions, np.int32),
            cells=pa.ListArray.from_arrays(np.arange(count + 1) * self.tables, cells),
            signs=_rows_as_binary(np.packbits(rotated > 0, axis=1)),
            factor=(np.abs(rotated).sum(axis=1) / math.sqrt(bits)).astype(np.float32),
            levels=_rows_as_binary(
                levels[:, : bits // 2] << 4 | levels[:, bits // 2 :]
            ),
            lowest=min_values.astype(np.float32),
            step=step.astype(np.float32),
        )

    def encode_batch(self, vectors: pa.Array) -> pa.Array:
        """Encode vectors of any length, returning null for null, empty, zero or non-finite ones."""
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        codes = [self.encode(np.empty((0, 1)))]
        code_idx = np.full(len(vectors), -1)
        num_encoded = 0
        for length in np.unique(lengths[lengths > 0]).tolist():
            group = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                group, math.ceil(len(group) * length / _VALUES_PER_BATCH)
            ):
                matrix = _as_matrix(vectors.take(rows), length)
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                codes.append(self.encode(matrix[is_valid]))
                code_idx[rows[is_valid]] = num_encoded + np.arange(len(codes[-1]))
                num_encoded += len(codes[-1])
        return pa.concat_arrays(codes).take(pa.array(code_idx, mask=code_idx < 0))


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    confidence: float = 4.5,
    cell_size: int = 1024,
    seed: int = 0,
    tables_at_once: int = 5,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``;
    there are no false positives. ``n_links`` counts a row's direct links, ``component_id`` is the
    minimum ``vec_id`` in its connected component, and the row with that id is marked ``kept``. LSH
    misses a pair exactly at the threshold with probability at most ``miss_rate``, and upper bounds
    are ``confidence`` standard errors above their estimates. A task holds about twice ``cell_size``
    vectors per block, and executor disks hold the codes of only ``tables_at_once`` hash tables,
    regardless of the total number of tables.

    A vector that is null, empty or zero, or has a null or non-finite element, is kept and has no
    links, as is a row with a null ``vec_id``. Vectors of different lengths are never linked.
    Repeated rows count as duplicates of each other, and different vectors that share a ``vec_id``
    are linked independently. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold must lie in (0, 1] and the miss rate in (0, 1)")
    if tables_at_once < 1:
        raise ValueError("at least one table must be searched at a time")
    spark = vectors.sparkSession
    inputs = vectors.selectExpr(
        "cast(vec_id as long) as id",
        # Spark's hash skips null elements, so include the array size to compensate.
        "xxhash64(size(embedding), embedding) as variant",
        "if(vec_id is null, null, embedding) as vector",
    )
    quantizer = Quantizer.sized_for(
        inputs.count(), cell_size, threshold, miss_rate, seed
    )

    def encode(batch: pa.Array) -> pa.Array:
        return quantizer.encode_batch(batch)

    def find_pairs(tile: pa.Table) -> pa.Table:
        return _find_candidate_pairs(tile, threshold, confidence)

    def verify_pairs(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, threshold)

    with ScratchDir(spark) as scratch, ScratchDir(
        with_shuffle_cleanup(spark)
    ) as staging:
        code = arrow_udf(encode, _CODE_TYPE)("vector")
        encoded = scratch.keep(inputs.select("id", "variant", code.alias("code")))
        grouped = encoded.filter("code.fingerprint is not null").groupBy(
            "code.fingerprint"
        )
        nodes = collapse_duplicates(
            grouped, scratch, expr("count(*) copies"), expr("any_value(code) code")
        )
        codes = staging.keep(
            nodes.select("node", "copies", "code.*").drop("fingerprint")
        )
        tiled = _assign_tiles(codes, 2 * cell_size, staging)
        passes = []
        for start in range(0, quantizer.tables, tables_at_once):
            pass_tiles = tiled.filter(
                col("table").between(start, start + tables_at_once - 1)
            )
            passes.append(
                scratch.keep(
                    pass_tiles.groupBy(*_TILE_KEY).applyInArrow(
                        find_pairs, _CANDIDATE_SCHEMA
                    )
                )
            )
        candidates = reduce(DataFrame.union, passes)
        links = scratch.keep(
            candidates.join(
                get_representative_rows(candidates, nodes, inputs, scratch), "node"
            )
            .groupBy(*_TILE_KEY)
            .applyInArrow(verify_pairs, "node long, linked long, root long")
        )
        rows = encoded.selectExpr("id as vec_id", "code.fingerprint")
        return checkpoint_df(_expand_to_rows(rows, nodes, links))


def estimate_cosines(
    queries: pa.Table, stored: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return unbiased cosine estimates for the codes in ``queries`` (rows) by ``stored`` (columns).

    The second return value is each column's variance for an unquantized, orthogonal query.
    """
    packed = _binary_as_rows(queries["levels"])
    levels = np.hstack([packed >> 4, packed & _MAX_QUANTIZATION_LEVEL])
    decoded = (
        queries["lowest"].to_numpy()[:, None]
        + queries["step"].to_numpy()[:, None] * levels
    )
    signs = (
        np.unpackbits(_binary_as_rows(stored["signs"]), axis=1).astype(np.float32) * 2
        - 1
    )
    factors = stored["factor"].to_numpy()
    bits = signs.shape[1]
    return decoded @ (signs.T / (factors * math.sqrt(bits))), (factors**-2 - 1) / (
        bits - 1
    )


def _assign_tiles(nodes: DataFrame, block_size: int, scratch: ScratchDir) -> DataFrame:
    """Explode each code to one row per tile, with its cells from previous tables in ``earlier``."""
    bucketed = nodes.select("*", posexplode("cells").alias("table", "cell"))
    bucketed = bucketed.withColumn("earlier", F.slice("cells", 1, col("table")))
    num_blocks = ceil(F.count("*") / block_size).alias("blocks")
    oversized = scratch.keep(
        bucketed.groupBy(*_CELL_KEY).agg(num_blocks).filter("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        broadcast_or_salted_join(
            bucketed.drop("cells"), oversized, _CELL_KEY, ["node"], "left"
        )
        .withColumn("block", assign_block("node", num_blocks))
        .withColumn("tile", explode_tiles(col("block"), num_blocks))
        .drop("blocks")
    )


def _find_candidate_pairs(
    tile: pa.Table, threshold: float, confidence: float
) -> pa.Table:
    """Return the tile's nodes that are in a candidate pair, each with a bitset of its partners.

    Bit positions index the returned nodes in ascending order. Each pair is recorded on only one of
    its two nodes.
    """
    tile = tile.sort_by("node")
    low, high = tile_to_blocks(tile["tile"][0].as_py())
    rows, columns = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    pairs = np.empty((2, 0), np.int64)
    if len(rows) and len(columns):
        queries = tile.take(rows)
        stored = tile.take(columns)
        estimates, variances = estimate_cosines(queries, stored)
        # Rounding error is under one step per coordinate, so Hoeffding's bound gives half a step.
        rounding_error = np.outer(
            queries["step"].to_numpy() / 2, 1 / stored["factor"].to_numpy()
        )
        std_errors = np.sqrt(variances * (1 - threshold**2) + rounding_error**2)
        is_candidate = estimates + confidence * std_errors >= threshold
        row, column = np.nonzero(
            np.triu(is_candidate, 1) if low == high else is_candidate
        )
        pairs = np.array([rows[row], columns[column]])
        for cells in (
            pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(tile), -1).T
        ):
            pairs = pairs[:, cells[pairs[0]] != cells[pairs[1]]]

    is_paired = np.bincount(pairs.ravel(), minlength=len(tile)) > 0
    adjacency = np.zeros((is_paired.sum(),) * 2, bool)
    adjacency[tuple((np.cumsum(is_paired) - 1)[pairs])] = True
    candidates = tile.select([*_TILE_KEY, "node", "copies"]).filter(is_paired)
    return candidates.append_column(
        "partners", _rows_as_binary(np.packbits(adjacency, axis=1))
    )


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine similarity and return the linked nodes.

    ``linked`` counts the rows a node links to in this tile, and ``root`` is the root of its
    connected component within the tile.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    vectors = _rescale_vectors(
        _as_matrix(tile["vector"], tile["dimensions"][0].as_py())
    )
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    is_linked = np.unpackbits(
        _binary_as_rows(tile["partners"]), axis=1, count=len(tile)
    ).view(bool)
    for i in np.flatnonzero(is_linked.any(axis=1)):
        neighbors = np.flatnonzero(is_linked[i])
        cosines = (
            vectors[neighbors] @ vectors[i] / np.sqrt(sq_norms[neighbors] * sq_norms[i])
        )
        is_linked[i, neighbors] = cosines >= threshold
    edges = np.array(np.nonzero(is_linked))
    degree = np.bincount(
        edges.ravel(), row_counts[edges[::-1].ravel()], len(tile)
    ).astype(np.int64)
    roots = nodes[label_components(edges, len(tile))]
    return pa.table({"node": nodes, "linked": degree, "root": roots}).filter(degree > 0)


def _expand_to_rows(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Join each node's results back to all of its original rows."""
    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    node_results = (
        with_min_ids(nodes, connected_components(links, "node", "root"))
        .join(link_counts, "node", "left")
        .selectExpr(
            "fingerprint", "copies - 1 + zeroifnull(linked) as n_links", "least_id"
        )
    )
    return salted_join(
        rows, node_results, ["fingerprint"], ["vec_id"], "left"
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) as n_links",
        "coalesce(least_id, vec_id) as component_id",
        "coalesce(least_id, vec_id) <=> vec_id as kept",
    )


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix, with nulls as NaN."""
    values = pc.list_flatten(vectors).cast(pa.float64())
    return values.to_numpy(zero_copy_only=False).reshape(-1, length)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _binary_as_rows(column: pa.ChunkedArray) -> np.ndarray:
    return from_binary(column)[0].reshape(len(column), -1)
