"""Pack tokenised examples into training sequences using vector bin packing.

Each sequence has three limits: total tokens, segments (which attention kernels isolate from each
other) and loss tokens (for which logits are stored). Sequences are filled one at a time using the
dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among the
segments that still fit, choose the one whose demand vector has the largest dot product with the
remaining capacity, both normalised by the limits.

Examples have the columns ``doc_id``, ``ids`` (packed as in ``bpe``) and ``loss_mask``. The mask has
one character per token, ``1`` where the token contributes to the loss, or is null if all do. The
pipeline is ``split_examples``, ``pack``, then ``assemble_sequences``.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    repeat,
    replace,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from attemptlake.llm.bpe import ID_TYPE, BpeTokenizer, packed_id, token_count
from attemptlake.llm.columns import passthrough_struct
from attemptlake.operators.ordered import assign_row_numbers
from attemptlake.workspace import new_workspace_path

# Token ids use few of their bits, so compressing them needs entropy coding, which checkpoints lack.
_PIECE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
}


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def document_examples(
    docs: DataFrame, tokenizer: BpeTokenizer, eos_id: int
) -> DataFrame:
    """Tokenise ``text`` and append ``eos_id``, with loss on all tokens. Nulls count as empty."""
    return docs.select(
        "doc_id",
        concat(tokenizer.encode("text"), packed_id(eos_id)).alias("ids"),
        lit(None).cast("string").alias("loss_mask"),
    )


def instruction_examples(
    pairs: DataFrame, tokenizer: BpeTokenizer, eos_id: int
) -> DataFrame:
    """Tokenise and concatenate ``prompt`` and ``response``, then append ``eos_id``.

    Prompt tokens are masked out of the loss. Nulls count as empty.
    """
    encoded = pairs.select(
        "doc_id",
        tokenizer.encode("prompt").alias("prompt"),
        concat(tokenizer.encode("response"), packed_id(eos_id)).alias("response"),
    )
    mask = concat(
        _repeat_char("0", token_count("prompt")),
        _repeat_char("1", token_count("response")),
    )
    ids = concat("prompt", "response")
    return encoded.select("doc_id", ids.alias("ids"), mask.alias("loss_mask"))


def split_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split examples into segments that fit the limits. Examples that already fit stay whole.

    Each segment has ``doc_id``, ``start`` (its token offset in the example), ``length``,
    ``loss_tokens``, its slice of ``ids`` and ``loss_mask``, and ``doc_tokens`` (the example's total
    length). Examples with no tokens are dropped.
    """
    id_bytes = ID_TYPE.itemsize
    fits_loss_limit = _count_loss_tokens(col("doc_tokens")) <= limits.loss_tokens
    step = when(fits_loss_limit, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    starts = sequence(lit(0), col("doc_tokens") - 1, col("step").cast("long"))
    return (
        examples.select(
            "doc_id", "ids", "loss_mask", token_count("ids").alias("doc_tokens")
        )
        .withColumn("step", step)
        .withColumn("start", explode(when(col("doc_tokens") > 0, starts)))
        .selectExpr(
            "doc_id",
            "start",
            "least(step, doc_tokens - start) as length",
            f"substring(ids, {id_bytes} * start + 1, {id_bytes} * step) as ids",
            "substring(loss_mask, start + 1, step) as loss_mask",
            "doc_tokens",
        )
        .withColumn("loss_tokens", _count_loss_tokens(col("length")))
    )


def pack(
    segments: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Assign each segment a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Segments are shuffled by a hash of ``doc_id``, ``start`` and ``seed``, then partitioned into
    fixed-size pools of ``pool_size`` that are packed in parallel. Segment sizes are sent to Python,
    but token data is not. Larger pools reduce padding but take longer. The result is independent of
    the input partitioning.

    Duplicate segments and those with a null ``doc_id`` are packed like any other. Ties are broken
    by shuffled order, and a segment that exceeds the limits fails the job. Other columns are passed
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns
    an empty result. Sequence ids are not consecutive.

    The segments are materialized once as compressed Parquet files in the shared workspace. The
    result reads from those files, so they are not cleaned up.
    """
    materialized = _materialize_pieces(
        segments.select(
            passthrough_struct(segments, "sequence_id", "offset"),
            xxhash64(lit(seed), "doc_id", "start").alias("draw"),
            "length",
            "loss_tokens",
            monotonically_increasing_id().alias("piece"),
        )
    )
    ranked, _ = assign_row_numbers(
        materialized.drop("row"), ["draw", "length", "loss_tokens", "piece"], "rank", 0
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        lengths = pool["length"].to_numpy()
        loss_tokens = pool["loss_tokens"].to_numpy()
        seq_ids, offsets = place(lengths, loss_tokens, limits)
        first_id = pool["rank"][0].as_py()
        return pa.table(
            {
                "piece": pool["piece"],
                "sequence_id": first_id + seq_ids,
                "offset": offsets,
            }
        )

    pools = ranked.withColumn("pool", expr(f"rank div {pool_size}")).groupBy("pool")
    assignments = pools.applyInArrow(
        pack_pool, "piece long, sequence_id long, offset long"
    )
    return materialized.join(assignments, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def place(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one pool and return each segment's zero-based sequence id and token offset."""
    capacity = np.array(astuple(limits), np.float64)
    demands = np.array([lengths, np.ones(len(lengths)), loss_tokens], np.float64)
    if not (demands <= capacity[:, None]).all():
        raise ValueError(
            f"a piece has no size or exceeds {limits}; cut it with the same limits"
        )
    seq_ids = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    unassigned, seq_id = np.arange(len(lengths)), 0
    while len(unassigned):
        free_capacity = capacity.copy()
        candidates = unassigned
        candidate_demands = demands.take(unassigned, axis=1)
        while len(candidates):
            best = (free_capacity / capacity**2 @ candidate_demands).argmax()
            seq_ids[candidates[best]], offsets[candidates[best]] = (
                seq_id,
                limits.tokens - free_capacity[0],
            )
            free_capacity -= candidate_demands[:, best]
            fits = (candidate_demands <= free_capacity[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            candidate_demands = candidate_demands.compress(fits, axis=1)
        unassigned = unassigned[seq_ids[unassigned] < 0]
        seq_id = seq_id + 1
    return seq_ids, offsets


def assemble_sequences(
    packed: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Concatenate packed segments into one row per sequence.

    Each row has ``ids``, ``loss_mask``, and its segments' ``doc_ids`` and ``lengths``. A sequence
    is padded to the token limit unless its length is a power of two. Padding is masked out of the
    loss.
    """
    mask = coalesce("loss_mask", _repeat_char("1", col("length"))).alias("mask")
    segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids", mask))
    )
    pad_length = when(bit_count("used") == 1, 0).otherwise(limits.tokens - col("used"))
    pad_ids = unhex(repeat(F.hex(packed_id(pad_id)), pad_length.cast("int")))
    ids = aggregate("segments.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(segments.alias("segments"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            concat(ids, pad_ids).alias("ids"),
            concat(
                array_join("segments.mask", ""), _repeat_char("0", pad_length)
            ).alias("loss_mask"),
            col("segments.doc_id").alias("doc_ids"),
            col("segments.length").alias("lengths"),
        )
    )


def _materialize_pieces(segments: DataFrame) -> DataFrame:
    path = new_workspace_path(segments.sparkSession, "pieces")
    segments.write.options(**_PIECE_WRITE_OPTIONS).parquet(path)
    return segments.sparkSession.read.schema(segments.schema).parquet(path)


def _count_loss_tokens(default_count: Column) -> Column:
    return coalesce(octet_length(replace("loss_mask", lit("0"))), default_count)


def _repeat_char(char: str, count: Column) -> Column:
    return repeat(lit(char), count.cast("int"))
