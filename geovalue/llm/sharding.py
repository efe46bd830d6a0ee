"""Weighted rendezvous hashing of records over shards, in built-in functions only.

Every shard draws a score from its number and the record's key, and the highest score wins. Adding
a shard or raising its weight moves records only into it; removing one moves only its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from geovalue.operators.ranking import rank_by_blocks

# Slots are numbered in 2 ** 12 blocks a shard. The number of blocks does not affect the slots.
BLOCK_BITS = 12

ShardSpec = int | Mapping[int, float]


def _weights(shards: ShardSpec) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )
    return {shard: float(weight) for shard, weight in weights.items() if weight}


def shard_for_key(key: Column | str, shards: ShardSpec, seed: int = 0) -> Column:
    """The shard of a key, given a number of equal shards or a weight for each shard number.

    A shard's expected share of the keys is its share of the weight. Keys are hashed as text, so a
    change of integer type moves nothing. Null is a key like any other. Of two shards with the same
    score the higher one wins.
    """
    weights = _weights(shards)
    key_hash = xxhash64(
        lit(seed), (col(key) if isinstance(key, str) else key).cast("string")
    )

    def bid(shard: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / float(
            1 << 52
        )
        return struct((ln(uniform) / weight).alias("score"), shard.alias("shard"))

    bids = zip_with(lit(list(weights)), lit(list(weights.values())), bid)
    return array_max(bids)["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    shards: ShardSpec,
    identity: Sequence[str] = (),
    seed: int = 0,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add each record's `shard`, and its `slot` there: gapless from 0, in a fixed shuffled order.

    Records with equal keys share a shard. If many do, name the columns that tell them apart as
    `identity`, which spreads them over all blocks; no task then numbers more than a block of a
    shard. Records that are equal in key and identity take neighbouring slots in any order.
    """
    names = [key, *identity]
    order = ["draw", *(f"tie_{place}" for place in range(len(names)))]
    draw = xxhash64(lit("slot"), lit(seed), *names)
    placed = records.select(
        struct(*(f"`{name.replace('`', '``')}`" for name in records.columns)).alias(
            "record"
        ),
        shard_for_key(key, shards, seed).alias("shard"),
        shiftright(draw, 64 - block_bits).alias("block"),
        *(column.alias(name) for column, name in zip([draw, *map(col, names)], order)),
    )
    ranked = rank_by_blocks(placed, ["shard"], ["block"], order)
    others = [name for name in records.columns if name.lower() not in ("shard", "slot")]
    return ranked.select(
        *(ranked["record"][name].alias(name) for name in others),
        "shard",
        ranked["position"].alias("slot"),
    )


def plan_shard_moves(
    records: DataFrame, key: str, before: ShardSpec, after: ShardSpec, seed: int = 0
) -> DataFrame:
    """The records that a change of shards moves, with `from_shard` and `to_shard`. No shuffle."""
    moves = {
        "from_shard": shard_for_key(key, before, seed),
        "to_shard": shard_for_key(key, after, seed),
    }
    return records.withColumns(moves).filter("from_shard != to_shard")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a Parquet folder per shard. Its files, taken by name, hold the records by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
