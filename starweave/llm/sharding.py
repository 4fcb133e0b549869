"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in expressions.

Each key seeds a pseudorandom generator that jumps forward through the shard indices; the last index
below the shard count is the key's shard. No hash ring or lookup table is needed, and scaling from
n to n + 1 shards moves only the 1 / (n + 1) of the rows that belong to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.plans.ranking import number_rows

# The multiplier of the paper's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps; the probability of exceeding this limit is below 2^-128.
MAX_JUMPS = 128

_LOW_32_MASK = 2**32 - 1
# Split the multiplier into halves of magnitude below 2^31 so that products cannot overflow BIGINT.
_HIGH_FACTOR = (MULTIPLIER + 2**31) >> 32
_LOW_FACTOR = MULTIPLIER - (_HIGH_FACTOR << 32)


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit ``seed``, exactly matching the published algorithm."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        product = state["low"] * _LOW_FACTOR + 1
        high = _low_32_bits(
            F.shiftright(product, 32)
            + _low_32_bits(state["high"] * _LOW_FACTOR)
            + _low_32_bits(state["low"] * _HIGH_FACTOR)
        )
        target = F.floor(
            (state["target"] + 1) * (float(2**31) / (F.shiftright(high, 1) + 1))
        )
        next_state = build_state(high, _low_32_bits(product), state["target"], target)
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = build_state(
        F.shiftrightunsigned(seed, 32), _low_32_bits(seed), zero, zero
    )
    iterations = F.array_repeat(zero, min(num_shards, MAX_JUMPS))
    return F.aggregate(
        iterations, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_LOW_32_MASK)


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return a key's shard. Keys are hashed as strings, so widening their type moves no rows."""
    key_col = F.col(key) if isinstance(key, str) else key
    return jump_hash(F.xxhash64(key_col.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index there in key order.

    Slots are computed with a range-partitioned sort, so no shard has to go through a single task.
    All rows are kept: rows with equal keys, including null keys, share a shard and get adjacent
    slots. Existing ``shard`` and ``slot`` columns are replaced; other columns pass through
    unchanged. Empty input returns an empty result.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        shard_for_key(key, num_shards).alias("shard"),
    )
    numbered_df = number_rows(keyed_df, ["key"], ["shard"], "slot")
    updated_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered_df.select(updated_row.alias("row")).select("row.*")


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with old ``shard`` and new ``grown_shard``.

    Existing columns with those names are replaced.
    """
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.filter(F.col("shard") != F.col("grown_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split into multiple files.

    An existing ``shard`` column is replaced.
    """
    sharded_df = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
