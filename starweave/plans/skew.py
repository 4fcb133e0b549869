"""Skew-resistant joins for data in which one key holds a large share of the rows.

None of them forces a broadcast, so Spark broadcasts a side only after checking its size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SALT = 256
# More salts than any cluster has cores would only add replication, not parallelism.
MAX_SALTS = 16_384


def _as_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A regular join next to an
    aggregation or another join on the same key reuses their partitioning, which leaves the hot key
    in one task. Adding a hash of the key to the join condition, seeded by the join type and the
    table's columns, gives this join its own partitioning.
    """
    aliases = {key: f"_lookup_{key}" for key in _as_key_list(on)}
    seed = zlib.crc32(repr([how, *table.columns]).encode())
    join_keys = (_keys_with_hash(names, seed) for names in (aliases, aliases.values()))
    # Parsing one SQL expression takes a single JVM call; building it from Columns takes dozens.
    condition = F.expr(
        " AND ".join(f"{left} = {right}" for left, right in zip(*join_keys))
    )
    return facts.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _keys_with_hash(names: Iterable[str], seed: int) -> list[str]:
    quoted = [f"`{name}`" for name in names]
    return [*quoted, f"hash({seed}, {', '.join(quoted)})"]


def salt_count(size: Column, rows_per_salt: int = ROWS_PER_SALT) -> Column:
    """Return the number of salts for a group of ``size`` rows; at least one."""
    return F.greatest(F.ceil(size / rows_per_salt), F.lit(1))


def explode_salts(num_salts: Column) -> Column:
    """Replicate the row once for each salt from 0 to ``num_salts - 1``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))


def salted_join(
    requests: DataFrame,
    members: DataFrame,
    on: str | Sequence[str],
    size: str,
    member: str,
    rows_per_salt: int = ROWS_PER_SALT,
    pinned: bool = False,
) -> DataFrame:
    """Join each request to all members with the same key, salting large groups.

    Both sides must have the group's member count in ``size``. Members are salted by the hash of
    ``member`` and requests are replicated to every salt, which spreads a large group across many
    tasks. AQE cannot do this, since it measures only a join's input and not its output.
    ``pinned`` fixes the partition count, so AQE cannot coalesce partitions on a small input.
    """
    num_salts = F.least(salt_count(F.col(size), rows_per_salt), F.lit(MAX_SALTS))
    salted = members.withColumn("_slice", F.pmod(F.xxhash64(member), num_salts)).drop(
        size
    )
    replicated = requests.withColumn("_slice", explode_salts(num_salts))
    join_keys = [*_as_key_list(on), "_slice"]
    if pinned:
        num_partitions = shuffle_partitions(requests.sparkSession)
        replicated, salted = (
            df.repartition(num_partitions, *join_keys) for df in (replicated, salted)
        )
    return replicated.join(salted, join_keys).drop("_slice")


def salted_join_by_key(
    requests: DataFrame,
    members: DataFrame,
    on: str | Sequence[str],
    member: str,
    pinned: bool = False,
) -> DataFrame:
    """Like ``salted_join``, but computes the group sizes first. ``members`` is read twice."""
    sizes = members.groupBy(*_as_key_list(on)).agg(F.count("*").alias("_size"))
    left, right = (lookup(df, sizes, on) for df in (requests, members))
    return salted_join(
        left, right, on, size="_size", member=member, pinned=pinned
    ).drop("_size")


def join_first_n(
    requests: DataFrame, members: DataFrame, on: str | Sequence[str], n: Column
) -> DataFrame:
    """Join each request to the members of its group whose ``position`` is less than ``n``."""
    salted = members.withColumn("_slice", F.floor(F.col("position") / ROWS_PER_SALT))
    replicated = requests.withColumn("_slice", explode_salts(salt_count(n)))
    joined = replicated.join(salted, [*_as_key_list(on), "_slice"])
    return joined.filter(F.col("position") < n).drop("_slice", "position")


def blocked_cross_join(
    rows: DataFrame, labels: DataFrame, row_key: str, block_count: int = 4096
) -> DataFrame:
    """Cross join ``rows`` with ``labels`` using an equi-join on hashed blocks of ``rows``."""
    blocks = F.lit(block_count)
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(row_key), blocks))
    return blocked.join(
        labels.withColumn("_block", explode_salts(blocks)), "_block"
    ).drop("_block")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the scan has too few partitions to use the whole cluster."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )
