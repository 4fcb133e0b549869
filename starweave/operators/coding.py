"""Order-preserving encoding of an id column in a single sort, without joining all ratings by id.

After sorting, most ids fall entirely within one batch, so a task can compute their code, size and
mean directly. Only the first and last id of a batch may continue in another batch. The ratings of
these *boundary* ids (``is_cut``), which include any hot key, go through a regular aggregation and
join instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.plans.concurrency import run_together
from starweave.plans.scratch import materialize, scratch_path
from starweave.plans.skew import lookup

# The low bits of a code are a per-partition counter, as in ``monotonically_increasing_id``.
_COUNTER_BITS = 33


def encode_axis(
    ratings: DataFrame, key: str, other_key: str, axis: str
) -> tuple[DataFrame, DataFrame]:
    """Return each ``key`` with its code, size and mean, and the ratings with these replacing it.

    The three columns are named after ``axis``, and the codes sort in key order. ``ratings`` must
    have ``stars`` and non-null ``key`` and ``other_key`` columns. Rows are deduplicated on the two
    keys, keeping the highest ``seq`` if that column exists. Both results are materialized.
    """
    spark = ratings.sparkSession
    axis_cols = [axis, f"{axis}_size", f"{axis}_mean"]
    value_cols = [
        name for name in ratings.columns if name not in (key, other_key, "seq")
    ]
    seq_cols = ["seq"] if "seq" in ratings.columns else []

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_code = TaskContext.get().partitionId() << _COUNTER_BITS
        for batch in filter(len, batches):
            rows = batch.filter(
                _run_start_mask(batch[key]) | _run_start_mask(batch[other_key])
            )
            is_run_start = _run_start_mask(rows[key])
            run_ids = is_run_start.cumsum() - 1
            is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
            columns = dict(zip(rows.schema.names, rows.columns, strict=True))
            columns[key] = pc.if_else(is_run_start | is_boundary, rows[key], None)
            columns |= {
                name: pc.if_else(is_boundary, rows[name], None) for name in seq_cols
            }
            axis_values = (
                first_code + run_ids,
                np.bincount(run_ids)[run_ids],
                _run_means(rows["stars"], run_ids),
            )
            yield pa.record_batch(
                columns | dict(zip(axis_cols, axis_values)) | {"is_cut": is_boundary}
            )
            first_code += run_ids[-1] + 1

    added_fields = StructType.fromDDL(
        "{} BIGINT, {} BIGINT, {} DOUBLE, is_cut BOOLEAN".format(*axis_cols)
    )
    sorted_ratings = ratings.orderBy(key, other_key, *map(F.desc, seq_cols))
    paths = scratch_path(spark, "table"), scratch_path(spark, "table")
    schema = StructType([*ratings.schema, *added_fields]).toNullable()
    encoded = materialize(sorted_ratings.mapInArrow(encode_partition, schema), paths[0])

    dedup_aggs = (
        (F.max_by(name, "seq") if seq_cols else F.max(name)).alias(name)
        for name in value_cols
    )
    boundary_rows = (
        encoded.filter("is_cut")
        .groupBy(key, other_key)
        .agg(*dedup_aggs, F.min(axis).alias(axis))
    )
    boundary_stats = boundary_rows.groupBy(key).agg(
        F.min(axis), F.count("*"), F.avg("stars")
    )
    boundary_ids = materialize(boundary_stats.toDF(key, *axis_cols))
    interior_ids = encoded.filter(~F.col("is_cut") & F.col(key).isNotNull()).select(
        key, *axis_cols
    )
    encoded_boundary = lookup(boundary_rows.drop(axis), boundary_ids, key).select(
        other_key, *value_cols, *axis_cols, F.lit(False).alias("is_cut")
    )
    ids, _ = run_together(
        spark,
        lambda: materialize(interior_ids.union(boundary_ids)),
        lambda: materialize(encoded_boundary, paths[1]),
    )
    combined = spark.read.schema(encoded_boundary.schema).parquet(*paths)
    return ids, combined.filter(~F.col("is_cut")).drop("is_cut")


def _run_start_mask(values: pa.Array) -> np.ndarray:
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _run_means(stars: pa.Array, run_ids: np.ndarray) -> pa.Array:
    """Return the mean stars of each row's run, or null if the run has only null stars."""
    counts = np.bincount(run_ids, stars.is_valid().to_numpy(zero_copy_only=False))
    means = np.bincount(run_ids, stars.fill_null(0).to_numpy()) / np.maximum(counts, 1)
    return pa.array(means, mask=counts == 0).take(run_ids)
