"""Exact top-k inner-product search with vector-approximation files (Weber et al., 1998).

The VA-file is written once. It stores each vector's quantized cell, one byte per dimension, in
pages of bounded size. A search scans only those pages, against blocks of queries, to compute a
lower and an upper bound for each score. A query's pruning threshold (the ``bar`` column) is its
k-th best lower bound across all pages. Exact vectors are then fetched for the candidates that reach
the threshold, in descending upper-bound order and in growing batches, until no remaining candidate
can outrank the k-th result. With the negated score as distance, this is ascending lower-bound order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starweave.llm.batches import ddl_to_arrow_schema
from starweave.llm.tables import store
from starweave.plans.ranking import top_k
from starweave.plans.skew import explode_salts, lookup

_CELLS_PER_PAGE = 1 << 22
_QUERIES_PER_BATCH = 128
# Spark only pushes a window limit below the shuffle up to this many rows, so a larger batch takes
# all remaining candidates.
_MAX_BATCH_SIZE = 1000
# Relative tolerance for floating-point error, so that the bounds always enclose the score.
_ROUNDING_TOLERANCE = 1e-11
_PAGE_SCHEMA = "keys BINARY, ids BINARY, centers BINARY, cells BINARY, radii BINARY"
_BOUNDS_SCHEMA = "query BIGINT, key BIGINT, vec_id BIGINT, lower DOUBLE, upper DOUBLE"


def top_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    bits: int = 8,
    page_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's top k as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames must have ``id_col`` and ``vector_col``; other columns are not read. Ties are
    broken by the smaller id. Scores are 64-bit integers if both inputs hold integers, and doubles
    otherwise; the job fails if a required score overflows 64 bits. Rows with a null id, a null
    vector, or a null or non-finite component are ignored. Duplicate rows count once, different
    vectors with the same query id share one top-k list, and shorter vectors are zero-padded. The
    result is empty if either input is. ``bits`` (per dimension), ``page_size`` and ``block_size``
    affect only performance, never the result.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits from 1 to 8")
    input_dfs = queries_df, vectors_df
    input_types = (
        df.select(vector_col).schema[0].dataType.elementType for df in input_dfs
    )
    element_type = (
        "BIGINT"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "DOUBLE"
    )
    queries_df, vectors_df = (
        _select_valid_vectors(df, id_col, vector_col, element_type) for df in input_dfs
    )
    # Identical vectors tie, so keep only the k smallest ids, plus one in case the query's is skipped.
    va_file = VectorApproximationFile.build(
        top_k(vectors_df, ["vector"], ["id"], k + 1), bits, page_size
    )
    scored_df = va_file.search(queries_df, k, skip_own_id, block_size)
    top_k_df = top_k(scored_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class VectorApproximationFile:
    """An index of the stored ``vectors`` (``key, id, vector``) and their quantized ``pages``.

    Each page divides every dimension into 2^bits quantile bins. It stores the bin ``centers``, each
    vector's ``cells``, and ``radii``, the distance from each vector to the center of its cell.
    """

    vectors: DataFrame
    pages: DataFrame

    @classmethod
    def build(
        cls, vectors_df: DataFrame, bits: int = 8, page_size: int = 8192
    ) -> VectorApproximationFile:
        """Build the index from distinct ``id, vector`` rows with finite components."""
        vectors_df = _add_surrogate_key(vectors_df)
        schema = ddl_to_arrow_schema(_PAGE_SCHEMA)

        def build_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows_per_page = max(
                    min(page_size, _CELLS_PER_PAGE // _max_dimension(batch["vector"])),
                    1,
                )
                for start in range(0, batch.num_rows, rows_per_page):
                    arrays = _quantize_page(batch.slice(start, rows_per_page), bits)
                    yield pa.record_batch(
                        [[array.tobytes()] for array in arrays], schema=schema
                    )

        return cls(vectors_df, store(vectors_df.mapInArrow(build_pages, _PAGE_SCHEMA)))

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_size: int = 8192,
    ) -> DataFrame:
        """Return ``query_id, vec_id, score`` for all scored pairs, a superset of each query's top k."""
        queries_df = _add_surrogate_key(queries_df)
        bounds_df = store(self._scan(queries_df, k, skip_own_id, block_size))
        pending_df = store(_prune_candidates(bounds_df, bounds_df, "lower", k))
        results_df = None
        batch_size = 2 * k
        while True:
            batch_df = pending_df
            if batch_size <= _MAX_BATCH_SIZE:
                batch_df = top_k(
                    pending_df,
                    ["query"],
                    [F.desc("upper"), "vec_id", "key"],
                    batch_size,
                )
            scored_df = store(self._scored(batch_df, queries_df))
            results_df = (
                scored_df if results_df is None else results_df.union(scored_df)
            )
            batch_size = 8 * batch_size
            pending_df = pending_df.join(scored_df, ["query", "key"], "left_anti")
            pending_df = store(_prune_candidates(pending_df, results_df, "score", k))
            if pending_df.isEmpty():
                return results_df.select("query_id", "vec_id", "score")

    def _scan(
        self, queries_df: DataFrame, k: int, skip_own_id: bool, block_size: int
    ) -> DataFrame:
        """Return score bounds for the vectors that could be in a query's top k within their page."""
        schema = ddl_to_arrow_schema(_BOUNDS_SCHEMA)

        def scan_pages(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            page_results = (
                _compute_score_bounds(page, query_block, k, skip_own_id)
                for page in pages.to_pylist()
            )
            batches = (
                pa.record_batch(columns, schema=schema)
                for result in page_results
                for columns in result
            )
            return pa.Table.from_batches(batches, schema)

        num_page_buckets = F.lit(max(1, self.pages.count()))
        num_query_blocks = F.lit(max(1, math.ceil(queries_df.count() / block_size)))
        page_group_cols = {
            "lot": F.pmod(F.xxhash64("keys"), num_page_buckets),
            "block": explode_salts(num_query_blocks),
        }
        query_group_cols = {
            "lot": explode_salts(num_page_buckets),
            "block": F.pmod(F.xxhash64("key"), num_query_blocks),
        }
        grouped_pages = self.pages.withColumns(page_group_cols).groupBy("lot", "block")
        grouped_queries = queries_df.withColumns(query_group_cols).groupBy(
            "lot", "block"
        )
        return grouped_pages.cogroup(grouped_queries).applyInArrow(
            scan_pages, _BOUNDS_SCHEMA
        )

    def _scored(self, pairs_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        element_type = queries_df.schema["vector"].dataType.elementType
        with_vectors_df = lookup(pairs_df, self.vectors.drop("id"), "key")
        joined_df = lookup(
            with_vectors_df, queries_df.toDF("query", "query_id", "asked"), "query"
        )

        def multiply(left: Column, right: Column) -> Column:
            return F.try_multiply(F.zeroifnull(left), F.zeroifnull(right))

        products = F.zip_with("asked", "vector", multiply)
        inner_product = F.aggregate(
            products, F.lit(0).cast(element_type), lambda acc, x: F.try_add(acc, x)
        )
        score = F.coalesce(
            inner_product, F.raise_error("an inner product overflows 64 bits")
        )
        return joined_df.select(
            "query", "query_id", "key", "vec_id", score.alias("score")
        )


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"ARRAY<{element_type}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return vectors_df.filter(F.col("id").isNotNull() & is_finite).distinct()


def _add_surrogate_key(df: DataFrame) -> DataFrame:
    return store(
        df.select(F.monotonically_increasing_id().alias("key"), "id", "vector")
    )


def _prune_candidates(
    candidates_df: DataFrame, scores_df: DataFrame, score_col: str, k: int
) -> DataFrame:
    """Drop candidates whose upper bound ranks below their query's k-th best in ``scores_df``."""
    kth_best_df = top_k(scores_df, ["query"], [F.desc(score_col), "vec_id"], k).filter(
        F.col("place") == k
    )
    thresholds_df = kth_best_df.select("query", score_col, "vec_id").toDF(
        "query", "bar", "bar_id"
    )
    meets_threshold = "bar IS NULL OR upper > bar OR (upper = bar AND vec_id <= bar_id)"
    return (
        lookup(candidates_df, thresholds_df, "query", "left")
        .filter(meets_threshold)
        .select(candidates_df.columns)
    )


def _max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles, truncating or zero-padding each row to ``width``."""
    vectors, matrix = pc.list_slice(vectors, 0, width), np.zeros((len(vectors), width))
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _quantize_page(page: pa.RecordBatch, bits: int) -> list[np.ndarray]:
    vectors = _to_padded_matrix(page["vector"], _max_dimension(page["vector"]))
    bin_edges = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, 2**bits + 1).astype(np.intp)
    ]
    cells = np.empty(vectors.shape, np.uint8)
    for dimension, inner_edges in enumerate(bin_edges[1:-1].T):
        cells[:, dimension] = np.searchsorted(inner_edges, vectors[:, dimension])
    centers = bin_edges[:-1] / 2 + bin_edges[1:] / 2
    radii = np.linalg.norm(vectors - np.take_along_axis(centers, cells, axis=0), axis=1)
    return [page["key"].to_numpy(), page["id"].to_numpy(), centers, cells, radii]


def _compute_score_bounds(
    page: dict, query_block: pa.Table, k: int, skip_own_id: bool
) -> Iterator[list[np.ndarray]]:
    """Yield each candidate's bounds: its cell center's score plus or minus query norm * radius."""
    keys, ids = (np.frombuffer(page[name], np.int64) for name in ("keys", "ids"))
    id_order = np.argsort(ids, kind="stable")
    cells = np.frombuffer(page["cells"], np.uint8).reshape(len(ids), -1)[id_order]
    centers = np.frombuffer(page["centers"]).reshape(-1, cells.shape[1])
    approx_vectors = np.take_along_axis(centers, cells, 0)
    radii = np.frombuffer(page["radii"])[id_order]
    radii += _ROUNDING_TOLERANCE * (radii + np.linalg.norm(approx_vectors, axis=1))
    keys, ids, kth_idx = keys[id_order], ids[id_order], max(len(ids) - k, 0)
    for query_batch in filter(len, query_block.to_batches(_QUERIES_PER_BATCH)):
        query_matrix = _to_padded_matrix(query_batch["vector"], cells.shape[1])
        approx_scores = query_matrix @ approx_vectors.T
        max_error = np.outer(np.linalg.norm(query_matrix, axis=1), radii)
        # Overflow can produce NaN; treat those scores as unbounded.
        lower = np.fmax(approx_scores - max_error, -np.inf)
        upper = np.fmin(approx_scores + max_error, np.inf)
        is_self_match = (query_batch["id"].to_numpy()[:, None] == ids) & skip_own_id
        lower[is_self_match] = -np.inf
        thresholds = np.partition(lower, kth_idx, axis=1)[:, kth_idx, None]
        rows, cols = np.nonzero((upper >= thresholds) & ~is_self_match)
        # Keep a candidate that can at best tie the threshold only if fewer than k candidates with
        # smaller ids are guaranteed to reach it.
        is_guaranteed = lower[rows, cols] >= thresholds[rows, 0]
        num_ahead = np.cumsum(is_guaranteed) - is_guaranteed
        keep_mask = (upper[rows, cols] > thresholds[rows, 0]) | (
            num_ahead - num_ahead[rows.searchsorted(rows)] < k
        )
        rows, cols = rows[keep_mask], cols[keep_mask]
        yield [
            query_batch["key"].take(rows),
            keys[cols],
            ids[cols],
            lower[rows, cols],
            upper[rows, cols],
        ]
