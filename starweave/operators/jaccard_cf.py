"""Item-based collaborative filtering using the Jaccard similarity of businesses' rater sets."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import settle, weighted_mean
from starweave.operators.lsh_graph import LshGraph
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbor_graph import (
    HUB_SIZE_THRESHOLD,
    NeighborGraph,
    similarity_delta,
    is_canonical_link,
    node_layer,
)
from starweave.operators.ratings import RATING_KEYS, rated_pairs
from starweave.operators.similarity import NEIGHBOR_THRESHOLD
from starweave.plans.concurrency import materialize_together
from starweave.plans.ranking import number_rows, top_k
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join, join_first_n, lookup

# Fallback used when no prediction can be computed from the neighbors.
DEFAULT_PREDICTION = 3.75


def one_sided_neighbors(pairs: DataFrame) -> DataFrame:
    """Convert similar pairs to rows of ``business_id, neighbor_id, direction, similarity``.

    A business's neighbors are the similar businesses with a larger ID (``forward``) or, if there
    are none, those with a smaller ID (``inverse``). ``pairs`` is read twice, so pass a materialized
    table.
    """

    def to_directed(source_col: str, target_col: str, direction: str) -> DataFrame:
        return pairs.select(
            source_col, target_col, F.lit(direction), "similarity"
        ).toDF("business_id", "neighbor_id", "direction", "similarity")

    forward = to_directed("business_id_1", "business_id_2", "forward")
    inverse = to_directed("business_id_2", "business_id_1", "inverse")
    forward_ids = forward.select("business_id").distinct()
    return forward.unionByName(lookup(inverse, forward_ids, "business_id", "left_anti"))


def neighbors_for_probes(graph: LshGraph, probes: DataFrame) -> DataFrame:
    """Return the one-sided neighbors of the probed businesses, without ``direction``."""
    pairs = graph.partners(_filter_probed_rows(graph.matrix, probes))
    max_neighbors = pairs.groupBy("row_1").agg(F.max("row_2").alias("last"))
    is_selected_direction = (F.col("row_2") > F.col("row_1")) | (
        F.col("last") < F.col("row_1")
    )
    neighbors = (
        lookup(pairs, max_neighbors, "row_1").filter(is_selected_direction).drop("last")
    )
    return graph.matrix.name_rows(neighbors, row_1="business_id", row_2="neighbor_id")


def with_neighbor_lists(probes: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Add ``neighbors``: a sorted array of the neighbor IDs of each probe's business."""
    neighbor_ids = F.sort_array(F.collect_list("neighbor_id")).alias("neighbors")
    joined = lookup(
        probes,
        neighbors.groupBy("business_id").agg(neighbor_ids),
        "business_id",
        "left",
    )
    return joined.withColumn("neighbors", F.coalesce("neighbors", F.array()))


def predict_strict(
    ratings: DataFrame,
    probes: DataFrame,
    neighbors: DataFrame,
    default: float = DEFAULT_PREDICTION,
) -> DataFrame:
    """Add the business's ``neighbor_count`` and a ``prediction`` that requires every neighbor.

    The prediction is the similarity-weighted mean of the user's ratings of the neighbors, provided
    the user rated all of them and the user ID sorts at or before every neighbor ID. Otherwise it is
    ``default``. ``ratings`` holds the latest rating per user-business pair.
    """
    neighbor_stats = neighbors.groupBy("business_id").agg(
        F.count("*").alias("degree"), F.min("neighbor_id").alias("first_neighbor")
    )
    eligible = lookup(rated_pairs(probes), neighbor_stats, "business_id").filter(
        F.col("user_id") <= F.col("first_neighbor")
    )
    with_degree = lookup(
        neighbors, neighbor_stats.drop("first_neighbor"), "business_id"
    )
    neighbor_ratings = ratings.select(
        "user_id", F.col("business_id").alias("neighbor_id"), "stars"
    )
    predictions = (
        salted_join(
            eligible, with_degree, "business_id", size="degree", member="neighbor_id"
        )
        .join(neighbor_ratings, ["user_id", "neighbor_id"])
        .groupBy(*RATING_KEYS, "degree")
        .agg(
            F.count("*").alias("rated"),
            weighted_mean(F.col("stars"), F.col("similarity")).alias("prediction"),
        )
    )
    return _add_strict_prediction(probes, neighbor_stats, predictions, default)


def predict_strict_by_runs(
    graph: LshGraph, probes: DataFrame, default: float = DEFAULT_PREDICTION
) -> DataFrame:
    """Compute the same result as ``predict_strict`` without producing a row per neighbor.

    Runs of neighbors are aggregated in the task that joins them to a probe. Probes whose user has
    fewer ratings than the business has neighbors are filtered out before that join.
    """
    matrix = graph.matrix
    neighbor_stats = materialize(_summarize_neighbors(graph, probes))
    eligible = materialize(
        lookup(
            lookup(rated_pairs(probes), neighbor_stats, "business_id"),
            matrix.cols,
            "user_id",
        )
        .filter(F.col("user_id") <= F.col("first_neighbor"))
        .filter(F.col("col_size") >= F.col("degree"))
        .select(*RATING_KEYS, "row_1", "col", "forward", "degree")
    )
    user_ratings = materialize(
        lookup(
            matrix.cells, eligible.select("col").distinct(), "col", "left_semi"
        ).select("row", "col", F.col("stars").alias("value"))
    )
    weighted_sum, total_weight = (
        F.sum(similarity_delta() * F.col(name)) for name in ("total", "length")
    )
    predictions = (
        graph.runs(eligible, user_ratings, ["col"])
        .filter((F.col("first") > F.col("row_1")) == F.col("forward"))
        .groupBy("row_1", "col")
        .agg(
            F.sum(F.when(is_canonical_link(), F.col("length"))).alias("rated"),
            (weighted_sum / total_weight).alias("prediction"),
        )
        .join(eligible, ["row_1", "col"])
    )
    return _add_strict_prediction(probes, neighbor_stats, predictions, default)


def predict_relaxed(
    matrix: RatingMatrix,
    probes: DataFrame,
    threshold: float = NEIGHBOR_THRESHOLD,
    default: float = DEFAULT_PREDICTION,
    crowd: int = HUB_SIZE_THRESHOLD,
) -> DataFrame:
    """Add ``rated_neighbors`` and the similarity-weighted mean of their ratings as ``prediction``.

    Every business with similarity at or above ``threshold`` is a neighbor, in both directions.
    Neighbors that the user has not rated are skipped.
    """
    indexed_probes = materialize(matrix.locate(probes))
    graph = NeighborGraph.of(
        matrix, threshold, indexed_probes.select("row").distinct(), crowd
    )
    own_ratings = matrix.cells.select("row", "col", F.col("stars").alias("own_stars"))
    targets = (
        indexed_probes.select("row", "col")
        .dropna()
        .distinct()
        .join(own_ratings, ["row", "col"], "left")
    )
    queries = lookup(
        targets, graph.members.select("row", F.col("node").alias("node_1")), "row"
    )
    # A business is not its own neighbor, so subtract its rating from its node's totals.
    includes_self = (F.col("node_1") == F.col("node_2")) & F.col(
        "own_stars"
    ).isNotNull()
    count = F.col("rated") - F.when(includes_self, 1).otherwise(0)
    total = F.col("stars_total") - F.when(includes_self, F.col("own_stars")).otherwise(
        0.0
    )
    node_totals = _aggregate_ratings_by_node(matrix.cells, graph).withColumnRenamed(
        "node", "node_2"
    )
    predictions = (
        lookup(graph.follow(queries), node_totals, ["col", "node_2"])
        .groupBy("row", "col")
        .agg(
            F.sum(F.when(is_canonical_link(), count)).alias("rated_neighbors"),
            F.try_divide(
                F.sum(similarity_delta() * total), F.sum(similarity_delta() * count)
            ).alias("prediction"),
        )
    )
    return (
        lookup(indexed_probes, predictions, ["row", "col"], "left")
        .fillna({"rated_neighbors": 0, "prediction": default})
        .select(*probes.columns, "rated_neighbors", "prediction")
    )


def recommend(
    matrix: RatingMatrix,
    k: int = 10,
    threshold: float = NEIGHBOR_THRESHOLD,
    crowd: int = HUB_SIZE_THRESHOLD,
) -> DataFrame:
    """Recommend up to ``k`` unrated neighbors of the businesses that each user rated.

    Returns ``user_id, place, business_id, prediction, evidence``, ranked by the similarity-weighted
    mean of the user's ratings (``prediction``), then by total similarity (``evidence``), then by ID.
    """
    graph = NeighborGraph.of(matrix, threshold, crowd=crowd)
    # Drop businesses without neighbors: they can neither generate candidates nor be candidates.
    linked_matrix = matrix.restricted_to(materialize(graph.linked_rows()))
    cells = materialize(linked_matrix.cells.select("row", "col", "stars"))
    node_totals = materialize(_aggregate_ratings_by_node(cells, graph))
    contributions = graph.follow(
        node_totals.withColumnRenamed("node", "node_1")
    ).select(
        "col",
        F.col("node_2").alias("node"),
        (similarity_delta() * F.col("rated")).alias("evidence"),
        (similarity_delta() * F.col("stars_total")).alias("weighted"),
    )
    scores = _union_and_sum(contributions, node_totals.drop("stars_total"))
    if graph.depth > 1:
        scores = _propagate_scores(graph, scores, k)
    node_predictions = (
        scores.filter(F.col("evidence") > 0)
        .withColumn("prediction", settle(F.col("weighted") / F.col("evidence")))
        .withColumn("evidence", settle("evidence"))
    )
    # Members of a first-layer node share a score, so only its first k unrated can reach the top k.
    first_layer = graph.members.filter(node_layer("node") == 0).select("node", "row")
    members = number_rows(first_layer, ["row"], within=["node"])
    candidates = join_first_n(
        node_predictions, members, "node", F.col("rated") + k
    ).join(cells, ["row", "col"], "left_anti")
    ranked = top_k(
        candidates, ["col"], [F.desc("prediction"), F.desc("evidence"), "row"], k
    )
    decoded = matrix.name_cols(matrix.name_rows(ranked, row="business_id"))
    return decoded.select("user_id", "place", "business_id", "prediction", "evidence")


def _filter_probed_rows(matrix: RatingMatrix, probes: DataFrame) -> DataFrame:
    return matrix.rows.join(
        probes.select("business_id").distinct(), "business_id", "left_semi"
    )


def _add_strict_prediction(
    probes: DataFrame, neighbor_stats: DataFrame, predictions: DataFrame, default: float
) -> DataFrame:
    fully_rated = predictions.filter(F.col("rated") == F.col("degree")).select(
        *RATING_KEYS, "prediction"
    )
    joined = lookup(probes, fully_rated, RATING_KEYS, "left")
    return lookup(
        joined, neighbor_stats.select("business_id", "degree"), "business_id", "left"
    ).select(
        *probes.columns,
        F.coalesce("degree", F.lit(0)).alias("neighbor_count"),
        F.coalesce("prediction", F.lit(default)).alias("prediction"),
    )


def _summarize_neighbors(graph: LshGraph, probes: DataFrame) -> DataFrame:
    """Return each probed business's direction (``forward``), ``degree`` and ``first_neighbor``."""
    matrix = graph.matrix
    queries = _filter_probed_rows(matrix, probes).select(F.col("row").alias("row_1"))
    direction_stats = (
        graph.runs(queries, matrix.rows.select("row", F.lit(0.0).alias("value")))
        .filter(is_canonical_link())
        .groupBy("row_1", (F.col("first") > F.col("row_1")).alias("forward"))
        .agg(F.sum("length").alias("degree"), F.min("first").alias("first"))
    )
    selected = top_k(direction_stats, ["row_1"], [F.desc("forward")], 1).withColumn(
        "own", F.col("row_1")
    )
    return matrix.name_rows(selected, own="business_id", first="first_neighbor")


def _aggregate_ratings_by_node(cells: DataFrame, graph: NeighborGraph) -> DataFrame:
    """Count and sum each user's ratings per node, as ``col, node, rated, stars_total``."""
    by_node = lookup(cells, graph.members, "row").groupBy("col", "node")
    return by_node.agg(F.count("*").alias("rated"), F.sum("stars").alias("stars_total"))


def _union_and_sum(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum the other columns by ``col, node``. Missing columns count as 0."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sums = (F.sum(name).alias(name) for name in combined.drop("col", "node").columns)
    return combined.groupBy("col", "node").agg(*sums).fillna(0)


def _propagate_scores(graph: NeighborGraph, scores: DataFrame, k: int) -> DataFrame:
    """Compute total scores for the first-layer nodes that could contain a user's top ``k``.

    Each node inherits its parent's score. Children whose subtree has no rating or score for the
    user all tie with their parent, so only the first ``k`` of them are visited.
    """
    scores, ancestry = materialize_together(scores, graph.ancestry())
    ancestor_flags = lookup(scores, ancestry, "node").select("col", "above", F.lit(1))
    scores = materialize(
        _union_and_sum(scores, ancestor_flags.toDF("col", "node", "below"))
    )
    frontier = scores.filter(node_layer("node") == graph.depth - 1)
    for layer in reversed(range(graph.depth - 1)):
        layer_scores = scores.filter(node_layer("node") == layer)
        children = ancestry.filter(
            (node_layer("node") == layer) & (node_layer("above") == layer + 1)
        )
        parents = frontier.filter(F.col("evidence") > 0).withColumnRenamed(
            "node", "above"
        )
        numbered = number_rows(children, ["node"], within=["above"])
        first_children = join_first_n(parents, numbered, "above", F.col("below") + k)
        visited = (
            first_children.select("col", "node")
            .union(layer_scores.select("col", "node"))
            .distinct()
        )
        inherited = lookup(lookup(visited, children, "node"), parents, ["col", "above"])
        frontier = materialize(
            _union_and_sum(
                layer_scores, inherited.select("col", "node", "evidence", "weighted")
            )
        )
    return frontier
