"""Tests for the shuffle volume and scratch storage of similarity searches."""

from starweave.operators import minhash, vector_search
from tests.disk import get_scratch_file_columns, measure_shuffle_bytes


def test_partial_signatures_are_not_shuffled_per_input_partition(spark):
    id_exprs = "string(id) AS user_id", "string(id % 500) AS business_id"
    ratings = spark.range(20_000, numPartitions=40).selectExpr(*id_exprs)
    assert (
        measure_shuffle_bytes(spark, lambda: minhash.signatures(ratings).collect())
        / 20_000
        < 60
    )


def test_vector_search_does_not_materialize_unit_vectors(spark):
    features_expr = "transform(sequence(1, 16), i -> float(hash(id, i))) AS features"
    vectors = spark.range(200).selectExpr(
        "id AS seq", "string(id) AS business_id", features_expr
    )

    def search():
        assert vector_search.nearest_neighbors(vectors, 16).count() == 5 * 200

    assert "unit" not in get_scratch_file_columns(spark, search)
