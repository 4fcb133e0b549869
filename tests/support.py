"""Test helpers for building small DataFrames and comparing results."""

import io
import math
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from starweave.sources.tables import RATINGS_SCHEMA, create_small_dataframe

# Disable Spark's small-table optimizations: automatic broadcast joins and partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parametrize_query(query, *dataset_fixtures):
    """Parametrize a test with a named query's ``result`` and ``rows`` for each dataset fixture."""
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, name) for name in dataset_fixtures]
    )


@contextmanager
def spark_settings(spark, settings):
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def create_df(spark, schema, rows):
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_ratings_df(spark, rows):
    """Create a ratings DataFrame from ``(user, business, stars)``, with ``seq`` in input order."""
    return create_df(
        spark, RATINGS_SCHEMA, [(seq, *row) for seq, row in enumerate(rows)]
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def read_table_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def is_valid_rating(row):
    has_ids = row["user_id"] is not None and row["business_id"] is not None
    return has_ids and is_finite(row["stars"])


def is_finite(value):
    return value is not None and math.isfinite(value)


def read_valid_records(data_dir, table_name):
    return [
        row for row in read_table_records(data_dir, table_name) if is_valid_rating(row)
    ]


def build_rater_sets(rows):
    rater_sets = defaultdict(set)
    for row in rows:
        if row["user_id"] is not None and row["business_id"] is not None:
            rater_sets[row["business_id"]].add(row["user_id"])
    return dict(rater_sets)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def brute_force_similar_pairs(sets, threshold):
    """Compare all pairs of sets and return those with Jaccard similarity >= ``threshold``."""
    overlapping = (
        (a, b) for a in sets for b in sets if a < b and not sets[a].isdisjoint(sets[b])
    )
    similarities = {(a, b): jaccard(sets[a], sets[b]) for a, b in overlapping}
    return {pair: value for pair, value in similarities.items() if value >= threshold}


def root_mean_square(values):
    values = list(values)
    return math.sqrt(sum(value * value for value in values) / len(values))


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_records(df), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Floats may differ by one in the ninth decimal place."""

    def sort_key(row):
        return [
            (value is None, value)
            for value in row.values()
            if not isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, abs=1.5e-9)
        if isinstance(value, float)
        else value
    )


def read_csv_lines(csv_dir):
    """Return the header and ordered data lines of a CSV directory. All parts must share the header."""
    parts = [
        path.read_text("utf-8").splitlines()
        for path in sorted(Path(csv_dir).glob("*.csv"))
    ]
    (header,) = {lines[0] for lines in parts}
    return header, [line for lines in parts for line in lines[1:]]
