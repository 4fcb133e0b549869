"""Test exact queries against brute-force SQL on typical, edge-case and empty tables."""

from itertools import product

import pytest

from starweave.queries import (
    evaluation,
    ratings,
    similarity,
)
from starweave.queries.common_sql import LATEST_SCORES
from tests.support import parametrize_query, run_sql


@parametrize_query(evaluation.approx_error_quantiles, "medium_dir", "odd_dir")
def test_error_quantiles_are_observed_values_within_rank_tolerance(data_dir, rows):
    query = f"""
        WITH {LATEST_SCORES} SELECT scorer, list(error ORDER BY error) FROM scored GROUP BY 1
    """
    errors_by_scorer = dict(zip(*run_sql(query, data_dir).to_pydict().values()))
    keys = [(row.scorer, row.pct) for row in rows]
    assert sorted(keys) == sorted(product(errors_by_scorer, (50, 90, 95, 99)))
    for row in rows:
        sorted_errors = errors_by_scorer[row.scorer]
        assert row.scored_count == len(sorted_errors)
        ranks = [
            rank
            for rank, error in enumerate(sorted_errors, 1)
            if error == row.abs_error
        ]
        assert (
            min(abs(rank - len(sorted_errors) * row.pct / 100) for rank in ranks) <= 1
        )
