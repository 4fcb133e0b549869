"""Test that each row's covering spans contain every row exactly once, even with sparse IDs."""

import pytest
from pyspark.sql import functions as F

from starweave.plans.spans import SegmentTree
from tests.support import create_df

SPARSE_IDS = [
    (partition_id << 33) + offset
    for partition_id in (0, 1, 5)
    for offset in range(0, 25, 2)
]


@pytest.mark.parametrize(("numbers", "height"), [([], 0), ([3, 4], 0), (SPARSE_IDS, 4)])
def test_covering_spans_contain_every_row_exactly_once(spark, numbers, height):
    df = create_df(spark, "number BIGINT", [(number,) for number in numbers])
    tree = SegmentTree.over(df, "number", 10)
    leaves_df = tree.in_leaves(df, "number")
    span_members_df = leaves_df.union(tree.in_larger_spans(leaves_df)).toDF(
        "other", "span"
    )
    grouped_pairs = (
        tree.in_covering_spans(leaves_df)
        .join(span_members_df, "span")
        .groupBy("number")
    )
    assert tree.height == height
    actual = grouped_pairs.agg(F.sort_array(F.collect_list("other"))).collect()
    assert dict(actual) == dict.fromkeys(numbers, numbers)
