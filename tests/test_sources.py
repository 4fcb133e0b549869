"""Tests for raw file reads, CSV writes and versioned publishing. Malformed lines are synthetic."""

import gzip
import re

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from starweave.sources.filesystem import OwnedFolder, require_inputs
from starweave.sources.lines import read_lines
from starweave.sources.tables import LINES_SCHEMA
from starweave.sources.versions import VersionedFolder
from tests.support import create_df, spark_settings


def create_lines_df(spark, lines):
    return create_df(
        spark,
        LINES_SCHEMA,
        [(line_no, "file", line) for line_no, line in enumerate(lines)],
    )


def collect_in_line_order(df, *columns):
    return [tuple(row) for row in df.orderBy("line_no").select(*columns).collect()]


CSV_LINE_STRATEGY = st.lists(st.text("a1.' \t\r\n\xa0", max_size=3), max_size=4).map(
    ",".join
)


def test_text_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {n}\r" for n in range(size)]
        for name, size in (("a", 50), ("b", 400))
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"packed\n\nlast\n"))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = collect_in_line_order(
            read_lines(spark, str(tmp_path)), "line_no", "line"
        )
    assert actual == list(
        enumerate(
            [*lines_by_file["a"], *lines_by_file["b"], "packed", "", "last"], start=1
        )
    )


PREDICTIONS_SCHEMA = (
    "scorer STRING, seq BIGINT, user_id STRING, business_id STRING, prediction DOUBLE"
)


def test_only_committed_version_becomes_current(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        store.current()
    with store.publish() as first_path:
        spark.range(1).write.parquet(f"{first_path}/rows")
    with pytest.raises(KeyboardInterrupt), store.publish() as interrupted_path:
        spark.range(10).write.parquet(f"{interrupted_path}/rows")
        raise KeyboardInterrupt
    assert store.current() == first_path
    with store.publish() as latest_path:
        spark.range(100).write.parquet(f"{latest_path}/rows")
    assert list(store.published()) == [latest_path, first_path]
    assert store.read_all("rows").count() == 101


def test_failed_run_removes_only_its_own_version(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    with store.publish():
        pass
    with pytest.raises(RuntimeError), store.publish() as failed_path:
        spark.range(1).write.parquet(f"{failed_path}/rows")
        raise RuntimeError
    assert [path.name for path in tmp_path.iterdir()] == ["v000001"]


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_require_inputs_accepts_globs_and_raises_on_no_match(spark, tmp_path):
    (tmp_path / "a.csv").touch()
    require_inputs(spark, f"{tmp_path}/*.csv")
    for missing_input in ("b.csv", "*.json"):
        with pytest.raises(FileNotFoundError):
            require_inputs(spark, f"{tmp_path}/{missing_input}")
