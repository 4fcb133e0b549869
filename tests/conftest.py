import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Row

from starweave.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # On tables this small, compilation and bookkeeping overhead dominate the run time.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
                "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.wholeStage": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(odd_tables.build(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0) for name, table in odd_tables.build().items()
    }
    return odd_tables.write(empty_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def running_queries(spark, request):
    """Submit all queries that the module's selected tests declare with ``parametrize_query``.

    On tables this small, planning dominates query time, so the queries run well concurrently.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in tests if "result" in item.fixturenames]

    def submit_query(query, tables):
        data_dir = request.getfixturevalue(tables)
        return pool.submit(lambda: query(spark, data_dir).toArrow())

    pool = ThreadPoolExecutor(max_workers=6)
    yield {(case["query"], case["tables"]): submit_query(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


@pytest.fixture
def result(running_queries, query, tables):
    """Return the query result as an Arrow table."""
    return running_queries[query, tables].result()


@pytest.fixture
def rows(result):
    return [Row(**record) for record in result.to_pylist()]
