import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from kentro.plans.lineage import CHECKPOINT_DIR_KEY
from kentro.session import get_local_session
from tests.helpers import LAYOUT_CONFS, Tables, collect_rows, settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[8,2]",
        # On tables this small, the JVM's optimizing compiler takes more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = get_local_session(8, "4g", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return Tables(str(data_dir))


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark):
    """Yield the small standard tables, or the edge-case tables with hot keys split across tasks."""
    layout_name = {"small": "whole", "odd": "spread"}[request.param]
    with settings(spark, LAYOUT_CONFS[layout_name]):
        yield request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def rows_from(request, spark, tables):
    """Yield a function that returns the collected rows of a ``query``.

    A module's queries run concurrently because a single query leaves cores idle.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(8)

    def run_query(query):
        return collect_rows(query(spark, tables.folder))

    futures = {query: pool.submit(run_query, query) for query in queries}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=LAYOUT_CONFS)
def layout(request, spark):
    """Run a test once for each execution path that can be selected based on data size."""
    with settings(spark, LAYOUT_CONFS[request.param]):
        yield request.param
