"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest

from stencilmart.session import build_session
from stencilmart.sources.dataset import SCHEMAS, load_folder_tables, create_local_df
from stencilmart.sources.tables import TableFamily
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import lowered_size_limits, get_sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    remote_dir = tmp_path_factory.mktemp("remote")
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Simulate cluster storage with a second file system accessible only via the Hadoop API.
        "spark.hadoop.fs.viewfs.mounttable.store.link./data": remote_dir.as_uri(),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler; the test queries are too short to benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return build_session("local[*]", options)


@pytest.fixture
def family(spark):
    return TableFamily.scratch(spark, "test")


@pytest.fixture
def query_database(family, monkeypatch):
    """Redirect writes from the predefined queries to this test's database and return it."""
    monkeypatch.setattr(TableFamily, "scratch", lambda _spark, _label: family)
    return family


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema (or input table name) and rows."""
    return lambda schema, *rows: create_local_df(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def odd(spark, odd_folder):
    return load_folder_tables(spark, odd_folder)


@pytest.fixture
def as_if_huge(spark):
    with lowered_size_limits(spark):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["sample", "odd_as_if_huge"])
def folder(request):
    """Provide the sample tables, then the edge-case tables with large-input code paths forced."""
    if request.param == "sample":
        return get_sample_folder("sf0.01")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("odd_folder")
