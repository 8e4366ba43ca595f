import os
from pathlib import Path

import pytest

from fleetcarbon.session import SHUFFLE_PARTITIONS, WIDENED_PARTITIONS, build_session
from fleetcarbon.sources.warehouse import Warehouse
from tests import tables

# The tests run many plans on tiny tables, so the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """A session in a daylight saving time zone, to expose time zone dependence. Failed tasks are retried once."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def unsized(spark, monkeypatch):
    """A session with shuffle partitions unset and a tiny target partition size, so sample tables count as large."""
    monkeypatch.setattr("fleetcarbon.session.PARQUET_BYTES_PER_PARTITION", 100)
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.unset(SHUFFLE_PARTITIONS)
    yield spark
    spark.conf.unset(WIDENED_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


@pytest.fixture(scope="session")
def small_city() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def city() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Edge-case tables containing ties, nulls, boundary values and extreme values."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Tables containing no trips."""
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash at a chosen point."""


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a single failure into a Warehouse method for a table, after allowing `skip` matching calls."""

    def inject_failure(method: str, table: str, skip: int = 0) -> type[Exception]:
        original_method = getattr(Warehouse, method)
        calls = []

        def fail_once(self, name, *args, **kwargs):
            if name == table:
                calls.append(name)
                if len(calls) == skip + 1:
                    raise SimulatedCrash(f"{method} {table}")
            return original_method(self, name, *args, **kwargs)

        monkeypatch.setattr(Warehouse, method, fail_once)
        return SimulatedCrash

    return inject_failure
