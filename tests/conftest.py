"""Shared fixtures for the Spark session and test data snapshots."""

import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tamiz import Deliveries, Warehouse, build_session
from tamiz.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tamiz.schema import SALES
from tamiz.scratch import materialize
from tamiz.sources import csv_records
from tamiz.warehouse.sandbox import new_sandbox, sandbox_from_snapshot
from tests.odd_data import write_messy_snapshot
from tests.plans import enable_write_plan_capture
from tests.worked_example import EXAMPLE_CSV

# The tests run thousands of tiny plans and write as many tiny files, and Hadoop spawns a process
# per file. Fast JIT compilation and cheap process launches matter more than peak throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms2g"
)
if sys.platform == "linux":
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={warehouse_dir} {JVM_OPTIONS}",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # A large UTC offset and DST transitions at midnight expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    return build_session("tamiz tests", settings)


@pytest.fixture(scope="session", autouse=True)
def watched_writes() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as monkeypatch:
        enable_write_plan_capture(monkeypatch)
        yield


@pytest.fixture(scope="session")
def snapshots() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_snapshot(snapshots) -> str:
    return os.path.join(snapshots, "sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot(snapshots) -> str:
    return os.path.join(snapshots, "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory) -> str:
    return write_messy_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def example_file(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("example") / "ventas.csv"
    path.write_text(EXAMPLE_CSV, encoding="utf-8")
    return str(path)


@pytest.fixture(scope="session")
def example_feed(spark, example_file) -> DataFrame:
    return materialize(Deliveries.read(spark, example_file).feed())


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def huge_settings() -> dict:
    """Settings that force large-scale code paths on small inputs: salting and many partitions."""
    return {
        BROADCAST_BYTES_SETTING: -1,
        HOT_KEY_ROWS_SETTING: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.openCostInBytes": 1,
    }


@pytest.fixture
def as_if_huge(configure, huge_settings, monkeypatch) -> None:
    monkeypatch.setattr(csv_records, "BLOCK_BITS", 2)
    configure(huge_settings)


@pytest.fixture(params=["small", "odd"])
def snapshot(request) -> str:
    """Provide the regular snapshot, then the edge-case snapshot with large-scale query plans."""
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_snapshot")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return new_sandbox(spark)


@pytest.fixture
def stocked(spark, odd_snapshot) -> Warehouse:
    """A warehouse preloaded with the edge-case sales data."""
    return sandbox_from_snapshot(spark, odd_snapshot, SALES)


@pytest.fixture
def stop_once(monkeypatch) -> Callable:
    """Make a warehouse method raise the first time it is called on the given table."""

    def inject_failure(method: str, table: str) -> None:
        original = getattr(Warehouse, method)

        def fail_once(self, name, *args, **kwargs):
            if name != table:
                return original(self, name, *args, **kwargs)
            monkeypatch.setattr(Warehouse, method, original)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Warehouse, method, fail_once)

    return inject_failure
