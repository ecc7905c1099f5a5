"""Helpers to capture and inspect a job's physical plans, including those of intermediate writes."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.streaming import DataStreamWriter

from tests.compare import records

CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = ("EvalPython", "InArrow", "InPandas")

_captured_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_operators(plans: Iterable[str], operators: Iterable[str]) -> set[str]:
    """Return the subset of ``operators`` that appear in any of the plans."""
    return {operator for plan in plans for operator in operators if operator in plan}


def find_file_scans(plans: Iterable[str], substring: str) -> list[str]:
    """Return the FileScan lines in the plans that contain ``substring``."""
    lines = (line for plan in plans for line in plan.splitlines())
    return [line for line in lines if "FileScan" in line and substring in line]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plan of each DataFrame written by this thread or by a stream it starts."""
    token = _captured_plans.set([])
    try:
        yield _captured_plans.get()
    finally:
        _captured_plans.reset(token)


def enable_write_plan_capture(monkeypatch) -> None:
    """Patch batch and streaming writes to enable ``written_plans`` until the patches are undone."""
    original_write = ClassicDataFrame.write.fget
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_write(df: DataFrame):
        if (plans := _captured_plans.get()) is not None:
            plans.append(get_physical_plan(df))
        return original_write(df)

    def patched_foreach_batch(writer: DataStreamWriter, func):
        plans = _captured_plans.get()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _captured_plans.set(plans)
            func(batch_df, batch_id)

        return original_foreach_batch(writer, process_batch)

    monkeypatch.setattr(ClassicDataFrame, "write", property(patched_write))
    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


def run_query(query, spark: SparkSession, snapshot: str) -> tuple[list[dict], set[str]]:
    """Return a query's rows and any cross-join or Python operators in its result or write plans."""
    with written_plans() as plans:
        result_df = query(spark, snapshot)
    return records(result_df), find_operators(
        [*plans, get_physical_plan(result_df)], CROSS_JOIN_OPERATORS + PYTHON_OPERATORS
    )
