"""Helpers to inspect warehouse data files directly, bypassing Spark."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from pathlib import Path

from tamiz import Warehouse


def list_data_files(warehouse: Warehouse, table: str = "") -> set[Path]:
    """Return the Parquet files of ``table``, or of all tables if it is omitted."""
    return set(Path(warehouse.location.removeprefix("file:"), table).rglob("*.parquet"))


@contextmanager
def touching_only(
    warehouse: Warehouse, table: str, partitions: Collection[str]
) -> Iterator[None]:
    """Fail if the block reads or deletes any of the table's files outside the given partitions."""
    protected_files = [
        file
        for file in list_data_files(warehouse, table)
        if file.parent.name not in partitions
    ]
    original_contents = {file: file.read_bytes() for file in protected_files}
    assert original_contents
    # Zero out the files so that reading any of them raises an error. They are restored below.
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)
