"""Test helpers that record the output path, physical plan and input split size of each DataFrame write."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrameWriter


@dataclass(frozen=True)
class RecordedWrite:
    path: str
    columns: list[str]
    plan: str
    scan_bytes: int

    @property
    def shuffles(self) -> int:
        """Count the shuffles above the plan's first broadcast exchange, excluding the lookup table's own small shuffle."""
        return len(re.findall(r"\bExchange ", self.plan.split("BroadcastExchange")[0]))

    @property
    def in_small_tasks(self) -> bool:
        return self.scan_bytes <= 8 * 1024**2


class RecordedWrites(list):
    def to(self, folder: str) -> list[RecordedWrite]:
        """Return the writes to the named folder, asserting that there is at least one."""
        matching_writes = [write for write in self if f"/{folder}" in write.path]
        assert matching_writes
        return matching_writes


@contextmanager
def watched_writes() -> Iterator[RecordedWrites]:
    writes = RecordedWrites()

    def wrap_with_recording(method):
        def record_and_write(
            writer: DataFrameWriter, path: str | None = None, *args, **kwargs
        ):
            df = writer._df
            scan_bytes = int(
                df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes").rstrip(
                    "b"
                )
            )
            writes.append(
                RecordedWrite(
                    path or "",
                    df.columns,
                    df._jdf.queryExecution().simpleString(),
                    scan_bytes,
                )
            )
            return method(writer, path, *args, **kwargs)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                wrap_with_recording(getattr(DataFrameWriter, method_name)),
            )
        yield writes
