"""Versioned Parquet tables, updated in named steps without overwriting existing files.

Each step writes its own directory, then commits by creating the next numbered marker in `_done`,
which lists the active directories. Readers use the latest marker, so partial writes are never
visible and the previous version stays readable. Writes are idempotent: a step listed in the marker
is skipped, which makes restarts safe. Concurrent writers are not supported.
"""

import json
import math
import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casedesk.sources.files import create_marker, exists, read_marker, stored_bytes

TARGET_FILE_BYTES = 128 * 1024 * 1024

# A marker retains this many recent writes, even inactive ones. Must exceed what a restart replays.
RECENT_WRITES = 32


class CommittedWrite(NamedTuple):
    """Metadata for a committed write. The dot-joined fields form its directory name."""

    number: str
    mode: str
    step: str
    attempt: str


class StoredTable:
    """A Parquet table made up of the latest `replace` and every subsequent `append`.

    Reading an unwritten table returns an empty DataFrame if `schema` is given and raises otherwise.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._on_record: list[CommittedWrite] = []

    def steps(self) -> list[str]:
        """Return the names of the active and recent steps, oldest first."""
        return [write.step for write in self._writes()]

    def exists(self) -> bool:
        """Check whether any step has been committed."""
        return bool(self.steps())

    def has(self, step: str) -> bool:
        """Check whether the given step has been committed."""
        return step in self.steps()

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot, excluding superseded ones."""
        return [self._folder(write) for write in _get_active_writes(self._writes())]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        paths = self.folders()
        if self._schema and not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self._read(paths)

    def read_step(self, step: str) -> DataFrame:
        """Read the rows written by the given step."""
        return self._read(
            [self._folder(write) for write in self._writes() if write.step == step]
        )

    def append(self, df: DataFrame, step: str) -> None:
        """Append rows to the table. No-op if the step is already committed."""
        self._write(df, "append", step)

    def replace(self, df: DataFrame, step: str, **writer_options) -> None:
        """Replace the table's contents. No-op if the step is already committed."""
        self._write(df, "replace", step, **writer_options)

    def compact(self, step: str, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files if the table has more than twice the target file count."""
        df = self.read()
        target_file_count = math.ceil(stored_bytes(df) / target_file_bytes)
        if len(df.inputFiles()) > 2 * target_file_count:
            self.replace(df.coalesce(target_file_count), step)

    def _write(self, df: DataFrame, mode: str, step: str, **writer_options) -> None:
        if not re.fullmatch(r"[\w-]+", step):
            raise ValueError(
                f"A step is named with letters, digits, '_' and '-', not {step!r}."
            )
        previous_writes = self._writes()
        if any(write.step == step for write in previous_writes):
            return
        version = int(previous_writes[-1].number) + 1 if previous_writes else 1
        write = CommittedWrite(f"{version:09d}", mode, step, uuid.uuid4().hex[:8])
        df.write.options(**writer_options).parquet(self._folder(write))
        writes = [*previous_writes, write]
        writes = max(_get_active_writes(writes), writes[-RECENT_WRITES:], key=len)
        create_marker(self.spark, self._marker(version), json.dumps(writes))
        self._schema, self._on_record = df.schema, writes

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(
                f"The rows asked for have not been stored in {self.path}."
            )
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths)

    def _writes(self) -> list[CommittedWrite]:
        """Return the latest marker's writes, using exponential search from the cached version."""
        latest_version = cached_version = (
            int(self._on_record[-1].number) if self._on_record else 0
        )
        stride = 1
        while stride:
            if exists(self.spark, self._marker(latest_version + stride)):
                latest_version = latest_version + stride
                stride = stride * 2
            else:
                stride //= 2
        if latest_version > cached_version:
            entries = json.loads(read_marker(self.spark, self._marker(latest_version)))
            self._on_record = [CommittedWrite(*fields) for fields in entries]
        return self._on_record

    def _marker(self, version: int) -> str:
        return f"{self.path}/_done/{version:09d}"

    def _folder(self, write: CommittedWrite) -> str:
        return f"{self.path}/{'.'.join(write)}"


def _get_active_writes(writes: list[CommittedWrite]) -> list[CommittedWrite]:
    replace_indices = [
        index for index, write in enumerate(writes) if write.mode == "replace"
    ]
    return writes[max(replace_indices, default=0) :]
