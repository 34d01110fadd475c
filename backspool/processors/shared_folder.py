"""Write small Parquet files directly from a task, without waiting for the Spark job to commit."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq

# These Parquet features aren't worth their overhead for files with only a few rows.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


class SharedFolder:
    """A folder, given by its full URI, that pyarrow can reach from the executors: a mount, HDFS or an object store."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        self._opened: tuple[pyarrow.fs.FileSystem, str] | None = None

    def put(self, name: str, table: pa.Table) -> None:
        """Atomically write or replace one file, so that readers never see a partial write."""
        file_system, folder = self._open()
        # Spark ignores files whose names start with an underscore.
        with file_system.open_output_stream(f"{folder}/_{name}") as temp_file:
            pq.write_table(table, temp_file, **_PLAIN_PARQUET_OPTIONS)
        file_system.move(f"{folder}/_{name}", f"{folder}/{name}.parquet")

    def has(self, name: str) -> bool:
        file_system, folder = self._open()
        return file_system.get_file_info(f"{folder}/{name}.parquet").is_file

    def _open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        if self._opened is None:
            file_system, folder = pyarrow.fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", self.uri)
            )
            file_system.create_dir(folder)
            self._opened = file_system, folder
        return self._opened
