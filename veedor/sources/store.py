"""A directory of versioned Parquet tables, plus JSON reports.

Each write adds a numbered version directory alongside the earlier ones, and readers use the latest
version that has a ``_SUCCESS`` marker::

    core/contratos/v000001/                   superseded
    core/contratos/v000002/                   current
    raw/contratos/v000001/                    current, together with its appended batches
    raw/contratos/v000001+0+000001/           batch "0", first attempt

This means a failed job leaves the previous version readable, a job can read the table it overwrites
and no atomic rename is required. The store never deletes data; see ``Store.superseded``.
"""

import hashlib
import json
import posixpath
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from veedor.session import apply_job_settings
from veedor.sources import files
from veedor.sources.csv import write_csv

COMPRESSION = "zstd"

_NO_VERSION = "v000000"
_VERSION_DIGITS_GLOB = "[0-9]" * 6


class Store:
    """Versioned tables under one root directory. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, or create a temporary one under the shared root."""
        self.spark = apply_job_settings(spark)
        self.root = (
            str(root).rstrip("/")
            if root
            else files.ScratchFolder(spark).remove_on_exit()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        return self._save(rows, self.next_folder(table))

    def append(self, table: str, rows: DataFrame, batch: str | int) -> DataFrame:
        """Append a batch, matching columns by name, and return the stored batch.

        Rewriting a batch supersedes its previous attempt, so replays are idempotent.
        """
        prefix = f"{self.version(table)}+{self.batch_name(batch)}+"
        return self._save(rows, self._numbered(table, prefix))

    @staticmethod
    def batch_name(batch: str | int) -> str:
        if not re.fullmatch(r"[\w-][\w.-]*", str(batch)):
            raise ValueError(
                f"a batch name holds only letters, digits and '_.-', not {batch!r}"
            )
        return str(batch)

    def define_view(self, view: str, table: str, condition: str) -> None:
        """Persist a filtered view of a table, evaluated on each ``read`` from any session."""
        definition = json.dumps({"table": table, "where": condition})
        files.write_text(self.spark, self.path(f"{view}/view.json"), definition)

    def expose(self, table: str) -> DataFrame:
        """Read a table or view and register it as a temp view under its base name."""
        df = self.read(table)
        df.createOrReplaceTempView(posixpath.basename(table))
        return df

    def read(self, table: str) -> DataFrame:
        """Read a view, or a table's current data using the schema of its base version."""
        directories = self.current_folders(table)
        if not directories:
            for path in files.glob_paths(self.spark, self.path(f"{table}/view.json")):
                view = json.loads(files.read_text(self.spark, path))
                return self.read(view["table"]).filter(view["where"])
            raise FileNotFoundError(f"the store at {self.root} has no table {table}")
        base_df = self.spark.read.parquet(directories[0])
        return (
            self.spark.read.schema(base_df.schema).parquet(*directories)
            if directories[1:]
            else base_df
        )

    def exists(self, table: str) -> bool:
        return bool(self.current_folders(table))

    def version(self, table: str) -> str:
        """Return the table's current version, which changes on overwrite but not on append."""
        return max(
            self._committed(table, f"v{_VERSION_DIGITS_GLOB}"), default=_NO_VERSION
        )

    def state(self, table: str) -> str:
        """Return a fingerprint that changes on any write or append, as file names vary per job."""
        directories = self.current_folders(table)
        first_part_files = (
            files.glob_paths(self.spark, f"{directories[0]}/part-00000*")
            if directories
            else []
        )
        names = map(posixpath.basename, directories + first_part_files)
        return hashlib.sha256(" ".join(names).encode()).hexdigest()

    def stream_checkpoint(self, table: str) -> str:
        """Return the checkpoint path of the stream writing to the table; an overwrite resets it."""
        return self.path(f"{table}/checkpoint-{self.version(table)}")

    def export_csv(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write a new version of a CSV export and return its directory."""
        output_dir = self.next_folder(name)
        write_csv(rows, output_dir, partition_by=partition_by)
        return output_dir

    def write_report(self, name: str, content: Any) -> str:
        """Write a small JSON report and return its path."""
        path = self.path(f"reports/{name}.json")
        text = json.dumps(content, ensure_ascii=False, indent=2, default=str)
        files.write_text(self.spark, path, text)
        return path

    def read_report(self, name: str) -> Any:
        return json.loads(
            files.read_text(self.spark, self.path(f"reports/{name}.json"))
        )

    def next_folder(self, name: str) -> str:
        """Return the directory for the next version of a table, export or model."""
        return self._numbered(name, "v")

    def current_folders(self, table: str) -> list[str]:
        """Return the table's current data directories, for tools that read Parquet directly."""
        names = self._committed(table, f"{self.version(table)}*")
        latest_attempts = {tuple(name.split("+")[:2]): name for name in names}
        return [self.path(f"{table}/{name}") for name in latest_attempts.values()]

    def superseded(self, table: str) -> list[str]:
        """Return superseded version and attempt directories that a retention policy may expire."""
        current_dirs = set(self.current_folders(table))
        committed_dirs = (
            self.path(f"{table}/{name}") for name in self._committed(table)
        )
        return [
            directory for directory in committed_dirs if directory not in current_dirs
        ]

    def _committed(self, table: str, pattern: str = "v*") -> list[str]:
        markers = files.glob_paths(self.spark, self.path(f"{table}/{pattern}/_SUCCESS"))
        return sorted(
            posixpath.basename(posixpath.dirname(marker)) for marker in markers
        )

    def _numbered(self, table: str, prefix: str) -> str:
        existing_dirs = files.glob_paths(
            self.spark, self.path(f"{table}/{prefix}{_VERSION_DIGITS_GLOB}")
        )
        next_number = int(existing_dirs[-1][-6:]) + 1 if existing_dirs else 1
        return self.path(f"{table}/{prefix}{next_number:06d}")

    def _save(self, rows: DataFrame, output_dir: str) -> DataFrame:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(output_dir, compression=COMPRESSION)
        return self.spark.read.schema(rows.schema).parquet(output_dir)
