"""A keyed table kept as committed versions, with a log of applied batches.

Each load run writes a complete new copy of the table and a report of the
batches it processed into a fresh directory, then commits by creating one
small commit file that names them. A version without a commit file is a run
that stopped before it finished; it is never read, so readers and restarted
runs see either the whole result of a run or none of it. Commit files are
created without overwrite, so two writers cannot both commit the same
version.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.sources import files

COMMITS = "_commits"


@dataclass(frozen=True)
class Version:
    """One committed version: its number, where its data lies, and how many batches it applied.

    ``total`` counts the batches applied since the table was created. A version
    that ``corrects`` reports batches anew that earlier versions reported.
    """

    number: int
    table: str
    report: str | None
    batches: int
    total: int
    corrects: bool = False


class VersionedTable:
    """A table under ``root`` that changes only by committing new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._read: dict[str, Version] = {}  # commits never change, so each is opened once

    def _commit_dir(self) -> str:
        return f"{self.root}/{COMMITS}"

    def _commit_names(self) -> list[str]:
        """The names of all commit files, oldest first."""
        commit_dir = self._commit_dir()
        if not files.exists(self.spark, commit_dir):
            return []
        return [name for name, _ in files.data_files(self.spark, commit_dir) if name.endswith(".json")]

    def _version(self, name: str) -> Version:
        if name not in self._read:
            self._read[name] = Version(**json.loads(files.read_marker(self.spark, f"{self._commit_dir()}/{name}")))
        return self._read[name]

    def versions(self) -> list[Version]:
        """Every committed version, oldest first."""
        return [self._version(name) for name in self._commit_names()]

    def latest(self) -> Version | None:
        names = self._commit_names()
        return self._version(names[-1]) if names else None

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self) -> DataFrame:
        """The table as of the latest committed version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(latest.table)

    def reports(self) -> DataFrame | None:
        """The latest report of every batch, or None if no batch was ever applied."""
        reported = [v for v in self.versions() if v.report]
        if not reported:
            return None
        reports = self.spark.read.parquet(*[v.report for v in reported])
        if any(v.corrects for v in reported):
            columns = F.struct(*reports.columns)
            reports = reports.groupBy("batch_id").agg(F.max_by(columns, "version").alias("last")).select("last.*")
        return reports.drop("version")

    def staging(self, number: int) -> tuple[str, str]:
        """Fresh table and report directories for an attempt at a version."""
        attempt = f"{self.root}/v{number:010d}-{uuid.uuid4().hex[:12]}"
        return f"{attempt}/table", f"{attempt}/report"

    def commit(self, number: int, table: str, report: str | None, batches: int, *, corrects: bool = False) -> Version:
        """Publish a fully written version; fails if the number is taken."""
        before = self.latest()
        version = Version(number, table, report, batches, batches + (before.total if before else 0), corrects)
        files.write_marker(self.spark, f"{self._commit_dir()}/{number:010d}.json", json.dumps(asdict(version)))
        return version
