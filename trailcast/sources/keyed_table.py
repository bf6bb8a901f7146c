"""Merge-on-read upserts on plain Parquet: each writes a delta directory, and reads return the latest row per key."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.sources import files
from trailcast.workspace import materialize, scratch_scope

# Conventional batch label for a table's initial load.
INITIAL_LOAD_LABEL = "initial"

_COMMIT_MARKER_PATTERN = re.compile(r"/_applied/(\d+)-(snapshot|changes)-([^/]+)\Z")


class _Version(NamedTuple):
    number: int
    is_snapshot: bool
    label: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key.

    An upsert writes only the changed rows; after ``max_changes`` deltas, the next upsert compacts the table into
    a full snapshot. A version is visible only once its commit marker exists, so partial writes are never read.
    The marker records the batch label, so replaying a batch is a no-op. Superseded versions are not deleted.

    With ``append_only`` nothing is merged or compacted: keys must be unique, or the reader must merge their rows.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    max_changes: int = 16
    append_only: bool = False

    def applied(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {version.label for version in self._versions()}

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df`` unless ``label`` is already committed. ``df`` must have one row per key."""
        versions = self._versions()
        if any(version.label == label for version in versions):
            return
        should_compact = (
            not self.append_only and len(self._live(versions)) > self.max_changes
        )
        next_version = versions[-1].number + 1 if versions else 0
        with scratch_scope(self.spark):
            if should_compact:
                changes = materialize(df)
                df = self._overlay(self.read(), changes, changes)
            df.write.parquet(self._folder(next_version), mode="overwrite")
        commit_type = "snapshot" if should_compact or not versions else "changes"
        files.write_text(
            self.spark, f"{self.path}/_applied/{next_version}-{commit_type}-{label}"
        )

    def read(self) -> DataFrame:
        active_versions = self._live(self._versions())
        if not active_versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        snapshot = self.spark.read.schema(self.schema).parquet(
            self._folder(active_versions[0].number)
        )
        if len(active_versions) == 1:
            return snapshot
        reader = self.spark.read.schema(f"{self.schema}, version bigint").option(
            "basePath", self.path
        )
        changes = reader.parquet(
            *[self._folder(version.number) for version in active_versions[1:]]
        )
        if self.append_only:
            return snapshot.unionByName(changes.drop("version"))
        if len(active_versions) == 2:
            return self._overlay(snapshot, changes, changes)
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("version").alias("version")
        )
        return self._overlay(
            snapshot,
            changes.join(latest_versions, latest_versions.columns, "left_semi"),
            latest_versions,
        )

    def deliveries(self, label_prefix: str) -> DataFrame | None:
        """Read the batches of an ``append_only`` table that match ``label_prefix``; return None if there are none."""
        paths = [
            self._folder(version.number)
            for version in self._versions()
            if version.label.startswith(label_prefix)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def _overlay(
        self, existing: DataFrame, changes: DataFrame, changed_keys: DataFrame
    ) -> DataFrame:
        unchanged = existing.join(changed_keys, list(self.key), "left_anti")
        return changes.select(*existing.columns).unionByName(unchanged)

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/version={version_number}"

    def _versions(self) -> list[_Version]:
        matches = map(
            _COMMIT_MARKER_PATTERN.search,
            files.glob_paths(self.spark, f"{self.path}/_applied/*"),
        )
        return sorted(
            _Version(int(match[1]), match[2] == "snapshot", match[3])
            for match in matches
        )

    @staticmethod
    def _live(versions: list[_Version]) -> list[_Version]:
        """Return the latest snapshot and the deltas committed after it."""
        snapshot_index = max(
            (index for index, version in enumerate(versions) if version.is_snapshot),
            default=0,
        )
        return versions[snapshot_index:]
