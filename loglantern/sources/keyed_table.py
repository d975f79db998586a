"""Upserts and deletes on plain Parquet, for jobs that update a table incrementally."""

import json
import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglantern.errors import InputError
from loglantern.operators.skew import join_lookup
from loglantern.sources import files

_COMPLETE = "_COMPLETE"
# Parquet predicate pushdown works on dates, but not on TIMESTAMP_NTZ columns.
_DATE_RANGE_COLUMNS = ("_since", "_until")
_MANIFEST = "_MANIFEST"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-(\d+)")


class _VersionFolder(NamedTuple):
    """The folder for one write attempt, holding the changes of versions `first` through `last`."""

    first: int
    last: int
    attempt: int

    @property
    def name(self) -> str:
        return "-".join(f"{number:08d}" for number in self)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, single-writer, merge-on-read table that supports upserts and deletes by key.

    Each version is a new folder containing only its changes, so write cost scales with the update
    rather than the table. A version is committed once its marker file exists and is then immutable.
    A restarted job rewrites its last version, and the new attempt supersedes the previous one.

    Every `fold_every` folders are compacted into one, dropping superseded rows. Compacted folders
    are compacted in turn, which keeps both read and write amplification logarithmic.

    A manifest tracks the folders still in use, so lookups do not slow down as history grows. It is
    only an optimization: if it is missing or partially written, a directory listing is used instead.

    Without a `key`, the table is append-only. For skewed keys, `row_id` names a column that distinguishes
    rows within a key and is used for salting. `period` names a row's start and end timestamp columns, so
    that reads can skip data by date; a row's period must then cover that of every row it replaces.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    row_id: str | None = None
    fold_every: int = 16
    period: tuple[str, str] | None = None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        newest_first = sorted(self._folders(), key=lambda folder: -folder.last)
        return next(
            (folder.last + 1 for folder in newest_first if self._is_complete(folder)), 0
        )

    def read(
        self, before_version: int | None = None, dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one preceding `before_version`, optionally only rows overlapping `dates`."""
        return _get_live_rows(
            self._latest_changes(
                self._live(
                    self.next_version() if before_version is None else before_version
                ),
                dates,
            )
        )

    def upsert(
        self, version: int, df: DataFrame, delete: DataFrame | None = None
    ) -> DataFrame:
        """Delete existing rows whose keys appear in `df` or `delete`, then insert `df`.

        Returns the new rows read back from storage, so that callers can reuse them without recomputation.
        """
        if version + 1 < self.next_version():
            raise InputError(
                f"{self.path} is already past version {version}; it belongs to another run."
            )
        self._fold_before(version)
        changes = df.select(
            *StructType.fromDDL(self.schema).names, F.lit(False).alias("_deleted")
        )
        if delete is not None:
            tombstones = delete.select(
                *dict.fromkeys(self.key + (self.period or ())),
                F.lit(True).alias("_deleted"),
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if self.period:
            changes = changes.withColumns(
                {
                    name: F.col(time_col).cast("date")
                    for name, time_col in zip(_DATE_RANGE_COLUMNS, self.period)
                }
            )
        new_folder = self._write(
            version,
            version,
            changes.withColumn("_version", F.lit(version).cast("bigint")),
        )
        return _get_live_rows(self._scan([new_folder]))

    def expired_folders(self) -> list[str]:
        """Return folders that are safe to delete: neither readers nor a retry of the last version need them."""
        latest_version = self.next_version() - 1
        older_folders = {
            folder for folder in self._listed() if folder.last < latest_version
        }
        return [
            f"{self.path}/{folder.name}"
            for folder in sorted(older_folders - set(self._live(latest_version)))
        ]

    def _folders(self, before_version: int | None = None) -> list[_VersionFolder]:
        """Return a superset of the folders needed for the latest snapshot or the one preceding `before_version`."""
        with suppress(json.JSONDecodeError):
            manifest = json.loads(
                files.read_text_file(self.spark, f"{self.path}/{_MANIFEST}")
            )
            if before_version is None or before_version >= manifest["since"]:
                return [_VersionFolder(*folder) for folder in manifest["folders"]]
        return self._listed()

    def _listed(self) -> list[_VersionFolder]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, files.names_in(self.spark, self.path)
        )
        return [_VersionFolder(*map(int, match.groups())) for match in matches if match]

    def _is_complete(self, folder: _VersionFolder) -> bool:
        return files.exists(self.spark, f"{self.path}/{folder.name}/{_COMPLETE}")

    def _live(self, before_version: int) -> list[_VersionFolder]:
        """Return the minimal set of committed folders covering all versions below `before_version`, oldest first."""
        live = []
        for folder in sorted(
            self._folders(before_version), key=lambda f: (f.first, -f.last, -f.attempt)
        ):
            if (
                folder.last < before_version
                and (not live or folder.first > live[-1].last)
                and self._is_complete(folder)
            ):
                live.append(folder)
        return live

    def _scan(
        self, folders: list[_VersionFolder], dates: Sequence[date] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version bigint, _since date, _until date"
        )
        changes = reader.parquet(*[f"{self.path}/{folder.name}" for folder in folders])
        return (
            changes
            if dates is None
            else changes.filter(F.col("_since").isNull() | _overlaps_dates(dates))
        )

    def _latest_changes(
        self, folders: list[_VersionFolder], dates: Sequence[date] | None = None
    ) -> DataFrame:
        changes = self._scan(folders, dates)
        if not self.key or len(folders) < 2:
            return changes
        # Wrap the join key in a struct so that its fields are compared null-safely.
        key = F.struct(*self.key).alias("_key")
        latest_versions = (
            self._scan(folders[1:], dates)
            .groupBy(key)
            .agg(F.max("_version").alias("_latest"))
        )
        if self.row_id:
            joined = join_lookup(
                changes.select("*", key),
                latest_versions,
                ["_key"],
                salt_from=self.row_id,
                how="left",
            )
        else:
            joined = changes.select("*", key).join(latest_versions, "_key", "left")
        return joined.filter(
            F.col("_latest").isNull() | (F.col("_version") == F.col("_latest"))
        ).select(*changes.columns)

    def _fold_before(self, version: int) -> None:
        num_versions = 1
        while version and version % (num_versions * self.fold_every) == 0:
            num_versions *= self.fold_every
        first_version = version - num_versions
        if (
            num_versions > 1
            and len(
                folders := [f for f in self._live(version) if f.first >= first_version]
            )
            > 1
        ):
            changes = self._latest_changes(folders)
            # Tombstones must be retained while an older folder may still contain the deleted rows.
            self._write(
                first_version,
                version - 1,
                changes if first_version else changes.filter(~F.col("_deleted")),
            )

    def _write(
        self, first_version: int, last_version: int, changes: DataFrame
    ) -> _VersionFolder:
        known_folders = self._folders()
        since_version = max(self.next_version() - 1, 0)
        attempts = [
            folder.attempt
            for folder in known_folders
            if folder[:2] == (first_version, last_version)
        ]
        folder = _VersionFolder(
            first_version, last_version, max(attempts, default=-1) + 1
        )
        retained_folders = {
            *self._live(since_version),
            *[f for f in known_folders if f.last >= since_version - 1],
            folder,
        }
        manifest = json.dumps(
            {"since": since_version, "folders": sorted(retained_folders)}
        )
        files.write_text_file(self.spark, f"{self.path}/{_MANIFEST}", manifest)
        (
            changes.sortWithinPartitions(*_DATE_RANGE_COLUMNS)
            if self.period
            else changes
        ).write.parquet(f"{self.path}/{folder.name}")
        files.create_marker(self.spark, f"{self.path}/{folder.name}/{_COMPLETE}")
        return folder


def _overlaps_dates(dates: Sequence[date]) -> Column:
    if len(dates) > 1:
        return _overlaps_dates(dates[::2]) | _overlaps_dates(dates[1::2])
    return (
        (F.col("_since") <= dates[0]) & (F.col("_until") >= dates[0])
        if dates
        else F.lit(False)
    )


def _get_live_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col("_deleted")).drop(
        "_deleted", "_version", *_DATE_RANGE_COLUMNS
    )
