"""Atomic commits on plain Parquet.

Every write goes to a new directory and becomes visible only once a commit marker points to it, so a
job that fails midway leaves the previous state readable. No data is ever overwritten or deleted.
A manifest tracks the live commits, which avoids listing every marker. Concurrent writers are not
supported.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from gavel.operators.joins import key_range_predicate, lookup_join
from gavel.operators.tasks import repartition_by_size
from gavel.sources.files import is_file, list_names, read_json, write_json
from gavel.sources.tables import create_small_df

# Number of commits at the same level that are compacted into one.
FOLD_FACTOR = 16
# In `read_history`, the current row for each key has the lowest value in this column.
AGE = "_age"

# Parquet skips files and pages using min/max key statistics. Small pages and no dictionary (which
# would have to be read for any page) keep a batch from reading much beyond its own keys.
_KEYED_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 2048,
    "parquet.enable.dictionary": False,
}

# The first and last version that a commit covers, inclusive.
VersionRange = tuple[int, int]


@dataclass(frozen=True)
class Commit:
    """A committed data directory covering versions `first` through `last`."""

    first: int
    last: int
    folder: str
    note: dict[str, Any]


class CommitLog:
    """Tracks the committed data directories under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._manifest = f"{path}/_live.json"

    def commits(self) -> Iterator[Commit]:
        """Iterate over all commits, newest first, breaking ties by widest version range."""
        names = list_names(self._spark, f"{self._path}/_commits")
        ranges = (
            tuple(map(int, name.removesuffix(".json").split("-"))) for name in names
        )
        return filter(
            None, (self.open(*bounds) for bounds in _sort_newest_first(ranges))
        )

    def latest(self) -> Commit | None:
        """Return the latest commit, or `None` if the log is empty."""
        return next((self.open(*bounds) for bounds in self._live_spans()), None)

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        return next((last + 1 for _, last in self._live_spans()), 0)

    def covering(self, before: int | None = None) -> list[Commit]:
        """Return the fewest commits that cover all versions below `before`, newest first."""
        ranges = self._live_spans()
        if ranges and before is not None and before < ranges[0][1]:
            ranges = self._all_spans()
        return [self.open(*bounds) for bounds in _resolve_commit_chain(ranges, before)]

    def superseded(self) -> list[str]:
        """Return the marker and data paths no longer needed by new readers or a replayed batch."""
        live = self._live_spans()
        stale = (
            c
            for c in self.commits()
            if (c.first, c.last) not in live and c.last < live[0][1]
        )
        return [
            path for c in stale for path in (self._marker(c.first, c.last), c.folder)
        ]

    def open(self, first: int, last: int) -> Commit | None:
        """Load the commit for this exact range, or return `None` if its marker is incomplete."""
        marker = read_json(self._spark, self._marker(first, last))
        if marker is None:
            return None
        return Commit(first, last, f"{self._path}/{marker['folder']}", marker["note"])

    @contextmanager
    def commit(
        self,
        metadata: dict[str, Any] | None = None,
        version_range: VersionRange | None = None,
    ) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it if the block succeeds.

        Without a `version_range`, the commit supersedes all earlier commits.
        """
        first, last = version_range or (0, self.next_version())
        dir_name = f"v{last}-{uuid.uuid4().hex[:12]}"
        yield f"{self._path}/{dir_name}"
        write_json(
            self._spark,
            self._marker(first, last),
            {"folder": dir_name, "note": metadata or {}},
        )
        live = _ranges_to_retain([(first, last), *self._live_spans()])
        write_json(self._spark, self._manifest, {"spans": live})

    def _marker(self, first: int, last: int) -> str:
        return f"{self._path}/_commits/{first}-{last}.json"

    def _all_spans(self) -> list[VersionRange]:
        return [(commit.first, commit.last) for commit in self.commits()]

    def _live_spans(self) -> list[VersionRange]:
        # The manifest may be unreadable while it is being replaced; fall back to the markers.
        with suppress(Py4JJavaError):
            if is_file(self._spark, self._manifest):
                if manifest := read_json(self._spark, self._manifest):
                    return list(map(tuple, manifest["spans"]))
        return _ranges_to_retain(self._all_spans())


def _sort_newest_first(ranges: Iterable[VersionRange]) -> list[VersionRange]:
    return sorted(set(ranges), key=lambda bounds: (-bounds[1], bounds[0]))


def _resolve_commit_chain(
    ranges: Iterable[VersionRange], before: int | None
) -> list[VersionRange]:
    chain = []
    for first, last in _sort_newest_first(ranges):
        if before is None or last < before:
            chain.append((first, last))
            before = first
    return chain


def _ranges_to_retain(ranges: Sequence[VersionRange]) -> list[VersionRange]:
    """Return the ranges ending at the latest version and those needed to read the previous one."""
    latest = max((last for _, last in ranges), default=0)
    return _sort_newest_first(
        [bounds for bounds in ranges if bounds[1] == latest]
        + _resolve_commit_chain(ranges, latest)
    )


class VersionedTable:
    """A merge-on-read table of versioned batches, each of which writes only its own rows.

    With a `key`, batches are upserted; without one, they are appended. Commits are compacted as
    they accumulate, so both the number of directories a reader opens and the number of times a row
    is rewritten grow only logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, key: Sequence[str] = ()
    ) -> None:
        self.log = CommitLog(spark, path)
        self.key = list(key)
        self._spark = spark
        self._columns = columns
        self._schema = StructType.fromDDL(columns)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding `before`. Key filters are pushed down."""
        return self._merge(self.log.covering(before))

    def read_keys(
        self, keys_df: DataFrame, before: int | None = None, onward: bool = False
    ) -> DataFrame:
        """Read the rows matching `keys_df`, whose columns are a prefix of the table's key.

        With `onward`, the last of those columns matches any value at or above its minimum in each
        group. Other rows are skipped at scan time where key ranges allow, and are never shuffled.
        """
        commits = self.log.covering(before)
        if not commits:
            return self._merge(commits)
        long_cols = [
            field.name for field in keys_df.schema if field.dataType == LongType()
        ]
        *group_cols, range_col = keys_df.columns
        bounds_df = (
            keys_df.union(keys_df.withColumn(range_col, F.lit(2**63 - 1)))
            if onward
            else keys_df
        )
        candidates = self._stack(commits).filter(
            key_range_predicate(bounds_df, *long_cols)
        )
        if onward:
            lower_bounds = keys_df.groupBy(*group_cols).agg(
                F.min(range_col).alias("_lowest")
            )
            matched = lookup_join(candidates, lower_bounds, group_cols).filter(
                F.col(range_col) >= F.col("_lowest")
            )
        else:
            matched = lookup_join(
                candidates, keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return self._merge(commits, matched)

    def read_history(self) -> DataFrame:
        """Read the current rows plus some superseded ones, avoiding the shuffle in `read`."""
        return self._stack(self.log.covering())

    def read_batch(self, version: int) -> DataFrame:
        """Read the rows written by a single version."""
        return self._merge([self.log.open(version, version)])

    def last_note(self) -> dict[str, Any]:
        """Return the latest batch's commit metadata, or an empty dict if there is none."""
        version = self.log.next_version() - 1
        return self.log.open(version, version).note if version >= 0 else {}

    def write_batch(
        self,
        df: DataFrame,
        version: int | None = None,
        metadata: dict[str, Any] | None = None,
    ) -> DataFrame:
        """Commit `df` as `version` (by default the next one) and return the stored rows.

        Rows must be unique by key. Repeating the latest version writes nothing, so replaying a
        batch is idempotent.
        """
        expected = self.log.next_version()
        version = expected if version is None else version
        if version < expected - 1:
            raise ValueError(
                f"Version {version} is behind the table, which is at {expected - 1}."
            )
        if version >= expected:
            self._commit(df, (version, version), metadata)
            self._fold(version)
        return self.read_batch(version)

    def _fold(self, version: int) -> None:
        num_versions = 1
        while (version + 1) % (num_versions * FOLD_FACTOR) == 0:
            num_versions *= FOLD_FACTOR
        if num_versions > 1:
            to_compact = [
                commit
                for commit in self.log.covering()
                if commit.last > version - num_versions
            ]
            self._commit(self._merge(to_compact), (to_compact[-1].first, version))

    def _commit(
        self,
        df: DataFrame,
        version_range: VersionRange,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        output_df = df.to(self._schema)
        if self.key:
            output_df = output_df.repartitionByRange(*self.key).sortWithinPartitions(
                *self.key
            )
        with self.log.commit(metadata, version_range) as commit_dir:
            output_df.write.options(
                **(_KEYED_WRITE_OPTIONS if self.key else {})
            ).parquet(commit_dir)

    def _stack(self, commits: Sequence[Commit]) -> DataFrame:
        dfs = [self._spark.read.schema(self._schema).parquet(c.folder) for c in commits]
        dfs = dfs or [create_small_df(self._spark, [], self._columns)]
        dfs_with_age = (df.withColumn(AGE, F.lit(age)) for age, df in enumerate(dfs))
        return reduce(DataFrame.union, dfs_with_age)

    def _merge(
        self, commits: Sequence[Commit], filtered_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._stack(commits) if filtered_df is None else filtered_df
        if self.key and len(commits) > 1:
            if filtered_df is None:
                df = repartition_by_size(df, df.count(), *self.key)
            is_latest = (
                F.row_number().over(Window.partitionBy(*self.key).orderBy(AGE)) == 1
            )
            df = df.withColumn("_newest", is_latest).filter("_newest")
        return df.select(*self._schema.names)
