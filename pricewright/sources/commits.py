"""Atomic commits to plain folders that any tool can read.

A write is staged under `_staged`, committed by a marker file in `_commits`, and then published by
moving its entries into the table folder. Replaced data moves to `_superseded`, which a retention
policy may purge between runs. A job that fails before writing the marker changes nothing; if it
fails afterwards, the next writer completes the moves. Concurrent writers are not supported.

External tools ignore underscore-prefixed names, so they see a single version at a stable path.
While a publish is in progress or interrupted, they see a partial version, whereas `locations`
returns the complete new one. Readers that cannot wait for a writer should use
`sources.named_tables`.
"""

import re
import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pricewright.sources import files, task_files

# Entries are data files and partition folders. Nothing else in a folder is ever read or moved.
_ENTRY_PREFIXES = ("part-", "commit=", "delivery=", "file_key=", "year=")
_ENTRY_PATTERN = re.compile("|".join(_ENTRY_PREFIXES))

# Up to this many entries are moved on the driver, which is faster than launching a Spark job.
_SMALL_LISTING_THRESHOLD = 32


@dataclass(frozen=True)
class Commit:
    """A single write. It supersedes commits from number `since` onward, or all data if `full`.

    `attempt` distinguishes retries of a write, and `label` is writer-defined metadata.
    """

    number: int
    since: int
    full: bool
    attempt: str
    label: str = ""

    @classmethod
    def named(cls, name: str) -> "Commit":
        number, since, *rest = name.split("-", 3)
        return cls(
            int(number), 0 if since == "full" else int(since), since == "full", *rest
        )

    @property
    def name(self) -> str:
        since = "full" if self.full else str(self.since)
        return "-".join(
            filter(None, (f"{self.number:010d}", since, self.attempt, self.label))
        )

    @property
    def entry(self) -> str:
        """The name of this commit's partition folder in a table partitioned by commit."""
        return f"commit={self.name}"


@dataclass(frozen=True)
class CommitLog:
    """The log of committed writes to a folder."""

    spark: SparkSession
    path: str

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, excluding superseded ones."""
        markers = self._markers()
        return [c for c in markers if c is markers[-1] or c.number < markers[-1].since]

    def locations(self) -> list[str]:
        """Return the entry paths of the current snapshot, even if it is only partly published."""
        commits, folders = self.current(), [self.path]
        if commits:
            latest = commits[-1]
            if latest.full and files.exists(self.spark, self.staging(latest)):
                folders = []
            folders += [self.staging(latest), self._incoming(latest)]
        parents = {name: folder for folder in folders for name in self._entries(folder)}
        active = {commit.entry for commit in commits}
        names = (
            name for name in parents if name in active or not name.startswith("commit=")
        )
        return sorted(f"{parents[name]}/{name}" for name in names)

    def read(
        self,
        scan: Callable[[str, list[str]], DataFrame],
        names: Collection[str] | None = None,
    ) -> DataFrame | None:
        """Read the current entries, optionally filtered by `names`. Return None if there are none.

        `scan` takes a parent folder and the entry paths under it, and returns a DataFrame.
        """
        selected = (
            path
            for path in self.locations()
            if names is None or _split_location(path)[1] in names
        )
        by_parent = groupby(selected, lambda path: _split_location(path)[0])
        dfs = [scan(parent, list(paths)) for parent, paths in by_parent]
        return reduce(lambda acc, df: acc.union(df), dfs) if dfs else None

    def is_settled(self) -> bool:
        """Return whether at least one commit exists and the latest is fully published."""
        commits = self.current()
        if not commits or files.exists(self.spark, self.staging(commits[-1])):
            return False
        return not self._count(self._incoming(commits[-1]))

    def recover(self) -> list[Commit]:
        """Complete any interrupted publish and return the current commits. For writers only."""
        commits = self.current()
        if commits:
            self._publish(commits[-1])
        return commits

    def begin(
        self, *, full: bool = False, since: int | None = None, label: str = ""
    ) -> Commit:
        number = max((commit.number + 1 for commit in self.recover()), default=0)
        since = 0 if full else number if since is None else since
        return Commit(number, since, full, secrets.token_hex(4), label)

    def staging(self, commit: Commit) -> str:
        return f"{self.path}/_staged/{commit.name}"

    def finish(self, commit: Commit) -> None:
        files.create_marker(self.spark, f"{self.path}/_commits/{commit.name}")
        self._publish(commit)
        files.remove_own_folder(self.spark, self._incoming(commit))

    @contextmanager
    def committing(self, commit: Commit) -> Iterator[str]:
        """Yield a new staging folder, then commit and publish it if the block succeeds.

        Staged entries replace existing entries with the same name. A no-op write is discarded.
        """
        folder = self.staging(commit)
        yield folder
        if commit.full or self._count(folder):
            files.make_folder(self.spark, folder)
            self.finish(commit)
        else:
            files.remove_own_folder(self.spark, folder)

    def _publish(self, commit: Commit) -> None:
        """Archive superseded entries, then move the staged ones into place.

        The staging folder is renamed between the two steps, so recovery knows where to resume.
        """
        staged = self.staging(commit)
        incoming = self._incoming(commit)
        if files.exists(self.spark, staged):
            superseded = [
                c for c in self._markers() if commit.since <= c.number < commit.number
            ]
            archive = f"{self.path}/_superseded/{commit.name}"
            self._move(
                self.path, archive, named_in=self.path if commit.full else staged
            )
            compacted = self._present(self.path, [c.entry for c in superseded])
            files.move_into(self.spark, self.path, compacted, archive)
            files.move_into(
                self.spark,
                f"{self.path}/_commits",
                [c.name for c in superseded],
                archive,
            )
            files.move(self.spark, staged, incoming)
        self._move(incoming, self.path, named_in=incoming)

    def _move(self, folder: str, target: str, named_in: str) -> None:
        """Move entries from `folder` to `target` if their names exist in the `named_in` folder.

        Large moves run on the executors when they can access the file system.
        """
        n_entries = self._count(named_in)
        if not n_entries or not self._count(folder):
            return
        if n_entries > _SMALL_LISTING_THRESHOLD and task_files.can_open(
            self.spark, folder
        ):
            task_files.move_children(
                self.spark, folder, target, named_in, _ENTRY_PATTERN.match
            )
        else:
            names = self._entries(named_in)
            existing = names if folder == named_in else self._present(folder, names)
            files.move_into(self.spark, folder, existing, target)

    def _present(self, folder: str, names: list[str]) -> list[str]:
        return [name for name in names if files.exists(self.spark, f"{folder}/{name}")]

    def _count(self, folder: str) -> int:
        return files.count(self.spark, folder, f"{{{','.join(_ENTRY_PREFIXES)}}}*")

    def _incoming(self, commit: Commit) -> str:
        return f"{self.staging(commit)}-incoming"

    def _markers(self) -> list[Commit]:
        return list(
            map(Commit.named, files.list_children(self.spark, f"{self.path}/_commits"))
        )

    def _entries(self, folder: str) -> list[str]:
        return list(
            filter(_ENTRY_PATTERN.match, files.list_children(self.spark, folder))
        )


def select_commits_to_compact(
    commits: Sequence[Commit], fan_in: int
) -> Sequence[Commit]:
    """Return the last `fan_in` commits if the oldest of them covers no more writes than the newest.

    This tiered compaction keeps both the commit count and write amplification logarithmic.
    """
    tail = commits[-fan_in:]
    if len(tail) < fan_in or tail[0].full:
        return []
    return (
        tail
        if tail[0].number - tail[0].since <= tail[-1].number - tail[-1].since
        else []
    )


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that ignores leftover output from a killed job.

    Hadoop commits every completed task in the job attempt's staging folder, including tasks from
    an earlier job, unless the attempt has a unique ID.
    """
    attempt_id = secrets.randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def _split_location(location: str) -> list[str]:
    return location.rsplit("/", 1)
