"""Atomic updates across folders: a crash or a bad write at any step leaves either all old or all new rows.

Spark's overwrite deletes the old files before the new ones are validated. A publication reverses that order:

1. The new files are written to a hidden staging folder, where they can be read back and validated.
2. A journal entry listing them is put in place with a single rename. This is the commit point.
3. Old files are moved to a backup folder and new ones are moved in. After a crash, the next caller to find the
   pending entry completes the remaining moves.

Recovery compares file names, so it also repairs a folder that an object store moved only partially. Replaced files are
never deleted. They are kept in `_replaced/<publication>` under the root, at their original relative paths.

Jobs can overlap, such as a slow run and its retry, or a load and a compaction. Concurrency control is optimistic: a
commit is rejected if another publication under the same root has since changed a folder that it replaces or depends on.
There is no cross-process lock, so two simultaneous commits can still miss a conflict.
"""

import datetime as dt
import json
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import starmap
from pathlib import PurePosixPath
from threading import RLock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from trolleyline.sources.files import Files, literal_path

MAX_CONCURRENT_MOVES = 8

_PENDING_ENTRY_PATH = "_journal/pending"

# Publications under the same root are staged concurrently, but serialized from the commit through the last move.
_ROOT_LOCKS = [RLock() for _ in range(64)]


class FolderChange(NamedTuple):
    """A move of the files in `names` from the `staged` folder to the `live` folder. Both are relative to the root.

    `n_replaced` is the number of non-hidden files replaced, used later to check that the backup is still complete.
    """

    live: str
    staged: str | None
    names: list[str]
    replaces: bool
    n_replaced: int | None = None


class ConflictError(OSError):
    """Another job changed data that a publication depends on. Nothing was applied, so it is safe to retry."""


class JournalPosition:
    """A position in a root's journal. A job captures one before reading the rows that it is going to replace."""

    def __init__(self, files: Files, root: str):
        self._files = files
        self._folder = f"{root}/_journal"
        self._new_entries = files.watch(self._folder, "*.json")

    def later_changes(self) -> Iterator[tuple[str, FolderChange]]:
        """Yield (publication name, change) for each change published after this position."""
        for name in self._new_entries():
            entry = json.loads(self._files.read_text(f"{self._folder}/{name}"))
            yield from (
                (entry["name"], FolderChange(*change)) for change in entry["changes"]
            )


class Publication:
    """A set of changes to folders under one root, committed when the `publishing` block exits without an error.

    Staged file names must not collide with those in the live folder. Spark's part file names never do.
    """

    def __init__(self, files: Files, root: str, staging_dir: str):
        self.files = files
        self._root = root
        self._staging = staging_dir
        self.changes: list[FolderChange] = []
        self._premises: list[tuple[PurePosixPath, bool]] = []

    def new_folder(self) -> str:
        """Return a unique path for staging files."""
        return f"{self._staging}/{uuid4().hex}"

    def replace(self, live_path: str, staged_path: str, depth: int = 0) -> None:
        """Replace the live folder with the staged one, or only the matching subfolders `depth` levels down."""
        for subpath in self.files.subfolders(staged_path, depth):
            self._note(live_path + subpath, staged_path + subpath, replaces=True)

    def add(self, live_path: str, staged_path: str, depth: int = 0) -> None:
        """Like `replace`, but append the staged files and keep the existing ones."""
        for subpath in self.files.subfolders(staged_path, depth):
            self._note(live_path + subpath, staged_path + subpath, replaces=False)

    def withdraw(self, live_path: str) -> None:
        """Mark a folder for removal, unless files are staged to replace it."""
        self._note(live_path, None, replaces=True)

    def withdrawn(self) -> list[str]:
        """Return the folders that are marked for removal and have nothing staged so far."""
        return [
            f"{self._root}/{change.live}"
            for change in _deduplicate_by_folder(self.changes)
            if not change.staged
        ]

    def rely_on(self, live_path: str, may_grow: bool = False) -> None:
        """Add a commit precondition that the folder is unchanged. With `may_grow`, concurrent appends are allowed."""
        self._premises.append(
            (
                PurePosixPath(
                    "." if live_path == self._root else self._relative(live_path)
                ),
                may_grow,
            )
        )

    def check_premises(self, since: JournalPosition) -> None:
        """Fail if a folder that is replaced or relied on, or one above or below it, has changed since the mark."""
        changed_by: dict[tuple[PurePosixPath, bool], str] = {}
        descendant_changed_by: dict[tuple[PurePosixPath, bool], str] = {}
        for other_name, change in since.later_changes():
            folder = PurePosixPath(change.live)
            for may_grow in {False, change.replaces}:
                changed_by[folder, may_grow] = other_name
                descendant_changed_by |= {
                    (ancestor, may_grow): other_name for ancestor in folder.parents
                }
        for folder, may_grow in self._premises:
            conflicts = (
                changed_by.get((path, may_grow)) for path in (folder, *folder.parents)
            )
            if other_name := next(
                filter(None, conflicts), descendant_changed_by.get((folder, may_grow))
            ):
                raise ConflictError(
                    f"{other_name} has changed {self._root}/{folder} meanwhile; run the job again"
                )

    def _note(self, live_path: str, staged_path: str | None, replaces: bool) -> None:
        if replaces:
            self.rely_on(live_path)
        names = (
            [
                name
                for name in self.files.names(staged_path, hidden=True)
                if name != "_SUCCESS"
            ]
            if staged_path
            else []
        )
        relative_path = (
            "."
            if live_path == self._root and not replaces
            else self._relative(live_path)
        )
        n_replaced = len(self.files.names(live_path)) if replaces else 0
        self.changes.append(
            FolderChange(
                relative_path,
                staged_path and self._relative(staged_path),
                names,
                replaces,
                n_replaced,
            )
        )

    def _relative(self, path: str) -> str:
        relative_path = path.removeprefix(f"{self._root}/")
        if (
            relative_path == path
            or not relative_path.strip("/.")
            or ".." in relative_path.split("/")
        ):
            raise ValueError(f"{path} is not under {self._root}")
        return relative_path


@contextmanager
def publishing(
    spark: SparkSession,
    root: str,
    name: str | None = None,
    since: JournalPosition | None = None,
) -> Iterator[Publication]:
    """Open a publication, after recovering any interrupted one under this root. The default name is timestamp-based.

    Raises ConflictError on commit if the name is already taken, or if a conflicting publication was committed after
    `since`, which defaults to the current journal position.
    """
    files = Files(spark, root)
    pending_path = f"{root}/{_PENDING_ENTRY_PATH}"
    name = name or f"{dt.datetime.now(dt.UTC):%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"
    _recover_root_and_parent(files, root)
    since, committing = since or JournalPosition(files, root), False
    with files.staging_folder(
        root, is_needed=lambda: committing and files.exists(pending_path)
    ) as staging_dir:
        publication = Publication(files, root, staging_dir)
        yield publication
        if changes := _deduplicate_by_folder(publication.changes):
            with _get_root_lock(files, root):
                _complete_pending_publication(files, root)
                if files.exists(f"{root}/_journal/{name}.json"):
                    raise ConflictError(f"{name} is published under {root} already")
                publication.check_premises(since)
                entry = {
                    "name": name,
                    "committed_at": dt.datetime.now(dt.UTC).isoformat(),
                    "changes": changes,
                }
                files.write_text(f"{staging_dir}/entry", json.dumps(entry))
                committing = True
                files.move(f"{staging_dir}/entry", pending_path)
                _complete_pending_publication(files, root)
                committing = False


def recover_pending_publication(spark: SparkSession, root: str) -> None:
    """Complete any publication that was interrupted after its commit, under `root` or its parent folder."""
    _recover_root_and_parent(Files(spark, root), root)


def get_journal_position(spark: SparkSession, root: str) -> JournalPosition:
    """Return the current position in a root's journal, after recovering any interrupted publication."""
    files = Files(spark, root)
    _recover_root_and_parent(files, root)
    return JournalPosition(files, root)


def was_published(spark: SparkSession, root: str, name: str) -> bool:
    """Return whether a publication with this name has committed changes under `root`."""
    files = Files(spark, root)
    _recover_root_and_parent(files, root)
    return files.exists(f"{root}/_journal/{name}.json")


def read_journal(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per `publication` and changed folder, with the commit time and the `FolderChange` fields."""
    files = Files(spark, root)
    _recover_root_and_parent(files, root)
    journal_paths = (
        [literal_path(f"{root}/_journal")] if files.exists(f"{root}/_journal") else []
    )
    schema = "name string, committed_at timestamp, changes array<array<string>>"
    changes = (
        spark.read.schema(schema)
        .json(journal_paths)
        .selectExpr("*", "explode(changes) AS change")
    )
    return changes.selectExpr(
        "name AS publication",
        "committed_at",
        "change[0] AS live",
        "change[1] AS staged",
        "from_json(change[2], 'array<string>') AS names",
        "boolean(change[3]) AS replaces",
        "int(get(change, 4)) AS n_replaced",
    )


def get_backup_folder(root: str, name: str) -> str:
    """Return the folder that holds the files a publication replaced, at their original paths relative to the root."""
    return f"{root}/_replaced/{name}"


def check_same_rows(written: DataFrame, expected: DataFrame) -> None:
    """Raise unless both DataFrames have the same rows, including duplicates, judged by row count and sum of hashes."""
    signed_hashes = (
        df.select(
            F.lit(sign).alias("sign"),
            _row_hash(df).cast("decimal(20, 0)").alias("hash"),
        )
        for sign, df in ((1, written), (-1, expected))
    )
    count_diff, checksum_diff = (
        DataFrame.union(*signed_hashes)
        .selectExpr("sum(sign)", "sum(sign * hash)")
        .first()
    )
    if count_diff or checksum_diff:
        raise OSError(
            f"The new files do not hold the rows that they should ({count_diff:+} rows); the old ones stay"
        )


def _row_hash(df: DataFrame) -> Column:
    """Hash each row. Spark's hash skips nulls and rejects maps, so add null flags and convert nested values to JSON."""
    atomic_flags = [isinstance(field.dataType, AtomicType) for field in df.schema]
    values = [
        df[i] if is_atomic else F.to_json(df[i])
        for i, is_atomic in enumerate(atomic_flags)
    ]
    return F.xxhash64(*values, *map(F.isnull, values))


def _deduplicate_by_folder(changes: list[FolderChange]) -> list[FolderChange]:
    staged_by_folder = {change.live: change for change in changes if change.staged}
    if len(staged_by_folder) < sum(1 for change in changes if change.staged):
        raise ValueError("A publication can stage files for a folder only once")
    return list(
        ({change.live: change for change in changes} | staged_by_folder).values()
    )


def _get_root_lock(files: Files, root: str) -> RLock:
    return _ROOT_LOCKS[hash(files.full_address(root)) % len(_ROOT_LOCKS)]


def _recover_root_and_parent(files: Files, root: str) -> None:
    """Recover the root and its parent folder, since a job may publish several tables under its target together."""
    if (parent := files.parent(root)) and files.can_see(
        f"{parent}/{_PENDING_ENTRY_PATH}"
    ):
        _complete_pending_publication(files, parent)
    _complete_pending_publication(files, root)


def _complete_pending_publication(files: Files, root: str) -> None:
    with _get_root_lock(files, root):
        if files.exists(pending_path := f"{root}/{_PENDING_ENTRY_PATH}"):
            entry = json.loads(files.read_text(pending_path))
            with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
                list(
                    pool.map(
                        partial(_apply_change, files, root, entry["name"]),
                        starmap(FolderChange, entry["changes"]),
                    )
                )
            files.move(pending_path, f"{root}/_journal/{entry['name']}.json")


def _apply_change(files: Files, root: str, name: str, change: FolderChange) -> None:
    """Apply a change by moving whole folders where possible. A partial earlier attempt is resumed file by file."""
    live_path = f"{root}/{change.live}"
    staged_path = f"{root}/{change.staged}"
    backup_path = f"{get_backup_folder(root, name)}/{change.live}"
    existing = set(files.names(live_path, hidden=True))
    missing = sorted(set(change.names) - existing)
    if missing and not files.exists(staged_path):
        raise FileNotFoundError(
            f"{staged_path} is gone, so {live_path} cannot be replaced"
        )

    # New files are moved in only after all old ones are moved out, so a folder with any new file has no old ones left.
    if change.replaces and existing and len(missing) == len(change.names):
        if files.exists(backup_path):
            _move_files(files, existing, live_path, f"{backup_path}-{uuid4().hex[:8]}")
        else:
            files.move(live_path, backup_path)
    if files.exists(live_path):
        _move_files(files, missing, staged_path, live_path)
    elif change.staged:
        files.move(staged_path, live_path)


def _move_files(
    files: Files, names: Iterable[str], source: str, destination: str
) -> None:
    for name in names:
        files.move(f"{source}/{name}", f"{destination}/{name}")
