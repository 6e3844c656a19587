"""History, diffs and rollback of publications.

A rerun can succeed and still write bad data, for example when a retailer blocks it halfway. The files it replaced are
retained until `_replaced` expires. Until then they can be diffed against the live data and restored by file moves alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.sources.files import Files
from trolleyline.sources.lake import LakeTable
from trolleyline.sources.publishing import (
    FolderChange,
    read_journal,
    publishing,
    get_backup_folder,
)


def publication_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the change history of a partitioned lake or a job's target, with one row per publication and folder.

    The `action` is created, replaced, withdrawn or extended. Only the journal is read. It omits the first write of a
    table that is fully recomputed on every run, because that write replaced nothing.
    """
    return read_journal(spark, root.rstrip("/")).selectExpr(
        "publication",
        "committed_at",
        "live AS folder",
        """CASE WHEN NOT replaces THEN 'extended'
                WHEN staged IS NULL THEN 'withdrawn'
                WHEN n_replaced = 0 THEN 'created'
                ELSE 'replaced' END AS action""",
        "size(filter(names, name -> name NOT RLIKE '^[._]')) AS new_files",
        "n_replaced AS replaced_files",
    )


def undo_publication(
    spark: SparkSession,
    root: str,
    publication: str,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Roll back a publication, either entirely or only at and below `folders`, and return the history.

    Folders that it created are removed. The rollback is itself a publication, so it is atomic and can be undone too.
    It fails without changing anything if a folder has changed since, if the backup files have expired, or if the
    publication also appended to a table, because the job that appended those rows would not add them again.
    """
    root = root.rstrip("/")
    with publishing(spark, root) as rollback:
        revision = Revision.of(spark, root, publication)
        if not all(change.replaces for change in revision.changes):
            raise ValueError(f"{publication} extended a table, which cannot be undone")
        for change in (
            revision.changes if folders is None else revision.changes_in(folders)
        ):
            live_path = f"{root}/{change.live}"
            if rollback.files.names(live_path) != sorted(
                name for name in change.names if name[0] not in "._"
            ):
                raise ValueError(
                    f"{live_path} has changed since {publication}, or was put back already"
                )
            if backup_path := revision.kept_folder(change):
                rollback.replace(live_path, backup_path)
            else:
                rollback.withdraw(live_path)
    return publication_history(spark, root)


def diff_replaced_rows(
    table: LakeTable, columns: Sequence[str], publication: str | None = None
) -> DataFrame:
    """Diff the rows that a publication replaced against the current rows. Defaults to the latest replacement.

    Returns each combination of `columns` values whose `copies_before` and `copies_after` differ. Only partitions with
    replaced files are read, and identical rows are pre-aggregated before the shuffle.
    """
    spark, root = table.spark, table.journal_root()
    files = Files(spark, root)
    table_folder = (
        None if table.partition_by else files.full_address(table.path).rsplit("/", 1)[1]
    )
    old_paths, new_paths, backup_root = [], [], root
    if publication := publication or _find_latest_replacement(
        spark, root, table_folder
    ):
        revision = Revision.of(spark, root, publication)
        backup_root = get_backup_folder(root, publication)
        for change in (
            revision.changes_in([table_folder]) if table_folder else revision.changes
        ):
            if backup_path := revision.kept_folder(change):
                old_paths.append(backup_path)
                new_paths.append(f"{root}/{change.live}")
    before = table.read_folders(old_paths, backup_root)
    after = table.read_folders([*filter(files.exists, new_paths)], root)
    return (
        before.selectExpr(*columns, "true AS _is_old")
        .union(after.selectExpr(*columns, "false"))
        .groupBy(*columns)
        .agg(
            *exprs(
                "count_if(_is_old) AS copies_before",
                "count_if(NOT _is_old) AS copies_after",
            )
        )
        .filter("copies_before != copies_after")
    )


@dataclass(frozen=True)
class Revision:
    """A completed publication under `root`, with one change per folder."""

    files: Files
    root: str
    name: str
    changes: Sequence[FolderChange]

    @classmethod
    def of(cls, spark: SparkSession, root: str, name: str) -> "Revision":
        changes = (
            read_journal(spark, root)
            .filter(F.col("publication") == name)
            .select(*FolderChange._fields)
            .collect()
        )
        if not changes:
            raise ValueError(f"The journal of {root} has no publication {name}")
        return cls(Files(spark, root), root, name, [*map(FolderChange._make, changes)])

    def changes_in(self, folders: Sequence[str]) -> list[FolderChange]:
        """Return the changes at or below `folders`, which are relative to the root. Raises if a folder has none."""
        prefixes = tuple(f"{folder.strip('/')}/" for folder in folders)
        for prefix in prefixes:
            if not any(f"{change.live}/".startswith(prefix) for change in self.changes):
                raise ValueError(f"{self.name} changed nothing in {prefix}")
        return [
            change for change in self.changes if f"{change.live}/".startswith(prefixes)
        ]

    def kept_folder(self, change: FolderChange) -> str | None:
        """Return a change's backup folder, or None if it replaced no files. Raises if the backup is incomplete."""
        if not change.replaces or change.n_replaced == 0:
            return None
        backup_path = f"{get_backup_folder(self.root, self.name)}/{change.live}"
        if len(self.files.names(backup_path)) != change.n_replaced:
            raise FileNotFoundError(
                f"{backup_path} no longer has all the files that {self.name} replaced"
            )
        return backup_path


def _find_latest_replacement(
    spark: SparkSession, root: str, folder: str | None
) -> str | None:
    changes = read_journal(spark, root).filter("replaces")
    changes = changes.filter(F.col("live") == folder) if folder else changes
    return changes.selectExpr("max_by(publication, committed_at)").first()[0]
