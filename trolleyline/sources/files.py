"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import datetime as dt
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of Spark's `_metadata` column that together identify a file version.
FILE_VERSION = ["file_path", "file_size", "file_modification_time"]
FILE_VERSION_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp"
)


def decode_file_path(file_path: Column | str) -> Column:
    """Decode a `_metadata.file_path`, which Spark returns percent-encoded."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def get_parent_folder(file_path: Column | str) -> Column:
    """Return the decoded parent folder of a `_metadata.file_path`."""
    return decode_file_path(F.regexp_replace(file_path, "/[^/]*$", ""))


def literal_path(address: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", address)


def list_file_versions(spark: SparkSession, address: str) -> DataFrame:
    """Return the FILE_VERSION of each non-empty, non-hidden file at or under a path, without opening any files."""
    listing = spark.read.load(
        literal_path(address), "binaryFile", recursiveFileLookup="true"
    )
    return listing.select(*(f"_metadata.{name}" for name in FILE_VERSION))


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files, including empty ones, without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


class Files:
    """Wrapper around the Hadoop file system for `address`, such as `file:`, `hdfs:` or `s3a:`."""

    def __init__(self, spark: SparkSession, address: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(address).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, address: str) -> bool:
        return self._system.exists(self._path(address))

    def can_see(self, address: str) -> bool:
        """Return whether the path exists and this job has permission to access it."""
        try:
            return self.exists(address)
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "AccessDeniedException",
                "AccessControlException",
            ):
                return False
            raise

    def is_folder(self, address: str) -> bool:
        return self._system.getFileStatus(self._path(address)).isDirectory()

    def names(self, address: str, hidden: bool = False) -> list[str]:
        """List a folder's entry names in sorted order, optionally including `hidden` ones. Empty if it is missing."""
        entries = (
            self._system.listStatus(self._path(address)) if self.exists(address) else ()
        )
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName())[0] not in "._" or hidden
        )

    def watch(self, address: str, pattern: str) -> Callable[[], list[str]]:
        """Return a function listing names matching `pattern` added to the folder since this call. Assumes no deletions.

        Each name takes a separate JVM call, so names are fetched only if the entry count has changed.
        """
        glob_path = self._path(f"{literal_path(address)}/{pattern}")
        initial_entries = self._system.globStatus(glob_path) or ()

        def list_new_names() -> list[str]:
            if len(current_entries := self._system.globStatus(glob_path) or ()) == len(
                initial_entries
            ):
                return []
            initial_names, current_names = (
                {entry.getPath().getName() for entry in listing}
                for listing in (initial_entries, current_entries)
            )
            return sorted(current_names - initial_names)

        return list_new_names

    def subfolders(self, address: str, depth: int) -> list[str]:
        """Return the path suffix of each non-hidden folder `depth` levels below `address`."""
        suffixes = [""]
        for _ in range(depth):
            suffixes = [
                f"{parent}/{name}"
                for parent in suffixes
                for name in self.names(address + parent)
            ]
        return suffixes

    def full_address(self, address: str) -> str:
        """Return the fully qualified path: absolute, with a scheme and no trailing slash."""
        return self._system.makeQualified(self._path(address)).toString()

    def parent(self, address: str) -> str | None:
        """Return the fully qualified path of the parent folder, or None for the file system root."""
        parent = self._system.makeQualified(self._path(address)).getParent()
        return None if parent is None else parent.toString().rstrip("/")

    def size(self, address: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(address)).getLength()

    def modified_at(self, address: str) -> dt.datetime:
        milliseconds = self._system.getFileStatus(
            self._path(address)
        ).getModificationTime()
        return dt.datetime.fromtimestamp(milliseconds / 1000, dt.UTC)

    def check_replaceable(self, address: str) -> None:
        """Raise if the folder is unsafe to overwrite because it contains anything other than Spark output files."""
        n_entries, n_spark_outputs = (
            len(
                self._system.globStatus(
                    self._path(f"{literal_path(address)}/{pattern}")
                )
                or ()
            )
            for pattern in ("*", "{part-,_SUCCESS,_temporary,.spark-staging-}*")
        )
        if n_spark_outputs < n_entries:
            raise FileExistsError(f"{address} holds files that are no output of a job")

    def make_folder(self, address: str) -> None:
        self._system.mkdirs(self._path(address))

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder. The destination must not already exist."""
        path = self._path(destination)
        self._system.mkdirs(path.getParent())
        if self._system.exists(path) or not self._system.rename(
            self._path(source), path
        ):
            raise OSError(f"Could not move {source} to {destination}")

    def write_text(self, address: str, text: str) -> None:
        stream = self._system.create(self._path(address), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, address: str) -> str:
        stream = self._system.open(self._path(address))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    @contextmanager
    def staging_folder(
        self, parent: str, is_needed: Callable[[], bool] = lambda: False
    ) -> Iterator[str]:
        """Yield a new hidden staging folder under `parent`, and delete it on exit unless `is_needed()` is true."""
        staging_path = f"{parent}/_staging-{uuid4().hex}"
        self.make_folder(staging_path)
        try:
            yield staging_path
        finally:
            if not is_needed():
                self._system.delete(self._path(staging_path), True)
