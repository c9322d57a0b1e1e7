"""File listing and small-file I/O via the Hadoop FileSystem API, supporting any path Spark can read."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

SOURCE_PATH_SQL = """CASE
    WHEN startswith(_metadata.file_path, 'viewfs://aliases/') THEN string(unhex(_metadata.file_name))
    WHEN contains(_metadata.file_path, '%') THEN url_decode(replace(_metadata.file_path, '+', '%2B'))
    ELSE _metadata.file_path
END"""

# Hadoop's default local file system cannot build a checksum path for a file name containing a colon.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Each read defines its own aliases, so Hadoop must not reuse a cached file system.
_ALIAS_OPTIONS = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    **NO_CHECKSUM_OPTIONS,
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    is_local_with_colon = path.startswith("file:") and ":" in path.rsplit("/", 1)[-1]
    return fs.getRawFileSystem() if is_local_with_colon else fs, hadoop_path


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_readable_paths(paths: Sequence[str]) -> tuple[list[str], dict[str, str]]:
    """Return paths and reader options that let Spark read exactly these qualified files, regardless of name.

    Spark skips file names starting with an underscore. Those files, and any with a colon in the name, are aliased
    through Hadoop ViewFs without copying. `SOURCE_PATH_SQL` gives each row's real source path either way.
    """
    readable_paths, options = [], {}
    for path in paths:
        name = path.rsplit("/", 1)[-1]
        if name.startswith("_") or ":" in name:
            readable_paths.append(f"viewfs://aliases/{path.encode().hex()}")
            options[f"fs.viewfs.mounttable.aliases.link./{path.encode().hex()}"] = (
                quote(path, safe="/:@")
            )
            options |= _ALIAS_OPTIONS
        else:
            readable_paths.append(escape_glob(path))
    return readable_paths, options


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly inside `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> list[str]:
    """Return the sorted paths of the non-hidden files in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_paths = []
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        path = status.getPath().toString()
        if path.rsplit("/", 1)[-1].startswith("."):
            continue
        if status.isFile():
            file_paths.append(path)
        elif recursive:
            file_paths.extend(list_files(spark, path, recursive))
    return sorted(file_paths)


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file under `folder` matching the glob `pattern`, keyed by path."""
    fs, glob_path = _get_filesystem_and_path(spark, join(escape_glob(folder), pattern))
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(glob_path) or []
    }


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to `size` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readNBytes(size)
    finally:
        stream.close()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def _get_commit_path(folder: str, number: int) -> str:
    return join(folder, f"{number:012d}.json")


def publish(spark: SparkSession, folder: str, number: int, note: object) -> None:
    """Atomically write `note` as a numbered JSON commit file in `folder`. Never overwrites an existing commit."""
    fs, commit_path = _get_filesystem_and_path(spark, _get_commit_path(folder, number))
    _, temp_path = _get_filesystem_and_path(
        spark, join(folder, f".draft-{uuid.uuid4().hex}")
    )
    write_new_file(spark, temp_path.toString(), json.dumps(note).encode())
    if fs.exists(commit_path) or not fs.rename(temp_path, commit_path):
        raise FileExistsError(f"another writer has published {commit_path.toString()}")


def commit_exists(spark: SparkSession, folder: str, number: int) -> bool:
    """Return whether commit `number` exists in `folder`, without listing the folder."""
    fs, commit_path = _get_filesystem_and_path(spark, _get_commit_path(folder, number))
    return fs.exists(commit_path)


def read_latest(spark: SparkSession, folder: str) -> tuple[int, Any]:
    """Return the number and metadata of the latest commit in `folder`, or `(0, None)` if there is none."""
    fs, glob_path = _get_filesystem_and_path(spark, join(escape_glob(folder), "*.json"))
    commit_files = fs.globStatus(glob_path)
    if not commit_files:
        return 0, None
    # Hadoop sorts matches by name and commit numbers are zero-padded, so the last match is the latest.
    commit_path = commit_files[len(commit_files) - 1].getPath()
    stream = fs.open(commit_path)
    try:
        return int(commit_path.getName().removesuffix(".json")), json.loads(
            stream.readAllBytes()
        )
    finally:
        stream.close()


def make_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    path = join(parent, f"fareline-scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it when the context exits."""
    path = make_scratch_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


class FolderAllocator:
    """Allocates unique folder names under `parent` and only deletes folders that it allocated."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark, self._parent = spark, parent
        self._prefix = f"{prefix}{uuid.uuid4().hex}"
        self._numbers = count()

    def new_name(self) -> str:
        return f"{self._prefix}n{next(self._numbers)}"

    def remove(self, name: str) -> bool:
        """Delete a folder if its name has this allocator's prefix. Returns whether it was deleted."""
        if not name.startswith(self._prefix):
            return False
        fs, hadoop_path = _get_filesystem_and_path(
            self._spark, join(self._parent, name)
        )
        return fs.delete(hadoop_path, True)
