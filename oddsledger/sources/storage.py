"""File system helpers for listings and small ``_``-prefixed sidecar files, which Spark ignores.

Locations are URIs, so the same calls work on the driver and on executors.
"""

import json
import re
import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI against the cluster's default file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def literal_path(uri: str) -> str:
    """Escape glob characters in a URI, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", uri)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", uri, re.S
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    file_system, base_path = fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return file_system, base_path.rstrip("/") + path


def _list_names(uri: str, kind: fs.FileType) -> list[str]:
    file_system, path = _resolve(uri)
    if file_system.get_file_info(path).type != fs.FileType.Directory:
        return []
    entries = file_system.get_file_info(fs.FileSelector(path))
    return sorted(entry.base_name for entry in entries if entry.type == kind)


def list_folder_names(uri: str) -> list[str]:
    return _list_names(uri, fs.FileType.Directory)


def list_file_names(uri: str) -> list[str]:
    return _list_names(uri, fs.FileType.File)


def get_file_sizes(uri: str) -> dict[str, int]:
    file_system, path = _resolve(uri)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return {entry.base_name: entry.size for entry in entries if entry.is_file}


def exists(uri: str) -> bool:
    file_system, path = _resolve(uri)
    return file_system.get_file_info(path).type != fs.FileType.NotFound


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve(uri)
    return file_system.open_input_file(path)


def read_bytes(uri: str) -> bytes:
    with open_file(uri) as stream:
        return stream.read()


def write_bytes(uri: str, content: bytes) -> None:
    """Write a small file atomically via a temporary file. Safe to retry."""
    file_system, path = _resolve(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def read_json(uri: str) -> dict | list | None:
    """Parse a small JSON file, or return None if it does not exist."""
    return json.loads(read_bytes(uri)) if exists(uri) else None


def write_json(uri: str, value: dict | list) -> None:
    write_bytes(uri, json.dumps(value, indent=2).encode())


def ensure_folder_creatable(uri: str) -> None:
    """Create a folder's parent. Raise ``OSError`` if that fails or ``uri`` is an existing file."""
    file_system, path = _resolve(uri)
    file_system.create_dir(path.rpartition("/")[0])
    if file_system.get_file_info(path).is_file:
        raise NotADirectoryError(uri)


def can_rename(uri: str) -> bool:
    """Return whether files and folders can be renamed atomically. Object stores copy instead."""
    return _resolve(uri)[0].type_name in ("local", "hdfs")


def move_file(source_uri: str, target_uri: str) -> None:
    (file_system, source), (_, target) = _resolve(source_uri), _resolve(target_uri)
    file_system.create_dir(target.rpartition("/")[0])
    file_system.move(source, target)


def move_folder(source_uri: str, target_uri: str) -> None:
    """Move a folder's contents within a file system: atomically if possible, else file by file."""
    if can_rename(source_uri) and not exists(target_uri):
        return move_file(source_uri, target_uri)
    for name in list_file_names(source_uri):
        move_file(f"{source_uri}/{name}", f"{target_uri}/{name}")
    for name in list_folder_names(source_uri):
        move_folder(f"{source_uri}/{name}", f"{target_uri}/{name}")


class NewFolder:
    """A uniquely named folder, which its creator can therefore safely delete."""

    def __init__(self, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.uri = f"{parent}/{self.name}"

    def discard(self) -> None:
        file_system, path = _resolve(self.uri)
        if exists(self.uri):
            file_system.delete_dir(path)


class StagingFolder(NewFolder):
    """A hidden, uniquely named folder for staging files before they are moved into place."""

    def __init__(self, parent: str, label: str):
        super().__init__(parent, f"_staging-{label}")
        self.label = label

    @staticmethod
    def left_under(parent: str, label: str) -> list[str]:
        """Return the staging folders with this label that earlier runs did not clean up."""
        names = list_folder_names(parent)
        return [
            f"{parent}/{name}"
            for name in names
            if name.rpartition("-")[0] == f"_staging-{label}"
        ]


def utc_timestamp() -> str:
    """Return the current UTC time in ISO 8601, truncated to seconds, as used in sidecar files."""
    return datetime.now(UTC).isoformat(timespec="seconds").replace("+00:00", ".000Z")
