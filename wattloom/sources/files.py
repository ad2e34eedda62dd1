"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import json
import re
from functools import cache
from typing import Any
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class CorruptMetadataError(OSError):
    """Raised when a metadata file exists but can't be parsed."""


@cache
def _java_class(jvm: Any, name: str) -> Any:
    return getattr(jvm, name)


def _hadoop_fs_class(spark: SparkSession, name: str) -> Any:
    return _java_class(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> list[Any]:
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return list(fs.globStatus(hadoop_path) or ())


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match the glob ``pattern``. The list is empty if the folder doesn't exist."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def list_folder_uris(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the URIs of the non-hidden subfolders of ``folder`` that match the glob ``pattern``."""
    paths = [
        status.getPath()
        for status in _glob_status(spark, folder, pattern)
        if status.isDirectory()
    ]
    return [
        path.toUri().toASCIIString()
        for path in paths
        if not path.getName().startswith((".", "_"))
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and host, in the form that Spark readers accept."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_uri_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI path, without scheme or host."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, which resolves to the same location in every process."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``uri`` to a PyArrow file system and path for Python workers, which can't call the Hadoop API."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, creating parent folders as needed. ``target`` must not exist."""
    fs, target_path = _resolve_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _hadoop_fs_class(spark, "Path")(source), target_path
    ):
        raise OSError(f"couldn't move {source} to {target}")


def _resolve_note(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Resolve a metadata path, bypassing local checksum files because two files can't be replaced atomically."""
    fs, hadoop_path = _resolve_path(spark, path)
    is_checksummed = _hadoop_fs_class(
        spark, "ChecksumFileSystem"
    )._java_lang_class.isInstance(fs)
    return fs.getRawFileSystem() if is_checksummed else fs, hadoop_path


def write_metadata(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON value to ``path``, atomically replacing any existing file by renaming a temporary one."""
    fs, hadoop_path = _resolve_note(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        # HDFS and object stores require the OVERWRITE option to rename onto an existing path.
        file_context = _hadoop_fs_class(spark, "FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        rename_enum = _hadoop_fs_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context.rename(temp_path, hadoop_path, options)


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read the value written by :func:`write_metadata`, or return ``None`` if the file doesn't exist.

    Raises :class:`CorruptMetadataError` if the file is not valid JSON.
    """
    fs, hadoop_path = _resolve_note(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError as error:
        raise CorruptMetadataError(path) from error
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named folder. Managed folders are the only paths that this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def delete(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def delete_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
