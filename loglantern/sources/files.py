"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible URI."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from loglantern.errors import InputError

_PARQUET_MAGIC = b"PAR1"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return "" if it is missing. A concurrent write may cause a partial read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError:
        return ""


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def check_safe_to_overwrite(spark: SparkSession, folder: str, extension: str) -> None:
    """Raise `InputError` if the path contains anything other than previous Spark output in the same format."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    _, output_glob = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{{part-*.{extension}*,_SUCCESS,_temporary}}"
    )
    if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(output_glob) or []):
        raise InputError(
            f"Will not replace {folder}: it holds something other than an earlier {extension} output."
        )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named temporary folder, yield its path and delete it on exit."""
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _find_first_data_file(fs, status):
    if status.isFile():
        return status.getPath() if status.getLen() else None
    children = fs.listStatusIterator(status.getPath())
    while children.hasNext():
        child = children.next()
        if not child.getPath().getName().startswith(("_", ".")) and (
            data_file := _find_first_data_file(fs, child)
        ):
            return data_file
    return None


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file, or a folder's first data file, is Parquet. Raise `InputError` if it is unreadable."""
    try:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        data_file = _find_first_data_file(fs, fs.getFileStatus(hadoop_path))
        if data_file is None:
            return False
        stream = fs.open(data_file)
        try:
            return bytes(stream.readNBytes(len(_PARQUET_MAGIC))) == _PARQUET_MAGIC
        finally:
            stream.close()
    except Py4JJavaError as error:
        raise InputError(
            f"Cannot read {path}: {error.java_exception.getMessage()}"
        ) from error
