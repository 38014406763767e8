"""Helpers for paths, small JSON records and staging directories on any Hadoop file system."""

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_TEMP_SUFFIX = ".draft"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, rather than a directory or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def literal_pattern(uri: str) -> str:
    """Decode a URI and escape its glob characters so Spark treats it as a literal path."""
    return _escape_glob(unquote(uri))


def _expand_glob(
    spark: SparkSession, pattern: str
) -> tuple[JavaObject, list[JavaObject]]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs, [status.getPath() for status in fs.globStatus(hadoop_path) or ()]


def list_canonical_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the canonical, glob-escaped path of each file or directory matching ``pattern``."""
    paths = []
    for path in _expand_glob(spark, pattern)[1]:
        scheme, _, rest = path.toString().partition(":")
        paths.append(
            _escape_glob(
                f"{scheme}:{os.path.realpath(rest) if scheme == 'file' else rest}"
            )
        )
    if not paths:
        raise FileNotFoundError(f"nothing at {pattern}")
    return paths


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and directories matching ``pattern``."""
    fs, paths = _expand_glob(spark, pattern)
    return sum(fs.getContentSummary(path).getLength() for path in paths)


def _rename_with_overwrite(
    spark: SparkSession, source: JavaObject, target: str
) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, source, target_path, options)


def publish_single_part_file(
    spark: SparkSession, staging_dir: str, target: str
) -> None:
    """Move the single Spark part file in ``staging_dir`` to its final path."""
    (part,) = _expand_glob(spark, f"{_escape_glob(staging_dir)}/part-*")[1]
    _rename_with_overwrite(spark, part, target)


def publish_parts(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Move any Spark part files from ``staging_dir`` to ``target_dir``."""
    fs, target_path = _resolve_hadoop_path(spark, target_dir)
    fs.mkdirs(target_path)
    for part in _expand_glob(spark, f"{_escape_glob(staging_dir)}/part-*")[1]:
        _rename_with_overwrite(spark, part, f"{target_dir}/{part.getName()}")


def _read_file_bytes(fs: JavaObject, hadoop_path: JavaObject) -> bytes:
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Read the JSON value at ``path``, or return ``default`` if none has been written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return json.loads(_read_file_bytes(fs, hadoop_path))
    # Some file systems delete the target before renaming the temp file. After a crash in between,
    # the temp file holds the complete record. Invalid JSON means a partial write, so ignore it.
    temp_path = hadoop_path.suffix(_TEMP_SUFFIX)
    if fs.exists(temp_path):
        with suppress(json.JSONDecodeError):
            return json.loads(_read_file_bytes(fs, temp_path))
    return default


def write_record(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON value to a temp file and rename it, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(_TEMP_SUFFIX)
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(json.dumps(value, indent=2, default=str).encode())
    _rename_with_overwrite(spark, temp_path, path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, deleted on success and kept on failure."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    yield path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
