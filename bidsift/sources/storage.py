"""Helpers for the cluster's shared directory, checkpoints and JSON sidecar files.

Paths can use any Hadoop-compatible filesystem, such as `hdfs://`, an object store or local disk.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from bidsift.errors import InputError

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def resolve_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set the checkpoint directory if it is unset.

    The directory must be configured except in local mode, where it defaults to a warehouse subdirectory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/bidsift"
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the shared directory."""
    return (
        output_dir
        or f"{resolve_shared_dir(spark).rstrip('/')}/bidsift-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it recursively on exit."""
    temp_dir = resolve_output_dir(spark)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    resolve_shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising `InputError` if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).toArrow().to_pylist()
    if len(rows) > max_rows:
        raise InputError(f"Expected at most {max_rows:,} {description}")
    return [Row(**row) for row in rows]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def all_matches_are_dirs(spark: SparkSession, pattern: str) -> bool:
    """Return whether every path that matches a glob pattern is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return all(status.isDirectory() for status in fs.globStatus(hadoop_path) or ())


def hash_file_metadata(spark: SparkSession, path: str) -> int | None:
    """Hash data file paths, sizes and modification times without reading contents. Return None if no files exist."""
    if not glob_exists(spark, path):
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in `folder` that match a glob pattern, or an empty list if `folder` is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
