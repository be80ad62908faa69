"""Shared storage: versioned outputs, scratch tables and small metadata files.

Data is never overwritten. To replace an output, a job writes a new version alongside it, and readers
use the latest complete version. All I/O goes through the Hadoop FileSystem API, so paths can be on HDFS
or an object store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwise.functions.numeric import as_doubles
from tillwise.session import (
    WIDE_ROW_SETTINGS,
    fallback_settings,
    is_local,
    run_concurrently,
)

Report = dict[str, DataFrame]

_VERSION_GLOB = "v" + "[0-9]" * 6
_COMPLETION_MARKER = "_complete"
_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each path that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or []
    }


def write_json(
    spark: SparkSession, path: str, content: object, rewrite: bool = False
) -> None:
    """Write a small JSON file. ``rewrite`` allows overwriting and should only be used for pointer files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, rewrite)) as stream:
        stream.write(json.dumps(content, indent=2).encode())


def commit_json(spark: SparkSession, path: str, content: object) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job.")


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of the next version of ``folder`` and mark it complete if the block succeeds.

    If the run fails, the previous version stays current, so readers never see a partial write.
    """
    existing_versions = [
        int(path.rpartition("/v")[2])
        for path in file_sizes(spark, f"{folder}/{_VERSION_GLOB}")
    ]
    path = f"{folder}/v{max(existing_versions, default=0) + 1:06d}"
    yield path
    write_json(
        spark,
        f"{path}/{_COMPLETION_MARKER}",
        {"application": spark.sparkContext.applicationId},
    )


def get_latest_versions(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Return the latest complete version path of each folder that matches a glob pattern, keyed by folder name."""
    markers = sorted(
        file_sizes(spark, f"{pattern}/{_VERSION_GLOB}/{_COMPLETION_MARKER}")
    )
    return {marker.split("/")[-3]: marker.rpartition("/")[0] for marker in markers}


def get_latest_version(spark: SparkSession, folder: str) -> str | None:
    return next(iter(get_latest_versions(spark, folder).values()), None)


def require_version(spark: SparkSession, folder: str) -> str:
    if path := get_latest_version(spark, folder):
        return path
    raise FileNotFoundError(f"{folder} holds no complete version.")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see the same disk, falls back to a folder in its warehouse.
    """
    if (
        root := spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted when its ``scratch_scope``, or else the application, exits."""
    path = f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scratch_paths := _scope_folders.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Results must be written elsewhere by then."""
    scratch_paths: list[str] = []
    token = _scope_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a folder on shared storage and delete it when the block exits."""
    path = create_scratch_folder(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def write_table(
    df: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return a DataFrame that reads it back."""
    with fallback_settings(df.sparkSession, WIDE_ROW_SETTINGS):
        df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_tables(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet tables with the same schema into one DataFrame, which is empty if there are no paths."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table so that it can be reused without recomputation, even after executor loss."""
    # Scratch tables hold mostly high-cardinality numeric columns, which do not benefit from dictionary encoding.
    return write_table(
        df,
        f"{create_scratch_folder(df.sparkSession, label)}/rows",
        {"parquet.enable.dictionary": False},
    )


def write_report(folder: str, tables: Mapping[str, DataFrame]) -> Report:
    """Write each table to the new path ``<folder>/<name>`` and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        lambda name: write_table(as_doubles(tables[name]), f"{folder}/{name}"),
        tables,
    )
