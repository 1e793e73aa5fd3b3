"""Utilities for the cluster's shared file system: atomic writes and durable intermediate data."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from txnwatch.session import is_single_machine


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden ones; empty if it is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch as a single string: one JVM call per entry is slow for a table with many versions.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    entries = f",{listing}".split(f",{fs.getUri().getScheme()}:/")[1:]
    names = map(posixpath.basename, entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_entries(spark: SparkSession, path: str) -> int:
    """Count a directory's entries, including hidden ones; 0 if it is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def make_directory(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, millis, -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as job metadata, to a new file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_atomically(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden staging directory, then rename it to ``target``.

    Readers never see partial output, and existing data is never overwritten.
    """
    if exists(spark, target):
        raise FileExistsError(target)
    staging_dir = (
        f"{posixpath.dirname(target.rstrip('/')) or '.'}/_pending-{uuid.uuid4().hex}"
    )
    write(staging_dir)
    rename(spark, staging_dir, target)


def _register_delete_on_exit(spark: SparkSession, own_folder: str) -> str:
    fs, hadoop_path = _resolve_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
    return own_folder


def _shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single machine may do without one, and gets a new folder until the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _register_delete_on_exit(spark, tempfile.mkdtemp(prefix="txnwatch-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_unique_directory(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named directory under the shared checkpoint directory."""
    return make_directory(
        spark, f"{_shared_root(spark)}/txnwatch-{label}-{uuid.uuid4().hex}"
    )


def create_temp_directory(spark: SparkSession, label: str) -> str:
    """Like ``create_unique_directory``, but delete the directory on application exit."""
    return _register_delete_on_exit(spark, create_unique_directory(spark, label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like ``create_unique_directory``, but delete the directory when the ``with`` block exits."""
    path = create_unique_directory(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, preserving partitioning and row order."""
    _shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    Like ``checkpoint``, this truncates the lineage. It also gives the optimizer accurate size
    statistics, which keeps join plans efficient in iterative jobs.
    """
    spark = rows.sparkSession
    path = f"{create_temp_directory(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
