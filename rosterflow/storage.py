"""Path and I/O helpers for storage shared by all executors. None of them overwrite existing data."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from rosterflow.session import is_local

# Most user and message columns have high cardinality, so dictionary encoding them only slows down writes.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    **{
        f"parquet.enable.dictionary#{name}": "true"
        for name in ("topic", "msg_partition", "gender", "url")
    },
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterflow-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/rosterflow/{prefix}-{uuid.uuid4().hex}"


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if ``path`` exists."""
    df.write.options(**PARQUET_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` to a scratch table that is deleted when the application exits.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner accurate
    size statistics.
    """
    path = make_scratch_path(df.sparkSession, "scratch")
    materialized_df = save(df, path, partition_by)
    fs, hadoop_path = _resolve_filesystem(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless ``path`` exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names_descending(
    spark: SparkSession, path: str, pattern: str
) -> Iterator[str]:
    """Yield entry names matching the glob ``pattern`` in descending order, or nothing if the folder is missing.

    Names are fetched lazily from the JVM, so taking the first few is cheap even in a large folder.
    """
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    fs, glob_path = _resolve_filesystem(spark, f"{escaped_path}/{pattern}")
    for status in reversed(fs.globStatus(glob_path) or []):
        yield status.getPath().getName()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, source)
    if not fs.rename(hadoop_path, _hadoop_path(spark, target)):
        raise OSError(f"Could not rename {source} to {target}.")


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically write a small text file without running a Spark job."""
    staging_path = f"{folder}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, staging_path, f"{folder}/{name}")


def read_or_create_text(
    spark: SparkSession, folder: str, name: str, initial_text: str
) -> str:
    """Read a small text file, creating it with ``initial_text`` if it does not exist."""
    if not exists(spark, f"{folder}/{name}"):
        write_text(spark, folder, name, initial_text)
    fs, hadoop_path = _resolve_filesystem(spark, f"{folder}/{name}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def save_unless_empty(df: DataFrame, folder: str, name: str) -> bool:
    """Atomically write ``df`` as a Parquet table unless it is empty. Return whether it was written."""
    spark = df.sparkSession
    staging_path = f"{folder}/_staging-{uuid.uuid4().hex}"
    df.write.options(**PARQUET_OPTIONS).parquet(staging_path)
    # The first task always writes a part file; other tasks do so only if they have rows.
    last_file, *other_files = islice(
        list_names_descending(spark, staging_path, "part-*"), 2
    )
    if (
        not other_files
        and spark.read.schema(df.schema)
        .parquet(f"{staging_path}/{last_file}")
        .isEmpty()
    ):
        fs, hadoop_path = _resolve_filesystem(spark, staging_path)
        fs.delete(hadoop_path, True)
        return False
    rename(spark, staging_path, f"{folder}/{name}")
    return True


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
