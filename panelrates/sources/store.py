"""Where jobs keep their tables, and how they replace them safely.

Stored tables live under a shared folder.  By default that is the folder the
cluster names in ``spark.checkpoint.dir``; a local session without one gets a
fresh private folder (never on a cluster, where a machine-local folder would
not be visible to the executors).

Tables that a job updates in place (the merged dimension, the incremental
panel, the regional rate table) are *versioned*: each run writes a new
partition ``_version=<n>`` and then appends ``<n>`` to a small commit table.
Readers see only committed versions, so a run stopped midway leaves the last
committed state intact, and running it again overwrites its own uncommitted
partition instead of doubling it.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

VERSION = "_version"
_COMMITS = "_commits"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session without one gets a new private folder, which is then
    also registered as its checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    folder = tempfile.mkdtemp(prefix="panelrates-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the storage root."""
    return "/".join([storage_root(spark), "tables", *parts])


def write_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> None:
    """Write a table, replacing an earlier copy at the same path."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table back."""
    return spark.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a stored table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # the reader raises when the path is missing or empty
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def materialize(df: DataFrame) -> DataFrame:
    """Compute a table once and cut its lineage (reliable checkpoint in the shared folder).

    For a derived table that a plan reads several times: without it each use
    would recompute the table from the raw inputs.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _commits_schema() -> StructType:
    return StructType([StructField(VERSION, LongType(), False)])


def committed_versions(spark: SparkSession, path: str) -> DataFrame:
    """The commit table of a versioned table (empty when nothing is committed yet)."""
    commits = f"{path}/{_COMMITS}"
    if not path_exists(spark, commits):
        return spark.createDataFrame([], _commits_schema())
    return spark.read.schema(_commits_schema()).parquet(commits)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest committed version, or None before the first commit."""
    row = committed_versions(spark, path).agg(F.max(VERSION).alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write (or rewrite) one version's partition without touching the others.

    The table's schema is kept beside the data, so a version with no rows
    (and a table with no files yet) still reads back with its columns.
    """
    schema_path = f"{path}/_schema"
    df.limit(0).write.mode("overwrite").parquet(schema_path)
    (
        df.withColumn(VERSION, F.lit(version).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(f"{path}/data")
    )


def commit_version(spark: SparkSession, path: str, version: int) -> None:
    """Record a version as complete.  Appending the same number twice is harmless."""
    spark.createDataFrame([(version,)], _commits_schema()).coalesce(1).write.mode("append").parquet(
        f"{path}/{_COMMITS}"
    )


def _read_data(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, f"{path}/_schema"):
        return spark.read.parquet(f"{path}/data")
    columns = spark.read.parquet(f"{path}/_schema")
    schema = StructType(columns.schema.fields + [StructField(VERSION, LongType(), True)])
    return spark.read.schema(schema).parquet(f"{path}/data")


def read_version(spark: SparkSession, path: str, version: int | Column | None = None) -> DataFrame:
    """Rows of one committed version (default: the newest), without the version column."""
    data = _read_data(spark, path)
    if version is None:
        version = committed_versions(spark, path).select(F.max(VERSION)).scalar()
    return data.where(F.col(VERSION) == version).drop(VERSION)


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every committed version (for append-only tables), with the version column."""
    data = _read_data(spark, path)
    commits = committed_versions(spark, path).distinct()
    return data.join(F.broadcast(commits), VERSION, "left_semi")
