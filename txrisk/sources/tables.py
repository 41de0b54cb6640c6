"""Table access by name under a folder of Parquet tables, and scratch paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` (stored as `<name>.parquet`) with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_parquet(df: DataFrame, path: str) -> None:
    """Write `df` as Parquet, replacing earlier output at `path`."""
    df.write.mode("overwrite").parquet(path)


def _file_system(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path) of `path`, wherever it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class VersionedTable:
    """A table that is replaced as a whole while others read it.

    Every `write` makes a new folder below `path`; Spark marks it as complete
    when all its files are there. Readers take the latest complete one, so they
    never find the table missing or half written. A writer removes its own
    versions once `keep` newer ones exist; those of earlier runs stay."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self._spark, self._path, self._keep = spark, path.rstrip("/"), keep
        self._made: list[str] = []

    def write(self, df: DataFrame, version: int) -> None:
        """Store `df` as `version`, a number that never falls. Writing a version
        again adds a folder beside the first."""
        folder = f"{self._path}/version-{version:012d}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        self._made.append(folder)
        while len(self._made) > self._keep:
            files, old = _file_system(self._spark, self._made.pop(0))
            files.delete(old, True)

    def read(self) -> DataFrame:
        """The latest complete version."""
        files, marks = _file_system(self._spark, f"{self._path}/version-*/_SUCCESS")
        complete = sorted(str(f.getPath().getParent()) for f in files.globStatus(marks) or [])
        if not complete:
            raise FileNotFoundError(f"no complete version below {self._path}")
        return self._spark.read.parquet(complete[-1])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output: the session's checkpoint dir."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach, or pass explicit output paths."
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/txrisk-{name}-{uuid.uuid4().hex}"
