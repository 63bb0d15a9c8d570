"""Stage tables on shared storage.

Stage tables live under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Each run writes its intermediate stages to a new folder
of its own. Tables that outlive a run are published by renaming a finished
staging folder into place, as the next cohort version or the next snapshot
of a replaced table, so a stopped run leaves them unchanged and nothing is
deleted.
"""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def stage_root(spark: SparkSession) -> str:
    """Shared folder for stage tables and checkpoints.

    A session on one machine may leave it unset and gets the SQL warehouse;
    on a cluster that would be each executor's own disk, so it is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name``."""
    return f"{stage_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def fingerprint(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of the files of a table: changes when the table does."""
    fs, p = filesystem(spark, path)
    status = fs.getFileStatus(p)
    files = fs.listStatus(p) if status.isDirectory() else [status]
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files of a table."""
    fs, p = filesystem(spark, path)
    return fs.getContentSummary(p).getLength()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = filesystem(spark, src)
    _, d = filesystem(spark, dst)
    fs.mkdirs(d.getParent())
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists. Only one of several writers succeeds."""
    fs, p = filesystem(spark, path)
    fs.mkdirs(p.getParent())
    if fs.exists(p):
        return False
    try:
        fs.create(p, False).close()
    except Py4JJavaError as e:
        if not fs.exists(p):
            raise e
        return False
    return True


def rename_next(spark: SparkSession, src: str, prefix: str, number: int) -> int:
    """Move a finished folder to the first free ``<prefix><number>`` from
    ``number`` on, and return that number.

    A writer first claims the number with a file of its own, so two writers
    never move to the same place."""
    folder, _, name = prefix.rpartition("/")
    while True:
        target = f"{prefix}{number}"
        if not path_exists(spark, target) and create_new(spark, f"{folder}/_claimed/{name}{number}"):
            rename(spark, src, target)
            return number
        number += 1


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table to a new folder of this run and return it read
    back, which cuts the lineage of what follows. An existing folder is an
    error, never overwritten."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """A table folder whose write finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


class RunLog:
    """Numbered notes in a folder, of which the last one counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _notes(self) -> list[tuple[int, str]]:
        names = (name.partition("-") for name in list_children(self.spark, self.path))
        return sorted((int(number), note) for number, _, note in names if number.isdigit())

    def last(self) -> str | None:
        notes = self._notes()
        return notes[-1][1] if notes else None

    def append(self, note: str) -> None:
        notes = self._notes()
        create_new(self.spark, f"{self.path}/{notes[-1][0] + 1 if notes else 1}-{note}")


class VersionedTable:
    """Parquet table partitioned by an integer ``version``; runs append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            m = _VERSION_DIR.match(name)
            if m and is_committed(self.spark, f"{self.path}/{name}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def greatest_version(self) -> int:
        v = self.versions()
        return v[-1] if v else 0

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number.

        The rows are written to a hidden staging folder first and renamed to
        ``version=N`` only after Spark has committed them.
        """
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        return rename_next(self.spark, staging, f"{self.path}/version=", self.greatest_version() + 1)

    def read(self, empty_schema) -> DataFrame:
        """Every committed version; an empty frame of ``empty_schema`` (which
        includes ``version``) before the first append."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], empty_schema)
        return self.spark.read.option("basePath", self.path).parquet(
            *[f"{self.path}/version={v}" for v in versions]
        )


_SNAPSHOT_DIR = re.compile(r"^snapshot=(\d+)$")


class SnapshotTable:
    """A table replaced as a whole by each run.

    Every replacement is written to a hidden staging folder and renamed to
    the next ``snapshot=N`` only after Spark has committed it; readers see
    the newest committed snapshot. Replacing is therefore atomic, a stopped
    run leaves the previous rows in place, and no earlier data is deleted
    (retention of old snapshots is left to the storage's lifecycle rules).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshots(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            m = _SNAPSHOT_DIR.match(name)
            if m and is_committed(self.spark, f"{self.path}/{name}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self.snapshots())

    def current_path(self) -> str:
        snaps = self.snapshots()
        if not snaps:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        return f"{self.path}/snapshot={snaps[-1]}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def staging_dir(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def publish(self, staging: str) -> str:
        """Move a finished staging folder into place as the next snapshot."""
        snaps = self.snapshots()
        number = rename_next(self.spark, staging, f"{self.path}/snapshot=", (snaps[-1] + 1) if snaps else 1)
        return f"{self.path}/snapshot={number}"

    def replace(self, df: DataFrame) -> DataFrame:
        staging = self.staging_dir()
        df.write.mode("errorifexists").parquet(staging)
        return self.spark.read.parquet(self.publish(staging))
