"""Spark session defaults and the shared storage folder used for saved stages."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join splitting and
# broadcast conversion from measured sizes), UTC timestamps and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "distsim", conf: dict | None = None) -> SparkSession:
    """Create or return a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The cluster's shared folder for saved stages: ``spark.checkpoint.dir``.

    Jobs that persist stages or reports write below this folder unless given explicit paths.
    Raises if the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that save stages")
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``.

    The data is written to reliable storage and the lineage is cut, so later stages restart
    from it when an executor is lost.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(df.sparkSession) + "/distsim/checkpoints")
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage that Spark can reach."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found))


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`storage_root` for one run of job ``name``."""
    return f"{storage_root(spark)}/distsim/{name}/{uuid.uuid4().hex}"


_temporary: list[list[SavedStages]] = []


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete all tables that jobs started inside the block have saved, once the block ends.

    For callers that write a job's result themselves inside the block and don't read it from the job again.
    """
    made: list[SavedStages] = []
    _temporary.append(made)
    try:
        yield
    finally:
        _temporary.pop()
        for stages in made:
            stages.keep_only()


class SavedStages:
    """Intermediate tables of one run, written as Parquet below the shared storage folder.

    Reading a saved stage back cuts the lineage: a lost executor costs a re-read, not a recount.
    ``discard`` removes tables that this object wrote and nothing else.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._root = fresh_output_dir(spark, job)
        self._written: set[str] = set()
        for made in _temporary:
            made.append(self)

    def save(self, name: str, df: DataFrame, *folders: str) -> DataFrame:
        """Write ``df`` once under ``name``, in a folder per value of ``folders``, and return the table read back."""
        path = f"{self._root}/{name}"
        df.write.partitionBy(*folders).parquet(path)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        """Delete saved tables that no result still reads."""
        for name in names:
            if name not in self._written:
                raise KeyError(f"{name} was not saved by this run")
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)

    def keep_only(self, *names: str) -> None:
        """Delete all saved tables but ``names``, once no result reads the others."""
        self.discard(*sorted(self._written - set(names)))
