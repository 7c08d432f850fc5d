"""Spark session settings and the shared checkpoint folder.

Every job in the library runs on whatever session the caller passes in.
`build_session` is a convenience for local runs and tests; on a cluster the
session comes from the platform and already names `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that the queries rely on: UTC time for bucket boundaries and day
# partitions, AQE for runtime coalescing and skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Folders written by `stage` in this process, by the id of the frame that reads them.
_STAGED: dict[int, str] = {}
# What the innermost `temporary_tables` block of each thread has to undo.
_BLOCKS = threading.local()


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "telemetra") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = (builder
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "16g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared folder for checkpoints and staged tables.

    `spark.checkpoint.dir`, or the folder the session was given through
    `setCheckpointDir`, is used as it is. Only a local session without either
    gets a fresh temporary folder; on a cluster that would be a different disk
    on each machine, so a missing setting is an error there.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(current)
        return current
    if current := context.getCheckpointDir():
        return current
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    current = tempfile.mkdtemp(prefix="telemetra-ckpt-")
    context.setCheckpointDir(current)
    return context.getCheckpointDir()


def stage(df: DataFrame, name: str = "staged", by: Sequence[str] = (), compression: str | None = None) -> DataFrame:
    """Write `df` once as a Parquet table in the checkpoint folder and read it back.

    This cuts the lineage: later jobs read the staged rows instead of
    recomputing them (decoding or parsing again), and a lost executor costs
    a re-read of shared storage, not a recomputation. Filters on the columns `by`
    read only the files with those values.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.partitionBy(*by).parquet(path, compression=compression)
    staged = spark.read.schema(df.schema).parquet(path)
    _STAGED[id(staged)] = path
    _undo_later(lambda: drop_staged(staged))
    return staged


def keep(df: DataFrame) -> DataFrame:
    """`df`, held by the executors after its first use; for small tables that a job reads several times."""
    df = df.cache()
    _undo_later(df.unpersist)
    return df


def _undo_later(undo: Callable[[], object]) -> None:
    if blocks := getattr(_BLOCKS, "open", None):
        blocks[-1].append(undo)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete and release what `stage` and `keep` store inside the block, once it ends."""
    _BLOCKS.open = [*getattr(_BLOCKS, "open", []), []]
    try:
        yield
    finally:
        for undo in _BLOCKS.open.pop():
            undo()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name beside the session's checkpoints, shared by all executors."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def drop_staged(df: DataFrame) -> None:
    """Delete the files of a table that `stage` wrote in this session, once nothing reads it."""
    path = _STAGED.pop(id(df), None)
    if path is not None:
        jvm = df.sparkSession._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
