"""Session-level helpers: reading the input tables, where jobs write, and cutting lineage.

Jobs write their outputs below one shared root. It is taken, in order, from the session setting
``spark.skein.output.dir``, from ``spark.checkpoint.dir`` (the folder a cluster names for reliable
checkpoints), or, when neither is set in local mode, from a folder below ``spark.sql.warehouse.dir``. Each run
gets a fresh sub-folder so that runs never see each other's tables or stream checkpoints.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.skein.output.dir"


def table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table ``<data_dir>/<name>.parquet``; a column list prunes the scan."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext if it is not set yet."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
        elif not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs (tables, staged files, stream checkpoints)."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/skein-output"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder so iterative plans stay short.

    A reliable checkpoint survives the loss of an executor, unlike a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class RoundTables:
    """Per-round tables of an iterative job, written under the shared checkpoint folder.

    Writing a round and reading it back cuts lineage like a reliable checkpoint. Rounds this run
    wrote are deleted once no later round reads them, so repeated runs leave only their last
    round behind.
    """

    def __init__(self, spark: SparkSession, job: str, keep: int = 2):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/skein-rounds/{job}-{uuid.uuid4().hex[:12]}"
        self.keep = keep
        self._written: list[str] = []
        self._count = 0

    def cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next round and return it read back."""
        from skein.sources.writers import delete_own_folder

        path = f"{self.root}/round-{self._count:05d}"
        self._count += 1
        df.write.mode("overwrite").parquet(path)
        self._written.append(path)
        while len(self._written) > self.keep:
            delete_own_folder(self.spark, self._written.pop(0))
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    """Within the block, the session setting ``key`` is ``value``; the previous one is restored."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def cached_partitioning_kept(spark: SparkSession):
    """Within the block, cached plans keep the partitioning they were cached with.

    Adaptive execution may otherwise re-plan a cached plan and forget its hash partitioning, and
    every join with it would shuffle the cached data again. The previous setting is restored.
    """
    return _setting(spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "false")


def shuffles_freed(spark: SparkSession):
    """Within the block, what a query shuffled leaves the disk when the query ends, not when its plan is forgotten.

    For jobs that write each step as a table and read it back: no later step needs the shuffles of an earlier one.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def folders_unsorted(spark: SparkSession, folders: int):
    """Within the block, tables partitioned into at most so many ``folders`` are written without sorting their rows first."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders))
