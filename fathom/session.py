"""Session helpers: a local session for development and shared scratch locations.

On a cluster the session comes from the platform; these helpers only read its
settings. Scratch output (checkpoints, intermediate tables, stream progress)
always goes below the shared folder named by ``spark.checkpoint.dir`` so that
every executor sees it and a lost executor can be replaced without losing work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that make results independent of the machine and let adaptive
# execution split skewed shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.caseSensitive": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fathom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the directory set on
    the SparkContext. When neither is set there is no folder that all executors
    are known to share, so this raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root.rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at the shared root if unset,
    so that iterative estimators (ALS, LDA) can cut their lineage."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/fathom/{label}-{uuid.uuid4().hex[:12]}"


class Workspace:
    """Intermediate tables of one job, written below the shared checkpoint folder.

    Writing a table cuts its lineage: what a lost executor held is read again, not
    computed again. Leaving the ``with`` block removes the tables written in it, except
    those marked ``keep``, on which the job's result still depends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)
        self._made: list[str] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        for path in self._made:
            self._remove(path)
        self._made.clear()

    def table(self, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
        """Write `df` as a table and return it read back."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        if not keep:
            self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def folder(self, name: str) -> str:
        """A new folder for files that tasks write themselves; removed with the tables."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        self._made.append(path)
        return path

    def _remove(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
