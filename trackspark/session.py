"""Session helpers: building a session, the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "trackspark",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster the master, memory and ``spark.checkpoint.dir`` come from the
    submit configuration; this helper is mainly for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(_DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh private folder; a cluster
    session without the setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="trackspark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the tables one job writes, under the shared folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    path = os.path.join(base, "trackspark-work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and drop its lineage.

    Used where a result must stay fixed between the several jobs that read it
    (for example partition-dependent row positions), and around iterative fits.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text without line breaks, such as a model's description, through Spark's own writer."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The text that :func:`write_text` wrote."""
    return spark.read.text(path).first()["value"]


def table_version(spark: SparkSession, folder: str, name: str) -> tuple:
    """Names, sizes and times of a table's files; it changes when the table does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files))


def table_path(folder: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")
