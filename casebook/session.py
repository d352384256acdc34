"""Session settings and the shared work folder the jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "casebook.workspace"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Ticket times are UTC instants and all text renderings are UTC, so the
    session time zone is fixed to UTC. Adaptive execution re-plans joins and
    coalesces shuffle partitions at run time, and splits skewed join partitions.
    Whole-stage code generation is kept on for full-width ticket rows.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # The ticket contract has 60 fields (six of them lists); the default limit
    # of 100 fields, nested ones included, switches whole-stage code generation
    # off for every projection over the full row, which is ~20x slower here.
    if int(spark.conf.get("spark.sql.codegen.maxFields", "100")) < 400:
        spark.conf.set("spark.sql.codegen.maxFields", "400")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name it; a local session without one gets a fresh folder
    of its own, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casebook-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (layers, reports, models, audit), the same in each session."""
    conf = spark.conf.get(WORKSPACE_CONF, None)
    if conf:
        return conf.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    # Not the checkpoint folder itself: Spark opens a new one below this in each session.
    return (shared.rstrip("/") if shared else checkpoint_root(spark)) + "/casebook"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{workspace(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_uneven(df: DataFrame) -> bool:
    """Whether there are fewer partitions than cores, or one of them holds over twice a core's share of the rows.

    A row group of a Parquet file is read by one task, whatever the number of partitions, so a large
    file written as one group has a single partition with rows. Only rows are counted here, no
    column is read for it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return True
    rows, most = df.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    return (most or 0) * cores > 2 * (rows or 0)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows evenly over at least as many partitions as the cluster has cores.

    For CPU-heavy row work (tokenising, n-grams) on inputs stored in few large
    blocks; inputs that are spread well enough are left as they are,
    so most large tables pay no extra shuffle. Streams are left as they are.
    """
    if df.isStreaming or not is_uneven(df):
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))


def spread_once(df: DataFrame) -> DataFrame:
    """Like ``spread``, for rows that several steps read: an uneven table is written to the shared folder first.

    The files stay as long as the checkpoint folder keeps them.
    """
    even = spread(df)
    return df if even is df else stored(even)


def stored(df: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back, so that no later step derives them again."""
    folder = f"{checkpoint_root(df.sparkSession)}/spread/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
