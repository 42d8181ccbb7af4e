"""Session helpers: sensible defaults and the shared working folder."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession

# Defaults a job relies on; every one can be overridden by the cluster config.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orderlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder that jobs write tables, state and checkpoints under.

    It is the folder the cluster names in ``spark.checkpoint.dir``; a session
    that was started without one must have had ``setCheckpointDir`` called.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir for the cluster "
            "or call SparkContext.setCheckpointDir before running a storing job")
    return root.rstrip("/")


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder.

    A session whose configuration names ``spark.checkpoint.dir`` but whose
    SparkContext was given none (the setting arrived after start-up) gets
    that folder registered first.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints that nothing refers to any more.

    It does so when the driver's JVM collects the objects behind them, which a
    driver with little garbage rarely does.  Jobs that go round in a loop ask for
    it once a round, so their disk use does not add up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle partition count (200 when it is not a number)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200
