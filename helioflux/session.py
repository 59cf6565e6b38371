"""Session settings and the shared working folder.

Every job in this package expects the session time zone to be UTC: feeds
label periods in UTC and day buckets are UTC days unless a zone column says
otherwise.  Jobs that write (archives, views, exports, stream checkpoints)
write below the folder named by ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Only when that setting is absent (a laptop or a
test) is a private temporary folder created and registered in its place.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The solar chain compiles into long generated methods; above the JVM's
    # 8 KB limit they would never be JIT-compiled and run interpreted.  With
    # this limit Spark splits such stages instead (about twice as fast here).
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "helioflux") -> SparkSession:
    """A session with the settings the jobs assume (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all period arithmetic assumes it) and
    keep generated code within JIT-compilable method sizes."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``.

    When the cluster names none (local runs, tests) a private folder is made
    and registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="helioflux-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder below the checkpoint root for one run of a job; Spark makes it when it writes."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
