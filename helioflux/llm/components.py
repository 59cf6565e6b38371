"""Session settings, stored tables and connected components for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_utc, fresh_dir


#: Rows that Spark hands to Python at a time.  Texts are large, so few rows keep workers small.
BATCH_ROWS = "1000"


def prepare(spark: SparkSession) -> None:
    """The session settings that the corpus operators rely on."""
    ensure_utc(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") != BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    This cuts lineage with files that outlive a lost executor.
    """
    spark: SparkSession = df.sparkSession
    path = f"{fresh_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _toward_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie every neighbour of a node to the least node among them.

    With ``both_ways`` a node's larger neighbours move, else its smaller ones
    and itself.  Minimum per node folds before the shuffle, and the join
    back is one that adaptive execution can split, so a node with very many
    neighbours does not load a single task.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    out = edges.join(least, "a")
    if both_ways:
        out = out.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = out.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return out.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the least node it reaches.

    Links may repeat, point either way or tie a node to itself; a null end is
    no link.  Nodes without a link to another node are not returned.  The
    number of passes grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.filter("a is not null and b is not null and a != b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")),
                        F.sum(F.hash("b").cast("long"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        edges = stored(_toward_least(_toward_least(edges, True), False), "links")
