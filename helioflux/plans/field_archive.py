"""Archive of every numeric weather field of every feed.

Power models need a few weather columns.  This archive keeps all that the
feeds deliver, one row per value, for later analysis and learning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..operators import store
from ..session import checkpointed
from ..sources import feeds, mosmix
from .weather import first_payloads, landed_bulletins

COLUMNS = [*store.ISSUE_KEY, "period_end", "field", "value"]


def bulletin_fields(blocks: DataFrame) -> DataFrame:
    """Every value of accepted bulletin blocks; canonical columns by their own names and units, others as delivered."""
    rules = F.create_map(*(x for element, name, factor in mosmix.ELEMENT_MAP for x in (
        F.lit(element), F.struct(F.lit(name).alias("name"), F.lit(factor).alias("factor")))))
    rows = mosmix.block_values(blocks).withColumn("_rule", F.try_element_at(rules, F.col("element")))
    rows = rows.filter(F.col("_rule").isNotNull() | ~F.col("element").isin(mosmix.WEATHER_COLUMNS))
    return rows.select(F.lit("mosmix").alias("source"), F.col("station").alias("entity"), "issue_time", "period_end",
                       F.coalesce("_rule.name", "element").alias("field"),
                       (F.col("value") * F.coalesce("_rule.factor", F.lit(1.0))).alias("value"))


def archive_all_fields(bulletins: DataFrame, payloads: DataFrame, out: str) -> DataFrame:
    """Add the issues that the archive below ``out`` lacks, and return all of it.

    An issue's first delivery counts.  Issues are looked up by their keys, and
    only new ones are taken apart into values.  Rejected files and payloads go
    to ``quarantine`` with a reason.
    """
    spark = bulletins.sparkSession
    archive = f"{out}/archive"
    read = checkpointed(feeds.read_payloads(payloads))  # bodies are parsed for this only
    store.append_quarantine(mosmix.rejected_blocks(bulletins), f"{out}/quarantine/bulletins", ["file_name", "fetched_at", "station"])
    store.append_quarantine(read.filter("reason is not null").select("provider", "payload_id", "site_id", "fetched_at", "reason"),
                            f"{out}/quarantine/payloads", ["payload_id"])
    blocks = mosmix.first_delivery(mosmix.accepted_blocks(bulletins)).withColumns(
        {"source": F.lit("mosmix"), "entity": F.col("station")})
    of_station = bulletin_fields(store.unstored(blocks, archive, store.ISSUE_KEY))
    chosen = first_payloads(read).withColumns({"source": F.col("provider"), "entity": F.col("site_id").cast("string")})
    new = store.unstored(chosen, archive, store.ISSUE_KEY).select("provider", "site_id", "issue_time", "payload_id")
    hours = feeds.payload_hours(read.join(new, ["provider", "site_id", "issue_time", "payload_id"], "left_semi"))
    of_site = feeds.all_fields(hours).withColumns({"source": F.col("provider"), "entity": F.col("site_id").cast("string")})
    rows = of_station.select(*COLUMNS).unionByName(of_site.select(*COLUMNS)).filter("value is not null and period_end is not null")
    rows = checkpointed(rows.withColumn("issue_date", F.to_date("issue_time")))
    rows.write.mode("append").partitionBy("source", "issue_date").parquet(archive)
    return spark.read.schema(rows.schema).parquet(archive).select(*COLUMNS)


def weather_archive_all_fields(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Archive every numeric field of bulletins and both JSON feeds; without ``out``, in a new folder beside the checkpoints."""
    payloads = catalog.read_table(spark, base, "weather_payloads").unionByName(
        catalog.read_table(spark, base, "more_weather_payloads"))
    return archive_all_fields(landed_bulletins(spark, base), payloads, out or store.fresh_dir(spark, "all-fields"))
