"""Issue throttling: keep an issue only when enough minutes have passed since
the last *kept* issue of the same entity.

The rule compares with the last kept issue, not the previous one, so it is a
walk along each entity's issues and not a ``lag``.  Issues are sorted by
entity and time, and each task walks its sorted rows batch by batch.  All it
remembers is the last kept issue, so an entity may have any number of issues.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.timefns import micros


def least_gap_us(limit_minutes: int) -> int:
    """The smallest gap in microseconds that, in minutes rounded half to even, exceeds the limit.

    ``limit + 0.5`` minutes round up if the limit is odd and down if it is even.
    """
    return limit_minutes * 60_000_000 + 30_000_000 + (limit_minutes % 2 == 0)


def throttle_issues(issues: DataFrame, limit_minutes: int, entity: str = "entity",
                    time_col: str = "issue_time", force: bool = False) -> DataFrame:
    """(entity, issue_time, kept) for the distinct issues of each entity; ``force`` keeps all.

    Issues without a time are left out.  Issues without an entity count as
    those of one entity.
    """
    base = issues.select(entity, time_col).filter(F.col(time_col).isNotNull()).distinct()
    if force:
        return base.withColumn("kept", F.lit(True))
    gap = least_gap_us(limit_minutes)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, owner, last = False, None, 0
        for batch in batches:
            kept = []
            for name, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keep = not started or name != owner or at - last >= gap
                if keep:
                    started, owner, last = True, name, at
                kept.append(keep)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kept, pa.bool_())], ["entity", "at", "kept"])

    rows = base.select(F.col(entity).alias("entity"), micros(F.col(time_col)).cast("long").alias("at"))
    schema = T.StructType([*rows.schema.fields, T.StructField("kept", T.BooleanType())])
    walked = rows.repartition("entity").sortWithinPartitions("entity", "at").mapInArrow(walk, schema)
    return walked.select(F.col("entity").alias(entity), F.timestamp_micros("at").alias(time_col), "kept")


def kept_issues(issues: DataFrame, limit_minutes: int, entity: str, time_col: str = "issue_time") -> DataFrame:
    """Only the kept (entity, issue_time) pairs."""
    return throttle_issues(issues, limit_minutes, entity, time_col).filter("kept").drop("kept")


def throttle_arrivals(arrivals: DataFrame, limit_minutes: int, entity: list[str], order: list[str],
                      time_col: str = "issue_time") -> DataFrame:
    """A stream of issues with ``kept``, each compared with the last kept one of its entity as they arrive.

    Issues of one micro-batch are taken in ``order``.  An issue older than the
    last kept one is dropped.  Spark keeps each entity's last kept issue in
    the checkpoint, so neither the split into micro-batches nor a restart
    changes what is kept.  Rows without a time get ``kept`` NULL and do not count.
    """
    gap = least_gap_us(limit_minutes)

    def walk(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(chunks).sort_values(order)
        last = state.get[0] if state.exists else None
        kept = []
        for at in rows["_at"].tolist():
            if at < 0:
                kept.append(None)
                continue
            keep = last is None or at - last >= gap
            last = at if keep else last
            kept.append(keep)
        if last is not None:
            state.update((last,))
        yield rows.drop(columns="_at").assign(kept=pd.array(kept, dtype="boolean"))

    schema = T.StructType([*arrivals.schema.fields, T.StructField("kept", T.BooleanType())])
    at = F.coalesce(micros(F.col(time_col)).cast("long"), F.lit(-1).cast("long"))
    return arrivals.withColumn("_at", at).groupBy(*entity).applyInPandasWithState(
        walk, schema, "last long", "append", GroupStateTimeout.NoTimeout)
