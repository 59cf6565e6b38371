"""The throttle of arriving issues, and the archive of all weather fields."""

from __future__ import annotations

import json
import random

from helioflux.operators.throttle import throttle_arrivals

from .conftest import ts

SCHEMA = "site long, arrival long, issue_time timestamp"


def test_any_split_keeps_the_same_issues(spark, tmp_path):
    from datetime import timedelta
    rng = random.Random(5)
    start = ts("2025-03-24 00:00:00")
    rows = [(rng.randrange(3), i, None if rng.random() < 0.1 else start + timedelta(seconds=30 * rng.randrange(i, i + 240)))
            for i in range(600)]
    want, last = set(), {}
    for site, i, at in rows:
        # minutes rounded half to even, as Python's round does
        if at and (site not in last or round((at - last[site]).total_seconds() / 60) > 58):
            last[site] = at
            want.add(i)
    assert len(want) > 6
    for split in ([600], [1, 250, 600]):
        root, done = f"{tmp_path}/{len(split)}", 0
        for end in split:
            part = rows[done:end]
            spark.createDataFrame(rng.sample(part, len(part)), SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
            stream = spark.readStream.schema(SCHEMA).parquet(f"{root}/in")
            (throttle_arrivals(stream, 58, ["site"], ["arrival"]).writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
            done = end
        got = spark.read.parquet(f"{root}/out").collect()
        assert len(got) == 600 and {r.arrival for r in got if r.kept} == want
        assert {r.arrival for r in got if r.kept is None} == {i for _, i, at in rows if at is None}
