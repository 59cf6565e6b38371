"""Cleaning and aligning grid-market reports per zone issue.

An *issue* is one download of a zone's reports, keyed by (zone, issue_time).
Reports arrive long: one row per (report, series, flow, period_start).  Every
step here is keyed by the issue, so windows partition by (zone, issue_time,
...) and never span issues; per-issue sizes are bounded by the download
window (about three days of 15-minute slots).

Report names: load, genForecast, renewDayAhead, renewIntraday, genActual,
prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import add_seconds, micros, round_to_step_half_even, utc_midnight

REPORTS = ["load", "genForecast", "renewDayAhead", "renewIntraday", "genActual", "prices"]
ISSUE = ["zone", "issue_time"]
REPORT_COLUMNS = ["zone", "issue_time", "report", "series", "series_pos", "flow", "period_start", "value"]
COUPLED_PRICE_ZONE = "DE_LU"
ROWS_PER_TASK = 150_000


def read_grid_reports(raw: DataFrame) -> DataFrame:
    """Long report rows of the six known reports; exact repeats count once."""
    return known_reports(raw).distinct()


def known_reports(raw: DataFrame) -> DataFrame:
    """Landed rows of the six known reports, repeats included."""
    return raw.filter(F.col("report").isin(REPORTS)).select(
        "zone", F.col("fetched_at").alias("issue_time"), "report", "series", "series_pos", "flow", "period_start", "value")


def tasks_for(rows: DataFrame) -> int:
    """Tasks that get about ``ROWS_PER_TASK`` of the ``rows`` each, so that a task's memory does not grow with their number.

    ``rows`` are counted and so should be at hand, not computed twice.
    """
    return rows.count() // ROWS_PER_TASK + 1


def report_window(issue_time: Column) -> tuple[Column, Column]:
    """Download window of an issue: [t - 1 day, UTC midnight of t + 2 days), 15-min rounded."""
    start = round_to_step_half_even(add_seconds(issue_time, -86400), 900)
    end = round_to_step_half_even(add_seconds(utc_midnight(issue_time), 2 * 86400), 900)
    return start, end


def clip_report_window(reports: DataFrame) -> DataFrame:
    start, end = report_window(F.col("issue_time"))
    return reports.filter((F.col("period_start") >= start) & (F.col("period_start") < end))


def price_source_issue(issues: DataFrame, price_issues: DataFrame) -> DataFrame:
    """For each (zone, issue_time), the zone and issue whose prices it uses.

    Zones starting with 'DE', and 'LU', use the coupled zone's newest issue
    not after their own (an as-of lookup done as a union of the two issue
    lists ordered by time within the source zone, at issue granularity);
    other zones use their own issue.
    """
    coupled = F.col("zone").startswith("DE") | (F.col("zone") == "LU")
    targets = issues.select(*ISSUE).distinct().withColumn(
        "src_zone", F.when(coupled, F.lit(COUPLED_PRICE_ZONE)).otherwise(F.col("zone")))
    own = targets.filter(~coupled).select(*ISSUE, "src_zone", F.col("issue_time").alias("src_issue"))
    borrowers = targets.filter(coupled)
    sources = price_issues.filter(F.col("zone") == COUPLED_PRICE_ZONE).select(
        F.col("zone").alias("src_zone"), F.col("issue_time").alias("t"), F.col("issue_time").alias("src_issue"),
        F.lit(None).cast("string").alias("zone"), F.lit(0).alias("_ord")).distinct()
    asks = borrowers.select("src_zone", F.col("issue_time").alias("t"), F.lit(None).cast("timestamp").alias("src_issue"),
                            "zone", F.lit(1).alias("_ord"))
    w = Window.partitionBy("src_zone").orderBy("t", "_ord").rowsBetween(Window.unboundedPreceding, 0)
    resolved = (sources.unionByName(asks)
                .withColumn("src_issue", F.last("src_issue", ignorenulls=True).over(w))
                .filter(F.col("_ord") == 1)
                .select("zone", F.col("t").alias("issue_time"), "src_zone", "src_issue"))
    return own.unionByName(resolved)


def on_the_hour() -> Column:
    return (F.minute("period_start") == 0) & (F.second("period_start") == 0)


def attach_prices(issues: DataFrame, reports: DataFrame, resolution_min: int = 60) -> DataFrame:
    """Price rows (zone, issue_time, period_start, price) each issue uses."""
    prices = reports.filter(F.col("report") == "prices")
    if resolution_min == 60:
        prices = prices.filter(on_the_hour())
    src = price_source_issue(issues, prices.select("zone", "issue_time"))
    p = prices.select(F.col("zone").alias("src_zone"), F.col("issue_time").alias("src_issue"),
                      "series", "series_pos", "period_start", "value")
    joined = src.join(p, ["src_zone", "src_issue"], "inner")
    return (joined.groupBy(*ISSUE, "period_start")
            .agg(F.min_by("value", F.struct("series_pos", "series")).alias("price")))


def clean_generation(reports: DataFrame) -> DataFrame:
    """Actual generation per (zone, issue, series, period_start); consumption dropped.

    A period where a type reports a non-null consumption but no (or a NULL)
    aggregated generation counts as zero generation.
    """
    gen = reports.filter(F.col("report") == "genActual")
    is_cons = F.coalesce(F.col("flow") == "Actual Consumption", F.lit(False))
    agg = (gen.groupBy(*ISSUE, "series", "period_start")
           .agg(F.max(F.when(~is_cons, F.col("value"))).alias("_gen"),
                F.max(F.when(is_cons, F.col("value"))).alias("_cons"),
                F.min("series_pos").alias("series_pos")))
    value = F.when(F.col("_gen").isNull() & F.col("_cons").isNotNull(), F.lit(0.0)).otherwise(F.col("_gen"))
    return agg.select(*ISSUE, "series", "series_pos", "period_start", value.alias("value"))


def fill_generation(gen: DataFrame) -> DataFrame:
    """Forward fill without limit, then backward fill, per series on its own times.

    Both fills are running ``last(ignorenulls)`` frames (ascending, then
    descending) so each is linear in the series length.
    """
    part = Window.partitionBy(*ISSUE, "series")
    fwd = part.orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    bwd = part.orderBy(F.col("period_start").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (gen.withColumn("_f", F.last("value", ignorenulls=True).over(fwd))
            .withColumn("_b", F.last("value", ignorenulls=True).over(bwd))
            .withColumn("value", F.coalesce("_f", "_b")).drop("_f", "_b"))


def match_renewable_series(reports: DataFrame) -> DataFrame:
    """(zone, issue_time, dropped) for issues carrying both renewable reports."""
    ren = reports.filter(F.col("report").isin("renewDayAhead", "renewIntraday"))
    sets = ren.groupBy(*ISSUE).agg(
        F.sort_array(F.collect_set(F.when(F.col("report") == "renewDayAhead", F.col("series")))).alias("_da"),
        F.sort_array(F.collect_set(F.when(F.col("report") == "renewIntraday", F.col("series")))).alias("_id"),
        F.max((F.col("report") == "renewDayAhead").cast("int")).alias("_has_da"),
        F.max((F.col("report") == "renewIntraday").cast("int")).alias("_has_id"))
    both = sets.filter((F.col("_has_da") == 1) & (F.col("_has_id") == 1))
    return both.select(*ISSUE, (F.col("_da") != F.col("_id")).alias("dropped"))


def screen_intraday(reports: DataFrame, zones: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(zone, issue_time, dropped) per issue with intraday rows.

    Intraday rows are left-joined to day-ahead on (series, period_start); on
    the intraday report's last local date (zone time zone), a series whose
    intraday is 0 while day-ahead is positive in more than ``threshold`` of
    its non-null intraday rows drops the whole intraday report.
    """
    intra = reports.filter(F.col("report") == "renewIntraday").select(
        *ISSUE, "series", "period_start", F.col("value").alias("intra"))
    da = (reports.filter(F.col("report") == "renewDayAhead")
          .groupBy(*ISSUE, "series", "period_start").agg(F.max("value").alias("da")))
    tz = zones.select("zone", "tz")
    j = (intra.join(da, [*ISSUE, "series", "period_start"], "left").join(tz, "zone", "left")
         .withColumn("_ld", F.to_date(F.from_utc_timestamp("period_start", F.coalesce(F.col("tz"), F.lit("UTC"))))))
    last_day = Window.partitionBy(*ISSUE)
    j = j.withColumn("_last", F.max("_ld").over(last_day)).filter(F.col("_ld") == F.col("_last"))
    per_series = j.groupBy(*ISSUE, "series").agg(
        F.count("intra").alias("_n"),
        F.count_if((F.col("intra") == 0) & (F.col("da") > 0)).alias("_z"))
    flagged = per_series.withColumn("_sus", (F.col("_n") > 0) & (F.col("_z") > F.lit(threshold) * F.col("_n")))
    per_issue = flagged.groupBy(*ISSUE).agg(F.bool_or("_sus").alias("dropped"))
    issues = intra.select(*ISSUE).distinct()
    return issues.join(per_issue, ISSUE, "left").select(*ISSUE, F.coalesce("dropped", F.lit(False)).alias("dropped"))


def align_reports(rows: DataFrame) -> DataFrame:
    """Every series of an issue on the union of the issue's observed times.

    The grid of an issue is bounded by its download window, so the
    series x times product per issue is bounded too.  The product's rows
    without a value join the observed ones in one grouping, which needs no
    further shuffle once the rows lie together by issue.
    """
    key = [*ISSUE, "report", "series"]
    times = rows.select(*ISSUE, "period_start").distinct()
    series = rows.groupBy(*key).agg(F.min("series_pos").alias("series_pos"))
    slots = series.join(times, ISSUE, "inner").withColumn("value", F.lit(None).cast("double"))
    columns = [*ISSUE, "period_start", "report", "series", "series_pos", "value"]
    return slots.select(*columns).unionByName(rows.select(*columns)).groupBy(*key, "period_start").agg(
        F.min("series_pos").alias("series_pos"), F.max("value").alias("value")).select(*columns)


def report_starts(rows: DataFrame) -> DataFrame:
    """Latest of the reports' first timestamps per issue."""
    firsts = rows.groupBy(*ISSUE, "report").agg(F.min("period_start").alias("_first"))
    return firsts.groupBy(*ISSUE).agg(F.max("_first").alias("common_start"))


def trim_to_common_start(aligned: DataFrame, rows: DataFrame) -> DataFrame:
    """Drop aligned rows before the latest of the reports' first timestamps."""
    return (aligned.join(report_starts(rows), ISSUE, "inner")
            .filter(F.col("period_start") >= F.col("common_start")).drop("common_start"))


def to_period_end(aligned: DataFrame) -> DataFrame:
    """Relabel rows by period end = start + ``step_s``, the issue's smallest positive step between times.

    Issues with a single grid time have no step and give no rows.
    """
    issue = Window.partitionBy(*ISSUE)
    gap = (micros(F.col("period_start")) - micros(F.lag("period_start").over(issue.orderBy("period_start")))) / F.lit(1_000_000)
    steps = aligned.withColumn("_gap", gap).withColumn(
        "step_s", F.min(F.when(F.col("_gap") > 0, F.col("_gap"))).over(issue).cast("long")).drop("_gap")
    return steps.filter(F.col("step_s").isNotNull()).withColumn(
        "period_end", add_seconds(F.col("period_start"), F.col("step_s")))


def fill_prices(prices: DataFrame, limit: int = 3, series: tuple[str, ...] = ()) -> DataFrame:
    """Carry a price forward at most ``limit`` rows, never past the last observed price.

    ``prices`` holds one row per grid time of the issue (NULL where no
    price), ordered by ``period_end``; with ``series``, one per time and
    value of these columns.
    """
    last_obs = Window.partitionBy(*ISSUE, *series)
    w = last_obs.orderBy("period_end")
    return (prices.withColumn("_f", F.last("price", ignorenulls=True).over(w.rowsBetween(-limit, 0)))
            .withColumn("_last", F.max(F.when(F.col("price").isNotNull(), F.col("period_end"))).over(last_obs))
            .withColumn("price", F.when(F.col("period_end") <= F.col("_last"), F.col("_f")))
            .drop("_f", "_last"))


def interpolate_series(aligned: DataFrame, limit: int = 3) -> DataFrame:
    """Linear fill by row position of gaps up to ``limit`` rows, per series.

    A gap between two observations takes the values on the straight line
    across the whole gap for its first ``limit`` rows.  After a series' last
    observation it is held flat for ``limit`` rows, but never past its
    report's last observation.  Leading gaps stay NULL.
    """
    part = Window.partitionBy(*ISSUE, "report", "series")
    asc = part.orderBy("period_end")
    run = asc.rowsBetween(Window.unboundedPreceding, 0)
    desc = part.orderBy(F.col("period_end").desc()).rowsBetween(Window.unboundedPreceding, 0)
    obs = F.when(F.col("value").isNotNull(), F.struct(F.col("_pos").alias("p"), F.col("value").alias("v")))
    df = (aligned.withColumn("_pos", F.row_number().over(asc))
          .withColumn("_prev", F.last(obs, ignorenulls=True).over(run))
          .withColumn("_next", F.last(obs, ignorenulls=True).over(desc))
          .withColumn("_rep_last", F.max(F.when(F.col("value").isNotNull(), F.col("period_end")))
                      .over(Window.partitionBy(*ISSUE, "report"))))
    k = F.col("_pos") - F.col("_prev.p")
    line = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * k / (F.col("_next.p") - F.col("_prev.p"))
    filled = (F.when(F.col("value").isNotNull(), F.col("value"))
              .when(F.col("_prev").isNull() | (k > F.lit(limit)), F.lit(None).cast("double"))
              .when(F.col("period_end") > F.col("_rep_last"), F.lit(None).cast("double"))
              .when(F.col("_next").isNotNull(), line)
              .otherwise(F.col("_prev.v")))
    return df.withColumn("value", filled).drop("_pos", "_prev", "_next", "_rep_last")
