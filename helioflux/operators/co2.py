"""Grid CO2 intensity, non-renewable shares and the linear CO2 forecast model.

Per aligned period of a zone issue:

* ``co2`` = sum(generation x lifecycle factor) / sum(generation) over the
  issue's production types (NULL if any generation is NULL or the total is 0);
* ``pct_generated_X`` = 1 - renewables_X / generation forecast and
  ``pct_load_X`` = 1 - renewables_X / load, X day-ahead or intraday;
* ``co2_forecast`` = slope x best share + intercept, from a least-squares
  line of ``co2`` on the best share over the previous ``model_days`` days
  of the latest-value view (slope 1, intercept 0 without a fit).

Fits never see the day they score.  All fits come from per-day sums over the
fit pairs (n, x, y, x^2, xy, y^2), so a window of days costs one small
aggregation instead of a scan per fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import add_seconds

ISSUE = ["zone", "issue_time"]
SHARE_COLUMNS = ["pct_generated_day_ahead", "pct_generated_intraday", "pct_load_day_ahead", "pct_load_intraday"]
METRIC_FIELDS = ["load", "price", "co2", *SHARE_COLUMNS, "co2_forecast"]
MIN_PAIRS = 100
BRUSSELS = "Europe/Brussels"


def quarantine_grid_issues(rows: DataFrame, fuel_map: DataFrame) -> DataFrame:
    """(zone, issue_time, reason) for issues whose CO2 intensity cannot be computed.

    'no_actuals': no genActual row with a value; 'unknown_type': a genActual
    production type without a fuel.
    """
    fuels = fuel_map.filter(F.col("fuel").isNotNull()).select(
        F.col("production_type").alias("series"), F.lit(True).alias("_known"))
    gen = rows.filter(F.col("report") == "genActual").join(fuels, "series", "left")
    per_issue = gen.groupBy(*ISSUE).agg(
        F.count("value").alias("_n_values"),
        F.bool_or(F.col("_known").isNull()).alias("_unknown"))
    issues = rows.select(*ISSUE).distinct().join(per_issue, ISSUE, "left")
    reason = (F.when(F.coalesce(F.col("_n_values"), F.lit(0)) == 0, F.lit("no_actuals"))
              .when(F.col("_unknown"), F.lit("unknown_type")))
    return issues.select(*ISSUE, reason.alias("reason")).filter(F.col("reason").isNotNull())


def period_metrics(filled: DataFrame, factors: DataFrame) -> DataFrame:
    """One row per (zone, issue_time, period_end): load, price, co2 and shares.

    ``filled`` holds the aligned, filled long rows (report, series,
    series_pos, value) with ``step_s``; ``factors`` is (zone,
    production_type, g_per_kwh).  All measures come from one grouped pass.
    """
    f = factors.select("zone", F.col("production_type").alias("series"), F.col("g_per_kwh").alias("_factor"),
                       F.lit("genActual").alias("report"))
    rows = filled.join(f, ["zone", "report", "series"], "left")
    rep = F.col("report")
    v = F.col("value")
    gen_cond = rep == "genActual"
    da_cond = rep == "renewDayAhead"
    id_cond = rep == "renewIntraday"
    agg = rows.groupBy(*ISSUE, "period_end").agg(
        F.first("step_s").alias("step_s"),
        F.min_by(v, F.when(rep == "load", F.col("series_pos"))).alias("load"),
        F.count_if(rep == "load").alias("_n_load"),
        F.min_by(v, F.when(rep == "genForecast", F.col("series_pos"))).alias("_g"),
        F.count_if(rep == "genForecast").alias("_n_g"),
        F.max(F.when(rep == "prices", v)).alias("price"),
        F.sum(F.when(gen_cond, v * F.col("_factor"))).alias("_gx"),
        F.sum(F.when(gen_cond, v)).alias("_gsum"),
        F.count_if(gen_cond & (v.isNull() | F.col("_factor").isNull())).alias("_gnull"),
        F.count_if(gen_cond).alias("_gn"),
        F.sum(F.when(da_cond, v)).alias("_rda"), F.count_if(da_cond & v.isNull()).alias("_rda_null"),
        F.count_if(da_cond).alias("_rda_n"),
        F.sum(F.when(id_cond, v)).alias("_rid"), F.count_if(id_cond & v.isNull()).alias("_rid_null"),
        F.count_if(id_cond).alias("_rid_n"),
    )
    c = F.col
    co2 = F.when((c("_gn") > 0) & (c("_gnull") == 0) & (c("_gsum") != 0), F.try_divide(c("_gx"), c("_gsum")))
    rda = F.when((c("_rda_n") > 0) & (c("_rda_null") == 0), c("_rda"))
    rid = F.when((c("_rid_n") > 0) & (c("_rid_null") == 0), c("_rid"))

    def share(r: Column, d: Column) -> Column:
        return F.when(d != 0, F.lit(1.0) - F.try_divide(r, d))

    return agg.select(
        *ISSUE, "period_end", "step_s",
        F.when(c("_n_load") > 0, c("load")).alias("load"),
        "price",
        co2.alias("co2"),
        share(rda, c("_g")).alias("pct_generated_day_ahead"),
        share(rid, c("_g")).alias("pct_generated_intraday"),
        share(rda, c("load")).alias("pct_load_day_ahead"),
        share(rid, c("load")).alias("pct_load_intraday"),
    )


def period_start_hour_brussels(period_end: Column, step_s: Column) -> Column:
    start = add_seconds(period_end, -step_s)
    return F.hour(F.from_utc_timestamp(start, BRUSSELS))


def best_share(df: DataFrame) -> DataFrame:
    """Add ``share_training`` and ``share_scoring``.

    Intraday when present and the period starts at 08:00 Brussels time or
    later, else day-ahead; scoring also falls back to intraday whenever
    day-ahead is NULL.
    """
    intra = F.col("pct_generated_intraday")
    da = F.col("pct_generated_day_ahead")
    late = period_start_hour_brussels(F.col("period_end"), F.col("step_s")) >= 8
    use_intra = intra.isNotNull() & late
    return df.withColumns({
        "share_training": F.when(use_intra, intra).otherwise(da),
        "share_scoring": F.when(use_intra | da.isNull(), intra).otherwise(da),
    })


SUMS = ["n", "sx", "sy", "sxx", "sxy", "syy"]


def pair_terms(view: DataFrame) -> DataFrame:
    """``view`` with what each row adds to the sums of a fit, 0 if it is no pair.

    A pair has co2, the training share and the day-ahead share.
    """
    df = best_share(view)
    x, y = F.col("share_training"), F.col("co2")
    pair = x.isNotNull() & y.isNotNull() & F.col("pct_generated_day_ahead").isNotNull()
    terms = [F.lit(1.0), x, y, x * x, x * y, y * y]
    return df.withColumns({c: F.when(pair, t).otherwise(F.lit(0.0)) for c, t in zip(SUMS, terms)})


def fits_from_sums(sums: DataFrame, key: list[str]) -> DataFrame:
    """Least-squares slope, intercept, r2 and n per ``key`` from sums by day.

    No row without more than MIN_PAIRS pairs or with a constant share.
    """
    n, sx, sy, sxx, sxy, syy = (F.col(c) for c in SUMS)
    total = sums.groupBy(*key).agg(*[F.sum(c).alias(c) for c in SUMS])
    vx, vxy, vy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
    fitted = total.filter((n > MIN_PAIRS) & (vx > F.lit(1e-12) * sxx))
    slope = vxy / vx
    return fitted.select(*key, slope.alias("slope"), ((sy - slope * sx) / n).alias("intercept"),
                         F.when(vy > 0, F.try_divide(vxy * vxy, vx * vy)).otherwise(F.lit(1.0)).alias("r2"),
                         n.cast("long").alias("n"))


def fits_by_date(view: DataFrame, model_days: int = 7) -> DataFrame:
    """(zone, fit_date, slope, intercept, r2, n) for every date with a valid fit.

    The fit for date D uses pairs with period_end in [D - model_days, D).
    Each day's sums feed the ``model_days`` following dates.
    """
    daily = pair_terms(view).groupBy("zone", F.to_date("period_end").alias("day")).agg(
        *[F.sum(c).alias(c) for c in SUMS])
    spread = daily.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(model_days)))).withColumn(
        "fit_date", F.date_add("day", F.col("_k")))
    return fits_from_sums(spread, ["zone", "fit_date"])


def fits_per_issue(metrics: DataFrame, model_days: int = 7, restate_hours: int = 24) -> DataFrame:
    """Per (zone, issue_time): the fit on the latest-value view of *earlier* issues.

    The view as of an issue i is, per period and field, the newest non-NULL
    value among issues j < i allowed to set it (period_end >= j - 24 h), and
    the fit takes its periods in [day(i) - model_days, day(i)).

    An issue changes the view only in the periods that it restates.  So each
    row gives the change it makes to its day's sums, and an issue looks up the
    running totals of its ``model_days`` days: the work grows with the rows
    and the issues, not with their product.
    """
    period = Window.partitionBy("zone", "period_end").orderBy("issue_time")
    values = ["co2", "pct_generated_day_ahead", "pct_generated_intraday"]
    view = metrics.filter(F.col("period_end") >= add_seconds(F.col("issue_time"), -restate_hours * 3600)).select(
        *ISSUE, "period_end", "step_s",
        *[F.last(c, ignorenulls=True).over(period.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in values])
    changes = pair_terms(view).select(
        *ISSUE, F.to_date("period_end").alias("day"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(period), F.lit(0.0))).alias(c) for c in SUMS])
    changes = changes.groupBy("zone", "day", "issue_time").agg(*[F.sum(c).alias(c) for c in SUMS])
    today = F.to_date("issue_time")
    asking = metrics.select(*ISSUE).distinct().select(
        *ISSUE, F.explode(F.sequence(F.date_sub(today, model_days), F.date_sub(today, 1))).alias("day"),
        *[F.lit(0.0).alias(c) for c in SUMS], F.lit(True).alias("_asks"))
    # an issue asks before its own changes count
    before = Window.partitionBy("zone", "day").orderBy("issue_time", F.col("_asks").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    known = changes.withColumn("_asks", F.lit(False)).unionByName(asking).select(
        *ISSUE, "_asks", *[F.sum(c).over(before).alias(c) for c in SUMS])
    return fits_from_sums(known.filter("_asks"), ISSUE)


def apply_co2_model(metrics: DataFrame, fits: DataFrame, on: list[str]) -> DataFrame:
    """Add ``co2_forecast`` and ``model_fitted``; without a fit, the share itself."""
    scored = best_share(metrics).join(fits.select(*on, "slope", "intercept"), on, "left")
    fitted = F.col("slope").isNotNull()
    return scored.withColumns({
        "model_fitted": fitted,
        "co2_forecast": F.coalesce(F.col("slope"), F.lit(1.0)) * F.col("share_scoring")
        + F.coalesce(F.col("intercept"), F.lit(0.0)),
    })


def rolling_backfill(view: DataFrame, start_date=None, end_date=None, model_days: int = 7,
                     fits: DataFrame | None = None) -> DataFrame:
    """Rescore every history row of [start_date, end_date] with its day's fit.

    A day D is scored only by the fit on [D - model_days, D): no loop over
    days, one grouped pass for the statistics and one join for the scores.
    ``fits`` are those of ``fits_by_date``, if they are at hand.
    """
    rows = view.withColumn("fit_date", F.to_date("period_end"))
    if start_date is not None:
        rows = rows.filter(F.col("fit_date") >= F.to_date(F.lit(str(start_date))))
    if end_date is not None:
        rows = rows.filter(F.col("fit_date") <= F.to_date(F.lit(str(end_date))))
    fits = fits_by_date(view, model_days) if fits is None else fits
    scored = apply_co2_model(rows, fits, ["zone", "fit_date"])
    return scored.select("zone", "period_end", "fit_date",
                         F.coalesce("slope", F.lit(1.0)).alias("slope"),
                         F.coalesce("intercept", F.lit(0.0)).alias("intercept"),
                         "model_fitted", "co2", "co2_forecast")
