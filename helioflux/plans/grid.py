"""Grid CO2 forecast: clean, align and score every zone's reports per issue.

Order of the steps per kept issue (it changes the results, so it is kept):

1. throttle issues per zone (13 minutes since the last kept issue),
2. set aside issues whose CO2 cannot be computed (quarantine),
3. clip to the download window, attach day-ahead prices,
4. clean and fill actual generation,
5. drop mismatched renewable reports, screen intraday for false zeros,
6. align on the union of times, trim to the common start, relabel by
   period end, fill prices and interpolate short gaps,
7. CO2 intensity and non-renewable shares per period,
8. score with the fit on the latest-value view of earlier issues.

Every window and aggregation is keyed by the issue (zone, issue_time) plus
report, series or period, so work spreads over issues and no step gathers
a zone's whole history.  The aligned long rows and the per-period metrics
are checkpointed to the session's checkpoint folder: both feed several
branches of the plan, and cutting the lineage there keeps each branch from
recomputing the cleaning chain.

The functions named after single steps run that step over every landed
issue (no throttle), after the steps that precede it in the order above.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import catalog
from ..functions.timefns import add_seconds, micros, utc_literal
from ..operators import co2 as co2ops
from ..operators import grid as g
from ..operators import store
from ..operators.throttle import kept_issues
from ..session import checkpointed
from ..sources import factors as fx

ISSUE = g.ISSUE
OUTPUT_COLUMNS = ["zone", "issue_time", "period_end", "step_s", "load", "price", "co2",
                  *co2ops.SHARE_COLUMNS, "co2_forecast", "model_fitted"]
THROTTLE_MINUTES = 13
LONG_COLUMNS = [*ISSUE, "report", "series", "series_pos", "period_start", "value"]


def load_grid_inputs(spark: SparkSession, base: str):
    return (catalog.read_table(spark, base, "grid_reports"), catalog.read_table(spark, base, "grid_zones"),
            catalog.read_table(spark, base, "fuel_map"), catalog.read_table(spark, base, "factor_docs"))


def report_rows(spark: SparkSession, base: str) -> DataFrame:
    return g.read_grid_reports(catalog.read_table(spark, base, "grid_reports"))


def kept_report_rows(rows: DataFrame, throttle_minutes: int = THROTTLE_MINUTES) -> DataFrame:
    kept = kept_issues(rows.select(*ISSUE), throttle_minutes, entity="zone")
    return rows.join(kept, ISSUE, "left_semi")


def cleaned_long(clipped: DataFrame, all_clipped: DataFrame, zones: DataFrame) -> DataFrame:
    """Steps 3-5: surviving long rows (zone, issue_time, report, series, series_pos, period_start, value).

    ``clipped`` has the issues to process, ``all_clipped`` every landed issue
    (the coupled zone's prices may come from an issue that is not processed).
    Both hold only rows inside their download window.
    """
    issues = clipped.select(*ISSUE).distinct()
    prices = g.attach_prices(issues, all_clipped).select(
        *ISSUE, F.lit("prices").alias("report"), F.lit("price").alias("series"), F.lit(1).alias("series_pos"),
        "period_start", F.col("price").alias("value"))
    gen = g.fill_generation(g.clean_generation(clipped)).select(
        *ISSUE, F.lit("genActual").alias("report"), "series", "series_pos", "period_start", "value")
    mismatched = g.match_renewable_series(clipped).filter("dropped").select(*ISSUE)
    renew = clipped.filter(F.col("report").isin("renewDayAhead", "renewIntraday")).join(mismatched, ISSUE, "left_anti")
    screened = g.screen_intraday(renew, zones).filter("dropped").select(*ISSUE, F.lit("renewIntraday").alias("report"))
    renew = renew.join(screened, [*ISSUE, "report"], "left_anti")
    other = clipped.filter(F.col("report").isin("load", "genForecast"))
    return (other.select(*LONG_COLUMNS).unionByName(renew.select(*LONG_COLUMNS)).unionByName(gen)
            .unionByName(prices.select(*LONG_COLUMNS)))


def labelled_long(surviving: DataFrame) -> DataFrame:
    """Step 6 up to the period-end relabelling.

    Aligned rows lie together by issue, a bounded number in each task, which
    all windows of this step and of ``filled_long`` then work on.
    """
    aligned = g.align_reports(surviving)
    trimmed = g.trim_to_common_start(aligned, surviving).repartition(g.tasks_for(surviving), *ISSUE)
    return g.to_period_end(trimmed)


def filled_long(labelled: DataFrame) -> DataFrame:
    """Step 6: filled prices and interpolated series on the labelled grid."""
    # both run over all rows, so that they are made and sorted once, and each report takes its own
    is_price = F.col("report") == "prices"
    prices = g.fill_prices(labelled.withColumn("price", F.when(is_price, F.col("value"))), series=("report", "series"))
    filled = g.interpolate_series(prices)
    return filled.select(*ISSUE, "period_end", "step_s", "report", "series", "series_pos",
                         F.when(is_price, F.col("price")).otherwise(F.col("value")).alias("value"))


def emission_factors(zones: DataFrame, fuel_map: DataFrame, factor_docs: DataFrame) -> DataFrame:
    return fx.resolve_emission_factors(zones, fuel_map, fx.latest_emission_factors(factor_docs))


def processed_long(raw: DataFrame, zones: DataFrame, fuel_map: DataFrame, throttle: bool = True,
                   quarantine: bool = True) -> DataFrame:
    """Filled long rows of the kept, computable issues (checkpointed)."""
    all_rows = checkpointed(g.read_grid_reports(raw))  # every branch below starts from the distinct rows
    rows = kept_report_rows(all_rows) if throttle else all_rows
    if quarantine:
        rows = rows.join(co2ops.quarantine_grid_issues(rows, fuel_map).select(*ISSUE), ISSUE, "left_anti")
    clipped = checkpointed(g.clip_report_window(rows))  # read by several branches
    surviving = checkpointed(cleaned_long(clipped, g.clip_report_window(all_rows), zones))
    return checkpointed(filled_long(labelled_long(surviving)))


def grid_metrics_unscored(raw: DataFrame, zones: DataFrame, fuel_map: DataFrame, factor_docs: DataFrame) -> DataFrame:
    """Steps 1-7: per-period load, price, CO2 and shares of every kept, computable issue."""
    filled = processed_long(raw, zones, fuel_map)
    return co2ops.period_metrics(filled, emission_factors(zones, fuel_map, factor_docs))


def grid_co2_forecast_from(raw: DataFrame, zones: DataFrame, fuel_map: DataFrame, factor_docs: DataFrame,
                           model_days: int = 7) -> DataFrame:
    metrics = checkpointed(grid_metrics_unscored(raw, zones, fuel_map, factor_docs))
    fits = co2ops.fits_per_issue(metrics, model_days)
    return co2ops.apply_co2_model(metrics, fits, ISSUE).select(*OUTPUT_COLUMNS)


def grid_co2_forecast(spark: SparkSession, base: str, model_days: int = 7) -> DataFrame:
    """Load, price, CO2 intensity, shares and CO2 forecast per zone issue and period."""
    return grid_co2_forecast_from(*load_grid_inputs(spark, base), model_days=model_days)


def unseen_issues(issues: DataFrame, out: str) -> DataFrame:
    """The issues (zone, issue_time) that the throttle keeps and that the stores below ``out`` lack.

    The throttle goes on from each zone's last kept issue before the first of ``issues``.
    """
    stored = store.read_if_exists(issues.sparkSession, f"{out}/kept_issues")
    if stored is None:
        return kept_issues(issues, THROTTLE_MINUTES, entity="zone")
    first = issues.groupBy("zone").agg(F.min("issue_time").alias("first"))
    last = stored.join(first, "zone").filter(F.col("issue_time") < F.col("first")).groupBy("zone").agg(
        F.max("issue_time").alias("issue_time"))
    kept = kept_issues(issues.unionByName(last), THROTTLE_MINUTES, entity="zone")
    return kept.join(stored, ISSUE, "left_anti")


def with_stored_prices(rows: DataFrame, out: str) -> DataFrame:
    """Clipped report rows and, from the stores, the last earlier prices that coupled zones may borrow.

    The prices among ``rows`` are stored for later runs.
    """
    prices = rows.filter((F.col("report") == "prices") & (F.col("zone") == g.COUPLED_PRICE_ZONE) & g.on_the_hour())
    path = f"{out}/coupled_prices"
    stored = store.read_if_exists(rows.sparkSession, path, prices.schema)
    if stored is not None:
        first = rows.agg(F.min("issue_time").alias("first"))
        last = stored.join(first, F.col("issue_time") < F.col("first")).agg(F.max("issue_time").alias("issue_time"))
        earlier = checkpointed(stored.join(last, "issue_time", "left_semi").select(*rows.columns))
        rows = rows.unionByName(earlier)
    store.append_missing(prices, path, [*ISSUE, "series", "period_start"])
    return rows


def fits_with_stored(metrics: DataFrame, out: str, model_days: int) -> DataFrame:
    """The CO2 fit of each new issue, on the view of earlier issues, stored ones included.

    A fit reaches ``model_days`` back, and an issue sets values of its last
    day and the next two, so only these days of the archive are read.
    """
    path = f"{out}/archive"
    if store.read_if_exists(metrics.sparkSession, path) is None:
        return co2ops.fits_per_issue(metrics, model_days)
    first = metrics.agg(F.min(F.to_date("issue_time"))).first()[0]
    if first is None:
        return co2ops.fits_per_issue(metrics, model_days)
    stored = metrics.sparkSession.read.parquet(path).filter(
        (F.col("source") == "grid") & (F.col("issue_date") >= F.date_sub(F.lit(first), model_days + 3)))
    stored = stored.withColumnRenamed("entity", "zone").select(*metrics.columns).join(
        metrics.select(*ISSUE).distinct(), ISSUE, "left_anti")
    fits = co2ops.fits_per_issue(metrics.unionByName(stored), model_days)
    return fits.join(metrics.select(*ISSUE).distinct(), ISSUE, "left_semi")


def load_new_grid(raw: DataFrame, zones: DataFrame, fuel_map: DataFrame, factor_docs: DataFrame, out: str,
                  model_days: int = 7) -> DataFrame:
    """Score the landed issues that the stores below ``out`` lack, load them and return their rows.

    Throttling, borrowed prices and CO2 fits reach back to what is stored, so
    landed rows can come in any number of batches, in order of their issues.
    ``kept_issues`` is written last: it says which issues are done.
    """
    landed = g.read_grid_reports(raw)
    new = checkpointed(unseen_issues(g.known_reports(raw).select(*ISSUE).distinct(), out))
    coupled = (F.col("report") == "prices") & (F.col("zone") == g.COUPLED_PRICE_ZONE)
    marked = checkpointed(landed.join(new.withColumn("_new", F.lit(True)), ISSUE, "left").filter(
        F.col("_new").isNotNull() | coupled))
    rows, kept = marked.drop("_new"), marked.filter("_new").drop("_new")
    rejected = checkpointed(co2ops.quarantine_grid_issues(kept, fuel_map))
    store.append_quarantine(rejected, f"{out}/quarantine", ISSUE)
    kept = checkpointed(g.clip_report_window(kept.join(rejected.select(*ISSUE), ISSUE, "left_anti")))
    surviving = checkpointed(cleaned_long(kept, with_stored_prices(
        g.clip_report_window(rows), out), zones))
    filled = checkpointed(filled_long(labelled_long(surviving)))
    metrics = checkpointed(co2ops.period_metrics(filled, emission_factors(zones, fuel_map, factor_docs)))
    scored = co2ops.apply_co2_model(metrics, fits_with_stored(metrics, out, model_days), ISSUE)
    batch = scored.select(F.lit("grid").alias("source"), F.col("zone").alias("entity"), "issue_time", "period_end",
                          *co2ops.METRIC_FIELDS, "step_s", "model_fitted")
    loaded = store.load_issues(batch, out, co2ops.METRIC_FIELDS, export=True, restate_hours=24)
    store.append_missing(new, f"{out}/kept_issues", ISSUE)
    return loaded


def load_grid_co2(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Forecast grid CO2 of every issue that isn't stored below ``out`` yet, load it, and return all stored forecasts.

    Issues whose CO2 cannot be computed go to ``quarantine`` with their
    reason.  The latest-value view takes what each issue restates, its past
    24 hours and later.  Without ``out`` the stores go to a new folder beside
    the checkpoints.
    """
    out = out or store.fresh_dir(spark, "grid-co2")
    stored = store.read_archive(out, load_new_grid(*load_grid_inputs(spark, base), out), "grid")
    return stored.withColumnRenamed("entity", "zone").select(*OUTPUT_COLUMNS)


RANGE_COLUMNS = ["zone", "period_end", "step_s", "load", "price", "co2", *co2ops.SHARE_COLUMNS]


def rows_of_range(rows: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Report rows from a day before ``start`` up to ``end`` as one issue per zone, named after ``end``.

    The last issue with a value decides each value, so the order in which
    issues landed does not matter.
    """
    first = g.round_to_step_half_even(add_seconds(utc_literal(start), -86400), 900)
    last = g.round_to_step_half_even(utc_literal(end), 900)
    newest = F.max(F.when(F.col("value").isNotNull(), F.struct("issue_time", "value")))
    return (rows.filter((F.col("period_start") >= first) & (F.col("period_start") < last))
            .groupBy("zone", "report", "series", "flow", "period_start")
            .agg(newest["value"].alias("value"), F.min("series_pos").alias("series_pos"))
            .withColumn("issue_time", utc_literal(end)))


def grid_range_backfill(spark: SparkSession, base: str, start: datetime = datetime(2025, 3, 27),
                        end: datetime = datetime(2025, 4, 3), out: str | None = None) -> DataFrame:
    """One continuous grid history per zone between two UTC times, to check a zone before its forecasts are trusted.

    An ``end`` after the midnight that follows the newest download becomes
    that midnight; a ``start`` after ``end`` is an error.  Zones whose CO2
    cannot be computed go to ``quarantine`` below ``out``, and ``csv`` has one
    file per zone with the results and every raw series, one value a row.
    """
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    out = out or store.fresh_dir(spark, "grid-range")
    raw, zones, fuel_map, docs = load_grid_inputs(spark, base)
    newest = raw.agg(F.date_add(F.to_date(F.max("fetched_at")), 1)).first()[0]
    if newest is not None:
        end = min(end, datetime(newest.year, newest.month, newest.day))
    rows = checkpointed(rows_of_range(g.read_grid_reports(raw), start, end))
    rejected = checkpointed(co2ops.quarantine_grid_issues(rows, fuel_map))
    store.append_quarantine(rejected, f"{out}/quarantine", ISSUE)
    kept = rows.join(rejected.select("zone"), "zone", "left_anti")
    filled = checkpointed(filled_long(labelled_long(checkpointed(cleaned_long(kept, rows, zones)))))
    metrics = checkpointed(co2ops.period_metrics(filled, emission_factors(zones, fuel_map, docs)))
    values = [*ISSUE, "period_end"]
    results = metrics.unpivot(values, RANGE_COLUMNS[3:], "name", "value")
    store.export_csv(results.unionByName(filled.select(*values, series_name().alias("name"), "value")),
                     f"{out}/csv", "grid_range", "zone")
    return metrics.select(*RANGE_COLUMNS)


# ------------------------------------------------------------ single steps


def grid_report_read(spark: SparkSession, base: str) -> DataFrame:
    """Long rows of the six known reports per zone issue."""
    return report_rows(spark, base).select(*ISSUE, "report", "series", "series_pos", "flow", "period_start", "value")


def report_window_clip(spark: SparkSession, base: str) -> DataFrame:
    """Report rows inside each issue's download window."""
    return g.clip_report_window(grid_report_read(spark, base))


def attach_prices(spark: SparkSession, base: str) -> DataFrame:
    """Day-ahead price series of every zone issue (coupled zones share DE_LU's)."""
    rows = report_rows(spark, base)
    return g.attach_prices(rows.select(*ISSUE).distinct(), rows).select(*ISSUE, "period_start", "price").filter(
        "price is not null")


def clean_generation(spark: SparkSession, base: str) -> DataFrame:
    """Actual generation per series and period, consumption-only periods as 0."""
    return g.clean_generation(report_rows(spark, base)).select(*ISSUE, "series", "period_start", "value")


def fill_generation(spark: SparkSession, base: str) -> DataFrame:
    """Actual generation filled forward without limit, then backward."""
    return g.fill_generation(g.clean_generation(report_rows(spark, base))).select(
        *ISSUE, "series", "period_start", "value")


def match_renewable_series(spark: SparkSession, base: str) -> DataFrame:
    """Issues whose two renewable reports list different series are flagged."""
    return g.match_renewable_series(report_rows(spark, base))


def screen_intraday(spark: SparkSession, base: str) -> DataFrame:
    """Every issue, flagged if its intraday renewables show too many suspicious zeros; without any it is not."""
    rows = report_rows(spark, base)
    flags = g.screen_intraday(rows, catalog.read_table(spark, base, "grid_zones"))
    issues = rows.select(*ISSUE).distinct().join(flags, list(ISSUE), "left")
    return issues.select(*ISSUE, F.coalesce("dropped", F.lit(False)).alias("dropped"))


def _surviving_all(spark: SparkSession, base: str) -> DataFrame:
    raw, zones, _, _ = load_grid_inputs(spark, base)
    rows = checkpointed(g.clip_report_window(g.read_grid_reports(raw)))
    return checkpointed(cleaned_long(rows, rows, zones))


def align_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every series of an issue on the union of the issue's observed times."""
    return g.align_reports(_surviving_all(spark, base)).select(*ISSUE, "period_start", "report", "series", "value")


def trim_common_start(spark: SparkSession, base: str) -> DataFrame:
    """Aligned rows from the latest of the reports' first times on."""
    surviving = _surviving_all(spark, base)
    return g.trim_to_common_start(g.align_reports(surviving), surviving).select(
        *ISSUE, "period_start", "report", "series", "value")


def to_period_end(spark: SparkSession, base: str) -> DataFrame:
    """Aligned rows labelled by period end with the issue's smallest step."""
    return labelled_long(_surviving_all(spark, base)).select(*ISSUE, "period_end", "report", "series", "step_s",
                                                             "value")


def fill_prices(spark: SparkSession, base: str) -> DataFrame:
    """Prices carried forward at most three rows on the aligned grid."""
    filled = filled_long(labelled_long(_surviving_all(spark, base)))
    return filled.filter(F.col("report") == "prices").select(*ISSUE, "period_end", F.col("value").alias("price"))


def interpolate_series(spark: SparkSession, base: str) -> DataFrame:
    """Every aligned series, prices too, with short gaps filled linearly by row position."""
    filled = g.interpolate_series(labelled_long(_surviving_all(spark, base)))
    return filled.select(*ISSUE, "period_end", "report", "series", "value")


def latest_emission_factors(spark: SparkSession, base: str) -> DataFrame:
    """Lifecycle emission factor per document key and fuel, from the newest document."""
    return fx.latest_emission_factors(catalog.read_table(spark, base, "factor_docs"))


def resolve_emission_factors(spark: SparkSession, base: str) -> DataFrame:
    """Emission factor per zone and production type (own value, else the default)."""
    _, zones, fuel_map, docs = load_grid_inputs(spark, base)
    return emission_factors(zones, fuel_map, docs)


def grid_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Zone issues whose CO2 intensity cannot be computed, with the reason."""
    return co2ops.quarantine_grid_issues(report_rows(spark, base), catalog.read_table(spark, base, "fuel_map"))


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    return grid_metrics_unscored(*load_grid_inputs(spark, base))


def co2_intensity(spark: SparkSession, base: str) -> DataFrame:
    """Generation-weighted CO2 intensity per zone issue and period."""
    return _metrics(spark, base).select(*ISSUE, "period_end", "co2")


def nonrenewable_shares(spark: SparkSession, base: str) -> DataFrame:
    """Non-renewable shares of forecast generation and load per period."""
    return _metrics(spark, base).select(*ISSUE, "period_end", *co2ops.SHARE_COLUMNS)


def best_share(spark: SparkSession, base: str) -> DataFrame:
    """Training and scoring choice between intraday and day-ahead share per period."""
    return co2ops.best_share(grid_co2_forecast(spark, base)).select(*ISSUE, "period_end", "share_training",
                                                                    "share_scoring")


def apply_co2_model(spark: SparkSession, base: str) -> DataFrame:
    """CO2 forecast per period from the zone's fit, or the share itself."""
    return grid_co2_forecast(spark, base).select(*ISSUE, "period_end", "co2_forecast", "model_fitted")


def restatements(metrics: DataFrame) -> DataFrame:
    """How far the CO2 intensity of earlier issues lies from the newest issue's, by zone and age in hours.

    ``metrics`` has one row per (zone, issue_time, period_end) with ``co2``;
    rows without it are left out.  A period that one issue covers gives nothing.
    """
    rows = metrics.filter(F.col("co2").isNotNull())
    newest = F.max(F.struct("issue_time", "co2")).over(Window.partitionBy("zone", "period_end"))
    earlier = rows.withColumn("_newest", newest).filter(F.col("issue_time") < F.col("_newest.issue_time"))
    age = F.floor((micros(F.col("issue_time")) - micros(F.col("period_end"))) / F.lit(3_600_000_000))
    change = F.col("_newest.co2") - F.col("co2")
    return earlier.groupBy("zone", age.cast("long").alias("age_h")).agg(
        F.count("*").alias("n"), F.avg(change).alias("bias"), F.avg(F.abs(change)).alias("mean_change"),
        F.max(F.abs(change)).alias("max_change"))


def co2_restatements(spark: SparkSession, base: str) -> DataFrame:
    """How much a period's CO2 intensity still changes as later issues restate it, to tell when it is final."""
    return restatements(_metrics(spark, base))


def grid_view(spark: SparkSession, base: str) -> DataFrame:
    """Latest-value view of grid metrics over the whole table, one wide row per zone and period."""
    return metric_view_wide(grid_co2_forecast(spark, base))


def stored_fits(view: DataFrame, model_days: int, out: str | None) -> DataFrame:
    """The view's fits by date; new ones are added to ``fits`` below ``out``, one row per zone, date and window.

    Without ``out`` they go to a new folder beside the checkpoints.
    """
    fits = checkpointed(co2ops.fits_by_date(view, model_days))
    store.append_missing(fits.withColumn("model_days", F.lit(model_days)),
                         f"{out or store.fresh_dir(view.sparkSession, 'co2-fits')}/fits", ["zone", "fit_date", "model_days"])
    return fits


def fit_co2_model(spark: SparkSession, base: str, as_of=None, model_days: int = 7, out: str | None = None) -> DataFrame:
    """Least-squares fit of CO2 on the best share per zone, per fit date.

    With ``as_of`` (a UTC date) only that date's fits; without it, the fit
    of every date the view covers (each on the ``model_days`` before it).
    """
    view = checkpointed(grid_view(spark, base))
    fits = stored_fits(view, model_days, out)
    if as_of is not None:
        fits = fits.filter(F.col("fit_date") == F.to_date(F.lit(str(as_of))))
    return fits.select("zone", "fit_date", "slope", "intercept", "r2", "n")


def co2_rolling_backfill(spark: SparkSession, base: str, start_date=None, end_date=None,
                         model_days: int = 7, out: str | None = None) -> DataFrame:
    """Rescore the stored view day by day, each day by a fit on the days before it."""
    view = checkpointed(grid_view(spark, base))
    return co2ops.rolling_backfill(view, start_date, end_date, model_days, stored_fits(view, model_days, out))


def co2_fit_window_residuals(spark: SparkSession, base: str, windows=(7, 14, 21)) -> DataFrame:
    """How well each fit window predicts CO2: residuals of the day-by-day backfill per zone.

    For every window length the stored view is rescored day by day (each
    day only by a fit on the days before it) and the forecast is compared
    with the computed intensity: pairs, bias, mean absolute and root mean
    square error per zone and window, over fitted days only.
    """
    view = checkpointed(grid_view(spark, base))
    parts = [co2ops.rolling_backfill(view, None, None, d).withColumn("model_days", F.lit(d)) for d in windows]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    pairs = scored.filter(F.col("model_fitted") & F.col("co2").isNotNull() & F.col("co2_forecast").isNotNull())
    err = F.col("co2_forecast") - F.col("co2")
    return pairs.groupBy("zone", "model_days").agg(
        F.count("*").alias("n"), F.avg(err).alias("bias"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"))


def series_name() -> Column:
    """Name of a raw series in the output: its report and its own name, joined by underscores."""
    return F.concat(F.col("report"), F.lit("_"), F.regexp_replace(F.col("series"), " ", "_"))


def grid_output_columns(spark: SparkSession, base: str, keep_raw: bool = True) -> DataFrame:
    """Grid results in stored shape; with ``keep_raw`` every aligned raw series as long rows."""
    if not keep_raw:
        return grid_co2_forecast(spark, base)
    raw, zones, fuel_map, _ = load_grid_inputs(spark, base)
    filled = processed_long(raw, zones, fuel_map)
    return filled.select(*ISSUE, "period_end", series_name().alias("name"), "value")


def metric_view_wide(metrics: DataFrame, restate_hours: int = 24) -> DataFrame:
    """Latest-value view of grid metrics, one wide row per (zone, period_end).

    Per field, the newest issue allowed to set it (period_end >= issue - 24 h)
    with a non-NULL value wins; ``step_s`` is the newest issue's.
    """
    allowed = metrics.filter(F.col("period_end") >= add_seconds(F.col("issue_time"), -restate_hours * 3600))
    fields = [c for c in co2ops.METRIC_FIELDS if c in metrics.columns]

    def newest(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("issue_time"))).alias(c)

    return allowed.groupBy("zone", "period_end").agg(F.max_by("step_s", "issue_time").alias("step_s"),
                                                      *[newest(c) for c in fields])


def metric_view_long(metrics: DataFrame, restate_hours: int = 24) -> DataFrame:
    """The same view in long form: (zone, period_end, field, value, issue_time)."""
    allowed = metrics.filter(F.col("period_end") >= add_seconds(F.col("issue_time"), -restate_hours * 3600))
    long_rows = allowed.unpivot([*ISSUE, "period_end"], co2ops.METRIC_FIELDS, "field", "value")
    nn = long_rows.filter(F.col("value").isNotNull())
    return nn.groupBy("zone", "period_end", "field").agg(
        F.max_by(F.struct("value", "issue_time"), "issue_time").alias("_v")).select(
        "zone", "period_end", "field", "_v.value", "_v.issue_time")


# --------------------------------------------------------------- analyses


def computed_vs_reported_co2(spark: SparkSession, base: str) -> DataFrame:
    """Hourly computed CO2 intensity against the reported one: n, bias and correlation per zone."""
    from .carbon import carbon_snapshot_ingest
    view = grid_view(spark, base).filter(F.col("co2").isNotNull())
    hour = F.date_trunc("hour", add_seconds(F.col("period_end"), -3600))
    computed = view.groupBy("zone", hour.alias("hour")).agg(F.avg("co2").alias("computed"))
    snaps = carbon_snapshot_ingest(spark, base)
    reported = (snaps.groupBy("zone", "period_end")
                .agg(F.max_by("carbon_intensity", "issue_time").alias("reported"))
                .select("zone", F.col("period_end").alias("hour"), "reported"))
    pairs = computed.join(reported, ["zone", "hour"], "inner").filter(F.col("reported").isNotNull())
    diff = F.col("computed") - F.col("reported")
    return pairs.groupBy("zone").agg(
        F.count("*").alias("n"), F.avg(diff).alias("bias"),
        F.when((F.count("*") >= 2) & (F.stddev_pop("computed") > 0) & (F.stddev_pop("reported") > 0),
               F.corr("computed", "reported")).alias("corr"))


def price_vs_trailing_mean(spark: SparkSession, base: str, days: int = 40) -> DataFrame:
    """Each hour's price against its trailing mean over ``days`` days, per zone.

    The trailing mean is a range frame on epoch seconds within each zone;
    hourly prices of one zone are small (24 a day), so the frame stays
    cheap however long the history.
    """
    prices = attach_prices(spark, base)
    latest = prices.groupBy("zone", "period_start").agg(F.max_by("price", "issue_time").alias("price"))
    secs = F.unix_seconds("period_start")
    w = Window.partitionBy("zone").orderBy(secs).rangeBetween(-days * 86400 + 1, 0)
    out = latest.withColumn("mean_40d", F.avg("price").over(w))
    return out.select("zone", "period_start", "price", "mean_40d",
                      F.when(F.col("mean_40d") != 0, F.try_divide(F.col("price"), F.col("mean_40d"))).alias("ratio"))


def low_carbon_charging_hours(spark: SparkSession, base: str, hours: int = 3) -> DataFrame:
    """Per zone issue, the start of the lowest mean forecast-CO2 window of ``hours`` ahead.

    A window is k consecutive future rows of the issue (k = hours / step),
    all with a forecast.  Each row collects the values of the rows after it
    through a bounded row frame (its length is the largest k of the run,
    one small scalar aggregate), sums its own k in order, and the best
    window per issue is a grouped ``min_by`` with ties to the earliest.
    """
    fc = checkpointed(grid_co2_forecast(spark, base).filter(F.col("period_end") > F.col("issue_time")))
    issue = Window.partitionBy(*ISSUE)
    fc = fc.withColumn("_k", F.floor(F.lit(hours * 3600) / F.max("step_s").over(issue)).cast("int"))
    kmax = fc.agg(F.max("_k")).first()[0] or 1
    order = issue.orderBy("period_end")
    frame = order.rowsBetween(0, max(int(kmax), 1) - 1)
    fc = fc.withColumn("_vals", F.collect_list(F.coalesce(F.col("co2_forecast"), F.lit(float("nan")))).over(frame))
    win = F.slice("_vals", 1, F.col("_k"))
    fc = fc.withColumns({"_n": F.size(win), "_nn": F.size(F.filter(win, lambda v: ~F.isnan(v))),
                         "_sum": F.aggregate(win, F.lit(0.0), lambda a, v: a + v)})
    full = fc.filter((F.col("_k") > 0) & (F.col("_n") == F.col("_k")) & (F.col("_nn") == F.col("_k")))
    mean = F.col("_sum") / F.col("_k")
    best = full.groupBy(*ISSUE).agg(
        F.min_by(F.struct(mean.alias("mean_co2"), F.col("period_end"), F.col("step_s")),
                 F.struct(mean, F.col("period_end"))).alias("_b"))
    return best.select(*ISSUE, add_seconds(F.col("_b.period_end"), -F.col("_b.step_s")).alias("window_start"),
                       F.col("_b.mean_co2").alias("mean_co2"))


def history_scan(spark: SparkSession, base: str, start=None,
                 fields=("co2", "pct_generated_day_ahead", "pct_generated_intraday")) -> DataFrame:
    """Stored latest grid values of chosen fields from ``start`` on (None: all), one column per field."""
    metrics = grid_co2_forecast(spark, base)
    view = metric_view_long(metrics).select(F.lit("grid").alias("source"), F.col("zone").alias("entity"),
                                            "period_end", "field", "value", "issue_time")
    path = f"{store.fresh_dir(spark, 'grid-view')}/view"
    view.write.mode("overwrite").partitionBy("source").parquet(path)
    wide = store.scan_history(spark.read.parquet(path), start, list(fields), entity_name="zone")
    return wide.filter(F.greatest(*[F.col(f).isNotNull().cast("int") for f in fields]) == 1)


# ------------------------------------------------------- reference SQL
# Plain SQL statements of single steps over the landed tables (DuckDB
# dialect), used to check the DataFrame plans above.

GRID_REPORT_READ_SQL = """
SELECT DISTINCT zone, fetched_at AS issue_time, report, series, series_pos, flow, period_start, value
FROM grid_reports
WHERE report IN ('load', 'genForecast', 'renewDayAhead', 'renewIntraday', 'genActual', 'prices')
"""

REPORT_WINDOW_CLIP_SQL = """
WITH r AS (
  SELECT DISTINCT zone, fetched_at AS issue_time, report, series, series_pos, flow, period_start, value
  FROM grid_reports
  WHERE report IN ('load', 'genForecast', 'renewDayAhead', 'renewIntraday', 'genActual', 'prices'))
SELECT * FROM r
WHERE epoch_us(period_start) >= round_even((epoch_us(issue_time) - 86400000000) / 900000000.0, 0) * 900000000
  AND epoch_us(period_start) < round_even((floor(epoch_us(issue_time) / 86400000000) * 86400000000
                                           + 2 * 86400000000) / 900000000.0, 0) * 900000000
"""

CLEAN_GENERATION_SQL = """
WITH g AS (
  SELECT zone, fetched_at AS issue_time, series, period_start,
         max(CASE WHEN coalesce(flow = 'Actual Consumption', false) THEN NULL ELSE value END) AS gen,
         max(CASE WHEN flow = 'Actual Consumption' THEN value END) AS cons
  FROM grid_reports WHERE report = 'genActual'
  GROUP BY zone, fetched_at, series, period_start)
SELECT zone, issue_time, series, period_start,
       CASE WHEN gen IS NULL AND cons IS NOT NULL THEN 0.0 ELSE gen END AS value
FROM g
"""

FILL_GENERATION_SQL = """
WITH g AS (
  SELECT zone, fetched_at AS issue_time, series, period_start,
         max(CASE WHEN coalesce(flow = 'Actual Consumption', false) THEN NULL ELSE value END) AS gen,
         max(CASE WHEN flow = 'Actual Consumption' THEN value END) AS cons
  FROM grid_reports WHERE report = 'genActual'
  GROUP BY zone, fetched_at, series, period_start),
c AS (
  SELECT zone, issue_time, series, period_start,
         CASE WHEN gen IS NULL AND cons IS NOT NULL THEN 0.0 ELSE gen END AS value
  FROM g)
SELECT zone, issue_time, series, period_start,
       coalesce(last_value(value IGNORE NULLS) OVER (
                  PARTITION BY zone, issue_time, series ORDER BY period_start
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) OVER (
                  PARTITION BY zone, issue_time, series ORDER BY period_start
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
FROM c
"""

MATCH_RENEWABLE_SERIES_SQL = """
WITH r AS (
  SELECT DISTINCT zone, fetched_at, report, series FROM grid_reports
  WHERE report IN ('renewDayAhead', 'renewIntraday')),
s AS (
  SELECT zone, fetched_at,
         list_sort(list(series) FILTER (WHERE report = 'renewDayAhead')) AS da,
         list_sort(list(series) FILTER (WHERE report = 'renewIntraday')) AS intra,
         bool_or(report = 'renewDayAhead') AS has_da, bool_or(report = 'renewIntraday') AS has_intra
  FROM r GROUP BY zone, fetched_at)
SELECT zone, fetched_at AS issue_time, da <> intra AS dropped FROM s WHERE has_da AND has_intra
"""

GRID_QUARANTINE_SQL = """
WITH issues AS (
  SELECT DISTINCT zone, fetched_at FROM grid_reports
  WHERE report IN ('load', 'genForecast', 'renewDayAhead', 'renewIntraday', 'genActual', 'prices')),
gen AS (
  SELECT zone, fetched_at, count(value) AS n_values,
         bool_or(series NOT IN (SELECT production_type FROM fuel_map WHERE fuel IS NOT NULL)) AS unknown
  FROM grid_reports WHERE report = 'genActual' GROUP BY zone, fetched_at)
SELECT i.zone, i.fetched_at AS issue_time,
       CASE WHEN coalesce(g.n_values, 0) = 0 THEN 'no_actuals' ELSE 'unknown_type' END AS reason
FROM issues i LEFT JOIN gen g ON i.zone = g.zone AND i.fetched_at = g.fetched_at
WHERE coalesce(g.n_values, 0) = 0 OR g.unknown
"""

LATEST_EMISSION_FACTORS_SQL = """
WITH d AS (
  SELECT doc_key, arg_max(doc, fetched_at) AS doc FROM (SELECT DISTINCT * FROM factor_docs) GROUP BY doc_key),
e AS (
  SELECT doc_key, unnest(json_keys(doc, '$.emissionFactors.lifecycle')) AS fuel,
         json_extract(doc, '$.emissionFactors.lifecycle') AS lc
  FROM d),
x AS (SELECT doc_key, fuel, lc -> fuel AS item FROM e),
v AS (
  SELECT doc_key, fuel,
         CASE json_type(item)
           WHEN 'OBJECT' THEN item -> 'value'
           WHEN 'ARRAY' THEN CASE WHEN json_array_length(item) > 0
                                  THEN (item -> CAST(json_array_length(item) - 1 AS INTEGER)) -> 'value' END
         END AS val
  FROM x)
SELECT doc_key, fuel, CAST(val AS DOUBLE) AS g_per_kwh FROM v
WHERE json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
"""

SCREEN_INTRADAY_SQL = """
WITH r AS (
  SELECT DISTINCT zone, fetched_at, report, series, series_pos, flow, period_start, value FROM grid_reports
  WHERE report IN ('load', 'genForecast', 'renewDayAhead', 'renewIntraday', 'genActual', 'prices')),
intra AS (SELECT zone, fetched_at, series, period_start, value AS intra FROM r WHERE report = 'renewIntraday'),
da AS (SELECT zone, fetched_at, series, period_start, max(value) AS da FROM r WHERE report = 'renewDayAhead'
       GROUP BY zone, fetched_at, series, period_start),
j AS (
  SELECT i.zone, i.fetched_at, i.series, i.intra, d.da,
         CAST(timezone(coalesce(z.tz, 'UTC'), i.period_start) AS DATE) AS local_day
  FROM intra i
  LEFT JOIN da d ON d.zone = i.zone AND d.fetched_at = i.fetched_at AND d.series = i.series
                AND d.period_start = i.period_start
  LEFT JOIN grid_zones z ON z.zone = i.zone),
l AS (SELECT *, max(local_day) OVER (PARTITION BY zone, fetched_at) AS last_day FROM j),
s AS (
  SELECT zone, fetched_at, series, count(intra) AS n, count(*) FILTER (WHERE intra = 0 AND da > 0) AS zeros
  FROM l WHERE local_day = last_day GROUP BY zone, fetched_at, series),
f AS (SELECT zone, fetched_at, bool_or(n > 0 AND zeros > 0.3 * n) AS dropped FROM s GROUP BY zone, fetched_at),
issues AS (SELECT DISTINCT zone, fetched_at FROM r)
SELECT i.zone, i.fetched_at AS issue_time, coalesce(f.dropped, false) AS dropped
FROM issues i LEFT JOIN f ON f.zone = i.zone AND f.fetched_at = i.fetched_at
"""

ATTACH_PRICES_SQL = """
WITH r AS (
  SELECT DISTINCT zone, fetched_at, report, series, series_pos, flow, period_start, value FROM grid_reports
  WHERE report IN ('load', 'genForecast', 'renewDayAhead', 'renewIntraday', 'genActual', 'prices')),
issues AS (SELECT DISTINCT zone, fetched_at FROM r),
p AS (SELECT * FROM r WHERE report = 'prices' AND epoch_us(period_start) % 3600000000 = 0),
coupled AS (SELECT DISTINCT fetched_at FROM p WHERE zone = 'DE_LU'),
m AS (
  SELECT i.zone, i.fetched_at,
         CASE WHEN i.zone LIKE 'DE%' OR i.zone = 'LU' THEN 'DE_LU' ELSE i.zone END AS src_zone,
         CASE WHEN i.zone LIKE 'DE%' OR i.zone = 'LU'
              THEN (SELECT max(c.fetched_at) FROM coupled c WHERE c.fetched_at <= i.fetched_at)
              ELSE i.fetched_at END AS src_issue
  FROM issues i),
ranked AS (
  SELECT m.zone, m.fetched_at AS issue_time, p.period_start, p.value,
         row_number() OVER (PARTITION BY m.zone, m.fetched_at, p.period_start ORDER BY p.series_pos, p.series) AS rn
  FROM m JOIN p ON p.zone = m.src_zone AND p.fetched_at = m.src_issue)
SELECT zone, issue_time, period_start, value AS price FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

PRICE_VS_TRAILING_MEAN_SQL = """
WITH r AS (
  SELECT DISTINCT zone, fetched_at, report, series, series_pos, flow, period_start, value FROM grid_reports
  WHERE report IN ('load', 'genForecast', 'renewDayAhead', 'renewIntraday', 'genActual', 'prices')),
issues AS (SELECT DISTINCT zone, fetched_at FROM r),
p AS (SELECT * FROM r WHERE report = 'prices' AND epoch_us(period_start) % 3600000000 = 0),
coupled AS (SELECT DISTINCT fetched_at FROM p WHERE zone = 'DE_LU'),
m AS (
  SELECT i.zone, i.fetched_at,
         CASE WHEN i.zone LIKE 'DE%' OR i.zone = 'LU' THEN 'DE_LU' ELSE i.zone END AS src_zone,
         CASE WHEN i.zone LIKE 'DE%' OR i.zone = 'LU'
              THEN (SELECT max(c.fetched_at) FROM coupled c WHERE c.fetched_at <= i.fetched_at)
              ELSE i.fetched_at END AS src_issue
  FROM issues i),
ranked AS (
  SELECT m.zone, m.fetched_at AS issue_time, p.period_start, p.value,
         row_number() OVER (PARTITION BY m.zone, m.fetched_at, p.period_start ORDER BY p.series_pos, p.series) AS rn
  FROM m JOIN p ON p.zone = m.src_zone AND p.fetched_at = m.src_issue),
attached AS (SELECT zone, issue_time, period_start, value AS price FROM ranked WHERE rn = 1 AND value IS NOT NULL),
latest AS (
  SELECT zone, period_start, price,
         row_number() OVER (PARTITION BY zone, period_start ORDER BY issue_time DESC) AS rn
  FROM attached),
hourly AS (SELECT zone, period_start, price, epoch(period_start) AS s FROM latest WHERE rn = 1),
w AS (
  SELECT zone, period_start, price,
         avg(price) OVER (PARTITION BY zone ORDER BY s RANGE BETWEEN 3455999 PRECEDING AND CURRENT ROW) AS mean_40d
  FROM hourly)
SELECT zone, period_start, price, mean_40d, CASE WHEN mean_40d <> 0 THEN price / mean_40d END AS ratio FROM w
"""

# The cleaning chain of every landed issue as plain SQL: clip, attach
# prices, clean and fill actual generation, drop mismatched and screened
# renewable reports, then align, trim, relabel by period end and fill.
GRID_CHAIN_TEMPLATE = """
WITH RECURSIVE r AS (
  SELECT DISTINCT zone, fetched_at AS issue_time, report, series, series_pos, flow, period_start, value
  FROM grid_reports
  WHERE report IN ('load', 'genForecast', 'renewDayAhead', 'renewIntraday', 'genActual', 'prices')),
{proc},
win AS (
  SELECT DISTINCT zone, issue_time,
         round_even((epoch_us(issue_time) - 86400000000) / 900000000.0, 0) * 900000000 AS ws,
         round_even((floor(epoch_us(issue_time) / 86400000000) * 86400000000 + 2 * 86400000000) / 900000000.0, 0)
           * 900000000 AS we
  FROM r),
c AS (
  SELECT r.* FROM r JOIN win ON win.zone = r.zone AND win.issue_time = r.issue_time
  WHERE epoch_us(r.period_start) >= win.ws AND epoch_us(r.period_start) < win.we),
cp AS (SELECT c.* FROM c JOIN proc ON proc.zone = c.zone AND proc.issue_time = c.issue_time),
issues AS (SELECT DISTINCT zone, issue_time FROM cp),
hp AS (SELECT * FROM c WHERE report = 'prices' AND epoch_us(period_start) % 3600000000 = 0),
coupled AS (SELECT DISTINCT issue_time FROM hp WHERE zone = 'DE_LU'),
src AS (
  SELECT i.zone, i.issue_time,
         CASE WHEN i.zone LIKE 'DE%' OR i.zone = 'LU' THEN 'DE_LU' ELSE i.zone END AS src_zone,
         CASE WHEN i.zone LIKE 'DE%' OR i.zone = 'LU'
              THEN (SELECT max(k.issue_time) FROM coupled k WHERE k.issue_time <= i.issue_time)
              ELSE i.issue_time END AS src_issue
  FROM issues i),
pr AS (
  SELECT s.zone, s.issue_time, hp.period_start, hp.value,
         row_number() OVER (PARTITION BY s.zone, s.issue_time, hp.period_start ORDER BY hp.series_pos, hp.series) AS rn
  FROM src s JOIN hp ON hp.zone = s.src_zone AND hp.issue_time = s.src_issue),
prices AS (
  SELECT pr.zone, pr.issue_time, 'prices' AS report, 'price' AS series, 1 AS series_pos, pr.period_start, pr.value
  FROM pr WHERE pr.rn = 1),
g AS (
  SELECT zone, issue_time, series, period_start, min(series_pos) AS series_pos,
         max(CASE WHEN coalesce(flow = 'Actual Consumption', false) THEN NULL ELSE value END) AS gen,
         max(CASE WHEN flow = 'Actual Consumption' THEN value END) AS cons
  FROM cp WHERE report = 'genActual' GROUP BY zone, issue_time, series, period_start),
gc AS (
  SELECT zone, issue_time, series, series_pos, period_start,
         CASE WHEN gen IS NULL AND cons IS NOT NULL THEN 0.0 ELSE gen END AS value FROM g),
gen AS (
  SELECT zone, issue_time, 'genActual' AS report, series, series_pos, period_start,
         coalesce(last_value(value IGNORE NULLS) OVER (
                    PARTITION BY zone, issue_time, series ORDER BY period_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(value IGNORE NULLS) OVER (
                    PARTITION BY zone, issue_time, series ORDER BY period_start
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
  FROM gc),
ren AS (SELECT * FROM cp WHERE report IN ('renewDayAhead', 'renewIntraday')),
sets AS (
  SELECT zone, issue_time,
         list_sort(list(DISTINCT series) FILTER (WHERE report = 'renewDayAhead')) AS da,
         list_sort(list(DISTINCT series) FILTER (WHERE report = 'renewIntraday')) AS intra,
         bool_or(report = 'renewDayAhead') AS has_da, bool_or(report = 'renewIntraday') AS has_intra
  FROM ren GROUP BY zone, issue_time),
mismatched AS (SELECT zone, issue_time FROM sets WHERE has_da AND has_intra AND da <> intra),
ren2 AS (
  SELECT ren.* FROM ren
  WHERE NOT EXISTS (SELECT 1 FROM mismatched x WHERE x.zone = ren.zone AND x.issue_time = ren.issue_time)),
iv AS (SELECT zone, issue_time, series, period_start, value AS intra FROM ren2 WHERE report = 'renewIntraday'),
dv AS (SELECT zone, issue_time, series, period_start, max(value) AS da FROM ren2 WHERE report = 'renewDayAhead'
       GROUP BY zone, issue_time, series, period_start),
j AS (
  SELECT iv.zone, iv.issue_time, iv.series, iv.intra, dv.da,
         CAST(timezone(coalesce(z.tz, 'UTC'), iv.period_start) AS DATE) AS local_day
  FROM iv LEFT JOIN dv ON dv.zone = iv.zone AND dv.issue_time = iv.issue_time AND dv.series = iv.series
                      AND dv.period_start = iv.period_start
  LEFT JOIN grid_zones z ON z.zone = iv.zone),
jl AS (SELECT *, max(local_day) OVER (PARTITION BY zone, issue_time) AS last_day FROM j),
sus AS (
  SELECT zone, issue_time, series, count(intra) AS n, count(*) FILTER (WHERE intra = 0 AND da > 0) AS zeros
  FROM jl WHERE local_day = last_day GROUP BY zone, issue_time, series),
screened AS (SELECT zone, issue_time FROM sus GROUP BY zone, issue_time HAVING bool_or(n > 0 AND zeros > 0.3 * n)),
ren3 AS (
  SELECT ren2.* FROM ren2
  WHERE NOT (report = 'renewIntraday'
             AND EXISTS (SELECT 1 FROM screened s WHERE s.zone = ren2.zone AND s.issue_time = ren2.issue_time))),
surviving AS (
  SELECT zone, issue_time, report, series, series_pos, period_start, value FROM cp
  WHERE report IN ('load', 'genForecast')
  UNION ALL SELECT zone, issue_time, report, series, series_pos, period_start, value FROM ren3
  UNION ALL SELECT zone, issue_time, report, series, series_pos, period_start, value FROM gen
  UNION ALL SELECT zone, issue_time, report, series, series_pos, period_start, value FROM prices),
vals AS (
  SELECT zone, issue_time, report, series, period_start, max(value) AS value FROM surviving
  GROUP BY zone, issue_time, report, series, period_start),
times AS (SELECT DISTINCT zone, issue_time, period_start FROM surviving),
ser AS (SELECT zone, issue_time, report, series, min(series_pos) AS series_pos FROM surviving
        GROUP BY zone, issue_time, report, series),
aligned AS (
  SELECT ser.zone, ser.issue_time, times.period_start, ser.report, ser.series, ser.series_pos, vals.value
  FROM ser JOIN times ON times.zone = ser.zone AND times.issue_time = ser.issue_time
  LEFT JOIN vals ON vals.zone = ser.zone AND vals.issue_time = ser.issue_time AND vals.report = ser.report
                AND vals.series = ser.series AND vals.period_start = times.period_start),
starts AS (
  SELECT zone, issue_time, max(first_start) AS common_start
  FROM (SELECT zone, issue_time, report, min(period_start) AS first_start FROM surviving
        GROUP BY zone, issue_time, report) GROUP BY zone, issue_time),
trimmed AS (
  SELECT a.* FROM aligned a JOIN starts s ON s.zone = a.zone AND s.issue_time = a.issue_time
  WHERE a.period_start >= s.common_start),
tt AS (SELECT DISTINCT zone, issue_time, period_start FROM trimmed),
diffs AS (
  SELECT zone, issue_time,
         (epoch_us(period_start) - epoch_us(lag(period_start) OVER (PARTITION BY zone, issue_time
                                                                    ORDER BY period_start))) / 1000000 AS d
  FROM tt),
steps AS (SELECT zone, issue_time, CAST(min(d) FILTER (WHERE d > 0) AS BIGINT) AS step_s FROM diffs
          GROUP BY zone, issue_time),
labelled AS (
  SELECT t.zone, t.issue_time, t.period_start + to_seconds(s.step_s) AS period_end, t.report, t.series,
         t.series_pos, s.step_s, t.value
  FROM trimmed t JOIN steps s ON s.zone = t.zone AND s.issue_time = t.issue_time
  WHERE s.step_s IS NOT NULL)
"""

ALL_ISSUES_CTE = "proc AS (SELECT DISTINCT zone, issue_time FROM r)"

# Kept issues (13-minute throttle as a recursive chain) without quarantine.
KEPT_ISSUES_CTE = """throttle(zone, t) AS (
  SELECT zone, min(issue_time) FROM r GROUP BY zone
  UNION ALL
  SELECT c.zone, (SELECT min(x.issue_time) FROM (SELECT DISTINCT zone, issue_time FROM r) x
                  WHERE x.zone = c.zone
                    AND round_even((epoch_us(x.issue_time) - epoch_us(c.t)) / 60000000.0, 0) > 13)
  FROM throttle c WHERE c.t IS NOT NULL),
kept AS (SELECT DISTINCT zone, t AS issue_time FROM throttle WHERE t IS NOT NULL),
gen_issue AS (
  SELECT zone, issue_time, count(value) AS n_values,
         bool_or(series NOT IN (SELECT production_type FROM fuel_map WHERE fuel IS NOT NULL)) AS unknown
  FROM r WHERE report = 'genActual' GROUP BY zone, issue_time),
proc AS (
  SELECT k.zone, k.issue_time FROM kept k
  JOIN gen_issue g ON g.zone = k.zone AND g.issue_time = k.issue_time
  WHERE g.n_values > 0 AND NOT g.unknown)"""

GRID_CHAIN_CTES = GRID_CHAIN_TEMPLATE.replace("{proc}", ALL_ISSUES_CTE)
FORECAST_CHAIN_CTES = GRID_CHAIN_TEMPLATE.replace("{proc}", KEPT_ISSUES_CTE)

ALIGN_REPORTS_SQL = GRID_CHAIN_CTES + """
SELECT zone, issue_time, period_start, report, series, value FROM aligned
"""

TRIM_COMMON_START_SQL = GRID_CHAIN_CTES + """
SELECT zone, issue_time, period_start, report, series, value FROM trimmed
"""

TO_PERIOD_END_SQL = GRID_CHAIN_CTES + """
SELECT zone, issue_time, period_end, report, series, step_s, value FROM labelled
"""

FILL_PRICES_SQL = GRID_CHAIN_CTES + """,
pz AS (
  SELECT zone, issue_time, period_end, value AS price,
         last_value(value IGNORE NULLS) OVER (PARTITION BY zone, issue_time ORDER BY period_end
                                              ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS carried,
         max(CASE WHEN value IS NOT NULL THEN period_end END) OVER (PARTITION BY zone, issue_time) AS last_obs
  FROM labelled WHERE report = 'prices')
SELECT zone, issue_time, period_end, CASE WHEN period_end <= last_obs THEN carried END AS price FROM pz
"""

INTERPOLATE_SERIES_SQL = GRID_CHAIN_CTES + """,
o AS (
  SELECT *, row_number() OVER (PARTITION BY zone, issue_time, report, series ORDER BY period_end) AS pos
  FROM labelled),
nb AS (
  SELECT *,
         last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER (
           PARTITION BY zone, issue_time, report, series ORDER BY pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_pos,
         last_value(value IGNORE NULLS) OVER (
           PARTITION BY zone, issue_time, report, series ORDER BY pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_v,
         first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER (
           PARTITION BY zone, issue_time, report, series ORDER BY pos
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_pos,
         first_value(value IGNORE NULLS) OVER (
           PARTITION BY zone, issue_time, report, series ORDER BY pos
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_v,
         max(CASE WHEN value IS NOT NULL THEN period_end END) OVER (PARTITION BY zone, issue_time, report)
           AS rep_last
  FROM o)
SELECT zone, issue_time, period_end, report, series,
       CASE WHEN value IS NOT NULL THEN value
            WHEN prev_pos IS NULL OR pos - prev_pos > 3 THEN NULL
            WHEN period_end > rep_last THEN NULL
            WHEN next_pos IS NOT NULL THEN prev_v + (next_v - prev_v) * (pos - prev_pos) / (next_pos - prev_pos)
            ELSE prev_v END AS value
FROM nb
"""

# Per-period metrics of kept, computable issues: filled rows, emission
# factors per zone and production type, intensity and shares.
GRID_METRICS_CTES = FORECAST_CHAIN_CTES + """,
pz AS (
  SELECT zone, issue_time, period_end, step_s, report, series, series_pos,
         CASE WHEN period_end <= max(CASE WHEN value IS NOT NULL THEN period_end END)
                                     OVER (PARTITION BY zone, issue_time)
              THEN last_value(value IGNORE NULLS) OVER (PARTITION BY zone, issue_time ORDER BY period_end
                                                        ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS value
  FROM labelled WHERE report = 'prices'),
o AS (
  SELECT *, row_number() OVER (PARTITION BY zone, issue_time, report, series ORDER BY period_end) AS pos
  FROM labelled WHERE report <> 'prices'),
nb AS (
  SELECT *,
         last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER (
           PARTITION BY zone, issue_time, report, series ORDER BY pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_pos,
         last_value(value IGNORE NULLS) OVER (
           PARTITION BY zone, issue_time, report, series ORDER BY pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_v,
         first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER (
           PARTITION BY zone, issue_time, report, series ORDER BY pos
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_pos,
         first_value(value IGNORE NULLS) OVER (
           PARTITION BY zone, issue_time, report, series ORDER BY pos
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_v,
         max(CASE WHEN value IS NOT NULL THEN period_end END) OVER (PARTITION BY zone, issue_time, report)
           AS rep_last
  FROM o),
filled AS (
  SELECT zone, issue_time, period_end, step_s, report, series, series_pos,
         CASE WHEN value IS NOT NULL THEN value
              WHEN prev_pos IS NULL OR pos - prev_pos > 3 THEN NULL
              WHEN period_end > rep_last THEN NULL
              WHEN next_pos IS NOT NULL THEN prev_v + (next_v - prev_v) * (pos - prev_pos) / (next_pos - prev_pos)
              ELSE prev_v END AS value
  FROM nb
  UNION ALL
  SELECT zone, issue_time, period_end, step_s, report, series, series_pos, value FROM pz),
docs AS (
  SELECT doc_key, arg_max(doc, fetched_at) AS doc FROM (SELECT DISTINCT * FROM factor_docs) GROUP BY doc_key),
fe AS (
  SELECT doc_key, unnest(json_keys(doc, '$.emissionFactors.lifecycle')) AS fuel,
         json_extract(doc, '$.emissionFactors.lifecycle') AS lc
  FROM docs),
fx AS (SELECT doc_key, fuel, lc -> fuel AS item FROM fe),
fv AS (
  SELECT doc_key, fuel,
         CASE json_type(item)
           WHEN 'OBJECT' THEN item -> 'value'
           WHEN 'ARRAY' THEN CASE WHEN json_array_length(item) > 0
                                  THEN (item -> CAST(json_array_length(item) - 1 AS INTEGER)) -> 'value' END
         END AS val
  FROM fx),
own AS (SELECT doc_key, fuel, CAST(val AS DOUBLE) AS g FROM fv
        WHERE json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')),
factors AS (
  SELECT z.zone, m.production_type, coalesce(own.g, m.g_per_kwh) AS g
  FROM grid_zones z CROSS JOIN (SELECT * FROM fuel_map WHERE fuel IS NOT NULL) m
  LEFT JOIN own ON own.doc_key = coalesce(z.factor_key, z.zone) AND own.fuel = m.fuel),
rows AS (
  SELECT f.*, fa.g AS factor FROM filled f
  LEFT JOIN factors fa ON f.report = 'genActual' AND fa.zone = f.zone AND fa.production_type = f.series),
agg AS (
  SELECT zone, issue_time, period_end, any_value(step_s) AS step_s,
         arg_min_null(value, series_pos) FILTER (WHERE report = 'load') AS load_first,
         count(*) FILTER (WHERE report = 'load') AS n_load,
         arg_min_null(value, series_pos) FILTER (WHERE report = 'genForecast') AS g,
         max(value) FILTER (WHERE report = 'prices') AS price,
         sum(value * factor) FILTER (WHERE report = 'genActual') AS gx,
         sum(value) FILTER (WHERE report = 'genActual') AS gsum,
         count(*) FILTER (WHERE report = 'genActual' AND (value IS NULL OR factor IS NULL)) AS gnull,
         count(*) FILTER (WHERE report = 'genActual') AS gn,
         sum(value) FILTER (WHERE report = 'renewDayAhead') AS rda,
         count(*) FILTER (WHERE report = 'renewDayAhead' AND value IS NULL) AS rda_null,
         count(*) FILTER (WHERE report = 'renewDayAhead') AS rda_n,
         sum(value) FILTER (WHERE report = 'renewIntraday') AS rid,
         count(*) FILTER (WHERE report = 'renewIntraday' AND value IS NULL) AS rid_null,
         count(*) FILTER (WHERE report = 'renewIntraday') AS rid_n
  FROM rows GROUP BY zone, issue_time, period_end),
metrics AS (
  SELECT zone, issue_time, period_end, step_s,
         CASE WHEN n_load > 0 THEN load_first END AS load, price,
         CASE WHEN gn > 0 AND gnull = 0 AND gsum <> 0 THEN gx / gsum END AS co2,
         CASE WHEN rda_n > 0 AND rda_null = 0 AND g <> 0 THEN 1 - rda / g END AS pct_generated_day_ahead,
         CASE WHEN rid_n > 0 AND rid_null = 0 AND g <> 0 THEN 1 - rid / g END AS pct_generated_intraday,
         CASE WHEN rda_n > 0 AND rda_null = 0 AND load_first <> 0 AND n_load > 0 THEN 1 - rda / load_first END
           AS pct_load_day_ahead,
         CASE WHEN rid_n > 0 AND rid_null = 0 AND load_first <> 0 AND n_load > 0 THEN 1 - rid / load_first END
           AS pct_load_intraday
  FROM agg)
"""

CO2_INTENSITY_SQL = GRID_METRICS_CTES + """
SELECT zone, issue_time, period_end, co2 FROM metrics
"""

NONRENEWABLE_SHARES_SQL = GRID_METRICS_CTES + """
SELECT zone, issue_time, period_end, pct_generated_day_ahead, pct_generated_intraday, pct_load_day_ahead,
       pct_load_intraday FROM metrics
"""

# The CO2 forecast: each issue's fit on the view of earlier issues over the
# seven UTC days before its own day, then the scoring.
GRID_FORECAST_CTES = GRID_METRICS_CTES + """,
hist AS (
  SELECT zone, issue_time AS j, period_end, step_s, co2, pct_generated_day_ahead AS da,
         pct_generated_intraday AS intra, floor(epoch_us(period_end) / 86400000000) AS pday
  FROM metrics WHERE epoch_us(period_end) >= epoch_us(issue_time) - 86400000000),
tgt AS (SELECT DISTINCT zone, issue_time AS i, floor(epoch_us(issue_time) / 86400000000) AS iday FROM metrics),
cand AS (
  SELECT t.zone, t.i, h.j, h.period_end, h.step_s, h.co2, h.da, h.intra
  FROM tgt t JOIN hist h ON h.zone = t.zone AND h.j < t.i AND h.pday >= t.iday - 7 AND h.pday < t.iday),
view AS (
  SELECT zone, i, period_end, arg_max(step_s, j) AS step_s,
         arg_max(co2, j) FILTER (WHERE co2 IS NOT NULL) AS co2,
         arg_max(da, j) FILTER (WHERE da IS NOT NULL) AS da,
         arg_max(intra, j) FILTER (WHERE intra IS NOT NULL) AS intra
  FROM cand GROUP BY zone, i, period_end),
pairs AS (
  SELECT zone, i, co2 AS y,
         CASE WHEN intra IS NOT NULL
                   AND hour(timezone('Europe/Brussels', period_end - to_seconds(step_s))) >= 8
              THEN intra ELSE da END AS x, da
  FROM view),
fits AS (
  SELECT zone, i, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
  FROM pairs WHERE y IS NOT NULL AND x IS NOT NULL AND da IS NOT NULL
  GROUP BY zone, i HAVING regr_count(y, x) > 100 AND var_pop(x) > 0),
scored AS (
  SELECT m.*, f.slope, f.intercept,
         CASE WHEN (m.pct_generated_intraday IS NOT NULL
                    AND hour(timezone('Europe/Brussels', m.period_end - to_seconds(m.step_s))) >= 8)
                   OR m.pct_generated_day_ahead IS NULL
              THEN m.pct_generated_intraday ELSE m.pct_generated_day_ahead END AS share_scoring,
         CASE WHEN m.pct_generated_intraday IS NOT NULL
                   AND hour(timezone('Europe/Brussels', m.period_end - to_seconds(m.step_s))) >= 8
              THEN m.pct_generated_intraday ELSE m.pct_generated_day_ahead END AS share_training
  FROM metrics m LEFT JOIN fits f ON f.zone = m.zone AND f.i = m.issue_time)
"""

GRID_CO2_FORECAST_SQL = GRID_FORECAST_CTES + """
SELECT zone, issue_time, period_end, step_s, load, price, co2, pct_generated_day_ahead, pct_generated_intraday,
       pct_load_day_ahead, pct_load_intraday,
       coalesce(slope, 1.0) * share_scoring + coalesce(intercept, 0.0) AS co2_forecast,
       slope IS NOT NULL AS model_fitted
FROM scored
"""

BEST_SHARE_SQL = GRID_FORECAST_CTES + """
SELECT zone, issue_time, period_end, share_training, share_scoring FROM scored
"""

APPLY_CO2_MODEL_SQL = GRID_FORECAST_CTES + """
SELECT zone, issue_time, period_end, coalesce(slope, 1.0) * share_scoring + coalesce(intercept, 0.0) AS co2_forecast,
       slope IS NOT NULL AS model_fitted
FROM scored
"""

# The latest-value view of the forecast (newest issue allowed to restate a
# period, non-NULL values only) and fits by UTC date on it.
GRID_VIEW_CTES = GRID_FORECAST_CTES + """,
fc AS (
  SELECT zone, issue_time, period_end, step_s, load, price, co2, pct_generated_day_ahead, pct_generated_intraday,
         pct_load_day_ahead, pct_load_intraday,
         coalesce(slope, 1.0) * share_scoring + coalesce(intercept, 0.0) AS co2_forecast
  FROM scored WHERE epoch_us(period_end) >= epoch_us(issue_time) - 86400000000),
gview AS (
  SELECT zone, period_end, arg_max(step_s, issue_time) AS step_s,
         arg_max(co2, issue_time) FILTER (WHERE co2 IS NOT NULL) AS co2,
         arg_max(pct_generated_day_ahead, issue_time) FILTER (WHERE pct_generated_day_ahead IS NOT NULL) AS da,
         arg_max(pct_generated_intraday, issue_time) FILTER (WHERE pct_generated_intraday IS NOT NULL) AS intra
  FROM fc GROUP BY zone, period_end),
vshare AS (
  SELECT *, floor(epoch_us(period_end) / 86400000000) AS pday,
         CASE WHEN intra IS NOT NULL AND hour(timezone('Europe/Brussels', period_end - to_seconds(step_s))) >= 8
              THEN intra ELSE da END AS x_train,
         CASE WHEN (intra IS NOT NULL AND hour(timezone('Europe/Brussels', period_end - to_seconds(step_s))) >= 8)
                   OR da IS NULL THEN intra ELSE da END AS x_score
  FROM gview),
fit_days AS (
  SELECT DISTINCT zone, pday + k AS fday
  FROM (SELECT DISTINCT zone, pday FROM vshare WHERE co2 IS NOT NULL AND x_train IS NOT NULL AND da IS NOT NULL),
       range(1, 8) AS t(k)),
dfits AS (
  SELECT d.zone, d.fday, regr_slope(v.co2, v.x_train) AS slope, regr_intercept(v.co2, v.x_train) AS intercept,
         regr_r2(v.co2, v.x_train) AS r2, regr_count(v.co2, v.x_train) AS n
  FROM fit_days d JOIN vshare v ON v.zone = d.zone AND v.pday >= d.fday - 7 AND v.pday < d.fday
  WHERE v.co2 IS NOT NULL AND v.x_train IS NOT NULL AND v.da IS NOT NULL
  GROUP BY d.zone, d.fday HAVING regr_count(v.co2, v.x_train) > 100 AND var_pop(v.x_train) > 0)
"""

FIT_CO2_MODEL_SQL = GRID_VIEW_CTES + """
SELECT zone, CAST(to_timestamp(fday * 86400) AT TIME ZONE 'UTC' AS DATE) AS fit_date, slope, intercept,
       coalesce(r2, 1.0) AS r2, n
FROM dfits
"""

CO2_ROLLING_BACKFILL_SQL = GRID_VIEW_CTES + """
SELECT v.zone, v.period_end, CAST(to_timestamp(v.pday * 86400) AT TIME ZONE 'UTC' AS DATE) AS fit_date,
       coalesce(f.slope, 1.0) AS slope, coalesce(f.intercept, 0.0) AS intercept, f.slope IS NOT NULL AS model_fitted,
       v.co2, coalesce(f.slope, 1.0) * v.x_score + coalesce(f.intercept, 0.0) AS co2_forecast
FROM vshare v LEFT JOIN dfits f ON f.zone = v.zone AND f.fday = v.pday
"""

HISTORY_SCAN_SQL = GRID_VIEW_CTES + """
SELECT zone, period_end, co2, da AS pct_generated_day_ahead, intra AS pct_generated_intraday FROM gview
WHERE co2 IS NOT NULL OR da IS NOT NULL OR intra IS NOT NULL
"""

GRID_OUTPUT_COLUMNS_SQL = GRID_METRICS_CTES + """
SELECT zone, issue_time, period_end, report || '_' || replace(series, ' ', '_') AS name, value FROM filled
"""

COMPUTED_VS_REPORTED_CO2_SQL = GRID_VIEW_CTES + """,
computed AS (
  SELECT zone, make_timestamptz(CAST(floor((epoch_us(period_end) - 3600000000) / 3600000000.0) AS BIGINT)
                                * 3600000000) AS hour, avg(co2) AS computed
  FROM gview WHERE co2 IS NOT NULL GROUP BY 1, 2),
snap_raw AS (SELECT DISTINCT payload_id, zone, fetched_at, body FROM carbon_payloads WHERE json_valid(body)),
cj AS (SELECT payload_id, zone, fetched_at, CAST(body AS JSON) AS b FROM snap_raw),
snap AS (
  SELECT payload_id, zone, fetched_at, date_trunc('second', fetched_at) AS issue_time,
         try_cast(json_extract_string(b, '$.data.datetime') AS TIMESTAMPTZ) AS period_end,
         CASE WHEN json_type(b, '$.data.carbonIntensity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(b, '$.data.carbonIntensity') AS DOUBLE) END AS ci
  FROM cj
  WHERE json_type(b, '$.status') = 'VARCHAR' AND json_extract_string(b, '$.status') = 'ok'
    AND json_type(b, '$.data') = 'OBJECT'),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY zone, issue_time ORDER BY fetched_at, payload_id) AS rn FROM snap),
newest AS (
  SELECT zone, period_end, ci, row_number() OVER (PARTITION BY zone, period_end ORDER BY issue_time DESC) AS rn
  FROM firsts WHERE rn = 1),
matched AS (
  SELECT c.zone, c.computed, n.ci AS reported FROM computed c
  JOIN newest n ON n.zone = c.zone AND n.period_end = c.hour AND n.rn = 1
  WHERE n.ci IS NOT NULL)
SELECT zone, count(*) AS n, avg(computed - reported) AS bias,
       CASE WHEN count(*) >= 2 AND stddev_pop(computed) > 0 AND stddev_pop(reported) > 0
            THEN corr(computed, reported) END AS corr
FROM matched GROUP BY zone
"""

LOW_CARBON_CHARGING_HOURS_SQL = GRID_FORECAST_CTES + """,
fut AS (
  SELECT zone, issue_time, period_end, step_s,
         coalesce(slope, 1.0) * share_scoring + coalesce(intercept, 0.0) AS co2_forecast
  FROM scored WHERE period_end > issue_time),
f AS (
  SELECT *, row_number() OVER (PARTITION BY zone, issue_time ORDER BY period_end) AS pos,
         CAST(floor(10800 / max(step_s) OVER (PARTITION BY zone, issue_time)) AS BIGINT) AS k
  FROM fut),
w AS (
  SELECT a.zone, a.issue_time, a.period_end, a.step_s, a.k, count(*) AS n, count(b.co2_forecast) AS nn,
         sum(b.co2_forecast) AS s
  FROM f a JOIN f b ON b.zone = a.zone AND b.issue_time = a.issue_time AND b.pos >= a.pos AND b.pos < a.pos + a.k
  GROUP BY a.zone, a.issue_time, a.period_end, a.step_s, a.k),
full_w AS (SELECT *, s / k AS mean_co2 FROM w WHERE k > 0 AND n = k AND nn = k),
best AS (
  SELECT *, row_number() OVER (PARTITION BY zone, issue_time ORDER BY mean_co2, period_end) AS rn FROM full_w)
SELECT zone, issue_time, period_end - to_seconds(step_s) AS window_start, mean_co2 FROM best WHERE rn = 1
"""
