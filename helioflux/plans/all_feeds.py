"""Power from every weather feed and irradiance model, and which forecast was best.

The three feeds are brought to one shape per site.  Each model that an issue's
weather allows adds its irradiance rows, and all of them then pass one array
chain, arrays with catalogue-described parts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import catalog
from ..functions.sunpos import STANDARD_PRESSURE
from ..functions.timefns import micros
from ..operators import cec, solar, store
from ..operators.arrays import attach_components, resolve_arrays
from ..session import checkpoint_root, checkpointed
from ..sources import feeds, mosmix
from . import estimates
from .power import lead_clearsky_models, site_bulletins
from .weather import NEEDS_CLOUDS, NEEDS_GHI, WEATHER_FIELDS, requested_models, throttled_weather

ISSUE = ["source", "site_id", "issue_time"]
KEY = [*ISSUE, "period_end", "model"]
LINKE_TURBIDITY = 3.0


def placed(weather: DataFrame, sites: DataFrame, source: str, on: str) -> DataFrame:
    """Weather of one source at its sites."""
    return solar.attach_sites(weather, sites, on=on).withColumn("source", F.lit(source)).select(
        "source", "site_id", "issue_time", "period_end", *WEATHER_FIELDS, "latitude", "longitude", "altitude")


def all_site_weather(spark: SparkSession, base: str) -> DataFrame:
    """Weather of all feeds per source, site, issue and period end, with the site's place."""
    sites = catalog.pv_sites(spark, base)
    payloads = catalog.read_table(spark, base, "weather_payloads").unionByName(
        catalog.read_table(spark, base, "more_weather_payloads"))
    bulletins = mosmix.mosmix_weather(site_bulletins(catalog.read_table(spark, base, "mosmix_forecasts"), sites))
    return (placed(bulletins, sites, "mosmix", "station")
            .unionByName(placed(throttled_weather(feeds.normalize_owm(feeds.parse_owm(payloads))), sites, "owm", "site_id"))
            .unionByName(placed(throttled_weather(feeds.normalize_visualcrossing(feeds.parse_visualcrossing(payloads))),
                                sites, "visualcrossing", "site_id")))


def irradiance_by_model(weather: DataFrame, model: str, coefficients: DataFrame) -> DataFrame:
    """``weather`` with ghi, dni and dhi of one model."""
    if model == "disc":
        return solar.irradiance_disc(weather)
    if model == "erbs":
        return solar.irradiance_erbs(weather)
    if model == "dirint":
        return solar.irradiance_dirint(weather, coefficients, ISSUE)
    if model == "dirindex":
        return solar.irradiance_dirindex(weather, coefficients, ISSUE, F.col("linke"))
    if model == "campbell_norman":
        return solar.irradiance_campbell_norman(weather.drop("ghi"))
    if model == "clearsky_scaling":
        return solar.irradiance_cloud_scaling(weather.drop("ghi"))
    return solar.clear_sky(weather.drop("ghi"), F.col("clearsky_model"), prefix="")


def power_by_models(weather: DataFrame, models: list[str], resolved: DataFrame, components: DataFrame,
                    coefficients: DataFrame) -> DataFrame:
    """Site dc and ac per source, site, issue, period end and model that the issue's weather allows.

    ``weather`` has the sun's position and ``clearsky_model``.  A sum is NULL
    if that of any array is, as for arrays whose parts the catalogue lacks.
    """
    issue = Window.partitionBy(*ISSUE)
    weather = weather.withColumns({"_n_ghi": F.count("ghi").over(issue), "_n_clouds": F.count("clouds").over(issue)})
    checkpoint_root(weather.sparkSession)
    weather = weather.checkpoint(eager=True)
    lit = None
    for model in models:
        fits = weather.filter("_n_ghi > 0") if model in NEEDS_GHI else (
            weather.filter("_n_clouds > 0") if model in NEEDS_CLOUDS else weather)
        rows = irradiance_by_model(fits, model, coefficients).select(
            *ISSUE, "period_end", F.lit(model).alias("model"), "ghi", "dni", "dhi", "apparent_zenith", "azimuth",
            "dni_extra", "temp_air", "wind_speed")
        lit = rows if lit is None else lit.unionByName(rows)
    if lit is None:
        return weather.sparkSession.createDataFrame(
            [], "source string, site_id long, issue_time timestamp, period_end timestamp, model string, dc double, ac double")
    lit = lit.checkpoint(eager=True)  # plain and catalogue-described arrays both start from here
    is_cec = F.lower("system_model") == "cec"
    plain = solar.array_power(solar.attach_arrays(lit, resolved.filter(~is_cec)))
    described = cec.power_cec(solar.array_power(solar.attach_arrays(lit, resolved.filter(is_cec))).drop("dc", "ac"),
                              components, how="left")
    arrays = plain.select(*KEY, "dc", "ac").unionByName(described.select(*KEY, "dc", "ac"))
    return arrays.groupBy(*KEY).agg(*(F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(c) for c in ("dc", "ac")))


def forecast_weather(spark: SparkSession, base: str, weather: DataFrame, models: str) -> DataFrame:
    """Power of the weather of ``placed`` by each of the ``models`` ('all' or a comma list).

    Sites, arrays, parts and coefficients come from the tables below ``base``.
    """
    sites, arrays = catalog.pv_sites(spark, base), catalog.pv_arrays(spark, base)
    resolved = resolve_arrays(arrays, sites)
    turbidity = catalog.clean_doubles(catalog.read_table(spark, base, "turbidity")).groupBy("site_id", "month").agg(
        F.max("linke_turbidity").alias("linke"))
    weather = weather.withColumn("month", F.month("period_end").cast("long")).join(turbidity, ["site_id", "month"], "left")
    weather = weather.withColumns({"pressure": F.coalesce("pressure", F.lit(STANDARD_PRESSURE)),
                                   "linke": F.coalesce("linke", F.lit(LINKE_TURBIDITY))}).drop("month")
    weather = solar.solar_position(weather).join(
        lead_clearsky_models(arrays, sites).withColumnRenamed("model", "clearsky_model"), "site_id", "left")
    weather = weather.withColumn("clearsky_model", F.coalesce(F.lower("clearsky_model"), F.lit("simplified_solis")))
    return power_by_models(weather, requested_models(models), resolved,
                           attach_components(resolved, catalog.read_table(spark, base, "pv_components")),
                           catalog.read_table(spark, base, "dirint_coeffs"))


def forecast_all_feeds(spark: SparkSession, base: str, models: str = "all") -> DataFrame:
    """Power of every site by every feed and each of the ``models`` ('all' or a comma list)."""
    return forecast_weather(spark, base, all_site_weather(spark, base), models)


def load_power(power: DataFrame, models: str, out: str, export: bool = True, beside: DataFrame | None = None) -> DataFrame:
    """Load power by model into the stores below ``out``: one row per period, one DC and AC column per model.

    ``beside`` has further columns per source, site, issue and period end for the archive and the CSV files.
    """
    wide = power.groupBy(*ISSUE, "period_end").agg(
        *(F.max(F.when(F.col("model") == m, F.col(c))).alias(f"{c}_{m}") for m in requested_models(models)
          for c in ("dc", "ac")))
    wide = wide if beside is None else beside.join(wide, [*ISSUE, "period_end"], "left")
    wide = wide.withColumn("entity", F.col("site_id").cast("string")).drop("site_id")
    return store.load_issues(wide, out, [c for c in wide.columns if c.startswith("dc_")], export=export)


def all_feeds_power_forecast(spark: SparkSession, base: str, models: str = "all", out: str | None = None,
                             export: bool = True) -> DataFrame:
    """Forecast power by every feed and model, and load it into the stores below ``out``.

    Stores are the power archive, the latest-value view with one DC field per
    model, the ingest log and, unless ``export`` is off, one gzip CSV per
    source, site and issue.  Without ``out`` they go to a new folder beside the checkpoints.
    """
    power = checkpointed(forecast_all_feeds(spark, base, models))
    load_power(power, models, out or store.fresh_dir(spark, "all-feeds"), export)
    return power.select(*KEY, "dc", "ac")


def measured_means(readings: DataFrame, period_s: int) -> DataFrame:
    """Mean power (W) per array and period of ``period_s`` seconds, from each reading as it was received last."""
    last = readings.groupBy("site_id", "array_id", "ts").agg(
        F.max_by("power_w", F.struct("received_at", "power_w")).alias("power_w"))
    step = period_s * 1_000_000
    end = F.timestamp_micros(((F.floor(micros(F.col("ts")) / F.lit(step)) + 1) * step).cast("long"))
    return last.filter("power_w is not null").groupBy("site_id", "array_id", end.alias("period_end")).agg(
        F.avg("power_w").alias("measured"), F.lit(period_s).alias("period_s"))


def rank_forecasts(forecasts: DataFrame, measured: DataFrame) -> DataFrame:
    """Error and rank of each source and model per site and horizon (today, tomorrow, later).

    ``forecasts`` has site_id, source, model, issue_time, period_end,
    period_s, forecast (W) and ``array_ids``, the arrays that it covers.
    ``measured`` has the mean power of each array and period.  The newest
    issue with a value counts; periods in which an array has no reading don't.
    """
    days = F.datediff(F.to_date("period_end"), F.to_date("issue_time"))
    horizon = F.when(days == 0, "today").when(days == 1, "tomorrow").when(days > 1, "later")
    candidate = ["site_id", "horizon", "source", "model"]
    newest = forecasts.filter("forecast is not null").withColumn("horizon", horizon).filter("horizon is not null").groupBy(
        *candidate, "period_end", "period_s").agg(
        F.max_by(F.struct("forecast", "array_ids"), "issue_time").alias("f"))
    arrays = newest.select(*candidate, "period_end", "period_s", "f.forecast", F.explode("f.array_ids").alias("array_id"))
    pairs = arrays.join(measured, ["site_id", "array_id", "period_end", "period_s"], "left").groupBy(
        *candidate, "period_end").agg(F.first("forecast").alias("forecast"), F.sum("measured").alias("measured"),
                                      F.count("measured").alias("_known"), F.count(F.lit(1)).alias("_all"))
    miss = F.col("forecast") - F.col("measured")
    scored = pairs.filter("_known = _all").groupBy(*candidate).agg(
        F.count(F.lit(1)).alias("n"), F.avg(miss).alias("bias"),
        F.when(F.sum("measured") > 0, F.sum(F.abs(miss)) / F.sum("measured")).alias("error"))
    place = F.rank().over(Window.partitionBy("site_id", "horizon").orderBy(F.col("error").asc_nulls_last()))
    return scored.withColumn("rank", F.when(F.col("error").isNotNull(), place.cast("long")))


def forecast_provider_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Which forecast source and model was closest to measured power, per site, for today, tomorrow and later."""
    arrays = catalog.pv_arrays(spark, base)
    of_site = arrays.groupBy("site_id").agg(F.collect_set("array_id").alias("array_ids"))
    modelled = forecast_all_feeds(spark, base).join(of_site, "site_id").select(
        *KEY, "array_ids", F.lit(3600).alias("period_s"), F.col("ac").alias("forecast"))
    parsed = feeds.parse_pv_estimates(estimates.landed_estimates(spark, base))
    of_issue = parsed.groupBy("site_id", "issue_time").agg(F.collect_set("array_id").alias("array_ids"))
    ready = estimates.pair_arrays(parsed, arrays).join(of_issue, ["site_id", "issue_time"]).select(
        F.lit("pv_estimate").alias("source"), "site_id", "issue_time", "period_end", F.lit("ready_made").alias("model"),
        "array_ids", F.lit(1800).alias("period_s"), F.col("pv_estimate").alias("forecast"))
    readings = catalog.read_table(spark, base, "meter_readings")
    return rank_forecasts(modelled.unionByName(ready),
                          measured_means(readings, 3600).unionByName(measured_means(readings, 1800)))
