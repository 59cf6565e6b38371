"""Power forecasts for every site, issue and hour, and the solar steps behind them.

``fleet_power_forecast`` is the default chain: bulletin weather -> sites by
station -> sun position -> DISC -> each resolved array on its tilted plane
(Perez sky) -> Sandia cell temperature -> PVWatts DC/AC -> site totals.
It is one lazy plan: it shuffles for the issue de-duplication of bulletin
blocks, the joins to the site and array dimensions, and the site sums.  Arrays
travel with each weather row as a short list (bounded by the arrays of one
site); their power is added up by a grouped sum whose partial step folds a
row's arrays before the shuffle.

The other functions expose each step as a query of its own, over the same
inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..operators import solar, store
from ..operators.arrays import RESOLVED_COLUMNS, attach_components as attach_catalogue
from ..operators.arrays import resolve_arrays as resolve
from ..functions.sunpos import altitude_to_pressure
from ..session import checkpoint_root, checkpointed
from ..sources import feeds, mosmix

POWER_COLUMNS = ["site_id", "issue_time", "period_end", "model", "ghi", "dni", "dhi", "zenith", "dc", "ac"]
ROW_KEY = ["site_id", "issue_time", "period_end"]

DECOMPOSITIONS = {
    "disc": lambda df: solar.irradiance_disc(df),
    "erbs": lambda df: solar.irradiance_erbs(df),
}


def site_weather(weather: DataFrame, sites: DataFrame, on: str = "station") -> DataFrame:
    """Weather joined to its sites, with the sun position per row."""
    return solar.solar_position(solar.attach_sites(weather, sites, on=on))


SITE_CARRY = ["ghi", "dni", "dhi", "kt", "zenith"]


def model_power(site_wx: DataFrame, resolved: DataFrame, model: str = "disc") -> DataFrame:
    """Irradiance by ``model`` and the per-array chain: one row per weather row and array."""
    decomposed = DECOMPOSITIONS[model](site_wx)
    return solar.array_power(solar.attach_arrays(decomposed, resolved))


def forecast_power(weather: DataFrame, sites: DataFrame, arrays: DataFrame, model: str = "disc") -> DataFrame:
    """Site DC and AC per (site_id, issue_time, period_end) for one model."""
    resolved = resolve(arrays, sites)
    powered = solar.site_totals(model_power(site_weather(weather, sites), resolved, model), ROW_KEY, SITE_CARRY)
    return powered.select(*ROW_KEY, F.lit(model).alias("model"), "ghi", "dni", "dhi", "zenith", "dc", "ac")


def site_bulletins(landed: DataFrame, sites: DataFrame) -> DataFrame:
    """Bulletin blocks of the stations some site uses.

    An all-station bulletin carries thousands of stations while the sites
    need a fraction of them; the semi join drops the rest before any block
    is de-duplicated or exploded.
    """
    wanted = sites.select(F.col("station_id").alias("station")).filter(F.col("station").isNotNull()).distinct()
    return landed.join(wanted, "station", "left_semi")


def load_inputs(spark: SparkSession, base: str):
    """Bulletin blocks of the sites' stations, the sites and their arrays."""
    sites = catalog.pv_sites(spark, base)
    landed = site_bulletins(catalog.read_table(spark, base, "mosmix_forecasts"), sites)
    return landed, sites, catalog.pv_arrays(spark, base)


def fleet_power_forecast(spark: SparkSession, base: str, model: str = "disc") -> DataFrame:
    """DC and AC power of every site for every bulletin issue and hour."""
    landed, sites, arrays = load_inputs(spark, base)
    return forecast_power(mosmix.mosmix_weather(landed), sites, arrays, model)


def unseen_bulletins(landed: DataFrame, sites: DataFrame, out: str) -> DataFrame:
    """The landed blocks with an issue that some site's power archive below ``out`` lacks.

    Only keys are compared, so stored issues are dropped before a block is read.
    """
    entities = sites.select(F.col("station_id").alias("station"), F.col("site_id").cast("string").alias("entity"))
    blocks = landed.withColumn("_issue", mosmix.iso_utc(F.col("issue_time")))
    wanted = blocks.select("station", F.col("_issue").alias("issue_time"), F.lit("power").alias("source")).distinct().join(
        entities, "station")
    new = store.unstored(wanted, f"{out}/archive", store.ISSUE_KEY)
    new = new.select("station", F.col("issue_time").alias("_issue")).distinct()
    return blocks.join(new, ["station", "_issue"], "left_semi").drop("_issue")


def load_new_power(landed: DataFrame, sites: DataFrame, arrays: DataFrame, out: str) -> DataFrame:
    """Model the landed issues that the stores below ``out`` lack, load them and return their rows."""
    power = forecast_power(mosmix.mosmix_weather(unseen_bulletins(landed, sites, out)), sites, arrays)
    batch = power.select(F.lit("power").alias("source"), F.col("site_id").cast("string").alias("entity"),
                         "issue_time", "period_end", "ghi", "dni", "dhi", "zenith", F.col("dc").alias("dc_disc"),
                         F.col("ac").alias("ac_disc"))
    return store.load_issues(batch, out, ["dc_disc"], export=True)


def load_fleet_power(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Forecast power of every issue that isn't stored below ``out`` yet, load it, and return all stored forecasts.

    New issues go to the power archive, their DC to the latest-value view, and
    each site and issue to a gzip CSV.  Without ``out`` the stores go to a new
    folder beside the checkpoints.
    """
    out = out or store.fresh_dir(spark, "fleet-power")
    stored = store.read_archive(out, load_new_power(*load_inputs(spark, base), out), "power")
    return stored.select(F.col("entity").cast("long").alias("site_id"), "issue_time", "period_end",
                         F.lit("disc").alias("model"), "ghi", "dni", "dhi", "zenith", F.col("dc_disc").alias("dc"),
                         F.col("ac_disc").alias("ac"))


def bulletin_site_weather(spark: SparkSession, base: str) -> DataFrame:
    landed, sites, _ = load_inputs(spark, base)
    return site_weather(mosmix.mosmix_weather(landed), sites)


# --------------------------------------------------------- sun and sky


def solar_position(spark: SparkSession, base: str) -> DataFrame:
    """Sun position and extraterrestrial irradiance per site and period end.

    Refraction uses the pressure and air temperature of the newest issue
    forecasting that period for the site's station.
    """
    landed, sites, _ = load_inputs(spark, base)
    wx = mosmix.mosmix_weather(landed)
    newest = (wx.groupBy("station", "period_end")
              .agg(F.max_by(F.struct("pressure", "temp_air"), "issue_time").alias("_w"))
              .select("station", "period_end", "_w.pressure", "_w.temp_air"))
    pos = solar.solar_position(solar.attach_sites(newest, sites, on="station"))
    return pos.select("site_id", "period_end", "zenith", "apparent_zenith", "azimuth", "dni_extra")


def lead_clearsky_models(arrays: DataFrame, sites: DataFrame) -> DataFrame:
    """Clear-sky model per site: the lead array's choice, else simplified Solis."""
    return (resolve(arrays, sites).join(arrays.filter("is_lead").select("site_id", "array_id"),
                                        ["site_id", "array_id"], "left_semi")
            .groupBy("site_id").agg(F.min("clearsky_model").alias("model")))


def clear_sky(spark: SparkSession, base: str) -> DataFrame:
    """Weather-independent clear-sky GHI, DNI and DHI per site and period end."""
    landed, sites, arrays = load_inputs(spark, base)
    periods = mosmix.mosmix_weather(landed).select("station", "period_end").distinct()
    located = solar.attach_sites(periods, sites, on="station").withColumn(
        "pressure", altitude_to_pressure(F.col("altitude")))
    rows = solar.solar_position(located, pressure="pressure", temp_air_k=None)
    rows = rows.join(lead_clearsky_models(arrays, sites), "site_id", "left").withColumn(
        "model", F.coalesce(F.lower("model"), F.lit("simplified_solis")))
    out = solar.clear_sky(rows, F.col("model"), prefix="")
    return out.select("site_id", "period_end", "model", "ghi", "dni", "dhi")


def irradiance_disc(spark: SparkSession, base: str) -> DataFrame:
    """DISC split of bulletin GHI into direct and diffuse parts per site."""
    return solar.irradiance_disc(bulletin_site_weather(spark, base)).select(*ROW_KEY, "ghi", "dni", "dhi", "kt")


def irradiance_erbs(spark: SparkSession, base: str) -> DataFrame:
    """Erbs split of bulletin GHI into direct and diffuse parts per site."""
    return solar.irradiance_erbs(bulletin_site_weather(spark, base)).select(*ROW_KEY, "ghi", "dni", "dhi", "kt")


def irradiance_dirint(spark: SparkSession, base: str) -> DataFrame:
    """DISC direct irradiance corrected by dew point and neighbouring hours."""
    return solar.irradiance_dirint(bulletin_site_weather(spark, base), catalog.read_table(
        spark, base, "dirint_coeffs")).select(*ROW_KEY, "ghi", "dni", "dhi")


def irradiance_dirindex(spark: SparkSession, base: str) -> DataFrame:
    """Clear-sky direct irradiance scaled by DIRINT on forecast and clear-sky global irradiance."""
    return solar.irradiance_dirindex(bulletin_site_weather(spark, base), catalog.read_table(
        spark, base, "dirint_coeffs")).select(*ROW_KEY, "ghi", "dni", "dhi")


def owm_site_weather(spark: SparkSession, base: str) -> DataFrame:
    from .weather import owm_weather_ingest
    return site_weather(owm_weather_ingest(spark, base), catalog.pv_sites(spark, base), on="site_id")


def irradiance_cloud_scaling(spark: SparkSession, base: str) -> DataFrame:
    """Irradiance from cloud cover scaling clear-sky GHI (first JSON feed)."""
    wx = owm_site_weather(spark, base).drop("ghi")
    return solar.irradiance_cloud_scaling(wx).select(*ROW_KEY, "ghi", "dni", "dhi")


def irradiance_campbell_norman(spark: SparkSession, base: str) -> DataFrame:
    """Irradiance from cloud cover through atmospheric transmittance (first JSON feed)."""
    wx = owm_site_weather(spark, base).drop("ghi")
    return solar.irradiance_campbell_norman(wx).select(*ROW_KEY, "ghi", "dni", "dhi")


# ---------------------------------------------------------------- arrays


def resolve_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Each array's settings completed from the lead array and the defaults."""
    return resolve(catalog.pv_arrays(spark, base), catalog.pv_sites(spark, base)).select(*RESOLVED_COLUMNS)


def attach_components(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue parameters of CEC arrays, looked up by normalised name."""
    resolved = resolve(catalog.pv_arrays(spark, base), catalog.pv_sites(spark, base))
    comps = catalog.read_table(spark, base, "pv_components")
    out = attach_catalogue(resolved, comps)
    return out.select("site_id", "array_id", "module_key", "inverter_key", "found_module", "found_inverter",
                      F.col("module_params.i_l_ref").alias("i_l_ref"), F.col("inverter_params.paco").alias("paco"))


def per_array_power(spark: SparkSession, base: str, model: str = "disc") -> DataFrame:
    """Bulletin weather through the per-array chain; one row per site, issue, period and array."""
    landed, sites, arrays = load_inputs(spark, base)
    return model_power(site_weather(mosmix.mosmix_weather(landed), sites), resolve(arrays, sites), model)


ARRAY_KEY = ["site_id", "array_id", "issue_time", "period_end"]


def plane_of_array(spark: SparkSession, base: str) -> DataFrame:
    """Irradiance on each array's plane, after incidence loss."""
    return per_array_power(spark, base).select(*ARRAY_KEY, "aoi", "poa_global", "poa_effective")


def cell_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Sandia cell temperature of each array."""
    return per_array_power(spark, base).select(*ARRAY_KEY, "temp_cell")


def power_pvwatts(spark: SparkSession, base: str) -> DataFrame:
    """PVWatts DC and AC of each PVWatts array."""
    rows = per_array_power(spark, base)
    return rows.filter(F.lower("arr_system_model") == "pvwatts").select(*ARRAY_KEY, "dc", "ac")


def power_cec(spark: SparkSession, base: str) -> DataFrame:
    """Single-diode DC and catalogue-inverter AC of each CEC array with catalogued parts."""
    from ..operators import cec
    rows = per_array_power(spark, base).filter(F.lower("arr_system_model") == "cec")
    resolved = resolve(catalog.pv_arrays(spark, base), catalog.pv_sites(spark, base))
    comps = attach_catalogue(resolved, catalog.read_table(spark, base, "pv_components"))
    return cec.power_cec(rows, comps).select(*ARRAY_KEY, "poa_effective", "temp_cell", "dc", "ac")


def combine_arrays(spark: SparkSession, base: str, storage: str = "both") -> DataFrame:
    """Per-array PVWatts power and site sums (``storage`` 'sum', 'individual' or 'both')."""
    per_array = per_array_power(spark, base)
    individual = per_array.filter(F.lower("arr_system_model") == "pvwatts").select("site_id", "array_id", "issue_time", "period_end", "dc", "ac")
    sums = solar.site_totals(per_array, ROW_KEY, []).select(
        "site_id", F.lit(None).cast("string").alias("array_id"), "issue_time", "period_end", "dc", "ac")
    storage = storage.lower()
    if storage == "sum":
        return sums
    if storage == "individual":
        return individual
    if storage == "both":
        return individual.unionByName(sums)
    raise ValueError(f"storage must be sum, individual or both, not {storage!r}")


def forecast_wide(spark: SparkSession, base: str, models=("disc", "erbs")) -> DataFrame:
    """One wide row per site and period with per-model power and irradiance.

    The sun position is computed once per row and every model's
    decomposition is added beside it; one generator then yields a row per
    model and array, the per-array chain runs once over all of them, and a
    single grouped aggregation on the row key sums arrays and spreads the
    models into columns (one shuffle, folded map-side).
    """
    landed, sites, arrays = load_inputs(spark, base)
    resolved = resolve(arrays, sites)
    wx = site_weather(mosmix.mosmix_weather(landed), sites).drop("kt")
    for m in models:
        wx = DECOMPOSITIONS[m](wx).withColumnsRenamed({"dni": f"_dni_{m}", "dhi": f"_dhi_{m}", "kt": f"_kt_{m}"})
    per_model = F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"_dni_{m}").alias("dni"),
                                   F.col(f"_dhi_{m}").alias("dhi"), F.col(f"_kt_{m}").alias("kt")) for m in models])
    rows = wx.select("*", F.explode(per_model).alias("_m")).select(
        *[c for c in wx.columns if not c.startswith(("_dni_", "_dhi_", "_kt_"))],
        F.col("_m.model").alias("model"), F.col("_m.dni").alias("dni"), F.col("_m.dhi").alias("dhi"),
        F.col("_m.kt").alias("kt"))
    per_array = solar.array_power(solar.attach_arrays(rows, resolved))
    aggs = [F.first("_n_arrays").alias("_n"), F.first("zenith").alias("zenith")]
    for m in models:
        is_m = F.col("model") == F.lit(m)
        for f in ("dc", "ac"):
            aggs += [F.sum(F.when(is_m, F.col(f))).alias(f"_{f}_{m}"), F.count(F.when(is_m, F.col(f))).alias(f"_n{f}_{m}")]
        for f in ("dni", "dhi", "kt"):
            aggs.append(F.max(F.when(is_m, F.col(f))).alias(f"{f}_{m}"))
    wide = per_array.groupBy(*ROW_KEY).agg(*aggs)
    cols = [*ROW_KEY, "zenith"]
    for m in models:
        cols += [F.when(F.col(f"_ndc_{m}") == F.col("_n"), F.col(f"_dc_{m}")).alias(f"dc_{m}"),
                 F.when(F.col(f"_nac_{m}") == F.col("_n"), F.col(f"_ac_{m}")).alias(f"ac_{m}"),
                 F.col(f"dni_{m}"), F.col(f"dhi_{m}")]
        if m in ("disc", "erbs"):
            cols.append(F.col(f"kt_{m}"))
    return wide.select(*cols)


def attach_power(spark: SparkSession, base: str) -> DataFrame:
    """Site weather beside the site power forecast, full outer join on the row key."""
    landed, sites, _ = load_inputs(spark, base)
    wx = solar.attach_sites(mosmix.mosmix_weather(landed), sites, on="station").select(
        *ROW_KEY, "temp_air", "clouds", "ghi")
    power = fleet_power_forecast(spark, base).select(*ROW_KEY, "dc", "ac")
    return wx.join(power, ROW_KEY, "full")


def serving_fields(spark: SparkSession, base: str) -> DataFrame:
    """The DC field of modelled power in long form, as the latest-value view takes it."""
    power = fleet_power_forecast(spark, base)
    return power.filter(F.col("dc").isNotNull()).select(
        *ROW_KEY, F.concat(F.lit("dc_"), F.col("model")).alias("field"), F.col("dc").cast("double").alias("value"))


def daylight_filter(spark: SparkSession, base: str) -> DataFrame:
    """Ready-made estimate rows between sunrise and sunset of their site and day."""
    rows = feeds.parse_pv_estimates(catalog.read_table(spark, base, "pv_estimate_payloads"))
    sites = catalog.pv_sites(spark, base).select("site_id", "latitude", "longitude")
    days = (rows.select("site_id", F.to_date("period_end").alias("day")).distinct()
            .join(sites, "site_id", "inner"))
    # One row per site and day: materialised once, so the long sun-position
    # projection compiles on its own instead of inside the join stage.
    sun = solar.daylight_columns(days).select("site_id", "day", "sunrise", "sunset", "daylight_min")
    checkpoint_root(spark)
    sun = sun.checkpoint(eager=True)
    joined = rows.withColumn("day", F.to_date("period_end")).join(sun, ["site_id", "day"], "inner")
    return joined.filter((F.col("period_end") > F.col("sunrise")) & (F.col("period_end") < F.col("sunset"))).select(
        "payload_id", "period_end", "sunrise", "sunset", "daylight_min")


# ------------------------------------------------------- reference SQL
# Plain SQL statement of the array settings over the landed tables (DuckDB
# dialect), used to check the DataFrame plan above.

RESOLVE_ARRAYS_SQL = """
WITH a AS (SELECT DISTINCT * FROM pv_arrays),
l AS (SELECT * FROM a WHERE is_lead)
SELECT a.site_id, a.array_id,
       coalesce(a.system_model, l.system_model, 'PVWatts') AS system_model,
       coalesce(a.tilt, l.tilt) AS tilt,
       coalesce(a.azimuth, l.azimuth) AS azimuth,
       coalesce(a.system_power, l.system_power) AS system_power,
       coalesce(a.inverter_power, l.inverter_power) AS inverter_power,
       coalesce(a.nominal_efficiency, l.nominal_efficiency, 0.96) AS nominal_efficiency,
       coalesce(a.temperature_coeff, l.temperature_coeff, -0.005) AS temperature_coeff,
       coalesce(a.temperature_model, l.temperature_model, 'open_rack_glass_glass') AS temperature_model,
       coalesce(a.clearsky_model, l.clearsky_model, 'simplified_solis') AS clearsky_model,
       coalesce(a.module_name, l.module_name) AS module_name,
       coalesce(a.inverter_name, l.inverter_name) AS inverter_name,
       coalesce(a.num_strings, l.num_strings) AS num_strings,
       coalesce(a.num_panels, l.num_panels) AS num_panels,
       coalesce(s.altitude, 0.0) AS altitude
FROM a LEFT JOIN l ON a.site_id = l.site_id LEFT JOIN pv_sites s ON a.site_id = s.site_id
"""
