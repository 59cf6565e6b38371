"""JSON payload feeds: hourly weather (two providers), ready-made PV estimates
and grid carbon-intensity snapshots.

Each landed row carries one body.  Bodies are parsed once into VARIANT and
only the needed fields are projected before any shuffle, so de-duplication
moves small parsed rows, never the 10-20 KB bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonfns as J
from ..functions.timefns import add_seconds

WEATHER_COLUMNS = ["temp_air", "temp_dew", "pressure", "wind_speed", "clouds", "ghi"]


def _epoch(x: Column) -> Column:
    return F.timestamp_seconds(x)


def _last_by_position(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the values of the item with the greatest position."""
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_pos")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]))


# ------------------------------------------------- payloads of both weather feeds


def read_payloads(payloads: DataFrame) -> DataFrame:
    """Each weather payload with its issue time and forecast hours, parsed once.

    ``hours`` has the JSON items with a time, in document order.  First feed:
    issue_time is ``current.dt``, the hours are ``hourly``.  Second feed: the
    hours are the items of ``days[].hours[]`` whose ``source`` is exactly
    'fcst', and issue_time is 1800 s before the first of them.  ``reason`` says
    why a payload has no forecast, else it is NULL.
    """
    none = F.array().cast("array<variant>")
    v = F.col("_v")
    p = payloads.filter(F.col("provider").isin("owm", "visualcrossing")).select(
        "provider", "payload_id", "site_id", "fetched_at", J.parse(F.col("body")).alias("_v"))
    listed = F.flatten(F.transform(F.coalesce(J.items(v, "$.days"), none), lambda d: F.coalesce(J.items(d, "$.hours"), none)))
    forecast = F.filter(listed, lambda h: F.coalesce(J.text(h, "$.source") == F.lit("fcst"), F.lit(False)))
    owm = F.col("provider") == "owm"
    p = p.withColumn("hours", F.when(owm, J.items(v, "$.hourly")).otherwise(forecast))
    first = F.when(owm, J.number(v, "$.current.dt")).otherwise(
        J.number(F.get("hours", F.lit(0)), "$.datetimeEpoch") - 1800)
    p = p.select("provider", "payload_id", "site_id", "fetched_at", v.isNull().alias("_bad"), _epoch(first).alias("issue_time"),
                 F.filter("hours", lambda h: J.number(h, "$.dt").isNotNull() | J.number(h, "$.datetimeEpoch").isNotNull()).alias("hours"))
    usable = F.col("issue_time").isNotNull() & F.coalesce(F.size("hours") > 0, F.lit(False))
    return p.withColumn("reason", F.when(F.col("_bad"), "unparseable").when(~usable, "no forecast")).drop("_bad")


def payload_hours(read: DataFrame) -> DataFrame:
    """One row per payload of ``read_payloads`` and period end, with the JSON item ``_h``; the later of two items wins."""
    h = read.filter("reason is null").select("provider", "payload_id", "site_id", "fetched_at", "issue_time",
                                             F.posexplode("hours").alias("_pos", "_h"))
    end = F.when(F.col("provider") == "owm", _epoch(J.number(F.col("_h"), "$.dt"))).otherwise(
        add_seconds(_epoch(J.number(F.col("_h"), "$.datetimeEpoch")), 1800))
    h = h.withColumn("period_end", end).filter("period_end is not null")
    return _last_by_position(h, ["payload_id", "period_end"], ["provider", "site_id", "fetched_at", "issue_time", "_h"])


#: Delivered field -> canonical column, factor and offset.
CANONICAL = {
    "owm": {"temp": ("temp_air", 1.0, 0.0), "dew_point": ("temp_dew", 1.0, 0.0), "pressure": ("pressure", 100.0, 0.0),
            "wind_speed": ("wind_speed", 1.0, 0.0), "clouds": ("clouds", 1.0, 0.0)},
    "visualcrossing": {"temp": ("temp_air", 1.0, 273.15), "dew": ("temp_dew", 1.0, 273.15),
                       "pressure": ("pressure", 100.0, 0.0), "windspeed": ("wind_speed", 1.0 / 3.6, 0.0),
                       "cloudcover": ("clouds", 1.0, 0.0), "solarradiation": ("ghi", 1.0, 0.0)},
}


def canonical_hours(hours: DataFrame) -> DataFrame:
    """The hours of ``payload_hours`` as canonical weather columns."""
    def column(name: str) -> Column:
        out = F.lit(None).cast("double")
        for provider, fields in CANONICAL.items():
            for field, (canonical, factor, offset) in fields.items():
                if canonical == name:
                    value = J.number(F.col("_h"), f"$.{field}") * F.lit(factor) + F.lit(offset)
                    out = F.when(F.col("provider") == provider, value).otherwise(out)
        return out
    return hours.select("provider", "payload_id", "site_id", "issue_time", "period_end",
                        *(column(c).alias(c) for c in WEATHER_COLUMNS), "fetched_at")


def all_fields(hours: DataFrame) -> DataFrame:
    """Every number of the hours of ``payload_hours``, one row each: ``field`` and ``value``.

    Canonical columns have their own names and units, others those delivered.
    The items' times are left out.
    """
    rules = F.create_map(*(x for provider, fields in CANONICAL.items() for field, (name, factor, offset) in fields.items()
                           for x in (F.lit(f"{provider}.{field}"),
                                     F.struct(F.lit(name).alias("name"), F.lit(factor).alias("factor"), F.lit(offset).alias("offset")))))
    rows = hours.select("provider", "site_id", "issue_time", "period_end", F.explode(J.fields(F.col("_h"))).alias("_field", "_x"))
    rows = rows.filter(~F.col("_field").isin("dt", "datetimeEpoch") & J.is_number(F.col("_x"))).withColumn(
        "_rule", F.try_element_at(rules, F.concat_ws(".", "provider", "_field")))
    rows = rows.filter(F.col("_rule").isNotNull() | ~F.col("_field").isin(WEATHER_COLUMNS))
    value = J.number(F.col("_x"))
    return rows.select("provider", "site_id", "issue_time", "period_end", F.coalesce("_rule.name", "_field").alias("field"),
                       F.coalesce(value * F.col("_rule.factor") + F.col("_rule.offset"), value).alias("value"))


# ---------------------------------------------------------------- first feed


def parse_owm(payloads: DataFrame) -> DataFrame:
    """Raw hourly rows (payload_id, site_id, issue_time, period_end, fields).

    issue_time is ``current.dt`` and period_end each ``hourly[].dt`` (epoch
    seconds, unshifted).  A field that is not a JSON number is NULL.  Bodies
    without ``current.dt`` or ``hourly`` give nothing; repeated payload rows
    and repeated hours count once (the later item wins).
    """
    p = payloads.filter(F.col("provider") == "owm").select(
        "payload_id", "site_id", "fetched_at", J.parse(F.col("body")).alias("_v"))
    p = p.select("payload_id", "site_id", "fetched_at",
                 _epoch(J.number(F.col("_v"), "$.current.dt")).alias("issue_time"),
                 J.items(F.col("_v"), "$.hourly").alias("_hourly"))
    p = p.filter(F.col("issue_time").isNotNull() & F.col("_hourly").isNotNull())
    h = p.select("payload_id", "site_id", "fetched_at", "issue_time",
                 F.posexplode("_hourly").alias("_pos", "_h"))
    fields = ["temp", "dew_point", "pressure", "wind_speed", "clouds"]
    h = h.select("payload_id", "site_id", "fetched_at", "issue_time", "_pos",
                 _epoch(J.number(F.col("_h"), "$.dt")).alias("period_end"),
                 *[J.number(F.col("_h"), f"$.{f}").alias(f) for f in fields])
    h = h.filter(F.col("period_end").isNotNull())
    return _last_by_position(h, ["payload_id", "period_end"], ["site_id", "fetched_at", "issue_time", *fields]) \
        .select("payload_id", "site_id", "issue_time", "period_end", *fields, "fetched_at")


def normalize_owm(parsed: DataFrame, pressure_factor: float = 100.0) -> DataFrame:
    """Canonical units: pressure hPa -> Pa; temperatures already kelvin; no GHI."""
    return parsed.select(
        "payload_id", "site_id", "issue_time", "period_end",
        F.col("temp").alias("temp_air"), F.col("dew_point").alias("temp_dew"),
        (F.col("pressure") * F.lit(pressure_factor)).alias("pressure"),
        F.col("wind_speed").alias("wind_speed"), F.col("clouds").alias("clouds"),
        F.lit(None).cast("double").alias("ghi"), "fetched_at")


# --------------------------------------------------------------- second feed

VC_FIELDS = ["temp", "dew", "pressure", "windspeed", "cloudcover", "solarradiation"]
VC_KNOWN = ["datetimeEpoch", *VC_FIELDS]


def visualcrossing_hours(payloads: DataFrame) -> DataFrame:
    """Kept forecast-hour items with positions, issue time and period end.

    Items of ``days[].hours[]`` in document order whose ``source`` is exactly
    'fcst'.  issue_time = first kept epoch - 1800 s; period_end = epoch + 1800 s.
    Later items win when an epoch repeats within a payload.
    """
    p = payloads.filter(F.col("provider") == "visualcrossing").select(
        "payload_id", "site_id", "fetched_at", J.parse(F.col("body")).alias("_v"))
    hours = F.flatten(F.transform(F.coalesce(J.items(F.col("_v"), "$.days"), F.array().cast("array<variant>")),
                                  lambda d: F.coalesce(J.items(d, "$.hours"), F.array().cast("array<variant>"))))
    kept = F.filter(hours, lambda h: F.coalesce(J.text(h, "$.source") == F.lit("fcst"), F.lit(False)))
    p = p.select("payload_id", "site_id", "fetched_at", kept.alias("_kept"))
    p = p.filter(F.size("_kept") > 0).withColumn(
        "issue_time", add_seconds(_epoch(J.number(F.col("_kept")[0], "$.datetimeEpoch")), -1800))
    h = p.select("payload_id", "site_id", "fetched_at", "issue_time", F.posexplode("_kept").alias("_pos", "_h"))
    h = h.withColumn("period_end", add_seconds(_epoch(J.number(F.col("_h"), "$.datetimeEpoch")), 1800))
    h = h.filter(F.col("period_end").isNotNull() & F.col("issue_time").isNotNull())
    return _last_by_position(h, ["payload_id", "period_end"], ["site_id", "fetched_at", "issue_time", "_h"])


def parse_visualcrossing(payloads: DataFrame) -> DataFrame:
    """Raw forecast-hour rows of the second feed (fields as given)."""
    h = visualcrossing_hours(payloads)
    return h.select("payload_id", "site_id", "issue_time", "period_end",
                    *[J.number(F.col("_h"), f"$.{f}").alias(f) for f in VC_FIELDS], "fetched_at")


def normalize_visualcrossing(parsed: DataFrame, wind_factor: float = 1.0 / 3.6,
                             pressure_factor: float = 100.0) -> DataFrame:
    """Canonical units: degC -> K, hPa -> Pa, km/h -> m/s."""
    return parsed.select(
        "payload_id", "site_id", "issue_time", "period_end",
        (F.col("temp") + F.lit(273.15)).alias("temp_air"), (F.col("dew") + F.lit(273.15)).alias("temp_dew"),
        (F.col("pressure") * F.lit(pressure_factor)).alias("pressure"),
        (F.col("windspeed") * F.lit(wind_factor)).alias("wind_speed"),
        F.col("cloudcover").alias("clouds"), F.col("solarradiation").alias("ghi"), "fetched_at")


def numeric_extras(payloads: DataFrame, exclude=tuple(VC_KNOWN)) -> DataFrame:
    """(payload_id, period_end, field, value) for every other numeric field of a kept hour."""
    h = visualcrossing_hours(payloads)
    e = h.select("payload_id", "period_end", F.explode(J.fields(F.col("_h"))).alias("field", "_x"))
    return (e.filter(~F.col("field").isin(list(exclude)) & J.is_number(F.col("_x")))
            .select("payload_id", "period_end", "field", J.number(F.col("_x")).alias("value")))


def weather_error_payloads(payloads: DataFrame, provider: str) -> DataFrame:
    """Payloads of a provider that give no forecast rows, with a reason."""
    p = payloads.filter(F.col("provider") == provider).select(
        "payload_id", "site_id", "fetched_at", J.parse(F.col("body")).alias("_v")).dropDuplicates(["payload_id"])
    if provider == "owm":
        ok = J.number(F.col("_v"), "$.current.dt").isNotNull() & J.items(F.col("_v"), "$.hourly").isNotNull()
    else:
        ok = F.coalesce(F.size(J.items(F.col("_v"), "$.days")) > 0, F.lit(False))
    reason = F.when(F.col("_v").isNull(), F.lit("unparseable")).when(~ok, F.lit("error body"))
    return p.select("payload_id", "site_id", "fetched_at", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ------------------------------------------------------------- PV estimates


def iso_duration_seconds(d: Column) -> Column:
    """Seconds of an ISO-8601 time duration such as PT30M or PT1H30M."""
    pat = r"^P(?:(\d+)D)?T?(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?$"

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(d, pat, i).try_cast("double"), F.lit(0.0))

    secs = part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)
    return F.when(d.rlike(pat) & (secs > 0), secs.cast("long"))


def iso_utc_fraction(c: Column) -> Column:
    """ISO text with any number of fractional digits -> timestamp (micros)."""
    return F.regexp_replace(c, r"(\.\d{6})\d+", "$1").try_cast("timestamp")


def parse_pv_estimates(payloads: DataFrame) -> DataFrame:
    """Per-array estimate rows in W with the payload's issue time.

    issue_time = first listed period_end - its period, plus 900 s when the
    payload was fetched more than 480 s after that instant.
    """
    p = payloads.select("payload_id", "site_id", "array_id", "fetched_at",
                        J.items(J.parse(F.col("body")), "$.forecasts").alias("_f"))
    p = p.filter(F.size("_f") > 0)
    first = F.col("_f")[0]
    base = add_seconds(iso_utc_fraction(J.text(first, "$.period_end")),
                       -iso_duration_seconds(J.text(first, "$.period")))
    p = p.withColumn("_base", base).withColumn(
        "issue_time", F.when(F.col("fetched_at") > add_seconds(F.col("_base"), 480),
                             add_seconds(F.col("_base"), 900)).otherwise(F.col("_base")))
    r = p.select("payload_id", "site_id", "array_id", "fetched_at", "issue_time",
                 F.posexplode("_f").alias("_pos", "_x"))
    r = r.select("payload_id", "site_id", "array_id", "fetched_at", "issue_time", "_pos",
                 iso_utc_fraction(J.text(F.col("_x"), "$.period_end")).alias("period_end"),
                 iso_duration_seconds(J.text(F.col("_x"), "$.period")).alias("period_s"),
                 *[(J.number(F.col("_x"), f"$.{f}") * F.lit(1000.0)).alias(f)
                   for f in ["pv_estimate", "pv_estimate10", "pv_estimate90"]])
    r = r.filter(F.col("period_end").isNotNull() & F.col("issue_time").isNotNull())
    out = _last_by_position(r, ["payload_id", "period_end"],
                            ["site_id", "array_id", "fetched_at", "issue_time", "period_s",
                             "pv_estimate", "pv_estimate10", "pv_estimate90"])
    return out.select("payload_id", "site_id", "array_id", "issue_time", "period_end", "period_s",
                      "pv_estimate", "pv_estimate10", "pv_estimate90", "fetched_at")


def pv_estimate_error_payloads(payloads: DataFrame) -> DataFrame:
    p = payloads.select("payload_id", "site_id", "array_id", "fetched_at",
                        J.parse(F.col("body")).alias("_v")).dropDuplicates(["payload_id"])
    ok = F.coalesce(F.size(J.items(F.col("_v"), "$.forecasts")) > 0, F.lit(False))
    return p.filter(~ok).select("payload_id", "site_id", "array_id", "fetched_at",
                                F.when(F.col("_v").isNull(), "unparseable").otherwise("error body").alias("reason"))


# --------------------------------------------------------- carbon snapshots


def parse_carbon_snapshots(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload with status 'ok' and an object ``data``."""
    p = payloads.select("payload_id", "zone", "fetched_at", J.parse(F.col("body")).alias("_v"))
    data = J.node(F.col("_v"), "$.data")
    ok = F.coalesce(J.text(F.col("_v"), "$.status") == "ok", F.lit(False)) & J.is_object(data)
    rows = p.filter(ok).select(
        "payload_id", "zone", F.date_trunc("second", F.col("fetched_at")).alias("issue_time"),
        iso_utc_fraction(J.text(F.col("_v"), "$.data.datetime")).alias("period_end"),
        J.number(F.col("_v"), "$.data.carbonIntensity").alias("carbon_intensity"),
        J.number(F.col("_v"), "$.data.fossilFuelPercentage").alias("fossil_fuel_percentage"),
        "fetched_at")
    return rows.dropDuplicates(["payload_id"])


def carbon_error_payloads(payloads: DataFrame) -> DataFrame:
    p = payloads.select("payload_id", "zone", "fetched_at", J.parse(F.col("body")).alias("_v")).dropDuplicates(
        ["payload_id"])
    ok = (F.coalesce(J.text(F.col("_v"), "$.status") == "ok", F.lit(False))
          & J.is_object(J.node(F.col("_v"), "$.data")))
    return p.filter(~ok).select("payload_id", "zone", "fetched_at",
                                F.when(F.col("_v").isNull(), "unparseable").otherwise("error body").alias("reason"))
