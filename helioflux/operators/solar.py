"""Fleet solar operators: sun position, irradiance models and array power.

Inputs are weather rows keyed by (site_id, issue_time, period_end) that
carry the site's latitude, longitude and altitude.  Every operator adds
columns with built-in expressions, staged through ``withColumns`` so that
intermediate results are named once and the generated code stays compact.

Each row carries its site's resolved arrays as a list of structs (a small
dimension joined once).  Exploding the list gives a row per array, and
``site_totals`` adds them up again, folding a row's arrays before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import irradiance as irr
from ..functions.sunpos import (SOLAR_CONSTANT_DISC, STANDARD_PRESSURE, _lit, airmass_kasten, airmass_kasten_young,
                                altitude_to_pressure, cosd, extraterrestrial, with_sun_position)
from .arrays import ARRAY_SETTINGS


def _null_d():
    return F.lit(None).cast("double")


def _stage(df: DataFrame, stages) -> DataFrame:
    for s in stages:
        df = df.withColumns(s)
    return df


def attach_sites(weather: DataFrame, sites: DataFrame, on: str = "station") -> DataFrame:
    """Join station weather to the sites that use the station.

    ``on='station'`` matches ``sites.station_id`` (text, exact); ``on='site_id'``
    joins by site.  Sites are a dimension: AQE broadcasts them when small and
    splits a hot station with its skew-join handling otherwise.
    """
    s = sites.select("site_id", "station_id", "latitude", "longitude",
                     F.coalesce(F.col("altitude"), F.lit(0.0)).alias("altitude"))
    if on == "station":
        s = s.filter(F.col("station_id").isNotNull()).withColumnRenamed("station_id", "station")
        return weather.join(s, "station", "inner")
    return weather.join(s.drop("station_id"), "site_id", "inner")


def solar_position(df: DataFrame, pressure: str | None = "pressure", temp_air_k: str | None = "temp_air") -> DataFrame:
    """Add zenith, apparent_zenith, azimuth and dni_extra at ``period_end``.

    Refraction uses the row's pressure (Pa) and air temperature (K) when
    given, else standard conditions.
    """
    temp_c = (F.col(temp_air_k) - _lit(273.15)) if temp_air_k else None
    out = with_sun_position(df, "period_end", "latitude", "longitude", pressure, temp_c)
    return out.withColumn("dni_extra", extraterrestrial(F.col("period_end")))


def irradiance_disc(df: DataFrame, use_pressure: bool = True) -> DataFrame:
    """DISC decomposition of ``ghi`` into ``dni``, ``dhi`` and ``kt`` (Maxwell 1987)."""
    df = df.withColumn("_i0_disc", extraterrestrial(F.col("period_end"), SOLAR_CONSTANT_DISC))
    df = _stage(df, irr.disc_columns("ghi", "zenith", "_i0_disc", F.col("pressure") if use_pressure else None))
    df = df.withColumn("dhi", F.col("ghi") - F.col("dni") * cosd(F.col("zenith")))
    df = df.withColumn("kt", F.when(F.col("ghi").isNotNull(), F.col("kt")))
    return df.drop("_i0_disc", "_disc_am", "_disc_dni")


def irradiance_erbs(df: DataFrame) -> DataFrame:
    """Erbs decomposition: diffuse fraction from kt, DNI from the remainder.

    With the sun at more than 87 degrees from the zenith all of ``ghi`` is
    diffuse.  Without ``ghi`` every output is NULL.
    """
    ghi, low = F.col("ghi"), F.col("zenith") > _lit(87.0)
    df = df.withColumn("_i0_erbs", extraterrestrial(F.col("period_end")))
    df = df.withColumn("kt", F.when(ghi.isNotNull(), irr.clearness_index(ghi, F.col("zenith"), F.col("_i0_erbs"))))
    df = df.withColumn("dhi", F.when(low, ghi).otherwise(irr.erbs_fraction(F.col("kt")) * ghi))
    df = df.withColumn("dni", F.when(ghi.isNull(), _null_d()).when(low, _lit(0.0))
                       .otherwise((ghi - F.col("dhi")) / cosd(F.col("zenith"))))
    return df.drop("_i0_erbs")


def clear_sky(df: DataFrame, model: Column | str = "simplified_solis", linke: Column | float = 3.0,
              prefix: str = "cs_") -> DataFrame:
    """Clear-sky GHI, DNI, DHI by Ineichen (Linke turbidity) or simplified Solis.

    ``model`` is a literal name or a Column naming the model per row.  Needs
    ``apparent_zenith``, ``altitude`` and ``period_end``.  All 0 with the sun
    below the horizon.
    """
    model_c = F.lit(model) if isinstance(model, str) else model
    c = F.col
    df = df.withColumns({
        "_cs_press": altitude_to_pressure(c("altitude")),
        "_cs_i0": extraterrestrial(c("period_end")),
        "_cs_am": airmass_kasten_young(c("apparent_zenith")),
    })
    ine = irr.ineichen(c("apparent_zenith"), c("_cs_am") * c("_cs_press") / _lit(101325.0), c("altitude"),
                       c("_cs_i0"), linke if isinstance(linke, Column) else _lit(linke))
    df = df.withColumns({"_cs_ine_ghi": F.coalesce(ine["ghi"], _lit(0.0)),
                         "_cs_ine_dni": F.coalesce(ine["dni"], _lit(0.0))})
    sol = irr.simplified_solis(c("apparent_zenith"), c("_cs_press"), c("_cs_i0"))
    is_ine = F.lower(model_c) == F.lit("ineichen")
    up = c("apparent_zenith") < _lit(90.0)
    df = df.withColumns({
        f"{prefix}ghi": F.when(~up, _lit(0.0)).when(is_ine, c("_cs_ine_ghi")).otherwise(sol["ghi"]),
        f"{prefix}dni": F.when(~up, _lit(0.0)).when(is_ine, c("_cs_ine_dni")).otherwise(sol["dni"]),
    })
    df = df.withColumn(f"{prefix}dhi", F.when(~up, _lit(0.0)).when(
        is_ine, c("_cs_ine_ghi") - c("_cs_ine_dni") * cosd(c("apparent_zenith"))).otherwise(sol["dhi"]))
    return df.drop("_cs_press", "_cs_i0", "_cs_am", "_cs_ine_ghi", "_cs_ine_dni")


def irradiance_cloud_scaling(df: DataFrame, offset: float = 35.0) -> DataFrame:
    """GHI from cloud cover scaling Ineichen clear sky; DISC at standard pressure.

    ghi = (offset + (100 - offset)(1 - clouds/100)) / 100 * clear-sky GHI;
    a NULL cloud cover gives 0.
    """
    df = clear_sky(df, "ineichen", prefix="_csk_")
    df = df.withColumn("ghi", irr.cloud_scaled_ghi(F.col("clouds"), F.col("_csk_ghi"), offset))
    df = irradiance_disc(df, use_pressure=False)
    return df.drop("_csk_ghi", "_csk_dni", "_csk_dhi")


def irradiance_campbell_norman(df: DataFrame, offset: float = 0.75) -> DataFrame:
    """Campbell and Norman (1998) irradiance from a cloud-cover transmittance."""
    c = F.col
    df = df.withColumns({
        "transmittance": F.coalesce(irr.cloud_transmittance(c("clouds"), offset), _lit(0.0)),
        "_cn_am": airmass_kasten_young(c("apparent_zenith")),
        "_cn_i0": extraterrestrial(c("period_end")),
    })
    up = (c("apparent_zenith") < _lit(90.0)) & c("clouds").isNotNull()
    tm = F.pow(c("transmittance"), c("_cn_am"))
    df = df.withColumns({
        "dni": F.when(up, c("_cn_i0") * tm).otherwise(_lit(0.0)),
        "dhi": F.when(up, _lit(0.3) * (_lit(1.0) - tm) * c("_cn_i0") * cosd(c("apparent_zenith"))).otherwise(_lit(0.0)),
    })
    df = df.withColumn("ghi", F.when(up, c("dhi") + c("dni") * cosd(c("apparent_zenith"))).otherwise(_lit(0.0)))
    return df.drop("_cn_am", "_cn_i0")


# --------------------------------------------------------------------------
# Arrays


def site_array_lists(resolved: DataFrame) -> DataFrame:
    """One row per site: its resolved arrays as a list of structs.

    Bounded by the number of arrays of one site; built once per job from
    the array dimension.
    """
    fields = ["array_id"] + [name for name, _, _ in ARRAY_SETTINGS] + ["altitude"]
    return resolved.groupBy("site_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("arrays"))


def attach_arrays(df: DataFrame, resolved: DataFrame) -> DataFrame:
    return df.join(site_array_lists(resolved), "site_id", "inner")


def _perez_row_terms(df: DataFrame) -> DataFrame:
    """Row-level Perez terms (brightness and clearness coefficients F1, F2)."""
    c = F.col
    z = c("apparent_zenith")
    z_rad = F.radians(z)
    kappa = _lit(1.041)
    df = df.withColumns({
        "_poa_am": airmass_kasten_young(z),
        "_pz_eps": F.when(c("dhi") > _lit(0.0), ((c("dhi") + c("dni")) / c("dhi") + kappa * F.pow(z_rad, _lit(3.0)))
                          / (_lit(1.0) + kappa * F.pow(z_rad, _lit(3.0)))),
    })
    df = df.withColumn("_pz_delta", c("dhi") * c("_poa_am") / c("dni_extra"))
    p = irr._perez_pick
    return df.withColumns({
        "_pz_f1": F.greatest(p(c("_pz_eps"), 0) + p(c("_pz_eps"), 1) * c("_pz_delta") + p(c("_pz_eps"), 2) * z_rad,
                             _lit(0.0)),
        "_pz_f2": p(c("_pz_eps"), 3) + p(c("_pz_eps"), 4) * c("_pz_delta") + p(c("_pz_eps"), 5) * z_rad,
    })


ARRAY_FIELDS = ["array_id", "system_model", "tilt", "azimuth", "system_power", "inverter_power",
                "nominal_efficiency", "temperature_coeff", "temperature_model"]


def explode_arrays(df: DataFrame) -> DataFrame:
    """One row per array from the ``arrays`` list (a generator, no shuffle).

    Array settings become flat ``arr_*`` columns (the sun's ``azimuth``
    keeps its name); ``_n_arrays`` remembers how many arrays the row had.
    """
    out = df.withColumn("_n_arrays", F.size("arrays")).select("*", F.explode("arrays").alias("_a")).drop("arrays")
    return out.withColumns({f"arr_{f}": F.col(f"_a.{f}") for f in ARRAY_FIELDS}).drop("_a")


def array_power(df: DataFrame) -> DataFrame:
    """Per-array chain on flat columns: one row per weather row and array.

    Needs ``ghi``, ``dni``, ``dhi``, ``apparent_zenith``, ``azimuth``,
    ``dni_extra``, ``temp_air`` (K), ``wind_speed`` and the ``arrays`` list.
    Adds ``array_id``, ``aoi``, ``poa_global``, ``poa_effective``,
    ``temp_cell``, ``dc`` and ``ac`` (PVWatts arrays; NULL for others).
    Each stage is a flat projection, so the generated code stays small.
    """
    c = F.col
    df = explode_arrays(_perez_row_terms(df))
    z = c("apparent_zenith")
    tilt = c("arr_tilt")
    df = df.withColumn("_cos_aoi", irr.cos_aoi(tilt, c("arr_azimuth"), z, c("azimuth")))
    perez = F.when(c("dhi").isNull(), _null_d()).when((c("dhi") <= _lit(0.0)) | c("_poa_am").isNull(), _lit(0.0)).otherwise(
        F.greatest(_lit(0.0), c("dhi") * (
            _lit(0.5) * (_lit(1.0) - c("_pz_f1")) * (_lit(1.0) + cosd(tilt))
            + c("_pz_f1") * F.greatest(c("_cos_aoi"), _lit(0.0)) / F.greatest(cosd(z), _lit(0.08715574274765817))
            + c("_pz_f2") * irr.sind(tilt))))
    hay = irr.hay_davies_sky(tilt, c("_cos_aoi"), z, c("dni"), c("dhi"), c("dni_extra"))
    is_cec = F.lower(c("arr_system_model")) == F.lit("cec")
    df = df.withColumns({
        "aoi": F.degrees(F.acos(c("_cos_aoi"))),
        "_poa_direct": F.greatest(c("dni") * c("_cos_aoi"), _lit(0.0)),
        "_poa_diffuse": F.when(is_cec, hay).otherwise(perez) + irr.ground_diffuse(tilt, c("ghi")),
        "_iam": irr.iam_physical(c("_cos_aoi")),
    })
    df = df.withColumns({
        "poa_global": c("_poa_direct") + c("_poa_diffuse"),
        "poa_effective": c("_poa_direct") * c("_iam") + c("_poa_diffuse"),
    })
    df = df.withColumn("temp_cell", irr.sapm_cell_temperature(
        c("poa_global"), c("temp_air") - _lit(273.15), c("wind_speed"), c("arr_temperature_model")))
    is_pvwatts = F.lower(c("arr_system_model")) == F.lit("pvwatts")
    df = df.withColumn("dc", F.when(is_pvwatts, irr.pvwatts_dc(c("poa_effective"), c("temp_cell"),
                                                                c("arr_system_power"), c("arr_temperature_coeff"))))
    df = df.withColumn("ac", F.when(is_pvwatts, irr.pvwatts_ac(c("dc"), c("arr_inverter_power"),
                                                                c("arr_nominal_efficiency"))))
    return (df.withColumnRenamed("arr_array_id", "array_id")
            .drop("_poa_am", "_pz_eps", "_pz_delta", "_pz_f1", "_pz_f2", "_cos_aoi", "_poa_direct", "_poa_diffuse",
                  "_iam"))


def site_totals(per_array: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Site ``dc`` and ``ac`` per key: sums over arrays, NULL if any array's is NULL.

    All arrays of one key come from one exploded row and so sit in the same
    partition: the map-side partial aggregation folds them to one row before
    the shuffle, which then moves one small row per key.  ``carry`` columns
    are the same for every array of a key and are passed through.
    """
    agg = per_array.groupBy(*keys).agg(
        F.first("_n_arrays").alias("_n"),
        F.sum("dc").alias("dc"), F.count("dc").alias("_n_dc"),
        F.sum("ac").alias("ac"), F.count("ac").alias("_n_ac"),
        *[F.first(c).alias(c) for c in carry])
    return agg.select(*keys, *carry,
                      F.when(F.col("_n_dc") == F.col("_n"), F.col("dc")).alias("dc"),
                      F.when(F.col("_n_ac") == F.col("_n"), F.col("ac")).alias("ac"))


def daylight_columns(df: DataFrame, date_col: str = "day") -> DataFrame:
    """Sunrise, sunset and daylight minutes per row's UTC date and site.

    Declination and the equation of time come from the sun position series
    (Meeus) evaluated once at the day's approximate solar noon; the hour
    angle of the geometric centre crossing zenith 90 degrees is clamped for
    polar day and night.  Over one day the declination moves by less than
    half a degree, which keeps the times within about a minute.
    """
    from ..functions.sunpos import sun_position_columns
    from ..functions.timefns import add_seconds
    c = F.col
    midnight = F.to_timestamp(c(date_col))
    df = df.withColumn("_dl_noon", add_seconds(midnight, _lit(43200.0) - c("longitude") * _lit(240.0)))
    spec = sun_position_columns(c("_dl_noon"), _lit(0.0), _lit(0.0))
    for stage in spec["stages"][:6]:
        df = df.withColumns(stage)
    eot = F.pmod(c("_sp_l0") - _lit(0.0057183) - c("_sp_ra") + c("_sp_dpsi") * cosd(c("_sp_eps")) + _lit(180.0),
                 _lit(360.0)) - _lit(180.0)
    df = df.select(*[x for x in df.columns if not x.startswith("_sp_") and x != "_dl_noon"],
                   c("_sp_dec").alias("_dl_dec"), (eot * _lit(4.0)).alias("_dl_eot"))
    cos_h = F.try_divide(-irr.sind(c("latitude")) * irr.sind(c("_dl_dec")),
                         cosd(c("latitude")) * cosd(c("_dl_dec")))
    df = df.withColumn("_dl_h", F.degrees(F.acos(F.least(_lit(1.0), F.greatest(_lit(-1.0),
                                                                             F.coalesce(cos_h, _lit(-1.0)))))))
    noon_s = (_lit(720.0) - _lit(4.0) * c("longitude") - c("_dl_eot")) * _lit(60.0)
    df = df.withColumns({
        "sunrise": add_seconds(midnight, noon_s - c("_dl_h") * _lit(240.0)),
        "sunset": add_seconds(midnight, noon_s + c("_dl_h") * _lit(240.0)),
        "daylight_min": c("_dl_h") * _lit(8.0),
    })
    return df.drop("_dl_dec", "_dl_eot", "_dl_h")


# --------------------------------------------------------------------------
# DIRINT and DIRINDEX (Perez et al. 1992, 2002)

# Bin edges of the DIRINT coefficient table (lower edges; a value falls in
# the last bin whose edge it reaches).  kt' and delta-kt' top bins end at 1.
DIRINT_KT_PRIME_EDGES = [0.0, 0.24, 0.4, 0.56, 0.7, 0.8]
DIRINT_ZENITH_EDGES = [0.0, 25.0, 40.0, 55.0, 70.0, 80.0]
DIRINT_DELTA_KT_PRIME_EDGES = [0.0, 0.015, 0.035, 0.07, 0.15, 0.3]
DIRINT_WATER_EDGES = [0.0, 1.0, 2.0, 3.0]


def _bin(value: Column, edges: list[float], top: float | None = None) -> Column:
    """1-based bin of ``value`` by lower edges; 0 outside (below the first edge or above ``top``)."""
    expr = F.lit(0)
    for i, edge in enumerate(edges):
        expr = F.when(value >= _lit(edge), F.lit(i + 1)).otherwise(expr)
    if top is not None:
        expr = F.when(value > _lit(top), F.lit(0)).otherwise(expr)
    return F.coalesce(expr, F.lit(0))


def dirint_bins(df: DataFrame, order_keys: list[str], ghi: str = "ghi", use_pressure: bool = False,
                prefix: str = "_di") -> DataFrame:
    """DISC on ``ghi`` plus the four DIRINT bins, as ``{prefix}_disc`` and ``{prefix}_*_bin``.

    kt' is the zenith-independent clearness index (Perez 1990) from DISC's
    kt and air mass; delta-kt' is the mean absolute change to the previous
    and next rows of the same issue (one neighbour at the ends); water
    content comes from the dew point (``temp_dew`` in K), and rows without
    one use the "unknown" water bin.
    """
    c = F.col
    i0, kt, am, raw = f"{prefix}_i0", f"{prefix}_kt", f"{prefix}_am", f"{prefix}_raw"
    tmp = df.withColumn(i0, extraterrestrial(c("period_end"), SOLAR_CONSTANT_DISC))
    air = airmass_kasten(c("zenith"))
    if use_pressure:
        air = air * F.coalesce(c("pressure"), _lit(STANDARD_PRESSURE)) / _lit(STANDARD_PRESSURE)
    tmp = tmp.withColumns({kt: irr.clearness_index(c(ghi), c("zenith"), c(i0)), am: F.least(air, _lit(12.0))})
    tmp = tmp.withColumn(raw, irr.disc_kn(c(kt), c(am)) * c(i0))
    tmp = tmp.withColumn(f"{prefix}_disc", F.when(c(ghi).isNull(), F.lit(None).cast("double"))
                         .when((c("zenith") > _lit(87.0)) | (c(ghi) < _lit(0.0)) | c(raw).isNull() | (c(raw) < _lit(0.0)),
                               _lit(0.0)).otherwise(c(raw)))
    tmp = tmp.withColumn(f"{prefix}_ktp", F.least(_lit(1.0), F.greatest(_lit(0.0), F.try_divide(
        c(f"{prefix}_kt"), _lit(1.031) * F.exp(_lit(-1.4) / (_lit(0.9) + _lit(9.4) / c(f"{prefix}_am"))) + _lit(0.1)))))
    w = Window.partitionBy(*order_keys).orderBy("period_end")
    prev = F.lag(f"{prefix}_ktp").over(w)
    nxt = F.lead(f"{prefix}_ktp").over(w)
    k = c(f"{prefix}_ktp")
    delta = F.when(prev.isNull() & nxt.isNull(), _lit(0.0)).when(prev.isNull(), F.abs(k - nxt)) \
        .when(nxt.isNull(), F.abs(k - prev)).otherwise(_lit(0.5) * (F.abs(k - prev) + F.abs(k - nxt)))
    tmp = tmp.withColumn(f"{prefix}_dktp", delta)
    water = F.exp(_lit(0.07) * (c("temp_dew") - _lit(273.15)) - _lit(0.075))
    return tmp.withColumns({
        f"{prefix}_kt_bin": _bin(k, DIRINT_KT_PRIME_EDGES, 1.0),
        f"{prefix}_zenith_bin": _bin(c("zenith"), DIRINT_ZENITH_EDGES),
        f"{prefix}_delta_bin": _bin(c(f"{prefix}_dktp"), DIRINT_DELTA_KT_PRIME_EDGES, 1.0),
        f"{prefix}_water_bin": F.when(c("temp_dew").isNull(), F.lit(5)).otherwise(_bin(water, DIRINT_WATER_EDGES)),
    })


def _dirint_dni(df: DataFrame, coeffs: DataFrame, order_keys: list[str], ghi: str, use_pressure: bool,
                prefix: str) -> DataFrame:
    binned = dirint_bins(df, order_keys, ghi, use_pressure, prefix)
    table = coeffs.select(F.col("kt_bin").alias(f"{prefix}_kt_bin"), F.col("zenith_bin").alias(f"{prefix}_zenith_bin"),
                          F.col("delta_kt_bin").alias(f"{prefix}_delta_bin"),
                          F.col("water_bin").alias(f"{prefix}_water_bin"), F.col("coefficient").alias(f"{prefix}_coeff"))
    keys = [f"{prefix}_kt_bin", f"{prefix}_zenith_bin", f"{prefix}_delta_bin", f"{prefix}_water_bin"]
    # The coefficient table has a fixed size (6 x 6 x 7 x 5 entries): a broadcast lookup.
    out = binned.join(table, keys, "left")
    out = out.withColumn(f"{prefix}_dni", F.col(f"{prefix}_disc") * F.col(f"{prefix}_coeff"))
    drop = [x for x in out.columns if x.startswith(prefix) and x != f"{prefix}_dni"]
    return out.drop(*drop)


def irradiance_dirint(df: DataFrame, coeffs: DataFrame, order_keys=("site_id", "issue_time"),
                      use_pressure: bool = False) -> DataFrame:
    """DIRINT: DISC direct irradiance times the coefficient of its kt', zenith, delta-kt' and water bins.

    ``coeffs`` holds (kt_bin, zenith_bin, delta_kt_bin, water_bin, coefficient)
    with 1-based bins.  Standard pressure unless ``use_pressure``.  Adds
    ``dni`` and ``dhi = ghi - dni cos z``.
    """
    out = _dirint_dni(df, coeffs, list(order_keys), "ghi", use_pressure, "_di")
    return (out.withColumn("dni", F.col("_di_dni"))
            .withColumn("dhi", F.col("ghi") - F.col("dni") * cosd(F.col("zenith"))).drop("_di_dni"))


def irradiance_dirindex(df: DataFrame, coeffs: DataFrame, order_keys=("site_id", "issue_time"),
                        linke: Column | float = 3.0) -> DataFrame:
    """DIRINDEX: Ineichen clear-sky DNI scaled by DIRINT(ghi) / DIRINT(clear-sky ghi), at the row's pressure."""
    keys = list(order_keys)
    cs = clear_sky(df, "ineichen", linke, prefix="_dx_cs_")
    measured = _dirint_dni(cs, coeffs, keys, "ghi", True, "_dm")
    both = _dirint_dni(measured, coeffs, keys, "_dx_cs_ghi", True, "_dc")
    ratio = F.try_divide(F.col("_dm_dni"), F.col("_dc_dni"))
    out = both.withColumn("dni", F.greatest(_lit(0.0), F.col("_dx_cs_dni") * ratio))
    out = out.withColumn("dhi", F.col("ghi") - F.col("dni") * cosd(F.col("zenith")))
    return out.drop("_dm_dni", "_dc_dni", "_dx_cs_ghi", "_dx_cs_dni", "_dx_cs_dhi")
