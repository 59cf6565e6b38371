"""Sun position and related geometry as Spark Column expressions.

The sun position follows Meeus, *Astronomical Algorithms* (1998), chapter 25
(low-accuracy series with nutation and aberration), plus the topocentric
parallax in elevation and the refraction term of Reda and Andreas (2004).
Over 1950-2050 it agrees with the full solar position algorithm to about
0.01 degrees.  All angles in degrees unless a name ends in ``_rad``.

The functions return plain Columns so whole-stage code generation fuses them
into the projection that needs them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEG = math.pi / 180.0

# Solar constants (W/m2): Spencer series default and the value DISC uses.
SOLAR_CONSTANT = 1366.1
SOLAR_CONSTANT_DISC = 1370.0

STANDARD_PRESSURE = 101325.0  # Pa
STANDARD_TEMP_C = 12.0        # degC used for refraction when no temperature


def _lit(x: float) -> Column:
    return F.lit(float(x))


def sind(c: Column) -> Column:
    return F.sin(F.radians(c))


def cosd(c: Column) -> Column:
    return F.cos(F.radians(c))


def tand(c: Column) -> Column:
    return F.tan(F.radians(c))


def mod360(c: Column) -> Column:
    return F.pmod(c, _lit(360.0))


def julian_day(ts: Column) -> Column:
    """Julian day (UT) of a timestamp, with microsecond resolution."""
    return F.unix_micros(ts).cast("double") / _lit(86400e6) + _lit(2440587.5)


def day_of_year(ts: Column) -> Column:
    return F.dayofyear(ts).cast("double")


def extraterrestrial(ts: Column, solar_constant: float = SOLAR_CONSTANT) -> Column:
    """Extraterrestrial normal irradiance by Spencer's (1971) series."""
    b = _lit(2.0 * math.pi / 365.0) * (day_of_year(ts) - _lit(1.0))
    return _lit(solar_constant) * (
        _lit(1.00011) + _lit(0.034221) * F.cos(b) + _lit(0.00128) * F.sin(b)
        + _lit(0.000719) * F.cos(_lit(2.0) * b) + _lit(0.000077) * F.sin(_lit(2.0) * b))


def sun_position_columns(ts: Column, lat: Column, lon: Column,
                         pressure_pa: Column | None = None,
                         temp_c: Column | None = None) -> dict[str, Column]:
    """Named intermediate and final columns of the sun position.

    Returns a dict meant for staged ``withColumns`` calls: the keys are in
    dependency order and later entries refer to earlier ones by name, so the
    expression tree stays small.  Final names: ``zenith``,
    ``apparent_zenith``, ``azimuth`` (clockwise from north).
    """
    p = F.coalesce(pressure_pa, _lit(STANDARD_PRESSURE)) if pressure_pa is not None else _lit(STANDARD_PRESSURE)
    t = F.coalesce(temp_c, _lit(STANDARD_TEMP_C)) if temp_c is not None else _lit(STANDARD_TEMP_C)
    c = F.col
    stages: list[dict[str, Column]] = [
        {"_sp_jd": julian_day(ts)},
        {"_sp_t": (c("_sp_jd") - _lit(2451545.0)) / _lit(36525.0)},
        {
            "_sp_l0": mod360(_lit(280.46646) + c("_sp_t") * (_lit(36000.76983) + _lit(0.0003032) * c("_sp_t"))),
            "_sp_m": _lit(357.52911) + c("_sp_t") * (_lit(35999.05029) - _lit(0.0001537) * c("_sp_t")),
            "_sp_om": _lit(125.04452) - _lit(1934.136261) * c("_sp_t"),
            "_sp_lm": _lit(218.3165) + _lit(481267.8813) * c("_sp_t"),
        },
        {
            "_sp_c": sind(c("_sp_m")) * (_lit(1.914602) - c("_sp_t") * (_lit(0.004817) + _lit(0.000014) * c("_sp_t")))
            + sind(_lit(2.0) * c("_sp_m")) * (_lit(0.019993) - _lit(0.000101) * c("_sp_t"))
            + sind(_lit(3.0) * c("_sp_m")) * _lit(0.000289),
            # nutation in longitude and obliquity (degrees), Meeus 22
            "_sp_dpsi": (_lit(-17.20) * sind(c("_sp_om")) - _lit(1.32) * sind(_lit(2.0) * c("_sp_l0"))
                         - _lit(0.23) * sind(_lit(2.0) * c("_sp_lm")) + _lit(0.21) * sind(_lit(2.0) * c("_sp_om"))) / _lit(3600.0),
            "_sp_deps": (_lit(9.20) * cosd(c("_sp_om")) + _lit(0.57) * cosd(_lit(2.0) * c("_sp_l0"))
                         + _lit(0.10) * cosd(_lit(2.0) * c("_sp_lm")) - _lit(0.09) * cosd(_lit(2.0) * c("_sp_om"))) / _lit(3600.0),
            "_sp_eps0": _lit(23.0) + (_lit(26.0) + (_lit(21.448) - c("_sp_t") * (
                _lit(46.815) + c("_sp_t") * (_lit(0.00059) - c("_sp_t") * _lit(0.001813)))) / _lit(60.0)) / _lit(60.0),
        },
        {
            # apparent longitude: true longitude + nutation - aberration
            "_sp_lam": c("_sp_l0") + c("_sp_c") + c("_sp_dpsi") - _lit(20.4898 / 3600.0),
            "_sp_eps": c("_sp_eps0") + c("_sp_deps"),
        },
        {
            "_sp_dec": F.degrees(F.asin(sind(c("_sp_eps")) * sind(c("_sp_lam")))),
            "_sp_ra": F.degrees(F.atan2(cosd(c("_sp_eps")) * sind(c("_sp_lam")), cosd(c("_sp_lam")))),
            # apparent sidereal time at Greenwich
            "_sp_gst": mod360(_lit(280.46061837) + _lit(360.98564736629) * (c("_sp_jd") - _lit(2451545.0))
                              + _lit(0.000387933) * c("_sp_t") * c("_sp_t")
                              - c("_sp_t") * c("_sp_t") * c("_sp_t") / _lit(38710000.0)
                              + c("_sp_dpsi") * cosd(c("_sp_eps"))),
        },
        {"_sp_h": mod360(c("_sp_gst") + lon - c("_sp_ra"))},
        {
            "_sp_cosz": F.least(_lit(1.0), F.greatest(_lit(-1.0),
                               sind(lat) * sind(c("_sp_dec")) + cosd(lat) * cosd(c("_sp_dec")) * cosd(c("_sp_h")))),
            "azimuth": mod360(F.degrees(F.atan2(sind(c("_sp_h")),
                                                cosd(c("_sp_h")) * sind(lat) - tand(c("_sp_dec")) * cosd(lat))) + _lit(180.0)),
        },
        {"_sp_e": _lit(90.0) - F.degrees(F.acos(c("_sp_cosz")))},
        # topocentric elevation: parallax of the sun (8.794 arcsec at 1 AU)
        {"_sp_e0": c("_sp_e") - _lit(8.794 / 3600.0) * cosd(c("_sp_e"))},
        {
            "_sp_refr": F.when(
                c("_sp_e0") >= _lit(-(0.26667 + 0.5667)),
                (p / _lit(101000.0)) * (_lit(283.0) / (_lit(273.0) + t))
                * _lit(1.02) / (_lit(60.0) * tand(c("_sp_e0") + _lit(10.3) / (c("_sp_e0") + _lit(5.11))))
            ).otherwise(_lit(0.0)),
        },
        {
            "zenith": _lit(90.0) - c("_sp_e0"),
            "apparent_zenith": _lit(90.0) - c("_sp_e0") - c("_sp_refr"),
        },
    ]
    return {"stages": stages, "temp": [k for s in stages for k in s if k.startswith("_sp_")]}


def with_sun_position(df, ts: str = "period_end", lat: str = "latitude", lon: str = "longitude",
                      pressure_pa: str | None = None, temp_c: Column | None = None):
    """Add ``zenith``, ``apparent_zenith`` and ``azimuth`` to ``df``."""
    spec = sun_position_columns(F.col(ts), F.col(lat), F.col(lon),
                                F.col(pressure_pa) if pressure_pa else None, temp_c)
    for stage in spec["stages"]:
        df = df.withColumns(stage)
    return df.drop(*spec["temp"])


def airmass_kasten_young(zenith: Column) -> Column:
    """Relative air mass, Kasten and Young (1989); NULL with the sun down."""
    return F.when(zenith <= _lit(90.0), _lit(1.0) / (
        cosd(zenith) + _lit(0.50572) * F.pow(_lit(6.07995) + (_lit(90.0) - zenith), _lit(-1.6364))))


def airmass_kasten(zenith: Column) -> Column:
    """Relative air mass, Kasten (1966); NULL with the sun down."""
    return F.when(zenith <= _lit(90.0), _lit(1.0) / (
        cosd(zenith) + _lit(0.15) * F.pow(_lit(93.885) - zenith, _lit(-1.253))))


def altitude_to_pressure(altitude_m: Column) -> Column:
    """Standard-atmosphere pressure (Pa) at an altitude (m)."""
    return _lit(100.0) * F.pow((_lit(44331.514) - altitude_m) / _lit(11880.516), _lit(1.0 / 0.1902632))
