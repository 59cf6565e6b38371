"""Irradiance decomposition, clear-sky, transposition and PV system models.

Every function maps input Columns to output Columns, so a whole model chain
compiles into one generated projection.  Formulas come from the published
papers named in each docstring.  Angles are in degrees, irradiance in W/m2.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sunpos import STANDARD_PRESSURE, _lit, airmass_kasten, cosd, sind


def _pos(c: Column) -> Column:
    return F.greatest(c, _lit(0.0))


# --------------------------------------------------------------------------
# Decomposition: GHI -> DNI, DHI


def clearness_index(ghi: Column, zenith: Column, i0: Column, min_cos_zenith: float = 0.065,
                    max_kt: float = 1.0) -> Column:
    """kt = ghi / (I0 * max(cos z, min)), limited to [0, max_kt]."""
    cosz = F.greatest(cosd(zenith), _lit(min_cos_zenith))
    return F.least(_lit(max_kt), _pos(ghi / (i0 * cosz)))


def disc_kn(kt: Column, am: Column) -> Column:
    """Direct beam transmittance Kn of Maxwell's DISC model (1987).

    ``am`` is the pressure-corrected air mass, already capped at 12.
    """
    kt2 = kt * kt
    kt3 = kt2 * kt
    cloudy = kt <= _lit(0.6)
    a = F.when(cloudy, _lit(0.512) - _lit(1.56) * kt + _lit(2.286) * kt2 - _lit(2.222) * kt3) \
        .otherwise(_lit(-5.743) + _lit(21.77) * kt - _lit(27.49) * kt2 + _lit(11.56) * kt3)
    b = F.when(cloudy, _lit(0.37) + _lit(0.962) * kt) \
        .otherwise(_lit(41.4) - _lit(118.5) * kt + _lit(66.05) * kt2 + _lit(31.9) * kt3)
    c = F.when(cloudy, _lit(-0.28) + _lit(0.932) * kt - _lit(2.048) * kt2) \
        .otherwise(_lit(-47.01) + _lit(184.2) * kt - _lit(222.0) * kt2 + _lit(73.81) * kt3)
    knc = (_lit(0.866) - _lit(0.122) * am + _lit(0.0121) * F.pow(am, _lit(2.0))
           - _lit(0.000653) * F.pow(am, _lit(3.0)) + _lit(1.4e-05) * F.pow(am, _lit(4.0)))
    return knc - (a + b * F.exp(c * am))


def disc_columns(ghi: str, zenith: str, i0_disc: str, pressure: Column | None) -> list[dict[str, Column]]:
    """Staged columns ``kt`` and ``dni`` of DISC; ``i0_disc`` uses 1370 W/m2.

    ``pressure`` (Pa) scales the air mass; None means standard pressure.
    DNI is 0 when negative, when GHI is negative or when zenith > 87 degrees.
    """
    c = F.col
    am = airmass_kasten(c(zenith))
    if pressure is not None:
        am = am * F.coalesce(pressure, _lit(STANDARD_PRESSURE)) / _lit(STANDARD_PRESSURE)
    return [
        {"kt": clearness_index(c(ghi), c(zenith), c(i0_disc)),
         "_disc_am": F.least(am, _lit(12.0))},
        {"_disc_dni": disc_kn(c("kt"), c("_disc_am")) * c(i0_disc)},
        {"dni": F.when(c(ghi).isNull(), F.lit(None).cast("double"))
                 .when((c(zenith) > _lit(87.0)) | (c(ghi) < _lit(0.0)) | c("_disc_dni").isNull()
                       | (c("_disc_dni") < _lit(0.0)), _lit(0.0))
                 .otherwise(c("_disc_dni"))},
    ]


def erbs_fraction(kt: Column) -> Column:
    """Diffuse fraction of global irradiance, Erbs, Klein and Duffie (1982)."""
    return (F.when(kt <= _lit(0.22), _lit(1.0) - _lit(0.09) * kt)
            .when(kt <= _lit(0.8), _lit(0.9511) - _lit(0.1604) * kt + _lit(4.388) * F.pow(kt, _lit(2.0))
                  - _lit(16.638) * F.pow(kt, _lit(3.0)) + _lit(12.336) * F.pow(kt, _lit(4.0)))
            .otherwise(_lit(0.165)))


# --------------------------------------------------------------------------
# Cloud cover


def cloud_scaled_ghi(clouds: Column, clear_ghi: Column, offset: float = 35.0) -> Column:
    """GHI scaled from clear sky by cloud cover (%): offset% remains under full cover.

    A missing cloud cover gives 0.
    """
    frac = (_lit(offset) + (_lit(100.0) - _lit(offset)) * (_lit(1.0) - clouds / _lit(100.0))) / _lit(100.0)
    return F.coalesce(frac * clear_ghi, _lit(0.0))


def cloud_transmittance(clouds: Column, offset: float = 0.75) -> Column:
    """Atmospheric transmittance from cloud cover (%), Campbell and Norman style."""
    return _lit(offset) * (_lit(1.0) - clouds / _lit(100.0))


# --------------------------------------------------------------------------
# Clear sky


def ineichen(apparent_zenith: Column, am_abs: Column, altitude: Column, dni_extra: Column,
             linke: Column) -> dict[str, Column]:
    """Ineichen and Perez (2002) clear-sky GHI and DNI (DHI = GHI - DNI cos z).

    ``am_abs`` is the absolute (pressure-corrected) Kasten-Young air mass.
    """
    fh1 = F.exp(-altitude / _lit(8000.0))
    fh2 = F.exp(-altitude / _lit(1250.0))
    cg1 = _lit(5.09e-05) * altitude + _lit(0.868)
    cg2 = _lit(3.92e-05) * altitude + _lit(0.0387)
    cosz = _pos(cosd(apparent_zenith))
    ghi = cg1 * dni_extra * cosz * _pos(F.exp(-cg2 * am_abs * (fh1 + fh2 * (linke - _lit(1.0)))))
    b = _lit(0.664) + _lit(0.163) / fh1
    bnci = dni_extra * _pos(b * F.exp(_lit(-0.09) * am_abs * (linke - _lit(1.0))))
    # cos z is 0 with the sun on or below the horizon; the ratio is then
    # unbounded and capped, as the model's empirical correction prescribes.
    ratio = F.coalesce(F.try_divide(_lit(1.0) - (_lit(0.1) - _lit(0.2) * F.exp(-linke)) / (_lit(0.1) + _lit(0.882) / fh1),
                                    cosz), _lit(1e20))
    bnci2 = ghi * F.least(_pos(ratio), _lit(1e20))
    return {"ghi": ghi, "dni": F.least(bnci, bnci2)}


def _solis_constants(aod700: float = 0.1, water_cm: float = 1.0) -> dict[str, float]:
    """Pressure-independent terms of simplified Solis (Ineichen 2008)."""
    w = max(water_cm, 0.2)
    lw = math.log(w)
    a = aod700
    k = {}
    k["i0p_base"] = 0.12 * w ** 0.56 * a ** 2 + 0.97 * w ** 0.032 * a + 1.08 * w ** 0.0051
    k["taub0"] = (1.82 + 0.056 * lw + 0.0071 * lw ** 2) * a + 0.33 + 0.045 * lw + 0.0096 * lw ** 2
    k["taubp"] = 0.0089 * w + 0.13
    k["b"] = (0.00925 * a ** 2 + 0.0148 * a - 0.0172) * lw + (-0.7565 * a ** 2 + 0.5057 * a + 0.4557)
    k["taug0"] = (1.24 + 0.047 * lw + 0.0061 * lw ** 2) * a + 0.27 + 0.043 * lw + 0.0090 * lw ** 2
    k["taugp"] = 0.0079 * w + 0.1
    k["g"] = -0.0147 * lw - 0.3079 * a ** 2 + 0.2846 * a + 0.3798
    if a < 0.05:
        td = [0.0042 * w + 3.12, 0.092 * w - 8.86, -0.23 * w + 74.8, -3.11 * w + 79.4, 86 * w - 13800]
        tdp = -0.83 * (1 + a) ** (-17.2)
    else:
        td = [0.0057 * w + 2.94, 0.0554 * w - 5.71, -0.134 * w + 15.5, 0.27 * w - 20.7, -0.21 * w + 11.6]
        tdp = -0.71 * (1 + a) ** (-15.0)
    k["taud0"] = td[4] * a ** 4 + td[3] * a ** 3 + td[2] * a ** 2 + td[1] * a + td[0]
    k["taudp"] = tdp
    k["d0"] = -0.337 * a ** 2 + 0.63 * a + 0.116
    k["dp"] = 1.0 / (18 + 152 * a)
    return k


def simplified_solis(apparent_zenith: Column, pressure: Column, dni_extra: Column,
                     aod700: float = 0.1, water_cm: float = 1.0) -> dict[str, Column]:
    """Simplified Solis clear sky (Ineichen 2008) at a station pressure (Pa)."""
    k = _solis_constants(aod700, water_cm)
    lp = F.log(pressure / _lit(STANDARD_PRESSURE))
    i0p = dni_extra * (_lit(k["i0p_base"]) + _lit(0.071) * lp)
    taub = _lit(k["taub0"]) + _lit(k["taubp"]) * lp
    taug = _lit(k["taug0"]) + _lit(k["taugp"]) * lp
    taud = _lit(k["taud0"]) + _lit(k["taudp"]) * lp
    d = _lit(k["d0"]) + _lit(k["dp"]) * lp
    sin_e = F.greatest(_lit(1e-30), cosd(apparent_zenith))
    up = apparent_zenith < _lit(90.0)
    zero = _lit(0.0)
    return {
        "ghi": F.when(up, i0p * F.exp(-taug / F.pow(sin_e, _lit(k["g"]))) * sin_e).otherwise(zero),
        "dni": F.when(up, i0p * F.exp(-taub / F.pow(sin_e, _lit(k["b"])))).otherwise(zero),
        "dhi": F.when(up, i0p * F.exp(-taud / F.pow(sin_e, d))).otherwise(zero),
    }


# --------------------------------------------------------------------------
# Plane of array


def cos_aoi(tilt: Column, surface_azimuth: Column, zenith: Column, azimuth: Column) -> Column:
    """Cosine of the angle of incidence on a tilted plane, in [-1, 1]."""
    p = cosd(tilt) * cosd(zenith) + sind(tilt) * sind(zenith) * cosd(azimuth - surface_azimuth)
    return F.least(_lit(1.0), F.greatest(_lit(-1.0), p))


# Perez et al. (1990) all-sites composite coefficients, one row per sky
# clearness bin (upper bin edges 1.065, 1.23, 1.5, 1.95, 2.8, 4.5, 6.2, inf):
# F11, F12, F13, F21, F22, F23.
PEREZ_1990 = [
    (-0.0080, 0.5880, -0.0620, -0.0600, 0.0720, -0.0220),
    (0.1300, 0.6830, -0.1510, -0.0190, 0.0660, -0.0290),
    (0.3300, 0.4870, -0.2210, 0.0550, -0.0640, -0.0260),
    (0.5680, 0.1870, -0.2950, 0.1090, -0.1520, -0.0140),
    (0.8730, -0.3920, -0.3620, 0.2260, -0.4620, 0.0010),
    (1.1320, -1.2370, -0.4120, 0.2880, -0.8230, 0.0560),
    (1.0600, -1.6000, -0.3590, 0.2640, -1.1270, 0.1310),
    (0.6780, -0.3270, -0.2500, 0.1560, -1.3770, 0.2510),
]
PEREZ_BIN_EDGES = [1.065, 1.23, 1.5, 1.95, 2.8, 4.5, 6.2]


def _perez_pick(eps: Column, idx: int) -> Column:
    expr = None
    for edge, row in zip(PEREZ_BIN_EDGES, PEREZ_1990):
        expr = (F.when(eps <= _lit(edge), _lit(row[idx])) if expr is None
                else expr.when(eps <= _lit(edge), _lit(row[idx])))
    return expr.otherwise(_lit(PEREZ_1990[-1][idx]))


def hay_davies_sky(tilt: Column, cos_aoi_c: Column, zenith: Column, dni: Column, dhi: Column,
                   dni_extra: Column) -> Column:
    """Hay and Davies (1980) sky diffuse on a tilted plane."""
    rb = _pos(cos_aoi_c) / F.greatest(cosd(zenith), _lit(0.01745))
    ai = dni / dni_extra
    iso = _pos(dhi * (_lit(1.0) - ai) * _lit(0.5) * (_lit(1.0) + cosd(tilt)))
    circ = _pos(dhi * ai * rb)
    return iso + circ


def ground_diffuse(tilt: Column, ghi: Column, albedo: float = 0.25) -> Column:
    return ghi * _lit(albedo) * (_lit(1.0) - cosd(tilt)) * _lit(0.5)


def iam_physical(cos_aoi_c: Column, n: float = 1.526, k: float = 4.0, l: float = 0.002) -> Column:
    """Incidence angle modifier from Fresnel reflection and glass absorption.

    De Soto et al. (2006): unpolarised transmittance through a cover of
    refractive index ``n``, extinction ``k`` (1/m) and thickness ``l`` (m),
    relative to normal incidence.  0 for light from behind the plane.
    """
    cos1 = _pos(cos_aoi_c)
    sin1 = F.sqrt(_lit(1.0) - cos1 * cos1)
    sin2 = sin1 / _lit(n)
    cos2 = F.sqrt(_lit(1.0) - sin2 * sin2)
    rs = F.pow((cos1 - _lit(n) * cos2) / (cos1 + _lit(n) * cos2), _lit(2.0))
    rp = F.pow((cos2 - _lit(n) * cos1) / (cos2 + _lit(n) * cos1), _lit(2.0))
    tau0 = (1.0 - ((1.0 - n) / (1.0 + n)) ** 2) * math.exp(-k * l)
    tau = (_lit(2.0) - rs - rp) / _lit(2.0) * F.exp(_lit(-k * l) / cos2)
    return F.when(cos1 <= _lit(0.0), _lit(0.0)).otherwise(tau / _lit(tau0))


# --------------------------------------------------------------------------
# Cell temperature and power

# Sandia (King et al. 2004) module temperature parameters (a, b, deltaT) by
# mounting and module construction.
SAPM_TEMPERATURE = {
    "open_rack_glass_glass": (-3.47, -0.0594, 3.0),
    "close_mount_glass_glass": (-2.98, -0.0471, 1.0),
    "open_rack_glass_polymer": (-3.56, -0.075, 3.0),
    "insulated_back_glass_polymer": (-2.81, -0.0455, 0.0),
}


def sapm_param(model: Column, idx: int) -> Column:
    expr = None
    for name, params in SAPM_TEMPERATURE.items():
        expr = (F.when(model == F.lit(name), _lit(params[idx])) if expr is None
                else expr.when(model == F.lit(name), _lit(params[idx])))
    return expr


def sapm_cell_temperature(poa_global: Column, temp_air_c: Column, wind: Column, model: Column) -> Column:
    """Sandia cell temperature (degC) from plane irradiance, air temperature and wind."""
    e = poa_global
    return (temp_air_c + e * F.exp(sapm_param(model, 0) + sapm_param(model, 1) * wind)
            + sapm_param(model, 2) * e / _lit(1000.0))


PVWATTS_LOSS_FACTOR = 0.98 * 0.995  # 2% wiring, 0.5% connections


def pvwatts_dc(poa_effective: Column, temp_cell: Column, p0: Column, gamma: Column) -> Column:
    """PVWatts DC power (Dobos 2014) after fixed wiring and connection losses."""
    return (p0 * poa_effective / _lit(1000.0) * (_lit(1.0) + gamma * (temp_cell - _lit(25.0)))
            * _lit(PVWATTS_LOSS_FACTOR))


def pvwatts_ac(dc: Column, pinv: Column, eta_nom: Column, eta_ref: float = 0.9637) -> Column:
    """PVWatts inverter: AC within [0, eta_nom * pinv]; 0 when DC is not positive."""
    zeta = dc / pinv
    eta = eta_nom / _lit(eta_ref) * (_lit(0.9858) - _lit(0.0162) * zeta - _lit(0.0059) / zeta)
    ac = F.least(eta_nom * pinv, _pos(eta * dc))
    return F.when(dc.isNull() | pinv.isNull() | eta_nom.isNull(), F.lit(None).cast("double")) \
        .when(dc <= _lit(0.0), _lit(0.0)).otherwise(ac)
