"""Sun position, irradiance models and PV system models on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helioflux.functions import irradiance as irr
from helioflux.functions.sunpos import extraterrestrial, with_sun_position
from helioflux.operators import solar
from tests.conftest import ts


def test_sun_position_anchor(spark):
    # Published solar position example: 2003-10-17 19:30:30 UTC, Golden, Colorado.
    df = spark.createDataFrame([(ts("2003-10-17T19:30:30"), 39.742476, -105.1786, 82000.0, 11.0)],
                               "period_end timestamp, latitude double, longitude double, pressure double, t double")
    r = with_sun_position(df, pressure_pa="pressure", temp_c=F.col("t")).first()
    assert r.apparent_zenith == pytest.approx(50.11162, abs=0.02)
    assert r.azimuth == pytest.approx(194.34024, abs=0.02)


def test_extraterrestrial_spencer(spark):
    r = spark.createDataFrame([(ts("2025-01-01T12:00:00"),)], "t timestamp").select(
        extraterrestrial(F.col("t")).alias("i0")).first()
    b = 0.0
    expect = 1366.1 * (1.00011 + 0.034221 * math.cos(b) + 0.00128 * math.sin(b) + 0.000719 * math.cos(2 * b)
                       + 0.000077 * math.sin(2 * b))
    assert r.i0 == pytest.approx(expect)


def weather_row(spark, ghi, clouds=None, when="2025-06-21T11:00:00", lat=50.2, lon=8.7):
    df = spark.createDataFrame(
        [(1, ts("2025-06-21T06:00:00"), ts(when), lat, lon, 100.0, ghi, clouds, 101325.0, 293.15, 2.0)],
        "site_id long, issue_time timestamp, period_end timestamp, latitude double, longitude double, "
        "altitude double, ghi double, clouds double, pressure double, temp_air double, wind_speed double")
    return solar.solar_position(df)


@pytest.mark.parametrize("ghi", [0.0, 150.0, 450.0, 800.0])
def test_disc_closure_and_range(spark, ghi):
    r = solar.irradiance_disc(weather_row(spark, ghi)).first()
    assert r.ghi == pytest.approx(r.dhi + r.dni * math.cos(math.radians(r.zenith)), abs=1e-6)
    assert 0.0 <= r.kt <= 1.0
    assert r.dni >= 0.0
    if ghi == 0.0:
        assert r.dni == 0.0 and r.dhi == 0.0


def test_disc_null_ghi_gives_null(spark):
    r = solar.irradiance_disc(weather_row(spark, None)).first()
    assert r.dni is None and r.dhi is None and r.kt is None


def test_erbs_fraction_pieces(spark):
    df = spark.createDataFrame([(0.1,), (0.5,), (0.9,)], "kt double")
    got = [r.f for r in df.select(irr.erbs_fraction(F.col("kt")).alias("f")).collect()]
    assert got[0] == pytest.approx(1 - 0.09 * 0.1)
    k = 0.5
    assert got[1] == pytest.approx(0.9511 - 0.1604 * k + 4.388 * k ** 2 - 16.638 * k ** 3 + 12.336 * k ** 4)
    assert got[2] == pytest.approx(0.165)


def test_erbs_closure(spark):
    r = solar.irradiance_erbs(weather_row(spark, 600.0)).first()
    assert r.ghi == pytest.approx(r.dhi + r.dni * math.cos(math.radians(r.zenith)), rel=1e-9)


def test_cloud_scaling_fraction(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (100.0,), (None,)], "clouds double")
    got = [r.g for r in df.select(irr.cloud_scaled_ghi(F.col("clouds"), F.lit(800.0)).alias("g")).collect()]
    assert got == pytest.approx([800.0, 540.0, 280.0, 0.0])


def test_campbell_norman_transmittance(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (100.0,)], "clouds double")
    got = [r.t for r in df.select(irr.cloud_transmittance(F.col("clouds")).alias("t")).collect()]
    assert got == pytest.approx([0.75, 0.375, 0.0])


def test_campbell_norman_null_clouds_all_zero(spark):
    r = solar.irradiance_campbell_norman(weather_row(spark, None, clouds=None)).first()
    assert (r.ghi, r.dni, r.dhi) == (0.0, 0.0, 0.0)
    r = solar.irradiance_campbell_norman(weather_row(spark, None, clouds=20.0)).first()
    assert r.ghi == pytest.approx(r.dhi + r.dni * math.cos(math.radians(r.apparent_zenith)))


def test_clear_sky_zero_at_night_and_positive_at_noon(spark):
    night = solar.clear_sky(weather_row(spark, None, when="2025-06-21T23:30:00"), "ineichen", prefix="").first()
    assert (night.ghi, night.dni, night.dhi) == (0.0, 0.0, 0.0)
    for model in ("ineichen", "simplified_solis"):
        noon = solar.clear_sky(weather_row(spark, None), model, prefix="").first()
        assert 700.0 < noon.ghi < 1200.0
        assert noon.ghi == pytest.approx(noon.dhi + noon.dni * math.cos(math.radians(noon.apparent_zenith)),
                                         rel=0.02)


def test_pvwatts_example(spark):
    df = spark.createDataFrame([(1000.0, 25.0)], "e double, tc double")
    r = df.select(irr.pvwatts_dc(F.col("e"), F.col("tc"), F.lit(9750.0), F.lit(-0.0036)).alias("dc")).first()
    assert r.dc == pytest.approx(9507.225)
    ac = df.select(irr.pvwatts_ac(F.lit(r.dc), F.lit(10000.0), F.lit(0.965)).alias("ac")).first().ac
    assert 0.0 < ac <= 9650.0
    assert df.select(irr.pvwatts_ac(F.lit(0.0), F.lit(10000.0), F.lit(0.965)).alias("ac")).first().ac == 0.0
    big = df.select(irr.pvwatts_ac(F.lit(20000.0), F.lit(10000.0), F.lit(0.965)).alias("ac")).first().ac
    assert big == pytest.approx(9650.0)


def test_sapm_cell_temperature(spark):
    df = spark.createDataFrame([(800.0, 20.0, 2.0)], "e double, ta double, ws double")
    got = df.select(irr.sapm_cell_temperature(F.col("e"), F.col("ta"), F.col("ws"),
                                              F.lit("open_rack_glass_glass")).alias("t")).first().t
    expect = 20.0 + 800.0 * math.exp(-3.47 - 0.0594 * 2.0) + 3.0 * 800.0 / 1000.0
    assert got == pytest.approx(expect)


def test_iam_is_one_at_normal_and_zero_behind(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-0.5,), (0.5,)], "c double")
    got = [r.i for r in df.select(irr.iam_physical(F.col("c")).alias("i")).collect()]
    assert got[0] == pytest.approx(1.0)
    assert got[1] == 0.0 and got[2] == 0.0
    assert 0.0 < got[3] < 1.0


def unit_dirint_table(spark):
    """A DIRINT table with every coefficient 1 (made up for the test), which reduces DIRINT to DISC."""
    rows = [(k, z, d, w, 1.0) for k in range(1, 7) for z in range(1, 7) for d in range(1, 8) for w in range(1, 6)]
    return spark.createDataFrame(rows, "kt_bin int, zenith_bin int, delta_kt_bin int, water_bin int, coefficient double")


def hours_of_weather(spark):
    rows = [(1, ts("2025-06-21T03:00:00"), ts(f"2025-06-21T{h:02d}:00:00"), 50.2, 8.7, 100.0, g, 101325.0,
             288.15, 280.0, 2.0)
            for h, g in [(8, 300.0), (9, 450.0), (10, 600.0), (11, 700.0), (12, 720.0)]]
    df = spark.createDataFrame(rows, "site_id long, issue_time timestamp, period_end timestamp, latitude double, "
                                     "longitude double, altitude double, ghi double, pressure double, "
                                     "temp_air double, temp_dew double, wind_speed double")
    return solar.solar_position(df)


def test_dirint_with_unit_table_equals_disc(spark):
    wx = hours_of_weather(spark)
    dirint = {r.period_end: r.dni for r in solar.irradiance_dirint(wx, unit_dirint_table(spark)).collect()}
    disc = {r.period_end: r.dni for r in solar.irradiance_disc(wx, use_pressure=False).collect()}
    assert dirint.keys() == disc.keys()
    for k in disc:
        assert dirint[k] == pytest.approx(disc[k])


def test_dirindex_with_unit_table_is_clear_sky_scaled(spark):
    out = solar.irradiance_dirindex(hours_of_weather(spark), unit_dirint_table(spark)).collect()
    for r in out:
        assert r.dni >= 0.0
        assert r.ghi == pytest.approx(r.dhi + r.dni * math.cos(math.radians(r.zenith)))
