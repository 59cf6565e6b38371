"""PV array settings: inheritance from the lead array and catalogue lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Settings an array may leave NULL and inherit from its site's lead array,
# with the default used when the lead leaves them NULL too (None = no default).
ARRAY_SETTINGS = [
    ("system_model", "string", "PVWatts"),
    ("tilt", "double", None),
    ("azimuth", "double", None),
    ("system_power", "double", None),
    ("inverter_power", "double", None),
    ("nominal_efficiency", "double", 0.96),
    ("temperature_coeff", "double", -0.005),
    ("temperature_model", "string", "open_rack_glass_glass"),
    ("clearsky_model", "string", "simplified_solis"),
    ("module_name", "string", None),
    ("inverter_name", "string", None),
    ("num_strings", "int", None),
    ("num_panels", "int", None),
]

RESOLVED_COLUMNS = ["site_id", "array_id"] + [s[0] for s in ARRAY_SETTINGS] + ["altitude"]


def resolve_arrays(arrays: DataFrame, sites: DataFrame) -> DataFrame:
    """Complete each array's settings: own value, else the lead's, else the default.

    Repeated array rows count once.  ``altitude`` is the site's, 0 when NULL.
    The lead lookup is a join on ``site_id``; both inputs are dimension
    tables, so AQE broadcasts whichever side is small at run time.
    """
    arrays = arrays.dropDuplicates(["site_id", "array_id"])
    lead = (arrays.filter(F.col("is_lead"))
            .select("site_id", *[F.col(name).alias(f"lead_{name}") for name, _, _ in ARRAY_SETTINGS])
            .dropDuplicates(["site_id"]))
    joined = arrays.join(lead, "site_id", "left").join(
        sites.select("site_id", F.col("altitude").alias("site_altitude")), "site_id", "left")
    cols = [F.col("site_id"), F.col("array_id")]
    for name, typ, default in ARRAY_SETTINGS:
        parts = [F.col(name), F.col(f"lead_{name}")]
        if default is not None:
            parts.append(F.lit(default).cast(typ))
        cols.append(F.coalesce(*parts).cast(typ).alias(name))
    cols.append(F.coalesce(F.col("site_altitude"), F.lit(0.0)).alias("altitude"))
    return joined.select(*cols)


def normalise_component_name(c):
    """Catalogue key: every character other than ASCII letters and digits -> '_'."""
    return F.regexp_replace(c, "[^A-Za-z0-9]", "_")


def attach_components(resolved: DataFrame, components: DataFrame) -> DataFrame:
    """Module and inverter parameters for CEC arrays, looked up by normalised name.

    The catalogue is a fixed-size dimension, so the joins broadcast.
    """
    cec = resolved.filter(F.col("system_model") == "CEC").select(
        "*", normalise_component_name(F.col("module_name")).alias("module_key"),
        normalise_component_name(F.col("inverter_name")).alias("inverter_key"))
    modules = components.filter(F.col("kind") == "module").select(
        F.col("name").alias("module_key"), F.col("module").alias("module_params")).dropDuplicates(["module_key"])
    inverters = components.filter(F.col("kind") == "inverter").select(
        F.col("name").alias("inverter_key"), F.col("inverter").alias("inverter_params")).dropDuplicates(["inverter_key"])
    out = (cec.join(modules, "module_key", "left")
              .join(inverters, "inverter_key", "left"))
    return out.withColumns({
        "found_module": F.col("module_params").isNotNull(),
        "found_inverter": F.col("inverter_params").isNotNull(),
    })
