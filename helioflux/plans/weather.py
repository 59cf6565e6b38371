"""Weather ingest jobs: station bulletins and the two JSON weather feeds.

Each job reads landed rows, turns them into canonical weather
(``temp_air``/``temp_dew`` K, ``pressure`` Pa, ``wind_speed`` m/s,
``clouds`` %, ``ghi`` W/m2, ``kt``) keyed by entity, issue and period end,
and can feed the stores (archive, latest-value view, ingest log, CSV
export).  Query functions take ``(spark, base)``, where ``base`` is the
folder holding the landed tables, and return DataFrames; ``load_*``
functions also write to the stores below an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..operators import store
from ..operators.throttle import throttle_issues
from ..session import checkpointed
from ..sources import bulletin_files, feeds, mosmix

WEATHER_FIELDS = ["temp_air", "temp_dew", "pressure", "wind_speed", "clouds", "ghi"]
MOSMIX_COLUMNS = ["station", "issue_time", "period_end", *WEATHER_FIELDS, "kt"]
JSON_WEATHER_COLUMNS = ["site_id", "issue_time", "period_end", *WEATHER_FIELDS]
WEATHER_THROTTLE_MINUTES = 58
GRID_THROTTLE_MINUTES = 13


def landed_bulletins(spark: SparkSession, base: str) -> DataFrame:
    return catalog.read_table(spark, base, "mosmix_forecasts")


def landed_weather_payloads(spark: SparkSession, base: str) -> DataFrame:
    return catalog.read_table(spark, base, "weather_payloads")


# ------------------------------------------------------------------ bulletins


def bulletin_file_screen(spark: SparkSession, base: str) -> DataFrame:
    """Per landed bulletin file: may it be read, and if not, why."""
    return mosmix.screen_bulletin_files(landed_bulletins(spark, base))


def mosmix_parse(spark: SparkSession, base: str) -> DataFrame:
    """Long rows per station, issue, time step and element; '-' is NULL."""
    return mosmix.parse_mosmix(landed_bulletins(spark, base))


def mosmix_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Bulletin elements as canonical weather columns and units.

    Equal to pivoting the long rows of ``mosmix_parse``, but each block is
    turned wide in place (tokens picked by position), which saves the
    shuffle a pivot of the long rows would need.
    """
    return mosmix.mosmix_weather(landed_bulletins(spark, base)).select(*MOSMIX_COLUMNS)


def mosmix_station_extract(spark: SparkSession, base: str) -> DataFrame:
    """Per wanted station and bulletin issue: whether some bulletin carries it."""
    return mosmix.extract_stations(landed_bulletins(spark, base), catalog.pv_sites(spark, base))


def mosmix_weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Canonical hourly weather of every readable bulletin block, each issue once."""
    return mosmix.mosmix_weather(landed_bulletins(spark, base)).select(*MOSMIX_COLUMNS)


def load_bulletin_weather(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest station bulletins and load their weather into the stores below ``out``.

    Rejected files, and blocks with a wrong number of values, go to
    ``quarantine`` with their reason.  Running again adds nothing.  Without
    ``out`` the stores go to a new folder beside the checkpoints.
    """
    out = out or store.fresh_dir(spark, "bulletins")
    store.append_quarantine(mosmix.rejected_blocks(landed_bulletins(spark, base)), f"{out}/quarantine",
                            ["file_name", "fetched_at", "station"])
    weather = checkpointed(mosmix_weather_ingest(spark, base))
    store.load_issues(weather.select(F.lit("mosmix").alias("source"), F.col("station").alias("entity"),
                                     *MOSMIX_COLUMNS[1:]), out, [*WEATHER_FIELDS, "kt"])
    return weather


def file_weather(files: DataFrame, out: str) -> DataFrame:
    """Canonical weather of raw bulletin files (file_name, fetched_at, content), each station issue once.

    Files that cannot be read, and stations with a wrong number of values, go
    to ``quarantine`` below ``out`` with their reason.
    """
    blocks = checkpointed(bulletin_files.read_bulletin_files(files))  # every file is parsed for this only
    parsed = mosmix.tokenised_blocks(blocks.filter("reason is null"), keep=("place",))
    wrong = parsed.filter(~F.col("counts_ok")).withColumn("reason", F.lit("tokens"))
    rejected = ["file_name", "fetched_at", "station", "reason"]
    bad = blocks.filter("reason is not null").select(*rejected).unionByName(wrong.select(*rejected))
    store.append_quarantine(bad.withColumn("station", F.coalesce("station", F.lit(""))), f"{out}/quarantine", rejected)
    return mosmix.blocks_to_weather(mosmix.first_delivery(
        parsed.filter("counts_ok"), order=("fetched_at", "file_name", "place"))).select(*MOSMIX_COLUMNS)


def bulletin_file_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read raw bulletin files into canonical weather and load it into the stores below ``out``.

    Rejected files and stations are set aside as ``file_weather`` does.
    Without ``out`` the stores go to a new folder beside the checkpoints.
    """
    out = out or store.fresh_dir(spark, "bulletin-files")
    weather = file_weather(catalog.read_table(spark, base, "bulletin_files"), out)
    store.load_issues(weather.select(F.lit("mosmix").alias("source"), F.col("station").alias("entity"),
                                     *MOSMIX_COLUMNS[1:]), out, [*WEATHER_FIELDS, "kt"])
    return weather


# ------------------------------------------------------------- JSON feeds


def owm_parse(spark: SparkSession, base: str) -> DataFrame:
    """Raw hourly rows of the first JSON weather feed."""
    return feeds.parse_owm(landed_weather_payloads(spark, base)).drop("fetched_at")


def owm_normalize(spark: SparkSession, base: str) -> DataFrame:
    """First-feed hours renamed and converted to canonical weather."""
    return feeds.normalize_owm(feeds.parse_owm(landed_weather_payloads(spark, base))).drop("fetched_at")


def throttled_weather(normalized: DataFrame, limit_minutes: int = WEATHER_THROTTLE_MINUTES) -> DataFrame:
    """Keep the issues the throttle lets through, each (site, issue, period) once.

    Issues of a site are taken in issue-time order; an issue is kept when
    the rounded minutes since the last kept issue exceed the limit.  Two
    payloads with the same issue time form one issue: the earliest fetched
    payload supplies all of its rows, and later ones add nothing.
    """
    payloads = (normalized.groupBy("site_id", "issue_time")
                .agg(F.min_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")))
    kept = throttle_issues(payloads.select("site_id", "issue_time"), limit_minutes, entity="site_id")
    first = payloads.join(kept.filter("kept").drop("kept"), ["site_id", "issue_time"], "left_semi")
    rows = normalized.join(first, ["site_id", "issue_time", "payload_id"], "left_semi")
    return rows.select("site_id", "issue_time", "period_end", *WEATHER_FIELDS)


def first_payloads(read: DataFrame, limit_minutes: int = WEATHER_THROTTLE_MINUTES) -> DataFrame:
    """(provider, site_id, issue_time, payload_id) of the issues that the throttle lets through, each by its first payload.

    ``read`` comes from ``feeds.read_payloads``.  Only keys are moved.
    """
    first = read.filter("reason is null").groupBy("provider", "site_id", "issue_time").agg(
        F.min_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    first = first.withColumn("_entity", F.struct("provider", "site_id"))
    kept = throttle_issues(first, limit_minutes, entity="_entity").filter("kept").drop("kept")
    return first.join(kept, ["_entity", "issue_time"], "left_semi").drop("_entity")


def owm_weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Canonical weather per site from the first JSON feed, one issue per hour at most."""
    normalized = feeds.normalize_owm(feeds.parse_owm(landed_weather_payloads(spark, base)))
    return throttled_weather(normalized)


def visualcrossing_parse(spark: SparkSession, base: str) -> DataFrame:
    """Forecast-hour rows of the second JSON feed with their issue time."""
    return feeds.parse_visualcrossing(landed_weather_payloads(spark, base)).drop("fetched_at")


def visualcrossing_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Second-feed hours renamed and converted to canonical weather."""
    return feeds.normalize_visualcrossing(
        feeds.parse_visualcrossing(landed_weather_payloads(spark, base))).drop("fetched_at")


def visualcrossing_weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Canonical weather per site from the second JSON feed, forecast hours only."""
    normalized = feeds.normalize_visualcrossing(feeds.parse_visualcrossing(landed_weather_payloads(spark, base)))
    return throttled_weather(normalized)


def numeric_extras(spark: SparkSession, base: str) -> DataFrame:
    """Every other numeric field of a kept second-feed hour, under its own name."""
    return feeds.numeric_extras(landed_weather_payloads(spark, base))


def _load_json_weather(spark: SparkSession, base: str, out: str | None, provider: str, weather: DataFrame) -> DataFrame:
    out = out or store.fresh_dir(spark, provider)
    store.append_quarantine(feeds.weather_error_payloads(landed_weather_payloads(spark, base), provider),
                            f"{out}/quarantine", ["payload_id"])
    weather = checkpointed(weather)
    store.load_issues(weather.select(F.lit(provider).alias("source"), F.col("site_id").cast("string").alias("entity"),
                                     *JSON_WEATHER_COLUMNS[1:]), out, WEATHER_FIELDS)
    return weather


def load_owm_weather(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest the first JSON feed and load it into the stores below ``out``.

    Bodies that hold no forecast go to ``quarantine``.  Without ``out`` the
    stores go to a new folder beside the checkpoints.
    """
    return _load_json_weather(spark, base, out, "owm", owm_weather_ingest(spark, base))


def load_visualcrossing_weather(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest the second JSON feed and load it into the stores below ``out``, as for the first feed."""
    return _load_json_weather(spark, base, out, "visualcrossing", visualcrossing_weather_ingest(spark, base))


# ---------------------------------------------------------------- throttle


def issue_throttle(spark: SparkSession, base: str, force: bool = False) -> DataFrame:
    """Which landed issues the throttle keeps: weather payloads per site (58 min)
    and grid downloads per zone (13 min)."""
    weather = landed_weather_payloads(spark, base).select(
        F.col("site_id").cast("string").alias("entity"), F.col("fetched_at").alias("issue_time"))
    grid = catalog.read_table(spark, base, "grid_reports").select(
        F.col("zone").alias("entity"), F.col("fetched_at").alias("issue_time"))
    return throttle_issues(weather, WEATHER_THROTTLE_MINUTES, force=force).unionByName(
        throttle_issues(grid, GRID_THROTTLE_MINUTES, force=force))


# ------------------------------------------------------------ model choice

IRRADIANCE_MODELS = ["disc", "dirint", "dirindex", "erbs", "campbell_norman", "clearsky_scaling", "clearsky"]
NEEDS_GHI = ["disc", "dirint", "dirindex", "erbs"]
NEEDS_CLOUDS = ["campbell_norman", "clearsky_scaling"]


def requested_models(models: str) -> list[str]:
    """Model names from 'all' or a comma list (case and spaces ignored)."""
    names = [m.strip().lower().replace(" ", "") for m in models.split(",")]
    if "all" in names:
        return list(IRRADIANCE_MODELS)
    return [m for m in IRRADIANCE_MODELS if m in names]


def select_models(weather: DataFrame, models: str, keys: list[str]) -> DataFrame:
    """One row per issue and requested model that its weather can feed.

    Availability is a grouped count of non-NULL ``ghi`` and ``clouds`` per
    issue; the requested list is a literal array filtered per issue.
    """
    wanted = requested_models(models)
    avail = weather.groupBy(*keys).agg(F.count("ghi").alias("_n_ghi"), F.count("clouds").alias("_n_clouds"))
    can = F.filter(F.array(*[F.lit(m) for m in wanted]) if wanted else F.array().cast("array<string>"),
                   lambda m: F.when(m.isin(NEEDS_GHI), F.col("_n_ghi") > 0)
                   .when(m.isin(NEEDS_CLOUDS), F.col("_n_clouds") > 0).otherwise(F.lit(True)))
    return avail.select(*keys, F.explode(can).alias("model"))


def model_selection(spark: SparkSession, base: str, models: str | None = None) -> DataFrame:
    """Irradiance models that can run per weather issue (bulletins and first JSON feed)."""
    bulletin = mosmix_weather_ingest(spark, base).select(
        F.lit("mosmix").alias("source"), F.col("station").alias("entity"), "issue_time", "ghi", "clouds")
    owm = owm_weather_ingest(spark, base).select(
        F.lit("owm").alias("source"), F.col("site_id").cast("string").alias("entity"), "issue_time", "ghi", "clouds")
    keys = ["source", "entity", "issue_time"]
    return select_models(bulletin, models or "disc", keys).unionByName(
        select_models(owm, models or "clearsky_scaling", keys))


# ------------------------------------------------------------------ stores


def _weather_long_sources(spark: SparkSession, base: str) -> list[DataFrame]:
    fields = [*WEATHER_FIELDS, "kt"]
    owm = owm_weather_ingest(spark, base).withColumn("kt", F.lit(None).cast("double"))
    vc = visualcrossing_weather_ingest(spark, base).withColumn("kt", F.lit(None).cast("double"))
    bul = mosmix_weather_ingest(spark, base)
    return [
        store.to_long(owm.withColumn("entity", F.col("site_id").cast("string")), "owm", "entity", fields),
        store.to_long(vc.withColumn("entity", F.col("site_id").cast("string")), "visualcrossing", "entity", fields),
        store.to_long(bul.withColumn("entity", F.col("station")), "mosmix", "entity", fields),
    ]


def current_view_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest-value view of all weather sources, built by successive upserts.

    Each source is upserted as its own batch into a fresh view folder below
    the session's checkpoint folder; only touched partitions are rewritten.
    The returned rows are the final view read back.
    """
    path = f"{store.fresh_dir(spark, 'current-view')}/view"
    for batch in _weather_long_sources(spark, base):
        store.upsert_current(batch, path)
    return store.read_view(spark, path)


def ingest_log(spark: SparkSession, base: str) -> DataFrame:
    """One log row per source, entity and issue loaded by the ingest jobs."""
    from .estimates import pv_estimate_ingest
    from .carbon import carbon_snapshot_ingest
    parts = [
        mosmix_weather_ingest(spark, base).select(F.lit("mosmix").alias("source"),
                                                  F.col("station").alias("entity"), "issue_time"),
        owm_weather_ingest(spark, base).select(F.lit("owm").alias("source"),
                                               F.col("site_id").cast("string").alias("entity"), "issue_time"),
        visualcrossing_weather_ingest(spark, base).select(F.lit("visualcrossing").alias("source"),
                                                          F.col("site_id").cast("string").alias("entity"),
                                                          "issue_time"),
        pv_estimate_ingest(spark, base).select(F.lit("pv_estimate").alias("source"),
                                               F.col("site_id").cast("string").alias("entity"), "issue_time"),
        carbon_snapshot_ingest(spark, base).select(F.lit("carbon").alias("source"), F.col("zone").alias("entity"),
                                                   "issue_time"),
    ]
    stored = parts[0]
    for p in parts[1:]:
        stored = stored.unionByName(p)
    path = f"{store.fresh_dir(spark, 'ingest-log')}/log"
    store.log_ingest(stored, path)
    return spark.read.parquet(path).select("source", "entity", "issue_time", "issue_epoch", "loaded_at")


def forecast_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Export first-feed weather as one gzip CSV per site and issue; count rows per file.

    The files are read back, so the counts prove what was written.
    """
    weather = owm_weather_ingest(spark, base)
    path = f"{store.fresh_dir(spark, 'csv-export')}/csv"
    store.export_csv(weather, path, "owm", "site_id")
    back = store.read_export(spark, path, weather.schema, "site_id")
    return back.groupBy("site_id", "issue_label").agg(F.count("*").alias("rows"))


def newest_issue(spark: SparkSession, base: str) -> DataFrame:
    """All rows of each station's newest bulletin issue."""
    return store.newest_issue(mosmix_weather_ingest(spark, base), "station").select(*MOSMIX_COLUMNS)


def _archive_by_day(spark: SparkSession, base: str, path: str) -> None:
    """Append bulletin weather to the archive at ``path`` one landing day at a time.

    Each batch is the weather of the blocks landed that day, before any
    de-duplication; the archive itself skips issues it already holds.  The
    day list is one entry per landing day, so the loop is over batches of
    data, as a scheduler would run them.
    """
    landed = landed_bulletins(spark, base)
    blocks = mosmix.accepted_blocks(landed).withColumn("_day", F.to_date("fetched_at"))
    days = [r[0] for r in blocks.select("_day").distinct().orderBy("_day").collect()]
    for day in days:
        batch = mosmix.blocks_to_weather(blocks.filter(F.col("_day") == F.lit(day)))
        rows = batch.select(F.lit("mosmix").alias("source"), F.col("station").alias("entity"),
                            *MOSMIX_COLUMNS[1:])
        store.append_issues(rows, path)


def issue_archive_append(spark: SparkSession, base: str) -> DataFrame:
    """Build a bulletin-weather archive by daily appends and read it back."""
    path = f"{store.fresh_dir(spark, 'archive')}/archive"
    _archive_by_day(spark, base, path)
    return spark.read.parquet(path).select(F.col("entity").alias("station"), *MOSMIX_COLUMNS[1:])


def last_issue_time(spark: SparkSession, base: str) -> DataFrame:
    """Newest bulletin issue per wanted station that an archive of all readable blocks holds, or the early default."""
    archived = mosmix.accepted_blocks(landed_bulletins(spark, base)).filter(F.size("time_steps") > 0).select(
        F.col("station").alias("entity"), "issue_time")
    wanted = (catalog.pv_sites(spark, base).select(F.col("station_id").alias("entity"))
              .filter(F.col("entity").isNotNull()))
    last = store.last_issue_time(archived, wanted)
    return last.select(F.col("entity").alias("station"), "last_issue")


FROZEN_WEATHER_SCHEMA = "station string, issue_time timestamp, period_end timestamp, temp_air double, " \
                        "temp_dew double, pressure double, wind_speed double, clouds double, ghi double"


def schema_conform(spark: SparkSession, base: str) -> DataFrame:
    """Fit element-named bulletin batches to the archive's frozen weather schema.

    The batch is the long parse pivoted to one column per element name,
    renamed to canonical names where a mapping exists.  The batch's names
    of dropped columns are reported on the returned DataFrame's ``dropped_columns`` attribute.
    """
    from pyspark.sql.types import _parse_datatype_string
    parsed = mosmix.parse_mosmix(landed_bulletins(spark, base))
    wide = parsed.groupBy("station", "issue_time", "period_end").pivot("element").agg(F.first("value"))
    renames = {el: (col, factor) for el, col, factor in mosmix.ELEMENT_MAP}
    cols = []
    for c in wide.columns:
        if c in renames:
            name, factor = renames[c]
            cols.append((F.col(c) * F.lit(factor) if factor != 1.0 else F.col(c)).alias(name))
        else:
            cols.append(F.col(c))
    conformed, dropped = store.conform_to_table(wide.select(*cols), _parse_datatype_string(FROZEN_WEATHER_SCHEMA))
    elements = {col: el for el, (col, _) in renames.items()}
    conformed.dropped_columns = [elements.get(c, c) for c in dropped]
    return conformed


# ------------------------------------------------------- reference SQL
# Plain SQL statement of the file screen over the landed table (DuckDB
# dialect), used to check the DataFrame plan above.

BULLETIN_FILE_SCREEN_SQL = """
WITH f AS (
  SELECT DISTINCT file_name, fetched_at, archive_members,
         lower(file_name) LIKE '%.kml' OR lower(file_name) LIKE '%.xml'
           OR lower(file_name) LIKE '%.kml.gz' OR lower(file_name) LIKE '%.xml.gz' AS plain,
         lower(file_name) LIKE '%.kmz' OR lower(file_name) LIKE '%.zip' AS packed
  FROM mosmix_forecasts)
SELECT file_name, fetched_at,
       plain OR (packed AND coalesce(archive_members = 1, false)) AS accepted,
       CASE WHEN plain THEN NULL
            WHEN packed THEN CASE WHEN coalesce(archive_members = 1, false) THEN NULL ELSE 'members' END
            ELSE 'extension' END AS reason
FROM f
"""

MOSMIX_STATION_EXTRACT_SQL = """
WITH wanted AS (SELECT DISTINCT station_id AS station FROM pv_sites WHERE station_id IS NOT NULL),
issues AS (SELECT DISTINCT try_cast(issue_time AS TIMESTAMPTZ) AS issue_time FROM mosmix_forecasts),
carried AS (SELECT DISTINCT station, try_cast(issue_time AS TIMESTAMPTZ) AS issue_time FROM mosmix_forecasts)
SELECT w.station, i.issue_time, c.station IS NOT NULL AS found
FROM wanted w CROSS JOIN issues i
LEFT JOIN carried c ON c.station = w.station AND c.issue_time = i.issue_time
"""

# Bulletin weather as plain SQL: readable files, blocks whose every element
# has one token per step, the first delivery of each (station, issue), and
# one row per distinct time step with tokens picked by position.
MOSMIX_WEATHER_INGEST_SQL = """
WITH f AS (
  SELECT *, lower(file_name) AS lname, try_cast(issue_time AS TIMESTAMPTZ) AS it FROM mosmix_forecasts),
ok AS (
  SELECT * FROM f
  WHERE (lname LIKE '%.kml' OR lname LIKE '%.xml' OR lname LIKE '%.kml.gz' OR lname LIKE '%.xml.gz'
         OR ((lname LIKE '%.kmz' OR lname LIKE '%.zip') AND coalesce(archive_members = 1, false)))
    AND list_bool_and(list_transform(forecasts, lambda x: len(string_split_regex(
          regexp_replace(x."values", '^\\s+|\\s+$', '', 'g'), '\\s+')) = len(time_steps)))),
first AS (
  SELECT *, row_number() OVER (PARTITION BY station, it ORDER BY fetched_at, file_name) AS rn FROM ok),
b AS (SELECT station, it, time_steps, forecasts FROM first WHERE rn = 1),
steps AS (SELECT station, it, time_steps, forecasts, unnest(range(1, len(time_steps) + 1)) AS i FROM b),
picked AS (
  SELECT station, it AS issue_time, try_cast(time_steps[i] AS TIMESTAMPTZ) AS period_end, i, forecasts
  FROM steps WHERE list_position(time_steps, time_steps[i]) = i),
tok AS (
  SELECT station, issue_time, period_end,
         string_split_regex(regexp_replace(list_filter(forecasts, lambda x: x.element = 'TTT')[1]."values",
                                           '^\\s+|\\s+$', '', 'g'), '\\s+')[i] AS ttt,
         string_split_regex(regexp_replace(list_filter(forecasts, lambda x: x.element = 'Td')[1]."values",
                                           '^\\s+|\\s+$', '', 'g'), '\\s+')[i] AS td,
         string_split_regex(regexp_replace(list_filter(forecasts, lambda x: x.element = 'PPPP')[1]."values",
                                           '^\\s+|\\s+$', '', 'g'), '\\s+')[i] AS pppp,
         string_split_regex(regexp_replace(list_filter(forecasts, lambda x: x.element = 'FF')[1]."values",
                                           '^\\s+|\\s+$', '', 'g'), '\\s+')[i] AS ff,
         string_split_regex(regexp_replace(list_filter(forecasts, lambda x: x.element = 'Neff')[1]."values",
                                           '^\\s+|\\s+$', '', 'g'), '\\s+')[i] AS neff,
         string_split_regex(regexp_replace(list_filter(forecasts, lambda x: x.element = 'Rad1h')[1]."values",
                                           '^\\s+|\\s+$', '', 'g'), '\\s+')[i] AS rad1h,
         string_split_regex(regexp_replace(list_filter(forecasts, lambda x: x.element = 'RRad1')[1]."values",
                                           '^\\s+|\\s+$', '', 'g'), '\\s+')[i] AS rrad1
  FROM picked)
SELECT station, issue_time, period_end,
       CASE WHEN ttt = '-' THEN NULL ELSE try_cast(ttt AS DOUBLE) END AS temp_air,
       CASE WHEN td = '-' THEN NULL ELSE try_cast(td AS DOUBLE) END AS temp_dew,
       CASE WHEN pppp = '-' THEN NULL ELSE try_cast(pppp AS DOUBLE) END AS pressure,
       CASE WHEN ff = '-' THEN NULL ELSE try_cast(ff AS DOUBLE) END AS wind_speed,
       CASE WHEN neff = '-' THEN NULL ELSE try_cast(neff AS DOUBLE) END AS clouds,
       CASE WHEN rad1h = '-' THEN NULL ELSE try_cast(rad1h AS DOUBLE) * 0.2777778 END AS ghi,
       CASE WHEN rrad1 = '-' THEN NULL ELSE try_cast(rrad1 AS DOUBLE) / 100.0 END AS kt
FROM tok
"""

NEWEST_ISSUE_SQL = "WITH w AS (" + MOSMIX_WEATHER_INGEST_SQL + """)
SELECT * FROM w WHERE issue_time = (SELECT max(issue_time) FROM w AS x WHERE x.station = w.station)
"""

LAST_ISSUE_TIME_SQL = "WITH w AS (" + MOSMIX_WEATHER_INGEST_SQL + """)
SELECT s.station, coalesce(max(w.issue_time), TIMESTAMPTZ '1990-01-01 00:00:00+00') AS last_issue
FROM (SELECT DISTINCT station_id AS station FROM pv_sites WHERE station_id IS NOT NULL) s
LEFT JOIN w ON w.station = s.station
GROUP BY s.station
"""

MOSMIX_PARSE_SQL = """
WITH f AS (
  SELECT *, lower(file_name) AS lname, try_cast(issue_time AS TIMESTAMPTZ) AS it FROM mosmix_forecasts),
ok AS (
  SELECT * FROM f
  WHERE (lname LIKE '%.kml' OR lname LIKE '%.xml' OR lname LIKE '%.kml.gz' OR lname LIKE '%.xml.gz'
         OR ((lname LIKE '%.kmz' OR lname LIKE '%.zip') AND coalesce(archive_members = 1, false)))
    AND list_bool_and(list_transform(forecasts, lambda x: len(string_split_regex(
          regexp_replace(x."values", '^\\s+|\\s+$', '', 'g'), '\\s+')) = len(time_steps)))),
first AS (
  SELECT *, row_number() OVER (PARTITION BY station, it ORDER BY fetched_at, file_name) AS rn FROM ok),
b AS (SELECT station, it, time_steps, forecasts FROM first WHERE rn = 1),
steps AS (SELECT station, it, time_steps, forecasts, unnest(range(1, len(time_steps) + 1)) AS i FROM b),
kept_steps AS (SELECT * FROM steps WHERE list_position(time_steps, time_steps[i]) = i),
elems AS (SELECT station, it, time_steps, forecasts, i, unnest(range(1, len(forecasts) + 1)) AS j FROM kept_steps),
kept AS (
  SELECT station, it AS issue_time, try_cast(time_steps[i] AS TIMESTAMPTZ) AS period_end,
         forecasts[j].element AS element,
         string_split_regex(regexp_replace(forecasts[j]."values", '^\\s+|\\s+$', '', 'g'), '\\s+')[i] AS tok
  FROM elems
  WHERE list_position(list_transform(forecasts, lambda x: x.element), forecasts[j].element) = j)
SELECT station, issue_time, period_end, element,
       CASE WHEN tok = '-' THEN NULL ELSE try_cast(tok AS DOUBLE) END AS value
FROM kept
"""

# First JSON feed as plain SQL: hourly items of bodies with a numeric
# current.dt and an hourly list; a field counts only when its JSON value is
# a number; an hour listed twice keeps its later item.
OWM_PARSE_SQL = """
WITH p AS (
  SELECT DISTINCT payload_id, site_id, body FROM weather_payloads WHERE provider = 'owm' AND json_valid(body)),
j AS (SELECT payload_id, site_id, CAST(body AS JSON) AS b FROM p),
h AS (
  SELECT payload_id, site_id, b,
         CASE WHEN json_type(b, '$.current.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(b, '$.current.dt') AS DOUBLE) END AS issue_s,
         unnest(range(0, CAST(json_array_length(b, '$.hourly') AS BIGINT))) AS k
  FROM j WHERE json_type(b, '$.hourly') = 'ARRAY'),
items AS (
  SELECT payload_id, site_id, issue_s, k, json_extract(b, '$.hourly[' || k || ']') AS x
  FROM h WHERE issue_s IS NOT NULL),
vals AS (
  SELECT payload_id, site_id, issue_s, k,
         CASE WHEN json_type(x, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(x, '$.dt') AS DOUBLE) END AS dt,
         CASE WHEN json_type(x, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(x, '$.temp') AS DOUBLE) END AS temp,
         CASE WHEN json_type(x, '$.dew_point') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(x, '$.dew_point') AS DOUBLE) END AS dew_point,
         CASE WHEN json_type(x, '$.pressure') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(x, '$.pressure') AS DOUBLE) END AS pressure,
         CASE WHEN json_type(x, '$.wind_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(x, '$.wind_speed') AS DOUBLE) END AS wind_speed,
         CASE WHEN json_type(x, '$.clouds') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(x, '$.clouds') AS DOUBLE) END AS clouds
  FROM items),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payload_id, dt ORDER BY k DESC) AS rn FROM vals WHERE dt IS NOT NULL)
SELECT payload_id, site_id, to_timestamp(issue_s) AS issue_time, to_timestamp(dt) AS period_end,
       temp, dew_point, pressure, wind_speed, clouds
FROM ranked WHERE rn = 1
"""

OWM_NORMALIZE_SQL = "WITH o AS (" + OWM_PARSE_SQL + """)
SELECT payload_id, site_id, issue_time, period_end, temp AS temp_air, dew_point AS temp_dew,
       pressure * 100.0 AS pressure, wind_speed, clouds, CAST(NULL AS DOUBLE) AS ghi
FROM o
"""

# The throttle as plain SQL: a recursive chain from each entity's first
# issue to the next issue more than the limit of rounded minutes later.
ISSUE_THROTTLE_SQL = """
WITH RECURSIVE iss AS (
  SELECT DISTINCT CAST(site_id AS VARCHAR) AS entity, fetched_at AS t, 58 AS lim FROM weather_payloads
  UNION
  SELECT DISTINCT zone AS entity, fetched_at AS t, 13 AS lim FROM grid_reports),
chain(entity, t, lim) AS (
  SELECT entity, min(t), any_value(lim) FROM iss GROUP BY entity
  UNION ALL
  SELECT c.entity,
         (SELECT min(i.t) FROM iss i WHERE i.entity = c.entity
            AND round_even((epoch_us(i.t) - epoch_us(c.t)) / 60000000.0, 0) > c.lim),
         c.lim
  FROM chain c WHERE c.t IS NOT NULL)
SELECT i.entity, i.t AS issue_time, k.t IS NOT NULL AS kept
FROM iss i LEFT JOIN (SELECT DISTINCT entity, t FROM chain WHERE t IS NOT NULL) k
  ON k.entity = i.entity AND k.t = i.t
"""

OWM_WEATHER_INGEST_SQL = "WITH RECURSIVE o AS (" + OWM_NORMALIZE_SQL + """),
fetched AS (
  SELECT o.*, e.fetched_at FROM o
  JOIN (SELECT DISTINCT payload_id, fetched_at FROM weather_payloads) e ON e.payload_id = o.payload_id),
firsts AS (
  SELECT site_id, issue_time, min_by(payload_id, (fetched_at, payload_id)) AS payload_id
  FROM fetched GROUP BY site_id, issue_time),
chain(site_id, t) AS (
  SELECT site_id, min(issue_time) FROM firsts GROUP BY site_id
  UNION ALL
  SELECT c.site_id,
         (SELECT min(f.issue_time) FROM firsts f WHERE f.site_id = c.site_id
            AND round_even((epoch_us(f.issue_time) - epoch_us(c.t)) / 60000000.0, 0) > 58)
  FROM chain c WHERE c.t IS NOT NULL),
kept AS (
  SELECT f.site_id, f.issue_time, f.payload_id FROM firsts f
  JOIN (SELECT DISTINCT site_id, t FROM chain WHERE t IS NOT NULL) c ON c.site_id = f.site_id AND c.t = f.issue_time)
SELECT o.site_id, o.issue_time, o.period_end, o.temp_air, o.temp_dew, o.pressure, o.wind_speed, o.clouds, o.ghi
FROM o JOIN kept k ON k.payload_id = o.payload_id AND k.site_id = o.site_id AND k.issue_time = o.issue_time
"""

FORECAST_CSV_EXPORT_SQL = "WITH w AS (" + OWM_WEATHER_INGEST_SQL + """)
SELECT site_id, strftime(timezone('UTC', issue_time), '%Y-%m-%d_%H-%M') AS issue_label, count(*) AS "rows"
FROM w GROUP BY site_id, issue_label
"""

# Second JSON feed as plain SQL: days[].hours[] in document order, forecast
# hours only, issue from the first kept hour, an epoch listed twice keeps
# its later item.
VISUALCROSSING_HOURS_SQL = """
WITH p AS (
  SELECT DISTINCT payload_id, site_id, body FROM weather_payloads
  WHERE provider = 'visualcrossing' AND json_valid(body)),
j AS (SELECT payload_id, site_id, CAST(body AS JSON) AS b FROM p WHERE json_type(CAST(body AS JSON), '$.days') = 'ARRAY'),
d AS (SELECT payload_id, site_id, b, unnest(range(0, CAST(json_array_length(b, '$.days') AS BIGINT))) AS di FROM j),
dd AS (SELECT payload_id, site_id, di, json_extract(b, '$.days[' || di || '].hours') AS hs FROM d),
h AS (
  SELECT payload_id, site_id, di, hs,
         unnest(range(0, CASE WHEN json_type(hs) = 'ARRAY' THEN CAST(json_array_length(hs) AS BIGINT) ELSE 0 END)) AS hi
  FROM dd),
items AS (SELECT payload_id, site_id, di, hi, json_extract(hs, '$[' || hi || ']') AS x FROM h),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY di, hi) AS pos FROM items
  WHERE json_type(x, '$.source') = 'VARCHAR' AND json_extract_string(x, '$.source') = 'fcst'),
epochs AS (
  SELECT *, CASE WHEN json_type(x, '$.datetimeEpoch') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CAST(json_extract(x, '$.datetimeEpoch') AS DOUBLE) END AS epoch
  FROM kept),
issued AS (
  SELECT e.*, f.epoch - 1800 AS issue_s FROM epochs e JOIN epochs f ON f.payload_id = e.payload_id AND f.pos = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payload_id, epoch ORDER BY pos DESC) AS rn FROM issued
  WHERE epoch IS NOT NULL AND issue_s IS NOT NULL)
SELECT payload_id, site_id, to_timestamp(issue_s) AS issue_time, to_timestamp(epoch + 1800) AS period_end, x
FROM ranked WHERE rn = 1
"""


def _vc_number(field: str) -> str:
    return (f"CASE WHEN json_type(x, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract(x, '$.{field}') AS DOUBLE) END")


VISUALCROSSING_PARSE_SQL = "WITH v AS (" + VISUALCROSSING_HOURS_SQL + """)
SELECT payload_id, site_id, issue_time, period_end, """ + ", ".join(
    f"{_vc_number(f)} AS {f}" for f in ["temp", "dew", "pressure", "windspeed", "cloudcover", "solarradiation"]) + """
FROM v
"""

VISUALCROSSING_NORMALIZE_SQL = "WITH v AS (" + VISUALCROSSING_PARSE_SQL + """)
SELECT payload_id, site_id, issue_time, period_end, temp + 273.15 AS temp_air, dew + 273.15 AS temp_dew,
       pressure * 100.0 AS pressure, windspeed / 3.6 AS wind_speed, cloudcover AS clouds, solarradiation AS ghi
FROM v
"""

NUMERIC_EXTRAS_SQL = "WITH v AS (" + VISUALCROSSING_HOURS_SQL + """),
k AS (SELECT payload_id, period_end, x, unnest(json_keys(x)) AS field FROM v)
SELECT payload_id, period_end, field, CAST(x -> field AS DOUBLE) AS value
FROM k
WHERE field NOT IN ('datetimeEpoch', 'temp', 'dew', 'pressure', 'windspeed', 'cloudcover', 'solarradiation')
  AND json_type(x -> field) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
"""

VISUALCROSSING_WEATHER_INGEST_SQL = OWM_WEATHER_INGEST_SQL.replace(OWM_NORMALIZE_SQL, VISUALCROSSING_NORMALIZE_SQL)

CURRENT_VIEW_UPSERT_SQL = ("WITH m AS (" + MOSMIX_WEATHER_INGEST_SQL + "), o AS (" + OWM_WEATHER_INGEST_SQL
                           + "), v AS (" + VISUALCROSSING_WEATHER_INGEST_SQL + """),
u AS (
  SELECT 'mosmix' AS source, station AS entity, issue_time, period_end, temp_air, temp_dew, pressure, wind_speed,
         clouds, ghi, kt FROM m
  UNION ALL
  SELECT 'owm', CAST(site_id AS VARCHAR), issue_time, period_end, temp_air, temp_dew, pressure, wind_speed, clouds,
         ghi, CAST(NULL AS DOUBLE) FROM o
  UNION ALL
  SELECT 'visualcrossing', CAST(site_id AS VARCHAR), issue_time, period_end, temp_air, temp_dew, pressure,
         wind_speed, clouds, ghi, CAST(NULL AS DOUBLE) FROM v),
l AS (UNPIVOT u ON temp_air, temp_dew, pressure, wind_speed, clouds, ghi, kt INTO NAME field VALUE value),
r AS (SELECT *, row_number() OVER (PARTITION BY source, entity, period_end, field ORDER BY issue_time DESC) AS rn
      FROM l WHERE value IS NOT NULL)
SELECT source, entity, period_end, field, value, issue_time FROM r WHERE rn = 1
""")

MODEL_SELECTION_SQL = ("WITH m AS (" + MOSMIX_WEATHER_INGEST_SQL + "), o AS (" + OWM_WEATHER_INGEST_SQL + """)
SELECT 'mosmix' AS source, station AS entity, issue_time, 'disc' AS model FROM m
GROUP BY station, issue_time HAVING count(ghi) > 0
UNION ALL
SELECT 'owm', CAST(site_id AS VARCHAR), issue_time, 'clearsky_scaling' FROM o
GROUP BY site_id, issue_time HAVING count(clouds) > 0
""")

SCHEMA_CONFORM_SQL = "WITH w AS (" + MOSMIX_WEATHER_INGEST_SQL + """)
SELECT station, issue_time, period_end, temp_air, temp_dew, pressure, wind_speed, clouds, ghi FROM w
"""
