"""Station weather bulletins (MOSMIX-style) landed as one row per station block.

A landed row carries the file it came from, the bulletin issue time, the
list of hourly time steps and, per weather element, one whitespace-separated
token per time step.  The functions here

* screen files by name and archive member count,
* validate token counts per block,
* keep one block per (station, issue) whatever the number of deliveries,
* and turn blocks into long rows (one per element) or canonical wide weather.

All of it stays in built-in expressions: tokens are split with ``split`` and
picked by position, so exploding a block is a generator in the scan stage and
needs no shuffle; only the issue de-duplication shuffles whole blocks once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bulletin element -> canonical weather column and the factor applied to it.
# Rad1h is kJ/m2 per hour (-> W/m2), RRad1 a percentage (-> fraction).
ELEMENT_MAP = [
    ("TTT", "temp_air", 1.0),
    ("Td", "temp_dew", 1.0),
    ("PPPP", "pressure", 1.0),
    ("FF", "wind_speed", 1.0),
    ("Neff", "clouds", 1.0),
    ("Rad1h", "ghi", 0.2777778),
    ("RRad1", "kt", 0.01),
]

WEATHER_COLUMNS = ["temp_air", "temp_dew", "pressure", "wind_speed", "clouds", "ghi", "kt"]

PLAIN_SUFFIXES = (".kml", ".xml", ".kml.gz", ".xml.gz")
ARCHIVE_SUFFIXES = (".kmz", ".zip")


def _ends_with_any(name: Column, suffixes) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def rejection_reason(file_name: Column, archive_members: Column) -> Column:
    """NULL for a readable file, else 'extension' or 'members'."""
    lower = F.lower(file_name)
    return (F.when(_ends_with_any(lower, PLAIN_SUFFIXES), F.lit(None).cast("string"))
            .when(_ends_with_any(lower, ARCHIVE_SUFFIXES),
                  F.when(F.coalesce(archive_members == 1, F.lit(False)), F.lit(None).cast("string"))
                  .otherwise(F.lit("members")))
            .otherwise(F.lit("extension")))


def screen_bulletin_files(landed: DataFrame) -> DataFrame:
    """One row per distinct landed file: accepted, or the reason it is not."""
    return (landed.select("file_name", "fetched_at", "archive_members").dropDuplicates(["file_name", "fetched_at"])
            .select("file_name", "fetched_at",
                    rejection_reason(F.col("file_name"), F.col("archive_members")).alias("reason"))
            .select("file_name", "fetched_at", F.col("reason").isNull().alias("accepted"), "reason"))


def iso_utc(c: Column) -> Column:
    """Parse ISO-8601 text with a zone designator into a timestamp."""
    return c.try_cast("timestamp")


def _tokens(values: Column) -> Column:
    trimmed = F.regexp_replace(values, r"^\s+|\s+$", "")
    return F.split(trimmed, r"\s+")


def token_value(tok: Column) -> Column:
    """A lone '-' is missing; other tokens are decimal numbers (negatives too)."""
    return F.when(tok == "-", F.lit(None).cast("double")).otherwise(tok.try_cast("double"))


def tokenised_blocks(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed rows with parsed issue time, token arrays, validity flags and the columns to ``keep``."""
    return landed.select(
        "file_name", "fetched_at", "archive_members", "station", "time_steps", *keep,
        iso_utc(F.col("issue_time")).alias("issue_time"),
        F.col("issue_time").alias("issue_text"),
        F.transform("forecasts", lambda f: F.struct(f["element"].alias("element"),
                                                    _tokens(f["values"]).alias("tokens"))).alias("elements"),
        rejection_reason(F.col("file_name"), F.col("archive_members")).alias("reason"),
    ).withColumn(
        "counts_ok",
        F.forall("elements", lambda e: F.size(e["tokens"]) == F.size(F.col("time_steps"))))


def rejected_blocks(landed: DataFrame) -> DataFrame:
    """(file_name, fetched_at, station, reason) of files that may not be read, and of stations with a wrong number of values.

    A file's rows have an empty station and repeat.
    """
    reason = F.coalesce("reason", F.when(~F.col("counts_ok"), "tokens"))
    station = F.when(F.col("reason").isNull(), F.col("station")).otherwise(F.lit(""))
    return tokenised_blocks(landed).select("file_name", "fetched_at", station.alias("station"), reason.alias(
        "reason")).filter("reason is not null")


def accepted_blocks(landed: DataFrame) -> DataFrame:
    """Blocks from readable files whose every element has one token per step."""
    return tokenised_blocks(landed).filter(F.col("reason").isNull() & F.col("counts_ok"))


def first_delivery(blocks: DataFrame, keys=("station", "issue_time"), order=("fetched_at", "file_name")) -> DataFrame:
    """One block per (station, issue): the first in ``order`` wins.

    A grouped ``min_by`` with map-side partial aggregation: repeated
    deliveries collapse before the shuffle.
    """
    payload = [c for c in blocks.columns if c not in keys]
    return (blocks.groupBy(*keys)
            .agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_b"))
            .select(*keys, "_b.*"))


def _element_tokens(element: str) -> Column:
    return F.try_element_at(F.filter("elements", lambda e: e["element"] == F.lit(element)), F.lit(1))["tokens"]


def _first_occurrence(step: Column, pos: Column) -> Column:
    """True for the first listing of a time step within its block."""
    return F.array_position(F.col("time_steps"), step) == pos + F.lit(1)


def blocks_to_weather(blocks: DataFrame, keep=("station",)) -> DataFrame:
    """Canonical wide weather: one row per block time step (no shuffle).

    A time step listed twice in one block keeps its first listing, and an
    element listed twice keeps its first vector, so the key stays unique
    without another shuffle.
    """
    with_tokens = blocks.select(*keep, "issue_time", "time_steps",
                                *[_element_tokens(el).alias(f"_tok_{col}") for el, col, _ in ELEMENT_MAP])
    exploded = with_tokens.select(*keep, "issue_time", "time_steps", *[f"_tok_{c}" for _, c, _ in ELEMENT_MAP],
                                  F.posexplode("time_steps").alias("_pos", "_step"))
    exploded = exploded.filter(_first_occurrence(F.col("_step"), F.col("_pos")))
    cols = [*keep, "issue_time", iso_utc(F.col("_step")).alias("period_end")]
    for _, col, factor in ELEMENT_MAP:
        v = token_value(F.try_element_at(F.col(f"_tok_{col}"), F.col("_pos") + 1))
        cols.append((v * F.lit(factor) if factor != 1.0 else v).alias(col))
    return exploded.select(*cols)


def parse_mosmix(landed: DataFrame) -> DataFrame:
    """Long rows (station, issue_time, period_end, element, value) of readable blocks.

    The only shuffle is the per-issue de-duplication of whole blocks; steps
    and elements listed twice inside one block keep their first listing.
    """
    return block_values(first_delivery(accepted_blocks(landed)))


def block_values(blocks: DataFrame) -> DataFrame:
    """Long rows (station, issue_time, period_end, element, value) of accepted blocks."""
    blocks = blocks.withColumn(
        "elements", F.filter("elements", lambda e, i: F.array_position(
            F.transform("elements", lambda x: x["element"]), e["element"]) == i + F.lit(1)))
    steps = blocks.select("station", "issue_time", "elements", "time_steps",
                          F.posexplode("time_steps").alias("_pos", "_step"))
    steps = steps.filter(_first_occurrence(F.col("_step"), F.col("_pos")))
    return (steps.select("station", "issue_time", iso_utc(F.col("_step")).alias("period_end"), "_pos",
                         F.explode("elements").alias("_e"))
            .select("station", "issue_time", "period_end", F.col("_e.element").alias("element"),
                    token_value(F.try_element_at(F.col("_e.tokens"), F.col("_pos") + 1)).alias("value")))


def normalize_mosmix(parsed: DataFrame) -> DataFrame:
    """Long element rows -> canonical weather columns and units (a pivot)."""
    elements = [el for el, _, _ in ELEMENT_MAP]
    wide = (parsed.filter(F.col("element").isin(elements))
            .groupBy("station", "issue_time", "period_end").pivot("element", elements).agg(F.first("value")))
    return wide.select("station", "issue_time", "period_end",
                       *[(F.col(el) * F.lit(f) if f != 1.0 else F.col(el)).cast("double").alias(col)
                         for el, col, f in ELEMENT_MAP])


def mosmix_weather(landed: DataFrame) -> DataFrame:
    """Canonical hourly weather of every readable bulletin block, each issue once."""
    return blocks_to_weather(first_delivery(accepted_blocks(landed)))


def extract_stations(landed: DataFrame, sites: DataFrame) -> DataFrame:
    """Per wanted station and bulletin issue: whether some block carries it.

    Wanted stations are the distinct non-null station ids of the sites; the
    issue list is the distinct issue times of the landed blocks.  Both lists
    are small (stations x issues), the carried pairs come from one grouped
    projection of the blocks.
    """
    wanted = sites.select(F.col("station_id").alias("station")).filter(F.col("station").isNotNull()).distinct()
    # The issue calendar holds one entry per bulletin issue (four a day), so
    # it grows with time, not with stations or sites: it is gathered into a
    # single array value and attached to every wanted station.
    calendar = landed.agg(F.array_sort(F.collect_set(iso_utc(F.col("issue_time")))).alias("_issues"))
    carried = (landed.select("station", iso_utc(F.col("issue_time")).alias("issue_time"))
               .join(wanted, "station", "left_semi").distinct().withColumn("found", F.lit(True)))
    grid = (wanted.join(calendar, how="inner")
            .select("station", F.explode("_issues").alias("issue_time")))
    return (grid.join(carried, ["station", "issue_time"], "left")
            .select("station", "issue_time", F.coalesce(F.col("found"), F.lit(False)).alias("found")))
