"""Uploaded shipment CSV lines: column names resolved by alias, values parsed strictly.

Numbers parse when, after trimming white space, they are a plain decimal with an optional sign,
fraction and exponent; thousands separators, NaN, infinities, words and empty text do not parse.
Dates parse from 'YYYY-MM-DD', optionally followed by ' HH:MM:SS' (the time is dropped), when
the calendar date exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.text import strip_ws

# Output column -> accepted source names, matched ignoring case; the first present alias wins.
FEED_ALIASES = {
    "origin_warehouse": ("Origin_Warehouse",),
    "destination": ("Destination",),
    "carrier": ("Carrier",),
    "shipment_date": ("Shipment_Date",),
    "delivery_date": ("Delivery_Date",),
    "weight_kg": ("Weight_kg",),
    "cost": ("Shipment_Cost", "Cost"),
    "status": ("Status",),
    "distance_miles": ("Distance_miles",),
    "transit_days": ("Transit_Days",),
}

REQUIRED = ("origin_warehouse", "carrier", "weight_kg", "cost", "status", "transit_days")
NUMERIC = ("weight_kg", "cost", "distance_miles", "transit_days")
DATES = ("shipment_date", "delivery_date")
TEXT = ("origin_warehouse", "destination", "carrier", "status")
TYPED = ("shipment_date", "delivery_date", "weight_kg", "cost", "distance_miles", "transit_days")

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


class FeedSchemaError(ValueError):
    """The feed lacks a required column or holds no lines."""


def resolve_columns(columns: list[str]) -> dict[str, str | None]:
    """Map each output column to the source column that carries it (or None)."""
    by_lower = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    found = {}
    for out, aliases in FEED_ALIASES.items():
        exact = next((a for a in aliases if a in columns), None)
        found[out] = exact or next((by_lower[a.lower()] for a in aliases if a.lower() in by_lower), None)
    missing = [c for c in REQUIRED if found[c] is None]
    if missing:
        raise FeedSchemaError(f"missing required columns {missing}; available: {sorted(columns)}")
    return found


def parse_number(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def parse_date(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s.rlike(_DATE), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def source_columns(feed: DataFrame) -> DataFrame:
    """Feed lines with the source text under the output names (NULL for absent optional columns)."""
    found = resolve_columns(feed.columns)
    cols = [F.col("source_file"), F.col("line_no")]
    for out in FEED_ALIASES:
        src = found[out]
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).cast("string").alias(out))
    return feed.select(*cols)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed shipment rows, one per feed line, with ``bad_fields`` counting values that failed."""
    src = source_columns(feed)
    parsed = {c: parse_number(F.col(c)) for c in NUMERIC} | {c: parse_date(F.col(c)) for c in DATES}
    failed = [F.when(F.col(c).isNotNull() & parsed[c].isNull(), 1).otherwise(0) for c in TYPED]
    bad = failed[0]
    for f in failed[1:]:
        bad = bad + f
    return src.select(
        "source_file", "line_no", "origin_warehouse", "destination", "carrier",
        parsed["shipment_date"].alias("shipment_date"), parsed["delivery_date"].alias("delivery_date"),
        parsed["weight_kg"].alias("weight_kg"), parsed["cost"].alias("cost"), "status",
        parsed["distance_miles"].alias("distance_miles"), parsed["transit_days"].alias("transit_days"),
        bad.cast("int").alias("bad_fields"))


def ingest_shipment_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed; fails on a missing required column or on an empty feed."""
    typed = parse_feed(feed)
    if feed.isEmpty():
        raise FeedSchemaError("the shipment feed holds no lines")
    return typed


def write_typed_feed(typed: DataFrame, path: str) -> None:
    """Write the typed shipment table as Parquet."""
    typed.write.mode("overwrite").parquet(path)


def failures_by_column(feed: DataFrame) -> DataFrame:
    """How many non-NULL values of each typed column failed to parse, columns without failures included."""
    src = source_columns(feed)
    parsed = {c: parse_number(F.col(c)) for c in NUMERIC} | {c: parse_date(F.col(c)) for c in DATES}
    counts = src.agg(*[F.count_if(F.col(c).isNotNull() & parsed[c].isNull()).alias(c) for c in TYPED])
    return counts.unpivot([], list(TYPED), "column_name", "failures")


def parse_failures(feed: DataFrame) -> DataFrame:
    """Per file and typed column: lines whose non-NULL source value failed to parse."""
    src = source_columns(feed)
    parsed = {c: parse_number(F.col(c)) for c in NUMERIC} | {c: parse_date(F.col(c)) for c in DATES}
    lines = src.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"),
                 (F.col(c).isNotNull() & parsed[c].isNull()).alias("failed"))
        for c in TYPED])).alias("p")
    fails = (src.select("source_file", pairs).select("source_file", "p.*").where("failed")
             .groupBy("source_file", "column_name")
             .agg(F.count(F.lit(1)).alias("failures"), F.min("raw").alias("example")))
    return fails.join(lines, "source_file").select("source_file", "column_name", "failures", "lines", "example")


#: Most columns that an upload can have.
MAX_CSV_COLUMNS = 40


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lines of headed CSV uploads as text: ``source_file``, ``line_no`` and a column per known name.

    Every file is read by its own header, so files can order their columns differently; names match
    whatever their case and outer white space. Text stays as it is, with quoted commas and line breaks, and
    empty text is NULL. ``line_no`` is taken from the file, or counts its lines from 1 if it has none.
    Uploads stored in folders ``source_file=<name>`` go by that name, others by their file name. Quoted line
    breaks can't be found from the middle of a file, so a file is read by one task.

    Raises ``FeedSchemaError`` when a file lacks a required column or no file has lines.
    """
    cells = [f"_c{i}" for i in range(MAX_CSV_COLUMNS)]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in [*cells, "source_file"]))
           .options(header=False, multiLine=True, quote='"', escape='"', nullValue="", emptyValue="",
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    lines = raw.select(F.coalesce("source_file", F.col("_metadata.file_name")).alias("source_file"),
                       F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("position"),
                       F.array(*cells).alias("cells"))
    headers = lines.groupBy("file").agg(F.min_by("cells", "position").alias("header"), F.min("position").alias("start"))
    headers = headers.withColumn("header", F.transform("header", lambda name: F.lower(strip_ws(name))))

    def named(*names: str) -> Column:
        """The cell under the first of these names that the file has."""
        places = [F.array_position("header", name.lower()) for name in names]
        return F.get("cells", F.coalesce(*[F.when(place > 0, place) for place in places], F.lit(0)).cast("int") - 1)

    known = F.array(*[F.arrays_overlap("header", F.array(*[F.lit(a.lower()) for a in FEED_ALIASES[c]])) for c in REQUIRED])
    unusable = headers.where(~F.forall(known, lambda found: F.coalesce(found, F.lit(False)))).first()
    if unusable:
        raise FeedSchemaError(f"{unusable['file']} lacks required columns; it has {[c for c in unusable['header'] if c]}")
    feed = lines.join(headers, "file").where("position > start").select(
        "source_file", F.coalesce(named("line_no").cast("bigint"), F.col("position") - F.col("start")).alias("line_no"),
        *[named(*aliases).alias(aliases[0]) for aliases in FEED_ALIASES.values()])
    if feed.isEmpty():
        raise FeedSchemaError("no upload holds any lines")
    return feed


def without_reuploads(feed: DataFrame) -> DataFrame:
    """The lines whose texts no file with a smaller name has. Equal lines within a file all stay."""
    texts = F.array(*[F.coalesce(F.col(aliases[0]), F.lit("")) for aliases in FEED_ALIASES.values()])
    lines = feed.withColumn("texts", F.sha2(F.to_json(texts), 256))
    first = lines.groupBy("texts").agg(F.min("source_file").alias("first_file"))
    return lines.join(first, "texts").where("source_file = first_file").drop("texts", "first_file")


def load_csv_uploads(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Loads the CSV uploads under ``path`` into one typed table, written to ``out``, and returns it."""
    write_typed_feed(parse_feed(without_reuploads(read_feed_csv(spark, path))).drop("bad_fields"), out)
    return spark.read.parquet(out)


_SQL_NUM = "CASE WHEN regexp_full_match(trim({c}, ' \t\n\r'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}, ' \t\n\r') AS DOUBLE) END"
_SQL_DATE = "CASE WHEN regexp_full_match(trim({c}, ' \t\n\r'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') THEN TRY_CAST(substr(trim({c}, ' \t\n\r'), 1, 10) AS DATE) END"


def _sql_parsed(out: str, src: str) -> str:
    return (_SQL_NUM if out in NUMERIC else _SQL_DATE).format(c=src)


_FEED_SOURCES = {"shipment_date": "Shipment_Date", "delivery_date": "Delivery_Date", "weight_kg": "Weight_kg",
                 "cost": "Shipment_Cost", "distance_miles": "Distance_miles", "transit_days": "Transit_Days"}

INGEST_SHIPMENT_FEED_SQL = f"""
SELECT source_file, line_no, Origin_Warehouse AS origin_warehouse, Destination AS destination, Carrier AS carrier,
       {_sql_parsed('shipment_date', 'Shipment_Date')} AS shipment_date,
       {_sql_parsed('delivery_date', 'Delivery_Date')} AS delivery_date,
       {_sql_parsed('weight_kg', 'Weight_kg')} AS weight_kg,
       {_sql_parsed('cost', 'Shipment_Cost')} AS cost, Status AS status,
       {_sql_parsed('distance_miles', 'Distance_miles')} AS distance_miles,
       {_sql_parsed('transit_days', 'Transit_Days')} AS transit_days,
       ({' + '.join(f"CASE WHEN {s} IS NOT NULL AND ({_sql_parsed(o, s)}) IS NULL THEN 1 ELSE 0 END" for o, s in _FEED_SOURCES.items())})::INT AS bad_fields
FROM shipment_feed
"""

FEED_PARSE_FAILURES_SQL = f"""
WITH f AS (
  {' UNION ALL '.join(f"SELECT source_file, '{o}' AS column_name, {s} AS raw FROM shipment_feed WHERE {s} IS NOT NULL AND ({_sql_parsed(o, s)}) IS NULL" for o, s in _FEED_SOURCES.items())}
), lines AS (SELECT source_file, count(*) AS lines FROM shipment_feed GROUP BY 1)
SELECT f.source_file, f.column_name, count(*) AS failures, any_value(l.lines) AS lines, min(f.raw) AS example
FROM f JOIN lines l USING (source_file) GROUP BY 1, 2
"""

_FEED_TEXTS = [aliases[0] for aliases in FEED_ALIASES.values()]

LOAD_CSV_UPLOADS_SQL = f"""
WITH firsts AS (
  SELECT source_file, line_no,
         min(source_file) OVER (PARTITION BY {', '.join(f"coalesce({c}, '')" for c in _FEED_TEXTS)}) AS first_file
  FROM shipment_feed
)
SELECT t.* EXCLUDE (bad_fields) REPLACE ({', '.join(f"nullif({c}, '') AS {c}" for c in TEXT)})
FROM ({INGEST_SHIPMENT_FEED_SQL}) t JOIN firsts USING (source_file, line_no)
WHERE source_file = first_file
"""
