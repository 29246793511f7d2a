"""Label cleaning: white space, missing labels, city lookup keys and route labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast import config

# Java's \s covers space, tab, line breaks, vertical tab and form feed; trim() only removes spaces.
_EDGE_SPACE = r"^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def label_or_unknown(c: Column | str) -> Column:
    """NULL reads as the unknown label; the stored value is kept otherwise."""
    return F.coalesce(col_of(c), F.lit(config.UNKNOWN))


def clean_label(c: Column | str) -> Column:
    """Trimmed label with NULL or blank read as the unknown label; case is kept."""
    s = strip_ws(c)
    return F.when(s.isNull() | (s == ""), F.lit(config.UNKNOWN)).otherwise(s)


def city_key(c: Column | str, new_york_alias: bool = True) -> Column:
    """Lookup key of a city label: text before the first comma, trimmed, lower-cased.

    'New York City' reads as 'new york' so that it finds the gazetteer's New York entry.
    Accents are kept.
    """
    key = F.lower(strip_ws(F.substring_index(col_of(c), ",", 1)))
    if new_york_alias:
        key = F.when(key == "new york city", F.lit("new york")).otherwise(key)
    return key


def gazetteer_key(c: Column | str) -> Column:
    """Key of a gazetteer line: the whole label trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def model_route(origin: Column | str, destination: Column | str) -> Column:
    """Model route key such as 'Warehouse_CHI→Houston', values as stored."""
    return F.concat(col_of(origin), F.lit(config.MODEL_ROUTE_ARROW), col_of(destination))


def display_route(origin: Column | str, destination: Column | str) -> Column:
    """Display route such as 'CHI → Houston': origin after its first underscore, destination as stored."""
    o = label_or_unknown(origin)
    d = label_or_unknown(destination)
    short = F.when(F.instr(o, "_") > 0, F.substr(o, F.instr(o, "_") + 1)).otherwise(o)
    return F.concat(short, F.lit(config.DISPLAY_ROUTE_ARROW), d)
