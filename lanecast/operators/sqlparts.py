"""DuckDB text of the shared column rules, for the DuckDB check SQL kept beside each operator."""

from __future__ import annotations


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def sql_clean_label(x: str) -> str:
    s = sql_strip(x)
    return f"(CASE WHEN {x} IS NULL OR {s} = '' THEN 'Unknown' ELSE {s} END)"


def sql_city_key(x: str, new_york_alias: bool = True) -> str:
    k = f"lower({sql_strip(f'split_part({x}, {chr(39)},{chr(39)}, 1)')})"
    if new_york_alias:
        return f"(CASE WHEN {k} = 'new york city' THEN 'new york' ELSE {k} END)"
    return k


def sql_display_route(o: str, d: str) -> str:
    oo = f"coalesce({o}, 'Unknown')"
    dd = f"coalesce({d}, 'Unknown')"
    short = f"(CASE WHEN strpos({oo}, '_') > 0 THEN substr({oo}, strpos({oo}, '_') + 1) ELSE {oo} END)"
    return f"({short} || ' → ' || {dd})"


def sql_round_even(x: str, digits: int) -> str:
    scale = float(10 ** digits)
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


# Gazetteer as a DuckDB CTE body: per trimmed, lower-cased key the greatest line with coordinates.
GAZETTEER_SQL = f"""
SELECT lower({sql_strip('city')}) AS city_key, lat, lon, line_no FROM gazetteer
WHERE lower({sql_strip('city')}) <> '' AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower({sql_strip('city')}) ORDER BY line_no DESC) = 1
"""

# Warehouses with the coordinates of their city.
WAREHOUSE_COORDS_SQL = f"""
SELECT w.warehouse, w.city, g.lat, g.lon FROM warehouses w
JOIN gaz g ON g.city_key = {sql_city_key('w.city')}
"""
