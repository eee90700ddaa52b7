"""SQL statements of what some jobs return, kept beside them to check them."""

from __future__ import annotations

from importlib import resources

# Query name -> SQL file (relative to this package) that states its result.
EXPECTED_SQL = {
    "ingest_extract": "operators/staged_lines.sql",
    "check_columns": "operators/column_violations.sql",
    "dim_country": "operators/country_dimension.sql",
}


def expected_sql(name: str) -> str:
    return resources.files("placeframe").joinpath(EXPECTED_SQL[name]).read_text(encoding="utf-8")
