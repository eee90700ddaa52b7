"""Extract lines: typed staging rows, the column audit and acceptance.

A line is one (extract_file, line_no). Repeated deliveries of a line are
identical, so each line counts once; the dedup keeps partial aggregation
map-side and shuffles only the line key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import nullif_empty, width
from ..functions.validity import footprint_valid_udf
from ..functions.wkt import flat_coordinates, parse_polygons, wkt_readable
from ..session import work_partitions
from ..sources.tables import PLACE_FIELDS

LINE_KEY = ["extract_file", "line_no"]

# A coordinate as delivered: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Catalog rules per field: (required, maximum width in characters).
COLUMN_RULES = [
    ("id", True, 20),
    ("parent_id", False, 20),
    ("brand", False, 50),
    ("brand_id", False, 255),
    ("top_category", False, 100),
    ("sub_category", False, 100),
    ("postal_code", True, 6),
    ("location_name", False, 150),
    ("country_code", True, 2),
    ("city", True, 255),
    ("region", True, 2),
    ("operation_hours", False, 1000),
    ("geometry_type", True, 20),
]

COORDINATE_RANGE = {"latitude": 90, "longitude": 180}


def distinct_lines(extract: DataFrame) -> DataFrame:
    """One row per line; copies of a line are identical.

    The dedup shuffles once on the line key into a fixed number of partitions
    (by the size of the extract's files, at least one per core),
    which the footprint checks then reuse; a fixed count keeps the CPU-heavy
    checks spread over all tasks instead of coalescing them into one.
    """
    n = work_partitions(extract.sparkSession, extract)
    return extract.repartition(n, *LINE_KEY).dropDuplicates(LINE_KEY)


def coordinate(text: Column) -> Column:
    """Text trimmed of spaces, read as decimal(18,6) rounded half away from zero."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(18,6)"))


def typed_fields(lines: DataFrame) -> DataFrame:
    """Staging types for assessed or raw lines: empty text null, coordinates decimal."""
    cols = [F.col("extract_file"), F.col("line_no")]
    for name in PLACE_FIELDS:
        if name in ("latitude", "longitude"):
            cols.append(coordinate(nullif_empty(F.col(name))).alias(name))
        else:
            cols.append(nullif_empty(F.col(name)).alias(name))
    cols.append(F.col("extracted_at"))
    return lines.select(*cols)


def stage_lines(extract: DataFrame) -> DataFrame:
    """Typed staging rows: empty text becomes null, coordinates become decimals."""
    return typed_fields(distinct_lines(extract))


def _violations(c: str) -> Column:
    """Array of (column, rule) violations of one line, computed in one pass."""
    checks = []
    for name, required, max_width in COLUMN_RULES:
        v = nullif_empty(F.col(name))
        if required:
            checks.append(F.when(v.isNull(), F.struct(F.lit(name).alias("column"), F.lit("required").alias("rule"))))
        checks.append(F.when(v.isNotNull() & (width(v) > max_width),
                             F.struct(F.lit(name).alias("column"), F.lit("width").alias("rule"))))
    for name, bound in COORDINATE_RANGE.items():
        v = nullif_empty(F.col(name))
        t = F.trim(v)
        is_num = t.rlike(DECIMAL_TEXT)
        exact = t.try_cast("decimal(38,12)")
        checks.append(F.when(v.isNull(), F.struct(F.lit(name).alias("column"), F.lit("required").alias("rule"))))
        checks.append(F.when(v.isNotNull() & ~is_num, F.struct(F.lit(name).alias("column"), F.lit("number").alias("rule"))))
        checks.append(F.when(v.isNotNull() & is_num & (exact.isNull() | (F.abs(exact) > F.lit(bound))),
                             F.struct(F.lit(name).alias("column"), F.lit("range").alias("rule"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull()).alias(c)


def check_columns(extract: DataFrame) -> DataFrame:
    """One row per (line, column, rule) violated; clean lines give no row."""
    return (distinct_lines(extract)
            .select(*LINE_KEY, F.explode(_violations("v")).alias("v"))
            .select(*LINE_KEY, F.col("v.column").alias("column"), F.col("v.rule").alias("rule")))


def footprint_checks(lines: DataFrame) -> DataFrame:
    """Adds readable, valid and polygons for the line's footprint.

    Cheap JVM-side checks run first: only readable polygons reach the
    vectorized validity test.
    """
    wkt = nullif_empty(F.col("polygon_wkt"))
    staged = (lines
              .withColumn("_wkt", wkt)
              .withColumn("readable", F.when(F.col("_wkt").isNotNull(), wkt_readable(F.col("_wkt"))))
              .withColumn("polygons", parse_polygons(F.col("_wkt")))
              .withColumn("_flat", flat_coordinates(F.col("polygons"))))
    valid = (F.when(F.col("_wkt").isNull(), F.lit(None))
             .when(~F.col("readable"), F.lit(False))
             .when(F.col("polygons").isNull(), F.lit(True))
             .otherwise(footprint_valid_udf(F.col("_flat.xs"), F.col("_flat.ys"),
                                            F.col("_flat.ring_sizes"), F.col("_flat.ring_counts"))))
    return staged.withColumn("valid", valid).drop("_flat", "_wkt")


def footprint_validity(extract: DataFrame) -> DataFrame:
    """Per line with a footprint: is it readable WKT, and a valid planar shape."""
    lines = distinct_lines(extract).filter(nullif_empty(F.col("polygon_wkt")).isNotNull())
    return footprint_checks(lines).select(*LINE_KEY, "readable", "valid")


def parse_footprints(extract: DataFrame) -> DataFrame:
    """Readable POLYGON / MULTIPOLYGON footprints as nested vertex arrays."""
    lines = distinct_lines(extract).select(*LINE_KEY, nullif_empty(F.col("polygon_wkt")).alias("w"))
    return (lines.select(*LINE_KEY, parse_polygons(F.col("w")).alias("polygons"))
            .filter(F.col("polygons").isNotNull()))


REASON_ORDER = ["id", "coordinates", "width", "required", "footprint"]


def assess_lines(extract: DataFrame) -> DataFrame:
    """All distinct lines with accepted and the first failing reason.

    Reasons in order: 'id' (missing or wider than 20), 'coordinates'
    (missing, not a number or out of range), 'width', 'required', and
    'footprint' (unreadable or invalid).
    """
    lines = distinct_lines(extract).withColumn("_v", _violations("_v"))
    lines = footprint_checks(lines)

    def has(pred) -> Column:
        return F.exists(F.col("_v"), pred)

    id_bad = has(lambda x: x["column"] == F.lit("id"))
    coord_bad = has(lambda x: x["column"].isin("latitude", "longitude"))
    width_bad = has(lambda x: x["rule"] == F.lit("width"))
    required_bad = has(lambda x: x["rule"] == F.lit("required"))
    foot_bad = F.coalesce(~F.col("valid"), F.lit(False))
    reason = (F.when(id_bad, F.lit("id")).when(coord_bad, F.lit("coordinates"))
              .when(width_bad, F.lit("width")).when(required_bad, F.lit("required"))
              .when(foot_bad, F.lit("footprint")))
    return (lines.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_v"))


def accepted_lines(extract: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines (no violation, footprint null or valid)."""
    return typed_fields(assess_lines(extract).filter(F.col("accepted")))


def drop_invalid_polygons(extract: DataFrame) -> DataFrame:
    """Lines whose footprint is missing or valid."""
    lines = footprint_checks(distinct_lines(extract))
    return lines.filter(F.col("valid").isNull() | F.col("valid")).select(*LINE_KEY)
