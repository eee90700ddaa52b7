"""Readers for the raw inputs: place extracts, search logs and seed tables.

Every reader states its schema, so nothing is inferred and a changed delivery
fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The delivered place fields, all text as delivered, in file order.
PLACE_FIELDS = [
    "id", "parent_id", "brand", "brand_id", "top_category", "sub_category",
    "category_tags", "postal_code", "location_name", "latitude", "longitude",
    "country_code", "city", "region", "operation_hours", "geometry_type",
    "polygon_wkt",
]

EXTRACT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in PLACE_FIELDS]
    + [T.StructField("extract_file", T.StringType(), True),
       T.StructField("line_no", T.LongType(), True),
       T.StructField("extracted_at", T.TimestampType(), True)])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("criteria", T.StringType(), True),
    T.StructField("submitted_at", T.TimestampType(), True),
])

COUNTRY_SEED_SCHEMA = T.StructType([
    T.StructField("code", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("language", T.StringType(), True),
])

TAG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
])

# Place fields read from a delivered CSV file, in file order.
CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in PLACE_FIELDS])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_place_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(EXTRACT_SCHEMA).parquet(table_path(tables_dir, "place_extract"))


def read_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(tables_dir, "search_requests"))


def read_area_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(tables_dir, "area_requests"))


def read_country_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(COUNTRY_SEED_SCHEMA).parquet(table_path(tables_dir, "country_seed"))


def read_tag_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TAG_SCHEMA).parquet(table_path(tables_dir, "tag_catalog"))


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as extract lines: quoted UTF-8 with a header.

    ``line_no`` is the record's number within its file, the header being 1.
    There is no capture time. Fields may hold line breaks, yet large files are
    read in blocks: a line starts a record when the quotes before it are even,
    which running counts within blocks and over blocks tell.
    """
    block, file = ["extract_file", "block"], "extract_file"
    text = (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_name").alias(file), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("at"), "value",
                    (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes")))
    before = Window.partitionBy(*block).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*block).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(file).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Whether a line starts a record depends on the quotes of earlier blocks,
    # so both cases are counted until those are known.
    lines = text.withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    lines = (lines.withColumn("even_starts", F.sum(1 - F.col("odd")).over(upto))
             .withColumn("odd_starts", F.sum("odd").over(upto)))
    blocks = (lines.groupBy(*block)
              .agg(F.sum("quotes").alias("quotes"), F.max("even_starts").alias("even"), F.max("odd_starts").alias("odd"))
              .withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("starts", F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("odd")))
              .select(*block, "open", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records")))
    numbered = lines.join(blocks, block).withColumn("line_no", F.col("records") + F.when(
        F.col("open") == 0, F.col("even_starts")).otherwise(F.col("odd_starts")))
    parts = F.sort_array(F.collect_list(F.struct("block", "at", "value")))
    records = (numbered.filter("line_no > 1").groupBy(file, "line_no")
               .agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record")))
    fields = F.from_csv(F.regexp_replace("record", r"\r\z", ""), F.lit(CSV_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")), {
        "quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return (records.withColumn("fields", fields)
            .select("fields.*", file, "line_no", F.lit(None).cast("timestamp").alias("extracted_at")))


def stream_path(table: str) -> str:
    """A path under which a stream reads a table, be it one file or a folder.

    Streams take a plain path for a folder, so the last letter is written as a
    pattern that only it matches.
    """
    table = table.rstrip("/")
    return f"{table[:-1]}[{table[-1]}]"
