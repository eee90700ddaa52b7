"""Dimension tables of the catalog, built from accepted extract lines.

Text keys are folded (lower case, trailing spaces removed; leading spaces and
accents kept) and each group keeps its binary-smallest spelling without
trailing spaces. Ids run from 1 without gaps in code-point order of the
folded key, so they repeat across runs over the same data. Every builder keeps
its grouping key (``k`` and friends) next to the id for later joins; the
public queries select the catalog columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import count_commas, fold, split_list
from ..session import materialize
from .ids import number_rows


def _grouped(lines: DataFrame, col: str, keep_null: bool, out: str = "name") -> DataFrame:
    src = lines if keep_null else lines.filter(F.col(col).isNotNull())
    return (src.groupBy(fold(F.col(col)).alias("k"))
            .agg(F.min(F.rtrim(F.col(col))).alias(out)))


def dim_category(lines: DataFrame) -> DataFrame:
    """id, name, k: distinct non-null top categories."""
    return number_rows(_grouped(lines, "top_category", False), [F.col("k")])


def dim_sub_category(lines: DataFrame, category: DataFrame) -> DataFrame:
    """id, name, category_id, k: sub-categories per category, null names kept."""
    cat = category.select(F.col("id").alias("category_id"), F.col("k").alias("ck"))
    src = (lines.filter(F.col("top_category").isNotNull())
           .withColumn("ck", fold(F.col("top_category")))
           .join(cat, "ck"))
    g = (src.groupBy("category_id", fold(F.col("sub_category")).alias("k"))
         .agg(F.min(F.rtrim(F.col("sub_category"))).alias("name")))
    return number_rows(g, [F.col("category_id"), F.col("k")])


def tag_pieces(lines: DataFrame) -> DataFrame:
    """One row per non-blank tag piece of each line (leading spaces kept)."""
    return (lines.filter(F.col("category_tags").isNotNull())
            .select("*", F.explode(split_list(F.col("category_tags"))).alias("tag"))
            .filter(F.length(F.rtrim(F.col("tag"))) > 0))


def tag_groups(lines: DataFrame) -> DataFrame:
    """k, name: tag groups by folded form."""
    return (tag_pieces(lines).groupBy(fold(F.col("tag")).alias("k"))
            .agg(F.min(F.rtrim(F.col("tag"))).alias("name")))


def dim_tag(lines: DataFrame) -> DataFrame:
    """id, name, k: distinct non-blank tags."""
    return number_rows(tag_groups(lines), [F.col("k")])


def bridge_category_tag(lines: DataFrame, category: DataFrame, tag: DataFrame) -> DataFrame:
    """category_id, tag_id: every tag seen on lines of a category."""
    pieces = (tag_pieces(lines.filter(F.col("top_category").isNotNull()))
              .select(fold(F.col("top_category")).alias("ck"), fold(F.col("tag")).alias("tk"))
              .distinct())
    return (pieces.join(category.select(F.col("k").alias("ck"), F.col("id").alias("category_id")), "ck")
            .join(tag.select(F.col("k").alias("tk"), F.col("id").alias("tag_id")), "tk")
            .select("category_id", "tag_id").distinct())


def append_new(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert-if-absent by folded name: existing rows unchanged, new groups
    numbered from the current maximum id plus one in folded order."""
    known = existing.select(fold(F.col("name")).alias("k")).distinct()
    fresh = incoming.join(known, "k", "left_anti")
    top = existing.agg(F.max("id").alias("m")).first()["m"] or 0
    numbered = number_rows(fresh, [F.col("k")]).withColumn("id", F.col("id") + F.lit(int(top)))
    return existing.select("id", "name").unionByName(numbered.select("id", "name"))


def continue_ids(existing: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-if-absent for any dimension: ``existing`` rows stay as they are.

    Rows of ``fresh`` whose ``keys`` are new get ids above the largest existing
    one, in the order of their own ids. Null keys are equal to each other.
    """
    known = existing.select(*[F.col(key).alias(f"_{key}") for key in keys]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    absent = fresh.join(known, same, "left_anti").withColumnRenamed("id", "_order")
    top = existing.agg(F.max("id").alias("m")).first()["m"] or 0
    added = number_rows(absent, [F.col("_order")]).withColumn("id", F.col("id") + F.lit(int(top)))
    return materialize(existing.select(fresh.columns).unionByName(added.select(fresh.columns)))


def dim_country(seed: DataFrame) -> DataFrame:
    """id, name, code, language, k: the seeded countries, by upper-case code."""
    return (number_rows(seed.withColumn("_u", F.upper(F.col("code"))), [F.col("_u")])
            .withColumn("k", fold(F.col("code"))).drop("_u"))


def with_country(lines: DataFrame, country: DataFrame) -> DataFrame:
    """Lines of seeded countries with their country_id."""
    c = country.select(F.col("k").alias("cck"), F.col("id").alias("country_id"))
    return lines.withColumn("cck", fold(F.col("country_code"))).join(c, "cck")


def dim_region(lines: DataFrame, country: DataFrame) -> DataFrame:
    """id, name, country_id, k: regions per seeded country."""
    g = (with_country(lines, country)
         .groupBy("country_id", fold(F.col("region")).alias("k"))
         .agg(F.min(F.rtrim(F.col("region"))).alias("name")))
    return number_rows(g, [F.col("country_id"), F.col("k")])


def with_region(lines: DataFrame, country: DataFrame, region: DataFrame) -> DataFrame:
    r = region.select(F.col("country_id"), F.col("k").alias("rk"), F.col("id").alias("region_id"))
    return (with_country(lines, country).withColumn("rk", fold(F.col("region")))
            .join(r, ["country_id", "rk"]))


def dim_city(lines: DataFrame, country: DataFrame, region: DataFrame) -> DataFrame:
    """id, name, region_id, k: cities per region."""
    g = (with_region(lines, country, region)
         .groupBy("region_id", fold(F.col("city")).alias("k"))
         .agg(F.min(F.rtrim(F.col("city"))).alias("name")))
    return number_rows(g, [F.col("region_id"), F.col("k")])


def with_city(lines: DataFrame, country: DataFrame, region: DataFrame, city: DataFrame) -> DataFrame:
    c = city.select(F.col("region_id"), F.col("k").alias("cityk"), F.col("id").alias("city_id"))
    return (with_region(lines, country, region).withColumn("cityk", fold(F.col("city")))
            .join(c, ["region_id", "cityk"]))


def dim_postal_code(lines: DataFrame, country: DataFrame, region: DataFrame, city: DataFrame) -> DataFrame:
    """id, code, city_id, k: postal codes per city."""
    g = (with_city(lines, country, region, city).filter(F.col("postal_code").isNotNull())
         .groupBy("city_id", fold(F.col("postal_code")).alias("k"))
         .agg(F.min(F.rtrim(F.col("postal_code"))).alias("code")))
    return number_rows(g, [F.col("city_id"), F.col("k")])


def dim_location_name(lines: DataFrame) -> DataFrame:
    """id, name, k: distinct place names, the null name first."""
    return number_rows(_grouped(lines, "location_name", True), [F.col("k").asc_nulls_first()])


def dim_operation_hours(lines: DataFrame) -> DataFrame:
    """id, value, k: distinct opening-hours texts, never parsed."""
    return number_rows(_grouped(lines, "operation_hours", False, out="value"), [F.col("k")])


def brand_pairs(lines: DataFrame) -> DataFrame:
    """(id, name) pairs of each line's brand id list and brand name list.

    Names split on commas only when both lists have as many commas; otherwise
    the whole brand text pairs with the first id. Pairing never crosses lines.
    """
    src = lines.filter(F.col("brand_id").isNotNull())
    ids = split_list(F.col("brand_id"))
    even = F.col("brand").isNotNull() & (count_commas(F.col("brand")) == count_commas(F.col("brand_id")))
    first = F.array_position(F.transform(ids, lambda x: x != F.lit("")), True)
    exploded = src.select(
        F.posexplode(ids).alias("pos", "bid"),
        F.col("brand"), even.alias("even"), first.alias("first"))
    name = F.when(F.col("even"), F.element_at(split_list(F.col("brand")), F.col("pos") + 1)).otherwise(F.col("brand"))
    keep = (F.col("bid") != F.lit("")) & (F.col("even") | ((F.col("pos") + 1) == F.col("first")))
    return exploded.filter(keep).select(F.col("bid").alias("id"), name.alias("name"))


def dim_brand(lines: DataFrame) -> DataFrame:
    """id, name: one row per paired brand id with its smallest name."""
    return brand_pairs(lines).groupBy("id").agg(F.min("name").alias("name"))


def uneven_brand_rows(lines: DataFrame) -> DataFrame:
    """Lines whose brand and brand id lists differ in length."""
    nc, ic = count_commas(F.col("brand")), count_commas(F.col("brand_id"))
    return (lines.filter(F.col("brand").isNotNull() & F.col("brand_id").isNotNull() & (nc != ic))
            .select("extract_file", "line_no", "brand", "brand_id",
                    nc.alias("name_commas"), ic.alias("id_commas")))


def dim_geometry_type(lines: DataFrame) -> DataFrame:
    """id, name, k: distinct footprint type labels."""
    return number_rows(_grouped(lines, "geometry_type", False), [F.col("k")])


def dim_wkt(lines: DataFrame, geometry_type: DataFrame) -> DataFrame:
    """id, value, geometry_type_id: distinct footprint texts per type."""
    gt = geometry_type.select(F.col("k").alias("gk"), F.col("id").alias("geometry_type_id"))
    g = (lines.filter(F.col("polygon_wkt").isNotNull())
         .withColumn("gk", fold(F.col("geometry_type"))).join(gt, "gk")
         .select("geometry_type_id", F.col("polygon_wkt").alias("value")).distinct())
    return number_rows(g, [F.col("geometry_type_id"), F.col("value")])
