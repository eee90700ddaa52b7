"""Place-level tables: current rows, the place table, points and bridges.

Place ids compare folded. When an id is delivered more than once, the line
with the greatest (extracted_at, extract_file, line_no) wins; the choice is a
``max`` over a struct, which aggregates partially on the map side, so an id
delivered very often never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold, split_list
from .dims import with_city
from .hierarchy import prune_all
from .ids import number_rows

LINE_KEY = ["extract_file", "line_no"]
CONTENT_FIELDS = [
    "parent_id", "brand", "brand_id", "top_category", "sub_category", "category_tags",
    "postal_code", "location_name", "latitude", "longitude", "country_code", "city",
    "region", "operation_hours", "geometry_type", "polygon_wkt",
]


def current_lines(lines: DataFrame) -> DataFrame:
    """For each folded id, its latest accepted line (all columns kept)."""
    cols = [c for c in lines.columns if c not in ("extracted_at", "extract_file", "line_no")]
    latest = (lines.groupBy(fold(F.col("id")).alias("key"))
              .agg(F.max(F.struct("extracted_at", "extract_file", "line_no", *cols)).alias("w")))
    return latest.select("key", "w.*")


def current_place_rows(lines: DataFrame) -> DataFrame:
    return current_lines(lines).select(
        F.rtrim(F.col("id")).alias("id"), "extract_file", "line_no", "extracted_at")


def merge_current(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert current rows: ids in ``incoming`` replace older rows of the same
    id, new ids are inserted. Both inputs have the current_place_rows shape;
    applying the same input twice changes nothing, and the order of inputs
    does not matter because the newest line always wins."""
    both = existing.unionByName(incoming)
    latest = (both.groupBy(fold(F.col("id")).alias("key"))
              .agg(F.max(F.struct("extracted_at", "extract_file", "line_no", "id")).alias("w")))
    return latest.select("w.id", "w.extract_file", "w.line_no", "w.extracted_at")


def changed_places(lines: DataFrame) -> DataFrame:
    """Ids delivered with at least two different versions of their content.

    ``lines`` carry the delivered text, so '33.5' and '33.50' are two versions.
    """
    keyed = lines.withColumn("key", fold(F.col("id")))
    versions = (keyed.select("key", *CONTENT_FIELDS).dropDuplicates()
                .groupBy("key").agg(F.count(F.lit(1)).alias("versions")))
    files = (keyed.select("key", "extract_file").dropDuplicates()
             .groupBy("key").agg(F.count(F.lit(1)).alias("files")))
    spelling = keyed.groupBy("key").agg(F.min(F.rtrim(F.col("id"))).alias("id"))
    return (versions.filter(F.col("versions") >= 2).join(files, "key").join(spelling, "key")
            .select("id", F.col("versions").cast("bigint"), F.col("files").cast("bigint")))


def place_history(lines: DataFrame) -> DataFrame:
    """Every version of each place with the period in which it was valid.

    ``lines`` carry the delivered text. Of an id's lines with the same capture
    time the last counts; a line equal to the one before it starts no version.
    Only a digest of the content is shuffled.
    """
    content = F.sha2(F.to_json(F.struct(*CONTENT_FIELDS), {"ignoreNullFields": "false"}), 256)
    captures = (lines.select(fold(F.col("id")).alias("key"), F.rtrim(F.col("id")).alias("id"), "extracted_at",
                             "extract_file", "line_no", content.alias("content"))
                .groupBy("key", "extracted_at")
                .agg(F.min("id").alias("id"), F.max(F.struct("extract_file", "line_no", "content")).alias("last")))
    whole = Window.partitionBy("key")
    in_time = whole.orderBy("extracted_at")
    versions = (captures
                .withColumn("id", F.min("id").over(whole))
                .withColumn("before", F.lag("last.content").over(in_time))
                .filter(F.col("before").isNull() | (F.col("before") != F.col("last.content"))))
    return versions.select("id", F.col("extracted_at").alias("valid_from"),
                           F.lead("extracted_at").over(in_time).alias("valid_to"),
                           "last.extract_file", "last.line_no")


def conflicting_place_ids(lines: DataFrame) -> DataFrame:
    """Ids whose accepted lines carry more than one distinct point."""
    keyed = lines.withColumn("key", fold(F.col("id")))
    points = (keyed.select("key", "latitude", "longitude").dropDuplicates()
              .groupBy("key").agg(F.count(F.lit(1)).alias("points")))
    per_id = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("lines"),
                                      F.min(F.rtrim(F.col("id"))).alias("id"))
    return (points.filter(F.col("points") >= 2).join(per_id, "key")
            .select("id", F.col("points").cast("bigint"), F.col("lines").cast("bigint")))


def dropped_places(lines: DataFrame, country: DataFrame) -> DataFrame:
    """Accepted lines the place table loses: unseeded country, else no name."""
    seeded = country.select(F.col("k").alias("cck"), F.lit(True).alias("_seeded"))
    marked = lines.withColumn("cck", fold(F.col("country_code"))).join(seeded, "cck", "left")
    reason = (F.when(F.col("_seeded").isNull(), F.lit("country"))
              .when(F.col("location_name").isNull(), F.lit("name")))
    return (marked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*LINE_KEY, "reason"))


def place_candidates(current: DataFrame, country: DataFrame) -> DataFrame:
    """Current lines with a name and a seeded country."""
    seeded = country.select(F.col("k").alias("cck"))
    return (current.filter(F.col("location_name").isNotNull())
            .withColumn("cck", fold(F.col("country_code")))
            .join(seeded, "cck", "left_semi").drop("cck"))


def join_if_known(rows: DataFrame, table: DataFrame, key: str, row_id: str) -> DataFrame:
    """Left join on ``key``, which many rows may lack.

    Rows without a key find nothing; a hash of ``row_id`` spreads them over all
    tasks, where otherwise one task would get them all.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(row_id)).otherwise(F.xxhash64(key))
    return (rows.withColumn("_spread", spread)
            .join(table.withColumn("_spread", F.xxhash64(key)), [key, "_spread"], "left").drop("_spread"))


def build_location(current: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, list]:
    """Place table rows with the line they came from.

    Candidates (named places of seeded countries) are pruned until every
    parent id names a member; each member then resolves its six dimension
    keys. Returns the members (catalog columns plus the winning line's fields
    for later builders) and the pruning report.
    """
    candidates = place_candidates(current.drop("key"), dims["country"])
    members, report = prune_all(candidates)
    located = with_city(members, dims["country"], dims["region"], dims["city"])
    pc = dims["postal_code"].select("city_id", F.col("k").alias("pck"), F.col("id").alias("postal_code_id"))
    ln = dims["location_name"].select(F.col("k").alias("lnk"), F.col("id").alias("location_name_id"))
    oh = dims["operation_hours"].select(F.col("k").alias("ohk"), F.col("id").alias("operation_hours_id"))
    cat = dims["category"].select(F.col("k").alias("catk"), F.col("id").alias("category_id"))
    sub = dims["sub_category"].select("category_id", F.col("k").alias("subk"), F.col("id").alias("sub_category_id"))
    out = (located
           .withColumn("pck", fold(F.col("postal_code"))).join(pc, ["city_id", "pck"])
           .withColumn("lnk", fold(F.col("location_name"))).join(ln, "lnk")
           .withColumn("ohk", fold(F.col("operation_hours"))))
    out = (join_if_known(out, oh, "ohk", "id")
           .withColumn("catk", fold(F.col("top_category"))).join(cat, "catk", "left")
           .withColumn("subk", fold(F.col("sub_category")))
           .join(sub, ["category_id", "subk"], "left"))
    out = (out.withColumn("location_id", F.rtrim(F.col("id")))
           .withColumn("parent_location_id", F.rtrim(F.col("parent_id"))))
    return out, report


def location_table(members: DataFrame) -> DataFrame:
    """The place table's catalog columns."""
    return members.select(
        F.col("location_id").alias("id"), F.col("parent_location_id").alias("parent_id"),
        "location_name_id", "operation_hours_id", "category_id", "sub_category_id", "city_id",
        "postal_code_id")


def build_geometry(members: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One point per member with a footprint, linked to its footprint row.

    Columns: id, location_id, latitude, longitude, wkt_id (ids in code-point
    order of location_id).
    """
    gt = dims["geometry_type"].select(F.col("k").alias("gk"), F.col("id").alias("geometry_type_id"))
    wkt = dims["wkt"].select("geometry_type_id", F.col("value").alias("polygon_wkt"), F.col("id").alias("wkt_id"))
    g = (members.filter(F.col("polygon_wkt").isNotNull())
         .withColumn("gk", fold(F.col("geometry_type"))).join(gt, "gk")
         .join(wkt, ["geometry_type_id", "polygon_wkt"])
         .select("location_id", "latitude", "longitude", "wkt_id"))
    return number_rows(g, [F.col("location_id")])


def bridge_location_brand_by_name(lines: DataFrame, brand: DataFrame, members: DataFrame,
                                  location_name: DataFrame) -> DataFrame:
    """Brand links by shared place name and brand substring (case ignored).

    A brand links to every member named like a line whose brand text contains
    the brand's name anywhere ('Brand 1' also matches 'Brand 12'). The
    substring test is an equi-join: each distinct brand text emits its
    substrings of the lengths that brand names have, which are bounded by the
    brand width rule, and those are joined to the lower-cased names.
    """
    texts = (lines.filter(F.col("brand").isNotNull() & F.col("location_name").isNotNull())
             .select(fold(F.col("location_name")).alias("nk"), F.col("brand")).distinct())
    names = (brand.filter(F.col("name").isNotNull())
             .select(F.col("id").alias("brand_id"), F.lower(F.col("name")).alias("sub")))
    lengths = [r[0] for r in names.select(F.length("sub").alias("n")).distinct().collect()]
    if len(lengths) > 1000:
        raise ValueError("brand names longer than the brand width rule allows")
    lengths_arr = F.array(*[F.lit(int(n)) for n in sorted(lengths)]) if lengths else F.array().cast("array<int>")
    distinct_texts = texts.select(F.col("brand"), F.lower(F.col("brand")).alias("lb")).distinct()
    subs = (distinct_texts
            .select("brand", "lb", F.explode(lengths_arr).alias("n"))
            .filter(F.col("n") <= F.length("lb"))
            .select("brand", F.explode(F.transform(
                F.sequence(F.lit(1), F.length("lb") - F.col("n") + 1),
                lambda i: F.substring(F.col("lb"), i, F.col("n")))).alias("sub"))
            .distinct())
    text_brand = subs.join(names, "sub").select("brand", "brand_id").distinct()
    name_brand = texts.join(text_brand, "brand").select("nk", "brand_id").distinct()
    places = (members.select("location_id", "location_name_id")
              .join(location_name.select(F.col("id").alias("location_name_id"), F.col("k").alias("nk")),
                    "location_name_id"))
    return places.join(name_brand, "nk").select("location_id", "brand_id").distinct()


def bridge_location_brand_by_id(members: DataFrame, brand: DataFrame) -> DataFrame:
    """Brand links from each member's own brand id list (exact ids)."""
    pieces = (members.filter(F.col("brand_id").isNotNull())
              .select("location_id", F.explode(split_list(F.col("brand_id"))).alias("brand_id"))
              .filter(F.col("brand_id") != F.lit("")))
    return (pieces.join(brand.select(F.col("id").alias("brand_id")), "brand_id", "left_semi")
            .select("location_id", "brand_id").distinct())


def searchable_view(members: DataFrame, geometry: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The flat view search reads: findable places with their result fields
    and the filter ids (country, region, city, category)."""
    region = dims["region"].select(F.col("id").alias("region_id"), F.col("name").alias("region_code"))
    country = dims["country"].select(F.col("id").alias("country_id"), F.col("code").alias("country_code_v"))
    city = dims["city"].select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    cat = dims["category"].select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    sub = dims["sub_category"].select(F.col("id").alias("sub_category_id"), F.col("name").alias("sub_category_v"))
    wkt = dims["wkt"].select(F.col("id").alias("wkt_id"), F.col("value").alias("wkt_polygon"))
    ln = dims["location_name"].select(F.col("id").alias("location_name_id"), F.col("name").alias("location_name_v"))
    pc = dims["postal_code"].select(F.col("id").alias("postal_code_id"), F.col("code").alias("postal_code_v"))
    oh = dims["operation_hours"].select(F.col("id").alias("operation_hours_id"), F.col("value").alias("operation_hours_v"))
    geo = geometry.select("location_id", F.col("latitude").alias("lat_v"), F.col("longitude").alias("lon_v"), "wkt_id")
    base = (members.filter(F.col("category_id").isNotNull())
            .select("location_id", "parent_location_id", "country_id", "region_id", "city_id", "category_id",
                    "sub_category_id", "location_name_id", "postal_code_id", "operation_hours_id")
            .join(geo, "location_id"))
    v = (base.join(country, "country_id").join(region, "region_id").join(city, "city_id")
         .join(cat, "category_id").join(sub, "sub_category_id", "left").join(wkt, "wkt_id")
         .join(ln, "location_name_id").join(pc, "postal_code_id"))
    return join_if_known(v, oh, "operation_hours_id", "location_id").select(
        F.col("location_id").alias("id"), F.col("parent_location_id").alias("parent_id"),
        F.col("country_code_v").alias("country_code"), "region_code", "city_name",
        F.col("lat_v").alias("latitude"), F.col("lon_v").alias("longitude"), "category",
        F.col("sub_category_v").alias("sub_category"), "wkt_polygon",
        F.col("location_name_v").alias("location_name"), F.col("postal_code_v").alias("postal_code"),
        F.col("operation_hours_v").alias("operation_hours"),
        "country_id", "region_id", "city_id", "category_id")


SEARCHABLE_COLUMNS = [
    "id", "parent_id", "country_code", "region_code", "city_name", "latitude", "longitude",
    "category", "sub_category", "wkt_polygon", "location_name", "postal_code", "operation_hours",
]
