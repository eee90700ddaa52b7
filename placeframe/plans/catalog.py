"""The full load: extract lines in, a sixteen-table catalog snapshot out.

Stages, in order:

1. assess every distinct line (column rules and footprint validity);
2. build the dimensions from the accepted lines;
3. prune orphans (all descendants) for footprint types and texts;
4. take each place id's latest line, keep named places of seeded countries,
   prune them until every parent exists, resolve their keys;
5. link points, footprints and brands, and derive the searchable view.

Each stage is written once as Parquet in the shared checkpoint folder. Later
stages and queries of the session read back only the columns they need, and
recomputation after a lost executor starts there rather than at the extract.

A build may continue an earlier catalog. It then judges only lines that the
catalog has not seen, and whatever has an id there keeps it.
"""

from __future__ import annotations

import hashlib
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geodesy import cell_x, cell_y
from ..functions.text import fold
from ..operators import dims as D
from ..operators import hierarchy as H
from ..operators import lines as L
from ..operators import places as P
from ..operators.audit import check_foreign_keys, check_primary_keys
from ..session import materialize, scratch_path
from ..sources.tables import read_country_seed, read_extract_csv, read_place_extract, table_path
from .versions import open_catalog, store_version

CATALOG_TABLES = [
    "category", "brand", "sub_category", "tag", "country", "location_name", "operation_hours",
    "geometry_type", "wkt", "region", "city", "postal_code", "location", "location_brand",
    "geometry", "category_tag",
]
#: Column whose folded text tells the members of a dimension apart.
NAME_COLUMNS = {
    "category": "name", "sub_category": "name", "tag": "name", "country": "code", "location_name": "name",
    "operation_hours": "value", "geometry_type": "name", "region": "name", "city": "name", "postal_code": "code",
    "geometry": "location_id",
}


class CatalogBuild:
    """Lazily built, checkpointed stages of one load."""

    def __init__(self, extract: DataFrame, country_seed: DataFrame, brand_match: str = "name",
                 earlier: dict[str, DataFrame] | None = None):
        """``earlier`` holds the tables of the catalog to continue, or some of them."""
        self.extract = extract
        self.country_seed = country_seed
        self.brand_match = brand_match
        self.spark = extract.sparkSession
        self.answers = None
        self.refused = None
        self.earlier = earlier or {}

    def _continued(self, name: str, fresh: DataFrame, *within: str) -> DataFrame:
        """``fresh`` with the ids of the earlier catalog, whose members all stay."""
        if name not in self.earlier:
            return fresh
        existing = self.earlier[name].withColumn("k", fold(F.col(NAME_COLUMNS[name])))
        return D.continue_ids(existing, fresh, [*within, "k"])

    # 1. lines -------------------------------------------------------------
    @cached_property
    def assessed(self) -> DataFrame:
        """Every distinct new line with accepted and reason."""
        lines = self.extract
        for seen in ("_lines", "_rejected_lines"):
            if seen in self.earlier:
                lines = lines.join(self.earlier[seen].select(*L.LINE_KEY), L.LINE_KEY, "left_anti")
        return materialize(L.assess_lines(lines).drop("polygons"))

    @property
    def delivered(self) -> DataFrame:
        """Accepted lines with their fields as delivered."""
        return self.assessed.filter("accepted")

    @cached_property
    def incoming(self) -> DataFrame:
        """Typed accepted lines that are new: empty text null, coordinates decimal(18,6)."""
        return materialize(L.typed_fields(self.delivered))

    @property
    def accepted(self) -> DataFrame:
        """Typed accepted lines, those of the earlier catalog included."""
        return self.earlier["_lines"].unionByName(self.incoming) if "_lines" in self.earlier else self.incoming

    @property
    def rejected(self) -> DataFrame:
        """Rejected lines with their reason, those of the earlier catalog included."""
        new = self.assessed.filter("not accepted").select(*L.LINE_KEY, "reason")
        return self.earlier["_rejected_lines"].unionByName(new) if "_rejected_lines" in self.earlier else new

    # 2. dimensions ----------------------------------------------------------
    @cached_property
    def category(self) -> DataFrame:
        return self._continued("category", D.dim_category(self.incoming))

    @cached_property
    def sub_category(self) -> DataFrame:
        return self._continued("sub_category", D.dim_sub_category(self.incoming, self.category), "category_id")

    @cached_property
    def tag(self) -> DataFrame:
        return self._continued("tag", D.dim_tag(self.incoming))

    @cached_property
    def category_tag(self) -> DataFrame:
        links = D.bridge_category_tag(self.incoming, self.category, self.tag)
        if "category_tag" in self.earlier:
            links = self.earlier["category_tag"].unionByName(links).distinct()
        return materialize(links)

    @cached_property
    def brand(self) -> DataFrame:
        brands = D.dim_brand(self.incoming)
        if "brand" in self.earlier:
            known = self.earlier["brand"]
            brands = known.unionByName(brands.join(known, "id", "left_anti"))
        return materialize(brands)

    @cached_property
    def country(self) -> DataFrame:
        return self._continued("country", D.dim_country(self.country_seed))

    @cached_property
    def areas(self) -> DataFrame:
        """Distinct areas of the lines: few rows, however crowded a city is.

        Earlier lines count too, for their country may have been seeded since.
        """
        return materialize(self.accepted.select("country_code", "region", "city", "postal_code").distinct())

    @cached_property
    def region(self) -> DataFrame:
        return self._continued("region", D.dim_region(self.areas, self.country), "country_id")

    @cached_property
    def city(self) -> DataFrame:
        return self._continued("city", D.dim_city(self.areas, self.country, self.region), "region_id")

    @cached_property
    def postal_code(self) -> DataFrame:
        codes = D.dim_postal_code(self.areas, self.country, self.region, self.city)
        return self._continued("postal_code", codes, "city_id")

    @cached_property
    def location_name(self) -> DataFrame:
        return self._continued("location_name", D.dim_location_name(self.incoming))

    @cached_property
    def operation_hours(self) -> DataFrame:
        return self._continued("operation_hours", D.dim_operation_hours(self.incoming))

    # 3. pruning -------------------------------------------------------------
    @cached_property
    def _pruned_and_report(self):
        kept, report = H.prune_all(self.accepted)
        return materialize(kept), report

    @property
    def pruned(self) -> DataFrame:
        return self._pruned_and_report[0]

    @property
    def prune_report(self) -> list:
        return self._pruned_and_report[1]

    @cached_property
    def geometry_type(self) -> DataFrame:
        return self._continued("geometry_type", D.dim_geometry_type(self.pruned))

    @cached_property
    def wkt(self) -> DataFrame:
        footprints = D.dim_wkt(self.pruned, self.geometry_type)
        if "wkt" in self.earlier:
            return D.continue_ids(self.earlier["wkt"], footprints, ["geometry_type_id", "value"])
        return footprints

    # 4. places --------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return materialize(P.current_lines(self.accepted))

    @property
    def dims(self) -> dict:
        return {"category": self.category, "sub_category": self.sub_category, "country": self.country,
                "region": self.region, "city": self.city, "postal_code": self.postal_code,
                "location_name": self.location_name, "operation_hours": self.operation_hours,
                "geometry_type": self.geometry_type, "wkt": self.wkt}

    @cached_property
    def _members_and_report(self):
        members, report = P.build_location(self.current, self.dims)
        return materialize(members), report

    @property
    def members(self) -> DataFrame:
        return self._members_and_report[0]

    @property
    def location_prune_report(self) -> list:
        return self._members_and_report[1]

    @cached_property
    def location(self) -> DataFrame:
        return P.location_table(self.members)

    # 5. points, brands and the view ------------------------------------------
    @cached_property
    def geometry(self) -> DataFrame:
        points = P.build_geometry(self.members, self.dims)
        if "geometry" not in self.earlier:
            return points
        points = points.withColumn("k", fold(F.col("location_id")))
        return points.drop("id").join(self._continued("geometry", points.select("id", "k")), "k").drop("k")

    @cached_property
    def location_brand(self) -> DataFrame:
        if self.brand_match == "id":
            out = P.bridge_location_brand_by_id(self.members, self.brand)
        else:
            out = P.bridge_location_brand_by_name(self.pruned, self.brand, self.members, self.location_name)
        return materialize(out)

    @cached_property
    def searchable(self) -> DataFrame:
        """The flat search view with its filter ids and 0.01 degree cell."""
        v = P.searchable_view(self.members, self.geometry, self.dims)
        v = v.withColumn("cell_x", cell_x(F.col("longitude"))).withColumn("cell_y", cell_y(F.col("latitude")))
        # Stored as Parquet clustered by cell so repeated searches prune row
        # groups by coordinates instead of scanning a checkpoint.
        path = scratch_path(self.spark, "searchable")
        write_clustered_view(v, path)
        return self.spark.read.parquet(path)

    def tables(self) -> dict[str, DataFrame]:
        """The sixteen catalog tables with their catalog columns."""
        return {
            "category": self.category.select("id", "name"),
            "brand": self.brand.select("id", "name"),
            "sub_category": self.sub_category.select("id", "name", "category_id"),
            "tag": self.tag.select("id", "name"),
            "country": self.country.select("id", "name", "code", "language"),
            "location_name": self.location_name.select("id", "name"),
            "operation_hours": self.operation_hours.select("id", "value"),
            "geometry_type": self.geometry_type.select("id", "name"),
            "wkt": self.wkt.select("id", "value", "geometry_type_id"),
            "region": self.region.select("id", "name", "country_id"),
            "city": self.city.select("id", "name", "region_id"),
            "postal_code": self.postal_code.select("id", "code", "city_id"),
            "location": self.location,
            "location_brand": self.location_brand.select("location_id", "brand_id"),
            "geometry": self.geometry.select("id", "location_id", "latitude", "longitude", "wkt_id"),
            "category_tag": self.category_tag.select("category_id", "tag_id"),
        }

    def stored_tables(self) -> dict[str, DataFrame]:
        """All that a later load or search needs: the catalog, its search view and its lines."""
        return self.tables() | {"searchable_places": self.searchable, "_lines": self.accepted, "_rejected_lines": self.rejected}

    def pruning_rounds(self) -> DataFrame:
        """Lines (for footprints) and places that each pruning round removed."""
        rows = [("lines", *r) for r in self.prune_report] + [("places", *r) for r in self.location_prune_report]
        return self.spark.createDataFrame(rows, "pruned string, round int, removed bigint").coalesce(1)

    def stage_counts(self) -> DataFrame:
        """Lines and places surviving each stage of the load."""
        acc, rej = self.accepted.count(), self.rejected.count()
        rows = [
            ("lines", acc + rej),
            ("accepted", acc),
            ("rejected", rej),
            ("orphans", H.orphan_lines(self.accepted).count()),
            ("pruned", self.pruned.count()),
            ("places", self.members.count()),
            ("searchable", self.searchable.count()),
        ]
        return self.spark.createDataFrame(rows, "stage string, count bigint")


_BUILDS: dict = {}


def files_state(spark: SparkSession, path: str) -> str:
    """Changes when a file of the table at ``path`` is added, removed or rewritten.

    Names, sizes and times come from listing the folder; no file is opened.
    """
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest, folders = hashlib.sha256(), [top]
    while folders:
        for entry in files.listStatus(folders.pop()):
            digest.update(re.sub("access_time=[0-9]+", "", entry.toString()).encode())
            if entry.isDirectory():
                folders.append(entry.getPath())
    return digest.hexdigest()


def build_for(spark: SparkSession, tables_dir: str, brand_match: str = "name") -> CatalogBuild:
    """The session's build over the tables in ``tables_dir``, made once for the
    same files; a file that has come, gone or changed leads to a new build."""
    extract, countries = read_place_extract(spark, tables_dir), read_country_seed(spark, tables_dir)
    key = (spark.sparkContext.applicationId, tables_dir, brand_match)
    state = tuple(files_state(spark, table_path(tables_dir, name)) for name in ("place_extract", "country_seed"))
    if key not in _BUILDS or _BUILDS[key][0] != state:
        _BUILDS[key] = (state, CatalogBuild(extract, countries, brand_match))
    return _BUILDS[key][1]


def write_reports(build: CatalogBuild, out: str) -> None:
    """Audit the keys, then report on the load in tables named with an underscore.

    Raises when an audit finds a violation, so a broken catalog is never
    published. The reports are key problems, places delivered with several
    points, pruning rounds and stage counts.
    """
    tables = build.tables()
    problems = check_primary_keys(tables).unionByName(check_foreign_keys(tables))
    problems.write.mode("errorifexists").parquet(f"{out}/_key_problems")
    bad = problems.sparkSession.read.parquet(f"{out}/_key_problems")
    if count := bad.count():
        raise RuntimeError(f"catalog audit failed: {count} problems in {out}/_key_problems, such as {bad.first()}")
    P.conflicting_place_ids(build.accepted).write.parquet(f"{out}/_conflicting_places")
    build.pruning_rounds().write.parquet(f"{out}/_pruning_rounds")
    build.stage_counts().coalesce(1).write.parquet(f"{out}/_load_stage_counts")
    if build.refused is not None:
        build.refused.write.parquet(f"{out}/_refused_lines")


def write_snapshot(build: CatalogBuild, out: str) -> dict[str, str]:
    """Write reports, every catalog table and the clustered search view to ``out``.

    The place view is clustered by grid cell, then id, so Parquet row-group
    statistics prune cell and coordinate filters. ``_lines`` holds the accepted
    lines, from which a later load continues.
    """
    out = out.rstrip("/")
    write_reports(build, out)
    for name, table in build.stored_tables().items():
        if name == "searchable_places":
            write_clustered_view(table, f"{out}/{name}")
        else:
            table.write.mode("errorifexists").parquet(f"{out}/{name}")
    return {name: f"{out}/{name}" for name in [*CATALOG_TABLES, "searchable_places", "_load_stage_counts"]}


def write_clustered_view(view: DataFrame, path: str) -> None:
    """Range-partition and sort by cell, then id, so a crowded cell spans files."""
    (view.repartitionByRange("cell_x", "cell_y", "id")
     .sortWithinPartitions("cell_x", "cell_y", "id")
     .write.mode("errorifexists").parquet(path))


def store_catalog(build: CatalogBuild, folder: str) -> str:
    """Store an audited catalog in ``folder`` as its newest version; return its path.

    A build that continues the stored catalog adds only what changed.
    """
    earlier = build.earlier if "_lines" in build.earlier else None
    return store_version(build.spark, folder, build.stored_tables(), earlier, lambda path: write_reports(build, path), write_clustered_view)


def strict_build(build: CatalogBuild) -> CatalogBuild:
    """The same load without any line of a place that was delivered with several points.

    Its ``refused`` holds the accepted lines left out, with their points.
    """
    keys = materialize(P.conflicting_place_ids(build.accepted).select(fold(F.col("id")).alias("k")))
    strict = CatalogBuild(build.extract, build.country_seed, build.brand_match)
    strict.assessed = build.assessed.withColumn("k", fold(F.col("id"))).join(keys, "k", "left_anti").drop("k")
    strict.refused = materialize(build.accepted.withColumn("k", fold(F.col("id"))).join(keys, "k", "left_semi")
                                 .select(*L.LINE_KEY, "id", "latitude", "longitude"))
    return strict


def load_strict(build: CatalogBuild, folder: str, fail_if_refused: bool = False) -> str:
    """Store a catalog whose places all came with one point; return its version's path.

    Refused lines are kept in the version's ``_refused_lines``. With
    ``fail_if_refused`` any such line stops the load, and the stored catalog
    stays as it was.
    """
    strict = strict_build(build)
    if fail_if_refused and not strict.refused.isEmpty():
        raise RuntimeError(f"{strict.refused.count()} lines of places with several points, such as {strict.refused.first()}")
    return store_catalog(strict, folder)


def load_csv_catalog(spark: SparkSession, csv_folder: str, country_seed: DataFrame, folder: str) -> DataFrame:
    """Load delivered CSV files, store the catalog in ``folder`` and return its
    searchable places. A place's latest line is the last one of the file whose
    name sorts last."""
    store_catalog(CatalogBuild(read_extract_csv(spark, csv_folder), country_seed), folder)
    return open_catalog(spark, folder)["searchable_places"].select(*P.SEARCHABLE_COLUMNS)
