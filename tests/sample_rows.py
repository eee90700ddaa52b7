"""Small tables built row by row for tests."""

from datetime import datetime

from placeframe.sources.tables import EXTRACT_SCHEMA, REQUEST_SCHEMA

BASE_LINE = {
    "id": None, "parent_id": None, "brand": None, "brand_id": None, "top_category": "Cafe",
    "sub_category": None, "category_tags": None, "postal_code": "85001", "location_name": "Place",
    "latitude": "33.500000", "longitude": "-112.100000", "country_code": "US", "city": "Mesa",
    "region": "AZ", "operation_hours": None, "geometry_type": "POLYGON",
    "polygon_wkt": "POLYGON ((-112.1 33.5, -112.1 33.6, -112.0 33.6, -112.0 33.5, -112.1 33.5))",
    "extract_file": "f1.csv", "line_no": 1, "extracted_at": datetime(2026, 1, 15),
}


def make_lines(spark, rows):
    """Extract lines built for a test: each dict overrides BASE_LINE fields."""
    full = []
    for i, r in enumerate(rows):
        d = dict(BASE_LINE)
        d["line_no"] = i + 2
        d["id"] = f"p{i + 2:03d}-aaa@bbb-ccc-ddd"
        d.update(r)
        full.append(tuple(d[f.name] for f in EXTRACT_SCHEMA.fields))
    return spark.createDataFrame(full, EXTRACT_SCHEMA)


def make_requests(spark, criteria):
    return spark.createDataFrame(
        [(i + 1, c, datetime(2026, 2, 1)) for i, c in enumerate(criteria)], REQUEST_SCHEMA)
