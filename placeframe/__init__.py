"""placeframe: a Spark DataFrame engine for large catalogs of geographic places.

It validates flat place extracts, prunes orphaned records, normalizes the rest
into a sixteen-table catalog, answers searches by area, category, name, radius
or polygon (one call or a whole table of calls at once) and exports matches as
GeoJSON, all with built-in Spark expressions and no spatial extension.
"""

__version__ = "0.1.0"
