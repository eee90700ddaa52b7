import duckdb
import pytest

from placeframe.plans import jobs
from placeframe.expected_sql import EXPECTED_SQL, expected_sql


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return str(v) if not isinstance(v, str) else v


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_equals_expected_sql(spark, small_dir, name):
    con = duckdb.connect()
    for t in ("place_extract", "country_seed", "search_requests", "tag_catalog"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    exp = con.sql(expected_sql(name)).fetchall()
    df = getattr(jobs, name)(spark, small_dir)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(exp)
    assert sorted(tuple(_norm(v) for v in r) for r in got) == sorted(tuple(_norm(v) for v in r) for r in exp)
