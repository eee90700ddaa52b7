import random

from pyspark.sql import functions as F

from placeframe.operators.categories import infer_categories

SCHEMA = "location_id string, location_name string, brand_id string, sub_category string, category_tags string, top_category string"


def suggest(spark, rows):
    members = spark.createDataFrame(rows, SCHEMA)
    names = members.filter("top_category is not null").groupBy(F.lower(F.rtrim("top_category")).alias("k")).agg(F.min(F.rtrim("top_category")).alias("name"))
    return {r.id: (r.category and r.category.lower(), r.score) for r in infer_categories(members, names).collect()}


def made_up_members(seed):
    """Invented places whose brand mostly tells the category."""
    rng = random.Random(seed)
    rows = []
    for i in range(40):
        kind = rng.choice(["cafe", "bank", "gym"])
        rows.append((f"p{i:02d}", rng.choice([f"The {kind} house", "Corner", None]), rng.choice([f"b-{kind},b-x", f"b-{kind}", None]),
                     None, rng.choice(["a,,B", None]), rng.choice([kind, kind.upper() + " ", kind, None])))
    return rows


def test_own_category_has_no_say(spark):
    rows = made_up_members(1)
    whole = suggest(spark, rows)
    assert len(whole) == len(rows) and all(0 <= s <= 1 for _, s in whole.values())
    for i in (0, 7, 19):
        assert suggest(spark, [r if j != i else (*r[:-1], None) for j, r in enumerate(rows)])[rows[i][0]] == whole[rows[i][0]]
    right = [whole[r[0]][0] == r[-1].strip().lower() for r in rows if r[-1] and r[2]]
    assert sum(right) == len(right)


def test_without_other_categories(spark):
    row = ("p", "Corner", "b", None, None, "cafe")
    assert suggest(spark, [row, ("q", None, None, None, None, None)]) == {"p": (None, None), "q": ("cafe", 1 / 5)}
    assert suggest(spark, [(*row[:-1], None)]) == {"p": (None, None)}
