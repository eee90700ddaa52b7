import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F
from placeframe.operators.components import connected_components

SCHEMA = "id string, location_name string, latitude double, longitude double"


def made_up_places(count, seed):
    """Invented places in a few crowded spots, some across the date line."""
    rng = random.Random(seed)
    words = ["Corner", "STORE", "café", "Grand", "Bar", "7", "北京", "cafe", "of", "Zoë's"]
    places = []
    for i in range(count):
        lat, lon = rng.choice([(33.5, -112.1), (33.5, -112.1), (-16.8, 179.9999), (0.0, 10.0)])
        spread = rng.choice([0.0, 0.001, 0.003, 0.02])
        lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        name = rng.choice([" ", "-", ", "]).join(rng.choices(words, k=rng.randint(1, 4)))
        places.append((f"p{i:03d}", rng.choice([name, name, "--"]), round(lat + rng.uniform(-spread, spread), 6), round(lon, 6)))
    return places


def words_of(name):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in name)
    return set(re.split(" +", kept.lower().strip())) - {""}


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == dict.fromkeys(range(1, 301), 0)
