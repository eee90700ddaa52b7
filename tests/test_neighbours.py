from pyspark.sql import functions as F

from placeframe.functions.geodesy import geodesic_distance


def test_distance_holds_at_the_antipode(spark):
    # Known lengths: half a meridian, and a pair on which the plain method fails.
    pairs = [(90.0, 0.0, -90.0, 0.0, 20003931.4586), (0.0, 0.0, 0.0, 180.0, 20003931.4586),
             (0.0, 0.0, 0.5, 179.5, 19936288.579)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double, metres double")
    for row in df.withColumn("got", geodesic_distance(*[F.col(c) for c in "abcd"])).collect():
        assert abs(row.got - row.metres) < 1e-5 * row.metres
