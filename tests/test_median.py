"""The selection median equals Spark's exact median on every group."""

import random

from pyspark.sql import functions as F

from zonalake.operators.stats import bracketed_median


def _groups(spark):
    rng = random.Random(7)
    rows = []
    for g, size in enumerate([1, 2, 3, 4, 5, 10, 11, 250, 1001, 4000]):
        for _ in range(size):
            rows.append((g, float(rng.randint(0, 50)) if g % 2 else rng.random()))
    rows += [(20, 5.0)] * 30 + [(20, 1.0)] * 29 + [(21, None), (21, 2.0)]
    return spark.createDataFrame(rows, "g int, value double")


def test_bracketed_median_equals_exact(spark):
    df = _groups(spark)
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("value").alias("m")).collect()}
    # A coarse sketch with no margin misses the middle ranks of large groups,
    # which then take the exact fallback.
    for accuracy, margin in ((10_000, None), (50, None), (3, None), (5, 0.0)):
        got = {r.g: r.median for r in bracketed_median(df, ["g"], accuracy=accuracy, margin=margin,
                                                       extra=[F.count("_v").alias("n")]).collect()}
        assert got == want, (accuracy, margin)
