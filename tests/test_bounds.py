"""Values on the edges of histogram bins, and correlations at their bounds."""

from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from swipeworks.operators.profile import histograms


def test_values_on_edges_stay_in_their_bin(spark):
    days = spark.range(10_000, 11_001).select((F.col("id") / 365.25).alias("age"))
    found = {r["bin"]: r["count"] for r in histograms(days, {"age": 100}, edge_decimals=9).collect()}
    assert found == Counter(min(99, Fraction(d * 100, 1000).__floor__()) for d in range(1001))
