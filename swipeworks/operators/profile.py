"""Table profiles: duplicates, column summaries, top values, histograms.

Everything is a small number of aggregation passes.  Column-wise work is
done on a stacked (column, value) form so one shuffle serves every column;
top-k per column is taken in two phases (per hash bucket, then per column)
so no column's full value set is sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeworks.functions.time import is_date_text

TOPK_BUCKETS = 64


def row_summary(df: DataFrame) -> DataFrame:
    """Total, duplicate and unique rows (NULL equal to NULL) and column count."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    totals = groups.agg(F.sum("__n").alias("total"), F.count(F.lit(1)).alias("unique"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit("total_rows").alias("metric"), F.col("total").cast("bigint").alias("count")),
        F.struct(F.lit("duplicate_rows").alias("metric"), (F.col("total") - F.col("unique")).cast("bigint")
                 .alias("count")),
        F.struct(F.lit("unique_rows").alias("metric"), F.col("unique").cast("bigint").alias("count")),
        F.struct(F.lit("column_count").alias("metric"), F.lit(len(df.columns)).cast("bigint").alias("count")),
    )).alias("r")).select("r.*")


def _text(c: Column) -> Column:
    return c.cast("string")


def column_summary(df: DataFrame, order: Column | None = None) -> DataFrame:
    """Per column: type, first non-NULL example, distinct, NULL and repeated counts.

    ``order`` gives file order (defaults to the Parquet file path and row
    index).  Values are compared as stored, through their text form.
    """
    if order is None:
        order = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    cols = df.columns
    dtypes = dict(df.dtypes)
    examples = df.agg(*[
        F.min(F.when(F.col(c).isNotNull(), F.struct(order.alias("o"), _text(F.col(c)).alias("v"))))
        .getField("v").alias(c) for c in cols])
    examples = examples.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("example_value")) for c in cols
    ])).alias("e")).select("e.*")
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _text(F.col(c)).alias("value")) for c in cols
    ])).alias("s")).select("s.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = counts.groupBy("column_name").agg(
        F.count_if(F.col("value").isNotNull()).alias("n_unique_non_na"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("is_na"),
        F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("n_unique_dup"),
    )
    types = df.sparkSession.createDataFrame([(c, dtypes[c]) for c in cols], "column_name string, dtype string")
    out = F.broadcast(types).join(examples, "column_name", "left").join(summary, "column_name", "left")
    parse = F.when(F.col("dtype") == "string", is_date_text(F.col("example_value"))).otherwise(F.lit(False))
    return out.select(
        "column_name", "dtype", "example_value",
        F.coalesce("n_unique_non_na", F.lit(0)).cast("bigint").alias("n_unique_non_na"),
        F.coalesce("is_na", F.lit(0)).cast("bigint").alias("is_na"),
        F.coalesce("n_unique_dup", F.lit(0)).cast("bigint").alias("n_unique_dup"),
        F.coalesce(parse, F.lit(False)).alias("parseable_date_pos"),
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates and exact NULL counts per column.

    Values are stacked as (column, text) so each map task keeps one small
    sketch per column and the partial sketches merge in one shuffle.
    """
    cols = df.columns
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _text(F.col(c)).alias("value")) for c in cols
    ])).alias("s")).select("s.*")
    agg = stacked.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return agg


def top_values(df: DataFrame, columns: list[str], k: int = 5) -> DataFrame:
    """Distinct count and the k most common values of each text column.

    Ties are broken by value in code-point order; pct divides by all rows,
    NULL rows included.
    """
    total = df.agg(F.count(F.lit(1)).alias("t"))
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("s")).select("s.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"))
    order = [F.col("count").desc(), F.col("value").asc()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(TOPK_BUCKETS))
    local = counts.withColumn("__b", bucket).withColumn(
        "__r", F.row_number().over(Window.partitionBy("column_name", "__b").orderBy(*order)))
    local = local.where(F.col("__r") <= k).drop("__r", "__b")
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    ranked = ranked.where(F.col("rank") <= k)
    out = ranked.join(distinct, "column_name")
    t = total.first()["t"]
    return out.select("column_name", F.col("rank").cast("int").alias("rank"), "n_unique", "value",
                      "count", (F.lit(100.0) * F.col("count") / F.lit(float(t))).alias("pct"))


def histograms(df: DataFrame, bins: dict[str, int], edge_decimals: int | None = None) -> DataFrame:
    """Equal-width histogram per column; every bin listed, empty ones with 0.

    With ``edge_decimals`` places are rounded to so many decimals of a bin, so
    that rounding noise moves no value that lies on an edge.
    """
    cols = list(bins)
    long_df = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("s")).select("s.*").where(F.col("v").isNotNull())
    spec = df.sparkSession.createDataFrame([(c, b) for c, b in bins.items()], "column_name string, nb int")
    rng = long_df.groupBy("column_name").agg(F.min("v").alias("a"), F.max("v").alias("b"))
    rng = rng.join(F.broadcast(spec), "column_name")
    binned = long_df.join(F.broadcast(rng), "column_name")
    place = (F.col("v") - F.col("a")) * F.col("nb") / (F.col("b") - F.col("a"))
    raw = F.floor(place if edge_decimals is None else F.round(place, edge_decimals)).cast("int")
    binned = binned.withColumn("bin", F.when(F.col("a") == F.col("b"), F.lit(0))
                               .when(raw >= F.col("nb"), F.col("nb") - 1).otherwise(raw))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("column_name", "a", "b", "nb", F.explode(
        F.sequence(F.lit(0), F.when(F.col("a") == F.col("b"), F.lit(0)).otherwise(F.col("nb") - 1))).alias("bin"))
    span = F.col("b") - F.col("a")
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("a") + F.col("bin") * span / F.col("nb")).alias("lo"),
        (F.col("a") + (F.col("bin") + 1) * span / F.col("nb")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def densify_hours(counts: DataFrame, key: str = "hour") -> DataFrame:
    """Left-join counts onto all 24 hours of the day."""
    hours = counts.sparkSession.range(24).select(F.col("id").cast("int").alias(key))
    return hours.join(counts, key, "left")


def gaussian_density(df: DataFrame, value: str, by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per class on an evenly spaced grid.

    Bandwidth h = s n^(-1/5); the grid runs from min - 3h to max + 3h.  The
    kernel sum runs over the distinct-value table (value -> rows) with the
    grid exploded per distinct value, so cost is points x distinct values
    with no shuffle of raw rows.
    """
    base = df.where(F.col(value).isNotNull())
    stats = base.groupBy(by).agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp(value).alias("__s"),
                                 F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    stats = stats.where((F.col("__n") >= 2) & (F.col("__s") > 0))
    stats = stats.withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("__g0", F.col("__lo") - 3 * F.col("__h")).withColumn(
        "__step", ((F.col("__hi") + 3 * F.col("__h")) - (F.col("__lo") - 3 * F.col("__h"))) / F.lit(points - 1))
    vc = base.groupBy(by, value).agg(F.count(F.lit(1)).alias("__w"))
    joined = vc.join(F.broadcast(stats), by)
    grid = joined.select(by, value, "__w", "__n", "__h", "__g0", "__step",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("__g0") + F.col("point") * F.col("__step")
    u = (x - F.col(value)) / F.col("__h")
    contrib = F.col("__w") * F.exp(-0.5 * u * u)
    dens = grid.groupBy(by, "point").agg(
        F.sum(contrib).alias("__k"), F.first("__n").alias("__n"), F.first("__h").alias("__h"),
        F.first("__g0").alias("__g0"), F.first("__step").alias("__step"))
    return dens.select(
        F.col(by), F.col("point").cast("int").alias("point"),
        (F.col("__g0") + F.col("point") * F.col("__step")).alias("x"),
        (F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
