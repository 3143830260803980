"""Exact ranks and quantiles without a single-partition sort of raw rows.

The building block is a *value-count table*: one row per (group, distinct
value) with the number of rows holding it.  Rank offsets ("rows holding a
smaller value") come from a running sum over that table.  When it is large
it is range-partitioned into buckets of about a million distinct values; a
window runs inside each bucket and a tiny per-bucket totals table supplies
each bucket's offset.  A hot value is a single row of the value-count table,
so skew in the data never reaches one task.

From the offsets follow exact interpolated quantiles (pandas' default
"linear" method) and average ranks for Spearman correlation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeworks.session import store

# Distinct values per range bucket when ranking, and the most buckets used.
DISTINCT_PER_BUCKET = 1_000_000
MAX_BUCKETS = 16384
# Most ranges of values on each axis when counting pairs in the same order.
MAX_RANGES = 500


def materialize(df: DataFrame) -> DataFrame:
    """Compute a compact intermediate table once; see :func:`swipeworks.session.store`."""
    return store(df, "ranks")


def long_form(df: DataFrame, columns: list[str], value_type: str = "double",
              name: str = "column_name", value: str = "v") -> DataFrame:
    """Stack ``columns`` into (name, value) rows, NULL values dropped."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in columns
    ])).alias("__s")).select(f"__s.{name}", f"__s.{value}")
    return stacked.where(F.col(value).isNotNull())


def rank_offsets(counts: DataFrame, by: list[str], value: str = "v", weight: str = "n") -> DataFrame:
    """Add ``before``: the total weight of smaller values in the same group.

    ``counts`` holds one row per (by..., value) with a ``weight`` of 0 or
    more, and is read several times, so callers pass a stored table.  The
    number of range buckets follows from its size (about ``DISTINCT_PER_BUCKET`` distinct values each), so a small
    table takes one window per group and a large one never puts more than
    a bucket's worth of values in one task.
    """
    total = counts.count()
    buckets = max(1, min(MAX_BUCKETS, -(-total // DISTINCT_PER_BUCKET)))
    if buckets == 1:
        w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("before", F.coalesce(F.sum(weight).over(w), F.lit(0)))
    # Range partitions are ordered by (group, value); once materialised the
    # bucket ids are fixed, and within a group they rise with the value.
    ranged = materialize(counts.repartitionByRange(buckets, *by, value)
                         .withColumn("__bucket", F.spark_partition_id()))
    totals = ranged.groupBy(*by, "__bucket").agg(F.sum(weight).alias("__bn"))
    wt = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*by, "__bucket", F.coalesce(F.sum("__bn").over(wt), F.lit(0)).alias("__boff"))
    wi = (Window.partitionBy(*by, "__bucket").orderBy(value)
          .rowsBetween(Window.unboundedPreceding, -1))
    keyed = ranged.withColumn("__inb", F.coalesce(F.sum(weight).over(wi), F.lit(0)))
    out = keyed.join(totals, [*by, "__bucket"])
    return out.withColumn("before", F.col("__boff") + F.col("__inb")).drop("__boff", "__inb", "__bucket")


def exact_quantiles(long_df: DataFrame, probs: list[float], by: list[str],
                    value: str = "v") -> DataFrame:
    """Interpolated quantiles per group: (by..., p, q), pandas' linear rule.

    For n values the p-quantile sits at position p (n - 1); it is the value
    at the floor position plus the fraction times the gap to the value at
    the ceiling position.
    """
    counts = materialize(long_df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n")))
    ranked = rank_offsets(counts, by, value)
    sizes = counts.groupBy(*by).agg(F.sum("n").alias("__total"))
    targets = sizes.select(*by, "__total", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    pos = F.col("p") * (F.col("__total") - 1)
    targets = targets.select(*by, "p", F.floor(pos).cast("bigint").alias("__lo"),
                             F.ceil(pos).cast("bigint").alias("__hi"),
                             (pos - F.floor(pos)).alias("__frac"))
    # Each target position k matches the distinct value whose row span
    # [before, before + n) contains it: an equi-join on the group against
    # a handful of target rows, then a range filter.
    picks = targets.select(*by, "p", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("__lo").alias("k")),
        F.struct(F.lit(1).alias("side"), F.col("__hi").alias("k")))).alias("__t"))
    picks = picks.select(*by, "p", "__t.side", "__t.k")
    hit = ranked.join(F.broadcast(picks), by).where((F.col("k") >= F.col("before")) &
                                                    (F.col("k") < F.col("before") + F.col("n")))
    vals = hit.groupBy(*by, "p").agg(
        F.max(F.when(F.col("side") == 0, F.col(value))).alias("__vlo"),
        F.max(F.when(F.col("side") == 1, F.col(value))).alias("__vhi"))
    out = targets.join(vals, [*by, "p"])
    return out.select(*by, "p", (F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * F.col("__frac"))
                      .alias("q"))


def exact_median(df: DataFrame, value) -> float | None:
    """The median of all non-NULL values, interpolated; None without any."""
    values = df.select(F.lit(0).alias("all"), value.cast("double").alias("v")).where("v IS NOT NULL")
    found = exact_quantiles(values, [0.5], ["all"]).first()
    return found["q"] if found else None


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    values = {c: F.col(c).cast("double") for c in columns}
    moments = df.agg(*[F.struct(
        F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max")).alias(f"m{i}") for i, (c, v) in enumerate(values.items())])
    moments = moments.select(F.inline(F.array(*[f"m{i}" for i in range(len(columns))])))
    qs = exact_quantiles(long_form(df, columns), [0.25, 0.5, 0.75], ["column_name"])
    piv = qs.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n)
          for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return moments.join(piv, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def spearman(df: DataFrame, target: str, features: list[str], method: str = "spearman") -> DataFrame:
    """Signed correlation of each feature with ``target`` on pairwise-complete rows.

    Returns (feature, n, rho).  With ``method='spearman'`` both columns are
    replaced by average ranks (ties share the mean position) computed over
    the rows where both are present; ``'pearson'`` uses the raw values.
    ``'kendall'`` gives tau-b; any other name raises ``ValueError``.
    rho is NULL when either side is constant, and n 0 without such rows.  The work runs on the joint
    value-count table (feature, x, y) -> rows, never on raw rows.
    """
    if method not in ("spearman", "pearson", "kendall"):
        raise ValueError(f"unknown correlation method: {method}")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"),
                 F.col(target).cast("double").alias("y")) for c in features
    ])).alias("__p")).select("__p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    joint = pairs.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("w"))
    # The joint table is read four times below and is much smaller than
    # its input: compute it once.
    joint = materialize(joint)
    every = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    if method == "kendall":
        return every.join(kendall_tau(joint), "feature", "left").select("feature", F.coalesce("n", F.lit(0)).alias("n"), "rho")
    if method == "spearman":
        xs, ys = (rank_offsets(materialize(joint.groupBy("feature", side).agg(F.sum("w").alias("n"))), ["feature"], side)
                  for side in ("x", "y"))
        xs = xs.select("feature", "x", (F.col("before") + (F.col("n") + 1) / 2.0).alias("rx"))
        ys = ys.select("feature", "y", (F.col("before") + (F.col("n") + 1) / 2.0).alias("ry"))
        joint = joint.join(xs, ["feature", "x"]).join(ys, ["feature", "y"])
    else:
        joint = joint.withColumn("rx", F.col("x")).withColumn("ry", F.col("y"))
    found = weighted_pearson(joint, ["feature"], "rx", "ry", "w")
    return every.join(found, "feature", "left").select("feature", F.coalesce("n", F.lit(0)).alias("n"), "rho")


def rising_pairs(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The weight of all pairs of rows of which one has both the smaller x and the smaller y.

    Two different ranks of y agree in their leading bits down to one, where
    the smaller has 0 and the larger 1.  Rows lie by leading bits and then by
    x, so a running sum gives each row with a 1 the rows with a 0 and a smaller x.
    """
    x, y = (np.unique(v, return_inverse=True)[1] for v in (x, y))
    order, total = np.argsort(x, kind="stable"), 0.0
    for bit in reversed(range(int(y.max()).bit_length())):
        x, y, weight = x[order], y[order], weight[order]
        upper, head = (y >> bit & 1) == 1, y >> bit + 1
        lower = np.where(upper, 0.0, weight)
        before = np.cumsum(lower) - lower
        first = np.append(True, head[1:] != head[:-1])
        new = first | np.append(True, x[1:] != x[:-1])
        smaller = np.maximum.accumulate(np.where(new, before, 0.0)) - np.maximum.accumulate(np.where(first, before, 0.0))
        total += float(weight[upper] @ smaller[upper])
        order = np.argsort(y >> bit, kind="stable")
    return total


def kendall_tau(joint: DataFrame) -> DataFrame:
    """(feature, n, rho): Kendall's tau-b from counts ``w`` of value pairs ``x, y`` by feature.

    Both axes are cut at approximate quantiles, each of which is a range of
    its own.  Pairs in the same order then lie in one range of x, in one range
    of y but two of x, or in two of each.  The first two kinds are counted
    within a range and the last on the counts of a bounded grid.  A frequent
    value is such a quantile: its range holds no rising pair and is left out.
    Pairs in opposite order are what remains after all ties.
    """
    def ties(column: str) -> DataFrame:
        same = joint.groupBy("feature", column).agg(F.sum("w").cast("double").alias("c"))
        return same.groupBy("feature").agg(F.sum(F.col("c") * (F.col("c") - 1) / 2).alias(f"tied_{column}"))

    largest = joint.groupBy("feature").count().agg(F.max("count")).first()[0] or 0
    ranges = max(2, min(MAX_RANGES, -(-largest // max(1, DISTINCT_PER_BUCKET // 4))))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = {r["feature"]: [np.unique(r[c]) for c in ("x", "y")] for r in joint.groupBy("feature").agg(
        *[F.percentile_approx(c, shares, 10 * ranges).alias(c) for c in ("x", "y")]).collect()}

    def place(batches):
        """Add each value's range: even between two cuts, odd on a cut."""
        for batch in batches:
            names, found = batch.column("feature").dictionary_encode(), np.zeros((2, batch.num_rows), np.int64)
            codes = names.indices.to_numpy()
            for code, name in enumerate(names.dictionary.to_pylist()):
                rows = np.flatnonzero(codes == code)
                for own, side, column in zip(found, cuts[name], ("x", "y")):
                    values = batch.column(column).to_numpy()[rows]
                    at = np.searchsorted(side, values)
                    own[rows] = 2 * at + (side[np.minimum(at, len(side) - 1)] == values)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=[*batch.schema.names, "in_x", "in_y"])

    def count(table: pa.Table) -> pa.Table:
        found = rising_pairs(*[table.column(c).to_numpy() for c in ("x", "y", "w")])
        return pa.table({"feature": table.column("feature")[:1], "rising": [found]})

    placed = joint.select("feature", "x", "y", F.col("w").cast("double").alias("w")).mapInArrow(
        place, "feature string, x double, y double, w double, in_x bigint, in_y bigint")
    wide = lambda c: F.col(c).cast("double")
    # One pass deals every row to its range of x and its range of y.
    within = placed.select("feature", "w", F.explode(F.array(
        F.struct(F.lit("x").alias("kind"), F.col("in_x").alias("own"), F.col("x"), F.col("y")),
        F.struct(F.lit("y").alias("kind"), F.col("in_y").alias("own"), wide("in_x").alias("x"), F.col("y")))).alias("p"))
    within = within.where("p.own % 2 = 0").select("feature", "p.kind", "p.own", "p.x", "p.y", "w")
    grid = placed.groupBy("feature", "in_x", "in_y").agg(F.sum("w").alias("w")).select(
        "feature", F.lit("grid").alias("kind"), F.lit(0).cast("bigint").alias("own"), wide("in_x").alias("x"), wide("in_y").alias("y"), "w")
    rising = within.union(grid).groupBy("feature", "kind", "own").applyInArrow(count, "feature string, rising double")
    found = joint.groupBy("feature").agg(F.sum("w").alias("n"), F.sum(wide("w") * (wide("w") - 1) / 2).alias("tied_x_y"))
    for more in (rising.groupBy("feature").agg(F.sum("rising").alias("rising")), ties("x"), ties("y")):
        found = found.join(more, "feature")
    pairs = F.col("n").cast("double") * (F.col("n") - 1) / 2
    by_x, by_y = pairs - F.col("tied_x"), pairs - F.col("tied_y")
    falling = by_x - F.col("tied_y") + F.col("tied_x_y") - F.col("rising")
    tau = (F.col("rising") - falling) / (F.sqrt(by_x) * F.sqrt(by_y))
    return found.select("feature", "n", F.when((by_x > 0) & (by_y > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), tau))).alias("rho"))


def weighted_pearson(t: DataFrame, by: list[str], x: str, y: str, w: str) -> DataFrame:
    """Pearson correlation from weighted rows, centred for numerical stability."""
    mean = t.groupBy(*by).agg(F.sum(w).alias("n"),
                              (F.sum(F.col(w) * F.col(x)) / F.sum(w)).alias("__mx"),
                              (F.sum(F.col(w) * F.col(y)) / F.sum(w)).alias("__my"))
    c = t.join(F.broadcast(mean) if len(by) else mean, by)
    dx = F.col(x) - F.col("__mx")
    dy = F.col(y) - F.col("__my")
    agg = c.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.sum(F.col(w) * dx * dy).alias("__sxy"),
        F.sum(F.col(w) * dx * dx).alias("__sxx"),
        F.sum(F.col(w) * dy * dy).alias("__syy"))
    den = F.sqrt(F.col("__sxx") * F.col("__syy"))
    rho = F.when((F.col("__sxx") > 0) & (F.col("__syy") > 0), F.col("__sxy") / den)
    # Clip rounding noise only; greatest/least would turn a NULL into a bound.
    clipped = F.when(rho > 1.0, F.lit(1.0)).when(rho < -1.0, F.lit(-1.0)).otherwise(rho)
    return agg.select(*by, "n", clipped.alias("rho"))


# Width of the value bins of approximate quantiles, relative to the value.
BIN_WIDTH = 0.01


def group_quantiles(df: DataFrame, key: str, value: str, probs: list[float], width: float = BIN_WIDTH) -> DataFrame:
    """(key, p, n, q): per-group quantiles, off by at most half of ``width``.

    Values are counted in bins whose width is a fixed share of the value,
    with zero and negative values apart, so a group of any size takes a few
    thousand counts at most.
    """
    v = F.col(value).cast("double")
    step = math.log1p(width)
    middle = F.signum(v) * F.exp((F.floor(F.log(F.abs(v)) / step) + 0.5) * step)
    base = df.where(v.isNotNull()).select(key, F.when(v == 0, F.lit(0.0)).otherwise(middle).alias("v"))
    sizes = base.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return exact_quantiles(base, probs, [key]).join(sizes, key).select(key, "p", "n", "q")
