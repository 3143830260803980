"""Exploration reports over the training table, and the profiling job.

Exploration charts are re-expressed as the tables of
numbers behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeworks.functions import demographics as D
from swipeworks.operators import profile as P
from swipeworks.operators.ranks import describe, exact_quantiles, group_quantiles, long_form
from swipeworks.plans.common import train_rows
from swipeworks.session import scratch_path
from swipeworks.sources.sinks import read_csv, write_csv
from swipeworks.sources.transactions import NUMERIC_COLUMNS, distinct_rows, read_raw

HISTOGRAM_BINS = {c: (50 if c == "amt" else 30) for c in NUMERIC_COLUMNS}


def row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, duplicate and unique rows and column count of the raw training table."""
    return P.row_summary(read_raw(spark, data_dir, "card_txn_train"))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the raw training table."""
    return P.column_summary(read_raw(spark, data_dir, "card_txn_train"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct and exact NULL counts of every raw training column."""
    return P.approx_column_profile(read_raw(spark, data_dir, "card_txn_train"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of numeric columns."""
    return describe(train_rows(spark, data_dir), NUMERIC_COLUMNS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and five most common values of every text column."""
    raw = read_raw(spark, data_dir, "card_txn_train")
    text = [c for c, t in raw.dtypes if t == "string"]
    return P.top_values(distinct_rows(raw), text, 5)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the numeric columns (50 bins for the amount)."""
    return P.histograms(train_rows(spark, data_dir), HISTOGRAM_BINS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per fraud label."""
    counts = train_rows(spark, data_dir).groupBy("is_fraud").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("is_fraud", "count",
                         (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows in each hour of the day."""
    df = train_rows(spark, data_dir).where(F.col("ts").isNotNull())
    counts = df.groupBy(F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("count"))
    out = P.densify_hours(counts)
    return out.select("hour", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, total and fraud percentage for every hour of the day."""
    df = train_rows(spark, data_dir).where(F.col("ts").isNotNull())
    counts = df.groupBy(F.hour("ts").alias("hour")).agg(
        F.count_if(F.col("is_fraud") == 1).alias("positives"), F.count(F.lit(1)).alias("total"))
    out = P.densify_hours(counts)
    pos = F.coalesce("positives", F.lit(0)).cast("bigint")
    tot = F.coalesce("total", F.lit(0)).cast("bigint")
    return out.select("hour", pos.alias("positives"), tot.alias("total"),
                      F.coalesce(F.try_divide(F.lit(100.0) * pos, F.when(tot != 0, tot)), F.lit(0.0))
                      .alias("rate_pct"))


def winsorized_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Amounts clipped to their 1st and 99th percentiles, 50 shared bins per class."""
    df = train_rows(spark, data_dir).select("amt", "is_fraud")
    qs = exact_quantiles(long_form(df, ["amt"]), [0.01, 0.99], ["column_name"]).collect()
    q = {r["p"]: r["q"] for r in qs}
    p1, p99 = q.get(0.01), q.get(0.99)
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"),
                                    F.explode(F.array(F.lit(0), F.lit(1))).alias("is_fraud"))
    if p1 is None:
        return grid.select("is_fraud", "bin", F.lit(None).cast("double").alias("lo"),
                           F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("count"))
    c = F.least(F.greatest(F.col("amt"), F.lit(p1)), F.lit(p99))
    if p99 == p1:
        b = F.lit(0)
    else:
        raw = F.floor((c - F.lit(p1)) * F.lit(bins) / F.lit(p99 - p1)).cast("int")
        b = F.when(raw >= bins, F.lit(bins - 1)).otherwise(raw)
    counts = df.where(F.col("amt").isNotNull()).groupBy("is_fraud", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, ["is_fraud", "bin"], "left")
    lo = F.lit(p1) + F.col("bin") * F.lit(p99 - p1) / F.lit(bins)
    return out.select("is_fraud", "bin", lo.alias("lo"), (lo + F.lit((p99 - p1) / bins)).alias("hi"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the amount per fraud class, 200 grid points."""
    df = train_rows(spark, data_dir).select("amt", "is_fraud")
    return P.gaussian_density(df, "amt", "is_fraud", 200)


def age_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of cardholder age, 200 grid points."""
    ages = train_rows(spark, data_dir).select(D.age_days("dob_date", "ts").alias("age"), F.lit(0).alias("all"))
    return P.gaussian_density(ages, "age", "all", 200).drop("all")


def age_and_small_amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholder age in 100 bins and amounts below 500 in 40 bins."""
    values = train_rows(spark, data_dir).select(
        D.age_days("dob_date", "ts").alias("age"), F.when(F.col("amt") < 500, F.col("amt")).alias("amt_under_500"))
    return P.histograms(values, {"age": 100, "amt_under_500": 40}, edge_decimals=9).withColumnRenamed("column_name", "series")


CODED_COLUMNS = ["cc_num", "category", "merchant", "city", "state", "job"]


def unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of coded columns in held-out and live transactions that training never had."""
    def stacked(df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CODED_COLUMNS])
        return df.select("table_name", F.explode(pairs).alias("p")).select("table_name", "p.*")

    live = read_raw(spark, data_dir, "txn_feed").groupBy("trans_num").agg(
        F.min_by(F.struct(*CODED_COLUMNS), "delivery_seq").alias("r")).select(F.lit("txn_feed").alias("table_name"), "r.*")
    held = distinct_rows(read_raw(spark, data_dir, "card_txn_test")).select(
        F.lit("card_txn_test").alias("table_name"), *CODED_COLUMNS)
    counts = stacked(held.union(live)).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    known = stacked(read_raw(spark, data_dir, "card_txn_train").withColumn("table_name", F.lit("train"))).select(
        "column_name", "value", F.lit(True).alias("known")).distinct()
    unseen = F.col("value").isNotNull() & F.col("known").isNull()
    found = counts.join(known, ["column_name", "value"], "left").groupBy("table_name", "column_name").agg(
        F.count("value").alias("distinct_values"), F.count_if(unseen).alias("unseen_values"),
        F.coalesce(F.sum(F.when(unseen, F.col("n"))), F.lit(0)).alias("unseen_rows"), F.sum("n").alias("total"))
    every = spark.createDataFrame([(t, c) for t in ("card_txn_test", "txn_feed") for c in CODED_COLUMNS],
                                  "table_name string, column_name string")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", none("distinct_values"), none("unseen_values"), none("unseen_rows"),
        (100.0 * F.col("unseen_rows") / F.col("total")).alias("unseen_pct"))


def monthly_category_pivot(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Mean amount per month of ``year`` and category, inner empty months NULL."""
    df = train_rows(spark, data_dir).where(F.year("ts") == year)
    cells = df.groupBy("category", F.last_day("ts").alias("month_end")).agg(
        F.avg("amt").alias("mean_amt"), F.count(F.lit(1)).alias("n"))
    span = cells.groupBy("category").agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    months = span.select("category", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                         .alias("m"))
    months = months.select("category", F.last_day("m").alias("month_end"))
    out = months.join(cells, ["category", "month_end"], "left")
    return out.select("month_end", "category", "mean_amt", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def age_band_stats(spark: SparkSession, data_dir: str, min_n: int = 50) -> DataFrame:
    """Count, mean and deviation per category and five-year age band.

    Means and deviations of bands with fewer than ``min_n`` rows are hidden.
    """
    df = train_rows(spark, data_dir)
    age = F.datediff(F.to_date("ts"), F.col("dob_date")).cast("double") / F.lit(365.25)
    banded = df.withColumn("band", D.report_age_band(age)).where(F.col("band").isNotNull())
    stats = banded.groupBy("category", "band").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amt").alias("m"), F.stddev_samp("amt").alias("s"))
    cats = df.select("category").distinct()
    grid = cats.select("category", F.explode(F.array(*[F.lit(b) for b in D.report_age_labels()]))
                       .alias("band"))
    out = grid.join(stats, ["category", "band"], "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select("category", "band", n.alias("n"),
                      F.when(n >= min_n, F.col("m")).alias("mean_amt"),
                      F.when(n >= min_n, F.col("s")).alias("std_amt"))


def travel_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean travel amount per calendar month, pooling years."""
    df = train_rows(spark, data_dir).where((F.col("category") == "travel") & F.col("ts").isNotNull())
    cells = df.groupBy(F.month("ts").alias("month")).agg(F.count(F.lit(1)).alias("n"),
                                                       F.avg("amt").alias("mean_amt"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    out = months.join(cells, "month", "left")
    return out.select("month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_amt")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount percentiles per category, within one per cent, from counts in narrow value bins."""
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    out = group_quantiles(train_rows(spark, data_dir), "category", "amt", probs)
    return out.select("category", "p", "n", F.col("q").alias("amt_q"))


def dataset_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile every column of both raw tables and write it, plus row summaries.

    Writes ``<out>/column_profile`` and ``<out>/row_summary`` as headered
    CSV (replacing earlier runs) and returns the written profile.
    """
    out = out_dir or scratch_path(spark, "dataset-profile")
    profiles, summaries = [], []
    for name in ("card_txn_train", "card_txn_test"):
        raw = read_raw(spark, data_dir, name)
        profiles.append(P.column_summary(raw).select(F.lit(name).alias("table_name"), "*"))
        summaries.append(P.row_summary(raw).select(F.lit(name).alias("table_name"), "*"))
    profile = profiles[0].unionByName(profiles[1])
    summary = summaries[0].unionByName(summaries[1])
    write_csv(profile.coalesce(1), f"{out}/column_profile")
    write_csv(summary.coalesce(1), f"{out}/row_summary")
    schema = ("table_name string, column_name string, dtype string, example_value string, "
              "n_unique_non_na bigint, is_na bigint, n_unique_dup bigint, parseable_date_pos boolean")
    return read_csv(spark, f"{out}/column_profile", schema)


DISTINCT_TRAIN = "(SELECT DISTINCT * FROM card_txn_train)"
SQL_TS = ("CASE WHEN regexp_full_match(trim(trans_date_trans_time), "
          "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
          "THEN try_strptime(trim(trans_date_trans_time), '%Y-%m-%d %H:%M:%S') END")

# DuckDB statements giving the expected result of the jobs above.
DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM {DISTINCT_TRAIN}"
    for c in NUMERIC_COLUMNS)

CLASS_BALANCE_SQL = f"""
SELECT is_fraud, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM {DISTINCT_TRAIN} GROUP BY is_fraud
"""

VOLUME_BY_HOUR_SQL = f"""
WITH h AS (SELECT hour({SQL_TS}) AS hour FROM {DISTINCT_TRAIN})
SELECT CAST(g.hour AS INT) AS hour, count(h.hour) AS count
FROM range(24) g(hour) LEFT JOIN h ON h.hour = g.hour GROUP BY g.hour
"""

FRAUD_RATE_BY_HOUR_SQL = f"""
WITH h AS (SELECT hour({SQL_TS}) AS hour, is_fraud FROM {DISTINCT_TRAIN})
SELECT CAST(g.hour AS INT) AS hour, count(*) FILTER (WHERE h.is_fraud = 1) AS positives, count(h.hour) AS total,
       CASE WHEN count(h.hour) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE h.is_fraud = 1) / count(h.hour) END AS rate_pct
FROM range(24) g(hour) LEFT JOIN h ON h.hour = g.hour GROUP BY g.hour
"""

TRAVEL_SEASONALITY_SQL = f"""
WITH t AS (SELECT month({SQL_TS}) AS m, amt FROM {DISTINCT_TRAIN} WHERE category = 'travel' AND {SQL_TS} IS NOT NULL)
SELECT CAST(g.m AS INT) AS month, count(t.m) AS n, avg(t.amt) AS mean_amt
FROM range(1, 13) g(m) LEFT JOIN t ON t.m = g.m GROUP BY g.m
"""

ROW_SUMMARY_SQL = """
WITH g AS (SELECT count(*) AS n FROM card_txn_train GROUP BY ALL_COLUMNS_PLACEHOLDER),
s AS (SELECT sum(n) AS total, count(*) AS uniq FROM g)
SELECT 'total_rows' AS metric, CAST(total AS BIGINT) AS count FROM s
UNION ALL SELECT 'duplicate_rows', CAST(total - uniq AS BIGINT) FROM s
UNION ALL SELECT 'unique_rows', CAST(uniq AS BIGINT) FROM s
UNION ALL SELECT 'column_count', 22 FROM s
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(c for c in (
    "trans_num trans_date_trans_time cc_num merchant category amt first last gender street city state zip lat "
    "long city_pop job dob unix_time merch_lat merch_long is_fraud").split()))

HISTOGRAMS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (WITH v AS (SELECT CAST({c} AS DOUBLE) AS v FROM {DISTINCT_TRAIN} WHERE {c} IS NOT NULL),
r AS (SELECT min(v) AS a, max(v) AS b FROM v),
b AS (SELECT CASE WHEN r.a = r.b THEN 0 ELSE least(CAST(floor((v - r.a) * {n} / (r.b - r.a)) AS INT), {n - 1}) END
             AS bin FROM v CROSS JOIN r),
g AS (SELECT CAST(i AS INT) AS bin FROM r, range(CASE WHEN r.a = r.b THEN 1 ELSE {n} END) t(i))
SELECT '{c}' AS column_name, g.bin, r.a + g.bin * (r.b - r.a) / {n} AS lo, r.a + (g.bin + 1) * (r.b - r.a) / {n} AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM g CROSS JOIN r)""" for c, n in HISTOGRAM_BINS.items())

_TEXT_COLUMNS = ["trans_num", "trans_date_trans_time", "merchant", "category", "first", "last", "gender",
                 "street", "city", "state", "job", "dob"]

TOP_VALUES_SQL = f"""
WITH t AS {DISTINCT_TRAIN}, n AS (SELECT count(*) AS n FROM t),
s AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM t" for c in _TEXT_COLUMNS)}),
c AS (SELECT column_name, value, count(*) AS count FROM s WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank,
             count(*) OVER (PARTITION BY column_name) AS n_unique FROM c)
SELECT column_name, CAST(rank AS INT) AS rank, n_unique, value, count, 100.0 * count / n.n AS pct
FROM r CROSS JOIN n WHERE rank <= 5
"""

_BAND_CASE = "CASE " + " ".join(
    (f"WHEN age >= {lo} AND age <= {hi} THEN '{lo}-{hi}'" if i == 0 else
     f"WHEN age > {lo} AND age <= {hi} THEN '{lo}-{hi}'")
    for i, (lo, hi) in enumerate(zip(D.REPORT_AGE_EDGES[:-1], D.REPORT_AGE_EDGES[1:]))) + " END"

AGE_BAND_STATS_SQL = f"""
WITH t AS (SELECT category, amt, date_diff('day', CASE WHEN regexp_full_match(dob, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                 THEN try_cast(dob AS DATE) END, CAST({SQL_TS} AS DATE)) / 365.25 AS age FROM {DISTINCT_TRAIN}),
b AS (SELECT category, amt, {_BAND_CASE} AS band FROM t),
s AS (SELECT category, band, count(*) AS n, avg(amt) AS m, stddev_samp(amt) AS sd FROM b
      WHERE band IS NOT NULL GROUP BY 1, 2),
g AS (SELECT c.category, v.band FROM (SELECT DISTINCT category FROM {DISTINCT_TRAIN}) c
      CROSS JOIN (VALUES {", ".join(f"('{x}')" for x in D.report_age_labels())}) v(band))
SELECT g.category, g.band, coalesce(s.n, 0) AS n, CASE WHEN coalesce(s.n, 0) >= 50 THEN s.m END AS mean_amt,
       CASE WHEN coalesce(s.n, 0) >= 50 THEN s.sd END AS std_amt
FROM g LEFT JOIN s ON g.category = s.category AND g.band = s.band
"""

MONTHLY_CATEGORY_PIVOT_SQL = f"""
WITH y AS (SELECT category, amt, last_day({SQL_TS}) AS me FROM {DISTINCT_TRAIN} WHERE year({SQL_TS}) = 2020),
cells AS (SELECT category, me, avg(amt) AS m, count(*) AS n FROM y GROUP BY 1, 2),
span AS (SELECT category, min(me) AS lo, max(me) AS hi FROM cells GROUP BY 1),
months AS (SELECT DISTINCT category, last_day(CAST(g AS DATE)) AS me
           FROM span, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                      INTERVAL 1 MONTH) s(g))
SELECT months.me AS month_end, months.category, cells.m AS mean_amt, coalesce(cells.n, 0) AS n
FROM months LEFT JOIN cells ON months.category = cells.category AND months.me = cells.me
"""

WINSORIZED_HISTOGRAM_SQL = f"""
WITH q AS (SELECT quantile_cont(amt, 0.01) AS p1, quantile_cont(amt, 0.99) AS p99 FROM {DISTINCT_TRAIN}),
c AS (SELECT is_fraud, CASE WHEN q.p1 = q.p99 THEN 0
        ELSE least(CAST(floor((least(greatest(amt, q.p1), q.p99) - q.p1) * 50 / (q.p99 - q.p1)) AS INT), 49) END AS bin
      FROM {DISTINCT_TRAIN} CROSS JOIN q WHERE amt IS NOT NULL),
g AS (SELECT CAST(f AS INT) AS is_fraud, CAST(b AS INT) AS bin FROM range(2) x(f), range(50) y(b))
SELECT g.is_fraud, g.bin, q.p1 + g.bin * (q.p99 - q.p1) / 50 AS lo,
       q.p1 + g.bin * (q.p99 - q.p1) / 50 + (q.p99 - q.p1) / 50 AS hi,
       (SELECT count(*) FROM c WHERE c.is_fraud = g.is_fraud AND c.bin = g.bin) AS count
FROM g CROSS JOIN q
"""

_AGE_SQL = ("datediff('day', CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(dob AS DATE) END, "
            f"CAST({SQL_TS} AS DATE)) / 365.25")

AGE_DENSITY_CURVE_SQL = f"""
WITH a AS (SELECT {_AGE_SQL} AS x FROM {DISTINCT_TRAIN}), v AS (SELECT x, count(*) AS w FROM a WHERE x IS NOT NULL GROUP BY x),
s AS (SELECT count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM a),
g AS (SELECT CAST(i AS INT) AS point, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x, n, h FROM s, range(200) r(i))
SELECT point, g.x, sum(w * exp(-pow((g.x - v.x) / h, 2) / 2)) / any_value(n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, g.x
"""

UNSEEN_VALUES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values,
       count(DISTINCT {c}) FILTER (WHERE {c} NOT IN (SELECT {c} FROM card_txn_train WHERE {c} IS NOT NULL)) AS unseen_values,
       count(*) FILTER (WHERE {c} NOT IN (SELECT {c} FROM card_txn_train WHERE {c} IS NOT NULL)) AS unseen_rows,
       100.0 * unseen_rows / count(*) AS unseen_pct
FROM (SELECT trans_num, arg_min_null({c}, {o}) AS {c} FROM {t} GROUP BY trans_num)"""
    for t, o in (("card_txn_test", "unix_time"), ("txn_feed", "delivery_seq")) for c in CODED_COLUMNS)
