"""Encoders fitted on training rows and applied to held-out transactions.

Every job fits on the distinct training rows and scores the distinct
held-out rows; the held-out table never influences a fitted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.functions import demographics as D
from swipeworks.functions import geo as G
from swipeworks.functions import time as T
from swipeworks.operators import encoders as E
from swipeworks.operators.lookup import Lookup
from swipeworks.operators.ranks import group_quantiles
from swipeworks.plans.common import test_rows, train_rows
from swipeworks.plans.feature_sets import fit_concurrently


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates and population of held-out rows, gaps filled with training means."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    fitted = E.MeanImputer().fit(train)
    return fitted.transform(test).select("trans_num", "lat", "long", "merch_lat", "merch_long", "city_pop")


def impute_age_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day age of held-out rows, gaps filled with the training median (or 40)."""
    train = train_rows(spark, data_dir).withColumn("age", D.age_days("dob_date", "ts"))
    test = test_rows(spark, data_dir).withColumn("age", D.age_days("dob_date", "ts"))
    fitted = E.MedianImputer("age", 40.0).fit(train)
    return fitted.transform(test).select("trans_num", "age")


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds recomputed from the time text; gaps take the training median."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    m = E.EpochMedianImputer().fit(train, T.epoch_seconds("ts"))
    return test.select("trans_num", F.coalesce(T.epoch_seconds("ts").cast("double"),
                                               F.lit(m)).alias("unix_time"))


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-vocabulary codes of category, job, state and merchant."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    fitted = E.OrdinalEncoder().fit(train)
    return fitted.transform(test).select("trans_num", "category_code", "job_code", "state_code",
                                         "merchant_code")


def count_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training counts of merchant and category, and their product."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    df = E.CountEncoder("merchant", "merchant_txn_count").fit(train).transform(test)
    df = E.CountEncoder("category", "__cat_count").fit(train).transform(df)
    return df.select("trans_num", "merchant_txn_count",
                     (F.col("merchant_txn_count").cast("double") * F.col("__cat_count").cast("double"))
                     .alias("merchant_cat_scale"))


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training shares of the row's city and merchant."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    df = E.FrequencyEncoder("city", "city_freq").fit(train).transform(test)
    df = E.FrequencyEncoder("merchant", "merchant_freq").fit(train).transform(df)
    return df.select("trans_num", "city_freq", "merchant_freq")


def mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training amount of the row's merchant and job."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    df = E.MeanEncoder("merchant", "merchant_mean_amt").fit(train).transform(test)
    df = E.MeanEncoder("job", "job_mean_amt").fit(train).transform(df)
    return df.select("trans_num", "merchant_mean_amt", "job_mean_amt")


def category_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mean and deviation with global fallbacks."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    return (E.CategoryMoments().fit(train).transform(test)
            .select("trans_num", "category_mean_amt", "category_std_amt"))


def travel_month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training travel amount of the row's calendar month."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    return E.SegmentMonthMean().fit(train).transform(test).select("trans_num", "travel_month_mean")


def oof_card_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold card means for training rows, full means for held-out rows."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    fitted = E.OutOfFoldMean().fit(train)
    tr = fitted.transform_training(train).select(F.lit("train").alias("split"), "trans_num", "cust_mean_amt")
    te = fitted.transform(test).select(F.lit("test").alias("split"), "trans_num", "cust_mean_amt")
    return tr.unionByName(te)


def category_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount over its category's training mean and median."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    fitted = E.GroupRatio("category", "amt_vs_cat_mean", "amt_vs_cat_median").fit(train)
    return fitted.transform(test).select("trans_num", "amt_vs_cat_mean", "amt_vs_cat_median")


def category_daypart_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount over the training mean and median of its category and daypart."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    fitted = E.GroupRatio(["category", "__daypart"], "amt_vs_catHour_mean",
                          "amt_vs_catHour_median").fit(train, E.daypart_key())
    return fitted.transform(test).select("trans_num", "amt_vs_catHour_mean", "amt_vs_catHour_median")


def category_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score within the training category and outlier flag."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    return E.GroupZScore().fit(train).transform(test).select("trans_num", "amt_z_cat", "amt_outlier_cat")


def global_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score against all training amounts and outlier flag."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    return E.GlobalZScore().fit(train).transform(test).select("trans_num", "amt_z", "amt_outlier")


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median/MAD z-score against training amounts and outlier flag."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    return (E.RobustZScore().fit(train).transform(test)
            .select("trans_num", "amt_z_robust", "amt_outlier_robust"))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance over age, night flag times global z, category z times late flag."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    fitted = fit_concurrently({"global": lambda: E.GlobalZScore().fit(train),
                               "group": lambda: E.GroupZScore().fit(train)})
    df = fitted["group"].transform(fitted["global"].transform(test))
    h = F.hour("ts")
    age = D.age_elapsed("dob_date", "ts")
    return df.select(
        "trans_num",
        (G.distance_degrees() / (age + F.lit(1.0))).alias("dist_age_ratio"),
        (T.flag(T.night_window(h)).cast("double") * F.col("amt_z")).alias("is_fraud_time_amt_z"),
        (F.col("amt_z_cat") * T.flag(h.isin(22, 23)).cast("double")).alias("amt_z_cat_peak"),
    )


def category_outlier_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: held-out rows, amount outliers, fraud, and fraud among outliers."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    scored = E.GroupZScore().fit(train).transform(test.select("trans_num", "category", "amt", "is_fraud"))
    out = F.col("amt_outlier_cat") == 1
    fraud = F.col("is_fraud") == 1
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(out).alias("outliers"),
        F.count_if(fraud).alias("fraud"),
        F.count_if(out & fraud).alias("fraud_outliers"),
    )


def outlier_flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows by their three outlier flags and fraud label."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    fitted = fit_concurrently({"group": lambda: E.GroupZScore().fit(train),
                               "global": lambda: E.GlobalZScore().fit(train),
                               "robust": lambda: E.RobustZScore().fit(train)})
    df = test.select("trans_num", "category", "amt", "is_fraud")
    for name in ("group", "global", "robust"):
        df = fitted[name].transform(df)
    return (df.groupBy("amt_outlier_cat", "amt_outlier", "amt_outlier_robust", "is_fraud")
            .agg(F.count(F.lit(1)).alias("count")))


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out amount over its training category's median, estimated within one per cent."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    med = group_quantiles(train, "category", "amt", [0.5]).select("category", F.col("q").alias("__med"))
    df = Lookup(med, ["category"]).attach(test)
    return df.select("trans_num", F.try_divide(F.col("amt"), F.when(F.col("__med") != 0, F.col("__med")))
                     .alias("amt_vs_cat_median"))


DISTINCT_TRAIN = "(SELECT DISTINCT * FROM card_txn_train)"
DISTINCT_TEST = "(SELECT DISTINCT * FROM card_txn_test)"

# DuckDB statements giving the expected result of the jobs above.
CATEGORY_OUTLIER_FRAUD_SQL = f"""
WITH s AS (SELECT category, avg(amt) AS m, stddev_samp(amt) AS sd FROM {DISTINCT_TRAIN} GROUP BY category),
z AS (SELECT t.category, t.is_fraud,
        CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (t.amt - s.m) / s.sd END AS z
      FROM {DISTINCT_TEST} t LEFT JOIN s ON t.category = s.category)
SELECT category, count(*) AS rows,
       count(*) FILTER (WHERE abs(z) > 3) AS outliers,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud,
       count(*) FILTER (WHERE abs(z) > 3 AND is_fraud = 1) AS fraud_outliers
FROM z GROUP BY category
"""

CATEGORY_ZSCORE_SQL = f"""
WITH s AS (SELECT category, avg(amt) AS m, stddev_samp(amt) AS sd FROM {DISTINCT_TRAIN} GROUP BY category),
z AS (SELECT t.trans_num, CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (t.amt - s.m) / s.sd END AS z
      FROM {DISTINCT_TEST} t LEFT JOIN s ON t.category = s.category)
SELECT trans_num, z AS amt_z_cat, CASE WHEN abs(z) > 3 THEN 1 ELSE 0 END AS amt_outlier_cat FROM z
"""

GLOBAL_ZSCORE_SQL = f"""
WITH s AS (SELECT avg(amt) AS m, CASE WHEN stddev_samp(amt) IS NULL OR stddev_samp(amt) = 0 THEN 1.0
                                     ELSE stddev_samp(amt) END AS sd FROM {DISTINCT_TRAIN})
SELECT t.trans_num, (t.amt - s.m) / s.sd AS amt_z,
       CASE WHEN abs((t.amt - s.m) / s.sd) > 3 THEN 1 ELSE 0 END AS amt_outlier
FROM {DISTINCT_TEST} t CROSS JOIN s
"""

ROBUST_ZSCORE_SQL = f"""
WITH m AS (SELECT median(amt) AS m FROM {DISTINCT_TRAIN}),
d AS (SELECT CASE WHEN median(abs(amt - m.m)) = 0 THEN 1.0 ELSE median(abs(amt - m.m)) END AS mad
      FROM {DISTINCT_TRAIN} CROSS JOIN m)
SELECT t.trans_num, 0.6745 * (t.amt - m.m) / d.mad AS amt_z_robust,
       CASE WHEN abs(0.6745 * (t.amt - m.m) / d.mad) > 3.5 THEN 1 ELSE 0 END AS amt_outlier_robust
FROM {DISTINCT_TEST} t CROSS JOIN m CROSS JOIN d
"""

CATEGORY_MOMENTS_SQL = f"""
WITH g AS (SELECT avg(amt) AS m, stddev_samp(amt) AS sd FROM {DISTINCT_TRAIN}),
s AS (SELECT category, avg(amt) AS m, stddev_samp(amt) AS sd FROM {DISTINCT_TRAIN} GROUP BY category)
SELECT t.trans_num, coalesce(s.m, g.m) AS category_mean_amt,
       coalesce(CASE WHEN s.sd = 0 THEN NULL ELSE s.sd END, g.sd) AS category_std_amt
FROM {DISTINCT_TEST} t CROSS JOIN g LEFT JOIN s ON t.category = s.category
"""

COUNT_ENCODING_SQL = f"""
WITH mc AS (SELECT merchant, count(*) AS n FROM {DISTINCT_TRAIN} GROUP BY merchant),
cc AS (SELECT category, count(*) AS n FROM {DISTINCT_TRAIN} GROUP BY category)
SELECT t.trans_num, coalesce(mc.n, 0) AS merchant_txn_count,
       CAST(coalesce(mc.n, 0) AS DOUBLE) * CAST(coalesce(cc.n, 0) AS DOUBLE) AS merchant_cat_scale
FROM {DISTINCT_TEST} t LEFT JOIN mc ON t.merchant IS NOT DISTINCT FROM mc.merchant
LEFT JOIN cc ON t.category IS NOT DISTINCT FROM cc.category
"""

FREQUENCY_ENCODING_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM {DISTINCT_TRAIN}),
c AS (SELECT city, count(*) AS k FROM {DISTINCT_TRAIN} GROUP BY city),
m AS (SELECT merchant, count(*) AS k FROM {DISTINCT_TRAIN} GROUP BY merchant)
SELECT t.trans_num, c.k / n.n AS city_freq, m.k / n.n AS merchant_freq
FROM {DISTINCT_TEST} t CROSS JOIN n LEFT JOIN c ON t.city IS NOT DISTINCT FROM c.city
LEFT JOIN m ON t.merchant IS NOT DISTINCT FROM m.merchant
"""

MEAN_ENCODING_SQL = f"""
WITH m AS (SELECT merchant, avg(amt) AS v FROM {DISTINCT_TRAIN} WHERE merchant IS NOT NULL GROUP BY merchant),
j AS (SELECT job, avg(amt) AS v FROM {DISTINCT_TRAIN} WHERE job IS NOT NULL GROUP BY job)
SELECT t.trans_num, m.v AS merchant_mean_amt, j.v AS job_mean_amt
FROM {DISTINCT_TEST} t LEFT JOIN m ON t.merchant = m.merchant LEFT JOIN j ON t.job = j.job
"""

CATEGORY_RATIOS_SQL = f"""
WITH s AS (SELECT category, avg(amt) AS m, median(amt) AS med FROM {DISTINCT_TRAIN} GROUP BY category)
SELECT t.trans_num, CASE WHEN s.m <> 0 THEN t.amt / s.m END AS amt_vs_cat_mean,
       CASE WHEN s.med <> 0 THEN t.amt / s.med END AS amt_vs_cat_median
FROM {DISTINCT_TEST} t LEFT JOIN s ON t.category = s.category
"""

IMPUTE_MEANS_SQL = f"""
WITH g AS (SELECT avg(lat) AS lat, avg(long) AS long, avg(merch_lat) AS merch_lat,
                  avg(merch_long) AS merch_long, avg(CAST(city_pop AS DOUBLE)) AS city_pop
           FROM {DISTINCT_TRAIN})
SELECT t.trans_num, coalesce(t.lat, g.lat) AS lat, coalesce(t.long, g.long) AS long,
       coalesce(t.merch_lat, g.merch_lat) AS merch_lat, coalesce(t.merch_long, g.merch_long) AS merch_long,
       coalesce(CAST(t.city_pop AS DOUBLE), g.city_pop) AS city_pop
FROM {DISTINCT_TEST} t CROSS JOIN g
"""

OUTLIER_FLAG_CROSSTAB_SQL = f"""
WITH s AS (SELECT category, avg(amt) AS m, stddev_samp(amt) AS sd FROM {DISTINCT_TRAIN} GROUP BY category),
g AS (SELECT avg(amt) AS m, CASE WHEN stddev_samp(amt) IS NULL OR stddev_samp(amt) = 0 THEN 1.0
                                 ELSE stddev_samp(amt) END AS sd FROM {DISTINCT_TRAIN}),
r AS (SELECT median(amt) AS m FROM {DISTINCT_TRAIN}),
d AS (SELECT CASE WHEN median(abs(amt - r.m)) = 0 THEN 1.0 ELSE median(abs(amt - r.m)) END AS mad
      FROM {DISTINCT_TRAIN} CROSS JOIN r),
f AS (SELECT CASE WHEN s.sd IS NOT NULL AND s.sd <> 0 AND abs((t.amt - s.m) / s.sd) > 3 THEN 1 ELSE 0 END
               AS amt_outlier_cat,
             CASE WHEN abs((t.amt - g.m) / g.sd) > 3 THEN 1 ELSE 0 END AS amt_outlier,
             CASE WHEN abs(0.6745 * (t.amt - r.m) / d.mad) > 3.5 THEN 1 ELSE 0 END AS amt_outlier_robust,
             t.is_fraud
      FROM {DISTINCT_TEST} t LEFT JOIN s ON t.category = s.category CROSS JOIN g CROSS JOIN r CROSS JOIN d)
SELECT amt_outlier_cat, amt_outlier, amt_outlier_robust, is_fraud, count(*) AS count
FROM f GROUP BY ALL
"""

SQL_TS = ("CASE WHEN regexp_full_match(trim(trans_date_trans_time), "
          "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
          "THEN try_strptime(trim(trans_date_trans_time), '%Y-%m-%d %H:%M:%S') END")
SQL_DOB = "CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(dob AS DATE) END"
SQL_FOLD = "CAST(('0x' || substr(md5('k:' || trans_num), 1, 8)) AS BIGINT) % 5"

TRAVEL_MONTH_MEAN_SQL = f"""
WITH m AS (SELECT month({SQL_TS}) AS m, avg(amt) AS v FROM {DISTINCT_TRAIN}
           WHERE category = 'travel' AND {SQL_TS} IS NOT NULL GROUP BY 1)
SELECT t.trans_num, m.v AS travel_month_mean
FROM (SELECT trans_num, month({SQL_TS}) AS m FROM {DISTINCT_TEST}) t LEFT JOIN m ON t.m = m.m
"""

CATEGORY_DAYPART_RATIOS_SQL = f"""
WITH tr AS (SELECT category, amt,
              CASE WHEN hour({SQL_TS}) IN (22, 23, 0, 1, 2, 3) THEN 0 WHEN hour({SQL_TS}) BETWEEN 4 AND 9 THEN 1
                   WHEN hour({SQL_TS}) BETWEEN 10 AND 17 THEN 2 ELSE 3 END AS dp FROM {DISTINCT_TRAIN}),
te AS (SELECT trans_num, category, amt,
              CASE WHEN hour({SQL_TS}) IN (22, 23, 0, 1, 2, 3) THEN 0 WHEN hour({SQL_TS}) BETWEEN 4 AND 9 THEN 1
                   WHEN hour({SQL_TS}) BETWEEN 10 AND 17 THEN 2 ELSE 3 END AS dp FROM {DISTINCT_TEST}),
s AS (SELECT category, dp, avg(amt) AS m, median(amt) AS med FROM tr GROUP BY 1, 2)
SELECT te.trans_num, CASE WHEN s.m <> 0 THEN te.amt / s.m END AS amt_vs_catHour_mean,
       CASE WHEN s.med <> 0 THEN te.amt / s.med END AS amt_vs_catHour_median
FROM te LEFT JOIN s ON te.category = s.category AND te.dp = s.dp
"""

EPOCH_SECONDS_SQL = f"""
WITH m AS (SELECT coalesce(median(epoch({SQL_TS})), 0) AS m FROM {DISTINCT_TRAIN} WHERE {SQL_TS} IS NOT NULL)
SELECT t.trans_num, coalesce(CAST(epoch({SQL_TS}) AS DOUBLE), m.m) AS unix_time FROM {DISTINCT_TEST} t CROSS JOIN m
"""

IMPUTE_AGE_MEDIAN_SQL = f"""
WITH tr AS (SELECT date_diff('day', {SQL_DOB}, CAST({SQL_TS} AS DATE)) / 365.25 AS age FROM {DISTINCT_TRAIN}),
m AS (SELECT CASE WHEN median(age) IS NULL OR median(age) = 0 THEN 40.0 ELSE median(age) END AS m
      FROM tr WHERE age IS NOT NULL)
SELECT trans_num, coalesce(date_diff('day', {SQL_DOB}, CAST({SQL_TS} AS DATE)) / 365.25, m.m) AS age
FROM {DISTINCT_TEST} CROSS JOIN m
"""

ORDINAL_CODES_SQL = f"""
WITH c AS (SELECT category AS v, CAST(row_number() OVER (ORDER BY category) - 1 AS INT) AS code
           FROM (SELECT DISTINCT category FROM {DISTINCT_TRAIN} WHERE category IS NOT NULL)),
j AS (SELECT job AS v, CAST(row_number() OVER (ORDER BY job) - 1 AS INT) AS code
      FROM (SELECT DISTINCT job FROM {DISTINCT_TRAIN} WHERE job IS NOT NULL)),
s AS (SELECT state AS v, CAST(row_number() OVER (ORDER BY state) - 1 AS INT) AS code
      FROM (SELECT DISTINCT state FROM {DISTINCT_TRAIN} WHERE state IS NOT NULL)),
m AS (SELECT merchant AS v, CAST(row_number() OVER (ORDER BY merchant) - 1 AS INT) AS code
      FROM (SELECT DISTINCT merchant FROM {DISTINCT_TRAIN} WHERE merchant IS NOT NULL))
SELECT t.trans_num, c.code AS category_code, j.code AS job_code, s.code AS state_code, m.code AS merchant_code
FROM {DISTINCT_TEST} t LEFT JOIN c ON t.category = c.v LEFT JOIN j ON t.job = j.v
LEFT JOIN s ON t.state = s.v LEFT JOIN m ON t.merchant = m.v
"""

OOF_CARD_MEAN_SQL = f"""
WITH tr AS (SELECT trans_num, cc_num, amt, {SQL_FOLD} AS fold FROM {DISTINCT_TRAIN}),
g AS (SELECT avg(amt) AS g FROM tr),
tot AS (SELECT cc_num, sum(amt) AS s, count(*) AS n FROM tr GROUP BY cc_num),
f AS (SELECT cc_num, fold, sum(amt) AS s, count(*) AS n FROM tr GROUP BY cc_num, fold)
SELECT 'train' AS split, tr.trans_num,
       coalesce(CASE WHEN tot.n - f.n > 0 THEN (tot.s - f.s) / (tot.n - f.n) END, g.g) AS cust_mean_amt
FROM tr JOIN tot USING (cc_num) JOIN f USING (cc_num, fold) CROSS JOIN g
UNION ALL
SELECT 'test', t.trans_num, coalesce(tot.s / tot.n, g.g)
FROM {DISTINCT_TEST} t LEFT JOIN tot USING (cc_num) CROSS JOIN g
"""

INTERACTION_FEATURES_SQL = f"""
WITH g AS (SELECT avg(amt) AS m, CASE WHEN stddev_samp(amt) IS NULL OR stddev_samp(amt) = 0 THEN 1.0
                                     ELSE stddev_samp(amt) END AS sd FROM {DISTINCT_TRAIN}),
s AS (SELECT category, avg(amt) AS m, stddev_samp(amt) AS sd FROM {DISTINCT_TRAIN} GROUP BY category),
t AS (SELECT trans_num, category, amt, lat, long, merch_lat, merch_long, hour({SQL_TS}) AS h,
             CASE WHEN date_diff('second', CAST({SQL_DOB} AS TIMESTAMP), {SQL_TS}) < 0 THEN 0.0
                  ELSE date_diff('second', CAST({SQL_DOB} AS TIMESTAMP), {SQL_TS}) / (365.25 * 86400) END AS age
      FROM {DISTINCT_TEST})
SELECT t.trans_num,
  sqrt(pow(lat - merch_lat, 2) + pow(long - merch_long, 2)) / (age + 1) AS dist_age_ratio,
  (CASE WHEN h IN (22, 23, 0, 1, 2, 3) THEN 1.0 ELSE 0.0 END) * (t.amt - g.m) / g.sd AS is_fraud_time_amt_z,
  (CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (t.amt - s.m) / s.sd END)
    * (CASE WHEN h IN (22, 23) THEN 1.0 ELSE 0.0 END) AS amt_z_cat_peak
FROM t CROSS JOIN g LEFT JOIN s ON t.category = s.category
"""
