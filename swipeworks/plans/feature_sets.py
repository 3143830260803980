"""The amount model's 24 and the fraud model's 44 feature columns.

Both sets are fitted on training rows only and applied to any transaction
table.  ``transform_training`` differs from ``transform`` only where a
statistic would otherwise see its own target: the card mean of the amount
set is out-of-fold on training rows.  Feature tables keep NULLs; models fill
them just before vector assembly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.functions import demographics as D
from swipeworks.functions import geo as G
from swipeworks.functions import time as T
from swipeworks.operators import encoders as E
from swipeworks.operators.lookup import kept
from swipeworks.operators.repair import REPAIR_KEYS
from swipeworks.plans.common import test_rows, train_rows, with_times

AMOUNT_FEATURES = [
    "trans_hour", "trans_month", "trans_year", "is_quarter", "travel_month_mean", "unix_time",
    "lat", "long", "merch_lat", "merch_long", "city_pop", "age", "age_bin", "distance_bin",
    "dist_age_ratio", "category_code", "job_code", "merchant_code", "state_code", "gender_num",
    "category_mean_amt", "category_std_amt", "merchant_cat_scale", "cust_mean_amt",
]

FRAUD_FEATURES = [
    "amt_outlier_cat", "amt_outlier", "amt_outlier_robust", "is_fraud_time", "is_peak_fraud_22_23",
    "weekday_9pm_6am", "weekend_9pm_6am", "is_daytime_7_20", "trans_hour", "cos_hour", "is_weekend",
    "hour_bin_code", "amt_z", "amt_z_robust", "amt", "amt_vs_cat_mean", "amt_vs_cat_median",
    "amt_z_cat", "amt_vs_catHour_median", "amt_vs_catHour_mean", "city_freq", "is_fraud_time_amt_z",
    "amt_z_cat_peak", "merchant_mean_amt", "job_mean_amt", "trans_day", "trans_month",
    "trans_dayofweek", "hour_sin", "month_sin", "month_cos", "unix_time", "lat", "long", "merch_lat",
    "merch_long", "lat_diff", "long_diff", "distance_approx", "city_pop", "city_pop_log",
    "gender_num", "age", "cc_num",
]

# Columns every input table must carry, by job.
AMOUNT_REQUIRED = ["trans_num", "trans_date_trans_time", "cc_num", "merchant", "category", "gender",
                   "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "merch_lat",
                   "merch_long"]
FRAUD_REQUIRED = AMOUNT_REQUIRED + ["amt", "unix_time"]


# Statistics of one feature set are independent aggregation jobs over the
# same cached rows; submitting a few at once keeps the cluster busy.
FIT_THREADS = 4


def fit_concurrently(fits: dict) -> dict:
    """Run independent encoder fits from driver threads; returns name -> fitted."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        futures = {name: pool.submit(fn) for name, fn in fits.items()}
        return {name: f.result() for name, f in futures.items()}


def _prepared(df: DataFrame) -> DataFrame:
    return df if "ts" in df.columns else with_times(df)


class AmountFeatures:
    """Fit the 24 amount features; ``fit`` takes distinct typed training rows."""

    def fit(self, train: DataFrame) -> "FittedAmountFeatures":
        with kept(_prepared(train)) as train:
            return self._fit(train)

    def _fit(self, train: DataFrame) -> "FittedAmountFeatures":
        return FittedAmountFeatures(**fit_concurrently({
            "imputer": lambda: E.MeanImputer().fit(train),
            "epoch_median": lambda: E.EpochMedianImputer().fit(train, T.epoch_seconds("ts")),
            "travel": lambda: E.SegmentMonthMean().fit(train),
            "codes": lambda: E.OrdinalEncoder().fit(train),
            "moments": lambda: E.CategoryMoments().fit(train),
            "merchant_count": lambda: E.CountEncoder("merchant", "__merchant_count").fit(train),
            "category_count": lambda: E.CountEncoder("category", "__category_count").fit(train),
            "card_mean": lambda: E.OutOfFoldMean().fit(train),
        }))


class FittedAmountFeatures:
    def __init__(self, **parts):
        self.__dict__.update(parts)

    def _base(self, df: DataFrame) -> DataFrame:
        df = _prepared(df)
        cal = T.calendar_parts("ts")
        df = df.withColumns({
            "trans_hour": cal["trans_hour"], "trans_month": cal["trans_month"],
            "trans_year": cal["trans_year"], "is_quarter": T.calendar_flags("ts")["is_quarter"],
            "unix_time": F.coalesce(T.epoch_seconds("ts").cast("double"), F.lit(self.epoch_median)),
            "gender_num": D.gender_amount("gender"),
            "age": D.age_elapsed("dob_date", "ts"),
        })
        df = self.imputer.transform(df)
        dist = G.distance_degrees()
        df = df.withColumns({
            "age_bin": D.age_bin(F.col("age")),
            "distance_bin": G.distance_bin(dist),
            "dist_age_ratio": dist / (F.col("age") + F.lit(1.0)),
        })
        df = self.travel.transform(df)
        df = self.codes.transform(df)
        df = self.moments.transform(df)
        df = self.category_count.transform(self.merchant_count.transform(df))
        return df.withColumn("merchant_cat_scale", F.col("__merchant_count").cast("double")
                             * F.col("__category_count").cast("double")).drop("__merchant_count",
                                                                             "__category_count")

    def _select(self, df: DataFrame, extra) -> DataFrame:
        keep = ["trans_num"] + [c for c in extra if c in df.columns and c not in AMOUNT_FEATURES
                                and c != "trans_num"]
        return df.select(*keep, *AMOUNT_FEATURES)

    def transform(self, df: DataFrame, extra=("amt",)) -> DataFrame:
        """Scoring-time features: full card means from training."""
        return self._select(self.card_mean.transform(self._base(df)), list(extra) + REPAIR_KEYS)

    def transform_training(self, train: DataFrame, extra=("amt",)) -> DataFrame:
        """Training-time features: out-of-fold card means."""
        return self._select(self.card_mean.transform_training(self._base(train)), list(extra) + REPAIR_KEYS)


class FraudFeatures:
    """Fit the 44 fraud features; ``fit`` takes distinct typed training rows."""

    def fit(self, train: DataFrame) -> "FittedFraudFeatures":
        with kept(_prepared(train)) as train:
            return self._fit(train)

    def _fit(self, train: DataFrame) -> "FittedFraudFeatures":
        age_train = train.withColumn("age", D.age_days("dob_date", "ts"))
        return FittedFraudFeatures(**fit_concurrently({
            "age": lambda: E.MedianImputer("age", 40.0).fit(age_train),
            "group_z": lambda: E.GroupZScore().fit(train),
            "global_z": lambda: E.GlobalZScore().fit(train),
            "robust_z": lambda: E.RobustZScore().fit(train),
            "cat_ratio": lambda: E.GroupRatio("category", "amt_vs_cat_mean", "amt_vs_cat_median").fit(train),
            "daypart_ratio": lambda: E.GroupRatio(["category", "__daypart"], "amt_vs_catHour_mean",
                                                  "amt_vs_catHour_median").fit(train, E.daypart_key()),
            "city_freq": lambda: E.FrequencyEncoder("city", "city_freq").fit(train),
            "merchant_mean": lambda: E.MeanEncoder("merchant", "merchant_mean_amt").fit(train),
            "job_mean": lambda: E.MeanEncoder("job", "job_mean_amt").fit(train),
        }))


class FittedFraudFeatures:
    def __init__(self, **parts):
        self.__dict__.update(parts)

    def transform(self, df: DataFrame, extra=("is_fraud",)) -> DataFrame:
        df = _prepared(df)
        cols = {}
        cols.update(T.hour_flags("ts"))
        cols.update(T.cyclic_encoding("ts"))
        cols.update(T.calendar_parts("ts"))
        cols["is_weekend"] = T.calendar_flags("ts")["is_weekend"]
        cols["hour_bin_code"] = T.daypart("ts")["hour_bin_code"]
        cols["lat_diff"] = G.lat_diff()
        cols["long_diff"] = G.long_diff()
        cols["distance_approx"] = G.distance_degrees()
        cols["city_pop_log"] = G.log_population()
        cols["gender_num"] = D.gender_fraud("gender")
        cols["age"] = D.age_days("dob_date", "ts")
        df = df.withColumns({k: v for k, v in cols.items() if k not in ("trans_year",)})
        df = self.age.transform(df)
        df = self.global_z.transform(df)
        df = self.robust_z.transform(df)
        df = self.group_z.transform(df)
        df = self.cat_ratio.transform(df)
        df = self.daypart_ratio.transform(df)
        df = self.city_freq.transform(df)
        df = self.job_mean.transform(self.merchant_mean.transform(df))
        df = df.withColumns({
            "is_fraud_time_amt_z": F.col("is_fraud_time").cast("double") * F.col("amt_z"),
            "amt_z_cat_peak": F.col("amt_z_cat") * F.col("is_peak_fraud_22_23").cast("double"),
            "city_pop": F.col("city_pop").cast("double"),
        })
        keep = ["trans_num"] + [c for c in extra if c in df.columns and c not in FRAUD_FEATURES]
        return df.select(*keep, *FRAUD_FEATURES)

    transform_training = transform


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 amount features of the held-out rows, fitted on training rows."""
    fitted = AmountFeatures().fit(train_rows(spark, data_dir))
    return fitted.transform(test_rows(spark, data_dir), extra=()).select("trans_num", *AMOUNT_FEATURES)


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 44 fraud features of the held-out rows, fitted on training rows."""
    fitted = FraudFeatures().fit(train_rows(spark, data_dir))
    return fitted.transform(test_rows(spark, data_dir), extra=()).select("trans_num", *FRAUD_FEATURES)


SQL_TS = ("CASE WHEN regexp_full_match(trim(trans_date_trans_time), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
          "THEN try_strptime(trim(trans_date_trans_time), '%Y-%m-%d %H:%M:%S') END")
SQL_DOB = "CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(dob AS DATE) END"
SQL_ROWS = f"""
train AS (SELECT DISTINCT * REPLACE (CAST(city_pop AS DOUBLE) AS city_pop), {SQL_TS} AS ts, {SQL_DOB} AS born FROM card_txn_train),
test AS (SELECT DISTINCT * REPLACE (CAST(city_pop AS DOUBLE) AS city_pop), {SQL_TS} AS ts, {SQL_DOB} AS born FROM card_txn_test)"""


def _codes_sql(column: str) -> str:
    return (f"(SELECT {column}, CAST(row_number() OVER (ORDER BY {column}) - 1 AS INT) AS code "
            f"FROM (SELECT DISTINCT {column} FROM train WHERE {column} IS NOT NULL))")


# DuckDB statements giving the expected feature tables.
AMOUNT_FEATURES_SQL = f"""
WITH {SQL_ROWS},
fill AS (SELECT avg(lat) AS lat, avg(long) AS long, avg(merch_lat) AS merch_lat, avg(merch_long) AS merch_long,
                avg(city_pop) AS city_pop, avg(amt) AS amt, stddev_samp(amt) AS sd, coalesce(median(epoch(ts)), 0) AS unix_time
         FROM train),
filled AS (
  SELECT t.* REPLACE (coalesce(t.lat, f.lat) AS lat, coalesce(t.long, f.long) AS long, coalesce(t.merch_lat, f.merch_lat) AS merch_lat,
                      coalesce(t.merch_long, f.merch_long) AS merch_long, coalesce(t.city_pop, f.city_pop) AS city_pop,
                      coalesce(epoch(t.ts), f.unix_time) AS unix_time),
         f.amt AS all_mean, f.sd AS all_sd, greatest(epoch(t.ts) - epoch(CAST(t.born AS TIMESTAMP)), 0) / (365.25 * 86400) AS age_or_zero
  FROM test t CROSS JOIN fill f),
aged AS (
  SELECT *, CASE WHEN ts IS NOT NULL AND born IS NOT NULL THEN age_or_zero END AS age,
         sqrt(pow(lat - merch_lat, 2) + pow(long - merch_long, 2)) AS distance FROM filled),
travel AS (SELECT month(ts) AS m, avg(amt) AS v FROM train WHERE category = 'travel' AND ts IS NOT NULL GROUP BY 1),
kinds AS (SELECT category, avg(amt) AS m, nullif(stddev_samp(amt), 0) AS sd, count(*) AS n FROM train GROUP BY 1),
shops AS (SELECT merchant, count(*) AS n FROM train GROUP BY 1),
cards AS (SELECT cc_num, avg(amt) AS m FROM train GROUP BY 1)
SELECT a.trans_num, hour(ts) AS trans_hour, month(ts) AS trans_month, year(ts) AS trans_year,
       CASE WHEN month(ts) % 3 = 0 THEN 1 ELSE 0 END AS is_quarter, travel.v AS travel_month_mean, a.unix_time,
       lat, long, merch_lat, merch_long, city_pop, age,
       CASE WHEN age < 18 OR age >= 100 OR age IS NULL THEN -1 WHEN age < 25 THEN 0 WHEN age < 35 THEN 1
            WHEN age < 50 THEN 2 WHEN age < 65 THEN 3 ELSE 4 END AS age_bin,
       CASE WHEN distance < 1 THEN 0 WHEN distance < 10 THEN 1 WHEN distance < 50 THEN 2 WHEN distance < 200 THEN 3
            WHEN distance < 1000 THEN 4 WHEN distance < 5000 THEN 5 WHEN distance IS NULL THEN -1 ELSE 6 END AS distance_bin,
       distance / (age + 1) AS dist_age_ratio,
       c.code AS category_code, j.code AS job_code, m.code AS merchant_code, s.code AS state_code,
       CASE gender WHEN 'F' THEN 0.0 WHEN 'M' THEN 1.0 END AS gender_num,
       coalesce(kinds.m, all_mean) AS category_mean_amt, coalesce(kinds.sd, all_sd) AS category_std_amt,
       CAST(coalesce(shops.n, 0) AS DOUBLE) * coalesce(kinds.n, 0) AS merchant_cat_scale, coalesce(cards.m, all_mean) AS cust_mean_amt
FROM aged a LEFT JOIN travel ON month(ts) = travel.m LEFT JOIN kinds ON a.category = kinds.category
LEFT JOIN shops ON a.merchant IS NOT DISTINCT FROM shops.merchant LEFT JOIN cards ON a.cc_num = cards.cc_num
LEFT JOIN {_codes_sql("category")} c ON a.category = c.category LEFT JOIN {_codes_sql("job")} j ON a.job = j.job
LEFT JOIN {_codes_sql("merchant")} m ON a.merchant = m.merchant LEFT JOIN {_codes_sql("state")} s ON a.state = s.state
"""

SQL_DAYPART = ("CASE WHEN hour(ts) IN (22, 23, 0, 1, 2, 3) THEN 0 WHEN hour(ts) BETWEEN 4 AND 9 THEN 1 "
               "WHEN hour(ts) BETWEEN 10 AND 17 THEN 2 ELSE 3 END")
FRAUD_FEATURES_SQL = f"""
WITH {SQL_ROWS},
centre AS (SELECT median(amt) AS med, avg(amt) AS m, coalesce(nullif(stddev_samp(amt), 0), 1) AS sd, count(*) AS n,
                  coalesce(nullif(median(date_diff('day', born, CAST(ts AS DATE)) / 365.25), 0), 40) AS age FROM train),
spread AS (SELECT coalesce(nullif(median(abs(amt - med)), 0), 1) AS mad FROM train CROSS JOIN centre),
kinds AS (SELECT category, avg(amt) AS m, nullif(stddev_samp(amt), 0) AS sd, median(amt) AS med FROM train GROUP BY 1),
parts AS (SELECT category, {SQL_DAYPART} AS part, avg(amt) AS m, median(amt) AS med FROM train GROUP BY 1, 2),
towns AS (SELECT city, count(*) AS n FROM train GROUP BY 1),
shops AS (SELECT merchant, avg(amt) AS m FROM train GROUP BY 1),
jobs AS (SELECT job, avg(amt) AS m FROM train GROUP BY 1),
t AS (SELECT *, hour(ts) AS h, {SQL_DAYPART} AS part, coalesce(hour(ts) IN (22, 23, 0, 1, 2, 3), false) AS night,
             coalesce(isodow(ts) >= 6, false) AS weekend FROM test),
z AS (SELECT t.*, (t.amt - g.m) / g.sd AS amt_z, 0.6745 * (t.amt - g.med) / spread.mad AS amt_z_robust, (t.amt - k.m) / k.sd AS amt_z_cat,
             t.amt / nullif(k.m, 0) AS amt_vs_cat_mean, t.amt / nullif(k.med, 0) AS amt_vs_cat_median, g.age AS usual_age, g.n AS all_rows
      FROM t CROSS JOIN centre g CROSS JOIN spread LEFT JOIN kinds k ON t.category = k.category)
SELECT z.trans_num, CAST(coalesce(abs(amt_z_cat) > 3, false) AS INT) AS amt_outlier_cat, CAST(abs(amt_z) > 3 AS INT) AS amt_outlier,
       CAST(abs(amt_z_robust) > 3.5 AS INT) AS amt_outlier_robust, CAST(night AS INT) AS is_fraud_time,
       CAST(coalesce(h >= 22, false) AS INT) AS is_peak_fraud_22_23, CAST(night AND NOT weekend AS INT) AS weekday_9pm_6am,
       CAST(night AND weekend AS INT) AS weekend_9pm_6am, CAST(coalesce(h BETWEEN 7 AND 20, false) AS INT) AS is_daytime_7_20,
       h AS trans_hour, cos(2 * pi() * h / 24) AS cos_hour, CAST(weekend AS INT) AS is_weekend, z.part AS hour_bin_code,
       amt_z, amt_z_robust, amt, amt_vs_cat_mean, amt_vs_cat_median, amt_z_cat,
       amt / nullif(parts.med, 0) AS "amt_vs_catHour_median", amt / nullif(parts.m, 0) AS "amt_vs_catHour_mean",
       towns.n / all_rows AS city_freq, CAST(night AS INT) * amt_z AS is_fraud_time_amt_z,
       amt_z_cat * CAST(coalesce(h >= 22, false) AS INT) AS amt_z_cat_peak, shops.m AS merchant_mean_amt, jobs.m AS job_mean_amt,
       day(ts) AS trans_day, month(ts) AS trans_month, isodow(ts) - 1 AS trans_dayofweek, sin(2 * pi() * h / 24) AS hour_sin,
       sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos, unix_time,
       lat, long, merch_lat, merch_long, lat - merch_lat AS lat_diff, long - merch_long AS long_diff,
       sqrt(pow(lat - merch_lat, 2) + pow(long - merch_long, 2)) AS distance_approx, city_pop, ln(1 + city_pop) AS city_pop_log,
       CASE gender WHEN 'F' THEN 0.0 WHEN 'M' THEN 1.0 ELSE 0.5 END AS gender_num,
       coalesce(date_diff('day', born, CAST(ts AS DATE)) / 365.25, usual_age) AS age, cc_num
FROM z LEFT JOIN parts ON z.category = parts.category AND z.part = parts.part LEFT JOIN towns ON z.city IS NOT DISTINCT FROM towns.city
LEFT JOIN shops ON z.merchant = shops.merchant LEFT JOIN jobs ON z.job = jobs.job
"""
