"""Per-card behaviour jobs over the distinct training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.functions import demographics as D
from swipeworks.operators import behaviour as B
from swipeworks.operators.ranks import describe
from swipeworks.plans.common import train_rows


def card_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its card's whole-history mean, deviation and count."""
    df = B.card_stats(train_rows(spark, data_dir).select("trans_num", "cc_num", "amt"))
    return df.select("trans_num", "cc_num", "cust_mean_amt", "cust_std_amt", "cust_txn_count")


def card_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount z-score and ratio against the card's whole history."""
    df = B.card_zscore(train_rows(spark, data_dir).select("trans_num", "cc_num", "amt"))
    return df.select("trans_num", "amt_zscore_user", "amt_vs_user_mean")


def daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card's rows on the same calendar day."""
    df = B.daily_count(train_rows(spark, data_dir).select("trans_num", "cc_num", "ts"))
    return df.select("trans_num", "trans_count_day_user")


def hour_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing the hour of day with the row's category, merchant and card."""
    df = train_rows(spark, data_dir).select("trans_num", "cc_num", "category", "merchant", "ts")
    return B.hour_cooccurrence(df).select("trans_num", "category_hour_freq", "merchant_hour_freq",
                                          "hour_freq_for_card")


def hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the card's and of the age group's rows in the row's hour."""
    df = train_rows(spark, data_dir).select("trans_num", "cc_num", "ts", "dob_date")
    out = B.hour_share(df, group=D.age_group(D.age_study("dob_date")))
    return out.select("trans_num", "user_hour_freq", "user_total_txn", "user_hour_share",
                      "agebin_hour_freq", "agebin_hour_total", "agebin_hour_share")


def first_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag of the card's first row in each category."""
    df = train_rows(spark, data_dir).select("trans_num", "cc_num", "category", "ts")
    return B.first_in_category(df).select("trans_num", "category_first_time")


def time_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the card's previous transaction."""
    df = train_rows(spark, data_dir).select("trans_num", "cc_num", "amt", "ts")
    return B.time_since_previous(df).select("trans_num", "time_since_last_transaction")


def diff_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount minus the card's previous amount."""
    df = train_rows(spark, data_dir).select("trans_num", "cc_num", "amt", "ts")
    return B.diff_previous(df).select("trans_num", "amt_diff_prev")


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card's earlier rows within 7 and 30 days."""
    df = train_rows(spark, data_dir).select("trans_num", "cc_num", "ts")
    return B.trailing_counts(df).select("trans_num", "prior_7_days", "count_7_days",
                                        "prior_30_days", "count_30_days")


def card_velocity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed's hourly and daily card counts, over the training table."""
    return B.card_velocity(train_rows(spark, data_dir))


def card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution across cards of per-card mean, deviation and count."""
    per_card = train_rows(spark, data_dir).groupBy("cc_num").agg(
        F.avg("amt").alias("cust_mean_amt"),
        F.stddev_samp("amt").alias("cust_std_amt"),
        F.count(F.lit(1)).cast("double").alias("cust_txn_count"),
    )
    out = describe(per_card, ["cust_mean_amt", "cust_std_amt", "cust_txn_count"])
    return out.withColumnRenamed("column_name", "statistic").withColumnRenamed("count", "n")


DISTINCT_TRAIN = "(SELECT DISTINCT * FROM card_txn_train)"
SQL_TS = ("CASE WHEN regexp_full_match(trim(trans_date_trans_time), "
          "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
          "THEN try_strptime(trim(trans_date_trans_time), '%Y-%m-%d %H:%M:%S') END")

# DuckDB statements giving the expected result of the jobs above.
CARD_STATS_SQL = f"""
SELECT trans_num, cc_num, avg(amt) OVER w AS cust_mean_amt, stddev_samp(amt) OVER w AS cust_std_amt,
       count(*) OVER w AS cust_txn_count
FROM {DISTINCT_TRAIN} WINDOW w AS (PARTITION BY cc_num)
"""

DAILY_COUNT_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, CAST({SQL_TS} AS DATE) AS d FROM {DISTINCT_TRAIN})
SELECT trans_num, CASE WHEN d IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY cc_num, d) END
       AS trans_count_day_user
FROM t
"""

TIME_SINCE_PREVIOUS_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, {SQL_TS} AS ts FROM {DISTINCT_TRAIN}),
o AS (SELECT trans_num, ts, lag(ts) OVER (PARTITION BY cc_num ORDER BY ts, trans_num) AS p
      FROM t WHERE ts IS NOT NULL)
SELECT t.trans_num, CASE WHEN t.ts IS NULL THEN NULL ELSE coalesce(date_diff('second', o.p, o.ts), 0) END
       AS time_since_last_transaction
FROM t LEFT JOIN o USING (trans_num)
"""

DIFF_PREVIOUS_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, amt, {SQL_TS} AS ts FROM {DISTINCT_TRAIN}),
o AS (SELECT trans_num, amt - lag(amt) OVER (PARTITION BY cc_num ORDER BY ts, trans_num) AS d
      FROM t WHERE ts IS NOT NULL)
SELECT t.trans_num, o.d AS amt_diff_prev FROM t LEFT JOIN o USING (trans_num)
"""

TRAILING_COUNTS_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, {SQL_TS} AS ts FROM {DISTINCT_TRAIN}),
o AS (SELECT trans_num,
        count(*) OVER (PARTITION BY cc_num ORDER BY ts, trans_num
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pos, cc_num, ts
      FROM t WHERE ts IS NOT NULL),
p AS (SELECT a.trans_num, a.pos,
        (SELECT count(*) FROM o b WHERE b.cc_num = a.cc_num AND b.ts < a.ts - INTERVAL 7 DAY) AS b7,
        (SELECT count(*) FROM o b WHERE b.cc_num = a.cc_num AND b.ts < a.ts - INTERVAL 30 DAY) AS b30
      FROM o a)
SELECT t.trans_num, pos - b7 AS prior_7_days,
       CASE WHEN pos IS NOT NULL THEN greatest(pos - b7 - 1, 0) END AS count_7_days,
       pos - b30 AS prior_30_days,
       CASE WHEN pos IS NOT NULL THEN greatest(pos - b30 - 1, 0) END AS count_30_days
FROM t LEFT JOIN p USING (trans_num)
"""

FIRST_IN_CATEGORY_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, category, {SQL_TS} AS ts FROM {DISTINCT_TRAIN})
SELECT trans_num, CASE WHEN row_number() OVER (PARTITION BY cc_num, category
                                               ORDER BY ts ASC NULLS LAST, trans_num) = 1
                       THEN 1 ELSE 0 END AS category_first_time
FROM t
"""

HOUR_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, category, merchant, hour({SQL_TS}) AS h FROM {DISTINCT_TRAIN})
SELECT trans_num,
  CASE WHEN h IS NULL OR category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY category, h) END
    AS category_hour_freq,
  CASE WHEN h IS NULL OR merchant IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY merchant, h) END
    AS merchant_hour_freq,
  CASE WHEN h IS NULL OR cc_num IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY cc_num, h) END
    AS hour_freq_for_card
FROM t
"""

CARD_ZSCORE_SQL = f"""
WITH t AS (SELECT trans_num, amt, avg(amt) OVER (PARTITION BY cc_num) AS m,
                  stddev_samp(amt) OVER (PARTITION BY cc_num) AS sd FROM {DISTINCT_TRAIN})
SELECT trans_num, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (amt - m) / sd END AS amt_zscore_user,
       CASE WHEN m = 0 THEN NULL ELSE amt / m END AS amt_vs_user_mean
FROM t
"""

HOUR_SHARE_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, hour({SQL_TS}) AS h,
             CASE WHEN regexp_full_match(dob, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(dob AS DATE) END AS d
           FROM {DISTINCT_TRAIN}),
a AS (SELECT *, floor(date_diff('day', d, DATE '2021-01-01') / 365.0) AS ay FROM t),
g AS (SELECT *, CASE WHEN ay IS NULL THEN NULL WHEN ay <= 25 THEN 0 WHEN ay <= 35 THEN 1 WHEN ay <= 45 THEN 2
                     WHEN ay <= 60 THEN 3 ELSE 4 END AS grp FROM a)
SELECT trans_num,
  CASE WHEN h IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY cc_num, h) END AS user_hour_freq,
  count(*) OVER (PARTITION BY cc_num) AS user_total_txn,
  CASE WHEN h IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY cc_num, h) / count(*) OVER (PARTITION BY cc_num) END
    AS user_hour_share,
  CASE WHEN h IS NULL OR grp IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY grp, h) END AS agebin_hour_freq,
  CASE WHEN grp IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY grp) END AS agebin_hour_total,
  CASE WHEN h IS NULL OR grp IS NULL THEN NULL
       ELSE count(*) OVER (PARTITION BY grp, h) / count(*) OVER (PARTITION BY grp) END AS agebin_hour_share
FROM g
"""

CARD_SUMMARY_SQL = f"""
WITH c AS (SELECT cc_num, avg(amt) AS cust_mean_amt, stddev_samp(amt) AS cust_std_amt,
                  CAST(count(*) AS DOUBLE) AS cust_txn_count FROM {DISTINCT_TRAIN} GROUP BY cc_num)
""" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS statistic, count({s}) AS n, avg({s}) AS mean, stddev_samp({s}) AS std, min({s}) AS min, "
    f"quantile_cont({s}, 0.25) AS q25, quantile_cont({s}, 0.5) AS q50, quantile_cont({s}, 0.75) AS q75, "
    f"max({s}) AS max FROM c" for s in ("cust_mean_amt", "cust_std_amt", "cust_txn_count"))

CARD_VELOCITY_HISTORY_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, amt, {SQL_TS} AS ts FROM {DISTINCT_TRAIN}),
p AS (SELECT a.trans_num, count(*) FILTER (WHERE b.ts >= a.ts - INTERVAL 1 HOUR) AS h, count(*) AS d, sum(b.amt) AS s
      FROM t a JOIN t b ON a.cc_num = b.cc_num AND (b.ts, b.trans_num) < (a.ts, a.trans_num) AND b.ts >= a.ts - INTERVAL 24 HOUR
      WHERE a.ts IS NOT NULL AND b.ts IS NOT NULL GROUP BY a.trans_num)
SELECT t.trans_num, cc_num, CASE WHEN ts IS NOT NULL THEN coalesce(h, 0) END AS txn_1h,
       CASE WHEN ts IS NOT NULL THEN coalesce(d, 0) END AS txn_24h, CASE WHEN ts IS NOT NULL THEN coalesce(s, 0) END AS amt_24h
FROM t LEFT JOIN p USING (trans_num)
"""
