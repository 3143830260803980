"""Per-transaction column features over the training table.

Each job is a projection of the distinct training rows: no shuffle beyond
the de-duplication, and every expression is a native Column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.functions import demographics as D
from swipeworks.functions import geo as G
from swipeworks.functions import time as T
from swipeworks.plans.common import train_rows


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction time and birth date; unreadable text becomes NULL."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", "ts", F.col("dob_date").alias("dob"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, month, year and Monday-based weekday."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", *[c.alias(n) for n, c in T.calendar_parts("ts").items()])


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-end month and weekend flags, never NULL."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", *[c.alias(n) for n, c in T.calendar_flags("ts").items()])


def cyclic_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine/cosine encodings of hour of day and month of year."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", *[c.alias(n) for n, c in T.cyclic_encoding("ts").items()])


def hour_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daytime, late-evening and night-window flags."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", *[c.alias(n) for n, c in T.hour_flags("ts").items()])


def daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night, morning, day or evening by hour, with label and code."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", *[c.alias(n) for n, c in T.daypart("ts").items()])


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholder age in the elapsed, whole-day and fixed-date conventions."""
    df = train_rows(spark, data_dir)
    return df.select(
        "trans_num",
        D.age_elapsed("dob_date", "ts").alias("age_elapsed"),
        D.age_days("dob_date", "ts").alias("age_days"),
        D.age_study("dob_date").alias("age_study"),
    )


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at the transaction and its amount-model band."""
    df = train_rows(spark, data_dir).withColumn("age", D.age_elapsed("dob_date", "ts"))
    return df.select("trans_num", "age", D.age_bin(F.col("age")).alias("age_bin"))


def distance_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-merchant distance in degrees and its band."""
    df = train_rows(spark, data_dir).withColumn("distance_approx", G.distance_degrees())
    return df.select("trans_num", "distance_approx",
                     G.distance_bin(F.col("distance_approx")).alias("distance_bin"))


def study_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse age groups and hour bands of the amount study."""
    df = train_rows(spark, data_dir).withColumn("age_study", D.age_study("dob_date"))
    return df.select("trans_num", "age_study",
                     D.age_group(F.col("age_study")).alias("age_group"),
                     T.study_hour_band(F.hour("ts")).alias("hour_bin_ord"))


def gender_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender as a number in both models' conventions."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", D.gender_amount().alias("gender_num_amount"),
                     D.gender_fraud().alias("gender_num_fraud"))


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate offsets and straight-line distance in degrees."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", G.lat_diff().alias("lat_diff"), G.long_diff().alias("long_diff"),
                     G.distance_degrees().alias("distance_approx"))


def log_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + city population)."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", G.log_population().alias("city_pop_log"))


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle kilometres between cardholder and merchant."""
    df = train_rows(spark, data_dir)
    return df.select("trans_num", G.haversine_km().alias("distance_km"))


SQL_PARSED_TS = (
    "CASE WHEN regexp_full_match(trim(trans_date_trans_time), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(trim(trans_date_trans_time), '%Y-%m-%d %H:%M:%S') END"
)
SQL_PARSED_DOB = (
    "CASE WHEN regexp_full_match(dob, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(dob AS DATE) END"
)

# DuckDB statements giving the expected result of each job above.
CALENDAR_PARTS_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, {SQL_PARSED_TS} AS ts FROM card_txn_train)
SELECT trans_num, CAST(hour(ts) AS INT) AS trans_hour, CAST(day(ts) AS INT) AS trans_day,
       CAST(month(ts) AS INT) AS trans_month, CAST(year(ts) AS INT) AS trans_year,
       CAST(isodow(ts) - 1 AS INT) AS trans_dayofweek
FROM t
"""

HOUR_FLAGS_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, {SQL_PARSED_TS} AS ts FROM card_txn_train),
h AS (SELECT trans_num, hour(ts) AS h, isodow(ts) >= 6 AS wk FROM t)
SELECT trans_num,
  CASE WHEN h BETWEEN 7 AND 20 THEN 1 ELSE 0 END AS is_daytime_7_20,
  CASE WHEN h IN (22, 23) THEN 1 ELSE 0 END AS is_peak_fraud_22_23,
  CASE WHEN h IN (22, 23, 0, 1, 2, 3) THEN 1 ELSE 0 END AS is_fraud_time,
  CASE WHEN h IN (22, 23, 0, 1, 2, 3) AND wk THEN 1 ELSE 0 END AS weekend_9pm_6am,
  CASE WHEN h IN (22, 23, 0, 1, 2, 3) AND NOT wk THEN 1 ELSE 0 END AS weekday_9pm_6am
FROM h
"""

AGE_YEARS_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, {SQL_PARSED_TS} AS ts, {SQL_PARSED_DOB} AS d
           FROM card_txn_train)
SELECT trans_num,
  CASE WHEN date_diff('second', CAST(d AS TIMESTAMP), ts) < 0 THEN 0.0
       ELSE date_diff('second', CAST(d AS TIMESTAMP), ts) / (365.25 * 86400) END AS age_elapsed,
  date_diff('day', d, CAST(ts AS DATE)) / 365.25 AS age_days,
  CAST(floor(date_diff('day', d, DATE '2021-01-01') / 365.0) AS INT) AS age_study
FROM t
"""

DISTANCE_BINS_SQL = """
WITH t AS (SELECT DISTINCT trans_num, sqrt(pow(lat - merch_lat, 2) + pow(long - merch_long, 2)) AS d
           FROM card_txn_train)
SELECT trans_num, d AS distance_approx,
  CAST(CASE WHEN d IS NULL THEN -1 WHEN d < 1 THEN 0 WHEN d < 10 THEN 1 WHEN d < 50 THEN 2
       WHEN d < 200 THEN 3 WHEN d < 1000 THEN 4 WHEN d < 5000 THEN 5 ELSE 6 END AS INT) AS distance_bin
FROM t
"""

GENDER_ENCODING_SQL = """
SELECT DISTINCT trans_num,
  CASE WHEN gender = 'F' THEN 0.0 WHEN gender = 'M' THEN 1.0 END AS gender_num_amount,
  CASE WHEN gender = 'F' THEN 0.0 WHEN gender = 'M' THEN 1.0 ELSE 0.5 END AS gender_num_fraud
FROM card_txn_train
"""

HAVERSINE_DISTANCE_SQL = """
SELECT DISTINCT trans_num,
  2 * 6371.0 * asin(sqrt(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)))
    AS distance_km
FROM card_txn_train
"""

CALENDAR_FLAGS_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, {SQL_PARSED_TS} AS ts FROM card_txn_train)
SELECT trans_num, CASE WHEN month(ts) IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS is_quarter,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM t
"""

CYCLIC_ENCODING_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, {SQL_PARSED_TS} AS ts FROM card_txn_train)
SELECT trans_num, sin(2 * pi() * hour(ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(ts) / 24.0) AS cos_hour,
       sin(2 * pi() * month(ts) / 12.0) AS month_sin, cos(2 * pi() * month(ts) / 12.0) AS month_cos
FROM t
"""

DAYPART_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, hour({SQL_PARSED_TS}) AS h FROM card_txn_train)
SELECT trans_num,
  CASE WHEN h IN (22, 23, 0, 1, 2, 3) THEN 'night' WHEN h BETWEEN 4 AND 9 THEN 'morning'
       WHEN h BETWEEN 10 AND 17 THEN 'day' ELSE 'evening' END AS hour_bin,
  CAST(CASE WHEN h IN (22, 23, 0, 1, 2, 3) THEN 0 WHEN h BETWEEN 4 AND 9 THEN 1
       WHEN h BETWEEN 10 AND 17 THEN 2 ELSE 3 END AS INT) AS hour_bin_code
FROM t
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT DISTINCT trans_num, {SQL_PARSED_TS} AS ts, {SQL_PARSED_DOB} AS dob FROM card_txn_train
"""

AGE_BINS_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, {SQL_PARSED_TS} AS ts, {SQL_PARSED_DOB} AS d FROM card_txn_train),
a AS (SELECT trans_num, CASE WHEN date_diff('second', CAST(d AS TIMESTAMP), ts) < 0 THEN 0.0
        ELSE date_diff('second', CAST(d AS TIMESTAMP), ts) / (365.25 * 86400) END AS age FROM t)
SELECT trans_num, age, CAST(CASE WHEN age >= 18 AND age < 25 THEN 0 WHEN age >= 25 AND age < 35 THEN 1
  WHEN age >= 35 AND age < 50 THEN 2 WHEN age >= 50 AND age < 65 THEN 3 WHEN age >= 65 AND age < 100 THEN 4
  ELSE -1 END AS INT) AS age_bin
FROM a
"""

STUDY_BINS_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, hour({SQL_PARSED_TS}) AS h, {SQL_PARSED_DOB} AS d FROM card_txn_train),
a AS (SELECT trans_num, h, CAST(floor(date_diff('day', d, DATE '2021-01-01') / 365.0) AS INT) AS age_study FROM t)
SELECT trans_num, age_study,
  CAST(CASE WHEN age_study IS NULL THEN NULL WHEN age_study <= 25 THEN 0 WHEN age_study <= 35 THEN 1
       WHEN age_study <= 45 THEN 2 WHEN age_study <= 60 THEN 3 ELSE 4 END AS INT) AS age_group,
  CAST(CASE WHEN h IS NULL THEN NULL WHEN h <= 3 THEN 0 WHEN h <= 9 THEN 1 WHEN h <= 17 THEN 2 ELSE 3 END AS INT)
    AS hour_bin_ord
FROM a
"""

GEO_DISTANCE_SQL = """
SELECT DISTINCT trans_num, lat - merch_lat AS lat_diff, long - merch_long AS long_diff,
       sqrt(pow(lat - merch_lat, 2) + pow(long - merch_long, 2)) AS distance_approx
FROM card_txn_train
"""

LOG_POPULATION_SQL = """
SELECT DISTINCT trans_num, ln(1 + CAST(city_pop AS DOUBLE)) AS city_pop_log FROM card_txn_train
"""
