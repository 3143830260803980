"""Ingest: raw training and held-out exports into one clean, typed table.

Columns are checked by name before any row is read.  Exact copies are
dropped, the time text becomes ``ts`` and the birth date a DATE; a row
whose time or birth-date text is present but unreadable stays in the clean
table with NULL and is also written, unchanged, to a quarantine table with
the name of the failing column.  The clean table is partitioned by split
and month of ``ts``, so later jobs prune to the months they need.  Both
outputs are written with overwrite, so a rerun after a stop yields the same
tables without doubled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.functions.time import parse_date, parse_ts
from swipeworks.session import scratch_path
from swipeworks.sources.transactions import (
    TRANSACTION_COLUMNS,
    distinct_rows,
    require_columns,
    typed,
)

CLEAN_COLUMNS = ["split", "trans_num", "ts"] + [c for c, _ in TRANSACTION_COLUMNS
                                                if c not in ("trans_num", "trans_date_trans_time")]
CLEAN_SCHEMA = ("split string, trans_num string, ts timestamp_ntz, cc_num bigint, merchant string, "
                "category string, amt double, first string, last string, gender string, street string, "
                "city string, state string, zip int, lat double, long double, city_pop bigint, job string, "
                "dob date, unix_time bigint, merch_lat double, merch_long double, is_fraud int, ts_month string")


def clean(df: DataFrame, split: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of one distinct typed table."""
    raw_cols = [c for c, _ in TRANSACTION_COLUMNS]
    parsed = df.withColumns({"__ts": parse_ts("trans_date_trans_time"), "__dob": parse_date("dob")})
    bad_ts = F.col("trans_date_trans_time").isNotNull() & F.col("__ts").isNull()
    bad_dob = F.col("dob").isNotNull() & F.col("__dob").isNull()
    quarantine = parsed.where(bad_ts | bad_dob).select(
        F.lit(split).alias("split"), *raw_cols,
        F.explode(F.array_compact(F.array(
            F.when(bad_ts, F.lit("trans_date_trans_time")), F.when(bad_dob, F.lit("dob"))))).alias("failed_column"))
    rows = parsed.select(
        F.lit(split).alias("split"), "trans_num", F.col("__ts").alias("ts"),
        *[F.col("__dob").alias("dob") if c == "dob" else F.col(c) for c in CLEAN_COLUMNS[3:]],
        F.substring(F.col("__ts").cast("string"), 1, 7).alias("ts_month"))
    return rows, quarantine


def ingest(spark: SparkSession, tables: dict[str, str], out_dir: str) -> DataFrame:
    """Clean and quarantine tables given as {split: parquet path}; returns the clean table."""
    raws = {}
    for split, path in tables.items():
        raw = spark.read.parquet(path)
        require_columns(raw, [c for c, _ in TRANSACTION_COLUMNS], f"{split} table")
        raws[split] = distinct_rows(typed(raw, TRANSACTION_COLUMNS, f"{split} table"))
    cleaned, quarantined = None, None
    for split, df in raws.items():
        rows, bad = clean(df, split)
        cleaned = rows if cleaned is None else cleaned.unionByName(rows)
        quarantined = bad if quarantined is None else quarantined.unionByName(bad)
    base = out_dir.rstrip("/")
    (cleaned.write.mode("overwrite").partitionBy("split", "ts_month").parquet(f"{base}/transactions"))
    quarantined.write.mode("overwrite").partitionBy("split").parquet(f"{base}/quarantine")
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{base}/transactions").select(*CLEAN_COLUMNS)


def transaction_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean typed table of distinct training and held-out transactions."""
    out = out_dir or scratch_path(spark, "ingest")
    d = data_dir.rstrip("/")
    return ingest(spark, {"train": f"{d}/card_txn_train.parquet", "test": f"{d}/card_txn_test.parquet"}, out)

