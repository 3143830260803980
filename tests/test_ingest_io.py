"""Ingest and file round trips: clean table, quarantine, profile CSV, CSV input."""

import os

from pyspark.sql import functions as F

from swipeworks.plans import profiles
from swipeworks.sources import ingest
from swipeworks.sources.transactions import TRANSACTION_COLUMNS
from tests.oracle import duck


def test_ingest_laws_and_rerun(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ing")
    first = ingest.transaction_ingest(spark, odd_dir, out_dir=out)
    rows = first.count()
    want = duck(odd_dir, """SELECT (SELECT count(DISTINCT trans_num) FROM card_txn_train)
                                 + (SELECT count(DISTINCT trans_num) FROM card_txn_test) AS n""")["n"][0]
    assert rows == want
    assert first.select("split", "trans_num").distinct().count() == rows
    assert set(first.columns) == {"split", "trans_num", "ts"} | {c for c, _ in TRANSACTION_COLUMNS} - {
        "trans_num", "trans_date_trans_time"}
    quarantine = spark.read.parquet(f"{out}/quarantine")
    bad_ts = quarantine.where(F.col("failed_column") == "trans_date_trans_time")
    assert bad_ts.where(F.col("trans_date_trans_time").isNull()).count() == 0
    # Every quarantined time row has a NULL ts in the clean table, and the reverse for present text.
    joined = bad_ts.select("split", "trans_num").join(first, ["split", "trans_num"])
    assert joined.where(F.col("ts").isNotNull()).count() == 0
    parts = {p for p in os.listdir(f"{out}/transactions") if p.startswith("split=")}
    assert parts == {"split=train", "split=test"}
    assert any(p.startswith("ts_month=2019-") for p in os.listdir(f"{out}/transactions/split=train"))
    again = ingest.transaction_ingest(spark, odd_dir, out_dir=out)
    assert again.count() == rows


def test_profile_job_writes_headered_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "prof")
    got = profiles.dataset_profile_job(spark, sf001, out_dir=out)
    assert got.count() == 44
    text = open([os.path.join(f"{out}/column_profile", f) for f in os.listdir(f"{out}/column_profile")
                 if f.endswith(".csv")][0]).read().splitlines()
    assert text[0].split(",")[:3] == ["table_name", "column_name", "dtype"]
    summary = spark.read.option("header", True).csv(f"{out}/row_summary").collect()
    assert {r["metric"] for r in summary} == {"total_rows", "duplicate_rows", "unique_rows", "column_count"}
