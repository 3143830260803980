"""Shared inputs of the table-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeworks.functions.time import parse_date, parse_ts
from swipeworks.sources.transactions import transactions


def with_times(df: DataFrame) -> DataFrame:
    """Add ``ts`` (parsed transaction time) and ``dob_date`` (parsed birth date)."""
    return df.withColumns({"ts": parse_ts("trans_date_trans_time"), "dob_date": parse_date("dob")})


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed training transactions with parsed times."""
    return with_times(transactions(spark, data_dir, "card_txn_train"))


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed held-out transactions with parsed times."""
    return with_times(transactions(spark, data_dir, "card_txn_test"))
