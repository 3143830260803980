"""Results that must not depend on the session's time zone, on empty columns or on when a redelivery comes."""

import datetime

import pytest
from pyspark.sql import functions as F

from swipeworks.functions import time
from swipeworks.plans import evaluation, profiles
from swipeworks.session import checkpoint_root, path_exists
from swipeworks.streaming import feed
from tests.oracle import duck


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_redelivery_after_a_month_changes_nothing(spark, tmp_path):
    """The feed is made up for the test."""
    start, folder = datetime.datetime(2021, 1, 1, 10), tmp_path / "feed"
    columns = {"trans_num": "string", "delivery_seq": "bigint", "received_at": "timestamp_ntz", "cc_num": "bigint",
               "trans_date_trans_time": "string", "category": "string", "amt": "double"}
    rows = [(str(i), i, start + datetime.timedelta(minutes=i), 7, f"2021-01-01 10:0{i}:00", "food", 2.0) for i in range(4)]
    late = [(*rows[2][:1], 50, start + datetime.timedelta(days=30), *rows[2][3:])]
    schema = ", ".join(f"{n} {t}" for n, t in columns.items())
    results = []
    for batch in (rows, late):
        df = spark.createDataFrame(batch, schema)
        missing = [f for f in feed.FEED_SCHEMA.split(", ") if f.split()[0] not in columns]
        df = df.select("*", *[F.lit(None).cast(f.split()[1]).alias(f.split()[0]) for f in missing])
        df.coalesce(1).write.mode("append").parquet(str(folder))
        results.append([sorted(map(tuple, job(spark, "", str(tmp_path / job.__name__), str(folder)).collect()))
                        for job in (feed.feed_hourly_volume, feed.feed_card_velocity)])
    assert results[0] == results[1]
    assert results[0][0] == [(start, "food", 4, 8.0, 0)] and [r[2] for r in results[0][1]] == [0, 1, 2, 3]


def test_shared_folder(spark):
    assert path_exists(spark, checkpoint_root(spark)) and not path_exists(spark, "/no/such/folder")

    class Context:
        master = "yarn"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)


def test_repaired_errors_and_small_histograms(spark, sf001):
    found = {r["model_name"]: r for r in evaluation.repaired_rmse_by_model(spark, sf001).collect()}
    for name, n, rmse_raw, repaired in duck(sf001, evaluation.REPAIRED_MODELS_SQL).itertuples(index=False):
        row = found.pop(name)
        assert (row["n"], row["repaired"]) == (n, repaired) and row["rmse_raw"] == pytest.approx(rmse_raw)
        assert row["rmse_repaired"] != row["rmse_raw"]
    assert not found
    bins = profiles.age_and_small_amount_histograms(spark, sf001).groupBy("series").agg(F.count("*"), F.sum("count"), F.max("hi"))
    counts = {r[0]: tuple(r[1:]) for r in bins.collect()}
    small = duck(sf001, "SELECT count(DISTINCT trans_num) AS n, max(amt) AS m FROM card_txn_train WHERE amt < 500").iloc[0]
    assert counts["amt_under_500"] == (40, small["n"], pytest.approx(small["m"])) and counts["age"][0] == 100
