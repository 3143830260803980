"""Small exact cases built in the test, including NULLs, ties and unseen keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swipeworks.functions import demographics as D
from swipeworks.functions import time as T
from swipeworks.operators import encoders as E
from swipeworks.operators.ranks import describe, spearman
from swipeworks.operators.profile import column_summary, row_summary


def ts(day, sec=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day, seconds=sec)


def test_out_of_fold_means(spark):
    train = spark.createDataFrame([("x1", "A", 0, 10.0), ("x2", "A", 0, 20.0), ("x3", "A", 1, 60.0),
                                   ("x4", "B", 2, 110.0)], "trans_num string, cc_num string, fold int, amt double")
    fitted = E.OutOfFoldMean(key="cc_num", fold_col="fold").fit(train)
    tr = {r["trans_num"]: r["cust_mean_amt"] for r in fitted.transform_training(train).collect()}
    assert tr == {"x1": 60.0, "x2": 60.0, "x3": 15.0, "x4": 50.0}
    score = spark.createDataFrame([("A",), ("B",), ("Z",)], "cc_num string")
    sc = {r["cc_num"]: r["cust_mean_amt"] for r in fitted.transform(score).collect()}
    assert sc == {"A": 30.0, "B": 110.0, "Z": 50.0}


def test_zscores(spark):
    train = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "amt double")
    score = spark.createDataFrame([(100.0,)], "amt double")
    g = E.GlobalZScore().fit(train).transform(score).first()
    r = E.RobustZScore().fit(train).transform(score).first()
    assert round(g["amt_z"], 6) == 1.788267 and g["amt_outlier"] == 0
    assert round(r["amt_z_robust"], 4) == 65.4265 and r["amt_outlier_robust"] == 1


def test_zero_spread(spark):
    train = spark.createDataFrame([("c", 5.0)] * 3, "category string, amt double")
    score = spark.createDataFrame([("c", 9.0), ("new", 9.0)], "category string, amt double")
    cat = {r["category"]: r for r in E.GroupZScore().fit(train).transform(score).collect()}
    assert cat["c"]["amt_z_cat"] is None and cat["c"]["amt_outlier_cat"] == 0
    assert cat["new"]["amt_z_cat"] is None and cat["new"]["amt_outlier_cat"] == 0
    g = E.GlobalZScore().fit(train).transform(score).first()
    r = E.RobustZScore().fit(train).transform(score).first()
    assert g["amt_z"] == 4.0 and g["amt_outlier"] == 1
    assert round(r["amt_z_robust"], 3) == 2.698 and r["amt_outlier_robust"] == 0


def test_frequency_and_ordinal_codes(spark):
    train = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "city string")
    score = spark.createDataFrame([("x",), ("y",), (None,), ("unseen",)], "city string")
    got = {r["city"]: r["city_freq"] for r in E.FrequencyEncoder("city", "city_freq").fit(train).transform(score).collect()}
    assert got == {"x": 0.5, "y": 0.25, None: 0.25, "unseen": None}
    t2 = spark.createDataFrame([("b",), ("a",), ("c",), ("B",)], "category string")
    s2 = spark.createDataFrame([("b",), ("z",), (None,)], "category string")
    codes = {r["category"]: r["category_code"]
             for r in E.OrdinalEncoder(["category"]).fit(t2).transform(s2).collect()}
    assert codes == {"b": 2, "z": None, None: None}


def test_age_bins_and_daypart(spark):
    ages = spark.createDataFrame([(x,) for x in (17.9, 18.0, 25.0, 99.9, 100.0, None)], "age double")
    assert [r[0] for r in ages.select(D.age_bin(F.col("age"))).collect()] == [-1, 0, 1, 4, -1, -1]
    hours = [3, 4, 9, 10, 17, 18, 21, 22, None]
    df = spark.createDataFrame([(ts(0, h * 3600) if h is not None else None,) for h in hours], "ts timestamp_ntz")
    assert [r[0] for r in df.select(T.daypart("ts")["hour_bin_code"]).collect()] == [0, 1, 1, 2, 2, 3, 3, 0, 3]


def test_strict_time_parsing(spark):
    # Made-up dirty time text of the kinds the exporter produces.
    texts = ["2019-02-28 10:11:12", " 2019-03-01 01:02:03", "2019-02-30 10:00:00", "2019-13-01 00:00:00",
             "2019-03-01T01:02:03Z", "0000-00-00 00:00:00", "N/A", "", None, "2019/03/01 01:02:03",
             "01-03-2019 01:02:03"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(T.parse_ts("s")).collect()]
    assert got[:2] == [dt.datetime(2019, 2, 28, 10, 11, 12), dt.datetime(2019, 3, 1, 1, 2, 3)]
    assert all(v is None for v in got[2:])
    dobs = spark.createDataFrame([(x,) for x in ["2020-02-29", "2019-02-29", "unknown", "15/11/1970", None]], "d string")
    assert [r[0] for r in dobs.select(T.parse_date("d")).collect()] == [dt.date(2020, 2, 29), None, None, None, None]


def test_column_and_row_summary(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "c"), (6, None), (6, None)],
                               "i int, v string")
    prof = {r["column_name"]: r for r in column_summary(df, order=F.struct(F.col("i"))).collect()}
    v = prof["v"]
    assert (v["n_unique_non_na"], v["is_na"], v["n_unique_dup"], v["example_value"]) == (3, 2, 2, "a")
    summ = {r["metric"]: r["count"] for r in row_summary(df).collect()}
    assert summ == {"total_rows": 7, "duplicate_rows": 1, "unique_rows": 6, "column_count": 2}


def test_spearman_average_ranks(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (4.0, 4.0), (None, 9.0)], "x double, y double")
    got = spearman(df, "y", ["x"]).first()
    assert got["n"] == 4 and round(got["rho"], 6) == 0.948683
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert spearman(const, "y", ["x"]).first()["rho"] is None


def test_describe_quartiles(spark):
    import numpy as np
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = describe(df, ["x"]).first()
    assert got["count"] == len(vals)
    for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
        assert got[name] == pytest.approx(float(np.percentile(vals, p)))


def test_ranks_with_many_buckets(spark, monkeypatch):
    import random

    import numpy as np

    from swipeworks.operators import ranks
    monkeypatch.setattr(ranks, "DISTINCT_PER_BUCKET", 7)
    rnd = random.Random(3)
    xs = [float(rnd.randrange(0, 60)) for _ in range(300)]
    ys = [float(rnd.randrange(0, 2)) for _ in range(300)]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    got = describe(df, ["x", "y"]).collect()
    for r in got:
        vals = xs if r["column_name"] == "x" else ys
        for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
            assert r[name] == pytest.approx(float(np.percentile(vals, p)))

    def avg_rank(v):
        order = sorted(v)
        first = {}
        for i, x in enumerate(order):
            first.setdefault(x, i)
        return [first[x] + (order.count(x) + 1) / 2 for x in v]

    rho = float(np.corrcoef(avg_rank(xs), avg_rank(ys))[0, 1])
    assert spearman(df, "y", ["x"]).first()["rho"] == pytest.approx(rho)
