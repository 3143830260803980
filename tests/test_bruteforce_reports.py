"""Reports without a SQL form, against direct numpy/pandas computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from swipeworks.plans import evaluation, profiles


def test_density_curve_matches_numpy(spark, sf001):
    got = profiles.density_curve(spark, sf001).toPandas()
    raw = pd.read_parquet(os.path.join(sf001, "card_txn_train.parquet")).drop_duplicates("trans_num")
    for cls, grp in got.groupby("is_fraud"):
        x = raw.loc[raw["is_fraud"] == cls, "amt"].dropna().to_numpy()
        n, s = len(x), x.std(ddof=1)
        h = s * n ** (-0.2)
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        grp = grp.sort_values("point")
        assert list(grp["point"]) == list(range(200))
        assert np.allclose(grp["x"].to_numpy(), grid, rtol=1e-9, atol=1e-9)
        assert np.allclose(grp["density"].to_numpy(), want, rtol=1e-7, atol=1e-12)
        assert abs(np.trapezoid(grp["density"].to_numpy(), grid) - 1) < 0.05


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_column_summary_matches_pandas(spark, sf001, odd_dir, folder):
    data = sf001 if folder == "sf" else odd_dir
    got = {r["column_name"]: r for r in profiles.column_summary(spark, data).collect()}
    raw = pd.read_parquet(os.path.join(data, "card_txn_train.parquet"))
    for c in raw.columns:
        col = raw[c]
        row = got[c]
        counts = col.dropna().value_counts()
        assert row["n_unique_non_na"] == len(counts), c
        assert row["is_na"] == int(col.isna().sum()), c
        assert row["n_unique_dup"] == int((counts > 1).sum()), c
        first = col.dropna().iloc[0] if col.notna().any() else None
        if isinstance(first, float):
            assert float(row["example_value"]) == first, c
        elif first is not None:
            assert row["example_value"] == str(first), c


def rising_means(n, frauds):
    """Shares of neighbours, pooled until none falls."""
    pools = []
    for rows, hits in zip(n, frauds):
        pools.append([rows, hits, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][0] >= pools[-1][1] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(size, hits / rows) for rows, hits, size in pools])


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_calibration_matches_pooling(spark, sf001, odd_dir, folder):
    data = sf001 if folder == "sf" else odd_dir
    scores = pd.read_parquet(os.path.join(data, "model_scores.parquet")).drop_duplicates(["model_name", "trans_num"])
    test = pd.read_parquet(os.path.join(data, "card_txn_test.parquet")).drop_duplicates("trans_num")
    pairs = scores.dropna(subset="fraud_score").merge(test[["trans_num", "is_fraud"]], on="trans_num")
    got = evaluation.score_calibration(spark, data).toPandas().sort_values(["model_name", "fraud_score"])
    want = pairs.groupby(["model_name", "fraud_score"])["is_fraud"].agg(["size", "sum"]).reset_index()
    assert got[["model_name", "fraud_score", "n", "frauds"]].to_numpy().tolist() == want.to_numpy().tolist()
    for name, own in got.groupby("model_name"):
        assert np.allclose(own["probability"], rising_means(own["n"], own["frauds"]), atol=1e-9), name


def test_calibration_of_a_small_example(spark):
    rows = [("m", 0.1, 1, 0), ("m", 0.2, 2, 1), ("m", 0.3, 1, 0), ("m", 0.9, 1, 1)]
    counts = spark.createDataFrame(rows, "model_name string, fraud_score double, n bigint, frauds bigint")
    found = {r["fraud_score"]: r["probability"] for r in evaluation.calibrated(counts).collect()}
    assert found == pytest.approx({0.1: 0, 0.2: 1 / 3, 0.3: 1 / 3, 0.9: 1})
    assert evaluation.calibrated(counts.where("false")).count() == 0
