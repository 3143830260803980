"""Stored-prediction repair against a plain sequential implementation in pandas."""

import os

import duckdb
import pandas as pd
import pytest

from swipeworks.plans import evaluation

KEYS = ["category", "merchant", "state", "city", "job", "zip", "city_pop"]


def sequential_repair(df: pd.DataFrame) -> pd.Series:
    """Level by level over the key prefixes, longest first, counting repaired values."""
    val = df["pred"].astype(float).copy()
    good = val.notna() & (val > 0)
    originally_good = good.copy()
    keyed = df[KEYS].astype(object).where(df[KEYS].notna(), "<NULL>")
    for level in range(len(KEYS), 0, -1):
        groups = keyed[KEYS[:level]].astype(str).agg("|".join, axis=1)
        sums = val.where(good).groupby(groups).sum()
        counts = good.groupby(groups).sum()
        means = (sums / counts.where(counts > 0))
        fill = groups.map(means)
        todo = ~good & fill.notna()
        val[todo] = fill[todo]
        good = good | todo
    fallback = val[originally_good].mean() if originally_good.any() else 1.0
    val[~good] = fallback
    return val.clip(lower=1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_matches_sequential(spark, data_root, odd_dir, folder):
    data = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in ("card_txn_train", "card_txn_test", "model_scores", "model_grid"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data, t + '.parquet')}'")
    mean_pop = con.execute("SELECT avg(CAST(city_pop AS DOUBLE)) FROM (SELECT DISTINCT * FROM card_txn_train)").fetchone()[0]
    joined = con.execute(f"""
        SELECT s.model_name, s.trans_num, s.amt_pred AS pred, t.category, t.merchant, t.state, t.city, t.job, t.zip,
               coalesce(CAST(t.city_pop AS DOUBLE), {mean_pop}) AS city_pop
        FROM (SELECT DISTINCT * FROM model_scores) s
        JOIN (SELECT DISTINCT * FROM card_txn_test) t USING (trans_num)
        JOIN model_grid g ON g.model_name = s.model_name AND g.task = 'regression'""").df()
    expected = pd.concat([g.assign(amt=sequential_repair(g.reset_index(drop=True)).values)
                          for _, g in joined.groupby("model_name")])
    got = evaluation.repair_stored_predictions(spark, data).toPandas()
    merged = got.merge(expected[["model_name", "trans_num", "amt"]], on=["model_name", "trans_num"],
                       suffixes=("", "_want"))
    assert len(merged) == len(got) == len(expected)
    assert (merged["amt"] - merged["amt_want"]).abs().max() < 1e-6
