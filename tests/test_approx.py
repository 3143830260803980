"""Approximate jobs against exact values computed independently, within their stated error."""

import numpy as np
import pytest

from swipeworks.plans import encodings, profiles
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_approx_column_profile(spark, sf001, odd_dir, folder):
    data = sf001 if folder == "sf" else odd_dir
    got = {r["column_name"]: r for r in profiles.approx_column_profile(spark, data).collect()}
    cols = duck(data, "SELECT * FROM card_txn_train LIMIT 0").columns
    for c in cols:
        exact = duck(data, f"SELECT count(DISTINCT \"{c}\") AS d, count(*) - count(\"{c}\") AS n, count(*) AS r "
                           f"FROM card_txn_train").iloc[0]
        row = got[c]
        assert row["nulls"] == exact["n"] and row["rows"] == exact["r"]
        if exact["d"] == 0:
            assert row["approx_distinct"] == 0
        else:
            assert abs(row["approx_distinct"] - exact["d"]) <= 0.05 * exact["d"], c


def test_approx_amount_quantiles(spark, sf001):
    got = profiles.approx_amount_quantiles(spark, sf001).toPandas()
    data = duck(sf001, "SELECT category, amt FROM (SELECT DISTINCT * FROM card_txn_train)")
    for cat, grp in got.groupby("category"):
        vals = data.loc[data["category"] == cat, "amt"].to_numpy()
        assert (grp.sort_values("p")["amt_q"].diff().dropna() >= 0).all()
        for _, r in grp.iterrows():
            assert r["n"] == len(vals)
            exact = np.percentile(vals, 100 * r["p"])
            lo = np.percentile(vals, 100 * max(r["p"] - 0.01, 0))
            hi = np.percentile(vals, 100 * min(r["p"] + 0.01, 1))
            assert abs(r["amt_q"] - exact) <= 0.05 * abs(exact) or lo <= r["amt_q"] <= hi


def test_approx_category_medians(spark, sf001):
    got = encodings.approx_category_medians(spark, sf001).toPandas().set_index("trans_num")
    exact = duck(sf001, """
        WITH m AS (SELECT category, median(amt) AS med, quantile_cont(amt, 0.49) AS q49,
                          quantile_cont(amt, 0.51) AS q51 FROM (SELECT DISTINCT * FROM card_txn_train) GROUP BY 1)
        SELECT t.trans_num, t.amt, m.med, m.q49, m.q51
        FROM (SELECT DISTINCT * FROM card_txn_test) t LEFT JOIN m USING (category)""").set_index("trans_num")
    assert len(got) == len(exact)
    for tn, r in exact.iterrows():
        v = got.loc[tn, "amt_vs_cat_median"]
        if np.isnan(r["med"]):
            assert v is None or np.isnan(v)
            continue
        est = r["amt"] / v
        assert abs(est - r["med"]) <= 0.05 * abs(r["med"]) or r["q49"] - 1e-9 <= est <= r["q51"] + 1e-9
