"""Kendall correlation against all pairs, and comma-separated exports made up for the tests."""

import numpy as np
import pytest

from swipeworks.operators import ranks
from swipeworks.sources.transactions import TRANSACTION_COLUMNS, read_csv_export


def tau_b(x, y):
    dx, dy = (np.sign(v[:, None] - v[None, :]) for v in (x, y))
    return (dx * dy).sum() / np.sqrt((dx != 0).sum() * (dy != 0).sum())


@pytest.mark.parametrize("bucket", [1_000_000, 7])
def test_kendall_matches_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(ranks, "DISTINCT_PER_BUCKET", bucket)
    random = np.random.default_rng(1)
    t = random.integers(0, 12, 90).astype(float)
    columns = {"tied": random.integers(0, 5, 90) + t // 4, "free": random.normal(0, 1, 90) - t, "same": t, "flat": np.ones(90)}
    rows = [(float(a), *[None if i % 9 == k else float(v[i]) for k, v in enumerate(columns.values())]) for i, a in enumerate(t)]
    df = spark.createDataFrame(rows, "t double, tied double, free double, same double, flat double")
    found = {r["feature"]: r for r in ranks.spearman(df, "t", list(columns), "kendall").collect()}
    for k, (name, v) in enumerate(columns.items()):
        kept = np.arange(90) % 9 != k
        assert found[name]["n"] == kept.sum()
        assert found[name]["rho"] is None if name == "flat" else found[name]["rho"] == pytest.approx(tau_b(v[kept], t[kept]))
    small = spark.createDataFrame([(1.0, 1.0), (3.0, 2.0), (2.0, 2.0), (4.0, 4.0)], "t double, x double")
    assert ranks.spearman(small, "t", ["x"], "kendall").first()["rho"] == pytest.approx(5 / np.sqrt(30))


def test_rising_pairs_match_all_pairs():
    random = np.random.default_rng(2)
    for rows, values in ((1, 5), (60, 1), (200, 9), (300, 10 ** 6)):
        x, y = random.integers(0, values, (2, rows)).astype(float)
        weight = random.integers(1, 5, rows).astype(float)
        both = (x[:, None] < x) & (y[:, None] < y)
        assert ranks.rising_pairs(x, y, weight) == weight @ both @ weight


def test_unknown_method_is_refused(spark):
    with pytest.raises(ValueError):
        ranks.spearman(spark.createDataFrame([(1.0, 1.0)], "t double, x double"), "t", ["x"], "kendal")


@pytest.mark.parametrize("gap", ["", " ", "   "])
def test_csv_export(spark, tmp_path, gap):
    names = [n for n, _ in TRANSACTION_COLUMNS][::-1]
    text = {"trans_num": "t1", "merchant": '"A ""b"", c\nd "', "category": "travel ", "amt": "1.25", "zip": "0123", "city": "", "dob": "N/A", "cc_num": "4000"}
    lines = [("," + gap).join(names), ("," + gap).join(text.get(n, "") for n in names)]
    (tmp_path / "export.csv").write_text("\n".join(lines) + "\n")
    row = read_csv_export(spark, str(tmp_path / "export.csv")).collect()
    assert len(row) == 1 and list(row[0].asDict()) == names[::-1]
    assert row[0].asDict() == dict.fromkeys(names) | {
        "trans_num": "t1", "merchant": 'A "b", c\nd ', "category": "travel ", "amt": 1.25, "zip": 123, "dob": "N/A", "cc_num": 4000}
