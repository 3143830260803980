"""Feed jobs over a feed split into several files: several micro-batches, then a restart."""

import os

import duckdb
import pytest

from swipeworks.streaming import feed
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def split_feed(sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    src = os.path.join(sf001, "txn_feed.parquet")
    con = duckdb.connect()
    n = con.execute(f"SELECT max(delivery_seq) FROM '{src}'").fetchone()[0]
    edges = [0, n // 4, n // 2, 3 * n // 4, n + 1]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE delivery_seq >= {lo} AND delivery_seq < {hi} "
                    f"ORDER BY delivery_seq) TO '{folder}/part-{i}.parquet' (FORMAT PARQUET)")
    return str(folder)


CASES = [
    (feed.feed_dedup, feed.FEED_DEDUP_SQL),
    (feed.feed_hourly_volume, feed.FEED_HOURLY_VOLUME_SQL),
    (feed.feed_card_velocity, feed.FEED_CARD_VELOCITY_SQL),
    (feed.feed_outlier_flags, feed.FEED_OUTLIER_FLAGS_SQL),
    (feed.feed_merge_into_history, feed.FEED_MERGE_INTO_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_sql(spark, sf001, split_feed, tmp_path, job, sql):
    out = str(tmp_path / "out")
    expected = duck(sf001, sql)
    first = job(spark, sf001, out_dir=out, feed_path=split_feed, max_files_per_trigger=1)
    assert_same(first, expected)
    again = job(spark, sf001, out_dir=out, feed_path=split_feed, max_files_per_trigger=1)
    assert_same(again, expected)


def test_scoring_once_per_transaction(spark, sf001, split_feed, tmp_path):
    from swipeworks.plans.models import FraudModel
    from swipeworks.plans.common import train_rows
    from swipeworks.plans.models import FRAUD_TREES
    model = FraudModel(params={**FRAUD_TREES, "maxIter": 5}).fit(train_rows(spark, sf001))
    out = feed.feed_fraud_scoring(spark, sf001, out_dir=str(tmp_path / "s"), feed_path=split_feed,
                                  max_files_per_trigger=1, model=model).toPandas()
    n = duck(sf001, "SELECT count(DISTINCT trans_num) AS n FROM txn_feed")["n"][0]
    assert len(out) == n and out["trans_num"].is_unique
    assert set(out["is_fraud"]) <= {0, 1}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_on_odd_rows(spark, odd_dir, tmp_path, job, sql):
    """Redeliveries in the odd feed may differ; the first delivery must win."""
    assert_same(job(spark, odd_dir, out_dir=str(tmp_path / "o")), duck(odd_dir, sql))
