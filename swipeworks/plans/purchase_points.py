"""Merchants where cards were probably copied.

Stolen card data are used weeks after the theft.  A merchant where many cards
shopped shortly before their first fraud, more than those cards' habits
explain, is a likely place of the theft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.operators.lookup import Lookup
from swipeworks.plans.common import train_rows
from swipeworks.session import store

HORIZON_SECONDS = 30 * 86400


def common_purchase_points(spark: SparkSession, data_dir: str, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Per merchant: genuine visits, and hits, those that a fraud on the card follows within ``horizon`` seconds.

    ``expected_hits`` is what the visiting cards' own shares of hits would
    give, and ``lift`` the hits over it.

    Time is cut into periods as long as the horizon.  A fraud within reach of
    a visit is then either the last one of the visit's own period or the first
    of the next, so two values per card and period replace a search through
    the card's history, however many rows one card has.
    """
    rows = train_rows(spark, data_dir).select("cc_num", "merchant", "is_fraud", F.col("unix_time").alias("at"))
    period = F.floor(F.col("at") / horizon)
    frauds = rows.where("is_fraud = 1").groupBy("cc_num", period.alias("period")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    own = frauds.select("cc_num", "period", "last", F.lit(None).cast("bigint").alias("first"))
    following = frauds.select("cc_num", F.col("period") - 1, F.lit(None).cast("bigint"), "first")
    reach = Lookup(own.union(following).groupBy("cc_num", "period").agg(F.max("last").alias("last"), F.max("first").alias("first")),
                   ["cc_num", "period"])
    visits = reach.attach(rows.where("is_fraud = 0 AND merchant IS NOT NULL").withColumn("period", period))
    hit = (F.col("last") > F.col("at")) | (F.col("first") <= F.col("at") + horizon)
    pairs = store(visits.groupBy("merchant", "cc_num").agg(F.count("*").alias("visits"), F.count_if(hit).alias("hits")), "visits")
    cards = pairs.groupBy("cc_num").agg((F.sum("hits") / F.sum("visits")).alias("share"))
    merchants = pairs.join(cards, "cc_num").groupBy("merchant").agg(
        F.sum("visits").alias("visits"), F.sum("hits").alias("hits"), F.count_if(F.col("hits") > 0).alias("hit_cards"),
        F.sum(F.col("visits") * F.col("share")).alias("expected_hits"))
    return merchants.withColumn("lift", F.try_divide("hits", "expected_hits"))


# DuckDB statement giving the expected result of ``common_purchase_points``.
COMMON_PURCHASE_POINTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_txn_train),
v AS (SELECT merchant, cc_num, EXISTS (
        SELECT 1 FROM t f WHERE f.cc_num = t.cc_num AND f.is_fraud = 1 AND f.unix_time > t.unix_time
        AND f.unix_time <= t.unix_time + 2592000) AS hit
      FROM t WHERE is_fraud = 0 AND merchant IS NOT NULL),
c AS (SELECT cc_num, avg(CAST(hit AS INT)) AS share FROM v GROUP BY 1)
SELECT merchant, count(*) AS visits, count(*) FILTER (WHERE hit) AS hits, count(DISTINCT cc_num) FILTER (WHERE hit) AS hit_cards,
       sum(share) AS expected_hits, CASE WHEN sum(share) > 0 THEN count(*) FILTER (WHERE hit) / sum(share) END AS lift
FROM v JOIN c USING (cc_num) GROUP BY 1
"""
