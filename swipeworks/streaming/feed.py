"""Structured Streaming jobs over the live transaction feed.

The feed is delivered at least once: a transaction can arrive again,
minutes to hours later, with a new ``delivery_seq`` and ``received_at`` and
an identical payload; some rows arrive up to two days after their event
time.  Every job here reads the feed with ``readStream`` (a file source, so
the same code runs against a landing folder that keeps growing), processes
micro-batches with ``trigger(availableNow=True)`` or any other trigger, and
keeps its progress in a checkpoint folder, so a stop and restart neither
loses nor repeats rows.

Results go to keyed tables written by ``foreachBatch``.  Each micro-batch
writes its rows into its own ``_batch=<id>`` folder with overwrite, so a
batch replayed after a failure replaces its own output instead of
duplicating it; readers take one version per key (the latest for
aggregates that are updated in place, the earliest for first-seen
records).  This is an upsert without rewriting the table on every batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeworks.functions.time import hour_start, parse_ts
from swipeworks.operators.behaviour import card_velocity
from swipeworks.session import is_folder, path_exists, scratch_path
from swipeworks.sources.transactions import FEED_COLUMNS, table_path

FEED_SCHEMA = ", ".join(f"{n} {t}" for n, t in FEED_COLUMNS)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with its declared schema.

    ``path`` is a landing folder of Parquet files, or a single Parquet file
    (read through its folder with a file-name filter).
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


class KeyedTable:
    """A table of per-batch versions read as one row per key."""

    def __init__(self, path: str, keys: list[str], keep: str = "latest"):
        self.path = path.rstrip("/")
        self.keys = keys
        self.keep = keep

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        raw = spark.read.parquet(self.path)
        cols = [c for c in raw.columns if c != "_batch"]
        order = F.col("_batch") if self.keep == "latest" else -F.col("_batch")
        picked = raw.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), order).alias("__r"))
        return picked.select("__r.*")


def run_stream(stream: DataFrame, checkpoint: str, sink, trigger_once: bool = True,
               output_mode: str = "append"):
    """Run ``stream`` through ``sink(batch_df, batch_id)`` until the input is drained."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _locations(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = (out_dir or scratch_path(spark, name)).rstrip("/")
    return f"{base}/table", f"{base}/checkpoint"


def first_in_batch(batch: DataFrame) -> DataFrame:
    """The lowest-sequence delivery of each trans_num in a micro-batch."""
    cols = [c for c in batch.columns if c != "trans_num"]
    first = batch.groupBy("trans_num").agg(F.min_by(F.struct(*cols), F.col("delivery_seq")).alias("__r"))
    return first.select("trans_num", "__r.*")


# ------------------------------------------------------------------ dedup

DEDUP_SCHEMA = ("trans_num string, first_seq bigint, first_received_at timestamp_ntz, deliveries bigint, "
                "cc_num bigint, amt double")


def merged_deliveries(raw: DataFrame) -> DataFrame:
    """Merge partial delivery summaries (one or more per trans_num) exactly."""
    first = F.struct("first_seq", "first_received_at", "cc_num", "amt")
    agg = raw.groupBy("trans_num").agg(F.min_by(first, F.col("first_seq")).alias("__f"),
                                       F.sum("deliveries").alias("deliveries"))
    return agg.select("trans_num", "__f.first_seq", "__f.first_received_at", "deliveries", "__f.cc_num",
                      "__f.amt")


def feed_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               feed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One record per feed transaction: first delivery, its arrival and the delivery count.

    Each micro-batch writes exact partial summaries per trans_num; the
    keyed view merges them (minimum sequence, summed counts), so the result
    is exact whatever the batch boundaries and needs no streaming state.
    """
    table, ckpt = _locations(spark, "feed-dedup", out_dir)
    stream = read_feed_stream(spark, feed_path or table_path(data_dir, "txn_feed"), max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = merged_deliveries(batch.select(
            "trans_num", F.col("delivery_seq").alias("first_seq"), F.col("received_at").alias("first_received_at"),
            F.lit(1).cast("bigint").alias("deliveries"), "cc_num", "amt"))
        part.write.mode("overwrite").parquet(f"{table}/_batch={batch_id}")

    run_stream(stream, ckpt, sink)
    return read_dedup_table(spark, table)


def read_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    raw = spark.read.schema(DEDUP_SCHEMA + ", _batch bigint").parquet(table)
    return merged_deliveries(raw.drop("_batch"))


# ------------------------------------------------------------------ hourly volume

def first_deliveries(spark: SparkSession, data_dir: str, name: str, columns: list[str], out_dir: str | None,
                     feed_path: str | None, max_files_per_trigger: int | None) -> DataFrame:
    """Drain the feed into a table of first deliveries and return one row per trans_num.

    Each micro-batch writes the first delivery it holds of every transaction.
    Reading keeps the lowest sequence over all batches, so a redelivery
    changes nothing however late it comes, and no streaming state is kept.
    """
    table, ckpt = _locations(spark, name, out_dir)
    stream = read_feed_stream(spark, feed_path or table_path(data_dir, "txn_feed"), max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        first_in_batch(batch.select("trans_num", "delivery_seq", *columns)).write.mode("overwrite").parquet(
            f"{table}/_batch={batch_id}")

    run_stream(stream, ckpt, sink)
    return first_in_batch(spark.read.parquet(table).drop("_batch"))


def feed_hourly_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       feed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transactions, amount and late arrivals per event-time hour and category.

    Every transaction counts once, by its first delivery; a late one counts
    in its own hour.
    """
    first = first_deliveries(spark, data_dir, "feed-hourly", ["received_at", "trans_date_trans_time", "category", "amt"],
                             out_dir, feed_path, max_files_per_trigger)
    rows = first.withColumn("ts", parse_ts()).where(F.col("ts").isNotNull())
    late = F.col("received_at").cast("timestamp_ntz") - F.col("ts") > F.expr("INTERVAL '10' MINUTE")
    return rows.groupBy(hour_start("ts").alias("window_start"), "category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amt").alias("total_amt"), F.count_if(late).alias("late_rows"))


# ------------------------------------------------------------------ outlier flags

def feed_outlier_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       feed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Category and global amount outlier flags for each feed transaction.

    Statistics are fitted once on the training table and stay fixed while
    the stream runs; each row's flags depend only on the row.
    """
    from swipeworks.operators.encoders import GlobalZScore, GroupZScore
    from swipeworks.plans.common import train_rows
    train = train_rows(spark, data_dir)
    group_z = GroupZScore().fit(train)
    global_z = GlobalZScore().fit(train)
    table, ckpt = _locations(spark, "feed-outliers", out_dir)
    stream = read_feed_stream(spark, feed_path or table_path(data_dir, "txn_feed"), max_files_per_trigger)
    keyed = KeyedTable(table, ["trans_num"], keep="earliest")

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = global_z.transform(group_z.transform(first_in_batch(batch)))
        keyed.write_batch(scored.select("trans_num", "amt_z_cat", "amt_outlier_cat", "amt_z", "amt_outlier"),
                          batch_id)

    run_stream(stream, ckpt, sink)
    return keyed.read(spark)


# ------------------------------------------------------------------ fraud scoring

def feed_fraud_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       feed_path: str | None = None, max_files_per_trigger: int | None = None,
                       model=None) -> DataFrame:
    """Fraud label for every feed transaction, once per trans_num.

    The classifier and its feature statistics are trained on the training
    table before the stream starts and stay fixed.  A redelivery within the
    horizon is dropped by the stream; one arriving later is still answered
    by the first result, because readers keep the earliest version per key.
    """
    from swipeworks.plans.common import train_rows
    from swipeworks.plans.models import FraudModel
    model = model or FraudModel().fit(train_rows(spark, data_dir))
    table, ckpt = _locations(spark, "feed-scoring", out_dir)
    stream = read_feed_stream(spark, feed_path or table_path(data_dir, "txn_feed"), max_files_per_trigger)
    keyed = KeyedTable(table, ["trans_num"], keep="earliest")

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = first_in_batch(batch)
        labels = model.predict(first)
        keyed.write_batch(labels.join(first.select("trans_num", "cc_num"), "trans_num")
                          .select("trans_num", "cc_num", "is_fraud"), batch_id)

    run_stream(stream, ckpt, sink)
    return keyed.read(spark)


# ------------------------------------------------------------------ merge into history

HISTORY_COLUMNS = ["source", "trans_num", "ts", "cc_num", "merchant", "category", "amt", "is_fraud"]


def history_rows(df: DataFrame, source: str) -> DataFrame:
    is_fraud = F.col("is_fraud").cast("int") if "is_fraud" in df.columns else F.lit(None).cast("int")
    return df.select(F.lit(source).alias("source"), "trans_num", parse_ts().alias("ts"), "cc_num", "merchant",
                     "category", "amt", is_fraud.alias("is_fraud"))


def feed_merge_into_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            feed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Insert feed transactions that history lacks; existing rows stay untouched.

    History starts as the distinct training and held-out rows.  Each batch
    anti-joins its first deliveries against the history keys (and earlier
    feed inserts) and appends only new transactions, so merging the same
    feed again changes nothing.
    """
    from swipeworks.sources.transactions import transactions
    base = (out_dir or scratch_path(spark, "feed-history")).rstrip("/")
    history = f"{base}/history"
    ckpt = f"{base}/checkpoint"
    seed = f"{history}/source_batch=seed"
    if not path_exists(spark, f"{seed}/_SUCCESS"):
        start = history_rows(transactions(spark, data_dir, "card_txn_train"), "train").unionByName(
            history_rows(transactions(spark, data_dir, "card_txn_test"), "test"))
        start.write.mode("overwrite").parquet(seed)
    stream = read_feed_stream(spark, feed_path or table_path(data_dir, "txn_feed"), max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = history_rows(first_in_batch(batch), "feed")
        known = spark.read.parquet(history).where(
            (F.col("source_batch") != F.lit(str(batch_id)))).select("trans_num").distinct()
        new.join(known, "trans_num", "left_anti").write.mode("overwrite").parquet(
            f"{history}/source_batch={batch_id}")

    run_stream(stream, ckpt, sink)
    return spark.read.parquet(history).select(*HISTORY_COLUMNS)


# ------------------------------------------------------------------ card velocity

def feed_card_velocity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       feed_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arriving transaction, its card's transactions in the previous hour and day of event time.

    Counts are taken over the first deliveries of all transactions, so a late
    row counts for those after it and a redelivery changes nothing.  Rows
    without a readable time get NULL counts.
    """
    first = first_deliveries(spark, data_dir, "feed-velocity", ["cc_num", "trans_date_trans_time", "amt"],
                             out_dir, feed_path, max_files_per_trigger)
    return card_velocity(first.select("trans_num", "cc_num", "amt", parse_ts().alias("ts")))


_SQL_TS = ("CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
           "THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') END")
_FIRST = """(SELECT trans_num, arg_min_null(received_at, delivery_seq) AS received_at,
    arg_min_null(trans_date_trans_time, delivery_seq) AS trans_date_trans_time, arg_min_null(cc_num, delivery_seq) AS cc_num,
    arg_min_null(category, delivery_seq) AS category, arg_min_null(merchant, delivery_seq) AS merchant,
    arg_min_null(amt, delivery_seq) AS amt FROM txn_feed GROUP BY trans_num)"""

# DuckDB statements giving the expected final result of the jobs above.
FEED_DEDUP_SQL = """
SELECT trans_num, min(delivery_seq) AS first_seq, arg_min_null(received_at, delivery_seq) AS first_received_at,
       count(*) AS deliveries, arg_min_null(cc_num, delivery_seq) AS cc_num, arg_min_null(amt, delivery_seq) AS amt
FROM txn_feed GROUP BY trans_num
"""

FEED_HOURLY_VOLUME_SQL = f"""
WITH f AS (SELECT *, {_SQL_TS.format(c="trans_date_trans_time")} AS ts FROM {_FIRST})
SELECT date_trunc('hour', ts) AS window_start, category, count(*) AS transactions, sum(amt) AS total_amt,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS late_rows
FROM f WHERE ts IS NOT NULL GROUP BY 1, 2
"""

FEED_CARD_VELOCITY_SQL = f"""
WITH f AS (SELECT *, {_SQL_TS.format(c="trans_date_trans_time")} AS ts FROM {_FIRST}),
o AS (SELECT a.trans_num, a.cc_num, a.ts,
        (SELECT count(*) FROM f b WHERE b.cc_num = a.cc_num AND b.ts IS NOT NULL AND (b.ts, b.trans_num) < (a.ts, a.trans_num)
           AND b.ts >= a.ts - INTERVAL 1 HOUR) AS txn_1h,
        (SELECT count(*) FROM f b WHERE b.cc_num = a.cc_num AND b.ts IS NOT NULL AND (b.ts, b.trans_num) < (a.ts, a.trans_num)
           AND b.ts >= a.ts - INTERVAL 24 HOUR) AS txn_24h,
        (SELECT coalesce(sum(b.amt), 0) FROM f b WHERE b.cc_num = a.cc_num AND b.ts IS NOT NULL
           AND (b.ts, b.trans_num) < (a.ts, a.trans_num) AND b.ts >= a.ts - INTERVAL 24 HOUR) AS amt_24h
      FROM f a)
SELECT trans_num, cc_num, CASE WHEN ts IS NOT NULL THEN txn_1h END AS txn_1h,
       CASE WHEN ts IS NOT NULL THEN txn_24h END AS txn_24h, CASE WHEN ts IS NOT NULL THEN amt_24h END AS amt_24h
FROM o
"""

FEED_OUTLIER_FLAGS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM card_txn_train),
s AS (SELECT category, avg(amt) AS m, stddev_samp(amt) AS sd FROM t GROUP BY category),
g AS (SELECT avg(amt) AS m, CASE WHEN stddev_samp(amt) IS NULL OR stddev_samp(amt) = 0 THEN 1.0
                                 ELSE stddev_samp(amt) END AS sd FROM t),
f AS (SELECT trans_num, category, amt FROM {_FIRST}),
z AS (SELECT f.trans_num, CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (f.amt - s.m) / s.sd END AS zc,
             (f.amt - g.m) / g.sd AS zg
      FROM f LEFT JOIN s ON f.category = s.category CROSS JOIN g)
SELECT trans_num, zc AS amt_z_cat, CASE WHEN abs(zc) > 3 THEN 1 ELSE 0 END AS amt_outlier_cat,
       zg AS amt_z, CASE WHEN abs(zg) > 3 THEN 1 ELSE 0 END AS amt_outlier
FROM z
"""

FEED_MERGE_INTO_HISTORY_SQL = f"""
WITH tr AS (SELECT DISTINCT * FROM card_txn_train), te AS (SELECT DISTINCT * FROM card_txn_test),
h AS (SELECT 'train' AS source, trans_num, {_SQL_TS.format(c="trans_date_trans_time")} AS ts, cc_num, merchant,
             category, amt, is_fraud FROM tr
      UNION ALL
      SELECT 'test', trans_num, {_SQL_TS.format(c="trans_date_trans_time")}, cc_num, merchant, category, amt,
             is_fraud FROM te)
SELECT * FROM h
UNION ALL
SELECT 'feed', trans_num, {_SQL_TS.format(c="trans_date_trans_time")}, cc_num, merchant, category, amt,
       CAST(NULL AS INT)
FROM {_FIRST} f WHERE trans_num NOT IN (SELECT trans_num FROM h)
"""
