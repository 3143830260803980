"""Mixing document sources to target weights.

Every source gets a word budget.  Whole passes over the source cover most of
it; what remains is a subset-sum problem over document lengths: documents
are counted by exact length, a proportional share of each count is taken,
and a bounded-knapsack table fits the last words.  A seeded hash then
decides which documents of each length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeworks.session import store

# Units of the knapsack table: words, or several words each for a larger budget.
KNAPSACK_WORDS = 1 << 16
# Share of a budget that may stay open before documents are chosen afresh.
OPEN_SHARE = 0.01
# Documents that one ranking task should hold, at most about.
DOCS_PER_BUCKET = 50_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_budget(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split ``total`` by weight; no source gets over ``most`` times its size, the excess is shared again."""
    targets, open_, left = {}, [s for s in sizes if sizes[s] > 0], float(total)
    targets.update({s: 0.0 for s in sizes if not sizes[s] > 0})
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if unit * weights[s] > most * sizes[s]]
        if not full:
            targets.update({s: unit * weights[s] for s in open_})
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take so that their sum comes as near to ``budget`` from below as possible.

    Reachable sums are the bits of one integer; items enter in powers of two
    so a count of n costs about log n steps.
    """
    take = np.zeros(len(lengths), np.int64)
    limit, reached, steps = (1 << (budget + 1)) - 1, 1, []
    for i in np.argsort(lengths, kind="stable"):
        left, piece = min(int(counts[i]), budget // int(lengths[i])), 1
        while left > 0 and not reached >> budget & 1:
            piece = min(piece, left)
            steps.append((i, piece, reached))
            reached |= reached << (piece * int(lengths[i])) & limit
            left, piece = left - piece, piece * 2
    at = reached.bit_length() - 1
    for i, piece, before in reversed(steps):
        if not before >> at & 1:
            take[i] += piece
            at -= piece * int(lengths[i])
    return take


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """A knapsack for any budget: in coarse units first, then in finer ones for what rounding left."""
    take, left = np.zeros(len(lengths), np.int64), budget
    while left > 0:
        unit = -(-left // KNAPSACK_WORDS)
        more = knapsack(-(-lengths // unit), counts - take, left // unit)
        take += more
        left -= int((more * lengths).sum())
        if unit == 1:
            break
        if not more.any():
            # Only a document that rounding made too long can still fit.
            for i in np.argsort(-lengths, kind="stable"):
                more = min(int(counts[i] - take[i]), left // int(lengths[i]))
                take[i] += more
                left -= more * int(lengths[i])
            break
    return take


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length so that their words sum to about ``budget``, never over it."""
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.astype(np.int64)
    share = np.floor(counts * (budget / total)).astype(np.int64)
    take = share.copy()
    left = budget - int((take * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - take[i]), (left - KNAPSACK_WORDS // 2) // int(lengths[i]))
        if more > 0:
            take[i] += more
            left -= more * int(lengths[i])
    take += fill(lengths, counts - take, left)
    words = lambda x: int((x * lengths).sum())
    if budget - words(take) <= OPEN_SHARE * budget:
        return take
    # With few long documents an early choice can block a better one.
    return max(take, share + fill(lengths, counts - share, budget - words(share)), fill(lengths, counts, budget), key=words)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
                most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """How often each document is taken: ``doc_id, source, size, source_size, target, times``.

    Sources ordered by code point, NULL last, weigh ``weights``, repeating.
    Their targets share ``total_share`` of all words; none exceeds
    ``most_repeats`` times its source.  Documents without words are never
    taken.  The same rows and seed give the same mix.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = store(rows.withColumn("hash", F.xxhash64("doc_id", F.lit(seed))), "sizes")
    # One row per source.
    found = {r["source"]: (r["words"], r["n"]) for r in
             rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    order = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = {s: found[s][0] for s in order}
    targets = share_budget(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)},
                           total_share * sum(sizes.values()), most_repeats)
    plan = [(s, sizes[s], targets[s], int(targets[s] // sizes[s]) if sizes[s] else 0) for s in order]
    plan = [(s, n, t, passes, round(t - passes * n)) for s, n, t, passes in plan]
    spark = docs.sparkSession
    budgets = spark.createDataFrame(
        plan, "source string, source_size bigint, target double, passes bigint, budget bigint")

    buckets = max(16, max((n for _, n in found.values()), default=0) // DOCS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))
    # One row per source and length: at most as many as the square root of twice a source's words.
    lengths = rows.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        group["wanted"] = fit_counts(group["size"].to_numpy(), group["n"].to_numpy(), int(group["budget"].iloc[0]))
        return group[["source", "size", "wanted"]]

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    wanted = (lengths.join(F.broadcast(budgets), same(lengths, budgets)).drop(budgets["source"])
              .select(lengths["source"], "size", "n", "budget").groupBy("source")
              .applyInPandas(fit, "source string, size bigint, wanted bigint").where("wanted > 0"))

    # Buckets of a length are taken whole until the one in which the count is reached;
    # only that one is ranked.
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.where("size > 0").groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    parts = parts.withColumnRenamed("source", "part_source").withColumnRenamed("size", "part_size")
    quota = store(parts.join(wanted, parts["part_source"].eqNullSafe(wanted["source"])
                             & (parts["part_size"] == wanted["size"]))
                  .select(wanted["source"].alias("q_source"), wanted["size"].alias("q_size"),
                          F.col("bucket").alias("q_bucket"),
                          F.least("n", F.greatest(F.lit(0), F.col("wanted") - F.col("before"))).alias("quota"),
                          "n").where("quota > 0"), "quotas")
    tagged = rows.join(quota, rows["source"].eqNullSafe(quota["q_source"]) & (rows["size"] == quota["q_size"])
                       & (rows["bucket"] == quota["q_bucket"]), "left").drop("q_source", "q_size", "q_bucket")
    whole = tagged.where("quota IS NULL OR quota = n").withColumn(
        "more", F.when(F.col("quota").isNull(), 0).otherwise(1))
    rank = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("hash", "doc_id"))
    partly = tagged.where("quota < n").withColumn("more", (rank <= F.col("quota")).cast("int"))
    out = whole.unionByName(partly)
    return (out.join(F.broadcast(budgets), same(out, budgets)).drop(budgets["source"])
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("passes") + F.col("more")).otherwise(0).alias("times")))
