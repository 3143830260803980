"""Near-duplicate documents by 64-bit SimHash, searched with a vantage-point tree.

The tree's levels measure the Hamming distance from a vantage point on
separate groups of bits, and a fingerprint's distances name its leaf.  By the
triangle inequality two fingerprints that differ in r bits have distances
that differ by at most r in all levels together, so a search visits only the
few leaves within that reach and compares exactly there.  Leaves are join
keys: Spark deals them out and no task sees the whole set.

Copies share a fingerprint and are searched once, so large groups of copies
cost no more than one document.

Links of dense groups take little room in a file and much in memory, and a
visit list is many times the table it comes from.  Spark would judge both by
their files and send them through its driver, so every join here sorts both
sides where they are.
"""

from __future__ import annotations

from itertools import product
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeworks.llm.common import map_slices
from swipeworks.session import store

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
VANTAGE = 0x5A3C96F00F69C3A5
# Sending a row to another leaf takes about as long as so many comparisons within one.
VISIT_COST = 30


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash over lower-cased word shingles, repeats included; 0 for a text without words."""
    from xxhash import xxh64_intdigest
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + 1) - 1
    starts, last = (ends - sizes).tolist(), ends[min(words, len(parts)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for a in range(0, len(last), 1 << 14):
        hashes = np.array([xxh64_intdigest(joined[i:j], HASH_SEED)
                           for i, j in zip(starts[a:a + (1 << 14)], last[a:a + (1 << 14)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit integer) of every document."""
    def run(piece):
        values = np.array([fingerprint(t, words) for t in piece.column("text").to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(values.view(np.int64))],
                                          names=["doc_id", "fingerprint"])
    return map_slices(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), run,
                      "doc_id bigint, fingerprint bigint")


def tree_levels(count: int, max_bits: int = MAX_BITS) -> int:
    """The number of levels at which ``count`` evenly spread fingerprints take the least visits and comparisons."""
    def cost(levels: int) -> float:
        # Moves to other leaves change distances by ``max_bits`` in all; half of them are enough.
        moves = sum(comb(levels, k) * comb(max_bits, k) << k for k in range(max_bits + 1)) / 2
        bits = [64 * (i + 1) // levels - 64 * i // levels for i in range(levels)]
        share = prod(comb(2 * m, m) / 4 ** m for m in bits)
        return moves * (VISIT_COST + count * share)
    return min(range(2, 17), key=cost)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Every pair ``a, b`` of the distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits, once."""
    levels = tree_levels(prints.count(), max_bits)
    # Larger than any distance within a group of bits plus the search radius on both sides.
    base = -(-64 // levels) + 2 * max_bits + 1
    edges = [64 * i // levels for i in range(levels + 1)]
    leaf = F.lit(0).cast("bigint")
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        mask = ((1 << high) - (1 << low)) & (1 << 64) - 1
        signed = mask - (1 << 64) if mask >> 63 else mask
        leaf += F.bit_count((F.col("fingerprint").bitwiseXOR(F.lit(VANTAGE))).bitwiseAND(F.lit(signed))) * F.lit(base ** i)
    homes = prints.select(F.col("fingerprint").alias("a"), leaf.alias("leaf"))
    # Of two leaves within reach of each other only one visits the other.
    reach = [m for m in product(range(-max_bits, max_bits + 1), repeat=levels)
             if sum(map(abs, m)) <= max_bits and next((x for x in m if x), 1) > 0]
    steps = [sum(x * base ** i for i, x in enumerate(m)) for m in reach]
    visits = homes.select(F.col("a").alias("b"), "leaf", F.explode(F.array(*map(F.lit, steps))).alias("step")).select(
        "b", "step", (F.col("leaf") + F.col("step")).alias("leaf"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (homes.join(visits.hint("merge"), "leaf").where((differ <= max_bits) & ((F.col("step") != 0) | (F.col("a") < F.col("b"))))
            .select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from every linked node.

    Each round ties the neighbours of a node to its smallest neighbour, first
    the larger and then the smaller ones, until only stars are left; the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v"), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = store(large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(small.union(lowest).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = now


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id reachable over
    links.  Texts without words, null ones included, have fingerprint 0.
    """
    prints = store(fingerprints(docs, words), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    parts = components(near_pairs(distinct, max_bits))
    joined = distinct.join(parts.hint("merge"), distinct["fingerprint"] == parts["node"]).select("fingerprint", "component", "first")
    # A stored table lets Spark split the rows of one large component among tasks.
    lowest = store(joined.groupBy("component").agg(F.min("first").alias("component_id")), "lowest-ids")
    linked = joined.join(lowest.hint("merge"), "component").select("fingerprint", "component_id")
    owner = store(distinct.join(linked.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")), "components")
    return prints.join(owner.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
