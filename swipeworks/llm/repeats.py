"""Removing passages that occur more than once, with suffix arrays.

A passage counts as repeated when ``LENGTH`` bytes of it also start anywhere
else.  Sorting every suffix of a large collection is not needed to find them:

1. Each window of ``LENGTH`` bytes is named by the 32 bytes in it with the
   lowest hash.  Equal windows have equal names, and neighbouring windows
   mostly share one, so a text becomes a short list of pieces.
2. A piece whose name occurs once cannot be repeated.  Pieces that are equal
   as a whole are repeated as a whole.
3. The different pieces of one name, mostly the ends of copied passages, meet
   in one bucket and are put in suffix order.  There a window has a longest
   previous factor of full length exactly if the suffix order holds a smaller
   position within its run of equal windows, and likewise for later ones.

Names with very many different pieces don't fit a bucket; Spark counts their
windows by hash instead, with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeworks.llm.common import slices, spans_to_index
from swipeworks.session import store

LENGTH = 200
GRAM = 32
HALF = 128
# Different pieces of one name that a bucket may take beside its usual pieces.  A piece has
# some 280 bytes, and sorting takes about 80 bytes of memory for each.
MOST_PIECES = 12_000
BUCKET_PIECES = 8000
PIECE = "doc bigint, row bigint, start bigint, n int, name bigint, piece bigint"


def rolling(text: np.ndarray, seed: int) -> dict[int, np.ndarray]:
    """Hashes of the ``GRAM`` and of the ``HALF`` bytes from every place, by joining neighbours of half the size."""
    random = np.random.default_rng(seed)
    value, size, out = random.integers(0, 1 << 63, 256, np.uint64)[text], 1, {}
    while size < HALF:
        value = value[:-size] * np.uint64(random.integers(0, 1 << 63) | 1) + value[size:]
        value ^= value >> np.uint64(31)
        size *= 2
        if size in (GRAM, HALF):
            out[size] = value
    return out


def whole(half: np.ndarray) -> np.ndarray:
    """Hashes of ``LENGTH`` bytes from those of two overlapping parts."""
    return half[:len(half) - LENGTH + HALF] * np.uint64(0x9E3779B97F4A7C15) + half[LENGTH - HALF:]


def cut_pieces(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, start, windows, name, hash) of every piece of documents laid end to end."""
    count = len(text) - LENGTH + 1
    if count <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashed = rolling(text, 11)
    grams, full = hashed[GRAM], whole(hashed[HALF])
    # The place fills the low bits, so that the first of equal hashes wins and its place can be read off.
    low = np.uint64((1 << int(len(text)).bit_length()) - 1)
    least, size, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:count], least[width - size:width - size + count])
    place = (least & low).astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    # Windows that reach into the next document belong to none.
    change = np.flatnonzero(np.diff(place, prepend=-1))
    cuts = np.unique(np.concatenate([change, begins, np.maximum(begins, ends - LENGTH + 1)]))
    first = cuts[cuts < count]
    stop = np.append(first[1:], count)
    doc = np.searchsorted(ends, first, "right")
    real = first <= ends[doc] - LENGTH
    first, stop, doc = first[real], stop[real], doc[real]
    name = grams[place[first]]
    piece = (full[first] * np.uint64(31) ^ full[stop - 1]) * np.uint64(0xD6E8FEB86659FD93) + (stop - first).astype(np.uint64)
    return doc, first - begins[doc], stop - first, name.view(np.int64), piece.view(np.int64)


def repeated(pieces: list[bytes], keep_first: bool) -> list[np.ndarray]:
    """For each piece, which of its windows occur in another place (or an earlier one) of all pieces."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces], np.int64)
    windows = sizes - LENGTH + 1
    # Ranks by the first 8, 16, ... 128 bytes give the suffix order of as many bytes.
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    rank, size = np.unique(np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64), return_inverse=True)[1], 8
    while size < HALF:
        rank = np.unique(rank[:-size] * len(text) + rank[size:], return_inverse=True)[1]
        size *= 2
    starts = spans_to_index(np.cumsum(sizes) - sizes, windows)
    prefix = rank[starts] * len(text) + rank[starts + LENGTH - HALF]
    order = np.argsort(prefix, kind="stable")
    runs = np.flatnonzero(np.diff(prefix[order], prepend=-1))
    many = np.diff(np.append(runs, len(order)))
    marked = np.zeros(len(starts), bool)
    # Within a run places rise, so only its first has no smaller one.
    marked[order] = np.repeat(many > 1, many)
    if keep_first:
        marked[order[runs]] = False
    return np.split(marked, np.cumsum(windows)[:-1])


def ranges(marked: np.ndarray) -> list[dict]:
    """Runs of marked windows as ``[first, last)``."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return [{"first": a, "last": b} for a, b in edge.reshape(-1, 2).tolist()]


def bytes_of(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = piece.column("text").to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(x) for x in texts], dtype=np.int64)


def find_pieces(docs: DataFrame) -> DataFrame:
    def run(batches):
        for part in slices(batches, "text", 1 << 20):
            doc, start, n, name, piece = cut_pieces(*bytes_of(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(doc)), part.column("row").take(pa.array(doc)), pa.array(start),
                 pa.array(n.astype(np.int32)), pa.array(name), pa.array(piece)],
                names=["doc", "row", "start", "n", "name", "piece"])
    return docs.mapInArrow(run, PIECE)


def compare_pieces(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """``name, piece, found``: repeated windows of different pieces with equal names, in suffix order."""
    buckets = -(-max(1, pieces.count()) // BUCKET_PIECES)
    schema = "name bigint, piece bigint, found array<struct<first:int,last:int>>"
    kind = pa.schema([("name", pa.int64()), ("piece", pa.int64()),
                      ("found", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("row", "ascending"), ("start", "ascending")])
        found = [ranges(m) for m in repeated(table["text"].to_pylist(), keep_first)]
        return pa.table([table["name"], table["piece"], pa.array(found, kind.field("found").type)], schema=kind)
    return pieces.groupBy(F.pmod(F.xxhash64("name"), F.lit(buckets))).applyInArrow(run, schema).where(F.size("found") > 0)


def count_windows(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """The same for names with too many different pieces: equal windows are counted by a 128-bit hash."""
    def run(batches):
        for part in slices(batches, "text", 1 << 19):
            text, ends = bytes_of(part)
            n = np.diff(ends, prepend=0) - LENGTH + 1
            starts, owner = spans_to_index(ends - n - LENGTH + 1, n), np.repeat(np.arange(len(n)), n)
            at = spans_to_index(np.zeros(len(n), np.int64), n)
            a, b = (whole(rolling(text, seed)[HALF])[starts].view(np.int64) for seed in (21, 22))
            take = lambda c: part.column(c).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), take("doc"), take("row"), pa.array(part.column("start").to_numpy()[owner] + at),
                 pa.array(at.astype(np.int32)), take("name"), take("piece")],
                names=["a", "b", "doc", "row", "start", "at", "name", "piece"])

    windows = store(pieces.mapInArrow(run, "a bigint, b bigint, doc bigint, row bigint, start bigint, at int, "
                                           "name bigint, piece bigint"), "windows")
    place = F.struct("doc", "row", "start")
    again = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(place).alias("one")).where("n > 1")
    marked = windows.join(again, ["a", "b"])
    if keep_first:
        marked = marked.where(place != F.col("one"))
    return marked.groupBy("name", "piece").agg(
        F.collect_list(F.struct(F.col("at").alias("first"), (F.col("at") + 1).alias("last"))).alias("found"))


def remove_repeats(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: every text without its repeated passages.

    ``spans`` are the removed byte ranges and ``kept`` the remaining bytes,
    which may begin or end within a character.  With ``keep_first`` the first
    copy stays, in the order of doc_id; otherwise all copies go.  Null texts
    count as empty; texts under ``LENGTH`` bytes are never changed.  Rows that
    repeat both doc_id and text are one document: with ``keep_first`` they keep
    or lose the same passages.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    # Rows are known by id and text, so that missing or repeated ids do no harm.
    docs = docs.withColumn("doc", F.coalesce("doc_id", F.lit(-1 << 63))).withColumn("row", F.xxhash64("text"))
    pieces = store(find_pieces(docs.where(F.length("text") >= LENGTH)), "pieces")
    kinds = store(pieces.groupBy("name", "piece").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "row", "start")).alias("one"), F.first("n").alias("n")), "kinds")
    mixed = kinds.groupBy("name").agg(F.count("*").alias("different")).where("different > 1")

    # One copy of every piece whose name has others, cut from the texts.
    wanted = kinds.join(mixed, "name").groupBy("one.doc", "one.row").agg(
        F.collect_list(F.struct("one.start", "n", "name", "piece", "different")).alias("wanted"))
    cut = docs.join(wanted, ["doc", "row"]).select("doc", "row", "text", F.explode("wanted").alias("w")).select(
        "doc", "row", "w.*", F.expr(f"substring(text, cast(w.start as int) + 1, w.n + {LENGTH - 1})").alias("text"))
    if keep_first:
        # Rows that are the same document twice would count as copies of each other.
        cut = cut.dropDuplicates(["name", "piece"])
    cut = store(cut, "cut-pieces")
    found = store(compare_pieces(cut.where(F.col("different") <= MOST_PIECES), keep_first).union(
        count_windows(cut.where(F.col("different") > MOST_PIECES), keep_first)), "found")

    marks = kinds.join(found, ["name", "piece"], "left").where("copies > 1 OR found IS NOT NULL").select(
        "name", "piece", "copies", "one", "found")
    copied = F.col("copies") > 1
    if keep_first:
        copied &= F.struct("doc", "row", "start") != F.col("one")
    every = F.array(F.struct(F.lit(0).alias("first"), F.col("n").alias("last")))
    hits = pieces.join(marks, ["name", "piece"]).select(
        "doc", "row", "start", F.when(copied, every).otherwise(F.col("found")).alias("found")).where("found IS NOT NULL")
    hits = hits.groupBy("doc", "row").agg(F.collect_list(F.struct("start", "found")).alias("hits"))

    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def cut_out(batches):
        for part in slices(batches, "text", 1 << 20):
            spans, kept = [], []
            for text, hit in zip(part.column("text").to_pylist(), part.column("hits").to_pylist()):
                covered = np.zeros(len(text) + 1, np.int32)
                for h in hit or []:
                    for r in h["found"]:
                        covered[h["start"] + r["first"]] += 1
                        covered[h["start"] + r["last"] + LENGTH - 1] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                spans.append(ranges(gone))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if hit else text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(t) for t in part.column("text").to_pylist()], pa.int64()),
                 pa.array(spans, span), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
    return docs.join(hits, ["doc", "row"], "left").select("doc_id", "text", "hits").mapInArrow(
        cut_out, "doc_id bigint, n_bytes bigint, spans array<struct<first:bigint,last:bigint>>, kept binary")
