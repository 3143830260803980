"""Token ids as packed binary segments, in document order.

A store is a Parquet dataset with one row per segment of consecutive whole
documents.  ``data`` holds the segment's token ids as blocks in patched
frame-of-reference form, ``block_starts`` the byte at which every block
begins, and ``doc_ids`` with ``doc_ends`` the documents and their last token.
A block (little-endian) is::

    uint32 smallest id | uint8 bits | uint16 count | uint16 exceptions
    packed low bits of (id - smallest)
    uint16 positions of the exceptions | uint32 their remaining high bits

``bits`` fits all but the largest few per cent of a block's differences, so
one rare id does not widen the whole block.

Segments are written by Spark's own Parquet writer: a lost executor's tasks
run again and only committed files are ever read.
"""

from __future__ import annotations

import struct
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeworks.llm.common import distinct_words, slices

BLOCK = 4096
SEGMENT_TOKENS = 1 << 20
# Share of a block's values that the packed width must hold.
PACKED_SHARE = 0.98
# Distinct words whose ids a Python worker remembers between batches and tasks.
WORDS_KEPT = 800_000
# Words that one call of the tokenizer encodes, with this mark between them.
WORDS_PER_CALL = 100
MARK = "|"

HEADER = "<IBHH"
SEGMENT_SCHEMA = ("shard int, shard_offset bigint, n_tokens bigint, doc_ids array<bigint>, "
                  "doc_ends array<bigint>, block_starts array<int>, data binary")
DOCUMENT_SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids binary"


def pack_block(ids: np.ndarray, share: float = PACKED_SHARE) -> bytes:
    """Pack 1 to ``BLOCK`` unsigned 32-bit ids."""
    low = ids.min()
    delta = (ids - low).astype("<u4")
    kept = np.partition(delta, int(share * (len(ids) - 1)))[int(share * (len(ids) - 1))]
    bits = int(kept).bit_length()
    high = delta >> np.uint32(bits) if bits < 32 else np.zeros_like(delta)
    where = np.flatnonzero(high)
    plane = np.unpackbits(delta.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return b"".join([struct.pack(HEADER, int(low), bits, len(ids), len(where)),
                     np.packbits(plane, bitorder="little").tobytes(),
                     where.astype("<u2").tobytes(), high[where].astype("<u4").tobytes()])


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    low, bits, count, odd = struct.unpack_from(HEADER, data, start)
    start += struct.calcsize(HEADER)
    size = (count * bits + 7) // 8
    plane = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, start)
    plane[:, :bits] = np.unpackbits(packed, count=count * bits, bitorder="little").reshape(count, bits)
    delta = np.packbits(plane, axis=1, bitorder="little").view("<u4").ravel()
    where = np.frombuffer(data, "<u2", odd, start + size)
    delta[where] |= np.frombuffer(data, "<u4", odd, start + size + 2 * odd) << np.uint32(bits)
    return delta + np.uint32(low)


class TextEncoder:
    """Encode whole texts with a ``tokenizers`` file given as JSON text.

    With ``words_apart`` every distinct word between white space is encoded
    once, and the punctuation behind it apart; that is right only for
    tokenizers whose tokens span neither.  Otherwise texts are encoded as
    they are.  ``known`` holds the ids of words met before.
    """

    def __init__(self, tokenizer_json: str, words_apart: bool, known: dict[str, bytes] | None = None):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.words_apart = words_apart
        self.known = {} if known is None else known
        self.mark = self._encode([MARK])[0]

    def _encode(self, texts: list[str]) -> list[bytes]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode many short words in few calls; words that hold the mark themselves are encoded alone."""
        if len(self.mark) != 4:
            return self._encode(words)
        groups = [words[i:i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        out = []
        for group, ids in zip(groups, self._encode([f" {MARK} ".join([*g, ""]) for g in groups])):
            ends = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.mark, "<u4")) * 4
            if len(ends) == len(group):
                ends = ends.tolist()
                out += [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]
            else:
                out += self._encode(group)
        return out

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths): all token ids in order and the number of each text; null counts as empty."""
        if not self.words_apart:
            each = self._encode([x or "" for x in texts.to_pylist()])
            return np.frombuffer(b"".join(each), "<u4"), np.array([len(x) // 4 for x in each], np.int64)
        codes, words, ends = distinct_words(texts)
        words = words.to_pylist()
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        # "end", "end." and "end," share the ids of "end".
        heads = [w.rstrip(punctuation) for w in new]
        heads = [h if h and h[-1].isalnum() else w for h, w in zip(heads, new)]
        tails = [w[len(h):] for h, w in zip(heads, new)]
        parts = list({*heads, *tails} - self.known.keys())
        self.known.update(zip(parts, self._encode_words(parts)))
        self.known.update((w, self.known[h] + self.known[t]) for w, h, t in zip(new, heads, tails) if t)
        each = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        ids = pa.array(np.frombuffer(b"".join(each), "<u4"))
        by_word = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), ids)
        total = np.concatenate([[0], np.cumsum(sizes[codes])])[np.concatenate([[0], ends])]
        return by_word.take(pa.array(codes)).flatten().to_numpy(), np.diff(total)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document of a concatenated id array."""
    lengths = lengths + 1
    out = np.full(int(lengths.sum()), end_id, np.uint32)
    own = np.ones(len(out), bool)
    own[np.cumsum(lengths) - 1] = False
    out[own] = ids
    return out, lengths


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, words_apart: bool = False) -> None:
    """Encode ``doc_id, text`` rows and write them to ``path`` in ascending doc_id order.

    Null texts count as empty, a null doc_id comes first, repeated ids are
    all kept, and an empty table gives an empty store.  Every document,
    however long, lies in one segment.
    """
    # A worker loads a broadcast value once, so what one task adds to it serves the worker's next tasks.
    known = docs.sparkSession.sparkContext.broadcast({})

    def segments(batches):
        encode = TextEncoder(tokenizer_json, words_apart, known.value)
        shard, offset = TaskContext.get().partitionId(), 0
        doc_ids, ids, lengths = [], [], []

        def flush():
            nonlocal offset, doc_ids, ids, lengths
            flat = np.concatenate(ids)
            blocks = [pack_block(flat[i:i + BLOCK]) for i in range(0, len(flat), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks)])[:-1]
            row = {"shard": shard, "shard_offset": offset, "n_tokens": len(flat), "doc_ids": doc_ids,
                   "doc_ends": np.cumsum(np.concatenate(lengths)).tolist(), "block_starts": starts.tolist(),
                   "data": b"".join(blocks)}
            offset += len(flat)
            doc_ids, ids, lengths = [], [], []
            return pa.RecordBatch.from_pylist([row], ARROW_SEGMENT)

        held = 0
        for piece in slices(batches, "text", 4 << 20):
            new, sizes = with_end(*encode(piece.column("text")), end_id)
            doc_ids += piece.column("doc_id").to_pylist()
            ids.append(new)
            lengths.append(sizes)
            held += len(new)
            if held >= SEGMENT_TOKENS:
                yield flush()
                held = 0
        if doc_ids:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


ARROW_SEGMENT = pa.schema([("shard", pa.int32()), ("shard_offset", pa.int64()), ("n_tokens", pa.int64()),
                           ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
                           ("block_starts", pa.list_(pa.int32())), ("data", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                flat = np.concatenate([unpack_block(row["data"], s) for s in row["block_starts"]])
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                for a in range(0, len(ends), 1000):
                    cut = slice(a, a + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][cut], pa.int64()),
                        pa.array([row["shard"]] * len(ends[cut]), pa.int32()),
                        pa.array(starts[cut] + row["shard_offset"]), pa.array(ends[cut] - starts[cut]),
                        pa.array([flat[i:j].astype("<u4").tobytes() for i, j in zip(starts[cut], ends[cut])],
                                 pa.binary()),
                    ], names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    stored = spark.read.parquet(path)
    # One total per writing task, so this window and broadcast stay small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (stored.mapInArrow(documents, DOCUMENT_SCHEMA).join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("first") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))
