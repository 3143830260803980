"""Finding benchmark items in documents, edits included.

An item-sized window of a document is turned into a longer sequence by a
random walk that repeats or skips words by their hash (the CGK embedding):
texts a few edits apart give sequences that differ in few places.  Sampling a
few places of it gives a signature, and repeating that with other walks and
samples makes two close texts share a signature almost surely.  Longer texts
with as large a share of edits agree in fewer places, so the repeats and
places follow from an item's length and ``TARGET_RECALL``.  Pairs that share a
signature are confirmed by their exact edit distance in words.

Windows are tried where the document shares enough three-word runs with the
item; by counting, no text within the allowed distance shares fewer.
"""

from __future__ import annotations

from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from swipeworks.llm.common import distinct_words, slices, spans_to_index

# Highest edit distance in words, as a share of the item's words.
MAX_EDITS = 0.2
RUN = 3
# Share of items with the highest number of edits, spread at random, that share a signature.
TARGET_RECALL = 0.99
# Most places of a signature; fewer are sampled where more than REPEATS signatures would be needed.
SAMPLED = 4
REPEATS = 24
# Words of items searched in one pass over the documents; more take further passes.
WORDS_PER_PASS = 1_000_000
LEAK = StructType([StructField(n, LongType()) for n in ("item_id", "first_word", "edits", "item_words")])
PRIME = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ends): every word's hash by its lower-cased letters and digits, and each text's end."""
    from xxhash import xxh64_intdigest
    codes, words, ends = distinct_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "").to_pylist()
    hashes = np.fromiter((xxh64_intdigest(w) | 1 if w else 0 for w in plain), np.uint64, len(plain))[codes]
    real = hashes != 0
    return hashes[real], np.concatenate([[0], np.cumsum(real)])[ends]


def runs(words: np.ndarray, length: int = RUN) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each place."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = (out ^ words[i:i + count]) * PRIME
        out ^= out >> np.uint64(29)
    return out


def edit_distance(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """(edits, start): fewest word edits between the item and any part of the window, and where that part starts."""
    cost, start = np.zeros(len(window) + 1, np.int64), np.arange(len(window) + 1)
    for i, word in enumerate(item, 1):
        swap = cost[:-1] + (window != word)
        drop = cost[1:] + 1
        best = np.concatenate([[i], np.minimum(swap, drop)])
        origin = np.concatenate([[0], np.where(swap <= drop, start[:-1], start[1:])])
        # Extra words of the window: the least of an earlier place plus the distance from it.
        place = np.arange(len(best))
        least = np.minimum.accumulate(best - place)
        source = np.maximum.accumulate(np.where(best - place == least, place, 0))
        cost, start = least + place, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end])


def embedding(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, factors: np.ndarray):
    """The word at every step of a walk through each window, 0 beyond its end."""
    at, step = np.zeros(len(starts), np.int64), 0
    while True:
        inside = at < sizes
        symbol = np.where(inside, text[np.minimum(starts + at, len(text) - 1)], np.uint64(0))
        yield symbol
        at += ((symbol * factors[step % 64]) >> np.uint64(40) & np.uint64(1)).astype(np.int64) & inside
        step += 1


@cache
def signatures_needed(size: int, max_edits: float) -> tuple[int, int]:
    """(repeats, places) that reach ``TARGET_RECALL`` for items of ``size`` words, tried on random texts."""
    random, pairs, walks = np.random.default_rng(5), 128, 8
    first = random.integers(1, 1 << 63, (pairs, size), np.uint64)
    second = np.empty_like(first)
    for i, words in enumerate(first):
        edited = words.tolist()
        for kind in random.integers(0, 3, int(np.ceil(size * max_edits))):
            at = int(random.integers(0, len(edited)))
            # Replace, drop or add a word.
            edited[at:at + (kind < 2)] = [] if kind == 1 else [int(random.integers(1, 1 << 63))]
        second[i] = [*edited, *random.integers(1, 1 << 63, size).tolist()][:size]
    factors = random.integers(1, 1 << 63, (64, pairs * walks), np.uint64) | np.uint64(1)
    starts = np.repeat(np.arange(pairs) * size, walks)
    both = [embedding(x.ravel(), starts, np.full(len(starts), size), factors) for x in (first, second)]
    agree = sum((a == b).astype(float) for a, b in islice(zip(*both), 2 * size)) / (2 * size)
    for places in range(SAMPLED, 0, -1):
        miss, repeats = 1 - (agree ** places).reshape(pairs, walks).mean(1), 1
        while (miss ** repeats).mean() > 1 - TARGET_RECALL and (places == 1 or repeats <= REPEATS):
            repeats += 1
        if repeats <= REPEATS:
            break
    return repeats, places


def shared_runs(size: int, max_edits: float) -> int:
    """How many runs an item of ``size`` words keeps at least; each allowed edit spoils up to ``RUN`` of them."""
    return size - RUN + 1 - RUN * int(np.floor(size * max_edits))


class ItemIndex:
    """Signatures and three-word runs of the benchmark items."""

    def __init__(self, ids: list[int], words: list[np.ndarray], max_edits: float, needed: list[tuple[int, int]]):
        self.ids, self.words, self.max_edits = ids, words, max_edits
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.allowed = np.floor(self.sizes * max_edits).astype(np.int64)
        self.needed = np.array([shared_runs(int(n), max_edits) for n in self.sizes], np.int64)
        # Where that may spoil all runs, one of several parts still stays whole.
        self.parts: dict[int, list[tuple[int, int, int]]] = {}
        for item in np.flatnonzero(self.needed < 1).tolist():
            place = 0
            for part in np.array_split(words[item], self.allowed[item] + 1):
                self.parts.setdefault(len(part), []).append((int(runs(part, len(part))[0]), item, place))
                place += len(part)
        found = [runs(w if n > 0 else w[:0]) for w, n in zip(words, self.needed)]
        keys = np.concatenate([np.empty(0, np.uint64), *found])
        order = np.argsort(keys, kind="stable")
        self.run_keys = keys[order]
        self.run_item = np.repeat(np.arange(len(words)), [len(x) for x in found])[order]
        self.run_place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(x)) for x in found]]).astype(np.int64)[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.run_keys >> np.uint64(42)] = True
        random = np.random.default_rng(7)
        self.repeats, self.places = np.array(needed, np.int64).reshape(-1, 2).T
        self.walks = [(random.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1), random.random(SAMPLED))
                      for _ in range(self.repeats.max(initial=0))]
        text = np.concatenate([np.empty(0, np.uint64), *words])
        starts = np.cumsum(self.sizes) - self.sizes
        self.signatures = []
        for turn, walk in enumerate(self.walks):
            signed, some = np.zeros(len(words), np.uint64), self.repeats > turn
            signed[some] = self.sign(text, starts[some], self.sizes[some], self.places[some], walk)
            self.signatures.append(signed)

    @staticmethod
    def sign(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, places: np.ndarray, walk: tuple) -> np.ndarray:
        """Signature of each window: so many sampled places of its embedding."""
        factors, shares = walk
        signature = sizes.astype(np.uint64)
        # A walk moves on at every other step on average, so twice the size covers the window.
        wanted = (shares[:, None] * 2 * sizes).astype(np.int64)
        wanted[np.arange(SAMPLED)[:, None] >= places] = -1
        for step, symbol in enumerate(islice(embedding(text, starts, sizes, factors), int(wanted.max(initial=-1)) + 1)):
            for place in wanted:
                signature = np.where(place == step, (signature ^ symbol) * PRIME, signature)
        return signature ^ signature >> np.uint64(31)

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(items, starts) of windows that share enough runs with an item."""
        own = runs(text)
        place = np.flatnonzero(self.filter[own >> np.uint64(42)])
        low = np.searchsorted(self.run_keys, own[place], "left")
        many = np.searchsorted(self.run_keys, own[place], "right") - low
        place, low, many = place[many > 0], low[many > 0], many[many > 0]
        rows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        item, start = self.run_item[rows], np.repeat(place, many) - self.run_place[rows]
        # Runs of one occurrence point to starts at most the allowed edits apart.
        span = len(text) + 2 * int(self.sizes.max(initial=0)) + 2
        key = np.sort(item * span + start + int(self.sizes.max(initial=0)))
        item, start = key // span, key % span - int(self.sizes.max(initial=0))
        near = (np.searchsorted(key, key + self.allowed[item], "right")
                - np.searchsorted(key, key - self.allowed[item], "left"))
        keep = near >= self.needed[item]
        keep[1:] &= key[1:] != key[:-1]
        return item[keep], start[keep]

    def short_candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(items, starts) of windows that hold a whole part of a short item."""
        items, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for length, parts in self.parts.items():
            own = runs(text, length)
            for key, item, place in parts:
                at = np.flatnonzero(own == np.uint64(key)) - place
                items.append(np.full(len(at), item))
                starts.append(at)
        return np.concatenate(items), np.concatenate(starts)

    def leaks(self, words: np.ndarray, ends: np.ndarray) -> list[list[dict]]:
        """The closest occurrence of every item in each of several documents, laid end to end."""
        # Gaps wider than any item keep windows within one document.
        gap = int(self.sizes.max()) + 1
        lengths = np.diff(ends, prepend=0)
        begins = ends - lengths + gap * np.arange(1, len(ends) + 1)
        text = np.zeros(len(words) + gap * (len(ends) + 1), np.uint64)
        text[spans_to_index(begins, lengths)] = words
        item, start = self.candidates(text)
        signed_ones = len(item)
        short, places = self.short_candidates(text)
        item, start, direct = np.append(item, short), np.append(start, places), np.arange(len(item) + len(short)) >= signed_ones
        doc = np.searchsorted(begins + lengths, start, "right")
        real = doc < len(ends)
        item, doc, alike = item[real], doc[real], direct[real]
        start = np.maximum(start[real], begins[doc])
        # Of a short item that allows no edits, a document's first occurrence says all.
        exact = np.flatnonzero(alike & (self.allowed[item] == 0))
        order = exact[np.lexsort((start[exact], item[exact], doc[exact]))]
        again = np.zeros(len(order), bool)
        again[1:] = (np.diff(item[order]) == 0) & (np.diff(doc[order]) == 0)
        alike[order[again]] = False
        tried = ~direct[real]
        for turn, (walk, signed) in enumerate(zip(self.walks, self.signatures)):
            rest = np.flatnonzero(tried & ~alike & (self.repeats[item] > turn))
            some = item[rest]
            alike[rest] = self.sign(text, start[rest], self.sizes[some], self.places[some], walk) == signed[some]
        best: dict[tuple, tuple] = {}
        for d, i, s in zip(doc[alike].tolist(), item[alike].tolist(), start[alike].tolist()):
            if best.get((d, i), (1,))[0] == 0:
                continue
            slack, begin = int(self.allowed[i]), int(begins[d])
            low, high = max(begin, s - slack), min(begin + int(lengths[d]), s + int(self.sizes[i]) + slack)
            edits, at = edit_distance(self.words[i], text[low:high])
            if edits <= slack:
                best[d, i] = min(best.get((d, i), (edits, low + at - begin)), (edits, low + at - begin))
        found: list[list[dict]] = [[] for _ in ends]
        for (d, i), (edits, at) in sorted(best.items()):
            found[d].append({"item_id": self.ids[i], "first_word": at, "edits": edits, "item_words": int(self.sizes[i])})
        return found


def flag_leaks(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Add ``leaks`` to every document: the items it holds, each with place, edits and size in words.

    Case and punctuation don't count.  Null texts hold nothing, and items
    without words, null ones included, are never found.  An existing column
    ``leaks`` is replaced.  Items with a null id keep it.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text IS NOT NULL")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    passes = max(1, -(-words // WORDS_PER_PASS))
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(ArrayType(LEAK)))
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).orderBy("item_id", "text").toArrow()
        hashes, ends = word_hashes(part["text"].combine_chunks())
        each = np.split(hashes, ends[:-1]) if len(ends) else []
        ids = part["item_id"].to_pylist()
        long = [n for n, w in enumerate(each) if len(w)]
        if long:
            docs = search(docs, [ids[n] for n in long], [each[n] for n in long], max_edits)
    return docs


def search(docs: DataFrame, ids: list, words: list[np.ndarray], max_edits: float) -> DataFrame:
    """Search one set of items and add what is found to ``leaks``, the last column."""
    # Lengths are rounded up to a power of two, which needs no fewer signatures.
    needed = [signatures_needed(1 << (len(w) - 1).bit_length(), max_edits) if shared_runs(len(w), max_edits) > 0 else (0, 1)
              for w in words]

    def run(batches):
        index = ItemIndex(ids, words, max_edits, needed)
        for piece in slices(batches, "text"):
            found = index.leaks(*word_hashes(piece.column("text")))
            if any(found):
                found = [old + new for old, new in zip(piece.column("leaks").to_pylist(), found)]
                kind = piece.schema.field("leaks").type
                piece = pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(found, kind)], schema=piece.schema)
            yield piece
    return docs.mapInArrow(run, docs.schema)


def leaked_items(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """One row for every item a document holds: ``doc_id, item_id, first_word, edits, item_words``."""
    return flag_leaks(docs.select("doc_id", "text"), items, max_edits).select("doc_id", F.inline("leaks"))
