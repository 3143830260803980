"""Scoring documents by masked pseudo-likelihood.

A small network sees the words on both sides of a masked word and gives the
probability of every word of the vocabulary in its place.  A document's score
is the sum of the log-probabilities of its words, each masked in turn.

The vocabulary is every word above a minimum count over all documents, so it
grows with them.  Rarer words are predicted as one of ``ENDINGS`` groups by
their last letters; a word's share of its group follows from its own count.
Training is data parallel: in every round each partition continues from the
shared weights on its own documents, with every ``MASK_EVERY``-th word masked,
and Spark averages the results.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeworks.llm.common import distinct_words, slices
from swipeworks.session import store

# Words this frequent are always numbered; in small collections the most frequent ones are as well.
MIN_COUNT = 100
LEAST_WORDS = 1000
ENDINGS = 32
# Branches of every node in the tree of words.
BRANCHES = 32
WINDOW = 2
EMBEDDING = 16
HIDDEN = 32
MASK_EVERY = 8
ROUNDS = 2
BATCH = 512
# Words that are sorted by node together to be scored.
SCORED = 1 << 18
# Nodes that learn at once, and words that are scored at once, so that their numbers stay in the processor's cache.
NODES_AT_ONCE = 32
CACHED = 8192
RATE = 0.05
# Weights that are averaged as one row.
PAGE = 1 << 16
# Words a training task should see for each word it has weights for, so that weights sent stay below the text's size.
WORDS_PER_WEIGHTS = 100


class WordTree:
    """A Huffman tree: a word's probability is the product of those of the branches that lead to it."""

    def __init__(self, counts: np.ndarray):
        self.words = len(counts)
        # Unused leaves fill the deepest node.
        leaves = self.words + (1 - self.words) % (BRANCHES - 1)
        total = [*counts.tolist(), *[0] * (leaves - self.words)]
        heap = [(n, i) for i, n in enumerate(total)]
        heapq.heapify(heap)
        parent, branch = [-1] * leaves, [0] * leaves
        while len(heap) > 1:
            below = [heapq.heappop(heap) for _ in range(BRANCHES)]
            for b, (_, i) in enumerate(below):
                parent[i], branch[i] = len(total), b
            heapq.heappush(heap, (sum(n for n, _ in below), len(total)))
            total.append(sum(n for n, _ in below))
            parent.append(-1)
            branch.append(0)
        up, branch, total = np.array(parent), np.array(branch, np.int32), np.maximum(np.array(total, float), 1e-30)
        self.nodes = len(total) - leaves
        # The network starts from the words' plain frequencies.
        self.bias = np.zeros((self.nodes, BRANCHES), np.float32)
        inner = np.flatnonzero(up >= 0)
        self.bias[up[inner] - leaves, branch[inner]] = np.log(total[inner] / total[up[inner]])
        # (node, branch) of every word from its leaf upwards; -1 above the root.
        self.levels, at = [], np.arange(self.words)
        # Small numbers are sorted faster.
        small = np.min_scalar_type(-self.nodes - 1)
        while (up[at] >= 0).any():
            above = up[at]
            self.levels.append((np.where(above >= 0, above - leaves, -1).astype(small), branch[at]))
            at = np.where(above >= 0, above, at)


class WindowNetwork:
    """Predicts a word from ``WINDOW`` words on either side."""

    def __init__(self, tree: WordTree, flat: np.ndarray | None = None):
        self.tree = tree
        # The last line of a node's weights belongs to a constant, so it is the node's bias.
        self.shapes = {"words": (tree.words + 1, EMBEDDING), "sides": (2 * WINDOW * EMBEDDING, HIDDEN), "bias": (HIDDEN,),
                       "members": (tree.nodes, HIDDEN + 1, BRANCHES)}
        random = np.random.default_rng(0)
        at = 0
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            if flat is not None:
                value = flat[at:at + size].reshape(shape)
            elif name == "members":
                value = np.concatenate([random.normal(0, 0.1, (tree.nodes, HIDDEN, BRANCHES)), tree.bias[:, None]], axis=1)
            else:
                value = random.normal(0, 0.1, shape)
            setattr(self, name, np.array(value, np.float32))
            at += size
        self.seen: dict[str, np.ndarray] = {}

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, name).ravel() for name in self.shapes])

    def hidden(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the network sees around each place, and what it makes of it, with a constant at the end."""
        seen = self.words.take(context, axis=0).reshape(len(context), -1)
        hidden = np.ones((len(context), HIDDEN + 1), np.float32)
        hidden[:, :-1] = np.tanh(seen @ self.sides + self.bias)
        return seen, hidden

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of every target; targets are sorted by node for whole-matrix work."""
        hidden = np.concatenate([self.hidden(context[a:a + CACHED])[1] for a in range(0, max(len(target), 1), CACHED)])
        out = np.zeros(len(target))
        for nodes, branches in self.tree.levels:
            node = nodes.take(target)
            order = np.argsort(node, kind="stable")
            for a in range(int((node < 0).sum()), len(order), CACHED):
                rows = order[a:a + CACHED]
                own = node.take(rows)
                starts = np.flatnonzero(np.diff(own, prepend=-1))
                # One column for each target, so that sums over branches add whole lines.
                some, inner = hidden.take(rows, axis=0).T, np.empty((BRANCHES, len(rows)), np.float32)
                for one, first, last in zip(own[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(rows)]):
                    np.matmul(self.members[one].T, some[:, first:last], out=inner[:, first:last])
                inner -= inner.max(axis=0)
                chosen = inner[branches.take(target.take(rows)), np.arange(len(rows))]
                out[rows] += chosen - np.log(np.exp(inner, out=inner).sum(axis=0))
        return out

    def learn(self, context: np.ndarray, target: np.ndarray) -> None:
        """One step of gradient descent on a batch."""
        seen, hidden = self.hidden(context)
        node = np.concatenate([nodes.take(target) for nodes, _ in self.tree.levels])
        places = np.flatnonzero(node >= 0)
        # Most nodes are met by few words of a batch; those met equally often stand together and are worked on together.
        met = np.bincount(node.take(places))
        places = places[np.argsort(met[node[places]] * len(met) + node[places])]
        node, rows = node[places], places % len(target)
        branch = np.concatenate([branches.take(target) for _, branches in self.tree.levels])[places]
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        used = node[starts]
        sizes, groups = met[used], []
        for first, last in zip(*(np.searchsorted(sizes, np.unique(sizes), side).tolist() for side in ("left", "right"))):
            for a in range(first, last, NODES_AT_ONCE):
                nodes, size = used[a:min(a + NODES_AT_ONCE, last)], int(sizes[first])
                part = slice(int(starts[a]), int(starts[a]) + len(nodes) * size)
                groups.append((nodes, part, (len(nodes), size, -1), self.members.take(nodes, axis=0)))
        some, slope = hidden.take(rows, axis=0), np.empty((len(rows), BRANCHES), np.float32)
        for _, part, shape, own in groups:
            np.matmul(some[part].reshape(shape), own, out=slope[part].reshape(shape))
        np.exp(slope - slope.max(axis=1, keepdims=True), out=slope)
        slope /= slope.sum(axis=1, keepdims=True)
        slope[np.arange(len(rows)), branch] -= 1
        passed = np.empty_like(some)
        for nodes, part, shape, own in groups:
            across, each = some[part].reshape(shape).transpose(0, 2, 1), slope[part].reshape(shape)
            np.matmul(each, own.transpose(0, 2, 1), out=passed[part].reshape(shape))
            self.step("members", across * each if shape[1] == 1 else across @ each, nodes, own)
        back = np.zeros((len(self.tree.levels) * len(target), HIDDEN + 1), np.float32)
        back[places] = passed
        back = (back.reshape(-1, len(target), HIDDEN + 1).sum(0) * (1 - hidden ** 2))[:, :-1]
        to_words = (back @ self.sides.T).reshape(-1, EMBEDDING)
        around = context.ravel()
        order = np.argsort(around, kind="stable")
        firsts = np.flatnonzero(np.diff(around[order], prepend=-1))
        self.step("words", np.add.reduceat(to_words[order], firsts), around[order][firsts])
        self.step("sides", seen.T @ back)
        self.step("bias", back.sum(0))

    def step(self, name: str, slope: np.ndarray, rows: np.ndarray | None = None, own: np.ndarray | None = None) -> None:
        """Steps shrink with the slopes a weight has seen, so that frequent words don't overshoot.

        ``own`` holds the weights of ``rows`` if they have been read already.
        """
        if name not in self.seen:
            self.seen[name] = np.ones(self.shapes[name], np.float32)
        weights, total = getattr(self, name), slope * slope
        total += self.seen[name] if rows is None else self.seen[name].take(rows, axis=0)
        self.seen[name][... if rows is None else rows] = total
        slope *= np.float32(RATE)
        slope /= np.sqrt(total, out=total)
        if rows is None:
            weights -= slope
        else:
            weights[rows] = (weights.take(rows, axis=0) if own is None else own) - slope


def contexts(words: np.ndarray, ends: np.ndarray, outside: int, places: np.ndarray | None = None) -> np.ndarray:
    """The words around each place, or around ``places`` alone; ``outside`` beyond the document's ends."""
    # Between documents stand as many outside words as a window reaches.
    lengths = np.diff(ends, prepend=0)
    at = np.arange(len(words)) + np.repeat(WINDOW * np.arange(1, len(ends) + 1), lengths)
    apart = np.full(len(words) + WINDOW * (len(ends) + 1), outside, np.int64)
    apart[at] = words
    if places is not None:
        at = at[places]
    return np.stack([apart.take(at + step) for step in range(-WINDOW, WINDOW + 1) if step], axis=1)


def hashes_and_endings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 64-bit hash and its group by the last two letters, whatever its case."""
    from zlib import crc32

    from xxhash import xxh64_intdigest
    lower = pc.utf8_lower(words)
    hashes = np.fromiter(map(xxh64_intdigest, lower.to_pylist()), np.uint64, len(lower)).view(np.int64)
    tails = pc.utf8_slice_codeunits(lower, -2).dictionary_encode()
    tail = np.array([crc32(x.encode()) % ENDINGS for x in tails.dictionary.to_pylist()], np.int64)
    return hashes, tail[tails.indices.to_numpy()]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n``: how often every word occurs in all texts, by its hash."""
    def counted(batches):
        for piece in slices(batches, "text", 16 << 20):
            codes, words, _ = distinct_words(piece.column("text"))
            if len(codes):
                n = np.bincount(codes, minlength=len(words))
                hashes, endings = hashes_and_endings(words)
                yield pa.RecordBatch.from_arrays([pa.array(x[n > 0]) for x in (hashes, endings, n)], names=["word", "ending", "n"])
    return (docs.select("text").mapInArrow(counted, "word bigint, ending bigint, n bigint")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def number_words(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id, n_words, numbers, rare``: every text as 32-bit word numbers, and the hashes of words not in ``known``."""
    order = np.argsort(known)
    ordered = known[order]

    def numbered(batches):
        for piece in slices(batches, "text", 16 << 20):
            codes, words, ends = distinct_words(piece.column("text"))
            each = rare = np.empty(0, np.int64)
            if len(codes):
                hashes, endings = hashes_and_endings(words)
                number = len(known) + endings
                if len(known):
                    at = np.minimum(np.searchsorted(ordered, hashes), len(known) - 1)
                    number = np.where(ordered[at] == hashes, order[at], number)
                each = number[codes]
                rare = hashes[codes[each >= len(known)]]
            rare_ends = np.concatenate([[0], np.cumsum(each >= len(known))])[np.concatenate([[0], ends])]
            starts, packed = np.concatenate([[0], ends[:-1]]), each.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(ends - starts),
                 pa.array([packed[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(rare))],
                names=["doc_id", "n_words", "numbers", "rare"])
    return docs.mapInArrow(numbered, "doc_id bigint, n_words bigint, numbers binary, rare array<bigint>")


def unpack(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(piece.column("numbers").to_pylist()), "<u4").astype(np.int64)
    return words, np.cumsum(piece.column("n_words").to_numpy())


def train(numbered: DataFrame, counts: np.ndarray, rounds: int = ROUNDS) -> WindowNetwork:
    """Train on all documents; without words the network stays as it began."""
    network = WindowNetwork(WordTree(counts))
    tasks = max(1, int(counts.sum()) // (WORDS_PER_WEIGHTS * len(counts)))
    texts = numbered.select("n_words", "numbers").coalesce(tasks)
    for turn in range(rounds):
        def learn(batches, network=network, turn=turn):
            seen, before = 0, network.flat()
            for piece in slices(batches, "numbers", 2 << 20):
                words, ends = unpack(piece)
                masked = np.random.default_rng(turn).permutation(np.arange(turn, len(words), MASK_EVERY))
                around, targets = contexts(words, ends, network.tree.words, masked), words[masked]
                for a in range(0, len(masked), BATCH):
                    network.learn(around[a:a + BATCH], targets[a:a + BATCH])
                seen += len(masked)
            if seen:
                change = (network.flat() - before).astype("<f2")
                for page, a in enumerate(range(0, len(change), PAGE)):
                    yield pa.RecordBatch.from_arrays([pa.array([page]), pa.array([float(seen)]), pa.array([change[a:a + PAGE].tobytes()])],
                                                     names=["page", "seen", "change"])

        def mean(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(n * np.frombuffer(x, "<f2").astype(float) for n, x in zip(rows["seen"], rows["change"]))
            return pd.DataFrame({"page": rows["page"].iloc[:1], "change": [(total / rows["seen"].sum()).astype("<f4").tobytes()]})

        means = (texts.mapInArrow(learn, "page bigint, seen double, change binary").groupBy("page")
                 .applyInPandas(mean, "page bigint, change binary").toPandas())
        if len(means):
            change = np.frombuffer(b"".join(means.sort_values("page")["change"]), "<f4")
            network = WindowNetwork(network.tree, network.flat() + change)
    return network


def score_texts(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word``: each document's summed and mean log-probability.

    Null texts and texts without words have sum 0 and a null mean.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    totals = store(count_words(docs), "word-counts")
    top = totals.orderBy(F.desc("n")).limit(LEAST_WORDS).agg(F.min("n"), F.count("*")).first()
    least = min(MIN_COUNT, max(2, top[0])) if top[1] == LEAST_WORDS else 2
    known = totals.where(F.col("n") >= least).select("word", "n").orderBy(F.desc("n"), "word").toPandas()
    endings = np.zeros(ENDINGS, np.int64)
    for r in totals.where(F.col("n") < least).groupBy("ending").agg(F.sum("n").alias("n")).collect():
        endings[r["ending"]] = r["n"]
    # The row number joins what is summed apart.
    numbered = store(number_words(docs, known["word"].to_numpy()).withColumn("row", F.monotonically_increasing_id()), "words")
    network = train(numbered, np.concatenate([known["n"].to_numpy(), endings]), rounds)
    share = np.concatenate([np.zeros(len(known)), -np.log(np.maximum(endings, 1))])

    def score(batches):
        for piece in slices(batches, "numbers", 2 << 20):
            words, ends = unpack(piece)
            around = contexts(words, ends, network.tree.words)
            each = [network.log_probabilities(around[a:a + SCORED], words[a:a + SCORED]) for a in range(0, len(words), SCORED)]
            total = np.concatenate([[0.0], np.cumsum(np.concatenate([np.empty(0), *each]) + share[words])])
            sums = total[ends] - total[np.concatenate([[0], ends[:-1]])]
            yield pa.RecordBatch.from_arrays([piece.column("row"), piece.column("doc_id"), piece.column("n_words"), pa.array(sums)],
                                             names=["row", "doc_id", "n_words", "log_likelihood"])

    scored = numbered.select("row", "doc_id", "n_words", "numbers").mapInArrow(
        score, "row bigint, doc_id bigint, n_words bigint, log_likelihood double")
    # A rare word's share of its group is its count in that of the group; words that occur once add log 1.
    rare = (numbered.select("row", F.explode("rare").alias("word"))
            .join(totals.where((F.col("n") > 1) & (F.col("n") < least)).select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("more")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood")).withColumn(
        "per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
