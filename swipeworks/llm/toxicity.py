"""Scoring how toxic texts are, after undoing the disguises of single words.

Insults are often written with digits and signs for letters (``1d10t``), with
gaps or dots between letters (``s t u p i d``) or with letters drawn out.  Such
a spelling is read as a noisy channel: every sign may stand for itself, for
some letters or for nothing.  The readings form a lattice, and Viterbi's
algorithm finds the likeliest one under a model of letter sequences, counted
over all documents.  A logistic regression on the shares of words and word
beginnings in the restored text, learned from labelled documents, gives the
score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from swipeworks.llm.common import distinct_words, slices
from swipeworks.llm.language import held_out
from swipeworks.operators.lookup import kept
from swipeworks.session import store

# The model knows the end of a word, the letters a to z, and one symbol for all other letters.
SYMBOLS, OTHER = 28, 27
HISTORY = SYMBOLS ** 3
# Letters that a sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "*": "aeiou", "#": "aeiou", "%": "aeiou",
}
# Costs in nats: reading a sign as a letter, leaving a sign out, keeping a digit as it is, and
# taking a doubled letter, or a longer run, for a single one.
AS_LETTER, LEFT_OUT, KEPT, DOUBLED, DRAWN_OUT = 1.0, 2.0, 12.0, 6.0, 1.0
# So many single characters in a row may be one word with gaps.
GAPPED = 3
# Signs around words; an exclamation mark before a word may be a letter.
EDGES = ".,;:?\"'()[]{}<>«»„“”‘’…¿¡-–—_/\\&#%*^~=|`´"
DISGUISED = "[^\\p{L}]|" + "|".join(c * 2 for c in map(chr, range(97, 123)))
# The classifier learns from about this many labelled documents, and at most these many
# features that occur in enough of them.
LABELLED_DOCS = 20_000
MOST_FEATURES = 1 << 16
LEAST_DOCS = 5
# Forms of one word often share their first letters.
STEM = 5
# Restored words that a task remembers.
REMEMBERED = 200_000


def sequences(words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often every sequence of four symbols occurs; words begin after three ends."""
    chars = np.frombuffer((" ".join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    symbols = np.where(chars == 32, 0, np.where((chars >= 97) & (chars <= 122), chars - 96, OTHER))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    place = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    code = symbols.copy()
    for back in range(1, 4):
        earlier = np.concatenate([np.zeros(back, np.int64), symbols[:-back]])
        code += np.where(place >= back, earlier, 0) * SYMBOLS ** back
    return np.bincount(code, np.repeat(counts, lengths), SYMBOLS ** 4)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each symbol after three others, each order leaning on the next lower one."""
    counts = counts.reshape((SYMBOLS,) * 4).astype(float)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(3, -1, -1):
        own = counts.sum(axis=tuple(range(order)))
        chance = (own + 2 * chance) / (own.sum(axis=-1, keepdims=True) + 2)
    return np.log(chance).ravel()


@dataclass
class Restorer:
    """Finds the likeliest reading of disguised words."""

    chances: np.ndarray

    def __post_init__(self):
        self.known: dict[str, str] = {}
        self.fast: list[float] = []

    def __getstate__(self):
        return {"chances": self.chances, "known": {}, "fast": []}

    @staticmethod
    def readings(char: str, times: int) -> list[tuple[str, float]]:
        """What ``times`` equal characters in a row may stand for, with costs."""
        if char == " ":
            return [("", 0.0), (" ", 0.0)]
        if char.isalpha():
            if times == 1 or not "a" <= char <= "z":
                return [(char * times, 0.0)]
            return [(char * 2, 0.0 if times == 2 else DRAWN_OUT), (char, DOUBLED if times == 2 else DRAWN_OUT)]
        found = [(letter * n, AS_LETTER * n) for letter in STANDS_FOR.get(char, "") for n in range(1, min(times, 2) + 1)]
        return found + [(char * times, KEPT) if char.isdigit() else ("", LEFT_OUT)]

    def decode(self, text: str) -> str:
        """The best path through the lattice of all readings of ``text``."""
        if not self.fast:
            self.fast = self.chances.tolist()
        chances, paths = self.fast, {0: (0.0, None)}
        for char, run in groupby(text):
            options = [(out, cost, [0 if c == " " else ord(c) - 96 if "a" <= c <= "z" else OTHER for c in out if not c.isdigit()])
                       for out, cost in self.readings(char, sum(1 for _ in run))]
            after = {}
            for state, (score, path) in paths.items():
                for out, cost, symbols in options:
                    total, at = score - cost, state
                    for symbol in symbols:
                        code = at * SYMBOLS + symbol
                        total += chances[code]
                        # A word starts anew after an end.
                        at = code % HISTORY if symbol else 0
                    if at not in after or total > after[at][0]:
                        after[at] = (total, (path, out) if out else path)
            paths = after
        path = max(((score + chances[state * SYMBOLS], path) for state, (score, path) in paths.items()), key=lambda x: x[0])[1]
        parts = []
        while path:
            path, out = path
            parts.append(out)
        return "".join(reversed(parts))

    def restore_word(self, word: str) -> str:
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = self.decode(word)
        return self.known[word]

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lower-case words of every text, disguised ones restored, with single spaces between them."""
        codes, words, ends = distinct_words(texts)
        if not len(codes):
            return pa.array([""] * len(texts), pa.string())
        plain = clean_words(words)
        look = pc.and_(pc.match_substring_regex(plain, DISGUISED), pc.match_substring_regex(plain, "\\p{L}"))
        restored, codes = plain.to_pylist(), codes.copy()
        for i in np.flatnonzero(look.to_numpy(zero_copy_only=False)).tolist():
            restored[i] = self.restore_word(restored[i])
        starts = np.concatenate([[0], ends[:-1]])
        single = (pc.utf8_length(plain).to_numpy() == 1)[codes].astype(np.int8)
        keep = np.ones(len(codes), bool)
        if single.any():
            # Runs of single characters end with their document.
            edges = np.unique(np.concatenate([np.flatnonzero(np.diff(single, prepend=0)), starts, [len(codes)]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if single[a] and b - a >= GAPPED:
                    joined = " ".join(restored[c] for c in codes[a:b].tolist())
                    if re.search("[a-z]", joined):
                        codes[a], keep[a + 1:b] = len(restored), False
                        restored.append(self.decode(joined))
        ends = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
        each = pa.array(restored, pa.string()).take(pa.array(codes[keep]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each), " ")


def clean_words(words: pa.Array) -> pa.Array:
    return pc.utf8_rtrim(pc.utf8_trim(pc.utf8_lower(words), EDGES), EDGES + "!")


def learn_letters(docs: DataFrame) -> Restorer:
    """Count letter sequences over the words of all texts; at most ``SYMBOLS ** 4`` numbers reach the driver."""
    def count(batches):
        total = np.zeros(SYMBOLS ** 4)
        for piece in slices(batches, "text", 2 << 20):
            codes, words, _ = distinct_words(piece.column("text"))
            if len(codes):
                plain = clean_words(words)
                letters = pc.match_substring_regex(plain, "^\\p{L}+$").to_numpy(zero_copy_only=False)
                if letters.any():
                    total += sequences(plain.filter(pa.array(letters)).to_pylist(), np.bincount(codes, minlength=len(words))[letters])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["sequence", "n"])
    found = (docs.select(F.col("text").cast("string")).mapInArrow(count, "sequence bigint, n double")
             .groupBy("sequence").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(SYMBOLS ** 4)
    counts[found["sequence"]] = found["n"]
    return Restorer(letter_model(counts))


def restore_texts(docs: DataFrame, restorer: Restorer, name: str = "restored") -> DataFrame:
    """Add the restored text of every document, replacing a column of that name; a null text gives an empty one."""
    docs = docs.drop(name)
    schema = StructType([*docs.schema.fields, StructField(name, StringType())])

    def run(batches):
        for piece in slices(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays([*piece.columns, restorer.restore(piece.column("text"))], names=schema.names)
    return docs.mapInArrow(run, schema)


@dataclass
class ToxicityModel:
    restorer: Restorer
    # None without documents of both labels; then every score is the share of toxic ones.
    classifier: PipelineModel | None
    share: float


def train_toxicity(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS) -> ToxicityModel:
    """Learn letters from all documents and toxicity from a bounded sample of labelled ones that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in
    either are ignored.
    """
    restorer = learn_letters(docs)
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("double").alias("label"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    usable = usable.where(draw < min(1.0, labelled_docs / max(1, usable.count())))
    sample = restore_texts(docs.select("doc_id", F.col("text").cast("string")).join(usable, "doc_id").select("text", "label"), restorer)
    sample = store(sample.select("label", word_features("restored").alias("words")), "toxicity-sample")
    seen = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = seen.get(1.0, 0) / max(1, sum(seen.values()))
    if len(seen) < 2:
        return ToxicityModel(restorer, None, share)
    counter = CountVectorizer(inputCol="words", outputCol="counts", minDF=LEAST_DOCS, vocabSize=MOST_FEATURES).fit(sample)
    if not counter.vocabulary:
        return ToxicityModel(restorer, None, share)
    rates = PipelineModel([counter, Normalizer(inputCol="counts", outputCol="features", p=1.0)])
    learner = LogisticRegression(regParam=0.0005, elasticNetParam=1.0, maxIter=60)
    with kept(rates.transform(sample).select("features", "label")) as rows:
        return ToxicityModel(restorer, PipelineModel([*rates.stages, learner.fit(rows)]), share)


def word_features(text: str) -> Column:
    """The words of a restored text, and the first letters of the longer ones."""
    words = F.filter(F.split(text, " "), lambda w: w != "")
    stems = F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(F.lit("^"), F.substring(w, 1, STEM)))
    return F.concat(words, stems)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5), replacing columns of those names.

    Only the text is used.  A null or empty text gets the score of a text
    without known words.
    """
    docs = docs.drop("restored", "score", "predicted")
    found = restore_texts(docs, model.restorer)
    if model.classifier is None:
        scored = found.withColumn("score", F.lit(model.share))
    else:
        # The classifier's own columns stay apart from those of the documents.
        scored = model.classifier.transform(found.select(F.struct("*").alias("document"), word_features("restored").alias("words")))
        scored = scored.select("document.*", vector_to_array("probability")[1].alias("score"))
    return scored.select(*docs.columns, "restored", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
