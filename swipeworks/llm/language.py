"""Language identification with interpolated Kneser-Ney character models.

Every language has one model over the characters of single words.  Its
n-grams are stored as sorted 64-bit hashes beside their discounted
probabilities, and its contexts beside their back-off weights.  A document
gets the language under which its characters have the lowest cross-entropy;
it is accepted when that value is usual for the language's own documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from swipeworks.llm.common import distinct_words, free_name, slices, sums_by_text
from swipeworks.session import store

ORDER = 4
# About how many labelled documents of each language the models learn from.
DOCS_PER_LANGUAGE = 600
# Characters outside the learned ones share this many equally likely places.
ALPHABET = 5000
# A document is rejected when its cross-entropy exceeds its language's highest
# usual value by this factor.
TOLERANCE = 1.25
# Nats by which chance may raise the mean of one character; for n characters, by the root of n less.
CHANCE = 6.0
# Words with digits, such as numbers and keys, say little about the language.
DIGIT_WEIGHT = 1e-6
UNKNOWN = "und"
# Text handled at a time; a character takes some 90 bytes while its n-grams are looked up.
PIECE_BYTES = 1 << 20
PRIME = 0x9E3779B97F4A7C15


def word_ngrams(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """(ngrams, contexts, ends): hashed n-grams and contexts by order for each character, and each word's end.

    A word is read with a space on either side; no context reaches beyond
    the space before it.
    """
    text = " " + " ".join(words) + " "
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1)
    # Place in the word, from 1; the closing space is part of the word.
    place = np.arange(1, len(chars)) - np.repeat(ends - lengths - 1, lengths + 1)
    own = chars[1:] + np.uint64(1)
    context = np.zeros(len(own), np.uint64)
    ngrams, contexts = [own], [context]
    for back in range(1, ORDER):
        earlier = np.zeros(len(own), np.uint64)
        earlier[back - 1:] = chars[:len(own) - back + 1] + np.uint64(1)
        context = context + np.where(place >= back, earlier, np.uint64(0)) * np.uint64(pow(PRIME, back, 1 << 64))
        ngrams.append(own + context)
        contexts.append(context + np.uint64(back))
    return ngrams, contexts, ends


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Values of the wanted hashes in a sorted array, ``missing`` where absent."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass
class CharacterModel:
    """Sorted n-gram and context hashes with their values, one pair of arrays for each order."""

    ngrams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def train(cls, words: list[str], counts: np.ndarray) -> CharacterModel:
        ngrams, contexts, ends = word_ngrams(words)
        weight = np.repeat(np.asarray(counts, np.float64), np.diff(np.concatenate([[0], ends])))
        own, backs = [None] * ORDER, [None] * ORDER
        for n in reversed(range(ORDER)):
            keys, first, inverse = np.unique(ngrams[n], return_index=True, return_inverse=True)
            # The highest order counts occurrences, the others the distinct characters before the n-gram.
            seen = np.bincount(inverse, weight)
            of, where = np.unique(contexts[n][first], return_inverse=True)
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            off = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            total = np.bincount(where, seen)
            own[n] = (keys, np.maximum(seen - off, 0) / total[where])
            backs[n] = (of, np.bincount(where, np.minimum(seen, off)) / total)
            if n:
                weight = np.zeros(len(weight))
                weight[first] = 1.0
        return cls(own, backs)

    def log_probabilities(self, ngrams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        chance = np.full(len(ngrams[0]), 1.0 / ALPHABET)
        for n in range(ORDER):
            chance = find(*self.ngrams[n], ngrams[n], 0.0) + find(*self.contexts[n], contexts[n], 1.0) * chance
        return np.log(chance)


@dataclass
class LanguageModels:
    """Models by language, with the highest usual cross-entropy of each."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(cross-entropy per character and language, characters) of each text."""
        codes, words, ends = distinct_words(texts)
        weight = np.where(pc.match_substring_regex(words, "[0-9]").to_numpy(zero_copy_only=False), DIGIT_WEIGHT, 1.0)
        words = pc.utf8_lower(words).to_pylist()
        if not words:
            return np.zeros((len(texts), len(self.models))), np.zeros(len(texts))
        ngrams, contexts, word_ends = word_ngrams(words)
        # Characters with equal history are looked up once.
        _, first, inverse = np.unique(ngrams[-1], return_index=True, return_inverse=True)
        few = [x[first] for x in ngrams], [x[first] for x in contexts]
        del ngrams, contexts
        starts = np.concatenate([[0], word_ends[:-1]])
        by_word = np.empty((len(words), len(self.models) + 1))
        for i, model in enumerate(self.models):
            by_word[:, i] = np.add.reduceat(model.log_probabilities(*few)[inverse], starts)
        by_word[:, -1] = word_ends - starts
        by_word *= weight[:, None]
        by_text = sums_by_text(by_word[codes], ends)
        chars = by_text[:, -1]
        return -by_text[:, :-1] / np.where(chars > 0, chars, 1.0)[:, None], chars

    def predict(self, texts: pa.Array, lettered: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """(language, score from 0 to 1, accepted) of each text; texts without letters are unknown."""
        if not self.models:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        entropy, chars = self.entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        # Evidence grows with the text, up to about a sentence.
        odds = np.exp(-(entropy - lowest[:, None]) * np.minimum(chars, 60)[:, None])
        limits = self.limits[best] + CHANCE / np.sqrt(np.maximum(chars, 1))
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
        return names, np.where(lettered, 1 / odds.sum(axis=1), 0.0), lettered & (lowest <= limits)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModels:
    """Learn a model of every non-null ``lang`` from a bounded sample of its documents.

    Held-out documents and those without a letter are never learned from.
    A table without labelled documents gives no models.
    """
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, docs_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = store(usable.where(draw < share).where(F.col("text").rlike(r"\p{L}")).select("lang", "text"), "languages")
    counts = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word"))
              .where("word <> ''").groupBy("lang", "word").count().orderBy("lang", "word").toPandas())
    found = [(lang, CharacterModel.train(g["word"].tolist(), g["count"].to_numpy()))
             for lang, g in counts.groupby("lang", sort=True)]
    models = LanguageModels([x[0] for x in found], [x[1] for x in found], np.full(len(found), np.inf))
    if not found:
        return models

    def usual(batches):
        for piece in slices(batches, "text", PIECE_BYTES):
            entropy, _ = models.entropies(piece.column("text"))
            place = [models.languages.index(x) for x in piece.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array(entropy[np.arange(len(place)), place])],
                                             names=["lang", "entropy"])

    limits = dict(sample.mapInArrow(usual, "lang string, entropy double").groupBy("lang")
                  .agg(F.percentile_approx("entropy", 0.995)).collect())
    models.limits = np.array([TOLERANCE * limits[x] for x in models.languages])
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document, replacing columns of those names.

    Null texts and texts without a letter are ``und``, with score 0, and not
    accepted.  Only the text is used.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), StructField("accepted", BooleanType())])

    def run(batches):
        for piece in slices(batches, "text", PIECE_BYTES):
            lettered = piece.columns[-1].to_numpy(zero_copy_only=False)
            names, score, accepted = models.predict(piece.column("text"), lettered)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                names=schema.names)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(free_name(docs, "lettered"), lettered).mapInArrow(run, schema)
