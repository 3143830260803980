"""Toxicity: the lattice against all its readings, disguised words, and held-out documents.

All texts, insults and disguises are made up for the tests.
"""

from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipeworks.llm import toxicity
from swipeworks.llm.language import held_out

PLAIN = "the house stands near a river and many people walk along it every day in summer and winter".split()
INSULTS = ["idiot", "stupid", "clown", "worthless"]
DISGUISES = {"idiot": ["1d10t", "i d i o t", "idiooot", "i.d.i.o.t", "!d!ot"], "stupid": ["$tup1d", "s t u p i d", "stuuuupid", "5tup!d"],
             "clown": ["c1own", "cl0wn", "c l o w n", "clowwwn"], "worthless": ["w0rthle$$", "worthl3ss", "wwworthless"]}


@pytest.fixture(scope="module")
def restorer():
    words = [*PLAIN, *INSULTS]
    counts = toxicity.sequences(words, np.full(len(words), 50))
    return toxicity.Restorer(toxicity.letter_model(counts))


def test_letter_model_sums_to_one(restorer):
    assert np.allclose(np.exp(restorer.chances).reshape(-1, toxicity.SYMBOLS).sum(axis=1), 1)


@pytest.mark.parametrize("text", ["1d10t", "w0rthle$$", "a b", "é1!", "st-*p", "xx1xx"])
def test_decoding_finds_the_best_of_all_readings(restorer, text):
    options = [restorer.readings(c, len(list(run))) for c, run in groupby(text)]
    best = {}
    for path in product(*options):
        at, total = 0, -sum(cost for _, cost in path)
        for char in "".join(out for out, _ in path) + " ":
            if not char.isdigit():
                symbol = 0 if char == " " else ord(char) - 96 if "a" <= char <= "z" else toxicity.OTHER
                total += restorer.chances[at * toxicity.SYMBOLS + symbol]
                at = (at * toxicity.SYMBOLS + symbol) % toxicity.HISTORY if symbol else 0
        out = "".join(out for out, _ in path)
        best[out] = max(total, best.get(out, -np.inf))
    assert best[restorer.decode(text)] == pytest.approx(max(best.values()))


def test_disguised_words_are_restored(restorer):
    for word, forms in DISGUISES.items():
        texts = [f"The {form}, near (it)." for form in forms]
        assert restorer.restore(pa.array(texts)).to_pylist() == [f"the {word} near it"] * len(forms)


def test_odd_texts(restorer):
    texts = [None, "", " \t\n", "12 345", "a", "日本語 é", "x" * 5000, "1" * 300 + "a", "the  day\n", "a b", "i t"]
    found = restorer.restore(pa.array([*texts, None])).to_pylist()
    assert found[:5] == ["", "", "", "12 345", "a"] and found[5] == "日本語 é" and found[8:] == ["the day", "a b", "i t", ""]


@pytest.fixture(scope="module")
def tables(spark):
    random = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(900):
        text, bad = random.choice(PLAIN, random.integers(15, 60)).tolist(), i % 5 == 0
        for place in range(3 if bad else 0):
            word = INSULTS[(i // 5 + place) % len(INSULTS)]
            text[place * 4] = word if i % 10 else DISGUISES[word][i // 10 % 3]
        rows.append((i, " ".join(text), "old", 9.0))
        labels.append((i, int(bad)))
    rows += [(900, None, None, None), (901, "", "", 1.0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string, score double")
    return docs, spark.createDataFrame([*labels, (900, 1), (None, 1), (5, None)], "doc_id bigint, toxic int")


def test_held_out_documents(tables):
    docs, labels = tables
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "words", "restored", "score", "predicted"]
    found = scored.withColumn("held_out", held_out(F.col("doc_id"))).toPandas()
    assert len(found) == 903 and found["score"].between(0, 1).all() and (found["predicted"] == (found["score"] >= 0.5)).all()
    unseen = found[found["held_out"] & (found["doc_id"] < 900)]
    assert len(unseen) > 100 and ((unseen["doc_id"] % 5 == 0) == (unseen["predicted"] == 1)).mean() > 0.98
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0


def test_without_labels_every_score_is_the_share(tables):
    docs, labels = tables
    for some, share in ((labels.where("false"), 0.0), (labels.where("toxic = 1"), 1.0)):
        scored = toxicity.score_toxicity(docs.limit(20), toxicity.train_toxicity(docs, some))
        assert {r["score"] for r in scored.select("score").collect()} == {share}
