"""The registered queries on small tables made for the test, against plain versions that read the same rows.

The tables hold nulls, empty and long texts, ties, repeated rows and columns
that the operators also use as names.
"""

import hashlib
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swipeworks.llm import queries

VOCABULARY = "the house stands near a river and many people walk along it every day".split()


def words(seed, n):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def documents():
    passage = words(90, 70)
    texts = {i: words(i, 20 + i) for i in range(40)}
    texts |= {50: None, 51: "", 52: " \t\n ", 53: "one", 54: texts[3], 55: passage + " tail", 56: "Ünï " + passage, 57: words(57, 9000),
              58: "a <M> b c d", 59: "日本 語の　文 é\n x ", 60: "\x0b\x0c word  two\n\n", 61: "x" * 700, 62: texts[5] + " end", 63: "!?"}
    rows = sorted(texts.items())
    return rows + [rows[2], (7, texts[7])]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, documents):
    path = tmp_path_factory.mktemp("tables")
    ids = [i for i, _ in documents]
    pq.write_table(pa.table({
        "doc_id": pa.array(ids, pa.int64()), "text": pa.array([t for _, t in documents], pa.string()),
        "lang": ["en" if i % 3 else None for i in ids], "source": [f"s{i % 4}" if i % 7 else None for i in ids],
        "n_chars": pa.array([None] * len(ids), pa.int64()), "form": ["old"] * len(ids), "score": [0.5] * len(ids)}), path / "documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def nothing(tmp_path_factory, folder):
    """The same tables without rows."""
    path = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "labels", "pages", "benchmark"):
        try:
            pq.write_table(pq.read_table(f"{folder}/{name}.parquet").slice(0, 0), path / f"{name}.parquet")
        except FileNotFoundError:
            continue
    return str(path)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def infilled(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n, digest = len(units), hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, sha(text), sha(text)
    if h[3] % 100 < 80:
        form, out = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, out = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), sha(out), sha(text)


def test_infill_documents(spark, folder, nothing, documents):
    found = rows_of(queries.infill_documents(spark, folder))
    assert found == sorted((infilled(i, t) for i, t in documents), key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert queries.infill_documents(spark, nothing).count() == 0


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    rows = (random.normal(0, 1, (300, 12)) @ random.normal(0, 0.3, (12, 12))).astype(np.float32).tolist()
    rows += [rows[3]] * 40 + [None, [0.1] * 11 + [None], [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11]
    return [(i, v) for i, v in enumerate(rows)] + [(3, rows[3])]


@pytest.fixture(scope="module")
def vector_folder(tmp_path_factory, vectors):
    path = tmp_path_factory.mktemp("vectors")
    pq.write_table(pa.table({"vec_id": [i for i, _ in vectors], "embedding": pa.array([v for _, v in vectors], pa.list_(pa.float32())),
                             "label": pa.array([1] * len(vectors), pa.int32())}), path / "embeddings.parquet")
    return str(path)


def usable(vectors):
    return [(i, v) for i, v in vectors if v is not None and None not in v and np.isfinite(v).all()]


def test_whitened_vectors(spark, vector_folder, vectors):
    kept = usable(vectors)
    x = np.floor(256 * np.array([v for _, v in kept], float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    found = queries.whitened_vectors(spark, vector_folder).toPandas()
    assert len(found) == 4 * len(kept) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    deviation = {i: int(((n * row - sums) ** 2).sum()) for (i, _), row in zip(kept, x)}
    assert all(deviation[i] == d for i, d in zip(found["vec_id"], found["deviation"]))
    for component in range(1, 5):
        own = found[found["component"] == component].sort_values(["vec_id"], kind="stable")
        white = (x - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        white = white[np.argsort([i for i, _ in kept], kind="stable")]
        sign = np.sign(own["whitened"].to_numpy() @ white)
        assert np.allclose(own["whitened"], sign * white, atol=1e-9)
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-10)
