"""Fill-in-middle: cut places in long texts and every draw's way back."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swipeworks.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("block", [1, 3, 64, 512])
def test_cuts_match_a_plain_split(block, monkeypatch):
    monkeypatch.setattr(infill, "BLOCK_BYTES", block)
    random = np.random.default_rng(block)
    texts = ["".join(random.choice(list("ab é\n日\t𝄞"), n)) for n in (1, 2, 5, 63, 64, 65, 900, 4000)] + [None, "", "  ", "word"]
    draws = [random.integers(0, 1 << 32, len(texts)) for _ in range(2)]
    # A slice of an array starts within its buffer.
    column = pa.array(["before", *texts]).slice(1)
    units, cuts = infill.cut_places(column, draws)
    for text, n, found, *drawn in zip(texts, units, cuts, *draws):
        parts = UNIT.findall(text or "")
        wanted = sorted(int(d) % (len(parts) + 1) for d in drawn)
        assert n == len(parts) and found.tolist() == [len("".join(parts[:w])) for w in wanted]


def test_every_text_comes_back(spark):
    texts = [None, "", "a", "x < P> y <", "<P", "S> b", "plain <S> marker", *("word " * n for n in range(60))]
    rows = [(i if i else None, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, first_draw string")
    for share in (0, 50, 100):
        found = infill.fill_in_middle(docs, rearranged=100, suffix_first=share)
        assert found.columns == ["doc_id", "text", "first_draw", "n_units", "form", "prefix_chars", "middle_chars", "output"]
        back = found.select("*", infill.restore(F.col("output"), F.col("form")).alias("back")).collect()
        assert all(r["back"] == (r["text"] or "") and r["first_draw"] == "old" for r in back)
        assert {r["form"] for r in back} == {"plain"} | ({"psm"} if share < 100 else set()) | ({"spm"} if share else set())
    assert infill.fill_in_middle(docs.where("false")).count() == 0
