"""Rewriting documents so that a model learns to fill in a missing middle part.

A document is cut at two drawn places between its units (a word with the white
space before it) into prefix, middle and suffix, and put together again with
the middle at the end.  Markers before the parts allow the exact way back.

To find the cuts, a text is divided into blocks of fixed size.  A Fenwick tree
over the blocks holds how many units end and how many characters begin in
them; a descent by halving steps finds the block that a cut lies in, and only
that block is read for the exact place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from swipeworks.llm.common import bytes_and_ends, free_name, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 512
SEED = 42
# Per cent of the documents that are rearranged, and of those the ones with the suffix first.
REARRANGED = 50
SUFFIX_FIRST = 80


def fenwick_tree(counts: np.ndarray) -> list[list[int]]:
    """Entry i, from 1, sums the last ``i & -i`` rows of ``counts`` up to the i-th."""
    total = np.concatenate([np.zeros((1, counts.shape[1]), np.int64), np.cumsum(counts, axis=0)])
    at = np.arange(len(total))
    return (total - total[at - (at & -at)]).tolist()


def descend(tree: list[list[int]], wanted: int) -> tuple[int, int, int]:
    """(block, units before it, characters before it) of the block in which the ``wanted``-th unit ends."""
    block = units = chars = 0
    step = 1 << (len(tree) - 1).bit_length()
    while step:
        ahead = block + step
        if ahead < len(tree) and units + tree[ahead][0] < wanted:
            block, units, chars = ahead, units + tree[ahead][0], chars + tree[ahead][1]
        step >>= 1
    return block, units, chars


def unit_ends(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which bytes of documents laid end to end are the last of a unit."""
    space = (text == 32) | ((text >= 9) & (text <= 13))
    last = ~space
    last[:-1] &= space[1:]
    # White space at the end of a document is a unit of its own.
    last[ends[np.diff(ends, prepend=0) > 0] - 1] = True
    return last


def cut_places(texts: pa.Array, draws: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(units, characters before each cut): cuts lie after ``draw % (units + 1)`` units, in rising order."""
    text, ends = bytes_and_ends(texts)
    begins = np.concatenate([[0], ends[:-1]])
    last, first_byte = unit_ends(text, ends), (text & 0xC0) != 0x80
    blocks = -(-(ends - begins) // BLOCK_BYTES)
    block_ends = np.cumsum(blocks)
    starts = np.repeat(begins - (block_ends - blocks) * BLOCK_BYTES, blocks) + np.arange(blocks.sum()) * BLOCK_BYTES
    counts = np.zeros((len(starts), 2), np.int64)
    if len(starts):
        counts = np.stack([np.add.reduceat(last, starts, dtype=np.int64),
                           np.add.reduceat(first_byte, starts, dtype=np.int64)], axis=1)
    units, cuts = np.zeros(len(ends), np.int64), np.zeros((len(ends), len(draws)), np.int64)
    for i, (begin, end, stop, size) in enumerate(zip(begins.tolist(), ends.tolist(), block_ends.tolist(), blocks.tolist())):
        own = counts[stop - size:stop]
        tree, total = fenwick_tree(own), int(own[:, 0].sum())
        units[i] = total
        for j, wanted in enumerate(sorted(int(d[i]) % (total + 1) for d in draws)):
            if wanted:
                block, before, chars = descend(tree, wanted)
                start = begin + block * BLOCK_BYTES
                place = np.flatnonzero(last[start:min(start + BLOCK_BYTES, end)])[wanted - before - 1]
                cuts[i, j] = chars + first_byte[start:start + place + 1].sum()
    return units, cuts


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, replacing columns of those names.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``.  Empty texts and those that hold a marker stay
    plain; a null text counts as empty.  All draws follow from ``seed`` and
    doc_id, so rows that repeat a doc_id are drawn alike, and so are all rows
    without one.  The lengths of the parts are null for plain texts.
    """
    docs = docs.drop("n_units", "form", "prefix_chars", "middle_chars", "output")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(key, i * 8 + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    names = [free_name(docs, "first_draw"), free_name(docs, "second_draw")]
    added = [StructField(c, LongType()) for c in ("n_units", "prefix_chars", "middle_chars")]
    schema = StructType([*docs.schema.fields, *added])

    def run(batches):
        for piece in slices(batches, "text"):
            drawn = [piece.column(c).to_numpy() for c in names]
            units, cuts = cut_places(piece.column("text"), drawn)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-2], pa.array(units), pa.array(cuts[:, 0]), pa.array(cuts[:, 1] - cuts[:, 0])],
                names=schema.names)

    cut = docs.select("*", draw[0].alias(names[0]), draw[1].alias(names[1])).mapInArrow(run, schema)
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draw[2] % 100 >= rearranged), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    middle_start = F.col("prefix_chars") + 1
    prefix = F.substr(text, F.lit(1), F.col("prefix_chars").cast("int"))
    middle = F.substr(text, middle_start.cast("int"), F.col("middle_chars").cast("int"))
    suffix = F.substr(text, (middle_start + F.col("middle_chars")).cast("int"))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    lengths = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return cut.withColumn("form", form).select(*docs.columns, "n_units", "form", *lengths, output.alias("output"))
