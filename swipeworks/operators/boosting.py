"""Gradient-boosted trees for many settings and training sets at once.

A search over settings and folds trains dozens of models.  Here they grow
together: one pass over the cached training rows gathers the gradient
histograms that every model needs for the next level of its current tree, so
the number of Spark jobs is that of the deepest and longest model alone.

Features are cut into at most ``BINS`` ranges at approximate quantiles, unless a
training set asks for more.  Rows stay in blocks where they are, in about one
partition for each core, because every pass is a Spark job and pays for each of
its tasks; only histograms, whose size doesn't depend on the number of rows, and
the chosen splits travel.  Of two children only the one with fewer rows is
counted; the other has what is left of their parent's histogram.  Every ``CHECKPOINT_EVERY`` trees the state of the
blocks is written to the shared checkpoint folder.

A training set of up to ``ALONE_ROWS`` rows has nothing to exchange with others.
Its models then grow to the end where the rows are, one task for each model,
by the same steps and with the same result.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeworks.session import checkpoint_root

BINS = 32
BLOCK_ROWS = 200_000
ALONE_ROWS = BLOCK_ROWS
PARTITION_ROWS = 5_000_000
# Points that describe the values of one feature in one block; ranks are off by at most one part in as many.
QUANTILE_POINTS = 2000
# Most sums that are gathered at once, so that they stay in the processor's cache.
CACHED_SUMS = 1 << 16
CHECKPOINT_EVERY = 50
COLLECTED_BYTES = 64 << 20
SEED = 42
LEAST_GAIN = 1e-9


def at_once(function: Callable, items: list, jobs: int = 4) -> list:
    """Results of ``function``, which runs Spark jobs, for all items; a few run at the same time."""
    with ThreadPoolExecutor(max_workers=jobs) as pool:
        return list(pool.map(function, items))


@dataclass(frozen=True)
class Setting:
    """How one model is grown; ``loss`` is ``squared`` or ``logistic`` (labels 0 and 1).

    With ``curvature`` every row has this second derivative, so a leaf follows
    the mean slope of its rows.  With ``first_rate`` the first tree starts from
    zero, not from the mean label, and has this rate.
    """

    trees: int
    depth: int
    rate: float
    loss: str = "squared"
    row_share: float = 1.0
    column_share: float = 1.0
    most_leaves: int | None = None
    least_rows: int = 20
    ridge: float = 1.0
    curvature: float | None = None
    first_rate: float | None = None


@dataclass
class Tree:
    """Nodes as arrays; an inner node's children stand next to each other, a leaf has feature -1."""

    feature: np.ndarray = field(default_factory=lambda: np.array([-1], np.int16))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint8))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))
    depth: int = 0

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row; ``bins`` has one line for each feature."""
        count = bins.shape[1]
        node, rows, flat = np.zeros(count, np.int64), np.arange(count), bins.ravel()
        # A leaf leads to itself, as no range lies above 255.
        leaf = self.feature < 0
        start = np.where(leaf, 0, self.feature).astype(np.int64) * count
        cut, left = np.where(leaf, 255, self.cut).astype(np.uint8), np.where(leaf, np.arange(len(leaf)), self.left)
        for _ in range(self.depth):
            node = left.take(node) + (flat.take(start.take(node) + rows) > cut.take(node))
        return node

    def split(self, nodes: np.ndarray, feature: np.ndarray, cut: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Give ``nodes`` two children each, with the given values, and return the children."""
        size = len(self.feature)
        self.depth += len(nodes) > 0
        self.feature[nodes], self.cut[nodes], self.left[nodes] = feature, cut, size + 2 * np.arange(len(nodes))
        more = 2 * len(nodes)
        self.feature = np.append(self.feature, np.full(more, -1, np.int16))
        self.cut, self.left = np.append(self.cut, np.zeros(more, np.uint8)), np.append(self.left, np.zeros(more, np.int32))
        self.value = np.append(self.value, values.ravel())
        return np.arange(size, size + more)


@dataclass
class BoostedModel:
    """A trained model; margins are amounts, or log-odds for the logistic loss."""

    setting: Setting
    features: list[str]
    edges: list[np.ndarray]
    start: float
    trees: list[Tree] = field(default_factory=list)
    gains: np.ndarray | None = None

    def stages(self, bins: np.ndarray):
        """Margins after each tree."""
        margin = np.full(bins.shape[1], self.start)
        for tree in self.trees:
            margin = margin + tree.value[tree.leaf_of(bins)]
            yield margin

    def margins(self, bins: np.ndarray) -> np.ndarray:
        margin = np.full(bins.shape[1], self.start)
        for margin in self.stages(bins):
            pass
        return margin

    def importances(self) -> list[tuple[str, float]]:
        total = self.gains.sum()
        return list(zip(self.features, (self.gains / total if total > 0 else self.gains).tolist()))


@dataclass
class TrainingSet:
    """Rows with ``label`` and ``features`` (doubles without nulls), and the settings to train on them.

    ``weight`` names a column that says how much each row counts in the loss.
    """

    rows: DataFrame
    label: str
    features: list[str]
    settings: list[Setting]
    bins: int = BINS
    weight: str | None = None


def values_of(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(float, copy=False)


def bin_values(batch: pa.RecordBatch, features: list[str], edges: list[np.ndarray]) -> np.ndarray:
    """Each value's range, one line for each feature: how many edges lie below it."""
    out = np.empty((len(features), batch.num_rows), np.uint8)
    for i, (name, own) in enumerate(zip(features, edges)):
        out[i] = np.searchsorted(own, values_of(batch, name))
    return out


def in_blocks(batches):
    """Lists of batches with about ``BLOCK_ROWS`` rows each."""
    block, rows = [], 0
    for batch in batches:
        block.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield block
            block, rows = [], 0
    if rows:
        yield block


def feature_edges(data: TrainingSet) -> tuple[list[np.ndarray], float, int]:
    """(upper edges of all but the last range of each feature, mean label, number of rows).

    Each block of rows is described by evenly spaced ones of its sorted values,
    and by all of them if they are few.
    """
    features, shares = data.features, np.arange(1, data.bins) / data.bins

    def describe(batches):
        for block in in_blocks(batches):
            rows = sum(batch.num_rows for batch in block)
            taken = np.arange(rows) if rows <= QUANTILE_POINTS else ((np.arange(QUANTILE_POINTS) + 0.5) * rows / QUANTILE_POINTS).astype(int)
            points = [np.sort(np.concatenate([values_of(batch, name) for batch in block]))[taken] for name in features]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(features)), pa.int32()), pa.array([rows / len(taken)] * len(features)),
                                              pa.array(points, pa.list_(pa.float64()))], names=["feature", "weight", "points"])

    def merge(table: pd.DataFrame) -> pd.DataFrame:
        points = np.concatenate(table["points"].tolist())
        order = np.argsort(points, kind="stable")
        below = np.repeat(table["weight"].to_numpy(), table["points"].str.len())[order].cumsum()
        at = np.searchsorted(below, shares * below[-1] * (1 - 1e-12))
        return pd.DataFrame({"feature": table["feature"].iloc[:1], "edges": [np.unique(points[order[at]])]})

    weight = F.col(data.weight) if data.weight else F.lit(1.0)
    mean, count = data.rows.agg(F.sum(F.col(data.label) * weight) / F.sum(weight), F.count(F.lit(1))).first()
    found = (data.rows.select(*features).mapInArrow(describe, "feature int, weight double, points array<double>")
             .groupBy("feature").applyInPandas(merge, "feature int, edges array<double>").collect())
    edges = {r["feature"]: np.array(r["edges"], float) for r in found}
    return [edges.get(i, np.array([], float)) for i in range(len(features))], float(mean or 0.0), count


def blocks_of(data: TrainingSet, edges: list[np.ndarray], number: int, count: int, start: np.ndarray):
    """An RDD of (training set, bins, labels, weights, margins by model), one item for about ``BLOCK_ROWS`` rows."""
    features, label, weight = data.features, data.label, data.weight

    def pack(batches):
        for block in in_blocks(batches):
            parts = [np.concatenate([bin_values(batch, features, edges) for batch in block], axis=1)]
            parts += [np.concatenate([values_of(batch, name) for batch in block]) for name in (label, weight) if name]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (*parts, np.array([]))[:3]],
                                             names=["bins", "labels", "weights"])

    def unpack(row):
        labels = np.frombuffer(row["labels"], float)
        weights = np.frombuffer(row["weights"], float) if weight else None
        return number, np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels)), labels, weights, np.tile(start[:, None], len(labels))

    most = 1 if count <= ALONE_ROWS else max(data.rows.sparkSession.sparkContext.defaultParallelism, -(-count // PARTITION_ROWS))
    rows = data.rows.select(label, *([weight] if weight else []), *features).coalesce(most)
    return rows.mapInArrow(pack, "bins binary, labels binary, weights binary").rdd.map(unpack)


def slopes(setting: Setting, labels: np.ndarray, weights: np.ndarray | None, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """First and second derivative of the loss; the second is None where it is the same everywhere."""
    guess = margin if setting.loss == "squared" else 1 / (1 + np.exp(-margin))
    first, second = guess - labels, None
    if setting.loss == "logistic" and setting.curvature is None:
        second = guess * (1 - guess)
    if weights is None:
        return first, second
    return first * weights, weights * (setting.curvature or 1.0 if second is None else second)


@dataclass
class Growing:
    """The tree that a model grows now: nodes that may still split, and the columns it may use.

    Below the root the nodes are pairs of children.  ``counted`` marks the one of
    each pair whose rows are counted, ``above`` names the parent's place among the
    nodes of the level before.
    """

    setting: Setting
    tree: Tree
    open: np.ndarray
    columns: np.ndarray
    ranges: list[int]
    seed: int
    counted: np.ndarray = field(default_factory=lambda: np.ones(1, bool))
    above: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def spread(self, sums: np.ndarray) -> np.ndarray:
        """Sums of the counted nodes, also taken off the nodes beside them."""
        out = np.empty((len(sums), len(self.open), *sums.shape[2:]))
        out[:, self.counted] = sums
        out[:, ~self.counted] = -sums[:, :len(self.above)]
        return out

    def inherited(self, sums: np.ndarray) -> np.ndarray:
        """Sums of the level before, in the place of the children that are not counted."""
        out = np.zeros((len(sums), len(self.open), *sums.shape[2:]))
        out[:, ~self.counted] = sums[:, self.above]
        return out

    def whole(self, sums: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        """Sums of all open nodes, from those of the counted ones and of the level before."""
        return self.spread(sums) + self.inherited(before) if len(self.above) else sums


def together(ranges: list[int], most: int) -> list[list[int]]:
    """Groups of columns whose ranges have at most ``most`` combinations, or one column alone."""
    groups, size = [], most
    for i in sorted(range(len(ranges)), key=ranges.__getitem__):
        if size * ranges[i] <= most and groups:
            groups[-1].append(i)
            size *= ranges[i]
        else:
            groups.append([i])
            size = ranges[i]
    return groups


def histograms(block: tuple, growing: dict[tuple[int, int], Growing]) -> list:
    """((training set, model), sums of slopes and rows by counted node, column and range) for every growing model.

    Columns with few ranges are counted together, by combinations of their
    ranges, and the sums for each column are taken from these.
    """
    number, bins, labels, weights, margins = block
    found = []
    for (own, model), g in growing.items():
        if own != number:
            continue
        nodes = int(g.counted.sum())
        place = np.full(len(g.tree.feature), -1)
        place[g.open[g.counted]] = np.arange(nodes)
        node = place.take(g.tree.leaf_of(bins))
        drawn = node >= 0
        if g.setting.row_share < 1:
            # Blocks differ in their labels, so a draw may follow from them and stays the same when redone.
            drawn &= np.random.default_rng([g.seed, len(labels), int(abs(labels.sum()) * 100)]).random(len(labels)) < g.setting.row_share
        rows = np.flatnonzero(drawn)
        node = node[rows]
        first, second = slopes(g.setting, labels[rows], None if weights is None else weights[rows], margins[model][rows])
        sums = np.zeros((3, nodes, len(g.columns), max(g.ranges)))
        for group in together(g.ranges, min(CACHED_SUMS, len(rows)) // nodes):
            shape = [g.ranges[i] for i in group]
            at = node
            for i in group:
                at = at * g.ranges[i] + bins[g.columns[i]].take(rows)
            for kind, slope in enumerate((first, second, None)):
                if kind == 1 and second is None:
                    continue
                table = np.bincount(at, slope, nodes * int(np.prod(shape))).reshape(nodes, *shape)
                for axis, i in enumerate(group, 1):
                    sums[kind, :, i, :g.ranges[i]] = table.sum(axis=tuple(x for x in range(1, table.ndim) if x != axis))
        if second is None:
            sums[1] = sums[2] * (g.setting.curvature or 1.0)
        found.append(((number, model), sums))
    return found


def best_splits(sums: np.ndarray, setting: Setting) -> tuple[np.ndarray, ...]:
    """(gain, column, range, values of both children, value of the node itself, left child has fewer rows) for each node."""
    left = sums.cumsum(axis=3)
    total = left[..., -1:]
    right = total - left
    ridge = setting.ridge
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge) - total[0] ** 2 / (total[1] + ridge))
    gain[(left[2] < setting.least_rows) | (right[2] < setting.least_rows)] = 0.0
    flat = gain.reshape(len(gain), -1)
    # Sums differ in their last digits with the order of the blocks; of equally good splits the first one counts.
    best = (flat >= flat.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
    node, column, cut = np.arange(len(flat)), best // gain.shape[2], best % gain.shape[2]
    value = lambda side, *at: -setting.rate * side[0][at] / np.maximum(side[1][at] + ridge, LEAST_GAIN)
    return (flat[node, best], column, cut, np.stack([value(left, node, column, cut), value(right, node, column, cut)], axis=1),
            value(total[..., 0], node, np.zeros_like(node)), left[2][node, column, cut] <= right[2][node, column, cut])


def add_trees(block: tuple, done: dict[tuple[int, int], Tree]) -> tuple:
    number, bins, labels, weights, margins = block
    margins = margins.copy()
    for (own, model), tree in done.items():
        if own == number:
            margins[model] += tree.value[tree.leaf_of(bins)]
    return number, bins, labels, weights, margins


def boost(models: dict[tuple[int, int], BoostedModel], gather, finish, seed: int) -> None:
    """Add all trees to ``models``, one level of every model's current tree at a time.

    ``gather`` takes what grows now and returns the best splits; ``finish``
    takes the trees of a round.
    """
    for turn in range(max((m.setting.trees for m in models.values()), default=0)):
        growing = {}
        for key, m in models.items():
            if turn < m.setting.trees:
                draw, width = np.random.default_rng([seed, turn, key[1]]), len(m.features)
                columns = np.sort(draw.permutation(width)[:max(1, round(width * m.setting.column_share))])
                rate = m.setting.rate if turn or m.setting.first_rate is None else m.setting.first_rate
                growing[key] = Growing(replace(m.setting, rate=rate), Tree(), np.zeros(1, np.int64), columns, [len(m.edges[i]) + 1 for i in columns],
                                       int(draw.integers(1 << 31)))
        trees = {key: g.tree for key, g in growing.items()}
        for level in range(max(g.setting.depth for g in growing.values())):
            growing = {key: g for key, g in growing.items() if level < g.setting.depth and len(g.open)}
            if not growing:
                break
            splits = gather(growing)
            for key, g in growing.items():
                if key not in splits:
                    g.open = g.open[:0]
                    continue
                gain, column, cut, values, itself, fewer = splits[key]
                if level == 0:
                    g.tree.value[0] = itself[0]
                chosen = np.flatnonzero(gain > LEAST_GAIN)
                if g.setting.most_leaves is not None:
                    room = g.setting.most_leaves - int((g.tree.feature < 0).sum())
                    chosen = np.sort(chosen[np.argsort(-gain[chosen], kind="stable")][:max(0, room)])
                feature = g.columns[column[chosen]]
                np.add.at(models[key].gains, feature, gain[chosen])
                g.open = g.tree.split(g.open[chosen], feature, cut[chosen], values[chosen])
                g.above, g.counted = chosen, np.stack([fewer[chosen], ~fewer[chosen]], axis=1).ravel()
        for key, tree in trees.items():
            models[key].trees.append(tree)
        finish(trees)


def boost_in_place(block: tuple, key: tuple[int, int], model: BoostedModel, seed: int) -> BoostedModel:
    """Train one model on the only block of its training set."""
    state, before = [block], [None]

    def gather(growing):
        (_, sums), = histograms(state[0], growing)
        before[0] = growing[key].whole(sums, before[0])
        return {key: best_splits(before[0], growing[key].setting)}

    def finish(trees):
        state[0] = add_trees(state[0], trees)
    boost({key: model}, gather, finish, seed)
    return model


def boost_over_blocks(blocks, models: dict[tuple[int, int], BoostedModel], seed: int) -> None:
    """Train models on sets of many blocks; each pass is one Spark job for all of them.

    The functions travel to the workers once.  A pass carries only plain
    values, because thousands of passes follow each other and each would
    otherwise pack and send this module again.  Histograms of up to
    ``COLLECTED_BYTES`` are added up where the passes start, which saves each
    pass a shuffle.
    """
    context = blocks.context
    widest = lambda m: min(2 ** (m.setting.depth - 1), m.setting.most_leaves or 1 << 30) * len(m.features) * max(len(e) + 1 for e in m.edges)
    direct = 24 * blocks.getNumPartitions() * sum(map(widest, models.values())) <= COLLECTED_BYTES
    state, old, before = [blocks], [], []
    code = context.broadcast(cloudpickle.dumps((Setting, Tree, Growing, histograms, best_splits, add_trees)))

    def gather(growing):
        settings = {key: vars(g.setting) for key, g in growing.items()}
        plain = {key: vars(g) | {"setting": vars(g.setting), "tree": vars(g.tree)} for key, g in growing.items()}

        def count(part):
            setting, tree, growth, histograms, *_ = pickle.loads(code.value)
            now = {key: growth(**g | {"setting": setting(**g["setting"]), "tree": tree(**g["tree"])}) for key, g in plain.items()}
            found = {}
            for block in part:
                for key, sums in histograms(block, now):
                    found[key] = found[key] + sums if key in found else sums
            return [(key, sums if direct else now[key].spread(sums)) for key, sums in found.items()]

        def inherit(part):
            setting, tree, growth, *_ = pickle.loads(code.value)
            return [(key, growth(**plain[key]).inherited(sums)) for key, sums in part if key in plain]

        def choose(part):
            setting, _, _, _, best_splits, _ = pickle.loads(code.value)
            return [(key, best_splits(sums, setting(**settings[key]))) for key, sums in part]
        sums = state[0].mapPartitions(count)
        if direct:
            found = {}
            for key, part in sums.collect():
                found[key] = found[key] + part if key in found else part
            level = {key: growing[key].whole(part, before[0].get(key) if before else None) for key, part in found.items()}
            splits = {key: best_splits(part, growing[key].setting) for key, part in level.items()}
        else:
            if before:
                sums = sums.union(before[0].mapPartitions(inherit))
            level = sums.reduceByKey(lambda a, b: a + b, min(len(growing), context.defaultParallelism))
            splits = dict(level.mapPartitions(choose).collect())
        before[:] = [level]
        while old:
            old.pop().unpersist()
        return splits

    def finish(trees):
        before.clear()
        plain = {key: vars(tree) for key, tree in trees.items()}

        def add(part):
            _, tree, *_, add_trees = pickle.loads(code.value)
            done = {key: tree(**values) for key, values in plain.items()}
            return (add_trees(block, done) for block in part)
        old.append(state[0])
        state[0] = state[0].mapPartitions(add).persist(StorageLevel.MEMORY_AND_DISK)
        if len(next(iter(models.values())).trees) % CHECKPOINT_EVERY == 0:
            state[0].checkpoint()
    boost(models, gather, finish, seed)
    for rdd in (*old, state[0]):
        rdd.unpersist()


def train_boosted(sets: list[TrainingSet], seed: int = SEED) -> list[list[BoostedModel]]:
    """Train every setting of every training set; an empty set gives models without splits."""
    if not sets:
        return []
    spark = sets[0].rows.sparkSession
    checkpoint_root(spark)
    context = spark.sparkContext
    models, parts = [], []
    for number, (data, (edges, mean, count)) in enumerate(zip(sets, at_once(feature_edges, sets))):
        chance = min(max(mean, 1e-6), 1 - 1e-6)
        start = {"squared": mean, "logistic": float(np.log(chance / (1 - chance)))}
        own = [BoostedModel(s, data.features, edges, start[s.loss] if s.first_rate is None else 0.0, gains=np.zeros(len(data.features)))
               for s in data.settings]
        models.append(own)
        parts.append(blocks_of(data, edges, number, count, np.array([m.start for m in own])))
    blocks = context.union(parts).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = blocks.map(lambda block: (block[0], len(block[2]))).collect()
    count = Counter(number for number, _ in sizes)
    alone = {number for number, rows in sizes if count[number] == 1 and rows <= ALONE_ROWS}
    all_models = {(number, i): m for number, own in enumerate(models) for i, m in enumerate(own)}
    single = {key: m for key, m in all_models.items() if key[0] in alone}
    if single:
        # The longest models start first, each in a task of its own.
        order = sorted(single, key=lambda key: -single[key].setting.trees * single[key].setting.depth)
        place = {key: i for i, key in enumerate(order)}
        copies = blocks.flatMap(lambda block: [(place[key], (key, block)) for key in order if key[0] == block[0]])
        trained = copies.partitionBy(len(order), lambda i: i).map(
            lambda x: (x[1][0], boost_in_place(x[1][1], x[1][0], single[x[1][0]], seed)))
        for (number, i), m in trained.collect():
            models[number][i] = m
    spread = {key: m for key, m in all_models.items() if count[key[0]] and key[0] not in alone}
    if spread:
        boost_over_blocks(blocks.filter(lambda block: block[0] not in alone), spread, seed)
    blocks.unpersist()
    return models


def predict_boosted(rows: DataFrame, models: list[BoostedModel], keep: list[str], name: str = "margins") -> DataFrame:
    """The ``keep`` columns of ``rows`` and an array with each model's margin; all models share features and edges."""
    schema = rows.select(*keep, F.array().cast("array<double>").alias(name)).schema
    features, edges = models[0].features, models[0].edges

    def run(batches):
        for batch in batches:
            bins = bin_values(batch, features, edges)
            margins = np.stack([m.margins(bins) for m in models], axis=1)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(models))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.ListArray.from_arrays(offsets, pa.array(margins.ravel()))],
                                             names=schema.names)
    return rows.select(*dict.fromkeys([*keep, *features])).mapInArrow(run, schema)


def losses_by_stage(rows: DataFrame, label: str, models: list[BoostedModel]) -> list[list[float]]:
    """Each model's mean loss on ``rows`` after every tree: squared error, or log loss."""
    features, edges = models[0].features, models[0].edges

    def run(batches):
        for batch in batches:
            bins, labels = bin_values(batch, features, edges), values_of(batch, label)
            for number, m in enumerate(models):
                each = [((labels - x) ** 2).sum() if m.setting.loss == "squared" else (np.logaddexp(0, x) - labels * x).sum()
                        for x in m.stages(bins)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(each), number)), pa.array(np.arange(len(each))), pa.array(each, pa.float64()),
                     pa.array(np.full(len(each), len(labels)))], names=["model", "stage", "loss", "n"])
    found = (rows.select(label, *features).mapInArrow(run, "model bigint, stage bigint, loss double, n bigint")
             .groupBy("model", "stage").agg((F.sum("loss") / F.sum("n")).alias("loss")).orderBy("model", "stage").collect())
    out = [[] for _ in models]
    for r in found:
        out[r["model"]].append(r["loss"])
    return out
