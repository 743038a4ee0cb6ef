"""Feature importances of a random forest of any number of rows.

Every value is replaced by the number of its bin, one byte, and the rows are
stored once in that form. All trees grow together, level by level: tasks add up
the labels per node, feature and bin of their rows, one tree after another, and
the sums of a tree meet in one task that picks the splits. What a row weighs in
a tree follows from a hash of its key, and its node from the splits so far, so
nothing is kept or rewritten per row and tree.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
#: Most rows whose bins, labels and hashes a task holds at once, about 130 MB.
ROWS_PER_TASK = 4_000_000
#: Rows handled at once, so that their bins stay in the processor's cache.
CHUNK_ROWS = 50_000
#: The inverse of the Poisson distribution with mean 1, in 65536 steps.
POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]), np.arange(65536) / 65536, side="right").astype(float)


def bin_edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Up to 31 edges per feature. Where one value fills several quantiles, such as no rain, the others share the edges left."""
    def quantiles(parts: dict[str, tuple[int, float | None]]) -> list[np.ndarray]:
        found = rows.agg(*[F.percentile_approx(F.when(F.lit(value is None) | (F.col(f) != value), F.col(f)),
                                               [i / (n + 1) for i in range(1, n + 1)], 10_000).alias(f)
                           for f, (n, value) in parts.items()]).first()
        return [np.array(q or [], float) for q in found]

    first, wanted = quantiles({f: (BINS - 1, None) for f in features}), {}
    for f, q in zip(features, first):
        values, times = np.unique(q, return_counts=True)
        if len(values) < BINS - 1 and len(values):
            wanted[f] = BINS - 1 - len(values), float(values[times.argmax()])
    rest = dict(zip(wanted, quantiles(wanted))) if wanted else {}
    return [np.unique(np.append(q, rest.get(f, []))) for f, q in zip(features, first)]


def tree_bits(hashes: np.ndarray, tree: int) -> np.ndarray:
    """16 random bits for each row and tree, from the row's hash."""
    mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (tree + 1) % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(48)).view(np.int64)


def bag_weights(hashes: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree: Poisson with mean 1."""
    return POISSON.take(tree_bits(hashes, tree))


def leaf_of(flat: np.ndarray, first: np.ndarray, splits: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The node that each row reaches by a tree's ``splits``; its bins stand in ``flat`` from ``first`` on."""
    node = np.zeros(len(first), np.int64)
    for feature, cut in splits:
        right = flat.take(first + feature.take(node)) > cut.take(node)
        node += node
        node += right
    return node


def node_features(seed: int, tree: int, level: int, count: int, size: int) -> np.ndarray:
    """The features that each node of a level may split on, drawn without repeats."""
    return np.argsort(np.random.default_rng([seed, tree, level]).random((2 ** level, count)), axis=1)[:, :size]


def node_sums(x: np.ndarray, y: np.ndarray, hashes: np.ndarray, tree: int, splits: list[tuple[np.ndarray, np.ndarray]],
              allowed: np.ndarray) -> np.ndarray:
    """Weights and weighted labels of the rows per node, allowed feature and bin."""
    nodes, size = allowed.shape
    out = np.zeros((2, nodes * size * BINS))
    for start in range(0, len(y), CHUNK_ROWS):
        w = bag_weights(hashes[start:start + CHUNK_ROWS], tree)
        drawn = np.flatnonzero(w)
        w, part = w[drawn], x[start:start + CHUNK_ROWS]
        flat, first = part.ravel(), drawn * part.shape[1]
        wy = w * y[start:start + CHUNK_ROWS][drawn]
        node = leaf_of(flat, first, splits)
        for i in range(size):
            cell = flat.take(first + allowed[:, i].take(node)) + (node * size + i) * BINS
            out[0] += np.bincount(cell, w, out.shape[1])
            out[1] += np.bincount(cell, wy, out.shape[1])
    return out


def pick_splits(sums: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, last bin on the left and drop of squared error of every node's best split; the drop is 0 where none helps."""
    nodes, size = allowed.shape
    n, total = np.cumsum(sums.reshape(2, nodes, size, BINS), axis=3)
    n_all, all_ = n[..., -1:], total[..., -1:]
    whole = all_ ** 2 / np.maximum(n_all, 1)
    gain = total ** 2 / np.maximum(n, 1) + (all_ - total) ** 2 / np.maximum(n_all - n, 1) - whole
    gain = np.where((n > 0) & (n < n_all) & (gain > 1e-9 * whole), gain, 0.0).reshape(nodes, -1)
    best = gain.argmax(axis=1)
    return allowed[np.arange(nodes), best // BINS], best % BINS, gain[np.arange(nodes), best]


def forest_importances(rows: DataFrame, features: list[str], label: str, key: list[str], trees: int = 100, depth: int = 10,
                       seed: int = 42) -> np.ndarray:
    """The share of each feature in what a random forest's splits take off the squared error, averaged over trees.

    Each tree learns from its own bootstrap of all rows, and each node splits on
    the best of a third of the features. Features and label must not be null.
    The result depends on rows, keys and seed, not on how rows are partitioned.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    count, size = len(features), math.ceil(len(features) / 3)
    edges = bin_edges(rows, features)
    n, mean = rows.agg(F.count("*"), F.avg(label)).first()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = np.column_stack([np.searchsorted(e, pdf[f].to_numpy(float)) for e, f in zip(edges, features)])
            yield pd.DataFrame({"x": [x.astype(np.uint8).tobytes()], "y": [(pdf["_y"].to_numpy(float) - mean).tobytes()],
                                "h": [pdf["_h"].to_numpy(np.int64).tobytes()]})

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_TASK))
    packed = rows.select(*features, F.col(label).cast("double").alias("_y"), F.xxhash64(*key).alias("_h")).mapInPandas(
        pack, "x binary, y binary, h binary").repartition(tasks).checkpoint()
    splits, gains = [[] for _ in range(trees)], np.zeros((trees, count))
    for level in range(depth):
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = list(batches)
            if not sum(map(len, parts)):
                return
            x, y, h = (np.frombuffer(b"".join(v for p in parts for v in p[c]), kind)
                       for c, kind in (("x", np.uint8), ("y", float), ("h", np.uint64)))
            for tree in range(trees):
                allowed = node_features(seed, tree, level, count, size)
                sums = node_sums(x.reshape(-1, count), y, h, tree, splits[tree], allowed)
                yield pd.DataFrame({"tree": [tree], "sums": [sums.tobytes()]})

        def choose(pdf: pd.DataFrame) -> pd.DataFrame:
            tree = int(pdf["tree"].iloc[0])
            sums = sum(np.frombuffer(v) for v in pdf["sums"])
            feature, cut, gain = pick_splits(sums, node_features(seed, tree, level, count, size))
            return pd.DataFrame({"tree": [tree], "feature": [feature.tolist()], "cut": [cut.tolist()], "gain": [gain.tolist()]})

        found = packed.mapInPandas(add_up, "tree int, sums binary").groupBy("tree").applyInPandas(
            choose, "tree int, feature array<long>, cut array<long>, gain array<double>")
        for tree, feature, cut, gain in found.collect():  # one number per node
            splits[tree].append((np.array(feature), np.where(np.array(gain) > 0, cut, BINS)))
            gains[tree] += np.bincount(feature, gain, count)
    shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    return shares.sum(axis=0) / max(shares.sum(), 1e-300)
