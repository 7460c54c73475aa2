"""Tree ensembles read from a saved MLlib model, evaluated per row in batches.

The saved GBT model stores every node (children, split, prediction and
impurity statistics, whose first entry is the weighted cover).  Its size is
bounded by rounds x 2^(depth+1) nodes, checked before it is shipped to the
executors.  Rows are then processed with ``mapInPandas``: NumPy walks all
rows of a batch through a tree at once.

Shapley values follow the path-dependent tree algorithm (Lundberg et al.,
2020): a feature outside the coalition follows both branches weighted by
training cover.  For one leaf the game is a product over the distinct
features on its path, so each feature's value is a weighted sum over subsets
that a small polynomial recursion evaluates for all rows at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_NODES = 5_000_000


@dataclass
class Tree:
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    @property
    def depth(self) -> int:
        depth = np.zeros(len(self.left), dtype=np.int64)
        best = 0
        for node in range(len(self.left)):
            if self.left[node] >= 0:
                depth[self.left[node]] = depth[node] + 1
                depth[self.right[node]] = depth[node] + 1
                best = max(best, depth[node] + 1)
        return best

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Leaf index of every row of ``x``."""
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(self.depth):
            inner = self.left[node] >= 0
            if not inner.any():
                break
            f = np.where(inner, self.feature[node], 0)
            go_left = x[np.arange(x.shape[0]), f] <= self.threshold[node]
            node = np.where(inner, np.where(go_left, self.left[node], self.right[node]), node)
        return node

    def paths(self) -> list[tuple[float, dict[int, list]]]:
        """Per leaf: its value and, per distinct feature on its path, the zero fraction and conditions."""
        out = []
        stack = [(0, {})]
        while stack:
            node, path = stack.pop()
            if self.left[node] < 0:
                out.append((float(self.value[node]), path))
                continue
            f, thr, c = int(self.feature[node]), float(self.threshold[node]), float(self.cover[node])
            for child, is_left in ((self.left[node], True), (self.right[node], False)):
                z = float(self.cover[child]) / c if c > 0 else 0.0
                p = {k: [v[0], list(v[1])] for k, v in path.items()}
                entry = p.setdefault(f, [1.0, []])
                entry[0] *= z
                entry[1].append((thr, is_left))
                stack.append((child, p))
        return out


def read_trees(spark: SparkSession, gbt_path: str, weights: list[float]) -> list[Tree]:
    """Nodes of a saved GBT model as arrays, after checking their count."""
    data = spark.read.parquet(f"{gbt_path}/data")
    n_nodes = data.count()
    if n_nodes > MAX_NODES:
        raise ValueError(f"model has {n_nodes} nodes; too large to ship to executors")
    rows = data.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
                       "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                       "nodeData.split.leftCategoriesOrThreshold").toPandas()
    trees = []
    for tid in sorted(rows["treeID"].unique()):
        t = rows[rows["treeID"] == tid].sort_values("id")
        n = int(t["id"].max()) + 1
        feature = np.full(n, -1, dtype=np.int64)
        threshold = np.zeros(n)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        value = np.zeros(n)
        cover = np.zeros(n)
        for r in t.itertuples(index=False):
            i = int(r.id)
            value[i] = r.prediction
            cover[i] = r.impurityStats[0]
            if r.leftChild >= 0:
                left[i], right[i] = int(r.leftChild), int(r.rightChild)
                feature[i] = int(r.featureIndex)
                threshold[i] = float(r.leftCategoriesOrThreshold[0])
        trees.append(Tree(feature, threshold, left, right, value, cover, float(weights[int(tid)])))
    return trees


def expected_log_odds(trees: list[Tree]) -> float:
    """Cover-weighted mean log-odds of the ensemble (twice the GBT margin)."""
    total = 0.0
    for t in trees:
        leaves = t.left < 0
        total += 2.0 * t.weight * float(np.sum(t.value[leaves] * t.cover[leaves]) / t.cover[0])
    return total


def round_log_odds(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Log-odds of every row after each round: shape (rows, rounds)."""
    out = np.zeros((x.shape[0], len(trees)))
    acc = np.zeros(x.shape[0])
    for i, t in enumerate(trees):
        acc = acc + 2.0 * t.weight * t.value[t.leaves(x)]
        out[:, i] = acc
    return out


def _subset_weights(m: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(m - 1 - s) / math.factorial(m) for s in range(m)])


def shap_values(trees: list[Tree], x: np.ndarray, n_features: int,
                compiled: list | None = None) -> np.ndarray:
    """Path-dependent Shapley values in log-odds: shape (rows, features)."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    for t, leaves in zip(trees, compiled or [t.paths() for t in trees]):
        scale = 2.0 * t.weight
        for value, path in leaves:
            feats = list(path.keys())
            m = len(feats)
            if m == 0:
                continue
            z = np.array([path[f][0] for f in feats])
            o = np.ones((m, n))
            for j, f in enumerate(feats):
                for thr, is_left in path[f][1]:
                    o[j] *= (x[:, f] <= thr) if is_left else (x[:, f] > thr)
            w = _subset_weights(m)
            for i in range(m):
                coef = [np.ones(n)]
                for j in range(m):
                    if j == i:
                        continue
                    nxt = [c * z[j] for c in coef] + [np.zeros(n)]
                    for s in range(len(coef)):
                        nxt[s + 1] = nxt[s + 1] + coef[s] * o[j]
                    coef = nxt
                total = sum(w[s] * coef[s] for s in range(len(coef)))
                phi[:, feats[i]] += scale * value * (o[i] - z[i]) * total
    return phi


def explain(df: DataFrame, trees: list[Tree], feature_cols: list[str], keep: list[str]) -> DataFrame:
    """Rows of ``keep`` columns with shap (array per feature, log-odds), log_odds and expected_value."""
    base = expected_log_odds(trees)
    n_features = len(feature_cols)
    shipped = df.sparkSession.sparkContext.broadcast((trees, [t.paths() for t in trees]))
    schema = df.select(*keep).schema.simpleString()[len("struct<"):-1]
    schema += ", shap array<double>, log_odds double, expected_value double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, compiled = shipped.value
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=float)
            phi = shap_values(model, x, n_features, compiled)
            out = pdf[keep].copy()
            out["shap"] = list(phi)
            out["log_odds"] = round_log_odds(model, x)[:, -1] if model else 0.0
            out["expected_value"] = base
            yield out

    return df.select(*keep, *[c for c in feature_cols if c not in keep]).mapInPandas(run, schema)


def round_aucs(df: DataFrame, trees: list[Tree], feature_cols: list[str], label: str,
               rows_per_band: int = 100_000) -> DataFrame:
    """Ranking AUC of the probability after every round (ties count one half); NULL where rows are of one class.

    Each Arrow batch returns a round's sorted probabilities packed by band, so
    no table has a row per input row and round.  Bands are cut at quantiles of
    a sample, which decide only how evenly the counting is dealt out.
    """
    shipped, n = df.sparkSession.sparkContext.broadcast(trees), df.count()
    cuts = np.zeros((0, len(trees)))
    if n > rows_per_band:
        x = df.select(*feature_cols).sample(min(1.0, 10_000 / n), seed=0).toPandas().to_numpy(dtype=float)
        if len(x):
            bands = -(-n // rows_per_band)
            cuts = np.quantile(1.0 / (1.0 + np.exp(-round_log_odds(trees, x))), np.arange(1, bands) / bands, axis=0)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            p = 1.0 / (1.0 + np.exp(-round_log_odds(shipped.value, pdf[feature_cols].to_numpy(dtype=float))))
            positive = (pdf[label] == 1).to_numpy()
            both = [np.sort(p[side], axis=0) for side in (positive, ~positive)]
            yield pd.DataFrame([(r + 1, band, above.tobytes(), below.tobytes()) for r in range(p.shape[1])
                                for band, (above, below) in enumerate(zip(*[
                                    np.split(side[:, r], np.searchsorted(side[:, r], cuts[:, r])) for side in both]))],
                               columns=["round", "band", "positives", "negatives"])

    def count(band: pd.DataFrame) -> pd.DataFrame:
        positives, negatives = (np.frombuffer(b"".join(band[c])) for c in ("positives", "negatives"))
        negatives = np.sort(negatives)
        below = sum(int(np.searchsorted(negatives, positives, side).sum()) for side in ("left", "right")) / 2
        return pd.DataFrame({"round": band["round"].iloc[:1], "band": band["band"].iloc[:1], "ordered": [below],
                             "p": [len(positives)], "q": [len(negatives)]})

    counts = (df.select(label, *feature_cols).mapInPandas(pack, "round int, band int, positives binary, negatives binary")
              .groupBy("round", "band").applyInPandas(count, "round int, band int, ordered double, p bigint, q bigint"))
    lower = Window.partitionBy("round").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.sum("p").cast("double") * F.sum("q")
    return (counts.withColumn("ordered", F.col("ordered") + F.col("p") * F.coalesce(F.sum("q").over(lower), F.lit(0)))
            .groupBy("round").agg(F.when(pairs > 0, F.sum("ordered") / pairs).alias("auc")))


def round_losses(df: DataFrame, trees: list[Tree], feature_cols: list[str], group: str, label: str,
                 weight: str, eps: float = 1e-15) -> DataFrame:
    """Weighted log-loss sums per group and round, reduced inside each batch.

    Each Arrow batch returns one row per (group, round) with its loss and
    weight sums, so no row-by-round table is ever materialised.
    """
    schema = f"{group} string, round int, loss_sum double, weight_sum double"
    shipped = df.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shipped.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feature_cols].to_numpy(dtype=float)
            p = 1.0 / (1.0 + np.exp(-round_log_odds(model, x)))
            p = np.clip(p, eps, 1 - eps)
            y = pdf[label].to_numpy(dtype=float)[:, None]
            w = pdf[weight].to_numpy(dtype=float)[:, None]
            loss = -(y * np.log(p) + (1 - y) * np.log(1 - p)) * w
            frames = []
            for g in pdf[group].unique():
                mask = (pdf[group] == g).to_numpy()
                frames.append(pd.DataFrame({group: g, "round": np.arange(1, p.shape[1] + 1, dtype=np.int32),
                                            "loss_sum": loss[mask].sum(axis=0),
                                            "weight_sum": np.repeat(w[mask].sum(), p.shape[1])}))
            yield pd.concat(frames, ignore_index=True)

    return df.select(group, label, weight, *feature_cols).mapInPandas(run, schema)
