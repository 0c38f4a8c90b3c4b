"""Mean Euclidean silhouette without comparing every pair of households.

The silhouette needs the mean distance from each household to each cluster.
Households are first divided into at most ``cells`` small cells.  For a
household and a cell, the mean and the variance of the squared distances to
the cell's members follow exactly from sums over those members (powers of
their features up to the fourth), so one matrix product gives both for all
cells.  The mean distance is taken from a gamma distribution with that mean
and variance, which is exact for a cell of one household.

Every household counts, and the work grows with households x cells.  Up to
``cells`` distinct households, the result is exact; beyond, its error depends
on how the features spread over the cells and not on the number of households.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 2048
_CUTS = 3  # features that divide a cell at once
_BLOCK = 1024  # households compared with all cells at once


def _cell_of(x: np.ndarray, splits: list[tuple]) -> np.ndarray:
    """Cell of each row: every level moves rows above some cuts of a divided cell to one of its new cells."""
    cell = np.zeros(len(x), dtype=np.int64)
    for dims, cuts, new in splits:
        above = np.take_along_axis(x, dims[cell], axis=1) > cuts[cell]
        part = above @ (1 << np.arange(dims.shape[1]))
        cell = np.where((new[cell] >= 0) & (part > 0), new[cell] + part - 1, cell)
    return cell


def _split_cells(points: DataFrame, dims: int, cells: int) -> list[tuple]:
    """Divide the cells with the largest spread at the means of their widest features until ``cells`` exist.

    One scan per level; the driver sees one row per cell.
    """
    width = min(_CUTS, dims)
    names = [f"{kind}{i}" for kind in ("sum", "sq", "min", "max") for i in range(dims)]
    merge = {"sum": F.sum, "sq": F.sum, "min": F.min, "max": F.max}
    splits: list[tuple] = []
    count = 1  # cell numbers given out; some cells stay empty
    while True:

        def measure(batches, splits=splits, count=count):
            n = np.zeros(count)
            total, square = np.zeros((2, count, dims))
            low, high = np.full((count, dims), np.inf), np.full((count, dims), -np.inf)
            for pdf in batches:
                x = pdf.iloc[:, :dims].to_numpy()
                cell = _cell_of(x, splits)
                np.add.at(n, cell, 1)
                np.add.at(total, cell, x)
                np.add.at(square, cell, x * x)
                np.minimum.at(low, cell, x)
                np.maximum.at(high, cell, x)
            table = pd.DataFrame(np.column_stack((total, square, low, high)), columns=names)
            table.insert(0, "n", n)
            table.insert(0, "cell", np.arange(count))
            yield table[n > 0]

        schema = "cell long, n double, " + ", ".join(f"{c} double" for c in names)
        table = (points.mapInPandas(measure, schema).groupBy("cell")
                 .agg(F.sum("n").alias("n"), *[merge[c.rstrip("0123456789")](c).alias(c) for c in names])
                 .toPandas().set_index("cell").reindex(range(count), fill_value=0.0))
        total, square, low, high = np.split(table[names].to_numpy(), 4, axis=1)
        n = table["n"].to_numpy()
        mean = total / np.maximum(n, 1)[:, None]
        spread = np.where(high > low, np.maximum(square - total * mean, np.finfo(float).tiny), 0.0)
        largest = np.argsort(-spread.sum(axis=1), kind="stable")
        largest = largest[spread.sum(axis=1)[largest] > 0]
        added = np.cumsum(np.minimum(2 ** width, n[largest]) - 1)
        chosen = largest[added <= cells - (n > 0).sum()]
        if len(chosen) == 0:
            break
        widest = np.argsort(-spread, axis=1, kind="stable")[:, :width]
        # Rounding must not push a cut to the maximum, which would leave all rows on one side.
        cuts = np.take_along_axis(np.clip(mean, low, np.nextafter(high, -np.inf)), widest, axis=1)
        new = np.full(count, -1)
        new[chosen] = count + (2 ** width - 1) * np.arange(len(chosen))
        splits = [*splits, (widest, cuts, new)]
        count += (2 ** width - 1) * len(chosen)
    return splits


def _powers(x: np.ndarray) -> np.ndarray:
    """Per row: 1, features, their pairwise products, squared norm r, r x features, r x r."""
    i, j = np.triu_indices(x.shape[1])
    r = (x * x).sum(axis=1)[:, None]
    return np.column_stack((np.ones(len(x)), x, x[:, i] * x[:, j], r, r * x, r * r))


class _Members:
    """Summed powers of the members of each (cell, cluster) group of one labeling."""

    def __init__(self, table: pd.DataFrame, dims: int):
        sums = table.filter(regex=r"^p\d+$").to_numpy()
        self.n = sums[:, 0]
        self.clusters, self.cluster = np.unique(table["cluster"].to_numpy(), return_inverse=True)
        self.member = (self.cluster[:, None] == np.arange(len(self.clusters))).astype(float)
        self.size = self.n @ self.member
        self.group = {key: g for g, key in enumerate(zip(table["cell"], table["cluster"]))}
        i, j = np.triu_indices(dims)
        pairs = dims + 1 + len(i)
        mean = (sums / self.n[:, None]).T
        self.x, self.r, self.rr = mean[1:dims + 1], mean[pairs], mean[-1]
        self.rx = mean[pairs + 1:-1]
        self.xx = mean[dims + 1:pairs] * np.where(i == j, 4.0, 8.0)[:, None]

    def silhouettes(self, x: np.ndarray, cell: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Silhouette of each row; 0 for the only member of a cluster or with a single cluster."""
        if len(self.clusters) < 2:
            return np.zeros(len(x))
        dims, row = x.shape[1], np.arange(len(x))
        own = np.array([self.group[key] for key in zip(cell, label)], dtype=np.int64)
        powers = _powers(x)
        r = (x * x).sum(axis=1)[:, None]
        # Means of q and q * q over each group, for q = |x - y|^2 = r(x) - 2 x.y + r(y).
        xy = x @ self.x
        q = np.maximum(r - 2 * xy + self.r, 0.0)
        qq = (r * r + powers[:, dims + 1:dims + 1 + len(self.xx)] @ self.xx + self.rr
              - 4 * r * xy + 2 * r * self.r - 4 * x @ self.rx)
        # A household is no neighbor of itself: its own zero distance leaves the means.
        others = np.repeat(self.n[None, :], len(x), axis=0)
        others[row, own] -= 1
        scale = self.n[own] / np.maximum(others[row, own], 1)
        q[row, own] *= scale
        qq[row, own] *= scale
        variation = np.clip(qq / np.maximum(q * q, np.finfo(float).tiny) - 1, 0.0, np.maximum(others - 1, 0))
        distance = (others * np.sqrt(q) / np.sqrt(1 + variation / 4)) @ self.member
        mine = self.cluster[own]
        size = self.size[mine]
        a = distance[row, mine] / np.maximum(size - 1, 1)
        away = distance / self.size
        away[row, mine] = np.inf
        b = away.min(axis=1)
        larger = np.maximum(a, b)
        return np.where((size > 1) & (larger > 0), (b - a) / np.where(larger > 0, larger, 1.0), 0.0)


def silhouettes(scaled: DataFrame, labels: DataFrame, label_cols: list[str], cells: int = CELLS) -> DataFrame:
    """Mean Euclidean silhouette of several labelings of the same households at once.

    ``labels`` has ``household_key`` and one integer column per labeling.
    Returns one row per labeling: ``labeling`` (the column name) and
    ``silhouette``; no households give no rows.
    """
    spark = scaled.sparkSession
    schema = "labeling string, silhouette double"
    first = scaled.select(F.size("features")).first()
    if first is None:
        return spark.createDataFrame([], schema)
    dims = first[0]
    points = (scaled.join(labels.select("household_key", *label_cols), on="household_key")
              .select(*[F.col("features")[i].alias(f"f{i}") for i in range(dims)], *label_cols)
              .persist(StorageLevel.MEMORY_AND_DISK))
    splits = _split_cells(points, dims, cells)
    powers = [f"p{i}" for i in range(_powers(np.zeros((1, dims))).shape[1])]

    def add_up(batches):
        sums = None
        for pdf in batches:
            x = pdf.iloc[:, :dims].to_numpy()
            rows = pd.DataFrame(_powers(x), columns=powers)
            cell = _cell_of(x, splits)
            parts = [rows.groupby([np.full(len(x), i), cell, pdf[c].to_numpy()]).sum() for i, c in enumerate(label_cols)]
            sums = pd.concat([*parts, *([] if sums is None else [sums])]).groupby(level=[0, 1, 2]).sum()
        if sums is not None:
            yield sums.rename_axis(["labeling", "cell", "cluster"]).reset_index()

    # At most cells x clusters rows per labeling reach the driver, whatever the number of households.
    table = (points.mapInPandas(add_up, "labeling int, cell long, cluster int, " + ", ".join(f"{p} double" for p in powers))
             .groupBy("labeling", "cell", "cluster").agg(*[F.sum(p).alias(p) for p in powers]).toPandas())
    members = {i: _Members(part, dims) for i, part in table.groupby("labeling")}

    def score(batches):
        total, n = np.zeros(len(label_cols)), 0
        for pdf in batches:
            for start in range(0, len(pdf), _BLOCK):
                block = pdf.iloc[start:start + _BLOCK]
                x = block.iloc[:, :dims].to_numpy()
                cell = _cell_of(x, splits)
                total += [members[i].silhouettes(x, cell, block[c].to_numpy()).sum() for i, c in enumerate(label_cols)]
                n += len(block)
        if n:
            yield pd.DataFrame({"labeling": label_cols, "total": total, "n": n})

    means = (points.mapInPandas(score, "labeling string, total double, n long")
             .groupBy("labeling").agg((F.sum("total") / F.sum("n")).alias("silhouette")).collect())
    points.unpersist()
    return spark.createDataFrame(means, schema)
