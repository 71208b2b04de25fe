"""The nearest others of every place, searched tile by tile.

A plane of places is cut into tiles that hold about as many places each, small
ones where places lie densely. Every tile is searched by itself. Where a place
could have nearer neighbours across its tile's border, only the tiles that its
circle reaches are searched as well. A sample of the places says where to cut;
it decides how evenly the work is dealt out, never what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcluster.plans.common import written

#: Places in a tile, about, and how many of them the sample holds.
TILE = 20_000
_SAMPLED = 50
#: Places that are searched for together.
_LEAF = 64


class Tiles(NamedTuple):
    """Cuts of the plane in halves of halves: node ``i`` splits into ``2i + 1`` (up to the cut) and ``2i + 2``."""

    levels: int
    axes: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def through(sample: np.ndarray, levels: int) -> "Tiles":
        """Cut so that the places of the sample ``(n, 2)`` are dealt out evenly."""
        axes, cuts = np.zeros((1 << levels) - 1, np.int64), np.zeros((1 << levels) - 1)
        parts = [sample]
        for node in range(len(cuts)):
            part = parts[node]
            if len(part):
                spread = np.diff(np.quantile(part, [0.1, 0.9], axis=0), axis=0)[0]
                axes[node] = int(spread[1] > spread[0])
                values = part[:, axes[node]]
                cuts[node] = np.quantile(values, 0.5, method="lower")
                if cuts[node] == values.max() > values.min():
                    cuts[node] = values[values < cuts[node]].max()
            upper = part[:, axes[node]] > cuts[node]
            parts += [part[~upper], part[upper]]
        return Tiles(levels, axes, cuts)

    def holding(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The tile of each place."""
        node = np.zeros(len(x), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (np.where(self.axes[node] == 0, x, y) > self.cuts[node])
        return node - len(self.cuts)

    def reached(self, x: np.ndarray, y: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place's position and a tile that its circle reaches."""
        at, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        for _ in range(self.levels):
            beyond = np.where(self.axes[node] == 0, x[at], y[at]) - self.cuts[node]
            low, high = beyond <= reach[at], beyond > -reach[at]
            at, node = np.concatenate([at[low], at[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        return at, node - len(self.cuts)


def _leaves(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """The positions of places, ordered so that each ``size`` in a row lie close together."""
    column = size * max(round((len(x) / size) ** 0.5), 1)
    columns = np.empty(len(x), np.int64)
    columns[np.argsort(x)] = np.arange(len(x)) // column
    return np.lexsort((y, columns))


def _widened(reach: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A little more than the distance, so that rounding loses no place at exactly that distance."""
    return reach * (1 + 1e-12) + (np.abs(x) + np.abs(y)) * 1e-15 + 1e-150


def nearest_in(x: np.ndarray, y: np.ndarray, k: int, qx: np.ndarray, qy: np.ndarray, reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` places nearest to each place asked for, the first ones on ties.

    Without ``reach`` the places asked for are the places themselves, and each
    one's others are found. With it, places further away than that may be left
    out. Returns the position asked for, that of the neighbour and the distance,
    by position and distance.
    """
    size = max(_LEAF, 2 * k)
    order = _leaves(x, y, size)
    starts = np.arange(0, len(x), size)
    sides = [f.reduceat(c[order], starts) for c in (x, y) for f in (np.minimum, np.maximum)]
    asked = order if reach is None else _leaves(qx, qy, size)
    found = []
    for start in range(0, len(asked), size):
        leaf = asked[start : start + size]
        ax, ay = qx[leaf, None], qy[leaf, None]
        if reach is not None:
            far = reach[leaf]
        elif len(leaf) > k:
            dx, dy = ax - ax.T, ay - ay.T
            far = np.partition(np.sqrt(dx * dx + dy * dy), k, axis=1)[:, k]
        else:
            far = np.full(len(leaf), np.inf)
        far = _widened(far, ax[:, 0], ay[:, 0])
        # Places with far-off neighbours are searched for by themselves, so that the others need few candidates.
        wide = far > 10 * np.median(far)
        for rows in [np.flatnonzero(~wide), *np.flatnonzero(wide)[:, None]]:
            if not len(rows):
                continue
            left, right = (ax[rows, 0] - far[rows]).min(), (ax[rows, 0] + far[rows]).max()
            low, high = (ay[rows, 0] - far[rows]).min(), (ay[rows, 0] + far[rows]).max()
            hit = np.flatnonzero((sides[1] >= left) & (sides[0] <= right) & (sides[3] >= low) & (sides[2] <= high))
            near = (hit[:, None] * size + np.arange(size)).ravel()
            near = order[near[near < len(x)]]
            cx, cy = x[near], y[near]
            near = np.sort(near[(cx >= left) & (cx <= right) & (cy >= low) & (cy <= high)])
            dx, dy = ax[rows] - x[near], ay[rows] - y[near]
            distance = np.sqrt(dx * dx + dy * dy)
            most = min(k, len(near) - (reach is None))
            if most < 1:
                continue
            if reach is None:
                distance[np.arange(len(rows)), np.searchsorted(near, leaf[rows])] = np.nan
            last = np.partition(distance, most - 1, axis=1)[:, most - 1, None]
            row, column = np.nonzero(distance <= last)
            apart = distance[row, column]
            sort = np.lexsort((apart, row))
            row, column, apart = row[sort], column[sort], apart[sort]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((leaf[rows[row[first]]], near[column[first]], apart[first]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    at, near, apart = map(np.concatenate, zip(*found))
    sort = np.argsort(at, kind="stable")
    return at[sort], near[sort], apart[sort]


def with_neighbours(
    places: DataFrame,
    id_col: str,
    k: int,
    answer: Callable[[pa.Table, pa.ListArray], pa.Array] = lambda _, near: near,
    answer_type: str | None = None,
    columns: tuple[str, ...] = (),
    tile: int = TILE,
) -> DataFrame:
    """What the ``k`` nearest others of each place say about it: ``(id_col, *columns, answer)``.

    ``places`` has a unique ``id_col``, ``x``, ``y`` and ``columns``. For each
    place, the others are an array of ``(distance, neighbor_id, *columns)``, the
    nearest first and equal distances by id. ``answer`` is given some places and
    these arrays, and makes a value of ``answer_type`` for each; without it the
    arrays are the answer. Places with a null answer are left out.

    Of places at the very same point only the first ``k + 1`` search; all later
    ones have the first ``k`` as their neighbours.
    """
    same = Window.partitionBy("x", "y").orderBy(id_col)
    placed = places.where(F.col(id_col).isNotNull()).select(id_col, "x", "y", *columns, F.row_number().over(same).alias("nth"))
    placed = written(placed, "places")
    first = placed.where(F.col("nth") <= k + 1).drop("nth")

    n = first.count()
    levels = max(n // tile, 1).bit_length() - 1
    sample = first.select("x", "y").sample(min(_SAMPLED * (1 << levels) / max(n, 1), 1.0), 42).toPandas() if levels else None
    tiles = Tiles.through(np.empty((0, 2)) if sample is None else sample.to_numpy(np.float64), levels)

    kinds = {c: first.schema[c].dataType.simpleString() for c in (id_col, *columns)}
    own = ", ".join(f"`{c}` {kind}" for c, kind in kinds.items())
    entry = "".join(f", `{c}`: {kinds[c]}" for c in columns)
    near_type = f"array<struct<distance: double, neighbor_id: {kinds[id_col]}{entry}>>"
    answer_type = answer_type or near_type

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = tiles.holding(batch["x"].to_numpy(), batch["y"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers.astype(np.int32))], [*batch.schema.names, "tile"])

    def lists(table: pa.Table, n: int, at: np.ndarray, near: np.ndarray, apart: np.ndarray) -> pa.ListArray:
        ends = np.searchsorted(at, np.arange(n + 1)).astype(np.int32)
        named = {"neighbor_id": id_col, **{c: c for c in columns}}
        values = [pa.array(apart), *(table[c].combine_chunks().take(pa.array(near)) for c in named.values())]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(values, ["distance", *named]))

    def search(table: pa.Table) -> pa.Table:
        """The answers of a tile's places, and the neighbours so far of those that other tiles may hold nearer ones of."""
        table = table.sort_by(id_col)
        x, y = table["x"].to_numpy(), table["y"].to_numpy()
        at, near, apart = nearest_in(x, y, k, x, y)
        reach = np.full(len(x), np.inf)
        last = np.flatnonzero(np.diff(at, append=-1))
        full = last[np.bincount(at, minlength=len(x))[at[last]] == k]
        reach[at[full]] = apart[full]
        place, other = tiles.reached(x, y, _widened(reach, x, y))
        across = other != table["tile"][0].as_py()
        place, other = place[across], other[across]
        sort = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[sort], np.arange(len(x) + 1)).astype(np.int32)
        others = pa.ListArray.from_arrays(pa.array(ends), pa.array(other[sort].astype(np.int32)))
        found = lists(table, len(x), at, near, apart)
        ended = pa.array(np.diff(ends) == 0)
        answers = pc.if_else(ended, answer(table, found), None)
        out = pa.table(
            [*(table[c] for c in (*kinds, "x", "y")), answers, pc.if_else(ended, None, found), pa.array(reach), others],
            [*kinds, "x", "y", "answer", "near", "reach", "tiles"],
        )
        return out.filter(pc.or_(pc.invert(ended), pc.is_valid(answers)))

    def search_across(asked: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by(id_col)
        at, near, apart = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(table) and len(asked):
            x, y, qx, qy, reach = (t[c].to_numpy() for t, c in ((table, "x"), (table, "y"), (asked, "x"), (asked, "y"), (asked, "reach")))
            at, near, apart = nearest_in(x, y, k, qx, qy, reach)
        return pa.table([*(asked[c] for c in kinds), lists(table, len(asked), at, near, apart)], [*kinds, "near"])

    def conclude(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = answer(pa.table(batch), batch["near"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kinds), answers], [*kinds, "answer"]).filter(pc.is_valid(answers))

    dealt = first.mapInArrow(deal, f"{', '.join(f'`{c}` {first.schema[c].dataType.simpleString()}' for c in first.columns)}, tile int").groupBy("tile")
    found = dealt.applyInArrow(search, f"{own}, x double, y double, answer {answer_type}, near {near_type}, reach double, tiles array<int>")
    found = written(found, "searched-places")

    open_ends = found.where(F.size("tiles") > 0)
    asked = open_ends.select(*kinds, "x", "y", "reach", F.explode("tiles").alias("tile")).groupBy("tile")
    across = asked.cogroup(dealt).applyInArrow(search_across, f"{own}, near {near_type}")
    merged = open_ends.select(*kinds, "near").unionByName(across).groupBy(*kinds)
    merged = merged.agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))

    # Places at a point that has more than can be neighbours.
    shared = placed.where(F.col("nth") <= k).join(placed.where(F.col("nth") == k + 2).select("x", "y"), ["x", "y"], "left_semi")
    entries = F.struct(F.lit(0.0).alias("distance"), F.col(id_col).alias("neighbor_id"), *columns)
    shared = shared.groupBy("x", "y").agg(F.sort_array(F.collect_list(entries)).alias("near"))
    late = placed.where(F.col("nth") > k + 1).join(shared, ["x", "y"]).select(*kinds, "near")

    rest = merged.unionByName(late).mapInArrow(conclude, f"{own}, answer {answer_type}")
    return found.where(F.size("tiles") == 0).select(*kinds, "answer").unionByName(rest)
