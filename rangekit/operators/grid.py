"""Cells of a regular grid that a shape covers in part, without testing every cell of its box.

A shape is cut into columns of cells first: in each column, the heights at which its sides enter, leave or turn bound the
rows that any side passes; those cells are clipped exactly. Between two such rows no side passes, so that the cells are
all inside or all outside, and one point decides for the whole run. A large shape thus costs its border, not its box.

A column of shapes is done at once: the sides of all of them are cut at the grid lines, and the area that each shape shares
with a cell is added up from the pieces in and above it. Shapes with a share near the limit are then clipped one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rangekit.operators.repair import as_arrays, repair_shapes
from rangekit.operators.rings import unpack

#: Share of a cell below which an overlap counts as a touching border.
TOUCHING = 1e-12


def clip(ring: np.ndarray, axis: int, low: float, high: float) -> np.ndarray:
    """The part of a closed ring with low <= coordinate <= high; where the ring leaves the strip it runs along the border."""
    for limit, keep in ((low, 1), (high, -1)):
        if len(ring) < 4:
            return ring[:0]
        side = keep * (ring[:, axis] - limit)
        a, b, sa, sb = ring[:-1], ring[1:], side[:-1], side[1:]
        crossing = (sa < 0) != (sb < 0)
        t = np.divide(sa, sa - sb, out=np.zeros(len(sa)), where=crossing)
        cut = a + t[:, None] * (b - a)
        cut[:, axis] = limit
        points = np.stack([a, cut], axis=1).reshape(-1, 2)
        ring = points[np.stack([sa >= 0, crossing], axis=1).reshape(-1)]
        ring = np.concatenate([ring, ring[:1]])
    return ring


def signed_area(ring: np.ndarray) -> float:
    """Shoelace area of a closed ring, around its first point."""
    if len(ring) < 4:
        return 0.0
    x, y = (ring - ring[0]).T
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def covered(rings: list[np.ndarray], axis: int, low: float, high: float) -> list[np.ndarray]:
    """The rings of one sound polygon, shell first, clipped to a strip."""
    return [clip(r, axis, low, high) for r in rings]


def area_of(rings: list[np.ndarray]) -> float:
    return abs(signed_area(rings[0])) - sum(abs(signed_area(r)) for r in rings[1:])


def reached_cells(polygons: list[list[np.ndarray]], size: float) -> set[tuple[int, int]]:
    """Cells (x, y) of the grid with that cell size which share some area with a sound multipolygon."""
    least, found = TOUCHING * size * size, set()
    for polygon in polygons:
        first, last = (int(np.floor(f(polygon[0][:, 0]) / size)) for f in (np.min, np.max))
        for x in range(first, last + 1):
            column = [r for r in covered(polygon, 0, x * size, (x + 1) * size) if len(r) > 3]
            if not column or area_of(column) <= least:
                continue
            # Rows that a side passes; the sides along the column's own borders don't count, as the area beside them is known.
            a = np.concatenate([r[:-1] for r in column])
            b = np.concatenate([r[1:] for r in column])
            inner = ~((a[:, 0] == b[:, 0]) & ((a[:, 0] == x * size) | (a[:, 0] == (x + 1) * size)))
            low = np.floor(np.minimum(a, b)[inner, 1] / size).astype(int)
            high = np.floor(np.maximum(a, b)[inner, 1] / size).astype(int)
            passed = np.unique(np.concatenate([np.arange(i, j + 1) for i, j in {*zip(low.tolist(), high.tolist())}]))
            for y in passed.tolist():
                if area_of(covered(column, 1, y * size, (y + 1) * size)) > least:
                    found.add((x, y))
            for below, above in zip(passed[:-1].tolist(), passed[1:].tolist()):
                if above > below + 1 and area_of(covered(column, 1, (below + 1) * size, (below + 2) * size)) > least:
                    found.update((x, y) for y in range(below + 1, above))
    return found


def cut_at_lines(a: np.ndarray, b: np.ndarray, axis: int, size: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sides a-b cut where they pass a grid line of one axis: the side of each piece, its strip of the grid and its ends."""
    first, last = (np.floor(f(a[:, axis], b[:, axis]) / size).astype(np.int64) for f in (np.minimum, np.maximum))
    many = last - first + 1
    side = np.repeat(np.arange(len(a)), many)
    strip = first[side] + np.arange(len(side)) - np.repeat(np.cumsum(many) - many, many)
    a, b = a[side], b[side]
    ends = []
    for end in (a, b):
        line = np.clip(end[:, axis], strip * size, (strip + 1) * size)
        moved = line != end[:, axis]
        t = np.divide(line - a[:, axis], b[:, axis] - a[:, axis], out=np.zeros(len(a)), where=moved)
        point = np.where(moved[:, None], a + t[:, None] * (b - a), end)
        point[:, axis] = line
        ends.append(point)
    return side, strip, *ends


def cells_of_shapes(shapes: pa.Array, size: float) -> np.ndarray:
    """Rows (shape, x, y): the ``reached_cells`` of every sound multipolygon of a column."""
    record, polygon, offsets, x, y = unpack(shapes)
    if not len(x):
        return np.zeros((0, 3), np.int64)
    points, length = np.stack([x, y], axis=1), np.diff(offsets)
    side = np.ones(len(points), bool)
    side[offsets[1:] - 1] = False
    side = np.flatnonzero(side)
    ring = np.repeat(np.arange(len(length)), length)[side]
    local = points - np.repeat(points[offsets[:-1]], length, axis=0)
    turn = np.bincount(ring, local[side, 0] * local[side + 1, 1] - local[side + 1, 0] * local[side, 1], len(length))
    hole = np.append(False, polygon[1:] == polygon[:-1])
    sign = np.where(hole, -np.sign(turn), np.sign(turn))[ring]
    upright = points[side, 0] == points[side + 1, 0]
    side, sign, shape = side[~upright], sign[~upright], record[polygon][ring[~upright]]
    of, column, a, b = cut_at_lines(points[side], points[side + 1], 0, size)
    piece, row, a, b = cut_at_lines(a, b, 1, size)
    of, column = of[piece], column[piece]
    wide = sign[of] * (a[:, 0] - b[:, 0])  # positive where the shape lies below
    below = wide * (0.5 * (a[:, 1] - row * size) + 0.5 * (b[:, 1] - row * size))

    # Cells that a side passes, from top to bottom in each column of each shape.
    order = np.lexsort((-row, column, shape[of]))
    cell = np.stack([shape[of], column, row], axis=1)[order]
    first = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]).any(axis=1)))
    cell, wide, below = cell[first], np.add.reduceat(wide[order], first), np.add.reduceat(below[order], first)
    top = np.append(True, (cell[1:, :2] != cell[:-1, :2]).any(axis=1))
    total = np.cumsum(wide)
    total -= np.repeat((total - wide)[top], np.diff(np.append(np.flatnonzero(top), len(top))))
    passed, under = below + size * (total - wide), size * total
    # Cells between two of them are all inside or all outside.
    gap = np.append(np.where(top[1:], 0, cell[:-1, 2] - cell[1:, 2] - 1), 0)

    least = TOUCHING * size * size
    unsure = ((passed > least / 25) & (passed < least * 40)) | ((gap > 0) & (under > least / 25) & (under < least * 40))
    again = np.unique(cell[unsure, 0])
    inside = np.flatnonzero((gap > 0) & (under > least))
    filled = cell[np.repeat(inside, gap[inside])]
    filled[:, 2] -= 1 + np.arange(len(filled)) - np.repeat(np.cumsum(gap[inside]) - gap[inside], gap[inside])
    found = np.concatenate([cell[passed > least], filled])
    found = found[~np.isin(found[:, 0], again)]
    clipped = [(i, *c) for i in again.tolist() for c in reached_cells(as_arrays(shapes[i]), size)]
    return np.concatenate([found, np.array(clipped, np.int64).reshape(-1, 3)])


def cells_of_batches(size: float, others: list[str]):
    """mapInArrow body: the columns `others` with cell_x and cell_y, one row for each cell that a row's `geometry` reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, x, y = cells_of_shapes(repair_shapes(batch.column("geometry"))[0], size).T
            kept = batch.select(others).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(x.astype(np.int32)), pa.array(y.astype(np.int32))], [*others, "cell_x", "cell_y"])

    return run
