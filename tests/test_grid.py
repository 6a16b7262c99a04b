"""Cells that shapes reach, against the area that each cell of the box shares with the shape."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rangekit.functions.names import expand_synonyms
from rangekit.operators.grid import  clip, reached_cells
from rangekit.plans.ranges import species_richness_grid


def ring(*points) -> np.ndarray:
    return np.array(points, float)


def test_cells_in_a_hole_or_on_the_border_are_not_reached():
    square, hole = ring((0, 0), (6, 0), (6, 6), (0, 6), (0, 0)), ring((1, 1), (1, 5), (5, 5), (5, 1), (1, 1))
    assert reached_cells([[square, hole]], 1) == {(x, y) for x in range(6) for y in range(6)} - {(x, y) for x in range(1, 5) for y in range(1, 5)}
    assert reached_cells([[square - 3]], 6) == {(-1, -1), (-1, 0), (0, -1), (0, 0)}
    assert reached_cells([], 1) == set()
