"""Rows that every operator must cope with."""

from __future__ import annotations

import pytest

#: Made up for the tests: null, empty and blank texts, ties, repeated rows, one long text.
ODD_TEXTS = [(None, "no id"), (1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (4, "another"), (5, "one"),
             (6, "A b c d e f g h i j. " * 3000), (7, "é\U0001f600 x"), (8, "a" * 3000), (9, None)]


@pytest.fixture()
def odd_texts(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in ODD_TEXTS], "doc_id long, text string, score string")


@pytest.fixture()
def no_texts(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string")
