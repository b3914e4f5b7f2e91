"""Documents made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def table(spark):
    """DataFrame of documents from ``(doc_id, text)`` pairs, with more columns whose names clash with inner ones."""
    def make(rows):
        full = [(i, t, "en", "s", len(t or ""), 1, "x") for i, t in rows]
        return spark.createDataFrame(full, DOCUMENT + ", size int, label string").repartition(3)
    return make
