"""Helpers for the corpus operators' tests; the session fixture is shared."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table from (doc_id, text[, source[, lang]]) rows."""
    def make(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "s1",
                 None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return make
