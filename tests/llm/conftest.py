"""Helpers for tests of text and embedding operators."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text, source)`` rows that a test makes up."""
    def make(rows, schema=DOC_SCHEMA):
        return spark.createDataFrame(
            [(i, text, None, source, len(text or "")) for i, text, source in rows], schema).repartition(3)
    return make
