"""Small document tables that the tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def make(rows):
        full = [(*row, *("en", "web")[len(row) - 2 :])[:4] for row in rows]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in full], DOCUMENTS)

    return make


@pytest.fixture()
def folder(spark, scratch):
    """Write tables by name into a folder of their own and return its path."""

    def write(**tables):
        for name, rows in tables.items():
            rows.write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write
