"""Small corpora the tests build: rows that are odd in every way a table can be."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, empty and blank texts, repeated rows and ids, ties, a very
    long text, and extra columns named like ones the operators add. Made up for the tests."""
    long_text = " ".join(f"word{i} of" for i in range(120_000))
    rows = [
        (1, "a short text\nwith two lines", "en", "src0", 27),
        (1, "a short text\nwith two lines", "en", "src0", 27),
        (1, "another text under the same id", "en", "src0", 30),
        (2, None, "en", "src1", None),
        (3, "", None, "src1", 0),
        (4, " \n\t ", "fr", None, 4),
        (None, "no id at all, but words", "en", None, 23),
        (None, None, None, None, None),
        (5, "é Ünïcode — ß 漢字 🙂 words", "de", "src2", 25),
        (6, long_text, "en", "src0", len(long_text)),
    ]
    return spark.createDataFrame(
        [(*r, 7, "x", True) for r in rows],
        DOCUMENT + ", size int, source_size string, kept boolean").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
