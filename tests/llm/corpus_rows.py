from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, blanks, repeats, ties and a clashing column."""
    rows = [
        (1, None, "en", "a"), (2, "", "en", "a"), (3, "  \n\t ", None, None), (4, "one", "en", "a"),
        (5, "The quick brown fox jumps over the lazy dog again and again", "en", "b"),
        (6, "The quick brown fox jumps over the lazy dog again and again", "en", "b"),
        (6, "The quick brown fox jumps over the lazy dog again and again", "en", "b"),
        (7, "the QUICK brown fox jumps over the lazy dog again and once", "en", "b"),
        (None, "nameless text of a few words", None, "b"), (9, "Äpfel und Öl 😀 \x0b x", "de", "c"),
        (10, "long " * 30000, "en", "c"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "length(text) AS n_chars", "'x' AS key", "1 AS n")
