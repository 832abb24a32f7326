import pytest

from stockyard.session import create_local_df

LONG_TEXT = " ".join(f"w{i}" for i in range(70_000))

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = """key row line size words fingerprint group votes name count odd.name node digest tree rank bands term
    score""".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Build edge-case documents: nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    rows = [
        (1, None, "en", "a", None),
        (2, "", None, None, 0),
        (3, " \n\t ", "en", "a", 4),
        (4, "said twice", "en", "b", 10),
        (4, "said twice", "en", "b", 10),
        (5, "one text", "en", "b", 8),
        (5, "another text", "de", None, 12),
        (None, "without an id", "en", "a", 13),
        (6, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    ]
    docs = create_local_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )
