import pytest

# Texts made up for the tests: odd white space, quotes, special strings, rare characters, repeats and long ones.
TEXTS = [
    None, "", " ", "\n\n", "word", "a b c", "It's  'round we'll\n\n\nGO  \t x", "<|endoftext|> and <|startoftext|>", "12 345,678.90",
    "über Straße ÉTÉ İstanbul ﬁ 中文字 😀 é", "same text twice", "same text twice", "x" * 5000, " " * 3000 + "end",
    "one two  three\n" * 700, "Ünïcode wörds, and 'quotes' don't match\n" * 300, "中文" * 4000,
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def documents(spark):
    """The texts with a column that clashes with results; one row stands twice and one id is null."""
    rows = [(i, text, -1) for i, text in enumerate(TEXTS)]
    rows += [rows[14], (None, "no id", -1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int").repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
