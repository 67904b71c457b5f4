import os

import pytest

# Texts made up for the tests: nulls, empty and long texts, repeats, odd characters, control strings.
ODD_TEXTS = [
    None, "", " ", "a", "\n\n\nFoo  bar\t", "don't they'll we've", "<|endoftext|> in a text <|endof", "naïve café — 日本語 🙂🙂",
    "\x1cfoo　bar\xa0baz", "aaaa" * 50, "word " * 3000, "x" * 5000, "CAPS and 12345 numbers!!! ===", "the end", "the end", "é combining",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one row twice, a null in every other column, and columns that clash with results."""
    rows = [(n, t, None if n % 3 else "en", None if n % 4 else "web", n, 1) for n, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, lang string, source string, n_tokens long, kept int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
