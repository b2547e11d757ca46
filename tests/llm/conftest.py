import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, row string"


@pytest.fixture(scope="session")
def docs(spark):
    """Small invented documents with nulls, ties, repeated rows, copies and clashing columns."""
    long = " ".join(f"word{i % 97}x{i}" for i in range(400))
    near = " ".join(f"word{i % 97}x{i}" for i in range(395)) + " other end of the text"
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [None, "", "  \n ", "one", "two words", long, long, near, "before " + passage + " after it", "Start " + passage,
             "same " * 50, "é ü ß <|endoftext|> don't stop 日本", long.replace("x", "y"), "a,b\n\na,b\n" * 3]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", 7, "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[5], rows[8], (None, "a row without a key", None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
