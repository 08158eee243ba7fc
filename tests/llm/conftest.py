"""Small document tables that the tests of the text jobs share. All texts are made up."""

import random

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(n=120, seed=1):
    """Prose of random words with copies, repeated lines, odd white space, nulls and one very long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéüß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = []
    for i in range(n):
        kind = i % 10
        words = [rng.choice(vocabulary) for _ in range(rng.randint(1, 150))]
        text = " ".join(words)
        if kind == 3 and texts:
            text = rng.choice(texts)
        if kind == 4:
            text = "\n".join([text, "same line here again", "same line here again", " ", text[:40]])
        if kind == 5:
            text = f"\t {text}\r\n\x0b  x\u00a0y # | & "
        texts.append(text)
    texts[7], texts[17], texts[27], texts[37] = None, "", " \n\t", " ".join(rng.choice(vocabulary) for _ in range(9000))
    rows = [
        (i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "Z", "\u00e9", None]), None)
        for i, t in enumerate(texts)
    ]
    return [*rows, rows[11], rows[11], (None, "no id at all", None, None, 3)]


@pytest.fixture(scope="session")
def documents(spark):
    # the additional columns have names that the operators use themselves
    df = spark.createDataFrame(made_up_documents(), DOCUMENT_COLUMNS)
    return df.selectExpr("*", "1 as rank", "'x' as size", "2 as shard", "3 as n", "'s' as stack")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT_COLUMNS)
