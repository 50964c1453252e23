import pytest

# Made-up rows: nulls, an empty text, repeats, white space, letters of several
# scripts, a special token written out, and a long word.
ODD_TEXTS = [
    (1, "The cat sat on the mat, and the cat slept.\nThen it woke."), (2, None), (3, ""), (4, "  two  spaces \n\n end "),
    (5, "Größe über alles, naïve café!"), (6, "Слово не воробей 123 ½ ²"), (7, "漢字と仮名 🙂🙂"),
    (8, "before<|endoftext|> after"), (9, "x" * 3000), (10, "it's we'll they'D 12abc34"), (11, "\t\r\n\x0b　\xa0a\x1cb"),
    (12, "The cat sat on the mat, and the cat slept.\nThen it woke."), (12, "The cat sat on the mat, and the cat slept.\nThen it woke."),
    (13, " leading space"), (14, "trailing space "), (15, "a"),
]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """The rows above with columns whose names operators might use themselves."""
    from pyspark.sql import functions as F
    return (spark.createDataFrame(ODD_TEXTS, "doc_id long, text string").repartition(3)
            .withColumns({c: F.lit("x") for c in ("key", "row", "start", "word", "n", "hash", "score")}))
