"""Small documents, made up for the tests, with the odd rows that real tables have."""

import random

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "id string, row string, node string, line string, runs string, kept string, size string, removed_lines string, _size string")


def prose(n, seed, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


def odd_documents(spark):
    """Nulls in every column, empty and long texts, ties, repeated rows, clashing names."""
    long = "\n".join(prose(60, i) for i in range(400))
    texts = [None, "", " \n\t\n ", "one", "Two words", prose(80, 1), prose(80, 1), prose(80, 2) + "\n" + prose(80, 1),
             long, long, "é ü 漢字 " * 30, "x" * 50_000]
    rows = [(i, t, "en" if i % 3 else None, "src" if i % 4 else None, None, "a", "b", "c", None, "d", "e", "f", "g", "h")
            for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(80, 1), *rows[5][2:]), (None, None, *[None] * 12), (3, "other text", *rows[3][2:])]
    return spark.createDataFrame(rows, SCHEMA)
