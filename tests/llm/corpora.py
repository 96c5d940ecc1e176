"""Small made-up corpora with odd rows."""

import random

SYLLABLES = {"xx": ["ka", "lo", "mi", "ru", "ten", "sol"], "yy": ["sch", "ung", "ber", "ach", "zu", "ei"]}
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words, lang="xx"):
    rng = random.Random(f"{seed}{lang}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def corpus(n=120):
    """Two made-up languages, then rows that are null, empty, wordless, repeated and very long."""
    rows = [(i, prose(i, 30 + i % 50, "xx" if i % 2 else "yy"), "xx" if i % 2 else "yy", f"s{i % 4}", 0) for i in range(n)]
    long = prose(7, 60_000)
    odd = [(None, None, None, None, None), (n + 1, None, "xx", "s0", 0), (n + 2, "", "xx", None, 0), (n + 3, " \t\n!? ", "yy", "s1", 0),
           (n + 4, long, "xx", "s2", 0), rows[5], rows[5], (n + 5, "\U0001f600 é", None, "s3", 0), (None, "ka lo", "xx", "s1", 0)]
    return rows + odd


def documents(spark, rows=None):
    return spark.createDataFrame(corpus() if rows is None else rows, DOCS)
