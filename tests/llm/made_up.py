"""Made-up documents for the tests of this folder."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def word(i):
    return "".join(random.Random(i).choices(["ta", "ne", "ri", "so", "lu", "ke", "mo"], k=1 + i % 4)) + "x" * (i % 3)


def prose(seed, n, vocabulary=3000):
    """Made-up text of n words for the tests, lines of ten words each."""
    rng = random.Random(seed)
    words = [word(int(rng.paretovariate(0.6)) % vocabulary) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n, 10))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def odd_docs(spark):
    """Made-up rows with nulls in every column, empty, repeated and very long texts, and clashing column names."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 3), (4, "one", "en", "a", 3), (5, "one ", "en", "b", 4),
            (6, "two words", "en", None, 9), (6, "two words", "en", None, 9), (None, "no id", "en", "b", 5), (None, None, None, None, None),
            (7, prose(1, 30000), "en", "a", 1), (8, "x" * 50000, "en", "a", 1), (9, "de " * 4000, "fr", "b", 1), (10, "ünï çødé 漢字仮名 🙂" * 30, None, "b", 1)]
    extra = [(*r, 1, "r", 2, "d", True, 0.5) for r in rows]
    return spark.createDataFrame(extra, SCHEMA + ", copy int, row string, size int, digest string, kept boolean, score double")


def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
