"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ne ru sa ti vo ze pu".split()
SCHEMA = "doc_id long, text string, source string, row string, size int, start int, key long, component_id int"


def prose(seed: int, words: int) -> str:
    """Invented words, with a line break now and then."""
    rng = random.Random(seed)
    found = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + (".\n" if i % 12 == 11 else " ") for i, w in enumerate(found)).strip()


def documents(spark, texts, sources=("a", "b", None)):
    """One document per text, with extra columns whose names operators may use themselves."""
    rows = [(i, t, sources[i % len(sources)], "x", 7, 7, 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \t\n", "one", "one", "\x0bone\x0c two", "é x ê", "a" * 5000]
