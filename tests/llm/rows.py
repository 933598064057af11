"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

WORDS = "amber brook cedar delta ember field grove haven inlet jetty knoll ledge maple north ocean plain quiet ridge".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + (str(r.randrange(90)) if r.random() < 0.3 else "") for _ in range(words))


ODD_TEXTS = [None, "", " ", "\n\n", "\t\x0b\x0c\r", "a", "é", " ", "🙂 ok", "x" * 5000, "word " * 3000, "A b\nA b\n", "<|endoftext|> x"]


def documents(spark, texts: list, **extra):
    """Rows ``doc_id, text, lang, source`` and columns named as results are."""
    names = ["size", "shard", "id", "n_tokens", "print", "component", "kept"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names)
    rows = [(i, t, None if t is None else "en", "src0", *["x"] * len(names)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)
