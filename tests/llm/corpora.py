"""Small made-up corpora with odd rows for the operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, nulls, blanks and one long text."""
    rng = random.Random(seed)
    words = [a + b for a in ("ba", "ko", "ri", "tu", "Sé", "ne") for b in ("lo", "mi", "ra", "ß", "du")]
    text = lambda k: " ".join(rng.choices(words, k=k))
    shared, texts = text(30), []
    for i in range(n):
        kind = i % 6
        if kind == 0 or not texts:
            texts.append(text(rng.randint(1, 120)))
        elif kind == 1:
            texts.append(rng.choice(texts))
        elif kind == 2:
            copy = rng.choice(texts).split(" ")
            copy[rng.randrange(len(copy))] = "edited"
            texts.append("  ".join(copy))
        elif kind == 3:
            texts.append(f"{text(20)}\n{shared}\t{text(20)}")
        else:
            texts.append("\n".join(text(rng.randint(1, 12)) for _ in range(rng.randint(1, 9))))
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), len(t)) for i, t in enumerate(texts)]
    odd = [None, "", " \n\t ", "one", text(6000), text(12) + "\n" + shared]
    return rows + [(n + i, t, None, None, None) for i, t in enumerate(odd)]
