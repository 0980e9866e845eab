"""Small made-up documents for the operator tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [None, "", " ", "\n\n", "one", "two words", "a b c d e", "word " * 3000, "Ünïcödé wörds ärê fïne .",
             "<|endoftext|> in a text", "a b c", "tab\tand\x0bfeed\x0c", "x" * 5000, "\x1c odd \x00 bytes"]


def made_up(n: int, seed: int = 1, vocabulary: int = 60, longest: int = 60) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(rng.choices(words, k=rng.randint(1, longest))) for _ in range(n)]


def frame(spark, texts, sources=("a", "b", None), first_id=0):
    rows = [(first_id + i, t, None if i % 7 == 0 else "en", sources[i % len(sources)], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
