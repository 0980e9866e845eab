"""Clean documents line by line, then judge what is left.

Every line is held against punctuation, navigation and boilerplate rules;
lines that fail are removed. A document that loses too much of its text this
way, is very short or mostly repeats itself is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.common import documents, small_batches

LEAST_WORDS = 10
MOST_REPEATED = 0.20
#: A document that loses a larger share of its word characters is rejected.
MOST_LOST = 0.30

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture; a short line with one of them is removed.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "log in", "privacy policy", "read more", "share this", "sign in", "sign up", "skip to content",
    "subscribe to our newsletter", "terms of service", "terms of use", "use cookies",
    # German
    "alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "hier klicken", "jetzt anmelden", "mehr lesen",
    "nach oben", "newsletter abonnieren", "nutzungsbedingungen", "verwendet cookies", "weiterlesen", "zum inhalt springen",
    # French
    "accepter les cookies", "aller au contenu", "cliquez ici", "conditions d'utilisation", "haut de page", "lire la suite",
    "mentions légales", "politique de confidentialité", "s'abonner à la newsletter", "se connecter", "tous droits réservés",
    "utilise des cookies",
    # Spanish
    "aceptar cookies", "aviso legal", "haga clic aquí", "iniciar sesión", "leer más", "política de privacidad",
    "saltar al contenido", "suscríbete al boletín", "todos los derechos reservados", "términos de uso", "utiliza cookies",
    "volver arriba")
_BOILERPLATE = re.compile(r"\b(?:" + "|".join(map(re.escape, BOILERPLATE)) + r")\b", re.IGNORECASE)
_SEPARATOR = re.compile(r"[|»›•·]|(?<=\s)[>/](?=\s)")
_SHORT_LINE = 12


def repeated_words(words: list[bytes], n: int = 5) -> int:
    """Words inside ``n``-word windows found twice or more in the text."""
    if len(words) <= n:
        return 0
    # Equal numbers stand for equal runs of words: of one word, then of twice as many, then of n.
    runs, length = pd.factorize(np.array(words, dtype=object))[0], 1
    while length < n:
        step = min(length, n - length)
        both = runs[:-step] * np.int64(len(words)) + runs[step:]
        runs, length = pd.factorize(both)[0], length + step
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + n, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def failed_rule(line: str) -> str | None:
    """The rule by which a line is removed, or none."""
    words = line.split()
    if not words:
        return None
    separators = len(_SEPARATOR.findall(line))
    if separators >= 2 and len(words) < 6 * separators:
        return "navigation"
    marks = sum(map(line.count, SYMBOLS)) + max(0, line.count("!") - 3)
    if marks > 0.25 * len(words) and marks > 2:
        return "punctuation"
    stutters = sum(map(eq, words, words[1:]))
    if stutters > 2 and stutters > 0.25 * len(words) or len(words) <= _SHORT_LINE and _BOILERPLATE.search(line):
        return "boilerplate"
    return None


def _word_chars(text: str) -> int:
    return len(text) - sum(map(text.count, SPACES))


def judge(text: str) -> tuple:
    """Counts and verdict for one text, and the text without the lines that fail."""
    data = text.encode()
    words, chars = data.split(), _word_chars(text)
    lines = text.split("\n")
    worded = [line for line in lines if line.strip(SPACES)]
    repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or repeated > MOST_REPEATED * len(words)
    kept_lines = [line for line in lines if not failed_rule(line)]
    clean = "\n".join(kept_lines)
    kept_chars = _word_chars(clean)
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(worded) - len(set(worded)), repeated, failed,
            not failed and chars - kept_chars <= MOST_LOST * chars, len(lines) - len(kept_lines), kept_chars, clean)


_COLUMNS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
            "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "n_removed_lines": pa.int64(),
            "kept_chars": pa.int64(), "clean_text": pa.string()}


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge every whole text: ``doc_id``, counts, ``kept`` and ``clean_text``.

    ``n_repeat_words`` counts the words in 5-word windows found twice or more,
    ``n_dup_lines`` the lines equal to an earlier one. A null text has no words
    and is rejected, like an empty one; repeated rows are judged alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = zip(*(judge(text or "") for text in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(values, kind) for values, kind in zip(rows, _COLUMNS.values()))],
                ["doc_id", *_COLUMNS])

    return docs.select("doc_id", "text").mapInArrow(run, f"""doc_id {dict(docs.dtypes)['doc_id']}, n_words long,
        word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean,
        n_removed_lines long, kept_chars long, clean_text string""")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Line and repetition counts of every document and whether it is kept."""
    return clean_lines(documents(spark, folder)).drop("clean_text")
