"""Score documents for toxicity by a weighted lexicon.

Texts are folded first: capitals, accents, letters of other alphabets that look
Latin and digits that stand for letters all become plain letters, so disguised
spellings match too. An Aho-Corasick automaton then finds all lexicon entries,
which match from the start of a word, in one pass. Entries inside an exception
phrase do not count. The weights found are set against the length of the text.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import documents, small_batches, stored
from clickpulse.sources.tables import read_table

#: Cyrillic, Greek and other signs that look like a Latin letter.
LOOK_ALIKES = {
    "a": "аαɑ@", "b": "ьƅ", "c": "сϲ", "d": "ԁ", "e": "еєε", "g": "ɡ", "h": "һ", "i": "іιı", "j": "ј", "k": "кκ",
    "l": "ӏǀ", "m": "м", "n": "пη", "o": "оοσ", "p": "рρ", "s": "ѕ", "t": "тτ", "u": "υ", "v": "ѵν", "w": "ԝω", "x": "хχ",
    "y": "уγ"}
#: Digits that stand for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
#: Phrases whose words mean no offence.
EXCEPTIONS = ("trash can", "trash cans", "trash bin", "clown fish", "clown car", "sore loser", "idiot proof", "pond scum",
              "stupid question", "stupid mistake")
#: Lexicon entries are beginnings of words, this long.
SHORTEST, LONGEST = 4, 12
#: Labelled documents that are read to learn a lexicon, at most.
LABELLED = 50_000
TOXIC = 0.5


class Folding(dict):
    """For ``str.translate``: each character as a plain lower-case letter, everything else as a space."""

    def __init__(self):
        super().__init__({ord(c): letter for letter, some in LOOK_ALIKES.items() for c in some}
                         | {ord(c): letter for c, letter in DIGITS.items()})

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        self[code] = found = self.get(ord(plain[0]), plain) if plain.isalpha() else " "
        return found


def folded(text: str, folding: Folding) -> str:
    return unicodedata.normalize("NFC", text).lower().translate(folding)


class Lexicon:
    """Entries with weights, and phrases in which they do not count."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.folding, self.automaton = Folding(), ahocorasick.Automaton()
        for entry, weight in weights.items():
            self.automaton.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def evidence(self, text: str) -> tuple[float, int]:
        """The weights of all words found, each by its longest entry, and the number of words."""
        words = folded(text, self.folding).split()
        found, innocent = {}, []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight is None:
                innocent.append((start, end))
            else:
                found[start] = weight
        for start, end in innocent:
            for at in [at for at in found if start <= at < end]:
                del found[at]
        return sum(found.values()), len(words)


def beginnings(docs: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``entry, toxic, clean``: in how many documents of either ``label`` a word begins with each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, folding = (Counter(), Counter()), Folding()

        def flush() -> pa.RecordBatch:
            entries = list(counts[0] | counts[1])
            numbers = [pa.array([c[e] for e in entries], pa.int64()) for c in (counts[1], counts[0])]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *numbers], ["entry", "toxic", "clean"])

        for batch in small_batches(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = set(folded(text or "", folding).split())
                counts[label].update({w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)})
            if len(counts[0]) + len(counts[1]) > most:
                yield flush()
        yield flush()

    return docs.select("text", "label").mapInArrow(run, "entry string, toxic long, clean long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(docs: DataFrame) -> dict[str, float]:
    """Weights of word beginnings that are more frequent in documents of ``label`` 1 than chance allows.

    The weight is the logarithm of how much more frequent; an entry that says
    little more than a shorter one is left out. Copies of a text count once.
    """
    single = stored(docs.dropDuplicates(["text"]), "labelled")
    n_toxic, n_docs = single.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n_docs:
        return {}
    counts = stored(beginnings(single), "beginnings")
    share, both = n_toxic / n_docs, F.col("toxic") + F.col("clean")
    here = F.col("toxic") / both
    # The chance of so many toxic documents among both is at most exp(-surprise).
    rest = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - here) / (1 - share))).otherwise(0.0)
    surprise = F.col("toxic") * F.log(here / share) + rest
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_docs - n_toxic + 1))
    rows = counts.where((F.col("toxic") > 0) & (here > share)).where(surprise > math.log(counts.count() + 1) + 2).select(
        "entry", weight.alias("weight"), "toxic").where("weight > 1").collect()
    # Of entries that the same documents hold, the longest says best what is meant.
    longer = {(row["entry"][:-1], row["toxic"]) for row in rows}
    lexicon: dict[str, float] = {}
    for entry, found, toxic in sorted(rows):
        if (entry, toxic) in longer:
            continue
        shorter = max((k for k in range(SHORTEST, len(entry)) if entry[:k] in lexicon), default=0)
        if not shorter or found > lexicon[entry[:shorter]] + 0.5:
            lexicon[entry] = found
    return lexicon


def with_evidence(docs: DataFrame, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, features`` and ``carry`` for every whole text: the weight found, in all and by length."""
    types = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lexicon(lexicon, exceptions)
        for batch in small_batches(batches):
            found = np.array([known.evidence(t or "") for t in batch.column("text").to_pylist()])
            features = np.log1p(np.stack([found[:, 0], 100 * found[:, 0] / (found[:, 1] + 20)], axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(features.tolist(), pa.list_(pa.float64())), *map(batch.column, carry)],
                ["doc_id", "features", *carry])

    schema = ", ".join([f"doc_id {types['doc_id']}", "features array<double>", *(f"{c} {types[c]}" for c in carry)])
    return docs.select("doc_id", "text", *carry).mapInArrow(run, schema)


def part_of(name: str = "doc_id") -> Column:
    """Which fifth of the documents a row belongs to, by the checksum of its id; 0 is kept from learning."""
    return F.coalesce(F.crc32(F.col(name).cast("string").cast("binary")) % 5, F.lit(0))


def toxicity_scores(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED,
                    exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Lexicon and score are learned from ``labels`` (``doc_id, toxic``) outside
    the held-out fifth, at most ``labelled`` of them in an order by hash. Where
    only one label occurs its share (a half without any label) is every score.
    A null or empty text has no evidence, and the score that belongs to none.
    """
    known = labels.where("toxic in (0, 1)").where(part_of() != 0).select(
        "doc_id", F.col("toxic").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(labelled)
    # The labels are bounded by their limit, so they go to the texts and not the other way round.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "toxic-labels")
    lexicon = learn_lexicon(texts.where(part_of() != 4))
    # The score is fitted on texts that the lexicon was not learned from.
    fitting = stored(with_evidence(texts.where(part_of() == 4), lexicon, exceptions, ("label",)), "evidence")
    counts = {row["label"]: row["count"] for row in fitting.groupBy("label").count().collect()}
    if len(counts) == 2:
        model = LogisticRegression(labelCol="label", regParam=0.001).fit(
            fitting.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")))
        first, second = model.coefficients
        sum_ = F.lit(float(model.intercept)) + F.lit(float(first)) * F.col("features")[0] + F.lit(float(second)) * F.col("features")[1]
        score = 1 / (1 + F.exp(-sum_))
    else:
        score = F.lit(float(next(iter(counts), 0.5)))
    return with_evidence(docs, lexicon, exceptions).select(
        "doc_id", (part_of() == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    return toxicity_scores(documents(spark, folder), read_table(spark, folder, "labels"))
