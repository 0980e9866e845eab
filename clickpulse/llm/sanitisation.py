"""Find personal data, and the terms that give it away.

Patterns find emails, addresses, card and phone numbers. Removing those alone
may not protect them: a project name that only ever occurs beside one email
still reveals whose it is. How much a term t discloses of an entity c follows
from how often they share a document: the pointwise mutual information of t and
c over the information content of c is 1 when t occurs only with c and 0 when
they are independent. Terms above a threshold are generalised to their kind,
those above a higher one are removed.

Most entities occur too rarely to learn anything about them alone. Each also
counts as a member of broader ones: its mail domain, network, card issuer or
dialling code, its kind, and any person at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import any_columns, documents, small_batches, stored

KINDS = ("email", "ip", "card", "phone", "term")
#: Disclosure from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.8, 0.95
#: A term and an entity must meet in this many different documents; copies of one text count as one.
LEAST_DOCUMENTS = 3
#: Beyond that, chance must not explain more than this many terms of the whole corpus.
BY_CHANCE = 0.1
#: Words of a passage by which copies are told from different texts.
PASSAGE = 3
#: Languages whose function words are known; those name nobody.
LANGUAGES = ("english", "german", "french", "spanish")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]")
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|"
_SPAN = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each @ with a domain after it, and what may precede it back to the last address."""
    last = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double, less 9 if over 9."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, exclusive) of personal data, by kind and then start."""
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


def entities_of(text: str, spans: list[tuple[str, int, int]]) -> list[str]:
    """The entities behind ``spans``, each with the broader ones it belongs to."""
    found = set()
    for kind, start, end in spans:
        if kind in ("email", "ip"):
            value = text[start:end].lower()
            broader = value[value.index("@"):] if kind == "email" else value.split(".")[0].lstrip("0") + "."
        else:
            value = _NOT_DIGITS.sub("", text[start:end])
            broader = f"{value[:4]}..."
        found |= {f"{kind}:{value}", f"{kind}:{broader}", kind, "person"}
    return sorted(found)


def term_of(word: str) -> str:
    """A word as it is counted: lower case, without punctuation at its edges."""
    return word.strip(_EDGES).lower()


def find_personal(docs: DataFrame) -> DataFrame:
    """``doc_id, spans, values, text`` for every row.

    ``values`` names the entities found; ``text`` is kept only where there are
    any, since nothing else needs it again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            spans, values, texts = [], [], []
            for text in batch.column("text").to_pylist():
                found = personal_spans(text or "")
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                values.append(entities_of(text, found))
                texts.append(text if found else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, _SPAN_TYPE), pa.array(values, pa.list_(pa.string())),
                 pa.array(texts, pa.string())], ["doc_id", "spans", "values", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, spans {_SPAN}, values array<string>, text string")


def term_counts(docs: DataFrame, most: int = 200_000) -> DataFrame:
    """``term, n_docs``: in how many documents each term occurs, summed over all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])
            counts.clear()
            return out

        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                counts.update(set(map(term_of, set((text or "").split()))))
            if len(counts) > most:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_docs"))


def text_key() -> Column:
    """A 128-bit digest that stands for a text in joins."""
    return F.md5(F.col("text").cast("binary"))


def terms_beside(texts: DataFrame) -> DataFrame:
    """``text_key, term, starts, ends``: the terms of texts outside their ``spans``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "spans"))):
                taken = bytearray(len(text))
                for s in spans:
                    taken[s["start"]:s["end"]] = b"\1" * (s["end"] - s["start"])
                seen: dict[str, tuple[list[int], list[int]]] = {}
                for start, word in ((m.start(), m[0]) for m in re.finditer(r"\S+", text)):
                    term = term_of(word)
                    start += len(word) - len(word.lstrip(_EDGES))
                    end = start + len(word.strip(_EDGES))
                    if len(term) < 3 or any(taken[start:end]):
                        continue
                    starts, ends = seen.setdefault(term, ([], []))
                    starts.append(start)
                    ends.append(end)
                rows += [(key, term, *found) for term, found in seen.items()]
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["text_key", "term", "starts", "ends"])

    return texts.select("text_key", "text", "spans").mapInArrow(
        run, "text_key long, term string, starts array<int>, ends array<int>")


def with_share(texts: DataFrame) -> DataFrame:
    """``text_key, share``: as what part of a document each text counts.

    A text is divided by the number of texts that have the same passages, taken
    at the median of its passages. Copies and near copies so count as one
    document together, while texts that share no more than a signature or a
    phrase count in full.
    """
    def passages(words: Column) -> Column:
        return F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - PASSAGE, F.lit(0))),
            lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(PASSAGE)])))

    # As the argument of a function, the words are split once per text and not once per passage.
    of_text = F.get(F.transform(F.array(F.split(F.lower(F.trim("text")), r"\s+")), passages), F.lit(0))
    held = stored(texts.select("text_key", of_text.alias("passages")), "passages")
    parts = held.select("text_key", F.explode("passages").alias("passage"))
    common = parts.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1")
    often = parts.join(common, "passage").groupBy("text_key").agg(F.sort_array(F.collect_list("n")).alias("often"))
    # All other passages of the text are in one text; they come before the common ones.
    alone = F.size("passages") - F.size("often")

    def at(place: Column) -> Column:
        return F.when(place < alone, 1).otherwise(F.get("often", place - alone))

    middle = F.expr("(size(passages) - 1) div 2").cast("int"), F.expr("size(passages) div 2").cast("int")
    return held.join(often, "text_key", "left").select(
        "text_key", F.when(F.col("often").isNull(), 1.0).otherwise(2 / (at(middle[0]) + at(middle[1]))).alias("share"))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``text_key, terms``: the spans of terms that disclose an entity of the same text, with ``disclosure``."""
    rows = docs.count()
    texts = found.where("text is not null").withColumn("digest", text_key())
    copies = texts.groupBy("digest").agg(F.count("*").alias("copies"))
    # One row per different text, by number: copies count as documents, but are read once.
    single = stored(texts.dropDuplicates(["digest"]).join(copies, "digest").withColumn(
        "text_key", F.monotonically_increasing_id()), "texts")
    values = single.select("text_key", "copies", F.explode("values").alias("value"))
    shared = values.groupBy("value").agg(F.sum("copies").alias("n_value"), F.count("*").alias("n_texts")).where(
        F.col("n_texts") >= LEAST_DOCUMENTS).drop("n_texts")
    holders = stored(values.join(shared, "value").join(with_share(single), "text_key"), "holders")
    terms = stored(term_counts(docs), "term-counts")

    function_words = {w for language in LANGUAGES for w in StopWordsRemover.loadDefaultStopWords(language)}
    all_beside = stored(terms_beside(single).where(~F.col("term").isin(function_words)), "beside")
    # A term that is much more frequent elsewhere cannot reach the threshold with the rarest entity, nor with any other.
    most = (max(rows, LEAST_DOCUMENTS) / LEAST_DOCUMENTS) ** (1 - GENERALISE) * 1.001
    possible = all_beside.select("text_key", "term").join(single.select("text_key", "copies"), "text_key").groupBy("term").agg(
        F.count("*").alias("n_texts"), F.sum("copies").alias("n_here")).where(F.col("n_texts") >= LEAST_DOCUMENTS).join(
        terms, "term").where(F.col("n_docs") <= F.col("n_here") * F.lit(most)).select("term", "n_docs")
    beside = stored(all_beside.join(possible, "term"), "terms")

    pairs = beside.select("text_key", "term", "n_docs").join(holders, "text_key").groupBy("value", "term").agg(
        F.round(F.sum("share"), 6).alias("different"), F.sum("copies").alias("n_both"),
        F.first("n_value").alias("n_value"), F.first("n_docs").alias("n_docs")).where(F.col("different") >= LEAST_DOCUMENTS)
    shared_information = F.log2(F.col("n_both") * F.lit(float(rows)) / (F.col("n_value") * F.col("n_docs")))
    # An unrelated term meets the entity in so many different documents about this often among all terms.
    by_chance = F.lit(float(terms.count())) * F.pow(F.col("n_value") / F.lit(float(rows)), F.col("different"))
    disclosing = stored(
        pairs.where(by_chance <= BY_CHANCE)
        .withColumn("disclosure", shared_information / F.log2(F.lit(float(rows)) / F.col("n_value")))
        .where(F.col("disclosure") >= GENERALISE).select("value", "term", "disclosure"), "disclosing")
    strongest = beside.join(holders.select("text_key", "value"), "text_key").join(disclosing, ["value", "term"]).groupBy(
        "text_key", "term").agg(F.max("disclosure").alias("disclosure"), F.first("starts").alias("starts"),
                                F.first("ends").alias("ends"))
    spans = strongest.select("text_key", "disclosure", F.explode(F.arrays_zip("starts", "ends")).alias("at"))
    return spans.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct(
        F.col("at.starts").alias("start"), F.col("at.ends").alias("end"), "disclosure"))).alias("terms")).join(
        single.select("text_key", "digest"), "text_key").select(F.col("digest").alias("text_key"), "terms")


def find_disclosures(docs: DataFrame) -> DataFrame:
    """``doc_id, spans, terms, text`` for every row: personal data, and terms that give it away.

    Only texts with personal data can have such ``terms``; for all others both
    lists are empty and ``text`` is null. A null text has none.
    """
    found = stored(find_personal(docs), "personal")
    terms = revealing_terms(docs, found)
    none = F.array().cast("array<struct<start: int, end: int, disclosure: double>>")
    # Only texts with personal data are joined; the others would all share one null key.
    holding = found.where("text is not null").withColumn("text_key", text_key()).join(terms, "text_key", "left")
    return holding.select("doc_id", "spans", F.coalesce("terms", none).alias("terms"), "text").union(
        found.where("text is null").select("doc_id", "spans", none, "text"))


def _cleaned(text: str, spans: list[dict], terms: list[dict]) -> str:
    """``text`` with personal data named by kind, disclosing terms generalised or removed."""
    marks = [(s["start"], s["end"], f"[{s['kind'].upper()}]") for s in spans]
    for t in terms:
        kind = "[NUMBER]" if any(map(str.isdigit, text[t["start"]:t["end"]])) else "[TERM]"
        marks.append((t["start"], t["end"], "" if t["disclosure"] >= REMOVE else kind))
    out, at = [], 0
    for start, end, mark in sorted(marks):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


@any_columns
def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms taken out of ``text``, other columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "terms")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array([_cleaned(*row) for row in rows], pa.string())], ["_key", "_clean"])

    found = find_disclosures(docs).where("text is not null").withColumn("_key", text_key())
    clean = found.dropDuplicates(["_key"]).select("_key", "text", "spans", "terms").mapInArrow(run, "_key string, _clean string")
    keyed = docs.withColumn("_text_key", text_key())
    return keyed.join(clean, keyed["_text_key"] == clean["_key"], "left").select(
        *[F.coalesce("_clean", keyed["text"]).alias("text") if c == "text" else keyed[c] for c in docs.columns])


def document_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted by kind, and all spans with disclosing terms last."""
    found = find_disclosures(documents(spark, folder))
    base = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    terms = F.array_join(F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
              for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", F.when(base != "", base), F.when(terms != "", terms)).alias("spans"))
