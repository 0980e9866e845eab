import hashlib
import math
import random
import re
from collections import Counter

from clickpulse.llm import sanitisation
from clickpulse.llm.common import documents
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def spans_by_hand(text):
    """The patterns as they are stated; slow on long runs."""
    def digits(m):
        return re.sub("[^0-9]", "", m)

    def luhn(d):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(d))]
        return sum(x // 10 + x % 10 for x in doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, rule, holds in rules for m in re.finditer(rule, text) if holds(m[0])]


def test_spans_match_the_stated_patterns():
    rng = random.Random(4)
    # Made-up addresses and numbers; 4111 1111 1111 1111 is the usual test card number.
    pieces = ["a@b.c", "x.y@d-e.org", "@", ".", "-", " ", "+49 (30) 1234-567", "10.0.0.255", "1.2.3.400", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "7", "12", "é", "(", "+1", "foo", "%", "_", "0000000000000000", "日"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert sanitisation.personal_spans(text) == spans_by_hand(text), text
    assert sanitisation.personal_spans("1" * 200_000 + "a" * 200_000 + "@") == []
    assert sanitisation.personal_spans("1.2.3." + "0" * 5000 + "255") == [("ip", 0, 5009)]


def test_terms_that_occur_only_with_an_entity(spark):
    # Made-up people and addresses.
    plain = made_up(60)
    told = [f"{plain[i]} write to jo@example.org about the Bluebird{',' * (i % 2)} {plain[i + 9]}" for i in range(6)]
    copies = [f"same words beside nightowl ann@example.org {i}" for i in range(6)]
    texts = plain + [t + " about write" for t in plain] + told + copies + ODD_TEXTS
    docs = frame(spark, texts)
    rows = {r["doc_id"]: r for r in sanitisation.find_disclosures(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        terms = {text[t["start"]:t["end"]] for t in rows[i]["terms"]}
        assert terms == ({"Bluebird"} if text in told else set())
        assert [tuple(s) for s in rows[i]["spans"]] == spans_by_hand(text or "")
    clean = sanitisation.sanitised(docs)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    text = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert text[0] == texts[0]
    assert "[EMAIL]" in text[120] and "Bluebird" not in text[120] and "jo@" not in text[120]


def test_terms_of_a_signature(spark):
    # A made-up person, project and address, always in the same words.
    signature = "Regards, Jane Miller, Falcon Project, jane@example.org"
    plain = made_up(80, seed=3)
    signed = [f"{a} {b}\n{signature}" for a, b in zip(plain[:8], plain[8:16])]
    docs = frame(spark, plain + [t + " regards project" for t in plain] + signed)
    rows = {r["doc_id"]: r["terms"] for r in sanitisation.find_disclosures(docs).collect()}
    for i, text in enumerate(signed):
        assert {text[t["start"]:t["end"]] for t in rows[160 + i]} == {"Jane", "Miller", "Falcon"}


def test_report_of_a_folder(spark, odd_dir):
    rows = sanitisation.document_disclosures(spark, odd_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in documents(spark, odd_dir).collect()}
    assert len(rows) == len(texts)
    for r in rows:
        base = spans_by_hand(texts[r["doc_id"]] or "")
        line = ",".join(":".join(map(str, s)) for s in base)
        assert r["base_sha256"] == hashlib.sha256(line.encode()).hexdigest() and r["spans"].startswith(line)
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [
            sum(s[0] == k for s in base) for k in sanitisation.KINDS[:4]]


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert sanitisation.find_disclosures(empty).count() == 0
    assert sanitisation.sanitised(empty).count() == 0


def disclosures_by_hand(texts):
    """Per text, the terms that disclose one of its entities and how much, where no passage is in two texts."""
    spans = [spans_by_hand(t) for t in texts]
    entities = [set(sanitisation.entities_of(t, s)) for t, s in zip(texts, spans)]
    words = [{sanitisation.term_of(w) for w in t.split()} for t in texts]
    n_docs = Counter(w for some in words for w in some)
    free = []
    for text, found in zip(texts, spans):
        for _, start, end in found:
            text = text[:start] + "\0" * (end - start) + text[end:]
        free.append({sanitisation.term_of(w) for w in text.split() if "\0" not in w and len(sanitisation.term_of(w)) > 2})
    out = [{} for _ in texts]
    for entity in set().union(*entities):
        holders = [k for k, some in enumerate(entities) if entity in some]
        for term in set().union(*(free[k] for k in holders)):
            both = [k for k in holders if term in free[k]]
            by_chance = len(n_docs) * (len(holders) / len(texts)) ** len(both)
            if len(both) < sanitisation.LEAST_DOCUMENTS or by_chance > sanitisation.BY_CHANCE:
                continue
            share = math.log(len(both) * len(texts) / (len(holders) * n_docs[term])) / math.log(len(texts) / len(holders))
            if share >= sanitisation.GENERALISE:
                for k in both:
                    out[k][term] = max(share, out[k].get(term, 0))
    return out


def test_disclosure_equals_counting_by_hand(spark):
    # Made-up people: each of a few addresses, networks and mail domains goes with words of its own, more or less.
    rng = random.Random(11)
    texts = made_up(900, seed=12, vocabulary=4000)
    for k in range(0, 900, 6):
        who = rng.randint(0, 5)
        beside = f"project{who} site{who % 2} desk{rng.randint(0, 9)}"
        texts[k] += f" {beside} p{rng.randint(0, 2)}@mail{who}.example.org {who}.1.2.{rng.randint(1, 9)}"
        texts[k + 1] += f" project{who}" * (rng.random() < 0.04)
    want = disclosures_by_hand(texts)
    assert sum(map(bool, want)) > 100
    for r in sanitisation.find_disclosures(frame(spark, texts)).collect():
        got = {sanitisation.term_of(r["text"][t["start"]:t["end"]]): round(t["disclosure"], 9) for t in r["terms"]}
        assert got == {term: round(share, 9) for term, share in want[r["doc_id"]].items()}
