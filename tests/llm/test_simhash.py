import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from clickpulse.llm import simhash
from clickpulse.llm.components import components
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints, radius):
    """Smallest key reachable, by comparing all pairs."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_match_the_definition(spark):
    texts = made_up(60) + ODD_TEXTS
    found = {r["doc_id"]: r["fingerprint"] for r in simhash.fingerprints(frame(spark, texts)).collect()}
    assert all(found[i] % 2**64 == fingerprint_by_hand(t) for i, t in enumerate(texts))


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    for radius in (1, 2, 3):
        prints = []
        for _ in range(25):  # chains whose steps are around the radius
            x = rng.getrandbits(64)
            for _ in range(6):
                prints.append(x)
                for bit in rng.sample(range(64), rng.randint(1, radius + 1)):
                    x ^= 1 << bit
        signed = np.array(sorted(set(prints)), dtype=np.uint64).view(np.int64).tolist()
        links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), radius, 50_000)
        labels = {r["node"]: r["component"] for r in components(links).collect()}
        want = groups_by_hand({p: p % 2**64 for p in signed}, radius)
        assert {p: labels.get(p, p) for p in signed} == want


def test_few_variants_travel(spark):
    rng = random.Random(5)
    prints = spark.createDataFrame([(rng.getrandbits(63),) for _ in range(200)], "fingerprint long")
    sent = simhash.sent_variants(prints, 3, 10_000)
    # By each half: the fingerprint itself and one variant per bit of the half.
    assert sent.agg(F.sum(F.octet_length("variants"))).first()[0] == 200 * 2 * 33 * 8
    assert sent.select("bucket").distinct().count() > 8


def test_many_fingerprints_with_the_same_half(spark):
    rng = random.Random(6)
    for shift in (0, 32):  # the same low half, then the same high half
        same, prints = rng.getrandbits(31) << shift, set()
        while len(prints) < 120:
            x = rng.getrandbits(31) << 32 - shift | same
            for _ in range(4):
                prints.add(x)
                for bit in rng.sample(range(64), rng.randint(1, 4)):
                    x ^= 1 << bit
        signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist()
        frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
        labels = {r["node"]: r["component"] for r in components(simhash.near_links(frame, 3, 5_000)).collect()}
        assert {p: labels.get(p, p) for p in signed} == groups_by_hand({p: p % 2**64 for p in signed}, 3)


def test_groups_of_documents(spark):
    base = made_up(1, longest=400, seed=9)[0] + " tail" * 3
    words = (base + " " + made_up(1, longest=400, seed=10)[0]).split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 40, 4)]
    texts = made_up(40) + near + [" ".join(words).upper()] + ODD_TEXTS
    rows = simhash.near_groups(frame(spark, texts)).collect()
    want = groups_by_hand({i: fingerprint_by_hand(t) for i, t in enumerate(texts)}, 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    left = simhash.without_near_copies(frame(spark, texts))
    assert left.count() == len(set(want.values()))


def test_empty_table(spark):
    assert simhash.near_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 100)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(100)}


def test_repeated_and_missing_ids_lose_no_other_text(spark):
    a, b, c = made_up(3, seed=4, longest=200)
    rows = [(1, t, None, None, None) for t in (a, b, a)] + [(None, t, None, None, None) for t in (b, c)]
    left = simhash.without_near_copies(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted(r["text"] for r in left) == sorted([a, b, c])
