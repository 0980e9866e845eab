"""Near-duplicate documents by SimHash, with meet-in-the-middle ball hashing.

Two fingerprints within the radius meet half way: every fingerprint emits all
its variants within half the radius, and equal variants are brought together
by a shuffle. For an odd radius one side must go one bit further. Two
fingerprints an odd distance apart differ in the parity of their bits, so it is
enough that those of odd parity do; and of the differing bits more than half
lie in the same 32, so it is enough to flip bits of one half together. The
shuffle goes by the other half, which these flips leave as it is, so they are
made after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import any_columns, documents, groups_of, one_row_each, small_batches, stored, text_bytes, with_text_key
from clickpulse.llm.components import components

SHINGLE = 3
RADIUS = 3
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a lower-cased text: a bit is set if over half of the shingles' hashes have it.

    Shingles are runs of ``shingle`` words joined by a space, repeats
    included; a shorter text is one shingle, one without words gives 0.
    """
    words = text.split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(0, len(words) - shingle)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(
        starts[:last + 1].tolist(), ends[min(shingle, len(words)) - 1:].tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint`` (its 64 bits as a long) and ``carry`` for every whole text; a null text has no words."""
    kept, kinds = ["doc_id", *carry], dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.array([fingerprint(t.lower(), shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found.view(np.int64))],
                                             [*kept, "fingerprint"])

    return docs.select(*kept, text_bytes()).mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in kept), "fingerprint long"]))


def flips(bits: range, n: int) -> np.ndarray:
    """Bit masks that flip ``n`` of ``bits``."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(bits, n)], dtype=np.uint64)


def steps(radius: int) -> list[tuple[np.uint64, np.ndarray, np.ndarray, np.ndarray]]:
    """How variants come about: the half by which they meet, flips in it, and flips in the other half that
    follow, those for every fingerprint and those for fingerprints of odd parity only.

    For an even radius all pairs meet by one half, for an odd one some only by the other.
    """
    near, low, high = radius // 2, range(32), range(32, 64)
    return [
        (np.bitwise_or.reduce(flips(half, 1)), flips(half, n), np.concatenate([flips(other, k) for k in range(near - n + 1)]),
         flips(other, near + 1) if radius % 2 and n == 0 else np.zeros(0, np.uint64))
        for half, other in ((low, high), (high, low))[:1 + radius % 2] for n in range(near + 1)]


def _part(variants: np.ndarray, parts: int) -> np.ndarray:
    """An evenly spread number below ``parts`` for every variant."""
    return ((variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def sent_variants(prints: DataFrame, radius: int = RADIUS, per_bucket: int = 2_000_000) -> DataFrame:
    """``bucket, variants, flips``: the variants that must travel to meet, packed by bucket, eight bytes each.

    Equal variants are equal in each half, and the bucket depends on one half
    only. So the flips in the other half need not travel. Together with them a
    bucket has about ``per_bucket`` variants, or less to leave room for uneven ones.
    """
    made = steps(radius)
    masks = np.concatenate([first for _, first, _, _ in made])
    halves = np.repeat([half for half, *_ in made], [len(first) for _, first, _, _ in made])
    each = sum(len(first) * (len(then) + len(odd) / 2) for _, first, then, odd in made)
    buckets = groups_of(int(prints.count() * each), per_bucket * 4 // 5)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(every), 16384):
                some = every[at:at + 16384]
                variants = masks[:, None] ^ some
                bucket = _part(variants & halves[:, None], buckets).ravel()
                order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
                names, starts = np.unique(bucket[order], return_index=True)
                ends = np.append(starts[1:], len(order))
                variants, used = variants.ravel()[order], np.repeat(np.arange(len(masks), dtype=np.uint32), len(some))[order]
                yield pa.RecordBatch.from_arrays([
                    pa.array(names.astype(np.int64)),
                    pa.array([variants[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    pa.array([used[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], ["bucket", "variants", "flips"])

    return prints.select("fingerprint").mapInArrow(spread, "bucket long, variants binary, flips binary")


def near_links(prints: DataFrame, radius: int = RADIUS, per_bucket: int = 2_000_000) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits, directly or over others.

    ``prints`` holds distinct longs in ``fingerprint``. Each bucket adds the
    flips that did not travel and compares about ``per_bucket`` variants at a
    time, also if very many fingerprints share a half. Those that meet are
    linked to the nearest of them only, so a dense group of k fingerprints adds
    k - 1 links, not all its pairs.
    """
    made = steps(radius)
    masks = np.concatenate([first for _, first, _, _ in made])
    step = np.repeat(np.arange(len(made)), [len(first) for _, first, _, _ in made])

    def linked(variants: np.ndarray, prints: np.ndarray, source: np.ndarray) -> pd.DataFrame:
        order = np.argsort(variants)
        same = variants[order][1:] == variants[order][:-1]
        met = order[np.append(same, False) | np.append(False, same)]
        at, prints = variants[met], prints[source[met]]
        order = np.lexsort((np.bitwise_count(at ^ prints), at))  # by variant, the fewest flips first
        at, prints = at[order], prints[order]
        first = np.append(True, at[1:] != at[:-1]) if len(at) else np.zeros(0, bool)
        head = prints[first][np.cumsum(first) - 1]
        close = (head != prints) & (np.bitwise_count(head ^ prints) <= radius)
        return pd.DataFrame({"a": head[close].view(np.int64), "b": prints[close].view(np.int64)}).drop_duplicates()

    def meet(packs: pd.DataFrame) -> pd.DataFrame:
        sent = np.frombuffer(b"".join(packs["variants"]), dtype=np.uint64)
        used = np.frombuffer(b"".join(packs["flips"]), dtype=np.uint32)
        prints, turns = sent ^ masks[used], []
        is_odd = np.bitwise_count(prints) % 2 == 1
        for k, (_, _, then, odd) in enumerate(made):
            here = step[used] == k
            for chosen, flipped in ((here, then), (here & is_odd, odd)):
                source = np.flatnonzero(chosen).astype(np.uint32)
                start = sent[source]
                turns += [(start, source, mask) for mask in flipped]
        parts = groups_of(sum(len(source) for _, source, _ in turns), per_bucket)
        links = []
        for part in range(parts):
            variants, sources = [], []
            for start, source, mask in turns:
                flipped = start ^ mask
                mine = _part(flipped, parts) == part if parts > 1 else slice(None)
                variants.append(flipped[mine])
                sources.append(source[mine])
            links.append(linked(np.concatenate(variants), prints, np.concatenate(sources)))
        return pd.concat(links).drop_duplicates()

    return sent_variants(prints, radius, per_bucket).groupBy("bucket").applyInPandas(meet, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint, component_id`` and ``carry`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``radius`` bits apart. Equal fingerprints count once, so groups of
    copies of any size cost one fingerprint; texts without words form one group.
    ``group_print``, a fingerprint of the group, tells groups apart whose smallest id is the same or missing.
    """
    found = stored(fingerprints(docs, shingle, carry), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = components(near_links(distinct, radius))
    grouped = stored(
        distinct.join(labels, distinct["fingerprint"] == labels["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "labels")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "component").select("fingerprint", "component_id", F.col("component").alias("group_print"))
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "group_print", *carry)


@any_columns
def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id left of each group of near copies, columns unchanged.

    A missing id stays only where its group has no other.
    """
    kept = near_groups(with_text_key(docs), carry=("_text_key",)).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return one_row_each(docs, kept.groupBy("group_print").agg(
        F.min("doc_id").alias("doc_id"), F.min("_text_key").alias("_text_key")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash in hex and the group of near copies it belongs to."""
    return near_groups(documents(spark, folder)).drop("group_print").withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
