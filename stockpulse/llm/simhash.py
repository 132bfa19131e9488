"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other are linked."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Rows that one task compares with each other; fuller groups are dealt out as pairs of blocks.
GROUP_LIMIT = 4096
# Fingerprints that may share a group by chance. Keys get longer with the collection to keep to it.
CHANCE_MEETINGS = 64

_SPACES = str.maketrans("\t\n\x0b\x0c\r", "     ")
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
# Reference fingerprints: rows of a Hadamard matrix, which are half of all bits away from each other.
PIVOTS = np.array([sum(((i & j).bit_count() & 1) << j for j in range(64)) for i in range(1, 33)], dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; zero if it has no word.

    A bit is set if more than half of the shingles' XXH64 values have it. A text with fewer words
    than a shingle takes is one shingle.
    """
    words = [w for w in (text or "").translate(_LOWER).translate(_SPACES).split(" ") if w]
    if not words:
        return 0
    data = [w.encode() for w in words]
    line = b" ".join(data)
    ends = np.cumsum([len(w) + 1 for w in data]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()[shingle_words - 1:] or [len(line)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[s:e], SEED) for s, e in zip(starts, ends)])
    counts = np.zeros(64, dtype=np.int64)
    values = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    for at in range(0, len(values), 1 << 16):
        counts += np.unpackbits(values[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, for each row."""
    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def link_group(values: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``limit`` bits in one group, by position.

    Spreads from each fingerprint over those not yet reached, so a dense group of n near copies
    yields n - 1 links and never all of its pairs.
    """
    table = pivot_table(values)
    rest = np.arange(len(values))
    links = []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            at = front.pop()
            # A distance to a pivot differs by no more than the fingerprints do: discard by table.
            maybe = np.abs(table[rest] - table[at]).max(axis=1) <= limit
            maybe[maybe] = np.bitwise_count(values[rest[maybe]] ^ values[at]) <= limit
            found = rest[maybe]
            links.extend((int(root), int(x)) for x in found)
            front.extend(found)
            rest = rest[~maybe]
    return links


def pivot_table(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)


def _link_sorted(keys: np.ndarray, values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys."""
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    a, b = [], []
    # Pairs make up nearly all groups: compare them all at once.
    pairs = edges[:-1][sizes == 2]
    table = np.abs(pivot_table(values[pairs]) - pivot_table(values[pairs + 1])).max(axis=1, initial=0) <= limit
    pairs = pairs[table]
    pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= limit]
    a.append(values[pairs])
    b.append(values[pairs + 1])
    for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
        group = values[start:start + size]
        if links := link_group(group, limit):
            first, second = np.array(links).T
            a.append(group[first])
            b.append(group[second])
    return np.concatenate(a), np.concatenate(b)


def bands_in_key(n_fingerprints: int, max_distance: int = MAX_DISTANCE) -> int:
    """The least number of bands a key must join so that groups stay small however many fingerprints there are."""
    joined = 2
    while n_fingerprints > CHANCE_MEETINGS * 2 ** (64 * joined / (max_distance + joined)):
        joined += 1
    return joined


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, group_limit: int = GROUP_LIMIT, joined: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` (distinct) at most ``max_distance`` bits apart.

    Fingerprints that differ in at most d bits agree in j of d + j bands, so each goes to one group
    for every choice of j bands (``joined``). A larger j gives the same links from more and smaller
    groups; see :func:`bands_in_key`. Within a group, pivot distances discard most pairs. A group beyond
    ``group_limit`` is cut into blocks, and each pair of blocks is compared in a group of its own:
    tasks stay bounded and no pair is missed.
    """
    bands = max_distance + joined
    cuts = [round(64 * i / bands) for i in range(bands + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in map(sum, itertools.combinations(masks, joined))]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    keyed = distinct.select("fp", F.explode(keys).alias("key"))
    # Few keys are too full; the join sends them to every task only if they are as few as expected.
    full = (keyed.groupBy("key").count().where(F.col("count") > group_limit)
            .select("key", F.ceil(F.col("count") * 2 / group_limit).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = (keyed.join(full, "key", "left").select("key", "fp", block.alias("own"), other.alias("other"))
             .select(F.when(F.col("own").isNull(), F.col("key"))
                     .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"), "fp"))

    def run(batches):
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held_keys = np.concatenate((held_keys, batch.column(0).to_numpy()))
                held = np.concatenate((held, batch.column(1).to_numpy().view(np.uint64)))
            if not len(held):
                continue
            # The last group may go on in the next batch.
            whole = len(held) if batch is None else int(np.searchsorted(held_keys, held_keys[-1]))
            if whole:
                a, b = _link_sorted(held_keys[:whole], held[:whole], max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
                held_keys, held = held_keys[whole:], held[whole:]

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included.
    Null and empty texts share the fingerprint zero and are linked like any others. Copies fold
    into one fingerprint before anything is compared. Empty input gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle_words), "simhash")
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash")
    links = near_links(distinct.select("fp"), max_distance, joined=bands_in_key(distinct.count(), max_distance))
    groups = connected_components(links)
    joined = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    named = joined.join(joined.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents with one of each group of near duplicates, that with the smallest ``doc_id``.

    Rows that repeat this id stay together. Columns are those of the input.
    """
    kept = (near_duplicates(docs, **options).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_kept")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
