"""Removal of long strings that repeat across documents, found on Burrows-Wheeler transforms.

A corpus is too large for one suffix array, so equal strings are first brought together. Every
window of the minimum length is owned by its anchor, the least hash of the short strings in it.
Equal windows have equal anchors, wherever they stand. Anchors that one document alone has are left
aside; around the others, the stretch of windows an anchor owns is sent to the anchor's bucket.
There the distinct stretches form one string, whose transform is expanded to find equal windows.

A short common line gives its anchor a different stretch in every document. Such a crowded anchor is
not brought together: each of its windows travels alone under a hash of all its bytes, which spreads
them over the buckets, and equal windows still meet.

Texts are handled in blocks of bounded size. A block sends an anchor or a stretch once, however many
of its documents hold it, and gets one answer. So a passage found in every third document costs a
bucket one entry per block and not one per document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BYTES = 50
ANCHOR_BYTES = 16
# Text in one block; memory for a block is about 60 times as much.
BLOCK_BYTES = 4 << 20
# Distinct stretches that go through one transform.
PORTION_BYTES = 128 << 10
# Distinct stretches from which on an anchor is crowded; together they have up to 84 times as many bytes.
CROWDED = 32 << 10

_ODD = np.uint64(0x9E3779B97F4A7C15)
# Anchors travel as six bytes. Should two fall together, their stretches are compared in vain.
_ANCHOR_BITS = np.uint64((1 << 48) - 2)
_NO_ID = np.iinfo(np.int64).max


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, in byte order."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * _ODD
    return value ^ (value >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done, out = 1, values
    while done * 2 <= width:
        out, done = np.minimum(out[:-done], out[done:]), done * 2
    rest = width - done
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int):
    """Anchor, start and end of each stretch whose windows share an anchor; texts lie at starts to ends."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return np.empty(0, np.uint64), none, none
    eight = _eight(data)
    hashes = _mix(_mix(eight[:-8]) + eight[8:])[:len(data) - ANCHOR_BYTES + 1]
    least = _sliding_min(hashes, length - ANCHOR_BYTES + 1)
    change = np.zeros(len(least) + 1, np.int8)
    long = ends - starts >= length
    inside = np.zeros(len(least) + 1, np.int8)
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    change[1:-1] = least[1:] != least[:-1]
    change[starts[long]] = 1
    first = np.flatnonzero(change[:-1].astype(bool) & inside)
    # A stretch ends where the next one starts or its text has no more whole window.
    text_end = ends[long][np.searchsorted(starts[long], first, side="right") - 1]
    following = np.append(first[1:], len(data))
    last = np.minimum(following - 1, text_end - length)
    return least[first] & _ANCHOR_BITS, first, last + length


def _digests(data: np.ndarray, anchors: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch, that tells the stretches of one block apart."""
    powers = np.multiply.accumulate(np.full(len(data) + 1, _ODD, np.uint64))
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    back = np.multiply.accumulate(np.full(len(data) + 1, inverse, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(data.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)))
    return _mix((sums[last] - sums[first]) * back[first] + _mix(anchors) + (last - first).astype(np.uint64))


def count_distinct(data: np.ndarray, first: np.ndarray, last: np.ndarray, cuts: np.ndarray, exact_from: int = 16) -> np.ndarray:
    """How many distinct stretches each group has; groups start at ``cuts``. Small groups count copies too."""
    count = np.diff(np.append(cuts, len(first))).astype(np.int32)
    large = np.flatnonzero(count >= exact_from)
    raw = data.tobytes() if len(large) else b""
    for i, at in zip(large.tolist(), cuts[large].tolist()):
        part = slice(at, at + int(count[i]))
        count[i] = len({raw[a:b] for a, b in zip(first[part].tolist(), last[part].tolist())})
    return count


def single_windows(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int):
    """Each window of the stretches alone: a hash of its bytes with the lowest bit set, its start and end."""
    count = last - first - length + 1
    at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    eight, key = _eight(data), np.full(len(at), _ODD)
    for step in [*range(0, length - 8, 8), length - 8]:
        key = _mix(key + eight[at + step])
    return (key & _ANCHOR_BITS) | np.uint64(1), at, at + length


def equal_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and for each whether it starts a new group of equal windows.

    Suffixes are sorted by doubling, deep enough for ``length``. Then the intervals of rows that
    share a prefix are expanded on the Burrows-Wheeler transform: a row's interval, extended
    backward by the row's preceding byte, gives the intervals one byte longer. Prefixes of up to
    eight bytes are compared as one number; from there on common prefixes of 9, 10, 11, ... bytes
    come to light in turn, and the search stops at ``length``.
    """
    eight = _eight(data)
    rank_of, depth = eight, 8
    while True:
        order = np.argsort(rank_of)
        ordered = rank_of[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1]))).astype(np.uint64)
        if depth >= length + 1:
            break
        ahead = np.concatenate((rank[depth:] + np.uint64(1), np.zeros(min(depth, len(data)), np.uint64)))
        rank_of, depth = (rank << np.uint64(32)) | ahead, depth * 2
    transform = data[order - 1]
    extended = np.argsort(transform, kind="stable")
    known = min(length, 8)
    head = eight[order] >> np.uint64(64 - 8 * known)
    starts = np.concatenate(([True], head[1:] != head[:-1]))
    interval, moved = np.empty(len(data), np.int32), np.empty(len(data), np.int32)
    for _ in range(known, length):
        np.cumsum(starts, dtype=np.int32, out=interval)
        np.take(interval, extended, out=moved, mode="clip")
        starts[1:] |= moved[1:] != moved[:-1]
    return order, starts


def least_owner(pieces: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each window of each piece, the least owner among all pieces that hold the same window."""
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - 1 - np.arange(len(data))
    owner = np.where(left >= length, np.repeat(owners, sizes), _NO_ID)
    order, starts = equal_windows(data, length)
    at = np.flatnonzero(starts)
    least = np.empty(len(data), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], at), np.diff(np.append(at, len(data))))
    return [least[e - s:e - length] for s, e in zip(sizes, ends)]


def _texts(table: pa.Table):
    """Ids (null: larger than any other), all text bytes, and where each text starts and ends."""
    ids = table.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
    texts = [t.as_buffer() for t in table.column("text").cast(pa.large_binary()).fill_null(b"")]
    sizes = np.array([t.size for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(sizes)
    return ids, data, ends - sizes, ends


def _packed(columns: dict[str, np.ndarray | list], by: np.ndarray, name: str, **fixed) -> pa.Table:
    """One row for each value of ``by``, each column's values there packed into bytes; lists hold bytes."""
    order = np.argsort(by, kind="stable")
    cuts = np.flatnonzero(np.concatenate(([True], by[order][1:] != by[order][:-1]))) if len(by) else np.empty(0, int)
    out = {name: pa.array(by[order][cuts].astype(np.int64))}
    out |= {k: pa.array(np.full(len(cuts), v, np.int64)) for k, v in fixed.items()}
    for key, values in columns.items():
        if isinstance(values, list):
            parts = [pa.compress(b"".join(values[i] for i in part), "zstd", asbytes=True) for part in np.split(order, cuts[1:])] if len(cuts) else []
        else:
            values = values[order]
            if key == "anchors":
                values = values.view(np.uint8).reshape(-1, 8)[:, :6]
            parts = [p.tobytes() for p in np.split(values, cuts[1:])] if len(cuts) else []
        out[key] = pa.array(parts, pa.binary())
    return pa.table(out)


def _column(table: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a column, and the row each came from."""
    parts = [np.frombuffer(x.as_buffer() if x.is_valid else b"", np.uint8 if name == "anchors" else kind) for x in table.column(name)]
    if name == "anchors":
        parts = [np.pad(p.reshape(-1, 6), ((0, 0), (0, 2))).view(np.uint64).ravel() for p in parts]
    if not parts:
        return np.empty(0, kind), np.empty(0, np.int64)
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES,
                   crowded: int = CROWDED) -> DataFrame:
    """Texts without the bytes that a document with a smaller ``doc_id`` has too.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
    smaller id. Strings are judged on the input, and never reach across documents. Returns for each
    row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256``, and
    ``removed``, the runs as [start, end) byte offsets. Null texts count as empty; a null id is
    larger than all others; rows with the same id do not remove each other's text. Anchors with more
    than ``crowded`` distinct stretches are compared window by window; the result is the same.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    buckets = np.uint64(blocks)
    blocked = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def anchors_of(table: pa.Table) -> pa.Table:
        ids, data, starts, ends = _texts(table)
        anchors, first, last_byte = stretches(data, starts, ends, length)
        owner = ids[np.searchsorted(ends, first, side="right")]
        order = np.lexsort((owner, anchors))
        anchors, owner = anchors[order], owner[order]
        at = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1]))) if len(anchors) else np.empty(0, int)
        # An anchor of several documents of the block is marked by its lowest bit.
        last = np.append(at[1:], len(anchors)) - 1
        shared = (owner[at] != owner[last]).astype(np.uint64) if len(at) else np.empty(0, np.uint64)
        values = anchors[at] | shared
        counts = count_distinct(data, first[order], last_byte[order], at)
        block = table.column("block")[0].as_py()
        return _packed({"anchors": values, "counts": counts}, (values >> np.uint64(1)) % buckets, "bucket", block=block)

    def shared_anchors(table: pa.Table) -> pa.Table:
        values, row = _column(table, "anchors", np.uint64)
        plain = values & ~np.uint64(1)
        order = np.argsort(plain, kind="stable")
        ordered = plain[order]
        at = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        sizes = np.diff(np.append(at, len(values)))
        repeated = (sizes > 1) | (np.maximum.reduceat(values[order] & np.uint64(1), at) > 0)
        full = np.add.reduceat(_column(table, "counts", np.int32)[0][order].astype(np.int64), at) > crowded
        # The lowest bit now says that the anchor is crowded.
        plain[order] |= np.repeat(full, sizes).astype(np.uint64)
        kept = order[np.repeat(repeated, sizes)]
        blocks_of = table.column("block").to_numpy()
        return _packed({"anchors": plain[kept]}, blocks_of[row[kept]], "block").select(["block", "anchors"])

    def shared_stretches(table: pa.Table, replies: pa.Table):
        """The block's texts and its stretches around shared anchors, with their digests."""
        ids, data, starts, ends = _texts(table)
        anchors, first, last = stretches(data, starts, ends, length)
        told = _column(replies, "anchors", np.uint64)[0]
        full = (told & np.uint64(1)).astype(bool)
        wanted = np.isin(anchors, told[~full])
        if full.any():
            split = np.isin(anchors, told[full] & ~np.uint64(1))
            alone = single_windows(data, first[split], last[split], length)
            anchors, first, last = (np.concatenate((x[wanted], y)) for x, y in zip((anchors, first, last), alone))
        else:
            anchors, first, last = anchors[wanted], first[wanted], last[wanted]
        owner = np.searchsorted(ends, first, side="right")
        return ids, data, starts, ends, anchors, first, last, owner, _digests(data, anchors, first, last)

    def send_stretches(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows or not replies.num_rows:
            return pa.table({"bucket": pa.array([], pa.int64()), "block": pa.array([], pa.int64()), **{
                k: pa.array([], pa.binary()) for k in ("anchors", "digests", "owners", "sizes", "pieces")}})
        ids, data, _, _, anchors, first, last, owner, digests = shared_stretches(table, replies)
        order = np.lexsort((ids[owner], digests))
        at = np.flatnonzero(np.concatenate(([True], digests[order][1:] != digests[order][:-1]))) if len(order) else order
        # A negative size says that one row of the block alone holds the stretch.
        alone = np.where(np.diff(np.append(at, len(order))) == 1, -1, 1)
        order = order[at]
        raw = data.tobytes()
        anchors = anchors[order]
        # Single windows are told apart by their hashes and need no text.
        text_end = np.where(anchors & np.uint64(1), first[order], last[order])
        pieces = [raw[a:b] for a, b in zip(first[order].tolist(), text_end.tolist())]
        return _packed({"anchors": anchors, "digests": digests[order], "owners": ids[owner[order]],
                        "sizes": (alone * (last[order] - first[order])).astype(np.int32), "pieces": pieces},
                       (anchors >> np.uint64(1)) % buckets, "bucket", block=table.column("block")[0].as_py())

    def find_owners(table: pa.Table) -> pa.Table:
        anchors, row = _column(table, "anchors", np.uint64)
        digests, owners = _column(table, "digests", np.uint64)[0], _column(table, "owners", np.int64)[0]
        sizes = _column(table, "sizes", np.int32)[0].astype(np.int64)
        single, sizes = sizes < 0, np.abs(sizes)
        held = np.where(anchors & np.uint64(1), 0, sizes)
        ends = np.cumsum(held)
        raw = b"".join(pa.decompress(x.as_py(), int(n), "zstd", asbytes=True) for x, n in
                       zip(table.column("pieces"), np.bincount(row, held, table.num_rows)) if n)
        # Equal stretches fold into one, with the least document that holds it.
        order = np.lexsort((owners, digests, anchors))
        fresh = np.concatenate(([True], (digests[order][1:] != digests[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])))
        one = order[fresh]
        belongs = np.empty(len(order), np.int64)
        belongs[order] = np.cumsum(fresh) - 1
        # An anchor with a single stretch has nothing to be compared with.
        own = anchors[one]
        alone = np.concatenate(([True], own[1:] != own[:-1])) & np.concatenate((own[1:] != own[:-1], [True]))
        alone |= (own & np.uint64(1)).astype(bool)
        answers = [None] * len(one)
        several = np.flatnonzero(~alone)
        # Different anchors never share a window, so they are taken in portions that fit a CPU's cache.
        changes = np.concatenate(([True], own[several][1:] != own[several][:-1])) if len(several) else several
        portion = np.cumsum(sizes[one[several]]) // PORTION_BYTES
        portion = portion[np.maximum.accumulate(np.where(changes, np.arange(len(several)), 0))] if len(several) else portion
        for part in np.split(several, np.flatnonzero(np.diff(portion)) + 1):
            pieces = [raw[e - s:e] for e, s in zip(ends[one[part]].tolist(), sizes[one[part]].tolist())]
            for i, found in zip(part.tolist(), least_owner(pieces, owners[one[part]], length) if pieces else []):
                answers[i] = found
        # Runs of windows with the same least document, for each distinct stretch.
        run_at, run_to, run_owner, runs = [], [], [], np.ones(len(one), np.int64)
        for i, found in enumerate(answers):
            if found is None:
                run_at.append([0])
                run_to.append([sizes[one[i]] - length + 1])
                run_owner.append([owners[one[i]]])
            else:
                at = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
                run_at.append(at)
                run_to.append(np.append(at[1:], len(found)))
                run_owner.append(found[at])
                runs[i] = len(at)
        at, to, who = (np.concatenate(x).astype(np.int64) for x in (run_at, run_to, run_owner))
        offset = np.cumsum(runs) - runs
        count = runs[belongs]
        take = np.repeat(offset[belongs] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        # What no earlier document has needs no answer.
        told = np.flatnonzero((who[take] < np.repeat(owners, count)) | ~np.repeat(single, count))
        take, blocks_of = take[told], np.repeat(table.column("block").to_numpy()[row], count)[told]
        return _packed({"digests": np.repeat(digests, count)[told], "run_at": at[take].astype(np.int32), "run_to": to[take].astype(np.int32), "owners": who[take]},
                       blocks_of, "block")

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({f: pa.array([], t) for f, t in result.items()})
        ids, data, starts, ends, _, first, _, owner, digests = shared_stretches(table, replies)
        known = _column(replies, "digests", np.uint64)[0]
        order = np.argsort(known, kind="stable")
        known = known[order]
        run_at, run_to, least = (_column(replies, k, t)[0][order] for k, t in
                                 (("run_at", np.int32), ("run_to", np.int32), ("owners", np.int64)))
        low, high = np.searchsorted(known, digests), np.searchsorted(known, digests, side="right")
        count = high - low
        take = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        who = np.repeat(owner, count)
        gone = least[take] < ids[who]
        begin = np.repeat(first, count)
        cover = np.zeros(len(data) + 1, np.int32)
        np.add.at(cover, (begin + run_at[take])[gone], 1)
        np.add.at(cover, (begin + run_to[take] + length - 1)[gone], -1)
        removed = np.cumsum(cover[:-1]) > 0
        rows = []
        for s, e in zip(starts.tolist(), ends.tolist()):
            flags = removed[s:e]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
            kept = data[s:e][~flags] if len(edges) else data[s:e]
            rows.append((e - s, int(flags.sum()), len(edges) // 2, hashlib.sha256(kept.tobytes()).hexdigest(), edges.reshape(-1, 2).tolist()))
        columns = list(zip(*rows))
        return pa.table([table.column("doc_id").cast(pa.int64()), *[pa.array(c, t) for c, t in zip(columns, list(result.values())[1:])]], names=list(result))

    result = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
              "kept_sha256": pa.string(), "removed": pa.list_(pa.list_(pa.int64()))}
    # The same grouped texts feed three steps; Spark shuffles them once and reads them again.
    texts = blocked.groupBy("block")
    asked = texts.applyInArrow(anchors_of, "bucket long, block long, anchors binary, counts binary")
    shared = asked.groupBy("bucket").applyInArrow(shared_anchors, "block long, anchors binary")
    sent = texts.cogroup(shared.groupBy("block")).applyInArrow(
        send_stretches, "bucket long, block long, anchors binary, digests binary, owners binary, sizes binary, pieces binary")
    answers = sent.groupBy("bucket").applyInArrow(find_owners, "block long, digests binary, run_at binary, run_to binary, owners binary")
    replies = shared.unionByName(answers, allowMissingColumns=True)
    return texts.cogroup(replies.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<long>>")
