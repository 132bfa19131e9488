"""Fill-in-the-middle examples: each text is cut in three and its middle moves to the end."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1
# How far a segment of the index may be off, so that a correction fits one byte.
MAX_ERROR = 127
# Bytes of text that are indexed at once; an index takes one byte for each code point.
PART_BYTES = 1 << 20


@dataclass(frozen=True)
class RankIndex:
    """Byte offsets of a text's code points, as line segments with corrections.

    Segment ``i`` starts at code point ``ranks[i]`` and byte ``offsets[i]`` and rises by ``slopes[i]``
    bytes a code point. It predicts each later offset to within :data:`MAX_ERROR`, and ``residuals``
    holds what is missing, so every offset is exact.
    """

    ranks: np.ndarray
    offsets: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, data: bytes, max_error: int = MAX_ERROR, part_bytes: int = PART_BYTES) -> "RankIndex":
        """Index all boundaries of ``data``, valid UTF-8, its end included."""
        raw = np.frombuffer(data, np.uint8)
        ranks, offsets, slopes, residuals = [], [], [], []
        done = 0
        for at in range(0, len(raw) + 1, part_bytes):
            part = raw[at:at + part_bytes]
            bounds = np.flatnonzero((part & 0xC0) != 0x80) + at
            if at + part_bytes > len(raw):
                bounds = np.append(bounds, len(raw))
            start, reach = 0, 1024
            while start < len(bounds):
                end, slope, reach = _longest_segment(bounds, start, reach, max_error)
                ranks.append(done + start)
                offsets.append(int(bounds[start]))
                slopes.append(slope)
                residuals.append((bounds[start:end] - _predict(bounds[start], slope, np.arange(end - start))).astype(np.int8))
                start = end
            done += len(bounds)
        return cls(np.array(ranks), np.array(offsets), np.array(slopes), np.concatenate(residuals))

    def __len__(self) -> int:
        """The text's length in code points."""
        return len(self.residuals) - 1

    def offset(self, rank: int) -> int:
        """Where code point ``rank`` starts; the text's length in bytes for the rank after the last."""
        i = int(np.searchsorted(self.ranks, rank, side="right")) - 1
        return int(_predict(self.offsets[i], self.slopes[i], rank - self.ranks[i]) + self.residuals[rank])


def _predict(offset, slope, steps):
    return offset + np.rint(slope * steps).astype(np.int64)


def _longest_segment(bounds: np.ndarray, start: int, reach: int, max_error: int) -> tuple[int, float, int]:
    """End and slope of the longest segment from ``start`` on, and how far to look for the next one.

    Every boundary allows a range of slopes; the segment goes on while these ranges have one in common.
    """
    while True:
        rise = bounds[start + 1:start + reach] - bounds[start]
        run = np.arange(1, len(rise) + 1)
        # Half a byte is left for rounding.
        low = np.maximum.accumulate((rise - max_error + 0.5) / run)
        high = np.minimum.accumulate((rise + max_error - 0.5) / run)
        fits = int(np.argmax(low > high)) if len(rise) and low[-1] > high[-1] else len(rise)
        if fits < len(rise) or start + reach >= len(bounds):
            slope = float((low[fits - 1] + high[fits - 1]) / 2) if fits else 0.0
            return start + fits + 1, slope, max(1024, 2 * fits)
        reach *= 2


@dataclass(frozen=True)
class Example:
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    n: int
    output: bytes


def make_example(doc_id: object, text: str | None, seed: int = SEED) -> Example:
    """One text's example. Cuts and form follow from ``seed`` and ``doc_id`` alone, so reruns agree.

    ``plain`` leaves the text as it is: if it is empty, holds a marker, or is one of the tenth that are
    drawn. ``psm`` gives prefix, suffix, middle; ``spm``, a fifth of the rest, suffix, prefix, middle.
    """
    data = (text or "").encode()
    index = RankIndex.fit(data)
    n = len(index)
    drawn = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not data or any(m in data for m in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= 100 - PLAIN_PERCENT:
        return Example("plain", None, None, n, data)
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b = index.offset(first), index.offset(last)
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if h4 % 100 < SUFFIX_FIRST_PERCENT:
        return Example("spm", first, last - first, n, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)))
    return Example("psm", first, last - first, n, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))


def restore(output: bytes, form: str) -> bytes:
    """The text that an example was made from."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    if form == "psm":
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def _map_examples(docs: DataFrame, seed: int, columns: dict[str, tuple[str, pa.DataType]], row) -> DataFrame:
    def run(batches):
        for batch in batches:
            rows = [row(make_example(i.as_py(), t.as_py(), seed)) for i, t in zip(batch.column(0), batch.column(1))]
            made = list(zip(*rows)) or [()] * len(columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(v, kind) for v, (_, kind) in zip(made, columns.values())]],
                                             names=["doc_id", *columns])

    schema = [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *[f"{name} {sql}" for name, (sql, _) in columns.items()]]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(schema))


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``form`` and ``text`` of each row's example (see :func:`make_example`).

    A null text counts as empty and stays ``plain``. Rows that repeat a ``doc_id`` draw the same numbers;
    a null one counts as an id of its own. Texts of any length are cut whole, and their index is fitted
    in parts. Other columns are ignored; empty input gives an empty result.
    """
    return _map_examples(docs, seed, {"form": ("string", pa.string()), "text": ("string", pa.string())},
                         lambda e: (e.form, e.output.decode()))


def example_digests(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """What :func:`fill_in_middle` makes of each row, in figures, with digests of it and of the text restored from it."""
    def digest(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    number, text = ("bigint", pa.int64()), ("string", pa.string())
    return _map_examples(
        docs, seed, {"n": number, "form": text, "prefix_chars": number, "middle_chars": number, "output_sha256": text, "restored_sha256": text},
        lambda e: (e.n, e.form, e.prefix_chars, e.middle_chars, digest(e.output), digest(restore(e.output, e.form))))
