"""Importance resampling: documents drawn as their n-grams make them likely in a target collection."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import materialize

BUCKETS = 10_000
SEED = 42
MIN_WORDS = 20
DRAW_PERCENT = 5
# Bytes of text that are split into words at once.
PART_BYTES = 1 << 20

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
# Bytes of longer UTF-8 sequences stay, so such characters belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of all runs of one to three words, for each part of a text.

    A bucket is the CRC-32 of the words, joined by a space, modulo :data:`BUCKETS`. A longer run's
    checksum goes on from that of the run without its last word.
    """
    data = (text or "").encode().translate(WORD_BYTES)
    one: list[int] = []
    two: list[int] = []
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PART_BYTES)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        at = end
        if not words:
            continue
        spaced = [b" " + w for w in words]
        # Runs that end in this part may start in the one before.
        singles = list(map(crc32, words))
        before = one + singles[:-1]
        pairs = list(map(crc32, spaced[len(words) - len(before):], before))
        before = two + pairs[:-1]
        triples = list(map(crc32, spaced[len(words) - len(before):], before))
        one, two = singles[-1:], pairs[-1:]
        yield len(words), np.array(singles + pairs + triples, np.int64) % BUCKETS


def count_features(docs: DataFrame) -> DataFrame:
    """``bucket`` and ``n``: how often the texts' features fall into each bucket."""
    def run(batches):
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py()):
                    counts.update(found.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], names=["bucket", "n"])

    return docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """What one feature of each bucket adds to a document's weight: its log-likelihood ratio in thousandths.

    Both collections are counted whole. What comes to the driver is one row for each bucket.
    """
    counts = np.zeros((2, BUCKETS), np.int64)
    for row in count_features(docs).withColumn("of", F.lit(0)).unionByName(count_features(target).withColumn("of", F.lit(1))).collect():
        counts[row.of, row.bucket] = row.n
    (s, t), (all_s, all_t) = counts.tolist(), counts.sum(axis=1).tolist()
    return np.array([math.floor(1000 * math.log((b + 1) * (all_s + BUCKETS) / ((a + 1) * (all_t + BUCKETS)))) for a, b in zip(s, t)], np.int64)


def noise(doc_id: object, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, which turns picking the highest scores into drawing by weight."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, target: DataFrame, *, seed: int = SEED, min_words: int = MIN_WORDS,
                    percent: int = DRAW_PERCENT) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row of ``docs``.

    ``weight`` tells how much likelier the text's runs of one to three words are in ``target`` than in
    ``docs``. Of the rows with at least ``min_words`` words, ``percent`` in a hundred with the highest
    scores are drawn and ranked; ties go to the smaller ``doc_id``. The others have no rank.

    A null text has no words. Rows that repeat a ``doc_id`` get the same noise and are drawn one by one.
    Texts of any length are read whole, in parts. Other columns are ignored. An empty ``docs`` gives an
    empty result; with an empty ``target`` rare features weigh most.
    """
    gains = bucket_gains(docs, target)

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = features = weight = 0
                for n, found in feature_buckets(text.as_py()):
                    words, features, weight = words + n, features + len(found), weight + int(gains[found].sum())
                rows.append((words >= min_words, features, weight, weight + noise(doc_id, seed)))
            made = list(zip(*rows)) or [()] * 4
            kinds = (pa.bool_(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(v, k) for v, k in zip(made, kinds)]],
                                             names=["doc_id", "eligible", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, eligible boolean, n_features bigint, weight bigint, score bigint")
    # Sorted over all tasks; a row's number tells its task and its place there.
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("n_features")]
    placed = materialize(materialize(scored, "resampling").repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()), "resampling")
    part = F.shiftright("place", 33)
    tasks = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible_here"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.floor(F.sum("eligible_here").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(starts, part == F.col("part")).select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).cast("long").alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that :func:`score_documents` draws, with the input's columns. Rows that repeat a drawn id all stay."""
    drawn = score_documents(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")
