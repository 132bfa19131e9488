"""Near-duplicate embeddings: cross-polytope buckets propose pairs, and the cosine decides."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stockpulse.llm.components import connected_components
from stockpulse.session import materialize

MIN_COSINE = 0.93
# Independent tables, rotations that make up one key, and buckets per table that a vector goes to.
# At a cosine of 0.93 in 64 dimensions, 99.5% of pairs share a bucket; closer pairs miss less.
TABLES = 6
ROTATIONS = 3
PROBES = 4
# Vectors that one task compares with each other; fuller buckets are dealt out as pairs of blocks.
BUCKET_LIMIT = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Each row times a Hadamard matrix, in d log d steps; d is a power of two."""
    rows, d = x.shape
    half = 1
    while half < d:
        pairs = x.reshape(rows, d // (2 * half), 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(rows, d)
        half *= 2
    return x


@functools.lru_cache(maxsize=8)
def _signs(d: int, tables: int) -> np.ndarray:
    """Random signs for three rounds of every rotation, the same in every process."""
    return np.random.default_rng(d).choice([-1.0, 1.0], (tables, ROTATIONS, 3, d))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision. Dividing by the largest part first avoids overflow."""
    x = np.asarray(vectors, np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def buckets(units: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Codes of the buckets of each unit vector, one column per table and probe.

    A rotated vector's code is the axis nearest to it, with its direction; a key joins the codes of
    several rotations. The next best keys take the second nearest axis where it lies nearly as close.
    """
    rows = np.arange(len(units))
    d = 1 << max(units.shape[1] - 1, 1).bit_length()
    padded = np.zeros((len(units), d))
    padded[:, :units.shape[1]] = units
    swaps = np.array(list(itertools.product((0, 1), repeat=ROTATIONS)))
    out = []
    for table, signs in enumerate(_signs(d, tables)):
        codes = np.empty((ROTATIONS, 2, len(units)), np.int64)
        gaps = np.empty((ROTATIONS, len(units)))
        for i, rounds in enumerate(signs):
            y = padded
            for sign in rounds:
                y = hadamard(y * sign)
            size = np.abs(y)
            first = size.argmax(axis=1)
            best = size[rows, first]
            size[rows, first] = -1
            second = size.argmax(axis=1)
            gaps[i] = 1 - size[rows, second] / best
            for rank, axis in enumerate((first, second)):
                codes[i, rank] = 2 * axis + (y[rows, axis] > 0)
        nearest = np.argsort(swaps @ gaps, axis=0, kind="stable")[:probes]
        keys = np.full((len(swaps), len(units)), table, np.int64)
        for i in range(ROTATIONS):
            keys = keys * (2 * d) + codes[i][swaps[:, i]]
        out.append(np.take_along_axis(keys, nearest, axis=0))
    return np.concatenate(out).T


def compare(units: np.ndarray, copies: np.ndarray, keys: list[np.ndarray], here: int, side: np.ndarray,
            min_cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links within one bucket: how many each vector has, and pairs that connect what is linked.

    Pairs that also meet in a bucket with a smaller key than ``here`` are counted there. ``side`` is
    zero throughout, or else only vectors of different sides are compared.
    """
    near = units @ units.T >= min_cosine
    np.fill_diagonal(near, False)
    if side[0]:
        near &= side[:, None] != side[None, :]
    counts = np.zeros(len(units), np.int64)
    some = np.flatnonzero(near.any(axis=1))
    if not len(some):
        return counts, []
    near = near[np.ix_(some, some)]
    smaller = [keys[i][keys[i] < here] for i in some]
    names, column = np.unique(np.concatenate(smaller), return_inverse=True)
    held = np.zeros((len(some), len(names)), np.float32)
    held[np.repeat(np.arange(len(some)), [len(k) for k in smaller]), column] = 1
    counts[some] = (near & (held @ held.T == 0)) @ copies[some]
    links = []
    rest = np.ones(len(some), bool)
    while rest.any():
        root = int(rest.argmax())
        rest[root] = False
        front = [root]
        while front:
            found = np.flatnonzero(near[front.pop()] & rest)
            rest[found] = False
            links += [(int(some[root]), int(some[x])) for x in found]
            front += found.tolist()
    return counts, links


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _in_buckets(distinct: DataFrame, tables: int, probes: int) -> DataFrame:
    """``node`` and ``key`` for every bucket of every vector. ``kind`` tells labels and dimensions apart."""
    def run(batches):
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                codes = buckets(unit_rows(_matrix(part.column(2))), tables, probes)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(list(codes), pa.list_(pa.int64()))], names=["node", "kind", "codes"])

    node = distinct.schema["node"].dataType.simpleString()
    return (distinct.select("node", "kind", "embedding").mapInArrow(run, f"node {node}, kind bigint, codes array<bigint>")
            .select("node", "kind", F.explode("codes").alias("code")).select("node", F.xxhash64("kind", "code").alias("key")))


def near_links(distinct: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, probes: int = PROBES,
               bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a``, ``b``, ``n`` among distinct vectors (``node``, ``kind``, ``embedding``, ``copies``).

    Rows without ``b`` say how many rows ``a`` is linked to, in parts to be summed; the others are links
    that connect each group. No pair is counted twice, and n vectors yield fewer than n links a bucket,
    however dense they lie. A bucket beyond ``bucket_limit`` is cut into blocks, and each pair of blocks
    is compared on its own, so tasks stay bounded and no pair is missed.
    """
    keyed = materialize(_in_buckets(distinct, tables, probes), "embedding-buckets")
    # Buckets of one vector propose nothing, and of buckets with the same vectors one is enough.
    shared = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                       F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y")).where("size > 1")
              .groupBy("size", "x", "y").agg(F.min("key").alias("key"))
              .select("key", F.when(F.col("size") > bucket_limit, F.ceil(F.col("size") * 2 / bucket_limit)).otherwise(1).cast("int").alias("blocks")))
    held = keyed.join(shared, "key").groupBy("node").agg(F.collect_list(F.struct("key", "blocks")).alias("held"))
    own, other = F.col("own"), F.col("other")
    dealt = (distinct.join(held, "node")
             .select("node", "kind", "embedding", "copies", F.col("held.key").alias("keys"), F.explode("held").alias("at"))
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("at.blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
             .select(F.xxhash64("at.key", F.least(own, other), F.greatest(own, other)).alias("group"), F.col("at.key").alias("key"), "kind",
                     F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"), "node", "embedding", "copies", "keys"))
    arrow_type = to_arrow_type(distinct.schema["node"].dataType)

    def run(batches):
        kept: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                kept.append(batch)
                if kept[0].column(0)[0] == batch.column(0)[-1]:
                    continue
            if not kept:
                continue
            table = pa.Table.from_batches(kept).combine_chunks()
            names = np.stack([table.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
            # The last group may go on in the next batch.
            kept = [] if batch is None else table.slice(cuts[-2]).to_batches()
            a, b, n = [], [], []
            for start, end in itertools.pairwise(cuts if batch is None else cuts[:-1]):
                if end - start < 2:
                    continue
                part = table.slice(start, end - start).to_batches()[0]
                counts, links = compare(unit_rows(_matrix(part.column(5))), part.column(6).to_numpy(),
                                        [keys.values.to_numpy() for keys in part.column(7)], part.column(1)[0].as_py(),
                                        part.column(3).to_numpy(), min_cosine)
                counted = np.flatnonzero(counts)
                first, second = np.array(links, np.int64).reshape(-1, 2).T
                a += part.column(4).take(pa.array(np.concatenate((counted, first)))).to_pylist()
                b += [None] * len(counted) + part.column(4).take(pa.array(second)).to_pylist()
                n += counts[counted].tolist() + [0] * len(first)
            yield pa.RecordBatch.from_arrays([pa.array(a, arrow_type), pa.array(b, arrow_type), pa.array(n, pa.int64())], names=["a", "b", "n"])

    node = distinct.schema["node"].dataType.simpleString()
    return dealt.repartition("group").sortWithinPartitions("group", "key", "kind").mapInArrow(run, f"a {node}, b {node}, n bigint")


def near_duplicates(vectors: DataFrame, *, min_cosine: float = MIN_COSINE, **options) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of ``vectors``.

    Two rows are linked if their labels are equal and the cosine of their ``embedding`` is at least
    ``min_cosine``, computed in double precision. ``n_links`` counts the rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, the row's own included, and a
    row is kept if that is its own. Every link found is right; far pairs of buckets may miss a few
    near the limit (see :data:`TABLES`).

    Equal vectors of a label are compared once and counted as often as they are stored. Rows without
    label, vector or ``vec_id``, and vectors that are empty, all zero, or hold a null or a number that
    isn't finite, link with nothing. Vectors of different lengths are never linked. Rows that repeat
    a ``vec_id`` with another vector share their links. Other columns are ignored; empty input gives
    an empty result.
    """
    part = F.col("embedding")
    good = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists(part, lambda x: x != 0)
            & ~F.exists(part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    # 128 bits name a vector and its label. Rows that link with nothing lack the second half and are dealt by id.
    named = vectors.select("vec_id", "label", "embedding", F.coalesce(good, F.lit(False)).alias("good")).select(
        "*", F.when(F.col("good"), F.xxhash64(F.lit(1), "label", "embedding")).otherwise(F.xxhash64("vec_id")).alias("h1"),
        F.when(F.col("good"), F.xxhash64(F.lit(2), "label", "embedding")).alias("h2"))
    distinct = materialize(
        named.where("good").groupBy("h1", "h2").agg(
            F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("kind")), "embeddings")
    found = materialize(near_links(distinct, min_cosine, **options), "embedding-links")
    counts = found.where(F.col("b").isNull()).groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where(F.col("b").isNotNull()).select("a", "b"))
    linked = (distinct.select("h1", "h2", "node", "copies").join(counts, F.col("node") == F.col("a"), "left")
              .join(groups.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
              .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return named.select("vec_id", "h1", "h2").join(linked, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(vectors: DataFrame, **options) -> DataFrame:
    """The rows with one vector of each group of near duplicates, that with the smallest ``vec_id``.

    Rows that repeat this id stay together, and so do rows without an id. Columns are those of the input.
    """
    gone = near_duplicates(vectors, **options).where(~F.col("kept")).select(F.col("vec_id").alias("_gone")).distinct()
    return vectors.join(gone, vectors["vec_id"] == gone["_gone"], "left_anti")
