"""Near-duplicate embeddings, fill-in-the-middle examples and importance resampling against brute force."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stockpulse.llm import embedding_links, fill_middle, resampling


def brute_links(rows, limit=0.93):
    """Rows linked to each row, and the least id it reaches, from all pairs."""
    def good(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or not good(a[1]) or not good(b[1]) or len(a[1]) != len(b[1]):
            return False
        return np.dot(a[1], b[1]) / (np.linalg.norm(a[1]) * np.linalg.norm(b[1])) >= limit

    near = {a[0]: [b[0] for b in rows if b[0] != a[0] and linked(a, b)] for a in rows}
    least = {i: i for i in near}
    for _ in near:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in near}
    return {i: (len(near[i]), least[i]) for i in near}


def vector_rows():
    rng = np.random.default_rng(1)
    rows = [(100, None, 1), (101, [], 1), (102, [0.0] * 20, 1), (103, [1.0, None] * 10, 1), (104, [math.nan] * 20, 1),
            (105, [math.inf] * 20, 1), (106, [1.0] * 20, None), (107, [1.0] * 20, None), (108, [1.0] * 3, 1), (109, [2.0] * 3, 1)]
    for group in range(4):
        centre = rng.normal(size=20)
        for i in range(25):
            # Some lie near the limit, some are copies, and one label cuts through each group.
            noise = rng.normal(size=20) * (0, 0.1, 0.3)[i % 3]
            rows.append((1000 + 97 * i % 100 + 100 * group, (centre + noise).tolist(), int(i == 7)))
    return rows


@pytest.mark.parametrize("bucket_limit", [4096, 6])
def test_embedding_links_match_all_pairs(spark, bucket_limit):
    rows = vector_rows()
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, node string, copies int")
    got = {r.vec_id: r for r in embedding_links.near_duplicates(vectors, bucket_limit=bucket_limit, tables=16).collect()}
    want = brute_links(rows)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    kept = embedding_links.drop_near_duplicates(vectors)
    assert kept.columns == vectors.columns and {r.vec_id for r in kept.collect()} == {i for i, (_, c) in want.items() if i == c}


def test_repeated_rows_and_empty_tables_of_embeddings(spark):
    schema = "vec_id long, embedding array<float>, label string"
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [3.0, 0.0], "a"), (None, [1.0, 0.0], "a")]
    got = embedding_links.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert embedding_links.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_most_pairs_at_the_limit_are_found():
    rng = np.random.default_rng(2)
    a = embedding_links.unit_rows(rng.normal(size=(2000, 64)))
    b = rng.normal(size=a.shape)
    b = embedding_links.unit_rows(b - (a * b).sum(axis=1, keepdims=True) * a)
    b = 0.93 * a + math.sqrt(1 - 0.93**2) * b
    met = [bool(np.intersect1d(x, y).size) for x, y in zip(embedding_links.buckets(a), embedding_links.buckets(b))]
    assert np.mean(met) > 0.98


ODD_TEXTS = [None, "", "a", "é", "no <M> marker", "<", "S>", "\x00\n\t", "😀é中a" * 700, "a" * 3000 + "中" * 3000 + "é" * 10]


def test_every_offset_of_the_index_is_exact():
    rng = random.Random(4)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice("aé中😀") * rng.randint(1, 900) for _ in range(9)) for _ in range(20)]
    for text in texts:
        for part_bytes in (1 << 20, 1000, 7):
            index = fill_middle.RankIndex.fit(text.encode(), part_bytes=part_bytes)
            assert len(index) == len(text)
            for rank in {0, len(text), *[rng.randint(0, len(text)) for _ in range(50)]}:
                assert index.offset(rank) == len(text[:rank].encode())


def test_examples_match_cuts_of_the_text(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS + ["".join(rng.choice("ab é中<>PSM") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    made = {r.doc_id: (r.form, r.text) for r in fill_middle.fill_in_middle(docs).collect()}
    digests = {r.doc_id: r for r in fill_middle.example_digests(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        drawn = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected, sizes = ("plain", text), (None, None)
        elif h[3] % 100 < 20:
            expected, sizes = ("spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"), (a, b - a)
        else:
            expected, sizes = ("psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"), (a, b - a)
        assert made[i] == expected
        assert (digests[i].n, digests[i].prefix_chars, digests[i].middle_chars) == (len(text), *sizes)
        assert digests[i].output_sha256 == hashlib.sha256(expected[1].encode()).hexdigest()
        assert digests[i].restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {form for form, _ in made.values()} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 5, 1])
def test_features_are_the_same_in_parts(monkeypatch, part_bytes):
    monkeypatch.setattr(resampling, "PART_BYTES", part_bytes)
    rng = random.Random(8)
    for text in [None, "", " - ", "É1x", *["".join(rng.choice("aB é-\n1") for _ in range(rng.randint(0, 40))) for _ in range(300)]]:
        parts = list(resampling.feature_buckets(text))
        n, features = plain_features(text)
        assert sum(k for k, _ in parts) == n
        assert Counter(b for _, found in parts for b in found.tolist()) == Counter(features)


def test_scores_and_ranks_match_a_plain_count(spark):
    rng = random.Random(9)
    texts = [None, "", "one word"] + [" ".join(rng.choice("river stone Cloud é-b winter maple".split()) for _ in range(rng.randint(10, 60))) for _ in range(200)]
    texts += texts[10:12]
    target = [None, "river stone river", "Maple"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(20, texts[20])]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    got = resampling.score_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    s, t = (Counter(f for x in of for f in plain_features(x)[1]) for of in ([x for _, x in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    want = []
    for i, text in rows:
        n, features = plain_features(text)
        weight = sum(map(gain, features))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    able = sorted((w for w in want if w[4] >= 20), key=lambda w: (-w[3], w[0]))
    drawn = able[:len(able) * 30 // 100]
    expected = [(*w[:4], rank) for rank, w in enumerate(drawn, 1)] + [(*w[:4], None) for w in set(want) - set(drawn)]
    result = [tuple(r) for r in got.collect()]
    assert len(result) == len(rows) and set(result) >= set(expected)
    kept = resampling.draw_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {w[0] for w in drawn}
    assert resampling.score_documents(docs.limit(0), docs).count() == 0
