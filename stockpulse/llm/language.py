"""Language of texts, word by word, with a linear-chain conditional random field."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
FOLDS = 5
# Labelled documents per language that the field is fitted on.
SAMPLE_DOCS = 150
# Words of one training sequence, and of each stretch of one language within it.
SEQUENCE_WORDS = 48
STRETCH_WORDS = (6, 48)
TRAINING_SEQUENCES = 2000
FEATURES = 1 << 15
LEXICON_WORDS = 20_000
# Words that a Python worker remembers, and table cells that one forward-backward pass holds.
KNOWN_WORDS = 200_000
PASS_CELLS = 300_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NO_LETTER = re.compile(r"[^\w\n]+|[\d_]+")


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text is divisible by five."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words at once: the index of the word, the feature, and a scale per word.

    A word's letters, between marks for its start and end, give character n-grams of two to four;
    those with a mark are its affixes. A word that the lexicon has adds its entry. N-grams are
    hashed. Scaling by the root of their number keeps long words from outweighing their neighbours.
    """
    cores = _NO_LETTER.sub("", "\n".join(words).lower())
    code = np.frombuffer(f"\n{cores}\n".encode("utf-32-le"), np.uint32).astype(np.uint64)
    mark = code == 10
    word_at = np.cumsum(mark) - 1
    owners, features = [], []
    for n in (2, 3, 4):
        size = len(code) - n + 1
        if size <= 0:
            continue
        hashed = np.full(size, n, np.uint64)
        inner = ~(mark[:size] & mark[n - 1:]) if n == 2 else np.ones(size, bool)
        for i in range(n):
            hashed = (hashed ^ code[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
            if 0 < i < n - 1:
                inner &= ~mark[i:i + size]
        owners.append(word_at[:size][inner])
        features.append((hashed[inner] % np.uint64(FEATURES)).astype(np.int64))
    entries = np.array([lexicon.get(c, -1) for c in cores.split("\n")])
    listed = np.flatnonzero(entries >= 0)
    owner = np.concatenate([*owners, listed])
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(words)), 1))
    return owner, np.concatenate([*features, FEATURES + entries[listed]]), scale


@dataclass
class LanguageField:
    """A fitted field: weights of features, transitions and first labels, and the word lexicon."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray
    lexicon: dict[str, int]

    def scores(self, words: list[str]) -> np.ndarray:
        """How well each word fits each label; zero for words without a letter."""
        owner, feature, scale = word_features(words, self.lexicon)
        return np.stack([np.bincount(owner, self.weights[feature, j], len(words)) * scale
                         for j in range(len(self.labels))], axis=1).astype(np.float32)


def marginals(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, start: np.ndarray,
              pairs: bool = False):
    """Chance of each label at each word by the forward-backward algorithm.

    ``emissions``: scores by position, sequence and label, padded; sequences are sorted by falling
    length. With ``pairs`` also the expected transitions, summed, and the chances' log-likelihood base.
    """
    steps, n, k = emissions.shape
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    move, first = np.exp(transitions), np.exp(start)
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # sequences longer than each position
    forward = np.zeros_like(local)
    forward[0] = local[0] * first
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        a = active[t]
        x = (forward[t - 1, :a] @ move) * local[t, :a]
        forward[t, :a] = x / x.sum(axis=1, keepdims=True)
    back = np.ones((n, k), local.dtype)
    expected = np.zeros((k, k))
    for t in range(steps - 1, 0, -1):
        a = active[t]
        ahead = local[t, :a] * back[:a]
        if pairs:
            joint = forward[t - 1, :a, :, None] * move * ahead[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        x = ahead @ move.T
        forward[t, :a] *= back[:a]
        forward[t, :a] /= forward[t, :a].sum(axis=1, keepdims=True)
        back[:a] = x / x.sum(axis=1, keepdims=True)
    forward[0] *= back
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    return (forward, expected) if pairs else forward


def fit_field(samples: list[tuple[str, str]], rounds: int = 40, seed: int = 7) -> LanguageField:
    """Fit the field to (language, text) samples.

    Labelled texts are in one language each. Training sequences therefore join stretches of
    several texts, so that the transitions learn how a text switches between languages.
    """
    labels = sorted({lang for lang, _ in samples})
    k, rng = len(labels), np.random.default_rng(seed)
    if not labels:
        return LanguageField([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)), np.zeros(0), {})
    texts: list[list[list[str]]] = [[] for _ in labels]
    for lang, text in sorted(samples):
        if words := _WORD.findall(text):
            texts[labels.index(lang)].append(words)
    counts: dict[str, int] = {}
    for words in (w for own in texts for w in own):
        for core in set(_NO_LETTER.sub("", "\n".join(words).lower()).split("\n")):
            counts[core] = counts.get(core, 0) + 1
    common = sorted((w for w, n in counts.items() if n > 2 and w), key=lambda w: (-counts[w], w))[:LEXICON_WORDS]
    lexicon = {w: i for i, w in enumerate(common)}

    vocabulary: dict[str, int] = {}
    ids = np.zeros((SEQUENCE_WORDS, TRAINING_SEQUENCES), np.int64)
    truth = np.zeros_like(ids)
    with_text = [i for i, own in enumerate(texts) if own]
    for s in range(TRAINING_SEQUENCES if with_text else 0):
        at = 0
        while at < SEQUENCE_WORDS:
            label = int(rng.choice(with_text))
            words = texts[label][rng.integers(len(texts[label]))]
            take = int(rng.integers(*STRETCH_WORDS, endpoint=True))
            begin = int(rng.integers(max(1, len(words) - take + 1)))
            for word in words[begin:begin + take][:SEQUENCE_WORDS - at]:
                ids[at, s] = vocabulary.setdefault(word, len(vocabulary))
                truth[at, s] = label
                at += 1
    found = list(vocabulary)
    owner, feature, scale = word_features(found, lexicon) if found else (np.empty(0, int),) * 3
    scale = scale[owner]

    weights = np.zeros((FEATURES + len(lexicon), k))
    transitions, start = np.zeros((k, k)), np.zeros(k)
    squares = [np.full_like(x, 1e-6) for x in (weights, transitions, start)]
    lengths = np.full(TRAINING_SEQUENCES, SEQUENCE_WORDS)
    sure = np.eye(k)[truth]
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:-1].ravel(), truth[1:].ravel()), 1)
    for _ in range(rounds if with_text else 0):
        scores = np.stack([np.bincount(owner, weights[feature, j] * scale, len(found)) for j in range(k)], axis=1)
        chance, expected = marginals(scores[ids], lengths, transitions, start, pairs=True)
        off = (sure - chance).reshape(-1, k)
        by_word = np.stack([np.bincount(ids.ravel(), off[:, j], len(found)) for j in range(k)], axis=1)
        gradients = [np.stack([np.bincount(feature, by_word[owner, j] * scale, len(weights)) for j in range(k)], axis=1)
                     - 0.1 * weights, seen - expected - 0.1 * transitions, off[:TRAINING_SEQUENCES].sum(axis=0) - 0.1 * start]
        for value, gradient, square in zip((weights, transitions, start), gradients, squares):
            square += gradient ** 2
            value += 0.3 * gradient / np.sqrt(square)
    return LanguageField(labels, weights.astype(np.float32), transitions.astype(np.float32), start.astype(np.float32), lexicon)


def training_sample(docs: DataFrame, per_language: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """At most ``per_language`` labelled texts of each language, none of the held-out fold.

    The choice follows a hash of the ids. Ids are picked without their texts, and only the texts
    picked are read.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = labelled.select("lang", "doc_id", F.row_number().over(order).alias("n")).where(F.col("n") <= per_language)
    ids = sorted({r["doc_id"] for r in picked.collect()})
    if not ids:
        return []
    rows = labelled.where(F.col("doc_id").isin(ids)).groupBy("lang", "doc_id").agg(F.max("text").alias("text"))
    return [(r["lang"], r["text"]) for r in rows.collect()]


class _Known:
    """Words seen so far, with their rows in a table of scores."""

    def __init__(self, field: LanguageField):
        self.field = field
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.field.labels)), np.float32)
        self.letters = np.zeros(0, bool)

    def learn(self, words: set[str]) -> None:
        new = sorted(words.difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.concatenate((self.scores, self.field.scores(new)))
            letters = [bool(c) and (c.isascii() or any(map(str.isalpha, c))) for c in _NO_LETTER.sub("", "\n".join(new)).split("\n")]
            self.letters = np.concatenate((self.letters, np.array(letters)))


_remembered: dict[str, _Known] = {}


def _known_words(name: str, field_of) -> _Known:
    """The worker's word table for a field; that of any earlier field goes."""
    if name not in _remembered:
        _remembered.clear()
        _remembered[name] = _Known(field_of())
    return _remembered[name]


def label_texts(texts: list[str], known: _Known) -> list[tuple[str, float]]:
    """Language and its mean chance over the words with letters, for each text."""
    field = known.field
    out = [(UNKNOWN, 0.0)] * len(texts)
    if not field.labels:
        return out
    found = [_WORD.findall(text) for text in texts]
    if len(known.rows) > KNOWN_WORDS:
        known.clear()
    known.learn(set().union(*found))
    rows = [np.fromiter(map(known.rows.__getitem__, f), np.int64, len(f)) for f in found]
    words = [(known.scores[r], known.letters[r]) for r in rows]
    order = sorted((i for i, (_, letters) in enumerate(words) if letters.any()), key=lambda i: -len(words[i][0]))
    while order:
        longest = len(words[order[0]][0])
        part, order = order[:max(1, PASS_CELLS // longest)], order[max(1, PASS_CELLS // longest):]
        lengths = np.array([len(words[i][0]) for i in part])
        scores = np.zeros((longest, len(part), len(field.labels)), np.float32)
        for j, i in enumerate(part):
            scores[:lengths[j], j] = words[i][0]
        chance = marginals(scores, lengths, field.transitions, field.start)
        for j, i in enumerate(part):
            mean = chance[:lengths[j], j][words[i][1]].mean(axis=0, dtype=np.float64)
            best = int(mean.argmax())
            out[i] = field.labels[best], float(min(1.0, mean[best]))
    return out


def identify_languages(docs: DataFrame, per_language: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for each row.

    The field is fitted on a bounded sample of labelled texts outside the held-out fold; only the
    text itself enters a prediction. Each word gets a chance for each language in its context, and
    the language with the highest mean over the text wins. A text that is null or has no letter is
    ``und`` with score 0, as is every text if nothing is labelled.
    """
    field = docs.sparkSession.sparkContext.broadcast(fit_field(training_sample(docs, per_language)))
    name = uuid.uuid4().hex

    def run(batches):
        known = _known_words(name, lambda: field.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                found = label_texts([t.as_py() or "" for t in part.column(2)], known)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
