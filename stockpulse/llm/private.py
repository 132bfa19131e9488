"""Personal data in texts: exact patterns, and more spans found by weakly supervised labelers."""

from __future__ import annotations

import hashlib
import ipaddress
import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import materialize

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start at the first digit of a run; starting there alone keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each pattern match, by kind and start, in code points."""
    spans, used = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            spans.append((0, start, m.end()))
            used = m.end()
        else:
            used = max(used, at)
        at = text.find("@", at + 1)
    spans += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group().split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text)
              if 16 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d)]
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return spans


# Wide shapes for whatever the patterns miss or turn down: addresses spelled out or in other scripts,
# dotted and colon-separated addresses, and all groups of seven digits or more. Usual ways to write a
# number come first, so that a number next to it does not blur its ends. Each is only a candidate.
_DOT = r"(?: ?[\[({] ?dot ?[\])}] ?| dot | ?\.)"
_CANDIDATES = tuple((kind, re.compile(shape)) for kind, shape in (
    (0, rf"\b[A-Za-z0-9._%+-]{{1,64}} ?[\[({{<] ?at ?[\])}}>] ?[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,5}}"),
    (0, r"\b[A-Za-z0-9._%+-]{1,64} at [A-Za-z0-9-]{1,63}(?: dot [A-Za-z0-9-]{1,63}){1,5}"),
    (0, r"(?<![\w.%+-])[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,5}"),
    (1, r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{1,4}:|::)(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])"),
    (1, r"(?<![0-9.])[0-9]{1,5}(?:(?:\.|\[\.\])[0-9]{1,5}){3}(?![0-9]|\.[0-9])"),
    (2, r"(?<![0-9.+])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})(?![0-9])"),
    (3, r"(?<![0-9])(?:\+|00)[1-9][0-9]{0,2}(?:[ ./-]?\(?[0-9]{1,11}\)?){1,5}(?![0-9])"),
    (3, r"(?<![0-9+.,])\(?0?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9])"),
    (3, r"(?<![0-9+.,])0[0-9](?:[ .-][0-9]{2}){4}(?![0-9])"),
    (3, r"(?<![0-9+.,])\(?0[0-9]{1,5}\)?[ ./-]{1,3}[0-9]{4,9}(?![0-9])"),
    (3, r"(?<![0-9+.,])[0-9]{7,12}(?![0-9]|[.,][0-9])"),
    (3, r"(?<![0-9])[0-9]+(?:[ ./-][0-9]+)*+"),
))
_HINT = re.compile(r"[@0-9]|[\[({<] ?at ?[\])}>]| dot |::")
# Words of a gazetteer: endings of common domains, first digits of card issuers, area code zeros.
_ENDINGS = frozenset("com org net edu gov info io de fr es uk eu".split())
_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_NEAR = (
    re.compile(r"(?i)mail|contact|write|reach|kontakt|correo|courriel"),
    re.compile(r"(?i)\bip\b|host|server|address"),
    re.compile(r"(?i)card|visa|amex|payment|karte|carte|tarjeta"),
    re.compile(r"(?i)phone|call|tel|fax|mobile|anruf|appel|llam"),
)
_NOT_DIALLED = re.compile(r"(?:19|20)[0-9]{2}[ ./-][0-9]{1,2}\b.*|[0-9]{1,2}[ ./-][0-9]{1,2}[ ./-](?:19|20)[0-9]{2}\b.*|[0-9]+\.[0-9]+")
_GROUPED_AS_DIALLED = re.compile(r"[(0+]|[2-9][0-9]{2}([ .-])[0-9]{3}\1[0-9]{4}$")
_AGAINST = re.compile(r"(?i)order|invoice|version|token|serial|isbn|ref\b|id\b|=\s*\"?$")


# Added to the codes of what the patterns find.
_KNOWN = 432


def labeler_votes(kind: int, text: str, start: int, end: int) -> tuple[int, int, int]:
    """Votes on a candidate by its shape, by word lists and by what stands before it: 1, -1 or 0."""
    found, before = text[start:end], text[max(0, start - 40):start]
    digits = _digits(found)
    if kind == 0:
        shape = 1 if re.search(r"\.|\bdot\b", re.split(r"@|\bat\b", found)[-1]) else -1
        listed = 1 if re.split(r"[^A-Za-z]+", found.rstrip(") ]}"))[-1].lower() in _ENDINGS else -1
    elif kind == 1:
        try:
            address = ipaddress.ip_address(re.sub(r"\b0+(?=[0-9])", "", found.replace("[.]", ".")) if "." in found else found)
            shape, listed = 1, -1 if address.is_reserved or address.is_unspecified else 1
        except ValueError:
            shape, listed = -1, -1
    elif kind == 2:
        shape, listed = 1 if passes_luhn(digits) else -1, 1 if digits.startswith(_ISSUERS) else -1
    else:
        usual = 9 <= len(digits) <= (15 if found[0] == "+" else 12) and not _NOT_DIALLED.fullmatch(found)
        shape = (0 if found == digits else 1) if usual else -1
        listed = 1 if _GROUPED_AS_DIALLED.match(found) else -1
    context = 1 if _NEAR[kind].search(before) else -1 if _AGAINST.search(before) else 0
    return shape, listed, context


def candidate_code(kind: int, text: str, start: int, end: int) -> int:
    """Kind, votes and two features of the surroundings in one small number (below 432)."""
    votes = labeler_votes(kind, text, start, end)
    code = kind
    for vote in votes:
        code = code * 3 + vote + 1
    alone = text[start - 1:start] in ("", " ", "\n", "\t") and text[end:end + 1] in ("", " ", "\n", "\t", ".", ",")
    return code * 4 + 2 * alone + (":" in text[max(0, start - 3):start])


def _decode(code: int) -> tuple[int, list[int], list[int]]:
    features = [code >> 1 & 1, code & 1]
    code >>= 2
    votes = []
    for _ in range(3):
        code, vote = divmod(code, 3)
        votes.insert(0, vote - 1)
    return code, votes, features


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, code) of spans that only the wide shapes find, outside of what is taken."""
    out, free = [], text
    for kind, shape in ((None, None), *_CANDIDATES):
        found = sorted((s, e) for _, s, e in taken) if shape is None else [
            m.span() for m in shape.finditer(free) if kind != 3 or len(_digits(m.group())) >= 7]
        if shape is not None:
            out += [(kind, s, e, candidate_code(kind, text, s, e)) for s, e in found]
        # What is found is blanked, so that the next shapes see only the rest.
        parts, at = [], 0
        for s, e in found:
            parts += [free[at:s], "\0" * (e - max(s, at))]
            at = max(at, e)
        free = "".join(parts) + free[at:] if found else free
    return out


def estimate_reliabilities(counts: dict[int, int], known: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Chance that a candidate of each code is personal data, by expectation-maximisation.

    Each labeler has, for each kind, a rate of positive votes among true and among false candidates.
    The steps alternate between the candidates' chances and these rates. Labelers that often agree
    with the others gain weight; no labelled data is needed. ``known`` counts the codes of pattern
    matches, which are true and so show how the labelers vote on true ones.
    """
    chance = {}
    for kind in range(len(KINDS)):
        own = [(code, n, _decode(code)[1]) for code, n in counts.items() if _decode(code)[0] == kind]
        if not own:
            continue
        sure = [(n, _decode(code)[1]) for code, n in known.items() if _decode(code)[0] == kind]
        # Start from the balance of votes.
        p = {code: 1 / (1 + math.exp(-sum(votes))) for code, _, votes in own}
        for _ in range(rounds):
            total = sum(n for _, n, _ in own)
            prior = (sum(n * p[c] for c, n, _ in own) + 1) / (total + 2)
            rates = []
            for side in (1, 0):
                weight = [(n * (p[c] if side else 1 - p[c]), votes) for c, n, votes in own] + (sure if side else [])
                # A pseudo count keeps a labeler better than chance where data says little.
                rates.append([(sum(w for w, v in weight if v[j] > 0) + (2 if side else 1))
                              / (sum(w for w, v in weight if v[j]) + 3) for j in range(3)])
            for code, _, votes in own:
                odds = math.log(prior / (1 - prior))
                for j, vote in enumerate(votes):
                    if vote:
                        good, bad = rates[0][j], rates[1][j]
                        odds += math.log(good / bad) if vote > 0 else math.log((1 - good) / (1 - bad))
                p[code] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        chance |= p
    return chance


def train_classifier(counts: dict[int, int], chance: dict[int, float], steps: int = 400) -> set[int]:
    """Codes that a logistic regression, fitted to the estimated chances, takes for personal data."""
    if not counts:
        return set()
    codes = sorted(counts)
    rows = []
    for code in codes:
        kind, votes, features = _decode(code)
        # Each kind has its own weights.
        rows.append(np.kron(np.eye(len(KINDS))[kind], [1.0, *votes, *features]))
    x = np.array(rows)
    y = np.array([chance[c] for c in codes])
    w = np.array([counts[c] for c in codes], float)
    kinds = np.array([_decode(c)[0] for c in codes])
    w /= np.bincount(kinds, w)[kinds]
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= 2.0 * (x.T @ (w * (p - y)) + 1e-4 * beta)
    return {c for c, p in zip(codes, 1 / (1 + np.exp(-x @ beta))) if p > 0.5}


def _join(spans) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers in each text.

    Returns for each row ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base_sha256`` for what the patterns find, and ``spans`` with all spans as ``kind:start:end``.
    Wide shapes give candidates, on which three labelers vote; they vote on the patterns' matches too.
    How many spans share a vote pattern is counted over the whole corpus; there are at most 432
    patterns for candidates and as many for matches, so the driver can estimate the labelers' reliabilities from the counts and fit the classifier that decides.
    Null texts count as empty. Matches and candidates are written once, so texts are read once.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches):
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = pattern_spans(text) if _HINT.search(text) else []
                more = candidates(text, spans) if _HINT.search(text) else []
                n = defaultdict(int)
                for k, _, _ in spans:
                    n[k] += 1
                rows.append((*[n[k] for k in range(4)], hashlib.sha256(_join(spans).encode()).hexdigest(),
                             [x for s in spans for x in s], [x for c in more for x in c],
                             [c[3] for c in more] + [_KNOWN + candidate_code(k, text, s, e) for k, s, e in spans]))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 3
    names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "more", "codes"]
    found = materialize(docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                "base array<long>, more array<long>, codes array<long>"), "private")
    counts = {r["code"]: r["count"] for r in found.select(F.explode("codes").alias("code")).groupBy("code").count().collect()}
    known = {code - _KNOWN: counts.pop(code) for code in list(counts) if code >= _KNOWN}
    accepted = train_classifier(counts, estimate_reliabilities(counts, known))

    def decide(batches):
        for batch in batches:
            spans = []
            for base, more in zip(batch.column(6).to_pylist(), batch.column(7).to_pylist()):
                out = list(zip(base[::3], base[1::3], base[2::3]))
                out += [c[:3] for c in zip(more[::4], more[1::4], more[2::4], more[3::4]) if c[3] in accepted]
                spans.append(_join(out))
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(spans, pa.string())], names=[*names[:6], "spans"])

    return found.mapInArrow(decide, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, "
                                    "base_sha256 string, spans string")
