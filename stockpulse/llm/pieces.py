"""SentencePiece encoding in linear time by a table of each prefix's last piece, and decoding.

A byte-pair encoding has a useful property: for every prefix of a text, the last piece of that
prefix's encoding is unique, and a sequence of pieces is an encoding exactly if each neighbouring
pair is one. So one pass over the text fills a table. At each position an automaton names the
pieces that end there, longest first; the one that gets on with the last piece of the prefix before
it is stored. Walking back through the table gives the ids. No merge queue is kept and the time is
linear in the text, however long it is.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
# Remembered chunks and pairs per Python worker; each table is emptied when full.
MAX_CHUNKS = 200_000
MAX_PAIRS = 500_000
LONGEST_REMEMBERED = 48


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32k model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as file:
        return file.read()


class _Compatible(dict):
    """Whether piece ``a`` followed by piece ``b`` is how their joined text is encoded."""

    def __init__(self, edges: dict, rank: dict):
        super().__init__()
        self.right = {i: right for i, (_, right) in edges.items()}
        self.left = {i: left for i, (left, _) in edges.items()}
        self.rank = rank

    def __missing__(self, pair: tuple[int, int]) -> bool:
        # Each edge is the sequence of symbols that stood at the boundary while the piece was
        # merged, with the rank of the merge that ended each. The pair breaks if two symbols that
        # stood there at the same time would have merged first. Equal ranks merge from the left.
        ok = True
        for a, a_ends in self.right[pair[0]]:
            for b, b_ends in self.left[pair[1]]:
                across = self.rank.get(a + b)
                if across is not None and across < a_ends and across <= b_ends:
                    ok = False
        if len(self) >= MAX_PAIRS:
            self.clear()
        self[pair] = ok
        return ok


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model that has byte fallback."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        special = [self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i)
                   for i in range(size)]
        names = [self.processor.id_to_piece(i) for i in range(size)]
        self.bytes_of = {i: int(names[i][1:-1], 16) for i in range(size) if self.processor.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes_of.items()}
        self.names = {i: names[i] for i in range(size) if not special[i]}
        ids = {name: i for i, name in self.names.items()}
        self.rank = {name: -self.processor.get_score(i) for name, i in ids.items()}
        edges = {}
        self.automaton = ahocorasick.Automaton()
        for name, i in ids.items():
            found = self._edges(name)
            if found:  # else no merges lead to this piece, so it never occurs
                edges[i] = found
                self.automaton.add_word(name, (len(name), i))
        self.automaton.make_automaton()
        self.compatible = _Compatible(edges, self.rank)
        # Texts fall apart where no piece reaches across: before a space mark that follows another
        # character, and around characters that only stand alone.
        joined = {c for name in ids if len(name) > 1 for c in name}
        if any(SPACE in name.lstrip(SPACE) for name in ids):
            self.chunks = re.compile(r"(?s).+")
        else:
            inner = "".join(re.escape(c) for c in sorted(joined - {SPACE}))
            self.chunks = re.compile(f"(?s){SPACE}*[{inner}]+|{SPACE}+|.")
        self.known = _Chunks(self)

    def _edges(self, name: str):
        """The symbols that stand at both ends of ``name`` as it is merged, last first."""
        symbols = list(name)
        made: dict[int, tuple] = {}
        left, right = [(symbols[0], float("inf"))], [(symbols[-1], float("inf"))]
        while len(symbols) > 1:
            ranked = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.rank]
            if not ranked:
                return None
            rank, i = min(ranked)
            if i == 0:
                left[-1] = (symbols[0], rank)
                left.append((symbols[0] + symbols[1], float("inf")))
            if i == len(symbols) - 2:
                right[-1] = (symbols[-1], rank)
                right.append((symbols[-2] + symbols[-1], float("inf")))
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return left, right

    def encode_chunk(self, text: str) -> list[int]:
        """The ids of a text in which the space marks are in place."""
        last: list = [None] * (len(text) + 1)
        compatible = self.compatible
        for end, (length, piece) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - length] if length < end else -1
                if before is None:  # an unknown character stands before
                    before = -1
                if before == -1 or compatible[before, piece]:
                    last[end] = piece
        ids, end = [], len(text)
        while end:
            piece = last[end]
            if piece is None:
                ids.extend(self.byte_ids[b] for b in reversed(text[end - 1].encode()))
                end -= 1
            else:
                ids.append(piece)
                end -= len(self.names[piece])
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for chunk in self.chunks.findall(self.processor.normalize(text)):
            ids.extend(self.encode_chunk(chunk))
        return ids

    def decode_marked(self, ids: list[int]) -> str:
        """The text of ids with the first space, which encoding adds, still there."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes_of:
                raw.append(self.bytes_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            out.append(self.names.get(i, "").replace(SPACE, " "))
        out.append(raw.decode("utf-8", "replace"))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        return self.decode_marked(ids).removeprefix(" ")

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids joined by commas, and SHA-256 of the decoded text."""
        chunks = self.chunks.findall(self.processor.normalize(text))
        found = list(map(self.known.__getitem__, chunks))
        ids = ",".join([x[0] for x in found])
        decoded = "".join([x[1] for x in found]).removeprefix(" ")
        if len(self.known) > MAX_CHUNKS:
            self.known.clear()
        return (ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())


class _Chunks(dict):
    """Chunk to its ids, joined by commas, and their decoded text."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, chunk: str) -> tuple[str, str]:
        ids = self.codec.encode_chunk(chunk)
        found = ",".join(map(str, ids)), self.codec.decode_marked(ids)
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = found
        return found


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """One codec per Python worker and model."""
    return PieceCodec(model)


_ARROW = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


def _map_texts(docs: DataFrame, schema: str, convert, key: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            # Small slices keep the results of very long texts from piling up.
            for at in range(0, batch.num_rows, 256):
                rows = [convert(t.as_py() or "") for t in texts.slice(at, 256)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 256), *columns], names=names)

    fields = [f.strip().split(" ") for f in schema.split(",")]
    names, types = [key, *[name for name, _ in fields]], [_ARROW[kind] for _, kind in fields]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, {schema}")


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` (without begin or end ids) and ``n_tokens`` of each text; null counts as empty.

    The ids are decoded in the same pass; ``decoded_sha256`` is the digest of the text they give.
    Rows stay where they are: no shuffle, and empty input gives an empty result.
    """
    def convert(text):
        codec = codec_of(model)
        ids = codec.encode(text)
        return ids, len(ids), hashlib.sha256(codec.decode(ids).encode()).hexdigest()

    return _map_texts(docs, "ids array<int>, n_tokens long, decoded_sha256 string", convert, key)


def token_digests(docs: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them, for each row."""
    return _map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                      lambda text: codec_of(model).digest(text), key)
