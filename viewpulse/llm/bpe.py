"""Byte-level BPE: texts to token ids and back, in linear time.

A sequence of tokens is the one that merging would give exactly when every two
neighbours stay apart if merged on their own.  So the encoder takes the longest
token at each position and steps back where neighbours don't fit; whether two
tokens fit is worked out once and remembered.  An Aho-Corasick automaton finds
the longest tokens; bytes are mapped to Latin-1 characters for it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from viewpulse.llm.chunks import ChunkEncoder, map_texts

#: How a text is split into pieces before bytes are merged within each.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
REMEMBERED_PAIRS = 500_000


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A rank file (a token in base64 and its rank per line) of the folder,
    by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class BytePairCoder:
    """Encodes and decodes with the ranks of a vocabulary file."""

    def __init__(self, vocabulary: bytes):
        pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        self.pieces = regex.compile(PIECES)
        self.fitting: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if self.merge(token) == [rank]:  # others never come out of merging
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()

    def merge(self, data: bytes) -> list[int]:
        """Merge by the lowest rank first, for short strings."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) << 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks) << 1:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, a: int, b: int) -> bool:
        found = self.fitting.get((a, b))
        if found is None:
            if len(self.fitting) >= REMEMBERED_PAIRS:
                self.fitting.clear()
            found = self.fitting[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return found

    def next_shorter(self, token: int) -> int:
        """The longest token that starts ``token`` and is shorter, or -1."""
        if token not in self.shorter:
            text = self.tokens[token].decode("latin-1")
            starts = (text[:n] for n in range(len(text) - 1, 0, -1))
            self.shorter[token] = next((self.automaton.get(s) for s in starts if self.automaton.exists(s)), -1)
        return self.shorter[token]

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        text, lengths = data.decode("latin-1"), self.lengths
        # Mostly the longest tokens one after the other already fit.
        out = [token for _, token in self.automaton.iter_long(text)]
        if sum([lengths[t] for t in out]) == len(data) and all(map(self.fits, out, out[1:])):
            return out
        longest = array("i", [-1]) * len(data)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - lengths[token]] = token  # longer ones end later
        out, at, closed = [], 0, set()
        while at < len(data):
            token = longest[at]
            while token >= 0 and (at + lengths[token] in closed or (out and not self.fits(out[-1], token))):
                token = self.next_shorter(token)
            if token >= 0:
                out.append(token)
                at += lengths[token]
            else:  # nothing leads on from here
                closed.add(at)
                at -= lengths[out.pop()]
        return out

    def encode(self, text: str) -> list[int]:
        return [t for piece in self.pieces.findall(text) for t in self.encode_piece(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _worker_coder(vocabulary: bytes) -> tuple[BytePairCoder, ChunkEncoder]:
    """Built once in a Python worker, which keeps it and its memory for later tasks."""
    coder = BytePairCoder(vocabulary)
    return coder, ChunkEncoder(lambda chunks: [array("I", coder.encode(c)).tobytes() for c in chunks])


def encode_texts(docs: DataFrame, key: str, text: str, vocabulary: bytes) -> DataFrame:
    """``(key, ids)``: the token ids of each whole text; a null text is empty."""
    def start():
        _, encoder = _worker_coder(vocabulary)
        return lambda texts: [(np.frombuffer(ids, dtype="<u4"),) for ids in encoder(texts)]

    return map_texts(docs, key, text, start, [pa.field("ids", pa.list_(pa.int32()))], "ids array<int>")


def decode_ids(encoded: DataFrame, key: str, ids: str, vocabulary: bytes) -> DataFrame:
    """``(key, text)``: the texts that token ids stand for; null for null ids.
    Bytes that are no UTF-8, as half a character, become U+FFFD."""
    rows = encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids"))

    def compute(batches):
        coder, _ = _worker_coder(vocabulary)
        for batch in batches:
            texts = [None if i.as_py() is None else coder.decode(i.as_py()).decode("utf-8", "replace") for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    return (rows.mapInArrow(compute, f"key {rows.schema['key'].dataType.simpleString()}, text string")
            .withColumnRenamed("key", key))


def round_trips(docs: DataFrame, key: str, text: str, vocabulary: bytes) -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)``: each whole text encoded
    and decoded again; digests of the comma-joined ids and of the decoded bytes.
    A null text is empty.  Other columns are ignored."""
    def start():
        coder, encoder = _worker_coder(vocabulary)
        decimal = {rank: str(rank) for rank in coder.tokens}

        def digests(texts: list[str]) -> list[tuple]:
            out = []
            for data in encoder(texts):
                ids = np.frombuffer(data, dtype="<u4").tolist()
                out.append((len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                            hashlib.sha256(coder.decode(ids)).hexdigest()))
            return out

        return digests

    fields = [pa.field("n_tokens", pa.int64()), pa.field("ids_sha256", pa.string()), pa.field("decoded_sha256", pa.string())]
    return map_texts(docs, key, text, start, fields, "n_tokens long, ids_sha256 string, decoded_sha256 string")
