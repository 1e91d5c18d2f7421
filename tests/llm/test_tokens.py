import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from viewpulse.llm import bpe, token_files
from viewpulse.llm.chunks import ChunkEncoder, cut
from viewpulse.llm.pieces import PieceEncoder, groups_of_texts

TEXTS = ["", " ", "a", "Hello world's  end.\n\n  Next\tline \n x", "trailing  ", "\n  b c", "\x1c x\x1f  y \x85 z",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab", "über 12 345 ½ 中文字符 🙂🙃 don't 'll",
         "<|endoftext|> a <|endoftext|>", "_" * 3000 + "=" * 99, "ab" * 5000, "  two", "a  b   c", "é 　 x"]


def _random_texts():
    rng = random.Random(3)
    letters = "abcdeth on.,'s \n\t é中0 19  "
    return ["".join(rng.choices(letters, k=rng.randint(0, 200))) for _ in range(400)]


def test_ids_equal_those_of_tiktoken():
    vocabulary = bpe.read_vocabulary()
    coder = bpe.BytePairCoder(vocabulary)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    encoder = ChunkEncoder(lambda chunks: [np.array(coder.encode(c), dtype="<u4").tobytes() for c in chunks])
    texts = TEXTS + _random_texts()
    for text, data in zip(texts, encoder(texts)):
        expected = reference.encode_ordinary(text)
        assert coder.encode(text) == expected, text
        assert np.frombuffer(data, dtype="<u4").tolist() == expected, text
        assert "".join(cut(text)) == text
        assert coder.decode(expected) == text.encode()


def test_encoded_texts_and_round_trips(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "null key", 1), (99, None, 1), (0, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    vocabulary = bpe.read_vocabulary()
    coder = bpe.BytePairCoder(vocabulary)
    encoded = bpe.encode_texts(docs, "doc_id", "text", vocabulary)
    assert sorted((r.doc_id or -1, list(r.ids)) for r in encoded.collect()) == sorted(
        (i or -1, coder.encode(t or "")) for i, t, _ in rows)
    decoded = bpe.decode_ids(encoded, "doc_id", "ids", vocabulary)
    assert sorted((r.doc_id or -1, r.text) for r in decoded.collect()) == sorted((i or -1, t or "") for i, t, _ in rows)
    for r in bpe.round_trips(docs.where("doc_id > 0"), "doc_id", "text", vocabulary).collect():
        text = dict((i, t) for i, t, _ in rows)[r.doc_id] or ""
        ids = coder.encode(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.round_trips(docs.limit(0), "doc_id", "text", vocabulary).count() == 0


def test_token_files_hold_every_document_in_order(spark, scratch_dir):
    texts = TEXTS + _random_texts()
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)] + [(5000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_tokens(docs, "doc_id", "text", token_files.read_tokenizer(), path)
    model = Tokenizer.from_str(token_files.read_tokenizer())
    model.encode_special_tokens = True
    start, expected = 0, []
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*model.encode(t or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_spans(spark, path, "doc_id").collect())) == expected
    empty = os.path.join(scratch_dir, "empty")
    token_files.write_tokens(docs.limit(0), "doc_id", "text", token_files.read_tokenizer(), empty)
    assert token_files.token_spans(spark, empty, "doc_id").count() == 0


def test_each_different_word_is_encoded_once():
    encoded = []

    def encode(pieces):
        encoded.extend(pieces)
        return [np.array([len(p)], dtype="<u4").tobytes() for p in pieces]

    encoder = PieceEncoder(encode)
    texts = pa.array(["An été, an\nété. An", None, "", "été.\nAn an! an\nAn"])
    assert encoder(texts, 0).to_pylist() == [[2, 4, 1, 3, 1, 3, 1, 3, 0], [0], [0], [3, 1, 1, 2, 3, 1, 3, 1, 2, 0]]
    encoder(texts, 0)
    assert sorted(encoded) == sorted(["An", " An", " an", " été", "été", ",", ".", "!", "\n"])


def test_ids_of_pieces_equal_those_of_whole_texts():
    definition = token_files.read_tokenizer()
    model = Tokenizer.from_str(definition)
    model.encode_special_tokens = True
    rng = random.Random(7)
    alphabets = ["ab'sltrevmd'' 'S", "  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u180e ab1.", "éß×÷ÿĀɿʀЀѿҀ҂ 'a1.\n", "a1.' \n\xa0é€²½٣🙂αβ·中ー"]
    texts = TEXTS + _random_texts() + ["".join(rng.choices(a, k=rng.randint(0, 30))) for a in alphabets for _ in range(500)]
    column = pa.array(["not read", *texts]).slice(1)
    found = [ids for group in groups_of_texts(column) for ids in token_files._worker_encoder(definition)(group, 7).to_pylist()]
    for text, ids in zip(texts, found, strict=True):
        assert ids == [*model.encode(text, add_special_tokens=False).ids, 7], text


def test_tokenizers_that_split_otherwise_encode_whole_texts(spark, scratch_dir):
    definition = token_files.read_tokenizer(name="word_bpe_49k.json")
    model = Tokenizer.from_str(definition)
    model.encode_special_tokens = True
    texts = ["Two  words, and\nmore.", "", "Don't"]
    path = os.path.join(scratch_dir, "words")
    token_files.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text", definition, path)
    assert sorted((r.doc_id, list(r.ids)) for r in token_files.read_tokens(spark, path).collect()) == [
        (i, [*model.encode(t, add_special_tokens=False).ids, 0]) for i, t in enumerate(texts)]


def test_files_are_ordered_by_part_number(spark):
    names = [f"part-{n:05d}-0a1b-c000.zstd.orc" for n in (0, 9, 99_999, 100_000, 1_000_000)]
    files = spark.createDataFrame([(n,) for n in reversed(names)], "file string")
    assert [r.file for r in files.orderBy(token_files._file_order(files.file)).collect()] == names
