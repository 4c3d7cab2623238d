"""Token ids, packing, token files and byte-level encoding against the libraries
themselves, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from quaystone.llm import byte_bpe, packing, token_files
from quaystone.llm.tokens import WORD_PATTERN, default_path, tokenizer_cache

TEXTS = [None, "", " ", "  ", "a  b", " a", "a ", "a \n b", "\n\n", "it's 's  've don't", "x\x85 y\xa0z  ",
         "<|endoftext|> is ordinary <|endoftext|>", "naïve Ünïcode, 漢字 🙂🙂 ٣٤", "tabs\t\tand\r\nlines \n",
         "word " * 3000, "abcabcabc" * 400, "The same text.", "The same text."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def crc(ids):
    return zlib.crc32(array("I", ids).tobytes())


def test_chunked_ids_equal_whole_text_ids(expected):
    encoder = tokenizer_cache(default_path("byte_bpe_50k.json"))
    for _ in range(2):  # with an empty and a filled cache
        assert [array("I", encoder.encode(t)).tolist() for t in TEXTS] == expected


def test_every_piece_has_its_place(docs, expected):
    rows = packing.pack(docs, default_path("byte_bpe_50k.json"), size=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, ids in enumerate(expected):
        ids, at = ids + [2], 0
        for r in sorted(by_doc[i], key=lambda r: r.piece):
            assert (r.start, r.ids_crc32) == (at, crc(ids[at:at + r.length]))
            assert r.length == 64 or r.piece == 0
            at += r.length
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


@pytest.mark.parametrize("seed", range(12))
def test_plan_uses_all_pieces_well(seed):
    rng = random.Random(seed)
    counts = Counter(rng.randint(1, rng.choice([8, 40, 100])) for _ in range(rng.choice([0, 1, 30, 3000])))
    made = packing.plan(counts, 100)
    used = Counter()
    for lengths, times in made:
        assert sum(lengths) <= 100 and times > 0
        for x in lengths:
            used[x] += times
    assert used == counts
    least = max(-(-sum(k * v for k, v in counts.items()) // 100), sum(v for k, v in counts.items() if k > 50))
    assert sum(t for _, t in made) <= least * 1.05 + 1


def plain_best_fit(counts, size):
    """How many sequences best fit needs, placing the longest pieces first."""
    room = [0] * (size + 1)
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            gap = next((g for g in range(length, size) if room[g]), size)
            if gap < size:
                room[gap] -= 1
            room[gap - length] += 1
    return sum(room)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_plan_needs_no_more_than_best_fit(spark, tables):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], tables, "documents.parquet"))
    pieces = packing.token_pieces(documents, default_path("byte_bpe_50k.json"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    made = packing.plan(counts)
    assert sum(times for _, times in made) <= plain_best_fit(counts, 1024)
    exact = sum(len(lengths) * times for lengths, times in made if sum(lengths) == 1024)
    assert exact > sum(counts.values()) / 2


def test_exact_fill_finds_triples():
    left = packing.np.zeros(101, packing.np.int64)
    left[[20, 30, 11]] = 1
    assert sorted(packing.exact_fill(left, 61)) == [11, 20, 30]
    assert packing.exact_fill(left, 60) is None
    left[20] = 3
    assert packing.exact_fill(left, 60) == (20, 20, 20)


def test_token_files_round_trip(spark, docs, expected, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 100)
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(docs, default_path("byte_bpe_50k.json"), path)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, ids in enumerate(expected):
        assert array("I", bytes(rows[i].ids)).tolist() == ids + [0]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids) + 1)
        start += len(ids) + 1
    few = token_files.read_token_files(spark, path, only=[9, 12]).collect()
    assert sorted(few) == [rows[9], rows[12]]


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.where("doc_id < 0")
    path = default_path("byte_bpe_50k.json")
    assert packing.pack(none, path).count() == 0
    token_files.write_token_files(none, path, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    assert byte_bpe.round_trip(none, default_path("byte_bpe_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_transducer_gives_the_tokens_of_merging(name):
    ranks = byte_bpe.read_ranks(default_path(name))
    transducer, rng = byte_bpe.Transducer(ranks), random.Random(3)
    words = [bytes(rng.choices(b"aehinorst \xc3\xa9", k=rng.randint(1, 24))) for _ in range(3000)]
    words += [bytes(rng.choices(b"ab", k=rng.randint(1, 40))) for _ in range(500)] + [b"a" * n for n in range(40)]
    for word in words + rng.sample(sorted(ranks), 2000):
        assert transducer.encode(word) == [ranks[t] for t in byte_bpe.merge(word, ranks)]


def test_words_share_the_states_of_others():
    transducer, rng = byte_bpe.Transducer(byte_bpe.read_ranks(default_path("byte_bpe_50k.tiktoken"))), random.Random(5)
    words = ["".join(rng.choices(["the", "ing", "er", "on", "st", "ble", "an"], k=8)).encode() for _ in range(4000)]
    for word in words[:3000]:
        transducer.encode(word)
    known = len(transducer)
    for word in words[3000:]:
        transducer.encode(word)
    assert len(transducer) - known < 500  # of 19,466 bytes read


def test_byte_encoding_equals_the_library(docs):
    path = default_path("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=WORD_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                special_tokens={})
    encoded = byte_bpe.encode_documents(docs, path)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    back = {r.doc_id: r.text for r in byte_bpe.decode_documents(encoded, path).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}
    for r in byte_bpe.round_trip(docs, path).collect():
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_decoder_holds_back_part_of_a_character():
    codec = byte_bpe.codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoder = byte_bpe.Decoder(codec.tokens)
    first, second = (codec.tokens.index(b) for b in (b"\xc3", b"\xa9"))
    assert decoder.feed([first]) == "" and decoder.feed([second], last=True) == "é"
