"""Byte-level byte-pair encoding by a finite-state transducer, and decoding.

Merging pairs by rank until none is left decides the tokens of a word only at
its end.  The transducer reads a word once from left to right instead.  After
each byte, exactly one token can end there: the one that fits the token before
it.  The transducer puts out that token for each byte, and those that make up
the word are then picked from its end to its start.  What follows depends only
on the places from which a longer token may still grow, so that is all a state
holds, and different words soon share their states.  States and transitions are
worked out when a text first needs them and kept.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import read_table
from quaystone.llm.tokens import WORD_PATTERN, ChunkCache, default_path

# Transitions that a worker keeps; all are dropped when there are more.
MAX_TRANSITIONS = 800_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge(text: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[bytes]:
    """Tokens by definition: merge the neighbours of lowest rank until none merge.
    With ``below``, only merges of lower rank are made."""
    parts = [text[i:i + 1] for i in range(len(text))]
    none = len(ranks) if below is None else below
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= none:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Transducer(dict):
    """Turns the bytes of one word into token ids.

    As a dictionary it maps a state plus the next byte to the next state.  States
    are multiples of 256, and 0 is the start of a word.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.prefixes = {token[:i] for token in ranks for i in range(len(token))}
        self.halves: dict[bytes, list[bytes]] = {}
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        # By state: the places from which a token may still grow, the first one
        # first, each as the bytes since then and the token that ends there.
        self.places: list[tuple[tuple[bytes, bytes], ...]] = [((b"", b""),)]
        self.states = {self.places[0]: 0}
        # By state: the id and the size of the token that ends with the last byte.
        self.output = [(0, 0)]

    def _halves(self, token: bytes) -> list[bytes]:
        """The two tokens that the last merge of ``token`` joined."""
        known = self.halves.get(token)
        if known is None:
            known = self.halves[token] = merge(token, self.ranks, below=self.ranks[token])
        return known

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens never merge across their border.

        Undoes their merges from the last to the first.  A merge across the
        border wins if its rank is lower than that of the merge undone last, or
        equal and further left.
        """
        ranks = self.ranks
        limit = len(ranks)
        while ranks.get(left + right, limit) >= limit:
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and ranks[left] > ranks[right]:
                limit, left = ranks[left], self._halves(left)[-1]
            else:
                limit, right = ranks[right] + 1, self._halves(right)[0]
        return False

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens can stand side by side."""
        if not left:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self._stay_apart(left, right)
        return known

    def __missing__(self, move: int) -> int:
        byte = bytes((move & 255,))
        grown = [(text + byte, before) for text, before in self.places[move >> 8]]
        for token, before in grown:
            if token in self.ranks and self._fits(before, token):
                break
        else:
            raise ValueError(f"no token ends after {grown[0][0]!r}")
        places = (*[place for place in grown if place[0] in self.prefixes], (b"", token))
        state = self.states.get(places)
        if state is None:
            state = self.states[places] = len(self.places) << 8
            self.places.append(places)
            self.output.append((self.ranks[token], len(token)))
        self[move] = state
        return state

    def encode(self, word: bytes) -> list[int]:
        if len(self) > MAX_TRANSITIONS:
            self.reset()
        state, passed = 0, []
        for byte in word:
            state = self[state + byte]
            passed.append(state)
        ids, end, output = [], len(word), self.output
        while end:
            token, size = output[passed[end - 1] >> 8]
            ids.append(token)
            end -= size
        ids.reverse()
        return ids


class Decoder:
    """Text from token ids as they arrive; a character whose bytes are spread
    over several tokens appears once it is complete."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


class Codec:
    """Encoder and token bytes for one file of ranks."""

    def __init__(self, path: str, pattern: str):
        ranks = read_ranks(path)
        transducer = Transducer(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.numbers = [b"%d" % i for i in range(len(self.tokens))]
        self.cache = ChunkCache(lambda word: array("I", transducer.encode(word.encode())).tobytes(), pattern)

    def encode(self, text: str | None) -> array:
        return array("I", self.cache.encode(text))

    def decode(self, ids: array, step: int = 65_536) -> Iterator[str]:
        decoder = Decoder(self.tokens)
        for i in range(0, len(ids), step):
            yield decoder.feed(ids[i:i + step], last=i + step >= len(ids))


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = WORD_PATTERN) -> Codec:
    """One codec per worker process and file."""
    return Codec(path, pattern)


def encode_documents(docs: DataFrame, ranks: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """``(doc_id, ids)`` for every whole text; NULL counts as empty.

    Repeated rows and NULL ids are returned as they come; other columns of
    ``docs`` are ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [codec(ranks, pattern).encode(t).tolist() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; NULL ids give an empty text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(codec(ranks, pattern).decode(array("I", ids or [])))
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def round_trip(docs: DataFrame, ranks: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: each text encoded and
    its ids decoded again in one pass, with digests of the decimal ids joined by
    spaces and of the decoded text."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks, pattern)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids, back = own.encode(text), hashlib.sha256()
                for piece in own.decode(ids):
                    back.update(piece.encode())
                listed = b" ".join(map(own.numbers.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), back.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    names, types = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], [pa.int64(), pa.string(), pa.string()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table encoded and decoded."""
    return round_trip(read_table(spark, tables_dir, "documents"), default_path("byte_bpe_50k.tiktoken"))
