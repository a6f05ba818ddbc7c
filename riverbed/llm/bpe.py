"""Byte-level BPE: turn texts into token ids by a published rank file, and ids back into bytes.

Encoding works in two tiers.  A minimal perfect hash over the vocabulary settles
every pre-token that is itself a token.  The others start as linked single bytes,
and a heap yields the next pair to merge, lowest rank first, leftmost first among
equals, so a pre-token of n bytes takes O(n log n) steps however long it is.

Both directions are row by row: no shuffle, and lost tasks are simply run again.
"""

from __future__ import annotations

import base64
import heapq
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import with_text_columns
from riverbed.sources.tables import read_table

#: How rank files of this family cut a text into pre-tokens; part of the format.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces whose ids a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 600_000
#: Ids whose bytes are gathered in one step.
DECODED_IDS = 1 << 18

_MASK = (1 << 64) - 1
_STEP, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class PerfectHash:
    """Maps each of n byte strings to a slot of its own below n, without storing the strings in a tree or chain.

    Keys are dealt into buckets by their hash.  Each bucket with several keys gets
    the first displacement that sends all of them to free slots; buckets with one
    key take the slots that are left, noted as negative displacements.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, b in enumerate((hashes % np.uint64(self.buckets)).tolist()):
            members[b].append(i)
        self.shift = [0] * self.buckets
        taken = np.zeros(self.size, bool)
        self.key_at = [0] * self.size
        single = []
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            own = members[b]
            if len(own) < 2:
                single += [b] if own else []
                continue
            values, d = [int(hashes[i]) for i in own], 0
            while True:
                slots = [self._slot(h, d) for h in values]
                if len(set(slots)) == len(slots) and not taken[slots].any():
                    break
                d += 1
            self.shift[b] = d
            taken[slots] = True
            for i, s in zip(own, slots):
                self.key_at[s] = i
        for b, s in zip(single, np.flatnonzero(~taken).tolist()):
            self.shift[b] = -s - 1
            self.key_at[s] = members[b][0]

    def _slot(self, h: int, d: int) -> int:
        return ((((h ^ (d * _STEP)) * _MIX) & _MASK) >> 32) % self.size

    def candidate(self, key: bytes) -> int:
        """The number of the only stored key that can equal ``key``."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.buckets]
        return self.key_at[-d - 1 if d < 0 else self._slot(h, d)]


class Vocabulary:
    """The tokens of a rank file (``base64(token) rank`` lines) and the hash that finds them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.pattern = pattern
        self.hash = PerfectHash(self.tokens)

    @classmethod
    def read(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read ``path``; without one, the 50k English rank file in the folder that TOKENIZER_DIR names."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


class Encoder(dict):
    """Token ids of text pieces.  A dict that fills itself, as most pieces of a corpus come again and again."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.rank = dict(zip(vocabulary.tokens, vocabulary.ids))  # of merged pairs
        self.split = regex.compile(vocabulary.pattern).findall
        # A space inside a run of white space may belong to the piece before it.
        self.joined = regex.compile(r"\s (?:\s|\Z)|\x00").search
        self.cuts_at_spaces = vocabulary.pattern == SPLIT_PATTERN

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = tuple(chain.from_iterable(map(self.pre_token, self.split(piece))))
        self[piece] = ids
        return ids

    def pre_token(self, text: str) -> list[int]:
        word = text.encode()
        vocabulary = self.vocabulary
        found = vocabulary.hash.candidate(word)
        if vocabulary.tokens[found] == word:
            return [vocabulary.ids[found]]
        return self.merge(word)

    def merge(self, word: bytes) -> list[int]:
        """Merge the linked bytes of ``word`` pair by pair."""
        size, rank = len(word), self.rank
        end = list(range(1, size + 1))  # where the part that starts here ends; -1: merged away
        before = list(range(-1, size))  # where the part before it starts
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle < 0 or middle >= size or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle], before[stop] = stop, -1, i
            if stop < size and (r := rank.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := rank.get(word[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < size:
            ids.append(rank[word[i:end[i]]])
            i = end[i]
        return ids

    def encode(self, text: str) -> list[int]:
        if self.cuts_at_spaces and not self.joined(text):
            pieces = text.replace(" ", "\x00 ").split("\x00")
        else:
            pieces = self.split(text)
        return list(chain.from_iterable(map(self.__getitem__, pieces)))


class Decoder:
    """The bytes of all tokens laid end to end, from which those of a list of ids are gathered at once."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = dict(zip(vocabulary.ids, vocabulary.tokens))
        laid = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 2)]  # the last one stands for ids outside the vocabulary
        self.bytes = np.frombuffer(b"".join(laid), np.uint8)
        self.sizes = np.array([len(t) for t in laid])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, lists: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(lists.flatten(), -1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self.sizes)), len(self.sizes) - 1, ids)
        after = np.append(0, np.cumsum(self.sizes[ids]))
        text = np.empty(after[-1], np.uint8)
        for first in range(0, len(ids), DECODED_IDS):
            part = ids[first:first + DECODED_IDS]
            begin, end = after[first], after[first + len(part)]
            shift = np.repeat(self.starts[part] - after[first:first + len(part)], self.sizes[part])
            text[begin:end] = self.bytes[np.arange(begin, end) + shift]
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ends = after[np.append(0, np.cumsum(counts))]
        return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)]).cast(pa.binary())


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """Add each whole text's token ids, as ``array<int>``; no special token is read or added.

    A null or empty text gives an empty array.  Other columns are kept; one that is
    already named ``ids_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encoder = Encoder(shared.value)

        def encode(texts: pa.Array) -> list:
            ids = [encoder.encode(t) if t else [] for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]

        return encode

    return with_text_columns(df, text_col, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], start)


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids",
               bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for.

    Null or empty arrays, null ids and ids outside the vocabulary (such as a
    separator between documents) give no bytes.  A column named ``bytes_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(Decoder(vocabulary))
    kept = df.drop(bytes_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(bytes_col, T.BinaryType())])

    def decode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, shared.value.decode(batch.column(ids_col))], names=schema.names)

    return kept.mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both for comparison."""
    vocabulary = Vocabulary.read(vocabulary_path)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, vocabulary).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
