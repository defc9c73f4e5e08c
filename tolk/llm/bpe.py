"""Byte-pair encoding and decoding, with merges found through segment trees.

Each word has a segment tree over its adjacent pairs that holds merge rank and place, so the root
is the leftmost pair of the lowest rank. A merge changes three leaves, whose paths to the root are
updated in logarithmic time; it ends when the root holds no mergeable pair. The trees of many words
of like length are rows of one array and advance together. Words already seen come from a cache.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, text_chunks
from tolk.llm.packing import byte_alphabet, load_tokenizer

NONE = np.int64(2**62)
PLACE_BITS = 32
# Words kept by a task's cache before it starts anew; the ids don't depend on it.
CACHE_WORDS = 400_000
# Tree leaves that are built at once.
LEAVES = 1 << 16
# Longer words (in bytes) are taken one by one.
LONG_WORD = 4096


class Merges:
    """The merges of a vocabulary: which pairs of ids merge, in what order, and into what."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        left, right, into = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in merges)))
        keys = left << 32 | right
        self.into = into
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], NONE)
        self.order = np.append(self.order, 0)

    def leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair as one number; ``NONE`` if it can't merge or has no partner (-1)."""
        keys = left << 32 | np.maximum(right, 0)
        at = np.searchsorted(self.keys, keys)
        return np.where((self.keys[at] == keys) & (right >= 0), self.order[at] << PLACE_BITS | place, NONE)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge all rows of ``symbols`` (width a power of two, padded with -1); merged-away places get -1."""
        n, width = symbols.shape
        places = np.arange(width)
        after = np.full((n, width + 1), -1, np.int64)
        after[:, :-1] = symbols
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self.leaf(np.maximum(symbols, 0), np.where(symbols >= 0, after[:, 1:], -1), places)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        # Neighbours of each place among those left; ``width`` stands for none. All arrays are used flat.
        following = np.broadcast_to(places + 1, (n, width)).flatten()
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).flatten()
        flat, ids = tree.ravel(), after.ravel()
        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            root = flat[row * (2 * width) + 1]
            at = root & (2**PLACE_BITS - 1)
            own, own_ids, own_tree = row * width, row * (width + 1), row * (2 * width)
            gone = following[own + at]
            beyond = np.where(gone < width - 1, following[own + np.minimum(gone, width - 1)], width)
            merged = self.into[root >> PLACE_BITS]
            ids[own_ids + at], ids[own_ids + gone] = merged, -1
            following[own + at], before[own_ids + beyond] = beyond, at
            previous = before[own_ids + at]
            first = previous < 0
            previous = np.where(first, at, previous)
            flat[own_tree + width + gone] = NONE
            left = np.concatenate([ids[own_ids + previous], merged])
            pairs = self.leaf(left, np.concatenate([merged, ids[own_ids + beyond]]), np.concatenate([previous, at]))
            flat[own_tree + width + previous] = pairs[:len(row)]
            flat[own_tree + width + at] = pairs[len(row):]
            node = np.stack([gone, at, previous]) + width >> 1
            while node[0, 0]:
                child = own_tree + 2 * node
                flat[own_tree + node] = np.minimum(flat[child], flat[child + 1])
                node >>= 1
            row = row[flat[own_tree + 1] < NONE]
        return after[:, :-1]


    def apply_one(self, symbols: list[int]) -> list[int]:
        """The same for a single long word, with plain numbers: arrays only pay for many words at once."""
        n, none = len(symbols), int(NONE)
        ids, after, before = [*symbols, -1], list(range(1, n + 2)), list(range(-1, n))
        width = 1 << n.bit_length()
        tree = [none] * (2 * width)

        def leaf(place: int) -> int:
            rank = self.ranks.get((ids[place], ids[after[place]])) if ids[place] >= 0 else None
            return none if rank is None else rank << PLACE_BITS | place

        tree[width:width + n] = map(leaf, range(n))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], 1 << PLACE_BITS)
            gone = after[at]
            ids[at], ids[gone], after[at] = int(self.into[rank]), -1, after[gone]
            if after[at] < n:
                before[after[at]] = at
            for place in (gone, at, before[at]):
                if place >= 0:
                    node = width + place
                    tree[node] = leaf(place)
                    while node > 1:
                        node >>= 1
                        least = min(tree[2 * node], tree[2 * node + 1])
                        if tree[node] == least:
                            break  # nor do the nodes above change
                        tree[node] = least
        return [i for i in ids if i >= 0]

    @functools.cached_property
    def ranks(self) -> dict[tuple[int, int], int]:
        """The rank of each pair that merges."""
        return {(int(key) >> 32, int(key) & 2**32 - 1): int(rank) for key, rank in zip(self.keys[:-1], self.order[:-1])}


def newer_characters() -> re.Pattern:
    """Finds letters and numbers that Python's own character tables may not know yet: all beyond the basic plane count.

    Tables of different age class them differently, so texts that hold any are split by the tokenizer's own library.
    """
    basic = "".join(chr(c) for c in range(128, 0x10000) if not 0xD800 <= c < 0xE000)
    found = [c for c in regex.findall(r"[\p{L}\p{N}]", basic) if unicodedata.category(c) == "Cn"]
    return re.compile(f"[{''.join(found)}\U00010000-\U0010ffff]")


class WordEncoder:
    """Lower-casing BPE encoder with word ends, from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        end = spec["model"]["end_of_word_suffix"]
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in byte_alphabet().items():
            self.inner[byte], self.last[byte] = vocab[letter], vocab[letter + end]
        self.merges = Merges(vocab, spec["model"]["merges"])
        names = {i: token for token, i in (vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.cache: dict[str, bytes] = {}
        self.newer, self.library = newer_characters(), load_tokenizer(path)

    def pretokens(self, text: str) -> list[str]:
        """The words of ``text`` after normalisation; special tokens stand for themselves."""
        parts = self.split.split(text) if "<|" in text else [text]
        out: list[str] = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(part)
            elif not part.isascii() and self.newer.search(part):
                plain = self.library.normalizer.normalize_str(part)
                out += [plain[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(plain)]
            elif part:
                # Every capital sigma becomes the plain small one, wherever it stands.
                out += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def learn(self, words: Iterable[str]) -> None:
        """Encode words into the cache."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            if word in self.special:
                self.cache[word] = np.int32(self.special[word]).tobytes()
            else:
                raw = word.encode()
                by_width.setdefault(1 << max(1, (len(raw) - 1).bit_length()), []).append((word, raw))
        for width, own in by_width.items():
            if width > LONG_WORD:
                for word, raw in own:
                    symbols = [*self.inner[np.frombuffer(raw[:-1], np.uint8)].tolist(), int(self.last[raw[-1]])]
                    self.cache[word] = np.array(self.merges.apply_one(symbols), "<i4").tobytes()
                continue
            step = max(1, LEAVES // width)
            for start in range(0, len(own), step):
                part = own[start:start + step]
                lengths = np.array([len(raw) for _, raw in part])
                data = np.frombuffer(b"".join(raw for _, raw in part), np.uint8)
                row = np.repeat(np.arange(len(part)), lengths)
                ends = np.cumsum(lengths)
                symbols = np.full((len(part), width), -1, np.int64)
                symbols[row, np.arange(len(data)) - np.repeat(ends - lengths, lengths)] = self.inner[data]
                symbols[np.arange(len(part)), lengths - 1] = self.last[data[ends - 1]]
                merged = self.merges.apply(symbols)
                left = merged >= 0
                ids = merged[left].astype("<i4").tobytes()
                at = np.concatenate([[0], np.cumsum(left.sum(axis=1))]) * 4
                self.cache.update((word, ids[a:b]) for (word, _), a, b in zip(part, at[:-1].tolist(), at[1:].tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        words = [self.pretokens(text) for text in texts]
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        self.learn(set().union(*words).difference(self.cache))
        return [b"".join(map(self.cache.__getitem__, own)) for own in words]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, joined by spaces, as the file names no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                ids = encoder.encode(texts.to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch({"id": part.column("id"), "ids": pa.ListArray.from_arrays(pa.array(offsets), flat)})
    return run


def _decoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [encoder.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.record_batch({"id": part.column("id"), "ids": part.column("ids"), "decoded": pa.array(texts, pa.string())})
    return run


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``ids`` (array of int) for every row; a null or empty text has no ids."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_encoded(tokenizer), f"id {dict(rows.dtypes)['id']}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for."""
    return encoded.mapInArrow(_decoded(tokenizer), f"id {dict(encoded.dtypes)['id']}, ids array<int>, decoded string")


def document_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and checksums of ids and decoded texts of all ``documents``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = decode_documents(encode_documents(read_table(spark, location, "documents"), path), path)
    return both.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
