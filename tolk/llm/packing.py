"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized and ended with an end token; only documents longer than a sequence are
cut. The pieces are dealt into groups, and each group is packed on its own: every piece, longest
first, goes into the fullest sequence that has room. A local search then exchanges one piece for
one, two for one, or moves pieces between underfull sequences. Every step raises the sum of
squared fills, until sequences run empty or the group has as few as its tokens allow.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, stored, text_chunks

CAPACITY = 2048
END_ID = 0
# Pieces that are packed together. A group wastes part of one sequence at most once it is packed well.
GROUP_PIECES = 20_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def load_encoding(path: str):
    """The byte-level tokenizer of a ``tokenizers`` JSON file, with the same ids.

    Its vocabulary is ordered by merge, so ids serve as merge ranks.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_alphabet()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The same tokenizer as its own library reads it: ten times slower, but for any text."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(path: str, text: str) -> np.ndarray:
    """Token ids of a text, without added special tokens."""
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern can't take very long white space
        return np.array(load_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                rows: list[tuple] = []
                for doc, text in zip(part.column("id").to_pylist(), texts.to_pylist()):
                    ids = np.append(token_ids(path, text), END_ID).astype("<u4")
                    start = 0
                    for piece in range(-(-len(ids) // capacity)):
                        end = start + ((len(ids) - 1) % capacity + 1 if piece == 0 else capacity)
                        rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                        start = end
                columns = zip(("id", "piece", "start", "length", "ids"), zip(*rows),
                              (part.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()))
                yield pa.record_batch({name: pa.array(values, kind) for name, values, kind in columns})
    return run


def tokenized_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                     capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian uint32).

    A null or empty text is one piece with the end token alone. Only the first piece of a cut
    document may be shorter than ``capacity``.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_pieces(tokenizer, capacity),
                           f"id {dict(rows.dtypes)['id']}, piece int, start long, length long, ids binary")


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Bins of indices of ``lengths``, each with a sum of at most ``capacity``."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fits = rooms >> lengths[i] << lengths[i]
        if fits:
            room = (fits & -fits).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        room -= lengths[i]
        by_room[room].append(k)
        rooms |= 1 << room
    return improve(bins, lengths, capacity)


class _Bin:
    """An underfull sequence: its pieces by length, and what can be taken from it at once."""

    def __init__(self, number: int, pieces: list[int], lengths: list[int]):
        self.number, self.held = number, {}
        for i in pieces:
            self.held.setdefault(lengths[i], []).append(i)
        self.measure()

    def measure(self) -> None:
        self.fill = sum(n * len(own) for n, own in self.held.items())
        # Total length of one piece, and of two: with the lengths themselves.
        self.offers = ({n: (n,) for n in self.held},
                       {n + m: (n, m) for n in self.held for m in self.held if n < m or n == m and len(self.held[n]) > 1})

    def give(self, n: int, other: "_Bin") -> None:
        """Move a piece of length ``n`` to another sequence."""
        other.held.setdefault(n, []).append(self.held[n].pop())
        if not self.held[n]:
            del self.held[n]


class _Offers:
    """What sequences offer, by length: bit n of ``known[k]`` is set if any offers k + 1 pieces of total length n."""

    def __init__(self, bins: list[_Bin]):
        self.known, self.holders, self.bins = [0, 0], ({}, {}), set()
        for own in bins:
            self.add(own)

    def add(self, own: _Bin) -> None:
        self.bins.add(own.number)
        for k, offers in enumerate(own.offers):
            for n in offers:
                self.holders[k].setdefault(n, {})[own.number] = own
                self.known[k] |= 1 << n

    def remove(self, own: _Bin) -> None:
        self.bins.remove(own.number)
        for k, offers in enumerate(own.offers):
            for n in offers:
                del self.holders[k][n][own.number]
                if not self.holders[k][n]:
                    self.known[k] ^= 1 << n

    def best(self, target: _Bin, room: int) -> tuple[_Bin, tuple[int, ...], int] | None:
        """From where to take which lengths, and which to give back (0: none), so that ``target`` grows most."""
        fits = (1 << room) - 1
        gain, fewer, back = max(((self.known[k] >> back + 1 & fits).bit_length(), -k, back)
                                for back in (0, *target.held) for k in (0, 1) if back or not k)
        if not gain:
            return None
        source = min(self.holders[-fewer][back + gain].values(), key=lambda b: b.fill)
        return source, source.offers[-fewer][back + gain], back


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by exchanges that always make the fuller of two bins fuller, until none is left to make.

    From the fullest one down, each bin takes what it can from all that are less full.
    """
    full = [b for b in bins if sum(lengths[i] for i in b) == capacity]
    partial = [b for b in (_Bin(k, b, lengths) for k, b in enumerate(bins)) if b.fill < capacity]
    fewest, moved = -(-sum(b.fill for b in partial) // capacity), True
    while moved and len(partial) > fewest:
        moved, offers = False, _Offers(partial)
        queue = [(-b.fill, b.number, b) for b in partial]
        heapq.heapify(queue)
        while queue:
            fill, _, target = heapq.heappop(queue)
            if target.number not in offers.bins or target.fill != -fill:
                continue  # it had its turn, or has given something away and comes later
            offers.remove(target)
            while found := offers.best(target, capacity - target.fill):
                source, take, back = found
                offers.remove(source)
                for n in take:
                    source.give(n, target)
                if back:
                    target.give(back, source)
                source.measure()
                target.measure()
                moved = True
                if source.fill:
                    offers.add(source)
                    heapq.heappush(queue, (-source.fill, source.number, source))
        partial = [b for b in partial if b.fill]
    return full + [[i for own in b.held.values() for i in own] for b in partial]


def _packed(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        first = TaskContext.get().partitionId() << 40
        dealt = list(batches)
        if not dealt:
            return
        table = pa.Table.from_batches(dealt)
        lengths = table.column("length").to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, own in enumerate(pack(lengths, capacity)):
            at = 0
            for i in own:
                sequence[i], offset[i] = first + k, at
                at += lengths[i]
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)
    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Sequences have no gaps; their ids are unique but not consecutive. All columns are kept, so leave
    out long ones (token ids) and join them afterwards if they are needed in order.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.repartition(groups, F.xxhash64(*[c for c, kind in pieces.dtypes if not kind.startswith("map")]))
    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return dealt.mapInArrow(_packed(capacity), f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = tokenized_pieces(docs, tokenizer, id_column).select(
        F.col("id").alias(id_column), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(pieces))


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_packing(spark: SparkSession, location: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, location, "documents"), default_tokenizer())
