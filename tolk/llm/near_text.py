"""Near-duplicate texts by HyperMinHash sketches, confirmed on the full shingle sets.

Every distinct shingle set gets 256 registers: the register of a bucket keeps the leading-zero
count of the bucket's smallest hash and the ten bits after the leading one. Empty buckets borrow
from a filled one, in an order fixed for each bucket, so small sets can be compared as well.
Sets that agree in all registers of one of 42 bands meet, in two steps:

1. each set is compared with the smallest set id of its bands, the most shared id first;
2. in bands whose sets then still lie in several groups, sets are compared with each other group in
   which some set's Jaccard similarity to theirs, estimated from the registers and corrected for
   chance agreement, may reach the threshold.

A group's sets pass by once for every few hundred sets that are compared with it, and only the first
link found is kept, so large groups of copies don't multiply pairs. Links are always confirmed by exact counts over both full sets. A pair at similarity 0.8 misses
all bands with a probability of about 3 in a million. Copies of one set are handled as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolk.llm.common import read_table, stored, text_chunks
from tolk.llm.components import connected_components
from tolk.llm.shingles import mix, shingle_sets
from tolk.operators.snapshot import bounded_broadcast

BUCKETS = 256
BANDS, BAND_REGISTERS = 42, 6
MANTISSA_BITS = 10
# Chance that two different minima leave the same register: the counts agree for one pair in
# three, the mantissas for one in 2^10.
CHANCE = 1 / 3 / 2**MANTISSA_BITS
# Standard errors by which an estimate may fall short of the threshold and still be confirmed.
MARGIN = 4.5
# Most members of a group that are compared in one task with as many others.
BLOCK = 1024
# Most sets that are held in one task while a group's sets pass by.
FAN = 256

_rng = np.random.default_rng(7)
# For each bucket, the place of every other bucket in the order in which it borrows.
_BORROW = np.argsort(_rng.random((BUCKETS, BUCKETS)), axis=1).astype(np.uint16)
np.fill_diagonal(_BORROW, 0)
_BAND_FACTORS = _rng.integers(1, 2**62, BAND_REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 256 registers of a sorted, non-empty array of distinct shingle hashes."""
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    filled = bucket[first]
    low = (shingles[first] & np.uint64(2**56 - 1)).astype(np.float64) + 1
    mantissa, exponent = np.frexp(low)
    out = np.zeros(BUCKETS, np.uint16)
    out[filled] = ((57 - exponent) << MANTISSA_BITS) | ((mantissa * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)
    if len(filled) < BUCKETS:
        empty = np.setdiff1d(np.arange(BUCKETS), filled, assume_unique=True)
        out[empty] = out[filled[_BORROW[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each sketch (row) and band."""
    used = sketches[:, :BANDS * BAND_REGISTERS].astype(np.uint64).reshape(-1, BAND_REGISTERS, BANDS)
    keys = (used * _BAND_FACTORS[None, :, None]).sum(axis=1, dtype=np.uint64)
    return mix(keys * np.uint64(64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimated_jaccard(equal: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for chance agreement."""
    return (equal - CHANCE) / (1 - CHANCE)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                hashes, rows = shingle_sets(texts, words)
                marks, sketches = [], []
                for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
                    own = hashes[start:end]
                    marks.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    sketches.append(registers(own).tobytes() if end > start else None)
                yield pa.record_batch({
                    "id": part.column("id"), "n_shingles": pa.array(np.diff(rows), pa.int64()),
                    "mark": pa.array(marks, pa.binary()), "sketch": pa.array(sketches, pa.binary())})
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            keys = band_keys(_matrix(part.column("sketch")))
            yield pa.record_batch({"key": keys.ravel(),
                                   "id": np.repeat(part.column("id").to_numpy(), BANDS)})


class _Held:
    """Shingle sets that wait for a partner, as one sorted index."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sizes = np.array(ids, np.int64), np.array([len(s) for s in sets], np.int64)
        hashes, of = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.of = hashes[order], of[order]
        self.waiting = np.ones(len(sets), bool)

    def partners(self, own: np.ndarray, percent: int) -> np.ndarray:
        """Ids of waiting sets that reach the threshold with ``own``; they wait no longer."""
        low, high = (np.searchsorted(self.hashes, own, side) for side in ("left", "right"))
        n = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        both = np.bincount(self.of[at], minlength=len(self.ids))
        found = np.flatnonzero(self.waiting & (100 * both >= percent * (self.sizes + len(own) - both)))
        self.waiting[found] = False
        return self.ids[found]


def _first_links(words: int, percent: int):
    """Per group and fan of a sorted partition: holds the sets to be compared, then lets the group pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, held = None, [], [], None
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                hashes, rows = shingle_sets(texts, words)
                left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                columns = (part.column(c).to_pylist() for c in ("of", "fan", "passing", "id"))
                for k, (of, fan, passing, id_) in enumerate(zip(*columns)):
                    if key != (of, fan):
                        key, ids, sets, held = (of, fan), [], [], None
                    own = hashes[rows[k]:rows[k + 1]]
                    if not passing:
                        ids.append(id_)
                        sets.append(own)
                        continue
                    held = held or _Held(ids, sets)
                    found = held.partners(own, percent) if held.waiting.any() else left[0]
                    left.append(np.full(len(found), id_, np.int64))
                    right.append(found)
                yield pa.record_batch({"a": np.concatenate(left), "b": np.concatenate(right)})
    return run


def _confirm(wanted: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """One link ``(a, b)`` for each row ``(id, of)`` of ``wanted`` with a near set in the group ``of``.

    ``members`` has the group ``of`` of each ``id``. What is compared with a large group is split into
    fans, and the group's texts are copied once for each.
    """
    fans = wanted.groupBy("of").agg(F.expr(f"CAST(ceil(count(*) / {FAN}) AS INT)").alias("fans"))
    held = wanted.join(fans, "of").select("of", F.expr("CAST(pmod(xxhash64(id), fans) AS INT)").alias("fan"),
                                          F.lit(False).alias("passing"), "id")
    passing = members.join(fans, "of").select("of", F.explode(F.expr("sequence(0, fans - 1)")).alias("fan"),
                                              F.lit(True).alias("passing"), "id")
    rows = held.unionByName(passing).join(texts, "id").repartition("of", "fan")
    return (rows.sortWithinPartitions("of", "fan", "passing").select("of", "fan", "passing", "id", "text")
            .mapInArrow(_first_links(words, percent), "a long, b long"))


def _close_groups(percent: int):
    """From two blocks of sketches: sets, and groups other than their own that may hold a near one."""
    def members(column: pa.Array, k: int):
        rows = column[k].values
        return (*(rows.field(f).to_numpy() for f in ("id", "component", "size", "n_shingles")), _matrix(rows.field("sketch")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, groups, sizes, counts, own = members(batch.column("left"), k)
                ids2, groups2, sizes2, counts2, other = members(batch.column("right"), k)
                strangers = {g: np.flatnonzero(groups2 != g) for g in np.unique(groups).tolist()}
                found = [np.zeros((0, 2), np.int64)]
                for i, group in enumerate(groups.tolist()):
                    at = strangers[group]
                    at = at[100 * np.minimum(counts2[at], counts[i]) >= percent * np.maximum(counts2[at], counts[i])]
                    if not len(at):
                        continue
                    likely = estimated_jaccard((other[at] == own[i]).mean(axis=1))
                    error = np.sqrt(0.16 / np.minimum(BUCKETS, np.minimum(counts2[at], counts[i])))
                    at = at[likely >= percent / 100 - MARGIN * error]
                    # The set of the smaller group is compared with the larger group.
                    moves = (sizes[i] < sizes2[at]) | (sizes[i] == sizes2[at]) & (group > groups2[at])
                    pairs = np.column_stack([np.where(moves, ids[i], ids2[at]), np.where(moves, groups2[at], group)])
                    found.append(np.unique(pairs, axis=0))
                pairs = np.unique(np.concatenate(found), axis=0)
                yield pa.record_batch({"id": pairs[:, 0].copy(), "of": pairs[:, 1].copy()})
    return run


def _undecided(bands: DataFrame, sketches: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Each set ``id`` with every other group ``of`` that shares a band with it and may hold a near set."""
    sizes = members.groupBy("of").agg(F.count("*").alias("size"))
    rows = bands.join(members.join(sizes, "of").withColumnRenamed("of", "component"), "id")
    mixed = (rows.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                     F.count("*").alias("n")).where("lo < hi")
             .select("key", F.expr(f"CAST(ceil(n / {BLOCK}) AS INT)").alias("blocks")))
    member = F.struct("id", "component", "size", "n_shingles", "sketch")
    blocks = stored(rows.join(mixed, "key").join(sketches, "id")
                    .groupBy("key", "blocks", F.expr("CAST(pmod(xxhash64(id), blocks) AS INT)").alias("block"))
                    .agg(F.collect_list(member).alias("members")))
    left = blocks.select("key", F.col("members").alias("left"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("block"))
    right = blocks.select("key", "block", F.col("members").alias("right"))
    return left.join(right, ["key", "block"]).select("left", "right").mapInArrow(_close_groups(percent), "id long, of long").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Two texts are linked if 100 * common shingles >= ``percent`` * all shingles of both; groups are
    the connected components of the links. Returns, for every row with an id, the id column,
    ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept`` (whether that is its
    own). Null texts count as empty; a text without words is linked with nothing, not even another
    one. Ids are whole numbers; of rows with the same id all count as that document. Other columns
    are not looked at.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stored(texts.mapInArrow(_sketches(words), "id long, n_shingles long, mark binary, sketch binary"))
    copies = sets.where("sketch IS NOT NULL").groupBy("mark").agg(F.min("id").alias("of"))
    sets = sets.join(copies, "mark", "left").select("id", "n_shingles", "sketch", F.coalesce("of", "id").alias("of"))
    single = stored(sets.where("sketch IS NOT NULL AND id = of").dropDuplicates(["id"]).select("id", "n_shingles", "sketch"))

    bands = single.mapInArrow(_bands, "key long, id long")
    pivots = bands.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").select("key", "a")
    bands = stored(bands.join(pivots, "key"))  # most bands are no other set's, and play no further part
    close = stored(bands.select("id").distinct())
    texts = stored(texts.join(bounded_broadcast(close), "id", "left_semi"))
    shared = bands.where("id > a").groupBy("a", "id").agg(F.count("*").alias("shared"))
    best = stored(shared.groupBy("id").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("of")))
    alone = best.select("of", F.col("of").alias("id")).distinct()
    component = connected_components(_confirm(best, alone, texts, words, percent))

    members = stored(close.join(component, close.id == component.node, "left")
                     .select("id", F.coalesce("component", "id").alias("of")))
    undecided = stored(_undecided(bands.select("key", "id"), single, members, percent))
    if not undecided.isEmpty():
        known = component.select(F.col("node").alias("a"), F.col("component").alias("b"))
        component = connected_components(known.unionByName(_confirm(undecided, members, texts, words, percent)))

    return (sets.join(component, sets.of == component.node, "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "of").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by two-word shingles, 80 % alike or more."""
    return near_duplicate_groups(read_table(spark, location, "documents"), words=2)
