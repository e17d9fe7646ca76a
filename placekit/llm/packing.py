"""Packing documents into sequences of a fixed number of tokens, with a proof of how well it went.

Pieces are dealt out to tasks at random, and each task packs its own by best fit, longest first.
Dual-feasible functions then bound from below how many sequences any packing of those pieces needs.
Where the bound is met, the task's packing is the best there is. A task with a gap gives back its
emptiest sequences, and the pieces of all such tasks meet and are packed anew, until that saves no
more sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.byte_bpe import byte_bpe
from placekit.llm.storage import slices, stored

#: Pieces that one task packs, on average.
GROUP_PIECES = 50_000


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    For every threshold t up to half the capacity, a piece longer than capacity - t fills a
    sequence, one shorter than t counts nothing and others count their length: whatever fits into
    one sequence still does, so the rounded-up sum is a bound, and the greatest one is returned.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    mass = counts * np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(mass)
    t = np.arange(capacity // 2 + 1)
    longest = number[-1] - number[capacity - t]
    between = total[capacity - t] - total[t] + mass[t]
    return int(np.max(longest + -(-between // capacity), initial=0))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece and the tokens in every sequence, longest pieces first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room for exactly r more tokens
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, place = capacity, len(filled)
            filled.append(0)
        sequence[i], offset[i] = place, filled[place]
        filled[place] += length
        if room > length:
            by_room[room - length].append(place)
            rooms |= 1 << (room - length)
    return sequence, offset, np.array(filled, np.int64)


def _given_back(lengths: np.ndarray, filled: np.ndarray, capacity: int) -> np.ndarray:
    """The sequences to pack anew: the emptiest ones, whose room makes up for the gap."""
    gap = len(filled) - least_sequences(lengths, capacity)
    # Even a task that meets its bound may end with one sequence that others could share.
    order = np.argsort(filled, kind="stable")
    room = np.cumsum(capacity - filled[order])
    return order[: int(np.searchsorted(room, (gap + 1) * capacity)) + 1]


def _pack_once(pieces: DataFrame, capacity: int, turn: int, groups: int) -> DataFrame:
    """(item, length, sequence_id, offset, open): one turn of packing (item, length) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches([b for b in batches if b.num_rows] or [], pa.schema([("item", pa.int64()), ("length", pa.int64())]))
        if not found.num_rows:
            return
        lengths = found["length"].to_numpy()
        sequence, offset, filled = best_fit(lengths, capacity)
        still_open = np.zeros(len(filled), bool)
        still_open[_given_back(lengths, filled, capacity)] = True
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        yield from pa.table(
            {"item": found["item"], "length": found["length"], "sequence_id": first + sequence,
             "offset": offset, "open": still_open[sequence]}
        ).to_batches()

    dealt = pieces.select("item", "length").repartition(groups, F.xxhash64("item", F.lit(turn)))
    return dealt.mapInArrow(run, "item long, length long, sequence_id long, offset long, open boolean")


def pack(spark: SparkSession, pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``: their place in a sequence.

    Lengths run from 0 to ``capacity``; a null counts as 0 and a longer piece is an error. The
    pieces of a sequence lie one after the other from offset 0. All other columns are passed on, but
    for earlier ones of these two names.
    """
    size = F.coalesce(F.col(length).cast("long"), F.lit(0))
    size = F.when(size.between(0, capacity), size).otherwise(F.raise_error(F.lit("a piece is longer than a sequence")))
    item = F.monotonically_increasing_id()
    pieces = pieces.drop("sequence_id", "offset")
    pieces = stored(spark, pieces.withColumns({"_item": item, "_size": size}), "pieces")
    rest = pieces.select(F.col("_item").alias("item"), F.col("_size").alias("length"))
    whole = rest.where(F.col("length") == capacity).select(
        "item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest, settled = rest.where(F.col("length") < capacity), [whole]
    count, turn, before = rest.count(), 0, None
    while count:
        turn += 1
        groups = -(-count // GROUP_PIECES)
        packed = stored(spark, _pack_once(rest, capacity, turn, groups), "packed")
        used = packed.agg(F.count_if(F.col("offset") == 0)).first()[0]
        if before is not None and used >= before[0]:
            settled.append(before[1].select("item", "sequence_id", "offset"))
            break
        settled.append(packed.where(~F.col("open")).select("item", "sequence_id", "offset"))
        rest = packed.where("open")
        count, last = rest.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        before = (last, rest)
    places = settled[0]
    for more in settled[1:]:
        places = places.unionByName(more)
    return pieces.join(places.withColumnRenamed("item", "_item"), "_item").drop("_item", "_size")


def token_pieces(
    docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's ids, cut only if over ``capacity``.

    A document ends with ``end_id``; a null text has that id alone. All pieces of a cut document
    but the first are full, so only one piece of it has to find company. ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            for part in slices(batch, 1):
                rows, piece, start, length, ids = [], [], [], [], []
                for row, words in enumerate(part.column(1).to_pylist()):
                    found = encoder.ids(words or "")
                    found.append(end_id)
                    data, n = found.tobytes(), len(found)
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row), piece.append(k), start.append(a), length.append(b - a), ids.append(data[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    [doc_id, "piece", "start", "length", "ids"],
                )

    rows = docs.select(doc_id, text)
    schema = rows.drop(text).schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return rows.mapInArrow(run, schema)
