"""Passages that repeat anywhere in a corpus, found exactly with anchored suffix arrays.

Every stretch of ``length`` bytes is looked up by an anchor: the short string in it with the
smallest hash. Equal stretches have equal anchors at equal places, so a stretch that repeats can only do so
where its anchor does. Neighbouring stretches mostly share one anchor and form a run, and a corpus
has about one run for every half of ``length`` bytes. Text that goes on repeating a few bytes has a
new anchor each time, but then the runs are equal and follow each other, so they are kept as one with
the number of ``times``. Runs are counted by anchor and by a hash of all their bytes:

* an anchor found once ends the matter for its run;
* a run found more than once repeats as a whole, however often;
* what is left are the edges of repeated passages. Their bytes are fetched and compared in one
  sorted array per anchor. Sorted by what follows the anchor, runs that agree for some distance
  form an interval, and the intervals form a tree, which one scan with a stack lists. Within each
  interval, what precedes the anchor tells runs that repeat further to the left from those that
  don't, and every run learns its longest match with any other, not just with its neighbour.

An anchor with very many different runs is divided by the bytes that any match must share, until each part
is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.storage import slices, stored

#: Bytes whose runs are found at once; longer texts are taken in overlapping segments.
SEGMENT = 1 << 19
PLACE_BITS = 21
#: Different runs of one anchor that a task compares at once.
GROUP_RUNS = 20_000
#: Runs of one kind that one task may join, and the tasks that share those of a more frequent kind.
FREQUENT = 2_000
PARTS = 64
BASE = 0x9E3779B97F4A7C15 | 1
#: What equal runs have in common, and all that is known of a run besides its place.
KIND = ["gram", "context", "high", "low"]
RUN = [*KIND, "times"]


def _powers(base: int) -> np.ndarray:
    factors = np.full(1 << PLACE_BITS, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class RunFinder:
    """Finds the runs of stretches that share an anchor."""

    def __init__(self, length: int):
        self.length, self.anchor = length, max(1, length // 5)
        self._powers, self._inverse = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))

    def runs(self, segments: list[bytes]) -> dict[str, np.ndarray]:
        """Segment, start, the anchor's distance from the first and last stretch, two hashes, and times.

        A run that follows itself without a gap is given once, with how many times it comes.
        """
        length, anchor = self.length, self.anchor
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"".join(segments), np.uint8)
        n = len(text)
        if n < length:
            return {name: np.zeros(0, np.int64) for name in ("segment", "start", *RUN)}
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self._powers[:n], out=sums[1:])
        grams = _mixed((sums[anchor:] - sums[:-anchor]) * self._inverse[: n + 1 - anchor])
        # The place in the low bits makes the first of equal hashes the smallest.
        low_bits = np.uint64((1 << PLACE_BITS) - 1)
        ranked = (grams & ~low_bits) | np.arange(len(grams), dtype=np.uint64)
        chosen = (self._minima(ranked, length + 1 - anchor) & low_bits).astype(np.int64)
        full = sizes >= length
        last = ends[full] - length + 1
        cuts = np.concatenate(([0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1, (ends - sizes)[full], last))
        cuts = np.unique(cuts[cuts <= len(chosen)])
        if cuts[-1] < len(chosen):
            cuts = np.append(cuts, len(chosen))
        start, end = cuts[:-1], cuts[1:]
        segment = np.searchsorted(ends, start, side="right")
        inside = start + length <= ends[segment]
        start, end, segment = start[inside], end[inside], segment[inside]
        place = chosen[start]
        found = {
            "segment": segment,
            "start": start - (ends - sizes)[segment],
            "high": place - start,
            "low": place - end + 1,
            "gram": grams[place].view(np.int64),
            "context": _mixed((sums[end - 1 + length] - sums[start]) * self._inverse[start]).view(np.int64),
        }
        fresh = np.ones(len(start), bool)
        fresh[1:] = start[1:] != end[:-1]
        for name in ("segment", *KIND):
            fresh[1:] |= found[name][1:] != found[name][:-1]
        first = np.flatnonzero(fresh)
        return {name: values[first] for name, values in found.items()} | {"times": np.diff(first, append=len(start))}

    @staticmethod
    def _minima(values: np.ndarray, width: int) -> np.ndarray:
        """The smallest of every ``width`` neighbours, from minima towards both ends of blocks."""
        blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        blocks[: len(values)] = values
        blocks = blocks.reshape(-1, width)
        onward = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(values) + 1 - width
        return np.minimum(back[:count], onward[width - 1 : width - 1 + count])


def _common(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(shared, first, last) for each interval of a sorted array, by the prefixes its neighbours share.

    ``shared[i]`` is the length that entries i and i + 1 have in common.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            above, first = stack.pop()
            yield above, first, i
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def repeated_stretches(runs: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For each run (bytes, anchor's place), the distances from stretch to anchor that repeat.

    They come as ranges (nearest, furthest); every stretch there equals one of another run.
    """
    after = [text[place:] for text, place in runs]
    before = [text[:place][::-1] for text, place in runs]
    order = sorted(range(len(runs)), key=after.__getitem__)
    shared = [_common(after[a], after[b]) for a, b in zip(order, order[1:])]
    found: list[list[tuple[int, int]]] = [[] for _ in runs]
    for depth, first, last in prefix_intervals(shared):
        members = sorted(order[first : last + 1], key=before.__getitem__)
        least, back = length - depth, 0
        for i, member in enumerate(members):
            on = _common(before[member], before[members[i + 1]]) if i + 1 < len(members) else -1
            furthest = max(back, on) if i else on
            if furthest >= least:
                found[member].append((max(least, 0), furthest))
            back = on
    return found


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunFinder(length)
        for batch in batches:
            for part in slices(batch, 2, SEGMENT):
                segments, rows, offsets = [], [], []
                for row, text in enumerate(part.column(2).to_pylist()):
                    for offset in range(0, len(text or b"") - length + 1, SEGMENT):
                        segments.append(text[offset : offset + SEGMENT + length - 1])
                        rows.append(row), offsets.append(offset)
                # A long text's segments go one by one.
                step = len(segments) if sum(map(len, segments)) <= 2 * SEGMENT else 1
                for first in range(0, len(segments), step or 1):
                    found = finder.runs(segments[first : first + step])
                    segment = found["segment"] + first
                    row = pa.array(np.array(rows, np.int64)[segment])
                    start = found["start"] + np.array(offsets, np.int64)[segment]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(row), part.column(1).take(row), pa.array(start),
                         *(pa.array(found[name]) for name in RUN)],
                        ["doc", "print", "start", *RUN],
                    )

    return run


def _compare_runs(length: int):
    """Over rows sorted by group: spans (doc, print, start, end) of the runs that were found once."""

    def spans(rows: list[dict]) -> Iterator[tuple]:
        found = repeated_stretches([(row["bytes"], row["high"]) for row in rows], length)
        for row, ranges in zip(rows, found):
            if row["n"] == 1:
                for near, far in ranges:
                    near, far = max(near, row["low"]), min(far, row["high"])
                    if near <= far:
                        place = row["start"] + row["high"]
                        yield row["doc"], row["print"], place - far, place - near + length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, out, schema = None, [], [], None

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*out)) or [(), (), (), ()]
            types = [schema.field("doc").type, pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc", "print", "start", "end"]
            )

        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                key = row["gram"], row["first"], row["last"], row["core"]
                if key != group:
                    out += spans(rows) if len(rows) > 1 else ()
                    group, rows = key, []
                rows.append(row)
            if len(out) > 10_000:
                yield batch_of(out)
                out = []
        if schema is not None:
            out += spans(rows) if len(rows) > 1 else ()
            yield batch_of(out)

    return run


GROUP = ["gram", "first", "last", "core"]


def _divided(runs: DataFrame, length: int) -> tuple[DataFrame, DataFrame | None]:
    """Runs in groups of bounded size, and the single stretches that many runs share.

    ``first`` and ``last`` bound the distances from stretch to anchor that a group is about. A
    large group is halved by distance. All stretches of a half hold the same middle bytes, and
    only runs that agree on them can match there.
    """
    runs = runs.withColumns({"first": F.lit(0), "last": F.lit(length), "core": F.lit(0).cast("long")})
    small, settled = None, None
    while True:
        large = runs.groupBy(*GROUP).agg(F.count("*").alias("size")).where(F.col("size") > GROUP_RUNS)
        if large.isEmpty():
            return (runs if small is None else small.unionByName(runs)), settled
        rest = runs.join(large, GROUP, "left_anti")
        small = rest if small is None else small.unionByName(rest)
        large = runs.join(large.drop("size"), GROUP)
        alike = large.where(F.col("first") == F.col("last"))
        settled = alike if settled is None else settled.unionByName(alike)
        middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
        halves = F.array(
            F.struct(F.col("first").alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), F.col("last").alias("b"))
        )
        large = large.where("first < last").withColumn("half", F.explode(halves))
        runs = large.where("half.a <= high AND half.b >= low").withColumns(
            {
                "first": F.col("half.a"),
                "last": F.col("half.b"),
                "core": F.xxhash64(F.substr("bytes", F.col("high") - F.col("half.a") + 1, length - F.col("half.b") + F.col("half.a"))),
            }
        ).drop("half")


def _of_repeated_kinds(spark: SparkSession, runs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The runs whose kind was counted more than once.

    The runs of a kind with many ``rows`` are dealt to many tasks. There is at most one such kind for
    every ``FREQUENT`` runs, so its copies, one a task, stay few beside the runs.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    frequent = stored(spark, kinds.where(F.col("rows") > FREQUENT).select(*KIND, part), "frequent-kinds")
    dealt = runs.withColumn("part", F.pmod(F.xxhash64("doc", "print", "start"), F.lit(PARTS)).cast("int"))
    others = dealt.join(frequent, [*KIND, "part"], "left_anti")
    others = others.join(kinds.where((F.col("n") > 1) & (F.col("rows") <= FREQUENT)), KIND, "left_semi")
    return dealt.join(frequent, [*KIND, "part"], "left_semi").unionByName(others)


def repeated_spans(spark: SparkSession, texts: DataFrame, length: int = 200) -> DataFrame:
    """(doc, print, start, end): spans that cover exactly the bytes of repeated stretches.

    ``texts`` holds ``doc``, ``print`` (a hash of the text) and the ``text`` in bytes. A stretch of
    ``length`` bytes repeats if it starts anywhere else too, in the same text or another one.
    """
    schema = texts.select("doc", "print").schema
    for name in ("start", *RUN):
        schema = schema.add(name, "long")
    runs = stored(spark, texts.select("doc", "print", "text").mapInArrow(_find_runs(length), schema), "runs")
    met = runs.groupBy("gram").agg(F.sum("times").alias("n")).where("n > 1").select("gram")
    # Stored first, so that the join shuffles for itself and can split a frequent anchor.
    met = stored(spark, met, "met-anchors")
    met = stored(spark, runs.join(met, "gram"), "met-runs")
    kinds = met.groupBy(*KIND).agg(
        F.sum("times").alias("n"), F.count("*").alias("rows"), F.min(F.struct("doc", "print", "start")).alias("at")
    )
    kinds = stored(spark, kinds, "run-kinds")
    end = F.col("start") + F.col("times") * (F.col("high") - F.col("low") + 1) - 1 + length
    whole = _of_repeated_kinds(spark, met, kinds).select("doc", "print", "start", end.alias("end"))
    open_grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    edges = kinds.join(open_grams.where("kinds > 1 AND least = 1").select("gram"), "gram")
    wanted = edges.groupBy("at.doc", "at.print").agg(F.collect_list(F.struct("at.start", *KIND, "n")).alias("runs"))
    wanted = wanted.select(F.col("doc").alias("of"), F.col("print").alias("of_print"), "runs")

    def with_bytes(run: Column) -> Column:
        size = run["high"] - run["low"] + length
        names = ("start", "high", "low", "gram", "n")
        return F.struct(*(run[name].alias(name) for name in names), F.substr("text", run["start"] + 1, size).alias("bytes"))

    fetched = texts.join(wanted, F.col("doc").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print")))
    fetched = fetched.select("doc", "print", F.explode(F.transform("runs", with_bytes)).alias("run"))
    fetched = stored(spark, fetched.select("doc", "print", "run.*"), "edge-runs")
    groups, settled = _divided(fetched, length)
    order = groups.repartition(*GROUP).sortWithinPartitions(*GROUP)
    columns = texts.select("doc", "print").schema.add("start", "long").add("end", "long")
    spans = whole.union(order.mapInArrow(_compare_runs(length), columns))
    if settled is not None:
        place = F.col("start") + F.col("high") - F.col("first")
        spans = spans.union(settled.where("n = 1").select("doc", "print", place.alias("start"), (place + length).alias("end")))
    return spans


def _cut(text: bytes, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """(bytes removed, spans removed, bytes kept) for spans sorted by start."""
    kept, done, removed, count = [], 0, 0, 0
    start = end = -1
    for span in [*(spans or ()), {"start": len(text) + 1, "end": 0}]:
        if span["start"] <= end:
            end = max(end, span["end"])
            continue
        if end > start:
            kept.append(text[done:start])
            removed, count, done = removed + end - start, count + 1, end
        start, end = span["start"], span["end"]
    return removed, count, b"".join([*kept, text[done:]])


def _widened(text: bytes, spans: list[dict] | None) -> list[dict]:
    """The spans with the rest of the characters that they begin or end in."""
    out = []
    for span in spans or ():
        start, end = span["start"], span["end"]
        while 0 < start < len(text) and text[start] & 0xC0 == 0x80:
            start -= 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        out.append({"start": start, "end": end})
    return out


def remove_repeats(
    spark: SparkSession, docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text",
    keep: tuple[str, ...] = (), whole_characters: bool = False,
) -> DataFrame:
    """Every document without the bytes of passages that occur more than once in the corpus.

    Returns the id, the columns ``keep``, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the remaining bytes. All occurrences go, and all are judged on the texts as given. A
    null text is empty. Rows that share an id are told apart by their texts. With ``whole_characters``
    a character that is removed in part goes as a whole, so that what is left is text.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(doc_id).alias("doc"), *(F.col(c).alias(f"_{c}") for c in keep), data.alias("text"))
    texts = texts.withColumn("print", F.xxhash64("text"))
    spans = repeated_spans(spark, texts, length)
    # Only the longest span from each start matters, so repeated rows add nothing here.
    spans = spans.groupBy("doc", "print", "start").agg(F.max("end").alias("end"))
    spans = spans.groupBy(F.col("doc").alias("of"), F.col("print").alias("of_print")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    joined = texts.join(spans, F.col("doc").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print")), "left")
    names = [doc_id, *keep]
    rows = joined.select(F.col("doc").alias(doc_id), *(F.col(f"_{c}").alias(c) for c in keep), "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(names)):
                texts = part.column(len(names)).to_pylist()
                spans = part.column(len(names) + 1).to_pylist()
                if whole_characters:
                    spans = map(_widened, texts, spans)
                found = list(map(_cut, texts, spans))
                removed, count, kept = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(names)], pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(count, pa.int64()), pa.array(kept, pa.binary())],
                    [*names, "n_bytes", "n_removed", "n_spans", "kept"],
                )

    schema = rows.select(*names).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return rows.mapInArrow(run, schema.add("kept", "binary"))
