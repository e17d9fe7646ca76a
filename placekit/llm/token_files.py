"""Files of token ids packed at a fixed width, and their writing and reading by Spark tasks.

A file holds the documents of one range of ids in order. Every id takes the fewest bits that can
hold the vocabulary. Ids are packed in blocks whose offsets stand in the footer together with each
document's place, so any span is read by fetching and unpacking its blocks only:

    blocks | block offsets (int64) | documents (Arrow stream: id, start) | trailer

Files go through ``pyarrow.fs``, so the folder may lie in any store that it knows.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placekit.llm.byte_bpe import byte_bpe
from placekit.llm.storage import slices, stored

BLOCK_IDS = 1 << 16
MAGIC = b"PKTOKEN1"
#: Ids in all, their width in bits, where the footer starts, its number of blocks, the mark.
TRAILER = struct.Struct("<QIQQ8s")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids as a row of ``bits``-wide fields, lowest bit first."""
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(fields[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    fields = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8)
    fields[:, :bits] = np.unpackbits(packed, count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(fields, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes documents one after the other to an open stream; holds one block and the index."""

    def __init__(self, stream, vocabulary: int):
        self._stream, self.bits = stream, max(1, (vocabulary - 1).bit_length())
        self._waiting: list[np.ndarray] = []
        self._n_waiting, self._offset = 0, 0
        self._blocks: list[int] = []
        self._starts: list[int] = []
        self.n_ids = 0

    def _block(self, ids: np.ndarray) -> None:
        self._blocks.append(self._offset)
        self._offset += self._stream.write(pack_ids(ids, self.bits))

    def add(self, ids: np.ndarray) -> None:
        self._starts.append(self.n_ids)
        self.n_ids += len(ids)
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self._waiting)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._block(ids[i : i + BLOCK_IDS])
            self._waiting, self._n_waiting = [ids[whole:]], len(ids) - whole

    def close(self, doc_ids: pa.Array) -> None:
        """Finish the file; ``doc_ids`` are those of the added documents, in order."""
        if self._n_waiting:
            self._block(np.concatenate(self._waiting))
        footer = self._offset
        self._stream.write(np.array(self._blocks, "<i8").tobytes())
        index = pa.record_batch([doc_ids, pa.array(self._starts, pa.int64())], ["doc_id", "start"])
        with pa.ipc.new_stream(self._stream, index.schema) as out:
            out.write_batch(index)
        self._stream.write(TRAILER.pack(self.n_ids, self.bits, footer, len(self._blocks), MAGIC))
        self._stream.close()


class TokenFile:
    """Random access to a written file: ``documents`` lists them, ``ids(start, end)`` reads a span."""

    def __init__(self, file):
        self._file = file
        file.seek(file.size() - TRAILER.size)
        self.n_ids, self.bits, footer, n_blocks, magic = TRAILER.unpack(file.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        file.seek(footer)
        self._offsets = np.append(np.frombuffer(file.read(8 * n_blocks), "<i8"), footer)
        self.documents = pa.ipc.open_stream(file.read(file.size() - TRAILER.size - file.tell())).read_all()

    def ids(self, start: int, end: int) -> np.ndarray:
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        self._file.seek(int(self._offsets[first]))
        data = self._file.read(int(self._offsets[last + 1] - self._offsets[first]))
        count = min(self.n_ids, (last + 1) * BLOCK_IDS) - first * BLOCK_IDS
        return unpack_ids(data, self.bits, count)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds one of Spark's paths, and the path within it.

    Spark's name for an S3 connector (s3a, s3n) becomes s3; credentials come from the environment, not from
    Hadoop's settings. Other schemes that Arrow can't write to are rejected.
    """
    scheme, found, rest = path.partition("://")
    if found and scheme in ("s3a", "s3n"):
        path = f"s3://{rest}"
    elif re.match(r"[a-z][a-z0-9+.-]*:", path) and path.partition(":")[0] not in ("file", "s3", "gs", "gcs", "hdfs", "viewfs", "abfs", "abfss"):
        raise ValueError(f"token files can't be kept at {path!r}")
    return fs.FileSystem.from_uri(path)


def write_token_files(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizer: bytes, end_id: int,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Encode all documents in ascending order of their ids and write them below ``folder``.

    Returns the list of files (path, n_ids, start), where ``start`` counts the ids in all files
    before it. Each document ends with ``end_id``; a null text has that id alone. Null document
    ids come first; rows that share one stay side by side. A task that is run again writes a file of its own,
    and only listed files count.
    """
    folder = folder.rstrip("/")
    opened(folder)  # fails before anything is encoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        encoder = byte_bpe(tokenizer)
        part = TaskContext.get().partitionId()
        store, path = opened(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        writer, ids = TokenFileWriter(store.open_output_stream(f"{path}/{name}"), max(encoder.size, end_id + 1)), []
        while batch is not None:
            for piece in slices(batch, 1):
                for words in piece.column(1).to_pylist():
                    found = encoder.ids(words or "")
                    found.append(end_id)
                    writer.add(np.frombuffer(found, np.uint32))
                ids.append(piece.column(0))
            batch = next(batches, None)
        writer.close(pa.concat_arrays(ids))
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "n_ids": [writer.n_ids]})

    ordered = docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    files = stored(spark, ordered.mapInArrow(run, "part long, path string, n_ids long"), "token-file-list")
    # One row per file: a single ordered window over them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_documents(spark: SparkSession, files: DataFrame, doc_id_type: str = "long") -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the listed files.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, local = opened(path)
                with store.open_input_file(local) as file:
                    yield from checked(TokenFile(file), before)

    def checked(file: TokenFile, before: int) -> Iterator[pa.RecordBatch]:
        table = file.documents.combine_chunks()
        bounds = np.append(table["start"].to_numpy(), file.n_ids)
        first, n = 0, table.num_rows
        while first < n:
            # As many documents at once as fit in a few blocks, one at least.
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 16 * BLOCK_IDS, "right")) - 1)
            last = min(last, n)
            ids = memoryview(file.ids(int(bounds[first]), int(bounds[last]))).cast("B")
            cuts = (4 * (bounds[first : last + 1] - bounds[first])).tolist()
            sums = [crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].slice(first, last - first).combine_chunks(),
                 pa.array(bounds[first:last] + before), pa.array(np.diff(bounds[first : last + 1])), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )
            first = last

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = f"doc_id {doc_id_type}, start long, n_tokens long, ids_crc32 long"
    return files.select("path", "start").repartition(width).mapInArrow(run, schema)
