"""Token ids in binary files from which single documents can be read.

A file holds one independent zstandard frame for each document, in ascending order of ids. Two skippable
frames end it: the documents' ids, then a seek table with every frame's sizes and checksum, in
the public seekable format of zstandard. Ordinary zstandard tools decompress the whole file; ``TokenFile``
reads the tables and decompresses only the frames asked for.

Files are written under names of their own, so a repeated or lost task leaves no half-written file in use:
the returned table lists the files that count.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latentrec.llm.encoding import encoder, tokenizer_path
from latentrec.llm.storage import stored
from latentrec.llm.words import text_slices
from latentrec.operators.lineage import new_output_path
from latentrec.sources.tables import read_table

IDS_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: In larger slices, more words occur again and are looked up only once.
SLICE_BYTES = 4 << 20
FILES = "shard long, file string, first_doc_id long, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFileWriter:
    """Writes one file; ids take two bytes each where ``wide`` is false."""

    def __init__(self, sink, wide: bool):
        self.sink, self.kind = sink, "<u4" if wide else "<u2"
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        raw = ids.astype(self.kind).tobytes()
        frame = self.compressor.compress(raw)
        self.sink.write(frame)
        self.frames.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        known = np.array(self.doc_ids, "<i8").tobytes() + bytes([int(self.kind[-1])])
        self.sink.write(struct.pack("<II", IDS_FRAME, len(known)) + known)
        table = np.array(self.frames, "<u4").reshape(-1, 3).tobytes()
        self.sink.write(struct.pack("<II", SEEK_FRAME, len(table) + 9) + table)
        # The descriptor's highest bit says that checksums are there.
        self.sink.write(struct.pack("<IBI", len(self.frames), 0x80, SEEK_END))


class TokenFile:
    """Reads single documents of a file."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, io.SEEK_END)
        count, _, end = struct.unpack("<IBI", self._at(size - 9, 9))
        if end != SEEK_END:
            raise ValueError("the file has no seek table")
        table = size - 9 - 12 * count
        self.frames = np.frombuffer(self._at(table, 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        known = self._at(table - 8 - 8 * count - 1, 8 * count + 1)
        self.doc_ids, self.kind = np.frombuffer(known[:-1], "<i8"), f"<u{known[-1]}"
        self.begins = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]

    def _at(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at ``place``; its frame alone is read, decompressed and verified."""
        packed, length, check = self.frames[place]
        frame = self._at(int(self.begins[place]), int(packed))
        raw = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(length))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {place} is damaged")
        return np.frombuffer(raw, self.kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files in ``folder``; one row for each file, in document order.

    Null texts count as empty; rows without an id come first, under the id -1. ``folder`` must be shared by the
    cluster and have a scheme that pyarrow knows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens.zst"
        tokens, writer, sink = 0, None, None
        for batch in batches:
            for part in text_slices(batch["text"], SLICE_BYTES):
                if writer is None:
                    store.create_dir(at, recursive=True)
                    sink = store.open_output_stream(f"{at}/{name}", compression=None)
                    writer = TokenFileWriter(sink, encoder(tokenizer).tokenizer.get_vocab_size() > 1 << 16)
                ids, starts = encoder(tokenizer).encode(batch["text"][part], end_id)
                for doc_id, start, end in zip(batch["doc_id"][part].to_pylist(), starts[:-1], starts[1:], strict=True):
                    writer.add(doc_id, ids[start:end])
                tokens += len(ids)
        if writer:
            writer.close()
            sink.close()
            row = {"shard": TaskContext.get().partitionId(), "file": f"{folder}/{name}"}
            row |= {"first_doc_id": writer.doc_ids[0], "n_docs": len(writer.doc_ids), "n_tokens": tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, at = fs.FileSystem.from_uri(row["file"])
                start, rows = row["start"], []
                with store.open_input_file(at) as source:
                    tokens = TokenFile(source)
                    for place, doc_id in enumerate(tokens.doc_ids.tolist()):
                        ids = tokens.ids(place)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each file, so a single ordered window is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    # An explicit number, so that Spark doesn't merge the small partitions that stand for whole files.
    return placed.repartition(max(1, files.count()), "file").mapInArrow(read, DOCUMENTS)


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole corpus as token files and read every document back from them."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_output_path(spark, "corpus-tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer_path("byte_bpe_50k.json"), end_id=0))
