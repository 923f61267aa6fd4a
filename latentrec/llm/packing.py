"""Packing of documents into training sequences of several context sizes.

Documents are cut at the longest context size, and each rest goes to the smallest context size that
holds it. Every tier packs its own pieces best fit. Gaps that stay in longer windows take pieces of
shorter tiers, cut to fit, until the windows are full. Full sequences go to step groups of near-equal
token counts.

Every task packs the documents it reads and carries unfinished windows from batch to batch. Only its last
few sequences can need padding, and no row is shuffled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from latentrec.llm.encoding import SLICE_BYTES, encoder, tokenizer_path
from latentrec.llm.words import return_free_memory, text_slices
from latentrec.sources.tables import read_table

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
OPEN_STEPS = 4
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context long, step_group long"
)


@dataclass(order=True)
class Piece:
    length: int
    order: int
    doc_id: int | None = field(compare=False)
    start: int = field(compare=False)
    doc_tokens: int = field(compare=False)
    ids: np.ndarray = field(compare=False)


class Packer:
    """Packs one task's pieces; ``numbers`` sets its sequence ids apart from other tasks'."""

    def __init__(self, tiers: tuple[int, ...], numbers: int, step_tokens: int):
        self.tiers, self.next_id, self.step_tokens = tiers, numbers, step_tokens
        self.waiting: dict[int, list[Piece]] = {tier: [] for tier in tiers}
        self.order = 0
        self.next_step = numbers
        self.steps: list[tuple[int, int]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest = self.tiers[-1]
        for start in range(0, len(ids), longest):
            part = ids[start : start + longest]
            piece = Piece(len(part), self.order, doc_id, start, len(ids), part)
            self.order += 1
            if len(part) == longest:
                self._emit([piece], longest)
            else:
                # A copy, so that a waiting piece doesn't hold its whole batch in memory.
                piece.ids = part.copy()
                insort(self.waiting[next(t for t in self.tiers if t >= len(part))], piece)

    def pack(self, last: bool) -> None:
        """Close every window that can be filled; with ``last``, all of them."""
        for tier in reversed(self.tiers):
            # A tier keeps a few pieces back, from which later windows choose.
            while self.waiting[tier] and (last or len(self.waiting[tier]) > 64):
                window, room = [self.waiting[tier].pop()], tier
                room -= window[0].length
                while room and (piece := self._fitting(tier, room)):
                    window.append(piece)
                    room -= piece.length
                self._emit(window, tier)

    def _fitting(self, tier: int, room: int) -> Piece | None:
        """The longest waiting piece that fits, of this tier or else the next shorter one; if none fits, part of one."""
        usable = [self.waiting[t] for t in reversed(self.tiers) if t <= tier and self.waiting[t]]
        for pieces in usable:
            at = bisect_left(pieces, room + 1, key=lambda x: x.length)
            if at:
                return pieces.pop(at - 1)
        if not usable:
            return None
        whole = usable[-1].pop(0)
        rest = whole.ids[room:]
        insort(
            self.waiting[next(t for t in self.tiers if t >= len(rest))],
            Piece(len(rest), whole.order, whole.doc_id, whole.start + room, whole.doc_tokens, rest),
        )
        return Piece(room, whole.order, whole.doc_id, whole.start, whole.doc_tokens, whole.ids[:room])

    def _emit(self, window: list[Piece], tier: int) -> None:
        offset, step = 0, self._step(sum(x.length for x in window))
        for x in window:
            crc = zlib.crc32(x.ids.tobytes())
            self.rows.append((x.doc_id, x.start, x.length, crc, x.doc_tokens, self.next_id, offset, tier, step))
            offset += x.length
        self.next_id += 1

    def _step(self, tokens: int) -> int:
        """The emptiest of a few open step groups; a full group makes room for a new one."""
        while len(self.steps) < OPEN_STEPS:
            heappush(self.steps, (0, self.next_step))
            self.next_step += 1
        held, step = heappop(self.steps)
        if held + tokens < self.step_tokens:
            heappush(self.steps, (held + tokens, step))
        return step


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, context, step_group.

    ``docs`` has doc_id and text; a null or empty text holds only ``end_id``. ``tiers`` are the context sizes in
    ascending order, ``context`` the one a sequence was packed for. Repeated rows are packed each time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(tiers, TaskContext.get().partitionId() << 32, step_tokens)
        names = [x.split()[0] for x in PIECES.split(", ")]

        def packed(last: bool) -> pa.RecordBatch:
            packer.pack(last)
            rows, packer.rows = packer.rows, []
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.record_batch([pa.array(x, pa.int64()) for x in columns], names)

        for batch in batches:
            for part in text_slices(batch["text"], SLICE_BYTES):
                ids, starts = encoder(tokenizer).encode(batch["text"][part], end_id)
                for doc_id, start, end in zip(batch["doc_id"][part].to_pylist(), starts[:-1], starts[1:], strict=True):
                    packer.add(doc_id, ids[start:end])
                yield packed(last=False)
        yield packed(last=True)
        return_free_memory()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def corpus_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
