"""Words of whole texts as numbered arrays, for operators that work on Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Working on a slice can take sixty times its size in memory, and several workers share an executor.
SLICE_BYTES = 2 << 20
_NOT_ALPHANUMERIC = r"[\x00-/:-`{-\x7f]+"


@dataclass
class Words:
    """``values`` holds each distinct word once; text ``i`` has words ``codes[starts[i]:starts[i + 1]]``."""

    values: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every process."""
        values = self.values.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(values, categorize=False)[self.codes] if len(values) else np.zeros(0, np.uint64)


def space_separated(texts: pa.Array) -> Words:
    """Runs of characters other than ASCII white space; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    # A text that begins or ends with white space gives empty words there.
    kept = codes != pc.index(coded.dictionary, "").as_py()
    starts = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]]
    return Words(coded.dictionary, codes[kept].astype(np.int64), starts)


def alphanumeric(texts: pa.Array) -> Words:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return space_separated(pc.replace_substring_regex(pc.ascii_lower(texts), _NOT_ALPHANUMERIC, " "))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of texts of about ``limit`` bytes, so that a batch of long texts fits in memory; one text stays whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield slice(start, end)
        start = end


def return_free_memory() -> None:
    """Give freed memory back to the system. Python workers live on for other tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc alone has it
    if trim:
        trim(0)


def by_slices(texts: pa.Array, function: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``function`` to one run of texts, of about ``SLICE_BYTES``, after another."""
    parts = [function(texts[part]) for part in text_slices(texts)]
    result = pa.concat_arrays(parts) if parts else function(texts)
    return_free_memory()
    return result
