"""Token ids of whole texts, by public tokenizer files.

Tokens never cross from one word to the next, so a text's ids are the ids of its words one after the
other. Each distinct word of a batch is encoded once and remembered for later batches.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words in each of two memories.
MAX_REMEMBERED = 200_000
#: Encoding takes about fifty times a text's size in memory, and several workers share an executor.
SLICE_BYTES = 2 << 20
WORDS_AT_ONCE = 10_000
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_SPACE = r" \n\t\r\f\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A cut follows a letter before ASCII punctuation or space, and any other visible character before a space.
_CUT = rf"([{_LETTER}])([ -@\[-`{{-~\n])|([^{_SPACE}])([ \n])"
_PLAIN = re.compile(f" ?[{_LETTER}]+").fullmatch
#: Writes bytes as the characters that byte-level models know: a space as Ġ, a line feed as Ċ.
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)


class Encoder:
    """Encodes texts with the tokenizer file ``path``; made for files that split words before merging."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Where the file folds case itself, "The" and "the" can share one entry.
        self.folds_case = "Lowercase" in str(self.tokenizer.normalizer)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.space = self._space_before_words()

    def _space_before_words(self) -> str | None:
        """What the file's model sees of the space before a word; None where it doesn't see plain words as their bytes."""
        splitter = self.tokenizer.pre_tokenizer
        if splitter is None or any(map(_PLAIN, self.added)):
            return None
        letters = "".join(x for x in map(chr, range(0x250)) if self._is_plain(x) and x != " ")
        normalizer, as_bytes = self.tokenizer.normalizer, _BYTES.pre_tokenize_str(letters)[0][0]
        if normalizer and normalizer.normalize_str(f" {letters}") != f" {letters}":
            return None
        alone, spaced = ([x for x, _ in splitter.pre_tokenize_str(x)] for x in (letters, f" {letters}"))
        if alone != [as_bytes] or len(spaced) != 1 or not spaced[0].endswith(as_bytes):
            return None
        return spaced[0].removesuffix(as_bytes)

    def _is_plain(self, word: str) -> bool:
        return _PLAIN(word) is not None and not (self.folds_case and word != word.lower())

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. Plain ones go straight to the model: nothing in them is left to normalize or split."""
        plain = [self.space is not None and self._is_plain(x) for x in words]
        others = [x for x, is_plain in zip(words, plain, strict=True) if not is_plain]
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else [])
        known = "\n".join(compress(words, plain))
        seen = iter(_BYTES.pre_tokenize_str(known)[0][0].replace("Ġ", self.space).split("Ċ") if known else [])
        tokens = self.model.tokenize
        return [[t.id for t in tokens(next(seen))] if is_plain else next(rest).ids for is_plain in plain]

    def _ids(self, parts: list[str]) -> list[bytes]:
        if len(self.remembered) > MAX_REMEMBERED:
            self.older, self.remembered = self.remembered, {}
        # Words that still occur move on from the older memory; the others go with it.
        found = [self.remembered.get(x) for x in parts]
        missing = [x for x, ids in zip(parts, found, strict=True) if ids is None]
        self.remembered.update((x, self.older[x]) for x in missing if x in self.older)
        new = [x for x in missing if x not in self.older]
        for k in range(0, len(new), WORDS_AT_ONCE):
            words = new[k : k + WORDS_AT_ONCE]
            lists = self._encode_words(words)
            # One array for all words; an array for each takes longer than the ids themselves.
            raw = np.fromiter(chain.from_iterable(lists), "<u4").tobytes()
            ends = [4 * end for end in accumulate(map(len, lists))]
            self.remembered.update(zip(words, (raw[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        return [self.remembered[x] if ids is None else ids for x, ids in zip(parts, found, strict=True)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and where each text starts and ends in it. ``end_id`` closes every text.

        A null text counts as empty.
        """
        given = texts = pc.fill_null(texts, "")
        if self.folds_case:
            texts = pc.ascii_lower(texts)
        # The mark of a cut must not stand in the text itself, and no cut may fall into an added token such as
        # <|endoftext|>; such texts are encoded in one piece.
        marked = pc.match_substring_regex(given, "|".join(["\\x00", *map(re.escape, self.added)]))
        cut = pc.if_else(marked, "", pc.replace_substring_regex(texts, _CUT, "\\1\\3\x00\\2\\4"))
        # A comma or full stop after a letter was part of the match before it, so the cut behind it is still missing.
        for mark in ",.":
            cut = pc.replace_substring(cut, f"{mark} ", f"{mark}\x00 ")
        parts = pc.split_pattern(cut, "\x00")
        coded = parts.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
        known = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        placed = known.take(coded.indices)
        out = placed.flatten().to_numpy()
        starts = (placed.offsets.to_numpy() - placed.offsets[0].as_py())[parts.offsets.to_numpy()]
        if pc.any(marked).as_py():
            whole = self.tokenizer.encode_batch_fast(given.to_pylist(), add_special_tokens=False)
            out = np.concatenate([np.array(x.ids, "<u4") for x in whole])
            starts = np.concatenate([[0], np.cumsum([len(x.ids) for x in whole])])
        return np.insert(out, starts[1:], np.uint32(end_id)), starts + np.arange(len(starts))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
