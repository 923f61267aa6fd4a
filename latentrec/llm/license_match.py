"""License notices in texts, by an exact set-similarity join of text blocks with templates.

A block matches a template when it holds at least ``CONTAINMENT`` of the template's distinct words. The
template words are ordered from the rarest in the corpus to the most frequent. A block can only match if it
holds one of a template's first few words (prefix filter), is long enough (length filter), and
still has enough template words from that one on (positional filter). Only then are the sets compared.
Blocks overlap by half, so every passage up to half a block long lies within one. Longer templates, such as whole
license texts, are compared in pieces of that length; a text holds one when the pieces found make up at
least ``CONTAINMENT`` of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.words import alphanumeric, by_slices, text_slices
from latentrec.sources.tables import read_table

CONTAINMENT = 0.8
BLOCK_WORDS = 64
#: Names that count wherever their words stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences of common public licenses and notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution license": "cc",
    "licensed under cc by": "cc",
    "all rights reserved no part of this publication may be reproduced": "reserved",
}
FOUND = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:array<string>,labels:array<string>,score:double>"
)
_FOUND_TYPE = pa.struct(
    [(x, pa.int64()) for x in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
)


def license_texts() -> dict[str, str]:
    """Whole texts of common public licenses with their labels, such as ``gpl`` for each of its versions."""
    files = (resources.files("latentrec.llm") / "licenses").iterdir()
    texts = {x.name: x.read_text("utf-8") for x in files if x.name.endswith(".txt")}
    return {texts[name]: name.removesuffix(".txt").split("-")[0] for name in sorted(texts)}


@dataclass(eq=False)
class Template:
    """A phrase, a notice, or a piece of a longer text."""

    words: list[int]  # in the order they stand
    ranked: list[int]  # distinct, the rarest first
    label: str
    phrase: bool
    text: int  # the number of the text that it belongs to

    @property
    def needed(self) -> int:
        return len(self.ranked) if self.phrase else math.ceil(CONTAINMENT * len(self.ranked))


class TemplateIndex:
    """Templates by the words of their prefixes; a word's number is its rank, 0 for the rarest."""

    def __init__(self, frequencies: dict[str, int], texts: Mapping[str, str]):
        named = [*PHRASES.items(), *texts.items()]
        split = alphanumeric(pa.array([text for text, _ in named], pa.string()))
        values = split.values.to_pylist()
        each = [[values[c] for c in split.codes[a:b]] for a, b in zip(split.starts[:-1], split.starts[1:], strict=True)]
        words = sorted({w for text in each for w in text}, key=lambda w: (frequencies.get(w, 0), w))
        rank = {word: k for k, word in enumerate(words)}
        self.words = pa.array(words, pa.string())
        self.templates: list[Template] = []
        self.labels = [label for _, label in named]
        self.sizes = [0] * len(named)  # distinct words of all pieces
        for number, (text, (_, label)) in enumerate(zip(each, named, strict=True)):
            for piece in np.array_split([rank[w] for w in text], math.ceil(len(text) / (BLOCK_WORDS // 2))) if text else ():
                made = Template(piece.tolist(), sorted(set(piece.tolist())), label, number < len(PHRASES), number)
                self.templates.append(made)
                self.sizes[number] += len(made.ranked)
        self.by_prefix: dict[int, list[Template]] = {}
        for template in self.templates:
            for word in template.ranked[: len(template.ranked) - template.needed + 1]:
                self.by_prefix.setdefault(word, []).append(template)
        self.in_prefix = np.isin(np.arange(len(words) + 1), list(self.by_prefix))
        # Shorter templates that stand in a long one, whatever their label.
        self.within: dict[int, set[int]] = {}
        for number, text in enumerate(each):
            if len(text) > BLOCK_WORDS // 2:
                found = self.matches(np.array([rank[w] for w in text]))
                self.within[number] = {t.text for t, *_ in found if not t.phrase and self.sizes[t.text] < self.sizes[number]}

    def matches(self, ranks: np.ndarray) -> Iterator[tuple[Template, int, np.ndarray, float]]:
        """Template, first word of the block, the block and its containment, for every match in a text."""
        half = BLOCK_WORDS // 2
        hits = np.flatnonzero(self.in_prefix[ranks])
        for block in np.unique(np.concatenate([hits // half, hits // half - 1])).tolist():
            if block < 0:
                continue
            start = block * half
            held = ranks[start : start + BLOCK_WORDS]
            present = set(held[held >= 0].tolist())
            tried = set()
            for before, word in enumerate(sorted(present)):
                later = len(present) - before
                for template in self.by_prefix.get(word, ()):
                    if later < template.needed or template in tried:
                        continue
                    # The first shared prefix word decides: earlier ones of the template are not in the block.
                    tried.add(template)
                    shared = len(present.intersection(template.ranked))
                    if shared >= template.needed:
                        yield template, start, held, shared / len(template.ranked)

    def whole(self, found: dict[Template, dict[int, float]]) -> Iterator[tuple[str, float]]:
        """Label and containment of every text of which enough is found; ``found`` has the blocks of each piece.

        A shorter text does not count where it only stands as a part of a longer one.
        """
        shares: dict[int, float] = {}
        blocks: dict[int, set[int]] = {}
        for template, places in found.items():
            number = template.text
            shares[number] = shares.get(number, 0) + max(places.values()) * len(template.ranked) / self.sizes[number]
            blocks.setdefault(number, set()).update(places)
        enough = {number: min(share, 1.0) for number, share in shares.items() if share >= CONTAINMENT - 1e-9}
        for number, share in enough.items():
            longer = [blocks[other] for other in enough if number in self.within.get(other, ())]
            if not longer or not blocks[number] <= set().union(*longer):
                yield self.labels[number], share


def _scan(texts: pa.Array, index: TemplateIndex) -> pa.Array:
    words = alphanumeric(texts)
    of_value = pc.fill_null(pc.index_in(words.values, index.words), -1).to_numpy(zero_copy_only=False)
    ranks = of_value[words.codes] if len(of_value) else np.zeros(0, np.int64)
    rows = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        places, base, pieces = set(), set(), {}
        for template, at, held, share in index.matches(ranks[start:end]):
            if template.phrase:
                n = len(template.words)
                same = [held[k : len(held) - n + 1 + k] == word for k, word in enumerate(template.words)]
                found = np.flatnonzero(np.logical_and.reduce(same))
                if not len(found):
                    continue
                places.update((at + found).tolist())
                base.add(template.label)
            pieces.setdefault(template, {})[at] = share
        whole = list(index.whole(pieces))
        row = (end - start, len(places), min(places, default=None), max(places, default=None))
        rows.append((*row, sorted(base), sorted({x for x, _ in whole}), max((x for _, x in whole), default=0.0)))
    return pa.array([dict(zip(_FOUND_TYPE.names, row, strict=True)) for row in rows], _FOUND_TYPE)


def template_index(docs: DataFrame, texts: Mapping[str, str]) -> TemplateIndex:
    """An index ordered by how often each template word stands in ``docs`` (all texts, counted once each)."""
    known = TemplateIndex({}, texts).words

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                words = alphanumeric(batch["text"][part])
                at = pc.fill_null(pc.index_in(words.values, known), -1).to_numpy(zero_copy_only=False)
                each = at[words.codes] if len(at) else np.zeros(0, np.int64)
                total += np.bincount(each[each >= 0], minlength=len(known))
        yield pa.record_batch([known, pa.array(total)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return TemplateIndex({row["word"]: row["n"] for row in counts.collect()}, texts)


def license_matches(docs: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """doc_id and ``found``: word count, places of license names, labels, and the highest containment.

    ``templates`` maps texts of any length to labels; by default the notices above and whole license texts. The
    names in ``PHRASES`` always count. Null texts have no words. Labels are sorted; places count words from 0.
    """
    index = docs.sparkSession.sparkContext.broadcast(template_index(docs, NOTICES | license_texts() if templates is None else templates))
    scan = F.arrow_udf(lambda texts: by_slices(texts, lambda part: _scan(part, index.value)), FOUND)
    return docs.select("doc_id", scan("text").alias("found"))


def corpus_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document of the corpus."""
    return license_matches(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(f"found.{x}" for x in ("n_words", "n_base", "first_word", "last_word")),
        F.array_join("found.base_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
    )
