"""Licence scan with a positional index of rare words.

Licence notices are indexed word by word with their positions.  In a file
only the rarest licence words are looked up; where several of them stand at
the distances they have in a notice, the notice probably starts there, and
its mandatory phrases are then checked word for word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import SLICE_ROWS, strings

# Bytes of a word stay (A-Z lower-cased, digits, everything beyond ASCII), all others become a space.
_WORD_BYTES = bytes(c if c > 0x7F or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                    for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")


@dataclass(frozen=True)
class Notice:
    """A licence text: its label, its words and the phrases that must be there word for word.

    An exact notice is a phrase of its own: every place where its words stand
    in a row counts.
    """

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    exact: bool = False


PHRASES = (
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
)

NOTICES = (
    Notice("agpl-3.0", "licensed under the GNU Affero General Public License, version 3",
           ("affero general public license",)),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
           "License at http://www.apache.org/licenses/LICENSE-2.0", ("apache org licenses license 2 0",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met: Redistributions of source code must retain the above "
           "copyright notice, this list of conditions and the following disclaimer.",
           ("redistribution and use in source and binary forms", "this list of conditions")),
    Notice("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution 4 0",)),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Notice("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
           "rights to this work", ("waived all copyright",)),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("general public license version 2",)),
    Notice("gpl-3.0", "This work is licensed under the GNU General Public License, version 3",
           ("general public license version 3",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
           ("with or without fee is hereby granted",)),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "without restriction")),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           ("mozilla public license v 2 0",)),
)


def clean_words(text: str) -> tuple[bytes, ...]:
    return tuple(w for w in words_of(text) if w)


def document_frequencies(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> tuple[int, dict[bytes, int]]:
    """Number of rows, and in how many of them each word of ``vocabulary`` occurs; counted over whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen[b""] += batch.num_rows
            for value in batch.column(0):
                seen.update(vocabulary.intersection(words_of(value.as_py() or "")))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()),
                                          pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {row["word"].encode(): row["n"] for row in found}
    return counts.pop(b"", 0), counts


@dataclass(frozen=True)
class Match:
    label: str
    start: int
    score: float
    exact: bool


class LicenceIndex:
    """Postings of the notices' rare words; small and fixed, so it travels with the tasks."""

    def __init__(self, notices: Sequence[Notice], frequencies: dict[bytes, int], rows: int, anchors: int = 4,
                 slack: int = 3):
        self.notices, self.slack = tuple(notices), slack
        self.words = [clean_words(n.text) for n in notices]
        self.phrases = [[clean_words(p) for p in n.phrases] for n in notices]
        self.idf = {w: math.log((rows + 1) / (frequencies.get(w, 0) + 1)) for words in self.words for w in words}
        # Rarest words first; a notice is looked up by the rarest that the file has.
        self.rare = [sorted(set(words), key=lambda w: (-self.idf[w], w))[:len(words) if notice.exact else anchors]
                     for notice, words in zip(notices, self.words)]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, words in enumerate(self.words):
            for at, word in enumerate(words):
                if word in self.rare[k]:
                    self.postings[word].append((k, at))
        self.lookup = frozenset(self.postings)
        self.first = frozenset(rare[0] for rare in self.rare if rare)
        self.needed = [len(rare) if notice.exact else max(1, math.ceil(0.6 * len(rare)))
                       for notice, rare in zip(notices, self.rare)]

    def scan(self, words: list[bytes]) -> list[Match]:
        """Every place where a notice stands in ``words``."""
        present = self.lookup.intersection(words)
        wanted = [k for k, rare in enumerate(self.rare) if sum(w in present for w in rare) >= self.needed[k]]
        if not wanted:
            return []
        useful = {w for k in wanted for w in self.rare[k] if w in present}
        # Where each notice would start, going by each of its rare words.
        starts: dict[int, dict[int, set[bytes]]] = {k: defaultdict(set) for k in wanted}
        for at, word in enumerate(words):
            if word in useful:
                for k, inside in self.postings[word]:
                    if k in starts:
                        starts[k][at - inside].add(word)
        found = []
        for k in wanted:
            exact, last = self.notices[k].exact, -1 << 60
            for start in sorted(starts[k]):
                slack = 0 if exact else self.slack
                agreeing = set().union(*(starts[k].get(s, ()) for s in range(start, start + slack + 1)))
                if len(agreeing) < self.needed[k] or not exact and start < last:
                    continue
                if (score := self._verify(k, words, start)) is not None:
                    found.append(Match(self.notices[k].label, max(start, 0), score, exact))
                    last = start + len(self.words[k])
        return found

    def _verify(self, k: int, words: list[bytes], start: int) -> float | None:
        """Share of the notice's words found around ``start``, or None if a mandatory phrase is missing."""
        notice = self.words[k]
        if self.notices[k].exact:
            return 1.0 if start >= 0 and tuple(words[start:start + len(notice)]) == notice else None
        around = words[max(0, start - self.slack):start + len(notice) + 2 * self.slack]
        for phrase in self.phrases[k]:
            if not any(tuple(around[a:a + len(phrase)]) == phrase for a in range(len(around) - len(phrase) + 1)):
                return None
        return (Counter(notice) & Counter(around)).total() / len(notice)


def scan_licences(docs: DataFrame, notices: Sequence[Notice] = PHRASES + NOTICES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Find licence notices in every whole text.

    One row per row of ``docs``: key, ``n_words`` and ``matches``, an array of
    (label, start word, score, exact) ordered by start.  A null or empty text
    has no word and no match.
    """
    vocabulary = frozenset(w for n in notices for w in clean_words(n.text))
    rows, frequencies = document_frequencies(docs, vocabulary, text)
    index = LicenceIndex(notices, frequencies, rows)
    match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64()), ("exact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sizes, matches = [], []
                for value in strings(part.column(1)):
                    words = [w for w in words_of(value) if w]
                    sizes.append(len(words))
                    matches.append([vars(m) for m in sorted(index.scan(words), key=lambda m: (m.start, m.label))])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()),
                                                  pa.array(matches, pa.list_(match))], names=["key", "n_words", "matches"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, n_words long, matches array<struct<label:string,start:long,score:double,exact:boolean>>") \
        .withColumnRenamed("key", key)
