"""Licence notices found in whole texts with a positional index of rare words.

The required phrase of each notice is known by its two rarest words in the
corpus. The index lists, for each such word, the notices that hold it and the
place it has there. Looking up a text's words gives candidates: a notice and
where it would begin. Those on which both rare words agree are checked word
by word, so the work follows the text and not the number of notices. The
share of the whole notice that stands there is its score.

A phrase inside a longer one that was found, such as "attribution
noncommercial" before "sharealike", says nothing by itself and is left out,
but for the counted phrases.

Texts are cut into words of letters, digits and non-ASCII characters, with
A-Z lower-cased. A null or empty text has no words and no notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm import words as w

#: Phrases whose places are counted, by licence.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

PUBLISHED = "as published by the free software foundation"

#: (licence, notice, required phrase) of further public licences; one text means that all of it is required.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                 "with the license", "the apache license version 2"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     "to any person obtaining a copy of this software and associated documentation files"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
     "to any person or organization obtaining a copy of the software"),
    ("boost", "distributed under the boost software license version 1 0", "the boost software license"),
    ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software",
     "obtaining a copy of the font software"),
    ("ofl", "this font software is licensed under the sil open font license version 1 1", "sil open font license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", "mozilla public license version 1 1"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("mpl-2", "mozilla public license version 2", None),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("lgpl", "licensed under the gnu library general public license", "gnu library general public license"),
    ("agpl-3", "licensed under the gnu affero general public license", "gnu affero general public license"),
    # File headers name the version after the publisher, with "either" if later versions may be chosen.
    *((f"gpl-{n}", "this program is free software you can redistribute it and or modify it under the terms of the "
                   f"gnu general public license {PUBLISHED} {version}{later}", f"gnu general public license {PUBLISHED} {version}")
      for n in (2, 3) for version, later in ((f"either version {n}", " of the license or at your option any later version"),
                                             (f"version {n}", " of the license"))),
    *((f"cc-{short}", f"licensed under a creative commons {name} 4 0 international license", f"creative commons {name}")
      for short, name in {
          "by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial",
          "by-nd": "attribution noderivatives", "by-nc-sa": "attribution noncommercial sharealike",
          "by-nc-nd": "attribution noncommercial noderivatives"}.items()),
    ("cc-by", "licensed under cc by 4 0", "under cc by 4"),
    *((f"cc-{short}", f"licensed under cc {short.replace('-', ' ')} 4 0", f"cc {short.replace('-', ' ')}")
      for short in ("by-sa", "by-nd", "by-nc-sa", "by-nc-nd")),
    # Identifiers in source files, as words.
    *((licence, f"spdx license identifier {name}", None) for licence, name in [
        ("mit", "mit"), ("apache-2", "apache 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("boost", "bsl 1 0"),
        ("ofl", "ofl 1 1"), ("gpl-2", "gpl 2 0"), ("gpl-3", "gpl 3 0"), ("lgpl", "lgpl 2 1"), ("lgpl", "lgpl 3 0"),
        ("agpl-3", "agpl 3 0"), ("mpl-1.1", "mpl 1 1"), ("mpl-2", "mpl 2 0"), ("cc-by", "cc by 4 0"), ("cc-by-sa", "cc by sa 4 0")]),
]


class Index(NamedTuple):
    """Notices as numbered rows, and postings: notices and places by rare word."""

    licences: list[str]
    counted: np.ndarray    # whether the notice is one of PHRASES
    words: np.ndarray      # hashes of the notice's words, a row each, filled up with zeros
    length: np.ndarray     # words in the notice
    begin: np.ndarray      # where its required phrase begins
    size: np.ndarray       # words in that phrase
    rare: np.ndarray       # sorted hashes of the rare words
    first: np.ndarray      # where each rare word's postings begin, and the end of all
    notice: np.ndarray     # of each posting
    place: np.ndarray      # of the rare word within the required phrase
    needed: np.ndarray     # rare words by which each notice is known


def _hashed(text: str) -> np.ndarray:
    return w.hashes(w.split(pa.array([text]), w.ALPHANUMERIC, lower=True))


def vocabulary() -> np.ndarray:
    """Hashes of all words of required phrases."""
    return np.unique(np.concatenate([_hashed(x) for x in [*PHRASES.values(), *(n[2] or n[1] for n in NOTICES)]]))


def postings(documents_with: dict[int, int]) -> Index:
    """The index, given how many documents hold each word of the vocabulary."""
    notices = [(k, v, v) for k, v in PHRASES.items()] + [(k, v, phrase or v) for k, v, phrase in NOTICES]
    hashed = [_hashed(text) for _, text, _ in notices]
    words = np.zeros((len(notices), max(map(len, hashed))), np.uint64)
    begin, size, found = [], [], []
    for n, ((_, text, phrase), values) in enumerate(zip(notices, hashed)):
        words[n, :len(values)] = values
        text, part = text.split(), phrase.split()
        begin.append(next(i for i in range(len(text)) if text[i:i + len(part)] == part))
        size.append(len(part))
        rarest = sorted(range(len(part)), key=lambda i: (documents_with.get(int(values[begin[n] + i]), 0), -i))[:2]
        found += [(values[begin[n] + i], n, i) for i in rarest]
    found.sort()
    keys, first = np.unique(np.array([f[0] for f in found], np.uint64), return_index=True)
    return Index([k for k, _, _ in notices], np.arange(len(notices)) < len(PHRASES), words, np.array([len(h) for h in hashed]),
                 np.array(begin), np.array(size), keys, np.append(first, len(found)), np.array([f[1] for f in found]),
                 np.array([f[2] for f in found]), np.minimum(size, 2))


def _frequencies(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for rows in w.slices(batches):
            words = w.split(rows.column("text"), w.ALPHANUMERIC, lower=True)
            values, text = w.hashes(words), words.text_of_word()
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            hit = known[at] == values
            held = np.unique(text[hit] * len(known) + at[hit])
            total += np.bincount(held % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(total)], ["word", "documents"])
    return run


def _matches(index: Index, values: np.ndarray, words: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The notices whose required phrase stands in the texts, where it begins, and their scores."""
    none = np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(index.rare, values), len(index.rare) - 1)
    hits = np.flatnonzero(index.rare[at] == values)
    if not len(hits):
        return none, none, np.zeros(0)
    word = at[hits]
    many = index.first[word + 1] - index.first[word]
    posting = np.arange(many.sum()) + np.repeat(index.first[word] - np.cumsum(many) + many, many)
    start = np.repeat(hits, many) - index.place[posting]
    key, agreed = np.unique(start * len(index.licences) + index.notice[posting], return_counts=True)
    notice, start = key % len(index.licences), key // len(index.licences)
    text, ends = words.text_of_word(), words.first[1:]
    kept = (agreed == index.needed[notice]) & (start >= 0)
    notice, start = notice[kept], start[kept]
    fits = start + index.size[notice] <= ends[text[start]]
    notice, start = notice[fits], start[fits]
    for i in range(index.size.max()):
        past = i >= index.size[notice]
        fits = past | (values[np.where(past, start, start + i)] == index.words[notice, np.where(past, 0, index.begin[notice] + i)])
        notice, start = notice[fits], start[fits]

    # Longer phrases come before those inside them.
    order = np.lexsort((-index.size[notice], start))
    notice, start = notice[order], start[order]
    end = start + index.size[notice]
    reached = np.maximum.accumulate(np.append(0, end))[:-1]
    alike = np.append(False, (start[1:] == start[:-1]) & (end[1:] == end[:-1]))
    inside = reached >= end
    for i in np.flatnonzero(alike):  # the same words under several notices share their fate
        inside[i] = inside[i - 1]
    kept = ~inside | index.counted[notice]
    notice, start = notice[kept], start[kept]

    score, own = np.zeros(len(notice)), text[start]
    for i in range(index.words.shape[1]):
        place = start - index.begin[notice] + i
        same = (i < index.length[notice]) & (place >= words.first[own]) & (place < ends[own])
        same[same] = values[place[same]] == index.words[notice[same], i]
        score += same
    return notice, start, score / index.length[notice]


def _scan(index: Index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in w.slices(batches):
            words = w.split(rows.column("text"), w.ALPHANUMERIC, lower=True)
            values, n = w.hashes(words), rows.num_rows
            notice, start, share = _matches(index, values, words)
            own = words.text_of_word()[start]
            count, score = np.zeros(n, np.int64), np.zeros(n)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            np.maximum.at(score, own, share)
            counted = index.counted[notice]
            places, held = start[counted] - words.first[own[counted]], own[counted]
            np.add.at(count, held, 1)
            np.minimum.at(first, held, places)
            np.maximum.at(last, held, places)
            base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
            for pair in np.unique(own * len(index.licences) + notice).tolist():
                i, k = divmod(pair, len(index.licences))
                labels[i].add(index.licences[k])
                if index.counted[k]:
                    base[i].add(index.licences[k])
            none = count == 0
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(np.diff(words.first)), pa.array(count), pa.array(first, mask=none),
                pa.array(last, mask=none), pa.array([",".join(sorted(x)) for x in base], pa.string()),
                pa.array([",".join(sorted(x)) for x in labels], pa.string()), pa.array(score)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
    return run


def licence_notices(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: its number of words, the places of counted
    phrases (``n_base``, ``first_word``, ``last_word``, ``base_labels``), all
    licences found (``labels``) and the best notice's ``score``."""
    texts = documents.select("doc_id", "text")
    held = texts.mapInArrow(_frequencies(vocabulary()), "word long, documents long") \
        .groupBy("word").agg(F.sum("documents").alias("n")).collect()  # one row for each word of the vocabulary
    index = postings({r.word % 2**64: r.n for r in held})
    return texts.mapInArrow(_scan(index), "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                          "base_labels string, labels string, score double")


def document_licences(spark, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
