"""License notices in texts, exact phrases and notices with small changes.

Short notices are searched with a few edits allowed. A notice is split into one piece
more than there may be edits; at least one piece then occurs unchanged, so only texts
that hold a piece are looked at, and only around it. There the bounded-error matching
of the ``regex`` library decides, and gives the span and the number of edits.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import regex
from pyspark.sql import DataFrame

from basketlens.llm.common import ascii_words, map_rows

# Phrases that name a license wherever they occur, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices of public licenses, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license as published by": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc-by",
    "this work is licensed under a creative commons attribution": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


class NoticeFinder:
    """Searches normalised text (words joined by single spaces) for notices with edits."""

    def __init__(self, notices: Mapping[str, str], chars_per_edit: int):
        self.notices = []
        for notice, label in notices.items():
            edits = len(notice) // chars_per_edit
            size = -(-len(notice) // (edits + 1))
            pieces = [(notice[i : i + size].encode(), i) for i in range(0, len(notice), size)]
            pattern = regex.compile(b"(?b)(?:%b){e<=%d}" % (regex.escape(notice.encode()), edits))
            self.notices.append((notice, label, edits, pieces, pattern))

    def find(self, text: bytes) -> list[tuple[int, int, str, float]]:
        """``(start, end, label, similarity)`` of each notice in ``text``, in bytes."""
        found = {}
        for notice, label, edits, pieces, pattern in self.notices:
            done = 0  # candidates further on start here
            for at in sorted(self._candidates(text, pieces)):
                low, high = max(done, at - edits), at + len(notice) + edits
                if high <= done or not (match := pattern.search(text, low, high)):
                    continue
                done = match.end()
                similarity = 1 - sum(match.fuzzy_counts) / len(notice)
                found[match.start(), match.end(), label] = max(similarity, found.get(match.span() + (label,), 0))
        return [(*place, similarity) for place, similarity in sorted(found.items())]

    @staticmethod
    def _candidates(text: bytes, pieces: list[tuple[bytes, int]]) -> set[int]:
        """Where a notice may start, from the places of its unchanged pieces."""
        starts = set()
        for piece, offset in pieces:
            at = text.find(piece)
            while at >= 0:
                starts.add(max(0, at - offset))
                at = text.find(piece, at + 1)
        return starts


class WordCounter:
    """Tells how many spaces lie before a place of a text, after one pass over it."""

    def __init__(self, text: bytes):
        self.spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)

    def before(self, at: int) -> int:
        return int(np.searchsorted(self.spaces, at))


def phrase_places(text: bytes, phrases: Mapping[str, str], words: WordCounter) -> list[tuple[int, str]]:
    """``(word, label)`` of each phrase in ``text``, words joined and enclosed by single spaces."""
    places = []
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at = text.find(wanted)
        while at >= 0:
            places.append((words.before(at), label))
            at = text.find(wanted, at + 1)
    return sorted(places)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    chars_per_edit: int = 12,
) -> DataFrame:
    """License phrases and notices in each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``phrases`` (first word and label of each exact
    phrase), ``notices`` (first and last word, label and similarity of each notice) and
    ``score``: 1 with an exact phrase, else the best similarity of a notice, else 0.
    One edit (a byte put in, left out or changed) is allowed for every
    ``chars_per_edit`` characters of a notice. Words are letters, digits and non-ASCII
    characters with A-Z in lower case; what stands between them doesn't matter. Null
    and empty texts have no words and score 0. Repeated rows come back repeated; other
    columns are ignored.
    """

    def rows(tuples):
        finder = NoticeFinder(notices, chars_per_edit)
        for doc_id, text in tuples:
            words = ascii_words(text)
            joined = b" %b " % b" ".join(words)
            counter = WordCounter(joined)
            exact = phrase_places(joined, phrases, counter)
            close = [
                {
                    "start": counter.before(start + 1) - 1,
                    "end": counter.before(end - 1) - 1,
                    "label": label,
                    "similarity": similarity,
                }
                for start, end, label, similarity in finder.find(joined)
            ]
            score = 1.0 if exact else max((x["similarity"] for x in close), default=0.0)
            yield doc_id, len(words), [{"start": at, "label": label} for at, label in exact], close, score

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(
        docs.select(id_col, text_col),
        rows,
        f"doc_id {kind}, n_words bigint, phrases array<struct<start: bigint, label: string>>,"
        " notices array<struct<start: bigint, end: bigint, label: string, similarity: double>>, score double",
    )
