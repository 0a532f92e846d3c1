"""Vectorised word splitting, with character offsets and the word forms used as tagger features."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.text_statistics import DIGIT, UPPER, character_classes, to_code_points

# Prefixes serve as stems, since a word's inflections and compounds share its first characters.
STEM_LENGTHS = (4, 5, 6, 7)

_SEPARATOR = ord(" ")


class Words(NamedTuple):
    """The words (lowercased runs of letters and digits) of a batch of texts, as flat arrays.

    For each word, ``number`` is its index in ``distinct``, ``row`` is the index of its text, and
    ``start`` and ``end`` are its character offsets in that text. ``bounds`` holds the index at
    which each text's words begin.
    """

    distinct: pa.Array
    number: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def forms(self) -> list[pa.Array]:
        """Return the distinct words, followed by one array of stems per stem length.

        Stems are formatted as ``stem-``, and are null unless the word is longer than the stem.
        """
        lengths = pc.utf8_length(self.distinct)

        def get_stems(stem_length: int) -> pa.Array:
            stems = pc.utf8_replace_slice(self.distinct, stem_length, 2**31, "-")
            return pc.if_else(pc.greater(lengths, stem_length), stems, None)

        return [self.distinct, *map(get_stems, STEM_LENGTHS)]

    def look_up(self, vocab: pa.Array) -> np.ndarray:
        """Return one row per word with its forms' 1-based indices in ``vocab``, or 0 if missing."""
        form_ids = (
            pc.index_in(pa.concat_arrays(self.forms()), vocab).fill_null(-1).to_numpy()
            + 1
        )
        return form_ids.reshape(len(STEM_LENGTHS) + 1, -1).take(self.number, axis=1).T

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words that overlap any ``(start, end)`` span of their text."""
        row_keys = pc.list_parent_indices(spans).to_numpy() << 32
        start, end = (
            field.fill_null(0).to_numpy().clip(0) for field in spans.flatten().flatten()
        )
        first = np.searchsorted(
            self.row << 32 | self.end, (row_keys + start)[start < end], "right"
        )
        last = np.searchsorted(
            self.row << 32 | self.start, (row_keys + end)[start < end]
        )
        size = len(self.row) + 1
        return (
            np.cumsum(np.bincount(first, None, size) - np.bincount(last, None, size))[
                :-1
            ]
            > 0
        )

    def opens_text(self) -> np.ndarray:
        """Return a mask that is true for the first word of each text."""
        return np.diff(self.row, prepend=-1) > 0

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Merge consecutive words selected by ``mask`` into ``(start, end)`` spans per text."""
        continues_run = mask & np.roll(mask, 1) & ~self.opens_text()
        first, last = (
            np.flatnonzero(mask & ~adjacent)
            for adjacent in (continues_run, np.roll(continues_run, -1))
        )
        offsets = [self.start[first].astype(np.int32), self.end[last].astype(np.int32)]
        runs = pa.StructArray.from_arrays(offsets, ["start", "end"])
        return pa.ListArray.from_arrays(np.searchsorted(first, self.bounds), runs)


def find_words(texts: list[bytes]) -> Words:
    """Split a batch of UTF-8 texts into words."""
    decoded = [text.decode(errors="replace") for text in texts]
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in decoded)])
    case_folded = _case_fold_table().take(to_code_points(" ".join(decoded)))
    edges = np.flatnonzero(
        np.diff(case_folded != _SEPARATOR, prepend=False, append=False)
    )
    start, end = edges[::2], edges[1::2]
    joined_text = pa.array(
        [case_folded.tobytes().decode("utf-32-le").strip(" ")], pa.large_string()
    )
    words = (
        pc.ascii_split_whitespace(joined_text)
        .flatten()[: len(start)]
        .dictionary_encode()
    )
    bounds = np.searchsorted(start, text_offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    word_ids = words.indices.to_numpy()
    base_offsets = text_offsets.take(rows)
    return Words(
        words.dictionary,
        word_ids,
        rows,
        start - base_offsets,
        end - base_offsets,
        bounds,
    )


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases word characters and maps others to space."""
    classes = character_classes()
    table = np.where(classes <= DIGIT, np.arange(len(classes)), _SEPARATOR).astype(
        "<u4"
    )
    uppercase = np.flatnonzero(classes == UPPER)
    table[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase]
    return table
