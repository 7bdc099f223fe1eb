"""Whole texts inside a task: a megabyte at a time, cut into words and lines without a loop per word."""

import string
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemart.llm.arrays import (
    factorize,
    coverage_mask,
    owners,
    factorize_rows,
    slice_by_size,
)

SLICE_BYTES = 1 << 20

# What stands between words. Both sets are ASCII, so texts can be cut as UTF-8 bytes.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TextBatch:
    """Non-null texts as one run of UTF-8 bytes, each followed by a line break."""

    def __init__(self, texts: pa.Array):
        self.array = texts.cast(pa.binary())
        ended = pc.binary_join_element_wise(self.array, b"", b"\n")
        self.raw, self.bounds = concat_with_offsets(ended)
        self.data = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def is_any_of(self, characters: bytes) -> np.ndarray:
        """Which bytes are among the given ones."""
        return np.frombuffer(
            self.raw.translate(bytes(code in characters for code in range(256))), bool
        )

    def characters_before(self, offsets: np.ndarray) -> np.ndarray:
        """Byte offsets into the run as offsets in code points."""
        return offsets - np.searchsorted(self._continuations, offsets)

    def positions(self, offsets: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Byte offsets into the run as code points from the start of the given texts."""
        return self.characters_before(offsets) - self.characters_before(
            self.bounds[text]
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data >> 6 == 0b10)


class WordSpans:
    """The words of some texts. ``starts`` and ``ends`` are byte offsets, and ``bounds`` cuts the words by text."""

    def __init__(self, texts: TextBatch, separators: bytes, lower: bool):
        table = bytes.maketrans(separators, b" " * len(separators))
        self._raw = texts.raw.translate(table.lower() if lower else table)
        self._edges = np.flatnonzero(
            np.diff(np.frombuffer(self._raw, np.uint8) != ord(" "), prepend=False)
        )
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """The number of each word's text."""
        return owners(self.bounds)

    @cached_property
    def strings(self) -> pa.Array:
        return self._pieces(self._edges)

    @cached_property
    def codes(self) -> np.ndarray:
        """Numbers that are equal for equal words."""
        return factorize(self.strings)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and the bounds of the words in that."""
        edges = self._edges.copy()
        edges[1::2] += 1
        return concat_with_offsets(self._pieces(edges))

    def in_repeated_window(self, length: int) -> np.ndarray:
        """Which words lie in a window of ``length`` words that their text holds more than once."""
        starts = np.flatnonzero(
            np.arange(len(self)) + length <= self.bounds[1:][self.text]
        )
        windows = factorize_rows(
            self.text[starts], *(self.codes[starts + step] for step in range(length))
        )
        repeated = starts[np.bincount(windows)[windows] > 1]
        return coverage_mask(repeated, repeated + length, len(self))

    def _pieces(self, edges: np.ndarray) -> pa.Array:
        return cut(self._raw, np.append(edges, len(self._raw))).take(
            np.arange(0, len(edges), 2)
        )


class LineSpans:
    """The lines of some texts. ``byte_bounds`` cuts the bytes by line, and ``bounds`` cuts the lines by text."""

    def __init__(self, texts: TextBatch):
        self.byte_bounds = np.concatenate(
            [[0], np.flatnonzero(texts.data == ord("\n")) + 1]
        )
        self.bounds = np.searchsorted(self.byte_bounds, texts.bounds)
        self.text = owners(self.bounds)
        self._raw = texts.raw

    @cached_property
    def codes(self) -> np.ndarray:
        """Numbers that are equal for equal lines of one text."""
        return factorize_rows(self.text, factorize(cut(self._raw, self.byte_bounds)))

    def word_bounds(self, words: WordSpans) -> np.ndarray:
        """The bounds that cut the words by line."""
        return np.searchsorted(words.starts, self.byte_bounds)


def cut(raw: bytes, bounds: np.ndarray) -> pa.Array:
    """The pieces between the bounds, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(raw),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_with_offsets(pieces: pa.Array) -> tuple[bytes, np.ndarray]:
    """The reverse of ``cut``: all pieces joined, and their bounds."""
    pieces = pieces.cast(pa.large_binary())
    _, offsets, data = pieces.buffers()
    bounds = np.frombuffer(offsets, np.int64)[pieces.offset :][: len(pieces) + 1]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """All rows of a batch, about ``limit`` bytes at a time. A longer text comes whole, by itself."""
    for rows in slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit):
        yield rows, TextBatch(texts[rows])


def map_texts(
    function: Callable[[TextBatch], pa.Array],
    text: Column,
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """The column that holds what ``function`` returns for each of the non-null texts, ``limit`` bytes at a time."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch, limit):
                yield function(texts)

    return F.arrow_udf(over_slices, result_type)(text)
