"""Words and word shingles of whole texts as 64-bit fingerprints, computed on Arrow buffers.

A word is a run of bytes other than space and the control characters tab to carriage
return, with A-Z lower-cased; all other characters stay as they are.  The functions work on
the UTF-8 buffer of an Arrow string array in blocks, so a text of any length costs a bounded
amount of extra memory, and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_BLOCK_BYTES = 1 << 18

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT_BYTES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(BASE))
_FOLDED_BYTES = _EXACT_BYTES.copy()
_FOLDED_BYTES[ord("A"):ord("Z") + 1] = _EXACT_BYTES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(factor: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``factor`` modulo 2**64."""
    steps = np.full(count, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in order, and the start of each text plus the end of the last.

    A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if offsets is not None and len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]] if data is not None \
        and len(data) else np.zeros(0, dtype=np.uint8)
    return raw, starts - starts[0]


def text_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[slice]:
    """Runs of neighbouring texts of about ``most_bytes`` together; a longer text stands alone."""
    _, bounds = utf8_buffer(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1)
        yield slice(start, min(stop, len(texts)))
        start = stop


def word_spans(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words begin and end; a word never crosses from one text to the next."""
    if not len(raw):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = ~_IS_SPACE[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = starts[(starts > 0) & (starts < len(raw))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray,
                fold: bool = False) -> np.ndarray:
    """64-bit fingerprints of byte spans given in order; ``fold`` reads A-Z as a-z.

    Equal spans have equal fingerprints wherever they stand.
    """
    hashes = np.empty(len(begins), dtype=np.uint64)
    if not len(begins):
        return hashes
    values = _FOLDED_BYTES if fold else _EXACT_BYTES
    reach = min(_BLOCK_BYTES + int((ends - begins).max()), int(ends[-1] - begins[0])) + 1
    up, down = powers(BASE, reach), powers(BASE_INVERSE, reach)
    first = 0
    while first < len(begins):
        origin = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _BLOCK_BYTES, side="right")))
        stop = ends[last - 1]
        sums = np.zeros(stop - origin + 1, dtype=np.uint64)
        np.cumsum(values[raw[origin:stop]] * up[:stop - origin], out=sums[1:])
        left, right = begins[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = (sums[right] - sums[left]) * down[left]
        first = last
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words in order, and for each text where its words start (plus the end).

    >>> hashes, bounds = word_hashes(pa.array(["One two", None, "one"]))
    >>> bounds.tolist(), bool(hashes[0] == hashes[2])
    ([0, 2, 2, 3], True)
    """
    raw, starts = utf8_buffer(texts)
    begins, ends = word_spans(raw, starts)
    return span_hashes(raw, begins, ends, fold=True), np.searchsorted(begins, starts, side="left")


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of every run of ``width`` words of one text, in order, repeats included.

    A text with fewer words has one shingle, its whole word sequence; without words it has none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for place in range(width):
        total = total * np.uint64(BASE) + words[place:place + count]
    return mix(total)


def shingle_set(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle fingerprints of one text."""
    return np.unique(shingle_hashes(words, width))


def batch_shingles(words: np.ndarray, bounds: np.ndarray,
                   width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle fingerprints of many texts at once, in order, and for each the text's number.

    ``words`` and ``bounds`` are what ``word_hashes`` returns.  Same values as
    ``shingle_hashes`` gives text by text.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    owners = np.repeat(np.arange(len(lengths)), counts)
    hashes = np.zeros(len(owners), dtype=np.uint64)
    full = lengths[owners] >= width
    if len(words) >= width:
        firsts = np.cumsum(counts) - counts
        place = np.arange(len(owners)) - firsts[owners] + bounds[:-1][owners]
        hashes[full] = shingle_hashes(words, width)[place[full]]
    for at in np.flatnonzero(~full):
        own = owners[at]
        hashes[at] = shingle_hashes(words[bounds[own]:bounds[own + 1]], width)[0]
    return hashes, owners
