"""Words of many texts at once, as Arrow and NumPy arrays, for use inside tasks.

A word is a longest run of characters other than the ASCII white space 0x09 to 0x0D and 0x20.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# The amount of text that a task works on at a time. Texts are never cut, so it can be more.
CHUNK_BYTES = 2 << 20

# Hashing makes many passes, so it takes as much text at a time as a processor's cache can serve.
_CACHED_BYTES = 256 << 10

# What a row counts for besides its text, so that empty texts also fill a chunk.
_BYTES_PER_ROW = 32

# Entry n keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows of the given sizes into ranges that add up to about `limit`."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit))


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut and join batches into pieces with about `limit` bytes in the column `text`."""
    held, room = [], limit
    for batch in batches:
        while len(batch):
            ends = np.cumsum(text_sizes(batch["text"]) + _BYTES_PER_ROW)
            taken = min(np.searchsorted(ends, room) + 1, len(batch))
            held.append(batch[:taken])
            batch = batch[taken:]
            room = room - ends[taken - 1]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], limit
                pa.default_memory_pool().release_unused()
    if held:
        yield pa.concat_batches(held)


def map_chunks(compute: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply a function to texts one chunk at a time."""
    bounds = list(chunk_bounds(text_sizes(texts), CHUNK_BYTES)) or [(0, 0)]
    return pa.concat_arrays([compute(texts[start:stop]) for start, stop in bounds])


def utf8_bytes(strings: pa.Array) -> Ragged:
    """The bytes of each string. A null has none."""
    if not len(strings):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For every place, and for the end, the eight bytes from there on as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of all bytes of each string, the same in every process."""
    data, offsets = utf8_bytes(strings)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    loads = sliding_uint64_view(data)
    heads = loads[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_RATIO_64)

    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    skipped = 8 * concat_ranges(1, counts)
    left = np.minimum(np.repeat(lengths[longer], counts) - skipped, 8)
    pieces = (
        loads[np.repeat(starts[longer], counts) + skipped] & PREFIX_BYTE_MASKS[left]
    )
    hashes[longer] += Ragged(
        mix64(pieces + mix64(skipped)), lengths_to_offsets(counts)
    ).sums()
    return hashes


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    present = text_sizes(words) > 0
    return words.filter(present), lengths_to_offsets(present)[lists.offsets.to_numpy()]


def word_hashes(texts: pa.Array) -> Ragged:
    """For each text, the hashes of its words."""
    bounds = list(chunk_bounds(text_sizes(texts), _CACHED_BYTES)) or [(0, 0)]
    parts = [_word_hashes(texts[start:stop]) for start, stop in bounds]
    lengths = np.concatenate([part.lengths for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def _word_hashes(texts: pa.Array) -> Ragged:
    data, offsets = utf8_bytes(texts)
    data = np.insert(data, offsets, 0x20)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    starts, stops = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    of_text = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Ragged(_hash_spans(data, starts, stops - starts), of_text)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """The distinct words, and for each text the places of its words among them."""
    words, offsets = _split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def normalise_words(words: pa.Array, keep_digits: bool = True) -> pa.Array:
    """Words in lower case and with nothing but letters and, if wanted, digits."""
    lower = pc.utf8_lower(words)
    impure = pc.invert(pc.utf8_is_alpha(lower))
    others = r"[^\pL\pN]+" if keep_digits else r"\PL+"
    return pc.replace_with_mask(
        lower, impure, pc.replace_substring_regex(lower.filter(impure), others, "")
    )


def window_hashes(words: Ragged, width: int) -> Ragged:
    """For each list of hashes, a hash of every `width` successive ones."""
    count = max(len(words.values) - width + 1, 0)
    rolled = words.values[:count].copy()
    for step in range(1, width):
        rolled *= GOLDEN_RATIO_64
        rolled += words.values[step : step + count]
    lengths = np.maximum(words.lengths - width + 1, 0)
    return Ragged(
        mix64(rolled[concat_ranges(words.offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )


def winnow(hashes: Ragged, span: int) -> np.ndarray:
    """Mark the leftmost smallest of every `span` successive hashes of a list.

    Two lists that have `span` successive hashes in common thus mark the same one among them
    (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
    """
    least = hashes.values
    at = np.arange(len(hashes.values))
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        at = np.where(least[step:] < least[:-step], at[step:], at[:-step])
        least = np.minimum(least[step:], least[:-step])
        covered += step
    marked = np.zeros(len(hashes.values), bool)
    marked[
        at[concat_ranges(hashes.offsets[:-1], np.maximum(hashes.lengths - span + 1, 0))]
    ] = True
    return marked


class WordCache:
    """Remembers a costly function of strings, in about `capacity` bytes.

    When full it keeps the older half, since frequent words are met early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 40 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, distinct: pa.Array) -> pa.Array:
        distinct = distinct.cast(pa.string())
        asked = pc.index_in(self._words, value_set=distinct)
        places = np.full(len(distinct), -1)
        places[asked.drop_null().to_numpy()] = pc.indices_nonzero(
            asked.is_valid()
        ).to_numpy()
        unknown = places < 0
        fresh = distinct.filter(unknown)
        places[unknown] = len(self._words) + np.arange(len(fresh))

        half = len(self._words) // 2
        self._values = pa.concat_arrays(
            [self._values, self._compute(fresh.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, fresh])
        found = self._values.take(places)
        if self._words.nbytes + self._values.nbytes > self._capacity:
            self._words, self._values = self._words[:half], self._values[:half]
        return found
