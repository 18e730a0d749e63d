"""Vectorized word splitting and word n-gram hashing for batches of texts, using flat arrays.

Words are delimited by ASCII whitespace: the space and the characters from tab to carriage return.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from the bytes of `data` between consecutive `offsets`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class WordBatch:
    """The words of `texts`, indexed consecutively across the batch. Texts must not be null.

    Text `t` spans word indices `first[t]` to `first[t + 1]` (exclusive). `room[w]` is the number of
    words from word `w` to the end of its text, including `w`.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = utf8_bytes(texts)
        is_word_byte = (self._data != 32) & ((self._data < 9) | (self._data > 13))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

        self.first = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.first)
        self.room = np.repeat(self.first[1:], self.counts) - np.arange(
            len(self._starts)
        )
        self._hashes = self._word_hashes()

    def window_hashes(self, window_size: int, seed: int = 0) -> np.ndarray:
        """Hash the `window_size` words starting at each word, truncating windows at the end of their text."""
        hashes = self._hashes + np.uint64(seed)
        current_size = 1
        while current_size < window_size:
            shift = min(current_size, window_size - current_size)
            hashes = mix64(
                hashes * GOLDEN_GAMMA + np.roll(hashes, -shift) * (self.room > shift)
            )
            current_size += shift
        return hashes

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by `keep_mask` with single spaces."""
        boundaries = np.append(
            np.column_stack([self._starts, self._ends]).ravel(), len(self._data)
        )
        words_and_gaps = texts_from_offsets(self._data, boundaries)
        indices = np.flatnonzero(keep_mask)
        word_lists = pa.LargeListArray.from_arrays(
            np.searchsorted(indices, self.first), words_and_gaps.take(2 * indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return each text without the word spans selected by `remove_mask`, preserving other whitespace.

        Each span is removed with the whitespace on one side: the inner side at the start or end of a text,
        otherwise the side with fewer newlines, or the trailing side on a tie.
        """
        is_first_word = self.room == np.repeat(self.counts, self.counts)
        is_last_word = self.room == 1
        span_first = np.flatnonzero(
            remove_mask & (is_first_word | ~np.roll(remove_mask, 1))
        )
        span_last = np.flatnonzero(
            remove_mask & (is_last_word | ~np.roll(remove_mask, -1))
        )
        starts = self._starts[span_first]
        ends = self._ends[span_last]
        prev_ends = np.where(
            is_first_word[span_first], starts, np.roll(self._ends, 1)[span_first]
        )
        next_starts = np.where(
            is_last_word[span_last], ends, np.roll(self._starts, -1)[span_last]
        )
        line_numbers = np.searchsorted(
            np.flatnonzero(self._data == ord("\n")),
            [prev_ends, starts, ends, next_starts],
        )
        newlines_before, _, newlines_after = np.diff(line_numbers, axis=0)
        trim_leading = is_last_word[span_last] | (
            ~is_first_word[span_first] & (newlines_before < newlines_after)
        )

        span_deltas = np.zeros(len(self._data) + 1, np.int8)
        span_deltas[np.where(trim_leading, prev_ends, starts)] += 1
        span_deltas[np.where(trim_leading, ends, next_starts)] -= 1
        keep_mask = np.cumsum(span_deltas[:-1], dtype=np.int8) == 0
        return texts_from_offsets(
            self._data[keep_mask],
            np.searchsorted(np.flatnonzero(keep_mask), self._offsets),
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks. Most words fit in one chunk, so longer ones are handled separately."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - offsets
            return mix64(
                mix64(uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self._starts, self._ends)
        long_word_indices = np.flatnonzero(self._ends - self._starts > 8)
        starts = self._starts[long_word_indices]
        ends = self._ends[long_word_indices]
        num_tail_chunks = (ends - starts - 1) // 8
        tail_hashes = hash_chunks(
            np.repeat(starts + 8, num_tail_chunks) + 8 * concat_ranges(num_tail_chunks),
            np.repeat(ends, num_tail_chunks),
        )
        hashes[long_word_indices] += np.add.reduceat(
            tail_hashes, np.cumsum(num_tail_chunks) - num_tail_chunks
        )
        return hashes
