"""Batched BPE-dropout over the vocabulary of a SentencePiece BPE model.

Encoding starts from characters. A priority queue holds the candidate merges of adjacent symbols, and the
highest-scoring one is applied next, leftmost first on ties. With dropout, a keyed hash may skip it instead
(Provilkov, Emelianenko and Voita, 2020). No merge can span two characters that are never adjacent in a piece,
so the text is split there into segments (words or parts of words). Each has its own queue, and all segments
in a batch advance in lockstep. This also keeps segments short in text without spaces, such as minified code.
"""

import heapq
from array import array
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from meteoseries.llm.words import GOLDEN_GAMMA, mix64

_SPACE_MARK = "▁"
_NO_OFFER = np.iinfo(np.int64).max
# Vectorised merging scans a word's whole queue at each step, which is quadratic. Longer words use a heap.
_LONGEST_STEPPED = 96


class PieceModel:
    """Lookup tables for a BPE model. Lossless encoding requires byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = size = processor.get_piece_size()
        all_ids = list(range(size))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        is_special = np.any(
            [
                predicate(all_ids)
                for predicate in (processor.is_control, processor.is_unknown)
            ],
            axis=0,
        )
        is_special |= np.isin(all_ids, self.byte_ids) | processor.is_unused(all_ids)
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not is_special[piece_id]
        }

        probe = " A  ﬁ\n"
        self.prefix = (
            processor.normalize(probe).replace(_SPACE_MARK, " ").removesuffix(probe)
        )
        if self.prefix not in ("", " ") or not all(
            processor.is_byte(self.byte_ids.tolist())
        ):
            raise ValueError(
                "The model must have byte fallback and leave text unnormalised"
            )
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError("The model's pieces must not span words")

        self.surfaces = [piece.encode() if piece in ids else b"" for piece in pieces]
        for byte, piece_id in enumerate(self.byte_ids):
            self.surfaces[piece_id] = bytes([byte])
        # The id `size` is a sentinel for out-of-vocabulary characters.
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self.of_character = np.full(max(char_ids) + 2, size, np.int32)
        self.of_character[list(char_ids)] = list(char_ids.values())
        merges = [
            (ids[piece[:split]], ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        self.merges = _MergeTable(*np.transpose(merges))
        adjacent_pairs = {
            pair for piece in ids for pair in pairwise(piece) if ids.keys() >= set(pair)
        }
        self.neighbours = _PairSet(
            np.array([(ids[left], ids[right]) for left, right in adjacent_pairs]),
            size + 1,
        )
        self.ranks = np.unique(
            -np.array(processor.get_score(all_ids)), return_inverse=True
        )[1].astype(np.int64)

    def encode(
        self, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids. The result is deterministic for a given text, key and `dropout`."""
        # Terminate each text with a separator that never merges and is dropped from the output.
        padded_texts = [f"{self.prefix}{text}\0" if text else "\0" for text in texts]
        joined = "".join(padded_texts)
        lengths = np.array([len(padded) for padded in padded_texts])
        ends = np.cumsum(lengths) - 1
        symbols = self.of_character.take(
            np.frombuffer(joined.encode("utf-32-le"), np.int32), mode="clip"
        )
        symbols[ends] = self.size

        origins = keys.view(np.uint64) - (ends + 1 - lengths).view(np.uint64)
        _MergeQueue(self, symbols, np.repeat(origins, lengths), dropout).run()
        symbols[ends] = -1

        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        is_first_byte = (utf8_bytes & 0xC0) != 0x80
        byte_symbols = symbols[np.cumsum(is_first_byte, dtype=np.int32) - 1]
        token_starts = np.flatnonzero(
            (byte_symbols == self.size) | (is_first_byte & (byte_symbols >= 0))
        )
        ids = byte_symbols[token_starts]
        fallback_indices = np.flatnonzero(ids == self.size)
        ids[fallback_indices] = self.byte_ids[
            utf8_bytes[token_starts[fallback_indices]]
        ]
        text_offsets = np.cumsum(
            [0, *(len(padded.encode()) for padded in padded_texts)]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, text_offsets).astype(np.int32), ids
        )

    def decoder(self) -> Callable[[pa.ListArray], list[str]]:
        """Return a decoder for id lists. It skips unknown and control ids and maps invalid UTF-8 to U+FFFD."""
        surfaces = pa.array([*self.surfaces, b""], pa.large_binary())

        def decode(id_lists: pa.ListArray) -> list[str]:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            pieces = surfaces.take(
                np.where((ids >= 0) & (ids < self.size), ids, self.size)
            )
            offsets = np.cumsum(
                [0, *pc.list_value_length(id_lists).fill_null(0).to_pylist()]
            )
            joined = pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, pieces),
                pa.scalar(b"", pa.large_binary()),
            )
            return [
                text.decode(errors="replace").removeprefix(self.prefix)
                for text in joined.to_pylist()
            ]

        return decode


class _PairSet:
    """A set of pairs of ids below `size`, stored as an adjacency matrix over only the ids in use."""

    def __init__(self, pairs: np.ndarray, size: int):
        used_ids = np.unique(pairs)
        self._line = np.zeros(size, np.int32)
        self._line[used_ids] = np.arange(1, len(used_ids) + 1)
        self._table = np.zeros((len(used_ids) + 1, len(used_ids) + 1), bool)
        self._table[tuple(self._line[pairs].T)] = True

    def holds_neighbours(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the consecutive pairs in `ids` that are in the set."""
        indices = self._line[ids]
        return self._table.take(indices[:-1] * len(self._table) + indices[1:])


class _MergeTable:
    """An open-addressing hash table from pairs of piece ids to their merged id, with vectorised lookup."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = (4 * len(merged)).bit_length()
        keys = self._key(left, right)
        order = np.argsort(self._slot(keys), kind="stable")
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._slot(keys)[order] - indices) + indices
        capacity = max(1 << self._bits, slots[-1] + 1) + 1
        self._keys = np.full(capacity, -1)
        self._merged = np.full(capacity, -1, np.int32)
        self._keys[slots], self._merged[slots] = keys[order], merged[order]

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged id for each pair, or -1 if the pair has no merge."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] += 1
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self._merged[slots]

    def as_dict(self) -> dict[tuple[int, int], int]:
        keys = self._keys[self._keys >= 0]
        merged = self._merged[self._keys >= 0]
        return dict(
            zip(
                zip((keys >> 32).tolist(), (keys & 0xFFFFFFFF).tolist()),
                merged.tolist(),
            )
        )

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - self._bits)).view(np.int64)


class _MergeQueue:
    """Merges `symbols` in place. A piece's id is stored at its first position; its other positions become -1."""

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        origins: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.symbols = symbols
        self.origins = origins
        self.limit = round(dropout * 2**53)

    def run(self) -> None:
        boundaries = (
            np.flatnonzero(~self.model.neighbours.holds_neighbours(self.symbols)) + 1
        )
        words = np.column_stack([np.append(0, boundaries)[:-1], boundaries])
        lengths = words[:, 1] - words[:, 0]
        self._step_together(words[(lengths > 1) & (lengths <= _LONGEST_STEPPED)])
        if long_words := words[lengths > _LONGEST_STEPPED].tolist():
            merges = self.model.merges.as_dict()
            with np.errstate(over="ignore"):
                for start, end in long_words:
                    self._merge_by_heap(start, end, merges)

    def _is_taken(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray
    ) -> np.ndarray:
        """Decide whether a merge survives dropout by hashing its text's key, offset, split point and piece id."""
        position_hash = (self.origins[left] + np.uint64(left)) * GOLDEN_GAMMA
        return (
            mix64(position_hash + np.uint64((right - left) << 32 | merged)) >> 11
            >= self.limit
        )

    def _step_together(self, words: np.ndarray) -> None:
        model = self.model
        symbols = self.symbols
        positions = np.arange(len(self.symbols))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        priorities = np.append(model.ranks << 32, _NO_OFFER)
        candidates = model.merges.find(symbols, np.roll(symbols, -1))
        queue = priorities[candidates] | positions
        while len(words):
            best = np.minimum.reduceat(queue, words.ravel())[::2]
            active = np.flatnonzero(best != _NO_OFFER)
            words = words.take(active, axis=0)
            left = best[active] & 0xFFFFFFFF
            queue[left] = _NO_OFFER
            left = left[self._is_taken(left, next_pos[left], candidates[left])]
            right = next_pos[left]
            after, merged = next_pos[right], candidates[left]
            symbols[left], symbols[right], queue[right] = merged, -1, _NO_OFFER
            next_pos[left], prev_pos[after] = after, left
            before = prev_pos[left]
            for pos, pair in (
                (left, (merged, symbols[after])),
                (before, (symbols[before], merged)),
            ):
                candidates[pos] = new_candidates = model.merges.find(*pair)
                queue[pos] = priorities[new_candidates] | pos

    def _merge_by_heap(
        self, start: int, end: int, merges: dict[tuple[int, int], int]
    ) -> None:
        """Merge one long word using a heap with lazy deletion: entries that no longer match `queue` are stale."""
        symbols = memoryview(self.symbols[start:end])
        size = end - start
        ranks = memoryview(self.model.ranks)
        next_pos = array("q", range(1, size + 1))
        prev_pos = array("q", range(-1, size))
        queue, heap = array("q", [-1]) * size, []

        def update_candidate(left: int) -> None:
            merged = (
                merges.get((symbols[left], symbols[next_pos[left]]))
                if next_pos[left] < size
                else None
            )
            queue[left] = -1 if merged is None else ranks[merged] << 32 | left
            if merged is not None:
                heapq.heappush(heap, queue[left])

        for pos in range(size):
            update_candidate(pos)
        while heap:
            entry = heapq.heappop(heap)
            left = entry & 0xFFFFFFFF
            if queue[left] != entry:
                continue
            right, queue[left] = next_pos[left], -1
            merged = merges[symbols[left], symbols[right]]
            if self._is_taken(start + left, start + right, merged):
                symbols[left], symbols[right], queue[right] = merged, -1, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                update_candidate(left)
                if left:
                    update_candidate(prev_pos[left])
