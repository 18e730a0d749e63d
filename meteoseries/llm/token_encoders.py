"""Adapters that give the two tokenizer libraries a common interface for token counting.

Both split a text into words from left to right, then encode each word independently. `word_starts` returns
a text's token count and a mapping from each word's offset to the number of preceding tokens.
"""

import os

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from meteoseries.llm.batches import split_by_bytes, slices_by_size
from meteoseries.llm.words import texts_from_offsets, utf8_bytes

_BYTES_PER_CALL = 1 << 13
_MAX_CACHE_BYTES = 1 << 25


class JsonEncoder:
    """Encoder for a `tokenizers` JSON file. Does not truncate, pad or add special tokens."""

    def __init__(self, vocabulary: bytes):
        # A Spark task gets one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        # Word boundaries within this distance of a split may be wrong, due to a truncated special token or lookahead.
        self.margin = 8 + max(
            (
                len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )
        self._runs = (
            _CachedTokenCounter(tokenizer)
            if _CachedTokenCounter.suits(tokenizer)
            else None
        )

    def counts(self, texts: pa.Array) -> np.ndarray:
        return (
            self._runs.counts(texts)
            if self._runs
            else _count_tokens_per_text(self._tokenizer, texts)
        )

    def word_starts(self, text: str) -> tuple[int, dict[int, int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        return len(word_ids), {
            offsets[i][0]: i
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1]
        }


def _count_tokens_per_text(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    batches = (batch.to_pylist() for batch in split_by_bytes(texts, _BYTES_PER_CALL))
    encodings = (
        enc
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    return np.fromiter(map(len, encodings), int)


class _CachedTokenCounter:
    """Caches a byte-level tokenizer's token counts per distinct text segment, avoiding most encoding work.

    The pre-tokenizer regex always starts a word at a space that follows non-whitespace. A segment between
    two such boundaries therefore has the same tokens in any position, even when segments are concatenated.
    """

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and isinstance(model, BPE)
            and pre_tokenizer.use_regex
            and not (
                pre_tokenizer.add_prefix_space
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens.values()
            )
        )

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, int)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def counts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(texts)
        # Neither visible ASCII nor the two-byte characters from U+00C0 onward are whitespace.
        is_non_whitespace = ((data[1:-1] > 32) & (data[1:-1] < 127)) | (
            (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1], is_boundary[offsets] = (
            is_non_whitespace & (data[2:] == 32),
            True,
        )
        boundaries = np.flatnonzero(is_boundary)
        segments = texts_from_offsets(data, boundaries)
        first_segment = np.searchsorted(boundaries, offsets)

        is_edge = np.isin(
            np.arange(len(segments)), [first_segment, first_segment - 1], kind="table"
        )
        counts = np.empty(len(segments), int)
        counts[is_edge] = _count_tokens_per_text(
            self._tokenizer, segments.filter(is_edge)
        )
        counts[~is_edge] = self._count_inner(segments.filter(~is_edge))
        return np.diff(np.append(0, np.cumsum(counts))[first_segment])

    def _forget(self) -> None:
        self._known, self._known_counts = pa.array([], pa.large_string()), np.zeros(
            0, int
        )

    def _count_inner(self, segments: pa.Array) -> np.ndarray:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        data, offsets = utf8_bytes(dict_encoded.dictionary[num_cached:])
        counts = [self._known_counts]
        for batch_slice in slices_by_size(np.diff(offsets), _BYTES_PER_CALL):
            boundaries = offsets[batch_slice.start : batch_slice.stop + 1]
            batch_text = data[boundaries[0] : boundaries[-1]].tobytes().decode()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch_text], add_special_tokens=False
            )
            token_ends = boundaries[0] + np.cumsum(self._token_bytes[encoding.ids])
            counts.append(
                np.diff(np.searchsorted(token_ends, boundaries, side="right"))
            )
        self._known, self._known_counts = dict_encoded.dictionary, np.concatenate(
            counts
        )
        return self._known_counts[dict_encoded.indices.to_numpy()[num_cached:]]


class PieceEncoder:
    """Encoder for a `sentencepiece` model. Reports no word starts if the model's pieces can span words."""

    margin = 8

    def __init__(self, vocabulary: bytes):
        self._processor = SentencePieceProcessor(model_proto=vocabulary, num_threads=1)
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        self._keeps_words_apart = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def counts(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            (len(self._processor.encode(text)) for text in texts.to_pylist()), int
        )

    def word_starts(self, text: str) -> tuple[int, dict[int, int]]:
        encoded = self._processor.encode_as_offset_mapping(text)
        pieces = encoded["pieces"]
        offsets = encoded["offsets"]
        indices = range(1, len(pieces)) if self._keeps_words_apart else ()
        return len(pieces), {
            offsets[i][0]: i
            for i in indices
            if pieces[i][0] == "▁" != pieces[i - 1][-1]
        }


def get_encoder_class(path: str) -> type[JsonEncoder] | type[PieceEncoder]:
    if not path.endswith((".json", ".model")):
        raise ValueError(
            f"{path} is neither a .json tokenizer nor a SentencePiece .model"
        )
    return JsonEncoder if path.endswith(".json") else PieceEncoder
