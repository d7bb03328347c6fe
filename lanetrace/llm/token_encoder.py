"""Batch text tokenization with the tokenizers library."""

from __future__ import annotations

import string
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lanetrace.llm.arrays import flatten_bytes, counts_to_offsets, pack

CACHE_BYTES = 64 << 20

_ENTRY_BYTES = 150
_PIECES_PER_CALL = 256


def _byte_set(characters) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[[ord(character) for character in characters]] = True
    return mask


_WHITE_SPACE = _byte_set(string.whitespace)
_LETTERS = _byte_set(string.ascii_letters)


class TokenEncoder:
    """Batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level tokenizers never merge across word boundaries, so texts are split at those
    boundaries and each distinct piece is encoded once and cached, which is several times faster.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, special_tokens_as_text: bool = False):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_tokens_as_text
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        reserved_chars = set("".join(token.content for token in added_tokens))
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_piece = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and reserved_chars <= set(string.printable) - set(string.whitespace)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._may_start = _WHITE_SPACE | _byte_set(
            set(string.punctuation) - reserved_chars
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_piece:
            rows = self._ids(texts.fill_null("").to_pylist())
            return np.fromiter(chain(*rows), np.int32), counts_to_offsets(
                list(map(len, rows))
            )
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = pack(data, split_offsets).dictionary_encode()
        ids_by_piece = self._piece_ids(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed_ids, byte_offsets = flatten_bytes(ids_by_piece.take(pieces.indices))
        ids = packed_ids.view(np.int32)
        return (
            ids,
            byte_offsets[np.searchsorted(split_offsets, text_offsets)] // ids.itemsize,
        )

    def _ids(self, inputs: list, **options) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return [encoding.ids for encoding in encodings]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split ``data`` into pieces.

        Splits occur at text boundaries, at whitespace after a visible character, and at
        punctuation after a letter.
        """
        candidates = np.flatnonzero(self._may_start[data[3:]]) + 3
        prev1 = data[candidates - 1]
        prev3 = data[candidates - 3]
        # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
        visible = (
            (prev1 > 0x20)
            & (data[candidates - 2] != 0xC2)
            & (prev3 - np.uint8(0xE1) > 2)
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates] = _LETTERS[prev1] | (
            visible & _WHITE_SPACE[data[candidates]]
        )
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _piece_ids(self, pieces: list[bytes]) -> pa.Array:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids_by_piece = list(map(self._known.get, pieces))
        cache_misses = [idx for idx, ids in enumerate(ids_by_piece) if ids is None]
        for indices in batched(cache_misses, _PIECES_PER_CALL):
            new_pieces = [pieces[idx] for idx in indices]
            words = [piece.decode() for piece in new_pieces]
            ids = np.array(self._ids([words], is_pretokenized=True)[0], np.int32)
            piece_offsets = counts_to_offsets(list(map(len, new_pieces)))
            id_offsets = np.searchsorted(
                counts_to_offsets(self._token_bytes[ids]), piece_offsets
            )
            packed_ids = ids.tobytes()
            for idx, (start, end) in zip(
                indices, pairwise((id_offsets * ids.itemsize).tolist())
            ):
                ids_by_piece[idx] = self._known[pieces[idx]] = packed_ids[start:end]
            self._known_bytes += (
                piece_offsets[-1] + len(packed_ids) + _ENTRY_BYTES * len(new_pieces)
            )
        return pa.array(ids_by_piece, pa.binary())
