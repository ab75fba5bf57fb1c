"""Encode batches of text to token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from sigsieve.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    lengths_to_offsets,
    plan_text_slices,
)

MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 2_000
# Splitting text into words uses over ten times its size in memory, so split it in chunks of this size.
_CUT_BYTES = 512 << 10
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class BatchTokenizer:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)` that treats special tokens as plain text.

    Byte-level BPE never merges across pre-tokenizer boundaries. For such tokenizers, texts are split at boundaries that
    can be detected from individual bytes, and each distinct word is encoded only once: up to `memo_bytes` of words and
    their ids are cached. All other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        has_all_bytes = vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        self._by_word = has_all_bytes and _is_plain_byte_bpe(self._tokenizer)
        self._memo_bytes = memo_bytes
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Null texts produce no tokens."""
        if not (self._by_word and len(texts)):
            encoded = self._library_ids(texts.fill_null("").to_pylist())
            return np.concatenate(
                [np.empty(0, np.uint32), *encoded]
            ), lengths_to_offsets([len(ids) for ids in encoded])
        word_chunks, chunk_text_offsets = zip(
            *(
                _split_words(texts[rows])
                for rows in plan_text_slices(texts, _CUT_BYTES)
            ),
            strict=True,
        )
        word_chunks = pa.chunked_array(word_chunks).unify_dictionaries().chunks
        ids_by_word, ids, lengths = (
            self._ids_of(word_chunks[0].dictionary),
            bytearray(),
            [],
        )
        for words, text_offsets in zip(word_chunks, chunk_text_offsets, strict=True):
            id_bytes, word_offsets = to_flat_bytes(ids_by_word.take(words.indices))
            ids += id_bytes.data
            lengths.append(np.diff(word_offsets[text_offsets]) // 4)
        return np.frombuffer(ids, np.uint32), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _library_ids(
        self, inputs: list, is_pretokenized: bool = False
    ) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > self._memo_bytes
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            older_half = slice(len(self._known) // 2)
            self._known, self._known_ids = (
                self._known[older_half],
                self._known_ids[older_half],
            )
        word_indices = pc.index_in(self._known, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_ids = [
            self._encode_words(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._known = pa.concat_arrays([self._known, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        (ids,) = self._library_ids(
            [words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()],
            True,
        )
        return to_binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), to_flat_bytes(words)[1]
            ),
        )


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcastable tokenizer definition that builds its tokenizer lazily.

    A Python worker retains a broadcast variable for as long as its tasks use it. A stage's tasks on that worker
    therefore share one tokenizer and its cache, which are freed when the worker moves on to other work.
    """

    definition: str

    @cached_property
    def tokenizer(self) -> BatchTokenizer:
        return BatchTokenizer(self.definition)


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the index of each text's first word."""
    data, offsets = to_flat_bytes(texts)
    boundaries = _find_word_boundaries(data, offsets)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer regex always splits, regardless of context.

    These are at text boundaries, before a space or line feed that is not followed by whitespace, and between an ASCII
    letter and a following ASCII non-letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    whitespace_indices = np.flatnonzero(
        ((data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))) & ~is_boundary[:-2]
    )
    is_boundary[
        whitespace_indices[~_IS_WHITESPACE_LEAD_BYTE[data[whitespace_indices + 1]]]
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
