"""Encode Arrow batches of text to token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chatsieve.llm.batches import (
    lengths_to_offsets,
    split_ranges_by_weight,
    text_chunks,
)

# Each task caches the token ids of the first words it sees, which include all frequent ones.
WORD_CACHE_BYTES = 24 << 20

_WORDS_PER_CALL = 256
_WORD_BATCH_SIZE = 1 << 16
_SEPARATOR = "\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    ``by_word`` caches token ids per word, which gives the same ids much faster. It requires a
    tokenizer that drops whitespace, never looks across it, and splits a letter from a following
    full stop or comma.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> Vocabulary:
        """Load a local tokenizer file. Executors receive its content and do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def id_type(self) -> np.dtype:
        """Return the narrowest dtype, uint16 or uint32, that holds every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 2**16 else "<u4")


def build_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Build a function that yields the token ids of each text, without adding special tokens."""
    # A task has one core, and each extra thread would keep a cache that outlives the tokenizer.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordEncoder(tokenizer) if by_word else partial(_encode_texts, tokenizer)


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.add_special_tokens([_SEPARATOR])
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, word_indices = _dictionary_encode_words(
            texts.fill_null("").cast(pa.string())
        )
        pretokenized = pc.replace_substring_regex(words, r"([A-Za-z])([.,])$", r"\1 \2")
        parts, part_indices = _dictionary_encode_words(pretokenized)
        ids_per_word = _expand_to_token_ids(part_indices, self._look_up(parts))
        for start, stop in split_ranges_by_weight(
            word_indices.value_lengths().to_numpy(), _WORD_BATCH_SIZE
        ):
            for token_ids in _expand_to_token_ids(
                word_indices[start:stop], ids_per_word
            ):
                yield token_ids.values.to_numpy()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # index_in builds its hash table from the second argument, so pass the smaller array there.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        token_ids = pa.concat_arrays(
            [self._ids, _encode_words(self._tokenizer, uncached_words)]
        )
        if self._words.nbytes + self._ids.nbytes < WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in text_chunks(texts):
        for encoding in tokenizer.encode_batch_fast(chunk, add_special_tokens=False):
            yield np.array(encoding.ids, np.int32)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the dictionary of distinct words and each text as a list of indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    return words.dictionary, pa.ListArray.from_arrays(word_lists.offsets, words.indices)


def _expand_to_token_ids(
    word_indices: pa.ListArray, token_ids: pa.ListArray
) -> pa.ListArray:
    """Expand each list of word indices to the concatenated token ids of those words."""
    ids_per_word = token_ids.take(word_indices.flatten())
    offsets = ids_per_word.offsets.take(
        lengths_to_offsets(word_indices.value_lengths())
    )
    return pa.ListArray.from_arrays(offsets, ids_per_word.values)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in batches, using a separator token to delimit each word's token ids."""
    joined = [
        _SEPARATOR.join([*chunk[start : start + _WORDS_PER_CALL], ""])
        for chunk in text_chunks(words)
        for start in range(0, len(chunk), _WORDS_PER_CALL)
    ]
    token_ids = np.concatenate(list(_encode_texts(tokenizer, pa.array([*joined, ""]))))
    separator_indices = np.flatnonzero(token_ids == tokenizer.token_to_id(_SEPARATOR))
    offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    return pa.ListArray.from_arrays(offsets, np.delete(token_ids, separator_indices))
