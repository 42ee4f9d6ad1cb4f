"""Tokenize a batch of texts into words and word n-grams, stored as flat arrays.

A word is a run of characters other than ASCII whitespace.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthlog.llm.batches import sizes_to_offsets, get_offsets

# Odd constants with well-mixed bits, from the SplitMix64 generator.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_START = np.uint64(0xBF58476D1CE4E5B9)


class HashedWords(NamedTuple):
    """The hashed words of a batch of texts, flattened in text order.

    Attributes:
        hashes: A 64-bit hash of each word.
        counts: The number of words in each text.
    """

    hashes: np.ndarray
    counts: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.hashes)) - np.repeat(
            sizes_to_offsets(self.counts)[:-1], self.counts
        )

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each word, for n from 1 to ``order``.

        Texts are left-padded so that n-grams never cross text boundaries.
        """
        text_starts = sizes_to_offsets(self.counts)[:-1][self.counts > 0]
        ngram_hashes = self.hashes
        yield ngram_hashes
        for padding in range(1, order):
            contexts = np.roll(ngram_hashes, 1)
            contexts[text_starts] = _TEXT_START + padding
            ngram_hashes = contexts * _MULTIPLIER + self.hashes
            yield ngram_hashes


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts``, each word's index into it, and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    counts = np.diff(sizes_to_offsets(is_word)[get_offsets(token_lists)])
    return encoded.dictionary, encoded.indices.to_numpy()[is_word], counts


def split_words(texts: pa.Array) -> HashedWords:
    """Split non-null texts into words and hash each word."""
    vocab, word_ids, counts = dictionary_encode_words(texts)
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    return HashedWords(hashes[word_ids], counts)
