"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Both are projections that need no shuffle, and the tokenizer's size is independent of the corpus.
"""

import json
from array import array
from collections.abc import Iterable, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size, struct

from hearthlog.llm.batches import (
    flatten_bytes,
    to_binary_array,
    to_list_array,
    get_offsets,
    text_or_empty,
    apply_in_slices,
    to_struct_array,
)
from hearthlog.llm.tables import with_struct_fields

# Byte-level pre-tokenization splits text into words. Merges never cross a word boundary.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_SYMBOL = -1
_ID_BYTES = 4
_SLICE_BYTES = 2 << 20
_PIECE_CACHE_SIZE = 400_000
_MAX_CACHED_PIECE_CHARS = 64


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array([bool(regex.match(pattern, bytes([byte]))) for byte in range(256)])


_IS_SPACE = _build_byte_mask(rb"[\t-\r ]")
_IS_LETTER = _build_byte_mask(rb"[A-Za-z]")
_IS_OTHER_ASCII = _build_byte_mask(rb"[^A-Za-z\x80-\xff]")
# In UTF-8, non-ASCII whitespace starts with one of four lead bytes.
_IS_NON_SPACE_START = _build_byte_mask(rb"[^\t-\r \xc2\xe1\xe2\xe3]")


class Tokenizer:
    """A byte-level BPE tokenizer defined by a vocabulary and ranked merges.

    Args:
        vocabulary: Token bytes, indexed by token id. Must include all 256 single bytes.
        merges: Pairs of token ids to merge, highest priority first.
        special_ids: Special tokens mapped to their ids. Each always encodes to a single id.
    """

    def __init__(
        self,
        vocabulary: Sequence[bytes],
        merges: Iterable[tuple[int, int]],
        special_ids: Mapping[str, int],
    ):
        self.vocabulary = list(vocabulary)
        self.special_ids = dict(special_ids)
        reserved_ids = set(special_ids.values())
        token_to_id = {
            token: i for i, token in enumerate(vocabulary) if i not in reserved_ids
        }
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._merged = {
            r: token_to_id[vocabulary[a] + vocabulary[b]]
            for (a, b), r in self._ranks.items()
        }
        self._strings = pa.array(vocabulary, pa.large_binary())
        special_patterns = map(regex.escape, sorted(special_ids, key=len, reverse=True))
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._cache: dict[str, bytes] = {}

    def with_special_tokens(self, tokens: Iterable[str]) -> "Tokenizer":
        """Return a copy with ``tokens`` added as special tokens, using the next available ids."""
        new_tokens = [
            token for token in dict.fromkeys(tokens) if token not in self.special_ids
        ]
        new_ids = {
            token: len(self.vocabulary) + i for i, token in enumerate(new_tokens)
        }
        vocabulary = self.vocabulary + [token.encode() for token in new_tokens]
        return Tokenizer(vocabulary, self._ranks, self.special_ids | new_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Pieces are deduplicated so each is encoded once."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        pieces = (
            to_binary_array(data, split_offsets).view(pa.string()).dictionary_encode()
        )
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(self._encode_pieces(unique_pieces), pa.large_binary())
        id_bytes, piece_offsets = flatten_bytes(packed_ids.take(pieces.indices))
        list_offsets = (
            piece_offsets[np.searchsorted(split_offsets, text_offsets)] // _ID_BYTES
        )
        return to_list_array(id_bytes.view(np.int32), list_offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text by concatenating its tokens.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.vocabulary)))
        data, token_offsets = flatten_bytes(
            self._strings.take(pc.if_else(in_vocab, ids, None))
        )
        list_offsets = get_offsets(id_lists)
        texts = to_binary_array(
            data, token_offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word and return its token ids, in O(n log n) time.

        Symbols are stored in a doubly linked list, and a min-heap yields the lowest-ranked pair,
        leftmost first. A heap entry is stale if either symbol has changed since it was pushed.
        """
        get_rank = self._ranks.get
        # One trailing sentinel covers both ends, because index -1 wraps around to it.
        symbols = [*map(self._byte_ids.__getitem__, word), _NO_SYMBOL]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        ranks = map(get_rank, pairwise(symbols))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if get_rank((symbols[pos], symbols[right])) != rank:
                continue
            symbols[pos], symbols[right] = self._merged[rank], _NO_SYMBOL
            before, after = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := get_rank((symbols[before], symbols[pos]))) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank((symbols[pos], symbols[after]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets guaranteed to be word boundaries, without running the regex."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _IS_SPACE[data[:-1]] & _IS_NON_SPACE_START[data[1:]]
        is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_OTHER_ASCII[data[1:]]
        # The lookahead is invalid at a text's last byte, where it reads into the next text.
        is_boundary[offsets - 1] = False
        for token in self.special_ids:
            for text_idx in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, pieces: Iterable[str]) -> list[bytes]:
        get_cached = self._cache.get
        return [get_cached(piece) or self._encode_new_piece(piece) for piece in pieces]

    def _encode_new_piece(self, piece: str) -> bytes:
        if piece in self.special_ids:
            packed_ids = array("i", [self.special_ids[piece]]).tobytes()
        elif (
            len(parts := self._special.split(piece)) > 1
            or len(parts := _PRETOKENIZE_PATTERN.findall(piece)) > 1
        ):
            packed_ids = b"".join(self._encode_pieces(parts))
        else:
            packed_ids = array("i", self.merge(piece.encode())).tobytes()
        if len(self._cache) >= _PIECE_CACHE_SIZE:
            self._cache.clear()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self._cache[piece] = packed_ids
        return packed_ids


def read_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizer.json`` file from the driver's local filesystem.

    Only plain byte-level BPE is supported; other types raise ``ValueError``. Truncation and padding
    settings are ignored because texts are always encoded in full.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")
    token_to_id = config["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_decoder = _build_byte_decoder()
    id_to_bytes = {
        i: bytes(map(byte_decoder.get, t))
        for t, i in token_to_id.items()
        if t not in special_ids
    }
    id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
    merges = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    vocabulary = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
    return Tokenizer(
        vocabulary, [(token_to_id[a], token_to_id[b]) for a, b in merges], special_ids
    )


def token_ids(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text to token ids without truncation. Null or empty text yields an empty array."""
    return apply_in_slices(
        tokenizer.encode, "ARRAY<INT>", text_or_empty(text), _SLICE_BYTES
    )


def decode_token_ids(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to text, keeping special tokens. A null array yields an empty string."""
    ids_or_empty = coalesce(ids, F.array()).cast("ARRAY<INT>")
    return apply_in_slices(tokenizer.decode, "STRING", ids_or_empty)


def encode_documents(
    docs_df: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, the same worker also decodes the ids, and ``round_trips`` indicates whether the
    result matches the text. Rows are encoded independently, including duplicates. Null text yields
    no tokens.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return to_struct_array(
            token_ids=ids, round_trips=pc.equal(tokenizer.decode(ids), texts)
        )

    if verify:
        schema = "token_ids ARRAY<INT>, round_trips BOOLEAN"
        encoding = apply_in_slices(encode_and_verify, schema, text_or_empty("text"))
    else:
        encoding = struct(token_ids("text", tokenizer).alias("token_ids"))
    return with_struct_fields(docs_df, encoding).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


def _is_plain_byte_level(config: Mapping) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map the characters used in vocabulary files back to bytes.

    Printable bytes are stored as themselves, and the rest as code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
