"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Compares two interpolated word n-gram models, one trained on the target documents and one on the
whole corpus. All n-grams in all documents are counted, and the counts are never collected to the
driver.

Documents are hash-partitioned into blocks of similar size, and n-grams into shards. Each block
sends its local n-gram counts to the corresponding shards and receives the totals from all other
blocks. This pre-aggregation limits skew: even the most frequent word adds only one entry per block
to its shard. N-grams are shuffled as packed arrays instead of individual rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, zeroifnull

from hearthlog.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    to_binary_array,
    text_or_empty,
)
from hearthlog.llm.words import HashedWords, split_words
from hearthlog.sources.scratch import materialize

_END_OF_TEXT = np.uint64(1)
_ANY_TOKEN = np.uint64(0)
# The high bytes of an n-gram's hash select its shard; the low six are its key within the shard.
_KEY_BYTES = 6

_COUNTS_SCHEMA = "block INT, shard INT, target BINARY, other BINARY"
_LOSSES_SCHEMA = """doc_id BIGINT, n_tokens BIGINT, n_unknown BIGINT, target_bits DOUBLE,
    background_bits DOUBLE"""


@dataclass(frozen=True)
class NgramConfig:
    """Hyperparameters shared by the target and background models.

    Attributes:
        order: Maximum n-gram length.
        prior_weight: Weight of the next lower order's estimate, as a pseudo-count.
        unknown_share: Probability that both models assign to an out-of-vocabulary word.
    """

    order: int = 2
    prior_weight: float = 1000.0
    unknown_share: float = 0.01


DEFAULT_NGRAM_CONFIG = NgramConfig()


class _BlockIndex(NamedTuple):
    """A block's ``tokens`` and sorted distinct n-gram ``keys``. For each order starting at 0,
    ``grams`` holds the index into ``keys`` of the n-gram ending at each token."""

    tokens: HashedWords
    keys: np.ndarray
    grams: list[np.ndarray]


def compute_cross_entropy_difference(
    docs_df: DataFrame,
    target_ids_df: DataFrame,
    config: NgramConfig = DEFAULT_NGRAM_CONFIG,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Score each document by its similarity to those whose ``doc_id`` is in ``target_ids_df``.

    Tokens are ASCII-lowercased words plus one end-of-text token. The result has ``doc_id``,
    ``n_tokens``, ``n_unknown``, the mean loss per token under each model as ``target_bits`` and
    ``background_bits``, and their difference ``score``. Lower scores are closer to the target.

    The models share a config and a vocabulary, both back off to the corpus word frequencies, and
    background counts are scaled down to the target size. Scoring is leave-one-out: each row is
    excluded from the vocabulary and both models so that it cannot bias its own score. To use
    external texts as targets, add them to ``docs_df``.

    Null or empty text is scored on its end-of-text token. Duplicate rows are each counted and
    scored, target ids are deduplicated, and rows with a null id are never targets. With no targets,
    all scores are 0. ``block_bytes`` controls per-task memory usage and does not affect results.
    """
    total_bytes = (
        docs_df.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
    )
    n_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(math.ceil(total_bytes / block_bytes), n_partitions)

    def assign_blocks(df: DataFrame, hash_expr: str) -> DataFrame:
        return df.withColumn("block", expr(f"int(pmod({hash_expr}, {n_blocks}))"))

    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    texts_df = assign_blocks(
        texts_df, "xxhash64(doc_id, if(doc_id IS NULL, text, NULL))"
    )
    targets_df = (
        target_ids_df.select(col("doc_id").cast("long").alias("target_id"))
        .dropna()
        .distinct()
    )
    targets_df = materialize(assign_blocks(targets_df, "xxhash64(target_id)"))

    def count_ngrams(block: pa.Table, targets: pa.Table) -> pa.Table:
        return _count_block_ngrams(block, targets, config.order, n_shards=n_blocks)

    def score_documents(block: pa.Table, external_counts: pa.Table) -> pa.Table:
        return _score_block(block, external_counts, config)

    # The texts are shuffled once; both passes over them read the same shuffle output.
    cogrouped = texts_df.groupBy("block").cogroup(targets_df.groupBy("block"))
    external_counts_df = (
        cogrouped.applyInArrow(count_ngrams, f"{_COUNTS_SCHEMA}, keys BINARY")
        .groupBy("shard")
        .applyInArrow(_count_in_other_blocks, _COUNTS_SCHEMA)
        .unionByName(targets_df, allowMissingColumns=True)
    )
    losses_df = (
        texts_df.groupBy("block")
        .cogroup(external_counts_df.groupBy("block"))
        .applyInArrow(score_documents, _LOSSES_SCHEMA)
    )
    return losses_df.withColumn("score", col("target_bits") - col("background_bits"))


def _index_block(texts: pa.ChunkedArray, order: int) -> _BlockIndex:
    words = split_words(pc.ascii_lower(texts.combine_chunks()))
    token_hashes = np.insert(
        words.hashes, sizes_to_offsets(words.counts)[1:], _END_OF_TEXT
    )
    tokens = HashedWords(token_hashes, words.counts + 1)
    ngram_hashes = np.concatenate([[_ANY_TOKEN], *tokens.ngrams(order)])
    keys, key_indices = np.unique(ngram_hashes, return_inverse=True)
    ngram_indices = np.split(key_indices[1:].astype(np.int32), order)
    return _BlockIndex(
        tokens, keys, [np.zeros(len(token_hashes), np.int32), *ngram_indices]
    )


def _is_target(block: pa.Table, targets: pa.Table) -> np.ndarray:
    target_ids = targets["target_id"].combine_chunks().drop_null()
    return pc.is_in(block["doc_id"], target_ids).to_numpy(zero_copy_only=False)


def _tally(block: _BlockIndex, doc_mask: np.ndarray) -> np.ndarray:
    """Count each of the block's n-grams in the documents selected by ``doc_mask``."""
    token_mask = np.repeat(doc_mask, block.tokens.counts)
    return sum(
        np.bincount(ngrams[token_mask], minlength=len(block.keys))
        for ngrams in block.grams
    )


def _count_block_ngrams(
    docs: pa.Table, targets: pa.Table, order: int, n_shards: int
) -> pa.Table:
    """Return one row per shard with the block's n-gram keys and target and non-target counts."""
    if not docs.num_rows:
        return pa.table({})
    block = _index_block(docs["text"], order)
    is_target = _is_target(docs, targets)
    key_shards = ((block.keys >> 32) * n_shards >> 32).astype(np.int32)
    shards, sizes = np.unique(key_shards, return_counts=True)
    offsets = sizes_to_offsets(sizes)
    truncated_keys = (
        block.keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
    )
    return pa.table(
        {
            "block": pa.repeat(docs["block"][0], len(shards)),
            "shard": shards,
            "target": _encode_varints(_tally(block, is_target), offsets),
            "other": _encode_varints(_tally(block, ~is_target), offsets),
            "keys": to_binary_array(truncated_keys, offsets * _KEY_BYTES),
        }
    )


def _count_in_other_blocks(shard: pa.Table) -> pa.Table:
    """For each block, sum its n-grams' counts over all other blocks, preserving its key order."""
    truncated_keys, offsets = flatten_bytes(shard["keys"].combine_chunks())
    keys = np.pad(truncated_keys.reshape(-1, _KEY_BYTES), [(0, 0), (0, 8 - _KEY_BYTES)])
    _, key_indices = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    result = shard.select(["block", "shard"])
    for column in ("target", "other"):
        local_counts = _decode_varints(shard[column])
        external_counts = (
            np.bincount(key_indices, local_counts).astype(np.int64)[key_indices]
            - local_counts
        )
        result = result.append_column(
            column, _encode_varints(external_counts, offsets // _KEY_BYTES)
        )
    return result


def _score_block(
    docs: pa.Table, external_counts: pa.Table, config: NgramConfig
) -> pa.Table:
    if not docs.num_rows:
        return pa.table({})
    block = _index_block(docs["text"], config.order)
    is_target = _is_target(docs, external_counts)
    external_counts = external_counts.sort_by("shard")
    target_totals = _decode_varints(external_counts["target"]) + _tally(
        block, is_target
    )
    corpus_totals = (
        _decode_varints(external_counts["other"])
        + _tally(block, ~is_target)
        + target_totals
    )

    doc_indices = block.tokens.text_numbers()
    doc_counts = list(_count_within_documents(block, doc_indices))
    corpus_counts = [
        corpus_totals[ngrams] - n for ngrams, n in zip(block.grams, doc_counts)
    ]
    target_counts = [
        target_totals[ngrams] - n * is_target[doc_indices]
        for ngrams, n in zip(block.grams, doc_counts)
    ]
    corpus_size = np.maximum(corpus_counts[0], 1)
    unigram_probs = corpus_counts[1] / corpus_size

    def compute_mean_loss(
        counts: list[np.ndarray], scale: np.ndarray | float
    ) -> np.ndarray:
        in_vocab_probs = _interpolate(
            block.tokens, unigram_probs, counts, scale, config.prior_weight
        )
        probs = np.where(
            unigram_probs > 0,
            (1 - config.unknown_share) * in_vocab_probs,
            config.unknown_share,
        )
        return np.bincount(doc_indices, -np.log2(probs)) / block.tokens.counts

    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": block.tokens.counts,
            "n_unknown": np.bincount(
                doc_indices[unigram_probs == 0], minlength=docs.num_rows
            ),
            "target_bits": compute_mean_loss(target_counts, 1.0),
            "background_bits": compute_mean_loss(
                corpus_counts, target_counts[0] / corpus_size
            ),
        }
    )


def _count_within_documents(
    block: _BlockIndex, doc_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """For each order, yield the within-document count of the n-gram ending at each token."""
    yield block.tokens.counts[doc_indices].astype(np.int32)
    for ngrams in block.grams[1:]:
        doc_ngram_keys = doc_indices * len(block.keys) + ngrams
        _, key_indices, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        yield counts.astype(np.int32)[key_indices]


def _interpolate(
    tokens: HashedWords,
    unigram_probs: np.ndarray,
    counts: list[np.ndarray],
    scale: np.ndarray | float,
    prior_weight: float,
) -> np.ndarray:
    """Compute token probabilities with each order's estimate as the Dirichlet prior of the next."""
    offsets = sizes_to_offsets(tokens.counts)
    probs, context_counts = unigram_probs, counts[0]
    for ngram_counts in counts[1:]:
        probs = (scale * ngram_counts + prior_weight * probs) / (
            scale * context_counts + prior_weight
        )
        context_counts = np.roll(ngram_counts, 1)
        # The start-of-text context count equals the end-of-text token count.
        context_counts[offsets[:-1]] = counts[1][offsets[1:] - 1]
    return probs


def _encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of counts as varints (seven data bits and a continuation bit per byte)."""
    byte_offsets = sizes_to_offsets(
        np.searchsorted(1 << 7 * np.arange(1, 9), counts, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        has_more = counts > 127
        data[positions] = counts & 127 | has_more * 128
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``_encode_varints`` into a flat array of counts."""
    data, _ = flatten_bytes(encoded.combine_chunks().drop_null())
    positions = np.flatnonzero(data < 128)
    counts = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        counts[pending] = counts[pending] << 7 | data[positions] & 127
    return counts
