"""Classify text as toxic or ordinary by how well each of two zstandard dictionaries compresses it.

Every window of a text is compressed with both dictionaries. Its gain is the number of bytes that
the toxic dictionary saves over the ordinary one. Logistic regression, fitted on a held-out
calibration split, maps the fraction of windows passing each gain threshold to a probability. The
maximum fractions over any passage of consecutive windows are calibrated separately and the higher
probability is used, so surrounding clean text cannot dilute a toxic passage.

Most of a toxic document is ordinary language, so zstandard's built-in trainer would fill the
dictionaries with different random samples of it, and that noise would outweigh a few toxic words.
Instead, both share the same neutral words, and each adds the discriminative words of its class.
Every word is followed by its checksum, so a full match saves clearly more than a partial match.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hearthlog.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    to_binary_array,
    to_list_array,
    text_or_empty,
    apply_in_slices,
    concat_ranges,
)
from hearthlog.llm.minhash import DEFAULT_SIMILARITY
from hearthlog.llm.tables import materialize_ids, with_struct_fields
from hearthlog.llm.words import dictionary_encode_words
from hearthlog.operators.frames import sum_columns, union_all
from hearthlog.sources.scratch import materialize

WINDOW_WORDS = 16
# With shorter passages, random gains would cause many false positives on long ordinary texts.
PASSAGE_WINDOWS = 24
# In bytes. A window passes if its gain is >= a positive threshold or <= a negative one.
GAIN_THRESHOLDS = (-5, 3, 5, 7)

# Cap on words per category (neutral or class-specific), which keeps the dictionaries small.
_WORDS_PER_USE = 6000
_MAX_WORD_CHARS = 40
# Minimum frequency ratio and log-likelihood ratio for a word to be discriminative for a class.
_MIN_CLASS_RATIO = 16
_MIN_EVIDENCE = 6.0
_CALIBRATION_SHARE = 3
_PRIOR_WINDOWS = 4
_RIDGE = 0.01
_NEWTON_STEPS = 60
# zstandard stores a window uncompressed unless it shrinks enough, which this padding guarantees.
_WINDOW_SUFFIX = bytes(24) + b" "
# The shortest content that zstandard accepts as a dictionary.
_BLANK_CONTENT = b" " * 8
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "“”„‘’«»…–—¿¡"


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gain_profiles(self, texts: pa.Array) -> np.ndarray:
        """Return two gain profiles per text: document-level, and the maximum over its passages.

        A profile is a feature vector: the square root of the smoothed fraction of windows that pass
        each threshold, followed by an inverse-length feature.
        """
        windows, counts = _build_windows(texts)
        gains = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        prefix_sums = [
            sizes_to_offsets(gains / threshold >= 1) for threshold in GAIN_THRESHOLDS
        ]
        doc_hits = [
            np.diff(prefix_sum[sizes_to_offsets(counts)]) for prefix_sum in prefix_sums
        ]
        text_indices = np.arange(len(texts)).repeat(counts)
        ends = np.minimum(
            np.arange(len(gains)) + PASSAGE_WINDOWS,
            sizes_to_offsets(counts)[text_indices + 1],
        )
        passage_hits = np.zeros((len(prefix_sums), len(texts)), np.int64)
        for max_hits, prefix_sum in zip(passage_hits, prefix_sums):
            np.maximum.at(max_hits, text_indices, prefix_sum[ends] - prefix_sum[:-1])
        fractions = [
            np.array([*hits, np.ones(len(texts))]).T / (sizes + _PRIOR_WINDOWS)[:, None]
            for hits, sizes in (
                (doc_hits, counts),
                (passage_hits, np.minimum(counts, PASSAGE_WINDOWS)),
            )
        ]
        return np.sqrt(np.stack(fractions, axis=1))


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and the logistic regression weights for each gain profile, intercept first."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]
    passage_weights: tuple[float, ...]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability, the higher of its document and passage scores."""
        profiles = self.dictionaries.gain_profiles(texts)
        weights = np.array([self.weights, self.passage_weights])
        log_odds = weights[:, 0] + (profiles * weights[:, 1:]).sum(axis=2)
        return pa.array(_logistic(log_odds.max(axis=1)))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 1 or 0.

    At most ``max_examples`` labels are used, sampled by a hash of their id. Null labels are ignored,
    and a document with conflicting labels counts as toxic. Exact duplicates and most near duplicates
    are removed, so that a heavily repeated text cannot make its words look discriminative. Without
    labels, the model classifies nothing as toxic.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    in_calibration_split = pmod("family", _CALIBRATION_SHARE) == 0
    words = apply_in_slices(_distinct_words, "ARRAY<STRING>", col("text"))
    # Append a null sentinel word to every example, so that its counts give the class sizes.
    word_counts = materialize(
        examples.select(
            in_calibration_split.alias("calibrates"), "is_toxic", words.alias("words")
        )
        .withColumn("word", explode(array_append("words", lit(None).cast("string"))))
        .groupBy("word", "calibrates")
        .agg(
            count_if("is_toxic").alias("toxic"),
            expr("count_if(NOT is_toxic) AS ordinary"),
        )
    )
    train_split_dicts = _train_dictionaries(word_counts.filter("NOT calibrates"))

    def compute_profiles(texts: pa.Array) -> pa.Array:
        profiles = train_split_dicts.gain_profiles(texts)
        return to_list_array(
            profiles.ravel(), np.arange(len(texts) + 1) * np.prod(profiles.shape[1:])
        )

    profiles = apply_in_slices(compute_profiles, "ARRAY<DOUBLE>", col("text"))
    held_out = sorted(
        examples.filter(in_calibration_split).select("is_toxic", profiles).collect()
    )
    # Fit separately: a joint fit would ignore passage features if the examples are toxic throughout.
    doc_samples = [
        (label, features[: len(features) // 2]) for label, features in held_out
    ]
    passage_samples = [
        (label, features[len(features) // 2 :]) for label, features in held_out
    ]
    return ToxicityModel(
        _train_dictionaries(word_counts),
        _calibrate(doc_samples),
        _calibrate(passage_samples),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is at least 0.5, else 0.

    The score depends only on the full ``text``. Null or empty text scores like a short text with
    no gain. Rows are not deduplicated or shuffled.
    """
    score = apply_in_slices(model.scores, "DOUBLE", text_or_empty("text"))
    scored = with_struct_fields(docs, struct(score.alias("score")))
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, with their columns unchanged."""
    return docs.filter(
        apply_in_slices(model.scores, "DOUBLE", text_or_empty("text")) < 0.5
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicated by label and ``family`` (the minimum shingle hash)."""
    sampled_labels = materialize_ids(
        labels.groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
        .dropna()
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    return materialize(
        labelled.withColumn(
            "family", apply_in_slices(_min_shingle_hashes, "BIGINT", col("text"))
        )
        .groupBy("family", "is_toxic")
        .agg(F.min("text").alias("text"))
    )


def _train_dictionaries(word_counts: DataFrame) -> CompressionDictionaries:
    """Build the dictionaries from each word's per-class document frequency."""
    counts = word_counts.groupBy("word").agg(*sum_columns(["toxic", "ordinary"]))
    class_sizes = counts.filter("word IS NULL").first() or {"toxic": 0, "ordinary": 0}
    n_toxic = class_sizes["toxic"] + 1
    n_ordinary = class_sizes["ordinary"] + 1

    def build_llr_term(count_col: str, class_size: int) -> str:
        expected = f"(toxic + ordinary) * {class_size} / {n_toxic + n_ordinary}"
        return f"if({count_col} = 0, 0, {count_col} * ln({count_col} / ({expected})))"

    llr_sql = (
        f"{build_llr_term('toxic', n_toxic)} + {build_llr_term('ordinary', n_ordinary)}"
    )
    category_sql = f"""CASE WHEN {llr_sql} < {_MIN_EVIDENCE} THEN 'everyday'
        WHEN toxic / {n_toxic} >= {_MIN_CLASS_RATIO} * ordinary / {n_ordinary} THEN 'toxic'
        WHEN ordinary / {n_ordinary} >= {_MIN_CLASS_RATIO} * toxic / {n_toxic} THEN 'ordinary'
        ELSE 'everyday' END"""
    words = counts.filter(f"length(word) <= {_MAX_WORD_CHARS}").selectExpr(
        "toxic + ordinary AS n", "word", f"{category_sql} AS use"
    )
    content = dict.fromkeys(("toxic", "ordinary", "everyday"), _BLANK_CONTENT)
    top_words = union_all(
        words.filter(col("use") == category)
        .orderBy(desc("n"), "word")
        .limit(_WORDS_PER_USE)
        for category in content
    )
    # Put the most frequent words last, where back-references are cheapest to encode.
    for row in sorted(top_words.collect()):
        content[row.use] += _append_checksum(row.word.encode())
    return CompressionDictionaries(
        *(content[category] + content["everyday"] for category in ("toxic", "ordinary"))
    )


def _calibrate(held_out: Sequence[tuple[bool, list[float]]]) -> tuple[float, ...]:
    """Fit an L2-regularized logistic regression on the gain profiles using damped Newton steps."""
    n_weights = len(GAIN_THRESHOLDS) + 2
    # Always include one ordinary example with no gains, so that the model defaults to non-toxic.
    profiles = np.array(
        [[1, *profile] for _, profile in held_out] + [np.eye(n_weights)[0]]
    )
    labels = np.array([label for label, _ in held_out] + [False])
    weights = np.zeros(n_weights)
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(profiles @ weights)
        gradient = profiles.T @ (probs - labels) + _RIDGE * weights
        hessian = (profiles.T * probs * (1 - probs)) @ profiles + _RIDGE * np.eye(
            n_weights
        )
        weights -= np.linalg.solve(hessian, gradient) / 2
    return tuple(weights.tolist())


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _tokenize_normalized(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize with ``dictionary_encode_words``, lowercasing and stripping punctuation."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACES), np.uint8
    )
    vocab, word_ids, counts = dictionary_encode_words(
        to_binary_array(normalized, offsets).view(pa.string())
    )
    return pc.utf8_trim(vocab, _OTHER_PUNCTUATION), word_ids, counts


def _distinct_words(texts: pa.Array) -> pa.Array:
    vocab, word_ids, counts = _tokenize_normalized(texts)
    encoded_vocab = vocab.dictionary_encode()
    ids_per_text = np.split(
        encoded_vocab.indices.to_numpy()[word_ids], sizes_to_offsets(counts)[1:-1]
    )
    distinct_ids = [np.unique(ids) for ids in ids_per_text]
    words = encoded_vocab.dictionary.take(np.concatenate(distinct_ids))
    return to_list_array(words, sizes_to_offsets([len(ids) for ids in distinct_ids]))


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    shingle_sets = DEFAULT_SIMILARITY.shingle_sets(texts)
    return pa.array(
        [int(shingles[0] >> 1) if len(shingles) else 0 for shingles in shingle_sets]
    )


def _append_checksum(word: bytes) -> bytes:
    return word + zlib.crc32(word).to_bytes(4) + b" "


def _build_windows(texts: pa.Array) -> tuple[Sequence[bytes], np.ndarray]:
    """Return the windows of checksummed words in text order, and the window count per text."""
    vocab, word_ids, counts = _tokenize_normalized(texts)
    checksummed = map(
        _append_checksum, vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    tokens = pa.array([*checksummed, _WINDOW_SUFFIX], pa.binary())
    n_windows = -(-counts // WINDOW_WORDS)
    text_offsets = sizes_to_offsets(counts)
    relative_ends = WINDOW_WORDS * concat_ranges(np.ones_like(counts), n_windows)
    ends = text_offsets[:-1].repeat(n_windows) + np.minimum(
        relative_ends, counts.repeat(n_windows)
    )
    data, token_offsets = flatten_bytes(
        tokens.take(np.insert(word_ids, ends, len(vocab)))
    )
    window_offsets = token_offsets[np.append(0, ends) + np.arange(len(ends) + 1)]
    return (
        to_binary_array(data, window_offsets).to_numpy(zero_copy_only=False),
        n_windows,
    )


def _compressed_sizes(windows: Sequence[bytes], dict_content: bytes) -> np.ndarray:
    # Use tables large enough to find every dictionary word, and a long min_match to skip fragments.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=19,
        hash_log=19,
        search_log=4,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )
