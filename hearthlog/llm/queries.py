"""Entry points that run each corpus operator as ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``
tables, each as a Parquet file or directory named ``<table>.parquet``.
"""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    expr,
    sha2,
    size,
    transform,
)

from hearthlog.llm.batches import get_offsets, apply_in_slices
from hearthlog.llm.bpe import (
    Tokenizer,
    decode_token_ids,
    encode_documents,
    read_tokenizer,
)
from hearthlog.llm.cross_entropy import compute_cross_entropy_difference
from hearthlog.llm.decontamination import find_contamination
from hearthlog.llm.html_extraction import extract_main_text
from hearthlog.llm.licenses import (
    summarise_licenses_by_document,
    scan_licenses,
    train_license_model,
)
from hearthlog.llm.near_duplicates import group_near_duplicates
from hearthlog.llm.quality_rules import evaluate_quality
from hearthlog.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from hearthlog.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
# Hold out 20% of the documents from training so that accuracy can be evaluated on them.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return read_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_standard_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out ``docs``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(f"NOT ({IS_HELD_OUT})"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families whose notices appear in each document."""
    docs = read_table(spark, data_dir, "documents")
    return summarise_licenses_by_document(
        docs, scan_licenses(docs, train_license_model(spark))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark passages, and list the matching items."""
    docs = read_table(spark, data_dir, "documents")
    matches = (
        find_contamination(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            expr("array_join(sort_array(collect_list(item_id)), ',') AS item_ids"),
            F.min("min_edits").alias("min_edits"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "zeroifnull(n_items) AS n_items",
            "coalesce(item_ids, '') AS item_ids",
            "min_edits",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as comma-separated ``kind:start:end`` entries.

    ``spans`` lists all secrets. The counts and ``base_sha256`` cover only known-pattern matches.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using those labelled good as the target."""
    good_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return compute_cross_entropy_difference(
        read_table(spark, data_dir, "documents"), good_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_standard_toxicity_model(docs, data_dir))
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules certified for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, labels).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_standard_tokenizer()
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        apply_in_slices(_hash_token_ids, "STRING", col("token_ids")).alias(
            "ids_sha256"
        ),
        sha2(decode_token_ids("token_ids", tokenizer), 256).alias("decoded_sha256"),
    )


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.values.to_numpy().view("<u4")
    spans = pairwise(get_offsets(id_lists))
    return pa.array(
        [hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans]
    )
