"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All
stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.llm.bpe import encode_documents
from hearthlog.llm.decontamination import drop_contaminated
from hearthlog.llm.near_duplicates import drop_near_duplicates
from hearthlog.llm.queries import (
    read_table,
    load_standard_tokenizer,
    train_standard_toxicity_model,
)
from hearthlog.llm.secret_scan import redact_secrets
from hearthlog.llm.toxicity import drop_toxic
from hearthlog.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_standard_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``round_trips`` is true if they decode to the original."""
    return encode_documents(docs, load_standard_tokenizer(), verify=True).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
