"""Test helpers for generating synthetic text and small document tables."""

import hashlib
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, sample_folder

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
INSULTS = ["grumblewort", "snotwick", "blôrg", "twerpling"]

_SYLLABLES = "ba be bi da de do fa fé ga ko la lü ma mi na no pa ri sa te vo zu".split()


def generate_words(rng: Random, n_words: int, longest: int = 4) -> list[str]:
    """Generate synthetic words of up to ``longest`` syllables each."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, longest)))
        for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int, longest: int = 4) -> str:
    """Join the output of ``generate_words`` into one space-separated line."""
    return " ".join(generate_words(rng, n_words, longest))


def generate_toxic_text(rng: Random, n_words: int) -> str:
    """Generate text from short words, replacing one in 25 with a made-up insult."""
    words = generate_words(rng, n_words, longest=2)
    for index in rng.sample(range(n_words), n_words // 25):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.withColumns({name: lit("clash") for name in (*names, "odd.`name")})


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest of ``content``, encoding strings as UTF-8."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
