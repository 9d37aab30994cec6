"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns the documents that go on, the last one their places
in training sequences.  :func:`run` writes every stage's result to the shared work folder before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querela.llm import language, mixing, packing, secrets, simhash
from querela.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled ones teach."""
    return language.drop_unidentified(docs, language.learn_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bring sources to their target shares, in random order."""
    return mixing.mix_sources(docs, exponent=0.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
