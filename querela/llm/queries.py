"""The corpus jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querela.llm import language, mixing, near_vectors, packing, repeats, scoring, secrets, simhash, top_k, toxicity
from querela.llm.vectors import all_finite


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    groups = simhash.simhash_groups(documents(spark, source_dir), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is never learned from."""
    docs, apart = documents(spark, source_dir), language.held_out(5, 0)
    predicted = language.identify(docs, language.learn_languages(docs.where(~apart)))
    return predicted.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document, counted and located."""
    return secrets.secret_digest(documents(spark, source_dir))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with each source weighted by the square root of its size, in random order."""
    return mixing.mix_sources(documents(spark, source_dir), exponent=0.5)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_sequences(documents(spark, source_dir))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates, its group, and whether it stands for the group."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    groups = near_vectors.near_vector_groups(vectors, min_cosine=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings with the highest integer inner product for every fiftieth embedding."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(all_finite(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return top_k.top_k(vectors.where("id % 50 = 0"), vectors, k=5)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are removed."""
    kept = repeats.remove_repeats(documents(spark, source_dir), min_bytes=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable every document is under models learned from four fifths of them."""
    apart = language.held_out(5, 1)
    scores = scoring.score_texts(documents(spark, source_dir), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")


TOXIC_FROM = 0.3  # texts that score less are let through


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the documents is never learned from."""
    docs, apart = documents(spark, source_dir), language.held_out(4, 2)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.where(~apart), labels))
    return scores.select("doc_id", apart.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
