"""Corpus jobs with production parameters: ``(spark, folder of Parquet tables) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm.chat import formatted_threads
from docfold.llm.decontaminate import find_benchmark_overlaps
from docfold.llm.jaccard import similar_groups
from docfold.llm.languages import fit_languages, label_languages
from docfold.llm.mixing import mix_sources
from docfold.llm.quality import quality_verdicts
from docfold.llm.repeats import cut_repeats
from docfold.llm.secrets import scan_secrets
from docfold.llm.sharding import shard_documents
from docfold.llm.token_counts import count_tokens, read_pieces
from docfold.llm.token_store import read_token_store, write_token_store
from docfold.session import scratch_path

#: Documents of at least this many characters form the long-form domain.
LONG_FORM = 8000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people labelled as good and not toxic."""
    return table(spark, folder, "labels").where("quality = 1 and toxic = 0")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items concerned."""
    return find_benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the pieces of a public 32,000-piece vocabulary."""
    return count_tokens(table(spark, folder, "documents"), read_pieces(tokenizer_file("piece_bpe_32k.model")))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text, with digests of what it gives back."""
    return formatted_threads(table(spark, folder, "conversations"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token store of all documents and return its index, read from the stored ids."""
    path = scratch_path(spark, "token-store")
    write_token_store(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_store(spark, path)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_groups(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return quality_verdicts(table(spark, folder, "documents"), good_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document; a source is an owner, its languages repositories."""
    return scan_secrets(table(spark, folder, "documents"), repository=["lang"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 equal shards, with equal texts kept together."""
    return shard_documents(table(spark, folder, "documents"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add ``domain`` (long or short form) and ``words``, the tokens that a mixture budgets."""
    body = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        "domain": F.when(F.length(body) >= LONG_FORM, "long").otherwise("short"),
        "words": F.size(F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""))})


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents to read, and how often, so that domains, languages and sources weigh alike."""
    return mix_sources(with_domain(table(spark, folder, "documents")), ["domain", "lang", "source"], "words")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur before."""
    return cut_repeats(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, by a model fitted on three quarters of the labelled ones.

    ``held_out`` marks the other quarter, on which the predictions can be judged.
    """
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = label_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
