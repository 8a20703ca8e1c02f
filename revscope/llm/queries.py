"""Corpus queries that run each operator with its production settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revscope.llm import bpe
from revscope.llm.decontamination import find_contamination
from revscope.llm.embedding_dedup import find_duplicate_embeddings
from revscope.llm.licenses import scan_licenses
from revscope.llm.line_dedup import remove_similar_lines
from revscope.llm.minhash_dedup import find_near_duplicates
from revscope.llm.quality import score_quality, train_quality_model
from revscope.llm.sharding import assign_shards
from revscope.llm.substring_dedup import remove_duplicate_substrings
from revscope.llm.tables import read_table


def word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items quoted in each document, including matches with some words changed."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95 and its duplicate cluster."""
    return find_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows and hash the remaining text."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=35
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 80% similarity threshold on word bigrams."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    return remove_similar_lines(
        read_table(spark, data_dir, "documents"), similarity=0.8
    ).drop("removed_lines")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), word_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and verdict, using ``source`` as the host and ``lang`` as the path."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs_df, read_table(spark, data_dir, "labels"))
    return score_quality(docs_df, model, host=F.col("source"), path=F.col("lang"))
