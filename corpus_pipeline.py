"""Convert raw documents to token ids: filter by quality, deduplicate lines and documents, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the auxiliary
tables, and processes the full output of the previous stage. All stages except the last preserve the
input columns. Ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import bpe
from revscope.llm.decontamination import drop_contaminated
from revscope.llm.line_dedup import drop_similar_lines
from revscope.llm.minhash_dedup import drop_near_duplicates
from revscope.llm.quality import drop_low_quality, train_quality_model
from revscope.llm.queries import word_tokenizer
from revscope.llm.tables import read_table
from revscope.workspace import IntermediateTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and wordless documents, using a model trained on the labelled data in ``sf_dir``."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines and any documents this leaves without words. Recompute ``n_chars``."""
    return drop_similar_lines(docs, similarity=0.8).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Documents without words never count as duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, decoded_sha256)`` for each row. Null or empty text yields no tokens."""
    return bpe.round_trip(docs, word_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with IntermediateTables(spark, "corpus-pipeline") as tables:
        for _, stage in filter_stages:
            docs = tables.store(stage(spark, docs, sf_dir))
        return tables.keep(final_stage(spark, docs, sf_dir))
