"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is ``stage(spark, docs, folder) -> DataFrame``.  It works on all documents that
the one before it kept, and all but the last return the columns of ``documents``.  ``folder``
holds the tables that some stages also need: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import align_lines, bpe, decontaminate, jaccard_join, jobs, quality_crf
from martkit.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines the quality classifier finds good enough."""
    field = quality_crf.fit(docs, jobs.labels(spark, folder))
    return (quality_crf.score_documents(docs.select(COLUMNS), field, score="quality_score")
            .where(F.col("quality_score") >= LEAST_QUALITY).select(COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of an earlier one; those of which nothing is left go."""
    cut = align_lines.drop_repeated_lines(docs.select(COLUMNS))
    touched = F.size("removed_lines") > 0
    return (cut.where(~touched | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(touched, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    repeats = (jaccard_join.jaccard_components(docs).where("component_id < doc_id")
               .select(F.col("doc_id").alias("repeat")))
    return docs.select(COLUMNS).join(repeats, F.col("doc_id") == F.col("repeat"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("doc_id").alias("leak"))
    return docs.select(COLUMNS).join(leaks, F.col("doc_id") == F.col("leak"), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode_documents(docs.select(COLUMNS), jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each stage's result as a table."""
    docs, target = jobs.documents(spark, folder), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
