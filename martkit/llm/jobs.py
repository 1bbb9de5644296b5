"""One ready-made job per text operator: ``job(spark, folder) -> DataFrame``.

Each job reads its whole table below ``folder`` and returns every row of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martkit.llm import (align_lines, bpe, decontaminate, jaccard_join, licenses, main_text, pseudo_likelihood,
                         quality_crf, quality_rules, repeated_bytes, repeated_windows, token_alignment)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level BPE, below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether fixed and learned rules keep it."""
    docs = documents(spark, folder)
    return quality_rules.judge(docs, quality_rules.fit(docs, labels(spark, folder)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, from its lines."""
    return quality_crf.quality_table(documents(spark, folder), labels(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without its template."""
    return main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages an earlier document holds, and which lines went."""
    return align_lines.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, literally or with other numbers, names or units."""
    return decontaminate.benchmark_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of the whole corpus."""
    return pseudo_likelihood.pseudo_likelihood(documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again, as digests."""
    return bpe.round_trip_digests(documents(spark, folder), tokenizer_file())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 percent of their distinct three-word shingles."""
    return jaccard_join.jaccard_components(documents(spark, folder), width=3, percent=90)


def license_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    return licenses.license_paragraphs(documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier, as digests."""
    return repeated_bytes.remove_repeated_bytes(documents(spark, folder)).drop("kept")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier one holds, as digests."""
    return repeated_windows.kept_digests(repeated_windows.remove_repeated_windows(documents(spark, folder)))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document match, as digests."""
    return token_alignment.alignment_digests(documents(spark, folder), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
