"""The corpus pipeline: from raw documents to packed token sequences.

Each stage works on all that the stage before kept, written as Parquet in between.  The
first four return the columns of ``documents``; the last returns token pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from obslake.llm.decontamination import find_leaks
from obslake.llm.line_dedup import remove_repeated_lines
from obslake.llm.near_dedup import keep_one_of_each
from obslake.llm.packing import pack_documents
from obslake.llm.quality import repetition_verdict
from obslake.session import new_run_dir
from obslake.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(repetition_verdict(F.col("text"))["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those with nothing left go."""
    found = remove_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return found.where(left).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs, least=0.8)


#: A document goes if it has so many words of a benchmark item: a question of two or three words is in
#: many texts that never saw the benchmark.
LEAST_LEAKED_WORDS = 8


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark.  Those without an id are judged together."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).where(F.col("matched_words") >= LEAST_LEAKED_WORDS).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_leaked"]), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of power-of-two length, each a sequence of its own."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), longest=2048, end_id=1)


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
