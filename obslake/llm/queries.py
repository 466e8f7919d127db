"""Jobs over the stored tables: each takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from obslake.llm import language_id
from obslake.llm.conversation_trie import prefix_tree
from obslake.llm.decontamination import find_leaks
from obslake.llm.fill_in_middle import fill_in_middle, restore_texts
from obslake.llm.license_scan import fit, license_notices, sample_ordinary
from obslake.llm.line_dedup import remove_repeated_lines
from obslake.llm.near_dedup import class_ids, near_classes
from obslake.llm.packing import pack_documents
from obslake.llm.quality import repetition_verdict
from obslake.llm.sharding import assign_shards
from obslake.llm.substring_dedup import remove_repeated_passages
from obslake.llm.suffix_dedup import remove_repeated_bytes
from obslake.llm.url_filter import judge_urls, mine_rules
from obslake.sources.tables import read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document has: word counts and
    a digest of the words that stay."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=50)
    return found.select("doc_id", F.col("n_items").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without strings of 50 bytes that an earlier document has: byte counts,
    removed runs and a digest of the bytes that stay."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents"), threshold=50)
    return found.select("doc_id", F.col("n_items").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces of power-of-two length up to 2048, with checksums."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer, longest=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", repetition_verdict(F.col("text")).alias("v")).select("doc_id", "v.*")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line up to one edited word."""
    found = remove_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it has a passage."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, none over 64 MiB of text."""
    found = assign_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), max_bytes=64 << 20)
    return found.select("doc_id", "shard", "shard_bytes")


#: Hosts and paths on which people have decided; the longest rule that fits wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of each page's url.

    The labels rate the document taken from the page of the same number; a page is bad if
    that is toxic or of low quality.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), F.expr("toxic = 1 OR quality = 0").alias("bad"))
    found = judge_urls(pages, URL_RULES, mine_rules(pages.join(labels, "page_id")))
    return found.select("page_id", "host", "path", "rule", "verdict")


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents: paragraph, family, probability and likeness."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(sample_ordinary(documents, rows=1000))
    return documents.select("doc_id", F.inline(license_notices(F.col("text"), model)))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of each document, named by its smallest id."""
    return class_ids(near_classes(read_table(spark, tables_dir, "documents"), least=0.8))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the others are held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.fit(documents.where(F.col("doc_id").isNotNull() & ~held_out).select("text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fill-in-the-middle example for each document, with digests of it and of the text
    that is restored from it."""
    found = restore_texts(fill_in_middle(read_table(spark, tables_dir, "documents"), seed=42, share=50, spm_share=80))
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def conversation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix tree of all conversations, each opened by up to eight turns of the first
    conversation of its five."""
    conv = F.col("conv_id")
    return prefix_tree(read_table(spark, tables_dir, "conversations"), base=conv - conv % 5, shared=F.crc32(conv.cast("string")) % 9, most_shared=8)
