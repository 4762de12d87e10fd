"""Corpus jobs over a folder of tables; each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtab.llm.benchmark_leaks import benchmark_leaks
from chemtab.llm.filter_audit import filter_audit, text_filters
from chemtab.llm.near_duplicates import near_duplicates
from chemtab.llm.nearest import nearest_neighbours
from chemtab.llm.packing import pack_documents
from chemtab.llm.page_language import page_languages, train_languages
from chemtab.llm.quality_rules import judge_quality
from chemtab.llm.repeated_passages import remove_repeated_passages
from chemtab.llm.secrets import KINDS, find_secrets, labelled_tokens, span_list, train_randomness
from chemtab.llm.shards import balanced_shards
from chemtab.llm.toxicity import Model, score_toxicity, train_toxicity
from chemtab.scratch import Scratch

# A text with this score or more counts as toxic.
TOXIC_SCORE = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    """The tiktoken rank file of the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document after repeated passages of 35 words are gone, as a digest."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their id; no label of theirs is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_model(documents: DataFrame, labels: DataFrame) -> Model:
    """A toxicity model from the labelled documents that aren't held out."""
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return train_toxicity(documents, known)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, and whether its label was held out from training."""
    documents = table(spark, data_dir, "documents")
    model = toxicity_model(documents, table(spark, data_dir, "labels"))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with a benchmark item in them; the others have no row."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def count_spans(kind: str) -> Column:
    """How many of a document's spans are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, train_randomness(labelled_tokens(documents)))
    counts = [count_spans(kind) for kind in KINDS]
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts[:3], F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"), counts[3])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of two-word shingles are alike to 80 % or more."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def languages_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page; the text model learns from the labelled documents."""
    return page_languages(table(spark, data_dir, "pages"), train_languages(table(spark, data_dir, "documents")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), rank_file(), capacity=2048, end_id=1)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, dealt into 16 shards of nearly equal byte size."""
    return balanced_shards(table(spark, data_dir, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def filters_in_every_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each language, for every order of the filters."""
    documents, scratch = table(spark, data_dir, "documents"), Scratch(spark, "filter_audit")
    known = table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"),
                                                    (F.col("toxic") == 1).alias("toxic"))
    parts = documents.select("doc_id", F.col("lang").alias("part")).join(known, "doc_id", "left")
    return filter_audit(parts, text_filters(documents, scratch), scratch)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and lines in every document, and whether it is good enough to keep."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
