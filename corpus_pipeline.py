"""From raw documents to packed training sequences.

Five stages run one after another.  Each takes ``(spark, docs, data_dir)`` and
works on what the stage before has kept; all but the last return documents
with the columns they came with.  ``run`` writes every stage as Parquet in the
shared checkpoint folder and reads it again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtab.llm.benchmark_leaks import benchmark_leaks
from chemtab.llm.near_duplicates import near_duplicates
from chemtab.llm.packing import pack_documents
from chemtab.llm.queries import TOXIC_SCORE, rank_file, table, toxicity_model
from chemtab.scratch import Scratch
from chemtab.llm.secrets import find_secrets, labelled_tokens, redact, train_randomness
from chemtab.llm.toxicity import score_toxicity


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    model = toxicity_model(docs, table(spark, data_dir, "labels"))
    score = unused_name(docs, "toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each group that shares 80 % of its five-word shingles."""
    others = near_duplicates(docs, shingle_words=5, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    leaks = benchmark_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets are blotted out; ``n_chars`` follows the text."""
    spans = unused_name(docs, "secrets")
    found = find_secrets(docs, train_randomness(labelled_tokens(docs)), out=spans)
    changed = {"text": redact(F.col("text"), F.col(spans))}
    if "n_chars" in docs.columns:
        shorter = F.length("text") - F.length(changed["text"])
        changed["n_chars"] = (F.col("n_chars") - F.coalesce(shorter, F.lit(0))).cast(docs.schema["n_chars"].dataType)
    return found.withColumns(changed).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens go into sequences of 2048."""
    return pack_documents(docs, rank_file(), capacity=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
    return docs
