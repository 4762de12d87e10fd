"""The language of web pages from several kinds of evidence.

A page's text, the language its markup declares, its address and the other
pages of its host all say something.  Bayes' rule joins them: each kind adds
the logarithm of how likely it is under each language.  What declarations and
addresses are worth is counted on the pages themselves.  Host priors are
smoothed towards their domain, and domains towards all pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtab.scratch import Scratch
from chemtab.llm.samples import sample_rows
from chemtab.llm.toxicity import TABLE_BITS, gram_places

# Labelled texts that the text model is fitted on, picked by a hash of their id.
SAMPLE_TEXTS = 10_000
MOST_LANGUAGES = 200
# A text counts as at most so many independent n-grams, as neighbours overlap.
MOST_GRAMS = 40
# Pages that a host's own counts need to outweigh its domain's, and a domain's all pages'.
SMOOTHING = 5.0


@dataclass
class LanguageModel:
    languages: list[str]
    logs: np.ndarray  # language by n-gram place


def train_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """n-gram frequencies of each language in ``labelled(doc_id, text, lang)``.

    The model knows the ``MOST_LANGUAGES`` languages with the most texts; its
    size, and the work per page, grow with their number.
    """
    rows = labelled.where("lang is not null and text is not null")
    languages = sorted(r[0] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang")
                       .limit(MOST_LANGUAGES).collect()) or ["und"]
    at = {lang: i for i, lang in enumerate(languages)}

    def count(batches):
        counts = np.zeros((len(languages), 1 << TABLE_BITS), np.int64)
        for batch in batches:
            own = np.array([at.get(x, -1) for x in batch.column("lang").to_pylist()])
            for row, owner, places in gram_places(batch.column("text")):
                known = own[row + owner] >= 0
                np.add.at(counts, (own[row + owner][known], places[known]), 1)
        lang, place = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(place), pa.array(counts[lang, place])],
                                         ["lang", "place", "n"])

    sample = sample_rows(rows, "doc_id", sample_texts).select("lang", "text")
    found = sample.mapInArrow(count, "lang long, place long, n long").groupBy("lang", "place") \
        .agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << TABLE_BITS), 0.5)
    counts[found.column("lang").to_numpy(), found.column("place").to_numpy()] += found.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def visible_text(html: Column) -> Column:
    """The text of a page: without scripts, styles, comments, tags and character references."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(bare, r"&#?\w+;", " ")


def _text_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    shared = pages.sparkSession.sparkContext.broadcast(model.logs)

    def weigh(batches):
        logs = shared.value
        for batch in batches:
            total, grams = np.zeros((batch.num_rows, len(logs))), np.zeros(batch.num_rows)
            for row, owner, places in gram_places(batch.column("text")):
                n = int(owner[-1]) + 1 if len(owner) else 0
                grams[row:row + n] += np.bincount(owner, minlength=n)
                for i, own in enumerate(logs):
                    total[row:row + n, i] += np.bincount(owner, own[places], n)
            total *= (np.minimum(grams, MOST_GRAMS) / np.maximum(grams, 1))[:, None]
            edges = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(logs))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"),
                 pa.ListArray.from_arrays(edges, pa.array(total.ravel()))],
                [*(c for c in batch.schema.names if c != "text"), "text_logs"])

    return pages.mapInArrow(weigh, pages.drop("text").withColumn("text_logs", F.array(F.lit(0.0))).schema)


def _best(logs: Column) -> Column:
    return (F.array_position(logs, F.array_max(logs)) - 1).cast("int")


def _counts(size: int) -> Column:
    return F.array(*(F.sum(F.when(F.col("guess") == i, 1.0).otherwise(0.0)) for i in range(size)))


def _sign_logs(read: DataFrame, sign: str, size: int) -> DataFrame:
    """How likely each value of a column is under each language, counted on first guesses."""
    counts = read.groupBy(sign).agg(_counts(size).alias("n"))
    totals = read.agg(_counts(size).alias("n")).first()[0] or [0.0] * size
    all_of = F.array(*(F.lit((n or 0.0) + 1.0) for n in totals))
    return counts.select(sign, F.zip_with("n", all_of, lambda n, t: F.log((n + 0.1) / t)).alias(f"{sign}_logs"))


def page_languages(pages: DataFrame, model: LanguageModel, scratch: Scratch | None = None) -> DataFrame:
    """The likeliest language of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns one row per page: ``page_id``, ``lang``, ``probability``,
    ``text_lang`` (what the text alone says) and ``declared``.  A null or empty
    text says nothing, so the other evidence decides; without a usable address
    or declaration, the empty string is its value like any other.
    """
    scratch = scratch or Scratch(pages.sparkSession, "page_language")
    size = len(model.languages)
    html, url = F.coalesce("html", F.lit("")), F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1)
    read = pages.select(
        F.col("page_id").cast("long"), visible_text(html).alias("text"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)\.?$", 1).alias("domain"),
        F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1)).alias("declared"),
        # The last part of the host's name, and a language code in the path.
        F.concat(F.regexp_extract(host, r"\.([a-z]{2,})\.?$", 1), F.lit("/"),
                 F.regexp_extract(url, r"//[^/]+/([a-z]{2})(?:[/?#-]|$)", 1)).alias("suffix"))
    read = scratch.save(_text_evidence(read, model).withColumn("guess", _best(F.col("text_logs"))), "read")

    by_host = scratch.save(read.groupBy("host", "domain").agg(_counts(size).alias("own")), "hosts")
    added = F.array(*(F.sum(F.get("own", i)) for i in range(size)))
    by_domain = by_host.groupBy("domain").agg(added.alias("of_domain"))
    overall = by_host.agg(added).first()[0] or []
    rate = F.array(*(F.lit(((n or 0.0) + 1.0) / (sum(x or 0.0 for x in overall) + size))
                     for n in (overall or [0.0] * size)))

    def smoothed(counts: Column, towards: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n) + SMOOTHING
        return F.zip_with(counts, towards, lambda n, p: (n + SMOOTHING * p) / total)

    priors = scratch.save(by_host.join(by_domain, "domain").select(
        "host", F.transform(smoothed(F.col("own"), smoothed(F.col("of_domain"), rate)), lambda p: F.log(p)).alias("host_logs")),
        "priors")
    signs = {sign: scratch.save(_sign_logs(read, sign, size), sign) for sign in ("declared", "suffix")}
    fused = read.join(priors, "host")
    for sign, logs in signs.items():
        fused = fused.join(logs, sign)
    total = F.col("text_logs")
    for more in ("host_logs", "declared_logs", "suffix_logs"):
        total = F.zip_with(total, more, lambda a, b: a + b)
    fused = fused.withColumn("total", total)
    names = F.array(*map(F.lit, model.languages))
    part = F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("total")))
    return fused.select("page_id", F.get(names, _best(F.col("total"))).alias("lang"), (1 / part).alias("probability"),
                        F.get(names, F.col("guess")).alias("text_lang"), "declared")
