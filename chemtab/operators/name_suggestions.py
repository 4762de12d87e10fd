"""InChIKeys for compounds whose name is in the list with one slip of the pen."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtab.operators.compounds import compounds_with_inchikey, inchikey_lookup
from chemtab.operators.joins import HOT_KEY_ROWS, split_hot_join
from chemtab.scratch import Scratch

# Base of the text hashes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def comparable_name(name: Column) -> Column:
    """The name without the spaces around it and in ASCII lower case; null for blank and placeholder names."""
    plain = F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)
    return F.when((plain != "") & ~plain.startswith("unk_"), plain)


def hashes_with_one_left_out(text: str) -> np.ndarray:
    """Hashes of ``text`` and of each text that is left when one character goes, in linear time."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
    before = np.append(np.uint64(0), np.cumsum(codes * powers))
    # What follows the missing character moves up by one place.
    return np.unique(np.append(before[:-1] + (before[-1] - before[1:]) * _BACK, before[-1]))


def _name_hashes(names: DataFrame, number: str) -> DataFrame:
    """``number, hash`` for each hash of each ``plain`` name."""
    def cut(batches):
        for batch in batches:
            for n, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                hashes = hashes_with_one_left_out(text.decode("utf-8", "surrogateescape")).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), n)), pa.array(hashes)], [number, "hash"])
    return names.select(number, "plain").mapInArrow(cut, f"{number} long, hash long")


def inchikey_suggestions(compounds: DataFrame, lines: DataFrame, scratch: Scratch | None = None,
                         hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """For compounds without an InChIKey, the key of the nearest name in the list.

    Names are compared by :func:`comparable_name`; the nearest one is equal or
    differs by one inserted, missing or replaced character.  Among equally near
    names the smallest stored one is taken.  Returns ``cpd_id, cpd_name, name,
    inchikey, distance, same_formula``, a row per compound that has a suggestion.

    Two such names have a text in common that is left when at most one
    character goes from each, so they meet by its hash.  Few different names
    can share such a text, however many start or end alike; each name takes
    part once, and a name of very many compounds is spread over several tasks.
    """
    scratch = scratch or Scratch(compounds.sparkSession, "inchikey_suggestions")
    missing = scratch.save(compounds_with_inchikey(compounds, inchikey_lookup(lines), hot_key_rows)
                           .where(F.col("inchikey") == "")
                           .select("cpd_id", "cpd_name", "formula", comparable_name(F.col("cpd_name")).alias("wanted"))
                           .where("wanted is not null"), "missing")
    last = lines.where(F.col("name").isNotNull()).groupBy("name") \
        .agg(F.max(F.struct("line_no", "inchikey", "formula")).alias("last"))
    listed = last.where("last.inchikey <> ''").withColumn("plain", comparable_name(F.col("name"))) \
        .where("plain is not null").groupBy("plain") \
        .agg(F.min(F.struct("name", "last.inchikey", "last.formula")).alias("entry"))
    listed = scratch.save(listed.withColumn("listed", F.monotonically_increasing_id()), "listed")
    sought = scratch.save(missing.select(F.col("wanted").alias("plain")).distinct()
                          .withColumn("sought", F.monotonically_increasing_id()), "sought")
    pairs = _name_hashes(sought, "sought").join(_name_hashes(listed, "listed"), "hash") \
        .select("sought", "listed").distinct()
    near = pairs.join(sought.withColumnRenamed("plain", "found_for"), "sought").join(listed, "listed") \
        .withColumn("distance", F.levenshtein("found_for", "plain", 1)).where("distance >= 0") \
        .groupBy("found_for").agg(F.min(F.struct("distance", "entry")).alias("best"))
    return split_hot_join(missing, near, "wanted", "found_for", rows_per_bucket=hot_key_rows).select(
        "cpd_id", "cpd_name", "best.entry.name", "best.entry.inchikey", "best.distance",
        (F.col("formula") == F.col("best.entry.formula")).alias("same_formula"))
