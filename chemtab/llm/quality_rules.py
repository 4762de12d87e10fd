"""Quality rules for texts, from a table of thresholds.

Measures of a text's length, symbols, stop words and lines are column
expressions, and a table says which range each of them may take.  Both become
one projection: no shuffle, no user functions, one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtab.llm.text_columns import bound, characters, words

SYMBOLS = r"[#*$%&|<>]"
# Frequent words of English, German, French and Spanish.
STOP_WORDS = ("a al als and are as at au auf aus avec be by como con das dass de del dem den der des die du ein eine el "
              "en er es est et for für hat have il im in is ist it la las le les los mit más ne nicht no not of on or "
              "para pas por pour que qui se sich sie son sont su sur that the this to un una und une von was werden "
              "which wird with y zu").split()


class Rule(NamedTuple):
    """A count, or one count divided by another, has to lie from ``least`` to ``most`` (``None``: no bound)."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "word_chars / n_words", 3, 10),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("stop_words", "n_stop_words / n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.4),
    Rule("list_lines", "n_list_lines / n_lines", most=0.9),
    Rule("cut_lines", "n_cut_lines / n_lines", most=0.3),
)


def words_in_repeated_windows(hashes: Column, size: int) -> Column:
    """How many words lie in windows of ``size`` words that occur twice or more.

    ``hashes`` has one hash per window and must be a column, as it is read more
    than once.  Sorting brings equal windows together; what their places cover
    is then summed up from place to place.
    """
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def repeated(windows: Column) -> Column:
        return F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"])
                        | (w["hash"] == F.get(windows, i + 1)["hash"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.lit(size), at - F.coalesce(F.get(places, i - 1), F.lit(-size))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    places = bound(placed, lambda windows: F.array_sort(F.transform(repeated(windows), lambda w: w["at"])))
    some = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(some, bound(places, covered)).otherwise(0).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules are made of, per text."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), text.alias("text"), words(text).alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    window = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: F.xxhash64(
        word, F.get("words", i + 1), F.get("words", i + 2)))
    read = read.withColumn("windows", window)

    def lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern))).cast("long")

    return read.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), characters(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        lines(r"^\s*(?:[-*+•]|\d+[.)])\s").alias("n_list_lines"), lines(r"(?:\.\.\.|…)\s*$").alias("n_cut_lines"),
        words_in_repeated_windows(F.col("windows"), 3).alias("n_repeat_words"))


def broken(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row of :func:`measured` breaks, in the order of the table."""
    def breaks(rule: Rule) -> Column:
        count, _, by = rule.measure.partition(" / ")
        value = F.col(count) / F.nullif(F.col(by), F.lit(0)) if by else F.col(count)
        low = F.lit(False) if rule.least is None else value < rule.least
        high = F.lit(False) if rule.most is None else value > rule.most
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*map(breaks, rules)))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, least_words: int = 50,
                  most_repeated: int = 50) -> DataFrame:
    """Measure every text and say whether it is good enough to keep.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row per document with its counts, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` percent of the words
    in three-word windows that occur again), ``broken`` (names of the rules it
    breaks) and ``kept``.  A null text counts as empty.  A ratio to no words or
    no lines breaks no rule.
    """
    few = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = measured(docs).withColumns({"base_failed": few, "broken": broken(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
