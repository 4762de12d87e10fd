"""Secrets in texts: known patterns, and strings that look random.

Three patterns find assigned credentials, access-key ids and long hexadecimal
strings.  What they miss is judged by two character Markov models, one of
random strings and one of ordinary identifiers: a long token counts as random
when its letters follow each other more as in the first.  How much more is set
apart for keys of few different characters, which tell less per character.
Everything runs as SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtab.llm.samples import sample_rows
from chemtab.llm.text_columns import bound, running
from chemtab.scratch import Scratch

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
# In these two, the required length is part of the pattern: a shorter run has no longer one inside.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
LEAST_VALUE = 6

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Tokens that the models judge.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
LEAST_TOKEN = 20
# Keys with a threshold of their own: upper-case hexadecimal, lower-case letters with digits, and base 64.
KEYS = (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$",
        r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[0-9A-Za-z+/]+=*$")
# Share of random keys that may fall below their threshold, and of ordinary tokens like them that may lie above it.
MISSED, MISTAKEN = 0.005, 0.001

# Pairs' worth of weight that the second character's own frequency has.
SMOOTHING = 5.0

KINDS = ("assign", "access", "hex", "random")
_SPANS = "array<struct<start:int,kind_at:int,kind:string,end:int>>"


def _spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column],
           group: int = 0) -> Column:
    """The matches of ``pattern`` whose ``group`` passes ``keep``, as an array of spans.

    A match ends where the text between matches and the matches up to it end.
    Work grows with the text and its matches, not with their product.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.transform(F.arrays_zip(found.alias("match"), F.split(text, pattern, -1).alias("between")),
                        lambda m: F.coalesce(F.length(m["between"]), F.lit(0)) + F.coalesce(F.length(m["match"]), F.lit(0)))
    ends = running(steps, lambda a, b: a + b, F.lit(0))
    # The text after the last match makes one end more than there are matches.
    spans = F.filter(F.arrays_zip(found.alias("match"), judged.alias("value"), ends.alias("end")),
                     lambda m: m["match"].isNotNull() & keep(m["value"]))
    spans = F.transform(spans, lambda m: F.struct(
        (m["end"] - F.length(m["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind_at"),
        F.lit(kind).alias("kind"), m["end"].alias("end")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def _pair(text: Column, at: Column) -> Column:
    """The characters at ``at`` and after it as one number; 0 stands for any not in the alphabet."""
    first, second = (F.position(F.substring(text, i, F.lit(1)), F.lit(ALPHABET)) for i in (at, at + 1))
    return first * (len(ALPHABET) + 1) + second


def _pairs(token: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: _pair(token, i))


def _mean_ratio(token: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(_pairs(token), F.lit(0.0), lambda acc, pair: acc + F.get(table, pair))
    return total / (F.length(token) - 1)


def labelled_tokens(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """Samples for :func:`train_randomness`: ``(token, is_random)``.

    Ordinary tokens are the words of eight or more characters in ``sample_docs``
    documents, picked by a hash of their id, outside of what the three patterns
    match.  Random ones are digests of the same documents' ids in base 64,
    upper-case hexadecimal and base 36.
    """
    some = sample_rows(docs.select("doc_id", "text"), "doc_id", sample_docs)
    text = F.col("text")
    for pattern in (ASSIGN, ACCESS, HEX):
        text = F.regexp_replace(text, pattern, " ")
    words = F.regexp_extract_all(text, F.lit("[A-Za-z0-9_/-]{8,}"), F.lit(0))
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    # 15 hexadecimal digits have 11 or 12 in base 36, of which the last ten are evenly spread.
    short = [F.substring(F.lpad(F.conv(F.substring(digest, 15 * i + 1, 15), 16, 36), 12, "0"), 3, 10) for i in range(8)]
    # Line breaks and padding aren't random; with them, a line of equals signs would look like a secret.
    coded = F.regexp_replace(F.base64(F.unhex(digest)), r"[\r\n=]", "")
    random = F.array(coded, F.upper(digest), F.lower(F.concat(*short)))
    return some.select(F.explode(words).alias("token"), F.lit(False).alias("is_random")) \
        .union(some.select(F.explode(random), F.lit(True)))


def train_randomness(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, then the least mean ratio of each of ``KEYS``.

    ``samples`` has ``token`` and ``is_random``.  Positive values are pairs
    likelier in random strings.  Spark counts the pairs; the result has one
    number per pair of the alphabet and kind of key, whatever the size of the
    samples.  A fifth of the tokens isn't counted but sets the least ratios.
    """
    samples = Scratch(samples.sparkSession, "randomness").save(samples, "samples")
    held_out = F.pmod(F.xxhash64("token"), F.lit(5)) == 0
    size = len(ALPHABET) + 1
    rows = samples.where((F.length("token") > 1) & ~held_out) \
        .select("is_random", F.explode(_pairs(F.col("token"))).alias("pair")) \
        .groupBy("is_random", "pair").count().collect()
    counts = {True: [0.0] * (size * size), False: [0.0] * (size * size)}
    for label, pair, n in rows:
        counts[label][pair] += n
    logs = {}
    for label, own in counts.items():
        # Pairs that are rarely seen are judged by how common their second character is.
        second = [sum(own[i::size]) + 0.5 for i in range(size)]
        first = [sum(own[i * size:(i + 1) * size]) for i in range(size)]
        logs[label] = [math.log((n + SMOOTHING * second[i % size] / sum(second)) / (first[i // size] + SMOOTHING))
                       for i, n in enumerate(own)]
    ratios = [a - b for a, b in zip(logs[True], logs[False], strict=True)]
    # The shortest tokens that count vary most, so random ones are judged in pieces of that length.
    pieces = F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: F.substring(
        F.col("token"), i * LEAST_TOKEN + 1, F.lit(LEAST_TOKEN)))
    judged = samples.where(held_out).select("is_random", F.explode(
        F.when(F.col("is_random"), pieces).otherwise(F.array("token"))).alias("piece")) \
        .where(F.length("piece") > 1).withColumn("ratio", _mean_ratio(F.col("piece"), ratios))

    def quantile(key: str, is_random: bool, share: float) -> Column:
        alike = (F.col("is_random") == is_random) & F.col("piece").rlike(key)
        return F.percentile_approx(F.when(alike, F.col("ratio")), share, 100_000)

    least = judged.agg(*(F.greatest(quantile(key, True, MISSED), quantile(key, False, 1 - MISTAKEN))
                         for key in KEYS)).first()
    return ratios + [math.inf if x is None else x for x in least]


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 3.2,
                 out: str = "spans") -> DataFrame:
    """Add the secrets of each text to ``docs``, as column ``out``.

    It is an array of structs ``(start, kind_at, kind, end)`` sorted by
    start and kind; positions count characters from 0, ``end`` is exclusive.
    Kinds are ``assign``, ``access``, ``hex`` and, for tokens that only the
    character models find, ``random``: those of 20 or more characters with a
    mean log-likelihood ratio of ``least_ratio`` per pair, or of what ``ratios``
    has for their kind of key if that is less, that overlap no other secret.  Null and empty texts have an empty array.
    """
    size = (len(ALPHABET) + 1) ** 2

    def looks_random(token: Column) -> Column:
        least = F.lit(least_ratio)
        for key, own in zip(KEYS, ratios[size:]):
            least = F.when(token.rlike(key), min(own, least_ratio)).otherwise(least)
        return _mean_ratio(token, ratios[:size]) >= least

    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(
        _spans(text, ASSIGN, "assign", lambda value: F.length(value) >= LEAST_VALUE, group=2),
        _spans(text, ACCESS, "access", lambda value: F.lit(True)),
        _spans(text, HEX, "hex", lambda value: F.lit(True)))
    random = _spans(text, TOKEN, "random", looks_random)
    return docs.withColumn(out, bound(F.array_sort(F.concat(known, random)), _without_overlap))


def _without_overlap(spans: Column) -> Column:
    """Sorted spans without the random tokens that overlap a known secret."""
    far = 2 ** 31 - 1
    ends = running(F.transform(spans, lambda s: F.when(s["kind"] == "random", 0).otherwise(s["end"])), F.greatest, F.lit(0))
    starts = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(s["kind"] == "random", far)
                                                     .otherwise(s["start"]))), F.least, F.lit(far)))
    # A known secret overlaps if it begins no later and ends after the start, or begins later and before the end.
    alone = F.filter(F.arrays_zip(spans.alias("span"), ends.alias("before"), starts.alias("after")), lambda s: (
        s["span"]["kind"] != "random") | ((s["before"] <= s["span"]["start"]) & (s["after"] >= s["span"]["end"])))
    return F.transform(alone, lambda s: s["span"])


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    def blotted(sorted_spans: Column) -> Column:
        ends = running(F.transform(sorted_spans, lambda s: s["end"]), F.greatest, F.lit(0))
        pieces = F.zip_with(sorted_spans, F.slice(F.concat(F.array(F.lit(0)), ends), 1, F.size(sorted_spans)),
                            lambda s, at: F.when(s["start"] < at, "").otherwise(
                                F.concat(F.substring(text, at + 1, s["start"] - at), F.lit(mark))))
        return F.concat(F.array_join(pieces, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(bound(spans, blotted))
