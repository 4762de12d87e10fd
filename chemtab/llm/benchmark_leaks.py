"""Documents that hold benchmark questions, also with other numbers or names.

Texts are turned into templates: numbers, names and units become typed
placeholders, all other words lose their case and outer punctuation.  Windows
of template words are matched by hash between documents and benchmark.  Where
enough windows of an item match along one alignment, the values in the
placeholders decide: a question with changed parameters replaces each value by
one other value wherever it stands, text that is alike by chance does not.

Windows of the plain words are matched as well.  They find copies whose
template has changed, such as those in capitals, where each word looks like a
name, and items that are mostly numbers or names.  An item too short for a
window is one window of its own length, and has to match word for word.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.scratch import Scratch
from chemtab.llm.text_arrays import Words, mix, rolling, word_blocks

# Words in a window.
WINDOW = 8
# Share of an item's windows that have to match along one alignment.
LEAST_SHARE = 0.5
# Bits of the table that tells early which windows can't be in the benchmark.
FILTER_BITS = 25

# Units of measurement and money that become placeholders.
UNITS = ("mm cm m km g kg mg t l ml cl s min h ms hz khz mhz w kw v a j kj cal kcal pa bar k % € $ £ "
         "mile miles inch inches foot feet yard yards pound pounds ounce ounces litre litres liter liters "
         "meter meters metre metres second seconds minute minutes hour hours day days week weeks "
         "month months year years dollar dollars euro euros cent cents percent degrees").split()

_U64 = np.uint64
_NUMBER, _NAME, _UNIT = (_U64(i) for i in (1, 2, 3))
_OUTER = np.zeros(256, bool)
_OUTER[list(b".,;:!?()[]{}\"'*_")] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?:")] = True
# ``size`` is the number of plain words in the window, or 0 for template words.
_WINDOWS = "id long, window long, size int, place int, windows int, values array<long>"


def _unit_hashes() -> np.ndarray:
    _, _, words = next(word_blocks(pa.array([" ".join(UNITS)]), fold_case=True))
    return np.sort(words.hashes())


def _bare(words: Words) -> Words:
    """The words without their outer punctuation."""
    data, begin, end = words.data, words.begin.copy(), words.end.copy()
    inner = np.concatenate([[-1], np.flatnonzero(~_OUTER[data]), [len(data)]])
    at = np.flatnonzero(_OUTER[data[begin]])
    begin[at] = np.minimum(inner[np.searchsorted(inner, begin[at])], end[at] - 1)
    at = np.flatnonzero(_OUTER[data[end - 1]])
    end[at] = np.maximum(inner[np.searchsorted(inner, end[at]) - 1], begin[at]) + 1
    return Words(data, begin, end, words.first, words.fold_case)


def _plain(texts: pa.Array, words: Words) -> np.ndarray:
    """A hash of each word of ``texts`` without its case and outer punctuation."""
    if words.data.max(initial=0) > 127:
        # Folding the case of a text keeps the number and order of its words.
        folded = [(t or b"").decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
                  for t in texts.cast(pa.large_binary()).to_pylist()]
        _, _, words = next(word_blocks(pa.array(folded, pa.large_binary()), True, sys.maxsize))
    return _bare(words).hashes()


def template(words: Words, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a block: its template word, and its hash in ``own`` if that is a placeholder, else 0."""
    data = words.data
    # A sentence begins at the start of a text or line, and after a closing mark.
    fresh = np.zeros(len(words.begin), bool)
    fresh[words.first[:-1][words.first[:-1] < len(fresh)]] = True
    fresh[1:] |= _ENDS[data[words.end[:-1] - 1]] | (data[words.begin[1:] - 1] == 10)
    bare = _bare(words)
    lead, second = data[bare.begin], data[np.minimum(bare.begin + 1, bare.end - 1)]
    digit = (lead >= 48) & (lead <= 57) | ((lead == 45) | (lead == 43)) & (second >= 48) & (second <= 57)
    # In UTF-8, the accented capitals of Latin-1 are 0xC3 and 0x80 to 0x9E.
    capital = (lead >= 65) & (lead <= 90) | (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    units = _unit_hashes()
    after_number = np.append(False, digit[:-1]) if len(digit) else digit
    unit = after_number & (units[np.minimum(np.searchsorted(units, own), len(units) - 1)] == own)
    kind = np.where(digit, _NUMBER, np.where(unit, _UNIT, np.where(capital & ~fresh, _NAME, _U64(0))))
    return np.where(kind > 0, kind, own | _U64(4)), np.where(kind > 0, own, _U64(0))


def text_windows(texts: DataFrame, among: np.ndarray | None = None, short: Sequence[int] = ()) -> DataFrame:
    """Windows of ``texts(id, text)``: hash, size, place, the text's number of windows of that size, values.

    Windows of template words have size 0 and their placeholders' values; those
    of mostly placeholders say nothing and are left out.  Windows of plain words
    have the hashes of these words as values.  Without ``among``, a text of fewer
    than ``WINDOW`` words is one window of plain words.  ``among`` is a bit table;
    windows it doesn't have are left out too, and the first of each that is as
    long as one of the ``short`` sizes is added.
    """
    shared = texts.sparkSession.sparkContext.broadcast(among)

    def cut(batches):
        bits = shared.value
        for batch in batches:
            ids, column = batch.column("id").to_numpy(), batch.column("text")
            for row, after, words in word_blocks(column, fold_case=True):
                if not len(words.begin):
                    continue
                own = _plain(column.slice(row, after - row), words)
                shape, slots = template(words, own)
                owner = words.owner()
                length = np.diff(words.first)
                for size in (0, WINDOW, *(range(1, WINDOW) if bits is None else short)):
                    span, values = size or WINDOW, own if size else slots
                    if len(own) < span:
                        continue
                    # Adding the size keeps plain windows apart from template windows of the same words.
                    hashes = rolling(own if size else shape, span) + _U64(size)
                    good = owner[span - 1:] == owner[:len(hashes)]
                    if not size:
                        good &= 2 * np.convolve(slots > 0, np.ones(span, np.int64), "valid") <= span
                    if bits is None and span < WINDOW:
                        good &= length[owner[:len(hashes)]] == span
                    windows = np.bincount(owner[:len(hashes)][good], minlength=len(words.first) - 1)
                    if bits is not None:
                        spot = hashes >> _U64(64 - FILTER_BITS)
                        good &= (bits[spot >> _U64(6)] >> (spot & _U64(63)) & _U64(1)).astype(bool)
                    at = np.flatnonzero(good)
                    if span < WINDOW:
                        # A common word or phrase counts once in a text.
                        at = at[np.unique(hashes[at] ^ mix(owner[at].astype(_U64)), return_index=True)[1]]
                    each = values[at[:, None] + np.arange(span)].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row + owner[at]]), pa.array(hashes[at].view(np.int64)),
                         pa.array(np.full(len(at), size, np.int32)),
                         pa.array((at - words.first[owner[at]]).astype(np.int32)),
                         pa.array(windows[owner[at]].astype(np.int32)),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * span),
                                                  pa.array(each.ravel()))],
                        ["id", "window", "size", "place", "windows", "values"])
    return texts.mapInArrow(cut, _WINDOWS)


def _bit_table(windows: DataFrame) -> np.ndarray:
    """One bit per leading ``FILTER_BITS`` bits of a window's hash; its size is fixed."""
    spot = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    rows = windows.groupBy(F.shiftright(spot, 6).alias("word")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")) \
        .toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), _U64)
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(_U64)
    return table


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Which documents hold which benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per document and item
    found in it: ``doc_id``, ``item_id``, ``matched`` (the largest share of the
    item's template or plain windows along one alignment) and ``verbatim`` (no
    value was changed there; where only plain words match, all of them do).
    Items of fewer than ``WINDOW`` words are found where all their words stand
    in a row, so an item of one common word is in many documents.  Null and
    blank texts are in no row.  Repeated items each have their rows.
    """
    scratch = scratch or Scratch(docs.sparkSession, "benchmark_leaks")
    items = scratch.save(text_windows(benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("id"), "text")), "items")
    short = [r["size"] for r in items.where(F.col("size").between(1, WINDOW - 1)).select("size").distinct().collect()]
    found = text_windows(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), _bit_table(items), short)
    found = scratch.save(found.drop("windows", "size"), "candidates")
    both = found.withColumnsRenamed({"id": "doc_id", "place": "at", "values": "here"}) \
        .join(items.withColumnRenamed("id", "item_id"), "window") \
        .where((F.col("size") == 0) | (F.col("values") == F.col("here")))
    along = ["doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift")]
    matched = scratch.save(both.select(*along, "size", "place", "windows", F.when(
        F.col("size") == 0, F.arrays_zip("values", "here")).alias("slots")), "matched")
    along = ["doc_id", "item_id", "shift"]
    enough = matched.groupBy(*along, "size") \
        .agg((F.countDistinct("place") / F.max("windows")).alias("matched")) \
        .where(F.col("matched") >= LEAST_SHARE)
    # Each value of the item has to stand for one value of the document.
    slots = matched.select(*along, F.explode("slots").alias("slot")).where("slot.values <> 0") \
        .groupBy(*along, "slot.values").agg(F.min("slot.here").alias("low"), F.max("slot.here").alias("high"))
    judged = slots.groupBy(*along).agg(F.every(F.col("low") == F.col("high")).alias("consistent"),
                                       F.every((F.col("low") == F.col("high")) & (F.col("low") == F.col("values")))
                                       .alias("verbatim"))
    plain = F.col("size") > 0
    verbatim = F.when(plain, F.col("matched") == 1).otherwise(F.coalesce("verbatim", F.lit(True)))
    return enough.join(judged, along, "left").where(plain | F.coalesce("consistent", F.lit(True))) \
        .groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.bool_or(verbatim).alias("verbatim"))
