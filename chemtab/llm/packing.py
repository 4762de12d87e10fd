"""Packing of tokenised documents into training sequences with little padding.

A document is cut into full windows and a remainder.  How many pieces there
are of each length is all that the plan needs, a table of fixed size at any
scale.  The plan fills one sequence after another by minimum bin slack: the
longest piece left goes in, and a subset sum over bit sets finds the lengths
that come closest to filling the rest.  The chosen lengths are used again as
often as their counts allow.  A piece then finds its place from its length and
its rank among the pieces of that length, so pieces never meet in one task.
"""

from __future__ import annotations

import base64
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.scratch import Scratch

# How byte-level BPE splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
# Runs of white space from this length on are handled apart; the characters are those that SPLIT counts as white space.
LONG_RUN = 100_000
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# monotonically_increasing_id has the partition above these bits, the row below.
_ROW_BITS = 33


# A worker process keeps the tokenizer it has built, by checksum of its rank file.
_BUILT: dict[int, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    key = zlib.crc32(ranks)
    if key not in _BUILT:
        pairs = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _BUILT[key] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges,
                                        special_tokens={END_OF_TEXT: len(merges)})
    return _BUILT[key]


def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text.

    Splitting backtracks over a run of white space, which has a limit.  A very
    long run is therefore taken out: all of it but its last character, which
    may belong to the word that follows, is one piece for the merges.
    """
    done, at = [], 0
    for run in LONG_BLANK.finditer(text) if len(text) >= LONG_RUN else ():
        end = run.end() - (run.end() < len(text))
        done += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                 encoding._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*done, encoding.encode_to_numpy(text[at:], allowed_special="all")])


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece: full windows from each document's start, then its remainder."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        encoding = _encoding(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(_ids(encoding, text.as_py() or ""), end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def _fill(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths, with their counts, that fill ``capacity`` best next to the longest one left."""
    lengths = np.flatnonzero(counts)[::-1].tolist()
    room = capacity - lengths[0]
    chosen = {lengths[0]: 1}
    # Bit i of a set: some pieces add up to i.  A set per length tells the way back.
    sums, steps, everything = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        left = min(int(counts[length]) - (length == lengths[0]), room // length)
        steps.append((length, sums, left))
        part = 1
        while left > 0:
            part = min(part, left)
            sums |= (sums << (part * length)) & everything
            left, part = left - part, part * 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    for length, before, left in reversed(steps):
        used = next(n for n in range(left + 1) if total >= n * length and before >> (total - n * length) & 1)
        if used:
            chosen[length] = chosen.get(length, 0) + used
            total -= used * length
    return chosen


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length up to ``capacity``.

    Returns rows ``(length, rank, rank_after, per_sequence, sequence, offset)``:
    from ``rank`` on, the pieces of a length go ``per_sequence`` at a time into
    the sequences from ``sequence`` on, side by side from ``offset``.
    """
    left, used, rows, sequence = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64), [], 0
    while left.any():
        chosen = _fill(left, capacity)
        times = min(int(left[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, int(used[length]), int(used[length]) + n * times, n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return rows


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 1,
                   scratch: Scratch | None = None) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are
    ignored.  ``ranks_path`` is a tiktoken rank file; a document is its tokens
    and then ``end_id``.  Returns one row per piece: ``doc_id``, ``start``
    (the document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence, without gaps).
    """
    scratch = scratch or Scratch(docs.sparkSession, "packing")
    spark = docs.sparkSession
    pieces = scratch.save(token_pieces(docs, ranks_path, capacity, end_id), "pieces")
    ordered = scratch.save(pieces.orderBy("length", "doc_id", "start").withColumn(
        "place", F.monotonically_increasing_id()), "ordered")
    scratch.drop("pieces")
    part = F.shiftright("place", _ROW_BITS)

    # One row per length and one per sorted partition come to the driver.
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in ordered.groupBy("length").count().collect():
        counts[length] = n
    rows_before, before = [], 0
    for index, n in sorted(ordered.groupBy(part).count().collect()):
        rows_before.append((index, before))
        before += n
    shorter = np.cumsum(counts) - counts
    ranges = spark.createDataFrame(packing_plan(counts, capacity) or [(0,) * 6],
                                   "length long, low long, high long, n long, sequence long, offset long") \
        .groupBy("length").agg(F.collect_list(F.struct("low", "high", "n", "sequence", "offset")).alias("ranges"))
    before_length = spark.createDataFrame([(i, int(n)) for i, n in enumerate(shorter)],
                                          "length long, shorter long")
    before_part = spark.createDataFrame(rows_before or [(0, 0)], "part long, rows_before long")
    rank = F.col("rows_before") + F.col("place") - F.shiftleft(part, _ROW_BITS) - F.col("shorter")
    placed = ordered.withColumn("part", part).join(F.broadcast(before_part), "part") \
        .join(F.broadcast(before_length.join(ranges, "length")), "length").withColumn("rank", rank) \
        .withColumn("range", F.get(F.filter("ranges", lambda r: (
            r["low"] <= F.col("rank")) & (F.col("rank") < r["high"])), 0)) \
        .withColumn("nth", F.col("rank") - F.col("range.low"))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("range.sequence") + F.floor(F.expr("nth div range.n"))).alias("sequence_id"),
        (F.col("range.offset") + F.expr("nth % range.n") * F.col("length")).alias("offset"))
