"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` consecutive words has a minimiser: the smallest
hash among the short word groups inside it.  Neighbouring windows mostly share
theirs, and such a run of windows travels as one packed string to the bucket
of its minimiser.  Equal windows have equal minimisers, so all occurrences of
a window meet in one bucket, where sorting counts them.  Equal packed strings
are merged with a count before they travel, so a passage copied into a large
share of all documents stays small, and what is found out about a packed
string returns to its places by a join on the string's digest.

A frequent line brings its many different surroundings to one bucket.  Buckets
that would be too large for a task aren't formed: their windows are counted
one by one, by a digest of their words, in an ordinary aggregation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.scratch import Scratch
from chemtab.llm.text_arrays import BREAKS, Words, mix, rolling, word_blocks

# Words in the groups among which a window's minimiser is chosen.
GROUP_WORDS = 5
# A run of windows with one minimiser is split at this length.
RUN_WINDOWS = 256

# Packed bytes that a bucket may have; what it will have is estimated on a sample of the documents.
BUCKET_BYTES = 64 << 20
SAMPLE_DOCS, SAMPLE_SHARE = 20_000, 0.001

_U64 = np.uint64


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span, out = 1, values
    while 2 * span <= size:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    rest = size - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def _runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, window after the last, and minimiser of each run in a block."""
    none = np.zeros(0, np.int64)
    if len(words.begin) < window:
        return none, none, none.view(_U64)
    group = min(GROUP_WORDS, window)
    least = _sliding_min(rolling(words.hashes(), group), window - group + 1)
    after = np.repeat(words.first[1:], np.diff(words.first))[:len(least)]
    at = np.flatnonzero(np.arange(len(least)) + window <= after)
    if not len(at):
        return none, none, none.view(_U64)
    value = least[at]
    opens = np.ones(len(at), bool)
    opens[1:] = (value[1:] != value[:-1]) | (at[1:] != at[:-1] + 1)
    lead = np.flatnonzero(opens)
    place = np.arange(len(at)) - np.repeat(lead, np.diff(np.append(lead, len(at))))
    lead = np.flatnonzero(place % RUN_WINDOWS == 0)
    last = np.append(lead[1:], len(at)) - 1
    return at[lead], at[last] + 1, value[lead]


def _packed(words: Words, begin: np.ndarray, end: np.ndarray, window: int) -> Iterator[bytes]:
    """The words of each run of windows, joined by single blanks."""
    blank = BREAKS[words.data]
    keep = np.ones(len(blank), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    place = np.concatenate([[0], np.cumsum(keep)])
    joined = np.where(blank, np.uint8(32), words.data)[keep].tobytes()
    for a, b in zip(place[words.begin[begin]].tolist(),
                    place[words.end[end + window - 2]].tolist(), strict=True):
        yield joined[a:b]


def _outside(runs: tuple[np.ndarray, np.ndarray, np.ndarray], crowded: np.ndarray) -> tuple:
    """The runs whose bucket isn't crowded."""
    keep = ~np.isin(runs[2], crowded)
    return tuple(x[keep] for x in runs)


def crowded_buckets(docs: DataFrame, window: int, bucket_bytes: int) -> np.ndarray:
    """Minimisers whose buckets would have more than ``bucket_bytes``; there are few, as each stands for so much text."""
    n_docs = max(docs.count(), 1)
    parts = max(int(min(1 / SAMPLE_SHARE, n_docs / SAMPLE_DOCS)), 1)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)

    def weigh(batches):
        for batch in batches:
            for _, _, words in word_blocks(batch.column("text")):
                begin, end, value = _runs(words, window)
                size = words.end[end + window - 2] - words.begin[begin]
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(size)], ["bucket", "bytes"])

    found = some.select("text").mapInArrow(weigh, "bucket long, bytes long").groupBy("bucket") \
        .agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > bucket_bytes / parts).collect()
    return np.array([r["bucket"] for r in found], np.int64).view(_U64)


def crowded_windows(docs: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """``(key, check, doc_id, word)``: every window of the crowded buckets, by a 128-bit hash of its words."""
    def place(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, _, words in word_blocks(batch.column("text")):
                begin, end, value = _runs(words, window)
                inside = np.isin(value, crowded)
                at = np.concatenate([np.arange(a, b) for a, b in zip(begin[inside], end[inside], strict=True)] or [begin[:0]])
                hashed = words.hashes()
                keys = [rolling(h, window)[at].view(np.int64) for h in (hashed, mix(hashed ^ _U64(window)))]
                owner = np.searchsorted(words.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, keys), pa.array(ids[row + owner]), pa.array((at - words.first[owner]).astype(np.int32))],
                    ["key", "check", "doc_id", "word"])
    return docs.select("doc_id", "text").mapInArrow(place, "key long, check long, doc_id long, word int")


def packed_runs(docs: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """``(bucket, packed, copies)``: runs of windows, merged within each batch of rows."""
    def pack(batches):
        for batch in batches:
            found: Counter = Counter()
            for _, _, words in word_blocks(batch.column("text")):
                begin, end, value = _outside(_runs(words, window), crowded)
                found.update(zip(value.view(np.int64).tolist(),
                                 _packed(words, begin, end, window), strict=True))
            rows = list(found)
            for i in range(0, len(rows), 20_000):
                part = rows[i:i + 20_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in part], pa.int64()),
                     pa.array([r[1] for r in part], pa.binary()),
                     pa.array([found[r] for r in part], pa.int64())],
                    ["bucket", "packed", "copies"])
    return docs.select("text").mapInArrow(pack, "bucket long, packed binary, copies long")


def digest(packed: bytes) -> tuple[int, int]:
    """A packed string's 128-bit BLAKE2b digest as two signed integers."""
    d = hashlib.blake2b(packed, digest_size=16).digest()
    return int.from_bytes(d[:8], "little", signed=True), int.from_bytes(d[8:], "little", signed=True)


def _repeated(copies: dict[bytes, int], window: int) -> Iterator[tuple[int, int, bytes]]:
    """Which windows of the packed strings occur twice or more, as bits per string."""
    strings = list(copies)
    counts = np.fromiter(copies.values(), np.int64, len(strings))
    for_row: list[np.ndarray] = []
    keys, spans = [], []
    for row, _, words in word_blocks(pa.array(strings, pa.large_binary()), block_bytes=1 << 22):
        hashed = rolling(words.hashes(), window)
        owner = words.owner()
        at = np.flatnonzero(owner[:len(hashed)] == owner[window - 1:])
        keys.append(hashed[at])
        for_row.append(owner[at] + row)
        base = words.begin[words.first[:-1]]
        spans.append(np.stack([words.begin[at] - base[owner[at]],
                               words.end[at + window - 1] - base[owner[at]]], axis=1))
    key, row, span = np.concatenate(keys), np.concatenate(for_row), np.concatenate(spans)
    order = np.argsort(key, kind="stable")
    opens = np.append(True, key[order][1:] != key[order][:-1])
    group = np.cumsum(opens) - 1
    total = np.bincount(group, weights=counts[row[order]])
    many = total[group] >= 2
    # Hashes bring equal windows together; their words decide.
    picked, of = order[many], group[many]
    texts = [strings[r][a:b] for r, (a, b) in zip(row[picked].tolist(), span[picked].tolist(),
                                                  strict=True)]
    exact = np.ones(len(texts), bool)
    mixed = {of[i] for i in range(1, len(texts)) if of[i] == of[i - 1] and texts[i] != texts[i - 1]}
    if mixed:
        seen: Counter = Counter()
        for t, r in zip(texts, row[picked], strict=True):
            seen[t] += int(counts[r])
        exact = np.array([seen[t] >= 2 for t in texts])
    flagged = np.zeros(len(key), bool)
    flagged[picked[exact]] = True
    edges = np.searchsorted(row, np.arange(len(strings) + 1))
    for i in np.unique(row[flagged]).tolist():
        bits = np.packbits(flagged[edges[i]:edges[i + 1]])
        yield *digest(strings[i]), bits.tobytes()


def repeated_windows(runs: DataFrame, window: int) -> DataFrame:
    """``(key, check, windows)``: packed strings by digest, with bits for repeated windows."""
    def count(batches):
        held: dict[int, Counter] = {}

        def counted(strings):
            found = list(_repeated(strings, window)) if strings else []
            a, b, bits = zip(*found, strict=True) if found else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bits, pa.binary())],
                ["key", "check", "windows"])

        for batch in batches:
            ready: dict[bytes, int] = {}
            for bucket, packed, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket not in held:  # rows come by bucket, so the one before is complete
                    for whole in held.values():
                        ready.update(whole)
                    held = {bucket: Counter()}
                held[bucket][packed] += copies
            yield counted(ready)
        for whole in held.values():
            yield counted(whole)
    return runs.repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(count, "key long, check long, windows binary")


def run_places(docs: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """``(key, check, doc_id, word)``: where each run of windows begins, by its digest."""
    def place(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, _, words in word_blocks(batch.column("text")):
                begin, end, _ = _outside(_runs(words, window), crowded)
                owner = np.searchsorted(words.first, begin, "right") - 1
                keys = np.array([digest(p) for p in _packed(words, begin, end, window)],
                                np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(ids[row + owner]),
                     pa.array((begin - words.first[owner]).astype(np.int32))],
                    ["key", "check", "doc_id", "word"])
    return docs.select("doc_id", "text").mapInArrow(
        place, "key long, check long, doc_id long, word int")


def remove_repeated_passages(docs: DataFrame, window: int = 50, scratch: Scratch | None = None,
                             bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    A window is repeated if its word sequence starts anywhere else too, in the
    same document or another; all are judged on the texts as they came in.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by single blanks.  A null text has
    no words; texts shorter than a window stay whole.  ``bucket_bytes`` bounds
    what one bucket holds in memory and doesn't change the result.
    """
    scratch = scratch or Scratch(docs.sparkSession, "repeated_passages")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    crowded = crowded_buckets(docs, window, bucket_bytes)
    repeats = scratch.save(repeated_windows(packed_runs(docs, window, crowded), window), "repeats")
    places = scratch.save(run_places(docs, window, crowded).join(repeats, ["key", "check"])
                          .select("doc_id", "word", "windows"), "places")
    scratch.drop("repeats")
    if len(crowded):
        single = scratch.save(crowded_windows(docs, window, crowded), "crowded")
        often = scratch.save(single.groupBy("key", "check").count().where("count > 1").drop("count"), "often")
        # Each such place is one window, so one bit says that it is repeated.
        places = places.union(single.join(often, ["key", "check"]).select(
            "doc_id", "word", F.lit(bytearray(b"\x80")).alias("windows")))
    per_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("word", "windows")).alias("hits"))

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            kept, n_words, n_removed = [], [], []
            for text, hits in zip(texts, batch.column("hits").to_pylist(), strict=True):
                words = (text or b"").split()
                n_words.append(len(words))
                if hits:
                    edge = np.zeros(len(words) + 1, np.int64)
                    for hit in hits:
                        at = hit["word"] + np.flatnonzero(
                            np.unpackbits(np.frombuffer(hit["windows"], np.uint8)))
                        edge[at] += 1
                        edge[at + window] -= 1
                    words = list(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return docs.join(per_doc, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")
