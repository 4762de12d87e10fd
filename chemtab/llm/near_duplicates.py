"""Near-duplicate documents by one-permutation MinHash.

A document's set is its distinct word shingles.  One hash per shingle deals
them into ``BINS`` bins; the smallest hash of a bin is the document's value
there, and an empty bin borrows the value of a full one, found along a probe
order of its own (optimal densification), so that short texts too agree in
each bin with a probability of their Jaccard similarity.  ``ROWS`` neighbouring
bins make one band, and documents equal in a band share a bucket.

A bucket never emits all its pairs.  In each round one of its
documents is the hub, and only the star of hub and members is proposed and
confirmed on the full sets.  That joins nearly all that belongs together.
Where a bucket still holds documents of several components, those outside the
largest one are compared with the rest of the bucket inside the tasks, block by
block, so that no link within a bucket is lost.

With 32 bands of 5 bins, two texts at a similarity of 0.8 share no bucket in 3
cases of a million, and fewer above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtab.operators.components import connected_components
from chemtab.scratch import Scratch
from chemtab.llm.text_arrays import mix, word_blocks

ROWS, BANDS = 5, 32
BINS = ROWS * BANDS
# Rounds of stars, each with other hubs.
STARS = 1
# Documents on either side of a block when the rest of a bucket is compared.
BLOCK_DOCS = 1000

_U64 = np.uint64
_SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _probe_orders() -> np.ndarray:
    """For each bin, an order of its own over all bins."""
    bins = np.arange(BINS, dtype=_U64)
    return np.argsort(mix(bins[:, None] * _U64(BINS) + bins + _U64(1)), axis=1)


_PROBES = _probe_orders()
_PLACES = mix(np.arange(1, BINS + 1, dtype=_U64)) | _U64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    Letters A-Z count as a-z.  A text with fewer words has its whole word
    sequence as the one shingle; a text without words has none.
    """
    for _, _, words in word_blocks(texts, fold_case=True):
        hashes, first = words.hashes(), words.first
        whole = max(len(hashes) - size + 1, 0)
        grams = np.zeros(whole, _U64)
        for i in range(size):
            grams = mix(grams + hashes[i:i + whole])
        for begin, end in zip(first[:-1], first[1:], strict=True):
            if end - begin >= size:
                yield np.unique(grams[begin:end - size + 1])
            elif end > begin:
                few = np.full(1, end - begin, _U64)
                for h in hashes[begin:end]:
                    few = mix(few + h)
                yield few
            else:
                yield np.zeros(0, _U64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band for a sorted, non-empty set of shingle hashes."""
    bins = ((shingles >> _U64(32)) * _U64(BINS)) >> _U64(32)
    lead = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    full = np.zeros(BINS, bool)
    full[bins[lead]] = True
    values = np.zeros(BINS, _U64)
    values[bins[lead]] = shingles[lead]
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _PROBES[empty]
        values[empty] = values[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return mix((mix(values) * _PLACES).reshape(BANDS, ROWS).sum(axis=1))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row per document: set size, a 128-bit fingerprint of the set, bucket per band."""
    def sign(batches):
        for batch in batches:
            sizes, prints, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(shingles))
                prints.append((shingles.sum(), mix(shingles ^ _U64(BINS)).sum()))
                bands.append(band_keys(shingles) if len(shingles) else np.zeros(0, _U64))
            a, b = np.array(prints, _U64).reshape(-1, 2).T.copy().view(np.int64)
            lengths = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            flat = np.concatenate([*bands, np.zeros(0, _U64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b),
                 pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, _SIGNATURES)


def _confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` % Jaccard similarity."""
    def compare(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            both = zip(shingle_sets(batch.column("text_a"), shingle_words),
                       shingle_sets(batch.column("text_b"), shingle_words), strict=True)
            for i, (x, y) in enumerate(both):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared) and shared > 0
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b") \
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a") \
        .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with their present components, in buckets that hold more than one."""
    now = members.drop("component").join(labels, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    several = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("bucket")
    return now.join(several, "bucket", "left_semi").select("bucket", "node", "n_shingles", "component")


def _rest_of_buckets(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int,
                     scratch: Scratch) -> DataFrame:
    """Links between documents of one bucket that are in different components.

    Documents outside a bucket's largest component seek among all its members.
    Both sides are dealt into blocks; a block returns one link at most for each
    seeking document and component it finds.
    """
    parts = members.groupBy("bucket", "component").count()
    main = scratch.save(parts.groupBy("bucket").agg(
        F.max_by("component", "count").alias("main"),
        F.ceil(F.sum("count") / BLOCK_DOCS).cast("int").alias("of_members"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK_DOCS).cast("int").alias("of_seekers")), "main")
    dealt = members.join(main, "bucket").withColumn("spot", F.xxhash64("node"))

    def side(rows: DataFrame, own: str, other: str, seeks: bool) -> DataFrame:
        return rows.withColumn(own, F.pmod("spot", f"of_{own}").cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"of_{other}") - 1))) \
            .select("bucket", "members", "seekers", "node", "component", F.lit(seeks).alias("seeks"))

    def compare(rows: pa.Table) -> pa.Table:
        node, component = (rows.column(c).to_numpy() for c in ("node", "component"))
        seeks = rows.column("seeks").to_numpy()
        sets = list(shingle_sets(rows.column("text").combine_chunks(), shingle_words))
        sizes = np.array([len(s) for s in sets])
        member = np.flatnonzero(~seeks)
        found = []
        if len(member):
            values = np.concatenate([sets[i] for i in member])
            order = np.argsort(values)
            values, owner = values[order], np.repeat(np.arange(len(member)), sizes[member])[order]
            for i in np.flatnonzero(seeks):
                low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
                many = high - low
                at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
                shared = np.bincount(owner[at], minlength=len(member))
                alike = (100 * shared >= percent * (sizes[i] + sizes[member] - shared)) \
                    & (component[member] != component[i])
                hits = member[alike]
                found += [(node[i], node[j]) for j in hits[np.unique(component[hits], return_index=True)[1]]]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    both = side(dealt, "members", "seekers", False).union(
        side(dealt.where("component <> main"), "seekers", "members", True))
    return both.join(texts.withColumnRenamed("doc_id", "node"), "node") \
        .groupBy("bucket", "members", "seekers").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    scratch: Scratch | None = None) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` % or more.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest ``doc_id`` it reaches over links, its
    own included) and ``kept`` (it is that document).  A null text, or one
    without words, has an empty set and is linked with nothing.
    """
    scratch = scratch or Scratch(docs.sparkSession, "near_duplicates")
    signed = scratch.save(signatures(docs, shingle_words), "signatures")
    # Equal sets are one node from here on, named by their smallest document.
    equal = scratch.save(signed.where("n_shingles > 0").groupBy("set_a", "set_b")
                         .agg(F.min("doc_id").alias("node")), "equal")
    nodes = signed.join(equal.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    members = nodes.select(F.col("doc_id").alias("node"), "n_shingles",
                           F.explode("bands").alias("bucket"))
    shared = scratch.save(members.groupBy("bucket").agg(F.min("node").alias("low"),
                                                        F.max("node").alias("high"))
                          .where("low < high").select("bucket"), "shared")
    still_open = scratch.save(members.join(shared, "bucket", "left_semi")
                              .withColumn("component", F.col("node")), "open-0")
    scratch.drop("shared")
    texts = scratch.save(docs.select(F.col("doc_id").cast("long"), "text").join(
        still_open.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    links, labels = None, None
    for turn in range(STARS):
        first = F.xxhash64("node", "bucket", F.lit(turn))
        hubs = scratch.save(still_open.groupBy("bucket").agg(
            F.min(F.struct(first, "node", "component", "n_shingles")).alias("hub")), f"hubs-{turn}")
        low, high = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
        pairs = still_open.join(hubs, "bucket").where(
            (F.col("component") != F.col("hub.component")) & (low * 100 >= high * percent)) \
            .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")) \
            .distinct()
        found = scratch.save(_confirm(pairs, texts, shingle_words, percent), f"links-{turn}")
        links = found if links is None else links.union(found)
        labels = scratch.save(connected_components(links, scratch, f"stars-{turn}"), f"labels-{turn}")
        still_open = scratch.save(_apart(still_open, labels), f"open-{turn + 1}")
        scratch.drop(f"open-{turn}", f"hubs-{turn}")
    if not still_open.isEmpty():
        found = scratch.save(_rest_of_buckets(still_open, texts, shingle_words, percent, scratch), "links-rest")
        labels = scratch.save(connected_components(links.union(found), scratch, "stars-rest"), "labels-rest")
    scratch.drop("texts")
    classes = equal.join(labels, "node", "left").withColumn("node", F.coalesce("component", "node"))
    classes = scratch.save(classes.select("set_a", "set_b", F.col("node").alias("component_id")),
                           "classes")
    component = F.coalesce("component_id", "doc_id")
    has_set = F.col("n_shingles") > 0
    return signed.drop("bands").join(
        classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(has_set, component).otherwise(F.col("doc_id"))
        .alias("component_id")).withColumn("kept", F.col("component_id") == F.col("doc_id"))
