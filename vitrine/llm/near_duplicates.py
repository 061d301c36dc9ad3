"""Near-duplicate documents by weighted MinHash signatures.

A text is the multiset of its runs of five words.  Each distinct run owns independent
Poisson processes, one for every weight interval [0, 1), [1, 2), [2, 4), [4, 8), ...
A run that occurs w times uses the points whose weight coordinate lies below w.  Every
point falls to one of the signature's components, which keep their earliest point.  Two
texts then agree in a component with probability sum(min w) / sum(max w), the weighted
Jaccard similarity.  Points are drawn only up to the time by which all components are
filled, so a signature costs little more than one draw per run.

Signatures are cut into bands.  Texts that share a band are compared exactly, but not all
with all: first one leader of each bucket is compared with its other members, and buckets
whose members all ended in one class are finished.  In the rest a few documents lead, and
then all do, until every pair that shares a bucket is compared, already connected, or ruled
out by its signatures or by the least number of runs in which its texts must differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components, free_shuffles
from vitrine.llm.text import Words, mix, shingles, slices, text_bytes, words
from vitrine.session import shared_dir

SHINGLE = 5
#: A power of two.
COMPONENTS = 512
BAND_ROWS = 8
BANDS = 50
#: Bits kept of every component.  Column ``marks_b_i`` holds bit b of components 64 i to 64 i + 63.
BITS = 4
WORDS = COMPONENTS // 64
MARKS = [f"marks_{bit}_{i}" for bit in range(BITS) for i in range(WORDS)]
#: Columns of 64 bits that say of each bucket of runs whether a text has an odd number of them.
ODD = [f"odd_{i}" for i in range(32)]
#: Most ids (8 bytes each) that are broadcast.
SENT_IDS = 1_000_000
#: Texts of one side of a comparison tile, about.
TILE_TEXTS = 1000
#: Standard deviations by which signatures may understate a similarity.  They then miss a link
#: more rarely than the bands do.
MARGIN = 5
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


def signatures(runs: np.ndarray, doc: np.ndarray, weight: np.ndarray, docs: int,
               slack: float = 4.0) -> np.ndarray:
    """Signature (docs x COMPONENTS) of weighted sets given as distinct runs with their
    document and weight; infinite where a document has no runs."""
    out = np.full(docs * COMPONENTS, np.inf)
    total = np.bincount(doc, weight, docs)
    limit = (np.log(COMPONENTS) + slack) / np.maximum(total, 1e-300)
    level = 0
    left = np.arange(len(runs))
    while len(left):
        low, high = (0, 1) if not level else (2 ** (level - 1), 2 ** level)
        left = left[weight[left] > low]
        seed = mix(runs[left] ^ mix(np.full(1, level, np.uint64)))
        at, when, drawn, block = left, np.zeros(len(left)), 0, 1
        while len(at):
            step = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _A
            bits = mix(seed[:, None] + step)
            times = when[:, None] + np.cumsum(-np.log(_uniform(bits)), 1) / (COMPONENTS * (high - low))
            soon = times <= limit[doc[at]][:, None]
            point, time, row = bits[soon], times[soon], np.repeat(at, soon.sum(1))
            if level > 1:
                inside = low + (high - low) * _uniform(mix(point ^ _B)) < weight[row]
                point, time, row = point[inside], time[inside], row[inside]
            point &= np.uint64(COMPONENTS - 1)
            np.minimum.at(out, doc[row] * COMPONENTS + point.view(np.int64), time)
            more = soon[:, -1]
            at, seed, when = at[more], seed[more], times[more, -1]
            drawn, block = drawn + block, min(2 * block, 64)
        level += 1
    out = out.reshape(docs, COMPONENTS)
    short = np.isinf(out).any(1) & (total > 0)
    if short.any():
        again = short[doc]
        names = np.cumsum(short) - 1
        out[short] = signatures(runs[again], names[doc[again]], weight[again], int(short.sum()), slack * 3)
    return out


def _weighted_runs(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, run) pairs: 52 bits of the run's hash, document and number of times.
    Slices hold at most 4,096 documents, so both fit one sorted integer."""
    runs, doc = shingles(found, SHINGLE)
    keys = np.sort(doc.astype(np.uint64) << np.uint64(52) | runs >> np.uint64(12))
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    first = keys[new]
    return first & np.uint64((1 << 52) - 1), (first >> np.uint64(52)).astype(np.int64), np.diff(np.r_[new, len(keys)])


def _odd_buckets(runs: np.ndarray, doc: np.ndarray, count: np.ndarray, docs: int) -> np.ndarray:
    """Bits (docs x len(ODD) words) of the buckets that hold an odd number of a document's runs.

    Each repeat of a run has a bucket of its own.  What two texts share cancels out, so every
    bit in which they differ stands for at least one run that only one of them has."""
    each = np.repeat(np.arange(len(runs)), count)
    repeat = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
    bucket = mix(runs[each] + repeat.astype(np.uint64) * _B) % np.uint64(64 * len(ODD))
    out = np.zeros(docs * len(ODD), np.uint64)
    np.bitwise_xor.at(out, doc[each] * len(ODD) + (bucket >> np.uint64(6)).view(np.int64),
                      np.uint64(1) << (bucket & np.uint64(63)))
    return out.view(np.int64).reshape(docs, len(ODD))


def _sum_by_doc(values: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]
    ends = np.searchsorted(doc, np.arange(docs + 1))
    return (total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: two hashes of its word sequence, its band hashes, a few bits of every
    signature component, the number of its runs and their odd buckets."""
    for batch in batches:
        for first, last, data, offsets in slices(batch.column("text")):
            found, docs = words(data, offsets, lower=True), last - first
            runs, doc, count = _weighted_runs(found)
            bits = signatures(runs, doc, count, docs).view(np.uint64)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) + np.uint64(1), (docs, BANDS))
            for k in range(BAND_ROWS):
                bands = mix(bands * _A + bits[:, k * BANDS:(k + 1) * BANDS])
            drawn = mix(bits)
            marks = np.hstack([np.packbits((drawn >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                               for bit in range(BITS)])
            filled = np.bincount(doc, minlength=docs) > 0
            ends = np.r_[0, np.cumsum(filled * BANDS)].astype(np.int32)
            place = np.arange(len(found.doc), dtype=np.uint64)
            place -= place[np.searchsorted(found.doc, found.doc)] if len(place) else place
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(first, docs),
                pa.array(_sum_by_doc(mix(found.hashes + place * _A), found.doc, docs)),
                pa.array(_sum_by_doc(mix((found.hashes ^ _B) + place * _B), found.doc, docs)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].view(np.int64).ravel())),
                *map(pa.array, marks.T),
                pa.array(np.bincount(doc, count, docs).astype(np.int64)),
                *map(pa.array, _odd_buckets(runs, doc, count, docs).T),
            ], ["id", "high", "low", "bands", *MARKS, "runs", *ODD])


def overlaps(one: pa.Array, two: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the runs of five words of texts in the same place; 0 if
    either has none."""
    sides = []
    for part in (one, two):
        runs, doc, count = _weighted_runs(words(*text_bytes(part), lower=True))
        sides.append((mix(runs + doc.astype(np.uint64) * _B), doc, count))
    (keys, doc, count), (others, other_doc, other_count) = sides
    _, i, j = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
    rows = len(one)
    shared = np.bincount(doc[i], np.minimum(count[i], other_count[j]), rows)
    either = np.bincount(doc, count, rows) + np.bincount(other_doc, other_count, rows) - shared
    return shared / np.maximum(either, 1)


def _compared(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b), which must be checkpointed, whose texts really overlap enough.

    Pairs are dealt to tiles by the hashes of both ids, and a text is sent once to every
    tile where it has a partner, not once for every partner.  Texts without a partner are
    left out before any text is shuffled, as long as the ids of the others are few enough
    to be sent everywhere."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    paired = ids.count()
    if paired <= SENT_IDS:
        texts = texts.join(F.broadcast(ids), "id", "left_semi")
    side = lambda name: F.pmod(F.xxhash64(name), F.lit(paired // TILE_TEXTS + 1)).alias(f"tile_{name}")
    pairs = pairs.select("a", "b", side("a"), side("b"))
    sent = (pairs.select(F.col("tile_a").alias("to_a"), F.col("tile_b").alias("to_b"), F.explode(F.array("a", "b")).alias("id"))
            .distinct().join(texts, "id"))

    def linked(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        place = pa.table({"id": texts["id"], "row": np.arange(len(texts))})
        found = (pairs.join(place.rename_columns(["a", "one"]), "a", join_type="inner")
                 .join(place.rename_columns(["b", "two"]), "b", join_type="inner").sort_by([("a", "ascending"), ("b", "ascending")]))
        column, kept = texts["text"].cast(pa.large_string()).combine_chunks(), []
        for a in range(0, len(found), 64):
            part = found.slice(a, 64)
            alike = overlaps(column.take(part["one"]), column.take(part["two"])) >= similarity
            kept.append(part.filter(pa.array(alike)).select(["a", "b"]))
        return pa.concat_tables(kept or [found.select(["a", "b"])])

    return (pairs.groupBy("tile_a", "tile_b").cogroup(sent.groupBy("to_a", "to_b"))
            .applyInArrow(linked, "a long, b long").distinct())


def _alike(similarity: float, bits: int) -> Column:
    """Whether signatures allow the similarity.  Two texts of similarity s differ in a
    component with probability 1 - s, and then in its first ``bits`` bits unless all agree by chance."""
    rate = (1 - similarity) * (1 - 0.5 ** bits)
    most = COMPONENTS * rate + MARGIN * (COMPONENTS * rate * (1 - rate)) ** 0.5
    differs = lambda name: F.col(name).bitwiseXOR(F.col(f"lead_{name}"))
    return sum(F.bit_count(reduce(Column.bitwiseOR, (differs(f"marks_{bit}_{i}") for bit in range(bits))))
               for i in range(WORDS)) <= most


def _may_overlap(similarity: float) -> Column:
    """Whether the runs of two texts can overlap enough, given the fewest that only one of them has."""
    apart = sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"lead_{name}"))) for name in ODD)
    both = F.col("runs") + F.col("lead_runs")
    return (both - apart) / (both + apart) >= similarity


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` as ``components`` returns them, after more links (a, b).

    Only the classes that the links connect are settled again, not the members that each has."""
    root = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    over = components(links.join(root("a"), "a", "left").join(root("b"), "b", "left")
                      .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    return (roots.join(over.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
            .select("node", F.coalesce("top", "root").alias("root")).unionByName(over).checkpoint())


def _short(band: Column) -> Column:
    """31 bits of a band hash, enough to tell the bands of one pair apart."""
    return band.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents connected to it
    by near-duplicate links.

    Letter case (A-Z) and white space are ignored.  Texts with the same words are copies
    whatever their length, empty and missing texts among themselves too; a text of fewer
    than five words is one run.  A document without an id has no class and is no one's
    partner.  Rows that share an id are one document with several texts.  An empty table
    gives an empty result.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = texts.filter("id is not null").mapInArrow(
        _sketches, "id long, high long, low long, bands array<long>, " + ", ".join(f"{m} long" for m in [*MARKS, "runs", *ODD])).checkpoint()
    groups = sketches.groupBy("high", "low").agg(F.min("id").alias("node"))
    copies = sketches.select("id", "high", "low").join(groups, ["high", "low"]).select("id", "node")
    buckets = (sketches.join(groups.withColumnRenamed("node", "id"), ["high", "low", "id"], "left_semi")
               .select(F.col("id").alias("node"), F.explode("bands").alias("bucket"))
               # One shuffle serves both the search for shared buckets and the removal of the others.
               .repartition("bucket"))
    live = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")) \
        .filter("first < last").select("bucket")
    members = buckets.join(live, "bucket").distinct().checkpoint()
    edges, roots = copies.filter("id != node").select(F.col("id").alias("a"), F.col("node").alias("b")), None
    share = 0.0
    while share < 1:
        here = members.withColumn("class", F.col("node")) if roots is None else (
            members.join(roots.withColumnRenamed("root", "class"), "node", "left")
            .withColumn("class", F.coalesce("class", "node")))
        mixed = (here.groupBy("bucket").agg(F.min("class").alias("first"), F.max("class").alias("last"),
                                            F.min("node").alias("leader"), F.count("*").alias("size"))
                 .filter("first < last"))
        here = here.join(mixed.select("bucket", "leader", "size"), "bucket").checkpoint()
        free_shuffles(here.sparkSession)
        largest = here.agg(F.max("size")).first()[0]
        if not largest:
            break
        if roots is None:
            leads = F.col("node") == F.col("leader")
        else:
            share = 1 if share or largest < 32 else 8 / largest
            leads = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
        # The first round covers most documents but compares few pairs, so one bit is enough.
        bits = 1 if roots is None else BITS
        kept = MARKS[:bits * WORDS]
        # A pair that may lead each other is taken from one side, and later only in its first common band.
        if roots is not None:
            kept = [*kept, "runs", *ODD, "short"]
            once = ~leads | (F.col("node") < F.col("leader"))
            once &= F.get(F.array_intersect("short", "lead_short"), F.lit(0)) == _short(F.col("bucket"))
        marks = (sketches.withColumn("short", F.transform("bands", _short)).select(F.col("id").alias("node"), *kept)
                 .join(here.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]))
        lead = marks.select(F.col("node").alias("leader"), *(F.col(m).alias(f"lead_{m}") for m in kept))
        if roots is None:
            pairs = here.filter(~leads).select("node", "leader").distinct().join(marks, "node").join(lead, "leader")
        else:
            leaders = here.filter(leads).select("bucket", F.col("node").alias("leader"), F.col("class").alias("led"))
            pairs = (here.select("bucket", "node", "class").join(marks, "node")
                     .join(leaders.join(lead, "leader"), "bucket")
                     .filter((F.col("class") != F.col("led")) & _may_overlap(similarity)))
        pairs = pairs.filter(_alike(similarity, bits))
        pairs = ((pairs if roots is None else pairs.filter(once))
                 .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
                 .checkpoint())
        # No name may still hold the frame behind the checkpoint, or its shuffles stay on disk.
        free_shuffles(pairs.sparkSession)
        links = _compared(pairs, texts, similarity)
        roots = components(edges.unionByName(links)) if roots is None else _joined(roots, links)
        members = here.filter(~leads).select("bucket", "node")
    if roots is None:
        roots = components(edges)
    classes = documents.select("doc_id").distinct().join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return classes.select("doc_id", F.coalesce("root", F.col("doc_id")).alias("class_id"))


def without_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with one of each near-duplicate class left, that with the smallest id.

    Of rows that repeat an id one stays; rows without an id all stay."""
    kept = near_duplicate_classes(documents, similarity).filter("doc_id = class_id").select("doc_id")
    named = documents.filter("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(documents.filter("doc_id is null"))
