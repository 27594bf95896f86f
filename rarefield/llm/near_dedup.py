"""Near-duplicate detection with fast similarity sketches.

A document is the set of its distinct shingles, which are runs of five words
unless another length is asked for.  In every round each shingle falls into one
bin of the sketch with a random value; values of a later round are larger, and rounds go on until every bin is filled, so even a small
set fills the whole sketch and the share of equal bins estimates the
similarity.  Groups of bins form bands; sets that agree in a band are
candidates, and only a comparison of the full sets makes a link.

Candidates are never expanded into all pairs of a bucket.  First each member is
compared with two fixed members of its bucket, which joins most copies.  What
then still lies outside the main group of its buckets is compared with all that
shares a bucket with that group, block against block inside a task, and a block
returns no more links than it takes to join its groups.  No link between
different groups is missed, so the connected components are those of the full
link graph, up to the chance that a pair shares no band (5 in a million at a
similarity of 0.8).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rarefield.llm.text import LOWER, blocks, join_hashes, mix, span_hashes, word_spans
from rarefield.session import stable
from rarefield.sources.tables import table

BANDS = 40
ROWS = 6
BINS = BANDS * ROWS
# A pair is linked from 80 shared shingles in 100.
SIMILARITY = 80
#: Words of a shingle.  Shorter ones also link texts that only share much of their wording.
WORDS = 5
#: One bit of every bin, packed. Two sets of similarity 0.8 differ in 24 of the
#: 240 bits on average; more than 55 differences are 6.6 standard deviations away.
MOST_BITS = 55
#: Texts and shingles that one side of a block comparison holds on average at most.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the shingles of ``words`` words of every text of a block.

    A shorter text is a single shingle; a text without words has none.
    """
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    count = max(len(hashes) - words + 1, 0)
    runs = join_hashes(*(hashes[k : k + count] for k in range(words)))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= words:
            yield np.unique(runs[first : last - words + 1])
        elif last > first:
            yield mix(join_hashes(*hashes[first:last, None]))
        else:
            yield hashes[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The value of every bin for a set that is not empty."""
    bins = np.full(BINS, np.uint64(0xFFFFFFFFFFFFFFFF))
    step = max(1, int(1.2 * BINS * np.log(BINS) / len(shingles)))
    done = 0
    while done < BINS:
        rounds = np.arange(done, min(done + step, BINS), dtype=np.uint64)
        done += len(rounds)
        draw = mix(shingles[None, :] + mix(rounds + np.uint64(1))[:, None])
        place = (draw >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
        value = (rounds[:, None] << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(bins, place.ravel().astype(np.int64), value.ravel())
        if bins.max() != np.uint64(0xFFFFFFFFFFFFFFFF):
            return bins
    # Bins that no round has reached take the smallest value of a round of their own.
    for k in np.flatnonzero(bins == np.uint64(0xFFFFFFFFFFFFFFFF)):
        draw = mix(shingles + mix(np.uint64([BINS + k + 1])))
        bins[k] = (np.uint64(BINS + k) << np.uint64(32)) | (draw.min() >> np.uint64(32))
    return bins


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    empty = np.empty(0, np.int64)
    for batch in batches:
        sizes, digests, bands, bits = [], [], [], []
        for data, offsets in blocks(batch["text"]):
            for shingles in shingle_sets(data, offsets, words):
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                if not len(shingles):
                    bands.append(empty)
                    bits.append(empty)
                    continue
                bins = mix(sketch(shingles))
                keys = join_hashes(band, *bins.reshape(BANDS, ROWS).T)
                bands.append(keys.view(np.int64))
                packed = np.packbits((bins >> np.uint64(63)).astype(bool))
                bits.append(np.append(packed, np.zeros(2, np.uint8)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["row_key"],
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(bits, pa.list_(pa.int64())),
            ],
            ["doc_id", "row_key", "n_shingles", "digest", "bands", "bits"],
        )


_SIGNATURE = (
    "doc_id long, row_key string, n_shingles long, digest binary, "
    "bands array<long>, bits array<long>"
)


def row_key(doc_id: Column, text: Column) -> Column:
    """One key for rows with the same id and the same text."""
    return F.md5(F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("-")), text))


def _linked(left: str, right: str, words: int) -> Column:
    """Whether two texts share enough of their shingles, counted on the full sets."""

    @F.arrow_udf(BooleanType())
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        ours = [s for block in blocks(left) for s in shingle_sets(*block, words)]
        theirs = [s for block in blocks(right) for s in shingle_sets(*block, words)]
        found = []
        for a, b in zip(ours, theirs, strict=True):
            shared = len(a) + len(b) - len(np.union1d(a, b))
            found.append(100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    return linked(left, right)


def _differing_bits(a: str, b: str) -> Column:
    return sum(
        (F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(4)), start=F.lit(0)
    )


def _similar(a: str, b: str) -> Column:
    """Sketches and set sizes allow a link between the two."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (100 * small >= SIMILARITY * large) & (
        _differing_bits(f"{a}.bits", f"{b}.bits") <= MOST_BITS
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; ``links`` has long columns a and b.

    Every node joins its smallest neighbour, chains are shortened, and the
    graph shrinks to the joined nodes until no link is left.  The component is
    one of its nodes.
    """
    links = stable(links.where("a <> b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        parent = stable(parent.select("node", F.least("node", "up").alias("up")))
        for _ in range(2):
            above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
            parent = parent.join(above, "up").select("node", F.col("top").alias("up"))
        parent = stable(parent)
        if labels is None:
            labels = parent.withColumnRenamed("up", "component")
        else:
            moved = parent.select(F.col("node").alias("component"), "up")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("up", "component").alias("component")
            )
        labels = stable(labels)
        left = parent.select(F.col("node").alias("a"), F.col("up").alias("x"))
        right = parent.select(F.col("node").alias("b"), F.col("up").alias("y"))
        links = stable(
            links.join(left, "a")
            .join(right, "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _groups(nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(node, component) of every set that is linked with a different one."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = (
        members.groupBy("band")
        .agg(
            F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size")
        )
        .where("low < high")
    )
    members = stable(members.join(shared, "band"))
    body = F.struct("node", F.col("n_shingles").alias("n"), "bits")
    sketches = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sketches = stable(sketches.select("node", "row_key", body.alias("body")))
    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    texts = texts.join(sketches.select("node", "row_key"), "row_key").dropDuplicates(["node"])
    texts = stable(texts.select("node", "text"))

    def confirm(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
        right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
        both = pairs.join(left, "a").join(right, "b")
        return stable(both.where(_linked("left", "right", words)).select("a", "b"))

    def with_body(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.join(
            sketches.select(F.col("node").alias(name), F.col("body").alias(f"body_{name}")), name
        )

    fixed = members.select("node", F.explode(F.array("low", "high")).alias("b"))
    fixed = fixed.where("node <> b").select(
        F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")
    )
    fixed = with_body(with_body(fixed.distinct(), "a"), "b").where(_similar("body_a", "body_b"))
    links = confirm(fixed.select("a", "b"))

    groups = connected_components(links)
    # A bucket of up to three sets has had all its pairs compared by now.
    placed = members.where("size > 3").select("band", "node").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("band").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"),
        F.count("*").alias("components"),
    )
    near = placed.join(main.where("components > 1"), "band")
    near = stable(near.select("main", "node", "component").distinct())
    rest = stable(_links_outside(near, sketches.join(texts, "node"), words))
    return groups if rest.isEmpty() else connected_components(links.union(rest))


def _links_outside(near: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """Links (a, b) that join the components around each main component.

    ``near`` has the nodes around every main component, ``sets`` their sketches
    and texts.  The nodes outside the main component and all nodes are dealt
    into blocks, and every outside block meets every block.
    """
    near = near.join(sets.select("node", F.col("body.n").alias("n")), "node")
    outside = F.col("component") != F.col("main")

    def blocks_of(rows: Column) -> Column:
        texts = F.count_if(rows) / BLOCK_TEXTS
        shingles = F.sum(F.when(rows, F.col("n"))) / BLOCK_SHINGLES
        return F.ceil(F.greatest(texts, shingles)).cast("int")

    counts = near.groupBy("main").agg(
        blocks_of(outside).alias("outside_blocks"), blocks_of(F.lit(True)).alias("all_blocks")
    )
    near = near.drop("n").join(counts, "main")

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(f"{own}_blocks")).cast("int")
        return rows.select(
            "main",
            "node",
            "component",
            F.lit(asks).alias("asks"),
            mine.alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
        )

    asking = dealt(near.where(outside), "outside", "all", True)
    cells = asking.unionByName(dealt(near, "all", "outside", False)).join(sets, "node")
    cells = cells.select("*", "body.n", "body.bits").drop("body", "row_key")
    keys = ["main", "outside_block", "all_block"]
    links = cells.groupBy(*keys).applyInArrow(
        lambda cell: _joining_links(cell, words), "a long, b long"
    )
    return links.distinct()


def _joining_links(cell: pa.Table, words: int) -> pa.Table:
    """Compare the asking sets of a cell with the others, on the full sets.

    Sets that a link has joined are not compared again.
    """
    asks = cell["asks"].to_numpy()
    order = np.argsort(asks, kind="stable")
    cell, first = cell.take(order), int(np.count_nonzero(~asks))
    node, label = cell["node"].to_numpy(), cell["component"].to_numpy().copy()
    in_main = label == cell["main"][0].as_py()
    size = cell["n"].to_numpy()
    # Unsigned, as numpy counts the bits of a signed number's absolute value.
    bits = cell["bits"].combine_chunks().flatten().to_numpy().view(np.uint64)
    bits = bits.reshape(len(node), -1)
    sets = [s for block in blocks(cell["text"]) for s in shingle_sets(*block, words)]
    known, place = np.unique(np.concatenate(sets[:first]), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(size[: first - 1])))
    links = []
    for x in range(first, len(node)):
        small, large = np.minimum(size[:first], size[x]), np.maximum(size[:first], size[x])
        may = (label[:first] != label[x]) & (in_main[:first] | (node[:first] > node[x]))
        may &= 100 * small >= SIMILARITY * large
        may &= np.bitwise_count(bits[:first] ^ bits[x]).sum(axis=1) <= MOST_BITS
        if not may.any():
            continue
        shared = np.isin(known, sets[x], assume_unique=True)[place]
        shared = np.add.reduceat(shared, starts, dtype=np.int64)
        may &= 100 * shared >= SIMILARITY * (size[:first] + size[x] - shared)
        for y in np.flatnonzero(may):
            if label[y] != label[x]:
                links.append((node[x], node[y]))
                label[label == label[y]] = label[x]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_copies(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Groups of near-duplicates among documents with doc_id and text.

    ``words`` is the length of the shingles that two texts are compared by.
    Returns one row per document: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id among the documents reachable over links,
    itself included), row_key (see ``row_key``) and best_key, the row_key of
    the one document that stands for the group.  Documents without words are
    linked with nothing.  Missing ids come last; a group without any id has a
    null component_id.
    """
    docs = docs.select("doc_id", "text")
    rows = docs.withColumn("row_key", row_key(F.col("doc_id"), F.col("text")))
    rows = stable(rows.mapInArrow(lambda batches: _signatures(batches, words), _SIGNATURE))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    sets = rows.where("n_shingles > 0").groupBy("digest")
    nodes = stable(
        sets.agg(
            F.first(F.struct("row_key", "n_shingles", "bands", "bits")).alias("any"),
            least.alias("least"),
        ).select("digest", "least", "any.*", F.monotonically_increasing_id().alias("node"))
    )
    groups = _groups(nodes, docs, words)
    placed = nodes.select("digest", "least", "node").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    best = placed.groupBy("component").agg(F.min("least").alias("best"))
    placed = placed.join(best, "component").select("digest", "best")
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    best = F.coalesce("best", own)
    return (
        rows.select("doc_id", "row_key", "n_shingles", "digest")
        .join(placed, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            best["doc_id"].alias("component_id"),
            "row_key",
            best["row_key"].alias("best_key"),
        )
    )


def drop_near_copies(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The document with the smallest doc_id stays; of repeated rows of that
    document, exactly one.
    """
    kept = near_copies(docs, words).where("row_key = best_key").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.withColumn("row_key", row_key(F.col("row.doc_id"), F.col("row.text")))
    once = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0)))
    return rows.join(kept, "row_key").withColumn("_once", once).where("_once = 1").select("row.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, compared by two-word shingles.

    Returns doc_id, n_shingles, component_id and kept (the document stands for
    its group).
    """
    return near_copies(table(spark, tables_dir, "documents"), words=2).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
