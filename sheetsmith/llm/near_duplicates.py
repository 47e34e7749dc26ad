"""Near-duplicate documents by a join of parity sketches.

A document is its set of word shingles.  Each shingle is XORed into one cell of a sketch, so two sketches
differ in at most as many cells as the sets differ in shingles.  Similar sets of similar size differ in few
shingles; with a few cells more than that, some cells must agree.  Documents therefore meet in buckets named
by a cell's place and content, and only those that meet often enough have their sets compared.  Pairs must first
agree in a second, finer sketch, which has at least as many one-bit cells as the set has shingles.

Equal sets are one node from the start.  The others are first compared with one node of each bucket alone, the
hub: the one with the most company overall, which in a group of near copies is the text that they were made from.
Then those apart from it are compared with a second hub.  What that links needs no further comparison.

Of the remaining pairs of a bucket, most cannot be similar: two sets have no more in common within the hub than the
lesser of what each has in common with it.  If that is too little, similar sets must share a shingle that the hub
lacks, and are found by it.  So copies of one text, each edited elsewhere, are never compared pair by pair.

The others meet in their rarest buckets.  Sets that agree in ``a`` cells at least still meet when each leaves its
``a - 1`` largest buckets, which are those of widely shared passages and of empty cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetsmith.llm.components import components
from sheetsmith.llm.tables import saved, saved_alone
from sheetsmith.llm.text_bytes import Texts, mixed, slices, windows

#: Similar sets agree in at least one cell for every eight in which they may differ, counted up to this number.
AGREEING = 63
#: That number for the sets of a bucket, which the lowest bits of the bucket's name hold.
LEAST = f"(bucket & {AGREEING})"
#: Empty cells that a sketch may have before its empty cells count as content, too.
EMPTY = 3
#: Bits of the smallest fine sketch.
FINE_BITS = 256
#: A set is close to its hub when it has at most a third as many shingles outside it as inside.
CLOSE_TO_HUB = "3 * size(outside) <= common"


def size_bands(similarity: int, largest: int) -> np.ndarray:
    """First set size of each band; similar sets lie in the same band or in neighbouring ones."""
    starts = [0, 1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // similarity + 1)
    return np.array([*starts, starts[-1] * 100 // similarity + 1, starts[-1] * 200 // similarity])


def shingle_sets(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order of hash, and where each text's start (one more at the end).

    A text with fewer words than a shingle has one, all its words; a text without words has none.
    """
    texts = texts.lowered()
    starts, ends, first = texts.words
    words = texts.hashes(starts, ends)
    shingles, at = windows(words, first, shingle_words)
    owner = np.searchsorted(first, at, "right") - 1
    n_words = np.diff(first)
    for length in range(1, shingle_words):
        short = np.flatnonzero(n_words == length)
        total = np.full(len(short), length, np.uint64)
        for k in range(length):
            total = mixed(total + words[first[short] + k])
        shingles, owner = np.concatenate([shingles, total]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_nodes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 62-bit name per set, the same for equal sets; 0 for an empty one."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mixed(shingles + np.uint64(11)), out=sums[1:])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes) >> np.uint64(2), 0).astype(np.int64)


def sketch_cells(shingles: np.ndarray, bounds: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket names of all sets: the set's position, the name, and whether the set is a guest there.

    A set is at home in its own size band and a guest in the next one, where larger sets are at home.  The
    lowest bits of a name tell in how many buckets of the band similar sets meet at least.  Sets so small that
    only equal ones are similar have no buckets.
    """
    sizes = np.diff(bounds)
    starts = size_bands(similarity, int(sizes.max(initial=1)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    places, names, guests = [], [], []
    for guest in (0, 1):
        band = np.searchsorted(starts, sizes, "right") - 1 + guest
        largest = starts[band + 1] - 1
        differing = (100 - similarity) * 2 * largest // (100 + similarity)
        agreeing = np.minimum(AGREEING, 1 + differing // 8)
        cells = np.where(differing > 0, differing + agreeing + EMPTY, 0)
        inside = cells[owner] > 0
        base = np.cumsum(cells) - cells
        cell = (base[owner] + ((mixed(shingles) >> np.uint64(32)) * cells[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64))[inside]
        content = np.zeros(int(cells.sum()), np.uint64)
        np.bitwise_xor.at(content, cell, shingles[inside])
        empty = np.bincount(cell, minlength=len(content)) == 0
        of = np.repeat(np.arange(len(sizes)), cells)
        many_empty = np.bincount(of, empty, minlength=len(sizes)) > EMPTY
        used = np.flatnonzero(~empty | many_empty[of])
        place = (used - base[of[used]] + band[of[used]] * (1 << 40)).astype(np.uint64)
        places.append(of[used])
        names.append((mixed(content[used] + mixed(place)) & ~np.uint64(AGREEING) | agreeing[of[used]].astype(np.uint64)).view(np.int64))
        guests.append(np.full(len(used), guest, np.int64))
    return np.concatenate(places), np.concatenate(names), np.concatenate(guests)


def fine_sketches(shingles: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Parity of the shingles at each place, 64 places to a number; places are a power of two, no fewer than shingles.

    The bits in which two sketches of one length differ are no more than the shingles in which the sets do.  The
    two halves of a sketch, XORed, are the sketch of half the length.
    """
    sizes = np.diff(bounds)
    places = 1 << np.ceil(np.log2(np.maximum(sizes, FINE_BITS))).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(places >> 6)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = (mixed(shingles + np.uint64(23)) >> np.uint64(20)).astype(np.int64) & (places[owner] - 1)
    bits = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(bits, offsets[owner] + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bits.view(np.int64)))


def _read_nodes(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                shingles, bounds = shingle_sets(texts, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.diff(bounds)), pa.array(set_nodes(shingles, bounds))],
                    ["doc_id", "n_shingles", "node"])

    return run


def _read_buckets(shingle_words: int, similarity: int):
    """Rows of (bucket, member), the member being its node with the guest flag as lowest bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                shingles, bounds = shingle_sets(texts, shingle_words)
                nodes = set_nodes(shingles, bounds)
                place, bucket, guest = sketch_cells(shingles, bounds, similarity)
                new = np.zeros(len(nodes), bool)
                for i, node in enumerate(nodes.tolist()):
                    if node not in seen:
                        seen.add(node)
                        new[i] = True
                keep = new[place]
                member = nodes[place[keep]] * 2 + guest[keep]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[keep]), pa.array(member)], ["bucket", "member"])

    return run


def _read_sets(shingle_words: int):
    """Each text's node, set size and fine sketch; rows that repeat an id may differ in text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(0)):
                shingles, bounds = shingle_sets(texts, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_nodes(shingles, bounds)), pa.array(np.diff(bounds)), fine_sketches(shingles, bounds),
                     batch.column(0).slice(row, len(texts))], ["node", "n", "bits", "text"])

    return run


def shared_shingles(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles the first set of ``a`` shares with the first of ``b``, and so on, and which ones of ``b`` these are."""
    (mine, bounds), (theirs, their_bounds) = a, b
    pairs = np.arange(len(bounds) - 1)
    owner, other = np.repeat(pairs, np.diff(bounds)), np.repeat(pairs, np.diff(their_bounds))
    _, _, at = np.intersect1d(mixed(mine + mixed(owner.astype(np.uint64))), mixed(theirs + mixed(other.astype(np.uint64))),
                              assume_unique=True, return_indices=True)
    shared = np.zeros(len(theirs), bool)
    shared[at] = True
    return np.bincount(other[at], minlength=len(pairs)), shared


def _compare(shingle_words: int, similarity: int):
    """Pairs of texts to rows of ``_COMPARED``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, lows in slices(batch.column(2)):
                for part, highs in slices(batch.column(3).slice(row, len(lows))):
                    bounds = lows.offsets[part : part + len(highs) + 1]
                    a = shingle_sets(Texts(lows.data[bounds[0] : bounds[-1]], bounds - bounds[0]), shingle_words)
                    b = shingle_sets(highs, shingle_words)
                    common, shared = shared_shingles(a, b)
                    linked = 100 * common >= similarity * (np.diff(a[1]) + np.diff(b[1]) - common)
                    outside = pa.ListArray.from_arrays(pa.array(b[1] - np.concatenate([np.zeros(1, np.int64), np.cumsum(common)]), pa.int32()),
                                                       pa.array(b[0][~shared].view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(row + part, len(highs)) for c in (0, 1)), pa.array(linked), pa.array(common), outside],
                        ["low", "high", "linked", "common", "outside"])

    return run


#: ``common`` shingles of both sets, and those of the second that the first lacks.
_COMPARED = "low bigint, high bigint, linked boolean, common bigint, outside array<bigint>"


def _often(pairs: DataFrame) -> DataFrame:
    """The pairs ``low, high`` that meet in as many buckets as similar sets do at least."""
    return (pairs.groupBy("low", "high").agg(F.count("*").alias("n"), F.min(F.expr(LEAST)).alias("least"))
            .filter("n >= least").select("low", "high"))


def _close(similarity: int) -> str:
    """Whether the sizes and fine sketches of two sets, the second's columns named other_*, let them be similar.

    Sizes that do have sketches of one length, or one twice as long as the other, which is then folded.
    """
    def folded(bits: str, other: str) -> str:
        half = f"size({bits}) div 2"
        return (f"if(size({bits}) > size({other}), zip_with(slice({bits}, 1, {half}), slice({bits}, {half} + 1, {half}), (a, b) -> a ^ b), {bits})")

    differing = f"aggregate(zip_with({folded('bits', 'other_bits')}, {folded('other_bits', 'bits')}, (a, b) -> bit_count(a ^ b)), 0, (a, b) -> a + b)"
    return (f"100 * least(n, other_n) >= {similarity} * greatest(n, other_n) "
            f"and {differing} * {100 + similarity} <= {100 - similarity} * (n + other_n)")


def _other(df: DataFrame, *shared: str) -> DataFrame:
    return df.select(*shared, *(F.col(c).alias(f"other_{c}") for c in df.columns if c not in shared))


def _compared(pairs: DataFrame, sets: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """The pairs that fine sketches leave, their sets compared: rows of ``_COMPARED``.

    The pairs are written first, so that Spark knows how few they are.  Texts are moved rather than their sets,
    which do not compress and take several times the room.
    """
    sketches = sets.drop("text")
    near = (pairs.join(sketches.withColumnRenamed("node", "low"), "low").join(_other(sketches).withColumnRenamed("other_node", "high"), "high")
            .filter(_close(similarity)).select("low", "high").distinct())
    near = saved(near, "pairs")
    texts = (near.join(sets.selectExpr("node as high", "text as high_text"), "high").join(sets.selectExpr("node as low", "text as low_text"), "low")
             .select("low", "high", "low_text", "high_text"))
    return texts.mapInArrow(_compare(shingle_words, similarity), _COMPARED)


def _parted(open_: DataFrame, links: DataFrame) -> DataFrame:
    """``open_`` with the part of each node that ``links`` lead to, without the buckets whose nodes are all of one part."""
    linked = components(links)
    grouped = open_.drop("part").join(linked, F.col("node") == F.col("id"), "left").withColumn("part", F.coalesce("component", "node")).select(open_.columns)
    apart = grouped.groupBy("bucket").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a != b").select("bucket")
    return saved(grouped.join(apart, "bucket", "left_semi"), "open")


def _rare(open_: DataFrame) -> DataFrame:
    """``open_`` without the largest buckets of each node, as many as leave similar sets one to meet in."""
    sized = open_.withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
    rank = F.row_number().over(Window.partitionBy("node", "guest").orderBy(F.desc("size"), "bucket"))
    return sized.withColumn("rank", rank).filter(f"rank >= {LEAST}").drop("size", "rank")


def _beside_hubs(open_: DataFrame, compared: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``low, high`` of different parts that may still be similar, given how nodes compare with the hubs of their buckets."""
    close = compared.filter(CLOSE_TO_HUB)
    known = close.selectExpr("low as hub", "high as node", "common")
    sketched = (_rare(open_).join(sets.drop("text"), "node").join(known, ["hub", "node"], "left")
                .select("bucket", "node", "guest", "part", "n", "bits", "common"))
    within = f"(common is null or other_common is null or least(common, other_common) * {100 + similarity} >= {similarity} * (n + other_n))"
    # One of the two is at home in the bucket; of two that are, the smaller one comes first.
    by_bucket = (sketched.filter("guest = 0").join(_other(sketched, "bucket"), "bucket")
                 .filter(f"(other_guest = 1 or node < other_node) and part != other_part and {within} and {_close(similarity)}")
                 .selectExpr("least(node, other_node) as low", "greatest(node, other_node) as high"))
    parts = open_.select("node", "part").distinct()
    beside = close.selectExpr("low as hub", "high as node", "explode(outside) as shingle").join(parts, "node")
    by_shingle = (beside.join(_other(beside, "hub", "shingle"), ["hub", "shingle"]).filter("node < other_node and part != other_part")
                  .selectExpr("node as low", "other_node as high"))
    done = compared.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
    return by_bucket.unionByName(by_shingle).distinct().join(done, ["low", "high"], "left_anti")


def _grouped(docs: DataFrame, firsts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """``node, component_id``: the smallest id that links lead to from each node, given the ``first_id`` of every node."""
    by_bucket, by_node = Window.partitionBy("bucket"), Window.partitionBy("node")
    # A node that shares fewer buckets than similar sets do has no partner, and its text is not needed again.
    met = (docs.select("text").mapInArrow(_read_buckets(shingle_words, similarity), "bucket bigint, member bigint")
           .withColumn("low", F.min(F.expr("shiftright(member, 1)")).over(by_bucket))
           .withColumn("high", F.max(F.expr("shiftright(member, 1)")).over(by_bucket))
           .withColumn("size", F.count("*").over(by_bucket)).filter("low != high")
           .selectExpr("bucket", "shiftright(member, 1) as node", "member & 1 as guest", "size").distinct()
           .withColumn("shared", F.count("*").over(by_node)).withColumn("least", F.min(F.expr(LEAST)).over(by_node))
           .withColumn("company", F.sum("size").over(by_node)).filter("shared >= least")
           .selectExpr("bucket", "node", "guest", "company", "node as part"))
    met = saved(met, "buckets")
    hubs = met.groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("hub"))
    open_ = met.join(hubs, "bucket").withColumn("hub", F.col("hub.node"))
    wanted = saved(open_.select("node").distinct().join(firsts, "node").select("first_id").distinct(), "wanted")
    sets = saved(docs.join(wanted, F.col("doc_id") == F.col("first_id"), "left_semi").select("text")
                 .mapInArrow(_read_sets(shingle_words), "node bigint, n bigint, bits array<bigint>, text string"), "sets")

    pairs = _often(open_.filter("node != hub").selectExpr("bucket", "hub as low", "node as high"))
    compared = saved(_compared(pairs, sets, shingle_words, similarity), "compared")
    links = compared.filter("linked").select("low", "high")
    open_ = _parted(open_, links)

    apart = open_.join(open_.filter("node = hub").selectExpr("bucket", "part as hub_part"), "bucket").filter("part != hub_part")
    second = apart.groupBy("bucket").agg(F.max(F.struct("company", "node", "part")).alias("second"))
    pairs = _often(open_.join(second, "bucket").filter("part != second.part and node != hub").selectExpr("bucket", "second.node as low", "node as high"))
    found = saved(_compared(pairs, sets, shingle_words, similarity).filter("linked").select("low", "high"), "links")
    if not found.isEmpty():
        links = links.unionByName(found)
        open_ = _parted(open_, links)

    rest = _compared(_beside_hubs(open_, compared, sets, similarity), sets, shingle_words, similarity)
    joined = components(links.unionByName(rest.filter("linked").select("low", "high")))

    groups = (firsts.join(joined, F.col("node") == F.col("id"), "left").withColumn("part", F.coalesce("component", "node")))
    smallest = groups.groupBy("part").agg(F.min("first_id").alias("component_id"))
    return groups.join(smallest, "part").select("node", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Texts are compared as sets of runs of ``shingle_words`` words, A-Z in lower case.  Two documents are linked
    when the sets have at least ``similarity`` percent of their union in common; ``component_id`` is the
    smallest ``doc_id`` that links lead to, its own included.  A document without words is linked with nothing.
    Rows that repeat an id are judged by their own texts.  A row without an id belongs to the group that has its
    very text, and to none (null) otherwise.  Further columns of ``docs`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    nodes = saved(docs.mapInArrow(_read_nodes(shingle_words), f"doc_id {id_type}, n_shingles bigint, node bigint"), "nodes")
    firsts = nodes.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    groups = saved_alone(lambda: _grouped(docs, firsts, shingle_words, similarity), "groups")
    return (nodes.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, similarity=85)
