"""Exact near-duplicate join of texts on their sets of word n-grams.

Two sets can only be similar enough if they share one of the first few
shingles in an order common to all sets. Such sets meet in tiles of similar
size. There, bitmaps of hashed shingles bound from above what two sets can have
in common. Sets that pairs within the bound connect make a block, and each block
is settled by intersection. Pairs never leave the task that compares them: what
it gives is at most one edge for each set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.llm.components import connected_components, local_roots
from tenantflow.llm.shingles import Shingler
from tenantflow.llm.tables import byte_views, hash_filter, passes, settled, table

WORDS, PERCENT = 5, 75
#: Counters of shingle frequency: 1 MB once they are reduced to their order of magnitude.
COUNTERS, BLOCKS = 1 << 20, 64
#: Least bits of a bitmap, and least bits for each shingle: in tiles, and for the pairs that they give.
BITMAP, COARSE, FINE = 1024, 1, 4
#: 64-bit numbers of bitmaps that a task compares at once.
WORDS_AT_ONCE = 1 << 21
#: Pairs that a task compares at once, and rows of candidates that make a task.
PAIRS, TASK_ROWS = 200_000, 50_000
#: Sets of a tile and shingles of a block that stay together; larger ones are compared part by part.
TILE_SETS, BLOCK_SHINGLES = 4_000, 1_000_000
ROWS = 500


def hashes(values: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each array."""
    return np.array([xxhash.xxh3_64_intdigest(np.ascontiguousarray(v)) for v in values], np.uint64).view(np.int64)


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Some rows at a time, and the bytes of the texts in their last column."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, list(byte_views(part.column(part.num_columns - 1)))


def bitmap(shingles: np.ndarray, each: int) -> bytes:
    """Marks of hashed shingles, with ``each`` bits or more for every one. One of twice the size folds into it, half onto half."""
    bits = max(BITMAP, 1 << (each * len(shingles) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[(shingles >> np.uint64(20)) & np.uint64(bits - 1)] = True
    return np.packbits(marks).tobytes()


def first_seen(keys: np.ndarray, sets: list[np.ndarray], seen: set[int]) -> list[int]:
    """Rows whose set is not empty and new to this task."""
    new = []
    for i, key in enumerate(keys.tolist()):
        if len(sets[i]) and key not in seen:
            seen.add(key)
            new.append(i)
    return new


def frequency_classes(described: DataFrame) -> np.ndarray:
    """Order of magnitude of each shingle counter, from the counts that every task has left."""
    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) for c in part["bitmap"])
        return pa.table({"block": part["n"][:1], "counts": pa.array([np.log2(total + 1).astype(np.uint8).tobytes()], pa.binary())})

    blocks = described.where("n < 0").select("n", "bitmap").groupBy("n").applyInArrow(add, "block long, counts binary").collect()
    blocks.sort(key=lambda b: -b.block)
    return np.frombuffer(b"".join(bytes(b.counts) for b in blocks), np.uint8) if blocks else np.zeros(COUNTERS, np.uint8)


def most_common(n_a: np.ndarray, n_b: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """Upper bound of the intersection: every mark that one bitmap lacks is an element that its set lacks."""
    only_a, only_b = (np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64) for x, y in ((bits_a, bits_b), (bits_b, bits_a)))
    return np.minimum(n_a - only_a, n_b - only_b)


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """A bitmap brought down to ``width`` 64-bit numbers."""
    return bits if len(bits) == width else np.bitwise_or.reduce(bits.reshape(-1, width), axis=0)


def pair_bounds(n: np.ndarray, bits: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Upper bound of what the sets ``a`` and ``b`` of each pair have in common, by bitmaps of any sizes."""
    sizes = np.array([len(x) for x in bits], np.int64)
    widths, most = np.minimum(sizes[a], sizes[b]), np.zeros(len(a), np.int64)
    for width in np.unique(widths):
        pairs = np.flatnonzero(widths == width)
        sets = np.unique(np.concatenate([a[pairs], b[pairs]]))
        alike = np.stack([folded(bits[i], width) for i in sets])
        step = max(1, WORDS_AT_ONCE // int(width))
        for at in range(0, len(pairs), step):
            some = pairs[at:at + step]
            x, y = (alike[np.searchsorted(sets, z[some])] for z in (a, b))
            most[some] = most_common(n[a[some]], n[b[some]], x, y)
    return most


def within_bound(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that may be similar enough by their sizes and the bitmaps that grow with them."""
    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            most = np.zeros(batch.num_rows, np.int64)
            for i, ends in enumerate(zip(batch.column(4), batch.column(5))):
                x, y = (np.frombuffer(end.as_py(), np.uint64) for end in ends)
                x, y = (folded(z, min(len(x), len(y)))[None] for z in (x, y))
                most[i] = most_common(n_a[i], n_b[i], x, y)[0]
            yield batch.select(["a", "b"]).filter(pa.array(100 * most >= percent * (n_a + n_b - most)))

    side = lambda k: known.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("fine").alias(f"fine_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "fine_a", "fine_b") \
        .mapInArrow(test, "a long, b long")


def fetch_sets(keys: DataFrame, known: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The sets of all ``keys``, and perhaps a few others: ``key, shingles``, partitioned by key.

    Only one text of each set is cut into shingles again; the hash of the text tells which.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(known.join(keys, "key").select("text_key")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(words), set()
        for _, texts in text_parts(batches):
            sets = [shingler.shingles(texts[i]) for i in np.flatnonzero(passes(wanted.value, hashes(texts)))]
            keys = hashes(sets)
            new = first_seen(keys, sets, seen)
            yield pa.record_batch({"key": pa.array(keys[new], pa.int64()), "shingles": pa.array([sets[i].tobytes() for i in new], pa.binary())})

    return docs.select("text").mapInArrow(fetch, "key long, shingles binary").dropDuplicates(["key"])


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, by intersection."""
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.select("a", "b").join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b") \
        .select("a", "b", "x", "y").mapInArrow(intersect, "a long, b long")


def in_cells(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with a ``cell`` in place of ``group`` and its number of ``parts``.

    Keys are dealt to the parts by hash, and every two parts have a cell, so any
    two rows of a group meet in one.
    """
    part = F.pmod(F.xxhash64("key"), F.col("parts"))
    return rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("cell", F.xxhash64(group, F.least(part, "other"), F.greatest(part, "other"))).drop(group, "parts", "other")


def candidate_edges(rows: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect any two sets from different groups which meet in a tile and pass the bound of their bitmaps.

    ``rows`` has a common shingle, a set's key and its group, ``known`` the size
    and bitmap of each set. A size band ends at 100 / ``percent`` times its start, so similar sets lie in the
    same band or in the next; each set is at home in its own and a guest in the
    one above. Shingles of one passage make tiles with the same sets, of which
    one is enough.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)) + F.lit(1e-9))
    tiled = rows.join(known.select("key", "n"), "key").withColumn("up", F.explode(F.array(F.lit(0), F.lit(1)))) \
        .withColumn("tile", F.xxhash64("shingle", band + F.col("up")))
    members = [F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("key", "up")).alias("one"), F.bit_xor(F.xxhash64("up", "key")).alias("two")]
    ends = tiled.groupBy("tile").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.min("up").alias("home"), *members) \
        .where("low <> high AND home = 0").groupBy("size", "one", "two").agg(F.min("tile").alias("tile")) \
        .select("tile", F.ceil(F.col("size") / TILE_SETS).cast("int").alias("parts"))
    tiled = settled(in_cells(tiled.join(ends, "tile").select("tile", "parts", "up", "key", "grp", "n"), "tile"))
    tasks = max(1, tiled.count() // TASK_ROWS)

    def compare(part: pa.Table) -> pa.Table:
        cell, up, key, grp, n = (part[c].to_numpy() for c in ("cell", "up", "key", "grp", "n"))
        bits = [np.frombuffer(x.as_py(), np.uint64) for x in part["bitmap"]]
        home = np.flatnonzero(up == 0)
        order = np.lexsort((n, cell))
        first, end = (np.searchsorted(cell[order], cell[home], side) for side in ("left", "right"))
        upto, at = np.cumsum(end - first), 0
        node = root = np.zeros(0, np.int64)
        while at < len(home):
            to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS, "right")))
            many = (end - first)[at:to]
            a = np.repeat(home[at:to], many)
            b = order[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first[at:to], many)]
            near = (grp[a] != grp[b]) & (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])) & ((up[b] == 1) | (key[a] < key[b]))
            a, b = a[near], b[near]
            most = pair_bounds(n, bits, a, b)
            near = 100 * most >= percent * (n[a] + n[b] - most)
            node, root = local_roots(np.concatenate([node, key[a][near]]), np.concatenate([root, key[b][near]]))
            at = to
        return pa.table({"a": pa.array(node[node != root], pa.int64()), "b": pa.array(root[node != root], pa.int64())})

    return tiled.join(known.select("key", "bitmap"), "key").withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("task").applyInArrow(compare, "a long, b long")


def joining_links(grp: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Similar pairs, as places in ``sets``, that join all groups which any similar pairs join.

    Sets are tested against all others at once, those with most in common with
    the others first. A set that is by then in the group of the very first needs
    no test: each set outside that group is tested against it. Shingles of many
    sets are counted by a matrix, the others by lists of the sets that have them.
    """
    n = np.array([len(s) for s in sets], np.int64)
    _, shingle, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), n)
    often = many > max(16, len(sets) // 8)
    marks, common = np.zeros((len(sets), np.count_nonzero(often)), np.float32), often[shingle]
    marks[owner[common], (np.cumsum(often) - 1)[shingle[common]]] = 1
    owner = owner[np.argsort(shingle, kind="stable")]
    upto, ends = np.cumsum(many), np.cumsum(n)
    order = np.argsort(-np.add.reduceat(many[shingle], ends - n), kind="stable")
    group, found = grp.copy(), []
    for x in order.tolist():
        if x != order[0] and group[x] == group[order[0]]:
            continue
        own = shingle[ends[x] - n[x]:ends[x]]
        own = own[~often[own] & (many[own] > 1)]
        listed = [owner[b - m:b] for b, m in zip(upto[own].tolist(), many[own].tolist())]
        both = np.bincount(np.concatenate([owner[:0], *listed]), minlength=len(sets)) + (marks @ marks[x]).astype(np.int64)
        links = np.flatnonzero((100 * both >= percent * (n[x] + n - both)) & (group != group[x]))
        joined, one = np.unique(group[links], return_index=True)
        found += [(x, y) for y in links[one].tolist()]
        group[np.isin(group, joined)] = group[x]
    return found


def links_in_blocks(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of similar sets that join the groups within each block.

    ``blocks`` has ``block, key, grp, n``: a set's block, key, group and size.
    """
    parts = blocks.groupBy("block").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
    cells = settled(in_cells(blocks.join(parts, "block"), "block"))
    tasks = 1 + (cells.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES

    def intersect(part: pa.Table) -> pa.Table:
        cell, key, grp = (part[c].to_numpy() for c in ("cell", "key", "grp"))
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in part["shingles"]]
        order = np.argsort(cell, kind="stable")
        found = []
        for members in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            found += [(key[members[x]], key[members[y]]) for x, y in joining_links(grp[members], [sets[i] for i in members], percent)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return cells.join(sets, "key").select("cell", "key", "grp", "shingles", F.pmod("cell", F.lit(tasks)).alias("task")) \
        .groupBy("task").applyInArrow(intersect, "a long, b long")


def group_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of similar texts: ``doc_id, n_shingles, component_id``, a row for each row of ``docs``.

    Two texts link when the intersection of their shingle sets is at least
    ``percent`` per cent of the union. No link that joins two groups is lost:
    first each set is tested against the one it shares most of its rare shingles
    with, and then every pair that could still join two groups.
    ``component_id`` is the smallest doc_id reachable by links. Texts without
    words, null ones too, link with nothing. Equal sets are one from the start,
    however many documents have them. Rows with the same doc_id and different
    texts are grouped each by its own text.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    of_id = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen, counts = Shingler(words), set(), np.zeros(COUNTERS, np.uint32)
        for part, texts in text_parts(batches):
            sets = [shingler.shingles(t) for t in texts]
            keys = hashes(sets)
            counts += np.bincount(np.concatenate(sets) % COUNTERS, minlength=COUNTERS).astype(np.uint32)
            maps: list[bytes | None] = [None] * len(sets)
            fine = maps.copy()
            for i in first_seen(keys, sets, seen):
                maps[i] = bitmap(sets[i], COARSE)
                fine[i] = bitmap(sets[i], FINE)
            yield pa.record_batch({"doc_id": part.column(0), "n": pa.array([len(s) for s in sets], pa.int64()), "key": pa.array(keys, pa.int64()),
                                   "text_key": pa.array(hashes(texts), pa.int64()), "bitmap": pa.array(maps, pa.binary()), "fine": pa.array(fine, pa.binary())})
        if counts.any():  # rows of their own, with a negative size
            yield pa.record_batch({"doc_id": pa.nulls(BLOCKS, part.column(0).type), "n": pa.array(range(-1, -BLOCKS - 1, -1), pa.int64()),
                                   "key": pa.nulls(BLOCKS, pa.int64()), "text_key": pa.nulls(BLOCKS, pa.int64()),
                                   "bitmap": pa.array([c.tobytes() for c in counts.reshape(BLOCKS, -1)], pa.binary()), "fine": pa.nulls(BLOCKS, pa.binary())})

    described = settled(docs.mapInArrow(describe, f"doc_id {of_id}, n long, key long, text_key long, bitmap binary, fine binary"))
    classes = spark.sparkContext.broadcast(frequency_classes(described))
    described = described.where("n >= 0")
    known = described.where("bitmap IS NOT NULL").select("key", "n", "text_key", "bitmap", "fine").dropDuplicates(["key"])

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(words), set()
        for _, texts in text_parts(batches):
            sets = [shingler.shingles(t) for t in texts]
            keys = hashes(sets)
            found, owners = [np.zeros(0, np.uint64)], []
            for i in first_seen(keys, sets, seen):
                s = sets[i]
                needed = len(s) + percent * len(s) // -100 + 1
                found.append(s[np.argsort(classes.value[s % COUNTERS], kind="stable")[:needed]])
                owners.append((keys[i], needed))
            shingle = np.concatenate(found).view(np.int64)
            owner = np.repeat(np.array([k for k, _ in owners], np.int64), [n for _, n in owners])
            yield pa.record_batch({"shingle": pa.array(shingle), "key": pa.array(owner, pa.int64())})

    same = Window.partitionBy("shingle")
    shared = settled(docs.mapInArrow(rarest, "shingle long, key long")
                     .withColumn("hub", F.min("key").over(same)).withColumn("last", F.max("key").over(same))
                     .where("hub <> last").select("shingle", "key", "hub").distinct())
    hubs = shared.where("key <> hub").groupBy("key", "hub").count() \
        .groupBy("key").agg(F.max(F.struct("count", "hub"))["hub"].alias("hub"))

    pairs = settled(within_bound(hubs.select(F.col("key").alias("a"), F.col("hub").alias("b")), known, percent))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    near = settled(connected_components(verified(pairs, fetch_sets(ends, known, docs, words), percent)))

    def with_group(rows: DataFrame) -> DataFrame:
        return rows.join(near.withColumnRenamed("node", "key"), "key", "left").withColumn("grp", F.coalesce("component", "key")).drop("component")

    grouped = with_group(shared.select("shingle", "key"))
    between = grouped.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low <> high")
    edges = candidate_edges(grouped.join(between.select("shingle"), "shingle"), known, percent)
    blocks = settled(with_group(connected_components(edges).select(F.col("component").alias("block"), F.col("node").alias("key"))).join(known.select("key", "n"), "key"))
    links = links_in_blocks(blocks, fetch_sets(blocks.select("key"), known, docs, words), percent)
    final = connected_components(links.unionByName(near.select(F.col("node").alias("a"), F.col("component").alias("b")))).withColumnRenamed("node", "key")
    placed = described.select("doc_id", F.col("n").alias("n_shingles"), "key").join(final, "key", "left") \
        .withColumn("grp", F.coalesce("component", "key"))
    least = placed.where("n_shingles > 0").groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "grp", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return group_near_duplicates(table(spark, folder, "documents"))
