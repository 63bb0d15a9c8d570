"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each text becomes the set of its distinct five-word windows, in lower case.
Texts with equal sets are merged first. The others get a MinHash signature,
which is read in several orders, one per tree of the forest. Texts that agree
on the first values of an order share a region of that tree, where they stand
sorted by their signatures. A text's candidates are its neighbours with the
longest common prefix: in a sparse region all texts, in a crowded one only those
that agree on more values, as many as it takes to leave few enough. Of what a
crowded region has linked, one text each is compared with the others.

Candidates are then compared on their full sets, so every link is exact. Where a
cluster is too large for one task, its regions are compared in parts. All links
that these parts or crowded regions miss follow from a join on each text's
rarest windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapy_analytics.llm.components import connected_components
from therapy_analytics.llm.staging import staged
from therapy_analytics.llm.words import find_words, mixed, small_batches, window_hashes, word_hashes

WIDTH = 5
HASHES = 128
TREES = 16
#: Signature values that texts of one region share at least.
DEPTH = 4
#: Texts that are compared with each other for sharing a prefix; more have to share a longer one.
NEIGHBOURS = 128
#: Texts beyond which a region or cluster is divided between tasks.
REGION_ROWS = 4096
#: Shingles beyond which a cluster is divided, so that a comparison's memory is bounded.
HELD_SHINGLES = 8_000_000
#: Trees whose regions divide a large cluster.
PART_TREES = 4

_FACTORS = np.random.default_rng(5).integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Sorted distinct window hashes of each text of a batch."""
    words = find_words(batch.column("text"))
    shingles, at = window_hashes(word_hashes(words, fold_case=True), words.starts, WIDTH)
    return [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in small_batches(whole):
            sets = shingle_sets(batch)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            values = np.zeros((len(sets), HASHES), np.uint32)
            sums = np.zeros(len(sets), np.uint64)
            if len(full):
                joined = np.concatenate(sets)
                at = (np.cumsum(sizes) - sizes)[full]
                sums[full] = np.add.reduceat(mixed(joined), at)
                low, high = joined.astype(np.uint32), (joined >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    values[full, k] = np.minimum.reduceat(low * factor + high, at)
            prefixes = values[:, : TREES * DEPTH].reshape(len(sets), TREES, DEPTH).astype(np.uint64)
            regions = np.full((len(sets), TREES), 0, np.uint64) + np.arange(1, TREES + 1, dtype=np.uint64)
            for k in range(DEPTH):
                regions = mixed(regions * np.uint64(0x9E3779B97F4A7C15) + prefixes[:, :, k])
            sketches = (values >> np.uint32(7)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums.view(np.int64)),
                    pa.array([row.tobytes() for row in sketches], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(regions.view(np.int64).ravel(), TREES).cast(pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_hash", "sketch", "regions"],
            )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in small_batches(whole):
            sets = shingle_sets(batch)
            offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"), lists], names=["doc_id", "component", "shingles"])


def _groups(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[pa.Table]:
    """Runs of equal keys in sorted rows. A run is handed out in parts of about the most rows."""
    held, last = [], None
    for batch in batches:
        keys = np.asarray(batch.column(key))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            elif held and most and sum(map(len, held)) >= most:
                yield pa.Table.from_batches(held)
                held = [held[0].slice(0, 1)]  # ties the parts together
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def _linked(members: np.ndarray, near) -> Iterator[tuple[int, int]]:
    """Links that join each component of members; near(i, rest) flags the rest that i is linked with."""
    rest = members
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            i = frontier.pop()
            hit = near(i, rest)
            for j in rest[hit]:
                yield j, i
            frontier.extend(rest[hit])
            rest = rest[~hit]


def prefix_groups(signs: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Divide sorted signatures into groups by common prefix, each as short as leaves at most so many rows.

    Equal signatures stay together, whatever their number.
    """
    differ = signs[1:] != signs[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), signs.shape[1])
    parts = [(0, len(signs))]
    while parts:
        a, b = parts.pop()
        inner = shared[a : b - 1]
        if b - a <= most or inner.min() == signs.shape[1]:
            yield np.arange(a, b)
            continue
        cuts = [a, *(a + 1 + np.flatnonzero(inner == inner.min())), b]
        parts.extend(zip(cuts[:-1], cuts[1:], strict=True))


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _candidates(signs: np.ndarray, least: float, most: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar rows among sorted signatures, sought among neighbours by common prefix."""
    near = lambda i, rest: np.count_nonzero(signs[rest] == signs[i], axis=1) >= least * signs.shape[1]
    first = np.ones(len(signs), bool)
    groups = list(prefix_groups(signs, most))
    for group in groups:
        for j, i in _linked(group, near):
            first[j] = False
            yield j, i
    if len(groups) > 1:
        yield from _linked(np.flatnonzero(first), near)


def _similar_sketches(least: float, most: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, "region", 2 * REGION_ROWS):
            if len(rows) < 2:
                continue
            signs = np.frombuffer(b"".join(rows["order"].to_pylist()), np.uint8).reshape(-1, HASHES)
            ids = rows["doc_id"].to_numpy()
            yield _edge_batch([(ids[j], ids[i]) for j, i in _candidates(signs, least, most)])

    return find


def _similar_sets(percent: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = (part for batch in batches for part in small_batches(batch))
        for rows in _groups(cut, "block"):
            if len(rows) < 2:
                continue
            sets = [s for batch in rows.to_batches() for s in shingle_sets(batch)]
            sizes = np.array([len(s) for s in sets])
            _, codes = np.unique(np.concatenate(sets), return_inverse=True)
            ends = np.cumsum(sizes)
            parts = [codes[b - n : b] for b, n in zip(ends, sizes, strict=True)]
            mark = np.zeros(codes.max(initial=0) + 1, np.uint8)

            def near(i, rest, sizes=sizes, parts=parts, mark=mark):
                fits = (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])) & (sizes[rest] > 0)
                out = np.zeros(len(rest), bool)
                if fits.any():
                    mark[parts[i]] = 1
                    some = rest[fits]
                    at = np.cumsum(sizes[some]) - sizes[some]
                    common = np.add.reduceat(mark[np.concatenate([parts[j] for j in some])], at, dtype=np.int64)
                    mark[parts[i]] = 0
                    out[fits] = 100 * common >= percent * (sizes[some] + sizes[i] - common)
                return out

            ids = rows["doc_id"].to_numpy()
            yield _edge_batch([(ids[j], ids[i]) for j, i in _linked(np.arange(len(ids)), near)])

    return find


def _links_between(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All exact links between texts of different groups (doc_id, component): a, b.

    Each text's shingles are ordered from rare to common. Linked texts share so
    many that their first common one stands near the start of both orders. Only
    texts that meet there are compared, so that no task holds a whole group.
    """
    rows = docs.join(groups, "doc_id").mapInArrow(_shingles, "doc_id long, component long, shingles array<long>")
    rows = staged(rows.where(F.size("shingles") > 0).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    single = rows.select("row", "component", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    shared = single.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    ordered = single.join(shared, "shingle", "left").withColumn("times", F.coalesce("times", F.lit(1)))
    ordered = ordered.withColumn("at", F.row_number().over(Window.partitionBy("row").orderBy("times", "shingle")) - 1)
    starts = staged(ordered.where((F.col("times") > 1) & (100 * F.col("at") <= (100 - percent) * F.col("n"))), "rare-shingles")

    # Members of a shingle's largest group need not meet each other.
    sizes = starts.groupBy("shingle", "component").agg(F.count("*").alias("rows")).groupBy("shingle")
    main = sizes.agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count("*").alias("groups"))
    starts = starts.join(main.where("groups > 1"), "shingle").withColumn("beside", F.col("component") != F.col("main"))
    starts = staged(starts.select("shingle", "row", "component", "n", "at", "beside"), "meeting-texts")
    # The shorter text of a linked pair has the common shingle even nearer to its start.
    short = starts.where((100 + percent) * F.col("at") <= (100 - percent) * F.col("n")).alias("x")
    long = starts.alias("y")
    enough = (100 + percent) * F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= percent * (F.col("x.n") + F.col("y.n"))
    fits = (F.col("x.n") <= F.col("y.n")) & (100 * F.col("x.n") >= percent * F.col("y.n")) & enough
    meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & fits
    pairs = short.where("beside").join(long, meet).union(short.where("not beside").join(long.where("beside"), meet))
    pairs = staged(pairs.select(F.col("x.row").alias("row"), F.col("y.row").alias("other")).distinct(), "pairs")

    second = rows.select(F.col("row").alias("other"), F.col("doc_id").alias("b"), F.col("shingles").alias("others"))
    compared = pairs.join(rows.select("row", F.col("doc_id").alias("a"), "shingles"), "row").join(second, "other")
    common = F.size(F.array_intersect("shingles", "others"))
    return compared.where(100 * common >= percent * (F.size("shingles") + F.size("others") - common)).select("a", "b")


def _exact_components(docs: DataFrame, clusters: DataFrame, placed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Components over all exact links within clusters and crowded regions: node, component."""
    lengths = texts.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    load = F.ceil(F.greatest(F.count("*") / REGION_ROWS, F.sum("n_shingles") / HELD_SHINGLES)).alias("parts")

    sized = clusters.withColumnRenamed("node", "doc_id").join(lengths, "doc_id")
    sized = staged(sized.join(sized.groupBy("component").agg(load), "component"), "cluster-sizes")
    blocks = sized.where("parts = 1").select("doc_id", F.col("component").alias("block"))
    large = sized.where("parts > 1").drop("parts")
    # Near copies in a crowded region may share too short a prefix to be neighbours.
    crowded = placed.where(F.col("rows") > NEIGHBOURS).select("doc_id")
    apart = staged(large.select("doc_id").union(crowded).distinct(), "apart")
    divided = not apart.isEmpty()
    if divided:
        # Parts link most copies of one text, so that few pairs are left to find.
        seats = large.join(placed.where(F.col("tree") < PART_TREES).select("doc_id", "tree", "region"), "doc_id")
        seats = seats.withColumn("spot", F.xxhash64("component", "region"))
        seats = seats.join(seats.groupBy("spot").agg(load), "spot").withColumn("part", F.pmod(F.xxhash64("doc_id", "tree"), "parts"))
        blocks = blocks.union(seats.select("doc_id", F.xxhash64("spot", "part")))
    rows = docs.join(staged(blocks, "blocks"), "doc_id").repartition("block").sortWithinPartitions("block", "doc_id")
    links = connected_components(rows.mapInArrow(_similar_sets(percent), "a long, b long"))
    if not divided:
        return links

    groups = apart.join(links.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    groups = staged(groups.select("doc_id", F.coalesce("component", "doc_id").alias("component")), "groups")
    return connected_components(_links_between(docs, groups, percent).union(links))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of near copies for each row of docs (doc_id, text).

    Two texts are linked if 100 * shared shingles >= percent * all their
    shingles. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether that is the row's own id).

    A text of fewer than five words is one shingle. A null text, or one without
    a word, has none: it is linked with nothing and kept. Rows that share a
    doc_id count as one document. A row without an id is kept, with a null
    component. Other columns are ignored, and an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = staged(docs.mapInArrow(_sign, "doc_id long, n_shingles long, set_hash long, sketch binary, regions array<long>"), "signatures")
    same = ["set_hash", "n_shingles"]
    firsts = staged(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "distinct-texts")

    texts = signed.join(firsts.where("first_id is not null").select(F.col("first_id").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    placed = texts.select("doc_id", F.posexplode("regions").alias("tree", "region"))
    crowded = placed.groupBy("region").agg(F.count("*").alias("rows")).where("rows > 1")
    placed = staged(placed.join(crowded, "region"), "regions")
    start = F.col("tree") * DEPTH
    order = F.concat(F.substring("sketch", start + 1, F.lit(HASHES)), F.substring("sketch", F.lit(1), start))
    parts = F.ceil(F.col("rows") / REGION_ROWS)
    deeper = F.xxhash64("region", F.substring("order", F.lit(DEPTH + 1), F.ceil(F.log2(parts)).cast("int")))
    dealt = F.xxhash64("region", F.pmod(F.xxhash64("doc_id", "tree"), parts))
    members = placed.join(texts.select("doc_id", "sketch"), "doc_id").withColumn("order", order)
    members = members.withColumn("region", F.when(parts <= 1, F.col("region")).when(F.col("tree") % 2 == 0, deeper).otherwise(dealt))
    members = members.select("region", "order", "doc_id").repartition("region").sortWithinPartitions("region", "order")
    # Five standard deviations below the wanted share, for the estimate's error.
    share = percent / 100
    least = share - 5 * (share * (1 - share) / HASHES) ** 0.5
    clusters = staged(connected_components(members.mapInArrow(_similar_sketches(least, NEIGHBOURS), "a long, b long")), "clusters")

    links = _exact_components(docs, clusters, placed, texts, percent)

    found = firsts.join(links, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("component", "first_id").alias("found"))
    out = signed.select("doc_id", *same).join(found, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
