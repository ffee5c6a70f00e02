"""Near-duplicate texts: an exact similarity join on word shingles.

Two texts link when their sets of five-word shingles have a Jaccard similarity
of at least 0.8. Nothing is sampled, so no link is missed:

1. Equal sets are merged first, so exact copies cost nothing further.
2. Similar sets share some of their rarest shingles: in any fixed order of all
   shingles, the first quarter of both sets has a twentieth in common. Each text
   is posted under its first quarter only, rare shingles first, and goes on only
   if enough of them are shared. So passages repeated across the corpus do not
   bring unrelated texts together.
3. Texts posted under a common shingle are searched together. A set needs a
   known number of shingles in common with a similar one, which DivideSkip
   finds in an inverted index: short lists are merged and counted, and only
   texts that can still reach the number are looked up in the long lists.
4. Each text is first searched in one place only. It travels again only to meet
   texts of other groups that have a similar size and enough posted shingles in
   common with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.components import connected_components
from carteira.llm.text_arrays import Texts, find_words, hash_words, mix, slices
from carteira.session import shared_dir

SHINGLE_WORDS = 5
# Counters for how often shingles occur; the table that tasks receive has at most one byte for each.
_COUNTERS = 1 << 22
# Texts of one shared shingle that are searched together; more are split into blocks.
BLOCK_TEXTS = 256
# Up to so many places of texts, of three numbers each, are sent to every task, so that texts are shuffled once; with
# more, texts are first shuffled to meet their places.
BROADCAST_ROWS = 500_000
# Words of 64 bits in the filter that keeps other texts out of the shuffle; its broadcast takes some 10 MB at most.
_FILTER_WORDS = 1 << 18
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as sorted hashes, and where each text's begin.

    A text with fewer than five words has one shingle, its whole sequence; one without words has none.
    """
    words = find_words(texts)
    hashes, sizes = hash_words(texts, words), np.diff(words.bounds)
    counts = np.where(sizes >= SHINGLE_WORDS, sizes - SHINGLE_WORDS + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.repeat(words.bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    lengths = np.minimum(sizes, SHINGLE_WORDS)[owner]
    values = lengths.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = k < lengths
        values[inside] = values[inside] * _FACTOR + hashes[first[inside] + k]
    values = mix(values)
    order = np.argsort(values)
    order = order[np.argsort(owner[order], kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text, and at the end of a task a row for each counter that stands out."""
    names, total, counters = ["doc_id", "n_shingles", "set_key", "counter", "n"], 0, np.zeros(_COUNTERS, np.int32)
    for batch in batches:
        for texts in slices(batch.column("text")):
            values, bounds = shingle_sets(texts)
            counters += np.bincount(values & np.uint64(_COUNTERS - 1), minlength=_COUNTERS).astype(np.int32)
            total += len(values)
            none = pa.nulls(len(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(np.diff(bounds)),
                 pa.array(set_keys(values, bounds)), none, none], names)
    mean = total / _COUNTERS
    high = np.flatnonzero(counters > mean + 4 * mean**0.5 + 1)
    none = pa.nulls(len(high), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [none, none, none, pa.array(high.astype(np.int64)), pa.array(counters[high].astype(np.int64))], names)


def common_levels(counters: DataFrame) -> np.ndarray:
    """Per counter, how common its shingles are, as a power of two; 0 for all that do not stand out."""
    levels = np.zeros(_COUNTERS, np.uint8)
    # One row per counter at most.
    rows = counters.groupBy("counter").agg(F.ceil(F.log2(F.sum("n"))).cast("int").alias("level")).toArrow()
    levels[rows["counter"].to_numpy()] = rows["level"].to_numpy()
    return levels


def search_similar(values: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later sets that are similar to it, found with DivideSkip.

    Set i holds the distinct shingles ``values[bounds[i]:bounds[i + 1]]``.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, int)
    lengths = np.diff(np.append(starts, len(ranked)))
    lists = owner[order]  # each shingle's list, with its sets in ascending order
    list_of = np.empty(len(values), np.int64)
    list_of[order] = np.repeat(np.arange(len(starts)), lengths)
    for i in range(len(sizes) - 1):
        own = list_of[bounds[i]:bounds[i + 1]]
        own = own[lengths[own] > 1]
        # A similar set shares four fifths of the larger of both sets.
        needed = -(-4 * int(sizes[i]) // 5)
        if len(own) < needed or not needed:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        n_long = min(needed - 1, int(needed / (0.1 * np.log2(lengths[own[-1]]) + 1)))
        short, long = own[:len(own) - n_long], own[len(own) - n_long:]
        total = lengths[short]
        ends = np.cumsum(total)
        members = lists[np.repeat(starts[short] - ends + total, total) + np.arange(ends[-1])] if len(short) else lists[:0]
        counts = np.bincount(members, minlength=len(sizes))
        candidates = np.flatnonzero(counts >= max(1, needed - n_long))
        candidates = candidates[candidates > i]
        if not len(candidates):
            continue
        shared = counts[candidates]
        for k, at in enumerate(long):
            alive = shared + (n_long - k) >= needed
            if not alive.all():
                candidates, shared = candidates[alive], shared[alive]
                if not len(candidates):
                    break
            one = lists[starts[at]:starts[at] + lengths[at]]
            place = np.minimum(np.searchsorted(one, candidates), len(one) - 1)
            shared = shared + (one[place] == candidates)
        union = sizes[i] + sizes[candidates] - shared
        yield i, candidates[100 * shared >= 80 * union]


def _spanning_links(table: pa.Table) -> pa.Table:
    """Links between the texts of a bin: each text with the first of those it is connected with."""
    column = table.column("text").combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    parts = [shingle_sets(texts) for texts in slices(column)]
    values = np.concatenate([v for v, _ in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
    ids = table.column("doc_id").to_numpy()
    # With repeated ids, the text may be another one than the set was built from.
    right = set_keys(values, bounds) == table.column("set_key").to_numpy()
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, similar in search_similar(values, bounds):
        if right[i]:
            for j in similar[right[similar]]:
                a, b = find(i), find(int(j))
                root[max(a, b)] = min(a, b)
    roots = np.array([find(i) for i in range(len(ids))])
    linked = roots != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[linked]), "b": pa.array(ids[roots[linked]])})


def _only_texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Drop texts whose doc_id is not in ``members``, but for a few that share a bit with one that is.

    The filter has a fixed size. With very many members it lets more of the others through, which costs a
    larger shuffle and no result, because a join follows.
    """
    hashed = F.xxhash64("doc_id")
    word = F.pmod(hashed, F.lit(_FILTER_WORDS)).cast("int").alias("word")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 58) as int))")
    bits = members.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return (docs.select("doc_id", "text", word, bit.alias("bit")).join(F.broadcast(bits), "word")
            .where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("doc_id", "text"))


def _links_in_blocks(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Search the texts of ``members`` (doc_id, set_key, hub, block) together that share hub and block.

    Small groups are searched in one go with others; links between them are as true as those within. The rows of
    ``members`` are read twice, so they should be stored.
    """
    rows = members.count()
    bins = max(1, rows // BLOCK_TEXTS)
    placed = members.select("doc_id", "set_key", F.pmod(F.xxhash64("hub", "block"), F.lit(bins)).alias("bin")).distinct()
    if rows <= BROADCAST_ROWS:
        found = docs.select("doc_id", "text").join(F.broadcast(placed), "doc_id")
    else:
        found = _only_texts_of(docs, members).join(placed, "doc_id")
    return found.groupBy("bin").applyInArrow(_spanning_links, "a long, b long")


_PLACE = ["doc_id", "set_key", "hub"]


def _sharing_enough(members: DataFrame) -> DataFrame:
    """Drop texts that share too few of their first shingles under the given hubs to be similar to any other there.

    The other set may be a fifth smaller, and so the twentieth of this one that both must share.
    """
    total = members.groupBy("set_key").agg(F.sum("count").alias("total"))
    return members.join(total, "set_key").where(F.col("total") > F.floor(F.col("n_shingles") / 25)).drop("total")


def _meeting_others(members: DataFrame, group: str) -> DataFrame:
    """Drop texts that meet no text of another ``group`` and of a similar size under a hub.

    Of two similar sets, the larger has at most 1.25 times the size of the smaller, so their bands are the same or
    next to each other.
    """
    band = F.floor(F.log(1.26, F.col("n_shingles")))
    # A hub has few bands, as they follow the logarithm of the size.
    bands = (members.groupBy("hub", band.alias("band")).agg(F.min(group).alias("least"), F.max(group).alias("most"))
             .groupBy("hub").agg(F.collect_list(F.struct("band", "least", "most")).alias("bands")))
    near = F.filter("bands", lambda other: F.abs(other["band"] - band) <= 1)
    mixed = F.array_min(near["least"]) != F.array_max(near["most"])
    return members.join(bands, "hub").where(mixed).drop("bands")


def _with_blocks(members: DataFrame) -> DataFrame:
    """Add ``blocks``, the number of blocks that the texts of a hub are split into."""
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / F.lit(BLOCK_TEXTS)).cast("int").alias("blocks"))
    return members.join(sizes, "hub")


def _one_block() -> Column:
    return F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int").alias("block")


def _all_blocks() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")


def _may_be_similar(table: pa.Table) -> pa.Table:
    """Of the texts that meet in the groups of a bin, those that can be similar to one of another component.

    Two similar texts have enough of their first shingles under the hubs that both have. A pair that has several hubs
    in common counts only under the smallest, so its texts are compared in one place.
    """
    table = table.combine_chunks()
    hub, block, size, component = (table.column(c).to_numpy() for c in ("hub", "block", "n_shingles", "component"))
    lists = table.column("hubs").chunk(0)
    bounds = lists.offsets.to_numpy()
    hubs, counts = (lists.values.field(c).to_numpy() for c in ("hub", "count"))
    order = np.lexsort((block, hub))
    new = (np.diff(hub[order]) != 0) | (np.diff(block[order]) != 0)
    kept = []
    for rows in np.split(order, np.flatnonzero(new) + 1):
        lengths = bounds[rows + 1] - bounds[rows]
        ends = np.cumsum(lengths)
        place = np.repeat(bounds[rows] - ends + lengths, lengths) + np.arange(ends[-1])
        known, column = np.unique(hubs[place], return_inverse=True)
        weights = np.zeros((len(rows), len(known)), np.float32)
        weights[np.repeat(np.arange(len(rows)), lengths), column] = counts[place]
        present = (weights > 0).astype(np.float32)
        enough = weights @ present.T > (size[rows] // 25)[:, None]
        earlier = present[:, known < hub[rows[0]]]
        smaller, larger = np.minimum.outer(size[rows], size[rows]), np.maximum.outer(size[rows], size[rows])
        pairs = (enough & enough.T & (earlier @ earlier.T == 0) & (5 * smaller >= 4 * larger)
                 & (component[rows][:, None] != component[rows]))
        kept.append(rows[pairs.any(axis=1)])
    return table.select([*_PLACE, "block"]).take(pa.array(np.concatenate(kept)))


def _meetings(grouped: DataFrame) -> DataFrame:
    """Where texts of different components still have to be compared: ``doc_id``, ``set_key``, ``hub`` and ``block``.

    Under each hub, the texts outside its largest component meet all others. Both sides are split into blocks and every
    two blocks meet, so that no task holds a whole hub. Only numbers travel here, no texts.
    """
    sizes = grouped.groupBy("hub", "component").agg(F.count("*").alias("n")).groupBy("hub").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil(F.sum("n") / BLOCK_TEXTS).alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK_TEXTS).alias("rest_blocks")).where("rest_blocks > 0")
    hubs = grouped.groupBy("set_key").agg(F.collect_list(F.struct("hub", "count")).alias("hubs"))
    placed = grouped.drop("count").join(sizes, "hub").join(hubs, "set_key")
    own = F.xxhash64("set_key")
    every_rest = F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1)
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    as_other = F.transform(every_rest, lambda i: i * F.col("blocks") + F.pmod(own, "blocks"))
    as_rest = F.transform(every_block, lambda j: F.pmod(own, "rest_blocks") * F.col("blocks") + j)
    blocks = F.when(F.col("component") == F.col("largest"), as_other).otherwise(F.array_union(as_other, as_rest))
    bins = (placed.agg(F.sum(F.size(blocks))).first()[0] or 0) // BLOCK_TEXTS + 1
    placed = placed.select(*_PLACE, "n_shingles", "component", "hubs", F.explode(blocks).alias("block"))
    return placed.groupBy(F.pmod(F.xxhash64("hub", "block"), F.lit(bins)).alias("bin")).applyInArrow(
        _may_be_similar, "doc_id long, set_key long, hub long, block long")


def link_similar(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id it is linked with,
    directly or through others, itself included.

    A null or empty text has no shingles and is linked with nothing. Rows that repeat a doc_id each get a row.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    profile = docs.select("doc_id", "text").mapInArrow(
        _profile, "doc_id long, n_shingles long, set_key long, counter long, n long").checkpoint()
    texts = profile.where("doc_id IS NOT NULL").select("doc_id", "n_shingles", "set_key")
    levels = spark.sparkContext.broadcast(common_levels(profile.where("counter IS NOT NULL").select("counter", "n")))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first quarter of each set, in the order of how common shingles are and then of their hashes.

        Sets with four fifths of the larger one in common share at least k of their first shingles when each posts
        the fifth that may differ and k more. Here k is a twentieth of the set.
        """
        for batch in batches:
            for texts in slices(batch.column("text")):
                values, bounds = shingle_sets(texts)
                keys, first = np.unique(set_keys(values, bounds), return_index=True)
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                level = levels.value[values & np.uint64(_COUNTERS - 1)]
                order = np.lexsort((values, level, owner))
                place = np.arange(len(values)) - np.repeat(bounds[:-1], sizes)
                chosen = np.zeros(len(sizes), dtype=bool)
                chosen[first] = True
                kept = (place <= (sizes - -(-4 * sizes // 5) + sizes // 20)[owner]) & chosen[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[order][kept].view(np.int64)),
                     pa.array(set_keys(values, bounds)[owner[kept]])], ["shingle", "set_key"])

    same = Window.partitionBy("shingle")
    posted = docs.select("text").mapInArrow(post, "shingle long, set_key long")
    shared = posted.withColumns({"hub": F.min("set_key").over(same), "last": F.max("set_key").over(same)})
    shared = shared.where("hub <> last").groupBy("set_key", "hub").count().checkpoint()
    owners = texts.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
    members = _sharing_enough(_meeting_others(shared.join(owners, "set_key"), "set_key")).checkpoint()

    # At first every text is searched under one hub only, the one that it shares most with. Its own text joins in
    # every block. That completes most groups, so that their texts need not travel to their other hubs.
    best = members.groupBy("doc_id", "set_key").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
    own = members.where("set_key = hub").join(best.select("hub").distinct(), "hub", "left_semi")
    best = _with_blocks(best.unionByName(own.select(*best.columns)).distinct())
    everywhere = best.where("set_key = hub").select(*_PLACE, _all_blocks())
    placed = best.select(*_PLACE, _one_block()).unionByName(everywhere).checkpoint()
    groups = connected_components(_links_in_blocks(placed, docs))

    # Similar texts of two groups share enough under the hubs that still hold several groups.
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "doc_id"))
    for _ in range(2):
        grouped = _sharing_enough(_meeting_others(grouped, "component")).checkpoint()
    meetings = _meetings(grouped).checkpoint()
    if not meetings.isEmpty():
        # The groups found so far stand for their links: each text with its group's smallest one.
        found = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(found.unionByName(_links_in_blocks(meetings, docs)))

    named = texts.join(owners.select("set_key", F.col("doc_id").alias("owner")), "set_key", "left")
    named = named.join(groups.withColumnRenamed("node", "owner"), "owner", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component", "owner", "doc_id").alias("component_id"))
