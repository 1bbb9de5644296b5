"""Documents that share nearly all of their word shingles, joined exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches a percentage.

* Equal sets collapse to one class first, so copies cost nothing further.
* Shingles fall into parts by hash, more parts than two similar sets can differ in.  So
  similar sets have several equal parts, and sets that merely share a passage hardly ever do.
* All sets with an equal part meet at the smallest of them.  There a signature tree finds
  the links: nodes hold OR-combined bitmaps and size ranges, and a pair of nodes is followed
  only while its largest possible overlap would do and it can still join two components.
  Every surviving pair is compared exactly.
* Links become components by passing on the smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.packed import Texts, chain, mix, pieces, whole_groups
from martkit.session import run_folder

BITS, FANOUT = 2048, 8
SPARE = 2


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes with text numbers, by text; a shorter text is one shingle."""
    words, owner = Texts(column, lower=True).words()
    joined = chain(words, width)
    inside = owner[: len(joined)] == owner[width - 1 :][: len(joined)]
    hashes, text = joined[inside], owner[: len(joined)][inside]
    size = np.bincount(owner, minlength=len(column))
    for n in range(1, width):
        few = np.flatnonzero(size[owner] == n)[::n]
        if len(few):
            whole = np.zeros(len(few), np.uint64)
            for k in range(n):
                whole = mix(whole + words[few + k] + np.uint64(n))
            hashes, text = np.r_[hashes, whole], np.r_[text, owner[few]]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])] if len(hashes) else np.zeros(0, bool)
    return hashes[fresh], text[fresh]


class Parts:
    """Keys by which similar sets find each other.

    Sizes fall into bands.  In a band every set is cut into the same number of parts: the
    most shingles in which a set of the band and a similar larger one can differ, and a
    third more, plus SPARE.  Similar sets thus agree in at least ``shared`` parts that give
    keys.  A part without shingles gives none, unless a set has more than SPARE such parts.
    """

    def __init__(self, percent: int):
        limits = [1]
        while limits[-1] < 2**40:
            limits.append(max(limits[-1] + 1, limits[-1] * 102 // percent))
        self.limits = np.array(limits)
        differing = (self.limits[1:] - 1) * (100 - percent) // percent
        self.shared = 1 + differing // 3
        self.parts = differing + self.shared + SPARE
        self.percent = percent

    def _in_band(self, hashes: np.ndarray, text: np.ndarray, band: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = np.where(wanted, self.parts[band], 0)
        first = np.r_[0, np.cumsum(parts)]
        held = wanted[text]
        slot = first[text[held]] + (mix(hashes[held]) % parts[text[held]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(first[-1], np.uint64)
        np.add.at(sums, slot, mix(hashes[held] + np.uint64(1)))
        owner = np.repeat(np.arange(len(parts)), parts)
        empty = np.bincount(slot, minlength=first[-1]) == 0
        many = np.bincount(owner[empty], minlength=len(parts)) > SPARE
        place = (np.arange(first[-1]) - first[owner]).astype(np.uint64) << np.uint64(8) | band[owner].astype(np.uint64)
        kept = ~empty | many[owner]
        return mix(sums + mix(place + np.uint64(1)))[kept], owner[kept]

    def keys(self, hashes: np.ndarray, text: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys with text numbers, by text, and how many of a set's keys a similar one has.  A set near the lower end of its band also has
        the keys of the band below, where a smaller similar set may be."""
        band = np.maximum(np.searchsorted(self.limits, n, "right") - 1, 0)
        below = (n > 0) & (band > 0) & (self.percent * n <= 100 * (self.limits[band] - 1))
        own, lower = self._in_band(hashes, text, band, n > 0), self._in_band(hashes, text, np.maximum(band - 1, 0), below)
        key, owner = np.r_[own[0], lower[0]], np.r_[own[1], lower[1]]
        order = np.argsort(owner, kind="stable")
        return key[order], owner[order], self.shared[np.where(below, band - 1, band)]


def set_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, keys, shared): the identity of each shingle set, its keys,
    and how many of them any similar set has too."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for batch in pieces(batches, "text"):
            hashes, text = shingles(batch.column("text"), width)
            n = np.bincount(text, minlength=batch.num_rows)
            sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)]
            first = np.r_[0, np.cumsum(n)]
            key, owner, shared = parts.keys(hashes, text, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(mix(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64)).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)), pa.array(key.view(np.int64))),
                 pa.array(shared)], names=["doc_id", "n_shingles", "set_id", "keys", "shared"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sets, "doc_id long, n_shingles long, set_id long, keys array<long>, shared long")


def meeting_points(sets: DataFrame) -> DataFrame:
    """(set_id, hub, keys): each set with the smallest set that has the same keys, itself included.

    Copies in a batch count once before the shuffle, so a hot set sends few rows.
    """
    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column("set_id").to_numpy(), return_index=True)
            batch = batch.take(pa.array(first))
            keys = batch.column("keys")
            n = np.diff(keys.offsets.to_numpy())
            yield pa.RecordBatch.from_arrays([keys.flatten(), pa.array(np.repeat(batch.column("set_id").to_numpy(), n))], names=["key", "set_id"])

    def hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "key"):  # in order of key and set_id
            key, ids = batch.column("key").to_numpy(), batch.column("set_id").to_numpy()
            fresh = np.r_[True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])]
            key, ids = key[fresh], ids[fresh]
            new = np.r_[True, key[1:] != key[:-1]]
            group = np.cumsum(new) - 1
            several = np.bincount(group)[group] > 1
            pairs, n = np.unique(np.stack([ids, ids[new][group]])[:, several], axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(n)], names=["set_id", "hub", "keys"])

    return (sets.where("n_shingles > 0").select("set_id", "keys").mapInArrow(flat, "key long, set_id long")
            .repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(hubs, "set_id long, hub long, keys long")
            .groupBy("set_id", "hub").agg(F.sum("keys").alias("keys")))


class SignatureTree:
    """Shingle sets in order of size, under nodes of FANOUT children each.

    ``levels[0]`` has the sets themselves.  Each level holds bitmaps, smallest and largest
    size, and the most shingles of one set that share a bit.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        size = np.array([len(s) for s in sets])
        bitmap = np.zeros((len(sets), BITS), bool)
        bitmap[np.repeat(np.arange(len(sets)), size), (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)] = True
        bits = np.packbits(bitmap, axis=1).view(np.uint64)
        self.levels = [(bits, size, size, size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > FANOUT:
            bits, low, high, shared = self.levels[-1]
            cut = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.maximum.reduceat(shared, cut)))
        self.component = np.arange(len(sets))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether some sets below two nodes could be similar, by size and by shared bits."""
        bits, low, high, shared = self.levels[level]
        fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        out = np.flatnonzero(fits)
        for part in np.array_split(out, len(out) // 50_000 + 1):
            overlap = np.bitwise_count(bits[a[part]] & bits[b[part]]).sum(axis=1, dtype=np.int64) + np.minimum(shared[a[part]], shared[b[part]])
            fits[part] = (100 + percent) * overlap >= percent * (low[a[part]] + low[b[part]])
        return fits

    def _link(self, a: int, b: int) -> None:
        self.component[self.component == self.component[b]] = self.component[a]

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect every component of similar sets."""
        found: list[tuple[int, int]] = []
        if len(self.sets) > 3 * FANOUT:
            self._link_to_pivots(found, percent)
        level = len(self.levels) - 1
        n = len(self.levels[level][0])
        a, b = np.triu_indices(n)
        while level >= 0:
            spread = FANOUT**level
            cut = np.arange(0, len(self.sets), spread)
            least, most = np.minimum.reduceat(self.component, cut), np.maximum.reduceat(self.component, cut)
            joined = (least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b])
            a, b = a[~joined], b[~joined]
            keep = self._possible(level, a, b, percent)
            a, b = a[keep], b[keep]
            if level:
                below = len(self.levels[level - 1][0])
                x, y = (m.ravel() for m in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT)))
                a, b = (a[:, None] * FANOUT + x).ravel(), (b[:, None] * FANOUT + y).ravel()
                inside = (a < below) & (b < below) & (a <= b)
                a, b = a[inside], b[inside]
            level -= 1
        for i, j in zip(a.tolist(), b.tolist()):
            if self.component[i] != self.component[j]:
                both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if 100 * both >= percent * (len(self.sets[i]) + len(self.sets[j]) - both):
                    found.append((i, j))
                    self._link(i, j)
        return found

    def _link_to_pivots(self, found: list[tuple[int, int]], percent: int, pivots: int = 12) -> None:
        """Compare a few sets with all others at once, which joins most of a large group."""
        every, size = np.concatenate(self.sets), self.levels[0][1]
        start = np.r_[0, np.cumsum(size)[:-1]]
        tried = np.zeros(len(self.sets), bool)
        for _ in range(pivots):
            apart = np.flatnonzero(~tried & (self.component != np.bincount(self.component).argmax()))
            if not len(apart):
                break
            i = int(apart[0])
            tried[i] = True
            at = np.minimum(np.searchsorted(self.sets[i], every), size[i] - 1)
            both = np.add.reduceat((self.sets[i][at] == every).astype(np.int64), start)
            for j in np.flatnonzero(100 * both >= percent * (size + size[i] - both)).tolist():
                if self.component[i] != self.component[j]:
                    found.append((i, j))
                    self._link(i, j)


def similar_pairs(docs: DataFrame, sets: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """Links (a, b) between documents with different sets, enough to connect each component."""
    members = _stored(meeting_points(sets), f"{folder}/meetings")
    first = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("shared").alias("shared"))
    # A similar pair has ``shared`` keys in common.  Each set may skip meetings that hold fewer
    # than half of that many of its keys together, and the pair still meets at another.
    total = Window.partitionBy("set_id")
    members = (members.join(first, "set_id").withColumn("all_keys", F.sum("keys").over(total))
               .withColumn("up_to", F.sum("keys").over(total.orderBy("keys", "hub").rowsBetween(Window.unboundedPreceding, 0)))
               .where("all_keys >= shared and 2 * up_to >= shared").select("set_id", "hub"))
    crowded = members.groupBy("hub").count().where("count > 1").select("hub")
    members = _stored(members.join(crowded, "hub"), f"{folder}/members")
    wanted = first.join(members.select("set_id").distinct(), "set_id").select("set_id", "doc_id")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found, text = shingles(batch.column("text"), width)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("set_id"),
                                              pa.array([found[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                                             names=["doc_id", "set_id", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("doc_id", "set_id", "text")
    packed = texts.mapInArrow(hashes, "doc_id long, set_id long, hashes binary")

    def links(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        found = [np.frombuffer(x, np.uint64) for x in group["hashes"].to_pylist()]
        order = sorted(range(len(ids)), key=lambda k: (len(found[k]), ids[k]))
        pairs = SignatureTree([found[k] for k in order]).links(percent)
        return pa.table({"a": pa.array([ids[order[i]] for i, _ in pairs], pa.int64()),
                         "b": pa.array([ids[order[j]] for _, j in pairs], pa.int64())})

    return members.join(packed, "set_id").select("hub", "doc_id", "hashes").groupBy("hub").applyInArrow(links, "a long, b long")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(doc_id, component_id): the smallest id that each linked document can reach.

    Each round passes the smallest id on to neighbours and then takes the component of the
    component, which halves long chains.  Rounds are kept as tables in ``folder``.
    """
    edges = _stored(links.union(links.select("b", "a")).distinct(), f"{folder}/edges")
    state = _stored(edges.groupBy(F.col("a").alias("doc_id")).agg(F.least("doc_id", F.min("b")).alias("component_id")), f"{folder}/round-0")
    changed, step = not state.isEmpty(), 0
    while changed:
        step += 1
        near = (edges.join(state, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("component_id").alias("near")))
        lower = state.join(near, F.col("doc_id") == F.col("a")).select(
            "doc_id", F.col("component_id").alias("before"), F.least("component_id", "near").alias("reached"))
        onward = state.select(F.col("doc_id").alias("reached"), F.col("component_id").alias("further"))
        following = _stored(lower.join(onward, "reached", "left").select(
            "doc_id", "before", F.least("reached", "further").alias("component_id")), f"{folder}/round-{step}")
        changed = not following.where("component_id < before").isEmpty()
        state = following.select("doc_id", "component_id")
    return state


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Words are runs without ASCII white space, with A-Z lower-cased.  Documents link at a
    similarity of ``percent`` or more; ``component_id`` is the smallest id reachable.  NULL
    texts and texts without words have no shingles and link with nothing.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard-join")
    sets = _stored(set_table(docs, width, percent), f"{folder}/sets")
    joined = components(spark, similar_pairs(docs, sets, width, percent, folder), folder)
    classes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    reached = classes.join(joined, F.col("first") == F.col("doc_id"), "left").select(
        "set_id", F.coalesce("component_id", "first").alias("component_id"))
    return sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(
        reached, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
