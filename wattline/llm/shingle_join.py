"""N-gram Jaccard self-join of documents with signature trees.

Two documents link when their sets of word n-grams overlap by at least a given share of
their union. The join is exact and finds, for every document, the smallest id reachable by
links. Its steps:

1. Documents with equal sets form a class, and one of them stands for it.
2. Sets that may reach the threshold share an n-gram among the first few of each under any
   fixed order (prefix filter). The order puts n-grams that many documents share last, so a
   common passage does not bring unrelated documents together.
3. Documents that share such an n-gram meet in a *cell* named after the smallest of them.
   Each cell builds a signature tree: leaves hold few documents of like size, and every node
   holds the OR of its token bitmaps and its range of sizes. A traversal of node pairs drops
   those whose largest possible overlap is too small. What is left are families.
4. Inside a family the same traversal compares the sets themselves. Pairs already known to
   be connected are skipped, so a large group of near copies costs about one comparison a
   document, and its links are emitted as a star, never as all pairs.

Cells and families above a size in bytes are dealt out by pairs of blocks, so memory in a
task stays bounded and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.groups import Forest, block_pairs, runs_of_keys
from wattline.llm.tables import stored
from wattline.llm.words import mix, shingle_hashes, split_words, text_slices

LEAF = 24
COMMON_SHARE = 1 / 1000
COUNTED_DOCS = 2048


def shingle_sets(batches: Iterator[pa.RecordBatch], size: int
                 ) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Document ids and their sorted distinct n-gram hashes, slice by slice."""
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for texts in text_slices(batch.column("text")):
            hashes, at = shingle_hashes(split_words(texts), size)
            yield (ids[texts.rows],
                   [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)])


def common_shingles(docs: DataFrame, size: int, share: float = COMMON_SHARE) -> DataFrame:
    """``shingle``: n-grams that about ``share`` of all documents hold, or more.

    An n-gram that frequent is frequent in at least one group of documents, so each task
    reports only what is frequent in some group of its own; at most ``2 * mean set size /
    share`` n-grams remain whatever the number of documents. The list only sets an order,
    which changes the work of the join but not its result.
    """
    def frequent(batches):
        def report(held, n):
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(4, share * n)
            return pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                ["shingle", "n"])

        held, n = [], 0
        for _, sets in shingle_sets(batches, size):
            held += sets
            n += len(sets)
            if n >= COUNTED_DOCS:
                yield report(held, n)
                held, n = [], 0
        if n:
            yield report(held, n)

    found = docs.select("doc_id", "text").mapInArrow(frequent, "shingle long, n long")
    total = docs.count()
    return (found.groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= max(4.0, share * total / 2)).select("shingle"))


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each n-gram's hash, two to four bits for each element of the set."""
    width = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[(shingles >> np.uint64(7)) & np.uint64(width - 1)] = True
    return np.packbits(bits, bitorder="little")


def _signatures(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, its prefix and its bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(common))

    def describe(batches):
        frequent = shared.value
        for ids, sets in shingle_sets(batches, size):
            digests, prefixes, bitmaps = [], [], []
            for s in sets:
                digests.append((mix(s).sum(dtype=np.uint64),
                                mix(s + np.uint64(97)).sum(dtype=np.uint64)))
                n = len(s)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                if len(frequent) and n:
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    late = frequent[at] == s
                    if late[:keep].any():
                        s = np.concatenate([s[~late], s[late]])
                prefixes.append(s[:keep].view(np.int64))
                bitmaps.append(_bitmap(s).tobytes())
            d = np.array(digests, dtype=np.uint64).view(np.int64).reshape(-1, 2)
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(d[:, 0]), pa.array(d[:, 1]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes))),
                pa.array(bitmaps, pa.binary())],
                ["doc_id", "n", "d1", "d2", "prefix", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, d1 long, d2 long, prefix array<long>, bits binary")


def _meetings(keys: DataFrame) -> DataFrame:
    """``cell, id``: documents that share an n-gram, under the smallest one that holds it.

    ``keys`` (``key, id``) are hashed and sorted by key and then streamed, so a key's rows
    are never held together. A document brings each key once, so one key holds at most one
    row for each document, a small part of all rows.
    """
    def meet(batches):
        last_key, last_id = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            ids = batch.column("id").to_numpy()
            new = np.ones(len(key), dtype=bool)
            new[1:] = key[1:] != key[:-1]
            new[0] = key[0] != last_key
            group = np.cumsum(new)
            firsts = np.concatenate([[last_id if last_id is not None else ids[0]], ids[new]])
            cell = firsts[group]
            last_key, last_id = key[-1], cell[-1]
            joined = ~new & (cell != ids)
            pairs = np.unique(np.stack([cell[joined], ids[joined]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["cell", "id"])

    met = (keys.repartition("key").sortWithinPartitions("key", "id")
           .mapInArrow(meet, "cell long, id long").distinct())
    return met.unionByName(met.select("cell", F.col("cell").alias("id")).distinct())


def _tree(sizes: np.ndarray, bits: np.ndarray, members: np.ndarray) -> list[tuple]:
    """Nodes (members, smallest size, largest size, OR of the bitmaps, spare, children)."""
    spare = sizes - np.bitwise_count(bits).sum(axis=1)
    level = []
    for at in range(0, len(members), LEAF):
        m = members[at:at + LEAF]
        level.append((m, sizes[m].min(), sizes[m].max(), np.bitwise_or.reduce(bits[m], axis=0),
                      spare[m].max(), ()))
    while len(level) > 1:
        level = [(np.concatenate([x[0] for x in part]), min(x[1] for x in part),
                  max(x[2] for x in part), np.bitwise_or.reduce([x[3] for x in part], axis=0),
                  max(x[4] for x in part), part)
                 for part in (level[i:i + 4] for i in range(0, len(level), 4))]
    return level


def linked_members(sizes: np.ndarray, bits: np.ndarray, percent: int, forest: Forest,
                   overlaps=None, fresh: np.ndarray | None = None) -> None:
    """Joins in ``forest`` the members whose sets may overlap enough, or do.

    ``bits`` holds bitmaps of one width. The bound on an overlap is the number of common
    bits plus the elements that share a bit with others (``spare``). With ``overlaps`` (a
    function of one member and several) the exact overlap decides. Pairs with no member in
    ``fresh`` are left out.
    """
    order = np.argsort(sizes, kind="stable")
    spare = sizes - np.bitwise_count(bits).sum(axis=1)
    stack = [(x, x) for x in _tree(sizes, bits, order)]

    def enough(overlap, total):
        return (100 + percent) * overlap >= percent * total

    while stack:
        u, v = stack.pop()
        most = min(u[2], v[2], int(np.bitwise_count(u[3] & v[3]).sum()) + min(u[4], v[4]))
        if not enough(most, u[1] + v[1]) or 100 * u[2] < percent * v[1] or \
                100 * v[2] < percent * u[1]:
            continue
        roots = forest.root[u[0][0]]
        if (forest.root[u[0]] == roots).all() and (forest.root[v[0]] == roots).all():
            continue
        if u[5] or v[5]:
            if u is v:
                c = u[5]
                stack += [(c[i], c[j]) for i in range(len(c)) for j in range(i, len(c))]
            elif u[5] and (not v[5] or len(u[0]) >= len(v[0])):
                stack += [(x, v) for x in u[5]]
            else:
                stack += [(u, x) for x in v[5]]
            continue
        for at, a in enumerate(u[0]):
            others = v[0][at + 1:] if u is v else v[0]
            others = others[forest.root[others] != forest.root[a]]
            if fresh is not None and not fresh[a]:
                others = others[fresh[others]]
            if not len(others):
                continue
            common = np.bitwise_count(bits[others] & bits[a]).sum(axis=1) + \
                np.minimum(spare[others], spare[a])
            others = others[enough(common, sizes[others] + sizes[a])]
            if overlaps is not None and len(others):
                others = others[enough(overlaps(a, others), sizes[others] + sizes[a])]
            for b in others:
                forest.join(a, b)


def link_group(sizes: np.ndarray, bitmaps: list[bytes], percent: int,
               sets: list[np.ndarray] | None = None) -> np.ndarray:
    """For each member of a group the position of the member that its links lead to.

    Bitmap widths double with the set size. Members link only if their widths are equal or
    neighbours, so each width is handled together with the next, folded to half.
    """
    forest = Forest(len(sizes))
    widths = np.array([len(b) for b in bitmaps])

    def stack_bits(members, width):
        rows = np.frombuffer(b"".join(bitmaps[m] for m in members), dtype=np.uint64)
        rows = rows.reshape(len(members), -1, width // 8)
        return np.bitwise_or.reduce(rows, axis=1)

    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        double = np.flatnonzero(widths == 2 * width)
        members = np.concatenate([own, double])
        if len(members) < 2:
            continue
        bits = np.concatenate([stack_bits(part, width) for part in (own, double) if len(part)])
        part = Forest(len(members))
        _, part.root = np.unique(forest.root[members], return_inverse=True)
        overlaps = None
        if sets is not None:
            chosen = [sets[m] for m in members]

            def overlaps(a, others, chosen=chosen):
                joined = np.concatenate([chosen[o] for o in others])
                at = np.minimum(np.searchsorted(chosen[a], joined), len(chosen[a]) - 1)
                ends = np.cumsum([0] + [len(chosen[o]) for o in others[:-1]])
                return np.add.reduceat((chosen[a][at] == joined).astype(np.int64), ends)

        linked_members(sizes[members], bits, percent, part, overlaps,
                       np.arange(len(members)) < len(own))
        for root in np.unique(part.root):
            same = members[part.root == root]
            for m in same[1:]:
                forest.join(same[0], m)
    return forest.root


def _links(cells: DataFrame, group: str, percent: int) -> DataFrame:
    """``a, b``: the links found inside each block pair, as stars around one member."""
    keys = [group, "low", "high"]
    exact = "shingles" in cells.columns

    def link(batches):
        for table in runs_of_keys(batches, keys):
            if table.num_rows < 2:
                continue
            ids = table["id"].to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()] \
                if exact else None
            bitmaps = [_bitmap(s).tobytes() for s in sets] if exact else \
                table["bits"].to_pylist()
            root = link_group(table["n"].to_numpy(), bitmaps, percent, sets)
            moved = root != np.arange(len(root))
            if moved.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    return (cells.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(link, "a long, b long"))


def ngram_jaccard_join(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Texts are lower-cased (A-Z) and cut into words at spaces. A document's set holds its
    distinct runs of ``size`` words; with fewer words it is the whole sequence; an empty or
    null text has an empty set and links with nothing. Documents link when the intersection
    holds at least ``percent`` hundredths of the union. ``component_id`` is the smallest
    ``doc_id`` reachable by links, the own one included. A row without ``doc_id`` brings no
    links of its own and gets the group of an equal text, if there is one. Repeated rows stay
    and share a group; texts that differ must not share an id. Other columns are ignored. An
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    common = np.array([r[0] for r in common_shingles(docs, size).toLocalIterator()],
                      dtype=np.int64).view(np.uint64)
    signed = stored(_signatures(docs, size, percent, common), "signatures")

    classes = (signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "d1", "d2")
               .agg(F.min("doc_id").alias("id"),
                    F.min_by(F.struct("prefix", "bits"), "doc_id").alias("s"))
               .select("id", "n", "d1", "d2", "s.prefix", "s.bits"))
    classes = stored(classes, "classes")

    met = _meetings(classes.select(F.explode("prefix").alias("key"), "id"))
    members = met.join(classes.select("id", "n", "bits"), "id")
    near = _links(block_pairs(members.withColumn("weight", F.length("bits")), "cell", "weight"),
                  "cell", percent)
    families = connected_components(near)

    def pack(batches):
        for batch in batches:
            ids, families_of = batch.column("doc_id"), batch.column("component").to_pylist()
            at = 0
            for _, sets in shingle_sets(iter([batch]), size):
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(sets)),
                     pa.array(families_of[at:at + len(sets)], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["id", "family", "n", "shingles"])
                at += len(sets)

    texts = docs.join(families.withColumnRenamed("id", "doc_id"), "doc_id")
    sets = texts.mapInArrow(pack, "id long, family long, n long, shingles binary")
    links = _links(block_pairs(stored(sets, "sets").withColumn("weight", F.length("shingles")),
                           "family", "weight"), "family", percent)
    found = connected_components(links)

    labels = (classes.select("id", "n", "d1", "d2").join(found, "id", "left")
              .select("n", "d1", "d2", F.coalesce("component", "id").alias("component")))
    return (signed.select("doc_id", "n", "d1", "d2").join(labels, ["n", "d1", "d2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row left of each group: the one with the smallest ``doc_id``.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    further = ngram_jaccard_join(docs, size, percent).where("doc_id != component_id")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return (docs.join(further.select("doc_id").distinct(), "doc_id", "left_anti")
            .select("*", copy.alias("_copy")).where("_copy = 1 OR doc_id IS NULL")
            .select(docs.columns))
