"""Exact Jaccard join over word-shingle sets, with small and large sets treated differently.

Two documents link when their shingle sets reach a Jaccard similarity. Equal sets are found by
grouping. For the rest, a set's size decides:

* **Small sets** list every subset that a linked partner could share with them. The partner lists
  the same subset, so a group under one subset holds all candidates, and the sizes alone tell who
  links: the smallest member links with exactly those that anyone in the group could link with.
* **Large sets** have too many such subsets. Their shingles are dealt into parts by hash, with more
  parts than a linked pair can have differing shingles, so that a linked pair agrees on at least
  one part. Agreement joins documents into families, and inside a family each set scans the
  inverted lists of its shingles to count its overlap with every other.

``size_boundary`` picks the larger size at which listing subsets still costs less than a scan.
A family whose sets exceed a task's share is cut into blocks and every pair of blocks is scanned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import shared_dir
from carespark.llm.components import connected_components
from carespark.llm.textbytes import U64, combine, mix, shingle_sets, text_slices

#: Shingles of one block of a family that a task holds at a time (8 bytes each).
BLOCK_SHINGLES = 1 << 21

ALL_SIZES = 1 << 62

_SETS = "doc_id long, n_shingles long, name1 long, name2 long"
_KEYS = "key long, common int, size long, doc_id long, peer long"
_LINKS = "a long, b long, exact boolean"


#: Documents whose keys a task holds at a time; a small set alone can have hundreds of keys.
LISTED_ROWS = 2000


def _dropped(size: int, percent: int) -> int:
    """Most shingles of a set of this size that a linked partner can lack."""
    return size * (100 - percent) // 100


@lru_cache(maxsize=None)
def _levels(percent: int, largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size levels: the first size of each, its number of parts, and the most parts that can differ."""
    first, sizes = 1, []
    while first < largest:
        sizes.append(first)
        first = max(first + 1, first * 5 // 4)
    last = np.array([*sizes[1:], largest]) - 1
    differing = 2 * last * (100 - percent) // (100 + percent)
    return np.array(sizes), differing + 3 + differing // 4, differing


def size_boundary(percent: int) -> int:
    """Largest size up to which listing subsets costs less than parts and a scan of inverted lists."""
    first, parts, _ = _levels(percent)
    size = 1
    while True:
        subsets = sum(comb(size, k) for k in range(_dropped(size, percent) + 1))
        if subsets > size + 2 * parts[np.searchsorted(first, size, side="right") - 1]:
            return size - 1
        size += 1


def _set_names(rows: np.ndarray, names: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and two independent names of each row's set."""
    sizes = np.bincount(rows, minlength=count)
    ends = np.cumsum(sizes)
    out = []
    for salt in (1, 2):
        sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(mix(names * U64(2) + U64(salt)), out=sums[1:])
        out.append(sums[ends] - sums[ends - sizes])
    return sizes, out[0], out[1]


def _describe(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            sizes, one, two = _set_names(*shingle_sets(data, offsets, width), len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                names=["doc_id", "n_shingles", "name1", "name2"])
    return run


def _part_keys(rows: np.ndarray, names: np.ndarray, sizes: np.ndarray, percent: int, boundary: int,
               sure_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and names of the parts of each set that may link with a large one."""
    first, parts, differing = _levels(percent)
    low = np.searchsorted(first, np.maximum(sizes, boundary + 1), side="right") - 1
    high = np.searchsorted(first, sizes * 100 // percent, side="right") - 1
    high[sizes * 100 // percent <= boundary] = -1
    out_rows, out_keys = [], []
    for step in range(int(max(0, (high - low).max(initial=-1) + 1))):
        level = low + step
        use = (level <= high)[rows]
        row, name = rows[use], names[use]
        if not len(row):
            continue
        # Names are sorted within a row, so the shingles of a part are neighbours.
        part = ((name >> U64(32)) * parts[level][row].astype(np.uint64)) >> U64(32)
        begin = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])])
        held = np.diff(np.append(begin, len(row)))
        total = np.add.reduceat(mix(name), begin)
        row, part = row[begin], part[begin]
        # Parts with a single shingle say little. They count only for a set with so many of them, or of
        # empty parts, that a partner might agree on nothing else.
        strong = np.bincount(row[held > 1], minlength=len(sizes))
        weak = parts[level] - strong
        needs_weak = (weak >= parts[level] - differing[level]) & (sizes <= sure_size)
        keep = (held > 1) | needs_weak[row]
        label = level[row].astype(np.uint64) * U64(1 << 40) + part
        out_rows.append(row[keep])
        out_keys.append(combine(total[keep], label[keep]))
        for r in np.flatnonzero(needs_weak & (level <= high) & (sizes > 0)):
            empty = np.setdiff1d(np.arange(parts[level[r]]), part[row == r]).astype(np.uint64)
            out_rows.append(np.full(len(empty), r))
            out_keys.append(combine(np.zeros(len(empty), np.uint64), U64(int(level[r]) << 40) + empty))
    if not out_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(out_rows), np.concatenate(out_keys)


def _subset_keys(names: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Name and size of each subset of a small set that a linked partner could share with it."""
    spread = [int(x) for x in mix(names)]
    total = sum(spread)
    for drop in range(_dropped(len(names), percent) + 1):
        for gone in combinations(spread, drop):
            yield (total - sum(gone)) & 0xFFFFFFFFFFFFFFFF, len(names) - drop


def _list_keys(width: int, percent: int, sure_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    boundary = size_boundary(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in (b.slice(at, LISTED_ROWS) for b in batches for at in range(0, len(b), LISTED_ROWS)):
            seen: set[tuple[int, int]] = set()
            part_ids, part_keys, small = [], [], []
            for batch, data, offsets in text_slices(iter([whole_batch])):
                rows, names = shingle_sets(data, offsets, width)
                sizes, one, two = _set_names(rows, names, len(batch))
                # Equal sets are linked elsewhere; one of each batch is enough here.
                new = np.zeros(len(batch), bool)
                for r, pair in enumerate(zip(one.tolist(), two.tolist(), strict=True)):
                    if sizes[r] and pair not in seen:
                        seen.add(pair)
                        new[r] = True
                ids = batch.column("doc_id").to_numpy()
                ends = np.cumsum(sizes)
                for r in np.flatnonzero(new & (sizes <= boundary)):
                    small += [(key, common, sizes[r], ids[r]) for key, common in
                              _subset_keys(names[ends[r] - sizes[r]:ends[r]], percent)]
                keep = new[rows]
                row, key = _part_keys(rows[keep], names[keep], np.where(new, sizes, 0), percent, boundary, sure_size)
                part_ids.append(ids[row])
                part_keys.append(key)
            if not part_ids:
                continue
            ids, keys = np.concatenate(part_ids), np.concatenate(part_keys)
            order = np.lexsort((ids, keys))
            ids, keys = ids[order], keys[order]
            opens = np.ones(len(keys), bool)
            opens[1:] = keys[1:] != keys[:-1]
            yield _key_rows(keys[opens], 0, 0, ids[opens], None)
            if not opens.all():
                # Agreement inside the batch is settled here, and each pair is passed on once.
                head = ids[opens][np.cumsum(opens) - 1]
                pairs = np.unique(np.stack([ids[~opens], head[~opens]]), axis=1)
                pairs = pairs[:, pairs[0] != pairs[1]]
                yield _key_rows(mix(pairs[0].astype(np.uint64)), 0, 0, pairs[0], pairs[1])
            if small:
                key, common, size, doc = (np.array(c) for c in zip(*small, strict=True))
                yield _key_rows(key.astype(np.uint64), common, size, doc, None)
    return run


def _key_rows(key: np.ndarray, common: np.ndarray | int, size: np.ndarray | int, ids: np.ndarray,
              peer: np.ndarray | None) -> pa.RecordBatch:
    fill = lambda x, kind: pa.array(np.broadcast_to(np.asarray(x), len(key)), kind)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), fill(common, pa.int32()), fill(size, pa.int64()), pa.array(ids, pa.int64()),
         pa.nulls(len(key), pa.int64()) if peer is None else pa.array(peer, pa.int64())],
        names=["key", "common", "size", "doc_id", "peer"])


def _pair_with_smallest(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join every row with the first (smallest) set under its key.

    Under a shared subset that decides the link: exact. Under a shared part it makes a candidate.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            key, common, size, ids = (batch.column(i).to_numpy() for i in range(4))
            if not len(key):
                continue
            settled = batch.column("peer").is_valid().to_numpy(zero_copy_only=False)
            peer = batch.column("peer").fill_null(0).to_numpy()
            opens = np.ones(len(key), bool)
            opens[1:] = (key[1:] != key[:-1]) | (common[1:] != common[:-1])
            opens[0] = last is None or (key[0], common[0]) != last[:2]
            at = np.cumsum(opens)
            heads = np.concatenate([[0 if last is None else last[2]], ids[opens]])
            head_sizes = np.concatenate([[0 if last is None else last[3]], size[opens]])
            head, head_size = heads[at], head_sizes[at]
            last = (key[-1], common[-1], head[-1], head_size[-1])
            links = (common == 0) | (100 * common >= percent * (size + head_size - common))
            use = settled | (~opens & links & (ids != head))
            a, b, exact = ids[use], np.where(settled, peer, head)[use], (common > 0)[use]
            if len(a):
                found = np.unique(np.stack([a, b, exact]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0]), pa.array(found[1]), pa.array(found[2].astype(bool))], names=["a", "b", "exact"])
    return run


def _read_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(iter([batch.filter(batch.column("family").is_valid())])):
                row, names = shingle_sets(data, offsets, width)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(rows)))])
                sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("family", "block", "blocks", "doc_id")), sets],
                    names=["family", "block", "blocks", "doc_id", "shingles"])
    return run


def _overlap_links(ids: np.ndarray, ends: np.ndarray, names: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is linked in one family, by scanning inverted lists.

    Each set scans once; what it links with is reached through it and needs no second link.
    """
    count = len(ids)
    sizes = np.diff(ends)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(names, kind="stable")
    opens = np.ones(len(names), bool)
    opens[1:] = names[order][1:] != names[order][:-1]
    lists = np.append(np.flatnonzero(opens), len(names))
    which = np.empty(len(names), np.int64)
    which[order] = np.cumsum(opens) - 1
    holders = owner[order]
    length = np.diff(lists)
    links, reached = [], np.zeros(count, bool)
    for start in range(count):
        if reached[start]:
            continue
        reached[start] = True
        queue = [start]
        while queue:
            at = queue.pop()
            mine = which[ends[at]:ends[at + 1]]
            mine = mine[length[mine] > 1]
            if not len(mine):
                continue
            overlap = np.zeros(count, np.int64)
            for some in np.array_split(mine, 1 + int(length[mine].sum()) // (1 << 22)):
                spans = length[some]
                index = np.arange(spans.sum()) + np.repeat(lists[some] - np.cumsum(spans) + spans, spans)
                overlap += np.bincount(holders[index], minlength=count)
            linked = 100 * overlap >= percent * (sizes[at] + sizes - overlap)
            fresh = np.flatnonzero(linked & ~reached)
            reached[fresh] = True
            queue += fresh.tolist()
            links += [(int(ids[at]), int(ids[x])) for x in fresh]
    return links


def _scan_families(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def settle(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        sets = table.column("shingles").combine_chunks()
        ends = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        names = sets.flatten().to_numpy()
        groups = [table.column(c).to_numpy() for c in ("family", "low", "high")]
        ids = table.column("doc_id").to_numpy()
        opens = np.ones(len(ids), bool)
        opens[1:] = np.logical_or.reduce([g[1:] != g[:-1] for g in groups])
        cuts = np.append(np.flatnonzero(opens), len(ids))
        links = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                links += _overlap_links(ids[a:b], ends[a:b + 1] - ends[a], names[ends[a]:ends[b]], percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            groups = np.stack([batch.column(c).to_numpy() for c in ("family", "low", "high")])
            change = np.flatnonzero(np.any(groups[:, 1:] != groups[:, :-1], axis=0)) + 1
            cut = int(change[-1]) if len(change) else 0
            if cut or (held and last != tuple(groups[:, 0])):
                yield settle([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
            last = tuple(groups[:, -1])
        if held:
            yield settle(held)
    return run


def similar_components(documents: DataFrame, width: int = 3, percent: int = 90, sure_size: int = ALL_SIZES) -> DataFrame:
    """Groups of documents that links of at least ``percent`` Jaccard similarity connect.

    ``documents`` has a unique long ``doc_id`` and a ``text``. Returns for each document its number of
    distinct ``width``-word shingles and ``component_id``, the smallest id it can reach. Words are
    split at white space and compared without ASCII case. A document with fewer words has one shingle,
    its whole sequence; one without words (or a NULL text) has none and links with nothing.

    No link is missed among sets of up to ``sure_size`` shingles, by default all. At low similarities this
    guarantee makes large sets agree on single shingles, which ties unrelated documents into one huge
    family. With a bound, larger sets are compared only where they agree on two shingles of a part. A
    pair right at the threshold then has several such parts; the chance of none is about 1 in 10,000 at
    40 shingles and vanishes for longer texts.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    sets = texts.mapInArrow(_describe(width), _SETS).checkpoint()
    equal = (sets.where("n_shingles > 0").groupBy("n_shingles", "name1", "name2")
             .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    copies = (sets.join(equal.where("copies > 1"), ["n_shingles", "name1", "name2"])
              .where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).checkpoint())
    found = (texts.mapInArrow(_list_keys(width, percent, sure_size), _KEYS)
             .repartition("key").sortWithinPartitions("key", "common", "size", "doc_id")
             .mapInArrow(_pair_with_smallest(percent), _LINKS).distinct().checkpoint())

    families = connected_components(found.where("not exact").select("a", "b").union(copies))
    members = (families.join(copies.select(F.col("a").alias("node")), "node", "left_anti")
               .join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    sizes = (members.groupBy("component").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n"))
             .where("n > 1").select("component", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    members = members.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    overlaps = (texts.join(members, "doc_id", "left")
                .mapInArrow(_read_sets(width), "family long, block int, blocks int, doc_id long, shingles array<long>")
                .select("family", "block", "doc_id", "shingles", other)
                .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        "doc_id", "shingles")
                .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
                .mapInArrow(_scan_families(percent), "a long, b long"))
    # Stored first: the component search would else run in the same tasks, with a second Python worker for each,
    # and an executor keeps its workers for all later stages.
    overlaps = overlaps.checkpoint()

    links = overlaps.union(found.where("exact").select("a", "b")).union(copies)
    components = connected_components(links)
    return (sets.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_similar(documents: DataFrame, width: int = 5, percent: int = 80, sure_size: int = 40) -> DataFrame:
    """The documents with one of each similar group kept: the one with the smallest id."""
    groups = similar_components(documents, width, percent, sure_size).where("doc_id = component_id").select("doc_id")
    return documents.join(groups, "doc_id", "left_semi")
