"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import shared_dir

#: Links that a task contracts at a time (16 bytes each).
HELD_LINKS = 1 << 21


def _stars(u: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
    """The same connections as one link from every id to the smallest it reaches through these links."""
    nodes, index = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = index[:len(u)], index[len(u):]
    root = np.arange(len(nodes))
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            break
        np.minimum.at(root, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (root[root] != root).any():
            root = root[root]
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(nodes[root[child]])], names=["u", "v"])


def _contract(grouped: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Contract the links of a task in portions; ``grouped`` rows keep the links of one ``u`` together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            if sum(h.shape[1] for h in held) > HELD_LINKS:
                u, v = np.concatenate(held, axis=1)
                cut = len(u)
                if grouped:
                    other = np.flatnonzero(u != u[-1])
                    cut = int(other[-1]) + 1 if len(other) else 0
                if cut:
                    yield _stars(u[:cut], v[:cut])
                held = [np.stack([u[cut:], v[cut:]])]
        if held:
            yield _stars(*np.concatenate(held, axis=1))
    return run


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``node, component``.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and self-links do not matter, and
    ids without a link to another id do not appear in the result. Tasks first contract the links they
    hold. Then each round links every id to the smallest neighbour of its neighbour and contracts all
    links of an id together, until nothing changes. An id has one link per contracting task at most, so no
    id is too popular for a task. Every round is checkpointed to shared storage, so a lost executor
    costs no earlier round.
    """
    shared_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
             .mapInArrow(_contract(grouped=False), "u long, v long").checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v").distinct()))
        seen = state
        lowest = edges.groupBy(F.col("u").alias("parent")).agg(F.min("v").alias("m"))
        edges = (edges.join(lowest, F.col("v") == F.col("parent"), "left").select("u", F.coalesce("m", "v").alias("v"))
                 .repartition("u").sortWithinPartitions("u")
                 .mapInArrow(_contract(grouped=True), "u long, v long").checkpoint())
