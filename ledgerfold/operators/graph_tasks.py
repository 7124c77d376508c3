"""Executor-side contraction of a partition of graph edges. ``graph`` distributes the work."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Approximate number of edges a task buffers in memory, regardless of partition size.
EDGES_AT_ONCE = 500_000


def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process the edges in chunks and yield a ``root`` for each node in each chunk."""
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += len(batch)
        if edge_count >= EDGES_AT_ONCE:
            yield _find_roots(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _find_roots(pa.Table.from_batches(chunk))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within ``edges``."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(nodes))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
