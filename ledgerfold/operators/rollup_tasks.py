"""Executor-side merging of partial aggregates per Arrow batch. ``rollup`` distributes the work."""

from collections.abc import Iterator

import pyarrow as pa

# Maps each mergeable metric to the aggregate function that merges its partial values.
METRIC_MERGE_FUNCTIONS = {
    "total_usd_amount": "sum",
    "total_tnx_count": "sum",
    "first_occur_date": "min",
    "last_tnx_date": "max",
}


def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the metrics within each batch, grouping by all non-metric columns."""
    for batch in batches:
        names = batch.schema.names
        keys = [name for name in names if name not in METRIC_MERGE_FUNCTIONS]
        groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
        merged = groups.aggregate(list(METRIC_MERGE_FUNCTIONS.items()))
        columns = [
            merged[name if name in keys else f"{name}_{METRIC_MERGE_FUNCTIONS[name]}"]
            for name in names
        ]
        yield from pa.table(columns, names=names).cast(batch.schema).to_batches()
