"""Array helpers for processing Arrow batches inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_UNITS_PER_METRE = 2.0**30


def column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def positions(table: pa.Table, x: str, y: str) -> np.ndarray:
    """Combine two coordinate columns into an array of complex numbers."""
    return column(table, x) + 1j * column(table, y)


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based position of each repeat."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def assign_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based group id for each row of a table sorted by ``keys``."""
    key_changed = np.any(
        [values[1:] != values[:-1] for values in (column(table, key) for key in keys)],
        axis=0,
    )
    return np.concatenate([[0], np.cumsum(key_changed)])


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int, keys: Sequence[str] = ()
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of about ``chunk_size`` rows, never splitting a run of equal ``keys``."""
    buffered = None
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        table = pa.Table.from_batches([chunk])
        buffered = table if buffered is None else pa.concat_tables([buffered, table])
        if buffered.num_rows >= chunk_size:
            group_ids = assign_group_ids(buffered, keys) if keys else None
            split_index = (
                int(np.searchsorted(group_ids, group_ids[-1]))
                if keys
                else buffered.num_rows
            )
            if split_index:
                yield buffered.slice(0, split_index)
                buffered = buffered.slice(split_index)
    if buffered is not None and buffered.num_rows:
        yield buffered


def to_list_array(
    values: pa.Array, counts: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Pack consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
        values,
        mask=null_mask,
    )


def segmented_cumsum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute cumulative sums of integers within consecutive segments of the given sizes."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[1:] - np.repeat(sums[np.cumsum(counts) - counts], counts)


def to_rings(
    vertices: np.ndarray,
    counts: np.ndarray,
    null_mask: pa.Array | None = None,
    **extra_fields: np.ndarray,
) -> pa.Array:
    fields = {"x": vertices.real.copy(), "y": vertices.imag.copy(), **extra_fields}
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)), counts, null_mask
    )


def from_rings(rings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all vertices as complex numbers, and the vertex count of each ring."""
    x, y = (
        values.to_numpy(zero_copy_only=False)
        for values in rings.flatten().flatten()[:2]
    )
    return x + 1j * y, rings.value_lengths().fill_null(0).to_numpy()


def map_vertices(
    geometries: pa.ListArray, transform: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    """Apply ``transform`` to all vertices of rings, or of lists of rings, in one vectorised call."""
    if pa.types.is_list(geometries.type.value_type):
        sizes = geometries.value_lengths().fill_null(0).to_numpy()
        return to_list_array(
            map_vertices(geometries.flatten(), transform), sizes, geometries.is_null()
        )
    vertices, sizes = from_rings(geometries)
    return to_rings(transform(vertices), sizes, geometries.is_null())


def add_measures(rings: pa.ListArray) -> pa.Array:
    """Add the cumulative distance ``m`` to each vertex, summed in fixed point so it is independent of batching."""
    vertices, sizes = from_rings(rings)
    edge_lengths = np.abs(np.diff(vertices, prepend=0)) * (repeat_indices(sizes)[1] > 0)
    scaled_measures = segmented_cumsum(
        np.rint(edge_lengths * _UNITS_PER_METRE).astype(np.int64), sizes
    )
    return to_rings(
        vertices, sizes, rings.is_null(), m=scaled_measures / _UNITS_PER_METRE
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given the edges ``(src, dst)``."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src][unmerged]
        dst = parent[dst][unmerged]
    return parent


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in an edge list, and the smallest id in each node's connected component."""
    ids, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return (
        ids,
        ids[label_components(len(ids), inverse[: len(src)], inverse[len(src) :])],
    )


def distance_to_edges(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    edge, offset = end - start, point - start
    length_squared = np.maximum(edge.real**2 + edge.imag**2, np.finfo(float).tiny)
    residual = (
        offset
        - np.clip(
            (offset.real * edge.real + offset.imag * edge.imag) / length_squared, 0, 1
        )
        * edge
    )
    return np.sqrt(residual.real**2 + residual.imag**2)
