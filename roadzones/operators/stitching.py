"""Ring assembly steps that run inside a task, vectorized over all relations or rings in an Arrow batch.

Way ``i`` has endpoints ``2i`` and ``2i + 1``. An endpoint's *mate* is the endpoint it is matched with, or -1.
"""

import numpy as np
import pyarrow as pa

from roadzones.functions import batches

_NEIGHBOURS = 8


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def _pair_ends_at_nodes(
    relation_idx: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair up the endpoints at each node. Return each endpoint's mate and the degree of its node."""
    order = np.lexsort((node_ids, relation_idx))
    group_sizes = np.diff(
        np.flatnonzero(_run_starts(relation_idx[order], node_ids[order])),
        append=len(order),
    )
    group_idx, offsets = batches.repeat_indices(group_sizes)
    mates = np.full(len(order), -1)
    degrees = np.empty(len(order), np.int64)
    second = np.flatnonzero(offsets % 2 == 1)
    mates[order[second]], mates[order[second - 1]], degrees[order] = (
        order[second - 1],
        order[second],
        group_sizes[group_idx],
    )
    return mates, degrees


def _bridge_gaps(
    mates: np.ndarray,
    relation_idx: np.ndarray,
    coords: np.ndarray,
    is_segment: np.ndarray,
) -> None:
    """Pair unmatched endpoints that are mutual nearest neighbours until none remain, updating ``mates`` in place.

    A two-node way is closed on itself only as a last resort. Each endpoint is compared only with its
    neighbours in x and y sort order, which avoids quadratic work.
    """
    while len(unmatched := np.flatnonzero(mates < 0)):
        orders = [
            unmatched[np.lexsort((axis[unmatched], relation_idx[unmatched]))]
            for axis in (coords.real, coords.imag)
        ]
        pairs = np.hstack(
            [
                (order[:-offset], order[offset:])
                for order in orders
                for offset in range(1, _NEIGHBOURS + 1)
            ]
        )
        a, b = pairs[:, relation_idx[pairs[0]] == relation_idx[pairs[1]]]
        # Break ties pseudo-randomly; otherwise a sequence of equal gaps would be bridged one per iteration.
        rank = np.lexsort(
            (
                np.sin(a + b * np.pi),
                np.abs(coords[a] - coords[b]),
                (a == b ^ 1) & is_segment[a],
            )
        ).argsort()
        best_rank = np.full(len(mates), len(rank))
        np.minimum.at(best_rank, np.concatenate([a, b]), np.tile(rank, 2))
        is_mutual = (best_rank[a] == rank) & (best_rank[b] == rank)
        mates[a[is_mutual]], mates[b[is_mutual]] = b[is_mutual], a[is_mutual]


def _rank_chains(mates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each way's chain ID, rank within the chain and reversed flag by pointer jumping."""
    endpoints = np.arange(len(mates))
    matched = np.flatnonzero(mates >= 0)
    chain_ids = batches.label_components(
        len(mates) // 2, matched // 2, mates[matched] // 2
    )
    # Break each cycle before its lowest-numbered way.
    cycle_starts = 2 * np.setdiff1d(chain_ids, chain_ids[endpoints[mates < 0] // 2])
    mates = mates.copy()
    mates[mates[cycle_starts]] = mates[cycle_starts] = -1

    # For a traversal entering a way at a given endpoint, ``origin`` converges to the chain's entry endpoint.
    origin = np.where(mates < 0, endpoints, mates ^ 1)
    rank = (mates >= 0).astype(np.int64)
    while (origin[origin] != origin).any():
        origin, rank = origin[origin], rank + rank[origin]
    is_reversed = origin[1::2] < origin[::2]
    return chain_ids, rank[endpoints[::2] + is_reversed], is_reversed


def stitch_ways(members: pa.ListArray, bridge_gaps: bool) -> pa.StructArray:
    """Stitch each relation's ways end to end.

    Expects sorted ``way, is_segment, ends`` structs, where ``ends`` holds two ``ref, x, y`` endpoints.
    Returns ``closed`` (whether every end node has degree two) and the traversal ``steps``.
    """
    way_counts = members.value_lengths().to_numpy()
    way_ids, is_segment, endpoints = members.flatten().flatten()
    node_ids, lon, lat = (
        endpoints.flatten().field(name).to_numpy() for name in ("ref", "x", "y")
    )
    parent_idx, member_idx = batches.repeat_indices(way_counts)
    relation_idx = np.repeat(parent_idx, 2)
    mates, degrees = _pair_ends_at_nodes(relation_idx, node_ids)
    if bridge_gaps:
        lon_scale = np.cos(
            np.radians(
                np.bincount(relation_idx, lat) / np.bincount(relation_idx).clip(1)
            )
        )[relation_idx]
        _bridge_gaps(
            mates,
            relation_idx,
            lon * lon_scale + 1j * lat,
            np.repeat(np.asarray(is_segment), 2),
        )
    chain_ids, rank, is_reversed = _rank_chains(mates)
    fields = {
        "way": way_ids,
        "ring_no": member_idx[chain_ids],
        "seq_no": rank,
        "reversed": is_reversed,
    }
    steps = pa.StructArray.from_arrays(fields.values(), list(fields))
    is_closed = np.bincount(relation_idx, degrees != 2, len(way_counts)) == 0
    return pa.StructArray.from_arrays(
        [is_closed, batches.to_list_array(steps, way_counts)], ["closed", "steps"]
    )


def split_loops(rings: pa.Array) -> pa.Array:
    """Split each closed ring into closed loops without repeated vertices, innermost first."""
    coords, ring_sizes = batches.from_rings(rings)
    ring_idx = batches.repeat_indices(ring_sizes)[0]
    loop_chunks = [(coords[:0], ring_idx[:0], ring_idx[:0])]
    while True:
        order = np.lexsort((coords.imag, coords.real, ring_idx))
        duplicates = np.flatnonzero(~_run_starts(ring_idx[order], coords[order]))
        if not len(duplicates):
            break
        end_order = np.argsort(order[duplicates])
        starts, ends = order[duplicates - 1][end_order], order[duplicates][end_order]
        is_innermost = starts >= np.concatenate([[0], ends[:-1]])
        starts, lengths = starts[is_innermost], (ends - starts + 1)[is_innermost]
        loop_idx, offsets = batches.repeat_indices(lengths)
        loop_chunks.append(
            (coords[starts[loop_idx] + offsets], lengths, ring_idx[starts])
        )
        coords, ring_idx = (
            np.delete(values, (starts[loop_idx] + offsets)[offsets > 0])
            for values in (coords, ring_idx)
        )

    vertices, lengths, parent_idx = map(np.concatenate, zip(*loop_chunks))
    loops = batches.to_rings(vertices, lengths).take(
        np.argsort(parent_idx, kind="stable")
    )
    return batches.to_list_array(
        loops, np.bincount(parent_idx, minlength=len(ring_sizes))
    )
