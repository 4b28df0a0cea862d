"""Order linked pieces along their chains using pointer jumping (Wyllie, 1979).

Each piece holds a predecessor pointer for both directions, and each self-join doubles the distance
it spans. A chain of n pieces takes O(log n) joins and is never collected into a single task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from roadzones.runtime import materialize, materialize_step

_JUMPS_PER_STEP = 2


def pair_endpoints(endpoints: DataFrame, *location_cols: str) -> DataFrame:
    """Link endpoints ``piece, at_tail`` wherever exactly two share a location. Return the pairs as ``a, b``."""
    endpoint = struct("piece", "at_tail")
    nodes = endpoints.groupBy(*location_cols).agg(
        F.count("*").alias("_ends"),
        F.min(endpoint).alias("a"),
        F.max(endpoint).alias("b"),
    )
    return nodes.filter("_ends = 2").select("a", "b")


def _init_pointers(pieces: DataFrame, links: DataFrame) -> DataFrame:
    """Build the initial pointer state: one row per piece and direction, covering only that piece.

    ``hops`` and ``span`` are the count and total length of the visited pieces, ``earliest`` is the farthest one
    and ``behind`` its predecessor. ``low`` is the visited piece with the lowest id, with the hops and span up to it.
    """
    entry_template = "named_struct('walk', {}, 'behind', {})"
    walk_template = "named_struct('piece', {0}.piece, 'reversed', {1}{0}.at_tail)"
    entries = (
        entry_template.format(
            walk_template.format(side, ""), walk_template.format(other, "NOT ")
        )
        for side, other in ("ab", "ba")
    )
    predecessors = links.selectExpr(f"inline(array({', '.join(entries)}))")
    directed_pieces = pieces.selectExpr(
        "piece", "length", "explode(array(false, true)) AS reversed"
    )
    return (
        directed_pieces.selectExpr("struct(piece, reversed) AS walk", "length")
        .join(predecessors, "walk", "left")
        .selectExpr(
            "walk",
            "length",
            "behind",
            "walk.piece AS earliest",
            "1L AS hops",
            "length AS span",
            "named_struct('walk', walk, 'hops', 1L, 'span', length) AS low",
            "double(NULL) AS ring_length",
        )
    )


def _jump_pointers(pointers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Merge each row's state with its predecessor's. A ring is detected when the lowest piece id repeats."""
    predecessors = lookup.selectExpr(
        "walk AS _next", "struct(behind, earliest, hops, span, low) AS far"
    )
    # Finished rows join to themselves to avoid skew on a NULL join key.
    joined = pointers.withColumn("_next", coalesce("behind", "walk")).join(
        predecessors, "_next"
    )
    predecessor_low = "named_struct('walk', far.low.walk, 'hops', hops + far.low.hops, 'span', span + far.low.span)"
    updates = {
        "behind": "IF(far.low.walk = low.walk, NULL, far.behind)",
        "earliest": "far.earliest",
        "hops": "hops + far.hops",
        "span": "span + far.span",
        "low": f"least(low, {predecessor_low})",
        "ring_length": "IF(far.low.walk = low.walk, span + far.low.span - low.span, NULL)",
    }
    update_exprs = (
        f"IF(behind IS NULL, {name}, {update}) AS {name}"
        for name, update in updates.items()
    )
    return joined.selectExpr("walk", "length", *update_exprs)


def order_chains(pieces: DataFrame, links: DataFrame) -> DataFrame:
    """Order the pieces ``piece, length`` along the chains defined by ``links`` (see ``pair_endpoints``).

    An open chain starts at the end with the lower piece id. A ring or isolated piece is traversed
    forwards from its lowest piece id. Adds ``chain, is_ring, seq_no, reversed, offset, chain_length``,
    where ``chain`` is the lowest piece id and ``offset`` is the total length of the preceding pieces.
    """
    pointers = materialize(_init_pointers(pieces, links))
    for step in count():
        if pointers.filter("behind IS NOT NULL").isEmpty():
            break
        for _ in range(_JUMPS_PER_STEP):
            pointers = _jump_pointers(pointers, pointers)
        pointers = materialize_step(pointers, step)

    state = "struct(earliest, hops, span, low, ring_length)"
    both_directions = pointers.groupBy(col("walk.piece").alias("piece"), "length").agg(
        expr(f"min_by({state}, walk.reversed) AS along"),
        expr(f"max_by({state}, walk.reversed) AS against"),
    )
    oriented = both_directions.selectExpr(
        "*",
        "along.ring_length IS NOT NULL AS is_ring",
        "IF(is_ring, along.low.walk.reversed, against.earliest < along.earliest) AS reversed",
        "IF(reversed, against, along) AS view",
    )
    return oriented.selectExpr(
        "piece",
        "length",
        "least(along.low.walk.piece, against.low.walk.piece) AS chain",
        "is_ring",
        "IF(is_ring, view.low.hops, view.hops) AS seq_no",
        "reversed",
        "IF(is_ring, view.low.span, view.span) - length AS offset",
        "coalesce(view.ring_length, along.span + (against.span - length)) AS chain_length",
    )
