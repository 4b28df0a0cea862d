"""Link roads with the same name into streets, and measure contiguous runs along them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from roadzones.functions.geometry import EPSILON, double
from roadzones.operators.chains import order_chains, pair_endpoints
from roadzones.operators.intervals import (
    explode_sections,
    find_interval_gaps,
    has_length,
    merge_intervals,
)
from roadzones.operators.shapes import columns_except
from roadzones.runtime import materialize

# Streets are partitioned into sections whose length is this multiple of the run length limit.
_SECTION_LENGTH_FACTOR = 4


def link_streets(roads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Link lines with ``fid, name`` into ordered streets where exactly two endpoints with the same name meet.

    Returns ``fid, length_m, street_id, is_ring, seq_no, reversed, offset_m, street_length_m``.
    """
    roads = roads.withColumn("piece", struct("fid", *by))
    template = "named_struct('at_tail', {}, 'x', {v}.x, 'y', {v}.y)"
    endpoints_expr = f"array({template.format('false', v='stored[0]')}, {template.format('true', v='element_at(stored, -1)')})"
    endpoints = roads.filter("name IS NOT NULL").selectExpr(
        *by, "piece", "name", f"inline({endpoints_expr})"
    )
    chains = order_chains(
        roads.selectExpr("piece", "length_m AS length"),
        pair_endpoints(endpoints, "x", "y", "name", *by),
    )
    return chains.selectExpr(
        "piece.*",
        "length AS length_m",
        "chain.fid AS street_id",
        "is_ring",
        "int(seq_no) AS seq_no",
        "reversed",
        "offset AS offset_m",
        "chain_length AS street_length_m",
    )


class Streets:
    """Finds short runs along streets of any length.

    Streets are partitioned into overlapping sections, so each section can independently evaluate every
    short run that starts in it. Circular streets are unrolled three times so that runs can wrap around.
    """

    def __init__(self, roads: DataFrame, by: Sequence[str] = ()) -> None:
        self.road = [*by, "fid"]
        self.street = [*by, "street_id"]
        self.places = materialize(link_streets(roads, by))

    def _sections(self, intervals: DataFrame, limit_m: float) -> DataFrame:
        wrap_offsets = (
            "IF(is_ring, array(-street_length_m, 0D, street_length_m), array(0D))"
        )
        street_intervals = (
            intervals.join(self.places, self.road)
            .selectExpr("*", f"explode({wrap_offsets}) AS lap")
            .selectExpr(
                *self.street,
                "street_length_m",
                "offset_m + IF(reversed, length_m - to_m, from_m) + lap AS from_m",
                "offset_m + IF(reversed, length_m - from_m, to_m) + lap AS to_m",
            )
        )
        return explode_sections(
            street_intervals, _SECTION_LENGTH_FACTOR * limit_m, limit_m + 1
        ).filter("section >= 0")

    def _on_roads(self, runs: DataFrame, limit_m: float) -> DataFrame:
        """Split the short runs that start in their own section back into per-road intervals."""
        start = f"(from_m + {EPSILON})"
        starts_in_section = f"floor({start} / {double(_SECTION_LENGTH_FACTOR * limit_m)}) = section AND {start} < street_length_m"
        short_runs = runs.filter(
            f"{starts_in_section} AND to_m - from_m < {double(limit_m)}"
        )
        wrap_offsets = (
            "IF(to_m > street_length_m, array(0D, street_length_m), array(0D))"
        )
        unwrapped = short_runs.selectExpr(
            "*", f"explode({wrap_offsets}) AS lap"
        ).selectExpr(
            *self.street,
            "to_m - from_m AS run_m",
            "from_m - lap AS from_m",
            "to_m - lap AS to_m",
        )
        road_spans = self.places.selectExpr(
            "*", "offset_m AS from_m", "offset_m + length_m AS to_m"
        )
        pairs = explode_sections(unwrapped, limit_m).join(
            explode_sections(road_spans, limit_m).drop("from_m", "to_m"),
            [*self.street, "section"],
        )
        clamped_from = f"IF(from_m - offset_m < {EPSILON}, 0D, from_m - offset_m)"
        clamped_to = (
            f"IF(to_m - offset_m > length_m - {EPSILON}, length_m, to_m - offset_m)"
        )
        return (
            pairs.filter(
                f"section = floor(greatest(from_m, offset_m) / {double(limit_m)})"
            )
            .selectExpr(
                *self.road,
                f"IF(reversed, length_m - {clamped_to}, {clamped_from}) AS from_m",
                f"IF(reversed, length_m - {clamped_from}, {clamped_to}) AS to_m",
                "run_m",
                f"run_m > street_length_m - {EPSILON} AS whole_street",
            )
            .filter(has_length())
        )

    def short_gaps(self, intervals: DataFrame, limit_m: float) -> DataFrame:
        """Return gaps shorter than ``limit_m`` as per-road intervals, with the total gap length in ``run_m``."""
        gaps = find_interval_gaps(
            self._sections(intervals, limit_m), [*self.street, "section"]
        )
        return self._on_roads(gaps, limit_m).drop("whole_street")

    def short_runs(self, intervals: DataFrame, limit_m: float) -> DataFrame:
        """Return the intervals in contiguous runs whose total length ``run_m`` is less than ``limit_m``."""
        runs = merge_intervals(
            self._sections(intervals, limit_m), [*self.street, "section"]
        )
        covers_full_ring = f"to_m - from_m > street_length_m + {EPSILON}"
        clamped_runs = runs.selectExpr(
            *columns_except(runs, "from_m", "to_m"),
            f"IF({covers_full_ring}, 0D, from_m) AS from_m",
            f"IF({covers_full_ring}, street_length_m, to_m) AS to_m",
        )
        return self._on_roads(clamped_runs, limit_m)

    def fill_gaps(self, intervals: DataFrame, limit_m: float) -> DataFrame:
        """Merge the intervals, filling gaps shorter than ``limit_m`` between them."""
        gaps = self.short_gaps(intervals, limit_m).drop("run_m")
        return merge_intervals(intervals.unionByName(gaps), self.road)
