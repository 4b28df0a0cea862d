"""The stages of the eligibility analysis.

    roads, triggers -> segments -> zones -> mask -> candidates -> kept roads

A *segment* is the portion of one road within one trigger's radius. *Zones* are the segments, buffered by a
straight-line distance, plus the residential roads. The *mask* closes the gaps between zones. A *candidate* is
the portion of one main road inside the mask. It is kept if it is related to a segment, which excludes
roads that merely run parallel to a protected one. Residential roads are always kept in full.

In dense grid cells only, triggers are pruned to a small subset with the same coverage. Their
individual segments are computed only for roads whose result could depend on them.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from roadzones.functions import geometry as g
from roadzones.functions import tags
from roadzones.operators.dissolve import split_zones_by_density, prune_redundant_zones
from roadzones.operators.grid import find_nearby_keys, with_partner
from roadzones.operators.intervals import premerge_intervals, union_intervals
from roadzones.operators.morphology import Mask, clip_to_mask, close_gaps
from roadzones.operators.overlay import clip_to_zones, hatch_polygons
from roadzones.operators.pieces import (
    piece_rings_expr,
    collect_pieces,
    pieces_length,
    with_multiline_geom,
)
from roadzones.operators.proximity import edges_within
from roadzones.operators.selection import distinct_triggers, select_relevant_roads
from roadzones.operators.shapes import (
    EDGE_COLUMNS,
    MEASURED_EDGE_COLUMNS,
    as_lines,
    buffer_zones,
    with_derived_columns,
    line_edges,
    columns_except,
    trim_edges,
    with_bbox,
)
from roadzones.operators.streets import Streets
from roadzones.rules import DEFAULT_RULES, NOISE, SOCIAL, Rules
from roadzones.runtime import concurrently, materialize, stage_all
from roadzones.sources.tables import Layers

# The reason reported for each road category.
REASONS = {
    "residential": "Noise protection",
    "social": "Social facilities",
    "noise": "Noise protection",
    "gapfill": "Gap filling / Zone expansion",
}

_BOX_CELL_M = 512.0


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning NULL if it is missing."""
    return create_map(*(lit(text) for entry in mapping.items() for text in entry))[key]


def is_relevant_feature(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate matching the features of any layer that the analysis uses."""
    is_road = (col("geom.kind") == "LineString") & tags.is_road(rules)
    return (
        is_road & tags.passes_speed_rule(tags.tag("maxspeed"), rules)
    ) | tags.is_trigger(rules)


def _edges_within_radius(radius: str) -> str:
    return edges_within("edges", "other.edges", radius)


class Analysis:
    """A single run of the analysis. Each stage is computed lazily and cached.

    Features with different values in the ``by`` columns are processed independently, so one run can
    analyse many separate maps.
    """

    def __init__(
        self, layers: Layers, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
    ) -> None:
        self.rules = rules
        self.by = list(by)
        self.key = ["fid", *by]
        roads = select_relevant_roads(layers.lines, rules).select(
            *self.key, "osm_id", "name", "highway", "geom"
        )
        triggers = hatch_polygons(distinct_triggers(layers.features(), rules, by))
        # Stage as Parquet so column pruning skips the stored vertices in the many stages that need only the path.
        self.roads, self.triggers = stage_all(
            as_lines(roads, rules.metric_srid), triggers
        )
        self.residential_roads = self.roads.filter(tags.is_residential(rules))
        self.main_roads = self.roads.filter(~tags.is_residential(rules))

    def _clip(self, roads: DataFrame, zones: DataFrame) -> DataFrame:
        if not self.rules.residential_roads_trigger:
            roads = roads.filter(~tags.is_residential(self.rules))
        lines = roads.select(*self.key, "name", "path")
        return clip_to_zones(lines, zones.drop("copies"), on=self.by)

    def _near(
        self, df: DataFrame, targets: DataFrame, padding_m: float = 0
    ) -> DataFrame:
        """Prefilter to rows whose road may be within ``padding_m`` of any target's ``bbox``."""
        road_bboxes = with_bbox(self.roads.select(*self.key, "path"), "array(path)")
        return df.join(
            find_nearby_keys(road_bboxes, self.key, targets, padding_m, _BOX_CELL_M),
            self.key,
            "left_semi",
        )

    @cached_property
    def _by_density(self) -> tuple[DataFrame, DataFrame | None]:
        return split_zones_by_density(self.triggers, self.by)

    @property
    def _crowds(self) -> DataFrame | None:
        return self._by_density[1]

    @cached_property
    def _reached_outside_crowds(self) -> DataFrame:
        return materialize(self._clip(self.roads, self._by_density[0]))

    @cached_property
    def _roads_at_crowds(self) -> DataFrame:
        max_radius_m = max(self.rules.social_radius_m, self.rules.noise_radius_m)
        return materialize(
            self._near(
                self.roads, with_bbox(self._crowds, "rings"), max_radius_m + g.EPSILON
            )
        )

    @cached_property
    def _covered_by_crowds(self) -> DataFrame:
        intervals = self._clip(
            self._roads_at_crowds,
            prune_redundant_zones(self._crowds, [*self.by, "trigger_type"]),
        )
        return materialize(
            premerge_intervals(intervals, columns_except(intervals, "from_m", "to_m"))
        )

    @cached_property
    def reached(self) -> DataFrame:
        """All segments, as overlapping intervals on the edges of their roads."""
        intervals = self._reached_outside_crowds
        if self._crowds is not None:
            intervals = intervals.unionByName(
                materialize(self._clip(self._roads_at_crowds, self._crowds))
            )
        return intervals

    @cached_property
    def triggered(self) -> DataFrame:
        """Intervals with the same coverage per trigger type as ``reached``, using far fewer triggers in dense cells."""
        intervals = self._reached_outside_crowds.drop("trigger_fid")
        return (
            intervals
            if self._crowds is None
            else intervals.unionByName(self._covered_by_crowds)
        )

    def _as_shapes(self, intervals: DataFrame) -> DataFrame:
        """Group intervals by all attribute columns and aggregate them into ``edges`` and a ``bbox``."""
        grouped = trim_edges(intervals).groupBy(
            *columns_except(intervals, *MEASURED_EDGE_COLUMNS, "from_m", "to_m")
        )
        bbox = g.box(
            "min(least(x1, x2))",
            "min(least(y1, y2))",
            "max(greatest(x1, x2))",
            "max(greatest(y1, y2))",
        )
        edges = "sort_array(collect_list(struct(x1, y1, x2, y2)))"
        return grouped.agg(expr(f"{edges} AS edges"), expr(f"{bbox} AS bbox"))

    def _distinct_segments(self, intervals: DataFrame) -> DataFrame:
        shapes = with_derived_columns(
            self._as_shapes(intervals).drop("fid", "trigger_fid"),
            shape=g.fingerprint("array(edges)"),
        )
        return materialize(
            shapes.dropDuplicates(columns_except(shapes, "edges", "bbox")).drop("shape")
        )

    @cached_property
    def extended_zones(self) -> DataFrame:
        """Capsules around all triggered intervals, deduplicated across identical roads."""
        triggered_edges = trim_edges(
            union_intervals(self.triggered, [*MEASURED_EDGE_COLUMNS, *self.by])
        )
        return materialize(
            buffer_zones(
                triggered_edges.select(*self.by, *EDGE_COLUMNS), self.rules.extension_m
            )
        )

    @cached_property
    def raw_zones(self) -> DataFrame:
        residential_edges = line_edges(
            self.residential_roads.select(*self.by, "path")
        ).select(*self.by, *EDGE_COLUMNS)
        return self.extended_zones.unionByName(buffer_zones(residential_edges, 0))

    @cached_property
    def mask(self) -> Mask:
        return close_gaps(self.raw_zones, self.rules.closing_m, self.by)

    @cached_property
    def masked(self) -> DataFrame:
        """Main road intervals inside the mask, with gaps along streets filled if ``street_gap_m`` is set."""
        lines = self.main_roads.select(*self.key, "path")
        if self.rules.street_gap_m is None:
            return clip_to_mask(lines, self.mask)
        residential_intervals = self.residential_roads.selectExpr(
            *self.key, "0D AS from_m", "length_m AS to_m"
        )
        intervals, streets = concurrently(
            lines.sparkSession,
            lambda: materialize(
                clip_to_mask(lines, self.mask).unionByName(residential_intervals)
            ),
            lambda: Streets(self.roads, self.by),
        )
        return streets.fill_gaps(intervals, self.rules.street_gap_m).join(
            lines, self.key, "left_semi"
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Main roads with their ``pieces`` inside the mask, and those pieces' ``rings`` and ``bbox``.

        ``own_types`` lists the trigger types of the road's own segments, and is NULL if it has none.
        """
        pieces = self.masked.groupBy(*self.key).agg(collect_pieces())
        own_types = self.triggered.groupBy(*self.key).agg(
            collect_set("trigger_type").alias("own_types")
        )
        roads = self.main_roads.join(pieces, self.key).join(own_types, self.key, "left")
        return materialize(
            with_derived_columns(roads, rings=piece_rings_expr(), bbox=g.bbox("rings"))
        )

    def near_segments(
        self, candidates: DataFrame, where: str, search_m: float, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the key and ``on`` columns of candidates for which a segment ``other`` satisfies ``where``.

        Only considers segments that match on the join keys ``on`` and whose bounding box is within
        ``search_m`` of the candidate's.
        """
        edges = g.edge_array("rings")
        search_bbox = g.pad_box("bbox", g.double(search_m + g.EPSILON))
        attribute_cols = dict.fromkeys([*self.key, "name", *on])
        query_shapes = candidates.selectExpr(
            *attribute_cols, f"{edges} AS edges", f"{search_bbox} AS bbox"
        )
        spatial_semi_join = partial(
            with_partner, where=where, cell_size=_BOX_CELL_M, on=[*self.by, *on]
        )
        intervals = self._near(self._reached_outside_crowds, query_shapes)
        if self._crowds is not None:
            # Prefilter: a segment can match only if its road's combined coverage also satisfies the predicate.
            coarse_matches = spatial_semi_join(
                materialize(self._as_shapes(self._covered_by_crowds)), query_shapes
            )
            roads = materialize(
                self._roads_at_crowds.join(coarse_matches, self.key, "left_semi")
            )
            intervals = intervals.unionByName(self._clip(roads, self._crowds))
        return spatial_semi_join(
            query_shapes, self._distinct_segments(intervals)
        ).select(*self.key, *on)

    def with_namesake(self, candidates: DataFrame, within_m: float) -> DataFrame:
        """Return the keys of candidates at most ``within_m`` from a segment on a road with the same name."""
        return self.near_segments(
            candidates, _edges_within_radius(g.double(within_m)), within_m, ["name"]
        ).drop("name")

    @cached_property
    def _related(self) -> DataFrame:
        """Keys of candidates that have no segment of their own but are related to another road's segment."""
        untriggered = self.candidates.filter("own_types IS NULL")
        is_touching = _edges_within_radius(g.double(self.rules.contact_m))
        if self.rules.same_name_m is None:
            return self.near_segments(
                untriggered, f"name = other.name OR {is_touching}", 0
            )
        name_matches = self.with_namesake(untriggered, self.rules.same_name_m)
        return self.near_segments(untriggered, is_touching, self.rules.contact_m).union(
            name_matches
        )

    @cached_property
    def kept(self) -> DataFrame:
        """Candidates that are related to a segment."""
        related_keys = materialize(self._related)
        related_candidates = self.candidates.filter("own_types IS NULL").join(
            related_keys, self.key, "left_semi"
        )
        return self.candidates.filter("own_types IS NOT NULL").unionByName(
            related_candidates
        )

    @cached_property
    def dropped(self) -> DataFrame:
        """Candidates that are not related to any segment."""
        related_keys = self._related
        return materialize(
            self.candidates.filter("own_types IS NULL").join(
                related_keys, self.key, "left_anti"
            )
        )

    @cached_property
    def _categorized(self) -> DataFrame:
        """Kept candidates with their ``category``.

        Nearby segments are searched only for missing trigger types, and only if the road has no social segment.
        """
        social_radius_m = self.rules.social_radius_m
        noise_radius_m = self.rules.noise_radius_m
        kept_roads = self.kept.withColumn(
            "own_types", expr("coalesce(own_types, array())")
        )
        missing_type = explode(array_except(lit([SOCIAL, NOISE]), "own_types"))
        unresolved = kept_roads.filter(~array_contains("own_types", SOCIAL)).withColumn(
            "trigger_type", missing_type
        )
        within_radius = _edges_within_radius(
            f"IF(trigger_type = '{SOCIAL}', {g.double(social_radius_m)}, {g.double(noise_radius_m)})"
        )
        search_m = (
            0
            if self.rules.same_name_m is None
            else max(social_radius_m, noise_radius_m)
        )
        matches = self.near_segments(
            unresolved, within_radius, search_m, ["trigger_type"]
        )
        near_types = matches.groupBy(*self.key).agg(
            collect_set("trigger_type").alias("near_types")
        )
        all_types = expr("concat(own_types, coalesce(near_types, array()))")
        category = when(array_contains(all_types, SOCIAL), "social").when(
            array_contains(all_types, NOISE), "noise"
        )
        return kept_roads.join(near_types, self.key, "left").withColumn(
            "category", category.otherwise("gapfill")
        )

    def eligible(self, categorized: bool) -> DataFrame:
        """Return all kept roads with their ``category``, ``reason``, and eligible ``length_m`` and ``geom``.

        If ``categorized`` is false, all main roads are labelled as gap filling.
        """
        road_cols = [*self.by, "fid", "osm_id", "name", "highway"]
        main_roads = (
            self._categorized
            if categorized
            else self.kept.withColumn("category", lit("gapfill"))
        )
        main_roads = with_multiline_geom(main_roads, self.rules.metric_srid).select(
            *road_cols, "category", pieces_length(), "geom"
        )
        residential_roads = self.residential_roads.selectExpr(
            *road_cols, "'residential' AS category", "length_m", "array(stored) AS geom"
        )
        return residential_roads.union(main_roads).withColumn(
            "reason", lookup(REASONS, col("category"))
        )

    def result(self, with_category: bool = False) -> DataFrame:
        """Return one row per kept road.

        The columns are ``fid, osm_id, name, highway, justification, length_m, geom`` and optionally ``category``.
        """
        use_specific_reason = lit(self.rules.name_every_reason) | (
            col("category") == "residential"
        )
        justification = (
            when(use_specific_reason, col("reason"))
            .otherwise(REASONS["gapfill"])
            .alias("justification")
        )
        roads = self.eligible(with_category or self.rules.name_every_reason).select(
            *self.by,
            "fid",
            "osm_id",
            "name",
            "highway",
            justification,
            "length_m",
            "geom",
            "category",
        )
        return roads if with_category else roads.drop("category")
