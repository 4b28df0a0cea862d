"""Split the published layers into web map tiles so that large maps can load incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, lit, sort_array, to_json

from roadzones.functions import geometry as g
from roadzones.functions import tiles
from roadzones.operators.grid import split_edges_by_cell
from roadzones.operators.selection import major_roads
from roadzones.operators.shapes import with_derived_columns
from roadzones.plans.analysis import Analysis
from roadzones.runtime import materialize, new_folder
from roadzones.sources import geojson
from roadzones.sources.tables import Layers

ZOOMS = range(10, 16)

_TILE_COLUMNS = ["layer", "zoom", "tile_x", "tile_y"]
_PROPERTIES = ["fid", "osm_id", "name", "highway", "justification"]
_HALF_WORLD_SQL = g.double(tiles.HALF_WORLD)


def _split_edges_by_tile(features: DataFrame, zoom: int) -> DataFrame:
    """Split edges at the tile borders of ``zoom``. With a north-west origin, north and west borders are inclusive."""
    key_columns = ["layer", "fid"]
    edges = (
        features.selectExpr(*key_columns, "posexplode(lines) AS (line_no, line)")
        .selectExpr(
            *key_columns,
            "line_no",
            f"posexplode({g.vertex_pairs(g.remove_repeated_points('line'))}) AS (edge_no, e)",
        )
        .selectExpr(
            "* EXCEPT (e)",
            *(
                f"e.`{endpoint - 1}`.x + {_HALF_WORLD_SQL} AS x{endpoint}"
                for endpoint in (1, 2)
            ),
            *(
                f"{_HALF_WORLD_SQL} - e.`{endpoint - 1}`.y AS y{endpoint}"
                for endpoint in (1, 2)
            ),
        )
    )
    start, end = (
        g.point(f"x{endpoint} - {_HALF_WORLD_SQL}", f"{_HALF_WORLD_SQL} - y{endpoint}")
        for endpoint in (1, 2)
    )
    piece_sql = f"struct(line_no, edge_no + enters AS starts, edge_no + leaves AS ends, {start} AS head, {end} AS tail)"
    return split_edges_by_cell(edges, tiles.tile_size(zoom)).selectExpr(
        *key_columns,
        "cell_x",
        "cell_y",
        f"{g.norm('x2 - x1', 'y2 - y1')} AS length",
        f"{piece_sql} AS piece",
    )


def cut_to_tiles(features: DataFrame, zooms: range = ZOOMS) -> DataFrame:
    """Clip ``layer, fid, lines`` to tiles, returning the clipped ``lines`` and ``map_length`` per feature and tile.

    Edges are split once, at the maximum zoom. Tiles at lower zooms are unions of those tiles.
    """
    max_zoom = max(zooms)
    pieces = _split_edges_by_tile(features, max_zoom).withColumn(
        "zoom", explode(lit(list(zooms)))
    )
    pieces = with_derived_columns(
        pieces,
        **{
            f"tile_{axis}": f"int(shiftright(cell_{axis}, {max_zoom} - zoom))"
            for axis in "xy"
        },
    )
    tile_features = pieces.groupBy(*_TILE_COLUMNS, "fid").agg(
        F.sum("length").alias("map_length"),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    is_contiguous_sql = "pieces[i].line_no = pieces[i - 1].line_no AND pieces[i].starts = pieces[i - 1].ends"
    # Keep a mid-edge split point as a vertex only where the line exits the tile.
    vertices_sql = (
        "filter(run, (p, i) -> p.ends = rint(p.ends) OR i = size(run) - 1).tail"
    )
    return with_derived_columns(
        tile_features,
        breaks=f"filter(sequence(0, size(pieces)), i -> i = 0 OR i = size(pieces) OR NOT ({is_contiguous_sql}))",
        runs=f"transform({g.vertex_pairs('breaks')}, b -> slice(pieces, b.`0` + 1, b.`1` - b.`0`))",
        lines=f"transform(runs, run -> concat(array(run[0].head), {vertices_sql}))",
    ).select(*_TILE_COLUMNS, "fid", "map_length", "lines")


def write_tile_pyramid(
    result_df: DataFrame, lines: DataFrame, path: str, zooms: range = ZOOMS
) -> DataFrame:
    """Write one FeatureCollection file per tile, and return each tile's feature count and total length.

    Files are partitioned as ``layer=.../zoom=.../tile_x=.../tile_y=...`` under ``path``.
    """
    eligible_roads = result_df.selectExpr(
        "'eligible' AS layer", *_PROPERTIES, "geom AS lines"
    )
    context_roads = major_roads(lines).selectExpr(
        "'roads'", *_PROPERTIES[:-1], "NULL", "geom.rings"
    )
    features = materialize(eligible_roads.union(context_roads))
    clipped_df = materialize(cut_to_tiles(features, zooms))
    feature_json = to_json(
        geojson.feature("lines", "MultiLineString", _PROPERTIES), geojson.KEEP_NULLS
    ).alias("feature")
    enriched_df = clipped_df.join(features.drop("lines"), ["layer", "fid"])
    geojson.write_collections(
        enriched_df.select(*_TILE_COLUMNS, "fid", feature_json), path, _TILE_COLUMNS
    )
    return clipped_df.groupBy(*_TILE_COLUMNS).agg(
        count("*").alias("n_features"), F.sum("map_length").alias("map_length")
    )


def map_tile_pyramid(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the eligible and context roads as GeoJSON tiles for zooms 10 to 15, and return per-tile statistics."""
    layers = Layers.read(spark, data_dir)
    return write_tile_pyramid(
        Analysis(layers).result(), layers.lines, folder or new_folder(spark, "tiles")
    )
