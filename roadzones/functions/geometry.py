"""Spark SQL expressions for planar geometry.

Each function takes and returns SQL strings, for use with ``selectExpr`` or ``F.expr``. A *ring* is an array
of ``(x, y)`` structs. A *path* is a ring whose vertices also have a measure ``m``, the distance from its start.
An argument may be inlined several times in the result, so pass column names rather than expensive expressions.
"""

# Lengths and gaps below a micrometre are floating-point noise.
EPSILON = 1e-6

POINT_TYPE = "struct<x:double,y:double>"
RING_TYPE = f"array<{POINT_TYPE}>"
RINGS_TYPE = f"array<{RING_TYPE}>"
BOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"


def double(value: float) -> str:
    """Format a double literal; Spark would parse a bare ``0.5`` as a decimal."""
    return f"({float(value)!r}D)"


def filled(value: str) -> str:
    """Coalesce to 0 so Spark omits NULL checks, keeping the code for long expressions small enough for the JIT."""
    return f"coalesce({value}, 0D)"


def point(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def box(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    return (
        f"named_struct('xmin', {xmin}, 'ymin', {ymin}, 'xmax', {xmax}, 'ymax', {ymax})"
    )


def bbox(rings: str) -> str:
    """Return the bounding box of all vertices in ``rings``."""
    xs = f"flatten({rings}).x"
    ys = f"flatten({rings}).y"
    return box(
        f"array_min({xs})", f"array_min({ys})", f"array_max({xs})", f"array_max({ys})"
    )


def pad_box(bounds: str, pad: str) -> str:
    return box(
        f"{bounds}.xmin - {pad}",
        f"{bounds}.ymin - {pad}",
        f"{bounds}.xmax + {pad}",
        f"{bounds}.ymax + {pad}",
    )


def boxes_intersect(a: str, b: str) -> str:
    """Test whether two bounding boxes overlap or touch."""
    return f"({a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax)"


def clamp(fraction: str) -> str:
    """Clamp a fraction to [0, 1]. NULL, the result of dividing by zero, becomes 0."""
    return f"least(greatest({fraction}, 0D), 1D)"


def interpolate(start: str, end: str, fraction: str) -> str:
    """Interpolate linearly from ``start`` to ``end``. The result is exact at both endpoints."""
    return f"IF({fraction} >= 1, {end}, {start} + {fraction} * ({end} - {start}))"


def norm(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def turn(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> str:
    """Return the orientation cross product: positive for a point left of the edge, negative if right, 0 if collinear."""
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def edges_cross(
    edge_a: tuple[str, str, str, str], edge_b: tuple[str, str, str, str]
) -> str:
    """Test whether two edges intersect at a single point that is not an endpoint of either."""
    return " AND ".join(
        f"sign({turn(*edge, *other[:2])}) * sign({turn(*edge, *other[2:])}) < 0"
        for edge, other in ((edge_a, edge_b), (edge_b, edge_a))
    )


def closest_point_fraction(x: str, y: str, x1: str, y1: str, x2: str, y2: str) -> str:
    """Return the fraction along an edge, from 0 to 1, of the point closest to ``(x, y)``."""
    dx, dy = f"({x2} - {x1})", f"({y2} - {y1})"
    return clamp(
        f"try_divide(({x} - {x1}) * {dx} + ({y} - {y1}) * {dy}, {dx} * {dx} + {dy} * {dy})"
    )


def distance_to_edge(x: str, y: str, x1: str, y1: str, x2: str, y2: str) -> str:
    fraction = closest_point_fraction(x, y, x1, y1, x2, y2)
    return norm(
        f"{x} - {x1} - {fraction} * ({x2} - {x1})",
        f"{y} - {y1} - {fraction} * ({y2} - {y1})",
    )


def vertex_pairs(ring: str) -> str:
    """Pair consecutive vertices in fields ``0`` and ``1``. A single vertex is paired with itself."""
    count = f"greatest(size({ring}) - 1, 1)"
    return f"arrays_zip(slice({ring}, 1, {count}), slice({ring}, -{count}, {count}))"


def edge_array(rings: str) -> str:
    """Return the edges of all rings as ``(x1, y1, x2, y2)`` structs."""
    edge = "named_struct('x1', e.`0`.x, 'y1', e.`0`.y, 'x2', e.`1`.x, 'y2', e.`1`.y)"
    return f"flatten(transform({rings}, ring -> transform({vertex_pairs('ring')}, e -> {edge})))"


def ring_length(ring: str) -> str:
    edge_length = norm("e.`1`.x - e.`0`.x", "e.`1`.y - e.`0`.y")
    return f"aggregate({vertex_pairs(ring)}, 0D, (total, e) -> total + {edge_length})"


def signed_area(ring: str) -> str:
    """Return the signed area of a closed ring (shoelace formula), positive if it is anticlockwise."""
    origin_x = f"{ring}[0].x"
    trapezoid_area = (
        f"((e.`0`.x - {origin_x}) + (e.`1`.x - {origin_x})) * (e.`1`.y - e.`0`.y) / 2"
    )
    return (
        f"aggregate({vertex_pairs(ring)}, 0D, (total, e) -> total + {trapezoid_area})"
    )


def contains_point(edges: str, x: str, y: str) -> str:
    """Test point-in-polygon by the even-odd rule: true if a ray from the point crosses an odd number of ``edges``."""
    crosses_ray = f"(e.y1 > {y}) != (e.y2 > {y}) AND ({turn('e.x1', 'e.y1', 'e.x2', 'e.y2', x, y)} > 0) = (e.y2 > e.y1)"
    return f"(size(filter({edges}, e -> {crosses_ray})) % 2 = 1)"


def point_on_boundary(edges: str, x: str, y: str) -> str:
    """Test whether the point lies on any of ``edges``, within ``EPSILON``."""
    in_bbox = (
        f"{y} >= least(e.y1, e.y2) - {EPSILON} AND {y} <= greatest(e.y1, e.y2) + {EPSILON} AND "
        f"{x} >= least(e.x1, e.x2) - {EPSILON} AND {x} <= greatest(e.x1, e.x2) + {EPSILON}"
    )
    return f"exists({edges}, e -> {in_bbox} AND {distance_to_edge(x, y, 'e.x1', 'e.y1', 'e.x2', 'e.y2')} <= {EPSILON})"


def remove_repeated_points(ring: str) -> str:
    """Remove consecutive duplicate vertices."""
    return f"filter({ring}, (v, i) -> i = 0 OR v.x != get({ring}, i - 1).x OR v.y != get({ring}, i - 1).y)"


def point_at(path: str, m: str) -> str:
    """Return the point ``m`` metres along a path."""
    start, end = f"{path}[i - 1]", f"{path}[i]"
    fraction = clamp(f"try_divide({m} - {start}.m, {end}.m - {start}.m)")
    position = point(
        *(interpolate(f"{start}.{axis}", f"{end}.{axis}", fraction) for axis in "xy")
    )
    index = (
        f"least(greatest(size(filter({path}, v -> v.m < {m})), 1), size({path}) - 1)"
    )
    return f"transform(array({index}), i -> {position})[0]"


def cut(path: str, from_m: str, to_m: str) -> str:
    """Return the section of a path between two measures, as a ring."""
    inner_vertices = f"transform(filter({path}, v -> v.m > {from_m} AND v.m < {to_m}), v -> {point('v.x', 'v.y')})"
    return f"concat(array({point_at(path, from_m)}), {inner_vertices}, array({point_at(path, to_m)}))"


def fingerprint(rings: str) -> str:
    """Return a 128-bit hash of a geometry, so geometries can be compared without shuffling their vertices."""
    sizes = f"transform({rings}, ring -> size(ring))"
    return f"named_struct('high', xxhash64({sizes}, {rings}), 'low', xxhash64({rings}, {sizes}))"
