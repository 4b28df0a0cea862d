"""A minimal byte-level OSM PBF encoder and decoder, implemented from the format specification."""

import zlib
from collections import defaultdict
from datetime import UTC, datetime
from itertools import accumulate

ELEMENT_TYPES = ("node", "way", "relation")


def _encode_varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_zigzag(value):
    return 2 * value if value >= 0 else -2 * value - 1


def _encode_deltas(values):
    return [
        _encode_zigzag(value - previous)
        for previous, value in zip([0, *values], values)
    ]


def _encode_message(*fields):
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(8 * field_number) + _encode_varint(value)
        else:
            content = (
                value
                if isinstance(value, bytes)
                else b"".join(map(_encode_varint, value))
            )
            encoded += (
                _encode_varint(8 * field_number + 2)
                + _encode_varint(len(content))
                + content
            )
    return encoded


def encode_file_block(block_type, content, deflate=True):
    blob = (
        _encode_message((2, len(content)), (3, zlib.compress(content)))
        if deflate
        else _encode_message((1, content))
    )
    header = _encode_message((1, block_type), (3, len(blob)))
    return len(header).to_bytes(4, "big") + header + blob


def _encode_primitive_block(element_type, elements, dense, granularity, offset):
    strings = {"": 0}

    def intern_strings(texts):
        return [strings.setdefault(text, len(strings)) for text in texts]

    def quantize_coordinate(element, axis):
        return round((element[axis] * 1e9 - offset) / granularity)

    def get_metadata(e):
        return e["version"], int(e["changed_at"].timestamp()), e["user_id"]

    def encode_element(e):
        tags = e["tags"] or {}
        common_fields = (
            (2, intern_strings(tags)),
            (3, intern_strings(tags.values())),
            (4, _encode_message(*zip((1, 2, 4), get_metadata(e)))),
        )
        if element_type == "node":
            return 1, _encode_message(
                (1, _encode_zigzag(e["id"])),
                *common_fields,
                (8, _encode_zigzag(quantize_coordinate(e, "lat"))),
                (9, _encode_zigzag(quantize_coordinate(e, "lon"))),
            )
        if element_type == "way":
            return 3, _encode_message(
                (1, e["id"]), *common_fields, (8, _encode_deltas(e["refs"]))
            )
        roles, refs, types = (
            [member[key] for member in e["members"]] for key in ("role", "ref", "type")
        )
        return 4, _encode_message(
            (1, e["id"]),
            *common_fields,
            (8, intern_strings(roles)),
            (9, _encode_deltas(refs)),
            (10, map(ELEMENT_TYPES.index, types)),
        )

    if element_type == "node" and dense:
        versions, timestamps, user_ids = zip(*map(get_metadata, elements))
        packed_tags = [
            i
            for e in elements
            for i in (
                *intern_strings(
                    text for tag in (e["tags"] or {}).items() for text in tag
                ),
                0,
            )
        ]
        fields = (
            (1, _encode_deltas([e["id"] for e in elements])),
            (
                5,
                _encode_message(
                    (1, versions),
                    (2, _encode_deltas(timestamps)),
                    (4, _encode_deltas(user_ids)),
                ),
            ),
            (8, _encode_deltas([quantize_coordinate(e, "lat") for e in elements])),
            (9, _encode_deltas([quantize_coordinate(e, "lon") for e in elements])),
            (10, packed_tags if any(packed_tags) else []),
        )
        group = _encode_message((2, _encode_message(*fields)))
    else:
        group = _encode_message(*map(encode_element, elements))
    string_table = _encode_message(*((1, text.encode()) for text in strings))
    return _encode_message(
        (1, string_table), (2, group), (17, granularity), (19, offset), (20, offset)
    )


def encode(
    nodes=(),
    ways=(),
    relations=(),
    dense=True,
    deflate=True,
    granularity=100,
    offset=0,
    per_block=8000,
):
    blocks = [
        encode_file_block(
            b"OSMHeader", _encode_message((4, b"OsmSchema-V0.6")), deflate
        )
    ]
    for element_type, elements in zip(ELEMENT_TYPES, (nodes, ways, relations)):
        for start in range(0, len(elements), per_block):
            content = _encode_primitive_block(
                element_type,
                elements[start : start + per_block],
                dense,
                granularity,
                offset,
            )
            blocks.append(encode_file_block(b"OSMData", content, deflate))
    return b"".join(blocks)


def _read_varint(data, pos):
    value, shift = 0, 0
    while True:
        value = value | (data[pos] & 127) << shift
        shift = shift + 7
        pos = pos + 1
        if data[pos - 1] < 128:
            return value, pos


def _decode_fields(data):
    fields, pos = defaultdict(list), 0
    while pos < len(data):
        key, pos = _read_varint(data, pos)
        value, pos = _read_varint(data, pos)
        if key % 8 == 2:
            if pos + value > len(data):
                raise IndexError("the field is cut off")
            value, pos = data[pos : pos + value], pos + value
        fields[key // 8].append(value if key % 8 else (value + 2**63) % 2**64 - 2**63)
    return fields


def _decode_packed(chunks):
    data, pos, values = b"".join(chunks), 0, []
    while pos < len(data):
        value, pos = _read_varint(data, pos)
        values.append(value)
    return values


def _decode_zigzag(value):
    return -(value + 1) // 2 if value % 2 else value // 2


def _decode_deltas(chunks):
    return list(accumulate(map(_decode_zigzag, _decode_packed(chunks))))


def _decode_elements(block):
    strings = [text.decode() for text in _decode_fields(block[1][0])[1]]
    granularity, date_granularity, lat_offset, lon_offset = (
        (block[n] or [default])[0]
        for n, default in ((17, 100), (18, 1000), (19, 0), (20, 0))
    )

    def build_row(
        element_type,
        element_id,
        version,
        timestamp,
        tags,
        lat=None,
        lon=None,
        refs=None,
        members=None,
    ):
        return {
            "element_type": element_type,
            "id": element_id,
            "version": version,
            "changed_at": datetime.fromtimestamp(
                timestamp * date_granularity / 1000, UTC
            ),
            "lon": None if lon is None else (lon_offset + granularity * lon) / 1e9,
            "lat": None if lat is None else (lat_offset + granularity * lat) / 1e9,
            "refs": refs,
            "members": members,
            "tags": {strings[key]: strings[value] for key, value in tags},
        }

    def decode_common_fields(e):
        info = _decode_fields(e[4][0])
        return info[1][0], info[2][0], zip(_decode_packed(e[2]), _decode_packed(e[3]))

    for group in map(_decode_fields, block[2]):
        for e in map(_decode_fields, group[1]):
            yield build_row(
                "node",
                _decode_zigzag(e[1][0]),
                *decode_common_fields(e),
                _decode_zigzag(e[8][0]),
                _decode_zigzag(e[9][0]),
            )
        for e in map(_decode_fields, group[2]):
            info, packed_tags = _decode_fields(e[5][0]), iter(_decode_packed(e[10]))
            for *metadata, lat, lon in zip(
                _decode_deltas(e[1]),
                _decode_packed(info[1]),
                _decode_deltas(info[2]),
                _decode_deltas(e[8]),
                _decode_deltas(e[9]),
            ):
                tags = []
                while key := next(packed_tags, 0):
                    tags.append((key, next(packed_tags)))
                yield build_row("node", *metadata, tags, lat, lon)
        for e in map(_decode_fields, group[3]):
            yield build_row(
                "way", e[1][0], *decode_common_fields(e), refs=_decode_deltas(e[8])
            )
        for e in map(_decode_fields, group[4]):
            raw_members = zip(
                _decode_packed(e[10]), _decode_deltas(e[9]), _decode_packed(e[8])
            )
            members = [
                {"type": ELEMENT_TYPES[member_type], "ref": ref, "role": strings[role]}
                for member_type, ref, role in raw_members
            ]
            yield build_row(
                "relation", e[1][0], *decode_common_fields(e), members=members
            )


def decode(data):
    """Return the block count and elements of a PBF file, or None if it is corrupt."""
    block_count, elements, pos = 0, [], 0
    try:
        while pos < len(data):
            blob_start = pos + 4 + int.from_bytes(data[pos : pos + 4], "big")
            header = _decode_fields(data[pos + 4 : blob_start])
            block_count, pos = block_count + 1, blob_start + header[3][0]
            blob = _decode_fields(data[blob_start:pos])
            content = blob[1][0] if blob[1] else zlib.decompress(blob[3][0])
            if header[1] == [b"OSMData"]:
                elements += _decode_elements(_decode_fields(content))
    except (IndexError, TypeError, zlib.error):
        return None
    return (block_count, elements) if block_count and pos == len(data) else None
