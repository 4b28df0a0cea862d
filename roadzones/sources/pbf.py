"""Decoding of OSM PBF blocks into Arrow record batches. This part of the reader runs on the executors.

A PBF file is a sequence of independently decodable blocks, which makes it splittable across Spark tasks.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa

from roadzones.functions.batches import to_list_array, segmented_cumsum

# The subset of the OSM protobuf schema that is read, as (field, number, type). A * marks a repeated field.
_ELEMENT_FIELDS = (("keys", 2, "*uint32"), ("vals", 3, "*uint32"), ("info", 4, "Info"))
_MESSAGES = {
    "BlobHeader": (("type", 1, "bytes"), ("datasize", 3, "int32")),
    "Blob": (("raw", 1, "bytes"), ("zlib_data", 3, "bytes")),
    "HeaderBlock": (("required_features", 4, "*bytes"),),
    "PrimitiveBlock": (
        ("stringtable", 1, "StringTable"),
        ("primitivegroup", 2, "*PrimitiveGroup"),
        ("granularity", 17, "int32"),
        ("date_granularity", 18, "int32"),
        ("lat_offset", 19, "int64"),
        ("lon_offset", 20, "int64"),
    ),
    "StringTable": (("s", 1, "*bytes"),),
    "PrimitiveGroup": (
        ("nodes", 1, "*Node"),
        ("dense", 2, "DenseNodes"),
        ("ways", 3, "*Way"),
        ("relations", 4, "*Relation"),
    ),
    "Info": (("version", 1, "int32"), ("timestamp", 2, "int64"), ("uid", 4, "int32")),
    "DenseInfo": (
        ("version", 1, "*int32"),
        ("timestamp", 2, "*sint64"),
        ("uid", 4, "*sint32"),
    ),
    "Node": (
        ("id", 1, "sint64"),
        *_ELEMENT_FIELDS,
        ("lat", 8, "sint64"),
        ("lon", 9, "sint64"),
    ),
    "DenseNodes": (
        ("id", 1, "*sint64"),
        ("denseinfo", 5, "DenseInfo"),
        ("lat", 8, "*sint64"),
        ("lon", 9, "*sint64"),
        ("keys_vals", 10, "*int32"),
    ),
    "Way": (("id", 1, "int64"), *_ELEMENT_FIELDS, ("refs", 8, "*sint64")),
    "Relation": (
        ("id", 1, "int64"),
        *_ELEMENT_FIELDS,
        ("roles_sid", 8, "*int32"),
        ("memids", 9, "*sint64"),
        ("types", 10, "*int32"),
    ),
}
_MEMBER_TYPES = ("node", "way", "relation")
_MAX_HEADER_BYTES = 64 * 1024


class DamagedExtract(ValueError):
    """Raised when an extract is empty, truncated or corrupt. The message gives the reason."""


def _message_classes() -> dict[str, Any]:
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    except ImportError as error:
        raise ImportError(
            "Reading .osm.pbf files needs the protobuf package on the executors."
        ) from error

    field = descriptor_pb2.FieldDescriptorProto
    proto = descriptor_pb2.FileDescriptorProto(name="osm.proto")
    for message_name, fields in _MESSAGES.items():
        message = proto.message_type.add(name=message_name)
        for name, number, type_spec in fields:
            field_type = type_spec.lstrip("*")
            label = (
                field.LABEL_OPTIONAL
                if field_type == type_spec
                else field.LABEL_REPEATED
            )
            if field_type in _MESSAGES:
                message.field.add(
                    name=name,
                    number=number,
                    label=label,
                    type="TYPE_MESSAGE",
                    type_name=f".{field_type}",
                )
            else:
                message.field.add(
                    name=name,
                    number=number,
                    label=label,
                    type=f"TYPE_{field_type.upper()}",
                )
    return message_factory.GetMessages([proto], descriptor_pool.DescriptorPool())


def _to_int64_array(values: Sequence[int]) -> np.ndarray:
    return np.fromiter(values, np.int64, len(values))


def _flatten_repeated_field(
    elements: Sequence[Any], field: str
) -> tuple[np.ndarray, np.ndarray]:
    lists = [getattr(element, field) for element in elements]
    return np.fromiter(chain.from_iterable(lists), np.int64), _to_int64_array(
        [len(values) for values in lists]
    )


class _DataBlock:
    def __init__(self, block: Any) -> None:
        if not block.HasField("stringtable"):
            raise ValueError("a data block needs a string table")
        self.block = block
        self.strings = pa.array(list(block.stringtable.s), pa.binary()).cast(
            pa.string()
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        for group in self.block.primitivegroup:
            if group.dense.id:
                yield self._dense_nodes(group.dense)
            if nodes := list(group.nodes):
                lon, lat = (
                    _to_int64_array([getattr(node, axis) for node in nodes])
                    for axis in ("lon", "lat")
                )
                yield self._listed("node", nodes, **self._degrees(lon, lat))
            if ways := list(group.ways):
                refs, counts = _flatten_repeated_field(ways, "refs")
                yield self._listed(
                    "way",
                    ways,
                    refs=to_list_array(
                        pa.array(segmented_cumsum(refs, counts)), counts
                    ),
                )
            if relations := list(group.relations):
                yield self._listed(
                    "relation", relations, members=self._members(relations)
                )

    def _degrees(self, lon: np.ndarray, lat: np.ndarray) -> dict[str, np.ndarray]:
        granularity = self.block.granularity or 100
        return {
            "lon": (self.block.lon_offset + granularity * lon) / 1e9,
            "lat": (self.block.lat_offset + granularity * lat) / 1e9,
        }

    def _tags(
        self, keys: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> pa.MapArray:
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.MapArray.from_arrays(
            offsets, self.strings.take(keys), self.strings.take(values)
        )

    def _members(self, relations: list[Any]) -> pa.ListArray:
        refs, counts = _flatten_repeated_field(relations, "memids")
        types = pa.array(_MEMBER_TYPES).take(
            _flatten_repeated_field(relations, "types")[0]
        )
        roles = self.strings.take(_flatten_repeated_field(relations, "roles_sid")[0])
        members = pa.StructArray.from_arrays(
            [types, segmented_cumsum(refs, counts), roles], ["type", "ref", "role"]
        )
        return to_list_array(members, counts)

    def _batch(
        self, kind: str, ids: np.ndarray, info: Sequence[np.ndarray], **columns: Any
    ) -> pa.RecordBatch:
        """Build a record batch for one element type.

        ``info`` is ``(version, timestamp, user_id, has_timestamp)``. In anonymised extracts the user ID is 0 or missing.
        """
        version, timestamp, user_id, has_timestamp = (
            values if len(values) else np.zeros_like(ids) for values in info
        )
        microseconds = timestamp * (self.block.date_granularity or 1000) * 1000
        return pa.record_batch(
            {
                "element_type": pa.repeat(kind, len(ids)),
                "id": ids,
                "version": version.astype(np.int32),
                "changed_at": pa.array(
                    microseconds, pa.timestamp("us", "UTC"), mask=has_timestamp == 0
                ),
                "user_id": pa.array(user_id, mask=user_id == 0),
                **columns,
            }
        )

    def _listed(self, kind: str, elements: list[Any], **columns: Any) -> pa.RecordBatch:
        fields = [
            (e.id, (i := e.info).version, i.timestamp, i.uid, i.HasField("timestamp"))
            for e in elements
        ]
        ids, *info = np.array(fields, np.int64).T
        (keys, counts), (values, _) = _flatten_repeated_field(
            elements, "keys"
        ), _flatten_repeated_field(elements, "vals")
        return self._batch(
            kind, ids, info, tags=self._tags(keys, values, counts), **columns
        )

    def _dense_nodes(self, dense: Any) -> pa.RecordBatch:
        ids, lon, lat, timestamp, user_id = (
            np.cumsum(_to_int64_array(deltas))
            for deltas in (
                dense.id,
                dense.lon,
                dense.lat,
                dense.denseinfo.timestamp,
                dense.denseinfo.uid,
            )
        )
        # Keys and values alternate, and a 0 in a key position delimits a node's tags. Each delimiter shifts
        # the positions by one, so a 0 with the same index parity as the previous 0 is just an empty value.
        packed = (
            _to_int64_array(dense.keys_vals) if dense.keys_vals else np.zeros_like(ids)
        )
        zero_indices = np.flatnonzero(packed == 0)
        delimiter_indices = zero_indices[np.diff(zero_indices, prepend=-1) % 2 == 1]
        entries = np.delete(packed, delimiter_indices)
        tags = self._tags(
            entries[::2], entries[1::2], np.diff(delimiter_indices, prepend=-1) // 2
        )
        info = (
            _to_int64_array(dense.denseinfo.version),
            timestamp,
            user_id,
            np.ones_like(timestamp),
        )
        return self._batch("node", ids, info, tags=tags, **self._degrees(lon, lat))


class BlockReader:
    """Locates and decodes PBF blocks. Both operations raise ``DamagedExtract`` only for corrupt content."""

    def __init__(self) -> None:
        self._classes = _message_classes()

    def _parse(self, message_name: str, data: bytes) -> Any:
        from google.protobuf.message import DecodeError

        try:
            return self._classes[message_name].FromString(data)
        except DecodeError as error:
            raise DamagedExtract("a block does not parse") from error

    def locate(self, file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
        """Yield the type, offset and size of each block, reading only the block headers."""
        offset, file_size = 0, file.size()
        if file_size == 0:
            raise DamagedExtract("the file is empty")
        while offset < file_size:
            header_size = int.from_bytes(file.read_at(4, offset), "big")
            blob_offset = offset + 4 + header_size
            if blob_offset > file_size:
                raise DamagedExtract("the file ends inside a block")
            if header_size > _MAX_HEADER_BYTES:
                raise DamagedExtract("a block does not parse")
            header = self._parse("BlobHeader", file.read_at(header_size, offset + 4))
            if not header.type or header.datasize <= 0:
                raise DamagedExtract("a block does not parse")
            offset = blob_offset + header.datasize
            if offset > file_size:
                raise DamagedExtract("the file ends inside a block")
            yield header.type.decode(errors="replace"), blob_offset, header.datasize

    def decode(self, block_type: str, data: bytes) -> list[pa.RecordBatch]:
        """Decode one block into record batches. Each batch has only the columns for its element type."""
        blob = self._parse("Blob", data)
        try:
            content = (
                blob.raw if blob.HasField("raw") else zlib.decompress(blob.zlib_data)
            )
        except zlib.error as error:
            raise DamagedExtract("a block does not inflate") from error
        if block_type == "OSMHeader":
            self._parse("HeaderBlock", content)
        if block_type != "OSMData":
            return []
        try:
            return list(_DataBlock(self._parse("PrimitiveBlock", content)).batches())
        except (ValueError, IndexError) as error:
            raise DamagedExtract("a block does not parse") from error
