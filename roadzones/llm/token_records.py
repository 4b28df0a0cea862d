"""Store token ids in length-delimited record files, with an index for random access.

A dataset is a folder with the record files in ``shards`` and the Parquet table ``index``. The record layout is

    uint64 length | uint32 checksum of length | payload of that length | uint32 checksum of payload

and the payload is ``bool has_id | uint8 bytes per token | int64 doc_id | token ids``, all little-endian.
Each checksum is a CRC-32 *masked* by a rotation and an offset, because a plain CRC is weak on data
that itself contains CRCs.

Each task attempt writes a uniquely named file, and only files listed in the index, which Spark commits,
belong to the dataset. At worst, a lost executor leaves an orphaned file that is never read.
"""

import json
import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from tokenizers import Tokenizer

from roadzones.functions.batches import to_list_array
from roadzones.llm import arrays
from roadzones.llm.jobs import (
    materialise_step,
    get_shuffle_partitions,
    use_small_batches,
)
from roadzones.llm.pretokens import PieceCache, PreTokenizer
from roadzones.sources import folders

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEAD = "<?Bq"
_PAYLOAD_OFFSET = _LENGTH_BYTES + _CHECKSUM_BYTES

# The offset that record formats commonly add to a rotated CRC.
_CRC_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint, start bigint"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    payload = (
        struct.pack(_HEAD, doc_id is not None, ids.itemsize, doc_id or 0)
        + ids.tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    length = record[:_LENGTH_BYTES]
    payload = record[_PAYLOAD_OFFSET:-_CHECKSUM_BYTES]
    if record[_LENGTH_BYTES:_PAYLOAD_OFFSET] != masked_checksum(
        length
    ) or int.from_bytes(length, "little") != len(payload):
        raise CorruptRecordError("The length of a record is damaged")
    if record[-_CHECKSUM_BYTES:] != masked_checksum(payload):
        raise CorruptRecordError("The payload of a record is damaged")
    has_id, bytes_per_token, doc_id = struct.unpack_from(_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_HEAD)
    )


class HuggingFaceEncoder:
    """Text encoder backed by the ``tokenizers`` library. Special-token strings are encoded as ordinary text.

    A plain byte-level tokenizer encodes each pre-token independently, so it is called once per distinct
    pre-token. Any other tokenizer receives whole texts.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.highest_id = max(tokenizer.get_vocab().values())
        self._splitter = (
            PreTokenizer() if self._is_plain(json.loads(tokenizer.to_str())) else None
        )
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._memory = PieceCache(spark)

    @staticmethod
    def _is_plain(config: dict) -> bool:
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        only_special = all(token["special"] for token in config["added_tokens"])
        return (
            only_special
            and not config["normalizer"]
            and expected.items() <= (config["pre_tokenizer"] or {}).items()
        )

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._tokenizer.value
        tokenizer.encode_special_tokens = True
        encoded = tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [array("i", encoding.ids).tobytes() for encoding in encoded]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._splitter:
            return self._splitter.encode(
                texts, lambda pieces: self._memory.encode(pieces, self._encode_each)
            )
        encoded = self._encode_each(
            arrays.pack_binary(*arrays.to_byte_buffers(texts)).to_pylist()
        )
        ids, offsets = arrays.unpack_binary(pa.array(encoded, pa.binary()), np.int32)
        return to_list_array(pa.array(ids), np.diff(offsets))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    shards: str,
    encoder: HuggingFaceEncoder,
    eos_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a shard file and yield its index rows, with ``start`` relative to that file."""
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in arrays.slice_by_text_bytes(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.records"
    file_system, folder = folders.resolve_arrow_path(shards)
    id_dtype = "<u2" if max(encoder.highest_id, eos_id) < 1 << 16 else "<u4"
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        for chunk in chain([first_chunk], chunks):
            encoded = encoder.encode(chunk["text"])
            ids = np.insert(
                encoded.values.to_numpy().astype(id_dtype),
                encoded.offsets.to_numpy()[1:],
                eos_id,
            )
            starts = arrays.counts_to_offsets(encoded.value_lengths().to_numpy() + 1)
            records = [
                encode_record(doc_id, ids[a:b])
                for doc_id, (a, b) in zip(chunk["doc_id"].to_pylist(), pairwise(starts))
            ]
            file.write(b"".join(records))
            byte_offsets = arrays.counts_to_offsets(
                np.array([len(record) for record in records])
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "file": pa.repeat(file_name, len(chunk)),
                    "offset": bytes_written + byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "n_tokens": np.diff(starts),
                    "start": tokens_written + starts[:-1],
                }
            )
            bytes_written, tokens_written = (
                bytes_written + byte_offsets[-1],
                tokens_written + starts[-1],
            )


def _read_records(
    entries: pa.RecordBatch, shards: str
) -> list[tuple[int | None, np.ndarray]]:
    """Read the records for the given index rows, opening each file once and coalescing adjacent reads."""
    file_system, folder = folders.resolve_arrow_path(shards)
    files = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    records = [None] * len(entries)
    for file_index, file_name in enumerate(files.dictionary.to_pylist()):
        rows = np.flatnonzero(files.indices.to_numpy() == file_index)
        gaps = np.flatnonzero(offsets[rows][1:] != (offsets + lengths)[rows][:-1]) + 1
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            for contiguous_rows in np.split(rows, gaps):
                data = file.read_at(
                    lengths[contiguous_rows].sum(), offsets[contiguous_rows[0]]
                )
                for row, (start, end) in zip(
                    contiguous_rows,
                    pairwise(arrays.counts_to_offsets(lengths[contiguous_rows])),
                ):
                    try:
                        records[row] = decode_record(data[start:end])
                    except CorruptRecordError as error:
                        raise CorruptRecordError(
                            f"{error}: {file_name}, byte {offsets[row]}"
                        ) from None
    return records


@dataclass(frozen=True)
class TokenRecords:
    """Reader and writer for the token dataset in ``folder``."""

    spark: SparkSession
    folder: str

    def write(self, docs: DataFrame, tokenizer_file: str, eos_id: int) -> None:
        """Tokenize each ``text`` in full, append ``eos_id``, and write the records in ascending ``doc_id`` order.

        The folder must be new or empty. A NULL or empty text yields only the EOS id, and invalid UTF-8 is
        replaced with U+FFFD. Rows that share an id, including exact duplicates, each get a record, ordered by
        text hash; NULL ids come first. Other columns are not read, and empty input produces an empty index.
        """
        if folders.list_folder(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} is not empty")
        use_small_batches(self.spark)
        shards = self._shards()
        encoder = HuggingFaceEncoder(self.spark, tokenizer_file)
        folders.make_folder(self.spark, shards)

        sort_keys = ["doc_id", xxhash64("text")]
        texts = docs.select(
            col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
        )
        sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        entries = materialise_step(
            sorted_df.mapInArrow(
                lambda batches: _write_shard(batches, shards, encoder, eos_id),
                _INDEX_SCHEMA,
            )
        )

        # This unpartitioned window only processes one row per file.
        token_counts = entries.groupBy("file").agg(F.sum("n_tokens").alias("size"))
        preceding_tokens = F.sum("size").over(Window.orderBy("file")) - col("size")
        shard_offsets = materialise_step(
            token_counts.select("file", preceding_tokens.alias("earlier"))
        )
        index = entries.join(shard_offsets, "file").withColumn(
            "start", col("start") + col("earlier")
        )
        index.select(*entries.columns).write.parquet(f"{self.folder}/index")

    def _shards(self) -> str:
        return folders.qualify_path(self.spark, f"{self.folder}/shards")

    def index(self) -> DataFrame:
        """Return each record's ``doc_id, file, offset, length, n_tokens`` and its global token offset ``start``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def fetch(self, entries: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the given index rows, preserving their order.

        If ``packed``, the ids are a single binary value of little-endian uint32. A corrupt record fails the job.
        """
        shards = self._shards()

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_slice in arrays.slice_by_size(
                    batch["length"].to_numpy(), arrays.CHUNK_BYTES
                ):
                    doc_ids, sequences = zip(*_read_records(batch[chunk_slice], shards))
                    ids = np.concatenate(sequences).astype("<i4")
                    counts = np.array([len(s) for s in sequences])
                    ids_col = (
                        arrays.pack_binary(ids, arrays.counts_to_offsets(counts))
                        if packed
                        else to_list_array(pa.array(ids), counts)
                    )
                    columns = {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": batch["start"][chunk_slice],
                        "ids": ids_col,
                    }
                    yield pa.record_batch(columns)

        schema = (
            f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
        )
        return entries.select("file", "offset", "length", "start").mapInArrow(
            read_batches, schema
        )

    def read(self, seed: int | None = None, packed: bool = False) -> DataFrame:
        """Read all records in write order, or shuffled by ``seed``. Only the index is sorted."""
        sort_key = col("start") if seed is None else xxhash64("start", lit(seed))
        entries = (
            self.index()
            .repartitionByRange(get_shuffle_partitions(self.spark), sort_key)
            .sortWithinPartitions(sort_key)
        )
        return self.fetch(entries, packed)
