import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from roadzones.llm.pretokens import tokenizer_path
from roadzones.llm.queries import TOKENIZER_FILE, token_record_checksums
from roadzones.llm.token_records import (
    CorruptRecordError,
    TokenRecords,
    encode_record,
    decode_record,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -3),
    (None, "no id"),
    (5, "twice"),
    (5, "twice"),
    (2**62, generate_text(0, 40_000)),
]


def encode_with_reference_tokenizer(tokenizer_file, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("file", "end_id"), [(TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_sorted_and_shuffled_order(
    spark, tmp_path, many_partitions, file, end_id
):
    records = TokenRecords(spark, str(tmp_path))
    records.write(documents(spark, ROWS), tokenizer_path(file), end_id)
    actual = records.read().collect()
    doc_ids, texts = zip(*ROWS)
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        zip(doc_ids, encode_with_reference_tokenizer(file, texts, end_id))
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]

    shuffled = records.read(seed=1).collect()
    assert (
        shuffled != actual
        and sort_rows(shuffled) == sort_rows(actual)
        and shuffled == records.read(seed=1).collect()
    )


def test_shards_are_readable_without_index_and_orphan_files_are_ignored(
    spark, tmp_path, many_partitions
):
    records = TokenRecords(spark, str(tmp_path))
    records.write(
        documents(spark, [(n, generate_text(n, n)) for n in range(40)]),
        tokenizer_path(TOKENIZER_FILE),
        2,
    )
    shards = sorted((tmp_path / "shards").glob("*.records"))
    data = b"".join(shard.read_bytes() for shard in shards)
    doc_ids = []
    while data:
        end = int.from_bytes(data[:8], "little") + 16
        doc_ids.append(decode_record(data[:end])[0])
        data = data[end:]
    assert len(shards) > 1 and doc_ids == list(range(40))

    # Simulate an orphan file left by a failed task, then a bit flip in a valid shard.
    (tmp_path / "shards/00000000-lost.records").write_bytes(b"half a record")
    assert records.read().count() == 40
    corrupted = bytearray(shards[1].read_bytes())
    corrupted[30] ^= 1
    shards[1].write_bytes(corrupted)
    with pytest.raises(PythonException, match=f"damaged: {shards[1].name}, byte 0"):
        records.read().collect()
    with pytest.raises(FileExistsError):
        records.write(documents(spark, []), tokenizer_path(TOKENIZER_FILE), 2)


def test_detects_corruption_and_truncation_at_every_offset():
    record = encode_record(7, np.array([1, 2, 3], "<u2"))
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 0x10]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


def test_handles_empty_input(spark, tmp_path):
    records = TokenRecords(spark, str(tmp_path))
    records.write(documents(spark, []), tokenizer_path(TOKENIZER_FILE), 2)
    assert records.read().isEmpty()


def test_checksum_query_matches_reference_tokenizer_on_sample_data(run, sample_dir):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir))
    )
    sequences = encode_with_reference_tokenizer(TOKENIZER_FILE, texts, 2)
    checksums = [zlib.crc32(np.array(sequence, "<u4")) for sequence in sequences]
    expected = zip(
        doc_ids,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
    )
    assert [
        tuple(row.values()) for row in run(token_record_checksums, sample_dir)
    ] == list(expected)
