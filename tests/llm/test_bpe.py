import base64
import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadzones.llm import bpe, pretokens
from roadzones.llm.perfect_hash import PerfectHash
from roadzones.llm.pretokens import PATTERN, PreTokenizer, tokenizer_path
from roadzones.llm.queries import RANKS_FILE, bpe_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
)

SPLITTER = PreTokenizer()
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("'''stremvld  \n\t  　aé漢1²!.🙂\x00\x1c")
    | st.characters(codec="utf-8"),
    max_size=25,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_path(RANKS_FILE), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_pretokenizer_matches_regex(texts):
    pieces, offsets = SPLITTER.split(pa.array(texts, pa.string()))
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=30), min_size=1, max_size=200, unique=True),
    st.lists(st.binary(max_size=30)),
)
def test_perfect_hash_is_minimal_and_collision_free(keys, extra_keys):
    table = PerfectHash(pa.array(keys, pa.binary()))
    assert sorted(table.slots(pa.array(keys, pa.binary()))) == list(range(len(keys)))
    lookups = keys + extra_keys
    assert table.find(pa.array(lookups, pa.binary())).tolist() == [
        keys.index(key) if key in keys else -1 for key in lookups
    ]


def test_merge_breaks_rank_ties_by_leftmost_pair():
    small_vocab = bpe.Vocabulary(
        {bytes([value]): value for value in range(256)}
        | {b"aa": 256, b"ab": 257, b"aab": 258}
    )
    assert list(small_vocab.merge(b"aaab")) == [256, 257]
    assert list(small_vocab.merge(b"aaaab")) == [256, 258]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(pretokens, "REMEMBERED_PIECES", 4096)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "same id"),
        (3, "same id"),
        (99, generate_text(0, 600_000)),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_handles_malformed_and_empty_input(spark, vocabulary):
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [None, -4, 10**6])], "doc_id bigint, ids array<int>"
    )
    assert [
        row[2] for row in collect_sorted_tuples(bpe.decode(invalid_ids_df, vocabulary))
    ] == [b"", "�".encode() * 3]
    # Synthetic byte sequence that is not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, vocabulary), vocabulary).first().decoded
        == "a�b".encode()
    )
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_round_trip_query_matches_tiktoken_on_sample_data(run, sample_dir, library):
    def build_expected_row(row):
        token_ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        return row["doc_id"], len(token_ids), *digests

    actual = sort_rows(tuple(row.values()) for row in run(bpe_round_trip, sample_dir))
    assert actual == sort_rows(map(build_expected_row, read_sample_rows(sample_dir)))
