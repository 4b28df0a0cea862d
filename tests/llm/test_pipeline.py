"""Tests for the corpus pipeline. A made-up word is used in place of a real insult."""

from collections import Counter

import corpus_pipeline
from roadzones.llm import bpe
from roadzones.llm.pretokens import tokenizer_path
from roadzones.llm.queries import RANKS_FILE
from roadzones.runtime import stage
from tests.llm.corpora import documents, apply_random_edits, generate_text, write_corpus


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {n: generate_text(n, 60) + " zorgish" * (n % 4 == 0) for n in range(200)}
    texts |= {
        201: texts[1].replace(" ", "\n"),
        202: texts[2] + " end",
        203: apply_random_edits(texts[3], 0, 9),
        204: None,
        205: "",
    }
    texts |= {206: generate_text(206, 50_000), None: "no id"}
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, rows, [(n, int(n % 4 == 0)) for n in range(150)])

    docs_df, id_counts_by_stage = documents(spark, rows + rows[5:7]), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df, previous_df = stage(transform(spark, docs_df, data_dir)), docs_df
        assert docs_df.dtypes == previous_df.dtypes
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    non_toxic, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert set(texts) - set(non_toxic) == set(range(0, 200, 4))
    assert non_toxic - exact_deduped == Counter(
        [5, 6, 201, 205]
    ) and exact_deduped - near_deduped == Counter([202])
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded_rows = bpe.decode(
        encoded_df, bpe.Vocabulary.read(tokenizer_path(RANKS_FILE))
    ).collect()
    assert Counter(row.doc_id for row in decoded_rows) == mixed
    assert all(
        row.decoded.decode() == (texts[row.doc_id] or "") for row in decoded_rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
