"""Tests that each corpus pipeline stage removes exactly the test documents designed to trigger it."""

import random

import pytest

import corpus_pipeline
from rookwork.llm.corpus import read_documents
from rookwork.sources.storage import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    CONFLICTING_SCHEMA,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    write_corpus,
    generate_text,
)
from tests.support import assert_same_rows

RNG = random.Random(17)
CLEAN_DOCS = [
    (i, generate_text(RNG, 300, lang), lang)
    for i, lang in enumerate(["north", "south"] * 10)
]
ONE_LINE = generate_text(RNG, 3000).replace("\n", " ")
QUESTION = generate_text(RNG, 20)
MULTILINE_TEXT = generate_text(random.Random(20), 3000, "south")
EDGE_CASE_DOCS = [
    (None, generate_text(RNG, 200), None),
    (30, "αβγ δεζ ηθι", None),
    (31, None, "north"),
    (32, "", "north"),
    (40, CLEAN_DOCS[0][1], "north"),
    (41, "\n".join([*MULTILINE_TEXT.split("\n")[:9], "skjø rnve ldha"]), "north"),
    (35, MULTILINE_TEXT, "south"),
    (42, MULTILINE_TEXT + "\nrnha jøld vesk", "north"),
    *[(50, ONE_LINE, "north")] * 2,
    (51, ONE_LINE + " ha", "north"),
    (60, f"{generate_text(RNG, 100)} {QUESTION}", "north"),
]
EXPECTED_RETAINED_IDS = {*range(20), None, 35, 41, 50}


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        add_conflicting_columns(CLEAN_DOCS + EDGE_CASE_DOCS),
        [(1, QUESTION)],
        CONFLICTING_SCHEMA,
    )
    docs_df = read_documents(spark, data_dir)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [{30, 31, 32}, {40}, {42, 51}, {60}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in filtered_df.collect()
        } == removed_ids
        docs_df = filtered_df
    rows = docs_df.collect()
    assert len(rows) == len(EXPECTED_RETAINED_IDS) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert [(row.text, row.n_chars) for row in rows if row.doc_id == 41] == [
        ("skjø rnve ldha", 14)
    ]
    assert {
        piece.doc_id for piece in pack(spark, docs_df, data_dir).collect()
    } == EXPECTED_RETAINED_IDS


def test_end_to_end_run_packs_retained_documents(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, CLEAN_DOCS + EDGE_CASE_DOCS, [(1, QUESTION)])
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == EXPECTED_RETAINED_IDS


def test_cli_writes_padded_sequences(spark, tmp_path):
    data_dir = write_corpus(tmp_path, CLEAN_DOCS + EDGE_CASE_DOCS, [(1, QUESTION)])
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main(["sequences", "--data", data_dir, "--result", output_path])
    rows = spark.read.parquet(output_path).collect()
    assert {doc_id for row in rows for doc_id in row.doc_ids} == EXPECTED_RETAINED_IDS
    assert all(
        len(row.ids) == 4 * (row.n_tokens if row.n_tokens.bit_count() == 1 else 1024)
        for row in rows
    )


def test_language_stage_fixes_missing_and_wrong_labels_and_filters_languages(spark):
    rng = random.Random(21)
    docs_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            (70, generate_text(rng, 80, "south"), None),
            (71, generate_text(rng, 80, "south"), "north"),
        ],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df, "", wanted=["south"]
    )
    assert_same_rows(
        filtered_df.select("doc_id", "lang"),
        [(doc_id, "south") for doc_id in [*range(1, 20, 2), 70, 71]],
    )


def test_language_stage_drops_only_texts_without_letters_from_unlabeled_corpus(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, [(1, "αβγ"), (2, "12"), (3, None)]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("line_dedup", [9001, 9002, 9003]),
        ("simhash_dedup", [9002, 9003, 9004]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_each_downstream_stage_handles_null_empty_duplicate_and_very_long_texts(
    spark, tmp_path, name, dropped
):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(random.Random(18), 100_000))]
    data_dir = write_corpus(
        tmp_path,
        add_conflicting_columns(rows),
        [(1, "a question that no text quotes")],
        CONFLICTING_SCHEMA,
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_documents(spark, data_dir), data_dir
    )
    expected = [row[:1] for row in rows]
    for doc_id in dropped:
        expected.remove((doc_id,))
    assert_same_rows(
        (result_df.where("start = 0") if name == "packing" else result_df).select(
            "doc_id"
        ),
        expected,
    )
