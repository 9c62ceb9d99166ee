"""The pipeline's stages on rows whose ids are missing or repeated."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """A folder with labels made up for the test; no text is toxic."""
    folder = tmp_path_factory.mktemp("labelled")
    spark.range(200).selectExpr("id as doc_id", "0 as toxic").write.parquet(os.path.join(folder, "labels.parquet"))
    return str(folder)


def test_filters_keep_clean_rows_without_an_id_of_their_own(spark, labelled):
    own = [" ".join(f"{name}{n}" for n in range(60)) for name in "abcdef"]
    rows = [(1, own[0]), (2, own[1]), (2, own[2]), (2, own[2]), (None, own[3]), (None, own[4]), (None, None), (3, None),
            (4, ""), (5, own[5]), (6, own[5])]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, labelled)
        assert kept.columns == docs.columns
        expected = list(rows)
        if name in ("line dedup", "near-duplicates", "substring dedup"):
            expected.remove((6, own[5]))
        if name == "near-duplicates":
            expected.remove((2, own[2]))
        assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, expected)), name
        assert stage(spark, docs.limit(0), labelled).count() == 0


def test_line_dedup_cuts_only_the_text_that_repeats_lines(spark):
    run = "first shared line\nsecond shared line"
    rows = [(1, run), (2, "own line\n" + run), (2, "other line\nwith more\nand more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(1, run), (2, "own line"), rows[2]}


def test_text_outside_a_removed_passage_stays_as_it_is(spark):
    passage = " ".join(f"shared{n}" for n in range(9)) + "\n" + " ".join(f"more{n}" for n in range(9))
    own = "A title\n\n  indented\tcode\r\n"
    rows = [(1, passage, "a", 5), (2, f"{own}{passage}\n\nThe end. \n", "b", 6), (3, own, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, n_removed int")
    kept = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], (2, f"{own}\n\nThe end. \n", "b", 6), rows[2]}
    # The third text is the first two lines of the second.
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert lines.columns == docs.columns and {r.n_removed for r in lines.collect()} == {5, 6}


def test_all_stages_from_documents_to_sequences(spark, labelled):
    folder = os.path.join(os.path.dirname(labelled), "all-stages")
    own = [" ".join(f"{name}{n}" for n in range(80)) for name in "abcde"]
    rows = [*enumerate(own), (10, own[0]), (11, own[1] + " end"), (12, f"{own[2]}\n{own[3]}"), (13, None), (14, "")]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA).write.parquet(
        os.path.join(folder, "documents.parquet"))
    spark.read.parquet(os.path.join(labelled, "labels.parquet")).write.parquet(os.path.join(folder, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {0, 1, 2, 3, 4, 13, 14}
    assert sum(r.length for r in pieces if r.start == 0) <= sum(r.doc_tokens for r in pieces if r.start == 0)
