"""Tests for the corpus pipeline on a synthetic corpus with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import random_text, table, with_extra_columns, write_corpus
from tillhouse.runtime.scratch import ScratchTable

CLEAN, JUNK, TOXIC, EMPTY, COPY, QUOTING, NEAR_COPY, CONTAMINATED, EXTENDED = range(
    1000, 1009
)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return the document rows and data directory. The junk text and toxic term are synthetic."""
    transforms = [
        lambda text: text,
        lambda text: text.upper().replace(" ", "!! "),
        "{} grobnik".format,
    ]
    texts = {
        n: transforms[n % 3](random_text(n, random.Random(n).randint(30, 200)))
        for n in range(150)
    }
    labels = [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in texts]
    original = random_text(CLEAN, 150)
    benchmark_text = random_text(2000, 20)
    # Editing every 40th word avoids passage deduplication and gives a Jaccard similarity of 131 / 161.
    edited = [
        "edit" if n % 40 == 39 else word for n, word in enumerate(original.split())
    ]
    texts |= {
        CLEAN: original,
        JUNK: transforms[1](random_text(JUNK, 60)),
        TOXIC: transforms[2](random_text(TOXIC, 60)),
        EMPTY: None,
        COPY: original,
        QUOTING: f"{random_text(QUOTING, 40)}\n{original}",
        NEAR_COPY: " ".join(edited),
        EXTENDED: f"{original} and more",
        CONTAMINATED: f"{random_text(CONTAMINATED, 60)} {benchmark_text}",
        None: random_text(2001, 60),
    }
    rows = [
        (n, text, None, "web" if n and n % 2 else None, len(text or ""))
        for n, text in texts.items()
    ]
    rows.append(rows[0])
    data_dir = tmp_path_factory.mktemp("corpus")
    return rows, write_corpus(
        data_dir, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    rows, data_dir = corpus
    junk_or_toxic_ids = {n for n in range(150) if n % 3}
    dropped_by_stage = [
        {JUNK, TOXIC, EMPTY, *junk_or_toxic_ids},
        {COPY},
        {NEAR_COPY},
        {CONTAMINATED},
    ]
    docs, expected_ids = table(spark, "documents", rows), {row[0] for row in rows}
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        input_df = with_extra_columns(
            docs, "document", "removed", "keep", "contaminated"
        )
        docs, expected_ids = (
            ScratchTable(stage(spark, input_df, data_dir), name).rows,
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == table(spark, "documents", []).dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    assert docs.count() == len(docs_by_id) and docs_by_id[QUOTING].text == random_text(
        QUOTING, 40
    )
    assert docs_by_id[EXTENDED].text == "and more"
    assert all(row.n_chars == len(row.text) for row in docs_by_id.values())


def test_removes_passages_copied_from_long_into_short_documents(spark, tmp_path):
    passage_a = random_text(1, 58)
    passage_b = random_text(2, 60)
    unique_text = random_text(3, 6)
    long_texts = {
        1: f"{random_text(4, 200)} {passage_a} {random_text(5, 200)}",
        2: f"{passage_b} {random_text(6, 300)}",
    }
    short_texts = {
        3: f"{unique_text} {passage_a}",
        4: f"{passage_a} and {passage_b}",
        5: passage_b,
    }
    docs = table(spark, "documents", list((long_texts | short_texts).items()))
    deduped_rows = corpus_pipeline.dedup_lines(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in deduped_rows} == long_texts | {
        3: unique_text,
        4: "and",
    }


def test_full_pipeline_upsamples_to_150_percent_of_retained_words(spark, corpus):
    rows, data_dir = corpus
    unmodified_ids = {*range(0, 150, 3), CLEAN, None}
    word_counts = {
        row[0]: len(row[1].split()) for row in rows if row[0] in unmodified_ids
    }
    word_counts |= {QUOTING: 40, EXTENDED: 2}
    mix = corpus_pipeline.run(spark, data_dir).collect()
    assert {(row.doc_id, len(row.text.split())) for row in mix} <= word_counts.items()
    assert len({(row.doc_id, row.copy) for row in mix if row.copy in (0, 1)}) == len(
        mix
    )
    total_words = sum(word_counts[row.doc_id] for row in mix)
    assert total_words == pytest.approx(
        1.5 * sum(word_counts.values()), abs=max(word_counts.values())
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
