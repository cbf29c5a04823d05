"""Tests for line deduplication against a brute-force check of every run of lines."""

import random
from unittest import mock

import pytest

from tests.llm.support import (
    random_text,
    split_on_whitespace,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import rows_of
from tillhouse.llm import line_dedup, tables
from tillhouse.llm.line_dedup import remove_repeated_lines


def find_duplicate_lines(rows, min_lines, min_words):
    """Yield each document's ID, tokenized non-blank lines and duplicate line indices."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines = [
            words
            for line in text.split("\n")
            if (words := tuple(split_on_whitespace(line)))
        ]
        duplicate_lines = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    duplicate_lines.update(range(start, end))
                seen.add(run)
        yield doc_id, lines, duplicate_lines


def brute_force_line_dedup(rows, min_lines, min_words):
    """Yield each document's ID and the tokenized lines left after line deduplication."""
    for doc_id, lines, duplicate_lines in find_duplicate_lines(
        rows, min_lines, min_words
    ):
        yield doc_id, [
            list(line)
            for index, line in enumerate(lines)
            if index not in duplicate_lines
        ]


def brute_force_passage_dedup(rows, min_lines, min_words):
    """Yield each document's ID and the words left after line and passage deduplication."""
    seen = set()
    for doc_id, lines, duplicate_lines in find_duplicate_lines(
        rows, min_lines, min_words
    ):
        words = [word for line in lines for word in line]
        line_indices = [n for n, line in enumerate(lines) for _ in line]
        duplicate_words = {
            n for n, index in enumerate(line_indices) if index in duplicate_lines
        }
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                duplicate_words.update(range(start, start + min_words))
            seen.add(window)
        yield doc_id, [word for n, word in enumerate(words) if n not in duplicate_words]


def run_line_dedup(spark, rows, **options):
    deduped_df = remove_repeated_lines(table(spark, "documents", rows), **options)
    return rows_of(deduped_df.select("doc_id", "text"))


def count_shuffled_text_rows(plan):
    """Count the rows written by shuffles that carry the text column in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_text_rows(plan.plan())
    children = plan.children()
    child_total = sum(
        count_shuffled_text_rows(children.apply(n)) for n in range(children.size())
    )
    if plan.nodeName() == "Exchange" and "text" in plan.schema().fieldNames():
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 12), (1, 50)])
def test_matches_brute_force(spark, at_scale, min_lines, min_words):
    rng = random.Random(min_lines)
    shared_lines = [
        random_text(n, size) for n, size in enumerate([1, 1, 2, 3, 6, 11, 30, 49, 50])
    ] + ["", " "]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices(
                    [*shared_lines, random_text(-doc_id, 4)], k=rng.randrange(25)
                )
            ),
        )
        for doc_id in rng.sample(range(100, 1000), 150)
    ]
    actual = [
        (
            doc_id,
            [
                words
                for line in text.split("\n")
                if (words := split_on_whitespace(line))
            ],
        )
        for doc_id, text in run_line_dedup(
            spark, rows, min_lines=min_lines, min_words=min_words
        )
    ]
    assert actual == list(brute_force_line_dedup(rows, min_lines, min_words))


def test_removes_maximal_duplicate_run_and_preserves_remaining_text(spark):
    run = "one\ntwo\nthree\nfour\nfive"
    rows = [(1, f"a\n{run}\nb"), (2, f"\n é\n\n{run}\r\n\n  c\n")]
    rows += [(3, f"d\n{run}"), (4, "one\ntwo")]
    documents = with_extra_columns(
        table(spark, "documents", rows), "removed", "document", "lines"
    )
    deduped_df = remove_repeated_lines(documents)
    assert deduped_df.columns == documents.columns
    assert rows_of(deduped_df.select("doc_id", "text", "removed", "lines")) == [
        (1, rows[0][1], [], "lines"),
        (2, "\n é\n\n  c\n", [dict(start=6, end=32, first_seen_in=1)], "lines"),
        (3, "d", [dict(start=2, end=25, first_seen_in=1)], "lines"),
        (4, "one\ntwo", [], "lines"),
    ]


@pytest.mark.parametrize("passages", [False, True])
def test_handles_edge_case_rows(spark, passages):
    passage = random_text(1, 51)
    repeated_lines = "\n".join(["again"] * 20_000)
    rows = [
        (None, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (4, "\n \n"),
        (5, repeated_lines),
    ]
    rows += [(6, "a\nb\nc")] * 2 + [(7, "x\na\nb\nc")] * 2
    expected = [
        (None, passage),
        (1, ""),
        *rows[2:5],
        (5, "again"),
        *rows[6:8],
        (7, "x"),
        (7, "x"),
    ]
    assert run_line_dedup(spark, rows, passages=passages) == expected


@pytest.mark.parametrize("min_words", [2, 50])
def test_passages_match_brute_force(spark, at_scale, min_words):
    rng = random.Random(min_words)
    source_words = random_text(0, 400).split()

    def generate_fragment():
        start = rng.randrange(len(source_words))
        excerpt = " ".join(
            source_words[start : start + rng.choice([5, 49, 50, 51, 90])]
        )
        content = rng.choice(
            [excerpt, random_text(rng.random(), 7), "a\nb\nc\nd", "la " * 30]
        )
        return content + rng.choice([" ", " ", "\t ", "\n"])

    rows = [
        (n, "".join(generate_fragment() for _ in range(rng.randrange(9))))
        for n in range(200)
    ]
    deduped_rows = run_line_dedup(spark, rows, min_words=min_words, passages=True)
    actual = [(doc_id, split_on_whitespace(text)) for doc_id, text in deduped_rows]
    assert actual == list(brute_force_passage_dedup(rows, 3, min_words))


def test_detects_duplicate_passage_spanning_removed_lines(spark):
    passage = f"{random_text(1, 30)}\na\nb\nc\n{random_text(2, 30)}"
    rows = [(1, f"one {passage} two"), (2, f"three {passage} four")]
    assert run_line_dedup(spark, rows, passages=True) == [rows[0], (2, "three four")]


@pytest.mark.parametrize("sources", [["{0}", "{1}"], ["{0}\nbetween\n{1}"]])
def test_first_occurrence_of_passage_can_span_two_removed_runs(spark, sources):
    first_line = random_text(1, 60)
    second_line = random_text(2, 60)
    spanning_passage = " ".join(first_line.split()[-25:] + second_line.split()[:25])
    source_rows = [
        (n, source.format(first_line, second_line)) for n, source in enumerate(sources)
    ]
    rows = [
        *source_rows,
        (8, f"{first_line}\n{second_line}"),
        (9, f"one {spanning_passage} two"),
    ]
    assert run_line_dedup(spark, rows, passages=True) == [
        *source_rows,
        (8, ""),
        (9, "one two"),
    ]


def test_removes_inline_passage_regardless_of_duplicate_fraction(spark):
    passage = random_text(0, 51)
    prefix = random_text(1, 20)
    suffix = random_text(2, 20)
    rows = [
        (1, f"First {passage} end"),
        (2, f"{prefix} {passage} {suffix}"),
        (3, f"{passage} too"),
    ]
    rows += [(4, suffix + " " + passage.replace(" ", "\n", 9))]
    assert run_line_dedup(spark, rows) == rows
    expected = [rows[0], (2, f"{prefix} {suffix}"), (3, "too"), (4, suffix)]
    assert run_line_dedup(spark, rows, passages=True) == expected


def test_unmodified_texts_are_not_shuffled(spark, at_scale, tmp_path):
    passage = random_text(0, 60)
    unique_rows = [(n, random_text(n, 60)) for n in range(1, 501)]
    rows = [
        (0, passage),
        *((n, text if n % 25 else f"{text} {passage}") for n, text in unique_rows),
    ]
    documents = tables.read_table(
        spark, write_corpus(tmp_path, documents=rows), "documents"
    )
    deduped_df = remove_repeated_lines(documents, passages=True)
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        rows[0],
        *unique_rows,
    ]
    assert (
        20
        <= count_shuffled_text_rows(deduped_df._jdf.queryExecution().executedPlan())
        < 40
    )


def test_unique_fingerprints_are_excluded_from_joins(spark, at_scale):
    unique_rows = [
        (n, "\n".join(random_text(10 * n + line, 20) for line in range(10)))
        for n in range(500)
    ]
    excerpt_row = (500, " ".join(["So", *unique_rows[0][1].split()[:60]]))
    with mock.patch.object(
        line_dedup, "salted_join", wraps=line_dedup.salted_join
    ) as join_spy:
        with mock.patch("tillhouse.runtime.scratch.ScratchTable.discard"):
            assert run_line_dedup(
                spark, [*unique_rows, excerpt_row], passages=True
            ) == [*unique_rows, (500, "So")]
    assert (
        0
        < sum(call.args[0].count() for call in join_spy.call_args_list)
        < len(unique_rows)
    )


def test_saturated_filter_does_not_drop_or_truncate_unique_text(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 3)
    passage = random_text(0, 60)
    unique_rows = [(n // 2, random_text(n, 60)) for n in range(1, 201)]
    rows_with_passage = [
        (doc_id, f"{text} {passage}") for doc_id, text in unique_rows[::2]
    ]
    rows = [(None, passage), (None, None), *rows_with_passage, *unique_rows[1::2]]
    expected = rows_of(
        table(spark, "documents", [*rows[:2], *unique_rows]).select("doc_id", "text")
    )
    assert run_line_dedup(spark, rows, passages=True) == expected
