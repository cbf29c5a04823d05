"""Test that edit-distance matching finds all similar pairs and shuffles variants only once."""

from tests.support import rows_of
from tillhouse.operators.edit_distance import find_similar_texts


def make_words_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "word string")


def test_probes_match_only_targets_with_nulls_and_duplicates(spark):
    probes = make_words_df(spark, None, "", "ab", "ab", "xb")
    targets = make_words_df(spark, None, "", "a", "ab", "abc", "abc", "other")
    one_edit = [("", "a"), ("ab", "a"), ("ab", "abc"), ("xb", "ab")]
    two_edits = [("", "ab"), ("ab", ""), ("xb", ""), ("xb", "a"), ("xb", "abc")]
    assert rows_of(find_similar_texts(probes, targets, 1)) == one_edit
    assert rows_of(find_similar_texts(probes, targets, 2)) == sorted(
        one_edit + two_edits
    )


def test_returns_no_pairs_when_either_input_is_empty(spark):
    words_df = make_words_df(spark, "a", "b")
    empty_df = make_words_df(spark)
    assert (
        rows_of(
            find_similar_texts(words_df, empty_df, 1).union(
                find_similar_texts(empty_df, words_df, 1)
            )
        )
        == []
    )


def test_variants_are_shuffled_once(spark, capsys):
    find_similar_texts(
        make_words_df(spark, "a"), make_words_df(spark, "a", "b"), 2
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(variant") == 1
