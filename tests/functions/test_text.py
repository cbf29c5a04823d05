from tillhouse.functions.events import normalize_event_type
from tillhouse.functions.text import normalize_search_term


def test_normalize_search_term_lowercases_unicode_and_preserves_nbsp_and_form_feed(
    spark,
):
    expected = {
        " A\t\r\n b ": "a b",
        "ΟΔΟΣ": "οδος",
        "İ": "i\u0307",
        "É\u00a0\f": "é\u00a0\f",
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", normalize_search_term("text")).collect()) == expected


def test_normalize_event_type_trims_spaces_but_not_tabs(spark):
    expected = {" View ": "view", "\tview": "\tview", "  ": "", None: None}
    df = spark.createDataFrame([(text,) for text in expected], "event_type string")
    assert dict(df.select("event_type", normalize_event_type()).collect()) == expected
