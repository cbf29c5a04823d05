"""Tests for selecting documents by key, with and without a broadcast join."""

import pytest

from tests.llm.support import table, with_extra_columns
from tests.support import rows_of
from tillhouse.llm import tables
from tillhouse.runtime.scratch import ScratchTable


@pytest.mark.parametrize(
    ("max_keys", "join"), [(0, "ShuffledHashJoin"), (2, "BroadcastHashJoin")]
)
def test_broadcasts_keys_only_within_size_limit(
    spark, at_scale, monkeypatch, capsys, max_keys, join
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", max_keys)
    matched_rows = [(None, None), (1, "a")]
    unmatched_rows = [(None, "a"), (1, "b"), (2, "a")]
    keys = table(spark, "documents", matched_rows).select(
        tables.document_key().alias("document")
    )
    documents = with_extra_columns(
        table(spark, "documents", matched_rows + unmatched_rows), "_working"
    )
    for how, expected in (("semi", matched_rows), ("anti", unmatched_rows)):
        selected_df = tables.select_documents(
            documents, ScratchTable(keys, "keys"), how
        )
        selected_df.explain()
        assert join in capsys.readouterr().out
        assert rows_of(selected_df.select("doc_id", "text")) == expected
