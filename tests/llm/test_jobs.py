"""Tests for corpus jobs: output schemas, empty input and parity with any reference SQL."""

import pytest

from tests.llm.support import run_duckdb_query, write_corpus
from tests.support import rows_of
from tillhouse.jobs import plain_sql
from tillhouse.llm import jobs

EXPECTED_SCHEMAS = {
    jobs.chat_examples: (
        "conv_id:bigint,part:bigint,is_whole:boolean,text:string,input_ids:array<int>,"
        "loss_mask:array<boolean>"
    ),
    jobs.source_mix: (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,copies:int,"
        "source:string"
    ),
    jobs.repeated_lines: (
        "doc_id:bigint,text:string,removed:array<struct<start:int,end:int,first_seen_in:bigint>>"
    ),
    jobs.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    jobs.quality_verdicts: (
        "doc_id:bigint,text_score:double,site_prior:double,score:double,keep:boolean,reason:string"
    ),
    jobs.top_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    jobs.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    jobs.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    jobs.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_runs_on_empty_tables(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize("job", list(filter(plain_sql, EXPECTED_SCHEMAS)))
def test_matches_sql_on_sample_tables(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    result_df = job(spark, data_dir)
    expected = run_duckdb_query(data_dir, plain_sql(job))
    assert result_df.columns == expected.schema.names
    assert rows_of(result_df) == rows_of(expected)
