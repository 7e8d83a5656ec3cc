"""Dropped lines against SQL over the same tables, in any number of batches."""

import hashlib
import os

import duckdb
import pytest

from feedconform.llm.repeated_lines import REPEATED_LINES_SQL, drop_repeated_lines, repeated_line_report

from .rows import frame, odd_texts


def expected(documents):
    return set(duckdb.sql(REPEATED_LINES_SQL).fetchall())


def digested(frame_):
    return {(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in frame_.collect()}


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_report_equals_sql_on_odd_rows(spark, batches):
    docs = frame(spark, odd_texts())
    assert digested(drop_repeated_lines(docs, batches)) == expected(documents=docs.select("doc_id", "text").toArrow())


def test_report_equals_sql_on_the_table(spark, mid_dir):
    table = duckdb.read_parquet(os.path.join(mid_dir, "documents.parquet"))
    assert {tuple(r) for r in repeated_line_report(spark, mid_dir).collect()} == expected(documents=table)


def test_empty_table(spark):
    assert drop_repeated_lines(frame(spark, {})).collect() == []
