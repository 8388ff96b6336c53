"""Every job that has reference SQL returns the same rows as DuckDB running that SQL,
on the regular data set and on the data set with nulls, repeats and junk."""

from __future__ import annotations

import pytest

from shipflow.plans import clean_events, log_reports, message_reports, record_reports, stream_jobs, tables
from shipflow.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

JOB_MODULES = (clean_events, log_reports, message_reports, record_reports, stream_jobs, tables)
SQL = reference_sql()


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


def test_every_sql_names_a_job():
    for name in SQL:
        assert callable(job(name)), name


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    got_cols, got = spark_rows(job(name)(spark, data_dir))
    want_cols, want = duckdb_rows(SQL[name], data_dir)
    assert_same_rows(got_cols, got, want_cols, want, f"{name} on {dataset}")
