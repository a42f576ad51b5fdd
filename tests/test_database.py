"""Loading inside a database, against an in-memory one that only the test's process sees."""

from __future__ import annotations

from playledger import jobs


def counts(result):
    return {x.table_name: tuple(x)[1:] for x in result.collect()}


def test_the_database_inserts_what_a_load_into_files_inserts(spark, odd_dir):
    in_files = {x.table_name: x.rows_inserted for x in jobs.load_batch(spark, odd_dir).collect()}
    assert {k: v[2] for k, v in counts(jobs.load_database(spark, odd_dir)).items()} == in_files
