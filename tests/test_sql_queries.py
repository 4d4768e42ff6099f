"""Every query with an independent DuckDB statement returns the same rows as that
statement, on the small sample and on the copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest
from cases import SQL_CASES
from conftest import data_root
from oracle import compare, duck_frame

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql,key", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, folder, name, job, sql, key):
    data_dir = os.path.join(data_root(), folder)
    problems = compare(job(spark, data_dir), duck_frame(data_dir, sql), key)
    assert not problems, "\n".join(problems)
