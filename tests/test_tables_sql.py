"""Each table job equals its SQL statement, run in DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Row

from corate.plans import tables
from corate.plans import tables_sql

# Spark reports several failed stages at once as a plain Java error.
JOB_FAILED = (PySparkException, Py4JJavaError)


JOBS = [name[: -len("_query")] for name in dir(tables) if name.endswith("_query")]
STRICT = {"interactions_from_ratings", "read_rating_lines"}
SQL_NAME = {"interactions_from_ratings_lenient": "LENIENT_RATINGS_SQL"}


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9) + 0.0
    return value


# The smallest scale, and a copy of the tables with nulls, repeated rows and
# repeated keys when it is present next to the scale folders.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in ("ratings", "rating_lines", "shard_candidates", "catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(set(JOBS) - STRICT))
def test_job_equals_sql(spark, duck, tables_dir, name):
    df = getattr(tables, f"{name}_query")(spark, tables_dir)
    got = Counter(norm(r) for r in df.collect())
    rel = duck.sql(getattr(tables_sql, SQL_NAME.get(name, f"{name.upper()}_SQL")))
    assert rel.columns == df.columns
    want = Counter(norm(r) for r in rel.fetchall())
    assert got == want
    assert sum(got.values()) > 0


@pytest.mark.parametrize("name", sorted(STRICT))
def test_strict_jobs_fail_on_dirty_tables(spark, tables_dir, name):
    with pytest.raises(JOB_FAILED, match="invalid"):
        getattr(tables, f"{name}_query")(spark, tables_dir).collect()
