"""Shapes of audited statements."""

from pyspark.sql import functions as F

from skymart.plans.audit import statement_shape


def test_values_and_comments_leave_the_shape(spark):
    cases = {
        "SELECT a1,\t1.5 , 'it''s' -- why\nFROM t_2 /* x */ WHERE b=-3": "SELECT a1, ? , ?? FROM t_2 WHERE b=-?",
        "insert into t values (1, 'a'), (2, 'b')": "insert into t values",
        "select 'VALUES', 4/2 - 1 /* open": "select ?, ?/? - ?",
        " select 'open": "select ?",
        "": "",
    }
    rows = spark.createDataFrame([(q,) for q in cases], "query string").select("query", statement_shape(F.col("query"))).collect()
    assert {r[0]: r[1] for r in rows} == cases
