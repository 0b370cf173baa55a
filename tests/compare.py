"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["title_basics", "title_ratings", "name_basics", "title_principals", "rating_updates", "title_episode",
          "title_basics_prev", "name_basics_prev"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows, sql_rows, limit=5):
    only_spark = spark_rows - sql_rows
    only_sql = sql_rows - spark_rows
    return list(only_spark.items())[:limit], list(only_sql.items())[:limit], sum(only_spark.values()), \
        sum(only_sql.values())
