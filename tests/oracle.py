"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(v):
    """One comparable form per value: timestamps as UTC text, numbers rounded to 4 decimals."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 4)
    if isinstance(v, int):
        return v
    return str(v)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(f"date_format(`{f.name}`, 'yyyy-MM-dd HH:mm:ss.SSSSSS') AS `{f.name}`")
        elif isinstance(f.dataType, T.DateType):
            cols.append(f"cast(`{f.name}` as string) AS `{f.name}`")
        else:
            cols.append(f"`{f.name}`")
    return df.columns, [tuple(r) for r in df.selectExpr(*cols).collect()]


def assert_same_rows(result: DataFrame, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """Order-insensitive equality of ``result`` and the SQL's rows on the result's columns."""
    lnames, lrows = spark_rows(result)
    rnames, rrows = duck_rows(folder, sql)
    cols = [c for c in lnames if c not in ignore]
    missing = [c for c in cols if c not in rnames]
    assert not missing, f"reference lacks columns {missing}"
    li = [lnames.index(c) for c in cols]
    ri = [rnames.index(c) for c in cols]
    key = lambda row, idx: repr(tuple(canon(row[i]) for i in idx))
    left = sorted(key(r, li) for r in lrows)
    right = sorted(key(r, ri) for r in rrows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    only_left = sorted(set(left) - set(right))[:3]
    only_right = sorted(set(right) - set(left))[:3]
    assert left == right, f"rows differ; spark only {only_left}; reference only {only_right}"
