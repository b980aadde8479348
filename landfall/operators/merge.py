"""Table maintenance as functions from DataFrames to the new table contents.

Parquet tables have no UPDATE, DELETE or MERGE in Spark, so each operation computes the rows the
table should hold. Keys compare with ``=``: a NULL key part never matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.sizing import broadcast_if_small


def null_key(keys: Sequence[str]) -> Column:
    """True when any key part is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def merge_insert(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows to append for an insert-only merge, and the source rows rejected for a NULL key.

    Identical source rows insert once; different rows sharing an unseen key all insert.
    """
    keys = list(keys)
    rejects = source.filter(null_key(keys))
    candidates = source.filter(~null_key(keys)).dropDuplicates()
    inserts = candidates.join(target.select(*keys).filter(~null_key(keys)), keys, "left_anti")
    return inserts, rejects


def merge_update(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[tuple[str, str]],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Target rows with ``assignments`` applied where a source row matches on ``on``.

    ``on`` pairs (target column, source column); ``assignments`` maps target columns to
    expressions over the source's columns. Several source rows that assign the same values count
    as one match; sources that would assign different values to one target row raise ValueError.
    The result keeps the target's columns plus ``_matched``.
    """
    src_cols = [s for _, s in on]
    on_names = [f"_on_{i}" for i in range(len(on))]
    matches = (
        source.filter(~null_key(src_cols))
        .select(
            *[F.col(s).alias(n) for n, (_, s) in zip(on_names, on)],
            *[expr.alias(f"_set_{name}") for name, expr in assignments.items()],
        )
        .distinct()
    )
    conflicts = matches.groupBy(*on_names).count().filter(F.col("count") > 1)
    if not conflicts.isEmpty():
        raise ValueError("a target row matches source rows that assign different values")
    side, cond = broadcast_if_small(matches), None
    for n, (t, _) in zip(on_names, on):
        c = target[t] == side[n]
        cond = c if cond is None else cond & c
    joined = target.join(side, cond, "left").withColumn("_matched", F.col(on_names[0]).isNotNull())
    cols = [
        F.when(F.col("_matched"), F.col(f"_set_{c}")).otherwise(target[c]).alias(c)
        if c in assignments
        else target[c]
        for c in target.columns
    ]
    return joined.select(*cols, "_matched")


def ensure_single_target(target: DataFrame, edits: DataFrame, keys: Sequence[str]) -> None:
    """Raise ValueError when an edit's key matches more than one target row."""
    keys = list(keys)
    hits = target.select(*keys).join(edits.select(*keys).distinct(), keys, "left_semi")
    if not hits.groupBy(*keys).count().filter(F.col("count") > 1).isEmpty():
        raise ValueError("an edit matches several target rows")


def delete_rows(table: DataFrame, predicate: Column) -> DataFrame:
    """Rows that remain after deleting where ``predicate`` is true; NULL keeps the row."""
    return table.filter(~F.coalesce(predicate, F.lit(False)))


def update_rows(table: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Rows with ``assignments`` applied where ``where`` is true (every row when None)."""
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return table.select(
        *[F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in table.columns]
    )


def literal_rows(
    table: DataFrame, rows: list[tuple], columns: Sequence[str], defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Literal ``rows`` for ``columns`` as rows to append to the table.

    Columns of the table that are not listed take their ``defaults`` expression (for example the
    current time or a constant) or NULL; a listed column given None stays NULL.
    """
    spark = table.sparkSession
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    columns = list(columns)
    new = spark.createDataFrame(rows, ", ".join(f"`{c}` {types[c]}" for c in columns))
    defaults = defaults or {}
    return new.select(
        *[
            F.col(c) if c in columns else defaults.get(c, F.lit(None)).cast(types[c]).alias(c)
            for c in table.columns
        ]
    )


def insert_values(
    table: DataFrame, rows: list[tuple], columns: Sequence[str], defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Table contents after appending ``literal_rows``."""
    return table.unionByName(literal_rows(table, rows, columns, defaults))
