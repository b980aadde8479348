"""Relational operators Spark lacks as one call: range joins, merges, generated keys, event pairing."""


def computed_once(df, **columns):
    """``df`` with ``columns`` (name to expression) added behind a one-row generator.

    Filters on a projected column are pushed below the projection by repeating the column's
    expression inside each predicate; for costly expressions (parsing) that repeats the work per
    predicate. Filters on a generator's output stay above it, so each expression runs once per row.
    """
    from pyspark.sql import functions as F

    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in columns.items()]))))
