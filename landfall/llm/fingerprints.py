"""Fingerprints of texts that tell which passages differ between two versions.

A text's passages are its paragraphs, and long ones are cut into runs of words, so that texts of a
single paragraph can be told apart too. Each distinct passage becomes a 64-bit digest, and all
digests enter an invertible Bloom lookup table: every digest is added to three cells, which hold a
count, the combined digests and a combined check. A fingerprint is such a table of fixed size.

Two versions are compared by subtracting the cells of their tables, which leaves the digests that
differ. Cells with a single digest left give it away, and taking it out of its other cells frees
more. A fingerprint of fixed size can only give back a few, so a comparison makes larger tables of
the same kind, sized by the expected difference, and starts again with four times the cells where some
digests can't be recovered.

Everything is an expression or aggregation of Spark's own, without Python. The cells of a pair stay
in one partition, so that no round of the recovery moves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.storage import run_folder, write_table

# A fingerprint has three parts of 2 ** PART_BITS cells.
PART_BITS = 3
SKETCH = 16  # smallest digests, from which the difference of two texts is estimated
PASSAGE_CHARACTERS = 200
TASK_DIGESTS = 200_000  # compared in one task, about
_SLICE = 20  # bits of a digest that place it in one part
_ROUNDS = 3


def passage_digests(text: Column) -> Column:
    """The text's distinct passage digests, sorted; NULL counts as an empty text, which has one too."""
    # Only an empty text has an empty passage.
    passage = rf"(?!\z)[^\n]{{0,{PASSAGE_CHARACTERS}}}+(?:\n+|\S*+(?:\s|\z))|\A\z"
    passages = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(passage), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(passages, lambda p: F.xxhash64(p))))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(0xFFFFFFFF))


def _expected_bits(first: Column, second: Column) -> Column:
    """The size of tables, as ``bits``, that the difference of two texts' digests should fit."""
    low, other = F.slice(first, 1, SKETCH), F.slice(second, 1, SKETCH)
    lowest = F.slice(F.array_sort(F.array_union(low, other)), 1, SKETCH)
    common = F.try_divide(F.size(F.array_intersect(F.array_intersect(low, other), lowest)), F.size(lowest))
    differ = (F.size(first) + F.size(second)) * (1 - common) / (1 + common)
    # Roomy tables take few rounds, and cells without digests cost nothing.
    return F.greatest(F.lit(PART_BITS), F.ceil(F.log2(F.greatest(differ * 2, F.lit(1.0)))).cast("int"))


# Rows of a comparison: a cell, a digest just recovered, and one that has left its cells.
_CELL, _NEW, _FOUND = 0, 1, 2
_KEY = ["pair", "bits", "kind", "id"]


def _row(kind: int | Column, id_: Column, n: Column, digests: Column, checks: Column) -> Column:
    columns = {"kind": F.lit(kind), "id": id_, "n": n, "digests": digests, "checks": checks}
    return F.struct(*[column.cast("long").alias(name) for name, column in columns.items()])


def _cells_of(digest: Column, n: Column) -> list[Column]:
    """The three cells of a digest, one in each part."""
    mask = F.expr("shiftleft(1L, bits) - 1")
    places = [F.shiftright(digest, _SLICE * part).bitwiseAND(mask) + (part << _SLICE) for part in range(3)]
    return [_row(_CELL, place, n, digest, _check(digest)) for place in places]


def _summed(rows: DataFrame) -> DataFrame:
    """Cells with all that was added to them; those left empty go."""
    xor = [F.bit_xor(name).alias(name) for name in ("digests", "checks")]
    return rows.groupBy(*_KEY).agg(F.sum("n").alias("n"), *xor).filter("kind != 0 or n != 0 or digests != 0 or checks != 0")


def fingerprint(digests: Column) -> Column:
    """The lookup table of a text's digests, as text: count, digests and checks of each cell in hexadecimal."""

    def xor(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))

    def cell(part: int, place: int) -> Column:
        held = F.filter(digests, lambda d: F.shiftright(d, _SLICE * part).bitwiseAND(F.lit(2**PART_BITS - 1)) == place)
        # As a lambda's argument the digests are found once, not once for each use.
        texts = F.transform(F.array(held), lambda h: F.concat_ws(".", F.hex(F.size(h)), F.hex(xor(h)), F.hex(xor(F.transform(h, _check)))))
        return texts[0]

    return F.concat_ws(" ", *[cell(part, place) for part in range(3) for place in range(2**PART_BITS)])


def _tables(texts: DataFrame, items: Column) -> DataFrame:
    """The cells of (pair, bits), from an array of their (digest, side); a side of -1 counts down."""
    # The outer form, as Spark would evaluate the array of the other one three times to leave out empty ones.
    rows = texts.select("pair", "bits", F.inline_outer(items)).filter("digest is not null")
    return _summed(rows.select("pair", "bits", F.inline_outer(F.array(*_cells_of(F.col("digest"), F.col("side"))))))


def _items(digests: str, side: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(side).alias("side")))


def _peeled(rows: DataFrame) -> DataFrame:
    """Take the digests that stand alone in a cell out of all their cells."""
    itself = F.struct("kind", "id", "n", "digests", "checks")
    zero = F.lit(0)
    alone = (F.col("kind") == _CELL) & (F.abs("n") == 1) & (_check(F.col("digests")) == F.col("checks"))
    new = _row(_NEW, F.col("digests"), F.col("n"), zero, zero)
    rows = rows.select("pair", "bits", F.inline_outer(F.when(alone, F.array(itself, new)).otherwise(F.array(itself))))
    # A digest may stand alone in several cells.
    rows = rows.groupBy(*_KEY).agg(*[F.first(name).alias(name) for name in ("n", "digests", "checks")])
    found = _row(_FOUND, F.col("id"), F.col("n"), zero, zero)
    taken = F.array(found, *_cells_of(F.col("id"), -F.col("n")))
    return _summed(rows.select("pair", "bits", F.inline_outer(F.when(F.col("kind") == _NEW, taken).otherwise(F.array(itself)))))


def _attempt(pairs: DataFrame, tasks: int) -> DataFrame:
    """The digests recovered from tables of 2 ** ``bits`` cells a part, and the cells that are left."""
    sized = pairs.select("pair", "bits", "first", "second").repartition(tasks, "pair")
    rows = _tables(sized, F.concat(_items("first", 1), _items("second", -1)))
    for _ in range(_ROUNDS):
        rows = _peeled(rows)
    return rows.select("pair", (F.col("kind") == _FOUND).alias("found"), F.col("id").alias("digest"), F.col("n").cast("int").alias("side"))


def differences(pairs: DataFrame) -> DataFrame:
    """What differs between the digests of two texts: rows of (pair, digest, side).

    Takes ``pair``, a unique number, and ``first`` and ``second``, which are ``passage_digests``. Side
    1 is a digest that only the first text has, and -1 one of the second. Equal texts give no row.
    """
    folder = run_folder(pairs.sparkSession, "fingerprints")
    bits = _expected_bits(F.col("first"), F.col("second"))
    sized = write_table(pairs.select("pair", "first", "second", bits.alias("bits")), f"{folder}/pairs")
    results = sized.select("pair", F.lit(0).cast("long").alias("digest"), F.lit(0).alias("side")).limit(0)
    attempt = 0
    while True:
        digests, largest = sized.agg(F.sum(F.size("first") + F.size("second")), F.max("bits")).first()
        if digests is None:
            return results
        if largest > _SLICE:
            raise ValueError("A text has too many passages to compare")
        rows = write_table(_attempt(sized, digests // TASK_DIGESTS + 1), f"{folder}/attempt-{attempt}")
        failed = rows.filter("not found").select("pair").distinct()
        results = results.unionByName(rows.join(failed, "pair", "left_anti").drop("found"))
        sized = sized.join(failed, "pair", "left_semi").withColumn("bits", F.col("bits") + 2)
        sized = write_table(sized, f"{folder}/pairs-{attempt}")
        attempt += 1


def likeness(pairs: DataFrame) -> DataFrame:
    """Add ``near`` to pairs as in ``differences``: the share of common digests among those of both, 0 to 1."""
    differ = differences(pairs).groupBy("pair").agg(F.count(F.lit(1)).alias("_differ"))
    total, differing = F.size("first") + F.size("second"), F.coalesce("_differ", F.lit(0))
    near = F.coalesce((total - differing) / F.nullif(total + differing, F.lit(0)), F.lit(1.0))
    return pairs.join(differ, "pair", "left").withColumn("near", near).drop("_differ")
