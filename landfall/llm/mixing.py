"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, offered up to ``PASSES`` times. A
document's virtual finish time is the source's words up to its end, divided by the source's weight.
Long documents are queued in pieces with times of their own, so that none delays other sources.
In the order of these times, any prefix of all queues holds each source's words in proportion to
its weight, and a source that has run out leaves its share to the others. The mix is the prefix
that holds the wanted number of words; documents on its border are taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.rows import fields, numbered_rows
from landfall.llm.running import with_running_total
from landfall.storage import run_folder, write_table

WORD = r"[^\x20\x09-\x0D]+"
PASSES = 3
# Documents, and words of all sources, that are sorted in one task, about.
RANGE_ROWS = 200_000
RANGE_WORDS = 4_000_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Source weights (source, weight): sources by code point, NULL last, take the weights in turn."""
    names = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(w) for w in weights])
    return names.select("source", F.element_at(turn, (place % len(weights) + 1).cast("int")).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, seed: int = 17, piece_words: int = 64) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    ``docs`` has doc_id, text and source, ``weights`` a positive weight for each source (a NULL
    source is a source). The mix holds ``share`` of all words, unless every source runs out.
    Returns doc_id, source, size, source_size, target, taken, and ``finish``, the virtual finish
    time of the document's first pass: the mix in this order keeps its proportions at any length. Each
source's words differ from its target by less than a piece for every source.
    Every row is a document of its own; empty texts take nothing. The same documents give the same
    mix on every run. Other columns are ignored, and an empty table stays empty.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("_order"))
    sized = write_table(sized, run_folder(spark, "document-sizes"))  # texts are read once

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_known"), "weight")
    sources = sources.join(known, F.col("source").eqNullSafe(F.col("_known"))).drop("_known")
    # Sources run out one after the other. With those before a source gone and it still there, the
    # queues release words at the rate of the weights left; the latest such time is the border.
    most = F.col("source_size") * PASSES
    by_end = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    gone = F.coalesce(F.sum(most).over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rate = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    sources = sources.withColumn("_gone", gone).withColumn("_rate", rate).withColumn("_total", total)
    sources = sources.withColumn("_border", (F.col("_total") * share - F.col("_gone")) / F.col("_rate"))
    border = F.max("_border").over(Window.partitionBy())
    sources = sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * border)).select(
        F.col("source").alias("_source"), "weight", "source_size", "target",
        F.round(F.col("_total") * share).cast("long").alias("_budget"), F.sum("weight").over(Window.partitionBy()).alias("_weights"),
    )

    ranges = max(1, (sized.count() // RANGE_ROWS).bit_length())
    bucket = F.shiftright("_order", 64 - ranges)
    queued = with_running_total(sized, "size", "_order", ["doc_id"], ["source"], bucket, "_end")
    queued = queued.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    queued = write_table(queued.withColumn("_row", F.monotonically_increasing_id()), run_folder(spark, "queues"))

    # The pieces of all passes and sources in one order of finish times, cut at the wanted words.
    passes = queued.filter("size > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))).alias("_pass"))
    pieces = passes.select("*", F.explode(F.expr(f"sequence(0L, size - 1, {piece_words}L)")).alias("_from"))
    words = F.least(F.lit(piece_words), F.col("size") - F.col("_from"))
    end = F.col("_pass") * F.col("source_size") + F.col("_end") - F.col("size") + F.col("_from") + words
    pieces = pieces.select("_row", "_order", "doc_id", "_budget", "_weights", words.alias("_words"), (end / F.col("weight")).alias("_finish"))
    # No span of virtual time serves more words than its length times all weights.
    span = F.floor(F.col("_finish") * F.col("_weights") / RANGE_WORDS)
    served = with_running_total(pieces, "_words", "_finish", ["_order", "doc_id"], [], span, "_served")
    part = F.least(F.col("_budget") - F.col("_served") + F.col("_words"), F.col("_words"))
    taken = served.select("_row", part.alias("_part")).filter("_part > 0").groupBy("_row").agg(F.sum("_part").alias("taken"))
    return queued.join(taken, "_row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), (F.col("_end") / F.col("weight")).alias("finish")
    )


def mixed_documents(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The documents of the mix, as often as it takes them, in its order.

    A document that is taken in part appears as often as the mix takes it, rounded. Keeps all columns
    and nothing else; ids may be missing or repeated, as every row counts by itself.
    """
    rows = numbered_rows(docs)
    plan = mix(fields(rows, "text", "source"), weights).filter("taken > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    plan = plan.select(F.col("doc_id").alias("row"), times.alias("times"), "finish").filter("times > 0")
    repeated = rows.join(plan, "row").withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return repeated.orderBy("turn", "finish", "row").select("document.*")
