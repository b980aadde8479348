"""Classes of near-duplicate documents from banded DartMinHash signatures.

Equal texts become one text first, so copies never meet. The signatures are cut into bands, and
texts that agree in a whole band share a bucket. Each bucket gives two hubs: the text whose buckets
are fullest, which is the likely original of many copies, and one that a hash picks anew in every
band. A text is compared with its best hub first, then with the hubs of all its buckets whose class
is still another. Linked texts form classes, which settles nearly all buckets. Where texts of
different classes are left in a bucket, as when many texts share a template, they are compared with
each other, in blocks of bounded size. So any two texts that share a bucket are compared or already
in one class. Pairs whose signatures agree far too little are left out, which no pair of the wanted
similarity does; the others' texts are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import small_batches
from landfall.llm.dart_minhash import likeness, mix, normal, occurrences, shingles, signature
from landfall.storage import run_folder, write_table

BANDS, BAND_SIZE = 16, 4
SIMILARITY = 0.8
# Signatures of 64 values estimate a similarity of 0.8 with a standard error of 0.05: six of those.
ESTIMATE_MARGIN = 0.3
BLOCK_TEXTS = 500  # of a bucket; two blocks at most meet in one comparison
MAP_BITS = 1 << 25  # of the map of wanted ids: 4 MB at any size of the corpus


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, content (a digest of the normal text), the hashes of the signature's bands, and the
    signature with 16 bits of each value."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, bands, signatures = [], [], []
            for text in batch.column(1):
                plain = normal(text.as_py())
                values = signature(occurrences(shingles(plain)), BANDS * BAND_SIZE).reshape(BANDS, BAND_SIZE)
                contents.append(hashlib.blake2b(plain.encode("utf-8", "surrogatepass"), digest_size=16).digest())
                signatures.append(values.astype("<u2").tobytes())
                bands.append(mix(mix(values).cumsum(axis=1)[:, -1]).astype(np.int64))
            columns = [batch.column(0), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "bands", "signature"])

    schema = "doc_id long, content binary, bands array<long>, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _buckets(texts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The places of the texts (doc, bands) in shared buckets: (band, value, doc, n), with n texts in
    the bucket; and the hubs of every bucket, with fullness: (band, value, hubs)."""
    places = texts.select("doc", F.posexplode("bands").alias("band", "value"))
    sizes = places.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    places = write_table(places.join(sizes, ["band", "value"]), f"{folder}/buckets")
    filled = places.join(places.groupBy("doc").agg(F.sum("n").alias("full")), "doc")
    hub = F.struct("full", F.xxhash64("doc").alias("tie"), F.col("doc").alias("hub"))
    chance = F.struct(F.xxhash64("doc", "band").alias("tie"), "full", F.col("doc").alias("hub"))
    hubs = filled.groupBy("band", "value").agg(F.max(hub).alias("best"), F.min(chance).alias("other"))
    picked = F.array(F.struct("best.full", "best.hub"), F.struct("other.full", "other.hub"))
    return places, write_table(hubs.select("band", "value", picked.alias("hubs")), f"{folder}/bucket-hubs")


def _hubs(places: DataFrame, hubs: DataFrame) -> DataFrame:
    """For every text that shares a bucket: the hubs of its buckets, with fullness."""
    found = places.join(hubs, ["band", "value"]).groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("hubs"))).alias("hubs"))
    return found.select("doc", F.filter("hubs", lambda h: h.hub != F.col("doc")).alias("hubs"))


def _likely(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (doc, hub) whose signatures agree in at least a share of their values."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2") for i in (2, 3))
                share = (a == b).reshape(batch.num_rows, -1).mean(axis=1)
                yield batch.select(["doc", "hub"]).filter(pa.array(share >= least))

    of_hubs = texts.select(F.col("doc").alias("hub"), F.col("signature").alias("hub_signature"))
    both = pairs.join(texts.select("doc", "signature"), "doc").join(of_hubs, "hub")
    return both.select("doc", "hub", "signature", "hub_signature").mapInArrow(agree, "doc long, hub long")


def _mostly(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose doc is in ``wanted``, and few others, found without a shuffle of the rows.

    The wanted ids set bits in a map of fixed size, which every task gets. The fuller the map, the
    more other rows stay, so an exact join has to follow.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(MAP_BITS))
    part, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bits = wanted.select(part.alias("part"), place.alias("place")).repartition("part")
    bits = bits.groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = rows.withColumn("part", part).join(F.broadcast(bits), "part")
    return found.filter(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def _links(pairs: DataFrame, texts: DataFrame, docs: DataFrame, similarity: float, folder: str) -> DataFrame:
    """The pairs (doc, hub) that reach the similarity; only texts of likely pairs are read again."""
    likely = write_table(_likely(pairs, texts, similarity - ESTIMATE_MARGIN), f"{folder}-likely")
    wanted = likely.select("doc").unionByName(likely.select(F.col("hub").alias("doc"))).distinct()
    return write_table(_alike(likely, _texts_of(wanted, docs), similarity), folder)


def _texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts (doc, text) of the distinct ids ``wanted``."""
    # Not a semi join: Spark would move that below the filter and shuffle all texts for it.
    chosen = _mostly(docs.select(F.col("doc_id").cast("long").alias("doc"), "text"), wanted).join(wanted, "doc")
    return chosen.dropDuplicates(["doc"])


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (doc, hub) whose texts (doc, text) reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, hub, of_hub = [], None, None
            for doc, name, a, b in zip(*(batch.column(i) for i in range(4))):
                if name != hub:
                    hub, of_hub = name, occurrences(shingles(normal(b.as_py())))
                keep.append(likeness(occurrences(shingles(normal(a.as_py()))), of_hub) >= similarity)
            yield batch.select(["doc", "hub"]).filter(pa.array(keep, pa.bool_()))

    of_hubs = texts.select(F.col("doc").alias("hub"), F.col("text").alias("hub_text"))
    both = pairs.join(texts, "doc").join(of_hubs, "hub").select("doc", "hub", "text", "hub_text")
    return both.mapInArrow(compare, "doc long, hub long")


def _meetings(places: DataFrame, hubs: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """Who has yet to be compared: (meeting, doc, class), where all texts of a meeting share a bucket.

    Hubs are left out, as they were compared with their whole bucket. A large bucket is dealt to
    blocks, and any two blocks meet, but for two of the bucket's largest class.
    """
    bucket = ["band", "value"]
    rest = places.filter("n > 2").join(hubs, bucket).filter(~F.exists("hubs", lambda h: h.hub == F.col("doc")))
    rest = rest.select(*bucket, "doc").join(classes, "doc", "left").select(*bucket, "doc", F.coalesce("class", "doc").alias("class"))
    rest = write_table(rest, f"{folder}/rest")
    sizes = rest.groupBy(*bucket, "class").agg(F.count(F.lit(1)).alias("n")).groupBy(bucket)
    sizes = sizes.agg(F.sum("n").alias("n"), F.max(F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes"))
    small = F.col("n") <= BLOCK_TEXTS
    others = F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("main.n")) / BLOCK_TEXTS))
    mains = F.when(small, 0).otherwise(F.ceil(F.col("main.n") / BLOCK_TEXTS))
    sizes = sizes.filter("classes > 1").select(*bucket, F.col("main.class").alias("main"), others.alias("others"), mains.alias("mains"))

    rest = rest.join(sizes, bucket)
    of_main = (F.col("mains") > 0) & (F.col("class") == F.col("main"))
    dealt = F.xxhash64("doc", F.lit("block"))
    block = F.when(of_main, F.col("others") + F.pmod(dealt, "mains")).otherwise(F.pmod(dealt, "others"))
    last = F.when(of_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    rest = rest.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    rest = rest.filter("block != other or others + mains = 1")
    meeting = F.xxhash64(*bucket, F.least("block", "other"), F.greatest("block", "other"))
    return rest.select(meeting.alias("meeting"), "doc", "class")


def _by_meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting, from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        if held and held[0].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(starts, starts[1:]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _with_partner(meetings: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The rows of meetings whose signature agrees enough with one of another class there."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_meeting(batches):
            signatures = np.frombuffer(b"".join(group["signature"].to_pylist()), "<u2").reshape(group.num_rows, -1)
            classes, chosen = group["class"].to_numpy(), np.zeros(group.num_rows, bool)
            for i in range(group.num_rows - 1):
                near = (signatures[i + 1 :] == signatures[i]).mean(axis=1) >= least
                near &= classes[i + 1 :] != classes[i]
                chosen[i + 1 :] |= near
                chosen[i] |= near.any()
            if chosen.any():
                yield from group.select(["meeting", "doc", "class"]).filter(pa.array(chosen)).combine_chunks().to_batches()

    signed = meetings.join(texts.select("doc", "signature"), "doc").select("meeting", "doc", "class", "signature")
    return signed.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(choose, "meeting long, doc long, class long")


def _met(meetings: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (doc, hub) that join all classes with texts that reach the similarity in a meeting."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _by_meeting(batches):
            units = [occurrences(shingles(normal(text.as_py()))) for text in group["text"]]
            sizes = np.array([len(u) for u in units])
            ends = np.cumsum(sizes)
            runs, flat = np.unique(np.concatenate(units), return_inverse=True)
            docs, classes, links = group["doc"].to_numpy(), group["class"].to_numpy().copy(), []
            for i in range(len(docs) - 1):
                own = np.zeros(len(runs), bool)
                own[flat[ends[i] - sizes[i] : ends[i]]] = True
                sums = np.concatenate([[0], np.cumsum(own[flat[ends[i] :]])])
                both = sums[ends[i + 1 :] - ends[i]] - sums[ends[i:-1] - ends[i]]
                alike = both / np.maximum(sizes[i] + sizes[i + 1 :] - both, 1) >= similarity
                for j in np.flatnonzero(alike) + i + 1:
                    if classes[j] != classes[i]:
                        links.append((docs[i], docs[j]))
                        classes[classes == classes[j]] = classes[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()) for ids in zip(*links)], ["doc", "hub"])

    both = meetings.join(texts, "doc").select("meeting", "doc", "class", "text")
    return both.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "doc long, hub long")


def connect(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id that links (doc, hub) lead to, for every linked id: (doc, class).

    Ids take over the smallest label among their neighbours and then their label's own label, so
    long chains shrink by halves. Every step is stored under ``folder``.
    """
    both = links.unionByName(links.select(F.col("hub").alias("doc"), F.col("doc").alias("hub"))).distinct()
    both = write_table(both, f"{folder}/links")
    labels = write_table(both.groupBy("doc").agg(F.least("doc", F.min("hub")).alias("class")), f"{folder}/labels-0")
    step = 0
    while True:
        step += 1
        near = both.join(labels.withColumnRenamed("doc", "hub"), "hub").groupBy("doc").agg(F.min("class").alias("near"))
        lower = labels.join(near, "doc").select("doc", "class", F.least("class", "near").alias("near"))
        own = labels.select(F.col("doc").alias("near"), F.col("class").alias("next"))
        moved = lower.join(own, "near").select("doc", F.least("near", "next").alias("class"), (F.col("class") > F.least("near", "next")).alias("moved"))
        labels = write_table(moved, f"{folder}/labels-{step}")
        if labels.filter("moved").isEmpty():
            return labels.select("doc", "class")
        labels = labels.select("doc", "class")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: doc_id, class_id (its smallest doc_id) and class_size.

    ``docs`` has doc_id and text. Texts are compared in lower case, without regard to white space,
    by the weighted similarity of their runs of five words. NULL and empty texts form one class.
    Rows that repeat a doc_id are rows of their own; a NULL doc_id is in no class but its own.
    Other columns are ignored, and an empty table stays empty.
    """
    with small_batches(docs.sparkSession):
        return _classes(docs, similarity, run_folder(docs.sparkSession, "near-duplicates"))


def _classes(docs: DataFrame, similarity: float, folder: str) -> DataFrame:
    """The classes as ``near_duplicate_classes`` returns them; all Python steps are stored under ``folder``."""
    signed = write_table(_signed(docs), f"{folder}/signatures")
    texts = signed.groupBy("content").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"), F.first("signature").alias("signature")).filter("doc is not null")
    texts = write_table(texts, f"{folder}/texts")
    places, bucket_hubs = _buckets(texts, folder)
    hubs = write_table(_hubs(places, bucket_hubs).filter("size(hubs) > 0"), f"{folder}/hubs")

    best = hubs.select("doc", F.array_max("hubs").getField("hub").alias("hub"))
    links = _links(best, texts, docs, similarity, f"{folder}/best")
    classes = connect(links, f"{folder}/first")

    rest = hubs.select("doc", F.explode("hubs.hub").alias("hub"))
    of_doc = classes.select("doc", F.col("class").alias("a"))
    of_hub = classes.select(F.col("doc").alias("hub"), F.col("class").alias("b"))
    rest = rest.join(best, ["doc", "hub"], "left_anti").join(of_doc, "doc", "left").join(of_hub, "hub", "left")
    rest = rest.filter("coalesce(a, doc) != coalesce(b, hub)").select(F.least("doc", "hub").alias("doc"), F.greatest("doc", "hub").alias("hub"))
    more = _links(rest.distinct(), texts, docs, similarity, f"{folder}/more")
    links = links.unionByName(more)
    classes = connect(links, f"{folder}/second")

    meetings = _meetings(places, bucket_hubs, classes, folder)
    meetings = write_table(_with_partner(meetings, texts, similarity - ESTIMATE_MARGIN), f"{folder}/meetings")
    if not meetings.isEmpty():
        met = write_table(_met(meetings, _texts_of(meetings.select("doc").distinct(), docs), similarity), f"{folder}/met")
        if not met.isEmpty():
            classes = connect(links.unionByName(met), f"{folder}/third")

    of_text = texts.join(classes, "doc", "left").select("content", F.coalesce("class", "doc").alias("class_id"))
    placed = signed.select("doc_id", "content").join(of_text, "content", "left")
    placed = placed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))
    sizes = placed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    counted = placed.join(sizes, "class_id", "left")
    return counted.select("doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"))
