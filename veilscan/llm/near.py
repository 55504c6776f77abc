"""Near duplicates by one-permutation MinHash, banded buckets, star-shaped candidate edges and a final exact join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilscan.llm.components import components
from veilscan.llm.storage import Workspace, ship_package
from veilscan.llm.words import gather, mix, shingle_sets, text_slices

BINS = 256
CENTRES = 4
#: Ids up to this number are broadcast to pick texts, about 100 MB; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: About how many sets, and how many shingles, each side of a cell of the exact join holds.
CELL_SETS, CELL_SHINGLES = 1000, 2_000_000
_BLOCK, _STEP = 2048, 1 << 22


def band_rows(similarity: float, missed: float = 1e-4) -> int:
    """The most bins a band can have when pairs this similar may share no band this rarely."""
    return next(r for r in range(16, 0, -1) if r == 1 or (1 - similarity**r) ** (BINS // r) <= missed)


@cache
def _detours() -> np.ndarray:
    """For each bin, the order in which it looks for a full one; the same for every set."""
    rng = np.random.default_rng(5)
    return np.stack([rng.permutation(BINS) for _ in range(BINS)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each of the equal ranges of hash values.

    An empty range borrows from the first full one on its own random detour (optimal
    densification), so two sets agree in a bin as often as they are similar.
    """
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.ones(len(bins), dtype=bool)
    first[1:] = bins[1:] != bins[:-1]
    lowest, full = np.zeros(BINS, np.uint64), np.zeros(BINS, dtype=bool)
    lowest[bins[first]], full[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    detours = _detours()[empty]
    lowest[empty] = lowest[detours[np.arange(len(empty)), full[detours].argmax(axis=1)]]
    return lowest


def _sketch(size: int, rows: int):
    bands = BINS // rows
    factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    band_numbers = mix(np.arange(1000, 1000 + bands, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            sizes, first, second = (np.zeros(len(texts), t) for t in (np.int64, np.uint64, np.uint64))
            keys = np.zeros((len(texts), bands), dtype=np.uint64)
            for lo, _, raw, offsets in text_slices(texts):
                for i, shingles in enumerate(shingle_sets(raw, offsets, size), lo):
                    sizes[i] = len(shingles)
                    if len(shingles):
                        first[i], second[i] = shingles.sum(), mix(shingles).sum()
                        rows_of_bands = signature(shingles)[: bands * rows].reshape(bands, rows)
                        keys[i] = mix((rows_of_bands * factors).sum(axis=1, dtype=np.uint64) + band_numbers)
            lists = pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, bands, dtype=np.int32), pa.array(keys.ravel().view(np.int64))
            )
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"],
            )

    return sketch


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, raw, offsets in text_slices(batch.column("text")):
                own = pa.array([s.tobytes() for s in shingle_sets(raw, offsets, size)], pa.binary())
                yield pa.record_batch([batch.column("doc_id").slice(lo, hi - lo), own], names=["id", "shingles"])

    return sets


def _linked(percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left_set"), batch.column("right_set"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return linked


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set shares with each right one.

    Shingles of many sets are counted by a matrix product, the others pair by pair.
    """
    sides = []
    for sets in (left, right):
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(values)
        sides.append((values[order], rows[order]))
    (x, x_rows), (y, y_rows) = sides
    shared = np.intersect1d(x, y)
    x_from, y_from = np.searchsorted(x, shared), np.searchsorted(y, shared)
    x_count, y_count = np.searchsorted(x, shared, "right") - x_from, np.searchsorted(y, shared, "right") - y_from
    common = np.zeros((len(left), len(right)), np.float32)
    pairs = x_count * y_count
    frequent = pairs * 64 > common.size
    columns = np.flatnonzero(frequent)
    for lo in range(0, len(columns), _BLOCK):
        at = columns[lo : lo + _BLOCK]
        a, b = np.zeros((len(left), len(at)), np.float32), np.zeros((len(right), len(at)), np.float32)
        a[x_rows[gather(x_from[at], x_count[at])], np.repeat(np.arange(len(at)), x_count[at])] = 1
        b[y_rows[gather(y_from[at], y_count[at])], np.repeat(np.arange(len(at)), y_count[at])] = 1
        common += a @ b.T
    columns = np.flatnonzero(~frequent)
    steps = np.cumsum(pairs[columns]) // _STEP
    for at in np.split(columns, np.flatnonzero(np.diff(steps)) + 1):
        each = np.repeat(at, x_count[at])
        a = np.repeat(x_rows[gather(x_from[at], x_count[at])], y_count[each])
        b = y_rows[gather(y_from[each], y_count[each])]
        common += np.bincount(a * len(right) + b, minlength=common.size).reshape(common.shape)
    return common


def _cell_links(percent: int):
    def cell_links(cell: pa.Table) -> pa.Table:
        ids, groups, first = (cell.column(c).to_numpy() for c in ("id", "component", "first"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        both = _common([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
        near = 100 * both >= percent * (sizes[left][:, None] + sizes[right] - both)
        x, y = np.nonzero(near & (groups[left][:, None] != groups[right]))
        return pa.table({"a": ids[left[x]], "b": ids[right[y]]})

    return cell_links


def _remaining_links(grouped: DataFrame, sets: DataFrame, workspace: Workspace, percent: int) -> DataFrame:
    """Every link between sets of different groups that share a bucket.

    Buckets that overlap hold much the same sets, so they are joined as one family where that
    takes fewer pairs than one by one. In each family or bucket all sets outside its largest group
    are compared with all sets, in cells of bounded size.
    """
    # A bucket of two was tested by its first centre, and buckets with the same members need one test.
    buckets = workspace.keep(
        "open",
        grouped.groupBy("bucket")
        .agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"),
            F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("lowest"),
        )
        .filter("low <> high AND members > 2")
        .groupBy("members", "who", "lowest")
        .agg(F.min("bucket").alias("bucket")),
    )
    inside = workspace.keep("inside", grouped.join(buckets.select("bucket", "lowest"), "bucket").select("bucket", "lowest", "id", "component"))
    families = components(inside.select("lowest", "id"), workspace, "families")
    family_sizes = families.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("sets"))
    placed = buckets.join(families, F.col("lowest") == F.col("node"), "left").select(
        "bucket", F.col("members").cast("double").alias("members"), F.coalesce("component", "lowest").alias("family")
    )
    one_by_one = placed.groupBy("family").agg(F.sum(F.col("members") * F.col("members")).alias("pairs"))
    whole = one_by_one.join(family_sizes, F.col("family") == F.col("component")).select(
        "family", (F.col("sets").cast("double") * F.col("sets") <= F.col("pairs")).alias("whole")
    )
    places = placed.join(whole, "family").select("bucket", F.when(F.col("whole"), F.col("family")).otherwise(F.col("bucket")).alias("place"))
    members = inside.join(places, "bucket").select("place", "id", "component").distinct()
    members = workspace.keep("places", members.join(sets.select("id", (F.length("shingles") / 8).alias("n")), "id"))

    def parts(n_sets: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(n_sets / CELL_SETS, shingles / CELL_SHINGLES)).cast("int")

    largest = F.max(F.struct("sets", "component", "shingles"))
    cut = (
        members.groupBy("place", "component")
        .agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("shingles"))
        .groupBy("place")
        .agg(largest.alias("largest"), F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles"))
        .filter("sets > largest.sets")
        .select(
            "place", F.col("largest.component").alias("main"), parts(F.col("sets"), F.col("shingles")).alias("down"),
            parts(F.col("sets") - F.col("largest.sets"), F.col("shingles") - F.col("largest.shingles")).alias("across"),
        )
    )
    dealt = members.join(cut, "place")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = ["place", "id", "component"]
    cells = (
        dealt.filter("component <> main")
        .select(*own, F.lit(True).alias("first"), part("across").alias("x"), every("down").alias("y"))
        .unionByName(dealt.select(*own, F.lit(False).alias("first"), every("across").alias("x"), part("down").alias("y")))
    )
    return cells.join(sets, "id").groupBy("place", "x", "y").applyInArrow(_cell_links(percent), "a long, b long")


def _orders(turn: int) -> list[Column]:
    """By what the members of a bucket line up for each of its centres; the first becomes the centre.

    The original of many copies is closer to each of them than they are to each other, so it shares
    buckets with the most sets: half of the centres are members with much such company. The others
    are drawn by hash, a group of many members as likely as a text that is still alone. The order is
    the same in all buckets, so that buckets with the same members have the same centres.
    """
    orders = []
    for k in range(CENTRES):
        drawn = F.pmod(F.xxhash64("id", F.lit(turn * CENTRES + k)), F.lit(1 << 20)) + 1
        if k >= CENTRES // 2:
            orders.append(drawn * F.col("size"))
        else:
            orders.append(-F.col("company") * (drawn + (1 << 20) if turn or k else F.lit(1)))
    return orders


def near_duplicates(docs: DataFrame, workspace: Workspace, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents linked by sharing ``percent`` of their distinct ``size``-word shingles.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links, itself
    included) and kept (whether that is the document itself).

    Equal shingle sets are first folded into one. Their MinHash bands put similar sets into
    shared buckets. In each bucket that holds sets of several groups, a few members become
    centres and every other member is paired with them: pairs grow with the members, not with
    their square. Pairs are confirmed on the full shingle sets. Further rounds take other
    centres, only in buckets that still hold several groups, until a round links nothing. What
    such buckets then still hold is compared in full, so no link within a bucket is missed.

    Texts with fewer words than ``size`` are one shingle; null texts and texts without words
    have none and are linked with nothing. Rows sharing an id count as one document when
    linked, and each gets a row. A row without an id links nothing; it belongs to the group
    of a document with its very shingles, or else has a null component and is kept. Other columns
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sketches = workspace.keep(
        "sketches",
        texts.mapInArrow(
            _sketch(size, band_rows(percent / 100)),
            "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>",
        ),
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    folded = workspace.keep(
        "folded",
        sketches.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id"), F.any_value("buckets").alias("buckets")),
    )
    placed = folded.filter("id IS NOT NULL").select("id", F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").count().filter("count > 1")
    company = F.sum("count").over(Window.partitionBy("id")).alias("company")
    members = workspace.keep("members", placed.join(shared, "bucket").select("bucket", "id", "n", company))

    ids = members.select("id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    picked = texts.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    sets = workspace.keep("sets", picked.mapInArrow(_sets(size), "id long, shingles binary"))

    groups, tested = None, None
    for i in count():
        if groups is None:
            grouped = members.withColumns({"component": F.col("id"), "size": F.lit(1)})
        else:
            sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
            grouped = members.join(groups.join(sizes, "component"), F.col("id") == F.col("node"), "left").select(
                *members.columns, F.coalesce("component", "id").alias("component"), F.coalesce("size", F.lit(1)).alias("size")
            )
        centres = [
            F.min(F.struct(order.alias("order"), "id", "n", "component")).alias(f"c{k}") for k, order in enumerate(_orders(i))
        ]
        open_buckets = (
            grouped.groupBy("bucket")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), *centres)
            .filter("low <> high")
            .select("bucket", F.array_distinct(F.array(*[F.col(f"c{k}").dropFields("order") for k in range(CENTRES)])).alias("centres"))
        )
        pairs = (
            grouped.join(open_buckets, "bucket")
            .select("id", "n", "component", F.explode("centres").alias("c"))
            .filter(F.col("component") != F.col("c.component"))
            .filter(F.least("n", "c.n") * 100 >= F.greatest("n", "c.n") * percent)
            .select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b"))
            .distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = workspace.keep(f"pairs_{i}", pairs)
        tested = pairs if tested is None else tested.unionByName(pairs)
        left, right = sets.toDF("a", "left_set"), sets.toDF("b", "right_set")
        confirmed = pairs.join(left, "a").join(right, "b").mapInArrow(_linked(percent), "a long, b long")
        links = workspace.keep(f"links_{i}", confirmed)
        if links.isEmpty():
            break
        known = [links] if groups is None else [links, groups.toDF("a", "b")]
        groups = components(reduce(DataFrame.unionByName, known), workspace, f"groups_{i}")
    links = workspace.keep("last_links", _remaining_links(grouped, sets, workspace, percent))
    if not links.isEmpty():
        known = [links] if groups is None else [links, groups.toDF("a", "b")]
        groups = components(reduce(DataFrame.unionByName, known), workspace, "last_groups")
    workspace.drop("sets")

    of_set = folded.select(*same_set, "id")
    if groups is not None:
        of_set = of_set.join(groups, F.col("id") == F.col("node"), "left").select(*same_set, F.coalesce("component", "id").alias("id"))
    found = sketches.drop("buckets").join(of_set, same_set, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
