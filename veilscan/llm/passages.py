"""Repeated passages: words that stand in a run which an earlier document holds too, found with FM-indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.llm.fm_index import FmIndex
from veilscan.llm.storage import ship_package
from veilscan.llm.words import gather, mix, span_hashes, text_slices, word_spans

ANCHOR_WORDS = 4
SLICE_BYTES = 4 << 20
SHARD_BYTES = 32 << 20
#: An anchor that this many of the sampled texts hold is common; a sample has about so many bytes.
COMMON_TEXTS, SAMPLE_BYTES = 20, 16 << 20
SEARCH_ENDS = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LAST, _SPACE = (1 << 63) - 1, 0x20
_PLACES = {"anchors": np.uint64, "ids": np.int64, "versions": np.int32, "starts": np.int32}
_FIELDS = _PLACES | {"counts": np.int32, "sizes": np.int32, "texts": np.uint8}
_FOUND = "id long, version int, low int, high int"


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _BASE + words[k : k + len(runs)]
    return mix(runs)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(words: np.ndarray, firsts: np.ndarray, window: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut all windows of each row into segments: consecutive windows with the same anchor.

    An anchor is the run of a few words in a window whose hash is smallest; common runs come last.
    Equal windows have equal anchors wherever they stand. Returns each segment's anchor, row, first
    word and number of windows.
    """
    if len(words) < window:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    runs = run_hashes(words, ANCHOR_WORDS) >> np.uint64(1)
    if len(common):
        near = np.minimum(np.searchsorted(common, runs), len(common) - 1)
        runs |= (common[near] == runs).astype(np.uint64) << np.uint64(63)
    anchors = _lowest(runs, window - ANCHOR_WORDS + 1)
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    inside = rows[: len(anchors)] == rows[window - 1 :]
    new = np.ones(len(anchors) + 1, dtype=bool)
    new[1:-1] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]) | (rows[1 : len(anchors)] != rows[: len(anchors) - 1])
    edges = np.flatnonzero(new)
    begins, counts = edges[:-1], np.diff(edges)
    # A repeated anchor may hold a segment together for long; pieces of bounded length share their shard.
    pieces = -(-counts // window)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = np.repeat(begins, pieces) + piece * window
    counts = np.minimum(np.repeat(counts, pieces) - piece * window, window)
    keep = inside[begins]
    begins, counts = begins[keep], counts[keep]
    return anchors[begins], rows[begins], begins, counts


def _digests(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of the words of each segment, wherever it stands."""
    total = np.zeros(len(begins), np.uint64)
    for k in range(int(sizes.max(initial=0))):
        more = sizes > k
        total[more] = total[more] * _BASE + words[begins[more] + k]
    return mix(total + sizes.astype(np.uint64))


def _first_of_equal(digests: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its group of equal digests, and for each group the row with the smallest id."""
    order = np.lexsort((ids, digests))
    new = np.ones(len(order), dtype=bool)
    new[1:] = digests[order][1:] != digests[order][:-1]
    groups = np.zeros(len(order), np.int64)
    groups[order] = np.cumsum(new) - 1
    return groups, order[new]


def _dealt(fields: dict[str, type], shard: np.ndarray, parts_of) -> pa.RecordBatch:
    """One row a shard with the compressed columns that ``parts_of`` gives for its members."""
    pack = zstandard.ZstdCompressor(level=3).compress
    order, numbers, packed = np.argsort(shard, kind="stable"), [], []
    for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        numbers.append(int(shard[own[0]]))
        packed.append([pack(p.astype(t).tobytes()) for p, t in zip(parts_of(own), fields.values(), strict=True)])
    return pa.record_batch([pa.array(numbers, pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*packed, strict=True))], names=["shard", *fields])


def _read(shard: pa.Table, name: str) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(x.as_buffer()), _FIELDS[name]) for x in shard.column(name)]


def _places(window: int, shards: int, common: np.ndarray):
    """Send the place of every segment to the shard of its anchor."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            for lo, hi, raw, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                starts, ends, firsts = word_spans(raw, offsets)
                anchors, rows, begins, _ = segments(span_hashes(raw, starts, ends), firsts, window, common)
                if not len(anchors):
                    continue
                # An anchor that repeats within the slice is known to be shared: one witness tells the other slices.
                _, witness, group, places = np.unique(anchors, return_index=True, return_inverse=True, return_counts=True)
                known, witness = places[group] > 1, witness[places > 1]
                shard = np.where(known, -1 - rows % shards, (anchors % np.uint64(shards)).astype(np.int64))
                columns = [
                    np.append(x, y) for x, y in (
                        (anchors, anchors[witness]), (all_ids[lo:hi][rows], np.zeros(len(witness), np.int64)),
                        (all_versions[lo:hi][rows], np.zeros(len(witness), np.int32)), (begins - firsts[rows], np.full(len(witness), -1)),
                    )
                ]
                shard = np.append(shard, (anchors[witness] % np.uint64(shards)).astype(np.int64))
                yield _dealt(_PLACES, shard, lambda own: [c[own] for c in columns])

    return places


def _shared(shard: pa.Table) -> pa.Table:
    """The places of anchors that stand more than once; all places of an anchor are in one shard."""
    anchors, ids, versions, starts = (np.concatenate(_read(shard, name)) for name in _PLACES)
    if shard.column("shard")[0].as_py() >= 0:
        _, group, places = np.unique(anchors, return_inverse=True, return_counts=True)
        keep = (places[group] > 1) & (starts >= 0)
        ids, versions, starts = ids[keep], versions[keep], starts[keep]
    return pa.table({"id": ids, "version": versions, "start": starts})


def _cut(window: int, shards: int, common: np.ndarray):
    """Send the text of every segment with a shared anchor to the anchor's shard."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            for lo, hi, raw, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                starts, ends, firsts = word_spans(raw, offsets)
                words = span_hashes(raw, starts, ends)
                chosen = batch.column("starts").slice(lo, hi - lo)
                wanted = np.zeros(len(words) + 1, dtype=bool)
                wanted[np.repeat(firsts[:-1], chosen.value_lengths().to_numpy()) + chosen.flatten().to_numpy()] = True
                anchors, rows, begins, counts = segments(words, firsts, window, common)
                keep = wanted[begins]
                anchors, rows, begins, counts = anchors[keep], rows[keep], begins[keep], counts[keep]
                if not len(anchors):
                    continue
                ids, versions = all_ids[lo:hi][rows], all_versions[lo:hi][rows]
                groups, first = _first_of_equal(_digests(words, begins, counts + window - 1), ids)
                # Copies of an earlier text of the slice are settled: they travel without text, dealt by row.
                settled = ids > ids[first][groups]
                shard = np.where(settled, -1 - rows % shards, (anchors % np.uint64(shards)).astype(np.int64))
                from_ = starts[begins]
                sizes = np.where(settled, 0, ends[begins + counts + window - 2] - from_ + 1)
                raw = np.append(raw, np.uint8(_SPACE))

                def parts(own: np.ndarray) -> list[np.ndarray]:
                    texts = raw[gather(from_[own], sizes[own])]
                    # The byte after a segment may belong to the next row.
                    texts[np.cumsum(sizes[own])[sizes[own] > 0] - 1] = _SPACE
                    return [anchors[own], ids[own], versions[own], begins[own] - firsts[rows[own]], counts[own], sizes[own], texts]

                yield _dealt(_FIELDS, shard, parts)

    return cut


def _search(window: int):
    def search(shard: pa.Table) -> pa.Table:
        ids, versions, starts, counts = (np.concatenate(_read(shard, name)).astype(np.int64) for name in ("ids", "versions", "starts", "counts"))
        if shard.column("shard")[0].as_py() < 0:
            return _found(window, ids, versions, starts, starts + counts - 1)
        words = []
        for raw in _read(shard, "texts"):
            from_, to, _ = word_spans(raw, np.array([0, len(raw)]))
            words.append(span_hashes(raw, from_, to))
        words = np.concatenate(words)
        sizes = counts + window - 1
        begins = np.cumsum(sizes) - sizes
        groups, first = _first_of_equal(_digests(words, begins, sizes), ids)
        earliest = _earliest(words, begins[first], counts[first], ids[first], window)
        before = np.cumsum(counts[first]) - counts[first]
        covered = earliest[gather(before[groups], counts)] < np.repeat(ids, counts)
        segment, low, high = _runs(starts, counts, covered)
        return _found(window, ids[segment], versions[segment], low, high)

    return search


def _runs(begins: np.ndarray, counts: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first and last covered window of each run of covered windows; ``covered`` lists all segments' windows."""
    owner = np.repeat(np.arange(len(begins)), counts)
    place = gather(begins, counts)
    owner, place = owner[covered], place[covered]
    new = np.ones(len(owner) + 1, dtype=bool)
    new[1:-1] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    edges = np.flatnonzero(new)
    return owner[edges[:-1]], place[edges[:-1]], place[edges[1:] - 1]


def _earliest(words: np.ndarray, begins: np.ndarray, counts: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """The smallest id that holds each window of the given different segments."""
    sizes = counts + window - 1
    codes = np.unique(words[gather(begins, sizes)], return_inverse=True)[1] + 1
    ends = np.cumsum(sizes + 1) - 1
    text = np.zeros(int(ends[-1]) + 1, np.int64)
    inner = np.ones(len(text), dtype=bool)
    inner[ends] = False
    text[inner] = codes
    index = FmIndex(text, window)
    holder = np.repeat(ids, sizes + 1)[index.places]
    own = np.repeat(ids, counts)
    stops = gather(ends - sizes + window, counts)
    for lo in range(0, len(stops), SEARCH_ENDS):
        # Each window stands in its own segment; only what stands twice can come from elsewhere.
        length, low, high = index.matches(text, stops[lo : lo + SEARCH_ENDS], window, least=2)
        full = np.flatnonzero(length == window)
        low, which = np.unique(low[full], return_inverse=True)
        if len(full):
            ends_of = np.zeros(len(low), np.int64)
            ends_of[which] = high[full]
            bounds = np.stack([low, ends_of], axis=1).ravel()
            smallest = np.minimum.reduceat(np.append(holder, _LAST), bounds)[::2]
            own[lo + full] = smallest[which]
    return own


def _found(window: int, ids, versions, first, last) -> pa.Table:
    """Covered words, from the first of the first window to the last of the last, in order from 0."""
    return pa.table(
        {
            "id": pa.array(ids, pa.int64()), "version": pa.array(versions, pa.int32()),
            "low": pa.array(first, pa.int32()), "high": pa.array(last + window, pa.int32()),
        }
    )


def _common_anchors(texts: DataFrame, total: int) -> np.ndarray:
    """Anchors that many texts of a sample hold, at most one for every 20 words of it."""
    if total <= SAMPLE_BYTES:
        sample = texts
    else:
        sample = texts.sample(SAMPLE_BYTES / total, seed=13)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, raw, offsets in text_slices(batch.column("text")):
                starts, ends, firsts = word_spans(raw, offsets)
                runs = run_hashes(span_hashes(raw, starts, ends), ANCHOR_WORDS) >> np.uint64(1)
                own = [np.unique(runs[a : max(a, b - ANCHOR_WORDS + 1)]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                yield pa.record_batch([pa.array(np.concatenate(own).view(np.int64))], names=["anchor"])

    counts = sample.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count()
    found = counts.filter(F.col("count") >= COMMON_TEXTS).select("anchor").toPandas()["anchor"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, raw, offsets in text_slices(batch.column("text")):
            starts, ends, firsts = word_spans(raw, offsets)
            found = batch.column("found").slice(lo, hi - lo).fill_null([])
            row = np.repeat(firsts[:-1], found.value_lengths().to_numpy())
            low, high = (found.flatten().field(name).to_numpy() for name in ("low", "high"))
            change = np.bincount(row + low, minlength=len(starts) + 1) - np.bincount(row + high, minlength=len(starts) + 1)
            gone = np.cumsum(change)[: len(starts)] > 0
            sizes = np.where(gone, 0, ends - starts + 1)
            kept = np.append(raw, np.uint8(_SPACE))[gather(starts, sizes)]
            last = np.cumsum(sizes)
            kept[last[~gone] - 1] = _SPACE
            bounds = np.append(0, last)[firsts]
            texts = [kept[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            removed = np.append(0, np.cumsum(gone))[firsts]
            columns = [batch.column("doc_id").slice(lo, hi - lo), np.diff(firsts), np.diff(removed), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.record_batch([pa.array(c) for c in columns], names=["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts in a document with a smaller doc_id.

    Words are runs of bytes other than ASCII white space, unchanged. Returns doc_id, n_words, n_removed and
    text, the words left joined by one space. Runs are judged on the texts as given.

    Each run of words has an anchor, the few words in it with the smallest hash, so equal runs meet
    in one shard wherever they stand. First only anchors are dealt out, to find those that stand more
    than once; the text around these follows. A shard builds an FM-index of its different texts
    and searches all of their runs backwards: the matches that reach full length name every document
    that holds them. Copies within a slice of a task are settled there, so a passage of most documents
    reaches its shard once a slice; runs of common words are anchors only where nothing else is, so no
    shard collects them.

    Null texts and texts shorter than a run lose nothing. A row without a doc_id counts as later than
    all others. Rows that share a doc_id are one document and take nothing from each other. Other
    columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
        F.hash(text).alias("version"), text.alias("text"),
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, common = 1 + total // SHARD_BYTES, _common_anchors(texts, total)
    columns = lambda fields: "shard int, " + ", ".join(f"{name} binary" for name in fields)
    places = texts.select("id", "version", "text").mapInArrow(_places(window, shards, common), columns(_PLACES))
    shared = places.groupBy("shard").applyInArrow(_shared, "id long, version int, start int")
    starts = shared.groupBy("id", "version").agg(F.collect_set("start").alias("starts"))
    # Both joins take all columns of the texts, so they share one shuffle of them.
    cut = texts.join(starts, ["id", "version"]).select(*texts.columns, "starts").mapInArrow(_cut(window, shards, common), columns(_FIELDS))
    found = cut.groupBy("shard").applyInArrow(_search(window), _FOUND)
    of_text = found.groupBy("id", "version").agg(F.collect_list(F.struct("low", "high")).alias("found"))
    return texts.join(of_text, ["id", "version"], "left").select(*texts.columns, "found").mapInArrow(
        _removed, "doc_id long, n_words long, n_removed long, text string"
    )
