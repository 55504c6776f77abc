"""Aligns the tokens of two tokenizers and counts which tokens meet, by sorted runs merged on disk."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cache
from itertools import count, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilscan.llm.storage import Workspace, ship_package
from veilscan.llm.words import gather, span_hashes, text_slices

SLICE_BYTES = 2 << 20
RUN_RECORDS = 4_000_000
PARTS = 16
FAN_IN = 64
BLOCK_BYTES = 24 << 20
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = 0x20
_RUN = {"pairs": np.uint64, "holders": np.int64, "rows": np.int32, "links": np.int32}
_DOCUMENT = {"doc_id": "long", "row": "int", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string"}


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next one after 255."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens:
    """The bytes of every token of a vocabulary, and an ``encode`` that gives flat ids and their number for each row."""

    def __init__(self, pieces: list[bytes]):
        self.sizes = np.array([len(p) for p in pieces])
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[gather(self.starts[ids], self.sizes[ids])]


class ByteLevelTokens(Tokens):
    """A byte-level vocabulary in the format of the tokenizers library, whose ids stand in the order of its merges."""

    def __init__(self, definition: str):
        import tiktoken

        letters, vocabulary = _byte_letters(), json.loads(definition)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocabulary.items()}
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            pieces[i] = piece
        super().__init__(pieces)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encoding.encode_to_numpy(" " + t, disallowed_special=()) if t else np.zeros(0, np.uint32) for t in texts]
        return np.concatenate(found).astype(np.int64), np.array([len(f) for f in found])


class PieceTokens(Tokens):
    """A SentencePiece model that puts a space before each text and has no piece with a space after another byte."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach over a space")
        super().__init__([bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.space = self.model.piece_to_id("▁")

    def encode(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """No piece reaches over the border before a space, so each different word is encoded once."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        space = data == _SPACE
        border = space.copy()
        border[1:] &= ~space[:-1]
        border[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(border)
        ends = np.append(starts[1:], len(data))
        _, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[a + 1 : b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        found = [ids or [self.space] for ids in self.model.encode(words, num_threads=1)]
        counts = np.array([len(f) for f in found])
        flat = np.array([i for ids in found for i in ids])
        ids = flat[gather((np.cumsum(counts) - counts)[which], counts[which])]
        total = np.append(0, np.cumsum(counts[which]))
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


@cache
def _tokenizers(definition: str, model: bytes) -> tuple[ByteLevelTokens, PieceTokens]:
    return ByteLevelTokens(definition), PieceTokens(model)


@cache
def _numbers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every id in decimal with a comma after it: the bytes, and where and how long each is."""
    written = [b"%d," % i for i in range(size)]
    sizes = np.array([len(w) for w in written])
    return np.frombuffer(b"".join(written), np.uint8), np.cumsum(sizes) - sizes, sizes


def _with_space(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that is not empty."""
    sizes = np.diff(offsets)
    longer = np.append(0, np.cumsum(sizes + (sizes > 0)))
    data = np.full(int(longer[-1]), _SPACE, np.uint8)
    data[gather(longer[:-1] + (sizes > 0), sizes)] = raw
    return data, longer


def _spelled_right(tokens: Tokens, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the tokens of each row join to its very bytes."""
    ends = np.append(0, np.cumsum(tokens.sizes[ids]))[np.append(0, np.cumsum(counts))]
    right = np.diff(ends) == np.diff(offsets)
    joined = tokens.spelled(ids)
    if right.all():
        wrong = np.append(0, np.cumsum(joined != data))
        return right & (np.diff(wrong[offsets]) == 0)
    for i in np.flatnonzero(right):
        right[i] = np.array_equal(joined[ends[i] : ends[i + 1]], data[offsets[i] : offsets[i + 1]])
    return right


def _written_groups(numbers: tuple, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """Groups as ``a1,a2|b1;a3|b2,b3``; ``firsts`` are the rows' first groups."""
    groups = np.arange(firsts[-1] + 1)
    a_before, b_before = np.searchsorted(a_group, groups), np.searchsorted(b_group, groups)
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + b_before[a_group]] = a
    order[np.arange(len(b)) + a_before[b_group + 1]] = b
    digits, starts, sizes = numbers
    written = digits[gather(starts[order], sizes[order])]
    ends = np.append(0, np.cumsum(sizes[order]))
    written[ends[a_before[1:] + b_before[:-1]] - 1] = ord("|")
    written[ends[a_before[1:] + b_before[1:]] - 1] = ord(";")
    bounds = ends[(a_before + b_before)[firsts]]
    return [written[lo : max(lo, hi - 1)].tobytes() for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]


def _packed_runs(run: int, records: list[np.ndarray], bits: int) -> Iterator[dict]:
    """The run's records (row, pair and number of links) by part and pair, compressed."""
    pairs, rows, links = (np.concatenate(r) for r in zip(*records, strict=True))
    part = (pairs >> bits) % PARTS
    order = np.argsort((part << 48) | pairs, kind="stable")
    pack = zstandard.ZstdCompressor(level=1).compress
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        new = np.flatnonzero(np.append(True, np.diff(pairs[own]) != 0))
        parts = [pairs[own][new], np.diff(np.append(new, len(own))), rows[own], links[own]]
        packed = {name: pack(p.astype(t).tobytes()) for (name, t), p in zip(_RUN.items(), parts, strict=True)}
        yield {"run": run, "part": int(part[own[0]])} | packed


def _align(definition: str, model: bytes):
    schema = pa.schema(
        [("run", pa.int64()), ("part", pa.int32()), *((name, pa.binary()) for name in _RUN)]
        + [(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]) for name, kind in _DOCUMENT.items()]
    )

    def batch_of(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns.get(f.name, [None] * n), f.type) for f in schema], schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizers(definition, model)
        bits, numbers = len(second.sizes).bit_length(), _numbers(max(len(first.sizes), len(second.sizes)))
        run, row, records = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for lo, hi, raw, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                data, offsets = _with_space(raw, offsets)
                texts = batch.column("text").slice(lo, hi - lo).to_pylist()
                (a, n_a), (b, n_b) = (t.encode(texts, data, offsets) for t in (first, second))
                right = _spelled_right(first, a, n_a, data, offsets) & _spelled_right(second, b, n_b, data, offsets)
                if not right.all():
                    a, b = a[np.repeat(right, n_a)], b[np.repeat(right, n_b)]
                    n_a, n_b = n_a * right, n_b * right
                    offsets = np.append(0, np.cumsum(np.diff(offsets) * right))
                a_end, b_end = np.zeros(offsets[-1] + 1, bool), np.zeros(offsets[-1] + 1, bool)
                a_ends, b_ends = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
                a_end[a_ends], b_end[b_ends] = True, True
                groups = np.append(0, np.cumsum(a_end & b_end))
                firsts = groups[offsets + 1]
                links = np.flatnonzero(a_end | b_end)
                left, right_ = a[(np.cumsum(a_end) - a_end)[links]], b[(np.cumsum(b_end) - b_end)[links]]
                of_row = np.searchsorted(offsets[1:], links)
                if sum(len(r[0]) for r in records) > RUN_RECORDS:
                    yield _run_batch(batch_of, run, records, bits)
                    run, row, records = run + 1, 0, []
                keys, counts = np.unique((of_row << 44) | (left << bits) | right_, return_counts=True)
                if len(keys):
                    records.append((keys & ((1 << 44) - 1), (keys >> 44) + row, counts))
                yield batch_of(
                    run=np.full(hi - lo, run), doc_id=batch.column("doc_id").slice(lo, hi - lo), row=np.arange(row, row + hi - lo),
                    n_a=n_a, n_b=n_b, n_groups=np.diff(firsts), n_links=np.bincount(of_row, minlength=hi - lo),
                    groups=_written_groups(numbers, a, b, groups[a_ends], groups[b_ends], firsts),
                )
                row += hi - lo
        if records:
            yield _run_batch(batch_of, run, records, bits)

    return align


def _run_batch(batch_of, run: int, records: list, bits: int) -> pa.RecordBatch:
    rows = list(_packed_runs(run, records, bits))
    return batch_of(**{name: [r[name] for r in rows] for name in rows[0]})


def merged(runs: list[tuple[np.ndarray, np.ndarray]], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of pairs and counts by a heap; yields all pairs of one first token after another."""
    heads = []
    for k, (pairs, _) in enumerate(runs):
        tokens = pairs >> np.uint64(bits)
        new = np.flatnonzero(np.append(len(tokens) > 0, tokens[1:] != tokens[:-1]))
        heads.append(zip(tokens[new].tolist(), repeat(k), new.tolist(), np.append(new[1:], len(tokens)).tolist()))
    for _, pieces in groupby(heapq.merge(*heads), key=itemgetter(0)):
        pairs, counts = (np.concatenate(x) for x in zip(*((runs[k][0][lo:hi], runs[k][1][lo:hi]) for _, k, lo, hi in pieces), strict=True))
        order = np.argsort(pairs, kind="stable")
        new = np.flatnonzero(np.append(True, np.diff(pairs[order]) != 0))
        yield pairs[order][new], np.add.reduceat(counts[order], new)


def _read(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(x.as_buffer()), kind) for x in column]


def _merge(bits: int):
    def merge(group: pa.Table) -> pa.Table:
        runs = zip(_read(group.column("pairs"), np.uint64), _read(group.column("holders"), np.int64), strict=True)
        pairs, holders, best = [], [], []
        for own, counts in merged(list(runs), bits):
            pairs.append(own)
            holders.append(counts)
            best.append(counts == counts.max())
        pack = zstandard.ZstdCompressor(level=1).compress
        packed = [[pack(np.concatenate(x).tobytes())] for x in (pairs, holders, best)]
        return pa.table([group.column("part")[:1], *(pa.array(p, pa.binary()) for p in packed)], names=["part", "pairs", "holders", "best"])

    return merge


def _contribute(totals: pa.Table, runs: pa.Table) -> pa.Table:
    """What each document of the runs gets from this part: links to a token's most frequent partner, and the sum of counts."""
    pairs, counts, best = (_read(totals.column(c), t)[0] for c, t in (("pairs", np.uint64), ("holders", np.int64), ("best", np.bool_)))
    out = {"run": [np.zeros(0, np.int64)], "row": [np.zeros(0, np.int64)], "n_best": [np.zeros(0, np.int64)], "count_sum": [np.zeros(0, np.int64)]}
    for run, own, holders, rows, links in zip(runs.column("run").to_pylist(), *(_read(runs.column(c), t) for c, t in _RUN.items()), strict=True):
        at = np.repeat(np.searchsorted(pairs, own), holders)
        order = np.argsort(rows, kind="stable")
        new = np.flatnonzero(np.append(True, np.diff(rows[order]) != 0))
        out["run"].append(np.full(len(new), run))
        out["row"].append(rows[order][new].astype(np.int64))
        out["n_best"].append(np.add.reduceat((links * best[at])[order].astype(np.int64), new))
        out["count_sum"].append(np.add.reduceat((links * counts[at])[order], new))
    return pa.table({name: np.concatenate(x) for name, x in out.items()})


def align_tokens(docs: DataFrame, byte_level_file: str, piece_model_file: str, workspace: Workspace, groups: Column | None = None) -> DataFrame:
    """Align the tokens of each text under a byte-level (A) and a SentencePiece tokenizer (B), and count which meet.

    Both encode the text with a space before it, strings of special tokens as plain text. Byte offsets
    where tokens of both end cut the text into groups; an A and a B token whose bytes overlap are
    linked. The count of a pair of ids is the number of rows in which it is linked.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose count is the highest of their A
    id), count_sum (counts summed over links) and groups, as ``a1,a2|b1;a3|b2,b3``. ``groups`` may be an
    expression over that column to keep instead, such as a digest: the written groups are longer
    than the texts.

    Each task writes compressed runs of (pair, row, links) records, dealt to parts by the A id and
    sorted. Pairs and counts are merged by a heap, at most 64 runs at a time, until each part has one
    run; all pairs of an A id follow each other there, which gives its highest count. The parts'
    counts are then streamed past the records, in blocks of bounded size. A frequent id is counted
    within each run first, so no task gathers its documents.

    Null and empty texts, and texts that either tokenizer does not spell byte for byte, have no
    tokens: zeros and empty groups. Rows that repeat an id count as rows of their own; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(byte_level_file, encoding="utf-8") as f, open(piece_model_file, "rb") as g:
        definition, model = f.read(), g.read()
    bits = len(PieceTokens(model).sizes).bit_length()
    schema = ", ".join(["run long", "part int", *(f"{name} binary" for name in _RUN), *(f"{name} {kind}" for name, kind in _DOCUMENT.items())])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    aligned = texts.mapInArrow(_align(definition, model), schema)
    if groups is not None:
        aligned = aligned.withColumn("groups", F.when(F.col("part").isNull(), groups))
    aligned = workspace.keep("aligned", aligned)
    runs = aligned.filter("part IS NOT NULL").select("part", "run", *_RUN)

    merged_schema = "part int, pairs binary, holders binary, best binary"
    level = runs.select("part", "pairs", "holders")
    for i in count():
        n = level.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        heaps = max(1, -(-n // FAN_IN))
        heap = F.pmod(F.xxhash64("pairs"), F.lit(heaps))
        level = workspace.keep(f"merged_{i}", level.groupBy("part", heap).applyInArrow(_merge(bits), merged_schema))
        if heaps == 1:
            break

    size = sum(F.length(name) for name in _RUN)
    blocks = runs.groupBy("part").agg(F.ceil(F.sum(size) / BLOCK_BYTES).alias("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    totals = level.join(blocks, "part").select(*level.columns, every)
    dealt = runs.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("run"), F.col("blocks"))).drop("blocks")
    key = ["part", "block"]
    given = totals.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(_contribute, "run long, row long, n_best long, count_sum long")
    sums = given.groupBy("run", "row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (
        aligned.filter("part IS NULL").select("run", *_DOCUMENT).join(sums, ["run", "row"], "left")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups")
    )
