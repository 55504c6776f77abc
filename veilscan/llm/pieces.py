"""SentencePiece encoding and decoding by the n best paths over the piece lattice."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from veilscan.llm.storage import ship_package
from veilscan.llm.words import finished_hash, gather, running_hash, span_hashes, text_slices

SLICE_BYTES = 1 << 17
SPACE, NEWLINE = 0x20, 0x0A
_TABLE_BITS = 22
_MEMO_BITS, _MEMO_PIECES = 20, 8
_KEPT_SEARCHES = 10_000
_DECODED_ROWS, _DECODED_PIECES = 500, 1 << 15


class ChunkMemo:
    """Segmentations of chunks seen lately, of up to eight pieces; a new chunk takes its slot from an old one."""

    def __init__(self):
        size = 1 << _MEMO_BITS
        self.keys, self.counts = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.pieces = np.zeros((size, _MEMO_PIECES), np.int32)
        self.scores = np.zeros((size, 2))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _MEMO_BITS)

    def put(self, hashes, pieces, counts, scores) -> None:
        short = counts <= _MEMO_PIECES
        at, last = np.unique(self.slots(hashes[short])[::-1], return_index=True)
        chosen = np.flatnonzero(short)[::-1][last]
        self.keys[at], self.counts[at], self.scores[at] = hashes[chosen], counts[chosen], scores[chosen]
        filled = np.arange(_MEMO_PIECES) < counts[chosen][:, None]
        rows = np.zeros(filled.shape, np.int32)
        rows[filled] = pieces[gather((np.cumsum(counts) - counts)[chosen], counts[chosen])]
        self.pieces[at] = rows


class PieceBytes:
    """Pieces as bytes, which is all that decoding needs."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.array([len(p) for p in pieces])
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.ends = np.cumsum(self.lengths)

    def decode(self, pieces: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each row; without the space that encoding puts before it."""
        ends = np.concatenate([[0], np.cumsum(self.lengths[pieces])])
        data = np.empty(ends[-1], np.uint8)
        # The positions of all bytes of a text take many times its memory, so only some are made at once.
        for lo in range(0, len(pieces), _DECODED_PIECES):
            some = pieces[lo : lo + _DECODED_PIECES]
            sizes = self.lengths[some]
            data[ends[lo] : ends[lo + len(some)]] = self.bytes[gather(self.ends[some] - sizes, sizes)]
        texts, start = [], 0
        for end in ends[np.cumsum(counts)].tolist():
            texts.append(data[start + 1 : end].tobytes().decode(errors="replace"))
            start = end
        return texts


class PieceLattice(PieceBytes):
    """Pieces as bytes with their scores; finds every segmentation of many chunks of text at once."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray, byte_ids: np.ndarray):
        super().__init__(pieces)
        self.pieces, self.byte_ids, self.memo = pieces, byte_ids, ChunkMemo()
        self.searches: dict[tuple[bytes, int], list[tuple[float, list[int]]]] = {}
        usable = [i for i, p in enumerate(pieces) if p and i not in set(byte_ids.tolist())]
        self.scores = scores.copy()
        # A byte stands for part of a character that is no piece, and costs more than any piece.
        self.scores[byte_ids] = min(scores[usable]) - 10
        hashes = span_hashes(self.bytes, self.ends - self.lengths, self.ends)[usable]
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(usable)[order]
        begins = {pieces[i][:n] for i in usable for n in range(1, len(pieces[i]) + 1)}
        sizes = np.array([len(b) for b in begins])
        ends = np.cumsum(sizes)
        self.begins = np.zeros(1 << _TABLE_BITS, dtype=bool)
        joined = np.frombuffer(b"".join(begins), dtype=np.uint8)
        self.begins[span_hashes(joined, ends - sizes, ends) >> np.uint64(64 - _TABLE_BITS)] = True
        # Where no piece reaches over a border, texts can be cut there.
        self.cuts_at_space = all(b" " not in pieces[i].lstrip(b" ") for i in usable)
        self.cuts_at_newline = all(b"\n" not in pieces[i] for i in usable)

    @classmethod
    def load(cls, model_file: str) -> PieceLattice:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        byte_ids = np.array([model.piece_to_id(f"<0x{i:02X}>") for i in range(256)])
        if len(set(byte_ids.tolist())) < 256:
            raise ValueError("the model must have a piece for every byte")
        pieces = [
            b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(n)
        ]
        for value, i in enumerate(byte_ids.tolist()):
            pieces[i] = bytes([value])
        return cls(pieces, np.array([model.get_score(i) for i in range(n)]), byte_ids)

    def edges(self, data: np.ndarray, chunk_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every piece that fits somewhere; ``chunk_ends`` limits each byte's pieces."""
        running = running_hash(data)
        open_ = np.arange(len(data))
        found = []
        length = 0
        while len(open_):
            length += 1
            open_ = open_[open_ + length <= chunk_ends[open_]]
            hashes = finished_hash(running, open_, open_ + length)
            likely = self.begins[hashes >> np.uint64(64 - _TABLE_BITS)]
            open_, hashes = open_[likely], hashes[likely]
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            whole = self.keys[at] == hashes
            found.append((open_[whole], open_[whole] + length, self.ids[at[whole]]))
        starts, ends, ids = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
        first = np.flatnonzero((data & 0xC0) != 0x80)
        after = np.append(first[1:], len(data))
        covered = np.zeros(len(data) + 1, dtype=bool)
        character_end = np.zeros(len(data) + 1, dtype=np.int64)
        character_end[first] = after
        own = starts[ends == character_end[starts]]
        covered[own] = True
        alone = ~covered[first]
        bare = gather(first[alone], (after - first)[alone])
        return (
            np.concatenate([starts, bare]), np.concatenate([ends, bare + 1]),
            np.concatenate([ids, self.byte_ids[data[bare]]]),
        )

    def best(self, data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each chunk its best pieces (flat, with counts), their score, and the next best path's score.

        Viterbi runs forward over all chunks in step. Its scores are then exact heuristics for the
        search from the end: the first path found never leaves the best one, and the best entry
        left aside on the way is the next path's score (minus infinity if there is none).
        """
        n = len(firsts) - 1
        sizes = np.diff(firsts)
        chunk = np.repeat(np.arange(n), sizes)
        starts, ends, ids = self.edges(data, firsts[1:][chunk])
        # Each chunk has one node more than bytes.
        number = chunk[starts]
        begin, end = starts + number, ends + number
        order = np.lexsort((end, ends - firsts[number]))
        begin, end, ids, depth = begin[order], end[order], ids[order], (ends - firsts[number])[order]
        scores = self.scores[ids]
        score = np.full(len(data) + n, -np.inf)
        score[firsts[:-1] + np.arange(n)] = 0
        second, back = score.copy(), np.zeros(len(score), np.int64)
        second[:] = -np.inf
        borders = np.flatnonzero(np.concatenate([[True], depth[1:] != depth[:-1], [True]])) if len(depth) else []
        for lo, hi in zip(borders[:-1], borders[1:], strict=True):
            here, reached = end[lo:hi], score[begin[lo:hi]] + scores[lo:hi]
            groups = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
            top = np.maximum.reduceat(reached, groups)
            widths = np.diff(np.append(groups, hi - lo))
            winner = np.flatnonzero(reached == np.repeat(top, widths))
            nodes, at = np.unique(here[winner], return_index=True)
            score[nodes], back[nodes] = reached[winner[at]], lo + winner[at]
            reached[winner[at]] = -np.inf
            second[nodes] = np.maximum.reduceat(reached, groups)
        node = firsts[1:] + np.arange(n)
        total, suffix, runner_up = score[node], np.zeros(n), np.full(n, -np.inf)
        active = np.flatnonzero(sizes > 0)
        who, taken = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(active):
            at = node[active]
            runner_up[active] = np.maximum(runner_up[active], second[at] + suffix[active])
            edge = back[at]
            who.append(active)
            taken.append(ids[edge])
            suffix[active] += scores[edge]
            node[active] = begin[edge]
            active = active[begin[edge] > firsts[active] + active]
        who, taken = np.concatenate(who[::-1]), np.concatenate(taken[::-1])
        order = np.argsort(who, kind="stable")
        return taken[order], np.bincount(who, minlength=n), total, runner_up

    def n_best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of one text, with the space that encoding puts before it."""
        return self.search(b" " + text.encode() if text else b"", n)

    def search(self, chunk: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of these bytes: A* from their end, guided by the forward scores."""
        data = np.frombuffer(chunk, dtype=np.uint8)
        into: list[list[tuple[int, int]]] = [[] for _ in range(len(data) + 1)]
        for start, end, piece in zip(*(x.tolist() for x in self.edges(data, np.full(len(data), len(data)))), strict=True):
            into[end].append((start, piece))
        forward = [0.0]
        for node in into[1:]:
            forward.append(max((forward[s] + float(self.scores[p]) for s, p in node), default=-np.inf))
        serial, visits = count(), [0] * len(into)
        found, queue = [], [(-forward[-1], len(data), next(serial), 0.0, None)]
        while queue and len(found) < n:
            cost, node, _, suffix, path = heapq.heappop(queue)
            # The n best paths go through the n best ways from a node to the end.
            visits[node] += 1
            if visits[node] > n:
                continue
            if not node:
                pieces = []
                while path:
                    piece, path = path
                    pieces.append(piece)
                found.append((-cost, pieces))
            for start, piece in into[node]:
                if forward[start] > -np.inf:
                    behind = suffix + float(self.scores[piece])
                    heapq.heappush(queue, (-(forward[start] + behind), start, next(serial), behind, (piece, path)))
        return found

    def _alternatives(self, chunk: bytes, best: list[int], n: int) -> list[tuple[float, list[int]]]:
        """The best segmentation of a chunk and the ``n`` - 1 next ones, each with what it loses."""
        if (chunk, n) not in self.searches:
            if len(self.searches) >= _KEPT_SEARCHES:
                self.searches.clear()
            self.searches[chunk, n] = self.search(chunk, n)
        found = self.searches[chunk, n]
        return [(0.0, best), *((found[0][0] - score, pieces) for score, pieces in found if pieces != best)][:n]

    def encode(self, raw: np.ndarray, offsets: np.ndarray):
        """Pieces of each row (flat, with counts), their score, and the next best segmentation's score."""
        return self.encode_n(raw, offsets, 1)[:4]

    def encode_n(self, raw: np.ndarray, offsets: np.ndarray, n: int):
        """What ``encode`` returns, and for each row the second to ``n``-th best segmentation with their scores."""
        some = np.diff(offsets) > 0
        raw = np.insert(raw, offsets[:-1][some], SPACE)
        offsets = offsets + np.concatenate([[0], np.cumsum(some)])
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[offsets] = True
        if self.cuts_at_space:
            space = raw == SPACE
            edge[1:-1] |= space[1:] & ~space[:-1]
        if self.cuts_at_newline:
            line = np.flatnonzero(raw == NEWLINE)
            edge[line] = edge[line + 1] = True
        borders = np.flatnonzero(edge)
        starts, ends = borders[:-1], borders[1:]
        hashes = span_hashes(raw, starts, ends)
        slots = self.memo.slots(hashes)
        known = self.memo.keys[slots] == hashes
        new = np.flatnonzero(~known)
        names, seen, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        first = new[seen]
        sizes = (ends - starts)[first]
        pieces, counts, total, runner_up = self.best(
            raw[gather(starts[first], sizes)], np.concatenate([[0], np.cumsum(sizes)])
        )
        pairs = np.column_stack([total, runner_up])

        each, scores = self.memo.counts[slots], self.memo.scores[slots]
        each[new], scores[new] = counts[which], pairs[which]
        until = np.concatenate([[0], np.cumsum(each)])
        flat = np.zeros(until[-1], np.int32)
        old = np.flatnonzero(known)
        flat[gather(until[old], each[old])] = self.memo.pieces[slots[old]][np.arange(_MEMO_PIECES) < each[old][:, None]]
        flat[gather(until[new], each[new])] = pieces[gather((np.cumsum(counts) - counts)[which], counts[which])]
        self.memo.put(names, pieces, counts, pairs)

        rows = np.searchsorted(starts, offsets)
        sums = np.concatenate([[0], np.cumsum(scores[:, 0])])
        row_score = sums[rows[1:]] - sums[rows[:-1]]
        # The next best segmentation of a text differs in the one chunk where that costs least.
        loss = np.full(len(some), -np.inf)
        losses = scores[:, 0] - scores[:, 1]
        np.maximum.at(loss, np.repeat(np.arange(len(some)), np.diff(rows)), -losses)
        others = []
        for lo, hi, score in zip(rows[:-1].tolist(), rows[1:].tolist(), row_score.tolist(), strict=True):
            # The n best segmentations differ only in the n - 1 chunks where a change costs least.
            cheapest = np.arange(lo, hi)
            if hi - lo > n - 1:
                cheapest = lo + np.argpartition(losses[lo:hi], n - 1)[: n - 1]
            merged = [(0.0, ())]
            for c in cheapest[np.isfinite(losses[cheapest])].tolist() if n > 1 else ():
                own = self._alternatives(raw[starts[c] : ends[c]].tobytes(), flat[until[c] : until[c + 1]].tolist(), n)
                merged = heapq.nsmallest(
                    n, ((a + b, (*changes, (c, k, new)) if k else changes) for a, changes in merged for k, (b, new) in enumerate(own)),
                    key=lambda x: (x[0], len(x[1])),
                )
            ways = []
            for lost, changes in merged[1:]:
                parts, at = [], until[lo]
                for c, _, new in sorted(changes):
                    parts += [flat[at : until[c]], np.array(new, np.int32)]
                    at = until[c + 1]
                ways.append((np.concatenate([*parts, flat[at : until[hi]]]), score - lost))
            others.append(ways)
        return flat, until[rows[1:]] - until[rows[:-1]], row_score, row_score + loss, others


_lattices: dict[int, PieceLattice] = {}


def _lattice(shared: Broadcast) -> PieceLattice:
    """This worker's lattice, kept with its memo for the tasks to come."""
    pieces, scores, byte_ids = shared.value
    key = hash((tuple(pieces), scores.tobytes()))
    if key not in _lattices:
        _lattices.clear()
        _lattices[key] = PieceLattice(pieces, scores, byte_ids)
    return _lattices[key]


_OTHERS = "others array<struct<pieces: array<int>, score: double>>"


def _others_column(others: list[list[tuple[np.ndarray, float]]]) -> pa.Array:
    ways = [way for row in others for way in row]
    bounds = np.cumsum([0, *(len(pieces) for pieces, _ in ways)]).astype(np.int32)
    flat = pa.array(np.concatenate([np.zeros(0, np.int32), *(pieces for pieces, _ in ways)]))
    each = [pa.ListArray.from_arrays(bounds, flat), pa.array([score for _, score in ways], pa.float64())]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, others)]).astype(np.int32), pa.StructArray.from_arrays(each, names=["pieces", "score"])
    )


def encode_pieces(docs: DataFrame, model_file: str, n: int = 2) -> DataFrame:
    """Encode every whole text in its ``n`` best segmentations.

    Returns doc_id, pieces and score of the best one, next_score, that of the second-best, and
    others: pieces and score of the second to ``n``-th best, or of as many as there are.

    Pieces come from a SentencePiece model with byte fallback, read on the driver; the segmentation
    is the one with the highest sum of piece scores. Each distinct chunk between spaces in a few
    megabytes of text is segmented once. Texts are never shuffled.

    Null and empty texts have no pieces, score 0 and a null next_score, as has a text with one
    segmentation only. Repeated rows each get a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    lattice = PieceLattice.load(model_file)
    shared = docs.sparkSession.sparkContext.broadcast((lattice.pieces, lattice.scores, lattice.byte_ids))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _lattice(shared)
        for batch in batches:
            ids = batch.column("doc_id")
            for lo, hi, raw, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                flat, counts, score, following, others = own.encode_n(raw, offsets, n)
                bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(bounds, pa.array(flat.astype(np.int32)))
                yield pa.record_batch(
                    [ids.slice(lo, hi - lo), pieces, pa.array(score), pa.array(following, mask=np.isinf(following)), _others_column(others)],
                    names=["doc_id", "pieces", "score", "next_score", "others"],
                )

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, f"doc_id long, pieces array<int>, score double, next_score double, {_OTHERS}")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts that ``encode_pieces`` encoded: their columns, n_pieces and text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(PieceLattice.load(model_file).pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceBytes(shared.value)
        for batch in (whole.slice(lo, _DECODED_ROWS) for whole in batches for lo in range(0, whole.num_rows, _DECODED_ROWS)):
            pieces = batch.column("pieces")
            counts = pieces.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            texts = own.decode(pieces.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.record_batch(
                [*batch.columns, pa.array(counts), pa.array(texts, pa.string())], names=[*batch.schema.names, "n_pieces", "text"]
            )

    schema = StructType([*encoded.schema, StructField("n_pieces", LongType()), StructField("text", StringType())])
    return encoded.mapInArrow(decode, schema)
