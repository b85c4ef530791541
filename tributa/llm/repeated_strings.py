"""Removing byte strings that earlier documents hold, with a common-prefix interval tree.

A suffix array puts equal strings side by side, and the lengths of the prefixes that
neighbours share form a tree of intervals: each is a string and all its occurrences. A
scan with a stack finds the intervals. One is a maximal repeat if its occurrences are
preceded by different bytes; the others are the same repeats begun later, and are left
out. A document loses each maximal repeat that a document with a smaller id also holds.

The suffixes of a corpus do not fit one task. Every string of the least length is
represented by the 16-byte run in it with the smallest hash. Runs that occur once rule
out the strings they stand for. The rest travel as pieces, each holding all strings
around one run, so equal strings meet in one task and each task sorts suffixes of its
own pieces. Of equal pieces in one slice of texts only the first document's is sent.

A run in very many surroundings (the edge of a common passage) would fill its task with
pieces. Beyond a bound they are compared in parts. A part settles the strings that it
holds itself in an earlier document; the first of each kind are compared with those of
the other parts, spread over all tasks by the whole string.

Defined cases: NULL texts count as empty; shorter texts keep all bytes; of equal texts
the smallest id keeps its text, and rows that repeat an id do not remove each other; a
NULL id is neither earlier nor later than others, so its text stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm.common import byte_codes, discard, running_hash, span_hash, staged, table, text_slices
from tributa.llm.repeats import Places, copies_by_text, keyed_texts, lowest_places, repeated_places

RUN = 16
#: Bytes of pieces whose suffixes are sorted together.
SORTED_BYTES = 1_000_000
_MULTIPLIER = 0xC2B2AE3D27D4EB4F
_PIECES = "run long, key long, doc_id long, start int, length int, piece binary"
#: ``string`` and ``doc_id`` are null where the span is known to repeat an earlier document's.
_SPANS = "key long, start long, end long, string long, doc_id long"


def _runs(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the byte strings of ``length`` at every place."""
    at = np.arange(max(0, len(data) - length + 1))
    return span_hash(running_hash(byte_codes()[data], _MULTIPLIER), at, at + length, _MULTIPLIER)


def _standing_runs(least: int):
    def find(batch: pa.RecordBatch) -> Iterator[Places]:
        keys = batch.column(0).to_numpy()
        for first, data, offsets in text_slices(batch.column(1)):
            hashes = _runs(data, RUN)
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                if b - a >= least:
                    places = np.unique(lowest_places(hashes[a : b - RUN + 1], least - RUN + 1))
                    yield hashes[a + places], np.full(len(places), keys[first + row]), places

    return find


def _pieces(least: int):
    """Cut texts into the pieces around their repeated runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, data, offsets in text_slices(batch.column(2)):
                hashes, parts = _runs(data, RUN), []
                for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    stood = lowest_places(hashes[a : b - RUN + 1], least - RUN + 1)
                    begins = np.flatnonzero(np.diff(stood, prepend=-1))
                    ends = np.append(begins[1:], len(stood)) - 1 + least
                    alive = np.isin(stood[begins], np.asarray(batch.column(3)[first + row].values))
                    begins, ends = begins[alive], ends[alive]
                    parts.append((hashes[a + stood[begins]], np.full(len(begins), first + row), begins, begins + a, ends + a))
                runs, rows, starts, begins, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
                if not len(runs):
                    continue
                whole = span_hash(running_hash(byte_codes()[data], _MULTIPLIER), begins, ends, _MULTIPLIER)
                order = np.lexsort((ids[rows], whole))
                later = np.zeros(len(order), dtype=bool)
                same = whole[order[1:]] == whole[order[:-1]]
                lead = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))
                later[1:] = same
                # Later documents lose the piece.
                lost = np.empty(len(order), dtype=bool)
                lost[order] = later & (ids[rows[order]] > ids[rows[order[lead]]])
                # What overlaps in a text is one span; it passes through any task, without bytes.
                joined = np.append(False, lost[1:] & lost[:-1] & (rows[1:] == rows[:-1]) & (begins[1:] <= ends[:-1]))
                kept, head, tail = np.flatnonzero(~lost), np.flatnonzero(lost & ~joined), np.flatnonzero(lost & ~np.append(joined[1:], False))
                text = data.tobytes()
                bytes_of = [text[x:y] for x, y in zip(begins[kept].tolist(), ends[kept].tolist(), strict=True)] + [None] * len(head)
                anywhere = whole[head] ^ (keys[rows[head]].astype(np.uint64) * np.uint64(_MULTIPLIER))
                sent, until = np.append(kept, head), np.append(ends[kept], ends[tail])
                columns = [np.append(runs[kept], anywhere).view(np.int64), keys[rows[sent]], ids[rows[sent]], starts[sent].astype(np.int32), (until - begins[sent]).astype(np.int32)]
                yield pa.record_batch([*map(pa.array, columns), pa.array(bytes_of, pa.binary())], ["run", "key", "doc_id", "start", "length", "piece"])

    return cut


def maximal_repeats(shared: list[int], before: list[int], ids: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Scan sorted suffixes with a stack: ``(length, first, last, smallest id)`` of each maximal repeat, longest first where nested.

    ``shared[i]`` is the prefix length that suffix ``i`` shares with the one before it
    (0 for the first), ``before`` the byte before each suffix, or a number of its own
    where that is unknown, and ``ids`` their documents.
    """
    stack: list[list[int]] = []  # length, first suffix, smallest id, byte before or -1 if they differ
    for i in range(1, len(shared) + 1):
        length = shared[i] if i < len(shared) else 0
        entry = [length, i - 1, ids[i - 1], before[i - 1]]
        while stack and stack[-1][0] > length:
            top = stack.pop()
            top[2], top[3] = min(top[2], entry[2]), top[3] if top[3] == entry[3] else -1
            if top[3] == -1:
                yield top[0], top[1], i - 1, top[2]
            entry[1:] = top[1:]
        if stack and stack[-1][0] == length:
            stack[-1][2], stack[-1][3] = min(stack[-1][2], entry[2]), stack[-1][3] if stack[-1][3] == entry[3] else -1
        elif length:
            stack.append([length, *entry[1:]])


def _strings(lengths: np.ndarray, texts: Sequence[bytes], least: int) -> tuple[np.ndarray, ...]:
    """The pieces' bytes, and for each string of the least length its piece, its place there and in the bytes, and its hash."""
    data = np.frombuffer(b"".join(texts) + bytes(2 * least), dtype=np.uint8)
    borders = np.cumsum(lengths) - lengths
    windows = lengths - least + 1
    piece = np.repeat(np.arange(len(lengths)), windows)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = borders[piece] + inside
    return data, piece, inside, at, span_hash(running_hash(byte_codes()[data], _MULTIPLIER), at, at + least, _MULTIPLIER)


def _repeats_among(pieces: list[tuple], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, starts, ends)`` of the strings that earlier documents' pieces also hold."""
    keys, ids, starts, lengths, texts = zip(*pieces, strict=True)
    lengths = np.array(lengths)
    data, piece, inside, at, heads = _strings(lengths, texts, least)
    before = np.where(inside > 0, data[at - 1].astype(np.int64), 1000 + piece)
    order = np.argsort(heads, kind="stable")
    group = np.flatnonzero(np.append(True, heads[order[1:]] != heads[order[:-1]]))
    sizes = np.diff(np.append(group, len(order)))
    ids = np.array(ids)
    # Strings that are all preceded by the same byte are no maximal repeats, nor is any longer one among them.
    differ = np.minimum.reduceat(before[order], group) != np.maximum.reduceat(before[order], group)
    first_ids, last_ids = np.minimum.reduceat(ids[piece[order]], group), np.maximum.reduceat(ids[piece[order]], group)
    chosen = np.repeat(differ & (first_ids < last_ids), sizes)
    order = order[chosen]
    if not len(order):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    widest = int(lengths.max())
    room = (lengths[piece] - inside)[order]
    padded = np.concatenate([data, np.zeros(widest, np.uint8)])
    suffixes = padded[at[order][:, None] + np.arange(widest)]
    suffixes[np.arange(widest)[None, :] >= room[:, None]] = 0
    ranked = np.argsort(np.ascontiguousarray(suffixes).view(f"S{widest}").ravel(), kind="stable")
    suffixes, order, room = suffixes[ranked], order[ranked], room[ranked]
    unlike = suffixes[1:] != suffixes[:-1]
    shared = np.where(unlike.any(axis=1), unlike.argmax(axis=1), widest)
    shared = np.minimum(shared, np.minimum(room[1:], room[:-1]))
    shared = np.append(0, np.where(shared >= least, shared, 0))
    owners = ids[piece[order]]
    removed = np.zeros(len(order), dtype=np.int64)
    for length, first, last, smallest in maximal_repeats(shared.tolist(), before[order].tolist(), owners.tolist()):
        if last - first == 1:
            for i in (first, last):
                if owners[i] > smallest and removed[i] < length:
                    removed[i] = length
        else:
            part = slice(first, last + 1)
            removed[part] = np.where(owners[part] > smallest, np.maximum(removed[part], length), removed[part])
    # What overlaps in a piece is one span.
    hit = np.flatnonzero(removed)
    hit = hit[np.argsort(order[hit])]
    string = order[hit]
    if not len(string):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    until = np.maximum.accumulate(at[string] + removed[hit])
    begins = np.append(True, (piece[string[1:]] != piece[string[:-1]]) | (at[string[1:]] > until[:-1]))
    head, tail = string[begins], until[np.append(begins[1:], True)]
    start = np.array(starts)[piece[head]] + inside[head]
    return np.array(keys)[piece[head]], start, start + tail - at[head]


def _repeats_in_part(pieces: list[tuple], least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For some of a run's pieces: the spans that earlier documents among them hold, and the strings still to compare."""
    keys, ids, starts, lengths, texts = zip(*pieces, strict=True)
    _, piece, inside, _, heads = _strings(np.array(lengths), texts, least)
    keys, owners, places = np.array(keys)[piece], np.array(ids)[piece], np.array(starts)[piece] + inside
    order = np.argsort(heads, kind="stable")
    group = np.flatnonzero(np.append(True, heads[order[1:]] != heads[order[:-1]]))
    smallest = np.empty_like(owners)
    smallest[order] = np.repeat(np.minimum.reduceat(owners[order], group), np.diff(np.append(group, len(order))))
    gone, follows = owners > smallest, inside > 0
    begins = np.flatnonzero(gone & ~(np.append(False, gone[:-1]) & follows))
    ends = np.flatnonzero(gone & ~np.append(gone[1:] & follows[1:], False))
    yield keys[begins], places[begins], places[ends] + least
    yield keys[~gone], places[~gone], places[~gone] + least, heads[~gone].view(np.int64), owners[~gone]


def _search(least: int, most: int):
    """Compare pieces that arrive by run; no more than about ``2 * most`` bytes of them are held at once."""

    def spans(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, *unsettled: np.ndarray) -> pa.RecordBatch:
        known = [pa.array(x.astype(np.int64)) for x in (keys, starts, ends)]
        rest = map(pa.array, unsettled) if unsettled else [pa.nulls(len(keys), pa.int64())] * 2
        return pa.record_batch([*known, *rest], ["key", "start", "end", "string", "doc_id"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pieces of earlier runs, pieces of the current one, and whether parts of it went before.
        held, own, parted = [], [], False
        size = own_size = 0
        run = None
        for batch in batches:
            known = batch.filter(batch.column(5).is_null())
            if known.num_rows:
                key, start, length = (known.column(i).to_numpy() for i in (1, 3, 4))
                yield spans(key, start, start + length)
            rest = batch.filter(batch.column(5).is_valid())
            for of, *piece in zip(*(c.to_pylist() for c in rest.columns), strict=True):
                if of != run:
                    if parted and own:
                        yield from (spans(*x) for x in _repeats_in_part(own, least))
                    elif not parted:
                        held.extend(own)
                        size += own_size
                    if size >= most:
                        yield spans(*_repeats_among(held, least))
                        held, size = [], 0
                    run, own, own_size, parted = of, [], 0, False
                own.append(tuple(piece))
                own_size += piece[3]
                if own_size >= most:
                    yield from (spans(*x) for x in _repeats_in_part(own, least))
                    own, own_size, parted = [], 0, True
        if parted and own:
            yield from (spans(*x) for x in _repeats_in_part(own, least))
        elif not parted:
            held.extend(own)
        if held:
            yield spans(*_repeats_among(held, least))

    return search


def remove_repeats(documents: DataFrame, least: int = 50, keep: Sequence[str] = (), sorted_bytes: int = SORTED_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` and the columns ``keep`` for each row.

    ``kept`` is the text's bytes without the removed ones; a cut may fall inside a character.
    """
    rows = keyed_texts(documents, keep)
    copies = copies_by_text(rows, "strings_texts")
    found = repeated_places(rows.filter("doc_id is not null").select("key", "text"), _standing_runs(least))
    runs = found.groupBy(F.col("doc_id").alias("key")).agg(F.collect_set("place").alias("places"))
    runs = staged(runs.join(copies, "key").select("key", "places", "first_id"), "strings_runs")
    first = rows.join(runs, "key").filter("doc_id = first_id").select("key", "doc_id", "text", "places")
    pieces = first.mapInArrow(_pieces(least), _PIECES)
    compared = staged(pieces.repartition("run").sortWithinPartitions("run").mapInArrow(_search(least, sorted_bytes), _SPANS), "strings_found")
    unsettled = compared.filter("string is not null")
    earliest = unsettled.groupBy("string").agg(F.min("doc_id").alias("earliest"))
    later = unsettled.join(earliest, "string").filter("doc_id > earliest")
    spans = compared.filter("string is null").select("key", "start", "end").unionByName(later.select("key", "start", "end"))
    by_text = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    by_text = staged(copies.join(by_text, "key", "left"), "strings_spans")
    discard(runs, copies, compared)
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    marked = rows.join(by_text, "key").select(
        "doc_id", "text", copy.alias("copy"), F.when(F.col("doc_id").isNotNull(), F.col("spans.start")).alias("start"), F.col("spans.end").alias("end"), *keep
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, is_copy, starts, ends in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True):
                data = (text.as_py() or "").encode()
                if is_copy and len(data) >= least:
                    rows.append((len(data), len(data), 1, b""))
                elif starts.is_valid:
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(change, np.asarray(starts.values), 1)
                    np.add.at(change, np.asarray(ends.values), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                    rows.append((len(data), len(data) - len(kept), int((gone & ~np.append(False, gone[:-1])).sum()), kept))
                else:
                    rows.append((len(data), 0, 0, data))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
            yield pa.record_batch([batch.column(0), *columns, *batch.columns[5:]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *keep])

    kinds = dict(documents.dtypes)
    carried = "".join(f", `{name}` {kinds[name]}" for name in keep)
    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary" + carried)


def unique_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    left = remove_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
