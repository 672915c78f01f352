"""Windows of tokens that also occur in an earlier document.

The two substring operators share this search.  Listing every window would
multiply the text, so only a sample chosen by content is: the *anchor* of a
window is the short gram with the smallest hash inside it.  Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so one row stands
for a run of windows.

1. Grams that anchor windows of a single document cannot repeat and drop out.
2. For the others, runs with the same context (all tokens their windows touch)
   are equal throughout: the windows of all but the earliest document repeat.
3. Where one gram has several contexts, their earliest documents may still share
   some of the windows.  Only these contexts are compared window by window, in
   groups by gram that fit in memory; a gram with too many contexts is grouped by
   whole windows instead.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.batches import MIX, map_batches, mixed, pieces, stored

PLACE_BITS = 36                       # place = mark of the text, then position of the window
PLACE_MASK = (1 << PLACE_BITS) - 1
GRAM_BITS = 48                        # a chance collision of grams only adds candidates
_LOW = np.uint64((1 << 28) - 1)

MAX_CONTEXTS = 50_000                 # of a gram, compared in one task: some 10 MB

#: Tokens of a piece: start, end and hash of each, and the first token of each row.
Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = left * MIX
    total += right
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total


def span_hashes(tokens: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all spans of each size: two overlapping spans of a power of two."""
    found, level, width = {}, tokens, 1
    for size in sorted(sizes):
        while width * 2 <= size:
            level = _join(level[:-width], level[width:]) if len(level) > width else level[:0]
            width *= 2
        n = max(len(tokens) - size + 1, 0)
        found[size] = _join(level[:n], level[size - width:size - width + n])
    return [found[size] for size in sizes]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n, step = len(values) - width + 1, 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step:width - step + n])


def anchored_runs(tokens: np.ndarray, offsets: np.ndarray, window: int, gram: int):
    """Runs of windows with one anchor: first window, number of windows, gram,
    context and row of each."""
    n = len(tokens) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    grams, wholes = span_hashes(tokens, (gram, window))
    places = np.arange(len(grams), dtype=np.uint64)
    ranked = _least((grams & ~_LOW) | (places & _LOW), window - gram + 1)
    anchors = places[:n] + ((ranked - places[:n]) & _LOW)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = rows[:n] == rows[window - 1:]
    opens = np.ones(n, bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:n] != rows[:n - 1]) | ~inside[:-1]
    starts = np.flatnonzero(opens & inside)
    ends = np.append(np.flatnonzero(opens | ~inside), n)
    ends = ends[np.searchsorted(ends, starts, "right")]
    return (starts, ends - starts, grams[anchors[starts].astype(np.int64)] >> np.uint64(64 - GRAM_BITS),
            _join(wholes[starts], wholes[ends - 1]) + (ends - starts).astype(np.uint64), rows[starts])


def text_marks(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A few bits that tell apart different texts under one doc_id."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(tokens * (np.arange(len(tokens), dtype=np.uint64) * np.uint64(2)
                                                      + np.uint64(1)), dtype=np.uint64)])
    plain = np.concatenate([[np.uint64(0)], np.cumsum(tokens, dtype=np.uint64)])
    held = total[offsets[1:]] - total[offsets[:-1]]
    held -= (plain[offsets[1:]] - plain[offsets[:-1]]) * offsets[:-1].astype(np.uint64) * np.uint64(2)
    return (mixed(held) >> np.uint64(64 - 62 + PLACE_BITS)).astype(np.int64) << PLACE_BITS


def _gram_rows(tokenise: Tokens, window: int, gram: int):
    def grams(batch):
        for _, _, data, offsets in pieces(batch.column("text")):
            _, _, tokens, bounds = tokenise(data, offsets)
            _, _, found, _, rows = anchored_runs(tokens, bounds, window, gram)
            once = np.unique(mixed(found + rows.astype(np.uint64) * MIX), return_index=True)[1]
            yield [found[once].view(np.int64)]
    return grams


def _run_rows(tokenise: Tokens, window: int, gram: int):
    def run_rows(batch):
        for first, end, data, offsets in pieces(batch.column("text")):
            _, _, tokens, bounds = tokenise(data, offsets)
            starts, lengths, found, contexts, rows = anchored_runs(tokens, bounds, window, gram)
            ids = batch.column("id")[first:end].to_numpy()
            yield [found.view(np.int64), contexts.view(np.int64), ids[rows],
                   text_marks(tokens, bounds)[rows] | (starts - bounds[rows]), lengths.astype(np.int32)]
    return run_rows


def _context_rows(tokenise: Tokens, window: int):
    """The text that the windows of each wanted run touch."""
    def context_rows(batch):
        for first, end, data, offsets in pieces(batch.column("text")):
            begins, ends, tokens, bounds = tokenise(data, offsets)
            runs = batch.column("runs")[first:end]
            inner, rows = runs.flatten(), np.repeat(np.arange(end - first), runs.value_lengths().to_numpy())
            places, lengths = inner.field("place").to_numpy(), inner.field("n").to_numpy()
            own = np.flatnonzero((places & ~PLACE_MASK) == text_marks(tokens, bounds)[rows])
            at = bounds[rows[own]] + (places[own] & PLACE_MASK)
            held = memoryview(data)
            yield [inner.field("gram").take(pa.array(own)), batch.column("id")[first:end].take(pa.array(rows[own])),
                   places[own],
                   pa.array([held[a:b] for a, b in zip(begins[at].tolist(), ends[at + lengths[own] + window - 2].tolist())],
                            pa.binary())]
    return context_rows


def _windows_of(contexts: pa.Table, tokenise: Tokens, window: int):
    """Hash of each window in the contexts, and which context it is from."""
    held = contexts.column("context").combine_chunks().cast(pa.string(), safe=False) if len(contexts) else None
    for first, end, data, offsets in pieces(held) if held is not None else ():
        _, _, tokens, bounds = tokenise(data, offsets)
        found = span_hashes(tokens, (window,))[0]
        rows = np.repeat(np.arange(end - first), np.diff(bounds))
        inside = np.flatnonzero(rows[:len(found)] == rows[window - 1:]) if len(found) else np.zeros(0, np.int64)
        yield found[inside], first + rows[inside], inside - bounds[rows[inside]]


def _compare(tokenise: Tokens, window: int):
    """Compare the contexts of each gram: rows come sorted by gram, and a gram's
    last rows wait for the next batch."""
    def judged(table: pa.Table):
        found = list(_windows_of(table, tokenise, window))
        if not found:
            return
        wholes, rows, shifts = (np.concatenate(part) for part in zip(*found))
        ids, places, grams = (table.column(name).to_numpy() for name in ("id", "place", "gram"))
        keys = _join(wholes, grams[rows].view(np.uint64))
        order = np.lexsort((ids[rows], keys))
        keys, rows, shifts = keys[order], rows[order], shifts[order]
        opens = np.ones(len(keys), bool)
        opens[1:] = keys[1:] != keys[:-1]
        earliest = ids[rows[np.flatnonzero(opens)]][np.cumsum(opens) - 1]
        later = ids[rows] > earliest
        # neighbouring windows make one run
        rows, shifts = rows[later], shifts[later]
        order = np.lexsort((shifts, rows))
        rows, shifts = rows[order], shifts[order]
        opens = np.ones(len(rows), bool)
        opens[1:] = (rows[1:] != rows[:-1]) | (shifts[1:] != shifts[:-1] + 1)
        begin = np.flatnonzero(opens)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[rows[begin]]), pa.array(places[rows[begin]] + shifts[begin]),
             pa.array(np.diff(np.append(begin, len(rows))).astype(np.int32))], ["id", "place", "n"])

    def compare(batches):
        waiting = []
        for batch in batches:
            if not len(batch):
                continue
            grams = batch.column("gram").to_numpy()
            last = int(np.searchsorted(grams, grams[-1]))
            if last or waiting and waiting[-1].column("gram")[-1].as_py() != grams[-1]:
                yield from judged(pa.Table.from_batches([*waiting, batch[:last]]))
                waiting = []
            waiting.append(batch[last:])
        if waiting:
            yield from judged(pa.Table.from_batches(waiting))
    return compare


def _open_windows(tokenise: Tokens, window: int):
    def open_windows(batch):
        table = pa.Table.from_batches([batch])
        ids, places, grams = (table.column(name).to_numpy() for name in ("id", "place", "gram"))
        for wholes, rows, shifts in _windows_of(table, tokenise, window):
            yield [grams[rows], wholes.view(np.int64), ids[rows], places[rows] + shifts]
    return open_windows


def repeated_windows(texts: DataFrame, tokenise: Tokens, window: int, gram: int) -> DataFrame:
    """Runs of windows of ``texts`` (id, text) that also start in a text with a smaller id.

    Returns ``id``, ``place`` (the text's mark and the first window) and ``n``
    windows.  Every window is judged; rows with one id never repeat each other.
    """
    repeated = (map_batches(texts.select("text"), _gram_rows(tokenise, window, gram), "gram long")
                .groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1").select("gram"))
    runs = map_batches(texts, _run_rows(tokenise, window, gram),
                       "gram long, context long, id long, place long, n int")
    runs = stored(runs.join(stored(repeated, "grams"), "gram"), "runs")
    # stored, so that a very common passage can be split over tasks when it is joined
    contexts = stored(runs.groupBy("gram", "context").agg(F.min("id").alias("owner")), "contexts")
    varied = stored(contexts.groupBy("gram").agg(F.count("*").alias("contexts")).where("contexts > 1"), "varied")
    judged = stored(runs.join(contexts, ["gram", "context"]).join(varied, "gram", "left")
                    .where("id > owner OR contexts IS NOT NULL"), "runs")
    whole = judged.where("id > owner").select("id", "place", "n")
    unsure = judged.where("id = owner").groupBy("id").agg(F.collect_list(F.struct("place", "n", "gram")).alias("runs"))
    opened = stored(map_batches(texts.join(unsure, "id"), _context_rows(tokenise, window),
                                "gram long, id long, place long, context binary"), "contexts")
    few, many = varied.where(F.col("contexts") <= MAX_CONTEXTS), varied.where(F.col("contexts") > MAX_CONTEXTS)
    compared = (opened.join(few, "gram", "left_semi").repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(_compare(tokenise, window), "id long, place long, n int"))
    found = whole.unionByName(compared)
    if many.isEmpty():
        return found
    windows = stored(map_batches(opened.join(many, "gram", "left_semi"), _open_windows(tokenise, window),
                                 "gram long, whole long, id long, place long"), "windows")
    earliest = stored(windows.groupBy("gram", "whole").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                      .where("low < high"), "earliest")
    return found.unionByName(windows.join(earliest, ["gram", "whole"]).where("id > low")
                             .select("id", "place", F.lit(1).alias("n")))


def covered_tokens(hits: pa.Array, marks: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """For each token of a piece: does one of its row's repeated windows cover it?"""
    inner = hits.flatten()
    rows = np.repeat(np.arange(len(hits)), hits.value_lengths().fill_null(0).to_numpy())
    places, lengths = inner.field("place").to_numpy(), inner.field("n").to_numpy()
    own = (places & ~PLACE_MASK) == marks[rows]
    starts = bounds[rows[own]] + (places[own] & PLACE_MASK)
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[own] + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def with_hits(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """``texts`` with all their repeated windows as the array ``hits``."""
    return texts.join(hits.groupBy("id").agg(F.collect_list(F.struct("place", "n")).alias("hits")), "id", "left")
