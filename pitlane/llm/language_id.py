"""Language identification of documents that may mix languages.

Training counts, over all labelled documents, how often each hashed letter
triple and each script occurs in each language.  Prediction looks at the words
of a text one by one: the script of a word narrows the languages that come into
question, the triples score them, and the best path over all words (Viterbi),
which pays a penalty wherever it changes the language, labels spans.  The
language with the most letters in its spans is the document's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import MIX, map_batches, mixed, per_row, runs, text_key
from pitlane.sources.tables import read_table

BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
MAX_LANGUAGES = 256
PIECE_CHARS = 1_000_000  # texts whose words advance together; more of them mean fewer steps in all
ROWS_AT_ONCE = 200       # texts turned into Python strings at a time

# First code points of Unicode blocks whose letters belong to one script; a range ends where the next begins.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


_tables: dict[str, np.ndarray] = {}


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: is it a letter, and its lower-case form (made once a task)."""
    if not _tables:
        chars = [chr(i) for i in range(0x32000)]
        _tables["lower"] = np.array([ord(c.lower()) if len(c.lower()) == 1 else i for i, c in enumerate(chars)]
                                    + [0x32000], np.uint32)
        _tables["letter"] = np.array([c.isalpha() for c in chars] + [False])
    return _tables["letter"], _tables["lower"]


def _code_points(texts: pa.Array):
    """Runs of rows with their lower-case code points, letter marks and row offsets."""
    letter, lower = _letters()
    first, size, held = 0, 0, []
    values = (text for at in range(0, len(texts), ROWS_AT_ONCE) for text in texts[at:at + ROWS_AT_ONCE].to_pylist())
    for i, text in enumerate(values):
        held.append(text or "")
        size += len(held[-1])
        if size > PIECE_CHARS or i + 1 == len(texts):
            points = np.frombuffer("".join(held).encode("utf-32-le", "replace"), np.uint32)
            points = np.minimum(points, np.uint32(0x32000))
            yield first, i + 1, lower[points], letter[points], np.cumsum([0, *map(len, held)])
            first, size, held = i + 1, 0, []


def _triples(points: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A bucket for the triple of letters around each letter; what lies outside the word is blank."""
    held = np.where(letters, points, np.uint32(32)).astype(np.uint64)
    padded = np.concatenate([[np.uint64(32)], held, [np.uint64(32)]])
    return (mixed((padded[:-2] << np.uint64(40)) ^ (held << np.uint64(20)) ^ padded[2:] ^ MIX)
            % np.uint64(BUCKETS)).astype(np.int64)


def _scripts(points: np.ndarray) -> np.ndarray:
    starts = np.array([start for start, _ in SCRIPT_STARTS], np.uint32)
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])
    return names[np.searchsorted(starts, points, "right") - 1]


def _count(batch):
    """Occurrences of each bucket (then of each script) in one batch, per language."""
    totals: dict[str, np.ndarray] = {}
    labels = batch.column("lang").to_pylist()
    for first, end, points, letters, offsets in _code_points(batch.column("text")):
        places = np.flatnonzero(letters)
        rows = np.searchsorted(offsets, places, "right") - 1
        names, index = np.unique(labels[first:end], return_inverse=True)
        features = np.concatenate([_triples(points, letters)[places], BUCKETS + _scripts(points[places])])
        width = BUCKETS + len(SCRIPTS)
        counts = np.bincount(np.tile(index[rows], 2) * width + features, minlength=len(names) * width)
        for k, name in enumerate(names):
            totals[name] = totals.get(name, 0) + counts[k * width:(k + 1) * width]
    for name, counts in totals.items():
        found = np.flatnonzero(counts)
        yield [[str(name)] * len(found), found, counts[found]]


def train_languages(labelled: DataFrame) -> dict:
    """Learn a model from all rows with a text and a ``lang``.

    The result has one table of fixed size per language (at most
    ``MAX_LANGUAGES``), however many documents there are.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = (map_batches(rows, _count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list(F.struct("feature", "n")).alias("counts"))
              .orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow())
    languages = counts.column("lang").to_pylist()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    for k, features in enumerate(counts.column("counts")):
        pairs = features.values
        table[k, pairs.field("feature").to_numpy()] = pairs.field("n").to_numpy()
    triples, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
    return {"languages": languages,
            "triples": np.log(triples / triples.sum(1, keepdims=True)).T.astype(np.float32).copy(),
            # a script that makes up under one letter in a thousand does not make its language a candidate
            "candidates": (share >= 0.001).T.copy()}


def _best_path(scores: np.ndarray, first_word: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of each document.

    All documents advance together, one word a step, the longest ones first, so
    that those still running are always a prefix.
    """
    n_words = np.diff(first_word)
    order = np.argsort(-n_words, kind="stable")
    begin, lengths = first_word[:-1][order], n_words[order]
    running = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    came_from = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(running):
        now = best[:n]
        if step:
            top = now.argmax(1)
            switch = now[np.arange(n), top] - penalty
            moves = switch[:, None] > now
            came_from[begin[:n] + step] = np.where(moves, top[:, None], stay)
            np.maximum(now, switch[:, None], out=now)
        now += scores[begin[:n] + step]
    label = best.argmax(1)
    labels = np.zeros(len(scores), np.int64)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = begin[:n] + step
        labels[at] = label[:n]
        if step:
            label[:n] = came_from[at, label[:n]]
    return labels


def label_words(points, letters, offsets, model, penalty):
    """Words of a piece: start, end, first word of each row, language, and whether a language uses the word's script."""
    starts, ends = runs(letters, offsets)
    first_word = np.searchsorted(starts, offsets)
    if not len(starts) or not model["languages"]:
        return starts, ends, first_word, np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
    total = np.zeros((len(starts), len(model["languages"])), np.float32)
    triples = _triples(points, letters)
    inside = np.flatnonzero(letters)
    sizes = ends - starts
    begin = np.cumsum(sizes) - sizes
    for k in range(total.shape[1]):
        total[:, k] = np.add.reduceat(model["triples"][triples[inside], k], begin)
    allowed = model["candidates"][_scripts(points[starts])]
    known_script = allowed.any(1)
    allowed |= ~known_script[:, None]
    total[~allowed] -= 1000.0
    return starts, ends, first_word, _best_path(total, first_word, penalty), known_script


def predict_languages(documents: DataFrame, model: dict, switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``lang_pred``, ``score``, ``spans`` and ``script_score`` for each row of ``documents`` (doc_id, text).

    ``text_key`` tells rows with one doc_id apart.
    ``score`` is the share of letters in spans of the predicted language; spans
    are (first character, end, language) in reading order.  A text that is null
    or has no letter is ``und`` with score 0 and no spans, as is every text if
    nothing was labelled.  Ties go to the language first in the alphabet.
    ``script_score`` is the share of letters in words whose script a learned
    language uses; other words have no language that fits, only a nearest one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch):
        known = shared.value
        names = np.array([*known["languages"], "und"], dtype=object)
        width = len(names)
        for first, end, points, letters, offsets in _code_points(batch.column("text")):
            starts, ends, first_word, labels, known_script = label_words(
                points, letters, offsets, known, switch_penalty)
            rows = np.repeat(np.arange(end - first), np.diff(first_word))
            held = np.bincount(rows * width + labels, ends - starts, minlength=(end - first) * width)
            held = held.reshape(end - first, width)
            letters_in = per_row(letters, offsets)
            known_text = (letters_in > 0) & (width > 1)
            best = np.where(known_text, held.argmax(1), width - 1)
            score = np.where(known_text, held.max(1) / np.maximum(letters_in, 1), 0.0)
            fitting = np.bincount(rows, (ends - starts) * known_script, minlength=end - first)
            opens = np.ones(len(rows), bool)
            opens[1:] = (rows[1:] != rows[:-1]) | (labels[1:] != labels[:-1])
            opens &= known_text[rows]
            closes = np.append(opens[1:], True) & known_text[rows]
            base = offsets[rows]
            spans = pa.StructArray.from_arrays(
                [pa.array((starts - base)[opens]), pa.array((ends - base)[closes]),
                 pa.array(names[labels[opens]], pa.string())], ["start", "end", "lang"])
            span_rows = np.searchsorted(rows[opens], np.arange(end - first + 1)).astype(np.int32)
            yield [batch.column("doc_id")[first:end], batch.column("text_key")[first:end], pa.array(names[best], pa.string()), score,
                   pa.ListArray.from_arrays(pa.array(span_rows), spans), fitting / np.maximum(letters_in, 1)]

    return map_batches(documents.select("doc_id", "text", text_key().alias("text_key")), predict,
                       "doc_id long, text_key long, lang_pred string, score double, "
                       "spans array<struct<start: long, end: long, lang: string>>, script_score double")


def held_out():
    """A fixed quarter of the documents, by id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    documents = read_table(spark, tables, "documents")
    model = train_languages(documents.where(~held_out()))
    predicted = predict_languages(documents, model)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                            F.size("spans").alias("n_spans"))
