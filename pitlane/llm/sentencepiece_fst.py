"""SentencePiece encoding and decoding as a shortest path through a transducer.

The model is compiled into a weighted transducer from text to piece ids: the
normaliser maps blanks to the word mark, every piece is an arc over its
characters, and a character without a piece takes the arcs of its UTF-8 bytes.
Composed with a word, this gives a lattice, and the encoding is its shortest path
in the tropical semiring (costs add up along a path, the least total wins).

* Unigram models: an arc costs minus its piece's score.
* BPE models: merge order, not a sum of scores, decides.  The transducer remembers
  the last piece and only lets a piece follow when no merge across their border
  would have come before the merges that formed the two.  Exactly one path is
  left then, and it is the one that merging gives.

Text is cut where no piece joins the characters on both sides: before blanks, and
mostly between letters and punctuation.  These parts are encoded one at a time and
looked up when they come again.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.batches import map_batches, pieces
from pitlane.sources.tables import read_table

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNKNOWN_PENALTY = 10.0
TEXTS_AT_ONCE = 500
MAX_KNOWN_WORDS = 300_000  # parts of texts remembered by a task; memory stays bounded, results do not depend on it


def read_model(path: str) -> dict:
    """Pieces, scores and settings of a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normaliser = model.normalizer_spec
    if normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces or not normaliser.escape_whitespaces:
        raise ValueError(f"{path}: only models that keep characters and blanks as they are can be compiled")
    if model.trainer_spec.model_type not in (UNIGRAM, BPE):
        raise ValueError(f"{path}: neither a unigram nor a BPE model")
    return {"pieces": [piece.piece for piece in model.pieces], "scores": [piece.score for piece in model.pieces],
            "kinds": [piece.type for piece in model.pieces], "bpe": model.trainer_spec.model_type == BPE,
            "prefix": normaliser.add_dummy_prefix, "byte_fallback": model.trainer_spec.byte_fallback}


class Transducer(dict):
    """A compiled model.  As a dict it maps parts of texts met so far to their ids."""

    def __init__(self, model: dict):
        super().__init__()
        self.model, self.pieces = model, model["pieces"]
        kinds = model["kinds"]
        self.arcs = {piece: i for i, piece in enumerate(self.pieces) if kinds[i] in (NORMAL, USER_DEFINED)}
        if any(MARK in piece[1:] and piece.strip(MARK) for piece in self.arcs):
            raise ValueError("a piece reaches across a blank")
        #: What some piece begins with and goes on from.
        self.beginnings = {piece[:end] for piece in self.arcs for end in range(1, len(piece))}
        self.bytes = {int(piece[1:-1], 16): i for i, piece in enumerate(self.pieces) if kinds[i] == BYTE}
        self.unknown = kinds.index(UNKNOWN)
        self.costs = [-score for score in model["scores"]]
        self.unknown_cost = max((self.costs[i] for i in self.arcs.values()), default=0.0) + UNKNOWN_PENALTY
        self.blank_runs = {len(piece) for piece in self.arcs if not piece.strip(MARK)}
        self.halves: dict[str, tuple[str, str]] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        #: What some piece ends with, and the last word with the pieces that end its beginnings.
        self.endings = {piece[start:] for piece in self.arcs for start in range(len(piece) - 1)}
        self.last_word, self.last_pieces = "", [""]
        if model["bpe"]:
            if "halves" in model:
                self.halves = model["halves"]
                self.arcs = {piece: i for piece, i in self.arcs.items()
                             if len(piece) == 1 or piece in self.halves or not piece.strip(MARK)}
            else:
                self._split_pieces()
        self.joined = self._joined_bytes()

    def _joined_bytes(self) -> np.ndarray:
        """Which byte may follow which without a cut between them, by the pieces that hold both."""
        joined = np.zeros((256, 256), bool)
        if not self.model["byte_fallback"]:  # a run of unknown characters has one id, so only blanks begin a part
            joined[:] = True
            joined[:, ord(" ")] = False
        for piece in self.arcs:
            data = np.frombuffer(piece.replace(MARK, " ").encode(), np.uint8)
            joined[data[:-1], data[1:]] = True
        joined[ord(" "), ord(" ")] = True
        joined[:, 0x80:0xC0] = True  # inside a character
        return joined

    def _split_pieces(self) -> None:
        """Find the last merge of every piece by encoding it with the pieces before it.
        A piece that merging never forms is no arc."""
        later = sorted((piece for piece in self.arcs if len(piece) > 1 and piece.strip(MARK)),
                       key=lambda piece: self.costs[self.arcs[piece]])
        ids = {piece: self.arcs.pop(piece) for piece in later}
        for piece in later:
            self.follows.clear()  # what may follow changes with every piece added
            self.last_word = ""
            path = self._path(piece)
            if len(path) == 2:
                self.halves[piece] = (path[0], path[1])
                self.arcs[piece] = ids[piece]
        self.follows.clear()
        self.last_word = ""

    def _formed(self, piece: str) -> float:
        """When merging forms a piece: characters are there from the start."""
        return self.costs[self.arcs[piece]] if len(piece) > 1 else -np.inf

    def _may_follow(self, left: str, right: str) -> bool:
        """Is there no merge across the border of two pieces before theirs?

        Undo the merges of both, the latest first; each state in between lasted
        until the merge undone.  At equal cost the merge further left comes first.
        """
        until, left_first = np.inf, True
        if left not in self.arcs or right not in self.arcs:
            return True
        while True:
            across = self.arcs.get(left + right)
            if across is not None and (left + right).strip(MARK):
                cost = self.costs[across]
                if cost < until or cost == until and not left_first:
                    return False
            if len(left) == len(right) == 1:
                return True
            if self._formed(left) > self._formed(right):
                until, left_first = self._formed(left), True
                left = self.halves[left][1]
            elif len(right) > 1:
                until, left_first = self._formed(right), False
                right = self.halves[right][0]
            else:
                return True

    def _arcs_from(self, word: str, start: int) -> list[str]:
        """Pieces that the word has at a place, the shortest first; at least its character."""
        found, end, size = [word[start]], start + 1, len(word)
        piece = found[0]
        while piece in self.beginnings and end < size:
            end += 1
            piece = word[start:end]
            if piece in self.arcs:
                found.append(piece)
        return found

    def _path(self, word: str) -> list[str]:
        """Cheapest path through the lattice of a word."""
        return self._only_path(word) if self.model["bpe"] else self._least_path(word)

    def _only_path(self, word: str) -> list[str]:
        """BPE: every beginning of a word has one path, so one piece that ends it.

        These pieces are kept for the next word, which need not find them again for
        the beginning that both share.
        """
        arcs, endings, follows, last = self.arcs, self.endings, self.follows, self.last_pieces
        shared = len(os.path.commonprefix((self.last_word, word)))
        del last[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            start = end - 2
            while start >= 0 and (piece := word[start:end]) in endings:
                if piece in arcs:
                    if not start:
                        break
                    allowed = follows.get((last[start], piece))
                    if allowed is None:
                        piece = self.pieces[arcs[piece]]
                        allowed = follows[last[start], piece] = self._may_follow(last[start], piece)
                    if allowed:
                        break
                start -= 1
            else:
                piece = word[end - 1]
            last.append(piece)
        self.last_word = word
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _least_path(self, word: str) -> list[str]:
        """Unigram: the least total cost to every place, from left to right."""
        size = len(word)
        best, last = [0.0] + [np.inf] * size, [""] * (size + 1)
        for start in range(size):
            for piece in self._arcs_from(word, start):
                arc, end = self.arcs.get(piece), start + len(piece)
                cost = best[start] + (self.unknown_cost if arc is None else self.costs[arc])
                if cost < best[end]:
                    best[end], last[end] = cost, piece
        path, end = [], size
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _ids(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self._path(word):
            arc = self.arcs.get(piece)
            if arc is not None:
                ids.append(arc)
            elif self.model["byte_fallback"]:
                ids.extend(self.bytes[byte] for byte in piece.encode())
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return tuple(ids)

    def __missing__(self, word: str) -> tuple[int, ...]:
        """Ids of a word with the blanks before it, or of the blanks that end a text."""
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        if len(self.follows) >= MAX_KNOWN_WORDS:
            self.follows.clear()
        letters = word.lstrip(" ")
        blanks = len(word) - len(letters)
        if not letters:
            ids = tuple(self._blanks(blanks))
        elif not blanks:
            ids = self._ids(word)
        else:
            ids = self._ids(MARK + letters)
            if blanks > 1:
                alone = ids[0] == self.arcs.get(MARK)
                ids = (*self._blanks(blanks - 1 + alone), *ids[alone:])
        self[word] = ids
        return ids

    def _blanks(self, count: int) -> list[int]:
        """Ids of a run of word marks: such pieces all cost the same, so merging goes from the left."""
        sizes: list[int] = []
        for _ in range(count):
            sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.blank_runs:
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return list(chain.from_iterable(self._ids(MARK) if size == 1 else (self.arcs[MARK * size],) for size in sizes))

    def encode(self, text: str) -> list[int]:
        """Ids of a text, the same as SentencePiece gives."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Ids of each text.  Only distinct parts are looked up; their ids are then laid out for all places at once."""
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        if self.model["prefix"]:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        found = []
        for _, _, data, offsets in pieces(texts):
            begins = np.ones(len(data), bool)
            begins[1:] = ~self.joined[data[:-1], data[1:]]
            begins[offsets[offsets < len(data)]] = True
            starts = np.flatnonzero(begins)
            parts = pa.Array.from_buffers(pa.string(), len(starts), [
                None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
            distinct = parts.dictionary.to_pylist()
            met = {part: self[part] for part in sorted(distinct)}  # in order, as neighbours share beginnings
            known = pa.array([met[part] for part in distinct], pa.list_(pa.int32()))
            ids = known.take(parts.indices)
            ends = ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
            found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return spell(pa.array([ids], pa.list_(pa.int32())), spellings(self.model), self.model["prefix"])[0].as_py()


def spellings(model: dict) -> pa.Array:
    """The bytes that each id stands for."""
    return pa.array([bytes([int(piece[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL
                     else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()
                     for piece, kind in zip(model["pieces"], model["kinds"])], pa.binary())


def spell(ids: pa.Array, output: pa.Array, prefix: bool) -> pa.Array:
    """The text of each list of ids: the bytes of all ids in a row, cut where a list ends."""
    spelled = output.take(ids.flatten())
    ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
    offsets = np.frombuffer(spelled.buffers()[1], np.int32)[ends]
    data = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    if prefix:  # the blank that encoding put before a text
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins = begins[data[begins] == ord(" ")]
        data, offsets = np.delete(data, begins), (offsets - np.searchsorted(begins, offsets)).astype(np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def compiled(path: str) -> dict:
    """A model with the merges of its pieces worked out, ready to be sent to tasks."""
    model = read_model(path)
    return {**model, "halves": Transducer(model).halves} if model["bpe"] else model


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """``token_ids`` for each row of ``documents`` (doc_id, text); a null text has none."""
    model = documents.sparkSession.sparkContext.broadcast(compiled(model_path))

    def encode(batch, transducer):
        for first in range(0, len(batch), TEXTS_AT_ONCE):
            some = batch.slice(first, TEXTS_AT_ONCE)
            yield [some.column("doc_id"), transducer.encode_all(some.column("text"))]

    return map_batches(documents.select("doc_id", "text"), encode, "doc_id long, token_ids array<int>",
                       lambda: Transducer(model.value))


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the ``text`` that the ids spell; null ids spell an empty text."""
    model = read_model(model_path)
    output, prefix = encoded.sparkSession.sparkContext.broadcast(spellings(model).to_pylist()), model["prefix"]

    def decode(batch, output):
        for first in range(0, len(batch), TEXTS_AT_ONCE):
            some = batch.slice(first, TEXTS_AT_ONCE)
            yield [some.column("doc_id"), some.column("token_ids"), spell(some.column("token_ids"), output, prefix)]

    return map_batches(encoded.select("doc_id", "token_ids"), decode, "doc_id long, token_ids array<int>, text string",
                       lambda: pa.array(output.value, pa.binary()))


def document_tokens(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and a digest of the text decoded from them.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    return tokens_of(read_table(spark, tables, "documents"), model_path)


def tokens_of(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``token_ids``, ``n_tokens`` and ``decoded_sha256`` for each row of ``documents``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_ids(encode_texts(documents, path), path).select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))
