"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

One automaton holds all pieces of a vocabulary. It reads each byte once; at every position
its output links name the pieces that end there, longest first, and each relaxes the best
score of that position (Viterbi). No piece spans the start of a word, so a text's best path
is that of its words, and each distinct word of a stretch of text is solved once. All words
advance together, one byte a step, as arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.llm.words import Texts, span_hashes, text_slices

SPACE_MARK = "▁"
_MARK = np.frombuffer(SPACE_MARK.encode(), dtype=np.uint8)
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores, and the ids of the 256 byte pieces."""

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    unknown_id: int
    size: int

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Reads a SentencePiece model file.

        The scores of a byte-pair model are merge ranks, not log-probabilities. They are
        turned into the latter by Zipf's law, so that a sum of scores weighs a frequent word
        against several short pieces; other models keep their own scores.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.vocab_size()
        special = [i for i in range(n) if model.is_control(i) or model.is_unknown(i)
                   or model.is_unused(i)]
        byte_ids = [i for i in range(n) if model.is_byte(i)]
        skip = {*special, *byte_ids}
        normal = [i for i in range(n) if i not in skip]
        scores = {i: model.get_score(i) for i in normal}
        if all(s == int(s) for s in scores.values()):
            scores = {i: -math.log(k + 10) for k, i in enumerate(normal)}
        return cls(tuple((model.id_to_piece(i), i, scores[i]) for i in normal),
                   tuple(byte_ids), model.unk_id(), n)


@dataclass
class Automaton:
    """Aho-Corasick automaton over the UTF-8 bytes of a vocabulary's pieces.

    ``step[state, byte class]`` is the next state. ``piece[state]`` is the longest piece that
    ends in a state (-1: none) and ``link[state]`` the state of the next shorter one.
    """

    vocabulary: Vocabulary
    classes: np.ndarray = field(init=False)
    step: np.ndarray = field(init=False)
    piece: np.ndarray = field(init=False)
    link: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        pieces = [p.encode() for p, _, _ in self.vocabulary.pieces]
        used = sorted(set(b"".join(pieces)))
        self.classes = np.zeros(256, dtype=np.int64)
        self.classes[used] = np.arange(1, len(used) + 1)
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for k, p in enumerate(pieces):
            state = 0
            for b in p:
                following = children[state].get(b)
                if following is None:
                    following = children[state][b] = len(children)
                    children.append({})
                state = following
            ends[state] = k
        n = len(children)
        self.step = np.zeros((n, len(used) + 1), dtype=np.int32)
        self.piece = np.full(n, -1, dtype=np.int32)
        self.link = np.zeros(n, dtype=np.int32)
        self.piece[list(ends)] = list(ends.values())
        fail = np.zeros(n, dtype=np.int32)
        level = [0]
        while level:
            deeper = []
            for state in level:
                back = fail[state]
                if state:
                    self.step[state] = self.step[back]
                    self.link[state] = back if self.piece[back] >= 0 else self.link[back]
                for b, following in children[state].items():
                    c = self.classes[b]
                    fail[following] = self.step[back, c] if state else 0
                    self.step[state, c] = following
                    deeper.append(following)
            level = deeper
        self.lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.ids = np.array([i for _, i, _ in self.vocabulary.pieces], dtype=np.int32)
        self.scores = np.array([s for _, _, s in self.vocabulary.pieces])
        self.byte_ids = np.array(self.vocabulary.byte_ids, dtype=np.int32)
        self.unknown_score = self.scores.min(initial=0.0) - UNKNOWN_PENALTY
        self.splits_at_spaces = not any(
            SPACE_MARK in p.lstrip(SPACE_MARK) for p, _, _ in self.vocabulary.pieces)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the best path of each span of ``data`` and the offsets of each span's.

        The longer of two equally good last pieces wins. A character that no piece covers
        alone may be spelled by its byte pieces, or is unknown where there are none.
        """
        order = np.argsort(start - end, kind="stable")
        begin, length = start[order], (end - start)[order]
        n, longest = len(order), int(length[0]) if len(order) else 0
        at = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
        total = int((length + 1).sum())
        best = np.full(total, -np.inf)
        best[at] = 0.0
        came = np.full(total, -1, dtype=np.int32)
        state = np.zeros(n, dtype=np.int32)
        char_start = at.copy()
        alone = np.zeros(n, dtype=bool)
        for j in range(1, longest + 1):
            live = int(np.searchsorted(-length, -j, side="right"))
            byte = data[begin[:live] + j - 1]
            here = at[:live] + j
            fresh = (byte & 0xC0) != 0x80
            char_start[:live][fresh] = here[fresh] - 1
            alone[:live][fresh] = False
            state[:live] = self.step[state[:live], self.classes[byte]]
            rows = np.arange(live)
            node = state[:live].copy()
            node = np.where(self.piece[node] >= 0, node, self.link[node])
            while True:
                has = self.piece[node] >= 0
                if not has.all():
                    rows, node = rows[has], node[has]
                if not len(rows):
                    break
                p = self.piece[node]
                target = here[rows]
                source = target - self.lengths[p]
                score = best[source] + self.scores[p]
                better = score > best[target]
                best[target[better]] = score[better]
                came[target[better]] = p[better]
                alone[rows[source == char_start[rows]]] = True
                node = self.link[node]
            last = np.ones(live, dtype=bool)
            more = length[:live] > j
            last[more] = (data[begin[:live][more] + j] & 0xC0) != 0x80
            spelled = np.flatnonzero(last & ~alone[:live])
            if len(spelled):
                target = here[spelled]
                score = best[char_start[spelled]] + self.unknown_score
                better = score > best[target]
                best[target[better]] = score[better]
                came[target[better]] = -2 - (target - char_start[spelled])[better]
        return self._trace(data, order, begin, length, at, came)

    def _trace(self, data, order, begin, length, at, came):
        """Walks every best path back from its end."""
        rows, left = np.arange(len(order)), length.copy()
        row_parts, id_parts = [], []
        rows = rows[left > 0]
        while len(rows):
            p = came[at[rows] + left[rows]]
            known = p >= 0
            size = np.where(known, self.lengths[p], -2 - p)
            row_parts.append(rows[known])
            id_parts.append(self.ids[p[known]])
            for k in range(4 if not known.all() else 0):
                spelled = ~known & (size > k)
                r = rows[spelled]
                if len(self.byte_ids):
                    row_parts.append(r)
                    id_parts.append(self.byte_ids[data[begin[r] + left[r] - 1 - k]])
                elif k == 0:
                    row_parts.append(r)
                    id_parts.append(np.full(len(r), self.vocabulary.unknown_id, np.int32))
            left[rows] -= size
            rows = rows[left[rows] > 0]
        found = order[np.concatenate(row_parts)] if row_parts else np.empty(0, dtype=np.int64)
        ids = np.concatenate(id_parts) if id_parts else np.empty(0, dtype=np.int32)
        back = np.argsort(found[::-1], kind="stable")
        counts = np.bincount(found, minlength=len(order))
        return ids[::-1][back], np.concatenate([[0], np.cumsum(counts)])


@lru_cache(maxsize=2)
def automaton(vocabulary: Vocabulary) -> Automaton:
    """The vocabulary's automaton, built once in each Python process."""
    return Automaton(vocabulary)


def spread(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``chosen`` of a ragged array one after another, and their offsets."""
    length = np.diff(offsets)[chosen]
    at = np.concatenate([[0], np.cumsum(length)])
    index = np.repeat(offsets[:-1][chosen] - at[:-1], length) + np.arange(at[-1])
    return values[index], at


def marked(texts: Texts) -> Texts:
    """The texts with a space put before each that isn't empty, and spaces as marks."""
    filled = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], 32)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
    width = np.where(data == 32, 3, 1)
    at = np.concatenate([[0], np.cumsum(width)])
    out = np.repeat(data, width)
    spaces = at[:-1][data == 32]
    for k in range(3):
        out[spaces + k] = _MARK[k]
    return Texts(texts.rows, out, at[offsets])


def encode_texts(texts: Texts, model: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of consecutive texts and the offsets of each text's."""
    texts = marked(texts)
    data, offsets = texts.data, texts.offsets
    filled = np.diff(offsets) > 0
    starts = offsets[:-1][filled]
    if model.splits_at_spaces and len(data):
        mark = np.zeros(len(data), dtype=bool)
        mark[:-2] = (data[:-2] == _MARK[0]) & (data[1:-1] == _MARK[1]) & (data[2:] == _MARK[2])
        after_mark = np.zeros(len(data), dtype=bool)
        after_mark[3:] = mark[:-3]
        starts = np.union1d(starts, np.flatnonzero(mark & ~after_mark))
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    _, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True,
                                  return_inverse=True)
    ids, at = model.encode(data, starts[first], ends[first])
    tokens, token_at = spread(ids, at, inverse)
    return tokens, token_at[np.searchsorted(starts, offsets)]


def decode_tokens(tokens: np.ndarray, offsets: np.ndarray, model: Automaton) -> list[str]:
    """The texts that token ids stand for; the leading space that encoding put is gone."""
    spelled = {i: p.encode() for p, i, _ in model.vocabulary.pieces}
    spelled |= {i: bytes([b]) for b, i in enumerate(model.vocabulary.byte_ids)}
    out = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        text = b"".join([spelled.get(i, b"") for i in tokens[a:b].tolist()])
        out.append(text.decode("utf-8", "replace").replace(SPACE_MARK, " ")[1:])
    return out


def _kind(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def encode(docs: DataFrame, model_file: str, *keep: str) -> DataFrame:
    """``doc_id``, ``tokens`` (ids of the whole text) and ``n_tokens`` for every document,
    and its columns ``keep``.

    ``model_file`` is read once, on the driver. A null or empty text has no tokens. A text
    that holds the space mark itself decodes to one with a space there, as the marks can't
    be told apart; every other text is restored exactly by ``decode``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(vocabulary.value)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens, at = encode_texts(texts, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[texts.rows],
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(tokens)),
                     pa.array(np.diff(at).astype(np.int64)),
                     *[batch.column(c)[texts.rows] for c in keep]],
                    ["doc_id", "tokens", "n_tokens", *keep])

    return docs.select("doc_id", "text", *keep).mapInArrow(tokenize, ", ".join(
        [f"doc_id {_kind(docs, 'doc_id')}, tokens array<int>, n_tokens long",
         *[f"{c} {_kind(docs, c)}" for c in keep]]))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, tokens``; null tokens give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(vocabulary.value)
        for batch in batches:
            tokens = [np.array(t or [], dtype=np.int64) for t in batch.column("tokens").to_pylist()]
            at = np.concatenate([[0], np.cumsum([len(t) for t in tokens], dtype=np.int64)])
            joined = np.concatenate(tokens) if tokens else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(decode_tokens(joined, at, model), pa.string())],
                ["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(
        restore, f"doc_id {_kind(encoded, 'doc_id')}, text string")
