"""SentencePiece encoding, and exact decoding.

Words are cut into pieces so that the sum of their scores is highest.  The
search reads the text once.  A piece has a greatest length, so only the last few
positions can still begin one: as soon as the best paths to all of them run
through one boundary, the ids before it are final and are handed out, and the
search forgets what lies behind.

The scores of a unigram model are log probabilities.  Those of a BPE model are
the ranks by which neighbours are joined, and do not add up.  There a piece may
follow another only if the two, joined into one text, are cut into just these
two again.  Every text has one path of such neighbours, and it is the one that
joining by rank gives.

Pieces take a space only at their front.  No piece therefore reaches over the
start of a word, and a word's ids do not depend on its neighbours: tasks keep the
ids of words they have seen.

Ties between paths go to the longer last piece.  Characters outside the vocabulary, and the
mark that stands for a space, are written as bytes, so decoding gives back
every text exactly, whatever it holds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import map_texts
from dockwise.session import table_path

SPACE = "▁"
KEPT_WORDS = 150_000  # words after which a worker begins to forget those it has not met again
KEPT_PAIRS = 300_000  # pairs of pieces a worker remembers as neighbours or not
MODEL = "piece_bpe_32k.model"


class Pieces(dict):
    """A vocabulary, and the ids (as int32 bytes) of the words encoded so far."""

    def __init__(self, pieces: list[tuple[str, float, bool]]):
        """``pieces``: (text, score, usable) by id; byte pieces are named ``<0x..>``."""
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.all = pieces
        self.bytes = {int(t[3:5], 16): i for i, (t, _, _) in enumerate(pieces) if len(t) == 6 and t.startswith("<0x")}
        own = set(self.bytes.values())
        texts = {t: (i, score) for i, (t, score, usable) in enumerate(pieces) if usable and i not in own}
        if any(SPACE in t.lstrip(SPACE) for t in texts) or len(self.bytes) < 256:
            raise ValueError("the vocabulary needs byte pieces, and spaces only at the front of pieces")
        # Letter by letter: what can follow, and the id and score of the piece read so far (-1: not one yet).
        self.letters: dict = {}
        for text, (number, score) in sorted(texts.items()):  # beginnings come before what they begin
            level = self.letters
            for letter in text[:-1]:
                level = level.setdefault(letter, ({}, -1, 0.0))[0]
            level[text[-1]] = (level[text[-1]][0] if text[-1] in level else {}, number, score)
        self.longest = max(map(len, texts))
        self.ranks = {t: -score for t, (_, score) in texts.items()}
        self.ranked = all(score == int(score) for _, score in texts.values())  # a BPE model
        self.neighbours: dict[int, dict[int, bool]] = {}
        self.pairs = 0
        self.unknown = min(score for _, score, _ in pieces) - 10.0
        self.parts = [
            bytes([int(t[3:5], 16)]) if i in own else t.replace(SPACE, " ").encode() for i, (t, _, _) in enumerate(pieces)
        ]

    def __reduce__(self):
        return restored, (self.all,)

    @classmethod
    def load(cls, path: str | None = None) -> Pieces:
        """The vocabulary of a SentencePiece model file, by default the one in the folder ``TOKENIZER_DIR`` names."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        return cls(
            [
                (model.id_to_piece(i), model.get_score(i), not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
                for i in range(model.get_piece_size())
            ]
        )

    def stream(self, text: str) -> Iterator[list[int]]:
        """The ids of ``text``, in the lists in which they become final."""
        if self.ranked and len(text) <= 2 * self.longest:
            yield self.short(text)
            return
        letters, longest, size, ranked = self.letters, self.longest, len(text), self.ranked
        low, unknown, spare = float("-inf"), self.unknown, 4 * self.longest
        base = 0  # boundary up to which ids are final
        # By position from base on: best score, where its last piece begins, and that piece (-1: unknown character).
        best = [low] * (min(size, spare) + 1)
        back, piece = [0] * len(best), [-1] * len(best)
        best[0] = 0.0
        follows: dict[int, bool] = {}
        for start in range(size):
            at = start - base
            if at >= 2 * longest and at % longest == 0:
                # A path goes on from here or has a piece that reaches over this position.
                alive = {start, *(back[i] for i in range(at + 1, min(at + longest, len(best))) if best[i] > low)}
                while len(alive) > 1:  # follow the paths back to where they meet
                    last = max(alive)
                    alive.remove(last)
                    alive.add(back[last - base])
                meet = alive.pop()
                if meet > base:
                    yield self.path(text, base, meet, back, piece)
                    cut = meet - base
                    best, back, piece, base = best[cut:], back[cut:], piece[cut:], meet
                    at = start - base
                # Room up to the next look back.
                more = min(max(at + 2 * longest, spare), size - base) + 1 - len(best)
                best += [low] * more
                back += [0] * more
                piece += [-1] * more
            score, level, end = best[at], letters, at
            if ranked:
                follows = self.neighbours.setdefault(piece[at], {})
            for letter in text[start : start + longest]:
                step = level.get(letter)
                if step is None:
                    break
                level, number, gain = step
                end += 1
                if number >= 0:
                    if ranked:
                        fit = follows.get(number)
                        gain = 0.0 if (self.fits(piece[at], number) if fit is None else fit) else low
                    else:
                        gain += score
                    if gain > best[end]:
                        best[end], back[end], piece[end] = gain, start, number
            if score + unknown > best[at + 1] and letters.get(text[start], (0, -1))[1] < 0:
                best[at + 1], back[at + 1], piece[at + 1] = score + unknown, start, -1
        if size > base:
            yield self.path(text, base, size, back, piece)

    def short(self, text: str) -> list[int]:
        """The same search by a BPE model over a text that the window holds as a whole."""
        size, letters, neighbours = len(text), self.letters, self.neighbours
        back, piece = list(range(-1, size)), [-1] * (size + 1)
        for start in range(size):
            follows, level, end = neighbours.get(piece[start], {}), letters, start
            for letter in text[start:]:
                if letter not in level:
                    break
                level, number, _ = level[letter]
                end += 1
                if number >= 0 and (follows[number] if number in follows else self.fits(piece[start], number)):
                    back[end], piece[end] = start, number
        return self.path(text, 0, size, back, piece)

    def path(self, text: str, base: int, at: int, back: list[int], piece: list[int]) -> list[int]:
        """Ids of the best path from ``base`` to ``at``."""
        final = []
        while at > base:
            number, start = piece[at - base], back[at - base]
            if number < 0:
                raw = text[start:at].encode("utf-8", "surrogateescape")
                final.extend(self.bytes[b] for b in reversed(raw))
            else:
                final.append(number)
            at = start
        return final[::-1]

    def fits(self, left: int, right: int) -> bool:
        """Whether a BPE model cuts the joined text of two pieces into these two; a ``left`` of -1 is no piece."""
        if self.pairs >= KEPT_PAIRS:
            self.neighbours.clear()
            self.pairs = 0
        pair = [self.all[i][0] for i in (left, right) if i >= 0]
        fit = self.joined("".join(pair)) == pair
        self.neighbours.setdefault(left, {})[right] = fit
        self.pairs += 1
        return fit

    def joined(self, text: str) -> list[str]:
        """The pieces of a short text, by joining neighbours in the order of their ranks."""
        rank, none = self.ranks.get, float("inf")
        parts = list(text)
        near = [rank(a + b, none) for a, b in zip(parts, parts[1:])]  # ranks of neighbours
        while near and (best := min(near)) < none:
            i = near.index(best)
            parts[i] += parts.pop(i + 1)
            del near[i]
            if i:
                near[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(near):
                near[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def __missing__(self, word: str) -> bytes:
        out = self.older.get(word)
        if out is None:
            out = np.array([i for final in self.stream(SPACE + word) for i in final], np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= KEPT_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; none for an empty one."""
        if not text:
            return np.zeros(0, np.int32)
        if SPACE in text:
            text = text.replace(SPACE, SPACE.encode().decode("ascii", "surrogateescape"))
        words = text.split(" ")
        if "" in words:  # runs of spaces go to the word behind them
            joined, run = [], ""
            for word in words[:-1]:
                if word:
                    joined.append(run + word)
                    run = ""
                else:
                    run += SPACE
            words = [*joined, run + words[-1]]
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids."""
        return b"".join(map(self.parts.__getitem__, ids.tolist()))[1:]


WORKER: dict[int, Pieces] = {}


def restored(pieces: list[tuple[str, float, bool]]) -> Pieces:
    """The worker's own copy of a vocabulary, so that its tasks share the words they have encoded."""
    key = hash(tuple(pieces))
    if key not in WORKER:
        WORKER.clear()
        WORKER[key] = Pieces(pieces)
    return WORKER[key]


def encode_batches(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            texts = [t or b"" for t in part.column(1).to_pylist()]
            ids = [pieces.encode(t.decode("utf-8", "surrogateescape")) for t in texts]
            bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
                    pa.array([pieces.decode(i) == t for i, t in zip(ids, texts)]),
                ],
                names=["doc_id", "n_tokens", "ids", "restored"],
            )


def encoded(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, restored) per document.

    ``restored`` says that decoding the ids gave back the text byte by byte.
    A null text counts as empty and has no ids.  Repeated rows are encoded
    each; other columns are ignored.
    """
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_texts(
        rows,
        partial(encode_batches, pieces=Pieces.load(model_path)),
        f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens bigint, ids array<int>, restored boolean",
    )


def run_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids."""
    return encoded(spark.read.parquet(table_path(data_dir, "documents")))


def encode_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` as token ids."""
    return encoded(documents)
