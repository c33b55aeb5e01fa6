"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The model is compiled into a transducer whose arcs read characters and write pieces: the
normaliser comes first, every piece is a path, and a character without a piece falls back
to its bytes. Composed with an input it gives a lattice of all segmentations, and the
shortest path over (min, +) weights is the encoding. Weights are the negated scores of a
unigram model. For a byte-pair model, whose scores only rank merges, an arc costs nothing
if merging would keep its piece next to the one before, and is closed otherwise; exactly
one path is then open, the one that merging yields.

Pieces never reach across the start of a word, so words are encoded one by one, and each
task remembers some of the words it has seen.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
# Words, and pairs of pieces, that a task remembers.
REMEMBERED = 100_000


class PieceTransducer:
    """Encoder and decoder compiled from the bytes of a SentencePiece model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normaliser = sentencepiece.SentencePieceNormalizer(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)}
        self.bytes = {int(self.library.id_to_piece(i)[1:-1], 16): i for i in ids if self.library.is_byte(i)}
        self.pieces = {self.library.id_to_piece(i): i for i in ids if i not in self.special and not self.library.is_byte(i)}
        self.spelled = [b""] * len(ids)
        for piece, i in self.pieces.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.spelled[self.library.unk_id()] = " \u2047 ".encode()
        self.score = [self.library.get_score(i) for i in ids]
        self.unseen = 10 - min(self.score)
        # Merge ranks are whole numbers; log probabilities of a unigram model are not.
        self.merges = all(self.score[i] == int(self.score[i]) for i in self.pieces.values())
        inner = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.words = re.compile(r"(?s).+" if inner else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}
        self.adds_space = self.normaliser.normalize("a").startswith(SPACE)
        if self.merges:
            # When each piece is merged, and from what; single characters come first. Pieces
            # that merging never makes are left out.
            order = {score: i for i, score in enumerate(sorted({self.score[i] for i in self.pieces.values()}, reverse=True))}
            self.rank = {p: order[self.score[i]] if len(p) > 1 else -1 for p, i in self.pieces.items()}
            self.halves = {p: self._last_merge(p) for p in self.pieces if len(p) > 1}
            self.pieces = {p: i for p, i in self.pieces.items() if len(p) == 1 or self.halves[p]}
        self.apart: dict[tuple[str, str], bool] = {}
        self.arcs = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.arcs.add_word(piece, (piece, len(piece), -self.score[i]))
        self.arcs.make_automaton()

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that are merged last when merging makes the piece: always the pair
        that ranks first, from the left."""
        parts = list(piece)
        while len(parts) > 2:
            ranked = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not ranked:
                return None
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (parts[0], parts[1])

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are: going back through the
        merges that made them, no pair across their border was ever due earlier."""
        rank, halves, due = self.rank, self.halves, float("inf")
        while True:
            if rank.get(left + right, due) < due:
                return False
            if rank[left] > rank[right]:
                due = rank[left]
                left = halves[left][1]
            elif rank[right] >= 0:
                # On a tie the pair further left is merged first.
                due = rank[right] + 1
                right = halves[right][0]
            else:
                return True

    def _fallback(self, symbol: str) -> list[int]:
        return [self.bytes[b] for b in symbol.encode("utf-8", "replace")] if self.bytes else [self.library.unk_id()]

    def _arcs_in(self, word: str) -> Iterator[tuple[int, tuple[str, int, float]]]:
        """Every arc of the word's lattice, by its end; where several end, the longest first."""
        return self.arcs.iter(word) if len(self.arcs) else iter(())

    def shortest_path(self, word: str) -> list[int]:
        """Ids along the shortest path through the lattice of a normalised word."""
        return self._only_path(word) if self.merges else self._cheapest_path(word)

    def _only_path(self, word: str) -> list[int]:
        """The path of open arcs: at most one leads to each position."""
        known = self.apart
        last: list[str | None] = [None] * (len(word) + 1)
        for end, (piece, size, _) in self._arcs_in(word):
            if last[end + 1] is not None:
                continue
            before = last[end + 1 - size]
            if before is not None:
                pair = (before, piece)
                apart = known.get(pair)
                if apart is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    apart = known[pair] = self._stay_apart(before, piece)
                if not apart:
                    continue
            last[end + 1] = piece
        return self._ids_along(word, last)

    def _cheapest_path(self, word: str) -> list[int]:
        """The path of the smallest sum of weights."""
        last: list[str | None] = [None] * (len(word) + 1)
        costs = [0.0] + [float("inf")] * len(word)
        done = 0
        for end, (piece, size, cost) in self._arcs_in(word):
            # Positions that no piece leads to are reached by the fallback.
            for at in range(done + 1, end + 1):
                if last[at] is None:
                    costs[at] = costs[at - 1] + self.unseen
            done = end
            if costs[end + 1 - size] + cost < costs[end + 1]:
                costs[end + 1], last[end + 1] = costs[end + 1 - size] + cost, piece
        return self._ids_along(word, last)

    def _ids_along(self, word: str, last: list[str | None]) -> list[int]:
        """Ids on the path that ends with the word, given each position's last piece."""
        path, at = [], len(word)
        while at:
            piece = last[at]
            if piece is None:
                path.extend(reversed(self._fallback(word[at - 1])))
                at -= 1
            else:
                path.append(self.pieces[piece])
                at -= len(piece)
        path.reverse()
        return path

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text's pieces, the same as the model's own encoder gives."""
        known, parts = self.known, []
        for word in self.words.findall(self.normaliser.normalize(text)):
            ids = known.get(word)
            if ids is None:
                ids = array("i", self.shortest_path(word)).tobytes()
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(word) <= 64:
                    known[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def forget(self) -> None:
        """Drop the remembered words, which would stay in memory with the process."""
        self.known.clear()
        self.apart.clear()

    def decode(self, ids: np.ndarray) -> str:
        """The normalised text that the ids stand for, without the space put before it."""
        text = b"".join([self.spelled[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.adds_space and text.startswith(" ") else text


@lru_cache(maxsize=2)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, compiled once in each process."""
    return PieceTransducer(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the byte-fallback model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text and decode it again.

    Returns the id, ``ids`` (piece ids), ``n_pieces`` and ``restored``: whether decoding gives
    back the text, byte for byte. That holds for every valid text if the model's normaliser
    keeps texts as they are, except for texts with the character U+2581, which models use
    for the space. A null text has null ``ids`` and ``restored`` and no pieces; an
    empty one has no pieces and is restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = compiled(shared.value)
        for batch in batches:
            # A few texts at a time, so that long ones do not pile up.
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = part.column(1).to_pylist()
                ids = [None if x is None else coder.encode(x) for x in texts]
                sizes = np.array([0 if x is None else len(x) for x in ids])
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                values = pa.array(np.concatenate([x for x in ids if x is not None] or [np.zeros(0, np.int32)]), pa.int32())
                missing = pa.array([x is None for x in ids])
                restored = pa.array([None if x is None else coder.decode(i) == x for x, i in zip(texts, ids)], pa.bool_())
                lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=missing)
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(sizes, pa.int32()), restored], [id_col, "ids", "n_pieces", "restored"])
        coder.forget()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>, n_pieces int, restored boolean")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())
