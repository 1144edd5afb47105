"""Encode texts as SentencePiece ids and decode them again, with a merge-trained (BPE) model."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

MARK = "▁"
_WORDS = re.compile(f"{MARK}+[^{MARK}]*")
# A worker remembers the words with the last so many letters, and those before them as long as they come up again.
_KNOWN_LETTERS = 1_000_000
_KNOWN_PAIRS = 500_000


class PieceTable:
    """The pieces of a model, and the one way in which merging cuts a word into them.

    If merging cuts a word so that some piece ends at a character, it cuts the part up to
    there in the same way. So each prefix has one last piece: the one that merging would
    leave beside the last piece of the prefix before it. ``learn`` walks a word's
    prefixes as Viterbi decoding does, with that test in place of a sum of scores.
    """

    def __init__(self, model: bytes) -> None:
        load = SentencePieceProcessor(model_proto=model)
        every = range(load.get_piece_size())
        special = [load.is_control(i) or load.is_unknown(i) or load.is_unused(i) for i in every]
        byte = [load.is_byte(i) for i in every]
        self.names = [load.id_to_piece(i) for i in every]
        self.ids = {self.names[i]: i for i in every if not special[i] and not byte[i]}
        if any(MARK in name.lstrip(MARK) for name in self.ids):
            raise ValueError("the model has pieces across words, which can't be encoded word by word")
        self.scores = {self.names[i]: load.get_score(i) for i in self.ids.values()}
        self.bytes = [i for i in every if byte[i]]
        self.written = [array("i", [i]).tobytes() for i in every]
        self.unknown = load.unk_id()
        # A state is the longest end of a prefix that begins some piece.
        self.begins = {name[:size] for name in self.ids for size in range(len(name) + 1)}
        self.states = {"": 0}
        self.reached = [""]
        self.steps: list[dict[str, int]] = [{}]
        self.endings: list[list[tuple[int, int]]] = [[]]
        self.grown: dict[int, list[tuple[float, str, str]]] = {}
        self.beside: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.held = 0

    def _step(self, state: int, char: str) -> int:
        """The state after one more character, with the pieces that end there, longest first."""
        reached = self.reached[state] + char
        while reached not in self.begins:
            reached = reached[1:]
        if reached not in self.states:
            self.states[reached] = len(self.steps)
            self.reached.append(reached)
            self.steps.append({})
            ends = (reached[start:] for start in range(len(reached)))
            self.endings.append([(len(end), self.ids[end]) for end in ends if end in self.ids])
        self.steps[state][char] = self.states[reached]
        return self.states[reached]

    def _growth(self, piece: int) -> list[tuple[float, str, str]]:
        """How merging builds a piece: each merge's score, then the first and last part."""
        if piece not in self.grown:
            parts = list(self.names[piece])
            steps = [(np.inf, parts[0], parts[-1])]
            while len(parts) > 1:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                at = scores.index(max(scores))
                if scores[at] == -np.inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                steps.append((scores[at], parts[0], parts[-1]))
            self.grown[piece] = [*steps, (-np.inf, parts[0], parts[-1])]
        return self.grown[piece]

    def _stays(self, left: int, right: int) -> bool:
        """Whether merging builds both pieces before it would merge across their border."""
        one, other = self._growth(left), self._growth(right)
        i = j = 0
        while True:
            across = self.scores.get(one[i][2] + other[j][1], -np.inf)
            next_one, next_other = one[i + 1][0], other[j + 1][0]
            if across > next_one and across >= next_other:
                return False
            if next_one == next_other == -np.inf:
                return True
            if next_one >= next_other:
                i += 1
            else:
                j += 1

    def _spell(self, char: str) -> bytes:
        """The ids of a character that has no piece."""
        return array("i", [self.bytes[b] for b in char.encode()] if self.bytes else [self.unknown]).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode words in sorted order, so each reuses the prefix it shares with the last.

        Sorted words visit a trie of their characters depth first. For each prefix on the
        path from the root, ``path`` holds its state, ``last`` its last piece (-1 for a
        character without one) and ``back`` the prefix before that piece. A word's ids are
        read off backwards at its end, so memory grows with its length only.
        """
        steps, endings, beside, written, width = self.steps, self.endings, self.beside, self.written, len(self.names)
        before, path, last, back = "", [0], [-1], [0]
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del path[same + 1 :], last[same + 1 :], back[same + 1 :]
            state, end = path[-1], same
            for char in word[same:]:
                end += 1
                step = steps[state]
                state = step[char] if char in step else self._step(state, char)
                for size, piece in endings[state]:
                    left = last[end - size]
                    if left >= 0:
                        pair = left * width + piece
                        if pair not in beside:
                            beside[pair] = self._stays(left, piece)
                        if not beside[pair]:
                            continue
                    last.append(piece)
                    back.append(end - size)
                    break
                else:
                    last.append(-1)
                    back.append(end - 1)
                path.append(state)
            ids, at = [], len(word)
            while at:
                ids.append(written[last[at]] if last[at] >= 0 else self._spell(word[at - 1]))
                at = back[at]
            self.known[word] = b"".join(reversed(ids))
            self.held += len(word)
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        cut = [_WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if self.held > _KNOWN_LETTERS:
            self.known, self.earlier, self.held = {}, self.known, 0
        if len(self.beside) > _KNOWN_PAIRS:
            self.beside.clear()
        new = set(chain.from_iterable(cut)).difference(self.known)
        again = new.intersection(self.earlier)
        self.known.update((word, self.earlier[word]) for word in again)
        self.held += sum(map(len, again))
        self.learn(list(new - again))
        return [None if text is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for text, words in zip(texts, cut)]


def _spellings(model: bytes) -> list[bytes]:
    """What each piece stands for in a text."""
    load = SentencePieceProcessor(model_proto=model)
    empty = lambda i: load.is_control(i) or load.is_unknown(i) or load.is_unused(i)
    byte = lambda i: bytes([int(load.id_to_piece(i)[3:5], 16)])
    return [b"" if empty(i) else byte(i) if load.is_byte(i) else load.id_to_piece(i).replace(MARK, " ").encode() for i in range(load.get_piece_size())]


def _decode(lists: pa.ListArray, spelt: pa.Array) -> list[str | None]:
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    spelled = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), spelt.take(lists.flatten()))
    texts = (t.decode("utf-8", "replace").removeprefix(" ") for t in pc.binary_join(spelled, b"").to_pylist())
    return [text if valid else None for text, valid in zip(texts, lists.is_valid().to_pylist())]


@lru_cache(1)
def _table(model: bytes) -> PieceTable:
    """One table for each Python worker, which later tasks use again."""
    return PieceTable(model)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encode_pieces(docs: DataFrame, model: bytes, name: str = "piece_ids") -> DataFrame:
    """``docs`` plus the ids of each text's pieces, as the model's own library gives them.

    ``model`` is the content of a ``.model`` file of the merge (BPE) kind whose pieces
    keep to one word. Each task sorts the distinct words of its texts into a trie and
    walks that depth first, then looks the words up. Characters without a piece become
    byte pieces. Null texts give null, empty texts an empty list; a column called
    ``name`` is replaced, and all others are kept.
    """
    docs = docs.drop(name)
    fields = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for rows in _slices(batches):
            ids = table.encode(rows.column(fields.index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.list_(pa.int32()))], [*fields, name])

    return docs.mapInArrow(run, docs.selectExpr("*", f"CAST(NULL AS array<int>) AS `{name}`").schema)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` plus the text of each list of piece ids.

    Gives back the encoded text, except that the word mark itself (U+2581) comes back as
    a space. Null lists give null; a column called ``name`` is replaced.
    """
    encoded = encoded.drop(name)
    fields = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = pa.array(_spellings(model), pa.binary())
        for rows in _slices(batches):
            texts = _decode(rows.column(fields.index(ids)), spelt)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*fields, name])

    return encoded.mapInArrow(run, encoded.selectExpr("*", f"CAST(NULL AS string) AS `{name}`").schema)
