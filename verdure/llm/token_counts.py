"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 512
_LONG_WHITE = re.compile("[ \t\n\r\f\v\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")

_TREE = "n_tokens long, leaves array<int>, sums array<int>"


@lru_cache(1)
def _encoding(ranks: bytes, split: str) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("counts", pat_str=split, mergeable_ranks=merges, special_tokens={})


def _segments(text: str) -> list[str]:
    """Cut a text into pieces of about ``LEAF`` characters whose token counts add up.

    Cuts come before a space and a letter or digit: a pre-token always starts there.
    """
    cuts, at = [0], 0
    while (at := text.find(" ", at + LEAF)) >= 0:
        while at >= 0 and not text[at + 1 : at + 2].isalnum():
            at = text.find(" ", at + 1)
        if at < 0:
            break
        cuts.append(at)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def _tree(counts: list[int]) -> np.ndarray:
    """Sums of a complete binary tree: the root at 1, the children of i at 2i and 2i + 1."""
    width = 1 << max(len(counts) - 1, 0).bit_length()
    sums = np.zeros(2 * width, np.int32)
    sums[width : width + len(counts)] = counts
    while width > 1:
        sums[width // 2 : width] = sums[width : 2 * width].reshape(-1, 2).sum(1)
        width //= 2
    return sums


def _tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """The number of tokens. Long white space goes past the splitting pattern, which fails on it."""
    n = done = 0
    for white in _LONG_WHITE.finditer(text):
        # Its last character belongs to the word that follows.
        end = white.end() - (white.end() < len(text))
        n += len(encoding.encode_ordinary(text[done : white.start()])) + len(encoding._encode_single_piece(text[white.start() : end]))
        done = end
    return n + len(encoding.encode_ordinary(text[done:]))


def _count(encoding: tiktoken.Encoding, text: str) -> int:
    return sum(_tokens(encoding, part) for part in _segments(text))


def _edited(encoding: tiktoken.Encoding, text: str, edits: list[dict], leaves: np.ndarray, sums: np.ndarray) -> tuple[str, int]:
    """The text after its edits and the characters encoded; updates leaves and sums in place.

    An edit touches the leaves from two characters before it to one after it, so that the
    space and letter at every other leaf's start stay as they were. Touched leaves that
    adjoin are encoded together; the first takes their new text and the others become empty.
    """
    width, starts = len(sums) // 2, np.concatenate([[0], np.cumsum(leaves)])
    leaf = lambda at: int(np.searchsorted(starts[1:], at, side="right"))
    regions: list[list] = []
    for edit in sorted(edits, key=lambda e: (e["at"], e["at"] + e["drop"])):
        first = min(leaf(max(edit["at"] - 2, 0)), len(leaves) - 1)
        last = min(leaf(edit["at"] + edit["drop"] + 1), len(leaves) - 1)
        if regions and first <= regions[-1][1]:
            regions[-1][1] = max(last, regions[-1][1])
            regions[-1][2].append(edit)
        else:
            regions.append([first, last, [edit]])
    parts, done, encoded = [], 0, 0
    for first, last, inside in regions:
        parts.append(text[done : starts[first]])
        at, new = starts[first], []
        for edit in inside:
            new += [text[at : max(edit["at"], at)], edit["put"] or ""]
            at = max(at, edit["at"] + edit["drop"])
        done = starts[last + 1]
        region = "".join([*new, text[at:done]])
        parts.append(region)
        encoded += len(region)
        leaves[first : last + 1] = 0
        leaves[first] = len(region)
        for changed in range(first, last + 1):
            node = width + changed
            more = (_count(encoding, region) if changed == first else 0) - sums[node]
            while node:
                sums[node] += more
                node //= 2
    return "".join([*parts, text[done:]]), encoded


def count_tokens(docs: DataFrame, ranks: bytes, split: str = SPLIT) -> DataFrame:
    """``docs`` plus ``n_tokens`` and the segment tree behind it: ``leaves`` and ``sums``.

    ``leaves`` are the lengths of the text's segments in characters, and ``sums`` their
    token counts with those of each subtree. ``ranks`` is the content of a rank file, one
    base64 token and its rank per line. Null texts count as empty; columns with the three
    names are replaced, and all others are kept.
    """
    docs = docs.drop("n_tokens", "leaves", "sums")
    fields = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, split)
        for batch in batches:
            leaves, sums = [], []
            for text in batch.column(fields.index("text")):
                parts = _segments(text.as_py() or "")
                leaves.append([len(p) for p in parts])
                sums.append(_tree([_tokens(encoding, p) for p in parts]))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (leaves, sums)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([int(s[1]) for s in sums], pa.int64()), *lists], [*fields, "n_tokens", "leaves", "sums"])

    return docs.mapInArrow(run, _with(docs, _TREE))


def apply_edits(counted: DataFrame, ranks: bytes, split: str = SPLIT) -> DataFrame:
    """Apply each row's ``edits`` to its text, and bring its count and tree up to date.

    ``edits`` is an array of ``at`` (a character position in the text as it stands),
    ``drop`` (characters to remove there) and ``put`` (text to insert). Overlapping edits
    remove what either removes. Positions past the end append. Only segments that an edit
    touches, with their boundary context, are encoded again; their changes are added up
    the tree. ``n_encoded`` tells how many characters that was. Rows without edits pass
    unchanged; a null text is edited as an empty one.
    """
    counted = counted.drop("n_encoded")
    fields = counted.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, split)
        for batch in batches:
            columns = dict(zip(fields, batch.columns))
            texts, totals, leaves, sums, encoded = [], [], [], [], []
            for text, edits, sizes, tree in zip(columns["text"], columns["edits"], columns["leaves"], columns["sums"]):
                text, sizes, tree, n = text.as_py(), sizes.values.to_numpy().copy(), tree.values.to_numpy().copy(), 0
                if changes := edits.as_py():
                    text = text or ""
                    changes = [{**e, "at": min(e["at"], len(text)), "drop": max(min(e["drop"], len(text) - e["at"]), 0)} for e in changes]
                    text, n = _edited(encoding, text, changes, sizes, tree)
                for out, value in zip((texts, totals, leaves, sums, encoded), (text, int(tree[1]), sizes, tree, n)):
                    out.append(value)
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (leaves, sums)]
            columns |= {"text": pa.array(texts, pa.string()), "n_tokens": pa.array(totals, pa.int64()), "leaves": lists[0], "sums": lists[1]}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(encoded, pa.int64())], [*fields, "n_encoded"])

    return counted.mapInArrow(run, _with(counted, "n_encoded long"))


def _with(df: DataFrame, more: str) -> str:
    """The schema of ``df`` with further columns, all of which may be null."""
    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return ", ".join([*own, more])
