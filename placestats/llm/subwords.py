"""SentencePiece encoding and decoding with shared prefixes.

A text is cut into marked words, where a mark stands for a space.  The
distinct words of a stretch of texts are sorted, which lays their trie out
depth-first: each word starts with a prefix of the one before, and the
forward pass over that prefix is kept.

The forward pass holds, for every prefix, the last piece of its best
segmentation.  The vocabulary is a merge model, whose best segmentation is
the one that its merges lead to rather than the one with the highest sum of
scores.  It has two properties that make the pass exact: cutting off its last
piece leaves the best segmentation of the shorter prefix, and pieces that
follow each other in it are stable, that is, merging their joint text gives
the same two pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestats.llm.batches import add_columns, quoted, without

MARK = "▁"
#: Marked words: marks and what follows them, or a line break, which no piece has.
WORDS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
BYTES_AT_ONCE = 1 << 21
MOST_KEPT = 300_000


class Vocabulary(NamedTuple):
    """Pieces with their merge scores; ids of the 256 single bytes."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    normal: tuple[bool, ...]
    bytes: tuple[int, ...]


def load(path: str) -> Vocabulary:
    """Read a SentencePiece merge model that has byte pieces and neither
    normalises text nor has pieces that run over a word's end."""
    import sentencepiece

    with open(path, "rb") as f:
        model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    if any(MARK in p.lstrip(MARK) or "\n" in p for p in pieces):
        raise ValueError("pieces run over the ends of words")
    normal = tuple(not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids)
    scores = tuple(model.get_score(i) for i in ids)
    return Vocabulary(tuple(pieces), scores, normal, tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)))


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.ids = {p: i for i, (p, ok) in enumerate(zip(vocabulary.pieces, vocabulary.normal, strict=True)) if ok}
        self.scores, self.bytes = vocabulary.scores, vocabulary.bytes
        self.ends = {p[i:] for p in self.ids for i in range(len(p))}
        self.stable: dict[tuple[str, str], bool] = {}
        self.known: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the highest score first and then the leftmost."""
        parts = list(text)
        while True:
            best, at = -np.inf, -1
            for i in range(len(parts) - 1):
                k = self.ids.get(parts[i] + parts[i + 1])
                if k is not None and self.scores[k] > best:
                    best, at = self.scores[k], i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, before: str, piece: str) -> bool:
        key = before, piece
        ok = self.stable.get(key)
        if ok is None:
            if len(self.stable) >= MOST_KEPT:
                self.stable.clear()
            ok = self.stable[key] = self.merged(before + piece) == [x for x in key if x]
        return ok

    def learn(self, words: set[str]) -> None:
        """Encode the words not known yet, in the order of their trie."""
        if len(self.known) + len(words) > MOST_KEPT:
            self.known = {w: self.known[w] for w in words if w in self.known}
        last, starts = "", [0]  # starts[i]: where the last piece of the prefix of length i begins
        ids, ends, stable = self.ids, self.ends, self.stable
        for word in sorted(words - self.known.keys()):
            shared = 0
            for a, b in zip(last, word, strict=False):
                if a != b:
                    break
                shared += 1
            del starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while start >= 0:
                    piece = word[start:end]
                    if piece not in ends and start < end - 1:
                        start = -1
                        break
                    if piece in ids or start == end - 1:
                        before = word[starts[start] : start]
                        ok = stable.get((before, piece))
                        if self.follows(before, piece) if ok is None else ok:
                            break
                    start -= 1
                if start < 0:
                    raise ValueError(f"no segmentation of {word[:end]!r}")
                starts.append(start)
            last = word
            out: list[int] = []
            end = len(word)
            while end:
                piece = word[starts[end] : end]
                k = ids.get(piece)
                out += [k] if k is not None else [self.bytes[b] for b in reversed(piece.encode())]
                end = starts[end]
            self.known[word] = out[::-1]

    def encode(self, texts: list[str]) -> list[list[int]]:
        words = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(words)))
        return [list(chain.from_iterable(map(self.known.__getitem__, w))) for w in words]


def decoder(vocabulary: Vocabulary) -> Callable[[list[int]], str]:
    """A function from token ids to their text."""
    parts = [p.replace(MARK, " ").encode() if ok else b"" for p, ok in zip(vocabulary.pieces, vocabulary.normal, strict=True)]
    for b, i in enumerate(vocabulary.bytes):
        parts[i] = bytes([b])
    return lambda ids: b"".join(map(parts.__getitem__, ids))[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def tools(vocabulary: Vocabulary) -> tuple[Encoder, Callable[[list[int]], str]]:
    """Encoder and decoder, which a worker keeps from task to task."""
    return Encoder(vocabulary), decoder(vocabulary)


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``tokens``, the ids of the text's pieces, and ``round_trip``,
    whether they decode to the text.  Null and empty texts have no tokens.

    Existing columns of those names are replaced; others pass through.
    """

    def run(texts: pa.Array) -> list:
        (encoder, text_of), out, same = tools(vocabulary), [], []
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
        for start, stop in pairwise(cuts):
            some = [t or "" for t in texts.slice(start, stop - start).to_pylist()]
            for t, ids in zip(some, encoder.encode(some), strict=True):
                same.append(text_of(ids) == t.replace(MARK, " "))
                out.append(np.array(ids, np.int32))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in out])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*out, np.zeros(0, np.int32)]))), pa.array(same, pa.bool_())]

    return add_columns(df, text, "tokens array<int>, round_trip boolean", run)


def decode(df: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text of the tokens; '' for null and no tokens.

    Encoding and decoding gives the text back, except that the mark
    character itself comes back as a space.
    """
    kept = without(df, ["decoded"])
    names = [*kept.columns, "decoded"]

    text_of = decoder(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.columns[-1]
            flat, at = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
            texts = [text_of(flat[i:j].tolist()) for i, j in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(texts, pa.string())], names=names)

    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())])
    return kept.select("*", F.col(quoted(tokens)).alias("_tokens")).mapInArrow(run, schema)
