"""BPE encoding and decoding by tree concatenation.

A text falls into pieces (words, digits, runs of signs) that no token crosses.
Each distinct piece of a batch is encoded once, and all of them are merged at
the same time as segments of one array.

Long pieces, such as text without spaces, are halved again and again.  All
halves are encoded side by side and then joined level by level.  At each join
a window around the seam is encoded anew and doubled until its first token and
its last token are those that the two sides had there.  The result is then
exact: an encoding is right when every two neighbouring tokens would also be
encoded as themselves, and each neighbouring pair lies within the window or
within one side.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from placestats.llm.batches import add_columns, quoted, split_words, without

#: Symbols of a piece that are merged without halving it.
LEAF = 64
#: Tokens taken from either side of a seam at first.
WINDOW = 4
BATCH_BYTES = 1 << 22
_NONE = np.int64(1) << 40


class Vocabulary(NamedTuple):
    """``tokens`` by id; ``merges`` (left, right, result) in order of rank;
    ``special`` texts that are one token wherever they stand; the pattern of
    pieces; the ids of each byte within a piece and at its end; and the file's
    own rules for lower case and pieces."""

    tokens: tuple[str, ...]
    merges: np.ndarray
    special: dict[str, int]
    pieces: str
    inner: np.ndarray
    final: np.ndarray
    rules: Tokenizer


def byte_letters() -> list[str]:
    """The letter that stands for each byte in token names: the byte's own
    Latin-1 character if it can be seen, else the next one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in seen else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """Read a lower-casing byte-level merge vocabulary with word-end marks."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    model, split = content["model"], content["pre_tokenizer"]["pretokenizers"][0]
    steps = [n["type"] for n in content["normalizer"]["normalizers"]]
    end = model["end_of_word_suffix"]
    if steps != ["NFC", "Replace", "Lowercase"] or not end or model["continuing_subword_prefix"] or content["decoder"]:
        raise ValueError("not a vocabulary of lower-case words with end marks")
    ids = model["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    names = {i: t for t, i in (ids | special).items()}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
    if len(np.unique(merges[:, 2])) != len(merges):
        raise ValueError("a token has several merges")
    letters = byte_letters()
    inner, final = np.array([ids[c] for c in letters]), np.array([ids[c + end] for c in letters])
    tokens = tuple(names.get(i, "") for i in range(max(names) + 1))
    return Vocabulary(tokens, merges, special, split["pattern"]["Regex"], inner, final, Tokenizer.from_file(path))


class Ragged(NamedTuple):
    """Rows of different lengths in one array."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Ragged:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]))

    def take(self, at: np.ndarray) -> Ragged:
        rows = pa.LargeListArray.from_arrays(self.offsets, self.values).take(pa.array(at))
        return Ragged(rows.flatten().to_numpy(), np.concatenate([[0], np.cumsum(np.diff(self.offsets)[at])]))

    def row(self, i: int) -> np.ndarray:
        return self.values[self.offsets[i] : self.offsets[i + 1]]


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.special, self.inner, self.final = vocabulary.special, vocabulary.inner, vocabulary.final
        self.pieces, self.rules = regex.compile(f"\n|{vocabulary.pieces}"), vocabulary.rules
        marks = "|".join(map(re.escape, vocabulary.special)) or "$^"
        self.marks, self.unusual = re.compile(f"({marks})"), f"[^!-~¡-˿]|{marks}"
        self.base = len(vocabulary.tokens)
        keys = vocabulary.merges[:, 0] * self.base + vocabulary.merges[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, vocabulary.merges[:, 2]
        self.width = np.ones(self.base, np.int64)  # symbols of a token
        for a, b, c in vocabulary.merges.tolist():
            self.width[c] = self.width[a] + self.width[b]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def merge(self, rows: Ragged) -> Ragged:
        """Merge every row: its lowest-ranked pair at all places, from the
        left, until no pair has a merge.

        A merge comes after those that make its tokens, so merging one place
        never makes a pair that goes before the other places.
        """
        symbols, sizes = rows.values.copy(), np.diff(rows.offsets)
        row = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), _NONE)
        inside = np.flatnonzero(row[1:] == row[:-1])
        rank[inside] = self.rank(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(row))))
            live = lowest < _NONE
            if not live.all():
                done.append((row[~live], symbols[~live]))
                symbols, row, rank, lowest = symbols[live], row[live], rank[live], lowest[live]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            # Equal symbols in a row, as in aaa, are paired from the left.
            first = np.concatenate([[True], np.diff(hit) > 1])
            hit = hit[(hit - np.maximum.accumulate(np.where(first, hit, 0))) % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            now = np.cumsum(keep)[hit] - 1
            symbols, row, rank = symbols[keep], row[keep], rank[keep]
            changed = np.concatenate([now, now[now > 0] - 1])
            last = np.append(row[1:] != row[:-1], True)[changed]
            rank[changed[last]] = _NONE
            changed = changed[~last]
            rank[changed] = self.rank(symbols[changed], symbols[changed + 1])
        if not done:
            return rows
        row, symbols = np.concatenate([r for r, _ in done]), np.concatenate([s for _, s in done])
        order = np.argsort(row, kind="stable")
        return Ragged(symbols[order], np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(sizes)))]))

    def merge_long(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """Encode halves of halves at once, then join them level by level."""
        levels = [[(i, 0, len(r)) for i, r in enumerate(rows)]]
        while any(b - a > LEAF for _, a, b in levels[-1]):
            levels.append([s for i, a, b in levels[-1] for s in ([(i, a, (a + b) // 2), (i, (a + b) // 2, b)] if b - a > LEAF else [(i, a, b)])])
        leaves = self.merge(Ragged.of([rows[i][a:b] for i, a, b in levels[-1]]))
        made = {span: leaves.row(k) for k, span in enumerate(levels[-1])}
        for level in reversed(levels[:-1]):
            seams = {(i, a, b): (made[i, a, (a + b) // 2], made[i, (a + b) // 2, b]) for i, a, b in level if (i, a, b) not in made}
            reach = WINDOW
            while seams:
                spans = []
                for (i, a, b), (left, right) in seams.items():
                    middle = (a + b) // 2
                    spans.append(rows[i][middle - self.width[left[-reach:]].sum() : middle + self.width[right[:reach]].sum()])
                windows = self.merge(Ragged.of(spans))
                again = {}
                for k, (span, (left, right)) in enumerate(seams.items()):
                    new = windows.row(k)
                    left_agrees = len(left) <= reach or new[0] == left[-reach]
                    right_agrees = len(right) <= reach or new[-1] == right[reach - 1]
                    if left_agrees and right_agrees:
                        made[span] = np.concatenate([left[:-reach], new, right[reach:]])
                    else:
                        again[span] = left, right
                seams, reach = again, reach * 2
        return [made[i, 0, len(r)] for i, r in enumerate(rows)]

    def split_unusual(self, word: str) -> list[str]:
        """Pieces of a word that has special tokens or characters beyond Latin.

        Which of those are letters depends on the version of Unicode that the
        vocabulary's library knows, so the library lower-cases and cuts them.
        """
        out = []
        for part in self.marks.split(word):
            if part in self.special:
                out.append(part)
            else:
                low = self.rules.normalizer.normalize_str(part)
                out += [low[a:b] for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(low)]
        return out

    def split(self, words: pa.Array) -> tuple[pa.Array, Ragged]:
        """The distinct pieces of words without white space, and each word's
        numbers among them."""
        unusual = pc.match_substring_regex(words, self.unusual)
        found = self.pieces.findall("\n".join([*words.filter(pc.invert(unusual)).to_pylist(), ""]).lower())
        rest = [[*self.split_unusual(w), "\n"] for w in words.filter(unusual).to_pylist()]
        pieces = pa.array([*found, *chain.from_iterable(rest)], pa.string())
        end = pc.equal(pieces, "\n").to_numpy(zero_copy_only=False)
        pieces = pieces.filter(pa.array(~end)).dictionary_encode()
        ends = np.cumsum(~end)[end]
        rows = Ragged(pieces.indices.to_numpy().astype(np.int64), np.concatenate([[0], ends]))
        # Usual words came first; back to the order of the words.
        order = np.argsort(unusual.to_numpy(zero_copy_only=False), kind="stable")
        return pieces.dictionary, rows.take(np.argsort(order))

    def encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Token ids of distinct pieces."""
        sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(pieces.cast(pa.binary()).to_pylist()), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        rows = Ragged(symbols, np.concatenate([[0], ends]))
        special = pc.is_in(pieces, value_set=pa.array(list(self.special), pa.string())).to_numpy(zero_copy_only=False)
        single, long = np.flatnonzero(special), np.flatnonzero(~special & (sizes > LEAF))
        short = np.flatnonzero(~special & (sizes <= LEAF))
        merged = self.merge(rows.take(short))
        others = Ragged.of([*self.merge_long([rows.row(i) for i in long]), *([self.special[pieces[i].as_py()]] for i in single)])
        made = Ragged(np.concatenate([merged.values, others.values]), np.concatenate([merged.offsets, merged.offsets[-1] + others.offsets[1:]]))
        return made.take(np.argsort(np.concatenate([short, long, single])))

    def encode(self, texts: pa.Array) -> Ragged:
        """Token ids of every text; none for a null text."""
        offsets, words = split_words(texts)
        seen = words.dictionary_encode()
        pieces, of_word = self.split(seen.dictionary)
        # Tokens of a word are those of its pieces, and so on up to the texts.
        flat = self.encode_pieces(pieces).take(of_word.values)
        by_word = Ragged(flat.values, flat.offsets[of_word.offsets])
        all_words = by_word.take(seen.indices.to_numpy())
        return Ragged(all_words.values, all_words.offsets[offsets])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder, which a worker keeps from task to task."""
    return Encoder(load(path))


@lru_cache(maxsize=1)
def names(path: str) -> pa.Array:
    return pa.array(load(path).tokens)


def tokens_of(texts: pa.Array, path: str) -> pa.ListArray:
    """Token ids of a batch of texts."""
    parts, size = [], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        ids = encoder(path).encode(texts.slice(a, b - a))
        parts.append(pa.ListArray.from_arrays(pa.array(ids.offsets, pa.int32()), pa.array(ids.values, pa.int32())))
    return pa.concat_arrays(parts)


def text_of(ids: pa.ListArray, path: str) -> pa.Array:
    """The names of each row's tokens, joined by spaces."""
    flat = names(path).take(ids.flatten())
    sizes = pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False)
    rows = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), flat)
    return pc.binary_join(rows, " ")


def encode(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``tokens``, the ids of the text in the vocabulary file ``path``.

    Null texts and texts of white space have no tokens.  An existing column of
    that name is replaced; others pass through.
    """
    return add_columns(df, text, "tokens array<int>", lambda texts: [tokens_of(texts, path)])


def decode(df: DataFrame, path: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the names of the tokens joined by spaces; '' for null
    and no tokens.  The vocabulary keeps neither case nor white space, so this
    shows the tokens rather than the text they came from."""
    kept = without(df, ["decoded"])
    columns = [*kept.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], text_of(b.columns[-1], path)], names=columns)

    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())])
    return kept.select("*", F.col(quoted(tokens)).alias("_tokens")).mapInArrow(run, schema)
