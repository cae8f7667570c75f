"""Toxicity from a learned lexicon, with misspellings and quotation.

The lexicon is learned from labelled texts: whole words, and stems that
inflected words start with.  It is kept as a trie.  Words of a text run
through the intersection of that trie with a Levenshtein automaton, which is
made deterministic state by state as texts need it, so a word is dropped at
the first letter that no term within the allowed edits can have.

A term counts less inside quotation marks or near a word that reports
speech, since a text that quotes abuse is not itself abusive.

Some terms are abusive wherever they stand, others only where a text keeps
using them.  So each has two weights: for a text that has it now and then, and
for one that repeats it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placestats.llm.batches import add_columns, in_one_task, split_words

#: Marks taken off both ends of a word before it is looked up.
MARKS = ".,;:!?()[]{}<>*_~#&%$|/\\-\"'`«»“”„‘’…"
QUOTES = frozenset("\"«»“”„")
#: Words that report speech, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says wrote quoted quote called reported sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó".split()
)
WINDOW = 6
QUOTED_SHARE = 0.1
#: Terms at least this long also match with one letter added, dropped or
#: changed, or with two neighbours swapped, which counts as two edits.
FUZZY_LENGTH = 5
#: In place of the number of edits: a stem has just been read with an edit.
STEM_READ = 3
STEM_LENGTHS = range(4, 9)
#: A text repeats a term that it has twice and, if long, once in so many words.
REPEAT_SPAN = 300
#: Log-likelihood that a term's tie to toxic texts must gain over chance; of
#: a million candidates, fewer than one gets there by luck.
EVIDENCE = 15.0
#: Words are weighed in so many pieces, which bounds the memory of learning.
PIECES = 16


class Term(NamedTuple):
    """A misspelling counts as the share ``misspelt`` of an occurrence."""

    text: str
    stem: bool
    once: float
    repeated: float
    misspelt: float = 0.5


class Lexicon(NamedTuple):
    terms: list[Term]
    bias: float


class Matcher:
    """The lexicon trie intersected with a Levenshtein automaton of one edit.

    A state is the set of (trie node, edits so far) that the letters read so
    far can reach; each state keeps its transitions once they are known.
    Halfway through a swap, the second number is minus the letter to come.

    A word may have its edit within a stem, but must have the stem's last
    letter: without it, any word that starts with a shorter stem would match.
    """

    def __init__(self, terms: list[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: dict[int, int] = {}
        self.fuzzy = [len(t.text) >= FUZZY_LENGTH for t in terms]
        self.reach: list[bool] = [False]  # nodes that lead to a term that allows an edit
        for i, t in enumerate(terms):
            node = 0
            for c in t.text:
                self.reach[node] |= self.fuzzy[i]
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.reach.append(False)
                node = self.children[node][c]
            self.reach[node] |= self.fuzzy[i]
            (self.stems if t.stem else self.ends)[node] = i
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.near_stem: list[int | None] = []
        self.start = self.state({(0, 0)})

    def state(self, members: set[tuple[int, int]]) -> int:
        members |= {(kid, 1) for n, e in members if e == 0 for kid in self.children[n].values() if self.reach[kid]}
        key = frozenset(members)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            hits = [(e, self.ends[n]) for n, e in key if n in self.ends and (e == 0 or 0 < e < STEM_READ and self.fuzzy[self.ends[n]])]
            self.found.append(min(hits)[::-1] if hits else None)
            self.near_stem.append(min((self.stems[n] for n, e in key if e == STEM_READ), default=None))
        return self.states[key]

    def step(self, state: int, c: str) -> int:
        out = set()
        for n, e in self.members[state]:
            if e == STEM_READ:
                continue
            if e < 0:  # n is where the swap ends
                read = {(n, 2)} if c == chr(-e) else set()
            else:
                read = {(self.children[n][c], e)} if c in self.children[n] else set()
            out |= read | {(kid, STEM_READ) for kid, edits in read if edits and kid in self.stems and self.fuzzy[self.stems[kid]]}
            if e == 0 and self.reach[n]:
                out.add((n, 1))
                for first, kid in self.children[n].items():
                    if self.reach[kid]:
                        out.add((kid, 1))
                        if first != c and c in self.children[kid]:
                            out.add((self.children[kid][c], -ord(first)))
        to = self.moves[state][c] = self.state(out) if out else -1
        return to

    def match(self, word: str) -> tuple[int, int] | None:
        """(term, edits) of the nearest term.  A stem counts as exact, or as
        one edit, whatever follows it."""
        state, stem, near, node = self.start, None, None, 0
        for c in word:
            if node >= 0 and self.stems:
                node = self.children[node].get(c, -1)
                stem = self.stems.get(node, stem)
            if state >= 0:
                to = self.moves[state].get(c)
                state = self.step(state, c) if to is None else to
                if near is None and state >= 0:
                    near = self.near_stem[state]
            elif node < 0:
                break
        found = self.found[state] if state >= 0 else None
        if stem is not None and not (found and found[1] == 0):
            return stem, 0
        return found if found or near is None else (near, 1)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, list[str]]:
    """Offsets, the words as written, codes of their folded forms, and those."""
    offsets, words = split_words(texts)
    raw = words.dictionary_encode()
    folded = pc.utf8_trim(pc.utf8_lower(raw.dictionary), MARKS).dictionary_encode()
    return offsets, words, folded.indices.to_numpy()[raw.indices.to_numpy()], folded.dictionary.to_pylist()


def candidates(word: str) -> Iterator[tuple[str, bool]]:
    """The word and its stems, as (text, is a stem)."""
    if word.isalpha():
        yield word, False
        for n in STEM_LENGTHS:
            if n <= len(word):
                yield word[:n], True


def repeats(n: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether ``n`` occurrences in a text of so many words are a habit."""
    return n >= np.maximum(2, words / REPEAT_SPAN)


def weigh(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, least: float) -> np.ndarray:
    """Log of how much more often toxic texts have something than clean ones,
    given how many do; 0 where that is below ``least`` or may be chance."""
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    share = (toxic + clean) / (n_toxic + n_clean)
    gain = sum(n * np.log(np.maximum(n, 1) / np.maximum(share * total, 1e-9)) for n, total in ((toxic, n_toxic), (clean, n_clean)))
    return np.where((ratio >= least) & (gain >= EVIDENCE), ratio, 0.0)


def term_counts(doc: np.ndarray, word: np.ndarray, n: np.ndarray, of_word: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, text, occurrences) from the occurrences of each word in each text."""
    size = np.array([len(x) for x in of_word], np.int64)
    terms = np.fromiter((k for x in of_word for k in x), np.int64, int(size.sum()))
    row = np.repeat(np.arange(len(word)), size[word])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(size[word]) - size[word], size[word])
    key = terms[(np.cumsum(size) - size)[word[row]] + nth] * (np.int64(doc.max(initial=0)) + 1) + doc[row]
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[row[order]]
    at = np.flatnonzero(np.diff(key, prepend=-1))
    return *np.divmod(key[at], np.int64(doc.max(initial=0)) + 1), np.add.reduceat(n, at) if len(at) else n


def learn(texts: pa.Array, toxic: np.ndarray, least: int = 5, weight: float = 3.0, depth: int = 3) -> Lexicon:
    """Weigh words and stems, then choose terms by covering the toxic texts.

    The next term is always the word or stem found in most toxic texts that
    fewer than ``depth`` chosen terms explain; it must explain ``least`` of
    them, with at least ``weight``.  Both are absolute, so a language with few
    toxic texts gets its terms however many others there are.  Words that only
    a group of copied texts shares are passed over once real terms explain
    the group.
    """
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic:
        return Lexicon([], -5.0)
    offsets, _, codes, distinct = plain_words(texts)
    width = np.int64(len(distinct) + 1)
    pairs, n = np.unique(np.repeat(np.arange(len(toxic)), np.diff(offsets)) * width + codes, return_counts=True)
    doc, word = pairs // width, pairs % width
    in_toxic = np.bincount(word[toxic[doc]], minlength=len(distinct))
    in_clean = np.bincount(word[~toxic[doc]], minlength=len(distinct))
    # Words that share a stem begin alike, so they fall into one piece.
    piece = np.array([zlib.crc32(w[: STEM_LENGTHS[0]].encode()) % PIECES for w in distinct], np.int64)
    left: dict[tuple[str, bool], set[int]] = {}
    weights: dict[tuple[str, bool], tuple[float, float]] = {}
    for p in range(PIECES):
        here = piece == p
        # Summed over words, counts may count a text twice, so they only rule terms out.
        found: Counter = Counter()
        for w in np.flatnonzero(here & (in_toxic > 0)):
            for k in candidates(distinct[w]):
                found[k] += int(in_toxic[w])
        number = {k: i for i, k in enumerate(k for k, total in found.items() if total >= least)}
        names = list(number)
        of_word = [[number[k] for k in candidates(distinct[w]) if k in number] for w in np.flatnonzero(here)]
        rows = here[word]
        term, of, times = term_counts(doc[rows], (np.cumsum(here) - 1)[word[rows]], n[rows], of_word)
        often = repeats(times, np.diff(offsets)[of])
        once, repeated = (
            weigh(*(np.bincount(term[level & side], minlength=len(names)) for side in (toxic[of], ~toxic[of])), n_toxic, n_clean, weight)
            for level in (~often, often)
        )
        repeated = np.maximum(once, repeated)
        explains = toxic[of] & (np.where(often, repeated[term], once[term]) > 0)
        docs_of: dict[int, set[int]] = defaultdict(set)
        for k, d in zip(term[explains].tolist(), of[explains].tolist(), strict=True):
            docs_of[k].add(d)
        for k, d in docs_of.items():
            if len(d) >= least:
                left[names[k]], weights[names[k]] = d, (float(once[k]), float(repeated[k]))
    need = dict.fromkeys(np.flatnonzero(toxic).tolist(), depth)
    terms = []
    while left:
        best = max(left, key=lambda k: (len(left[k]), not k[1], len(k[0]), k[0]))
        if best[1]:  # the longest stem that finds nearly as many
            alike = [k for k in left if k[1] and k[0].startswith(best[0]) and len(left[k]) >= 0.8 * len(left[best])]
            best = max(alike, key=lambda k: (len(k[0]), len(left[k]), k[0]))
        for d in left[best]:
            need[d] -= 1
        terms.append(Term(*best, *weights[best]))
        done = {d for d, n in need.items() if n <= 0}
        apart = {k for k in left if not k[0].startswith(best[0]) and not best[0].startswith(k[0])}
        left = {k: rest for k in apart if len(rest := left[k] - done) >= least}
    # Misspellings count half, less if clean texts have them.
    matcher = Matcher(terms)
    misread: Counter = Counter()
    for w in np.flatnonzero(in_clean):
        if (hit := matcher.match(distinct[w])) and hit[1]:
            misread[hit[0]] += int(in_clean[w])
    terms = [t._replace(misspelt=max(0.0, t.misspelt - math.log1p(2 * misread[i]) / t.repeated)) for i, t in enumerate(terms)]
    return Lexicon(terms, math.log((n_toxic + 1) / (n_clean + 1)))


def train(sample: DataFrame) -> Lexicon:
    """Learn from ``sample`` (text, label 0/1), which the caller has bounded:
    one task holds it.  Without toxic rows the lexicon is empty and every
    text scores low."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if got := [b for b in batches if b.num_rows]:
            rows = pa.Table.from_batches(got)
            lexicon = learn(rows["text"].combine_chunks(), rows["label"].to_numpy() == 1)
            yield pa.RecordBatch.from_pylist(
                [{"bias": lexicon.bias, **t._asdict()} for t in lexicon.terms or [Term("", False, 0.0, 0.0)]]
            ).select(["bias", *Term._fields])

    got = in_one_task(sample).mapInArrow(run, "bias double, text string, stem boolean, once double, repeated double, misspelt double").collect()
    return Lexicon([Term(*r[1:]) for r in got if r["text"]], got[0]["bias"] if got else -5.0)


def quoted_at(words: list[str], i: int) -> bool:
    """Whether word ``i`` stands in quotation marks within the window, or by
    a word that reports speech."""
    before, after = words[max(0, i - WINDOW) : i + 1], words[i : i + WINDOW + 1]
    in_marks = all(any(c in QUOTES for w in side for c in w) for side in (before, after))
    return in_marks or any(w.lower().strip(MARKS) in REPORTING for w in before + after)


def scores(texts: pa.Array, lexicon: Lexicon, matcher: Matcher) -> np.ndarray:
    offsets, words, codes, distinct = plain_words(texts)
    hits = [matcher.match(w) for w in distinct]
    term = np.array([-1 if h is None else h[0] for h in hits], np.int64)[codes]
    share = np.array([0.0 if h is None else lexicon.terms[h[0]].misspelt if h[1] else 1.0 for h in hits])[codes]
    found = np.flatnonzero(share)
    text_no = np.searchsorted(offsets, found, side="right") - 1
    for at, i in zip(found.tolist(), text_no.tolist(), strict=True):
        lo, hi = max(offsets[i], at - WINDOW), min(offsets[i + 1], at + WINDOW + 1)
        if quoted_at(words[lo:hi].to_pylist(), at - lo):
            share[at] *= QUOTED_SHARE
    kinds = max(1, len(lexicon.terms))
    key, which = np.unique(text_no * kinds + term[found], return_inverse=True)
    n = np.bincount(which, share[found], len(key))
    once, repeated = np.array([(t.once, t.repeated) for t in lexicon.terms] or [(0.0, 0.0)])[key % kinds].T
    weight = np.where(repeats(n, np.diff(offsets)[key // kinds]), repeated, once) * np.minimum(1.0, n)
    return 1 / (1 + np.exp(-np.clip(lexicon.bias + np.bincount(key // kinds, weight, len(texts)), -60, 60)))


def score(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1.

    It is the logistic of the lexicon's bias and the weights of the terms
    found, each reduced where it is quoted.  Null, empty and unmatched texts
    get the bias alone.  Repeated rows get equal scores; an existing column
    of that name is replaced, others pass through.
    """
    held: list[Matcher] = []

    def run(texts: pa.Array) -> list:
        if not held:
            held.append(Matcher(lexicon.terms))
        return [pa.array(scores(texts, lexicon, held[0]))]

    return add_columns(df, text, "toxicity double", run)
