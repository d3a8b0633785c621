"""N-best SentencePiece encoding, and decoding.

The pieces that fit into a text form a lattice.  A forward Viterbi pass gives
the score of the best way to every position; these scores are exact
heuristics for an A-star search from the end of the text back to its start,
so segmentations come out best first and no more states than needed are met.

Pieces do not reach over the start of a word, so each distinct word is
segmented once; the best segmentations of a text combine those of its words.
The forward pass runs over many words at once and also tells what a word's
second choice costs; the search runs for the words whose second choice can be
among the best of a text.
"""

from __future__ import annotations

import heapq
import math
import re
import sys
import zlib
from array import array
from bisect import insort
from collections.abc import Iterable, Iterator
from itertools import chain, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import ship_package

# Segmentations returned for each text.
BEST = 3

# Segmented words that a task remembers.
CACHED_WORDS = 400_000

# Characters of text whose new words are segmented together.
STRETCH = 1_000_000

SPACE = "▁"        # how pieces write a space
_LITERAL = "\ud800"     # stands for that character where the text itself holds it
_BYTE_SCORE = -20.0     # of a byte of a character that no piece covers
_WORD = re.compile(" *[^ ]+| +$")

Segmentation = tuple[float, tuple[int, ...]]


class Lattice(NamedTuple):
    """Pieces that fit into some words, ordered by the place they end at.

    A word of n characters has n + 1 nodes.  ``piece`` is -1 for a character
    that is written as bytes.
    """

    source: np.ndarray   # node a piece starts at
    target: np.ndarray   # node it ends at
    place: np.ndarray    # characters of the word up to its end
    score: np.ndarray
    piece: np.ndarray
    root: np.ndarray     # first node of every word
    leaf: np.ndarray     # last node of every word


class PieceModel:
    """Pieces of a SentencePiece model file with log probabilities.

    A unigram model holds them.  A BPE model only ranks its pieces; their
    probabilities are then taken to follow Zipf's law.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.byte_ids = [i for i in ids if model.is_byte(i)]
        scores = {i: model.get_score(i) for i in plain}
        if min(scores.values()) < -1000:  # ranks of a BPE model
            total = math.log(sum(1 / (rank + 2) for rank in range(len(plain))))
            scores = {i: -math.log(2 - s) - total for i, s in scores.items()}
        self.text = {i: model.id_to_piece(i) for i in plain}
        self.score, self.length = np.zeros(len(ids)), np.zeros(len(ids), np.int64)
        self.finder = ahocorasick.Automaton()
        for i in plain:
            self.score[i], self.length[i] = scores[i], len(self.text[i])
            if SPACE not in self.text[i].lstrip(SPACE):
                self.finder.add_word(self.text[i], i)
        self.finder.make_automaton()
        self._score, self._size = self.score.tolist(), self.length.tolist()
        self.written = {i: text.replace(SPACE, " ").encode() for i, text in self.text.items()}
        self.written |= {i: bytes([value]) for value, i in enumerate(self.byte_ids)}
        self._bytes = pa.array([self.written.get(i, b"") for i in ids], pa.large_binary())
        self._grow_tree({self.text[i]: i for i in self.finder.values()})

    def _grow_tree(self, pieces: dict[str, int]) -> None:
        """The pieces as a tree of their beginnings, in tables that serve many characters at once.

        State 0 is none.  States that lead on come first.
        """
        inner = {text[:size] for text in pieces for size in range(1, len(text))}
        state = {text: i for i, text in enumerate([*inner, *(pieces.keys() - inner)], 1)}
        self._inner = len(inner)
        self._piece = np.array([-1, *[pieces.get(text, -1) for text in state]])
        self._first = np.zeros(sys.maxunicode + 1, np.int32)     # by character
        self._letter = np.zeros(sys.maxunicode + 1, np.int32)    # column of a character in the next table
        letters = sorted({ord(c) for text in state for c in text[1:]})
        self._letter[letters] = np.arange(1, len(letters) + 1)
        self._next = np.zeros((len(inner) + 1, len(letters) + 1), np.int32)
        for text, number in state.items():
            if len(text) == 1:
                self._first[ord(text)] = number
            else:
                self._next[state[text[:-1]], self._letter[ord(text[-1])]] = number

    def _fits(self, code: np.ndarray, leaf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every length from 1: where pieces of this length start, and which; -1 for a character without one."""
        inside = np.ones(len(code), dtype=bool)
        inside[leaf] = False
        letter = self._letter[code]
        letter[leaf] = 0
        start = np.flatnonzero(inside)
        state = self._first[code[start]]
        found = [(start, self._piece[state])]
        while len(start):
            on = np.flatnonzero((state > 0) & (state <= self._inner))
            start = start[on]
            state = self._next[state[on], letter[start + len(found)]]
            piece = self._piece[state]
            hit = np.flatnonzero(piece >= 0)
            found.append((start[hit], piece[hit]))
        return found

    def lattice(self, words: list[str]) -> Lattice:
        """The pieces that fit into the words, for all words at once."""
        sizes = np.array([len(w) for w in words])
        leaf = np.cumsum(sizes + 1) - 1
        root = leaf - sizes
        # Every character stands at the node before it, and a line feed at the last node of a word.
        code = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        found = self._fits(code, leaf)
        count = np.zeros(len(code), np.int64)
        for length, (start, _) in enumerate(found, 1):
            count[start + length] += 1
        place = np.arange(len(code)) - np.repeat(root, sizes + 1)
        order = np.argsort(place.astype(np.int16) if sizes.max() < 1 << 15 else place, kind="stable")
        free = np.empty(len(code), np.int64)  # where the next piece that ends at a node is put
        free[order] = np.cumsum(count[order]) - count[order]
        source, piece = np.empty(count.sum(), np.int64), np.empty(count.sum(), np.int64)
        for length in range(len(found), 0, -1):
            start, which = found[length - 1]
            at = free[start + length]
            source[at], piece[at] = start, which
            free[start + length] += 1
        target = np.repeat(order, count[order])
        score = self.score[piece]
        bare = np.flatnonzero(piece < 0)
        char = code[source[bare]]
        score[bare] = _BYTE_SCORE * (1 + (char > 0x7F).astype(np.int64) + (char > 0x7FF) + (char > 0xFFFF))
        return Lattice(source, target, np.repeat(place[order], count[order]), score, piece, root, leaf)

    def piece_ids(self, piece: int, char: str) -> tuple[int, ...]:
        """Ids that stand for a piece, or for the bytes of a character without one."""
        return (piece,) if piece >= 0 else tuple(self.byte_ids[b] for b in char.replace(_LITERAL, SPACE).encode())

    def segment(self, word: str, count: int) -> list[Segmentation]:
        """The ``count`` best segmentations of a word, best first."""
        edges: list = [[] for _ in range(len(word) + 1)]  # by end, longest piece first: start, score, ids
        for last, piece in self.finder.iter(word):
            edges[last + 1].append((last + 1 - self._size[piece], self._score[piece], (piece,)))
        best = [0.0] * len(edges)
        for end in range(1, len(edges)):
            here, char = edges[end], word[end - 1]
            if not here or here[-1][0] != end - 1:
                ids = self.piece_ids(-1, char)
                here.append((end - 1, _BYTE_SCORE * len(ids), ids))
            best[end] = max([best[start] + score for start, score, _ in here])
        # Every open state leads to a segmentation of exactly its cost, and no two to
        # the same one, so states beyond the number still wanted can be let go.
        # A state holds its pieces as nested pairs; its number settles ties.
        states: list = [(-best[-1], 0, len(word), 0.0, None)]
        number = 0
        out: list[Segmentation] = []
        while states and len(out) < count:
            _, _, at, done, path = states.pop(0)
            if at == 0:
                ids: list[int] = []
                while path:
                    more, path = path
                    ids.extend(more)
                out.append((done, tuple(ids)))
                continue
            for start, score, more in edges[at]:
                cost = -(best[start] + score + done)
                if len(states) + len(out) >= count:
                    if cost >= states[-1][0]:
                        continue
                    states.pop()
                number += 1
                insort(states, (cost, number, start, score + done, (more, path)))
        return out

    def best_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Of every word: the best score, what the second best costs more, and the best one's 32-bit ids."""
        lattice = self.lattice(words)
        best, second, back = forward_scores(lattice)
        at, open_words = lattice.leaf.copy(), np.arange(len(words))
        paths = []
        while len(open_words):  # one piece further back in every word
            edge = back[at[open_words]]
            paths.append((open_words, edge))
            at[open_words] = lattice.source[edge]
            open_words = open_words[at[open_words] > lattice.root[open_words]]
        word, edge = (np.concatenate(x) for x in zip(*paths))
        order = np.lexsort((lattice.target[edge], word))
        word, edge = word[order], edge[order]
        ids = lattice.piece[edge]
        bare = np.flatnonzero(ids < 0)
        if len(bare):
            joined, count = "\n".join(words), np.ones(len(ids), np.int64)
            written = [self.piece_ids(-1, joined[c]) for c in lattice.source[edge[bare]].tolist()]
            count[bare] = [len(w) for w in written]
            word, ids = np.repeat(word, count), np.repeat(ids, count)
            ids[ids < 0] = np.fromiter(chain.from_iterable(written), np.int64)
        ends = 4 * np.searchsorted(word, np.arange(len(words) + 1))
        raw, ends = ids.astype(np.int32).tobytes(), ends.tolist()
        return best[lattice.leaf], (best - second)[lattice.leaf], [raw[a:b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.written.__getitem__, ids)).decode()[1:]

    def decode_all(self, ids: pa.ListArray) -> Iterator[str]:
        """The text of every list of ids."""
        written = self._bytes.take(ids.values)
        ends = np.frombuffer(written.buffers()[1], np.int64)[ids.offsets.to_numpy()].tolist()
        data = memoryview(written.buffers()[2] or b"")
        return (str(data[a:b], "utf-8")[1:] for a, b in zip(ends, ends[1:]))


def forward_scores(lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Viterbi pass: for every node, the best and second best score up to it, and the last piece of the best.

    All words advance together, a character at a time.
    """
    nodes = int(lattice.leaf[-1]) + 1
    best, second = np.zeros(nodes), np.full(nodes, -np.inf)
    back = np.full(nodes, -1)
    if not len(lattice.target):
        return best, second, back
    new = np.flatnonzero(np.append(True, lattice.target[1:] != lattice.target[:-1]))
    size = np.diff(np.append(new, len(lattice.target)))
    steps = np.searchsorted(lattice.place[new], np.arange(1, lattice.place[-1] + 2)).tolist()
    for a, b in zip(steps, steps[1:]):
        low, high = new[a], new[b - 1] + size[b - 1]
        source, score, groups = lattice.source[low:high], lattice.score[low:high], new[a:b] - low
        target = lattice.target[new[a:b]]
        ways = best[source] + score
        top = np.maximum.reduceat(ways, groups)
        equal = np.flatnonzero(ways == np.repeat(top, size[a:b]))[::-1]
        back[lattice.target[low + equal]] = low + equal  # the longest of equally good pieces is stored last
        best[target] = top
        chosen = back[target] - low
        ways[chosen] = second[source[chosen]] + score[chosen]
        second[target] = np.maximum.reduceat(ways, groups)
    return best, second, back


class Encoder:
    """Encodes texts and remembers the words it met."""

    def __init__(self, model: PieceModel, count: int = BEST):
        self.model, self.count = model, count
        # Per word: score and 32-bit ids of its best segmentation, and what the second one costs more.
        self._words: dict[str, tuple[float, bytes, float]] = {}
        # Per word, all its segmentations wanted as (further cost, ids).
        self._choices: dict[str, list[tuple[float, bytes]]] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[list[tuple[float, bytes]]]:
        """The best segmentations of every text, best first: score and 32-bit ids."""
        if len(self._words) >= CACHED_WORDS:
            self._words.clear()
            self._choices.clear()
        split = [_WORD.findall(" " + text) for text in texts]
        new = list(set().union(*split).difference(self._words))
        if new:
            scores, margins, ids = self.model.best_ids([_plain(w) for w in new])
            self._words.update(zip(new, zip(scores.tolist(), ids, margins.tolist())))
        return map(self._combine, split)

    def _ways(self, word: str) -> list[tuple[float, bytes]]:
        if word not in self._choices:
            found = self.model.segment(_plain(word), self.count)
            self._choices[word] = [(found[0][0] - score, array("i", ids).tobytes()) for score, ids in found]
        return self._choices[word]

    def _combine(self, words: list[str]) -> list[tuple[float, bytes]]:
        scores, ids, margins = zip(*map(self._words.__getitem__, words))
        total = math.fsum(scores)
        # Only the words whose second choice costs least can differ among the best.
        margin = np.array(margins)
        loose = min(self.count - 1, len(margin))
        near = np.flatnonzero(margin <= np.partition(margin, loose - 1)[loose - 1]) if loose else []
        places = sorted(i for i in sorted(near, key=margins.__getitem__)[:loose] if margins[i] < math.inf)
        choices = [self._ways(words[i]) for i in places]
        picks = heapq.nsmallest(self.count, (
            (sum(ways[c][0] for ways, c in zip(choices, pick)), pick)
            for pick in product(*[range(len(ways)) for ways in choices])))
        # What lies between those words is the same in all of them.
        between = [b"".join(ids[a:b]) for a, b in zip([0, *(i + 1 for i in places)], [*places, len(ids)])]
        return [(total - cost, b"".join(
            [between[0], *chain.from_iterable((ways[c][1], rest) for ways, c, rest in zip(choices, pick, between[1:]))]))
            for cost, pick in picks]


def _plain(word: str) -> str:
    return word.replace(SPACE, _LITERAL).replace(" ", SPACE)


def _stretches(batch: pa.RecordBatch) -> Iterator[list[tuple[int | None, str]]]:
    """Rows of a batch, about ``STRETCH`` characters at a time."""
    rows, size = [], 0
    for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
        rows.append((doc_id.as_py(), text.as_py() or ""))
        size += len(rows[-1][1])
        if size >= STRETCH:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def encode_best(docs: DataFrame, model_path: str, count: int = BEST, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The ``count`` best segmentations of every text.

    Returns ``doc_id``, ``rank`` from 1, ``score`` (log probability), ``ids``,
    ``ids_crc32`` (little-endian 32-bit ids) and ``exact``, whether the ids
    decode to the text.  A null text is an empty one, which is the piece of a
    space.  Texts with fewer segmentations give fewer rows.  Repeated rows give
    repeated results; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(PieceModel(model_path), count)
        for batch in batches:
            for part in _stretches(batch):
                rows = [(doc_id, rank, score, np.frombuffer(ids, np.int32), text)
                        for (doc_id, text), found in zip(part, encoder.encode(text for _, text in part))
                        for rank, (score, ids) in enumerate(found, 1)]
                ends = np.cumsum([0] + [len(r[3]) for r in rows], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([r[3] for r in rows])))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([r[0] for r in rows], pa.int64()),
                    "rank": pa.array([r[1] for r in rows], pa.int32()),
                    "score": pa.array([r[2] for r in rows], pa.float64()),
                    "ids": ids,
                    "ids_crc32": pa.array([zlib.crc32(r[3]) for r in rows], pa.int64()),
                    "exact": pa.array([text == r[4] for text, r in zip(encoder.model.decode_all(ids), rows)], pa.bool_())})

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, rank int, score double, ids array<int>, ids_crc32 long, exact boolean")
