"""SentencePiece models: their piece table, and how many and which pieces a word has.

Texts are handled word by word. A word starts with its blanks, written as
``▁``; no piece may reach over the start of a word, which holds for models
trained with words split at blanks.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import sentencepiece

UNIGRAM, BPE = 1, 2
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
WORD = re.compile("▁*[^▁]+|▁+")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value

    while at < len(data):
        key = number()
        size = {0: None, 1: 8, 5: 4}.get(key & 7) if key & 7 != 2 else number()
        if size is None:
            yield key >> 3, number()
        else:
            at += size
            yield key >> 3, data[at - size : at]


class PieceModel:
    """A model file's pieces, and the exact segmentation of single words."""

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: list[str] = []
        self.scores: list[float] = []
        self.bytes: dict[int, int] = {}
        self.ids: dict[str, int] = {}
        self.unknown, self.kind = 0, UNIGRAM
        with open(path, "rb") as file:
            for field, value in _fields(file.read()):
                if field == 1:
                    self._add(dict(_fields(value)))
                elif field == 2:
                    self.kind = dict(_fields(value)).get(3, UNIGRAM)
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("the model is neither of the unigram nor of the BPE kind")
        if any(re.search("[^▁]▁", p) for p in self.ids):
            raise ValueError("the model has pieces that reach over the start of a word")
        self.no_match = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, (len(piece), i))
        self.matcher.make_automaton()
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.fits = lru_cache(200_000)(self._fits)
        self.counts: dict[str, int] = {}

    def _add(self, entry: dict) -> None:
        piece, kind = entry[1].decode(), entry.get(3, _NORMAL)
        i = len(self.pieces)
        self.pieces.append(piece)
        self.scores.append(struct.unpack("<f", entry[2])[0] if 2 in entry else 0.0)
        if kind == _USER:
            raise ValueError("user-defined pieces are not supported")
        if kind == _BYTE:
            self.bytes[int(piece[3:5], 16)] = i
        elif kind == _UNKNOWN:
            self.unknown = i
        elif kind == _NORMAL:
            self.ids[piece] = i

    def _merged(self, text: str) -> list[str]:
        """Join the neighbours of the best-scored piece, the leftmost first, until none is left."""
        parts = list(text)
        while True:
            pairs = ((self.scores[self.ids[a + b]], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids)
            best = max(pairs, default=None)
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = ["".join(parts[-best[1] : 2 - best[1]])]

    def _fits(self, left: str, right: str) -> bool:
        """Whether BPE leaves these two pieces, side by side, as they are."""
        return self._merged(left + right) == ([left, right] if left else [right])

    def _path(self, word: str) -> list[int]:
        """For every end, where the last piece before it starts."""
        ends: list[list[tuple[int, int | None]]] = [[] for _ in range(len(word) + 1)]
        for last, found in self.matcher.iter(word):  # the longest first
            ends[last + 1].append(found)
        back, best = [0] * len(ends), [0.0] * len(ends)
        for end in range(1, len(ends)):
            if word[end - 1] not in self.ids:
                ends[end].append((1, None))
            if self.kind == BPE:
                for length, _ in ends[end]:
                    start = end - length
                    if self.fits(word[back[start] : start], word[start:end]):
                        back[end] = start
                        break
            else:
                totals = [best[end - n] + (self.no_match if i is None else self.scores[i]) for n, i in ends[end]]
                best[end] = max(totals)
                back[end] = end - ends[end][totals.index(best[end])][0]
        return back

    def parts(self, word: str) -> list[str]:
        """Cut a word between neighbours that no piece holds side by side.

        No piece reaches over such a cut, so each part is segmented by itself.
        Texts have far fewer distinct parts than words: punctuation comes off.
        """
        if not self.bytes:  # a run of unknown characters is one piece, so it stays whole
            return [word]
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def split(self, word: str) -> list[str]:
        """The word's pieces; a character that no piece matches stands alone.

        Every end of a prefix keeps one last piece. In a unigram model that is
        the one with the best total score, the longest on ties. In a BPE model
        it is the only one that stays next to the last piece before it.
        """
        back = self._path(word)
        parts, end = [], len(word)
        while end:
            parts.append(word[back[end] : end])
            end = back[end]
        return parts[::-1]

    def spelled(self, parts: list[str]) -> list[int]:
        """Ids of pieces; unknown characters become their bytes, or one unknown piece for a run of them."""
        out: list[int] = []
        for part in parts:
            if part in self.ids:
                out.append(self.ids[part])
            elif self.bytes:
                out.extend(self.bytes[b] for b in part.encode("utf-8", "surrogatepass"))
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def spellings(self) -> list[bytes]:
        """What each piece adds to a text, then the same for pieces that start one: these lose a blank."""
        plain = [p.replace("▁", " ").encode() if p in self.ids else b"" for p in self.pieces]
        first = [p.removeprefix(b" ") for p in plain]
        for found in (plain, first):
            found[self.unknown] = self.library.decode([self.unknown]).encode()
            for byte, i in self.bytes.items():
                found[i] = bytes([byte])
        return plain + first

    def count(self, text: str) -> int:
        """Number of pieces of a text."""
        words = WORD.findall(self.library.normalize(text))
        if len(self.counts) > 1_000_000:
            self.counts.clear()
        for word in set(words).difference(self.counts):
            parts = self.parts(word)
            for part in parts:
                if part not in self.counts:
                    self.counts[part] = len(self.spelled(self.split(part)))
            self.counts[word] = sum(map(self.counts.__getitem__, parts))
        return sum(map(self.counts.__getitem__, words))


@lru_cache(1)
def load_model(path: str) -> PieceModel:
    """The model of a file, kept by each worker for its next tasks."""
    return PieceModel(path)
