"""Licence texts and notices inside documents, through a suffix automaton of the licences' words.

One automaton holds every run of words of all known licence texts.  A document streams through it
once; at each word it tells the longest run that ends there and occurs in some licence.  Runs of
some length are chained: matches that follow each other in the document and in one licence text
make a span, with small gaps for names, years and changed words.  A span counts when it covers enough of
the licence text.  Short phrases are found in the same pass, since the automaton knows where each
of them ends.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from avialytics.llm.columns import slices, utf8_rows
from avialytics.llm.licence_texts import LICENCE_TEXTS

# Lower-case letters, digits and everything outside ASCII make words; the rest separates them.
_LETTERS = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32
                 for byte in range(256))
# Bytes of a text split into words at once.
_PIECE = 1 << 20

_SPAN = "struct<label:string,start:long,stop:long,coverage:double>"
_ADDED = f"n_words long, phrases array<{_SPAN}>, licences array<{_SPAN}>, coverage double"


def words(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in lists of bounded size."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        stop = text.find(b" ", start + _PIECE)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


class LicenceAutomaton:
    """Finds runs of words that several texts are made of.

    ``phrases`` maps a phrase to its label; ``texts`` are (label, text) pairs.
    """

    def __init__(self, texts: Sequence[tuple[str, str]], phrases: Mapping[str, str]):
        self.texts = [(label, [word for part in words(text.encode()) for word in part]) for label, text in texts]
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        self._ends: list[set[tuple[int, int]]] = [set()]
        for number, (_, own) in enumerate(self.texts):
            last = 0
            for at, word in enumerate(own):
                last = self._extend(last, word)
                self._ends[last].add((number, at + 1))
        wanted = []
        for phrase, label in phrases.items():
            last, own = 0, [word for part in words(phrase.encode()) for word in part]
            for word in own:
                last = self._extend(last, word)
            wanted.append((label, own))
        # A state holds all places where its runs end, its suffixes' states also those.
        for state in sorted(range(1, len(self._next)), key=self._length.__getitem__, reverse=True):
            self._ends[self._link[state]] |= self._ends[state]
        self._closing = self._phrases_ending(wanted)

    def _extend(self, last: int, word: bytes) -> int:
        """Adds a word after the run that ``last`` stands for; returns the longer run's state."""
        known = self._next[last].get(word)
        if known is not None and self._length[known] == self._length[last] + 1:
            return known
        new = None
        if known is None:
            new = self._state({}, self._length[last] + 1)
            at = last
            while at >= 0 and word not in self._next[at]:
                self._next[at][word] = new
                at = self._link[at]
            if at < 0:
                self._link[new] = 0
                return new
            last, known = at, self._next[at][word]
            if self._length[known] == self._length[last] + 1:
                self._link[new] = known
                return new
        # Runs up to this length now end in more places than longer ones: they get their own state.
        split = self._state(dict(self._next[known]), self._length[last] + 1)
        self._link[split], self._link[known] = self._link[known], split
        while last >= 0 and self._next[last].get(word) == known:
            self._next[last][word] = split
            last = self._link[last]
        if new is None:
            return split
        self._link[new] = split
        return new

    def _state(self, following: dict[bytes, int], length: int) -> int:
        self._next.append(following)
        self._link.append(0)
        self._length.append(length)
        self._ends.append(set())
        return len(self._next) - 1

    def _phrases_ending(self, wanted: list[tuple[str, list[bytes]]]) -> dict[int, list[tuple[int, str]]]:
        """For each state: length and label of the phrases that its longest run ends with."""
        own: dict[int, list[tuple[int, str]]] = {}
        for label, phrase in wanted:
            state = 0
            for word in phrase:
                state = self._next[state][word]
            if phrase:
                own.setdefault(state, []).append((len(phrase), label))
        closing = {}
        for state in range(1, len(self._next)):
            at, found = state, []
            while at > 0:
                found += own.get(at, [])
                at = self._link[at]
            if found:
                closing[state] = found
        return closing

    def matches(self, text: bytes, least: int) -> tuple[int, list[tuple[int, int, str]], list[tuple[int, int, int]]]:
        """Number of words; phrases as (start, stop, label); and runs of at least ``least`` words that can't be
        made longer, as (start, stop, state)."""
        following, link, longest, closing = self._next, self._link, self._length, self._closing
        phrases, runs, state, length, before = [], [], 0, 0, 0
        for part in words(text):
            for at, word in enumerate(part, before):
                to = following[state].get(word)
                if to is None:
                    if not state:
                        continue
                    if length >= least:
                        runs.append((at - length, at, state))
                    while state and word not in following[state]:
                        state = link[state]
                    length, to = longest[state], following[state].get(word)
                    if to is None:
                        continue
                state = to
                length += 1
                if state in closing:
                    phrases += [(at + 1 - size, at + 1, label) for size, label in closing[state] if size <= length]
            before += len(part)
        if length >= least:
            runs.append((before - length, before, state))
        return before, phrases, runs

    def spans(self, runs: list[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int, float]]:
        """Chains of runs as (start, stop, text, coverage), the best for each place where one starts."""
        # For each licence text, the best chains that still can grow, by where in it they end.
        open_: dict[int, dict[int, tuple[int, int, int]]] = {}
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for start, stop, state in runs:
            for text, end in self._ends[state]:
                chains = open_.setdefault(text, {})
                size = stop - start
                best = (size, start, stop)
                for at, (covered, first, last) in list(chains.items()):
                    if start - last > gap:
                        del chains[at]
                        continue
                    shared = max(0, at - (end - size), last - start)
                    if shared < size and at < end:
                        best = max(best, (covered + size - shared, first, stop), key=lambda chain: chain[0])
                if end not in chains or chains[end][0] <= best[0]:
                    chains[end] = best
                covered, first, last = best
                found[text, first] = max(found.get((text, first), (0, 0)), (covered, last))
        return [(first, last, text, covered / len(self.texts[text][1])) for (text, first), (covered, last) in found.items()]

    def licences(self, spans: list[tuple[int, int, int, float]], least_coverage: float) -> list[tuple[str, int, int, float]]:
        """Spans that cover enough of their licence text.  Where some overlap, the one with most licence words stays."""
        enough = [span for span in spans if span[3] >= least_coverage]
        enough.sort(key=lambda span: (-round(span[3] * len(self.texts[span[2]][1])), -span[3], span[:3]))
        starts, kept = [], []
        for first, last, text, coverage in enough:
            at = bisect_left(starts, first)
            if (at == len(kept) or kept[at][1] >= last) and (at == 0 or kept[at - 1][2] <= first):
                starts.insert(at, first)
                kept.insert(at, (self.texts[text][0], first, last, coverage))
        return kept


def find_licences(documents: DataFrame, phrases: Mapping[str, str], texts: Sequence[tuple[str, str]] = LICENCE_TEXTS,
                  least_words: int = 4, gap: int = 12, least_coverage: float = 0.8) -> DataFrame:
    """Adds the licences and phrases that each row's ``text`` holds.

    Words are runs of letters and digits, A-Z in lower case, and of characters outside ASCII.  Added are
    ``n_words``; ``phrases``, every place where all words of one of ``phrases`` (phrase to label) follow each other;
    ``licences``, places that hold at least ``least_coverage`` of one of the licence ``texts``, in matching runs
    of ``least_words`` or more that lie at most ``gap`` words apart; and ``coverage``, the largest share of any
    phrase or licence text found, below that limit too.  A place has ``label``, ``start`` and ``stop`` in
    words from 0, and its ``coverage``.

    Whole texts are read, each by itself; a null one counts as empty.  Columns with the added names are
    replaced.
    """
    documents = documents.drop("n_words", "phrases", "licences", "coverage")
    automaton = documents.sparkSession.sparkContext.broadcast(LicenceAutomaton(texts, phrases))
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("coverage", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton.value
        for batch in (part for whole in batches for part in slices(whole, "text")):
            numbers, known, found, shares = [], [], [], []
            for text in utf8_rows(batch.column("text")):
                number, phrases_at, runs = model.matches(text, least_words)
                spans = model.spans(runs, gap)
                numbers.append(number)
                known.append([{"label": label, "start": start, "stop": stop, "coverage": 1.0}
                              for start, stop, label in phrases_at])
                found.append([dict(zip(("label", "start", "stop", "coverage"), licence))
                              for licence in model.licences(spans, least_coverage)])
                shares.append(1.0 if phrases_at else max((share for *_, share in spans), default=0.0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(numbers, pa.int64()), pa.array(known, pa.list_(span)),
                 pa.array(found, pa.list_(span)), pa.array(shares, pa.float64())],
                names=[*batch.schema.names, "n_words", "phrases", "licences", "coverage"])

    return documents.mapInArrow(scan, T.StructType([*documents.schema, *T.StructType.fromDDL(_ADDED)]))
