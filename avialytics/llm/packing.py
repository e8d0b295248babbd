"""Packing of tokenised documents into training sequences of equal cost.

Documents are tokenised and packed where they are read, so nothing is shuffled.  A task
gathers documents up to a bounded number of tokens, then deals them out: longest first,
each to the sequence that is cheapest so far and still has room, where a document of n
tokens costs ``linear * n + quadratic * n * n`` (matrix products grow with tokens,
attention with their square).  Documents longer than a sequence fill whole ones first.
Where no sequence has room for a piece, it is cut, so only the last tokens of a group
leave padding.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from avialytics.llm.columns import slices

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
# Unicode white space, as the tokenizer's own split pattern has it.
_SPACE = "\t-\r \x85\xa0  -     　"
_ODD_SPACE = re.compile(f" (?:[{_SPACE}]|$)")
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words that a worker remembers at once.  It keeps them between tasks, so they take memory from other work.
_MOST_WORDS = 1 << 18


class WordTokenizer:
    """Token ids of whole texts for a byte-level BPE tokenizer file, by remembering words.

    Such a tokenizer never joins a space with the letter before it, so a text can be cut
    before each space that precedes a word, and every distinct word is encoded once.
    """

    def __init__(self, definition: str):
        self._whole = Tokenizer.from_str(definition)
        model = json.loads(definition)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
        self._special = [token["content"] for token in model.get("added_tokens", [])]
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in model["model"]["vocab"].items()
                 if token not in self._special}
        self._words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids = np.zeros(1 << 20, np.uint32)
        self._starts, self._used = np.zeros(_MOST_WORDS + 1, np.int64), 0

    def _learn(self, words: list[str]) -> None:
        for word in words:
            if any(special in word for special in self._special):
                ids = self._whole.encode(word, add_special_tokens=False).ids
            else:
                ids = self._words.encode_ordinary(word)
            while self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            self._ids[self._used:self._used + len(ids)] = ids
            self._used += len(ids)
            self._number[word] = len(self._number)
            self._starts[len(self._number)] = self._used

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        if _ODD_SPACE.search(text):
            words = _PIECE.findall(text)
        else:
            first, *words = text.split(" ")
            words = [first, *map(" ".__add__, words)] if first else list(map(" ".__add__, words))
        parts = []
        for start in range(0, len(words), _MOST_WORDS // 2):
            parts.append(self._encode_words(words[start:start + _MOST_WORDS // 2]))
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def _encode_words(self, words: list[str]) -> np.ndarray:
        unknown = set(words).difference(self._number)
        if unknown:
            if len(self._number) + len(unknown) > _MOST_WORDS:
                self._forget()
                unknown = set(words)
            self._learn(sorted(unknown))
        numbers = np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))
        starts = self._starts[numbers]
        lengths = self._starts[numbers + 1] - starts
        ends = np.cumsum(lengths)
        return self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def balanced(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 4096
             ) -> list[tuple[int, int, int, int]]:
    """Deals documents of the given lengths out to as few sequences as hold them.

    Returns ``(document, start, length, sequence)``, pieces of one sequence in the order
    they are laid down.
    """
    full = lengths // capacity
    pieces = [(doc, part * capacity, capacity, sequence) for sequence, (doc, part) in
              enumerate((doc, part) for doc in np.flatnonzero(full).tolist() for part in range(full[doc]))]
    done, rest = len(pieces), lengths % capacity
    sequences = -(-int(rest.sum()) // capacity)
    room, cost = np.full(sequences, capacity), np.zeros(sequences)
    for doc in np.argsort(-rest, kind="stable")[:np.count_nonzero(rest)].tolist():
        start, left = int(full[doc]) * capacity, int(rest[doc])
        while left:
            fitting = room >= left
            at = int(np.argmin(np.where(fitting, cost, np.inf))) if fitting.any() else int(np.argmax(room))
            length = min(left, int(room[at]))
            pieces.append((doc, start, length, done + at))
            room[at] -= length
            cost[at] += linear * length + quadratic * length * length
            start, left = start + length, left - length
    return pieces


def _pack(definition, capacity: int, end_id: int, group_tokens: int, linear: float, quadratic: float):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        end = np.array([end_id], np.uint32)
        numbers = count(TaskContext.get().partitionId() << 33)
        docs, tokens, held = [], [], 0
        for batch in (part for whole in batches for part in slices(whole)):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                docs.append(doc_id)
                tokens.append(np.concatenate([tokenizer.encode(text), end]))
                held += len(tokens[-1])
                if held >= group_tokens:
                    yield from _laid_out(docs, tokens, numbers, capacity, linear, quadratic)
                    docs, tokens, held = [], [], 0
        if docs:
            yield from _laid_out(docs, tokens, numbers, capacity, linear, quadratic)
    return pack


def _laid_out(docs: list[int], tokens: list[np.ndarray], numbers: Iterator[int], capacity: int, linear: float,
              quadratic: float) -> Iterator[pa.RecordBatch]:
    lengths = np.array([len(ids) for ids in tokens], np.int64)
    used: dict[int, list[int]] = {}
    rows = []
    for doc, start, length, sequence in balanced(lengths, capacity, linear, quadratic):
        if sequence not in used:
            used[sequence] = [next(numbers), 0]
        own = used[sequence]
        rows.append((docs[doc], start, length, tokens[doc][start:start + length].astype("<u4").tobytes(),
                     int(lengths[doc]), own[0], own[1]))
        own[1] += length
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    for first in range(0, len(rows), 4096):
        columns = zip(*rows[first:first + 4096])
        yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(columns, kinds)], names=names)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   group_tokens: int = 1 << 21, linear: float = 1.0, quadratic: float = 1 / 4096) -> DataFrame:
    """Packs every document, tokenised and closed by ``end_id``, into sequences of at most
    ``capacity`` tokens.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON, read where the job starts and
    sent to the tasks.  A null text counts as empty and gives one token.  Very long texts
    are cut over several sequences.  Null and repeated ids are packed like any other row;
    other columns are ignored; an empty table gives no rows.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_pack(definition, capacity, end_id, group_tokens, linear, quadratic), PIECES)
