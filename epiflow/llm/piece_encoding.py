"""Encoding and decoding with SentencePiece vocabularies of the merge (BPE) type.

A text starts as single characters. The agenda holds the adjacent pairs that join to a piece,
ordered by the piece's score and then by position. The best pair is joined, its neighbours enter
the agenda, and so on until no pair is left. What is no piece by then becomes its UTF-8 bytes.

No piece of such a vocabulary runs across the start of a word, so words are encoded apart and each
distinct one once. The short ones of an Arrow batch go through their agendas side by
side, as rows of arrays; long ones use a heap. Every newly encoded word is compared with the
sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
import sys
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
SIDE_BY_SIDE_CHARS = 32
# Distinct words whose encoding a Python worker remembers, and their characters with those of their ids;
# beyond either, it starts afresh. In text without spaces a word can be as long as the text.
REMEMBERED_WORDS, REMEMBERED_CHARS = 250_000, 20_000_000
# Texts that are split into words at a time.
SLICE_TEXTS = 200
_NEVER = np.iinfo(np.int32).max


class PieceCoder:
    """Encoder and decoder of one vocabulary, given as the content of a ``.model`` file."""

    def __init__(self, model: bytes):
        self.model = model
        proto = model_format.ModelProto.FromString(model)
        normal = model_format.ModelProto.SentencePiece.Type.NORMAL
        kinds = {p.type for p in proto.pieces}
        spec = proto.normalizer_spec
        plain = spec.add_dummy_prefix and spec.escape_whitespaces and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap
        if proto.trainer_spec.model_type != model_format.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback or not plain:
            raise ValueError("only merge-type vocabularies with byte fallback and unchanged text are supported")
        if kinds & {model_format.ModelProto.SentencePiece.Type.USER_DEFINED, model_format.ModelProto.SentencePiece.Type.UNUSED}:
            raise ValueError("vocabularies with user-defined or unused pieces are not supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == normal}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == normal}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces across the start of a word are not supported")
        self.surfaces = [p.piece.replace(SPACE, " ") if p.type == normal else "" for p in proto.pieces]
        is_byte = model_format.ModelProto.SentencePiece.Type.BYTE
        self.bytes = {i: int(p.piece[1:-1], 16) for i, p in enumerate(proto.pieces) if p.type == is_byte}
        self.byte_ids = {b: i for i, b in self.bytes.items()}

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def agenda(self, word: str) -> list[str]:
        """The pieces of a word, by a heap of adjacent pairs; any length."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (score := self.scores.get(joined := parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (-score, i, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != joined:
                continue  # one of the two was joined elsewhere meanwhile
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    @cached_property
    def pairs(self) -> tuple[np.ndarray, ...]:
        """Arrays for ``agendas``: symbols by code point, ids by symbol, and what pairs join to.

        The pairs' keys are sorted; beside them are the rank and the symbol of the joined piece.
        """
        symbols = sorted(self.ids.keys() | set(chain.from_iterable(self.ids)))
        number = {s: i for i, s in enumerate(symbols)}
        ranks = {score: r for r, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        rows = sorted(
            (number[p[:i]] * len(symbols) + number[p[i:]], ranks[self.scores[p]], number[p])
            for p in self.ids
            for i in range(1, len(p))
            if p[:i] in number and p[i:] in number
        )
        keys, rank, joined = np.array([*rows, (np.iinfo(np.int64).max, _NEVER, 0)], np.int64).T
        by_code = np.full(sys.maxunicode + 1, len(symbols), np.int32)
        for s, i in number.items():
            if len(s) == 1:
                by_code[ord(s)] = i
        ids = np.array([self.ids.get(s, -1) for s in symbols] + [-1], np.int32)
        return by_code, ids, keys.copy(), rank.astype(np.int32), joined.astype(np.int32)

    def agendas(self, words: list[str]) -> list[list[int]]:
        """The ids of many short words, one agenda per row, all rows a step at a time."""
        by_code, ids, keys, rank, joined = self.pairs
        unknown = len(ids) - 1  # a character outside the vocabulary joins with nothing
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        width = int(lengths.max()) + 1
        codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
        inside = np.arange(width, dtype=np.int32) < lengths[:, None]
        parts = np.where(inside, by_code[codes], -1)
        ranks = np.full(parts.shape, _NEVER, np.int32)
        results = np.zeros(parts.shape, np.int32)

        def offer(row: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
            a, b = parts[row, i], parts[row, j]
            key = np.where((a >= 0) & (b >= 0) & (a != unknown) & (b != unknown), a.astype(np.int64) * unknown + b, -1)
            at = np.searchsorted(keys, key)
            found = keys[at] == key
            ranks[row, i] = np.where(found, rank[at], _NEVER)
            results[row, i] = joined[at]

        row, i = np.nonzero(inside[:, 1:])
        offer(row, i, i + 1)
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (len(words), 1))
        before = after - 2
        row = np.arange(len(words))
        while len(row):
            i = ranks[row].argmin(axis=1)  # of equal ranks the first
            live = ranks[row, i] != _NEVER
            row, i = row[live], i[live]
            j = after[row, i]
            k = after[row, j]
            parts[row, i], parts[row, j] = results[row, i], -2
            ranks[row, j] = _NEVER
            after[row, i], before[row, k] = k, i
            h = before[row, i]
            inner = h >= 0
            offer(np.concatenate([row, row[inner]]), np.concatenate([i, h[inner]]), np.concatenate([k, i[inner]]))
        left = parts >= 0
        found = ids[parts[left]]
        ends = np.cumsum(left.sum(axis=1)).tolist()
        flat = found.tolist()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for n in np.unique(np.nonzero(left)[0][found < 0]).tolist():  # some character is no piece
            at = np.flatnonzero(left[n]).tolist()
            out[n] = [x for i, own in zip(at, out[n], strict=True) for x in ([own] if own >= 0 else self.piece_ids([words[n][i]]))]
        return out

    def piece_ids(self, pieces: list[str]) -> list[int]:
        out: list[int] = []
        for p in pieces:
            if (known := self.ids.get(p)) is not None:
                out.append(known)
            else:
                out.extend(self.byte_ids[b] for b in p.encode())
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word and the space before it, compared with what the library gives.

        Sorts ``words`` by length first.
        """
        words.sort(key=len)
        spaced = [SPACE + w.replace(" ", SPACE) for w in words]
        ids: list[list[int]] = []
        for most in (8, 12, 18, SIDE_BY_SIDE_CHARS):
            if alike := spaced[len(ids) : bisect_right(spaced, most, key=len)]:
                ids += self.agendas(alike)
        ids += [self.piece_ids(self.agenda(w)) for w in spaced[len(ids) :]]
        # The library puts a space before any text but the empty one.
        for word, own, theirs in zip(words, ids, self.library.encode(words, num_threads=1), strict=True):
            if own != theirs and word:
                raise ValueError(f"the sentencepiece library encodes {word[:100]!r} differently")
        return ids

    def surface(self, ids: list[int]) -> str:
        """The text of the ids, with every space that they hold; invalid bytes become U+FFFD."""
        out, run = [], bytearray()
        for i in ids:
            if i in self.bytes:
                run.append(self.bytes[i])
                continue
            if run:
                out.append(run.decode(errors="replace"))
                run.clear()
            out.append(self.surfaces[i])
        return "".join(out) + run.decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts before a text."""
        return self.surface(ids).removeprefix(" ")


def words_of(text: str) -> list[str]:
    """The words of a text, each without the one space that encoding has before it.

    Further spaces belong to the word after them.
    """
    if "  " in text or text.startswith(" "):
        return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ") if text else []


class TextCoder:
    """Encodes whole texts batch by batch and remembers the words it has met.

    Ids are written as decimal numbers joined by commas, or as four bytes each if ``binary``.
    """

    def __init__(self, model: bytes, binary: bool = False):
        self.coder = PieceCoder(model)
        self.comma = b"" if binary else ","
        self.written = [i.to_bytes(4, "little") if binary else str(i) for i in range(len(self.coder.surfaces))]
        self.ids: dict[str, str | bytes] = {}
        self.changed: dict[str, str] = {}  # words that decode to something else than they were
        self.chars = 0

    def learn(self, words: list[str]) -> None:
        written, surfaces, last_byte = self.written, self.coder.surfaces, max(self.coder.bytes)
        for word, ids in zip(words, self.coder.encode_words(words), strict=True):
            self.ids[word] = self.comma.join([written[i] for i in ids])
            self.chars += len(word) + len(self.ids[word])
            surface = "".join([surfaces[i] for i in ids]) if min(ids) > last_byte else self.coder.surface(ids)
            if surface[1:] != word:
                self.changed[word] = surface[1:]

    def batch(self, texts: list[str | None]) -> Iterator[tuple[str | bytes, str]]:
        """For each text, its ids and what they decode to."""
        for start in range(0, len(texts), SLICE_TEXTS):
            plain = [(t or "").replace(SPACE, " ") for t in texts[start : start + SLICE_TEXTS]]
            part = [words_of(t) for t in plain]
            new = list(set().union(*part) - self.ids.keys())
            if len(self.ids) + len(new) > REMEMBERED_WORDS or self.chars + sum(map(len, new)) > REMEMBERED_CHARS:
                self.ids, self.changed, self.chars = {}, {}, 0
                new = list(set().union(*part))
            for i in range(0, len(new), 20_000):
                self.learn(new[i : i + 20_000])
            for text, words in zip(plain, part, strict=True):
                decoded = " ".join([self.changed.get(w, w) for w in words]) if self.changed else text
                yield self.comma.join([self.ids[w] for w in words]), decoded


def encoded_column(text: Column, model: bytes) -> Column:
    """The piece ids of a text, an array of int; NULL and empty texts have none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = TextCoder(model, binary=True)
        for texts in batches:
            for i in range(0, len(texts), SLICE_TEXTS):  # the ids take more room than the texts
                yield pd.Series([np.frombuffer(ids, "<i4") for ids, _ in coder.batch(texts[i : i + SLICE_TEXTS].tolist())], dtype=object)

    return encode.asNondeterministic()(text)  # so that Spark encodes each text once


def decoded_column(ids: Column, model: bytes) -> Column:
    """The text of an array of piece ids; an empty text for NULL and without ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(model)
        for arrays in batches:
            yield pd.Series([coder.decode([] if a is None else list(a)) for a in arrays], dtype=object)

    return decode(ids)


def digest_column(text: Column, model: bytes) -> Column:
    """A struct of ``n_tokens`` and the SHA-256 digests of the ids and of the decoded text.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over UTF-8.
    The ids themselves, several times the size of the text, never leave the Python worker.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = TextCoder(model)
        for texts in batches:
            rows = [
                (ids.count(",") + 1 if ids else 0, sha256(ids.encode()).hexdigest(), sha256(decoded.encode()).hexdigest())
                for ids, decoded in coder.batch(texts.tolist())
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest.asNondeterministic()(text)
