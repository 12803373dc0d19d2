"""Language model with Katz backoff over sequences of up to a given number of words.

A sequence seen in training gets its Good-Turing discounted share of the count of its context, the
words before its last. What the discounts leave over goes to the context's unseen followers, in proportion
to their probability after the context without its first word, and so on down to single words. A
weight makes all followers of a context sum to exactly one. Single words are discounted the same way, and
what is left there is the probability of the unknown word. Sequences of three and more words count
as seen from their second occurrence on, as is usual.

The corpus is cut into chunks of documents, each a row with its distinct words and its tokens as
positions among them. Counts live in tables partitioned by hash range: every chunk sends each of
its distinct sequences to the range it falls in, once, with the chunk's own count, and gets
the count of the whole corpus back. No word, however frequent, is thus more than one entry per
chunk. A longer sequence is only sent if both shorter ones in it occur more than once; else it can't
occur twice either. Backoff weights are added up in the same way, by context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.words import hashes, mixed
from epiflow.session import fresh_dir, hadoop_files

# A chunk ends with the document that brings it to this many tokens. A chunk sends at most one row to each
# range and no empty ones, so there are never more rows than distinct sequences in the chunks.
CHUNK_TOKENS = 1_500_000
RANGE_TOKENS = 1_000_000
# Hashes of longer sequences are as long as it takes for an unseen one to be taken for a seen one at most
# once in 2 ** SURE_BITS times, whatever the size of the corpus.
SURE_BITS = 20
# Stands for a NULL id inside the chunks.
NO_ID = -(2**63)
# Counts up to this are discounted by Good-Turing; higher ones lose SMALL_DISCOUNT.
LARGEST_DISCOUNTED = 5
SMALL_DISCOUNT = 0.01
# The unseen followers of a context together have at least this probability after the shorter one.
SMALLEST_REST = 1e-12
# Shares of followers are only subtracted from 1, so they are rounded to about the smallest rest.
COVERED_STEP = 2.0**-40

# A word can't be a line break, so these two stand for no word.
END, START = hashes([b"\n", b"\r"])


def packed(values: np.ndarray) -> bytes:
    """Compress numbers with their first bytes together, then their second bytes, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.tobytes(), kind)


def packed_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending hashes by the steps between them, which are shorter than the hashes."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


CHUNK = "chunk string, ids binary, lengths binary, training binary, words binary, by_use binary, tokens binary"


def tokenized(docs: DataFrame) -> DataFrame:
    """Chunks of ``docs`` (``id, text, training``): ASCII letters lower-cased, one end per document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, training, texts, size = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
            # Tokens are stored as ranks by use: most are small numbers, which compress better.
            by_use = np.argsort(-np.bincount(tokens), kind="stable").astype(np.int32)
            rank = np.empty(len(words), np.int32)
            rank[by_use] = np.arange(len(words))
            facts = (np.array(ids, np.int64), np.array([len(t) for t in texts], np.int32), np.array(training, np.uint8))
            return _table([(f"{part}-{number}", *map(packed, facts), packed_sorted(words), packed(by_use), packed(rank[tokens]))], CHUNK)

        for batch in batches:
            for own, text, trains in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                ids.append(own.as_py() if own.is_valid else NO_ID)
                training.append(trains.as_py())
                texts.append(np.append(hashes((text.as_py() or "").encode().lower().split()), END))
                size += len(texts[-1])
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    ids, training, texts, size, number = [], [], [], 0, number + 1
        if ids:
            yield chunk()

    return docs.select("id", "text", "training").mapInArrow(cut, CHUNK)


class Chunk:
    """The tokens of a chunk and its distinct sequences of each length.

    ``keys[m]`` are the hashes of those with m words; ``first[m]`` and ``last[m]`` say which shorter ones they
    begin and end with, ``at[m]`` which one ends at each token. The start of a text counts as a
    word before its first. Where a text has too few words before a token, ``at[m]`` is -1.
    """

    def __init__(self, row: dict, order: int, kept_bits: np.uint64):
        self.ids, self.lengths = unpacked(row["ids"], np.int64), unpacked(row["lengths"], np.int32)
        self.training = unpacked(row["training"], np.uint8).astype(bool)
        self.doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        place = np.arange(len(self.doc)) - starts[self.doc]
        words, tokens = unpacked_sorted(row["words"]), unpacked(row["by_use"], np.int32)[unpacked(row["tokens"], np.int32)]
        self.keys, self.at = {1: np.append(words, START)}, {1: tokens}
        self.first: dict[int, np.ndarray] = {}
        self.last: dict[int, np.ndarray] = {}
        for m in range(2, order + 1):
            shorter, ends = self.keys[m - 1], self.at[m - 1]
            before = np.roll(ends, 1)
            if m == 2:
                before[starts] = len(words)
            whole = place >= m - 2
            pairs, which = np.unique(before[whole].astype(np.int64) * len(shorter) + ends[whole], return_inverse=True)
            first, last = (part.astype(np.int32) for part in np.divmod(pairs, len(shorter)))
            keys = mixed(shorter[first], shorter[last]) & kept_bits
            by_key = np.argsort(keys)  # in the order of the tables
            rank = np.empty(len(keys), np.int32)
            rank[by_key] = np.arange(len(keys))
            self.keys[m], self.first[m], self.last[m] = keys[by_key], first[by_key], last[by_key]
            self.at[m] = np.full(len(tokens), -1, np.int32)
            self.at[m][whole] = rank[which]

    def counts(self, m: int) -> np.ndarray:
        """How often each sequence of m words occurs in the chunk's training documents."""
        used = (self.at[m] >= 0) & self.training[self.doc]
        return np.bincount(self.at[m][used], minlength=len(self.keys[m]))

    def sent(self, m: int, shorter: np.ndarray | None) -> np.ndarray:
        """Which sequences of m words the tables are asked for, given the corpus counts of the shorter ones."""
        if m == 1:
            return np.arange(len(self.keys[1])) < len(self.keys[1]) - 1  # all but the start
        if m == 2:
            return np.ones(len(self.keys[2]), bool)
        return (shorter[self.first[m]] > 1) & (shorter[self.last[m]] > 1)

    def totals(self, row: dict, order: int) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
        """Counts of the whole corpus, and the sequences that this chunk is to account for.

        Sequences that weren't sent occur once at most, so the chunk's own count is all there is.
        """
        totals: dict[int, np.ndarray] = {}
        owned: dict[int, np.ndarray] = {}
        for m in range(1, order + 1):
            sent = self.sent(m, totals.get(m - 1))
            totals[m] = self.counts(m).astype(np.float64)
            owned[m] = totals[m] > 0
            totals[m][sent] = _joined(row[f"answers{m}"], "totals", np.int64)
            owned[m][sent] = _joined(row[f"answers{m}"], "owned", np.uint8) > 0
        return totals, owned


SENT = "level int, part int, chunk string, keys binary, values binary, more binary, asked binary"
BACK = "level int, part int, chunk string, totals binary, more binary, owned binary, spectrum array<long>"


def _sent(level: int, parts: int, chunk: str, keys: np.ndarray, values: np.ndarray, more: np.ndarray, asked: np.ndarray) -> list[tuple]:
    """Sorted keys with two values each, cut into hash ranges. Only ``asked`` keys get an answer."""
    edges = np.searchsorted(keys, (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64))
    cuts = [0, *edges.tolist(), len(keys)]
    return [(level, i, chunk, packed_sorted(keys[a:b]), *(packed(v[a:b]) for v in (values, more, asked))) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _added(table: pa.Table) -> pa.Table:
    """Add up one hash range over all chunks, and answer each chunk.

    ``owned`` marks, of the chunks that sent a key, the one that is to account for it. Totals are whole
    numbers, except those of the backoff weights (level 0).
    """
    rows = table.to_pylist()
    keys = [unpacked_sorted(r["keys"]) for r in rows]
    distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals, more = (np.bincount(place, np.concatenate([unpacked(r[c], kind) for r in rows]), len(distinct)) for c, kind in (("values", np.float32), ("more", np.float64)))
    owned = np.zeros(len(place), np.uint8)
    owned[first] = 1
    spectrum = [*np.bincount(np.minimum(totals, LARGEST_DISCOUNTED + 2).astype(np.int64), minlength=LARGEST_DISCOUNTED + 3).tolist(), int(totals.sum())]
    totals = totals if rows[0]["level"] == 0 else totals.astype(np.int64)
    out, start = [], 0
    for r, own in zip(rows, keys, strict=True):
        asked = unpacked(r["asked"], np.uint8).astype(bool)
        at = slice(start, start + len(own))
        answer = (totals[place[at]][asked], more[place[at]][asked], owned[at][asked])
        out.append((r["level"], r["part"], r["chunk"], *map(packed, answer), spectrum if start == 0 else None))
        start += len(own)
    return pa.Table.from_batches([_table(out, BACK)])


def _answers(back: DataFrame, level: int) -> DataFrame:
    """All answers to a chunk in the order of their ranges; as many values as the chunk asked for."""
    rows = F.sort_array(F.collect_list(F.struct("part", "totals", "more", "owned")))
    return back.where(F.col("level") == level).groupBy("chunk").agg(rows.alias(f"answers{level}"))


def _joined(answers: list[dict] | None, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(unpacked(a[name], kind) for a in answers or [])])


def discounts(spectrum: list[int]) -> np.ndarray:
    """The share of its count that an entry seen 0, 1, 2, ... times keeps; the last is for all higher.

    ``spectrum[r]`` is the number of entries seen r times. Where it is too uneven for the
    Good-Turing estimate, as in tiny corpora, an entry loses half a count.
    """
    k = LARGEST_DISCOUNTED
    kept = np.zeros(k + 1)
    cut = (k + 1) * spectrum[k + 1] / max(1, spectrum[1])
    for r in range(1, k + 1):
        estimate = (r + 1) * spectrum[r + 1] / (r * max(1, spectrum[r]))
        share = (estimate - cut) / (1 - cut) if cut < 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    small = counts <= LARGEST_DISCOUNTED
    return np.where(small, counts * kept[np.where(small, counts, 0).astype(np.int64)], counts - SMALL_DISCOUNT)


def _stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table to a new shared folder and read it back. Its binary columns are packed already."""
    table.write.option("compression", "uncompressed").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


SCORED = "chunk string, ids binary, held binary, n_tokens binary, n_known binary, base binary, score binary, event_doc binary, event_context binary, contexts binary, left binary, covered binary, asked binary"
RESULT = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def least_count(m: int) -> int:
    """From how many occurrences on a sequence of m words counts as seen."""
    return 1 if m <= 2 else 2


def scored(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 3) -> DataFrame:
    """Train on the documents that satisfy ``training`` and score every document.

    ``order`` (at least 2) is the number of words in the longest sequences. Returns one row per document:
    ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``score`` is the log10
    probability of the words and the end. ``base_score`` is the same for single words with
    add-one counts, ``n_known`` the number of tokens seen in training. NULL and empty texts are
    an end alone; documents with a NULL id are counted and scored like others. Without any training
    document every token is unknown, with a probability of 1.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    work = fresh_dir(docs.sparkSession, "katz_model")
    chunks = _stored(tokenized(rows), f"{work}/chunks")
    levels = range(1, order + 1)
    n_all, n_docs, occurrences = _sizes(chunks, order)
    n_train = occurrences[1]
    parts = n_all // RANGE_TOKENS + 1
    kept_bits = np.uint64(2**64 - 2 ** max(0, 64 - SURE_BITS - n_all.bit_length()))

    def send(row: dict, wanted: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
        c = Chunk(row, wanted[-1], kept_bits)
        shorter = c.totals(row, wanted[0] - 1)[0].get(wanted[0] - 1)
        for m in wanted:
            sent = c.sent(m, shorter)
            keys = c.keys[m][sent]
            yield _table(_sent(m, parts, row["chunk"], keys, c.counts(m)[sent].astype(np.float32), np.zeros(len(keys)), np.ones(len(keys), np.uint8)), SENT)

    known, kept, n_words = chunks, {}, 0
    for wanted in ((1, 2), *((m,) for m in range(3, order + 1))):
        messages = known.mapInArrow(_each_row(partial(send, wanted=wanted)), SENT)
        back = _stored(messages.groupBy("level", "part").applyInArrow(_added, BACK), f"{work}/counts{wanted[-1]}")
        sums = [F.sum(F.get("spectrum", F.lit(i))) for i in range(LARGEST_DISCOUNTED + 4)]
        found = {level: counts for level, *counts in back.groupBy("level").agg(*sums).collect()}
        for m in wanted:
            *spectrum, total = found.get(m, [0] * (LARGEST_DISCOUNTED + 4))
            spectrum[1] += occurrences[m] - total  # those that weren't sent occur once
            kept[m] = discounts(spectrum)
            known = known.join(_answers(back, m), "chunk", "left")
            if m == 1:
                n_words = sum(spectrum[1:])
                # The unknown word gets what the discounts of all known words leave.
                left_over = sum((1 - kept[1][r]) * r * spectrum[r] for r in range(1, LARGEST_DISCOUNTED + 1)) + SMALL_DISCOUNT * sum(spectrum[LARGEST_DISCOUNTED + 1 :])
                unknown = float(left_over) / n_train if n_train else 1.0

    def score(row: dict) -> Iterator[pa.RecordBatch]:
        c = Chunk(row, order, kept_bits)
        totals, owned = c.totals(row, order)
        words = totals[1][:-1]
        chances = {1: np.where(words > 0, discounted(words, kept[1]) / max(1, n_train), unknown)}
        totals[1][-1] = n_docs  # the start comes before every text
        result = np.zeros(len(c.doc))
        open_ = np.ones(len(c.doc), bool)  # tokens without a probability so far
        contexts, left, covered, waits, event_doc, event_context = ([] for _ in range(6))
        for m in range(2, order + 1):
            before = np.maximum(totals[m - 1][c.first[m]], 1)
            chances[m] = np.where(totals[m] >= least_count(m), discounted(totals[m], kept[m]) / before, 0)
        for m in range(order, 1, -1):
            first, n = c.first[m], len(c.keys[m - 1])
            before = totals[m - 1][first]
            seen = totals[m] >= least_count(m)
            splits = before >= least_count(m)  # other contexts have no seen followers
            at = np.flatnonzero(open_ & (c.at[m] >= 0))
            hit = at[seen[c.at[m][at]]]
            result[hit] = np.log10(chances[m][c.at[m][hit]])
            open_[hit] = False
            # Unseen followers wait for their context's backoff weight.
            event = at[(~seen & splits)[c.at[m][at]]]
            mine = owned[m] & splits
            lost = totals[m][mine] - np.where(seen[mine], discounted(totals[m][mine], kept[m]), 0)
            own_left = np.bincount(first[mine], lost / before[mine], n)
            mine &= seen
            own_covered = np.bincount(first[mine], chances[m - 1][c.last[m][mine]], n)
            asked = np.zeros(n, np.uint8)
            asked[first[c.at[m][event]]] = 1
            use = np.flatnonzero((own_left > 0) | (asked > 0))
            place = np.cumsum(asked, dtype=np.int32) - 1 + sum(int(w.sum()) for w in waits)
            event_doc.append(c.doc[event])
            event_context.append(place[first[c.at[m][event]]])
            for values, new in ((contexts, c.keys[m - 1][use]), (left, own_left[use]), (covered, own_covered[use]), (waits, asked[use])):
                values.append(new)
        result[open_] = np.log10(chances[1][c.at[1][open_]])

        # Weights come back in the order of their contexts' hashes.
        by_key = np.argsort(np.concatenate(contexts))
        keys, own_left, own_covered, asked = (np.concatenate(values)[by_key] for values in (contexts, left, covered, waits))
        place = np.empty(int(asked.sum()), np.int32)
        place[(np.cumsum(np.concatenate(waits)) - 1)[by_key[asked > 0]]] = np.arange(len(place))
        own_covered = np.round(own_covered / COVERED_STEP) * COVERED_STEP  # further digits only take up space

        def per_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(c.doc, values, len(c.ids))

        facts = (
            c.ids, (~c.training).astype(np.uint8), c.lengths, per_doc(words[c.at[1]] > 0).astype(np.int32),
            per_doc(np.log10((words + 1) / (n_train + n_words + 1))[c.at[1]]), per_doc(result),
            np.concatenate(event_doc), place[np.concatenate(event_context)],
        )
        weights = (own_left.astype(np.float32), own_covered, asked)
        yield _table([(row["chunk"], *map(packed, facts), packed_sorted(keys), *map(packed, weights))], SCORED)

    unweighted = _stored(known.mapInArrow(_each_row(score), SCORED), f"{work}/unweighted")
    files, place_of = hadoop_files(docs.sparkSession, work)
    for done in ("chunks", *(f"counts{m}" for m in levels[1:])):  # nothing below reads them
        files.delete(place_of(f"{work}/{done}"), True)

    def send_contexts(row: dict) -> Iterator[pa.RecordBatch]:
        values = (unpacked(row[c], kind) for c, kind in (("left", np.float32), ("covered", np.float64), ("asked", np.uint8)))
        yield _table(_sent(0, parts, row["chunk"], unpacked_sorted(row["contexts"]), *values), SENT)

    contexts = unweighted.select("chunk", "contexts", "left", "covered", "asked").mapInArrow(_each_row(send_contexts), SENT)
    weights = _answers(contexts.groupBy("level", "part").applyInArrow(_added, BACK), 0)

    def finish(row: dict) -> Iterator[pa.RecordBatch]:
        left, covered = (_joined(row["answers0"], c, np.float64) for c in ("totals", "more"))
        weight = np.log10(left / np.maximum(1 - covered, SMALLEST_REST))
        ids, held, n, n_known, base, result = (
            unpacked(row[c], kind) for c, kind in (("ids", np.int64), ("held", np.uint8), ("n_tokens", np.int32), ("n_known", np.int32), ("base", np.float64), ("score", np.float64))
        )
        result = result + np.bincount(unpacked(row["event_doc"], np.int32), weight[unpacked(row["event_context"], np.int32)], len(ids))
        columns = (held.astype(bool), n.astype(np.int64), n_known.astype(np.int64), np.full(len(ids), n_train), base, result)
        yield pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == NO_ID), *map(pa.array, columns)], [f.split()[0] for f in RESULT.split(", ")])

    return unweighted.drop("contexts", "left", "covered", "asked").join(weights, "chunk", "left").mapInArrow(_each_row(finish), RESULT)


def _each_row(work: Callable[[dict], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Do ``work`` on one chunk after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from work(batch.slice(i, 1).to_pylist()[0])

    return run


def _sizes(chunks: DataFrame, order: int) -> tuple[int, int, dict[int, int]]:
    """Number of tokens, of training documents, and of training sequences of each length."""
    names = ["tokens", "docs", *(f"n{m}" for m in range(1, order + 1))]
    schema = ", ".join(f"{name} long" for name in names)

    def measure(row: dict) -> Iterator[pa.RecordBatch]:
        lengths = unpacked(row["lengths"], np.int32).astype(np.int64)
        trains = lengths[unpacked(row["training"], np.uint8) > 0]
        longer = [int(np.maximum(trains - max(0, m - 2), 0).sum()) for m in range(1, order + 1)]
        yield _table([(int(lengths.sum()), len(trains), *longer)], schema)

    n_all, n_docs, *found = chunks.select("lengths", "training").mapInArrow(_each_row(measure), schema).agg(*map(F.sum, names)).first()
    return n_all or 0, n_docs or 0, {m: n or 0 for m, n in enumerate(found, 1)}
