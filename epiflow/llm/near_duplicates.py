"""Near-duplicate documents: MinHash bands find candidates, odd sketches weed them, full sets decide.

A document is the set of its word shingles. MinHash samples of the set are cut into bands, and
documents that agree in a band are candidates. The same samples are folded into a parity bitmap
(an odd sketch): the bits in which two bitmaps differ tell how many samples differ, precisely so
for similar sets, and pairs far below the threshold are dropped without reading their texts. A
second bitmap holds the parity of the whole set. Two of these never differ in more bits than the
sets differ in shingles, so they rule out further pairs with certainty. A long text fills that
bitmap, so a third one grows with the set and is looked up for the remaining pairs only. It keeps
pages that share a long template, but too little else, from being read again for every pair. What
remains is compared on the full sets.

Large groups stay cheap. Documents with equal sets are one node. The nodes in a bucket are
first compared with one member each, not with one another. Only nodes that this leaves in
different groups meet in a second pass, which compares all of them, so no link between groups
is lost. Its crowded buckets are dealt out over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.llm.words import mixed, shingles
from epiflow.session import cut_lineage

# A pair at a similarity of 0.8 agrees in none of 32 bands of 5 samples once in 300,000 times.
BANDS, BAND_SAMPLES = 32, 5
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
# Pairs are compared in full unless their sketches put them this far below the threshold: six
# standard deviations of the estimate.
SKETCH_MARGIN = 0.2
SET_WORDS = 16
# Nodes of a bucket that one task compares with all of the bucket's.
BUCKET_PART = 500

_FACTORS = np.random.default_rng(20).integers(1, 2**63, BANDS * BAND_SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLE_NUMBERS = np.arange(BANDS * BAND_SAMPLES, dtype=np.uint64)


def minhash(grams: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each of the hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 2048):
        np.minimum(least, (grams[i : i + 2048, None] * _FACTORS).min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band, made of the band's samples and its number."""
    keys = _SAMPLE_NUMBERS[:BANDS].copy()
    for column in samples.reshape(BANDS, BAND_SAMPLES).T:
        keys = mixed(keys, column)
    return keys


def parity_bitmap(hashes: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of 64-bit words in which every hash flips one bit."""
    bits = (hashes >> np.uint64(32)) % np.uint64(64 * words)
    parity = np.bincount(bits.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def full_bitmap(grams: np.ndarray) -> bytes:
    """A parity bitmap with one to two bits for each member of a set, a power of two in all."""
    return parity_bitmap(grams, 1 << max(len(grams).bit_length() - 6, 0)).tobytes()


def fewest_differences(a: bytes, b: bytes) -> int:
    """A number of members that two sets differ in at least, by their full bitmaps."""
    a, b = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    # Folding the larger bitmap gives the one that its set would have at the smaller size.
    folded = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(a ^ folded).sum())


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of the numbered samples."""
    return parity_bitmap(mixed(samples, _SAMPLE_NUMBERS), SKETCH_WORDS)


def most_differing_bits(similarity: float) -> int:
    """Expected differing sketch bits of a pair at ``SKETCH_MARGIN`` below a similarity."""
    differing = 2 * len(_FACTORS) * min(1.0, 1 - similarity + SKETCH_MARGIN)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)))


def signatures(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, band keys, odd sketch and both set bitmaps.

    Documents without words have size 0 and null for the rest.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                grams = shingles(text.as_py(), width)
                if not len(grams):
                    rows.append((0, *[None] * 6))
                    continue
                samples = minhash(grams)
                with np.errstate(over="ignore"):
                    digest = [int(d) for d in (grams.sum(), mixed(grams, grams[::-1]).sum() ^ np.uint64(len(grams)))]
                rows.append((len(grams), *np.array(digest, np.uint64).view(np.int64).tolist(), band_keys(samples).view(np.int64), odd_sketch(samples), parity_bitmap(grams, SET_WORDS), full_bitmap(grams)))
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 3 + [pa.binary()]
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_shingles", "d1", "d2", "bands", "sketch", "parity", "full"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, "id long, n_shingles long, d1 long, d2 long, bands array<long>, sketch array<long>, parity array<long>, full binary"
    )


def _differing_bits(a: Column, b: Column, kind: str, words: int) -> Column:
    return reduce(add, (F.bit_count(a[f"{kind}{i}"].bitwiseXOR(b[f"{kind}{i}"])) for i in range(words)))


def _flat_sketch() -> Column:
    """One struct of plain numbers, which joins compare much faster than arrays."""
    words = [F.col(kind)[i].alias(f"{kind}{i}") for kind, n in (("sketch", SKETCH_WORDS), ("parity", SET_WORDS)) for i in range(n)]
    return F.struct("n_shingles", *words)


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches (see ``_flat_sketch``) allow the similarity."""
    size = a["n_shingles"] + b["n_shingles"]
    apart = _differing_bits(a, b, "parity", SET_WORDS)
    close = _differing_bits(a, b, "sketch", SKETCH_WORDS) <= most_differing_bits(percent / 100)
    return close & ((100 + percent) * apart <= (100 - percent) * size)


def possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose full bitmaps (``id, n_shingles, full`` in ``nodes``) allow the similarity."""
    maps = nodes.select("id", "n_shingles", "full")
    both = pairs.join(maps.toDF("a", "n_a", "full_a"), "a").join(maps.toDF("b", "n_b", "full_b"), "b").select("a", "b", "n_a", "n_b", "full_a", "full_b")

    def weed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column(2).to_numpy() + batch.column(3).to_numpy()).tolist()
            keep = [
                (100 + percent) * fewest_differences(a.as_py(), b.as_py()) <= (100 - percent) * size
                for a, b, size in zip(batch.column(4), batch.column(5), sizes, strict=True)
            ]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(weed, "a long, b long")


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose full shingle sets reach the similarity.

    ``texts`` holds ``id, text``; only the texts of these pairs are moved.
    """
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    needed = texts.join(wanted, "id", "left_semi")
    both = (
        pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(64)(lambda text: shingles(text, width))  # one side repeats over successive rows
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                x, y = known(a.as_py()), known(b.as_py())
                shared = np.count_nonzero(y.take(np.searchsorted(y, x), mode="clip") == x)
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if ``100 * |intersection| >= percent * |union|`` for their sets of
    ``width``-word shingles (ASCII letters lower-cased). Returns one row per row of ``docs``:
    ``id, n_shingles, component_id``, the latter the smallest id that links lead to, the
    document's own included. NULL, empty and blank texts have no shingles and no links. Rows
    with a NULL id are left out; rows that repeat an id are one document in the links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = cut_lineage(signatures(texts, "id", "text", width))
    sets = signed.where("n_shingles > 0").groupBy("d1", "d2").agg(F.min("id").alias("node"))
    sets = cut_lineage(sets)
    nodes = signed.join(sets.select(F.col("node").alias("id")).distinct(), "id", "left_semi").where("n_shingles > 0")

    # Buckets of two or more nodes, each with one member that the others are compared with.
    rows = nodes.select("id", F.explode("bands").alias("band"))
    hubs = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("id", "band"), "id"))["id"].alias("hub")).where("n > 1")
    crowded = cut_lineage(rows.join(hubs.select("band", "hub"), "band"))
    sketches = cut_lineage(
        nodes.join(crowded.select("id").distinct(), "id", "left_semi").select("id", _flat_sketch().alias("sketch"))
    )
    first = (
        crowded.where("id != hub")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        .distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(may_be_similar(F.col("sketch_a"), F.col("sketch_b"), percent))
        .select("a", "b")
    )
    first = cut_lineage(first)
    links = cut_lineage(similar_pairs(cut_lineage(possible_pairs(first, nodes, percent)), texts, width, percent))
    groups = connected_components(links)

    # Nodes of one bucket that are still in different groups: all such pairs with close sketches.
    placed = (
        crowded.select("id", "band")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", "band", F.coalesce("component", "id").alias("component"))
    )
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count(F.lit(1)) / BUCKET_PART).cast("int").alias("parts")).where("low < high")
    apart = cut_lineage(placed.join(split.select("band", "parts"), "band").join(sketches, "id"))
    parts = {"a": F.pmod(F.xxhash64("id"), "parts").cast("int"), "b": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))}
    left, right = (apart.select("band", part.alias("part"), *[F.col(c).alias(f"{c}_{s}") for c in ("id", "component", "sketch")]) for s, part in parts.items())
    close = (F.col("component_a") != F.col("component_b")) & (F.col("id_a") < F.col("id_b")) & may_be_similar(F.col("sketch_a"), F.col("sketch_b"), percent)
    same_part = (left["band"] == right["band"]) & (left["part"] == right["part"])
    second = left.join(right, same_part & close).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    second = cut_lineage(possible_pairs(second.join(first, ["a", "b"], "left_anti"), nodes, percent))
    more = similar_pairs(second, texts, width, percent)
    groups = connected_components(links.union(more))

    named = sets.join(groups.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        "d1", "d2", F.coalesce("component", "node").alias("component_id")
    )
    return signed.join(named, ["d1", "d2"], "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
