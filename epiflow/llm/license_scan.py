"""Finding license wording in texts by diagonal voting.

Where a text repeats a known passage, runs of words sit at a constant offset from their places in
the passage. So every run of ``GRAM_WORDS`` words of every text is joined to the places of equal
runs in the known passages, and each match votes for its offset, the diagonal. An inserted or
missing word moves the rest to a neighbouring diagonal, so neighbours are merged. What gathers
enough votes is compared with the passage word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.llm.license_texts import LICENSE_TEXTS
from epiflow.llm.words import free_name, hashes, terms, window_hashes
from epiflow.operators.population import share_if_small

# Phrases that name a license wherever their words follow each other.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
GRAM_WORDS = 4
# Share of a passage's runs that have to vote for its place, and of its words that must then match in order.
MIN_VOTES, MIN_MATCH = 0.2, 0.85

FOUND = "n_words long, phrase_starts array<long>, phrase_labels array<string>, passages array<struct<label: string, first_word: long, last_word: long, match: double>>"


def slack(n_words: int) -> int:
    """How many words may be missing or added between two parts of a passage of this length."""
    return 1 + n_words // 10


def grams(text: str | None) -> np.ndarray:
    """A hash of every run of ``GRAM_WORDS`` words of a text, in order."""
    return window_hashes(hashes(terms(text)), GRAM_WORDS).view(np.int64)


def phrase_places(words: list[bytes], phrases: Sequence[tuple[str, str]]) -> list[tuple[int, str]]:
    """Word number and label of every place where a phrase's words stand next to each other."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases:
        wanted = b" " + phrase.encode() + b" "
        at, counted, word = line.find(wanted), 0, 0
        while at >= 0:
            word += line.count(b" ", counted, at)
            places.append((word, label))
            counted, at = at, line.find(wanted, at + 1)
    return sorted(places)


def verified(words: list[bytes], candidates: Iterable[tuple[int, int, int]], passages: list[tuple[str, list[bytes]]]) -> list[tuple[str, int, int, float]]:
    """The candidates that match their passage, with label, first and last word and the match.

    A candidate is a passage's number and the least and greatest offset that votes gathered on.
    The match is the number of words that agree in order, by the longer of the passage and its
    place in the text. Where places overlap, the best match stays, then the longer passage.
    """
    found = []
    for number, low, high in candidates:
        label, passage = passages[number]
        start = max(low - slack(len(passage)), 0)
        part = words[start : high + len(passage) + slack(len(passage))]
        blocks = [b for b in SequenceMatcher(None, part, passage, autojunk=False).get_matching_blocks() if b.size]
        if not blocks:
            continue
        first, last = blocks[0].a, blocks[-1].a + blocks[-1].size - 1
        match = sum(b.size for b in blocks) / max(len(passage), last - first + 1)
        if match >= MIN_MATCH:
            found.append((-match, -len(passage), label, start + first, start + last))
    kept: list[tuple[str, int, int, float]] = []
    for match, _, label, first, last in sorted(found):
        if all(last < k[1] or first > k[2] for k in kept):
            kept.append((label, first, last, -match))
    return sorted(kept, key=lambda k: k[1])


def _candidates(docs: DataFrame, key: list[Column], text: Column, passages: list[tuple[str, list[bytes]]]) -> DataFrame:
    """For each text with enough votes for a passage: its key and an array of candidates."""
    spark = docs.sparkSession
    rows = [
        (int(gram), number, place, len(words) - GRAM_WORDS + 1, slack(len(words)))
        for number, (_, words) in enumerate(passages)
        for place, gram in enumerate(window_hashes(hashes(words), GRAM_WORDS).view(np.int64))
    ]
    known = spark.createDataFrame(rows, "gram long, passage int, place long, n_grams int, slack int")

    @F.pandas_udf("array<long>")
    def all_grams(texts: pd.Series) -> pd.Series:
        return pd.Series([grams(t) for t in texts])

    runs = docs.select(*key, F.posexplode(all_grams(text)).alias("at", "gram"))
    votes = (
        runs.join(share_if_small(known), "gram")
        .groupBy("_id", "_text", "passage", "n_grams", "slack", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    by_diagonal = Window.partitionBy("_id", "_text", "passage").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.col("slack")
    places = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
        .withColumn("group", F.sum("apart").over(by_diagonal))
        .groupBy("_id", "_text", "passage", "n_grams", "group")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
        .where(F.col("votes") >= MIN_VOTES * F.col("n_grams"))
    )
    return places.groupBy("_id", "_text").agg(F.sort_array(F.collect_list(F.struct("passage", "low", "high"))).alias("_places"))


def scanned(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    into: str = "_licenses",
    texts: Sequence[tuple[str, str]] = LICENSE_TEXTS,
    phrases: Sequence[tuple[str, str]] = PHRASES,
) -> DataFrame:
    """Every document with a struct ``into`` of what license wording it holds.

    ``n_words``; ``phrase_starts`` and ``phrase_labels`` for each place of a phrase, in order; and
    ``passages``, the places that match a known text (label and text in ``texts``, of four words or
    more) with their first and last word and the share of words that match. Words are runs of
    letters, digits and non-ASCII characters, ASCII letters lower-cased, and count from 0. NULL and
    empty texts have none. Rows that are equal in id and text get equal results. All columns of
    ``docs`` stay as they are.
    """
    passages = [(label, terms(text)) for label, text in texts]
    if any(len(words) < GRAM_WORDS for _, words in passages):
        raise ValueError(f"known texts need {GRAM_WORDS} words or more")
    phrase_list = list(phrases)
    places = free_name(docs, "_places")
    key = [F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text")]
    found = share_if_small(_candidates(docs, key, F.col(text_col), passages).withColumnRenamed("_places", places))

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series, candidates: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, candidates, strict=True):
            words = terms(text)
            starts = phrase_places(words, phrase_list)
            matches = verified(words, [(p["passage"], p["low"], p["high"]) for p in places], passages) if places is not None else []
            rows.append((len(words), [s for s, _ in starts], [label for _, label in starts], [dict(zip(("label", "first_word", "last_word", "match"), m, strict=True)) for m in matches]))
        return pd.DataFrame(rows, columns=["n_words", "phrase_starts", "phrase_labels", "passages"])

    same = docs[id_col].eqNullSafe(found["_id"]) & F.xxhash64(docs[text_col]).eqNullSafe(found["_text"])
    joined = docs.join(found, same, "left")
    column = scan.asNondeterministic()(docs[text_col], found[places])  # so that Spark scans each text once
    return joined.select(*(docs[c] for c in docs.columns), column.alias(into))
