"""The columns that the text queries return, on small tables made up here, against plain versions."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from epiflow.llm import queries

SOURCES = [None, "a", "b", "é", "c"]


@pytest.fixture(scope="module")
def texts():
    """Texts by id: plain, repeated, NULL, empty, blank and one very long."""
    rng = random.Random(21)
    vocabulary = ["".join(rng.choices("abdeklmnorst", k=rng.randint(2, 7))) for _ in range(200)]
    found = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 80))) for _ in range(300)]
    return dict(enumerate([*found, found[0], None, "", " \n\t ", "One #two\nOne #two", f"{found[1]} " * 100]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, SOURCES[min(i % 7, 4)]) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def remainder(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_mix_takes_each_sources_target(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        source = SOURCES[min(r.doc_id % 7, 4)]
        sizes[source] += r["size"]
        taken[source] += r.taken
        longest[source] = max(longest[source], r["size"])
        assert r.taken <= 2 * r["size"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2, 3, 1), strict=True))
    left, full = 1.5 * sum(sizes.values()), {}
    while True:  # sources above their limit are set to it, the rest share what is left
        shares = {s: left * w / sum(w for o, w in weights.items() if o not in full) for s, w in weights.items() if s not in full}
        above = {s: 2.0 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]}
        if not above:
            break
        full |= above
        left -= sum(above.values())
    targets = full | shares
    for r in rows:
        source = SOURCES[min(r.doc_id % 7, 4)]
        assert (r.source_size, r.target) == (sizes[source], pytest.approx(targets[source]))
    assert all(abs(taken[s] - targets[s]) <= 2 * longest[s] for s in sizes)


def test_shards_have_gapless_slots(spark, folder, texts):
    slots = defaultdict(list)
    for r in queries.document_shards(spark, folder).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality_never_sees_held_out_labels(spark, folder, texts, tmp_path):
    rows = queries.document_quality(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        assert r.held_out == (remainder(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    turned = [(i, 1 - i % 2 if remainder(i, 5) == 0 else i % 2, 0) for i in range(200)]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.score for r in queries.document_quality(spark, str(tmp_path)).collect()} == pytest.approx({r.doc_id: r.score for r in rows})


def test_rules_state_the_base_counts(spark, folder, texts):
    for r in queries.document_rules(spark, folder).collect():
        text, own = texts[r.doc_id] or "", words(texts[r.doc_id])
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        repeated = {i + k for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for k in range(8)}
        lines = Counter(line for line in text.split("\n") if words(line))
        assert r.n_words == len(own) and r.word_chars == sum(len(w.decode()) for w in own)
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text) and r.n_dup_lines == lines.total() - len(lines)
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own)) and not (r.base_failed and r.kept)


def test_probabilities_hold_out_a_seventh(spark, folder, texts):
    tokens = {i: [*words((t or "").lower()), b"\n"] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if remainder(i, 7) != 2 for w in own)
    rows = queries.document_probabilities(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(r.doc_id, 7) == 2, len(own), sum(w in counts for w in own), counts.total())
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own))
        assert r.score < 0
