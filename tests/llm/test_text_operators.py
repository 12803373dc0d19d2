"""The text operators on small rows made up here, against plain Python versions of each."""

from __future__ import annotations

import base64
import datetime
import functools
import glob
import gzip
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiflow.llm import archive, compression_quality, katz_model, likelihood_rules, near_duplicates, permuted_shards, piece_encoding, source_mixing, url_templates, vector_search
from epiflow.llm.components import connected_components
from epiflow.llm.queries import PIECE_MODEL, piece_model
from epiflow.llm.words import word_count
from tests.test_plans import plan

SCHEMA = "doc_id long, text string, source string, score string, id string, size string"


def sentences(n: int, seed: int, words: int = 60) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abdeklmnorst", k=rng.randint(2, 7))) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, edited, NULL, empty, blank and very long texts; some column names clash."""
    texts = sentences(40, 1)
    texts += [texts[0], texts[0].upper(), texts[1] + " more", None, "", " \n\t ", "one two", "One TWO", texts[2] * 300]
    rows = [(i, t, [None, "a", "b", "é"][i % 4], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def labels_of(docs):
    return docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))


def test_components_of_a_long_chain_and_a_pair(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 99), (5, 5)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(docs, nothing):
    sets = {r.doc_id: set(near_duplicates.shingles(r.text, 4).tolist()) for r in docs.collect()}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = min(want[a], want[b])
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, width=4).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    assert want[40] == want[41] == 0 and want[42] == 1 and want[47] == 46
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_set_bitmaps_never_differ_in_more_bits_than_the_sets():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 600, 300).astype(np.uint64) * near_duplicates._FACTORS[0]) for _ in range(2))
        x, y = (near_duplicates.parity_bitmap(s, near_duplicates.SET_WORDS).view(np.uint8) for s in (a, b))
        assert np.unpackbits(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_mix_reaches_its_targets(docs, nothing):
    size = word_count(F.col("text"))

    def mix(frame):
        sized = frame.withColumn("_n", size)
        sizes = source_mixing.cycled_weights(source_mixing.source_sizes(sized, F.col("_n")), (3.0, 1.0, 2.0))
        return source_mixing.mixed(sized, source_mixing.source_targets(sizes, 1.5, 2.0), F.col("_n"))

    rows, again = (mix(frame).select("doc_id", "source", F.col("_mix").alias("m")).collect() for frame in (docs, docs.repartition(3)))
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, again))
    targets = {r.source: r.m.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.m.size for r in rows))
    assert all(r.m.copies <= 2 and r.m.target <= 2 * r.m.source_size for r in rows)
    assert mix(nothing).count() == 0


def test_piece_encoding_equals_the_library(spark):
    if PIECE_MODEL not in os.listdir(os.environ.get("TOKENIZER_DIR", ".")):
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    model = piece_model()
    coder = piece_encoding.PieceCoder(model)
    rng = random.Random(5)
    texts = [None, "", " ", "  a  b ", "▁a", "a\n\n b", "<s> x</s>", "漢字 é 😀\x00", "a" * 500, " " * 70, "x y " * 5000]
    texts += ["".join(rng.choices(" \n▁abetho.é漢😀\t1<>", k=rng.randint(1, 60))) for _ in range(500)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    ids = piece_encoding.encoded_column(F.col("text"), model)
    digests = piece_encoding.digest_column(F.col("text"), model)
    for r in frame.select("text", ids.alias("ids"), digests.alias("d")).withColumn("back", piece_encoding.decoded_column(F.col("ids"), model)).collect():
        want = coder.library.encode(r.text or "")
        assert r.ids == want and r.back == coder.library.decode(want)
        assert r.d == (len(want), hashlib.sha256(",".join(map(str, want)).encode()).hexdigest(), hashlib.sha256(r.back.encode()).hexdigest())
        assert coder.piece_ids(coder.agenda("▁" + r.text.replace(" ", "▁")) if r.text else []) == want


def test_remembered_words_are_bounded_by_their_length(monkeypatch):
    if PIECE_MODEL not in os.listdir(os.environ.get("TOKENIZER_DIR", ".")):
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    monkeypatch.setattr(piece_encoding, "REMEMBERED_CHARS", 30_000)
    rng = random.Random(8)
    texts = ["".join(rng.choices("漢字仮名交文中国", k=2000)) for _ in range(30)]
    coder = piece_encoding.TextCoder(piece_model())
    for text in texts:
        ((ids, decoded),) = coder.batch([text])
        assert ids == ",".join(map(str, coder.coder.library.encode(text))) and decoded == text
        assert coder.chars < 60_000


def warc_records(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The records of a WARC file, each cut by the length that its header gives."""
    found = []
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        version, *fields = header.decode().split("\r\n")
        named = dict(field.split(": ", 1) for field in fields)
        length = int(named["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        found.append((named, data[:length]))
        data = data[length + 4 :]
    return found


def test_archive_keeps_payloads_once_and_restores_records(spark, scratch):
    rows = [(3, "http://a/1", "same é"), (1, None, "same é"), (2, "http://a/\r\nx", None), (4, "u", ""), (5, "v", "long\r\n\r\n" * 20_000)]
    taken = datetime.datetime(2021, 5, 6, 7, 8, 9, tzinfo=datetime.UTC)
    pages = spark.createDataFrame([(*r, taken) for r in rows], "page_id long, url string, html string, taken timestamp")
    archive.write_archive(pages, f"{scratch}/archive", date_col="taken")
    got = {r.record_id: tuple(r)[1:] for r in archive.read_records(spark, f"{scratch}/archive").collect()}
    sha1 = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    first = {3: 1, 4: 2}
    assert got == {i: (len((t or "").encode()), sha1(t), "revisit" if i in first else "response", first.get(i)) for i, _, t in rows}
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3

    originals = {r.record_id: f"{r.header}\r\n\r\n".encode() + r.payload + b"\r\n\r\n" for r in archive.original_records(spark, f"{scratch}/archive").collect()}
    for i, url, text in rows:
        ((fields, payload),) = warc_records(originals[i])
        assert payload.decode() == (text or "") and fields["WARC-Type"] == "response" and fields["WARC-Date"] == "2021-05-06T07:08:09Z"
        assert fields.get("WARC-Target-URI") == (url and url.replace("\r\n", " ")) and fields["WARC-Payload-Digest"] == f"sha1:{sha1(text)}"

    archive.write_warc_files(spark, f"{scratch}/archive", f"{scratch}/warc")
    written = [record for file in glob.glob(f"{scratch}/warc/*.gz") for record in warc_records(gzip.open(file).read())]
    texts = {f"<urn:record:{i}>": (t or "", first.get(i)) for i, _, t in rows}
    assert len(written) == len(rows)
    for fields, payload in written:
        text, target = texts[fields["WARC-Record-ID"]]
        assert payload.decode() == ("" if target else text) and fields.get("WARC-Refers-To") == (target and f"<urn:record:{target}>")
        assert fields["WARC-Type"] == ("revisit" if target else "response")


def test_archive_notices_a_changed_payload(spark, scratch):
    archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), f"{scratch}/archive")
    other = spark.createDataFrame([(2, "u", "changed")], "page_id long, url string, html string")
    archive.write_archive(other, f"{scratch}/other")
    wrong = spark.read.parquet(f"{scratch}/other/payloads").withColumn("digest", F.lit(hashlib.sha256(b"text").hexdigest()))
    wrong.write.mode("overwrite").parquet(f"{scratch}/archive/payloads")
    with pytest.raises(Exception, match="does not have its digest"):
        archive.read_records(spark, f"{scratch}/archive").collect()


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=6).tolist() for i in range(300)} | {i: [0.5] * 6 for i in range(300, 330)}
    odd = [(400, None), (450, [float("nan")] * 6), (500, [None] * 6), (550, [1.0, 2.0]), (None, [0.0] * 6)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.nearest(frame, every=50, k=5).collect()))
    codes = {i: np.floor(256 * np.array(v)) for i, v in vectors.items()}
    want = []
    for q in range(0, 330, 50):
        best = sorted((-int(codes[q] @ v), i) for i, v in codes.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    assert vector_search.nearest(frame.limit(0), every=50, k=5).count() == 0
    # The driver never collects the copies of the queries.
    assert "Broadcast" not in plan(vector_search.nearest(frame, every=50, k=5))


def test_classifier_and_rules_on_labelled_text(spark, nothing):
    # The bad texts are made up: the same words with signs around them.
    texts = sentences(160, 7)
    rows = [(i, t if i % 2 else " ".join(f"{w.upper()}!!&&" for w in t.split())) for i, t in enumerate(texts)]
    rows += [(1000, None), (1001, ""), (1002, f"{texts[1]} " * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    model = compression_quality.fit(docs, labels)
    scores = dict(map(tuple, docs.select("doc_id", compression_quality.score_column(F.col("text"), model)).collect()))
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(100, 160)) and all(0 <= s <= 1 for s in scores.values())
    assert compression_quality.fit(docs, labels.limit(0)).slope == 0
    judged = {r.doc_id: r._rules for r in likelihood_rules.judged(docs, labels).collect()}
    assert all(judged[i].kept == (i % 2 == 1) for i in range(160))
    assert judged[1000].base_failed and judged[1001].base_failed and judged[1002].n_repeat_words == judged[1002].n_words
    assert likelihood_rules.judged(nothing, labels).count() == 0


def test_every_trusted_document_counts(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=likelihood_rules.GRAM_BYTES)) for _ in range(25_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = likelihood_rules.log_ratios(docs, labels_of(docs))
    assert min(ratios[likelihood_rules.gram_buckets(t)[0]] for t in texts) >= 0


def test_text_statistics():
    window = "a b c d e f g h"
    text = f"{window} x {window}\nsame #\nsame #\n\n\né|"
    assert likelihood_rules.text_statistics(text) == (22, 29, 3, 1, 16)
    assert likelihood_rules.text_statistics(None) == (0, 0, 0, 0, 0)


def test_sorted_hashes_take_less_space_than_plain_ones():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 300_000, np.uint64))
    for some in (keys, keys[:1], keys[:0]):
        assert (katz_model.unpacked_sorted(katz_model.packed_sorted(some)) == some).all()
    assert len(katz_model.packed_sorted(keys)) < 0.97 * len(katz_model.packed(keys))


def test_katz_model_scores_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b a"), (1, "a b a"), (None, None)], "doc_id long, text string")
    rows = katz_model.scored(docs, F.lit(True)).collect()
    assert sorted((r.id is None, r.n_tokens) for r in rows) == [(False, 4), (True, 1), (True, 4)]
    assert len({r.score for r in rows if r.n_tokens == 4}) == 1


@pytest.mark.parametrize(("order", "chunk"), [(2, 10_000), (3, 10_000), (3, 150), (4, 150)])
def test_katz_model_equals_a_plain_one(spark, monkeypatch, order, chunk):
    monkeypatch.setattr(katz_model, "CHUNK_TOKENS", chunk)
    monkeypatch.setattr(katz_model, "RANGE_TOKENS", 400)
    texts = [*sentences(30, 11, 20), None, "", *sentences(5, 12, 20), "never seen words"]
    texts[20:28] = [f"{texts[i][:60]} {texts[i + 1]}" for i in range(8)]  # some long sequences occur twice and more
    texts[33] = f"{texts[3]} {texts[33]}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    tokens = [(b"\r", *(t or "").encode().lower().split(), b"\n") for t in texts]
    # Sequences of m tokens; the start alone is none, but comes before every text.
    counts = {m: Counter(t[i : i + m] for t in tokens[:30] for i in range(m == 1, len(t) - m + 1)) for m in range(1, order + 1)}
    kept = {m: katz_model.discounts([0, *(sum(n == r for n in c.values()) for r in range(1, 7)), 0]) for m, c in counts.items()}
    total, vocabulary = counts[1].total(), [w for (w,) in counts[1]]

    def stays(s):
        n = counts[len(s)][s]
        if n < (1 if len(s) < 3 else 2):
            return 0
        return n * kept[len(s)][n] if n <= katz_model.LARGEST_DISCOUNTED else n - katz_model.SMALL_DISCOUNT

    unknown = 1 - sum(map(stays, counts[1])) / total

    @functools.cache
    def weight(context):
        seen = [w for w in vocabulary if stays((*context, w))]
        before = 30 if context == (b"\r",) else counts[len(context)][context]
        return (1 - sum(stays((*context, w)) for w in seen) / before) / (1 - sum(chance(context[1:], w) for w in seen)) if seen else 1

    @functools.cache
    def chance(context, w):
        if not context:
            return stays((w,)) / total or unknown
        before = 30 if context == (b"\r",) else counts[len(context)][context]
        return stays((*context, w)) / before if stays((*context, w)) else weight(context) * chance(context[1:], w)

    for context in [tokens[3][i : i + order - 1] for i in range(8)]:
        assert sum(chance(context, w) for w in [*vocabulary, b"unknown word"]) == pytest.approx(1)
    for r in katz_model.scored(docs, F.col("doc_id") < 30, order=order).collect():
        own = tokens[r.id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.id >= 30, len(own) - 1, sum((w,) in counts[1] for w in own[1:]), total)
        assert r.score == pytest.approx(sum(math.log10(chance(own[max(0, i - order + 1) : i], own[i])) for i in range(1, len(own))), abs=1e-4)
        assert r.base_score == pytest.approx(sum(math.log10((counts[1][w,] + 1) / (total + len(vocabulary) + 1)) for w in own[1:]))
    assert katz_model.scored(docs.limit(0), F.lit(True), order=order).count() == 0


def test_discounts_leave_something():
    for spectrum in ([0, 100, 40, 20, 12, 8, 5, 9], [0, 0, 3, 0, 0, 0, 0, 0], [0] * 8):
        kept = katz_model.discounts(spectrum)[1:]
        assert ((kept > 0) & (kept < 1)).all()


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 4097])
def test_permutation_is_one(n):
    assert sorted(permuted_shards.permute(np.arange(n), n, seed=3).tolist()) == list(range(n))


def test_shards_are_even_and_reproducible(docs, nothing):
    place = lambda frame: {r.doc_id: (r._place.shard, r._place.slot) for r in permuted_shards.sharded(frame, [F.col("doc_id"), F.col("text")], 7).collect()}
    got = place(docs)
    assert got == place(docs.repartition(3)) and len(got) == docs.count()
    for shard in range(7):
        slots = sorted(slot for s, slot in got.values() if s == shard)
        assert slots == list(range(len(slots))) and len(got) // 7 <= len(slots) <= len(got) // 7 + 1
    assert place(nothing) == {}


def test_url_rules_and_templates(spark):
    urls = ["HTTP://Sub.Example.NET/en/1?x#y", "http://a.org", "http://a.org/fr/x", None, "no scheme", "x://h?q"]
    urls += [f"http://shop.com/{'spam' if i % 2 else 'news'}/{i}" for i in range(400)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(6, 206)], "id long, bad boolean")
    got = {r.id: tuple(r)[1:] for r in url_templates.judged_urls(pages, labels, {"net/": "block", "example.net/en/": "allow", "org/fr/": "block"}).collect()}
    assert got[0] == ("sub.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("a.org", "", None, "allow") and got[2][2:] == ("org/fr/", "block")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5][:2] == ("h", "")
    assert all(got[i][3] == ("block" if i % 2 else "allow") for i in range(6, 406))
    assert url_templates.judged_urls(pages.limit(0), labels.limit(0), {"net/": "block"}).count() == 0


def test_url_templates_reach_deep_sections(spark):
    rng = random.Random(4)
    slug = lambda: "".join(rng.choices("abdeklmnorst", k=12))
    urls = [f"http://a.org/x/y/z/{'spam' if i % 2 else 'news'}/{slug()}" for i in range(400)]
    urls += [f"http://b.org/1/2/3/4/5/{slug()}/{'spam' if i % 2 else 'news'}/{slug()}{'/more' * (i % 3)}" for i in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(800) if i % 400 < 200], "id long, bad boolean")
    got = {r.id: r.verdict for r in url_templates.judged_urls(pages, labels, {"net/": "block"}).collect()}
    assert got == {i: "block" if i % 2 else "allow" for i in range(800)}
