"""Corpus operators on small made-up tables with nulls, empty and repeated rows, clashing
column names and empty tables, against brute force or exact round trips."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidscope.llm import (decontamination, fingerprints, language_model, near_duplicates, packing,
                          personal_data, toxicity, warc)
from bidscope.session import new_run_folder

SCHEMA = "doc_id long, text string, score string, shingle string, key string"


def words(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: groups of near copies, exact copies and odd ones."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "one two three", "é" * 3000, "x " * 5000]
    for _ in range(12):
        base = words(rng, rng.randrange(30, 200)).split()
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    return rows + [rows[9], (None, texts[9]), (None, None)]


def shingle_set(text):
    own = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_parity_never_overstates_the_difference():
    rng = np.random.default_rng(5)
    for size in (1, 40, 3000):
        one = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        other = np.unique(np.append(one[size // 8:], rng.integers(0, 1 << 63, size // 8, np.uint64)))
        bits = np.bitwise_count(near_duplicates.parity(one) ^ near_duplicates.parity(other)).sum()
        assert bits <= len(np.setxor1d(one, other))
        assert size > 100 or bits >= 0.8 * len(np.setxor1d(one, other))


def test_near_duplicates(spark, corpus):
    sets = [shingle_set(t) for _, t in corpus]
    group = list(range(len(corpus)))
    for a, b in combinations(range(len(corpus)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(corpus, group) if h == g and i is not None), default=None)
                for g in set(group)}
    expected = sorted((str(i), len(s), str(smallest[g])) for (i, _), s, g in zip(corpus, sets, group))
    got = near_duplicates.near_duplicate_groups(table(spark, corpus)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected
    kept = near_duplicates.without_near_duplicates(table(spark, corpus))
    assert kept.columns == ["doc_id", "text", "score", "shingle", "key"]
    assert kept.count() == len(set(group))


def test_training_data_keeps_one_of_texts_that_share_four_fifths(spark):
    """Made-up texts, one with similarity 0.82 and one with 0.78 to the first."""
    whole = [f"w{i}" for i in range(100)]
    for changed, similarity, kept in ((13, 0.82, [1]), (17, 0.78, [1, 2])):
        texts = " ".join(whole), " ".join(whole[:-changed] + ["other"] * changed)
        one, other = map(shingle_set, texts)
        assert round(len(one & other) / len(one | other), 2) == similarity
        got = corpus_pipeline.drop_near_duplicates(spark, table(spark, enumerate(texts, 1)), "").collect()
        assert sorted(r.doc_id for r in got) == kept


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_bands_miss_hardly_any_pair(percent):
    width = near_duplicates.band_width(percent)
    values = np.arange(240, dtype=np.uint32)
    bands = len(near_duplicates.band_hashes(values, width))
    assert bands * width == 240
    assert (1 - (percent / 100) ** width) ** bands < 1e-8


@pytest.mark.parametrize("percent", [50, 80, 85, 90, 95, 99])
def test_bit_planes_miss_hardly_any_pair(percent):
    differ = 15 / 16 * (1 - percent / 100)
    above = range(int(near_duplicates.most_different(percent)) + 1, 241)
    assert sum(comb(240, k) * differ**k * (1 - differ)**(240 - k) for k in above) < 1e-8


def test_packing_fills_sequences_without_gaps(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(path)
    rows = packing.pack(packing.tokenized_pieces(table(spark, corpus), path, 256, keep_ids=True), 256).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id is not None:
            documents.setdefault(r.doc_id, {})[r.piece] = bytes(r.ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1
    for i, text in corpus[:-3]:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(p for _, p in sorted(documents[i].items())) == np.array(ids, "<u4").tobytes()


def test_plan_keeps_every_piece():
    rng = random.Random(3)
    counts = {rng.randrange(1, 101): rng.randrange(1, 500) for _ in range(60)}
    used = {}
    for length, low, high, per, first, offset in packing.plan_slots(counts, 100):
        for rank in range(low, high + 1):
            place = (first + (rank - low) // per, offset + (rank - low) % per * length)
            used.setdefault(place[0], []).append((place[1], length))
            counts[length] -= 1
    assert not any(counts.values())
    for parts in used.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
        assert sum(n for _, n in parts) <= 100


def test_warc_round_trip(spark):
    page = "<p>" + "long enough to be stored once " * 9
    pages = [(3, "http://a", page), (1, None, page), (2, "http://b", None), (4, "u", "short"), (5, "u", "short"),
             (None, "u", page), (6, "u", "é" * 400_000)]
    folder = new_run_folder(spark, "warc-test")
    records = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    warc.write_bundles(records, f"{folder}/b").write.parquet(f"{folder}/i")
    got = {r.record_id: r for r in warc.read_records(spark.read.parquet(f"{folder}/i"), f"{folder}/b").collect()}
    assert (got["3"].record_type, got["3"].refers_to, got["3"].payload) == ("revisit", "1", None)
    assert got["3"].payload_bytes == len(page) and got["3"].payload_digest == got["1"].payload_digest
    for i, url, html in pages:
        if i not in (3, None):
            r = got[str(i)]
            assert (r.record_type, r.target_uri, bytes(r.payload)) == ("response", url, (html or "").encode())


def test_every_warc_record_has_a_date_and_an_id_of_its_own(spark):
    import glob
    from datetime import datetime, timezone

    import zstandard
    folder = new_run_folder(spark, "warc-test")
    records = warc.mark_revisits(spark.createDataFrame(
        [(1, "u", "a"), (None, "u", "b"), (None, None, None)], "page_id long, url string, html string"))
    written = datetime(2026, 10, 1, 8, 30, tzinfo=timezone.utc)
    warc.write_bundles(records, f"{folder}/b", written).write.parquet(f"{folder}/i")
    text = b""
    for path in glob.glob(f"{folder.removeprefix('file:')}/b/*.warc.zst"):
        with open(path, "rb") as file:
            text += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == text.count(b"WARC-Date: 2026-10-01T08:30:00Z\r\n") == 3
    assert len(set(re.findall(rb"WARC-Record-ID: (<urn:[^>]+>)\r\n", text))) == 3


def test_columns_with_any_name_pass_through(spark):
    names = ["_rank", "_a", "_b", "_block", "rank", "own", "block", "row", "a.b", "key", "n"]
    texts = ["one two three four five six " * 3, "seven eight nine ten eleven", None]
    rows = [(i, t, *names) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    benchmark = spark.createDataFrame([(1, texts[1])], "item_id long, text string")
    left = decontamination.without_contained_items(docs, benchmark)
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == [rows[0], rows[2]]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
    packed = packing.pack(docs.withColumn("length", F.col("doc_id") + 1), capacity=4)
    assert packed.columns == [*docs.columns, "length", "sequence_id", "offset"]
    assert sorted(tuple(r)[:len(rows[0])] for r in packed.collect()) == rows


def test_fingerprints_follow_similarity(spark, corpus):
    texts = [t or "" for _, t in corpus]
    prints = fingerprints.fingerprints(pa.array(texts))
    for a, b in combinations(range(0, len(texts), 3), 2):
        one, two = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
                    for w in (texts[a].split(), texts[b].split()))
        if min(len(one), len(two)) > 25:
            near = fingerprints.likeness(prints[a:a + 1], prints[b:b + 1])[0]
            assert abs(near - len(one & two) / len(one | two)) < 0.2
    rows = {r.doc_id: r for r in fingerprints.edit_robustness(table(spark, corpus[:-3])).collect()}
    order = sorted(range(len(corpus) - 3), reverse=True)
    import hashlib
    for i, following in zip(order, order[1:] + order[:1]):
        cut = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - cut] + texts[following][:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.edit_robustness(table(spark, [(None, "a b"), (None, None)])).count() == 2


def test_language_model_matches_the_formula(spark, corpus):
    tokens = [(t or "").lower().encode().split() + ["end"] for _, t in corpus]
    pairs = Counter(p for t in tokens for p in zip(["begin", *t], t))
    contexts = Counter(w for _, w in pairs)
    followed = Counter()
    for (v, _), n in pairs.items():
        followed[v] += n

    def discount(counts):
        return language_model.discounts([sum(c == n for c in counts) for n in (1, 2, 3, 4)])

    high, low = discount(pairs.values()), discount(contexts.values())
    spare = sum(low[min(n, 3)] for n in contexts.values()) / (len(contexts) + 1)

    def chance(v, w):
        word = (contexts[w] - low[min(contexts[w], 3)] + spare) / len(pairs)
        if not followed[v]:
            return word
        left = sum(high[min(n, 3)] for (x, _), n in pairs.items() if x == v)
        return (pairs[v, w] - high[min(pairs[v, w], 3)] + left * word) / followed[v]

    assert sum(chance("begin", w) for w in [*contexts, "unseen"]) == pytest.approx(1)
    model = language_model.train(table(spark, corpus))
    new = [(0, "one two unseen words"), (1, None), (2, corpus[8][1].upper())]
    got = {r.doc_id: r for r in language_model.score_documents(table(spark, new), model).collect()}
    for i, text in new:
        own = (text or "").lower().encode().split() + ["end"]
        assert got[i].score == pytest.approx(sum(np.log10(chance(v, w)) for v, w in zip(["begin", *own], own)))
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(contexts[w] > 0 for w in own))
    empty = language_model.train(table(spark, []))
    assert empty.score(pa.array(["a b", None]))["n_known"].tolist() == [0, 0]


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(9)
    items = [(i, words(rng, rng.randrange(8, 90))) for i in range(30)] + [(90, None), (91, ""), (92, "two words")]
    docs = []
    for i in range(40):
        item = items[i % 30][1].split()
        part = item[:max(5, int(len(item) * rng.choice([1, 0.9, 0.8, 0.5])))]
        docs.append((i, " ".join([words(rng, 400), *part, words(rng, 400)])))
    docs += [(50, None), (51, ""), (52, "Two  WORDS"), (53, "two words more"), docs[0], (None, docs[0][1])]
    sets = {i: shingle_set(t) for i, t in items}
    expected = sorted((str(d), i) for d, t in docs for i, s in sets.items()
                      if s and 100 * len(s & shingle_set(t)) >= 80 * len(s))
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = decontamination.contained_items(table(spark, docs), benchmark).collect()
    assert sorted((str(r.doc_id), r.item_id) for r in got) == expected
    clean = decontamination.without_contained_items(table(spark, docs), benchmark)
    leaks = [any(s and 100 * len(s & shingle_set(t)) >= 80 * len(s) for s in sets.values()) for _, t in docs]
    assert clean.count() == leaks.count(False) and clean.columns == ["doc_id", "text", "score", "shingle", "key"]


def test_personal_data(spark):
    # Numbers and addresses made up for the test; the card and account are well-known examples.
    text = ("🙂 write to a.b@c.example.org_x@y.zz or +1 (555) 010-9999, host 10.0.0.256 10.0.0.25, "
            "card 4111 1111 1111 1111, 4111 1111 1111 1112, iban GB82 WEST 1234 5698 7654 32, "
            "SSN 123-45-6789; part 123-45-6780")
    docs = table(spark, [(1, text), (2, None), (3, ""), (4, "1" * 20000 + "." * 50), (5, "a." * 20000 + "@")])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    cut = lambda kind: [text[s.start:s.end] for s in found[1][kind]]
    assert cut("email") == ["a.b@c.example.org", "_x@y.zz"]
    assert cut("phone") == ["+1 (555) 010-9999"] and cut("ip") == ["10.0.0.25"]
    assert cut("card") == ["4111 1111 1111 1111"] and cut("iban") == ["GB82 WEST 1234 5698 7654 32"]
    assert "123-45-6789" in cut("social_security")
    assert not any(found[i][k.name] for i in (2, 3, 4, 5) for k in personal_data.KINDS)
    safe = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert "<EMAIL><EMAIL> or <PHONE>, host 10.0.0.256 <IP>" in safe[1] and "<CARD>, 4111" in safe[1]
    assert safe[2] is None and safe[4] == "1" * 20000 + "." * 50


def test_sequence_kernel_equals_direct_enumeration():
    words = [b"idiot", b"i1d2iot", b"banana", b"ananas", b"abc", b"zzzz", b"ab"]
    symbols = toxicity._matrix(words)

    def direct(a, b):
        spans = lambda w: [(bytes(w[i] for i in at), at[-1] - at[0] + 1)
                           for at in combinations(range(len(w)), toxicity.SEQUENCE)]
        return sum(toxicity.DECAY ** (m + n) for x, m in spans(a) for y, n in spans(b) if x == y)

    expected = [[direct(a, b) for b in words] for a in words]
    assert np.allclose(toxicity.sequence_kernel(symbols[:, None], symbols[None]), expected, rtol=1e-4)


def test_mapped_similarities_give_back_the_landmarks_own():
    marks = [b"idiot", b"moron", b"stupid", b"trash"]
    near = toxicity.similarity(marks, marks)
    mapped = near @ toxicity.landmark_map(marks)
    assert np.allclose(mapped @ mapped.T, (near + near.T) / 2, atol=0.02)


def test_toxicity_on_held_out_texts(spark):
    """Mild made-up insults stand for toxic language."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        text, toxic = ["".join(rng.choices(["ta", "lo", "mer", "sin", "ga"], k=4)) for _ in range(40)], i % 4 == 0
        if toxic:
            text[rng.randrange(40)] = rng.choice(["blockhead", "nitwit", "dunderhead"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    model = toxicity.train(table(spark, rows[:600]), spark.createDataFrame(labels + [(None, 1), (1, None)],
                                                                           "doc_id long, toxic int"))
    odd = [(1000, "what a nit-wit"), (1001, "N I T W I T"), (1002, "a block*head"), (1003, None), (1004, ""),
           (1005, "a" * 50_000)]
    got = {r.doc_id: r for r in toxicity.score_documents(table(spark, rows[600:] + odd), model).collect()}
    right = sum(got[i].predicted == y for i, y in labels[600:])
    assert right >= 290
    assert [got[i].predicted for i in range(1000, 1006)] == [1, 1, 1, 0, 0, 0]
    unlabelled = toxicity.train(table(spark, rows[:9]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.without_toxic(table(spark, rows[:9]), unlabelled).count() == 9
