"""Sharding, token alignment and clustering on small made-up tables with odd rows, against
plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidscope.llm import clustering, queries, sharding, token_alignment

TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


# --- Sharding ------------------------------------------------------------------------
def sized_texts(n: int) -> list[str | None]:
    rng = random.Random(3)
    return [None, "", "é" * 4000] + [rng.choice(["copy " * 40, "x" * rng.randrange(1, 400)]) for _ in range(n)]


def test_shards_are_even_gapless_and_keep_all_columns(spark):
    rows = [(i, t, "a", "b", 7) for i, t in enumerate(sized_texts(3000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range string, `a.b` string, slot int")
    got = sharding.shard_documents(docs.repartition(7), shards=5).collect()
    assert Counter((r.doc_id, r.text, r.range, r["a.b"]) for r in got) == Counter(r[:4] for r in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(5))
    mean = sum(sizes.values()) / 5
    assert all(abs(s - mean) <= 0.02 * mean for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_share_a_shard_unless_they_are_too_many(spark):
    texts = [f"text {i // 3}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    homes = defaultdict(set)
    for r in sharding.shard_documents(docs, shards=4).collect():
        homes[r.text].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_equal_rows_and_empty_tables_can_be_sharded(spark):
    same = spark.createDataFrame([(1, "same")] * 50 + [(None, None)] * 3, "doc_id long, text string")
    assert sharding.shard_documents(same, shards=3).count() == 53
    assert sharding.shard_documents(same.limit(0)).count() == 0


def test_cuts_are_found_in_narrow_and_wide_keys(spark):
    rng = np.random.default_rng(4)
    keys = np.concatenate([rng.integers(-5, 5, 500), rng.integers(-2**63, 2**63 - 1, 500), [2**63 - 1] * 200])
    sized = spark.createDataFrame([(int(k), 2) for k in keys], "key long, size long")
    wanted = np.arange(1, 10) * 240.0
    cuts = sharding.find_cuts(sized, wanted, np.full(9, 0.5))
    below = np.array([(keys < k).sum() for k in cuts.keys])
    assert list(cuts.rows) == list(below)
    possible = np.array([2 * (keys < k).sum() for k in np.unique(keys)])
    for at, want in zip(below, wanted):
        assert abs(2 * at - want) <= max(0.5, np.abs(possible - want).min())


# --- Token alignment -----------------------------------------------------------------
def plain_alignment(text, pair):
    """Groups of ids by comparing all token ends of the whole text."""
    if not text:
        return []
    data = (" " + text).encode()
    a = pair._a.encode(" " + text, add_special_tokens=False).ids
    b = pair._b.encode(text)
    if b"".join(pair.bytes_a[i] for i in a) != data or b"".join(pair.bytes_b[i] for i in b) != data:
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right = [a[i]], [b[j]]
        x, y = len(pair.bytes_a[a[i]]), len(pair.bytes_b[b[j]])
        i, j = i + 1, j + 1
        while x != y:
            if x < y:
                left.append(a[i]); x += len(pair.bytes_a[a[i]]); i += 1
            else:
                right.append(b[j]); y += len(pair.bytes_b[b[j]]); j += 1
        groups.append((left, right))
    return groups


def odd_texts() -> list[str | None]:
    rng = random.Random(9)
    parts = ["word", " ", "  ", "\n", "\n\n", " \n", "don't", "é", "漢字", "　", " ", "▁", "\0", "🙂", "<s>",
             "<|endoftext|>", "1234", "=====", "\t", "</s>", "ﬁ", "Unbelievable", "!", "\x1c"]
    return [None, "", " ", "   ", "\n", "a", " a", "a ", "▁", "x" * 3000, " " * 300, "word  word\n word"] + [
        "".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 30)))
        for _ in range(400)]


def test_alignment_equals_a_plain_version(spark):
    pair = token_alignment.TokenizerPair(*TOKENIZERS)
    texts = odd_texts()
    texts.append(texts[20])
    groups = [plain_alignment(t, pair) for t in texts]
    links = [[(a, b) for left, right in g for a in left for b in right] for g in groups]
    documents = Counter(p for own in links for p in set(own))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, chunk string, pair string").repartition(3)
    found = token_alignment.align_documents(docs, *TOKENIZERS, keep_groups=True)
    got = {r.doc_id: r for r in found.documents.collect()}
    assert len(got) == len(texts)
    for i, (g, own) in enumerate(zip(groups, links)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (got[i].groups, got[i].groups_sha256) == (
            text, hashlib.sha256(text.encode()).hexdigest() if g else "")
        assert tuple(got[i])[1:7] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own),
            sum(documents[p] == most[p[0]] for p in own), sum(documents[p] for p in own)), texts[i]
    pairs = {(r.a, r.b): (r.documents, r.best) for r in found.pairs.collect()}
    assert pairs == {p: (n, n == most[p[0]]) for p, n in documents.items()}


def test_texts_without_tokens_can_be_aligned(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "▁ x")], "doc_id long, text string")
    got = token_alignment.align_documents(docs, *TOKENIZERS).documents
    assert sorted(str(r.doc_id) + r.groups_sha256 for r in got.collect()) == ["1", "2", "None"]
    assert got.agg(F.sum(F.expr("n_a + n_b + n_groups + n_links + n_best + count_sum"))).first()[0] == 0
    assert token_alignment.align_documents(docs.limit(0), *TOKENIZERS).documents.count() == 0


def test_few_aligned_slices_are_held_at_a_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_alignment, "new_run_folder", lambda *_: f"{scratch}/slices")
    docs = spark.range(0, 6, 1, 1).selectExpr("id AS doc_id", "repeat('made up ', 530000) AS text")
    token_alignment.align_documents(docs, *TOKENIZERS)
    stored = [pq.ParquetFile(f).metadata for f in Path(scratch, "slices").glob("*.parquet")]
    assert sum(m.num_rows for m in stored) == 6
    assert max(m.row_group(i).num_rows for m in stored for i in range(m.num_row_groups)) <= 4


# --- Clustering ----------------------------------------------------------------------
def test_clusters_equal_a_plain_version(spark, tmp_path):
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(20, 64))
    vectors = [list(map(float, v)) for v in middles[rng.integers(0, 20, 400)] + 0.3 * rng.normal(size=(400, 64))]
    vectors += [vectors[0]] * 60 + [[0.0] * 64] * 5
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [math.inf] + [0.5] * 63]
    rows = [(i, v, 3) for i, v in enumerate(vectors + odd)]
    (spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(5)
     .write.parquet(f"{tmp_path}/embeddings.parquet"))

    own = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors)}
    order = sorted(own, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [own[i] for i in order[:16]]

    def assign():
        found = {}
        for i, v in own.items():
            found[i] = min((sum((x - y)**2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))
        return found

    for _ in range(3):
        members = defaultdict(list)
        for i, (_, k) in assign().items():
            members[k].append(own[i])
        centroids = [[sum(c) // len(c) for c in zip(*members[k])] if members[k] else centroids[k] for k in range(16)]
    final, inertia = assign(), Counter()
    for distance, k in final.values():
        inertia[k] += distance
    expected = sorted((i, k, d, inertia[k], sum(inertia.values()),
                       hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                      for i, (d, k) in final.items())
    assert sorted(map(tuple, queries.clustered_vectors(spark, str(tmp_path)).collect())) == expected


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 4, [[1e30, -1e30], [0.0, 0.0], None]])
def test_few_equal_and_huge_vectors_can_be_clustered(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = clustering.cluster_vectors(rows, clusters=3, dimensions=2)
    assert found.assigned.count() == sum(v is not None for v in vectors)


def test_bounds_rule_out_most_centroids_but_never_the_nearest():
    rng = np.random.default_rng(8)
    centroids = rng.integers(-300, 300, (16, 64))
    vectors = centroids[rng.integers(0, 16, 3000)] + rng.integers(-60, 60, (3000, 64))
    simplex = clustering.Simplex(centroids)
    possible = clustering.possible_nearest(simplex.apexes(vectors), simplex.apexes(centroids))
    nearest = ((vectors[:, None] - centroids[None])**2).sum(2).argmin(1)
    assert possible[np.arange(3000), nearest].all()
    assert possible.mean() < 0.5
