"""The corpus queries and the training-data pipeline over a small folder of made-up tables,
with all result columns, digests included, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from bidscope.llm import queries

SHINGLE = 5


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def made_up_texts() -> list[str | None]:
    """Invented sentences with copies, near copies, shared passages, mild insults and
    contact data that belong to nobody."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices(["ta", "lo", "mer", "sin", "ga", "Pu", "é"], k=rng.randrange(1, 5)))
    passage = " ".join(word() for _ in range(60))
    contacts = ["write to jane.roe@example.org today", "call +1 (555) 010-9999 or +123", "host 10.0.0.25, not 10.0.0.256",
                "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "x@y a@b.c@d.e 1.2.3.4.5.6.7.8 🙂 me@example.com"]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE two", "a " * 200, "é" * 700, "long words " * 5000]
    for i in range(120):
        parts = [word() for _ in range(rng.randrange(20, 160))]
        if i % 5 == 0:
            parts.insert(rng.randrange(len(parts)), passage)
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts)), rng.choice(contacts))
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    return texts + [texts[20], texts[20] + " end", texts[31], "!" + texts[40]]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .repartition(3).write.parquet(f"{path}/documents.parquet"))
    labels = [(i, 1, int(i % 7 == 0)) for i in range(len(texts))]
    (spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet"))
    return path


def by_id(df) -> dict:
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def covered(parts: list, length: int) -> list[list[bool]]:
    """Which positions of each sequence a window covers that occurs twice."""
    window = lambda p, i: p[i:i + length] if isinstance(p, bytes) else tuple(p[i:i + length])
    count = Counter(window(p, i) for p in parts for i in range(len(p) - length + 1))
    marks = []
    for p in parts:
        gone, until = [], 0
        for i in range(len(p)):
            if i + length <= len(p) and count[window(p, i)] > 1:
                until = i + length
            gone.append(i < until)
        marks.append(gone)
    return marks


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best fit needs, one piece after the other, longest first."""
    free: list[int] = []
    for n in sorted(lengths, reverse=True):
        room = [(f, k) for k, f in enumerate(free) if f >= n]
        if room:
            free[min(room)[1]] -= n
        else:
            free.append(capacity - n)
    return len(free)


def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at:at + 4096]
            expected.append((i, piece, at, len(part), zlib.crc32(part.tobytes())))
    rows = queries.packed_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == list(ends[:-1]) and ends[-1] <= 4096
    assert len(sequences) == best_fit([e[3] for e in expected], 4096)


def plain_personal_data(text: str) -> dict[str, list[tuple[int, int]]]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
            for kind, (pattern, valid) in rules.items()}


def test_personal_data(spark, folder, texts):
    got = by_id(queries.personal_data_in_documents(spark, folder))
    assert len(got) == len(texts)
    total = Counter()
    for i, text in enumerate(texts):
        found = plain_personal_data(text or "")
        base = [f"{kind}:{a}:{b}" for kind, spans in found.items() for a, b in spans]
        assert (got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) == tuple(map(len, found.values()))
        assert got[i].base_sha256 == sha(",".join(base))
        assert set(base) <= set(got[i].spans.split(","))
        total.update({kind: len(spans) for kind, spans in found.items()})
    assert min(total[kind] for kind in ("email", "ip", "card", "phone")) > 0


def test_repeated_words(spark, folder, texts):
    words = [(t or "").encode().split() for t in texts]
    got = by_id(queries.documents_without_repeated_words(spark, folder))
    assert len(got) == len(texts)
    for i, (own, gone) in enumerate(zip(words, covered(words, 35))):
        kept = b" ".join(w for w, g in zip(own, gone) if not g)
        assert tuple(got[i]) == (i, len(own), sum(gone), sha(kept))


def test_repeated_strings(spark, folder, texts):
    data = [(t or "").encode() for t in texts]
    got = by_id(queries.documents_without_repeated_strings(spark, folder))
    assert len(got) == len(texts)
    for i, (own, gone) in enumerate(zip(data, covered(data, 200))):
        kept = bytes(b for b, g in zip(own, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False] + gone))
        assert tuple(got[i]) == (i, len(own), sum(gone), spans, sha(kept))


def test_archived_pages(spark, tmp_path):
    page = "<p>" + "a page long enough to be stored once " * 5
    html = [page, "short", None, page, "short", "é" * 50, "é" * 50, "x" * 99, "x" * 99, page, "é" * 300_000]
    ids = [70, 3, 4, 50, 6, 9, 8, 10, 11, 60, 12]
    rows = list(zip(ids, [None, *(f"http://example.org/{i}" for i in ids[1:])], html))
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    first = {}
    for i, h in sorted(zip(ids, html)):
        first.setdefault(h, i)
    expected = []
    for i, h in sorted(zip(ids, html)):
        data = (h or "").encode()
        again = len(data) >= 100 and first[h] != i
        expected.append((i, len(data), sha(data), "revisit" if again else "response", first[h] if again else None))
    assert sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())) == expected
    assert sum(e[3] == "revisit" for e in expected) == 3


def test_near_duplicates(spark, folder, texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
    words = list(map(lower, texts))
    sets = [{tuple(w[i:i + SHINGLE]) for i in range(max(1, len(w) - SHINGLE + 1))} if w else set() for w in words]
    home = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((home[a], home[b]))
                home = [low if h == high else h for h in home]
    expected = [(i, len(s), h, i == h) for i, (s, h) in enumerate(zip(sets, home))]
    got = queries.near_duplicate_documents(spark, folder)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got.collect()) == expected
    assert sum(not e[3] for e in expected) >= 4


def test_language_scores(spark, folder, texts):
    tokens = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split() + [None] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for own, out in zip(tokens, held_out) if not out for w in own)
    total = sum(counts.values())
    got = by_id(queries.document_language_scores(spark, folder))
    assert len(got) == len(texts) and any(held_out)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert tuple(got[i])[1:5] == (held_out[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_fingerprints(spark, folder, texts):
    got = by_id(queries.fingerprinted_documents(spark, folder))
    order = sorted(range(len(texts)), reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[following] or ""
        cut = len(text) // 3
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(text[:len(text) - cut] + other[:cut]))
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        if text == other or got[i].fingerprint == got[following].fingerprint:
            assert got[i].near_next == 1
    assert got[20].fingerprint == got[len(texts) - 4].fingerprint


def test_toxicity(spark, folder, texts):
    got = by_id(queries.document_toxicity(spark, folder))
    assert len(got) == len(texts)
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_shards(spark, folder, texts):
    got = by_id(queries.sharded_documents(spark, folder))
    slots = defaultdict(list)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert tuple(got[i])[1:4] == (len(data) + 1, zlib.crc32(data), "bytes") and got[i].grown_shard is None
        slots[got[i].shard].append(got[i].slot)
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_aligned_tokens(spark, folder, texts):
    got = by_id(queries.aligned_documents(spark, folder))
    assert len(got) == len(texts) and tuple(got[0])[1:] == (0, 0, 0, 0, 0, 0, "")
    for r in got.values():
        assert r.n_groups <= min(r.n_a, r.n_b) and max(r.n_a, r.n_b) <= r.n_links <= r.count_sum
        assert r.n_best <= r.n_links and len(r.groups_sha256) == (64 if r.n_groups else 0)


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    """Made-up documents: mild insults stand for toxic language, the address is nobody's."""
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choices(["ta", "lo", "mer", "sin", "ga"], k=4)) for _ in range(n))
    rows, labels = [], []
    for i in range(900):
        insult = f" {rng.choice(['blockhead', 'nitwit', 'dunderhead'])} " if i % 4 == 0 else " "
        rows.append((i, text(20) + insult + text(20)))
        labels.append((i, 1, int(i % 4 == 0)))
    item = text(30)
    clean, leak, private = text(80), f"{text(50)} {item} {text(50)}", f"{text(40)} jane.roe@example.org"
    rows += [(1000, clean), (1001, clean), (1002, clean + " end"), (1003, leak), (1004, private), (1005, None),
             (1006, ""), (1007, "what a nitwit " + text(30))]
    (spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                           "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist()
              for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i for i in packed if i >= 1000} == {1000, 1004, 1005, 1006}
    ids = lambda t: tokenizer.encode(t, add_special_tokens=False).ids + [1]
    assert packed[1000] == ids(clean) and packed[1005] == packed[1006] == [1]
    assert packed[1004] == ids(private.replace("jane.roe@example.org", "<EMAIL>"))
    kept = [i for i in packed if i < 900]
    assert sum(i % 4 != 0 for i in kept) >= 670 and sum(i % 4 == 0 for i in kept) <= 5
