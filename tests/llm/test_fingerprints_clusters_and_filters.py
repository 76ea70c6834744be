"""SimHash groups, clusters and filter interactions against brute force on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash

from ratewise.llm import clustering, filter_audit, simhash, term_matrix
from tests.helpers import data_dir

SPACE = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id bigint, text string, source string"


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = SPACE.findall(lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: copies, near copies, one word, none, null, and a very long one."""
    base = [f"word{i}" for i in range(400)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(20)]
    rows = [
        (1, " ".join(base), "a"), (2, " ".join(base).upper(), "a"), *((10 + i, t, "b") for i, t in enumerate(near)),
        (40, None, None), (41, "", ""), (42, " \t\r\n", "b"), (43, "one", "b"), (44, "One two", None), (45, "Été № 5 # É", "c"),
        (46, "x y " * 150_000, "c"), (47, "\x1cа b A|B", "c"),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_groups_equal_brute_force(spark, odd_docs):
    rows = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    groups = plain_groups(prints)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in rows}
    assert len({got[i][1] for i in range(10, 30)}) < 10
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_groups_of_given_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.document_groups(spark, data_dir("sf0.001")).collect()}
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_repeated_and_null_ids_have_defined_groups(spark):
    docs = spark.createDataFrame([(5, "a b c d", "x"), (5, "a b c d", "x"), (3, "A B C D", "x"), (None, "a b c d", "x")], DOCS)
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, None), (3, 3), (5, 3), (5, 3)]


def test_every_close_pair_shares_a_choice_of_blocks():
    random = np.random.default_rng(3)
    masks = simhash.block_masks()
    for _ in range(2_000):
        bits = random.choice(64, 3, replace=False)
        assert any(not sum(1 << int(b) for b in bits) & mask for mask in masks)


def test_links_connect_crowded_keys_dealt_into_pieces(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_ROWS", 8)
    prints = [(i, i * 3) for i in range(120)]
    found = simhash.close_links(spark.createDataFrame(prints, "id bigint, fingerprint bigint")).collect()
    links = {(r["a"], r["b"]) for r in found}
    assert all((prints[a][1] ^ prints[b][1]).bit_count() <= 3 for a, b in links)
    group = dict.fromkeys(range(120))
    group = {i: i for i in group}
    for _ in range(120):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(dict(prints))


def plain_clusters(vectors, clusters=16, rounds=3):
    kept = {
        i: [int(np.floor(64 * float(x))) for x in v] for i, v in vectors
        if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in order]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = Counter()
    for d, n in found.values():
        inertia[n] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in found.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clusters_equal_brute_force(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect()
    got = {r["vec_id"]: tuple(r)[1:] for r in clustering.cluster_embeddings(spark, data_dir(scale)).collect()}
    assert got == plain_clusters([(r["vec_id"], r["embedding"]) for r in rows])


def test_unusable_vectors_ties_and_few_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, cluster string"
    bad = [None, [], [1.0] * 63, [1.0] * 65, [None] + [0.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    vectors = [[0.0] * 64, [0.0] * 64, [-0.01] * 64, [5.5] * 64]
    rows = [(i, v, "x") for i, v in enumerate([*bad, *vectors])]
    got = {r["vec_id"]: tuple(r)[1:] for r in clustering.cluster(spark.createDataFrame(rows, schema)).collect()}
    assert got == plain_clusters([(i, v) for i, v, _ in rows])
    assert set(got) == {7, 8, 9, 10}
    assert clustering.cluster(spark.createDataFrame(rows[:7], schema)).count() == 0


def plain_audit(docs, labels):
    """One row per part, order and step, by applying the filters one after another."""
    out, first = {}, {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = {}
    for i, text, part in docs:
        text = text or ""
        words = SPACE.findall(text)
        failed.setdefault(part or "", {})[i] = {
            f for f, bad in zip("ABCDE", (
                len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                re.search("[#$%&*|]", text), i > first[text],
            )) if bad
        }
    for part, fails in failed.items():
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(fails)
            for step, f in enumerate(order, 1):
                removed = {i for i in left if f in fails[i]}
                gone = {i for i in fails if i not in left and f in fails[i]}
                left -= removed
                shapley[f] += len(removed)
                out[part, order, step] = [
                    len(left), len(removed), len(gone), sum(s == {f} for s in fails.values()),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_filter_report_equals_applying_the_filters(spark, scale):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{data_dir(scale)}/labels.parquet").collect()}
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_documents(spark, data_dir(scale)).collect()}
    assert got == plain_audit(docs, labels)


def test_filter_report_of_odd_texts(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (43, None, 1), (43, 1, None)], "doc_id bigint, quality int, toxic int")
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit(odd_docs, labels).collect()}
    assert got == plain_audit([tuple(r) for r in odd_docs.collect()], {1: (1, 0), 2: (1, 1), 43: (1, 1)})
    assert filter_audit.audit(odd_docs.limit(0), labels).count() == 0


def test_matrix_holds_every_word_count(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 4_000)
    matrix = term_matrix.term_matrix(odd_docs)
    ids = term_matrix.dictionary(matrix).collect()
    word = {r["word_id"]: r["word"] for r in ids}
    assert len(word) == len(ids) == len(set(word.values()))
    got = {}
    for shard in matrix.collect():
        for i, doc in enumerate(shard["docs"]):
            row = slice(shard["row_starts"][i], shard["row_starts"][i + 1])
            got[doc["doc_id"]] = {word[shard["word_ids"][w]]: n for w, n in zip(shard["numbers"][row], shard["counts"][row])}
    assert got == {r["doc_id"]: Counter(SPACE.findall(r["text"] or "")) for r in odd_docs.collect()}
