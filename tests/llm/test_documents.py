"""Operators over documents, against brute force or held-out labels on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm import (
    components, context_tree, decontamination, host_quality, language, mixture, near_duplicates, tables, toxicity,
)
from tests.helpers import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, odd and long texts, nulls, a repeated row and a clashing column."""
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "naïve"]
    text = lambda n: " ".join(random.choice(vocabulary, n))
    base = text(120)
    rows = [base, base, base + " one more", "x " + base, base.upper(), text(90), text(3), "", None, " \t\n", "!!! ###"]
    rows += [text(40) + "\n" + text(5) + "\nsame line\nsame line\n" for _ in range(4)] + ["a b c a b c a b c " * 30]
    rows += [text(30_000), base.replace("w1", "v1", 3), "word\x00with null", "a\x0bb\x85c"]
    made = [(i, t, ["en", None, "de"][i % 3], [None, "s1", "s2"][i % 3], "clash") for i, t in enumerate(rows)]
    return spark.createDataFrame([*made, made[5], (None, base, None, None, None)], SCHEMA).repartition(3).cache()


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def shingles(text):
    words = WORD.findall(lowered(text))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def linked_groups(sets):
    """The smallest id that each id reaches over links of similarity 0.75 or more."""
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if b < a and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_no_link_is_lost_among_many_texts_with_a_common_passage(spark):
    random = np.random.default_rng(11)
    word = lambda n: [f"v{x}" for x in random.integers(0, 10**6, n)]
    # Made-up texts: each shares about 0.6 with all others, and every tenth is a near copy of an earlier one.
    common, rows = word(150), []
    for i in range(400):
        rows.append([*rows[int(random.integers(i))][:-4], *word(4)] if i % 10 == 9 else common + word(45))
    made = [(i, " ".join(r)) for i, r in enumerate(rows)]
    want = linked_groups({i: shingles(t) for i, t in made})
    assert 30 <= sum(i != g for i, g in want.items()) <= 60
    docs = spark.createDataFrame(made, "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == want


def test_signature_bits_estimate_similarity():
    random = np.random.default_rng(1)
    values = random.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = (np.frombuffer(near_duplicates.packed_bits(near_duplicates.minima(v)), np.uint64)[None] for v in (values[:2500], values[500:]))
    assert near_duplicates.estimated_similarity(a, a)[0] == 1
    assert abs(near_duplicates.estimated_similarity(a, b)[0] - 2000 / 3000) < 0.2


def test_components_reach_the_smallest_id(spark):
    links = [(i + 1, i) for i in range(1, 40)] + [(100, 90), (100, 95), (7, 7)]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_rule_measures_equal_brute_force(docs):
    found = {r.doc_id: r for r in host_quality.judge(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), "source").collect()}
    for row in docs.where("doc_id IS NOT NULL").collect():
        text, got = row.text or "", found[row.doc_id]
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (got.n_words, got.word_chars) == (len(words), sum(map(len, words)))
        assert (got.n_symbols, got.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert got.n_repeat_words == len(covered)
        assert got.component_id == "clash"


def test_hosts_are_shrunk_and_rejected(spark):
    rows = [("bad", True)] * 200 + [("good", False)] * 300 + [("small", True)] * 1 + [(None, False)] * 50
    found = {r.host: r for r in host_quality.host_verdicts(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert not found["bad"].host_kept and found["good"].host_kept and found[None].host_kept
    assert found["small"].failure_rate < found["bad"].failure_rate


def test_single_word_baseline_and_tree_scores(docs):
    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    counts = tables.stored(context_tree.count_sequences(rows, 4), "test-counts")
    found = context_tree.score(rows, counts).collect()
    texts = {r.doc_id: WORD.findall(lowered(r.text)) + ["\0"] for r in rows.collect()}
    seen = Counter(w for t in texts.values() for w in t)
    total = sum(seen.values())
    for row in found:
        want = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in texts[row.doc_id])
        assert row.base_score == pytest.approx(want) and row.n_known == row.n_tokens == len(texts[row.doc_id])
        assert row.train_tokens == total and row.log10_probability < 0
    # After any context, the probabilities of all 256 next bytes sum to one.
    context = int.from_bytes(b"w12 ", "big") << 8
    every = rows.sparkSession.range(context, context + 256).withColumnRenamed("id", "key")
    assert sum(10 ** r.value for r in context_tree.sequence_scores(counts, every).collect()) == pytest.approx(1)


def exact_tree_scores(trained, texts, depth):
    """log10 probability of each text and its end by a tree of plain dictionaries."""
    def choices(text):
        data = b"\0" * depth + lowered(text).encode() + b"\0"
        for i in range(depth, len(data)):
            for bit in range(8):
                yield data[i - depth:i], (1 << bit) | (data[i] >> (8 - bit)), data[i] >> (7 - bit) & 1

    nodes, children = {}, {}
    for context, decided, one in (c for t in trained for c in choices(t)):
        for d in range(depth + 1):
            node = (context[depth - d:], decided)
            nodes.setdefault(node, [0, 0])[one] += 1
            if d:
                children.setdefault((node[0][1:], decided), set()).add(node)
    evidence, weight = {}, {}
    for node in sorted(nodes, key=lambda n: -len(n[0])):
        a, b = nodes[node]
        alone = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        below = sum(evidence[c] for c in children.get(node, ()))
        evidence[node] = alone if len(node[0]) == depth else np.logaddexp(alone, below) - math.log(2)
        weight[node] = 1 if len(node[0]) == depth else math.exp(alone - math.log(2) - evidence[node])

    def chosen(context, decided, one):
        path = [n for d in range(depth + 1) if (n := (context[depth - d:], decided)) in nodes]
        p = 0.5
        for node in reversed(path):
            here = (nodes[node][1] + 0.5) / (sum(nodes[node]) + 1)
            p = here if node is path[-1] else weight[node] * here + (1 - weight[node]) * p
        return p if one else 1 - p

    return [sum(math.log10(chosen(*c)) for c in choices(text)) for text in texts]


def test_tree_scores_equal_a_tree_with_one_node_for_each_context(spark):
    random = np.random.default_rng(8)
    # Made-up texts of random letters: far more contexts than a small table would hold.
    made = ["".join(random.choice(list("abcdefghijklmnop é"), 400)) for _ in range(20)] + ["", "Abc abc"]
    docs = spark.createDataFrame(list(enumerate([*made, None])), "doc_id int, text string").repartition(3)
    counts = tables.stored(context_tree.count_sequences(docs.where("doc_id >= 5"), 4), "test-counts")
    found = {r.doc_id: r.log10_probability for r in context_tree.score(docs, counts).collect()}
    assert len(found) == len(made) + 1
    want = exact_tree_scores([*made[5:], ""], [*made, ""], 4)
    assert [found[i] for i in range(len(want))] == pytest.approx(want)


def test_scoring_writes_texts_and_no_tree_nodes(docs, monkeypatch):
    rows = docs.select("doc_id", "text")
    counts, written, stored = tables.stored(context_tree.count_sequences(rows, 4), "test-counts"), [], tables.stored
    monkeypatch.setattr(tables, "stored", lambda df, name: written.append(df.count()) or stored(df, name))
    assert context_tree.score(rows, counts).count() == rows.count()
    assert sum(written) == rows.count()


def test_languages_are_told_apart_on_held_out_texts(spark):
    random = np.random.default_rng(3)
    words = {"en": "the of and to in that was with for this are from".split(), "de": "der die und das nicht mit von ist auch für ein eine".split()}
    rows = [(i, " ".join(random.choice(words[lang], 25)), lang) for i in range(300) for lang in [["en", "de"][i % 2]]]
    made = spark.createDataFrame([*rows, (900, "12 !?", "en"), (901, None, "de"), (902, "", None)], "doc_id bigint, text string, lang string")
    model = language.fit(made.where("doc_id < 200"))
    found = {r.doc_id: r for r in language.predict(made, model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].lang_rejected for i, _, lang in rows[200:])
    assert all(found[i].lang_pred == "und" and found[i].lang_rejected and found[i].lang_score == 0 for i in (900, 901, 902))
    nothing = language.fit(made.where("lang = 'fr'"))
    assert {r.lang_pred for r in language.predict(made, nothing).collect()} == {"und"}


@pytest.mark.parametrize("left_out", ["en", "de", "es", "fr"])
def test_texts_in_a_language_not_learned_are_rejected(spark, left_out):
    docs = tables.read(spark, data_dir("sf0.01"), "documents").where("lang IS NOT NULL").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out & (F.col("lang") != left_out)))
    found = language.predict(docs.where(held_out | (F.col("lang") == left_out)), model).toPandas()
    unknown = found[found.lang == left_out]
    assert unknown.lang_rejected.mean() >= 0.9
    known = found[found.lang != left_out]
    assert known.lang_rejected.mean() <= 0.02 and (known.lang_pred == known.lang).mean() >= 0.97


def test_learning_takes_a_bounded_number_of_subwords(spark):
    # A made-up text of random letters holds nearly every subword bucket.
    letters = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz"), 300_000)
    rows = language.training_rows(spark.createDataFrame([("en", "".join(letters)), ("de", "kurz")], "lang string, text string"))
    assert sorted(len(buckets) for _, buckets, *_ in rows)[1] == language.MAX_SUBWORDS
    assert all(shares.sum() == pytest.approx(1, abs=1e-3) for _, _, shares, _ in rows)


def test_toxicity_finds_disguised_terms_and_spares_exceptions(spark):
    random = np.random.default_rng(4)
    plain = [f"word{chr(97 + i)}" for i in range(20)]
    # Made-up insults stand for real ones.
    rows = [(" ".join([*random.choice(plain, 20), *(["blargh"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"), ["blargh museum"])
    tried = ["you Bl4rgh", "you blаrgh", "the blargh museum", "worda wordb", "", None]
    made = spark.createDataFrame([(i, t, "x") for i, t in enumerate(tried)], "doc_id int, text string, toxicity string")
    found = {r.doc_id: r.toxicity for r in toxicity.score(made, lexicon).collect()}
    assert found[0] > 0.5 and found[1] > 0.5
    assert all(found[i] < 0.5 for i in (2, 3, 4, 5))


def test_terms_inside_exceptions_do_not_count_in_texts_of_any_length():
    random = np.random.default_rng(6)
    # Made-up terms, one of them also a phrase of two words.
    weights = {"a": 1.0, "b": 2.0, "a c": 4.0}
    exceptions = ["a b", "b a c", "c d"]
    automaton = toxicity.Lexicon(weights, exceptions).automaton()
    for size in (1, 5, 40, 60_000):
        words = [str(w) for w in random.choice(list("abcde"), size)]
        places = lambda phrase: [i for i in range(size) if words[i:i + len(phrase.split())] == phrase.split()]
        inside = {(i + j, i + j + n) for p in exceptions for i in places(p) for n in (1, 2) for j in range(len(p.split()) - n + 1)}
        want = sum(w for t, w in weights.items() for i in places(t) if (i, i + len(t.split())) not in inside)
        assert toxicity.density(" ".join(words), automaton) == pytest.approx(want / (size + 1) ** toxicity.LENGTH_POWER)


def test_windows_with_few_shared_words_are_no_proximity_matches(spark):
    item = "one two three four five six seven eight nine ten"
    # The second made-up text shares only four words of the window, the third has them in another order.
    made = [item.replace("six", "6"), "one two three four v w x y z u", "ten nine eight seven six five four three two one"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id int, text string")
    found = decontamination.passage_matches(docs, spark.createDataFrame([(1, item)], "item_id int, text string"), slack=3)
    assert {r.doc_id for r in found.where("size(near) > 0").collect()} <= {0}
    inserted = spark.createDataFrame([(0, item.replace("six", "extra six"))], "doc_id int, text string")
    assert decontamination.passage_matches(inserted, spark.createDataFrame([(1, item)], "item_id int, text string"), slack=3).where("size(near) = 1").count() == 1


def test_benchmark_passages_equal_brute_force(spark):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    item = "One two, three four five six seven eight nine ten eleven twelve"
    items = [(1, item), (2, "short Item"), (3, None), (4, "..."), (5, item), (6, "é")]
    texts = ["pre " + item.upper() + " post", "a short-item b SHORT item", item.replace("five", "5"), None, "", "É é", item + " " + item, "nothing", item.replace("eleven", "extra eleven")]
    made = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x")], "doc_id bigint, text string, near string")
    found = decontamination.passage_matches(made, spark.createDataFrame(items, "item_id int, text string"))
    windows = {}
    for i, text in items:
        words = split.findall(lowered(text))
        for j in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[j:j + 10]), set()).add(i)
    got = found.select("doc_id", "text", "n_words", "phrases", decontamination.hit_words(found["phrases"]).alias("hit")).collect()
    for row in got:
        words = split.findall(lowered(row.text))
        want = {(j + 1, len(w)): ids for w, ids in windows.items() for j in range(len(words)) if tuple(words[j:j + len(w)]) == w}
        assert row.n_words == len(words)
        assert {(p.start, p.n): set(p["items"]) for p in row.phrases} == want
        assert row.hit == len({s + k for s, n in want for k in range(n)})
    near = decontamination.passage_matches(made, spark.createDataFrame(items, "item_id int, text string"), slack=2)
    assert {r.doc_id for r in near.where("size(near) > 0").collect()} == {8}


def test_altered_passages_are_reported_next_to_exact_ones(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    # Made-up documents: an exact passage, one with an inserted word, and none.
    docs = spark.createDataFrame([(1, item), (2, item.replace("six", "extra six")), (3, "nothing")], "doc_id int, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    altered = {r.doc_id: r for r in decontamination.check_documents(spark, str(tmp_path)).collect()}
    assert {i: (r.contaminated, r.n_items, [n["items"] for n in r.near]) for i, r in altered.items()} == {
        1: (True, 1, []), 2: (False, 0, [[7]]), 3: (False, 0, [])
    }
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: len(r.near) for r in kept} == {2: 1, 3: 0}


def test_every_range_of_lengths_gives_its_share():
    # Each length is held by one document, as is usual for long texts.
    lengths, counts = np.arange(50, 5050), np.ones(5000, dtype=np.int64)
    budget = int(lengths.sum()) * 2 // 5
    for offset in (0.0, 0.3, 0.99):
        taken = mixture.fit_budget(lengths, counts, budget, offset)
        assert (lengths * taken).sum() == budget
        assert all(abs(part.mean() - 0.4) < 0.02 for part in np.split(taken, 10))


def test_budget_is_fitted_and_targets_are_capped(docs):
    assert mixture.target_sizes({"a": 10, "b": 100, "c": 1000}) == {"a": 30.0, "b": 300.0, "c": 780.0}
    lengths, counts = np.array([3, 7, 500]), np.array([4, 4, 2])
    for budget in range(0, 1041):
        taken = mixture.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (lengths * taken).sum() <= budget
    assert (lengths * mixture.fit_budget(lengths, counts, 517)).sum() == 517
    first, again = (sorted(map(str, mixture.mix(docs).select("doc_id", "source", "size", "copies").collect())) for _ in range(2))
    assert first == again and len(first) == docs.count()


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixture.mix(none).count() == 0
    assert host_quality.judge(none, "source").count() == 0
    assert decontamination.passage_matches(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0
    lexicon = toxicity.learn(none.selectExpr("text", "1 AS toxic"))
    assert toxicity.score(docs, lexicon).where("toxicity >= 0.5").count() == 0


def test_crowded_bands_join_all_groups_that_near_copies_connect(spark, monkeypatch):
    """300 made-up edits of one text share bands; only some are near copies of each other."""
    monkeypatch.setattr(near_duplicates, "PIECE_SHINGLES", 5_000)
    draw = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(300):
        words = list(base)
        for at in draw.choice(120, draw.integers(1, 7), replace=False):
            words[at] = f"changed{i}x{at}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "id bigint, text string")
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(116)} for i, t in rows}
    want = {i: i for i in sets}
    for _ in range(20):
        for a in sets:
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                    want[a] = want[b] = min(want[a], want[b])
    signed = tables.stored(near_duplicates.signatures(docs), "signed")
    alone = docs.selectExpr("id", "id AS component")
    links = near_duplicates.crowded_links(signed, alone, docs)
    got = {i: i for i in sets} | {r["id"]: r["component"] for r in components.components(links).collect()}
    assert got == want and 1 < len(set(want.values())) < 200
    assert near_duplicates.crowded_links(signed, docs.selectExpr("id", "0L AS component"), docs).count() == 0


def test_pairs_tested_text_by_text_grow_with_the_texts(spark, monkeypatch):
    """300 made-up edits of one text make thousands of similar pairs, few of which are links."""
    draw = np.random.default_rng(6)
    rows = []
    for i in range(300):
        words = [f"w{j}" for j in range(120)]
        for at in draw.choice(120, 3, replace=False):
            words[at] = f"changed{i}x{at}"
        rows.append((i, " ".join(words)))
    tested, confirmed = [], near_duplicates.confirmed
    monkeypatch.setattr(near_duplicates, "confirmed", lambda pairs, docs: tested.append(pairs.count()) or confirmed(pairs, docs))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    sets = {i: shingles(t) for i, t in rows}
    want = {i: i for i in sets}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    assert {r.doc_id: r.component_id for r in found.collect()} == want
    assert sum(tested) < 10 * len(rows)
