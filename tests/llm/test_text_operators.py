"""Decontamination, licence scans, quality and language-model scores.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vaultmart.llm import language_model, recurrent
from vaultmart.llm.decontaminate import contamination, find_phrases, positional_index, without_benchmark_items
from vaultmart.llm.license_scan import PHRASES, TEMPLATES, scan_licenses
from vaultmart.llm.quality import fit_quality, good_documents, score_quality
from vaultmart.llm.words import ALNUM, SPACED, hash_words, word_hashes


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.mark.parametrize(("table", "pattern"), [(SPACED, r"[^\x20\x09-\x0D]+"), (ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_follow_the_pattern(table, pattern):
    texts = ["", None, "a", " B  b\t", "é-É\x85x", "x" * 5000, "", "1 a1\x00b", "end"]
    column = pa.array(["skipped", *texts]).slice(1)
    found = [h[a:b].tolist() for _, _, h, o in word_hashes(column, table) for a, b in zip(o[:-1], o[1:])]
    assert found == [hash_words(re.findall(pattern, lower(t))).tolist() for t in texts]


def test_contamination_equals_brute_force(spark):
    draw = random.Random(5)
    some = lambda n: [draw.choice("the of and cat dog sun é9 red".split()) for _ in range(n)]
    items = [(10, " ".join(some(14))), (9, " ".join(some(11)).upper()), (3, "rare phrase"), (4, None), (None, "cat"), (5, "!?"), (10, "another text of item ten that is long enough to matter")]
    docs = []
    for i in range(60):
        own = some(draw.randint(0, 60))
        if i % 4 == 0:
            at = draw.randint(0, len(own))
            own[at:at] = draw.choice(items[:3])[1].split()
        docs.append((i, draw.choice([" ", ", ", "\n"]).join(own)))
    docs += [(60, None), (61, "rare, PHRASE rare"), (None, "rare phrase"), (61, "rare"), (62, "phrase")]
    windows = {}
    for name, text in items:
        own = words(text)
        for k in range(len(own) - min(10, len(own)) + 1 if own and name is not None else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(name))
    wanted = []
    for i, text in docs:
        own, hit, names = words(text), set(), set()
        for window, found in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= found
        wanted.append((str(i), len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, shard int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((str(r[0]), *r[1:6]) for r in contamination(table, benchmark).collect())
    assert found == sorted(wanted) and sum(w[5] for w in wanted) > 10
    kept = without_benchmark_items(table, benchmark)
    clean = {w[0] for w in wanted} - {w[0] for w in wanted if w[5]} | {"None"}
    assert {str(r.doc_id) for r in kept.collect()} == clean and kept.columns == table.columns
    assert contamination(table, benchmark.where("item_id > 99")).where("contaminated").count() == 0
    assert contamination(table.where("doc_id > 99"), benchmark).count() == 0


def test_items_whose_words_are_missing_do_no_harm(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma"), (2, "delta")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha beta"), (2, "beta unknown gamma")], "item_id long, text string")
    assert {r.doc_id: (r.n_hit, r.n_items) for r in contamination(docs, items).collect()} == {1: (2, 1), 2: (0, 0)}


def test_proximity_allows_words_to_move(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha beta x gamma delta"), (3, "alpha x x x beta gamma delta")], "doc_id long, text string")
    item = spark.createDataFrame([("q", "alpha beta gamma delta")], "item_id string, text string")
    index = positional_index(docs)
    ids = {(r.shard, r.row): r.id for r in index.where("term is null").collect()}
    near = {ids[r.shard, r.row]: r.hits for r in find_phrases(index, item, slop=1).collect()}
    assert near == {1: [0, 1, 2, 3], 2: []}


def test_licences(spark):
    mit = TEMPLATES[0][1]
    rows = [
        (1, "Released UNDER the MIT licence"), (2, "x under the mit license, under the MIT License."), (3, f"start {mit} end"),
        (4, mit.replace("sublicense", "sell")), (5, " ".join(mit.split()[:30])), (6, "Apache License, Version 2.0; CC BY-NC 4.0"),
        (7, "GNU Lesser General Public License"), (8, None), (9, "cc by"), (10, "nc cc by nc"),
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.labels for i, r in found.items()} == {1: "", 2: "mit", 3: "mit", 4: "mit", 5: "", 6: "apache-2,cc-by-nc", 7: "lgpl", 8: "", 9: "", 10: "cc-by-nc"}
    for i, text in rows:
        own = words(text)
        places = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split())
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), *((places[0][0], places[-1][0]) if places else (None, None)))
        assert r.base_labels == ",".join(sorted({p[1] for p in places})) and 0 <= r.score <= 1
    assert found[3].score == 1 and found[3].spans[0].first_word == 1 and 0.8 < found[4].score < 1


def test_templates_with_one_changed_word_keep_label_and_score(spark):
    rows, wanted = [], {}
    for label, text in TEMPLATES:
        own = words(text)
        for k in range(len(own)):
            covered = sum(n for n in (k, len(own) - 1 - k) if n >= 3) / len(own)
            if covered >= 0.8:
                wanted[len(rows)] = (label, covered)
                rows.append((len(rows), " ".join([*own[:k], "changed", *own[k + 1 :]])))
    found = {r.doc_id: {(s.label, s.covered) for s in r.spans} for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(rows) > 250 and [i for i in wanted if wanted[i] not in found[i]] == []


def test_copies_of_a_template_are_spans_of_their_own(spark):
    own = words(TEMPLATES[0][1])
    copies = [*own[:50], "changed", *own[51:-1], "changed", *own[:20], "changed", *own[21:], *own]
    (row,) = scan_licenses(spark.createDataFrame([(1, " ".join(copies))], "doc_id long, text string")).collect()
    assert [(s.first_word, s.end_word) for s in row.spans] == [(0, 86), (87, 174), (174, 261)]


def test_texts_without_any_licence_words(spark):
    docs = spark.createDataFrame([(1, "nothing of the kind"), (2, None), (3, "")], "doc_id long, text string").coalesce(1)
    assert [(r.doc_id, r.n_words, r.n_base, r.labels, r.score) for r in scan_licenses(docs).orderBy("doc_id").collect()] == [
        (1, 4, 0, "", 0.0), (2, 0, 0, "", 0.0), (3, 0, 0, "", 0.0)]


def test_quality_is_learned_and_kept_out_of_sight(spark):
    draw = random.Random(2)
    some = lambda: [("".join(draw.choice("aeinrst") for _ in range(draw.randint(2, 7)))) for _ in range(draw.randint(5, 200))]
    rows = [(i, " ".join(some()) + "." if i % 3 else " | ".join(some())) for i in range(500)]
    docs = spark.createDataFrame([*((i, t, "x") for i, t in rows), (900, None, "x"), (901, "", "x"), (None, rows[1][1], "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([*((i, int(i % 3 > 0)) for i, _ in rows), (1, None), (2, 0), (None, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: (r.score, r.predicted) for r in score_quality(docs, model).collect()}
    unseen = [i for i, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([scores[i][1] == (i % 3 > 0) for i in unseen]) > 0.95 and len(unseen) > 80
    assert all(0 <= s <= 1 and p == (s >= 0.7) for s, p in scores.values()) and len(scores) == 503
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, (_, p) in scores.items() if p}
    empty = fit_quality(docs, labels.where("quality > 5"))
    assert {round(r.score, 2) for r in score_quality(docs, empty).collect()} == {0.5}


def test_unigram_scores_are_exact_and_the_model_beats_them(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 3)  # so that most words are rare ones
    draw = random.Random(4)
    follow = {w: draw.sample(range(60), 2) for w in range(60)}
    rows = []
    for i in range(300):
        own = [draw.randrange(60)]
        for _ in range(draw.randint(0, 120)):
            own.append(draw.choice(follow[own[-1]]))
        rows.append((i, " ".join(f"W{w}" for w in own) + (f" odd{i}" if i % 9 == 0 else "")))
    rows += [(300, None), (301, ""), (5, rows[5][1]), (None, "w1 w2")]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    tokens = [lower(t).split() + [None] for _, t in rows]
    count = Counter(w for (i, _), own in zip(rows, tokens) if not held(i) for w in own)
    total, norm = sum(count.values()), math.log10(sum(count.values()) + 0.5 * (len(count) + 1))
    wanted = sorted((str(i), held(i), len(own), sum(count[w] > 0 for w in own), total) for (i, _), own in zip(rows, tokens))
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in found) == wanted
    base = {str(i): sum(math.log10(count[w] + 0.5) - norm for w in own) for (i, _), own in zip(rows, tokens)}
    assert all(r.base_score == pytest.approx(base[str(r.doc_id)]) for r in found)
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_predicted_words_grow_with_the_corpus(spark):
    sizes = []
    for n in (2_000, 32_000):
        docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(k, n, 40)),) for k in range(40)], "text string")
        vocabulary = language_model.count_words(docs, 8)
        own = np.unique(vocabulary.symbols[vocabulary.symbols > 0])
        assert len(own) == len(vocabulary.words) <= len(vocabulary.shares)
        sizes.append(len(own))
    assert sizes[0] > 1_500 and sizes[1] > 3 * sizes[0]


def test_recurrent_gradient_and_state():
    draw = np.random.default_rng(0)
    offsets = np.array([0, 40, 41, 100])
    outputs = 23 * 23
    targets = draw.integers(0, outputs, 100).astype(np.int32)
    inputs = np.concatenate([[0], targets[:-1]]).astype(np.int32)
    inputs[offsets[:-1]] = recurrent.INPUTS
    flat = recurrent.initial(np.full(outputs, 1 / outputs))
    together = recurrent.log_probabilities(flat, inputs, targets, offsets)
    alone = [recurrent.log_probabilities(flat, inputs[a:b], targets[a:b], np.array([0, b - a]))[0] for a, b in zip(offsets[:-1], offsets[1:])]
    assert together == pytest.approx(alone, rel=1e-4)
    seen = np.full(len(flat), 1e-6, np.float32)
    for _ in range(60):
        flat, seen = recurrent.train(flat, seen, inputs, targets, offsets)
    assert recurrent.log_probabilities(flat, inputs, targets, offsets).sum() > together.sum() / 2


def test_a_long_document_does_not_widen_the_memory_of_scoring():
    sizes = np.array([40_000] + [20] * 600)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    inputs = np.arange(offsets[-1], dtype=np.int32) % 400
    flat = recurrent.initial(np.full(500, 1 / 500))
    tracemalloc.start()
    found = recurrent.log_probabilities(flat, inputs, inputs, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found < 0).all() and peak < 400 * len(inputs)


def test_model_probabilities_are_the_same_for_scores_out_of_range():
    flat = recurrent.initial(np.full(600, 1 / 600))
    words = np.arange(1, 101, dtype=np.int32)
    expected = recurrent.log_probabilities(flat, words, words, np.array([0, 40, 100]))
    for shift in (500, -500):  # added to all scores, it changes no probability
        moved = flat.copy()
        parameters = recurrent.views(moved)[1]
        parameters["words"][-1] += shift
        parameters["classes"][-1] += shift
        found = recurrent.log_probabilities(moved, words, words, np.array([0, 40, 100]))
        assert np.allclose(found, expected, atol=0.01)
