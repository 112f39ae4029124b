"""Near copies of documents, lines and vectors against brute force.  All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from vaultmart.llm.graph import connected_components, local_roots
from vaultmart.llm import similar
from vaultmart.llm.line_dedup import KINDS, _bands, _unsettled, repeated_lines, dedupe_lines
from vaultmart.llm.ngram_join import ngram_components, without_near_copies
from vaultmart.llm.similar import similar_pairs
from vaultmart.llm.vector_dedup import near_vectors


def roots(nodes, links):
    """Smallest reachable node of each, by repeated passes."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def near_copy_corpus():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeéßx") for _ in range(draw.randint(1, 5)))
    bases = [[word() for _ in range(draw.choice([4, 30, 80, 400]))] for _ in range(25)]
    texts = []
    for base in bases:
        for _ in range(draw.randint(1, 5)):
            own = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 6])):
                own[draw.randrange(len(own))] = word()
            texts.append(draw.choice([" ", "\n", "  "]).join(own))
    return texts + ["", None, " \t\n", "one", "ONE", "one two", texts[0].upper(), texts[0]]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_ngram_components_equal_brute_force(spark, width, percent):
    rows = list(enumerate(near_copy_corpus()))
    sets = {i: shingles(t, width) for i, t in rows}
    links = []
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                links.append((a, b))
    low = roots(sets, links)
    assert len(links) > 20
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, item long, grp string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, width, percent).collect()}
    assert found == {i: (len(sets[i]), low[i]) for i in sets}


def test_near_copies_keep_rows_without_id_and_all_columns(spark):
    text = "a b c d e f g h i j k l"
    docs = spark.createDataFrame([(5, text, 1), (2, text, 2), (None, text, 3), (7, None, 4), (8, "", 5)], "doc_id long, text string, bands int")
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.bands for r in kept.collect()) == [2, 3, 4, 5]
    assert without_near_copies(docs.where("doc_id > 99")).count() == 0


def test_rows_delivered_twice_stay_once(spark):
    text, other = "a b c d e f g h i j k l", "one more text\n\nthat stands alone"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, other), (3, other), (3, "same id, new text"), (None, other), (None, other)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in without_near_copies(docs).collect())
    assert kept == [(0, other), (0, other), (1, text), (3, other), (3, "same id, new text")]
    lines = sorted((r.doc_id or 0, r.text, r.n_removed) for r in dedupe_lines(docs, counts=True).collect())
    assert lines == [(0, other, 0), (0, other, 0), (1, "", 1), (1, text, 0), (2, "", 1), (3, "", 2), (3, other, 0), (3, "same id, new text", 0)]


def test_token_group_matrix_finds_all_pairs():
    draw = np.random.default_rng(0)
    sets = []
    for _ in range(20):
        base = np.unique(draw.integers(0, 2**60, draw.integers(1, 60)).astype(np.uint64))
        sets += [np.unique(np.where(draw.random(len(base)) < 0.05, draw.integers(0, 2**60, len(base)).astype(np.uint64), base)) for _ in range(4)]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    left, right = similar_pairs(np.concatenate(sets), offsets, 80)
    found = {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist())}
    wanted = {
        (i, j) for i in range(len(sets)) for j in range(i + 1, len(sets))
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
    }
    assert found == wanted and wanted


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (130, 7), (None, 3)]
    low = roots({n for p in links for n in p if n is not None}, [p for p in links if None not in p])
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == low
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    nodes, own = local_roots(np.array([5, 4, 9]), np.array([4, 3, 9]))
    assert dict(zip(nodes.tolist(), own.tolist())) == {4: 3, 5: 3}


def test_lines_stay_once_in_document_order(spark):
    long = "the quick brown fox jumps over the lazy dog and runs away from all of the other animals in the wood"
    rows = [
        (2, f"{long}\nonly here, number two\n\nshort"),
        (1, f"first of all\n{long.replace('quick', 'quack')}\n\nSHORT"),
        (3, f"{long}\n{long}"),
        (4, None), (5, ""), (6, "é\n  \né"), (None, "short"),
    ]
    docs = spark.createDataFrame([(i, t, "kept", 0) for i, t in rows], "doc_id long, text string, removed string, line int")
    out = dedupe_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {
        1: f"first of all\n{long.replace('quick', 'quack')}\n\nSHORT",
        2: "only here, number two\n", 3: "", 4: None, 5: "", 6: "é\n  ", None: "short",
    }
    assert dedupe_lines(docs.where("doc_id > 99"), counts=True).count() == 0


def test_lines_with_one_changed_letter_are_near_copies(spark):
    draw, docs = random.Random(7), []
    for size in (30, 50, 80, 100, 128, 129, 150):
        line = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(size - 1)) + "."
        docs += [(10 * size, line), (10 * size + 1, line[: size // 2] + "#" + line[size // 2 + 1 :])]
    docs += [(2, "what a short line this is"), (3, "not the same line as that")]
    found = {r.doc_id: r.n_removed for r in dedupe_lines(spark.createDataFrame(docs, "doc_id long, text string"), counts=True).collect()}
    assert found == {i: i % 10 if i > 9 else 0 for i, _ in docs}


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 24))
    vectors = [base[i % 40] + draw.normal(size=24) * draw.choice([0.02, 0.1, 0.14]) for i in range(400)]
    rows = [(i, [float(x) for x in v], int(i % 40 % 3)) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1], None), (901, None, 1), (902, [0.0] * 24, 1), (903, [float("nan")] * 24, 1), (904, [1.0, None], 1), (905, [1.0], 1), (906, [2.0], 1), (907, [], 1)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    label = np.array([r[2] for r in rows[:400]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(400, dtype=bool)
    low = roots(range(400), list(zip(*np.nonzero(near))))
    wanted = {i: (int(near[i].sum()), int(low[i]), int(low[i]) == i) for i in range(400)}
    wanted |= {i: (0, i, True) for i in (900, 901, 902, 903, 904, 907)} | {905: (1, 905, True), 906: (1, 905, False)}
    assert near.sum() > 500 and found == wanted


def test_many_short_lines_link_as_in_a_full_comparison(spark):
    """5,000 made-up lines of few syllables, which share many shingles by chance, some with one changed letter."""
    draw = np.random.default_rng(8)
    syllables = ["ta", "ri", "mo", "ne", "ka", "lu", "so", "vi"]
    lines = ["".join(draw.choice(syllables, int(n))) for n in draw.integers(10, 30, 4000)]
    lines += [line[:i] + "x" + line[i + 1 :] for line, i in zip(lines[:1000], draw.integers(0, 20, 1000))]
    lines = list(dict.fromkeys(lines))
    sets = [{line[i : i + 3] for i in range(len(line) - 2)} for line in lines]
    names = {shingle: i for i, shingle in enumerate(sorted(set().union(*sets)))}
    matrix = np.zeros((len(sets), len(names)), np.float32)
    for i, own in enumerate(sets):
        matrix[i, [names[x] for x in own]] = 1
    common, size = matrix @ matrix.T, matrix.sum(1)
    root = list(range(len(lines)))
    for a, b in zip(*np.nonzero(np.triu(100 * common >= 80 * (size[:, None] + size - common), 1))):
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(6)).collect()
    assert sorted(r.id for r in found) == [i for i, x in enumerate(root) if x != i] and len(found) > 500


def test_large_sets_of_lines_compare_only_what_is_not_linked_yet(spark, monkeypatch):
    sets = spark.createDataFrame([(i, 1) for i in range(6)] + [(i, 2) for i in (0, 1, 2)], "item long, grp long")
    components = spark.createDataFrame([(i, 0) for i in range(4)], "node long, component long")
    left = _unsettled(sets, components)
    assert sorted(map(tuple, left.collect())) == [(i, 1, i < 4) for i in range(6)]  # set 2 is settled

    monkeypatch.setattr(similar, "BLOCK", 2)

    def equal(texts):
        values = np.array(texts.to_pylist())
        a, b = np.nonzero(values[:, None] == values[None, :])
        return a[a < b], b[a < b]

    members = left.selectExpr("item", "grp", "joined", "case when item in (3, 5) then 'x' else string(item) end as line")
    links = similar.verified_links(members, "line", equal).distinct().collect()
    assert {tuple(sorted(r)) for r in links} == {(3, 5)}


def test_sets_that_overlap_are_compared_once(spark):
    """Twenty sets hold the same lines but one each; a set apart from them stays as it is."""
    sets = [(i, grp) for grp in range(100, 120) for i in range(20) if i != grp - 100] + [(i, 7) for i in (50, 51, 52)]
    components = spark.createDataFrame([(i, 0) for i in range(15)] + [(50, 50), (51, 50)], "node long, component long")
    left = {tuple(r) for r in _unsettled(spark.createDataFrame(sets, "item long, grp long"), components).collect()}
    assert left == {(i, 0, i < 15) for i in range(20)} | {(50, 7, True), (51, 7, True), (52, 7, False)}


def test_bands_of_short_and_long_lines_are_made_apart():
    draw = random.Random(9)
    text = "\n".join("".join(draw.choice("abcdefgh ") for _ in range(size)) for size in (40, 200, 300))
    batch = pa.RecordBatch.from_arrays([pa.array([text])], ["text"])
    lines = []
    for kind in KINDS:
        packed = pa.Table.from_batches(_bands(80, 4, kind)(iter([batch])))
        lines.append(len(set(np.frombuffer(b"".join(packed["items"].to_pylist()), np.int64))))
    assert lines == [1, 2]


def test_many_near_copies_of_a_line_leave_one(spark):
    draw = random.Random(5)
    base = [draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(200)]
    lines = []
    for i in range(90):  # each differs from its neighbours only a little, but the first from the last in much
        base[(2 * i) % 200] = str(i % 10)
        lines.append("".join(base))
    draw.shuffle(lines)
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    removed = {r["id"] for r in repeated_lines(docs).collect()}
    assert removed == set(range(1, 90))
