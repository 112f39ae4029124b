"""Token alignment, hard negatives and shards against plain versions.  All texts and vectors are made up for the test."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from vaultmart.llm.hard_negatives import hard_negatives, hilbert_keys
from vaultmart.llm.quality import good_documents
from vaultmart.llm.sharding import kd_shards, text_dimensions
from vaultmart.llm.token_alignment import aligned_tokens, alignment_digests, common_ends
from vaultmart.llm.tokens import BYTE_OF, tokenizer_file

TEXTS = [
    "An old mill stands by the river.\nNobody grinds there now.", "An old mill  stands apart", "trail ", " lead", "\n\n", "x \n y", "a\n b\n",
    "<s> tags </s> <|endoftext|> are text", "ab▁cd", "日本語 and Éternité", "\x00\x01", "aaaa" * 700, "=-" * 900, "ﬁ", None, "", "An old mill  stands apart",
]


def plainly_aligned(texts):
    """Groups of each text, found token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    out = []
    for text in texts:
        out.append([])
        if not text:
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        sides = [bytes(BYTE_OF[c] for c in a.id_to_token(i)) for i in ids[0]], [
            bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        if any(b"".join(side) != (" " + text).encode() for side in sides):
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in sides]
        start = [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(end) + 1 for e in ends]
            out[-1].append(tuple(ids[s][start[s] : stop[s]] for s in (0, 1)))
            start = stop
    return out


def test_aligned_tokens_and_their_counts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    groups = plainly_aligned(TEXTS)
    links = [[(a, b) for left, right in own for a in left for b in right] for own in groups]
    documents = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    expected = {}
    for i, (own, pairs) in enumerate(zip(groups, links)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        expected[i] = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs), sum(documents[p] == best[p[0]] for p in pairs),
                       sum(documents[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if own else "")
    assert {r[0]: tuple(r[1:]) for r in alignment_digests(docs, *files).collect()} == expected
    whole = {r.doc_id: r for r in aligned_tokens(docs, *files).collect()}
    assert all(whole[i].a_ids == [x for a, _ in own for x in a] and whole[i].b_sizes == [len(b) for _, b in own] for i, own in enumerate(groups))
    assert alignment_digests(docs.where("doc_id < 0"), *files).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_merge_path_pieces_find_all_common_ends(piece):
    draw = np.random.default_rng(piece)
    for n, m in ((0, 0), (0, 5), (1, 1), (40, 3), (60, 60)):
        a, b = (np.sort(draw.choice(100, size, replace=False)) for size in (n, m))
        left, right = common_ends(a, b, piece)
        assert a[left].tolist() == b[right].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_hilbert_neighbours_differ_by_one_step():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = hilbert_keys(points, bits)
        assert sorted(keys.tolist()) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_hard_negatives_equal_a_full_search(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(4)), (centres[i % 6] + draw.normal(size=8) * 0.3).tolist()) for i in range(900)]
    rows += [(900, 1, rows[0][2]), (901, None, rows[0][2]), (902, 1, None), (903, 1, [float("nan")] * 8), (904, 1, [None] * 8), (905, 2, [0.0] * 8)]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(5), "vec_id % 50 = 0")
    whole = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows if label is not None and v and None not in v and np.isfinite(v).all()}
    expected = []
    for anchor, (label, own) in whole.items():
        if anchor % 50:
            continue
        ranked = sorted(((-int(v @ own), i) for i, (_, v) in whole.items() if i != anchor))
        for s, positive in [(-s, i) for s, i in ranked if whole[i][0] == label][:5]:
            inside = [(i, -n) for n, i in ranked if whole[i][0] != label and 30 * s <= -100 * n <= 90 * s][:10]
            expected += [(anchor, positive, rank, i, s, n) for rank, (i, n) in enumerate(inside, 1)]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(list("abcdé \n"), int(n))) for n in draw.integers(1, 400, 3000)]
    rows = list(enumerate(texts + texts[:300] + [None, ""] + ["again and again"] * 3000))
    found = kd_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 5, text_dimensions()).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in rows]
    size, slots, shards_of = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        text = rows[r.doc_id][1] or ""
        assert r.size == len(text.encode()) + 1
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards_of[text].add(r.shard)
    assert set(size) == set(range(5)) and max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in shards_of.items() if text != "again and again")
    assert kd_shards(spark.createDataFrame([], "doc_id long, text string"), 3, text_dimensions()).count() == 0


def test_without_labels_all_documents_stay(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    assert good_documents(docs, spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")).count() == 20
