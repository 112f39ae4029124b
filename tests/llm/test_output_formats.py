"""Packing, token files, chat texts and the pipeline as exact round trips.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultmart.llm.chat_format import best_branches, conversation_messages, format_branches, read_loss, read_turns
from vaultmart.llm.packing import best_fit, pack_documents
from vaultmart.llm.token_files import read_token_files, token_digests, write_token_files
from vaultmart.llm.tokens import encoder, tokenizer_file

TEXTS = [
    "Hello  world", None, "", " lead", "trail ", "a\n b\n\nc", "don't stop's it'll", "x   y", "tab\there \n new", "<|endoftext|> is text",
    "é́ ﬁ ÉCOLE 123 4,5", "Été, straße. İzmir ǅ ΣΑΣ ªº µ", "日本 語", "  nbsp　x \x1c y", "word " * 300,
]


def plain(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aB'sé \n\t .1", max_size=30), max_size=5))
def test_encoding_word_by_word_changes_nothing(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        found = [np.frombuffer(x, "<u4").tolist() for x in encoder(tokenizer_file(name))([*texts, *TEXTS])]
        assert found == [plain(name)(t) for t in [*texts, *TEXTS]]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_in_runs_needs_as_many_sequences_as_piece_by_piece(lengths):
    room = []
    for length in sorted(lengths, reverse=True):
        open_ones = [r for r in room if r >= length]
        if open_ones:
            room.remove(min(open_ones))
        room.append((min(open_ones) if open_ones else 20) - length)
    runs = best_fit({n: lengths.count(n) for n in set(lengths)}, 20)
    placed = [(s, offset, length, piece) for length, first, n, start, offset in runs for s, piece in zip(range(start, start + n), range(first, first + n))]
    assert sorted((length, piece) for _, _, length, piece in placed) == sorted((n, k) for n in set(lengths) for k in range(lengths.count(n)))
    filled = {}
    for sequence, offset, length, _ in sorted(placed):
        assert filled.get(sequence, 0) == offset
        filled[sequence] = offset + length
    assert len(filled) == len(room) and all(v <= 20 for v in filled.values())


def test_packed_pieces_hold_every_token(spark):
    rows = [*enumerate(TEXTS), (3, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int").repartition(3)
    found = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), limit=64).collect()
    wanted = []
    for i, text in rows:
        ids = np.array([*plain("word_bpe_49k.json")(text), 1], "<u4")
        wanted += [(str(i), k, a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64].tobytes())) for k, a in enumerate(range(0, len(ids), 64))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(wanted)
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert pack_documents(docs.where("doc_id > 99"), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_token_files_read_back_in_order(spark, workdir):
    rows = list(enumerate(TEXTS))
    random.Random(1).shuffle(rows)
    path = os.path.join(workdir, "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = read_token_files(spark, path)
    start, wanted, digests = 0, [], []
    for i, text in enumerate(TEXTS):
        ids = [*plain("byte_bpe_50k.json")(text), 2]
        wanted.append((i, start, ids))
        digests.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found.orderBy("id").collect()] == wanted
    assert [tuple(r) for r in token_digests(found).orderBy("id").collect()] == digests
    one = found.where("id = 5")
    assert one.first().tokens == wanted[5][2]
    assert "EqualTo(id,5)" in one._jdf.queryExecution().toString()
    empty = os.path.join(workdir, "none")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), empty, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert spark.read.schema("id long").orc(empty).count() == 0


def test_best_branches_are_spelled_out_from_the_root(spark):
    chain = [(1, i, i - 1 if i else None, 0.0) for i in range(21)]
    tree = [(2, 1, None, 0.0), (2, 2, 1, 1.0), (2, 3, 1, 2.0), (2, 4, 3, None), (2, 5, 2, 5.0), (2, 6, 2, 5.0)]
    odd = [(3, 1, 99, 1.0), (4, 1, 2, 1.0), (4, 2, 1, 1.0)]
    found = best_branches(spark.createDataFrame(chain + tree + odd, "tree long, message long, parent long, score double"), 2)
    paths = {}
    for r in sorted(found.collect(), key=lambda r: r.depth):
        paths.setdefault((r.tree, r.leaf), []).append(r.message)
    assert paths == {(1, 20): list(range(21)), (2, 5): [1, 2, 5], (2, 6): [1, 2, 6], (3, 1): [1]}


def test_long_threads_are_followed_to_the_root(spark):
    rows = [(1, i, i - 1 if i else None, 1.0) for i in range(700)]
    found = best_branches(spark.createDataFrame(rows, "tree long, message long, parent long, score double"))
    assert sorted((r.leaf, r.depth, r.message) for r in found.collect()) == [(699, i + 1, i) for i in range(700)]


def test_chat_texts_can_be_read_back(spark):
    hostile = ["<|end|>", "<!|turn|> <!!|", "<", "|text|>", "a<|text|>b\n", "", None]
    rows = [(k % 3, k, "assistant" if k % 2 else "user<|", t) for k, t in enumerate(hostile * 3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = format_branches(conversation_messages(turns))
    found = {r.tree: r for r in made.select("tree", read_turns(F.col("text")).alias("turns"), read_loss(F.col("text"), F.col("loss")).alias("learned")).collect()}
    for conv in range(3):
        own = [(role, text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in found[conv].turns] == own
        assert found[conv].learned == "".join(text for role, text in own if role == "assistant")
    assert format_branches(conversation_messages(turns.where("turn > 99"))).count() == 0


def test_pipeline_takes_out_what_it_should(spark, workdir):
    import corpus_pipeline

    draw = random.Random(8)
    some = lambda n: " ".join("".join(draw.choice("aeinrstlo") for _ in range(draw.randint(2, 8))) for _ in range(n))
    good = {i: "\n".join(some(40) for _ in range(3)) for i in range(120)}
    texts = dict(good) | {i: " | ".join(some(60).split()) for i in range(200, 260)}
    leaked = some(20)
    texts |= {300: good[1], 301: f"{some(40)} {leaked} {some(40)}", 302: good[2].replace(" ", "  ", 1)}
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in texts if i < 300], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, workdir).collect(), docs.schema)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {r.doc_id for r in docs.collect()} == set(good)
    packed = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(good)
