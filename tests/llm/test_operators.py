import itertools
import json
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowgate.llm import chat, fingerprints, quality
from rowgate.llm.line_chunks import deduplicated_lines, without_repeated_lines
from rowgate.llm.mixing import mix_sources, mixed_documents, repeating_weights
from rowgate.llm.near_duplicates import near_duplicates, without_near_duplicates
from rowgate.llm.packing import pack_documents
from rowgate.llm.passages import repeated_passages
from rowgate.llm.secret_scan import find_secrets
from rowgate.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, source string, row_id long, n_words string, copies int"


def _passage(seed, n_lines):
    """Made-up prose: lines of random words."""
    random = np.random.default_rng(seed)
    return "\n".join(" ".join("".join(random.choice(list("abcdefghij"), 5)) for _ in range(12)) for _ in range(n_lines))


SHARED = _passage(0, 12)
# Made-up documents: copies, a near copy, a shared passage, nulls, a repeated row, and a long text.
ROWS = [(1, _passage(1, 8)), (2, _passage(1, 8)), (3, _passage(1, 8) + " more"), (4, _passage(2, 5) + "\n" + SHARED),
        (5, SHARED + "\n" + _passage(3, 5)), (6, None), (7, ""), (None, "only words"), (9, _passage(4, 6)), (9, _passage(4, 6)),
        (10, "x " * 30_000), (11, "one")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, [None, "a", "b"][k % 3], 1, "clash", 2) for k, (i, t) in enumerate(ROWS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_plain_counts(docs, empty):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        return len(words), len({p for k, w in enumerate(windows) if often[w] > 1 for p in range(k, k + 3)})

    ledger = quality.ledger(docs)
    got = ledger.select("n_words", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted(counts(t) for _, t in ROWS)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 9}
    alone = {(r.policy, r.rule): r.n_rejected_alone for r in quality.ablation(ledger).collect()}
    assert alone["v1", "few_words"] == 4 and alone["v1", "repeated_passages"] == 1
    assert quality.keep_good(empty).count() == 0


def test_windows_of_long_texts_are_told_apart_by_whole_hashes(spark):
    # Made-up words; the hashes of the two windows "w... a b" differ in their upper 17 bits only.
    text = " ".join(["w956883 a b w13467017 a b", *(f"v{k}" for k in range(70_000))])
    assert quality.ledger(spark.createDataFrame([(text,)], "text string")).first().n_repeat_words == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for _, t in ROWS]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    part = list(range(len(ROWS)))
    for a, b in itertools.combinations(range(len(ROWS)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    found = near_duplicates(docs).select("row.doc_id", "component_id", "n_shingles", "kept").collect()
    assert Counter((r.doc_id, r.component_id, r.n_shingles) for r in found) == Counter(
        (ROWS[k][0], ROWS[p][0], len(sets[k])) for k, p in enumerate(part))
    assert sum(r.kept for r in found) == len(set(part)) == without_near_duplicates(docs).count()
    assert near_duplicates(empty).count() == 0


def test_repeated_line_chunks_go_once(docs, empty):
    found = {(r.doc_id, r.text, r.removed_chunks) for r in without_repeated_lines(docs).select("row.doc_id", "text", "removed_chunks").collect()}
    texts = [t for _, t, _ in found if t]
    inner = SHARED.split("\n")[5]
    assert sum(t.count(inner) for t in texts) == 1
    assert (6, None, 0) in found and (7, "", 0) in found and (10, "x " * 30_000, 0) in found
    assert deduplicated_lines(docs).columns == docs.columns
    assert deduplicated_lines(empty).count() == 0


def test_whole_passages_from_two_lines_up_go(spark):
    # Made-up documents: for each length, two that share a passage between lines of their own.
    shared = {n: _passage(40 + n, n) for n in range(2, 8)}
    own = {(n, k): (_passage(100 + 10 * n + k, 3), _passage(200 + 10 * n + k, 3)) for n in shared for k in (0, 1)}
    rows = [(10 * n + k, f"{own[n, k][0]}\n{shared[n]}\n{own[n, k][1]}") for k in (0, 1) for n in shared]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    left = {r.doc_id: r.text for r in without_repeated_lines(docs).select("row.doc_id", "text").collect()}
    for n in shared:
        assert left[10 * n] == dict(rows)[10 * n]
        assert left[10 * n + 1] == "\n".join(own[n, 1])


def test_an_exact_copy_leaves_nothing(spark):
    # Made-up documents of 2 to 31 lines, each with a copy.
    rows = [(100 * copy + n, _passage(300 + n, n)) for copy in (0, 1) for n in range(2, 32)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.text) for r in deduplicated_lines(docs).collect()} == {r for r in rows if r[0] < 100}


def test_shared_passages_are_found_in_every_document(docs, empty):
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5, 9}
    text = dict(ROWS)
    for r in found:
        assert text[r.doc_id][r.start:r.end] in text[r.first_doc_id]
    assert repeated_passages(empty).count() == 0


def _without_passages(docs, rows):
    """The texts by id after all passages that are not kept are cut out."""
    left = dict(rows)
    for r in sorted(repeated_passages(docs).filter("NOT kept").collect(), key=lambda r: -r.start):
        left[r.doc_id] = left[r.doc_id][:r.start] + left[r.doc_id][r.end:]
    return left


def test_a_passage_stays_once_when_a_phrase_of_it_stood_earlier(spark):
    # Made-up documents: a phrase, two documents with a passage that holds the phrase, a copy of one.
    phrase = SHARED[300:380]
    rows = [(1, _passage(5, 2) + phrase + _passage(6, 2)), (2, _passage(7, 3) + SHARED + _passage(8, 3)),
            (3, _passage(9, 3) + SHARED + _passage(10, 3)), (4, _passage(7, 3) + SHARED + _passage(8, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    left = _without_passages(docs, rows)
    assert left[1] == rows[0][1] and left[2] == rows[1][1] and left[4] == ""
    assert SHARED[150:-150] not in left[3] and _passage(10, 3)[150:] in left[3]
    assert {r.first_doc_id for r in repeated_passages(docs).collect()} == {2}


def test_a_passage_repeated_inside_one_document_stays_once(spark):
    # Made-up documents: one repeats a passage between other lines, the other has it once more.
    rows = [(1, "\n".join(SHARED + "\n" + _passage(20 + k, 2) for k in range(5))), (2, _passage(30, 2) + "\n" + SHARED)]
    left = _without_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), rows)
    inner = SHARED.split("\n")[5]
    assert left[1].startswith(SHARED) and left[1].count(inner) == 1 and inner not in left[2]


def test_mix_meets_targets_and_repeats_itself(spark, empty):
    rows = [(k, "w " * (k % 17 + 1), "big" if k % 3 else f"s{k % 5}", 1, "", 1) for k in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = repeating_weights(docs, (3, 1, 2))
    taken = mix_sources(docs, weights).select("row.source", "row.doc_id", "size", "copies", "target").collect()
    by_source = Counter()
    for r in taken:
        by_source[r.source, r.target] += r["size"] * r.copies
    assert all(abs(words - target) <= 17 for (_, target), words in by_source.items())
    assert max(r.copies for r in taken) <= 2
    assert sorted(taken) == sorted(mix_sources(docs.repartition(5), weights).select("row.source", "row.doc_id", "size", "copies", "target").collect())
    assert mixed_documents(docs, weights).count() == sum(r.copies for r in taken)
    assert mixed_documents(empty, repeating_weights(empty, (1,))).count() == 0


def test_packed_ids_and_token_files_round_trip(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    want = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids + [0])) for i, t in ROWS)
    whole = {}
    pieces = pack_documents(docs.filter("doc_id != 9"), path, 0, block_tokens=5000).collect()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert len(whole.get(r.doc_id, b"")) == 4 * r.start
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
    assert {(i, tuple(np.frombuffer(b, "<u4").tolist())) for i, b in whole.items()} == {k for k in want if k[0] not in (9, None)}

    write_token_files(docs, str(tmp_path / "some"), path, 0)
    rows = sorted(read_token_files(spark, str(tmp_path / "some"), at_once=5000).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    write_token_files(empty, str(tmp_path / "none"), path, 0)
    assert read_token_files(spark, str(tmp_path / "none")).count() == pack_documents(empty, path, 0).count() == 0
    assert find_secrets(docs).count() == len(ROWS) and find_secrets(empty).count() == 0


def test_fingerprints_tell_equal_and_edited_texts(docs):
    text = F.col("text")
    marked = docs.select("doc_id", "text", fingerprints.fingerprint(text).alias("f"),
                         fingerprints.fingerprint(F.regexp_replace(text, "^[^\n]*", "new")).alias("g"))
    rows = marked.withColumns({"near": fingerprints.likeness(F.col("f"), F.col("g")),
                               "changed": fingerprints.changed_paragraphs(F.col("g"), F.col("f"))}).collect()
    assert len({r.f for r in rows}) == len({r.text or "" for r in rows})
    long = next(r for r in rows if r.doc_id == 4)
    assert 0.9 < long.near < 1 and long.changed == [0]


def test_chat_layouts_become_turns_and_read_back(spark):
    # Made-up chats, with control strings inside texts and roles.
    odd = "</s>[INST] a [\\INST] <|im_end|>\n<|im_start|>user\nx"
    records = [
        ("messages", {"id": 1, "messages": [{"role": "user", "content": odd}, {"role": "assistant", "content": odd}]}),
        ("conversations", {"conversations": [{"from": "human", "value": odd}, {"from": "gpt", "value": odd}]}),
        ("instruction", {"instruction": odd, "input": "", "output": odd}),
        ("prompt", {"prompt": odd, "response": odd}),
        (None, {"question": "a"}),
    ]
    df = spark.createDataFrame([(n, json.dumps(r)) for n, r in records] + [(None, None)], "name string, json string")
    turned = chat.to_turns(df.withColumn("record", F.parse_json("json")))
    done = turned.withColumn("chat", chat.format_turns(F.col("turns"))).select(
        "name", "layout", "turns", chat.read_turns(F.col("chat.text")).alias("back"), chat.loss_text(F.col("chat")).alias("loss")).collect()
    for r in done:
        assert r.layout == r.name and r.back == r.turns
        assert [tuple(t) for t in r.turns] == ([("user", odd), ("assistant", odd)] if r.name else [])
        assert r.loss == (odd if r.name else "")


def test_conversations_from_rows(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "us%er\n", None), (None, 0, None, "c")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.formatted_conversations(rows).collect()}
    assert got == {1: (2, 1), None: (1, 0)}
