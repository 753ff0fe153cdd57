import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgate.llm import spelling
from rowgate.llm.word_index import WordIndex


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def _words(seed, n, letters, sizes):
    rnd = random.Random(seed)
    return sorted({"".join(rnd.choice(letters) for _ in range(rnd.choice(sizes))) for _ in range(n)})


@pytest.mark.parametrize("letters, sizes", [("ab", [1, 2, 3, 4, 5]), ("abcé火", [3, 4, 5])])
def test_index_finds_all_words_with_one_error_before_the_exact_part(letters, sizes):
    words = np.array(_words(1, 90, letters, sizes), object)
    patterns = np.array(_words(2, 120, letters + "x", sizes), object)
    exact = np.array([len(p) // 2 for p in patterns])
    got = set(zip(*[x.tolist() for x in WordIndex(words).one_error(patterns, exact)]))
    for i, p in enumerate(patterns):
        tail = p[len(p) - exact[i]:]
        want = {k for k, w in enumerate(words) if w.endswith(tail) and _one_edit(p[:len(p) - exact[i]], w[:len(w) - exact[i]])}
        assert {k for q, k in got if q == i} == want


def _plain(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


@pytest.mark.parametrize("bucket_words", [25_000, 40])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, bucket_words):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)  # the small one deals crowded halves over several buckets
    rnd = random.Random(7)
    # Made-up words with many near ones, some beginning alike, one very long, and one that occurs too seldom.
    made = _words(3, 120, "ab", [6, 7, 8]) + ["inter" + w for w in _words(4, 150, "abcß", [2, 3])] + ["x" * 3000, "x" * 3001]
    counts = {w: rnd.choice([5, 6, 30, 160, 900]) for w in made}
    rows = [(w, n, None) for w, n in counts.items()] + [("seldom", 4, 1), (None, 9, 1), ("", 9, 1), ("short", 9, 1)]
    frame = spark.createDataFrame(rows, "word string, times int, n int").withColumn("again", F.explode(F.sequence(F.lit(1), "times")))
    got = spelling.spelling_variants(frame).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == _plain(counts)
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_letter_runs(spark):
    row = spark.range(1).select(spelling.letter_runs(F.lit("Ab-ÉcO'z9火x×İ")).alias("a"), spelling.letter_runs(F.lit(None).cast("string")).alias("b")).first()
    assert row.a == ["ab", "Éco", "z", "x×"] and row.b == []
