import random

import pytest

from rowgate.llm.near_duplicates import near_duplicates


def _edited(rnd, words, share):
    return [f"w{rnd.randrange(10 ** 9)}" if rnd.random() < share else w for w in words]


@pytest.mark.parametrize("seed, width", [(1, 2), (2, 2), (3, 5)])
def test_groups_of_edited_copies_match_all_pairs(spark, seed, width):
    rnd = random.Random(seed)
    # Made-up texts: copies edited just enough to be near the original or not, and families of copies of edited copies.
    texts = []
    for _ in range(3):
        base = [f"w{rnd.randrange(10 ** 9)}" for _ in range(120)]
        copies = [base] + [_edited(rnd, base, rnd.choice([0.01, 0.03, 0.05, 0.06, 0.08])) for _ in range(45)]
        family = _edited(rnd, base, 0.09)
        texts += copies + [_edited(rnd, family, 0.02) for _ in range(20)] + [_edited(rnd, family, 0.05) for _ in range(10)]
    rnd.shuffle(texts)
    sets = [{tuple(t[k:k + width]) for k in range(len(t) - width + 1)} for t in texts]
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and part[a] != part[b]:
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = [new if p == old else p for p in part]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = near_duplicates(docs, width=width).select("row.doc_id", "component_id").collect()
    assert len(set(part)) > 20
    assert [p for _, p in sorted(map(tuple, found))] == part
