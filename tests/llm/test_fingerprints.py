import hashlib
import random
import re

from pyspark.sql import functions as F

from rowgate.llm import fingerprints
from rowgate.llm.neighbours import with_next_document


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain(text):
    """The tree built node by node."""
    roots, sections = "", []
    for section in (text or "").split("\n\n"):
        below, paragraphs = "", []
        for paragraph in section.split("\n"):
            leaves = [_sha(p) for p in re.findall(r"[^.!?]{1,40}[.!?]*|[.!?]+", paragraph)]
            below += _sha("".join(leaves))
            paragraphs.append(_sha("".join(leaves))[:8] + "=" + ".".join(x[:8] for x in leaves))
        roots += _sha(below)
        sections.append(_sha(below)[:8] + ">" + "/".join(paragraphs))
    return _sha(roots) + ":" + "|".join(sections)


def test_fingerprints_match_a_tree_built_by_hand(spark):
    rnd = random.Random(9)
    # Made-up texts of sentences, line ends and empty lines.
    texts = ["".join(rnd.choice(["One two. ", "a long sentence without an end for more than forty characters", "Why?!", "\n", "\n\n", "é"])
                     for _ in range(rnd.randint(0, 12))) for _ in range(80)] + [None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert all(r.f == _plain(r.text) for r in rows)


def test_likeness_and_changed_paragraphs(spark):
    pairs = [("a\n", "b\n", 0.0, [0]), ("\n", "\n\n", 0.0, []), ("", None, 1.0, []), ("x\ny\n\nz\nu", "x\ny\n\nz\nv", 0.75, [3]),
             ("x\n\ny", "y\n\nx", 1.0, []), ("new\n\nx\ny", "x\ny", 0.8, [0])]
    frame = spark.createDataFrame([(k, a, b) for k, (a, b, _, _) in enumerate(pairs)], "k int, a string, b string")
    one, other = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    for r in frame.select("k", fingerprints.likeness(one, other).alias("near"), fingerprints.changed_paragraphs(one, other).alias("changed")).collect():
        assert (r.near, r.changed) == pairs[r.k][2:]


def test_next_documents_with_odd_ids(spark):
    def following(ids):
        frame = spark.createDataFrame([(i, f"t{k}") for k, i in enumerate(ids)], "doc_id long, text string").repartition(3)
        return {r.text: r.next_text for r in with_next_document(frame, "text").collect()}

    ids = random.Random(2).sample(range(-500, 500), 200)
    by_id = sorted(range(len(ids)), key=lambda k: -ids[k])
    assert following(ids) == {f"t{a}": f"t{b}" for a, b in zip(by_id, by_id[1:] + by_id[:1])}
    for odd in ([None] * 4, [7] * 5, [7, 7, None, 3, None], [1]):
        ring, at, seen = following(odd), "t0", []
        while at not in seen:
            seen.append(at)
            at = ring[at]
        assert len(seen) == len(odd)  # one ring through all documents, whatever their ids
    assert following([]) == {}
