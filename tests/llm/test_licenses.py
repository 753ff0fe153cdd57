import random
import re

from pyspark.sql import functions as F

from rowgate.llm.licenses import NOTICES, PHRASES, find_licenses, labels

SCHEMA = "doc_id long, text string, words string, n_words string, row string"


def _plain(text):
    """Every place of every phrase, by comparing the words at each place."""
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [(k, at) for at in range(len(words)) for k, p in enumerate(PHRASES) if words[at:at + len(p.words)] == p.words]


def test_phrases_are_found_at_every_place(spark):
    rnd = random.Random(6)
    parts = ["CC", "by", "cc-BY", "General", "public", "license", "all", "rights", "reserved.", "* ", "é", "(ALL rights", "\n", "GNU", "x cc", "İ"]
    texts = [" ".join(rnd.choice(parts) for _ in range(rnd.randint(0, 60))) for _ in range(250)] + [None, "", "...", "cc by " * 4000]
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    for r in find_licenses(docs).select("row.doc_id", "n_words", "licenses").collect():
        phrases = [(f.notice, f.start) for f in r.licenses if f.notice < len(PHRASES)]
        assert (r.n_words, sorted(phrases, key=lambda f: f[::-1])) == _plain(texts[r.doc_id])
    assert find_licenses(docs.limit(0)).count() == 0


def test_notices_are_found_by_their_rare_words(spark):
    # Notices as files carry them: split over comment lines, with other text around, and one that is only alike.
    made = {n.label: "# " + re.sub(r"( \w+ \w+ \w+)", r"\1\n# ", n.text.title()) + "\nnext line" for n in NOTICES if n.key}
    made["none"] = "permission is granted to use a copy of this software, free of charge"
    docs = spark.createDataFrame(list(made.items()) * 2, "name string, text string")
    found = find_licenses(docs).select("row.name", labels(F.col("licenses")).alias("labels"), F.array_max("licenses.share").alias("best")).collect()
    assert len(found) == 2 * len(made)
    for r in found:
        assert (r.labels, r.best) == ("", None) if r.name == "none" else r.name in r.labels.split(",") and r.best == 1.0
