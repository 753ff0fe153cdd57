"""Landed files of described datasets: the record reader, the load, the stream, and what is made of them."""

import csv
import datetime
import io
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from rowgate.operators.running import with_running_total
from rowgate.plans import drafts, feeds, films
from rowgate.rules import bundled_spec, rules_from_spec
from rowgate.sinks.publish import read_published
from rowgate.sources.feeds import split_records
from rowgate.sources.tables import MOVIE_HEADERS, REJECT_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from rowgate.streaming.feeds import LANDED_SCHEMA, feed_stream

RULES_SCHEMA = ("dataset string, profile string, check_order int, source_column string, target_column string, "
                "target_type string, checked boolean, min_value double, max_value double, min_exclusive boolean, "
                "msg_missing string, msg_type string, msg_range string")
# Invented datasets for these tests.
SHOPS = [("shops", "strict", 1, "Shop ID", "shop_id", "bigint", True, 1.0, None, False, "no id", "bad id", "id too small"),
         ("shops", "strict", 2, "Name", "name", "string", True, None, None, False, "no name", None, None),
         ("shops", "strict", 3, "Rate", "rate", "double", False, 0.0, 1.0, False, None, None, None)]
TRIPS = [("trips", "strict", 1, "Km", "km", "int", True, 0.0, 900.0, True, "no km", "bad km", "km out of range")]


def _scratch():
    return tempfile.mkdtemp(prefix="rowgate-test-")


def _files(spark, *rows):
    at = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, d, f"in/{d} {i}.csv", at, text) for i, d, text in rows], LANDED_SCHEMA)


def test_well_formed_text_reads_like_the_csv_module():
    rnd = random.Random(3)
    cells = ["", "a", " b ", 'say "x"', "1,5", "two\nlines", '"', ",", "é火", "\n"]
    for _ in range(300):
        rows = [[rnd.choice(cells) for _ in range(3)] for _ in range(rnd.randint(1, 6))]
        out = io.StringIO()
        csv.writer(out, lineterminator=rnd.choice(["\n", "\r\n"]), quoting=rnd.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])).writerows(rows)
        text = out.getvalue()
        got = list(split_records(rnd.choice(["", "﻿"]) + text))
        assert [c for _, _, c in got] == rows
        assert "".join(raw for _, raw, _ in got) == text
        assert [line for line, _, _ in got] == [1 + "".join(r for _, r, _ in got[:i]).count("\n") for i in range(len(got))]


@pytest.mark.parametrize("broken, lines", [
    ('1,"open,x\n', 1),                 # never closes
    ('1,"open\n', 1),
    ('"1,2,3\n', 1),
    ('1,"two\nlines" and text,3\n', 2),  # text after the closing quote
    ('1,"shut" x,3\n', 1),
])
def test_reading_resumes_after_broken_quoting(broken, lines):
    good = '4,"Gold, ""old""",6\n7,"a\nb",9\n'
    got = list(split_records("a,b,c\n" + broken + "\n" + good))
    assert got[1] == (2, broken, None)
    assert [(line, c) for line, _, c in got[2:]] == [(3 + lines, ["4", 'Gold, "old"', "6"]), (4 + lines, ["7", "a\nb", "9"])]


def test_load_takes_datasets_from_rule_data(spark):
    root = _scratch()
    files = _files(spark, (1, "shops", '﻿Name,Shop ID,Extra\nA,1,x\n,2,x\n"open,3\nB,n/a,x\nC,9007199254740993,x\nD\n'),
                   (2, "shops", "RATE,Name\n0.5,E\n"), (3, "shops", ""), (4, "other", "k\nv\n"))
    feeds.load_feeds(spark, files, spark.createDataFrame(SHOPS + SHOPS[:1], RULES_SCHEMA), root)
    rows = {(r.file_id, r.line_no): r for r in read_published(spark, root, "records", feeds.RECORDS_SCHEMA).collect()}
    assert {k: r.error_reason for k, r in rows.items()} == {
        (1, 2): "", (1, 3): "no name", (1, 5): "bad id", (1, 6): "", (2, 2): "no id"}
    assert rows[1, 5].texts == {"name": "B"} and rows[1, 5].numbers == {"shop_id": None, "rate": None}
    clean = read_published(spark, root, "clean_shops", "file_id bigint, shop_id bigint, name string, rate double")
    assert sorted(map(tuple, clean.collect())) == [(1, 1, "A", None), (1, 9007199254740993, "C", None)]
    rejects = read_published(spark, root, "rejects", REJECT_SCHEMA).collect()
    assert len({r.id for r in rejects}) == 3 and {r.source_file for r in rejects} == {"in/shops 1.csv", "in/shops 2.csv"}
    assert {"Shop ID": "", "Name": "E", "Rate": ""} in [json.loads(r.raw_record) for r in rejects]
    malformed = read_published(spark, root, "malformed", feeds.MALFORMED_SCHEMA).collect()
    assert sorted((r.kind, r.raw_text) for r in malformed) == [
        ("broken_quoting", '"open,3\n'), ("too_few_cells", "D\n"), ("undescribed_dataset", "v\n")]

    # A dataset described later loads by its rule rows alone, next to what is stored.
    feeds.load_feeds(spark, _files(spark, (5, "trips", "Km\n900\n0\n901\n")), spark.createDataFrame(SHOPS + TRIPS, RULES_SCHEMA), root)
    assert [tuple(r) for r in read_published(spark, root, "clean_trips", "line_no bigint, km int").collect()] == [(2, 900)]
    report = {r.file_id: tuple(r)[1:] for r in feeds.file_report(spark, root, spark.createDataFrame(SHOPS + TRIPS, RULES_SCHEMA)).collect()}
    assert report == {1: ("shops", ["Rate"], ["Extra"], 2, 2, 2), 2: ("shops", ["Shop ID", "Rate"], ["RATE"], 0, 1, 0),
                      3: ("shops", ["Shop ID", "Name", "Rate"], [], 0, 0, 0), 4: ("other", [], ["k"], 0, 0, 1), 5: ("trips", [], [], 1, 2, 0)}


def test_a_failed_load_publishes_nothing(spark):
    root = _scratch()

    def fail(step):
        if step == "wrote:rejects":
            raise OSError(step)

    args = (spark, _files(spark, (1, "trips", "Km\n5\nx\n")), spark.createDataFrame(TRIPS, RULES_SCHEMA), root, "day1")
    with pytest.raises(OSError):
        feeds.load_feeds(*args, on_step=fail)
    assert read_published(spark, root, "records", feeds.RECORDS_SCHEMA).count() == 0
    assert [tuple(r) for r in feeds.load_feeds(*args).collect()] == [("trips", 2, 1, 1, 0)]


def test_stream_repeats_no_committed_batch_and_loses_none(spark, monkeypatch):
    landing, root, checkpoint = _scratch(), _scratch(), _scratch()
    rules = spark.createDataFrame(TRIPS, RULES_SCHEMA)
    loads = []

    def run(stop_after=False):
        real = feeds.load_feeds

        def load(*args, **options):
            loads.append(real(*args, **options))
            if stop_after:
                raise OSError("the process dies after the commit, before the stream has noted it")

        monkeypatch.setattr("rowgate.streaming.feeds.load_feeds", load)
        query = feed_stream(spark, landing, rules, root, checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            monkeypatch.setattr("rowgate.streaming.feeds.load_feeds", real)

    _files(spark, (1, "trips", "Km\n5\n")).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="the process dies"):
        run(stop_after=True)
    run()
    _files(spark, (2, "trips", "Way\nx\n")).write.mode("append").parquet(landing)
    run()
    assert len(loads) == 2
    assert sorted((r.file_id, r.rows_loaded, r.rows_rejected) for r in feeds.file_report(spark, root, rules).collect()) == [(1, 1, 0), (2, 0, 1)]


def test_drafted_bounds_leave_out_a_few_wrong_cells(spark):
    rnd = random.Random(5)
    values = [rnd.randint(1, 50) for _ in range(300)] + [9_999_999_999, -4]
    text = "Km,Note,Empty\n" + "".join(f"{v},{rnd.choice('ab')},\n" for v in values) + "n/a, ,\n"
    got = {r.source_column: tuple(r)[2:] for r in drafts.draft_rules(_files(spark, (1, "trips", text), (2, "trips", "Km\n"))).collect()}
    fitting = sorted(v for v in values if v < 2**31)
    low = next(v for i, v in enumerate(fitting) if (sum(x <= v for x in fitting)) * 100 >= len(fitting))
    high = next(v for v in fitting if sum(x <= v for x in fitting) * 100 >= 99 * len(fitting))
    assert got == {"Km": (2, 303, 0, "int", low, high), "Note": (1, 302, 1, "string", None, None), "Empty": (1, 0, 303, "string", None, None)}


def test_running_total_matches_a_loop(spark):
    rnd = random.Random(8)
    rows = sorted({(rnd.choice("aab"), rnd.randint(0, 400)): rnd.randint(1, 9) for _ in range(900)}.items())
    frame = spark.createDataFrame([(g, o, n) for (g, o), n in rows], "g string, o int, n int")
    totals, want = {}, []
    for (g, o), n in rows:
        totals[g] = totals.get(g, 0) + n
        want.append((g, o, n, totals[g]))
    got = with_running_total(frame.repartition(5), ["g"], "o", "n", "t").select("g", "o", "n", "t").collect()
    assert sorted(map(tuple, got)) == want


def test_scorecard_counts_each_film_screening_and_review_once(spark):
    movie = dict.fromkeys(STAGING_COLUMNS) | {"title": "A", "year": 2000, "rating": 6.0}
    staged = spark.createDataFrame([tuple(m.values()) for m in (movie, movie, movie | {"rating": 8.0}, movie | {"title": "B"})], STAGING_SCHEMA)
    made = [("screenings", True, "A", {"price": 5.0})] * 3 + [("critic_reviews", True, "A", {"score": s}) for s in (1.0, 4.0)] + [
        ("screenings", False, "B", {"price": -1.0}), ("screenings", True, "C", {"price": 2.0})]
    records = spark.createDataFrame([(d, v, {"film_title": t}, n) for d, v, t, n in made],
                                    "dataset string, is_valid boolean, texts map<string,string>, numbers map<string,double>")
    assert sorted(map(tuple, films.scorecard(staged, records).collect())) == [
        ("A", 2, 7.0, 3, 5.0, 2, 2.5), ("B", 1, 6.0, 0, None, 0, None)]


def test_only_agreed_numbers_repair_a_record(spark):
    rules = rules_from_spec(bundled_spec("movies"), "strict")
    # Made-up raw cells of films: rank, title, year, runtime, rating, votes, revenue, metascore.
    made = {1: ("1", "A", "2000", "90", "5", "10", "1.5", "50"), 2: ("2", "A", "2000", "90", "6", "10", "1.5", "50"),
            3: ("3", " A", "2000", "", "7", "9", " ", "50"), 4: ("4", "A", "2000", "90", "", "10", "1.5", "50"),
            5: ("5", "A", "2000", "", "7", "9", "x", "50"), 6: ("6", "B", "2000", "", "7", "9", "1", "50"),
            7: ("", "A", "2000", "", "7", "9", "1", "50")}
    heads = ("Rank", "Title", "Year", "Runtime (Minutes)", "Rating", "Votes", "Revenue (Millions)", "Metascore")
    records = spark.createDataFrame([(k, *[dict(zip(heads, v)).get(h) for h in MOVIE_HEADERS]) for k, v in made.items()],
                                    "row_id long, " + ", ".join(f"`{h}` string" for h in MOVIE_HEADERS))
    got = films.repaired_records(records, spark.createDataFrame([], STAGING_SCHEMA), rules).collect()
    assert [(r.row_id, r.filled, r.title, r.runtime_minutes, r.rating, r.revenue_millions) for r in got] == [
        (3, ["Runtime (Minutes)", "Revenue (Millions)"], "A", 90, 7.0, 1.5)]
