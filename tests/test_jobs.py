"""Operators and jobs checked against brute-force versions and exact round trips."""

import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.functions.json import decode_record, record_json
from rowgate.operators.rejects import reject_defaults, reject_log_envelope, stamp_audit_columns
from rowgate.operators.topk import top_k_per_group
from rowgate.plans import clusters, merge, staging
from rowgate.plans.ingest import ingest_strict
from rowgate.rules import bundled_spec, rules_from_spec
from rowgate.sinks import tables
from rowgate.sinks.publish import Run, latest_commit, publish_run, publish_split, read_parts, read_published
from rowgate.sources import csv as csv_source
from rowgate.sources.tables import MOVIE_HEADERS, REJECT_SCHEMA, STAGING_SCHEMA


def _scratch():
    return tempfile.mkdtemp(prefix="rowgate-test-")


def test_top_k_matches_brute_force(spark):
    rnd = random.Random(3)
    # A hot group holding most rows, plus small groups and ties.
    rows = [("hot" if i % 3 else f"g{i % 7}", rnd.randint(0, 20), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 3, buckets=16)
    got = sorted((r.g, r.position, r.id) for r in got.collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        want += [(g, i + 1, r[2]) for i, r in enumerate(best)]
    assert got == sorted(want)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    return comp


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    # Made-up link groups: a long chain, one big group, and many singletons.
    members = [(i, f"chain{i // 2}") for i in range(0, 200)] + [(i, f"chain{(i + 1) // 2}") for i in range(0, 200)]
    members += [(i, "big") for i in range(300, 600)]
    members += [(i, f"solo{i}") for i in range(600, 700)]
    members += [(rnd.randint(0, 699), f"r{rnd.randint(0, 30)}") for _ in range(100)]
    df = spark.createDataFrame(members, "row_id long, link string").distinct()
    got = {r.row_id: r.cluster_id for r in clusters.connected_components(df).collect()}
    by_link = {}
    for rid, link in set(members):
        by_link.setdefault(link, []).append(rid)
    pairs = [(v[0], x) for v in by_link.values() for x in v[1:]]
    want = _union_find(pairs, {m[0] for m in members})
    assert got == want


def test_components_of_a_long_chain_keep_small_size_estimates_and_broadcast_nothing(spark):
    # Made-up chain: each record shares one group with the record before it and one with the next.
    chain = spark.range(300).selectExpr("id AS row_id", "explode(array(id, id + 1)) AS n").selectExpr("row_id", "'g' || n AS link")
    out = clusters.connected_components(chain)
    assert {(r.row_id, r.cluster_id) for r in out.collect()} == {(i, 0) for i in range(300)}
    plan = out._jdf.queryExecution()
    assert "Broadcast" not in plan.executedPlan().toString()
    assert int(plan.optimizedPlan().stats().sizeInBytes()).bit_length() < 100


def test_identity_clusters_on_odd_data(spark, odd):
    out = clusters.movie_identity_clusters(spark, odd)
    rows = out.collect()
    assert len({r.row_id for r in rows}) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r.cluster_id] = sizes.get(r.cluster_id, 0) + 1
        assert r.cluster_id <= r.row_id
    assert all(sizes[r.cluster_id] == r.cluster_size for r in rows)


def test_publish_is_all_or_nothing(spark):
    root = _scratch()
    clean = spark.createDataFrame([(1, "a")], "rank_num int, title string")
    rej = spark.createDataFrame([(1, "x")], "id bigint, source_file string")
    publish_run(spark, root, {"clean": clean, "rejects": rej}, run_id="r1")

    def fail(step):
        if step == "wrote:clean":
            raise RuntimeError("injected failure between the two writes")

    with pytest.raises(RuntimeError):
        publish_run(spark, root, {"clean": clean, "rejects": rej}, run_id="r2", on_step=fail)
    assert read_published(spark, root, "clean", "rank_num int, title string").count() == 1
    assert read_published(spark, root, "rejects", "id bigint, source_file string").count() == 1
    assert not [d for d in os.listdir(os.path.join(root, "clean")) if d.startswith("run=r2")]
    publish_run(spark, root, {"clean": clean, "rejects": rej}, run_id="r3")
    assert read_published(spark, root, "clean", "rank_num int, title string").count() == 2


def _records(spark):
    # Made-up raw movie cells: one valid record, one with a blank revenue.
    rows = [("f1.csv", 1, "57", "A", "Drama", "d", "x", "y", "1987", "103", "6.7", "41250", "12.5", "58"),
            ("f1.csv", 2, "63", "B", None, "d", "x", "y", "1994", "97", "5.2", "3310", "", "44")]
    schema = "source_file string, row_id long, " + ", ".join(f"`{h}` string" for h in MOVIE_HEADERS)
    return spark.createDataFrame(rows, schema)


def test_ingest_strict_failure_leaves_tables_unchanged(spark):
    root = _scratch()
    rs = rules_from_spec(bundled_spec("movies"), "strict")
    counts = ingest_strict(spark, _records(spark), rs, root, STAGING_SCHEMA, MOVIE_HEADERS).first()
    assert (counts.rows_read, counts.rows_loaded, counts.rows_rejected) == (2, 1, 1)

    def fail(step):
        if step == "before-commit":
            raise RuntimeError("injected")

    with pytest.raises(RuntimeError):
        ingest_strict(spark, _records(spark), rs, root, STAGING_SCHEMA, MOVIE_HEADERS, on_step=fail)
    assert read_published(spark, root, "clean", STAGING_SCHEMA).count() == 1
    assert read_published(spark, root, "rejects", REJECT_SCHEMA).count() == 1
    ingest_strict(spark, _records(spark), rs, root, STAGING_SCHEMA, MOVIE_HEADERS)
    stored = read_published(spark, root, "rejects", REJECT_SCHEMA).collect()
    assert len(stored) == 2 and len({r.id for r in stored}) == 2
    payload = json.loads(stored[0].raw_record)
    assert set(payload) == set(MOVIE_HEADERS) and payload["Revenue (Millions)"] == ""


def test_append_new_rows_is_idempotent(spark):
    path = os.path.join(_scratch(), "t")
    base = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", "x")], "k int, t string, n string")
    base.write.parquet(path)
    batch = spark.createDataFrame([(1, "a", None), (3, "c", None), (3, "c", None)], "k int, t string, n string")
    added = merge.append_new_rows(spark, batch, path, "k int, t string, n string")
    assert sorted(tuple(r) for r in added.collect()) == [(3, "c", None)]
    again = merge.append_new_rows(spark, batch, path, "k int, t string, n string")
    assert again.count() == 0
    assert spark.read.parquet(path).count() == 4


def test_merge_by_key_publishes_the_latest_winner_and_leaves_other_parts_in_place(spark):
    root = _scratch()
    stored = spark.createDataFrame([("a", 1, "old"), ("a", 1, "old"), ("b", 2, "keep")], "title string, year int, v string")
    batch = spark.createDataFrame([("a", 1, "new1", 5, 1), ("a", 1, "new2", 5, 2), ("c", 3, "ins", 1, 1)],
                                  "title string, year int, v string, ts int, rid int")
    merge.start_keyed_table(spark, stored, root, "movies", F.col("year"))
    before = latest_commit(spark, root)["parts"]["movies"]
    args = (stored.schema, root, "movies", ["title", "year"], ["ts", "rid"], F.col("year"))
    want = [("a", 1, "new2"), ("b", 2, "keep"), ("c", 3, "ins")]
    current = merge.merge_by_key(spark, batch, *args)
    assert sorted(tuple(r) for r in current.collect()) == want
    after = latest_commit(spark, root)["parts"]["movies"]
    assert after["2"] == before["2"] and after["1"] != before["1"] and set(after) == {"1", "2", "3"}

    def fail(step):
        if step == "before-commit":
            raise OSError(step)

    with pytest.raises(OSError):
        merge.merge_by_key(spark, batch.withColumn("v", F.lit("lost")), *args, on_step=fail)
    assert sorted(tuple(r) for r in read_parts(spark, root, "movies", stored.schema).collect()) == want
    assert latest_commit(spark, root)["parts"]["movies"] == after
    assert sorted(tuple(r) for r in merge.merge_by_key(spark, batch, *args).collect()) == want


def test_a_run_id_can_be_used_again_after_a_crash(spark):
    root = _scratch()
    one = spark.createDataFrame([(1,)], "rank_num int")
    run = Run(spark, root, "day1")  # its process dies here: nothing is committed, and nothing cleaned up
    run.write("clean", one)
    assert read_published(spark, root, "clean", "rank_num int").count() == 0
    publish_run(spark, root, {"clean": one.union(one)}, run_id="day1")
    assert read_published(spark, root, "clean", "rank_num int").count() == 2


def test_loads_take_the_next_id_from_the_last_commit(spark):
    root = _scratch()
    rs = rules_from_spec(bundled_spec("movies"), "strict")
    stored = spark.createDataFrame([(41, "f", "{}", "r", None)], REJECT_SCHEMA)
    publish_run(spark, root, {"rejects": stored})
    for _ in range(2):
        ingest_strict(spark, _records(spark), rs, root, STAGING_SCHEMA, MOVIE_HEADERS)
    ids = sorted(r.id for r in read_published(spark, root, "rejects", REJECT_SCHEMA).collect())
    assert ids[:2] == [41, ids[1]] and ids[1] >= 42 and len(set(ids)) == 3
    assert latest_commit(spark, root)["next_ids"] == {"rejects": ids[-1] + 1}


def test_reject_log_envelope_and_defaults(spark):
    logs = spark.createDataFrame([("l1", None, "1", "t", "2000", "6", None, None)],
                                 "log_file string, source_file string, rank string, title string, year string, "
                                 "rating string, votes string, error_reason string")
    env = reject_log_envelope(logs, "log_file", ["source_file", "rank", "title", "year", "rating", "votes",
                                                 "error_reason"]).first()
    assert env.source_file == "" and env.error_reason == ""
    assert json.loads(env.raw_record) == {"source_file": "", "rank": "1", "title": "t", "year": "2000",
                                          "rating": "6", "votes": "", "error_reason": ""}
    no_source = reject_log_envelope(logs.drop("source_file"), "log_file").first()
    assert no_source.source_file == "l1"
    filled = reject_defaults(logs.select("source_file", "error_reason")).first()
    assert (filled.source_file, filled.raw_record, filled.error_reason) == (None, "{}", None)
    assert reject_defaults(logs.select("rank")).first().error_reason == "Unknown error"


def test_audit_refuses_null_reason(spark):
    path = os.path.join(_scratch(), "audit")
    tables.ensure_table(spark, path, "id bigint, source_file string, raw_record string, error_reason string, "
                                     "rejected_at timestamp")
    bad = spark.createDataFrame([("s", "{}", None), ("s", "{}", "r")],
                                "source_file string, raw_record string, error_reason string")
    schema = "id bigint, source_file string, raw_record string, error_reason string, rejected_at timestamp"
    with pytest.raises(tables.NullReasonError):
        tables.append_audit(spark, bad, path, schema)
    assert spark.read.parquet(path).count() == 0
    tables.append_audit(spark, bad.fillna(""), path, schema)
    tables.append_audit(spark, bad.limit(0), path, schema)
    stored = spark.read.parquet(path).collect()
    assert len(stored) == 2 and len({r.id for r in stored}) == 2


def test_stamped_ids_unique_and_above_base(spark):
    env = spark.range(0, 1000, numPartitions=7).select(F.col("id").cast("string").alias("x"))
    out = stamp_audit_columns(env, 500).collect()
    ids = [r.id for r in out]
    assert len(set(ids)) == 1000 and min(ids) >= 500 and all(r.created_at is not None for r in out)


def test_json_round_trip(spark):
    # Made-up cells with quotes, backslashes, control characters and newlines.
    cells = ['a "q"', "back\\slash", "tab\tnew\nline", "ünï 風", None]
    df = spark.createDataFrame([tuple(cells)], ", ".join(f"c{i} string" for i in range(5)))
    enc = df.select(record_json({f"K {i} (x)": F.col(f"c{i}") for i in range(5)}, "keep").alias("j"))
    back = enc.select(decode_record("j").alias("m")).first().m
    assert back == {f"K {i} (x)": v for i, v in enumerate(cells)}


def test_export_round_trip(spark):
    # Made-up staging rows with padding, quotes, commas, newlines and non-ASCII text.
    rows = [(1, '  Padded, "Quoted" ', "A,B", "line1\nline2", "Dïrector", None, 2000, 100, 8.1, 10, 1.5, 76.0),
            (1, '  Padded, "Quoted" ', "A,B", "line1\nline2", "Dïrector", None, 2000, 100, 8.1, 10, 1.5, 76.0),
            (2, "x", "", " ", "\\", "風", 1999, 1, 0.0, 0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, STAGING_SCHEMA)
    path = os.path.join(_scratch(), "export")
    staging.export_csv(df, path)
    staging.export_csv(df, path)
    back = staging.read_export(spark, path)

    def norm(rs):
        return sorted(tuple("" if v is None else v for v in r) for r in rs)

    assert norm(back.collect()) == norm(df.collect())


def test_csv_scan_counts_records_not_lines(spark):
    root = _scratch()
    with open(os.path.join(root, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('row_id,Title\n1,"two\nlines"\n2,"say ""hi"""\n')
    with open(os.path.join(root, "b.CSV"), "w", encoding="utf-8") as fh:
        fh.write("row_id,Title,Extra\n3,t,e\n")
    df = csv_source.read_movie_csv(spark, root)
    assert df.count() == 3
    heads = {os.path.basename(r.file_path): r.names for r in csv_source.file_headers(spark, root).collect()}
    assert heads == {"a.csv": ["row_id", "Title"], "b.CSV": ["row_id", "Title", "Extra"]}


def test_streamed_ids_are_dense_over_tasks_batches_and_repeats(spark):
    from rowgate.streaming.numbering import number_rows

    root = _scratch()
    rows = spark.range(0, 300, numPartitions=30).select(F.monotonically_increasing_id().alias("id"), F.col("id").alias("v"))
    for batch_id in (0, 1, 1, 2):  # batch 1 is repeated, as after a restart
        rows.write.mode("overwrite").parquet(f"{root}/_written/batch={batch_id}")
        number_rows(spark, f"{root}/_written/batch={batch_id}", rows.schema, root, batch_id, f"{root}/batch={batch_id}")
    got = spark.read.parquet(root)
    assert sorted(r.id for r in got.collect()) == list(range(900))
    assert got.filter("v = 7").count() == 3


def test_publish_split_is_all_or_nothing_in_one_pass(spark):

    root = _scratch()
    rows = spark.createDataFrame([("clean", 1, None), ("rejects", None, "x"), ("clean", 2, None)],
                                 "table string, rank_num int, source_file string")
    tables = {"clean": ["rank_num"], "rejects": ["source_file"]}
    publish_split(spark, root, rows, "table", tables, run_id="r1")
    assert sorted(r[0] for r in read_published(spark, root, "clean", "rank_num int").collect()) == [1, 2]
    assert [r[0] for r in read_published(spark, root, "rejects", "source_file string").collect()] == ["x"]

    def fail(step):
        if step == "wrote:clean":
            raise RuntimeError("injected failure between the two tables")

    with pytest.raises(RuntimeError):
        publish_split(spark, root, rows, "table", tables, run_id="r2", on_step=fail)
    assert read_published(spark, root, "clean", "rank_num int").count() == 2
    assert not [d for d in os.listdir(os.path.join(root, "clean")) if d.startswith("run=r2")]
    only_clean = rows.filter("table = 'clean'")
    publish_split(spark, root, only_clean, "table", tables, run_id="r3")
    assert read_published(spark, root, "clean", "rank_num int").count() == 4
    assert read_published(spark, root, "rejects", "source_file string").count() == 1


def test_stream_ingest_writes_each_record_once_across_restarts(spark):
    from rowgate.streaming.ingest import ingest_stream, read_stream_table

    root = _scratch()
    landing, target, checkpoint = (os.path.join(root, d) for d in ("landing", "target", "checkpoint"))
    os.makedirs(landing)
    header = ",".join(f'"{h}"' for h in ["row_id", *MOVIE_HEADERS])
    # Made-up landed files: two valid records and one with a blank revenue.
    with open(os.path.join(landing, "a.csv"), "w") as fh:
        fh.write(header + "\n1,57,A,Drama,d,x,y,1987,103,6.7,41250,12.5,58\n"
                 '2,63,"B, the ""second""",,"line one\nline two",x,y,1994,97,5.2,3310,,44\n')
    rs = rules_from_spec(bundled_spec("movies"), "strict")
    columns = ["row_id", *MOVIE_HEADERS]

    def run():
        q = ingest_stream(spark, landing, columns, rs, target, checkpoint, STAGING_SCHEMA, MOVIE_HEADERS)
        q.awaitTermination()
        q.stop()

    run()
    with open(os.path.join(landing, "b.csv"), "w") as fh:
        fh.write(header + "\n3,3,C,Drama,d,x,y,2001,100,7.0,10,1.5,50\n")
    run()
    run()
    clean_names = [f.name for f in StructType.fromDDL(STAGING_SCHEMA).fields]
    clean = read_stream_table(spark, target, "clean", clean_names).collect()
    rejects = read_stream_table(spark, target, "rejects").collect()
    outcomes = sorted(tuple(r) for r in read_stream_table(spark, target, "outcomes").collect())
    assert sorted(r.title for r in clean) == ["A", "C"]
    assert len(rejects) == 1 and rejects[0].error_reason == "Missing Revenue"
    assert json.loads(rejects[0].raw_record)["Title"] == 'B, the "second"'
    assert outcomes == [(1, "loaded", ""), (2, "rejected", "Missing Revenue"), (3, "loaded", "")]


def test_records_of_a_large_file_are_spread_after_parsing(spark, monkeypatch):
    root = _scratch()
    # Made-up file with a quoted newline in every record, so that one task must parse it.
    with open(os.path.join(root, "a.csv"), "w") as fh:
        fh.write("id,Title\n" + "".join(f'{i},"line one\nline two"\n' for i in range(400)))
    monkeypatch.setattr(csv_source, "LARGE_FILE_BYTES", 1000)
    records = csv_source.read_by_header(spark, root, ["id", "Title"])
    tasks = records.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(int(r.id) for r in tasks) == list(range(400))
    assert {r.Title for r in tasks} == {"line one\nline two"}
    assert len({r.task for r in tasks}) > 1


def test_read_by_header_maps_reordered_and_missing_columns(spark):
    root = _scratch()
    # Made-up files: the same columns in two orders, and one lacking a column.
    with open(os.path.join(root, "a.csv"), "w") as fh:
        fh.write("id,Title,Year\n1,Alpha,2001\n")
    with open(os.path.join(root, "b.csv"), "w") as fh:
        fh.write('Year,id,Title\n2002,2,"Beta, two"\n')
    with open(os.path.join(root, "c.csv"), "w") as fh:
        fh.write("id,Title\n3,Gamma\n")
    rows = csv_source.read_by_header(spark, root, ["id", "Title", "Year"]).collect()
    got = sorted((r["id"], r["Title"], r["Year"]) for r in rows)
    assert got == [("1", "Alpha", "2001"), ("2", "Beta, two", "2002"), ("3", "Gamma", None)]


def test_used_run_id_is_refused_and_keeps_the_data(spark):
    root = _scratch()
    one = spark.createDataFrame([(1,)], "rank_num int")
    publish_run(spark, root, {"clean": one}, run_id="day1")
    with pytest.raises(FileExistsError):
        publish_run(spark, root, {"clean": one}, run_id="day1")
    with pytest.raises(FileExistsError):
        publish_split(spark, root, one.selectExpr("'clean' AS table", "rank_num"), "table",
                      {"clean": ["rank_num"]}, run_id="day1")
    assert read_published(spark, root, "clean", "rank_num int").count() == 1


def test_movie_files_are_read_by_header_name(spark):
    from rowgate.sources.csv import read_movie_csv

    root = _scratch()
    # Made-up files: the same columns in another order, one missing, and names with odd characters.
    files = {"movies 1.csv": "Title,Year\nA,1987\n", "movies [2].csv": "Year,Title\n1994,B\n", "a%20b.csv": "Title\nC\n"}
    for name, content in files.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(content)
    rows = {r.Title: (r.Year, os.path.basename(r.file_path)) for r in read_movie_csv(spark, root).collect()}
    assert rows == {"A": ("1987", "movies 1.csv"), "B": ("1994", "movies [2].csv"), "C": (None, "a%20b.csv")}


def test_streams_go_on_past_a_file_with_another_header(spark):
    from rowgate.streaming.ingest import ingest_stream, read_stream_table, reload_rejects_stream

    root = _scratch()
    landing, target, checkpoint = (os.path.join(root, d) for d in ("landing", "target", "checkpoint"))
    os.makedirs(landing)
    # Made-up landed files: one lacks Metascore and has its columns in another order.
    columns = ["row_id", *MOVIE_HEADERS]
    row = dict(zip(columns, ["1", "57", "A", "Drama", "d", "x", "y", "1987", "103", "6.7", "41250", "12.5", "58"]))
    for name, names in (("movies 1.csv", [c for c in reversed(columns) if c != "Metascore"]), ("movies [2].csv", columns)):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write(",".join(names) + "\n" + ",".join(row[n] for n in names) + "\n")
    query = ingest_stream(spark, landing, columns, rules_from_spec(bundled_spec("movies"), "strict"), target, checkpoint,
                          STAGING_SCHEMA, MOVIE_HEADERS, max_files_per_trigger=1)
    query.awaitTermination()
    assert [r.title for r in read_stream_table(spark, target, "clean", ["title"]).collect()] == ["A"]
    rejects = read_stream_table(spark, target, "rejects").collect()
    assert [(os.path.basename(r.source_file), r.error_reason) for r in rejects] == [("movies 1.csv", "Missing Metascore")]

    logs, audit = os.path.join(root, "logs"), os.path.join(root, "audit")
    os.makedirs(logs)
    for name, text in (("a.csv", "title,source_file,error_reason\nA,,bad\n"), ("b.csv", "title\nB\n")):
        with open(os.path.join(logs, name), "w") as fh:
            fh.write(text)
    reload_rejects_stream(spark, logs, ["source_file", "title", "error_reason"], audit, os.path.join(root, "c2")).awaitTermination()
    got = {(os.path.basename(r.source_file), r.raw_record, r.error_reason)
           for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{audit}/batch=0").collect()}
    assert got == {("", '{"source_file":"","title":"A","error_reason":"bad"}', "bad"), ("b.csv", '{"title":"B"}', "")}
