"""JSON payloads, reconciliation, revalidation, samples and estimates over the given
tables, each checked against a brute-force answer computed outside Spark."""

import bisect
import collections
import json

import pytest

from rowgate.plans import clusters, rejects, reports, staging, validation
from rowgate.plans import validation_sql
from tests.frames import duck

HEADERS = ["Rank", "Title", "Genre", "Description", "Director", "Actors", "Year", "Runtime (Minutes)",
           "Rating", "Votes", "Revenue (Millions)", "Metascore"]
CELLS = ["rank", "title", "genre", "description", "director", "actors", "year", "runtime_minutes",
         "rating", "votes", "revenue_millions", "metascore"]
LOG_COLUMNS = ["source_file", "rank", "title", "year", "rating", "votes", "error_reason"]

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def _raw_cells(con):
    return {r[0]: dict(zip(HEADERS, r[1:]))
            for r in con.execute(f"SELECT row_id, {', '.join(CELLS)} FROM movie_rows").fetchall()}


def test_row_to_json_decodes_to_the_cells(spark, folder):
    want = _raw_cells(duck(folder))
    got = {r["row_id"]: json.loads(r["raw_record"]) for r in validation.row_to_json_report(spark, folder).collect()}
    assert got == want


def test_reject_envelope_holds_the_untrimmed_cells(spark, folder):
    con = duck(folder)
    cells = _raw_cells(con)
    verdicts = dict(con.execute(f"SELECT row_id, error_reason FROM ({validation_sql.VALIDATE_STRICT_SQL}) "
                                "WHERE NOT is_valid").fetchall())
    sources = dict(con.execute("SELECT row_id, source_file FROM movie_rows").fetchall())
    got = validation.reject_envelope_report(spark, folder).collect()
    assert {r["row_id"] for r in got} == set(verdicts)
    for r in got:
        assert r["error_reason"] == verdicts[r["row_id"]]
        assert r["source_file"] == sources[r["row_id"]]
        assert json.loads(r["raw_record"]) == {k: "" if v is None else v for k, v in cells[r["row_id"]].items()}


def _log_envelopes(con):
    out = []
    for row in con.execute(f"SELECT {', '.join(LOG_COLUMNS)} FROM reject_logs").fetchall():
        record = {k: "" if v is None else v for k, v in zip(LOG_COLUMNS, row)}
        out.append((record["source_file"], json.dumps(record, sort_keys=True), record["error_reason"]))
    return out


def test_reject_log_envelope_wraps_whole_rows(spark, folder):
    got = [(r["source_file"], json.dumps(json.loads(r["raw_record"]), sort_keys=True), r["error_reason"])
           for r in rejects.reject_log_envelope_report(spark, folder).collect()]
    assert collections.Counter(got) == collections.Counter(_log_envelopes(duck(folder)))


def test_reconcile_lists_identities_with_different_counts(spark, folder):
    con = duck(folder)
    log = collections.Counter(_log_envelopes(con))
    def canonical(record):
        return None if record is None else json.dumps(dict(record), sort_keys=True)

    audit = collections.Counter(
        (s, canonical(None if r is None else json.loads(r)), e)
        for s, r, e in con.execute("SELECT source_file, raw_record, error_reason FROM reject_audit").fetchall())
    want = {k: (log.get(k, 0), audit.get(k, 0)) for k in set(log) | set(audit) if log.get(k, 0) != audit.get(k, 0)}
    got = {(r["source_file"], canonical(r["raw_record"]), r["error_reason"]):
           (r["n_log"], r["n_audit"]) for r in rejects.reconcile_log_with_audit(spark, folder).collect()}
    assert got == want


def test_revalidate_matches_the_strict_rules_on_decoded_payloads(spark, folder):
    con = duck(folder)
    # The stored payloads, decoded, stand in for the raw records of the strict statement.
    decoded = ", ".join(f"json_extract_string(raw_record, '$.\"{h}\"') AS {c}" for h, c in zip(HEADERS, CELLS))
    con.execute(f"CREATE TEMP VIEW decoded AS SELECT id AS row_id, source_file, created_at AS received_at, "
                f"{decoded}, error_reason AS stored_reason FROM stored_rejects")
    sql = validation_sql.VALIDATE_STRICT_SQL.replace("FROM movie_rows", "FROM decoded")
    want = {rid: (ok, reason) for rid, ok, reason in con.execute(sql).fetchall()}
    stored = dict(con.execute("SELECT id, error_reason FROM stored_rejects").fetchall())
    got = rejects.revalidate_stored_rejects(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r["is_valid"], r["error_reason"]) == want[r["id"]]
        assert r["changed"] == (stored[r["id"]] is None or stored[r["id"]] != r["error_reason"])


def test_stamped_ids_are_new_and_unique(spark, folder):
    con = duck(folder)
    top = con.execute("SELECT max(id) FROM stored_rejects").fetchall()[0][0]
    rejected = {r[0] for r in con.execute(f"SELECT row_id FROM ({validation_sql.VALIDATE_STRICT_SQL}) "
                                          "WHERE NOT is_valid").fetchall()}
    got = rejects.stamp_audit_columns_report(spark, folder).collect()
    assert {r["row_id"] for r in got} == rejected
    ids = [r["id"] for r in got]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert all(r["created_at"] is not None for r in got)


def test_write_reject_log_reads_back_the_raw_cells(spark, folder):
    con = duck(folder)
    sql = f"""SELECT nullif(m.source_file, ''), nullif(m.rank, ''), nullif(m.title, ''), nullif(m.year, ''),
                     nullif(m.rating, ''), nullif(m.votes, ''), nullif(v.error_reason, '')
              FROM ({validation_sql.VALIDATE_STRICT_SQL}) v JOIN movie_rows m USING (row_id) WHERE NOT v.is_valid"""
    want = collections.Counter(con.execute(sql).fetchall())
    got = collections.Counter(tuple(None if v == "" else v for v in r)
                              for r in rejects.write_reject_log_report(spark, folder).collect())
    assert got == want


def test_export_reads_back_equal(spark, folder):
    con = duck(folder)
    want = collections.Counter(tuple("" if v is None else v for v in r)
                               for r in con.execute("SELECT * FROM staged_movies").fetchall())
    got = collections.Counter(tuple("" if v is None else v for v in r)
                              for r in staging.export_clean(spark, folder).collect())
    assert got == want


def test_sample_rejects_per_reason_takes_min_of_five(spark, folder):
    con = duck(folder)
    per_reason = collections.Counter(
        reason for (reasons,) in con.execute(f"SELECT strict_reasons FROM ({validation_sql.COLLECT_REASONS_SQL})").fetchall()
        for reason in set(reasons))
    got = reports.sample_rejects_per_reason(spark, folder).collect()
    counts = collections.Counter(r["reason"] for r in got)
    assert counts == {m: min(5, k) for m, k in per_reason.items()}
    assert len({(r["reason"], r["row_id"]) for r in got}) == len(got)
    assert all(r["reason"] in r["error_reason"].split("; ") for r in got)


def test_approx_distinct_per_file_within_error(spark, folder):
    con = duck(folder)
    exact = {f: (t, d) for f, t, d in con.execute(
        "SELECT source_file, count(DISTINCT title), count(DISTINCT director) FROM movie_rows GROUP BY 1").fetchall()}
    got = reports.approx_distinct_per_file(spark, folder).collect()
    assert {r["source_file"] for r in got} == set(exact)

    def close(est, n):
        return abs(est - n) <= (1 if n < 20 else 0.05 * n)

    ok = sum(close(r["approx_titles"], exact[r["source_file"]][0])
             and close(r["approx_directors"], exact[r["source_file"]][1]) for r in got)
    assert ok >= 0.95 * len(got)


def test_approx_quantiles_within_rank_error(spark, folder):
    con = duck(folder)
    got = {r["column_name"]: r for r in staging.approx_field_quantiles(spark, folder).collect()}
    for col in ("rating", "runtime_minutes", "votes", "revenue_millions", "metascore"):
        values = sorted(v for (v,) in con.execute(f"SELECT {col} FROM staged_movies WHERE {col} IS NOT NULL").fetchall())
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            est = got[col][name]
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            assert lo < hi, f"{col} {name} {est} is not a value of the column"
            # Some rank in [lo, hi) of the value lies within 0.01 n of q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (col, name, est)


# Unicode white space of strict cleaning.
WHITESPACE = ("\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def test_identity_clusters_match_union_find_on_the_rules(spark, folder):
    import re

    con = duck(folder)
    rows = con.execute(f"""SELECT m.row_id, m.title, m.year, m.director
                           FROM ({validation_sql.VALIDATE_STRICT_SQL}) v JOIN movie_rows m USING (row_id)
                           WHERE v.is_valid""").fetchall()
    runs = re.compile(f"[{re.escape(WHITESPACE)}]+")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for rid, title, year, director in rows:
        parent[rid] = rid
        name = runs.sub(" ", (title or "").strip(WHITESPACE).lower())
        keys = [("y", name, int((year or "").strip(WHITESPACE)))]
        d = (director or "").strip(WHITESPACE).lower()
        if d:
            keys.append(("d", name, d))
        for key in keys:
            if key in first:
                union(first[key], rid)
            else:
                first[key] = rid
    want_cluster = {rid: find(rid) for rid in parent}
    sizes = collections.Counter(want_cluster.values())
    want = {rid: (c, sizes[c]) for rid, c in want_cluster.items()}
    got = {r["row_id"]: (r["cluster_id"], r["cluster_size"])
           for r in clusters.movie_identity_clusters(spark, folder).collect()}
    assert got == want
