"""Loads that follow rule data, replays of stored rejects and merges into a table with history."""

import datetime
import random
import tempfile

import pytest

from rowgate.functions.json import decode_record
from rowgate.plans import clusters, customers, merge, replay
from rowgate.plans.validation import movie_rule_sets
from rowgate.sinks.publish import read_published
from rowgate.sources.tables import REJECT_SCHEMA, read_movie_records, read_table


def test_customer_load_splits_records_by_rule_data(spark, odd):
    records = read_table(spark, odd, "customer_records")
    root = tempfile.mkdtemp(prefix="rowgate-test-")
    counts = customers.load_described(spark, records, customers.customer_rules(spark, odd), root).first()
    verdicts = customers.verdicts_with_values(records, customers.customer_rules(spark, odd), "record_id").collect()
    clean = read_published(spark, root, "clean", "customer_id bigint, customer_name string, email string").collect()
    rejects = read_published(spark, root, "rejects", REJECT_SCHEMA)
    assert sorted(map(tuple, clean)) == sorted((v.customer_id, v.customer_name, v.email) for v in verdicts if v.is_valid)
    assert sorted(r.error_reason for r in rejects.collect()) == sorted(v.error_reason for v in verdicts if not v.is_valid)
    assert (counts.rows_loaded, counts.rows_rejected) == (len(clean), rejects.count())
    assert set(rejects.select(decode_record("raw_record").alias("r")).first().r) == {"customer_id", "customer_name", "email"}


def test_history_matches_a_plain_merge(spark):
    rnd = random.Random(4)
    day = [datetime.datetime(2026, 1, d) for d in range(1, 9)]
    # Made-up customers; names repeat, so that equal states follow each other.
    old = {(rnd.randint(1, 5), rnd.choice(day)): (rnd.choice(["Ann", "Bo"]), rnd.choice([None, "x"])) for _ in range(20)}
    new = [(rnd.randint(1, 6), rnd.choice(day), k, rnd.choice(["Ann", "Bo"]), rnd.choice(["", "x"])) for k in range(30)]
    versions = spark.createDataFrame([(c, at, None, *v) for (c, at), v in old.items()],
                                     "c long, valid_from timestamp, valid_to timestamp, name string, email string")
    states = spark.createDataFrame(new, "c long, valid_from timestamp, rank long, name string, email string")

    at_time = {k: (n, e or "") for k, (n, e) in old.items()}
    at_time |= {(c, at): (n, e) for c, at, _, n, e in new}
    want = []
    for c, at in sorted(at_time):
        if not (want and want[-1][0] == c and want[-1][3:] == at_time[c, at]):
            if want and want[-1][0] == c:
                want[-1] = (*want[-1][:2], at, *want[-1][3:])
            want.append((c, at, None, *at_time[c, at]))
    merged = merge.merge_history(versions, states, "c", ("name", "email"))
    assert sorted(map(tuple, merged.collect()), key=lambda r: r[:2]) == want
    assert sorted(map(tuple, merge.merge_history(merged, states, "c", ("name", "email")).collect()), key=lambda r: r[:2]) == want


def test_replay_moves_each_passing_reject_once(spark, odd):
    staged, rejects = read_table(spark, odd, "staged_movies"), read_table(spark, odd, "stored_rejects")
    rules, root = movie_rule_sets(spark, odd)["strict"], tempfile.mkdtemp(prefix="rowgate-test-")

    def fail(step):
        raise OSError(step)

    with pytest.raises(OSError):
        replay.replay_rejects(spark, rejects, rules, root, on_step=fail)
    clean, left = replay.current_tables(spark, staged, rejects, root)
    assert (clean.count(), left.count()) == (staged.count(), rejects.count())

    counts = replay.replay_rejects(spark, rejects, rules, root).first()
    clean, left = replay.current_tables(spark, staged, rejects, root)
    assert counts.rows_moved > 0 and left.count() == counts.rows_remaining
    assert clean.count() - staged.count() == counts.rows_moved == rejects.count() - left.count()
    assert replay.replay_rejects(spark, rejects, rules, root).first().rows_moved == 0


def test_identity_links_read_the_records_once(spark, odd):
    plan = clusters.link_groups(read_movie_records(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
