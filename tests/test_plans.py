"""Physical-plan checks: validation stays JVM-side and shuffle-free, the verdict filter is
not inlined into the scan, and scans add no shuffle of their own."""

import os
import random
import string
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowgate.plans import validation
from rowgate.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("part", ["sf0.001", "sf0.1"])
def test_validation_has_no_python_and_no_exchange(spark, data_root, part):
    plan = _plan(validation.validate_strict(spark, os.path.join(data_root, part)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_verdict_filter_stays_above_the_pinned_parse(spark, sf001):
    df = validation.clean_projection_strict(spark, sf001)
    plan = _plan(df)
    assert "CollectMetrics" in plan
    # The scan carries no inlined verdict predicate.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("DataFilters: []" in line for line in scan)


def test_a_scan_is_spread_only_when_asked(spark):
    folder = tempfile.mkdtemp(prefix="rowgate-spread-")
    rnd = random.Random(1)
    n = 60_000
    # Made-up rows: an id and a long text, written as one row group of about 6 MB.
    texts = ["".join(rnd.choices(string.ascii_letters, k=100)) for _ in range(n)]
    table = pa.table({"row_id": pa.array(range(n), pa.int64()), "text": pa.array(texts)})
    pq.write_table(table, os.path.join(folder, "wide.parquet"), row_group_size=n, compression="none")
    assert "Exchange" not in _plan(read_table(spark, folder, "wide"))
    df = read_table(spark, folder, "wide", partitions=6)
    assert df.rdd.getNumPartitions() == 6
    assert df.count() == n and df.agg(F.countDistinct("row_id")).first()[0] == n
