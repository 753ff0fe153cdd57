"""Publishing one run's outputs to several tables together, or not at all.

Spark has no transaction across two writes, so a *load group* makes the rows of a run visible through a
single commit file:

    <root>/<table>/run=<run_id>.<attempt>/part-*.parquet       written first, invisible
    <root>/_commits/<number>.<run_id>.<attempt>                 created last: publishes the run

Readers only read folders that a commit names, so a reader sees either every table of a run or none of
them.  A commit file gets its name by one rename, which is atomic on HDFS and local disks.  An attempt that
fails removes the folders it wrote; one whose process died leaves folders that no commit names, and the
same run id can simply be used again.  A run id that was committed is refused before anything is written.

The newest commit also holds what the next load needs to know, so that it scans no stored rows: the next
free id of a table, and for tables kept in parts the folder that holds each part's current rows.
Loads are assumed to come from one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
PENDING = "_pending"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _schema(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _commit_names(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs(spark, f"{root}/{COMMITS}")
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted((n for n in names if n[0].isdigit()), key=lambda n: int(n.split(".", 1)[0]))


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """The attempts that count, as ``<run_id>.<attempt>``, oldest first."""
    return [n.split(".", 1)[1] for n in _commit_names(spark, root)]


def is_committed(spark: SparkSession, root: str, run_id: str) -> bool:
    return any(r.rpartition(".")[0] == run_id for r in committed_runs(spark, root))


def latest_commit(spark: SparkSession, root: str) -> dict:
    """What the newest commit says of the group: ``next_ids`` by table and ``parts`` by table and part."""
    names = _commit_names(spark, root)
    told = {"next_ids": {}, "parts": {}}
    if names:
        fs, p = _fs(spark, f"{root}/{COMMITS}/{names[-1]}")
        stream = fs.open(p)
        try:
            told |= json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()
    return told


def _read_folders(spark: SparkSession, table: str, folders: Iterable[str], schema: StructType) -> DataFrame:
    """Rows of some folders of the table at ``table``; folders that don't exist hold none."""
    present = []
    for path in folders:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            present.append(path)
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*present).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def read_published(spark: SparkSession, root: str, table: str, schema: str | StructType,
                   runs: list[str] | None = None) -> DataFrame:
    """Rows of ``table`` from committed runs only.

    To read several tables as of one moment, list ``committed_runs`` once and pass it as ``runs``.
    """
    runs = committed_runs(spark, root) if runs is None else runs
    return _read_folders(spark, f"{root}/{table}", [f"{root}/{table}/run={r}" for r in runs], _schema(schema))


def read_latest(spark: SparkSession, root: str, table: str, schema: str | StructType) -> DataFrame:
    """A table of which every run publishes a whole new version: the rows of the newest one."""
    return read_published(spark, root, table, schema, committed_runs(spark, root)[-1:])


def read_parts(spark: SparkSession, root: str, table: str, schema: str | StructType,
               parts: Iterable[str] | None = None) -> DataFrame:
    """The current rows of a table kept in parts (see ``Run.write_parts``): all parts, or the named ones."""
    current = latest_commit(spark, root)["parts"].get(table, {})
    wanted = current if parts is None else [p for p in parts if p in current]
    return _read_folders(spark, f"{root}/{table}", [f"{root}/{current[p]}" for p in wanted], _schema(schema))


class Run:
    """One attempt to write and publish a run; use it in a ``with`` block and call ``commit`` last.

    Leaving the block without a commit removes the folders that this attempt made, and changes nothing else.
    ``on_step`` is called with a step name after each write and before the commit; an exception it raises
    ends the run like any failed write.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None,
                 on_step: Callable[[str], None] | None = None):
        run_id = run_id or uuid.uuid4().hex
        if is_committed(spark, root, run_id):
            raise FileExistsError(f"run {run_id} was published before in {root}")
        self.spark, self.root, self.on_step = spark, root, on_step or (lambda step: None)
        self.run_id, self.name = run_id, f"{run_id}.{uuid.uuid4().hex[:12]}"
        self.before = latest_commit(spark, root)
        self._made: list[str] = []
        self._parts: dict[str, dict[str, str]] = {}
        self.committed = False

    def __enter__(self) -> Run:
        return self

    def __exit__(self, *failure) -> None:
        for path in self._made:
            if not self.committed or f"/{PENDING}/" in path:
                fs, p = _fs(self.spark, path)
                if fs.exists(p):
                    fs.delete(p, True)

    def folder(self, table: str) -> str:
        return f"{self.root}/{table}/run={self.name}"

    def write(self, table: str, rows: DataFrame) -> None:
        self._made.append(self.folder(table))
        rows.write.mode("errorifexists").parquet(self.folder(table))
        self.on_step(f"wrote:{table}")

    def read(self, table: str, schema: str | StructType) -> DataFrame:
        """What this run wrote to ``table``, before anybody else sees it."""
        return _read_folders(self.spark, f"{self.root}/{table}", [self.folder(table)], _schema(schema))

    def write_split(self, rows: DataFrame, table_column: str, tables: Mapping[str, Sequence[str]],
                    within: Sequence[str] = ()) -> None:
        """Write one frame holding the rows of several tables in a single pass.

        ``rows[table_column]`` names each row's table; ``tables`` maps a table to its columns.  The frame is
        written once, partitioned by table, and each table's folder is then moved into place, which is a
        metadata operation on HDFS and local disks.  A table with no rows has no folder.  ``within`` names
        columns by which each table's rows are partitioned in turn.
        """
        pending = self.folder(PENDING)
        self._made.append(pending)
        columns = [table_column, *within, *dict.fromkeys(c for names in tables.values() for c in names)]
        rows.select(*columns).write.mode("errorifexists").partitionBy(table_column, *within).parquet(pending)
        for table in tables:
            fs, src = _fs(self.spark, f"{pending}/{table_column}={table}")
            if fs.exists(src):
                _, dst = _fs(self.spark, self.folder(table))
                fs.mkdirs(dst.getParent())
                self._made.append(self.folder(table))
                if not fs.rename(src, dst):
                    raise OSError(f"could not move {src} to {dst}")
            self.on_step(f"wrote:{table}")

    def write_parts(self, table: str, rows: DataFrame, part_column: str, parts: Iterable[str]) -> None:
        """Replace the named parts of ``table`` by ``rows``; all other parts keep the folders they have.

        ``rows[part_column]`` is text that names each row's part.  A named part without rows becomes empty.
        """
        self._made.append(self.folder(table))
        rows.write.mode("errorifexists").partitionBy(part_column).parquet(self.folder(table))
        fs, p = _fs(self.spark, self.folder(table))
        written = {s.getPath().getName() for s in fs.listStatus(p)}
        kept = {k: v for k, v in self.before["parts"].get(table, {}).items() if k not in set(parts)}
        self._parts[table] = kept | {k: f"{table}/run={self.name}/{part_column}={k}" for k in parts
                                     if f"{part_column}={k}" in written}
        self.on_step(f"wrote:{table}")

    def commit(self, next_ids: Mapping[str, int] | None = None) -> str:
        """Publish everything this run wrote; ``next_ids`` are the next free ids of tables that number their rows."""
        self.on_step("before-commit")
        told = {"next_ids": self.before["next_ids"] | dict(next_ids or {}), "parts": self.before["parts"] | self._parts}
        last = _commit_names(self.spark, self.root)[-1:]
        number = int(last[0].split(".", 1)[0]) + 1 if last else 1
        fs, draft = _fs(self.spark, f"{self.root}/{COMMITS}/_{self.name}")
        fs.mkdirs(draft.getParent())
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(told).encode("utf-8")))
        out.close()
        _, final = _fs(self.spark, f"{self.root}/{COMMITS}/{number}.{self.name}")
        if not fs.rename(draft, final):
            raise OSError(f"could not create {final}")
        self.committed = True
        return self.run_id


def publish_run(
    spark: SparkSession,
    root: str,
    outputs: Mapping[str, DataFrame],
    run_id: str | None = None,
    on_step: Callable[[str], None] | None = None,
) -> str:
    """Write every output of one run, then publish them with one commit."""
    with Run(spark, root, run_id, on_step) as run:
        for table, df in outputs.items():
            run.write(table, df)
        return run.commit()


def publish_split(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    table_column: str,
    tables: Mapping[str, list[str]],
    run_id: str | None = None,
    on_step: Callable[[str], None] | None = None,
) -> str:
    """Write one frame holding the rows of several tables in a single pass, then publish them with one commit."""
    with Run(spark, root, run_id, on_step) as run:
        run.write_split(rows, table_column, tables)
        return run.commit()
