"""Streaming jobs: equal to the whole-table rule, whatever the batches, across restarts and
when a batch is delivered twice."""

import datetime
import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tabprep.plans import streams
from tabprep.sources.tables import table_path
from tabprep.streaming.reports import ReportTables, run_quality, run_upsert, source_schema
from tabprep.streaming.sliced_table import SlicedTable
from tests.oracle import compare, compare_rows

SQL_DIR = os.path.join(os.path.dirname(streams.__file__), "sql")


def sql_of(name):
    name = {"stream_current_snapshot_compaction": "incremental_report_upsert"}.get(name, name)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


@pytest.mark.parametrize("name", ["incremental_report_upsert", "stream_current_snapshot_compaction",
                                  "stream_daily_province_totals",
                                  "stream_quality_monitor"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_reference_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(getattr(streams, name)(spark, folder), folder, sql_of(name))


def _report_table(base_folder):
    """The smallest report table plus made-up revisions: a correction of an existing
    report written with other spacing and case, a late report for an old day, a row with
    null counts, an exact repeat, and a negative count with a broken sum."""
    t = pq.read_table(table_path(base_folder, "village_reports"))
    rows = t.to_pylist()
    first = dict(rows[0])
    later = first["loaded_at"] + datetime.timedelta(days=3)
    fix = dict(first, report_id=10_000_001, unit_id=f"  {first['unit_id'].lower()} ",
               district=first["district"].upper() + " ", cases=(first["cases"] or 0) + 5,
               loaded_at=later)
    late = dict(rows[1], report_id=10_000_002, loaded_at=later + datetime.timedelta(days=40))
    nulls = dict(rows[2], report_id=10_000_003, cases=None, deaths=None,
                 loaded_at=later + datetime.timedelta(days=1))
    broken = dict(rows[3], report_id=10_000_004, watched=-1, watched_open=4, watched_closed=4,
                  loaded_at=later + datetime.timedelta(days=2))
    extra = [fix, late, nulls, broken, dict(broken)]
    return pa.Table.from_pylist(rows + extra, schema=t.schema)


def _write_chunks(table, folder, parts):
    """The table sorted by load time, cut into ``parts`` files named in load order."""
    table = table.sort_by([("loaded_at", "ascending"), ("report_id", "ascending")])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"chunk_{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        paths.append(p)
    return paths


def _files(table):
    """Data files of a sliced table below its slices."""
    return [os.path.join(d, f) for d, _, names in os.walk(table.data_dir) for f in names if f.endswith(".parquet")]


def _duck(sql, files):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW village_reports AS SELECT * FROM read_parquet({files!r})")
    return con.execute(sql).fetchall()


def test_upsert_survives_restart_and_redelivery(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = _report_table(base)
    work = tempfile.mkdtemp(prefix="upsert-")
    staging, source = os.path.join(work, "staging"), os.path.join(work, "reports")
    os.makedirs(staging)
    os.makedirs(source)
    chunks = _write_chunks(table, staging, 5)
    root = os.path.join(work, "target")
    # first run sees two files, one batch each
    for p in chunks[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    run_upsert(spark, source, root, max_files_per_trigger=1)
    # the rest arrive; the restarted stream picks up only the new files
    for p in chunks[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    tables = run_upsert(spark, source, root, max_files_per_trigger=2)
    expected = _duck(sql_of("incremental_report_upsert"), chunks)
    compare_rows(tables.current.read(), expected)
    compare_rows(tables.totals.read(), _duck(sql_of("stream_daily_province_totals"), chunks))
    # a batch delivered again under its id changes nothing
    last, _ = tables.current.manifest()
    again = spark.read.parquet(chunks[0])
    tables.upsert(again, last)
    compare_rows(tables.current.read(), expected)


def test_upsert_independent_of_batch_size(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = _report_table(base)
    work = tempfile.mkdtemp(prefix="upsert-")
    source = os.path.join(work, "reports")
    os.makedirs(source)
    chunks = _write_chunks(table, source, 7)
    expected = _duck(sql_of("incremental_report_upsert"), chunks)
    for per_batch in (1, 3, 7):
        root = os.path.join(work, f"target_{per_batch}")
        tables = run_upsert(spark, source, root, max_files_per_trigger=per_batch)
        compare_rows(tables.current.read(), expected)


def test_quality_monitor_counts_every_row_once_across_restart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = _report_table(base)
    work = tempfile.mkdtemp(prefix="quality-")
    staging, source = os.path.join(work, "staging"), os.path.join(work, "reports")
    os.makedirs(staging)
    os.makedirs(source)
    chunks = _write_chunks(table, staging, 4)
    root = os.path.join(work, "target")
    os.link(chunks[0], os.path.join(source, os.path.basename(chunks[0])))
    run_quality(spark, source, root, max_files_per_trigger=1)
    for p in chunks[1:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    tables = run_quality(spark, source, root, max_files_per_trigger=1)
    got = tables.quality.read()
    compare_rows(got, _duck(sql_of("stream_quality_monitor"), chunks))
    assert got.agg({"rows": "sum"}).first()[0] == table.num_rows


def test_sliced_table_reads_only_committed_versions(spark):
    schema = source_schema(spark, table_path(os.path.join(os.environ["TEST_DATA_DIR"],
                                                          "sf0.001"), "village_reports"))
    tables = ReportTables(spark, tempfile.mkdtemp(prefix="sliced-"), schema)
    assert tables.current.read().count() == 0
    assert tables.current.manifest() == (-1, {})


def test_slices_without_rows_are_dropped_and_lost_ones_raise(spark, tmp_path):
    schema = T.StructType([T.StructField("month", T.LongType())])
    table = SlicedTable(spark, str(tmp_path / "table"), schema, lambda df: df["month"])
    rows = spark.createDataFrame([(202001,), (202002,)], schema)
    table.commit(0, rows, [202001, 202002])
    table.commit(1, rows.where("month > 202002"), [202001])
    last, parts = table.manifest()
    assert last == 1 and list(parts) == [202002] and parts[202002][0].startswith("batch-0-")
    assert [r.month for r in table.read().collect()] == [202002]

    class Lost(SlicedTable):
        data_dir = str(tmp_path / "elsewhere")

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Lost(spark, table.root, schema, table.slice_of).read()


# ---------------------------------------------------------------- compaction

SCHEMA = T.StructType([T.StructField("month", T.LongType()), T.StructField("id", T.LongType()),
                       T.StructField("version", T.LongType())])


def _keyed_table(spark, root, kind=SlicedTable):
    return kind(spark, str(root), SCHEMA, lambda df: df["month"], ["month", "id"], ["version"])


def _fill(spark, table, batches=4):
    """Batches that each revise some rows and bring new ones; the rows that should result."""
    latest = {}
    for b in range(batches):
        rows = [(m, i, 10 * b + (i + b) % 3) for m in (1, 2) for i in range(5 * b, 5 * b + 20)]
        table.append(b, spark.createDataFrame(rows, SCHEMA).repartition(3))
        for m, i, v in rows:
            latest[m, i] = max(v, latest.get((m, i), -1))
    return sorted((m, i, v) for (m, i), v in latest.items())


def _rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_compaction_keeps_rows_and_leaves_one_file_per_slice(spark, tmp_path):
    table = _keyed_table(spark, tmp_path / "t")
    wanted = _fill(spark, table)
    assert _rows(table.read()) == wanted and len(_files(table)) > 8
    assert sorted(table.compact()) == [1, 2]
    assert table.remove_superseded() == 8
    assert _rows(table.read()) == wanted and len(_files(table)) == 2
    files = _files(table)
    assert table.compact() == [] and table.remove_superseded() == 0 and _files(table) == files
    table.append(3, spark.createDataFrame([(1, 0, 99)], SCHEMA))  # delivered again
    assert _rows(table.read()) == wanted
    table.append(4, spark.createDataFrame([(1, 0, 99), (3, 1, 1)], SCHEMA))
    assert _rows(table.read()) == sorted([r for r in wanted if r[:2] != (1, 0)] + [(1, 0, 99), (3, 1, 1)])


def test_a_readers_files_stay_until_it_ends(spark, tmp_path):
    table = _keyed_table(spark, tmp_path / "t")
    wanted = _fill(spark, table)
    with table.reading() as frame:
        table.compact()
        table.append(9, spark.createDataFrame([(1, 0, 99)], SCHEMA))
        assert table.remove_superseded() == 0
        assert _rows(frame) == wanted
    assert table.remove_superseded() == 8


def test_compaction_writes_each_file_in_a_task_of_its_own(spark, tmp_path, monkeypatch):
    table = _keyed_table(spark, tmp_path / "t")
    rows = spark.range(12_000).selectExpr("id % 12 + 1 AS month", "id", "0L AS version")
    table.append(0, rows.repartition(40))
    tasks = []
    write = table._write
    monkeypatch.setattr(table, "_write", lambda content, part: tasks.extend(
        {r.slice for r in own} for own in content.select(table.slice_of(content).alias("slice")).rdd.glom().collect())
        or write(content, part))
    table.compact()
    assert len(tasks) == 12 and all(len(own) == 1 for own in tasks)


def test_an_interrupted_compaction_changes_nothing(spark, tmp_path):
    class Interrupted(SlicedTable):
        def _commit(self, change):
            raise KeyboardInterrupt

    table = _keyed_table(spark, tmp_path / "t")
    wanted = _fill(spark, table)
    with pytest.raises(KeyboardInterrupt):
        _keyed_table(spark, tmp_path / "t", Interrupted).compact()
    assert _rows(table.read()) == wanted
    assert sorted(table.compact()) == [1, 2] and _rows(table.read()) == wanted
    table.remove_superseded()
    assert len(table.superseded()) == 2  # what the interrupted run wrote is not this one's to delete


def test_concurrent_writers_lose_nothing(spark, tmp_path):
    """While one compaction writes, a batch arrives and another compaction finishes first."""
    other = _keyed_table(spark, tmp_path / "t")
    wanted = _fill(spark, other)

    class Slow(SlicedTable):
        meanwhile = []

        def _write(self, content, part):
            written = super()._write(content, part)
            while self.meanwhile:
                self.meanwhile.pop()()
            return written

    slow = _keyed_table(spark, tmp_path / "t", Slow)
    slow.meanwhile.append(lambda: other.append(4, spark.createDataFrame([(2, 0, 99)], SCHEMA)))
    assert sorted(slow.compact()) == [1, 2]
    wanted = sorted([r for r in wanted if r[:2] != (2, 0)] + [(2, 0, 99)])
    assert _rows(other.read()) == wanted
    slow.meanwhile.append(other.compact)
    assert slow.compact() == [] and _rows(slow.read()) == wanted
    slow.remove_superseded()
    other.remove_superseded()
    assert _rows(slow.read()) == wanted and len(_files(slow)) == 2


@pytest.mark.parametrize("per_batch, compact_every", [(1, 1), (1, 3), (4, 1)])
def test_compaction_between_batches_and_restarts(spark, tmp_path, per_batch, compact_every):
    table = _report_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    staging, source = tmp_path / "staging", tmp_path / "reports"
    staging.mkdir()
    source.mkdir()
    chunks = _write_chunks(table, str(staging), 6)
    for arrived in (chunks[:3], chunks[3:]):
        for p in arrived:
            os.link(p, source / os.path.basename(p))
        tables = run_upsert(spark, str(source), str(tmp_path / "target"), per_batch, compact_every)
        tables.current.compact()
    compare_rows(tables.current.read(), _duck(sql_of("incremental_report_upsert"), chunks))
    compare_rows(tables.totals.read(), _duck(sql_of("stream_daily_province_totals"), chunks))
