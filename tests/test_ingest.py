"""Streaming staging scenarios on small files the tests write."""

import json
import os

import pytest
from pyspark.sql import functions as F

from apledger.feeds import GL_TOTALS, SUPPLIERS
from apledger.sources.catalog import Environment
from apledger.plans.pipeline import feed_stager, stage_all
from apledger.streaming import ingest
from apledger.streaming.ingest import read_csv_batch, staged_scan


def write(root, rel, text, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))
    return rel


def manifest(spark, entries):
    return spark.createDataFrame(entries, "file_id bigint, path string")


def stager(spark, root, spec, files):
    env = Environment(spark, os.path.join(root, "wh"), "test")
    return feed_stager(spark, env, spec, root, files)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is not None, str(x)) for x in t))


def test_supplier_feed_scenarios(spark, scratch):
    f1 = write(scratch, "landing/suppliers/a/s1.csv", 'SupplierID,Supplier\n"1","Acme"\n" 2",""\n"x","Bad key"\n', 1000)
    files = [(1, f1)]
    s = stager(spark, scratch, SUPPLIERS, manifest(spark, files))
    s.run()
    first = s.staged_table()
    assert first.columns == ["SupplierID", "Supplier", "_rescued_data", "file_id"]
    got = rows_of(first)
    assert (1, "Acme", None, 1) in got and (2, "", None, 1) in got
    assert (None, "Bad key", json.dumps({"SupplierID": "x"}, separators=(",", ":")), 1) in got

    # A rerun with no new file adds nothing.
    s2 = stager(spark, scratch, SUPPLIERS, manifest(spark, files))
    assert s2.run() == []
    assert s2.staged_table().count() == 3

    # A new file with swapped header and an extra column; the same content under a new name.
    f2 = write(scratch, "landing/suppliers/b/s2.csv", 'Supplier,SupplierID,Country\n"Zed","3","NO"\n', 2000)
    f3 = write(scratch, "landing/suppliers/b/s3.csv", 'SupplierID,Supplier\n"1","Acme"\n', 3000)
    files += [(2, f2), (3, f3)]
    s3 = stager(spark, scratch, SUPPLIERS, manifest(spark, files))
    s3.run()
    table = s3.staged_table()
    assert table.columns == ["SupplierID", "Supplier", "Country", "_rescued_data", "file_id"]
    got = rows_of(table)
    assert (3, "Zed", "NO", None, 2) in got
    assert (1, "Acme", None, None, 1) in got and (1, "Acme", None, None, 3) in got
    assert table.count() == 5


def test_replayed_batch_is_not_duplicated(spark, scratch):
    f1 = write(scratch, "landing/suppliers/s1.csv", 'SupplierID,Supplier\n"1","A"\n"2","B"\n', 1000)
    s = stager(spark, scratch, SUPPLIERS, manifest(spark, [(1, f1)]))
    batch = spark.createDataFrame([("file:" + os.path.join(scratch, f1),)], "path string")
    s.stage_batch(batch, 0)
    s.stage_batch(batch, 0)   # the same batch again, as after a crash before the commit
    assert staged_scan(spark, s.layout.staged_dir).count() == 2


def test_json_feed_and_empty_object(spark, scratch):
    f1 = write(scratch, "landing/gl_control_totals/g1.json",
               '{"GL_Approved_Spend": 10.5, "Month": "2024-03"}\n{}\n{"Month": " 2024-3"}\n', 1000)
    s = stager(spark, scratch, GL_TOTALS, manifest(spark, [(5, f1)]))
    s.run()
    got = rows_of(s.staged_table())
    assert got == rows_of(spark.createDataFrame(
        [(10.5, "2024-03", None, 5), (None, None, None, 5), (None, " 2024-3", None, 5)],
        "a double, b string, c string, d bigint"))


def test_failing_feed_stops_later_feeds(spark, scratch):
    write(scratch, "landing/invoices/i1.csv", 'InvoiceID\n"A"\n', 1000)
    write(scratch, "landing/suppliers/s1.csv", 'SupplierID,Supplier\n"1","A"\n', 1000)
    os.makedirs(os.path.join(scratch, "landing/gl_control_totals"), exist_ok=True)
    env = Environment(spark, os.path.join(scratch, "wh"), "test")

    class Boom(Exception):
        pass

    from apledger.feeds import INVOICES
    from apledger.streaming import ingest

    original = ingest.FeedStager.typed_batch

    def failing(self, paths):
        if self.spec.name == "suppliers":
            raise Boom("supplier feed broken")
        return original(self, paths)

    ingest.FeedStager.typed_batch = failing
    try:
        with pytest.raises(Exception):
            stage_all(spark, env, scratch, None)
    finally:
        ingest.FeedStager.typed_batch = original
    assert staged_scan(spark, env.staged_dir(INVOICES.name)).count() == 1
    assert not os.path.exists(env.staged_dir(GL_TOTALS.name))


def test_environment_tables_replace_safely(spark, scratch):
    env = Environment(spark, os.path.join(scratch, "wh"), "test")
    env.write(spark.range(3), "silver", "t")
    assert env.read("silver", "t").count() == 3
    bad = spark.range(5).select((F.lit(1) / F.when(F.col("id") == 4, 0).otherwise(1)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        env.write(bad, "silver", "t")
    assert env.read("silver", "t").count() == 3
    env.write(spark.range(7), "silver", "t")
    assert env.read("silver", "t").count() == 7
    other = Environment(spark, os.path.join(scratch, "wh"), "prod")
    with pytest.raises(LookupError):
        other.read("silver", "t")


def test_unhinted_column_widens_over_batches(spark, scratch):
    paths = [write(scratch, f"landing/suppliers/w{i}.csv", f'SupplierID,Supplier,Rate,Code\n"{i}","A",{rate},{code}\n', 1000 * i)
             for i, rate, code in ((1, "3", "007"), (2, "3.5", "8"), (3, "", "x9"))]
    files = []
    for i, path in enumerate(paths, 1):
        files.append((i, path))
        s = stager(spark, scratch, SUPPLIERS, manifest(spark, files))
        s.stage_batch(spark.createDataFrame([("file:" + os.path.join(scratch, path),)], "path string"), i)
        if i == 1:
            assert dict(s.staged_table().dtypes)["Rate"] == "int"
    table = s.staged_table()
    assert dict(table.dtypes)["Rate"] == "double"
    assert [tuple(r) for r in table.orderBy("file_id").select("Rate", "Code", "_rescued_data").collect()] == [
        (3.0, "007", None), (3.5, "8", None), (None, "x9", None)]


def test_environments_of_two_roots_stay_apart(spark, scratch):
    one, two = (Environment(spark, os.path.join(scratch, root), "test") for root in ("one", "two"))
    one.write(spark.range(3), "silver", "apart")
    with pytest.raises(LookupError):
        two.read("silver", "apart")
    two.drop_tables()
    assert spark.catalog.tableExists("test_silver.apart")
    two.write(spark.range(4).selectExpr("id", "id AS more"), "silver", "apart")
    assert (one.read("silver", "apart").count(), two.read("silver", "apart").count()) == (3, 4)
    one.publish(one.draft(afresh=True))
    with pytest.raises(LookupError):
        one.read("silver", "apart")


def test_a_long_list_of_files_is_looked_up_in_few_tasks(spark, scratch):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    f1 = write(scratch, "landing/suppliers/a/s1.csv", 'SupplierID,Supplier\n"1","Acme"\n', 1000)
    s = stager(spark, scratch, SUPPLIERS, manifest(spark, [(1, f1)]))
    during = []

    def note(batch, batch_id):
        during.append(int(spark.conf.get(setting)))
        s.stage_batch(batch, batch_id)

    s.run(note)
    assert during == [spark.sparkContext.defaultParallelism]
    assert spark.conf.get(setting) == before
    assert s.staged_table().count() == 1


def test_rows_find_their_values_by_position_not_by_searching_the_header(spark, scratch):
    files = {"a.csv": "A,B\n1,2\n", "b.csv": "B,C,A\n3,4,5\n"}
    paths = ["file:" + os.path.join(scratch, write(scratch, name, text, 1000)) for name, text in files.items()]
    rows = read_csv_batch(spark, paths)
    assert rows_of(rows.select("A", "B", "C")) == [("1", "2", None), ("5", "3", "4")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" not in plan.split("Join")[0]


def test_small_files_read_whole_give_the_rows_of_a_scan(spark, scratch, monkeypatch):
    # Made-up files: blank lines, both kinds of line end, quoted commas and quotes, short and long rows, a broken byte.
    texts = [b'\xef\xbb\xbfa,b,c\r\n"1, ""x""","",\r\n\r\n  \t\n2\n3,4,5,6\n', b"\n\nb,a\nx\xffy, z \rlast,\"open\nnext,1", b"a,b,c\n", b"c\n\x00\n\"\"\n"]
    paths, headers = [], {}
    for i, (text, header) in enumerate(zip(texts, ("a,b,c", "b,a", "a,b,c", "c"))):
        path = os.path.join(scratch, f"f{i}.csv")
        with open(path, "wb") as file:
            file.write(text)
        paths.append(f"file:{path}")
        headers[paths[-1]] = header
    found = []
    for limit in (0, 24, 1 << 20):
        monkeypatch.setattr(ingest, "SMALL_FILE", limit)
        found.append(rows_of(read_csv_batch(spark, paths, headers)))
    assert found[0] == found[1] == found[2]
    assert len(found[0]) == 7


def test_many_small_files_share_tasks(spark, scratch):
    paths = ["file:" + os.path.join(scratch, write(scratch, f"f{i}.csv", f"A\n{i}\n", 1000)) for i in range(400)]
    rows = read_csv_batch(spark, paths)
    assert rows.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(int(r.A) for r in rows.collect()) == list(range(400))


def test_a_batch_finds_its_own_manifest_rows(spark, scratch):
    files = manifest(spark, [(i, f"landing/suppliers/{i}.csv") for i in range(5)])
    found = stager(spark, scratch, SUPPLIERS, files).manifest_rows([f"file:{scratch}/landing/suppliers/{i}.csv" for i in (1, 3)], files)
    assert rows_of(found.select("file_id")) == [(1,), (3,)]
