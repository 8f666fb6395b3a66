"""Deliveries enter the lasting warehouse wholly or not at all, and lost rows keep them out."""

from __future__ import annotations

import os

from procura.operators import ingest
from procura.session import lasting_folder

USERS = "user_id bigint, user_code string, display_name string"
SITES = "site_id bigint, opened timestamp, tags array<struct<a: int>>"


def frames(spark, users, sites=((1, None, [(1,)]),)):
    return {"users": spark.createDataFrame(users, USERS), "sites": spark.createDataFrame(list(sites), SITES)}


def counted(result):
    fields = ("source_rows", "rejected_rows", "inserted_rows", "existing_rows", "conflict_rows", "lost_rows", "published")
    return {row.table_name: tuple(row[f] for f in fields) for row in result.collect()}


def held(spark, warehouse):
    return sorted(ingest.published_rows(spark, warehouse, "users", USERS).collect())


def test_a_delivery_is_stored_wholly_or_not_at_all(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first = [(1, "a", None), (2, None, "a"), (2, None, "a")]

    def load(rows, **more):
        return counted(ingest.load_delivery(spark, frames(spark, rows, **more), warehouse, "TEST"))

    assert load(first) == {"users": (2, 0, 2, 0, 0, 0, True), "sites": (1, 0, 1, 0, 0, 0, True)}
    assert load(first) == {"users": (2, 0, 0, 2, 0, 0, True), "sites": (1, 0, 0, 1, 0, 0, True)}
    # One value has moved to the next column: the whole delivery is refused, with the new row and the new site.
    changed = load([(1, None, "a"), (3, "c", "c")], sites=[(9, None, None)])
    assert changed == {"users": (2, 0, 0, 0, 1, 0, False), "sites": (1, 0, 0, 0, 0, 0, False)}
    assert held(spark, warehouse) == [(1, "a", None), (2, None, "a")]
    conflicts = spark.read.parquet(os.path.join(warehouse, "ledger", "conflicts")).select("table_name", "row_id").collect()
    assert conflicts == [("users", 1)]
    # An id that the delivery itself holds with different content conflicts too.
    assert load([(5, "a", "a"), (5, "b", "b")])["users"][-1] is False
    assert [r.status for r in ingest.run_ledgers(spark, warehouse)["runs"].orderBy("started_at").collect()] == [
        "published", "published", "failed", "failed"]


def test_lost_rows_are_found_and_keep_the_load_unpublished(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    rows = [(i, str(i), None) for i in range(10)]
    findings = spark.createDataFrame([("users", 3, "some_check", "user_code")], ingest.FINDINGS_SCHEMA)

    def losing(name, rows, path):
        ingest.append_rows(name, rows.filter(f"{rows.columns[0]} <> 7"), path)

    lost = ingest.load_delivery(spark, frames(spark, rows), warehouse, "TEST", findings, write=losing)
    assert counted(lost) == {"users": (10, 1, 8, 0, 0, 1, False), "sites": (1, 0, 1, 0, 0, 0, False)}
    assert held(spark, warehouse) == []
    whole = ingest.load_delivery(spark, frames(spark, rows), warehouse, "TEST", findings)
    assert counted(whole)["users"] == (10, 1, 9, 0, 0, 0, True)
    assert len(held(spark, warehouse)) == 9
    rejected = spark.read.parquet(os.path.join(warehouse, "quarantine", "users")).select("user_id", "reasons").distinct()
    assert [tuple(r) for r in rejected.collect()] == [(3, ["some_check"])]


def test_whole_rows_are_matched_once(spark, tmp_path, monkeypatch):
    matched, rows_of = [], ingest.rows_of
    monkeypatch.setattr(ingest, "rows_of", lambda rows, contents: matched.append(rows.columns[0]) or rows_of(rows, contents))
    findings = spark.createDataFrame([("users", 3, "some_check", "user_code")], ingest.FINDINGS_SCHEMA)
    rows = [(i, str(i), None) for i in range(10)] * 2
    warehouse = str(tmp_path / "warehouse")
    assert counted(ingest.load_delivery(spark, frames(spark, rows), warehouse, "TEST", findings))["users"] == (10, 1, 9, 0, 0, 0, True)
    assert matched == ["user_id"]
    assert held(spark, warehouse) == [(i, str(i), None) for i in range(10) if i != 3]


def test_new_rows_that_came_once_are_not_looked_up(spark, tmp_path, monkeypatch):
    looked_up, rows_of = [], ingest.rows_of
    monkeypatch.setattr(ingest, "rows_of", lambda rows, contents: looked_up.append(contents.count()) or rows_of(rows, contents))
    findings = spark.createDataFrame([("users", 3, "some_check", "user_code")], ingest.FINDINGS_SCHEMA)
    rows = [(i, str(i), None) for i in range(20)] + [(None, "no id", None), (None, "no id", None), (3, "other", None), (5, "5", None)]
    warehouse = str(tmp_path / "warehouse")
    loaded = counted(ingest.load_delivery(spark, frames(spark, rows), warehouse, "TEST", findings))
    assert loaded["users"] == (22, 2, 20, 0, 0, 0, True)
    assert looked_up == [4]  # both rows of the rejected id, and the two rows that came twice
    stored = [tuple(r) for r in ingest.published_rows(spark, warehouse, "users", USERS).collect()]
    assert len(stored) == 20 and set(stored) == set(rows) - {(3, "3", None), (3, "other", None)}
    rejected = spark.read.parquet(os.path.join(warehouse, "quarantine", "users"))
    assert sorted(r.user_code for r in rejected.collect()) == ["3", "other"]


def test_new_rows_beside_many_held_ones_are_found_by_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "SENT_OUTCOMES", 4)
    looked_up, rows_of = [], ingest.rows_of
    monkeypatch.setattr(ingest, "rows_of", lambda rows, contents: looked_up.append(contents.count()) or rows_of(rows, contents))
    findings = spark.createDataFrame([("users", 3, "some_check", "user_code")], ingest.FINDINGS_SCHEMA)
    rows = [(i, str(i), None) for i in range(20)] + [(None, "no id", None), (5, "5", None)]
    warehouse = str(tmp_path / "warehouse")
    ingest.load_delivery(spark, frames(spark, rows[:20:2]), warehouse, "TEST")
    looked_up.clear()
    loaded = counted(ingest.load_delivery(spark, frames(spark, rows), warehouse, "TEST", findings))
    assert loaded["users"] == (21, 1, 10, 10, 0, 0, True)
    assert looked_up == [3]  # the rejected row, the one that came twice and the one without an id
    stored = spark.read.parquet(os.path.join(warehouse, "loads", "users"))
    assert sorted(map(str, (tuple(r) for r in stored.select("user_id", "user_code", "display_name").collect()))) == sorted(
        map(str, set(rows) - {(3, "3", None)}))
    hashes = stored.select("content_sha256", ingest.content_hash(["user_id", "user_code", "display_name"]).alias("own"))
    assert hashes.filter("content_sha256 <> own").count() == 0


def test_stored_rows_are_compressed_well(spark, tmp_path):
    ingest.load_delivery(spark, frames(spark, [(1, "a", None)]), str(tmp_path / "warehouse"), "TEST")
    assert list((tmp_path / "warehouse" / "loads" / "users").glob("run_id=*/*.zstd.parquet"))


def test_later_applications_find_the_warehouse_again(spark):
    own = spark.sparkContext.getCheckpointDir()
    assert os.path.dirname(lasting_folder(spark, "warehouse")) == os.path.dirname(own)


def test_a_delivery_is_compared_by_ids_and_hashes_alone(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    users = frames(spark, [(1, "a", None)])["users"]
    judged = ingest.judged_contents(users, spark.createDataFrame([], "user_id bigint, content_sha256 string"))
    assert judged.columns == ["user_id", "content", "copies", "reasons", "outcome"]
    ingest.load_delivery(spark, frames(spark, [(1, "a", None)]), warehouse, "TEST")
    # One row is held, one is new and repeated, one has no id.
    more = ingest.load_delivery(
        spark, frames(spark, [(1, "a", None), (2, None, "b"), (2, None, "b"), (None, "c", None)]), warehouse, "TEST")
    assert counted(more)["users"] == (3, 0, 2, 1, 0, 0, True)
    stored = ingest.published_rows(spark, warehouse, "users", USERS).collect()
    assert {tuple(r) for r in stored} == {(1, "a", None), (2, None, "b"), (None, "c", None)} and len(stored) == 3
