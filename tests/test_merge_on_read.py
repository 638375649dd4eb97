"""Merges that write changed rows only: same tables as whole rewrites, at the cost of the change."""

from __future__ import annotations


from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.jobs.ingest import apply_small_batch_job, make_ingest
from tidewater.plans import maintenance as mt
from tidewater.plans import storage
from tidewater.plans.catalog import register_view
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_newest_layer_wins_and_readers_agree(spark):
    store = TableStore(spark, run_dir(spark, "layers"))
    first = store.replace("t", spark.createDataFrame(
        [(None, "kept"), (1, "a"), (2, "b"), (2, "b again"), (3, "c")], "id long, v string"))
    second = store.replace_rows("t", spark.createDataFrame([("x", 2), ("new", 4)], "v string, id long"), "id")
    third = store.replace_rows("t", spark.createDataFrame([(4, "newer")], "id long, v string"), "id")
    assert [len(store.data_files("t", v)) >= 1 for v in (1, 2, 3)] == [True] * 3
    assert spark.read.parquet(third).count() == 1, "a one-row change writes one row"
    now = sorted([(-1, "kept"), (1, "a"), (2, "x"), (3, "c"), (4, "newer")])
    assert sorted((r.id or -1, r.v) for r in store.read("t").collect()) == now
    assert store.read_path(first).count() == 5 and {r.v for r in store.read_path(second).collect()} >= {"new"}
    register_view(spark, "layers_test.t", third)
    assert rows(spark.table("layers_test.t")) == rows(store.read("t"))
    kept = {r.path for r in mt.expire_files(store, "t", 0).collect()}
    assert not kept and rows(spark.table("layers_test.t")) == rows(store.read("t")), "layers in use are not expired"
    before = rows(store.read("t"))
    listed = {r.path for r in mt.file_manifest(store, "t").collect()}
    assert all("v=000004" in path for path in listed) and rows(store.read("t")) == before and len(store.layers(store.current_path("t"))) == 1
    assert mt.expire_files(store, "t", 0).count() > 0 and rows(store.read("t")) == before


def test_keys_can_lose_all_their_rows(spark):
    store = TableStore(spark, run_dir(spark, "layers"))
    store.replace("t", spark.createDataFrame([(None, "a"), (1, "b"), (2, "c")], "id long, v string"))
    rows_left = spark.createDataFrame([(2, "c2"), (2, "c3")], "id long, v string")
    store.replace_rows("t", rows_left, "id", spark.createDataFrame([(None,), ("2",)], "_key string"))
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "b"), (2, "c2"), (2, "c3")]


def test_small_batches_equal_whole_rewrites(spark, monkeypatch):
    folder = data_dir("odd")
    layout, ingest = make_ingest(spark, folder, "by-rows")
    keyed, winners = ingest.winners(ingest.decode(layout.records()))
    ingest.apply_all(winners, keyed)
    bases = ingest.table_paths(curated=False)
    keyed, winners = ingest.winners(ingest.decode(layout.table("cdc_next_records")))
    ingest.apply_all(winners, keyed)
    for entry in ingest.registry.local_tables():
        path = ingest.store.current_path(ingest.structured_name(entry))
        if bases.get(entry.qualified_local.lower(), path) != path:
            written = spark.read.parquet(path)
            touched = winners.where(F.col("local_table") == entry.local_table)
            assert ingest.store.layers(path)[-1] == path and written.count() <= touched.count()

    monkeypatch.setattr(storage, "MAX_LAYERS", 0)
    whole = make_ingest(spark, folder, "whole")[1]
    for records in (layout.records(), layout.table("cdc_next_records")):
        keyed, winners = whole.winners(whole.decode(records))
        whole.apply_all(winners, keyed)
    for entry in ingest.registry.local_tables():
        for curated in (False, True):
            ours, theirs = (i.current(entry, curated) for i in (ingest, whole))
            assert (ours is None) == (theirs is None)
            assert ours is None or rows(ours) == rows(theirs.select(ours.columns))


def test_merge_counts_agree_with_key_sets(spark):
    """Live keys before and after, and whose newest event came with the second batch."""
    folder = data_dir("odd")
    layout, ingest = make_ingest(spark, folder, "key-sets")

    def live(records):
        fresh = make_ingest(spark, folder, "key-sets")[1]
        keyed, winners = fresh.winners(fresh.decode(records))
        fresh.apply(winners, keyed)
        return {(r.local_table, r.key): r.newest for r in fresh.live_keys("_version_order").withColumnRenamed(
            "_version_order", "newest").collect()}

    first = layout.records()
    old = {r.order for r in ingest.winners(ingest.decode(first))[0].select(F.col("event_order").alias("order")).collect()}
    before, after = live(first), live(first.unionByName(layout.table("cdc_next_records")))
    for row in apply_small_batch_job(spark, folder).collect():
        was = {k for t, k in before if t == row.local_table}
        now = {k: v for (t, k), v in after.items() if t == row.local_table}
        updated = sum(k in was and v is not None and v not in old for k, v in now.items())
        assert (row.inserted, row.updated, row.deleted) == (
            len(now.keys() - was), updated, len(was - now.keys())), row.local_table
