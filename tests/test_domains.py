"""Domain definitions, checks, and incremental against full refresh."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.jobs.domains import domain_runner, propagate, propagated
from tidewater.jobs.ingest import make_ingest
from tidewater.plans import domains as dm
from tidewater.plans.maintenance import expire_files
from tidewater.plans import storage
from tidewater.plans.storage import TableStore
from tidewater.session import run_dir
from tidewater.sources.definitions import read_definitions


def definition(**overrides) -> dict:
    table = {"name": "t", "version": "1.0", "primaryKey": "id",
             "transform": {"viewText": "select 1 as id", "sources": ["a.b"]}}
    d = {"id": "x", "name": "good", "version": "1.2.*", "tables": [table]}
    d.update(overrides)
    return d


def defs_frame(spark, items: dict[str, str]):
    return spark.createDataFrame(list(items.items()), "location string, content string")


def test_validation_rules(spark):
    bad_table = {"name": "Bad-Name", "version": "v1", "primaryKey": "",
                 "transform": {"viewText": "select 1", "sources": []}}
    frame = defs_frame(spark, {
        "ok": json.dumps(definition()),
        "broken": '{"id": "x", "name": "b", "tables": [',
        "no_tables": json.dumps(definition(tables=[])),
        "bad": json.dumps(definition(name="Bad", version="1.2.3.4.5", id="", tables=[bad_table])),
    })
    found = {(r["location"], r["table"], r["rule"]) for r in dm.validate_definitions(frame).collect()}
    assert found == {
        ("broken", None, "unparseable"), ("no_tables", None, "no_tables"),
        ("bad", None, "missing_id"), ("bad", None, "bad_name"), ("bad", None, "bad_version"),
        ("bad", "Bad-Name", "bad_name"), ("bad", "Bad-Name", "bad_version"),
        ("bad", "Bad-Name", "table_missing_primaryKey"), ("bad", "Bad-Name", "table_missing_sources"),
    }
    catalog = {r["location"]: r for r in dm.build_catalog(frame).collect()}
    assert set(catalog) == {"ok", "no_tables", "bad"}
    assert catalog["ok"]["sources"] == ["a.b"] and catalog["no_tables"]["sources"] == []
    meta = {r["location"]: (r["parsed"], r["table_count"]) for r in read_definitions(frame).collect()}
    assert meta["broken"] == (False, None) and meta["ok"] == (True, 1)
    found = dm.find_domains(frame, "A.B").collect()
    assert [(r["domain"], r["table_name"]) for r in found] == [("good", "t")]


VIEWS = {
    "projection": "select id % 7 as id, amount from shop.sale where amount > 20",
    "inner_join": "select s.id, i.label, s.amount from shop.sale s join shop.item i on s.item = i.id",
    "left_join": "select i.id, s.amount from shop.item i left join shop.sale s on s.item = i.id",
    "aggregate": "select item as id, count(*) as n, sum(amount) as total from shop.sale group by item",
    "distinct_items": "select distinct item as id from shop.sale",
    "windowed": "select id, row_number() over (partition by item order by amount, id) as n from shop.sale",
    "self_join": "select a.id, b.id as other from shop.sale a join shop.sale b on a.item = b.item",
    "subquery": "select id from shop.item where id in (select item from shop.sale)",
}
ROW_WISE_VIEWS = {"projection", "inner_join"}


def contents(runner: dm.DomainRunner, table: dm.DomainTable) -> list[list[str]]:
    frames = [runner.store.read(name) for name in (table.store_name, table.quarantine_name)]
    return [sorted(repr(r) for r in f.select(*sorted(f.columns)).collect()) for f in frames]


def assert_equals_full_refresh(spark, runner: dm.DomainRunner, tables: list[dm.DomainTable]) -> None:
    full = dm.DomainRunner(spark, TableStore(spark, run_dir(spark, "test-full")), dict(runner.sources))
    for table in tables:
        assert full.refresh(table)[2:] == runner.status(table)[2:]
        assert contents(runner, table) == contents(full, table), table.name


@pytest.mark.parametrize("layers", [16, 1])
def test_an_update_writes_only_changed_keys(spark, monkeypatch, layers):
    """The view is a copy of its source; null and repeated keys count like others."""
    monkeypatch.setattr(storage, "MAX_LAYERS", layers)
    store = TableStore(spark, run_dir(spark, "test-writes"))
    version = "_version_time timestamp, _version_order string, _version_operation string, _deleted boolean"
    old, at = (None, None, None, False), dt.datetime(2026, 1, 1)
    rows = [(i, i % 5 or None, i, *old) for i in range(50)]

    def sale():
        return store.replace("sale", spark.createDataFrame(rows, f"id bigint, item bigint, amount bigint, {version}"))

    table = dm.DomainTable("shop", "1", "copy", "id", "select item as id, amount from shop.sale", ("shop.sale",), (), None)
    runner = dm.DomainRunner(spark, store, {"shop.sale": sale()}, {"shop.sale": "id"})
    runner.refresh(table)
    for place, change in ((0, (0, None, 77)), (1, (1, 9, 1)), (2, (2, 2, 2))):
        rows[place] = (*change, at, str(place), "update", False)
    runner.sources["shop.sale"] = sale()
    assert runner.update(table)[2:] == ("ok", 50, 0)
    written = spark.read.parquet(store.current_path(table.store_name))
    # Row 2 came again unchanged, so its key is not written.
    assert layers == 1 or {r.id for r in written.select("id").distinct().collect()} == {None, 1, 9}
    assert_equals_full_refresh(spark, runner, [table])
    path = store.current_path(table.store_name)
    runner.sources["shop.sale"] = sale()
    assert runner.update(table)[2:] == ("ok", 50, 0) and store.current_path(table.store_name) == path


def test_propagation_goes_on_after_a_stop_and_in_a_new_process(spark, monkeypatch):
    folder = data_dir("sf0.001")
    layout, ingest = make_ingest(spark, folder, "test-propagate")
    tables = dm.domain_tables(layout.domain_files().select(F.col("path").alias("location"), "content"))
    records = layout.records()
    third = F.pmod(F.hash("sequence_number"), F.lit(3))
    for part in range(3):
        batch = records.where(third == part)
        # A runner made anew knows only what is stored, like one of another process.
        layout, ingest = make_ingest(spark, folder, "test-propagate", root=ingest.store.root)
        if part == 1:
            with monkeypatch.context() as patch:
                patch.setattr(dm.DomainRunner, "update", stop)
                with pytest.raises(KeyboardInterrupt):
                    propagate(ingest, domain_runner(layout, ingest), tables, batch)
        runner = domain_runner(layout, ingest)
        propagate(ingest, runner, tables, batch)
    status = {r["table_name"]: r["status"] for r in propagated(ingest, runner, tables).collect()}
    assert status and set(status.values()) == {"ok"}
    assert_equals_full_refresh(spark, runner, [t for t in tables if t.name in status])


def stop(*args):
    raise KeyboardInterrupt


def test_incremental_jobs_equal_views_over_merged_tables(spark):
    from tidewater.jobs.domains import refresh_incremental_job, refresh_incremental_join_job
    from tidewater.operators import reports as rp
    from tidewater.plans.state import current_state, live_state
    from tidewater.sources.layout import DataLayout
    from tidewater.sources.registry import SourceRegistry

    folder = data_dir("sf0.001")
    layout = DataLayout(spark, folder)
    registry = SourceRegistry.from_frame(layout.registry_frame())
    state = live_state(current_state(layout.records(), registry, layout.snapshot_frames(),
                                     tables=["agency_locations", "offender_bookings", "offenders"]))
    want = sorted(map(tuple, rp.establishment_table(state["agency_locations"]).collect()))
    got = sorted(map(tuple, refresh_incremental_job(spark, folder).select("id", "name").collect()))
    assert got == want
    want = sorted(map(repr, rp.demographics(state["offender_bookings"], state["offenders"]).collect()))
    got = sorted(map(repr, refresh_incremental_join_job(spark, folder).select(
        "id", "birth_date", "living_unit_id", "first_name", "last_name", "offender_no").collect()))
    assert got == want


def test_versions_have_one_to_four_numbers(spark):
    good = ["1", "1.2", "1.2.3.4", "1.*", "*"]
    bad = ["one", "1.2.3.4.5", "*.1", "1.", ".1", "1..2", "1.*.2", "v1"]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string")
    assert [r.v for r in rows.where(dm.is_version(F.col("v"))).collect()] == good
