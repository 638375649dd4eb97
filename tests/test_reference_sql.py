"""Each job against its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tidewater.jobs import changes as jc
from tidewater.jobs import changes_sql, reports_sql, state_sql, tables_sql
from tidewater.jobs import ingest as ji
from tidewater.jobs import reports as jr
from tidewater.jobs import state as js
from tidewater.jobs import tables as jt

CASES = [
    (jc.changed_tables_job, changes_sql.CHANGED_TABLES, False),
    (jc.resolve_sources_job, changes_sql.RESOLVED_SOURCES, False),
    (jc.latest_change_per_key_job, changes_sql.LATEST_CHANGE_PER_KEY, False),
    (jc.dedupe_per_operation_job, changes_sql.NEWEST_PER_KEY_AND_OPERATION, False),
    (jc.late_changes_job, changes_sql.LATE_CHANGES, False),
    (jc.late_change_rate_job, changes_sql.LATE_SHARE_PER_DAY, False),
    (jc.unregistered_sources_job, changes_sql.UNREGISTERED_SOURCES, False),
    (jc.change_volume_by_table_job, changes_sql.CHANGE_VOLUME_BY_TABLE, False),
    (jc.reject_undecodable_job, changes_sql.UNDECODABLE_RECORDS, False),
    (jc.invalid_changes_job, changes_sql.INVALID_CHANGES, False),
    (jc.undeclared_payload_fields_job, changes_sql.UNDECLARED_PAYLOAD_FIELDS, False),
    (js.delete_by_keys_job, changes_sql.DELETED_BOOKING_KEYS_REMOVED, False),
    (jr.incident_table_job, reports_sql.INCIDENTS, False),
    (jr.establishment_table_job, reports_sql.ESTABLISHMENTS, False),
    (jr.living_unit_table_job, reports_sql.LIVING_UNITS, False),
    (jr.demographics_job, reports_sql.DEMOGRAPHICS, False),
    (jr.age_at_event_job, reports_sql.AGES_AT_INCIDENT, False),
    (jr.age_band_job, reports_sql.AGE_BANDS, False),
    (jr.format_event_time_job, reports_sql.EVENT_TIMES_SHOWN, False),
    (jr.aged_incidents_job, reports_sql.AGED_INCIDENTS, False),
    (jr.filter_report_job, reports_sql.ALL_AGED_INCIDENTS_IN_RANGE, False),
    (jr.lookup_values_job, reports_sql.ESTABLISHMENTS_BY_NAME, True),
    (jr.weekly_counts_job, reports_sql.WEEKLY_INCIDENTS, True),
    (jr.band_histogram_job, reports_sql.INCIDENTS_PER_BAND, False),
    (jr.unmatched_incidents_job, reports_sql.UNMATCHED_INCIDENTS, False),
    (jr.incidents_by_establishment_job, reports_sql.INCIDENTS_PER_ESTABLISHMENT, False),
    (jr.cell_occupancy_job, reports_sql.UNIT_OCCUPANCY, False),
    (jr.stale_recorded_ages_job, reports_sql.STALE_RECORDED_AGES, False),
    (jr.force_used_by_establishment_job, reports_sql.FORCE_USED_PER_ESTABLISHMENT, False),
    (js.incidents_by_age_band_job, state_sql.INCIDENTS_PER_BAND_FROM_CHANGES, False),
    (ji.ingest_stream_batch_job, state_sql.LIVE_KEYS_AFTER_BATCH, False),
    (jt.missing_notified_files_job, tables_sql.MISSING_AND_UNANNOUNCED_FILES, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, ordered):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql, ordered)
