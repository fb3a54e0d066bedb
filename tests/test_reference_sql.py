"""Every job with reference SQL equals it on the small and the odd data folders."""

import pytest

from topuplens.plans import dimension, facts, messages, store
from topuplens.plans import reference_sql as R

from .compare import assert_same, duck
from .conftest import data_folder

JOBS = [
    (facts.recharge_facts, R.RECHARGE_FACTS_SQL),
    (facts.rejected_records, R.REJECTED_RECORDS_SQL),
    (facts.reject_summary, R.REJECT_SUMMARY_SQL),
    (facts.hourly_totals, R.HOURLY_TOTALS_SQL),
    (facts.daily_overview, R.DAILY_OVERVIEW_SQL),
    (facts.minute_orders, R.MINUTE_ORDERS_SQL),
    (facts.hourly_province_failures, R.HOURLY_PROVINCE_FAILURES_SQL),
    (facts.province_success_rate, R.PROVINCE_SUCCESS_RATE_SQL),
    (facts.failure_count, R.FAILURE_COUNT_SQL),
    (facts.rounded_success_rate, R.ROUNDED_SUCCESS_RATE_SQL),
    (facts.measures_by_minute_province, R.MEASURES_BY_MINUTE_PROVINCE_SQL),
    (facts.top_provinces_by_orders, R.TOP_PROVINCES_BY_ORDERS_SQL),
    (facts.first_provinces_by_name, R.FIRST_PROVINCES_BY_NAME_SQL),
    (facts.lowest_success_provinces, R.LOWEST_SUCCESS_PROVINCES_SQL),
    (messages.parse_log_json, R.PARSE_LOG_JSON_SQL),
    (messages.filter_notifications, R.FILTER_NOTIFICATIONS_SQL),
    (messages.success_flag_job, R.SUCCESS_FLAG_SQL),
    (messages.fee_to_number, R.FEE_TO_NUMBER_SQL),
    (messages.successful_amount_job, R.SUCCESSFUL_AMOUNT_SQL),
    (messages.time_buckets, R.TIME_BUCKETS_SQL),
    (messages.parse_compact_time, R.PARSE_COMPACT_TIME_SQL),
    (messages.recharge_duration, R.RECHARGE_DURATION_SQL),
    (messages.province_lookup_job, R.PROVINCE_LOOKUP_SQL),
    (messages.message_payload, R.MESSAGE_PAYLOAD_SQL),
    (dimension.dimension_last_wins, R.DIMENSION_LAST_WINS_SQL),
    (dimension.split_dimension_line, R.SPLIT_DIMENSION_LINE_SQL),
    (dimension.province_code_collisions, R.PROVINCE_CODE_COLLISIONS_SQL),
    (facts.hourly_failure_rate, R.HOURLY_FAILURE_RATE_SQL),
    (store.stored_day_counters, R.STORED_DAY_COUNTERS_SQL),
    (store.stored_minute_counters, R.STORED_MINUTE_COUNTERS_SQL),
    (store.counter_drift, R.COUNTER_DRIFT_SQL),
    (facts.reject_rate_by_hour, R.REJECT_RATE_BY_HOUR_SQL),
    (facts.province_hourly_amount, R.PROVINCE_HOURLY_AMOUNT_SQL),
    (facts.double_counted_recharges, R.DOUBLE_COUNTED_RECHARGES_SQL),
    (facts.handling_time_percentiles, R.HANDLING_TIME_PERCENTILES_SQL),
    (facts.province_outages, R.PROVINCE_OUTAGES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_equals_reference_sql(spark, folder_name, job, sql):
    folder = data_folder(folder_name)
    assert_same(job(spark, folder), duck(folder), sql)
