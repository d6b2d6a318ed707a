"""Ingest-side jobs against independent DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from bourse.plans import payloads, payloads_sql
from tests.oracle import assert_same

CASES = [
    ("scan_vendor_payloads", payloads.scan_vendor_payloads, payloads_sql.SCAN_VENDOR_PAYLOADS_SQL),
    ("scan_exchange_payloads", payloads.scan_exchange_payloads, payloads_sql.SCAN_EXCHANGE_PAYLOADS_SQL),
    ("normalize_prices", payloads.normalize_prices, payloads_sql.NORMALIZE_PRICES_SQL),
    ("attach_adjusted_close", payloads.attach_adjusted_close, payloads_sql.ATTACH_ADJUSTED_CLOSE_SQL),
    ("net_flows_by_investor", payloads.net_flows_by_investor, payloads_sql.NET_FLOWS_BY_INVESTOR_SQL),
    ("canonicalize", payloads.canonicalize, payloads_sql.CANONICALIZE_SQL),
    ("scan_raw_dataset", payloads.scan_raw_dataset, payloads_sql.SCAN_RAW_DATASET_SQL),
    ("raw_inventory", payloads.raw_inventory, payloads_sql.RAW_INVENTORY_SQL),
    ("check_tickers", payloads.check_tickers, payloads_sql.CHECK_TICKERS_SQL),
    ("expand_months", payloads.expand_months, payloads_sql.EXPAND_MONTHS_SQL),
    ("convert_roc_dates", payloads.convert_roc_dates, payloads_sql.CONVERT_ROC_DATES_SQL),
    ("clean_numeric_text", payloads.clean_numeric_text, payloads_sql.CLEAN_NUMERIC_TEXT_SQL),
    ("lots_to_shares", payloads.lots_to_shares, payloads_sql.LOTS_TO_SHARES_SQL),
    ("normalize_exchange_quotes", payloads.normalize_exchange_quotes, payloads_sql.NORMALIZE_EXCHANGE_QUOTES_SQL),
    ("closes_in_range", payloads.closes_in_range, payloads_sql.CLOSES_IN_RANGE_SQL),
    ("load_checkpoints", payloads.load_checkpoints, payloads_sql.LOAD_CHECKPOINTS_SQL),
    ("load_coverage", payloads.load_coverage, payloads_sql.LOAD_COVERAGE_SQL),
    ("data_health", payloads.data_health, payloads_sql.DATA_HEALTH_SQL),
    ("plan_load_ranges", payloads.plan_load_ranges, payloads_sql.PLAN_LOAD_RANGES_SQL),
    ("sample_latest_closes", payloads.sample_latest_closes, payloads_sql.SAMPLE_LATEST_CLOSES_SQL),
    ("restated_bars", payloads.restated_bars, payloads_sql.RESTATED_BARS_SQL),
    ("upsert_by_key", payloads.upsert_by_key, payloads_sql.UPSERT_BY_KEY_SQL),
    ("merge_raw_partitions", payloads.merge_raw_partitions, payloads_sql.MERGE_RAW_PARTITIONS_SQL),
    ("replace_positions", payloads.replace_positions_job, payloads_sql.REPLACE_POSITIONS_SQL),
    ("reconcile_closes", payloads.reconcile_closes, payloads_sql.RECONCILE_CLOSES_SQL),
    ("stream_ingest_prices", payloads.stream_ingest_prices, payloads_sql.STREAM_INGEST_PRICES_SQL),
    ("stream_ingest_flows", payloads.stream_ingest_flows, payloads_sql.STREAM_INGEST_FLOWS_SQL),
    ("quarantine_bad_records", payloads.quarantine_bad_records, payloads_sql.QUARANTINE_BAD_RECORDS_SQL),
    ("incremental_load", payloads.incremental_load, payloads_sql.INCREMENTAL_LOAD_SQL),
    ("load_summary", payloads.load_summary, payloads_sql.LOAD_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_load_and_check_in_a_lasting_store(spark, sf001, tmp_path):
    again = []
    for _ in range(2):
        checks = payloads.load_and_validate(spark, sf001, str(tmp_path / "store"))
        assert assert_same(checks, sf001, payloads_sql.LOAD_AND_VALIDATE_SQL) > 0
        loaded = spark.read.parquet(str(tmp_path / "store" / "units")).groupBy("run").agg({"rows": "sum"})
        again.append(loaded.orderBy("run").collect()[-1][1])
    assert again[0] > 0 and not again[1]
