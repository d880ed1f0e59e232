"""Quality checks on small tables built here, against brute force."""

from __future__ import annotations

from collections import Counter

from promolens.operators import quality
from promolens.schemas import RESULTS

DETAIL_ROWS = [(1, "Urban"), (1, "Urban"), (2, "Suburbs"), (3, None), (4, "urban "), (None, "Rural")]
RESULT_ROWS = [(1, 1, 10.0), (1, 0, 0.0), (2, 1, 5.0), (2, 1, 5.0), (9, 0, None), (9, None, None),
               (10, 1, 3.0)]


def _tables(spark):
    details = spark.createDataFrame(DETAIL_ROWS, "customer bigint, customer_location string")
    results = spark.createDataFrame(RESULT_ROWS, "customer_id bigint, conversion int, spend double")
    return details, results


def test_join_coverage(spark):
    details, results = _tables(spark)
    got = quality.join_coverage(details, results).first().asDict()
    result_keys = Counter(r[0] for r in RESULT_ROWS)
    matched = sum(1 for k, _ in DETAIL_ROWS if k in result_keys)
    joined = sum(max(1, result_keys.get(k, 0)) if k is not None else 1 for k, _ in DETAIL_ROWS)
    detail_keys = {k for k, _ in DETAIL_ROWS}
    assert got == {
        "detail_rows": 6, "matched_rows": matched, "unmatched_rows": 6 - matched,
        "joined_rows": joined,
        "orphan_result_rows": sum(1 for r in RESULT_ROWS if r[0] not in detail_keys),
        "repeated_result_customers": sum(1 for n in result_keys.values() if n > 1),
    }


def test_orphans_and_repeated_keys(spark):
    details, results = _tables(spark)
    orphans = {r.customer_id: (r.result_rows, r.conversions)
               for r in quality.results_without_details(results, details).collect()}
    assert orphans == {9: (2, 0), 10: (1, 1)}
    repeated = {r.customer_id: (r.result_rows, r.distinct_outcomes, r.detail_rows)
                for r in quality.repeated_result_keys(results, details).collect()}
    assert repeated == {1: (2, 2, 2), 2: (2, 1, 1), 9: (2, 2, 0)}


def test_duplicates_and_nulls(spark):
    details, results = _tables(spark)
    stats = quality.duplicate_stats(details).first()
    assert (stats.total_rows, stats.distinct_rows, stats.repeated_rows) == (6, 5, 1)
    profile = {(r.table_name, r.column_name): (r.null_rows, r.total_rows, r.null_share)
               for r in quality.null_profile({"r": results}).collect()}
    assert profile[("r", "spend")] == (2, 7, 2 / 7)
    assert profile[("r", "customer_id")] == (0, 7, 0.0)
    empty = quality.null_profile_of(results.limit(0), "empty").collect()
    assert all(r.total_rows == 0 and r.null_share is None for r in empty)


def test_category_value_counts_keep_every_spelling(spark):
    details, _ = _tables(spark)
    counts = {(r.column_name, r.value): (r.row_count, r.share)
              for r in quality.category_value_counts(details, ["customer_location"]).collect()}
    assert counts[("customer_location", "Urban")] == (2, 2 / 6)
    assert counts[("customer_location", "urban ")] == (1, 1 / 6)
    assert counts[("customer_location", None)] == (1, 1 / 6)
    assert sum(n for n, _ in counts.values()) == 6


def test_schema_check(spark):
    found = spark.createDataFrame([(1, 1, 2.5, "x")], "customer_id bigint, conversion bigint, spend double, extra string")
    rows = {r.column_name: (r.ordinal, r.found_type, r.expected_type, r.status)
            for r in quality.schema_check(spark, {"t": (found, RESULTS)}).collect()}
    assert rows == {
        "customer_id": (1, "bigint", "bigint", "ok"),
        "conversion": (2, "bigint", "int", "cast"),
        "spend": (3, "double", "decimal(10,0)", "cast"),
        "extra": (4, "string", None, "extra"),
    }
    partial = spark.createDataFrame([(1,)], "customer_id bigint")
    missing = {r.column_name: r.status for r in quality.schema_check(spark, {"t": (partial, RESULTS)}).collect()}
    assert missing == {"customer_id": "ok", "conversion": "missing", "spend": "missing"}
