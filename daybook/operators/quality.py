"""Data quality checks for daily loads. Failures are reported but do not block the pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    inline,
    lit,
    struct,
)

from daybook.functions.times import DayMatch, date_range, utc_day, within_days
from daybook.operators.frames import create_date_spine, union_sources
from daybook.operators.panels import CHECKS_PASSED, NULL_VALUES
from daybook.schemas import STAGED_CUSTOMER


def _build_check_result(name: str, passed: Column, record_count: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        passed.alias("passed"),
        record_count.alias("records_checked"),
    )


def check_customer_count() -> Column:
    """Build an aggregate check that reports the customer count and passes if it is positive."""
    customer_count = count("customer_id")
    return _build_check_result("customer_count", customer_count > 0, customer_count)


def check_null_emails() -> Column:
    """Build an aggregate check that reports the null email count and passes if it is zero."""
    null_count = count("customer_id") - count("email")
    return _build_check_result("null_emails", null_count == 0, null_count)


def run_quality_checks(
    customers: DataFrame, first_day: date, last_day: date, match: DayMatch = "day"
) -> DataFrame:
    """Run both checks in a single scan for every load date in the range, including days with no data."""
    loads = customers.filter(
        within_days(col("load_date"), first_day, last_day, match)
    ).select(utc_day("load_date").alias("check_date"), "customer_id", "email")
    date_spine = create_date_spine(
        customers.sparkSession, date_range(first_day, last_day), "check_date"
    )
    results = array(check_customer_count(), check_null_emails()).alias("results")
    return (
        union_sources(loads, date_spine)
        .groupBy("check_date")
        .agg(results)
        .select("check_date", inline("results"))
    )


def recheck_history(
    customers: DataFrame, check_log: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Rerun the checks for past load dates on current data, adding their logged run and failure counts."""
    logged_counts = (
        check_log.filter(col("check_date").between(first_day, last_day))
        .groupBy("check_date", "check_name")
        .agg(
            count("*").alias("logged_runs"),
            count_if(~col("passed")).alias("logged_failures"),
        )
    )
    results = run_quality_checks(customers, first_day, last_day)
    return results.join(logged_counts, ["check_date", "check_name"], "left").fillna(
        0, ["logged_runs", "logged_failures"]
    )


def build_quality_samples(customers: DataFrame) -> DataFrame:
    """Build gauge samples for the dashboard's quality panels, timestamped at the end of each daily load.

    Emits one gauge per check (1 if it passes, otherwise 0) and one per field with its null count.
    """

    def build_gauge(
        metric: str, label_name: str, label_value: Column, value: Column
    ) -> Column:
        labels = create_map(lit(label_name), label_value)
        return struct(
            lit(metric).alias("metric"),
            labels.alias("labels"),
            value.cast("double").alias("value"),
        )

    checks = (check_customer_count(), check_null_emails())
    gauges = [
        build_gauge(CHECKS_PASSED, "check_name", check["check_name"], check["passed"])
        for check in checks
    ] + [
        build_gauge(NULL_VALUES, "field", lit(name), count("*") - count(name))
        for name in STAGED_CUSTOMER.names[1:]
    ]
    loads = customers.dropna(subset=["load_date"]).groupBy(utc_day("load_date"))
    return loads.agg(
        F.max("load_date").alias("ts"), array(*gauges).alias("gauges")
    ).select("ts", inline("gauges"))
