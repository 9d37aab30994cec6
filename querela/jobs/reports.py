"""Report jobs: each reads ``complaint_rows`` under a source folder and returns one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querela.operators.changes import first_records
from querela.plans import reports
from querela.sources.tables import complaint_rows


def total_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_volume(complaint_rows(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_trend(complaint_rows(spark, source_dir))


def volume_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.volume_by_company(complaint_rows(spark, source_dir))


def top_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_problems(complaint_rows(spark, source_dir))


def company_month_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.company_month_rollup(complaint_rows(spark, source_dir))


def problem_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.problem_hierarchy_rollup(complaint_rows(spark, source_dir))


def monthly_seasonality_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_seasonality_index(complaint_rows(spark, source_dir))


def manager_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.manager_workload(complaint_rows(spark, source_dir))


def approx_distinct_protocols(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_protocols(complaint_rows(spark, source_dir))


def channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.channel_mix(complaint_rows(spark, source_dir))


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_distribution(complaint_rows(spark, source_dir))


def problem_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.problem_share(complaint_rows(spark, source_dir))


def company_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.company_ranking(complaint_rows(spark, source_dir))


def top_problem_per_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_problem_per_company(complaint_rows(spark, source_dir))


def problems_by_state_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.problems_by_state_rank(complaint_rows(spark, source_dir))


def pareto_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pareto_problems(complaint_rows(spark, source_dir))


def sla_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sla_matrix(complaint_rows(spark, source_dir))


def overall_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overall_sla(complaint_rows(spark, source_dir))


def problem_group_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.problem_group_scorecard(complaint_rows(spark, source_dir))


def region_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_scorecard(complaint_rows(spark, source_dir))


def problems_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.problems_by_location(complaint_rows(spark, source_dir))


def response_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.response_time_histogram(complaint_rows(spark, source_dir))


def response_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.response_days_quantiles(complaint_rows(spark, source_dir))


def resolution_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.resolution_rate(complaint_rows(spark, source_dir))


def rating_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_scorecard(complaint_rows(spark, source_dir))


def rolling_three_month_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_three_month_volume(complaint_rows(spark, source_dir))


def month_over_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month_change(complaint_rows(spark, source_dir))


def year_over_year_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.year_over_year_by_company(complaint_rows(spark, source_dir))


def problem_rank_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.problem_rank_movement(complaint_rows(spark, source_dir))


def days_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.days_to_close(complaint_rows(spark, source_dir))


def deadline_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.deadline_compliance(complaint_rows(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrivals(complaint_rows(spark, source_dir))


def open_overdue_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.open_overdue_complaints(complaint_rows(spark, source_dir))


def open_backlog_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.open_backlog_by_month(complaint_rows(spark, source_dir))


def complete_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.complete_calendar(complaint_rows(spark, source_dir))


def company_manager_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.company_manager_bridge(complaint_rows(spark, source_dir))


def status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_mix(complaint_rows(spark, source_dir))


def first_contact_success(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = complaint_rows(spark, source_dir)
    return reports.first_contact_success(first_records(rows, ["company", "opened_at", "answered"]))


def response_days_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.response_days_by_channel(complaint_rows(spark, source_dir))


def expected_final_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.expected_final_volume(first_records(complaint_rows(spark, source_dir), ["opened_at", "loaded_at"]))
