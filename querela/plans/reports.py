"""Dashboard and analysis reports over silver complaint rows.

Every report starts with a hash aggregation (partial aggregation on the map
side, so a company or label holding a large share of the rows is collapsed
before any shuffle).  Windows, rankings and running sums then run over the
aggregated rows: one row per label, per month, or per (company, month).

Common rules (see ``querela.functions``): dates parse leniently to days;
response days are dot-decimal numbers; answered means exactly 'S'; raw text
is grouped as is with NULL as a group of its own; percentages round half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querela.functions import (
    answered_flag, date_key, iso_date, lenient_number, month_index, parse_day, pct,
)
from querela.plans.star import observed_days



# --------------------------------------------------------------------------- helpers

def with_opening(rows: DataFrame) -> DataFrame:
    """Rows with a valid opening day, plus ``opened_day``, ``opened_year``, ``opened_month``."""
    day = parse_day("opened_at")
    return (rows.withColumn("opened_day", day)
                .where(F.col("opened_day").isNotNull())
                .withColumns({"opened_year": F.year("opened_day").cast("long"),
                              "opened_month": F.month("opened_day").cast("long")}))


def scorecard_measures() -> list[Column]:
    """complaints, avg_response_days (1 decimal) and response_rate_pct (1 decimal)."""
    return [
        F.count("*").alias("complaints"),
        F.round(F.avg(lenient_number("response_days")), 1).alias("avg_response_days"),
        pct(F.count_if(answered_flag()), F.count("*"), 1).alias("response_rate_pct"),
    ]


def _label_order(count_col: str, label: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(label).asc_nulls_last()]


# --------------------------------------------------------------------------- volumes

def total_volume(rows: DataFrame) -> DataFrame:
    """All complaint records, re-sent copies and undated rows included."""
    return rows.agg(F.count("*").alias("complaints"))


def monthly_trend(rows: DataFrame) -> DataFrame:
    """Complaints per opening month (months without complaints are absent)."""
    return with_opening(rows).groupBy("opened_year", "opened_month").agg(F.count("*").alias("complaints"))


def volume_by_company(rows: DataFrame) -> DataFrame:
    """Complaints per raw company value over the whole period, dated or not."""
    return rows.groupBy("company").agg(F.count("*").alias("complaints"))


def top_problems(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent labels (distributed top-k, then numbered)."""
    counts = rows.groupBy("problem").agg(F.count("*").alias("complaints"))
    order = _label_order("complaints", "problem")
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                      "problem", "complaints")


def company_month_rollup(rows: DataFrame) -> DataFrame:
    """Counts at (company, month), (company, year), company and grand-total levels."""
    monthly = with_opening(rows).groupBy("company", "opened_year", "opened_month").agg(F.count("*").alias("n"))
    rolled = monthly.rollup("company", "opened_year", "opened_month").agg(
        F.sum("n").cast("long").alias("complaints"), F.grouping_id().alias("_gid")).where("_gid <> 7")
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("company")
    # A rollup of no rows has no grand total, so that is an aggregate of its own.
    total = monthly.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("complaints"))
    return rolled.select(level.alias("level"), "company", "opened_year", "opened_month", "complaints").unionByName(
        total.withColumn("level", F.lit("all")), allowMissingColumns=True)


def problem_hierarchy_rollup(rows: DataFrame) -> DataFrame:
    """Drill-down counts: area > subject > problem group > problem (no grand total)."""
    keys = ["area", "subject", "problem_group", "problem"]
    detail = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    rolled = detail.rollup(*keys).agg(F.sum("n").cast("long").alias("complaints"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "problem").when(F.col("_gid") == 1, "group")
              .when(F.col("_gid") == 3, "subject").when(F.col("_gid") == 7, "area"))
    return (rolled.where(F.col("_gid") != 15)
                  .select(level.alias("level"), "area", "subject", "problem_group", "problem", "complaints"))


def monthly_seasonality_index(rows: DataFrame) -> DataFrame:
    """Complaints per calendar month relative to an average month (1.0)."""
    per_month = with_opening(rows).groupBy("opened_month").agg(F.count("*").alias("complaints"))
    total = F.sum("complaints").over(Window.partitionBy())
    return per_month.select("opened_month", "complaints",
                            F.round(F.col("complaints") * F.lit(12.0) / total, 3).alias("seasonality_index"))


def manager_workload(rows: DataFrame) -> DataFrame:
    """Complaints and distinct companies per row's own manager and opening month."""
    return with_opening(rows).groupBy("manager", "opened_year", "opened_month").agg(
        F.count("*").alias("complaints"), F.count_distinct("company").alias("companies"))


def approx_distinct_protocols(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact records and HyperLogLog++ estimate of distinct cases per company and month."""
    return with_opening(rows).groupBy("company", "opened_year", "opened_month").agg(
        F.count("*").alias("records"),
        F.approx_count_distinct("protocol", rsd).cast("long").alias("distinct_protocols"))


# --------------------------------------------------------------------------- shares and ranks

def _share_within(counts: DataFrame, group: list[str], digits: int) -> Column:
    return pct(F.col("complaints"), F.sum("complaints").over(Window.partitionBy(*group)), digits)


def channel_mix(rows: DataFrame) -> DataFrame:
    """Each purchase channel's share of a company's complaints."""
    counts = rows.groupBy("company", "channel").agg(F.count("*").alias("complaints"))
    return counts.select("company", "channel", "complaints",
                         _share_within(counts, ["company"], 1).alias("share_pct"))


def rating_distribution(rows: DataFrame) -> DataFrame:
    """Each consumer score's share of a company's complaints (NULL score a group)."""
    counts = rows.groupBy("company", "rating").agg(F.count("*").alias("complaints"))
    return counts.select("company", "rating", "complaints",
                         _share_within(counts, ["company"], 1).alias("share_pct"))


def problem_share(rows: DataFrame) -> DataFrame:
    """Each label's share of its opening month and its rank in that month."""
    counts = with_opening(rows).groupBy("opened_year", "opened_month", "problem").agg(F.count("*").alias("complaints"))
    month = ["opened_year", "opened_month"]
    rank = F.row_number().over(Window.partitionBy(*month).orderBy(*_label_order("complaints", "problem")))
    return counts.select(*month, "problem", "complaints",
                         _share_within(counts, month, 2).alias("share_pct"),
                         rank.cast("long").alias("rank_in_month"))


def company_ranking(rows: DataFrame) -> DataFrame:
    """Companies ranked within each opening month by complaints, with their share of the month."""
    counts = with_opening(rows).groupBy("opened_year", "opened_month", "company").agg(F.count("*").alias("complaints"))
    month = ["opened_year", "opened_month"]
    rank = F.row_number().over(Window.partitionBy(*month).orderBy(*_label_order("complaints", "company")))
    return counts.select(*month, "company", "complaints", rank.cast("long").alias("rank_in_month"),
                         _share_within(counts, month, 2).alias("share_pct"))


def top_problem_per_company(rows: DataFrame) -> DataFrame:
    """Each company's most frequent label and its share of the company's complaints."""
    counts = rows.groupBy("company", "problem").agg(F.count("*").alias("complaints"))
    w = Window.partitionBy("company")
    ranked = counts.select("company", "problem", "complaints",
                           _share_within(counts, ["company"], 1).alias("share_pct"),
                           F.row_number().over(w.orderBy(*_label_order("complaints", "problem"))).alias("_pos"))
    return ranked.where(F.col("_pos") == 1).drop("_pos")


def problems_by_state_rank(rows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent labels in each state."""
    counts = rows.groupBy("state", "problem").agg(F.count("*").alias("complaints"))
    pos = F.row_number().over(Window.partitionBy("state").orderBy(*_label_order("complaints", "problem")))
    ranked = counts.select("state", pos.cast("long").alias("position"), "problem", "complaints")
    return ranked.where(F.col("position") <= n)


def pareto_problems(rows: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Labels in falling order up to the first one reaching ``threshold_pct`` of all rows.

    Labels with equal counts follow each other, so running sums over the
    distinct counts (few, however many labels there are) give each of these
    groups its start; a label's own place follows from its rank in the group.
    The cut-off compares exact integers.
    """
    counts = rows.groupBy("problem").agg(F.count("*").alias("complaints"))
    groups = counts.groupBy("complaints").agg(F.count("*").alias("labels"))
    above = Window.orderBy(F.desc("complaints")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("labels") * F.col("complaints")
    groups = groups.select("complaints", F.coalesce(F.sum("labels").over(above), F.lit(0)).alias("_labels"),
                           F.coalesce(F.sum(size).over(above), F.lit(0)).alias("_rows"), F.sum(size).over(Window.partitionBy()).alias("_total"))
    reached = lambda before: before * 100 < F.col("_total") * threshold_pct
    rank = F.row_number().over(Window.partitionBy("complaints").orderBy(F.asc_nulls_last("problem")))
    ranked = counts.join(groups.where(reached(F.col("_rows"))), "complaints").withColumn("_rank", rank)
    cumulative = F.col("_rows") + F.col("_rank") * F.col("complaints")
    return ranked.where(reached(cumulative - F.col("complaints"))).select(
        (F.col("_labels") + F.col("_rank")).cast("long").alias("position"), "problem", "complaints",
        F.round(F.lit(100.0) * cumulative / F.col("_total"), 2).alias("cumulative_pct"))


def first_contact_success(cases: DataFrame) -> DataFrame:
    """Share of cases answered on their first record, per company and opening month.

    ``cases`` has one row per case: the first record's company, opening date and answered flag.
    """
    succeeded = F.count_if(F.coalesce(answered_flag(), F.lit(False)))
    return with_opening(cases).groupBy("company", "opened_year", "opened_month").agg(
        F.count("*").alias("cases"), succeeded.alias("succeeded"), pct(succeeded, F.count("*")).alias("success_pct"))


# --------------------------------------------------------------------------- response and resolution

def sla_matrix(rows: DataFrame) -> DataFrame:
    """Per label: complaints, mean response days, response rate (from rows, not marts)."""
    return rows.groupBy("problem").agg(*scorecard_measures())


def overall_sla(rows: DataFrame) -> DataFrame:
    """Overall complaints, mean response days (2 decimals) and response rate."""
    return rows.agg(
        F.count("*").alias("complaints"),
        F.round(F.avg(lenient_number("response_days")), 2).alias("avg_response_days"),
        pct(F.count_if(answered_flag()), F.count("*"), 1).alias("response_rate_pct"))


def problem_group_scorecard(rows: DataFrame) -> DataFrame:
    """Complaints, mean response days and response rate per opening month and problem family."""
    return with_opening(rows).groupBy("opened_year", "opened_month", "problem_group").agg(*scorecard_measures())


def region_scorecard(rows: DataFrame) -> DataFrame:
    """Complaints, mean response days and response rate per consumer region and opening year."""
    return with_opening(rows).groupBy("region_name", "opened_year").agg(*scorecard_measures())


def problems_by_location(rows: DataFrame) -> DataFrame:
    """Complaints and mean response days per state and label."""
    return rows.groupBy("state", "problem").agg(
        F.count("*").alias("complaints"),
        F.round(F.avg(lenient_number("response_days")), 1).alias("avg_response_days"))


def response_time_histogram(rows: DataFrame) -> DataFrame:
    """Complaints per company in fixed response-day buckets ('unknown' when not a number)."""
    v = lenient_number("response_days")
    bucket = (F.when(v.isNull(), "unknown").when(v < 0, "<0").when(v < 1, "0").when(v < 3, "1-2")
               .when(v < 6, "3-5").when(v < 11, "6-10").when(v < 21, "11-20").otherwise("21+"))
    return rows.groupBy("company", bucket.alias("bucket")).agg(F.count("*").alias("complaints"))


def response_days_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile (rank error at most 1/accuracy)."""
    v = lenient_number("response_days")
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    per = rows.groupBy("company").agg(F.count(v).alias("measured"), q.alias("_q"))
    return per.where(F.col("measured") > 0).select(
        "company", "measured", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def resolution_rate(rows: DataFrame) -> DataFrame:
    """Share of evaluated complaints judged resolved by the consumer, per company."""
    assessment = F.lower(F.trim(F.col("evaluation")))
    evaluated = F.count_if(assessment.isin("resolved", "not resolved"))
    resolved = F.count_if(assessment == "resolved")
    return rows.groupBy("company").agg(
        F.count("*").alias("complaints"), evaluated.alias("evaluated"), resolved.alias("resolved"),
        pct(resolved, evaluated, 1).alias("resolution_pct"))


def rating_scorecard(rows: DataFrame) -> DataFrame:
    """Rated complaints and mean consumer score per company and opening month."""
    valid = F.col("rating").between(1, 5)
    return with_opening(rows).groupBy("company", "opened_year", "opened_month").agg(
        F.count("*").alias("complaints"), F.count_if(valid).alias("rated"),
        F.round(F.avg(F.when(valid, F.col("rating"))), 2).alias("avg_rating"))


# --------------------------------------------------------------------------- time

def _monthly_company_counts(rows: DataFrame) -> DataFrame:
    return (with_opening(rows).groupBy("company", "opened_year", "opened_month")
            .agg(F.count("*").alias("complaints"))
            .withColumn("_mi", month_index(F.col("opened_year"), F.col("opened_month"))))


def rolling_three_month_volume(rows: DataFrame) -> DataFrame:
    """This month plus the two preceding calendar months (absent months count 0)."""
    counts = _monthly_company_counts(rows)
    w = Window.partitionBy("company").orderBy("_mi").rangeBetween(-2, 0)
    return counts.select("company", "opened_year", "opened_month", "complaints",
                         F.sum("complaints").over(w).cast("long").alias("rolling_3m"))


def _previous_period(counts: DataFrame, part: str, index: str) -> tuple[Column, Column]:
    w = Window.partitionBy(part).orderBy(index)
    prev = F.when(F.lag(index).over(w) == F.col(index) - 1, F.lag("complaints").over(w)).otherwise(F.lit(0))
    prev = prev.cast("long")
    change = F.round(F.lit(100.0) * (F.col("complaints") - prev) / F.nullif(prev, F.lit(0)), 1)
    return prev, change


def month_over_month_change(rows: DataFrame) -> DataFrame:
    """Complaints per company and month next to the previous calendar month's, with the change in percent."""
    counts = _monthly_company_counts(rows)
    prev, change = _previous_period(counts, "company", "_mi")
    return counts.select("company", "opened_year", "opened_month", "complaints",
                         prev.alias("prev_complaints"), change.alias("change_pct"))


def year_over_year_by_company(rows: DataFrame) -> DataFrame:
    """Yearly complaints per company next to the previous year's, with the change in percent."""
    counts = with_opening(rows).groupBy("company", "opened_year").agg(F.count("*").alias("complaints"))
    prev, change = _previous_period(counts, "company", "opened_year")
    return counts.select("company", "opened_year", "complaints",
                         prev.alias("prev_year_complaints"), change.alias("change_pct"))


def problem_rank_movement(rows: DataFrame) -> DataFrame:
    """Monthly label rank next to the same label's rank in the previous calendar month."""
    counts = with_opening(rows).groupBy("opened_year", "opened_month", "problem").agg(F.count("*").alias("complaints"))
    rank = F.row_number().over(Window.partitionBy("opened_year", "opened_month")
                               .orderBy(*_label_order("complaints", "problem")))
    ranked = counts.select("opened_year", "opened_month", "problem", rank.cast("long").alias("rank_in_month"),
                           month_index(F.col("opened_year"), F.col("opened_month")).alias("_mi"))
    w = Window.partitionBy("problem").orderBy("_mi")
    prev = F.when(F.lag("_mi").over(w) == F.col("_mi") - 1, F.lag("rank_in_month").over(w))
    return ranked.select("opened_year", "opened_month", "problem", "rank_in_month",
                         prev.alias("prev_rank"), (prev - F.col("rank_in_month")).alias("movement"))


def days_to_close(rows: DataFrame) -> DataFrame:
    """Mean days from opening to closing per company and opening month; closings before opening counted apart."""
    opened = with_opening(rows).withColumn("_closed", parse_day("closed_at"))
    span = F.datediff("_closed", "opened_day")
    ok = F.col("_closed") >= F.col("opened_day")
    return opened.groupBy("company", "opened_year", "opened_month").agg(
        F.count_if(ok).alias("closed"),
        F.round(F.avg(F.when(ok, span)), 1).alias("avg_days_to_close"),
        F.count_if(F.col("_closed") < F.col("opened_day")).alias("invalid"))


def deadline_compliance(rows: DataFrame) -> DataFrame:
    """Share of complaints with both dates closed on or before their response deadline, per company."""
    both = (rows.select("company", parse_day("closed_at").alias("_closed"),
                        parse_day("response_deadline").alias("_deadline"))
                .where(F.col("_closed").isNotNull() & F.col("_deadline").isNotNull()))
    on_time = F.count_if(F.col("_closed") <= F.col("_deadline"))
    return both.groupBy("company").agg(F.count("*").alias("measured"), on_time.alias("on_time"),
                                       pct(on_time, F.count("*"), 1).alias("on_time_pct"))


def late_arrivals(rows: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Records reaching the intake more than ``late_after_days`` after opening, per company."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("opened_day"))
    late = F.count_if(lag > late_after_days)
    return with_opening(rows).groupBy("company").agg(
        F.count("*").alias("dated"), late.alias("late"), pct(late, F.count("*"), 1).alias("late_pct"),
        F.max(lag).cast("long").alias("max_lag_days"))


def open_overdue_complaints(rows: DataFrame) -> DataFrame:
    """Open, unanswered complaints whose deadline day is before the latest intake day."""
    as_of = F.to_date(rows.select(F.max("loaded_at")).scalar())
    deadline = parse_day("response_deadline")
    overdue = rows.where(parse_day("closed_at").isNull() & ~answered_flag() & (deadline < as_of))
    return overdue.select("src_order", "protocol", "company", deadline.alias("deadline_date"),
                          F.datediff(as_of, deadline).cast("long").alias("days_overdue"))


def _month_spine(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    """Every month index from ``lo`` to ``hi`` (one bounds row; size = span in months)."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("_mi"))


def open_backlog_by_month(rows: DataFrame) -> DataFrame:
    """Opened, closed and still-open complaints at each month end, months gap-free.

    A complaint is open at the end of month M when it opened in or before M
    and closes after M (or never).  Each complaint adds +1 at its opening
    month and -1 at its closing month when that is later; a running sum over
    the month spine gives the backlog.
    """
    dated = with_opening(rows).select(
        month_index(F.col("opened_year"), F.col("opened_month")).alias("_om"),
        parse_day("closed_at").alias("_closed"))
    cm = month_index(F.year("_closed"), F.month("_closed"))
    stays_open = F.col("_closed").isNull() | (cm > F.col("_om"))
    events = dated.select(F.explode(F.array(
        F.struct(F.col("_om").alias("_mi"), F.lit(1).alias("opened"), F.lit(0).alias("closed"),
                 F.when(stays_open, 1).otherwise(0).alias("delta")),
        F.struct(cm.alias("_mi"), F.lit(0).alias("opened"), F.lit(1).alias("closed"),
                 F.when(stays_open & F.col("_closed").isNotNull(), -1).otherwise(0).alias("delta")),
    )).alias("e")).select("e.*").where(F.col("_mi").isNotNull())
    per_month = events.groupBy("_mi").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"),
                                          F.sum("delta").alias("delta"))
    bounds = dated.agg(F.min("_om").alias("lo"), F.max("_om").alias("hi"))
    spine = _month_spine(bounds, "lo", "hi")
    filled = spine.join(per_month, "_mi", "left").na.fill(0, ["opened", "closed", "delta"])
    running = F.sum("delta").over(Window.orderBy("_mi").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select(
        F.floor(F.col("_mi") / 12).cast("long").alias("year"), (F.col("_mi") % 12 + 1).cast("long").alias("month"),
        F.col("opened").cast("long").alias("opened"), F.col("closed").cast("long").alias("closed"),
        running.cast("long").alias("open_at_month_end"))


def complete_calendar(rows: DataFrame) -> DataFrame:
    """Every day from the first to the last observed day, flagged when observed."""
    days = observed_days(rows)
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    flagged = spine.join(days.withColumn("observed", F.lit(True)), "day", "left")
    d = F.col("day")
    return flagged.select(date_key(d).alias("date_key"), iso_date(d).alias("full_date"),
                          F.dayofmonth(d).cast("long").alias("day"), F.month(d).cast("long").alias("month"),
                          F.year(d).cast("long").alias("year"),
                          F.coalesce(F.col("observed"), F.lit(False)).alias("observed"))


def company_manager_bridge(rows: DataFrame) -> DataFrame:
    """Every (company, manager) pair seen, with counts and first/last appearance."""
    pairs = rows.groupBy("company", "manager").agg(
        F.count("*").alias("complaints"), F.min("src_order").alias("first_src_order"),
        F.max("src_order").alias("last_src_order"))
    first_of_company = F.min("first_src_order").over(Window.partitionBy("company"))
    return pairs.select("company", "manager", "complaints", "first_src_order", "last_src_order",
                        (F.col("first_src_order") == first_of_company).alias("is_first"))


def status_mix(rows: DataFrame) -> DataFrame:
    """Each case status's share of a company's complaints per opening year.

    Shows where a company's cases stand (closed, under review, awaiting the
    company...) next to its volume; raw status text, NULL a status of its own.
    """
    counts = with_opening(rows).groupBy("company", "opened_year", "status").agg(F.count("*").alias("complaints"))
    return counts.select("company", "opened_year", "status", "complaints",
                         _share_within(counts, ["company", "opened_year"], 1).alias("share_pct"))


def response_days_by_channel(rows: DataFrame) -> DataFrame:
    """Response time per purchase channel and opening month; ``measured`` complaints have response days."""
    days = lenient_number("response_days")
    return with_opening(rows).groupBy("channel", "opened_year", "opened_month").agg(
        F.count("*").alias("complaints"), F.count(days).alias("measured"), F.round(F.avg(days), 1).alias("avg_response_days"))


def expected_final_volume(cases: DataFrame) -> DataFrame:
    """Cases per opening month, and how many are to be expected once late ones have arrived.

    ``cases`` hold each case's first record.  A month grows from one age (in months) to the next as older months did
    at that age.  After the first count everything runs on one row per opening month and delay.
    """
    opened, arrived = month_index(F.col("opened_year"), F.col("opened_month")), month_index(F.year("loaded_at"), F.month("loaded_at"))
    dated = with_opening(cases).select(opened.alias("month"), arrived.alias("arrived"))
    counts = dated.groupBy("month", "arrived").agg(F.count("*").alias("n")).withColumn("lag", F.greatest(F.col("arrived") - F.col("month"), F.lit(0)))
    latest, longest = counts.agg(F.max("arrived"), F.max("lag")).first()
    counts = counts.withColumn("age", F.greatest(F.lit(latest) - F.col("month"), F.lit(0)))

    # Cases that had come after k months, and after k + 1, over the months that are older than k.
    known = counts.where("age > 0 and lag <= age").withColumn("k", F.explode(F.sequence(F.greatest(F.col("lag") - 1, F.lit(0)), F.col("age") - 1)))
    growth = known.groupBy("k").agg(F.sum("n").alias("after"), F.sum(F.when(F.col("lag") <= F.col("k"), F.col("n"))).alias("before"))
    growth = growth.select("k", F.coalesce(F.col("after") / F.col("before"), F.lit(1.0)).alias("growth"))

    months = counts.groupBy("month", "age").agg(F.sum("n").alias("cases"))
    ahead = F.explode_outer(F.when(F.col("age") < F.lit(longest), F.sequence("age", F.lit(longest) - 1)))
    expected = months.withColumn("k", ahead).join(growth, "k", "left").groupBy("month", "cases").agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("growth"))
    return expected.select(F.floor(F.col("month") / 12).cast("long").alias("opened_year"), (F.col("month") % 12 + 1).cast("long").alias("opened_month"),
                           "cases", (F.col("cases") * F.col("growth")).alias("expected_cases"))
