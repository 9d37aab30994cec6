"""Column rules: dates, numbers, flags, rounding, text and header names."""

import datetime as dt

from pyspark.sql import functions as F

from querela.functions import answered_flag, lenient_number, normalize_name_py, parse_day, pct, tidy_text
from querela.sources.csv_intake import normalize_headers


def _one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_dates_iso_day_first_and_invalid(spark):
    values = ["2024-01-05", " 2024-01-05 ", "2024-01-05 08:00:00", "2024-01-05 17:00", "02/03/2024",
              "25/03/2024", "31/02/2024", "0000-00-00", "not-a-date", "??/??/????", "", None, "2024-1-5",
              "29/02/2024 10:11:12"]
    got = [r[0] for r in _one_col(spark, values).select(parse_day("x")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5),
                   dt.date(2024, 3, 2), dt.date(2024, 3, 25), None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29)]


def test_lenient_number(spark):
    values = [" 5 ", "4.0", "7,5", "", "-", None, "12", "1_000"]
    got = [r[0] for r in _one_col(spark, values).select(lenient_number("x")).collect()]
    assert got == [5.0, 4.0, None, None, None, None, 12.0, None]


def test_answered_rate_counts_only_exact_s(spark):
    df = _one_col(spark, ["S", "s", " S", "N", None], "answered")
    rate = df.agg(pct(F.count_if(answered_flag()), F.count("*"), 1)).collect()[0][0]
    assert rate == 20.0


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (23, 40), (1, 8), (-1, 16)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b", 1)).collect()]
    assert got == [6.3, 57.5, 12.5, -6.3]
    assert df.select(pct("a", "b", 2)).collect()[1][0] == 57.5


def test_tidy_text_is_idempotent(spark):
    df = _one_col(spark, ["  Two   words ", "a\tb", "", "   ", None, "São  Paulo"])
    once = df.select(tidy_text("x").alias("x"))
    twice = once.select(tidy_text("x").alias("x"))
    assert [r[0] for r in once.collect()] == ["Two words", "a b", None, None, None, "São Paulo"]
    assert once.collect() == twice.collect()


def test_normalize_name_ignores_case_spacing_and_unicode_form():
    composed, decomposed = "São  Paulo ", "  são paulo"
    assert normalize_name_py(composed) == normalize_name_py(decomposed) == "são paulo"
    assert normalize_name_py("Sao Paulo") != normalize_name_py("São Paulo")
    assert normalize_name_py("   ") is None and normalize_name_py(None) is None


def test_header_normalization():
    raw = ["Ação Única", "  Two  Words ", "Peso (em kg)", "a-b/c", "2nd", "select", "Dup", "dup", "%%", "Nº x",
           "", "a_b", "a - b"]
    got = normalize_headers(raw, reserved=frozenset({"select"}))
    assert got == ["acao_unica", "two_words", "peso_em_kg", "abc", "_2nd", "_select", "dup", "dup_1", "_", "no_x",
                   "column10", "a_b", "a_b_1"]
