"""Calendar dimension against an independent DuckDB statement, and the SQL policy functions."""

from datetime import date

from changelake.operators.policies import register_policy_functions
from changelake.plans.calendar import date_dimension

from comparison import assert_same_rows, duck_for

CALENDAR_SQL = """
WITH d AS (
  SELECT CAST(UNNEST(generate_series(DATE '2020-12-20', DATE '2021-03-05', INTERVAL 1 DAY)) AS DATE) AS full_date
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
       day(full_date) AS day, dayofweek(full_date) + 1 AS day_of_week,
       dayname(full_date) AS day_name, monthname(full_date) AS month_name,
       weekofyear(full_date) AS week_of_year, dayofyear(full_date) AS day_of_year,
       CASE WHEN dayofweek(full_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN dayofweek(full_date) IN (0, 6) THEN 0 ELSE 1 END AS is_weekday,
       'Q' || quarter(full_date) AS quarter_name,
       year(full_date) || ' Q' || quarter(full_date) AS year_quarter,
       strftime(full_date, '%Y-%m') AS year_month,
       CAST(full_date - CAST(dayofweek(full_date) AS INTEGER) AS DATE) AS week_start_date,
       CAST(full_date - CAST(dayofweek(full_date) AS INTEGER) + 6 AS DATE) AS week_end_date,
       CAST(date_trunc('month', full_date) AS TIMESTAMP) AS month_start_date,
       last_day(full_date) AS month_end_date,
       CAST(date_trunc('quarter', full_date) AS TIMESTAMP) AS quarter_start_date,
       CAST(date_trunc('quarter', full_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end_date,
       CAST(date_trunc('year', full_date) AS TIMESTAMP) AS year_start_date,
       make_date(year(full_date), 12, 31) AS year_end_date
FROM d
"""


def test_calendar_matches_statement(spark, folder):
    df = date_dimension(spark, date(2020, 12, 20), date(2021, 3, 5))
    assert len(df.columns) == 24
    assert_same_rows(df, duck_for(folder), CALENDAR_SQL)


def test_calendar_week_rules(spark):
    [row] = date_dimension(spark, date(2021, 1, 3), date(2021, 1, 3)).collect()
    assert (row.day_of_week, row.week_of_year, str(row.quarter_end_date)) == (1, 53, "2021-03-31")
    assert date_dimension(spark).count() == 36890


def test_policy_functions_in_sql(spark):
    register_policy_functions(spark)
    rows = spark.sql("""
        SELECT id, currency_mask(currency, false) AS c, currency_mask(currency, true) AS shown
        FROM VALUES (1, 'btc'), (2, 'eth') AS t(id, currency)
        WHERE even_filter(id, false)""").collect()
    assert [(r.id, r.c, r.shown) for r in rows] == [
        (2, "**** you cannot see this currency ****", "eth")]
