from changelake.plans import marts
from changelake.plans.reference import reference_sql

from comparison import assert_same_rows


def test_daily_amounts_matches_sql(spark, folder, duck):
    df = marts.daily_amounts(spark, folder)
    assert df.columns == ["date_partition", "amount_sum", "user_id", "currency",
                          "transaction_type"]
    assert_same_rows(df, duck, reference_sql("daily_amounts"))
