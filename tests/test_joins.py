"""Tests for joins on skewed keys."""

import pytest

from barwarden.operators.joins import proportional_salted_join
from tests.comparison import assert_same_table


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_salted_join_matches_unsalted_join(spark, n_rows):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 > 0 THEN id DIV 4 END AS key"
    df = spark.range(n_rows).selectExpr("id", key_expr)
    lookup_df = df.groupBy("key").count().where("count > 1")
    assert_same_table(
        proportional_salted_join(df, lookup_df, "key", spread_by="id"),
        df.join(lookup_df, "key").toArrow(),
    )
