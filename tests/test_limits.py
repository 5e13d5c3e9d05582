"""Limit breaches by hand-made totals."""

from pnlscope.operators import risk


def test_only_exceeded_limits_are_breaches(spark):
    nan = float("nan")
    # Made-up totals and limits; with one scenario both measures are its loss.
    totals = spark.createDataFrame(
        [("A", 1, -5.0), ("B", 1, -5.0), ("C", 1, -5.0), ("D", 1, 5.0), ("E", 1, -5.0), ("a", 1, -9.0)],
        "portfolio_id string, scenario_id int, sum_pnl double")
    limits = spark.createDataFrame(
        [("A", 4.0, 5.0), ("B", 5.0, 5.0), ("C", None, nan), ("D", 0.0, 0.0), ("E", nan, 0.0), ("F", 0.0, 0.0)],
        "portfolio_id string, var_limit double, loss_limit double")
    found = {r.portfolio_id: (r.var_95, r.var_breached, r.worst_loss, r.loss_breached)
             for r in risk.limit_breaches(totals, limits).collect()}
    assert found == {"A": (5.0, True, 5.0, False), "E": (5.0, False, 5.0, True)}
