"""Totals as of each day equal a sum over all rows up to that day."""

from pnlscope.operators.risk import over_view
from pnlscope.operators.scenarios import BASE_SLICE_SQL
from pnlscope.plans import catalog

from tests.compare import assert_same, duck

HISTORY_SQL = over_view("base_slice", BASE_SLICE_SQL, """
SELECT d.portfolio_id, d.scenario_id, d.as_of_date,
       count(*) FILTER (CAST(b.eventTime AS DATE) = d.as_of_date) AS facts_added,
       sum(CAST(b.pnl AS DOUBLE)) AS sum_pnl
FROM (SELECT DISTINCT portFolioId AS portfolio_id, scenarioId AS scenario_id,
             CAST(eventTime AS DATE) AS as_of_date FROM base_slice) d
JOIN base_slice b ON b.portFolioId = d.portfolio_id AND b.scenarioId = d.scenario_id
                 AND CAST(b.eventTime AS DATE) <= d.as_of_date
GROUP BY ALL
""")


def test_history_equals_sums_up_to_each_day(spark, small):
    assert_same(catalog.totals_history(spark, small), duck(small, HISTORY_SQL),
                key=["portfolio_id", "scenario_id", "as_of_date"])


def test_history_does_not_follow_the_session_time_zone(spark, small):
    want = {tuple(r)[:4] for r in catalog.totals_history(spark, small).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert {tuple(r)[:4] for r in catalog.totals_history(spark, small).collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
