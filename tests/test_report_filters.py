"""Filtered reports equal the unfiltered report restricted to the same rows."""

from pyspark.sql import functions as F

from pitwall.operators.stored_ratings import replayed_ledgers
from pitwall.plans import reports
from pitwall.sources.tables import load_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_filters_select_the_same_rows(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    ledgers = replayed_ledgers(spark, sf_mid)
    ids = ["lic-000-000000", "lic-000-000003"]
    assert _rows(reports.career_history(t, ledgers, "competitor", ids)) == _rows(
        reports.career_history(t, ledgers, "competitor").where(F.col("competitor_id").isin(ids))
    )
    assert _rows(reports.peaks(t, ledgers, "competitor", ids)) == _rows(
        reports.peaks(t, ledgers, "competitor").where(F.col("competitor_id").isin(ids))
    )
    assert _rows(reports.season_standings(t, ledgers, "team", season=2001)) == _rows(
        reports.season_standings(t, ledgers, "team").where(F.col("season") == 2001)
    )
    assert _rows(reports.contest_competitor_sheet(t, ledgers, 2001, 2)) == _rows(
        reports.contest_competitor_sheet(t, ledgers).where((F.col("season") == 2001) & (F.col("round") == 2))
    )
    assert _rows(reports.stint_extremes(t, ledgers, "team", partner_ids=ids)) == _rows(
        reports.stint_extremes(t, ledgers, "team").where(F.col("competitor_id").isin(ids))
    )
    assert reports.career_history(t, ledgers, "team", []).count() == 0
