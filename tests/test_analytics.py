import math

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.sources.tables import load_tables


def test_active_competitors_within_promised_error(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    approx = jobs.active_competitors_approx(spark, sf_mid)
    contests = t.contests.select("contest_id", F.col("league_id").alias("cl"), "season")
    exact = (
        t.results.join(contests, "contest_id")
        .groupBy(F.col("cl").alias("league_id"), "season")
        .agg(F.count_distinct("competitor_id").alias("exact"))
    )
    rows = approx.join(exact, ["league_id", "season"], "full").collect()
    assert rows
    for r in rows:
        assert r["competitors"] is not None and r["exact"] is not None
        if r["exact"] <= 100:
            assert r["competitors"] == r["exact"]
        assert abs(r["competitors"] - r["exact"]) <= 0.05 * r["exact"]
