"""Ledgers of a data folder, replayed once and stored for every report that reads them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.config import DEFAULT, RatingConfig
from pitwall.operators.ledger_store import LedgerStore
from pitwall.operators.replay import rating_replay
from pitwall.session import new_work_dir
from pitwall.sources.tables import load_tables, source_version

_STORED: dict = {}


def rating_store(spark: SparkSession, data_dir: str, cfg: RatingConfig = DEFAULT) -> LedgerStore:
    """Ledgers and states of a data folder, replayed once per session, config and state of its files."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), source_version(spark, data_dir), cfg)
    if key not in _STORED:
        store = LedgerStore(spark, new_work_dir(spark, "ratings"), cfg)
        store.replace(rating_replay(spark, load_tables(spark, data_dir), cfg))
        _STORED[key] = store.folder
    return LedgerStore(spark, _STORED[key], cfg)


def replayed_ledgers(spark: SparkSession, data_dir: str, cfg: RatingConfig = DEFAULT) -> DataFrame:
    """Both ledgers of a data folder.

    Every report reads ledgers; replaying them per report would repeat the
    sequential part of the work, so the stored table is reused.
    """
    return rating_store(spark, data_dir, cfg).ledgers()
