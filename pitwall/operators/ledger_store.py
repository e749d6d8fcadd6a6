"""Stored ledgers that grow in layers, with rating states to go on from.

Each commit adds one layer: the ledger rows it rated, and the state of every entity at
the end of each era (a few seasons) in them. A manifest with one row for each
league and layer says from which period until which one a layer's rows count. Rating a
league anew from some period cuts its older layers there and leaves their files, and all
files of other leagues, as they are.

To go on from a period, the manifest names the last stored state before it. Only
ledger rows between that state and the period are read, from the folders of their eras.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RatingConfig
from pitwall.operators.fold import LEDGER_SCHEMA
from pitwall.operators.prepare import LEDGER_COLUMNS
from pitwall.session import new_work_dir
from pitwall.sources import commits

#: Seasons between two stored states.
ERA = 5
#: A league with this many layers is written whole when it is next rated.
MAX_LAYERS = 16

_PERIOD = "struct<season:int,round:int>"
_PLACED = "era int, layer string"
_STATE = "kind string, league_id int, entity_id string, season int, round int, contest_id bigint, rating double, rated boolean"
_MANIFEST = f"league_id int, layer string, start {_PERIOD}, stop {_PERIOD}, marks array<{_PERIOD}>"
STATE_COLUMNS = [c.split()[0] for c in _STATE.split(", ")]


def period(season: str | Column = "season", round_: str | Column = "round") -> Column:
    """A league's clock: seasons and rounds compare as one value."""
    col = lambda c: F.col(c) if isinstance(c, str) else c
    return F.struct(col(season).cast("int").alias("season"), col(round_).cast("int").alias("round"))


def _era(season: Column) -> Column:
    return (F.ceil(season / ERA) * ERA).cast("int")


def _latest(rows: DataFrame) -> DataFrame:
    """The newest of each entity's states."""
    values = F.max_by(F.struct(*STATE_COLUMNS[3:]), F.struct("season", "round", "contest_id")).alias("_s")
    return rows.groupBy(*STATE_COLUMNS[:3]).agg(values).select(*STATE_COLUMNS[:3], "_s.*")


def as_states(ledgers: DataFrame, cfg: RatingConfig = DEFAULT) -> DataFrame:
    """Ledger rows as the states they leave: an unrated row resets its entity, or leaves it alone if ``cfg`` says so."""
    rows = ledgers if cfg.reset_on_gap else ledgers.where("rating is not null")
    rated = F.col("rating").isNotNull()
    return rows.withColumns({"rating": F.coalesce("rating", F.lit(cfg.initial)), "rated": rated}).select(*STATE_COLUMNS)


class LedgerStore:
    """Both ledgers of all leagues under one folder."""

    def __init__(self, spark: SparkSession, folder: str, cfg: RatingConfig = DEFAULT):
        self.spark, self.folder, self.cfg = spark, folder, cfg

    # Reading ----------------------------------------------------------------

    def version(self) -> int:
        """Number of the newest commit, -1 before the first."""
        found = commits.newest(self.spark, self.folder)
        return int(found[0]) if found else -1

    def manifest(self) -> DataFrame:
        found = commits.newest(self.spark, self.folder)
        if found is None:
            return self.spark.createDataFrame([], _MANIFEST)
        return self.spark.read.schema(_MANIFEST).parquet(found[1])

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, {_PLACED}").parquet(f"{self.folder}/{table}")

    def _rows(self, manifest: DataFrame) -> DataFrame:
        """Ledger rows that count, with their era."""
        bounds = manifest.select("league_id", "layer", "start", "stop")
        now = period()
        rows = self._read("ledgers", LEDGER_SCHEMA).join(bounds, ["league_id", "layer"])
        return rows.where((now >= F.col("start")) & (F.col("stop").isNull() | (now < F.col("stop"))))

    def ledgers(self) -> DataFrame:
        """Both ledgers as of the newest commit."""
        manifest = self.manifest()
        layers = manifest.agg(F.count_distinct("layer"), F.max("layer"), F.count("stop")).first()
        if layers[0] == 0:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        if layers[0] == 1 and layers[2] == 0:  # nothing was cut: all rows of the layer count
            return self._read("ledgers", LEDGER_SCHEMA).where(F.col("layer") == layers[1]).select(*LEDGER_COLUMNS)
        return self._rows(manifest).select(*LEDGER_COLUMNS)

    def _marks(self) -> DataFrame:
        """(league_id, layer, mark): each period after which a state is stored that still counts."""
        marks = self.manifest().select("league_id", "layer", "stop", F.explode("marks").alias("mark"))
        return marks.where(F.col("stop").isNull() | (F.col("mark") < F.col("stop"))).drop("stop")

    def last_periods(self) -> DataFrame:
        """(league_id, season, round) of each league's last rated period."""
        return self._marks().groupBy("league_id").agg(F.max("mark").alias("_m")).select("league_id", "_m.*")

    def state(self) -> DataFrame:
        """What each entity carries into its next contest, with the row it comes from."""
        last = self._marks().groupBy("league_id").agg(F.max(F.struct("mark", "layer")).alias("_m")).select("league_id", "_m.*")
        return self._stored(last)

    def _stored(self, chosen: DataFrame) -> DataFrame:
        """The states of each league after ``mark`` in ``layer``."""
        if chosen.isEmpty():
            return self.spark.createDataFrame([], _STATE)
        eras = chosen.agg(F.collect_set(_era(F.col("mark.season")))).first()[0]  # a few numbers
        states = self._read("states", f"{_STATE}, mark {_PERIOD}").where(F.col("era").isin(eras))
        return states.join(chosen.select("league_id", "layer", "mark"), ["league_id", "layer", "mark"]).select(*STATE_COLUMNS)

    def state_before(self, frontier: DataFrame) -> DataFrame:
        """The state each league of ``frontier`` (league_id, season, round) had before that period.

        Starts from the last state stored before it. If every league has one, no ledger row
        of an earlier era is read.
        """
        if self.version() < 0:
            return self.spark.createDataFrame([], _STATE)
        limits = frontier.select("league_id", period().alias("_limit"))
        marks = self._marks().join(limits, "league_id").where(F.col("mark") < F.col("_limit"))
        chosen = marks.groupBy("league_id").agg(F.max(F.struct("mark", "layer")).alias("_m"))
        chosen = limits.join(chosen, "league_id", "left").select("league_id", "_limit", "_m.*")
        chosen = _written(chosen, "states-before")
        stored = self._stored(chosen.where("mark is not null"))
        first = chosen.agg(F.min(F.coalesce(_era(F.col("mark.season")), F.lit(0)))).first()[0]
        rows = self._rows(self.manifest()).where(F.col("era") >= (first or 0))
        since = rows.join(chosen.select("league_id", "mark", "_limit"), "league_id")
        since = since.where((F.col("mark").isNull() | (period() > F.col("mark"))) & (period() < F.col("_limit")))
        return _latest(stored.unionByName(as_states(since, self.cfg)))

    # Writing ----------------------------------------------------------------

    def replace(self, ledgers: DataFrame) -> None:
        """Make ``ledgers`` the whole content; earlier versions stay on disk until their readers are done."""
        self._commit(ledgers, None, None, self.version() + 1)

    def extend(self, fresh: DataFrame, frontier: DataFrame, seeds: DataFrame, version: int | None = None) -> None:
        """Put ``fresh`` ledger rows in place of each league's rows from ``frontier`` on.

        ``seeds`` is the state before them, as ``state_before`` returns it. ``version`` must
        be greater than all before; by default it is the next number.
        """
        self._commit(fresh, frontier, seeds, self.version() + 1 if version is None else version)

    def _commit(self, rows: DataFrame, frontier: DataFrame | None, seeds: DataFrame | None, version: int) -> None:
        layer = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        manifest = self.manifest() if frontier is not None else self.spark.createDataFrame([], _MANIFEST)
        rows = rows.select(*LEDGER_COLUMNS)
        begin = period(F.lit(0), F.lit(0))
        if frontier is None:
            cuts = None
        else:
            worn = manifest.groupBy("league_id").count().where(F.col("count") >= MAX_LAYERS).select("league_id", F.lit(True).alias("_worn"))
            cuts = frontier.select("league_id", period().alias("_cut")).join(worn, "league_id", "left")
            cuts = _written(cuts.withColumn("_worn", F.coalesce("_worn", F.lit(False))), "cuts")
            whole = cuts.where("_worn")
            if not whole.isEmpty():
                older = self._rows(manifest).join(whole, "league_id").where(period() < F.col("_cut"))
                rows = rows.unionByName(older.select(*LEDGER_COLUMNS))
                seeds = seeds.join(whole, "league_id", "left_anti")
        rows = rows.withColumn("era", _era(F.col("season")))
        _by_size(rows, "kind", "era").write.partitionBy("kind", "era").parquet(f"{self.folder}/ledgers/layer={layer}")
        rows = self._read("ledgers", LEDGER_SCHEMA).where(F.col("layer") == layer)
        marks = _written(rows.groupBy("league_id", "era").agg(F.max(period()).alias("mark")), "marks")
        states = self._states(rows, marks, seeds)
        _by_size(states, "era").write.partitionBy("era").parquet(f"{self.folder}/states/layer={layer}")
        own = marks.groupBy("league_id").agg(F.sort_array(F.collect_list("mark")).alias("marks"))  # one mark for each era
        if cuts is None:
            fresh, kept = own.withColumn("start", begin), manifest
        else:
            start = F.when(F.col("_worn"), begin).otherwise(F.col("_cut"))
            fresh = cuts.select("league_id", start.alias("start")).join(own, "league_id")
            stop = F.least("stop", "_cut")  # skips nulls
            kept = manifest.join(cuts, "league_id", "left").withColumn("stop", stop)
            kept = kept.where("(_worn is null or not _worn) and (stop is null or start < stop)").drop("_cut", "_worn")
        fresh = fresh.withColumns({"layer": F.lit(layer), "stop": F.lit(None).cast(_PERIOD)})
        columns = ["league_id", "layer", "start", "stop", "marks"]
        path = f"{self.folder}/manifests/{layer}"
        kept.select(*columns).unionByName(fresh.select(*columns)).coalesce(1).write.parquet(path)
        commits.commit(self.spark, self.folder, f"{version:012d}", path)

    def _states(self, rows: DataFrame, marks: DataFrame, seeds: DataFrame | None) -> DataFrame:
        """The state of every entity after each mark: its newest row so far, or else its seed."""
        last = as_states(rows, self.cfg).withColumn("era", _era(F.col("season")))
        values = F.max_by(F.struct(*STATE_COLUMNS[3:]), F.struct("season", "round", "contest_id")).alias("_s")
        last = last.groupBy(*STATE_COLUMNS[:3], "era").agg(values)
        if seeds is not None:
            last = last.unionByName(seeds.select(*STATE_COLUMNS[:3], F.lit(0).alias("era"), F.struct(*STATE_COLUMNS[3:]).alias("_s")))
        until = F.lead("era").over(Window.partitionBy(*STATE_COLUMNS[:3]).orderBy("era"))
        last = last.withColumn("_until", until).withColumnRenamed("era", "_since")
        held = last.join(marks, "league_id").where("era >= _since and (_until is null or era < _until)")
        return held.select(*STATE_COLUMNS[:3], "_s.*", "mark", "era")


def _by_size(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt by ``columns``; Spark joins small partitions and splits large ones."""
    return rows.hint("rebalance", *columns)


def _written(rows: DataFrame, label: str) -> DataFrame:
    """A small table that several steps read: at most a few rows for each league."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
