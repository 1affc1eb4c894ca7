"""Analytics over current results: winners, careers, seasons, teammates, circuits.

"Current results" are, per resultId, the row from its latest delivery (see
:mod:`paddock.operators.latest`). Most reports keep only results whose race
exists and take the season from the race.

Every aggregation here groups by ids and runs as partial plus final hash
aggregation, so a hot key (one driver holds about a tenth of all rows) is
pre-aggregated map-side before any shuffle. Windows are only used over
already-aggregated rows or over groups bounded by one race or one season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import age_in_years, decade_of, full_name
from paddock.operators.latest import current_results, with_race
from paddock.sources.tables import job, load


def _points0():
    return F.coalesce(F.col("points"), F.lit(0.0)).cast("double")


def _kept(results: DataFrame, races: DataFrame, *race_columns: str) -> DataFrame:
    return with_race(current_results(results), races, *race_columns)


def _calendar():
    """Calendar order of races: by date (unknown dates last), then race id."""
    return [F.col("date").asc_nulls_last(), F.col("raceId").asc()]


def _calendar_key():
    """A struct that sorts races in calendar order, unknown dates last."""
    return F.struct(F.col("date").isNull().alias("undated"), F.col("date"), F.col("raceId"))


# -- winners and seasons ------------------------------------------------------

def race_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every current result classified first in an existing race; ties all listed."""
    cur = _kept(results, races, "year", "date", "name")
    return cur.where(F.col("position") == 1).select(
        F.col("raceId").alias("race_id"), F.col("resultId").alias("result_id"),
        F.col("year").alias("race_year"), F.col("date").alias("race_date"),
        F.col("name").alias("race_name"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "points")


def season_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's cumulative season points race by race, in calendar order.

    Points are first summed per (race, driver); the running sum then runs over
    one driver's races of one season, a group bounded by the season calendar.
    """
    cur = _kept(results, races, "year", "date").where(F.col("driverId").isNotNull())
    per_race = cur.groupBy("year", "raceId", "date", "driverId").agg(
        F.sum(_points0()).alias("race_points"))
    w = (Window.partitionBy("year", "driverId").orderBy(*_calendar())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.select(
        F.col("year").alias("race_year"), F.col("raceId").alias("race_id"),
        F.col("date").alias("race_date"), F.col("driverId").alias("driver_id"), "race_points",
        F.sum("race_points").over(w).alias("cumulative_points"),
        F.count(F.lit(1)).over(w).alias("races_so_far"))


def constructor_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's share of all points scored in the season."""
    cur = _kept(results, races, "year").where(F.col("constructorId").isNotNull())
    team = cur.groupBy("year", "constructorId").agg(F.sum(_points0()).alias("team_points"))
    season_total = team.groupBy("year").agg(F.sum("team_points").alias("season_points"))
    return team.join(season_total.withColumnRenamed("year", "_year"), F.expr("year <=> _year")).select(
        F.col("year").alias("race_year"), F.col("constructorId").alias("constructor_id"),
        "team_points", "season_points",
        F.when(F.col("season_points") != 0, F.col("team_points") / F.col("season_points"))
        .alias("share"))


def constructor_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's cumulative season points after every race, with its standing.

    A team appears from its first race of the season on, at every later race of
    that season, whether or not it scored there. Standing = 1 + number of teams
    of the season with more cumulative points after that race.
    """
    cur = _kept(results, races, "year").where(F.col("constructorId").isNotNull())
    # Calendar position of a race as a comparable key; no window over a season.
    order = races.select("raceId", "year", _calendar_key().alias("ord"))
    scored = (cur.groupBy("raceId", "constructorId").agg(F.sum(_points0()).alias("pts"))
              .join(order, "raceId"))
    first = scored.groupBy("year", "constructorId").agg(F.min("ord").alias("first_ord"))
    grid = (order.join(first.withColumnRenamed("year", "_year"), F.expr("year <=> _year"))
            .where(F.col("ord") >= F.col("first_ord"))
            .select("year", "raceId", "ord", "constructorId"))
    filled = grid.join(scored.select("raceId", "constructorId", "pts"),
                       ["raceId", "constructorId"], "left")
    cum_w = (Window.partitionBy("year", "constructorId").orderBy("ord")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = filled.withColumn("cumulative_points",
                            F.sum(F.coalesce("pts", F.lit(0.0))).over(cum_w))
    standing = F.rank().over(Window.partitionBy("raceId").orderBy(F.col("cumulative_points").desc()))
    return cum.select(F.col("year").alias("race_year"), F.col("raceId").alias("race_id"),
                      F.col("constructorId").alias("constructor_id"), "cumulative_points",
                      standing.alias("standing"))


# -- careers ------------------------------------------------------------------

def _career_counts(cur: DataFrame, key: str) -> DataFrame:
    pos = F.col("position")
    return cur.groupBy(key).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, 3)).alias("podiums"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.sum(_points0()).alias("points"),
        F.countDistinct("year").alias("seasons"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def driver_career_summary(drivers: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Entries, wins, podiums, poles, points and active seasons of every driver,
    drivers without results included with zero counts."""
    stats = _career_counts(_kept(results, races, "year"), "driverId")
    out = drivers.select("driverId", full_name("name.forename", "name.surname").alias("driver_name")) \
        .join(stats, "driverId", "left")
    return out.select(
        F.col("driverId").alias("driver_id"), "driver_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entries", "wins", "podiums", "poles")],
        F.coalesce("points", F.lit(0.0)).alias("points"), "first_year", "last_year")


def constructor_career_summary(constructors: DataFrame, results: DataFrame,
                               races: DataFrame) -> DataFrame:
    """Entries, wins, podiums, points and seasons of every team (a repeated identical
    team row counts once), teams without results included."""
    stats = _career_counts(_kept(results, races, "year"), "constructorId")
    teams = constructors.groupBy("constructorId").agg(F.min("name").alias("name"))
    out = teams.join(stats, "constructorId", "left")
    return out.select(
        F.col("constructorId").alias("constructor_id"), "name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entries", "wins", "podiums")],
        F.coalesce("points", F.lit(0.0)).alias("points"),
        F.coalesce("seasons", F.lit(0)).cast("long").alias("seasons"), "first_year", "last_year")


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each winning driver's longest run of consecutive winning starts.

    Starts are (driver, race) pairs in calendar order across seasons. Runs are
    found per (driver, season) with the gaps-and-islands method, and runs that
    touch a season boundary are then chained across the driver's consecutive
    seasons with starts, so no window ever spans a whole career: a driver
    entered in every race is split into one group per season.
    """
    cur = _kept(results, races, "date").where(F.col("driverId").isNotNull())
    starts = cur.groupBy("driverId", "raceId", "date").agg(
        F.max(F.col("position") == 1).alias("won"))
    # Blocks are calendar years of the race date (undated races form a last block),
    # so blocks in order and starts in order within blocks give calendar order.
    starts = (starts.withColumn("won", F.coalesce("won", F.lit(False)))
              .withColumn("year", F.coalesce(F.year("date"), F.lit(1 << 30))))
    in_season = Window.partitionBy("driverId", "year").orderBy(*_calendar())
    s = (starts.withColumn("idx", F.row_number().over(in_season))
         .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("driverId", "year"))))
    wins = s.where("won").withColumn(
        "grp", F.col("idx") - F.row_number().over(in_season))
    runs = wins.groupBy("driverId", "year", "grp").agg(
        F.count(F.lit(1)).alias("length"),
        F.min(F.struct("idx", "raceId")).getField("raceId").alias("start_race"),
        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"), F.first("n").alias("n"))
    runs = runs.withColumn("at_start", F.col("first_idx") == 1) \
        .withColumn("at_end", F.col("last_idx") == F.col("n"))
    # Seasons with starts, in order, to chain boundary runs across seasons.
    seasons = starts.select("driverId", "year").distinct()
    seasons = seasons.withColumn(
        "season_no", F.row_number().over(Window.partitionBy("driverId").orderBy("year")))
    runs = runs.join(seasons.select("driverId", "year", "season_no"), ["driverId", "year"])
    # A chain links a run ending a season to the run starting the next season.
    # Whole-season runs are both; inner runs stand alone.
    boundary = runs.where(F.col("at_start") | F.col("at_end"))
    bw = Window.partitionBy("driverId").orderBy("season_no", "first_idx")
    linked = boundary.withColumn("prev_end", F.lag("at_end").over(bw)) \
        .withColumn("prev_season", F.lag("season_no").over(bw))
    continues = (F.col("at_start") & F.coalesce(F.col("prev_end"), F.lit(False))
                 & (F.col("prev_season") == F.col("season_no") - 1))
    chained = linked.withColumn("chain", F.sum(F.when(continues, 0).otherwise(1)).over(
        bw.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chains = chained.groupBy("driverId", "chain").agg(
        F.sum("length").alias("length"),
        F.min(F.struct("season_no", "first_idx", "start_race")).getField("start_race")
        .alias("start_race"),
        F.min(F.struct("season_no", "first_idx")).alias("pos"))
    inner = runs.where(~(F.col("at_start") | F.col("at_end"))).select(
        "driverId", "length", "start_race", F.struct("season_no", "first_idx").alias("pos"))
    all_runs = chains.select("driverId", "length", "start_race", "pos").unionByName(inner)
    best = all_runs.groupBy("driverId").agg(
        F.max(F.struct("length", F.struct(-F.col("pos.season_no"), -F.col("pos.first_idx")),
                       "start_race")).alias("b"))
    totals = starts.groupBy("driverId").agg(F.count_if("won").alias("total_wins"))
    return best.join(totals, "driverId").select(
        F.col("driverId").alias("driver_id"), "total_wins",
        F.col("b.length").alias("longest_streak"),
        F.col("b.start_race").alias("streak_start_race_id"))


def driver_team_spells(results: DataFrame, races: DataFrame) -> DataFrame:
    """Continuous runs of seasons with the same main team.

    The main team of a season is the one with most current results (ties to the
    smallest id). A spell breaks on a team change or a season without results.
    """
    cur = _kept(results, races, "year").where(
        F.col("driverId").isNotNull() & F.col("constructorId").isNotNull())
    per_team = cur.groupBy("driverId", "year", "constructorId").agg(F.count(F.lit(1)).alias("n"))
    main = per_team.groupBy("driverId", "year").agg(
        F.max(F.struct("n", (-F.col("constructorId")).alias("neg_id"))).alias("best"))
    main = main.select("driverId", "year", (-F.col("best.neg_id")).alias("constructorId"))
    w = Window.partitionBy("driverId").orderBy("year")
    new_spell = ((F.lag("year").over(w) != F.col("year") - 1)
                 | (F.lag("constructorId").over(w) != F.col("constructorId"))
                 | F.lag("year").over(w).isNull())
    spells = main.withColumn("spell", F.sum(F.when(new_spell, 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spells.groupBy("driverId", "spell").agg(
        F.first("constructorId").alias("constructor_id"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"), F.count(F.lit(1)).alias("seasons"),
    ).select(F.col("driverId").alias("driver_id"), "constructor_id", "first_year", "last_year",
             "seasons")


def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each winning driver's first win (by date, then race id) and age that day."""
    wins = _kept(results, races, "date").where(F.col("position") == 1)
    wins = wins.join(drivers.select("driverId", "dob"), "driverId", "inner")
    first = wins.groupBy("driverId", "dob").agg(F.min(_calendar_key()).alias("f"))
    return first.select(
        F.col("driverId").alias("driver_id"), F.col("f.raceId").alias("race_id"),
        F.col("f.date").alias("race_date"), "dob",
        age_in_years("dob", F.col("f.date")).alias("age_years"))


def nationality_points_by_decade(results: DataFrame, races: DataFrame,
                                 drivers: DataFrame) -> DataFrame:
    """Points, wins and active drivers per driver nationality and decade."""
    cur = _kept(results, races, "year").join(drivers.select("driverId", "nationality"),
                                             "driverId", "inner")
    return cur.groupBy(decade_of("year").alias("decade"), "nationality").agg(
        F.sum(_points0()).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.countDistinct("driverId").alias("drivers"))


def driver_season_consistency(results: DataFrame, races: DataFrame) -> DataFrame:
    """Spread of each driver's finishing positions within a season (two finishes or more)."""
    cur = _kept(results, races, "year").where(
        F.col("driverId").isNotNull() & F.col("position").isNotNull())
    agg = cur.groupBy("year", "driverId").agg(
        F.count(F.lit(1)).alias("finishes"), F.avg("position").alias("mean_position"),
        F.stddev_samp("position").alias("stddev_position"),
        F.min("position").alias("best_position"), F.max("position").alias("worst_position"))
    return agg.where(F.col("finishes") >= 2).select(
        F.col("year").alias("race_year"), F.col("driverId").alias("driver_id"), "finishes",
        "mean_position", "stddev_position", "best_position", "worst_position")


def dnf_rate_by_constructor(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of a team's entries per season that were not classified."""
    cur = _kept(results, races, "year").where(F.col("constructorId").isNotNull())
    agg = cur.groupBy("year", "constructorId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position").isNull()).alias("not_classified"))
    return agg.select(F.col("year").alias("race_year"),
                      F.col("constructorId").alias("constructor_id"), "entries", "not_classified",
                      (F.col("not_classified") / F.col("entries")).alias("rate"))


def grid_vs_finish(results: DataFrame) -> DataFrame:
    """Places gained from grid to finish for every classified result off the grid."""
    cur = current_results(results).where(F.col("position").isNotNull() & (F.col("grid") > 0))
    return cur.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                      F.col("driverId").alias("driver_id"), "grid", "position",
                      (F.col("grid") - F.col("position")).alias("places_gained"))


def driver_points_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's starts, wins, points and best finish at each circuit."""
    cur = _kept(results, races, "circuitId").where(
        F.col("circuitId").isNotNull() & F.col("driverId").isNotNull())
    return cur.groupBy("driverId", "circuitId").agg(
        F.countDistinct("raceId").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.sum(_points0()).alias("points"),
        F.min("position").alias("best_position"),
    ).withColumnRenamed("driverId", "driver_id").withColumnRenamed("circuitId", "circuit_id")


def pole_to_win_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """How often the pole sitter (grid 1) also won, per circuit."""
    cur = _kept(results, races, "circuitId").where(F.col("circuitId").isNotNull())
    per_race = cur.groupBy("circuitId", "raceId").agg(
        F.max(F.col("grid") == 1).alias("has_pole"),
        F.max((F.col("grid") == 1) & (F.col("position") == 1)).alias("pole_win"))
    agg = per_race.where("has_pole").groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("races_with_pole"),
        F.count_if(F.col("pole_win")).alias("pole_wins"))
    return agg.select(F.col("circuitId").alias("circuit_id"), "races_with_pole", "pole_wins",
                      (F.col("pole_wins") / F.col("races_with_pole")).alias("conversion"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """How often each of two teammates finished ahead of the other, per season.

    Pairs are formed inside one (race, team), a group of two or three entries.
    """
    cur = _kept(results, races, "year").where(
        F.col("driverId").isNotNull() & F.col("constructorId").isNotNull())
    entry = cur.groupBy("year", "raceId", "constructorId", "driverId").agg(
        F.min("positionOrder").alias("po"))
    a, b = entry.alias("a"), entry.alias("b")
    pairs = a.join(b, (F.col("a.raceId") == F.col("b.raceId"))
                   & (F.col("a.constructorId") == F.col("b.constructorId"))
                   & (F.col("a.driverId") < F.col("b.driverId")))
    return pairs.groupBy(
        F.col("a.year").alias("race_year"), F.col("a.constructorId").alias("constructor_id"),
        F.col("a.driverId").alias("driver_a"), F.col("b.driverId").alias("driver_b"),
    ).agg(F.count(F.lit(1)).alias("races"),
          F.count_if(F.col("a.po") < F.col("b.po")).alias("a_ahead"),
          F.count_if(F.col("b.po") < F.col("a.po")).alias("b_ahead"))


def circuit_summary(circuits: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Races hosted, first and last season and distinct winners of every circuit.

    Name and country come from each circuit's latest delivery.
    """
    latest = circuits.groupBy("circuitId").agg(
        F.max(F.struct("file_date", "name", "country")).alias("c"))
    hosted = races.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("races"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))
    winners = (_kept(results, races, "circuitId").where(F.col("position") == 1)
               .groupBy("circuitId").agg(F.countDistinct("driverId").alias("distinct_winners")))
    out = latest.join(hosted, "circuitId", "left").join(winners, "circuitId", "left")
    return out.select(
        F.col("circuitId").alias("circuit_id"), F.col("c.name").alias("name"),
        F.col("c.country").alias("country"), F.coalesce("races", F.lit(0)).cast("long").alias("races"),
        "first_year", "last_year",
        F.coalesce("distinct_winners", F.lit(0)).cast("long").alias("distinct_winners"))


# -- jobs over captured raw tables ---------------------------------------------



race_winners_job = job(race_winners, "results", "races")
season_points_progression_job = job(season_points_progression, "results", "races")
constructor_points_share_job = job(constructor_points_share, "results", "races")
constructor_points_progression_job = job(constructor_points_progression, "results", "races")
driver_career_summary_job = job(driver_career_summary, "drivers", "results", "races")
constructor_career_summary_job = job(constructor_career_summary, "constructors", "results", "races")
win_streaks_job = job(win_streaks, "results", "races")
driver_team_spells_job = job(driver_team_spells, "results", "races")
driver_age_at_first_win_job = job(driver_age_at_first_win, "results", "races", "drivers")
nationality_points_by_decade_job = job(nationality_points_by_decade, "results", "races", "drivers")
driver_season_consistency_job = job(driver_season_consistency, "results", "races")
dnf_rate_by_constructor_job = job(dnf_rate_by_constructor, "results", "races")
grid_vs_finish_job = job(grid_vs_finish, "results")
driver_points_by_circuit_job = job(driver_points_by_circuit, "results", "races")
pole_to_win_by_circuit_job = job(pole_to_win_by_circuit, "results", "races")
teammate_head_to_head_job = job(teammate_head_to_head, "results", "races")
circuit_summary_job = job(circuit_summary, "circuits", "races", "results")
