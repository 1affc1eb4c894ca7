"""Driver skill apart from the car, by a sparse least-squares fit over all race results.

Every driver and every car (a team in a season) has an effect, and an entry's score is
their sum. The fit is regularised, so it has one solution. Entries are first added up per driver
and car. The drivers' effects follow from the cars', which leaves one equation per car; these are solved by
preconditioned conjugate gradients, whose vectors are tables keyed by car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.latest import current_results, with_race
from paddock.session import shared_dir
from paddock.sources.tables import load

TOLERANCE, MAX_STEPS = 1e-9, 500


def entry_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """``driver``, ``car`` and ``score`` of every current, placed entry: the share of the race's other
    entries that it beat, less a half. Races with one entry have no score."""
    race = Window.partitionBy("raceId")
    placed = with_race(current_results(results), races, "year").where(
        "driverId IS NOT NULL AND constructorId IS NOT NULL AND positionOrder IS NOT NULL")
    others = F.count("*").over(race) - 1
    level = F.count("*").over(Window.partitionBy("raceId", "positionOrder")) - 1
    beaten = others - level - (F.rank().over(race.orderBy("positionOrder")) - 1)
    return (placed.select(F.col("driverId").alias("driver"), F.struct("constructorId", F.coalesce("year", F.lit(-1))).cast("string").alias("car"),
                          others.alias("others"), (beaten + level / 2).alias("beaten"))
            .where("others > 0").select("driver", "car", (F.col("beaten") / F.col("others") - 0.5).alias("score")))


def additive_effects(scores: DataFrame) -> DataFrame:
    """``driver``, ``effect`` and ``entries``: the drivers' part of the fit.

    Minimises the squares of score - driver - car over all entries plus the squares of all effects.
    """
    shared_dir(scores.sparkSession)
    pairs = scores.groupBy("driver", "car").agg(F.count("*").alias("n"), F.sum("score").alias("sum")).checkpoint()
    drivers = pairs.groupBy("driver").agg(F.sum("n").alias("entries"), F.sum("sum").alias("total"))

    def driver_means(vector: DataFrame, column: str) -> DataFrame:
        """Per driver, the weighted sum of a car vector over the driver's entries, shrunk."""
        return pairs.join(vector.select("car", column), "car").groupBy("driver").agg(
            (F.sum(F.col("n") * F.col(column)) / (F.sum("n") + 1)).alias("mean"))

    # Right-hand side: what is left of the cars' scores when the drivers alone explain them.
    alone = drivers.select("driver", (F.col("total") / (F.col("entries") + 1)).alias("mean"))
    start = pairs.join(alone, "driver").groupBy("car").agg(
        (F.sum("n") + 1.0).alias("weight"), F.sum(F.col("sum") - F.col("n") * F.col("mean")).alias("r"))
    state = start.select("car", "weight", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("weight")).alias("p")).checkpoint()
    size = first = state.agg(F.sum(F.col("r") * F.col("p"))).first()[0] or 0.0
    for _ in range(MAX_STEPS):
        if size <= TOLERANCE ** 2 * first:
            break
        back = pairs.join(driver_means(state, "p"), "driver").groupBy("car").agg(F.sum(F.col("n") * F.col("mean")).alias("back"))
        state = state.join(back, "car").withColumn("q", F.col("weight") * F.col("p") - F.col("back")).checkpoint()
        r, p, q, w = (F.col(c) for c in ("r", "p", "q", "weight"))
        size, pq, rq, qq = state.agg(F.sum(r * r / w), F.sum(p * q), F.sum(r * q / w), F.sum(q * q / w)).first()
        step = size / pq
        # The next residual's size follows from sums already known, which saves a pass; it is measured anew in the next step.
        after = max(size - 2 * step * rq + step * step * qq, 0.0)
        rest = r - step * q
        state = state.select("car", "weight", (F.col("x") + step * p).alias("x"), rest.alias("r"),
                             (rest / w + after / size * p).alias("p"))
        size = after
    else:
        raise RuntimeError(f"no solution within {MAX_STEPS} steps")
    return drivers.join(driver_means(state, "x"), "driver").select(
        "driver", (F.col("total") / (F.col("entries") + 1) - F.col("mean")).alias("effect"), "entries")


def driver_skill(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver, the share of a field expected to be beaten in an average car, and the entries it rests on."""
    return additive_effects(entry_scores(results, races)).select(
        F.col("driver").alias("driver_id"), (F.col("effect") + 0.5).alias("skill"), "entries")


def driver_skill_net_of_car_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates drivers apart from their cars over all seasons."""
    return driver_skill(*load(spark, tables_dir, "results", "races"))
