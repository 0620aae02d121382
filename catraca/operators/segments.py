"""Segments of riders who travel at similar hours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catraca.lineage import cut_lineage
from catraca.operators.cards import card_taps


def hour_profiles(records: DataFrame) -> DataFrame:
    """(cartao, taps, profile): each card's taps, and the shares of them in the 24 hours of the day.

    Taps of a card at one time count once. Only counts per hour meet in one task, however many taps a card has.
    """
    taps = card_taps(records).select("cartao", "at").distinct().groupBy("cartao", F.hour("at").alias("hour")).agg(F.count("*").alias("n"))
    hours = [F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)) for h in range(24)]
    counted = taps.groupBy("cartao").agg(F.sum("n").alias("taps"), F.array(*hours).alias("hours"))
    return counted.select("cartao", "taps", F.transform("hours", lambda n: n / F.col("taps")).alias("profile"))


def rider_segments(cards: DataFrame, segments: int = 4, starts: int = 5) -> DataFrame:
    """``cards`` (cartao, taps, profile) with their ``segment``, from 1, the one with the most cards.

    The cards are divided into at most ``segments`` groups whose profiles lie close to their mean, by k-means from several ``starts``, the best of which
    counts. Equal profiles count as one with a weight and lie in a fixed order, so a rerun gives the same segments. No cards give no rows.
    """
    cards = cut_lineage(cards)
    if cards.isEmpty():
        return cards.withColumn("segment", F.lit(None).cast("int"))
    partitions = int(cards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    profiles = cards.groupBy("profile").agg(F.count("*").cast("double").alias("cards")).repartition(partitions, "profile").sortWithinPartitions("profile")
    points = profiles.select(array_to_vector("profile").alias("features"), "cards").cache()
    # The default solver fails where it finds fewer distinct means than segments.
    models = [KMeans(k=segments, seed=seed, weightCol="cards", maxIter=50, solver="row").fit(points) for seed in range(starts)]
    points.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = cut_lineage(best.transform(cards.withColumn("features", array_to_vector("profile"))).drop("features"))
    sizes = placed.groupBy("prediction").agg(F.count("*").alias("cards"))
    ranks = sizes.select("prediction", F.row_number().over(Window.orderBy(F.desc("cards"), "prediction")).alias("segment"))
    return placed.join(F.broadcast(ranks), "prediction").drop("prediction")


def segment_profiles(cards: DataFrame) -> DataFrame:
    """(segment, cards, profile): each segment's number of cards and the mean of their profiles."""
    means = F.array(*[F.avg(F.get("profile", F.lit(h))) for h in range(24)])
    return cards.groupBy("segment").agg(F.count("*").alias("cards"), means.alias("profile"))
