"""Spells in which a zone keeps losing cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.flow import WINDOW_LENGTH, net_flow


def shortage_spells(events: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Longest unbroken runs of adjoining windows in which a zone's net flow is below zero, the null zone included.

    `events` are flow events. Losing windows are numbered per zone; within a run, a window's end lies as many
    lengths after the run's first as its number does, so (start minus number lengths) names the run.
    """
    losing = net_flow(events, length, length).where("taxi_net_flow < 0")
    turn = F.row_number().over(Window.partitionBy("zone_id").orderBy("window_start"))
    micros = F.unix_micros("window_start")
    run = micros - turn * (F.unix_micros("window_end") - micros)
    return losing.withColumn("_run", run).groupBy("zone_id", "_run").agg(
        F.min("window_start").alias("spell_start"), F.max("window_end").alias("spell_end"),
        F.count("*").alias("window_count"), (-F.sum("taxi_net_flow")).alias("cars_lost")).drop("_run")
