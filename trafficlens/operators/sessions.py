"""Sessions of a client's requests, separated by idle time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Requests this far apart belong to different sessions.
SESSION_IDLE = "INTERVAL 30 MINUTES"


def session_starts(halves: DataFrame) -> DataFrame:
    """The session that each half hour of a client belongs to, by its first request.

    ``halves`` has ``client_ip, half_hour`` and the ``first`` and ``last`` request
    in it.  Requests of one half hour of the clock are never 30 minutes apart,
    so a session begins with the first request of a half hour.
    """
    in_order = Window.partitionBy("client_ip").orderBy("half_hour")
    goes_on = F.col("first") < F.lag("last").over(in_order) + F.expr(SESSION_IDLE)
    return halves.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("first"))).select(
        F.col("client_ip").alias("_client"), F.col("half_hour").alias("_half_hour"),
        F.last("start", ignorenulls=True).over(in_order).alias("session_start"))


def same_half_hour() -> Column:
    """Joins rows with ``client_ip`` and ``half_hour`` to their session."""
    return F.col("client_ip").eqNullSafe(F.col("_client")) & F.col("half_hour").eqNullSafe(F.col("_half_hour"))
