"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is shipped to every task only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small; otherwise unchanged,
    leaving a shuffle join (and adaptive execution) to handle it."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones with a real borough: drops 'Unknown' (ids 264, 265) and null boroughs."""
    return zones.where(F.col("borough") != "Unknown")


def with_zones(trips: DataFrame, zones: DataFrame, how: str = "inner",
               pickup_col: str = "pickup_locationid", dropoff_col: str = "dropoff_locationid",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Adds pickup_borough, pickup_zone, dropoff_borough and dropoff_zone.

    ``zones`` must have ``locationid``, ``borough`` and ``zone``. ``inner`` keeps
    trips whose two ends both match; ``left`` keeps every trip and leaves the
    names of an unmatched end null. The zone table is broadcast when its size
    check passes, so the trip side is never shuffled for this lookup.
    """
    z = maybe_broadcast(zones.select("locationid", "borough", "zone"), max_rows)
    pu = z.select(F.col("locationid").alias("__pu_id"), F.col("borough").alias("pickup_borough"),
                  F.col("zone").alias("pickup_zone"))
    do = z.select(F.col("locationid").alias("__do_id"), F.col("borough").alias("dropoff_borough"),
                  F.col("zone").alias("dropoff_zone"))
    out = trips.join(pu, trips[pickup_col] == pu["__pu_id"], how)
    out = out.join(do, out[dropoff_col] == do["__do_id"], how)
    return out.drop("__pu_id", "__do_id")
