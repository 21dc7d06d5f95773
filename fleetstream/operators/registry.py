"""Defects in the device registry, with the value that a fix would give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER_CASE_LETTER = r"\p{Ll}"
EN_DASH = "–"


def _usual_makes(devices: DataFrame) -> DataFrame:
    """Per make, ignoring case, its most frequent spelling that has lower-case letters."""
    spellings = (devices.where(F.col("deviceType").rlike(LOWER_CASE_LETTER))
                 .groupBy("deviceType").agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy(F.lower("deviceType").alias("make"))
            .agg(F.min(F.struct(-F.col("n"), "deviceType"))["deviceType"].alias("usualMake")))
