"""Whether a landed run may be staged, and the order of the stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import payloads
from ..sources.landing import LandingStore
from ..sources.tables import Landing

STAGES = ("symbols", "candles", "profiles", "candles_52wk")


def validation_failures(landing: Landing | LandingStore, run_id: int) -> DataFrame:
    """One row per rule run ``run_id`` breaks (rule), empty when it passes."""

    def own(table: str) -> DataFrame:
        return landing.table(table).where(F.col("job_run_id") == F.lit(run_id))

    undecodable = payloads.undecodable_payloads(
        own("landed_symbols"), own("landed_candles"), own("landed_profiles")
    ).select(F.lit("undecodable_body").alias("rule"))
    duplicates = payloads.duplicate_listing_symbols(own("landed_symbols")).select(
        F.lit("duplicate_listing_symbol").alias("rule")
    )
    invalid = (
        payloads.checked_candle_payloads(own("landed_candles"))
        .where(~F.col("valid"))
        .select(F.lit("invalid_candle_arrays").alias("rule"))
    )
    return undecodable.unionByName(duplicates).unionByName(invalid).distinct()
