"""Jobs that maintain derived tables and models for market analysis."""

import datetime

from pyspark.sql import DataFrame

from nightledger import storage
from nightledger.models import booking_probability
from nightledger.models.linear import LinearModel
from nightledger.operators import estimates, nights
from nightledger.operators.listings import QUALITY_THRESHOLD
from nightledger.operators.scaling import checkpoint_reliably, lookup_join
from nightledger.operators.supply import listing_history
from nightledger.sinks.tables import upsert, write_run
from nightledger.sources.tables import read_table


def update_current_calendar(new_rows: DataFrame, table_path: str) -> DataFrame:
    """Upsert calendar rows into the table of each night's latest state and return the table.

    Handles out-of-order and duplicate rows. Only the affected city and stay month partitions are
    rewritten.
    """
    states = nights.night_states(new_rows)
    upsert(states, table_path, ["city", "stay_month"], nights.merge_night_states)
    return nights.latest_night_state(
        read_table(new_rows.sparkSession, table_path, states.schema)
    )


def build_listing_history(
    listings: DataFrame, output_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Write the SCD Type 2 history of capacity and quality for all listings."""
    return write_run(listing_history(listings, threshold), output_dir)


def count_active_listings(calendar: DataFrame, digest_dir: str) -> DataFrame:
    """Write a digest of available listings per city and month, and estimate counts from them."""
    return estimates.estimate_active_listings(
        write_run(estimates.listing_digests(calendar), digest_dir)
    )


def sample_listing_panel(
    calendar: DataFrame, output_dir: str, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample a panel of listings, write their full calendars with weights, and return the panel."""
    panel = checkpoint_reliably(
        estimates.draw_listing_panel(calendar, downsample_factor, seed)
    )
    join_keys = ["city", "listing_id"]
    write_run(
        lookup_join(calendar, panel.select(*join_keys, "weight"), join_keys, "inner"),
        output_dir,
    )
    return panel


def score_open_nights(
    calendar: DataFrame, train_before: datetime.date, model_dir: str
) -> DataFrame:
    """Train a booking probability model on snapshots before ``train_before`` and score the rest.

    The model is saved to a new directory under ``model_dir`` and reloaded from there for scoring.
    """
    open_nights = booking_probability.open_nights(calendar)
    run_dir = storage.new_run_folder(model_dir)
    booking_probability.train(open_nights, train_before).save(
        calendar.sparkSession, run_dir
    )
    model = LinearModel.load(calendar.sparkSession, run_dir)
    return booking_probability.score(
        open_nights.where(open_nights.snapshot >= train_before), model
    )
