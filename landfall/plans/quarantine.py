"""Run the loads that reject records and keep all rejects in one place, to repair and replay them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.activity import land_activity_to
from landfall.plans.orders import load_order_log
from landfall.plans.readings import load_named_ids, load_scenario_events, start_vehicle_files
from landfall.session import scratch_path, unique_name
from landfall.sinks.quarantine import Quarantine
from landfall.sources.tables import read_message_stream


def quarantine_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Load activity, order, vehicle, scenario and named-id records, and return what each load rejected.

    One row per job and source record, and for activity messages per landing rule. ``content`` is the
    record as received.
    """
    quarantine = Quarantine(spark, scratch_path(spark, "load_rejects"))
    land_activity_to(spark, root, scratch_path(spark, "activity_lines"), quarantine)
    orders, scenarios = unique_name("order_log"), unique_name("scenario_events")
    load_order_log(spark, root, orders, scratch_path(spark, orders), scratch_path(spark, f"{orders}_checkpoint"), quarantine)
    start_vehicle_files(read_message_stream(spark, root, "reading_lines"), scratch_path(spark, "vehicle_daily"),
                        scratch_path(spark, "vehicle_daily_checkpoint"), quarantine).awaitTermination()
    load_scenario_events(spark, root, scenarios, scratch_path(spark, scenarios), quarantine)
    load_named_ids(spark, root, scratch_path(spark, "named_ids"), quarantine)
    logging.getLogger(__name__).info("rejected records by job: %s", quarantine.counts())
    return quarantine.rejected()
