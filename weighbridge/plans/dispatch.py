"""Scheduler entry point for the publication and validation jobs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, unix_micros

from weighbridge.operators import triggers
from weighbridge.plans.inputs import Inputs
from weighbridge.plans.publication import Publication
from weighbridge.plans.validation import export_validation_csv
from weighbridge.season import REPORTING_YEAR
from weighbridge.session import run_concurrently
from weighbridge.sources.files import Journal
from weighbridge.sources.store import Store

log = logging.getLogger(__name__)


def dispatch_triggers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Run each requested job once, for its latest scheduler message, and return all messages.

    ``started`` flags those latest messages. Completed runs are recorded in ``output``, so a retained or redelivered
    message does not rerun its job on the next dispatch. If one job fails, the other still finishes before the error
    is raised.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    requests = triggers.parse_requests(inputs.table("trigger_messages"), year)
    latest = (
        triggers.latest_requests(requests)
        .withColumn("publish_time", unix_micros("publish_time"))
        .collect()
    )
    run_concurrently(
        spark, *(partial(_run_request, request, inputs, store) for request in latest)
    )
    is_started = col("message_id").isin([request.message_id for request in latest])
    return requests.drop("publish_time").withColumn("started", is_started)


def _run_request(request: Row, inputs: Inputs, store: Store) -> None:
    journal = Journal(store.spark, f"{store.folder}/_served/{request.job}")
    position = [request.publish_time, request.message_id]
    if (last_entry := journal.last()) and last_entry["position"] >= position:
        log.info("Message %d has been served before", request.message_id)
        return
    if request.job == triggers.PUBLISH:
        Publication.begin(
            inputs, store, request.report_year, request.run_date
        ).complete()
    else:
        export_validation_csv(
            store.spark, inputs.data_dir, store.folder, request.run_date
        )
    journal.add({"position": position})
