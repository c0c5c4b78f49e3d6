"""Parsing of scheduler messages, whose payload is a Base64-encoded command."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    max_by,
    struct,
    try_validate_utf8,
    unbase64,
    when,
    year,
)

from weighbridge.functions.times import utc_date

PUBLISH = "publish_all"
VALIDATE = "validation_report"

# Maps scheduler commands to job names.
_JOBS = {"facility updates": PUBLISH, "validate": VALIDATE}


def decode_command(data: Column) -> Column:
    """Decode padded standard Base64 to UTF-8 text. Returns null for invalid Base64 or UTF-8."""
    is_base64 = data.rlike(r"^[A-Za-z0-9+/]*={0,2}\z") & (length(data) % 4 == 0)
    return try_validate_utf8(unbase64(when(is_base64, data)).cast("string"))


def parse_requests(messages: DataFrame, publication_year: int) -> DataFrame:
    """Deduplicate messages and add the requested ``job``, if any, with its ``run_date`` and ``report_year``."""
    command = col("command")
    job = col("job")
    run_date = col("run_date")
    return (
        messages.groupBy("message_id", "publish_time", "message_data")
        .agg(count("*").alias("deliveries"))
        .withColumn("command", decode_command(col("message_data")))
        .withColumn(
            "job",
            coalesce(*(when(command == text, name) for text, name in _JOBS.items())),
        )
        .withColumn("run_date", utc_date(col("publish_time")))
        .withColumn(
            "report_year",
            when(job == PUBLISH, publication_year).when(
                job == VALIDATE, year(run_date) - 1
            ),
        )
        .drop("message_data")
    )


def latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request per job. Each run is a full recompute, so one run covers the whole backlog."""
    latest = max_by(struct(*requests.columns), struct("publish_time", "message_id"))
    return (
        requests.filter(col("job").isNotNull())
        .groupBy("job")
        .agg(latest.alias("request"))
        .select("request.*")
    )
