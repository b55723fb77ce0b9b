"""Jobs over landed drop lines: typing, validation and quarantine, landing the event log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from eventlab.operators import cleaning, validation
from eventlab.plans.events import DATA_AS_OF, event_feature_table
from eventlab.session import output_path, use_job_settings
from eventlab.sources import sinks, tables, versioned

logger = logging.getLogger(__name__)


def typed_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines with the required columns checked and typed; bad text becomes null."""
    use_job_settings(spark)
    return cleaning.enforce_schema(tables.landing_rows(spark, folder))


def quarantined_lines(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF, out: str | None = None) -> DataFrame:
    """Write valid typed lines and bad lines (with their reason) to two tables;
    return the quarantined lines as stored."""
    use_job_settings(spark)
    out = out or output_path(spark, "landing-validation", folder)
    valid, bad = validation.split_valid_lines(tables.landing_rows(spark, folder), as_of)
    sinks.write_parquet(valid, f"{out}/valid")
    sinks.write_parquet(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def land_event_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy the raw event log unchanged to the Parquet intermediate (replacing earlier
    output), log how many rows were landed and return them; the count comes from the
    written files."""
    use_job_settings(spark)
    out = out or output_path(spark, "landed-event-log", folder)
    raw = tables.event_log(spark, folder)
    landed, count = sinks.write_counted(raw, out)
    if raw.count() != count:
        raise RuntimeError("landed row count differs from the rows read")
    logger.info("landed %d rows in %s", count, out)
    return landed


def process_events(spark: SparkSession, folder: str, as_of: str = DATA_AS_OF, out: str | None = None) -> DataFrame:
    """Clean with outlier removal, derive features and write the feature table as the next
    version of a versioned table; return the table as written."""
    out = out or output_path(spark, "event-features", folder)
    return versioned.replace(event_feature_table(spark, folder, as_of), out)
