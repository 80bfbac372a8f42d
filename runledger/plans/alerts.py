"""Maintain the alert table, which has one row per failed session in the audit table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger import schemas
from runledger.sources import tables
from runledger.sources.leases import exclusive
from runledger.sources.lookups import KeyLookup
from runledger.sources.storage import materialize, read_or_empty, scratch_folder

ALERT_COLUMNS = [
    "logscan_id",
    "system_type",
    "file_name",
    "task_name",
    "error_message",
    "lastupdated",
]
ALERTS_LAYOUT = tables.TableLayout(
    StructType([schemas.AUDIT[name] for name in ALERT_COLUMNS]), "logscan_id"
)


def append_failure_alerts(
    spark: SparkSession, audit_path: str, alerts_path: str
) -> None:
    """Append an alert for each failed session without one, including sessions corrected to failed.

    Only audit files written since the latest alert are read, because every update to a record
    produces a new one. Either table may be a ``Table``. Nothing is written if there are no new
    alerts.
    """
    with exclusive(spark, audit_path, alerts_path), scratch_folder(spark, "alerts"):
        alerts = read_or_empty(spark, alerts_path, ALERTS_LAYOUT.schema)
        watermark = alerts.agg(F.max("lastupdated")).first()[0]
        audit_records = read_or_empty(
            spark, audit_path, schemas.AUDIT, written_since=watermark
        )
        failed = audit_records.where(F.col("run_status_code") == schemas.FAILED_CODE)
        existing_alerts = KeyLookup(failed.select("logscan_id")).find(alerts)
        new_alerts = failed.select(ALERT_COLUMNS).join(
            existing_alerts, "logscan_id", "left_anti"
        )
        if not new_alerts.isEmpty():
            tables.append(materialize(new_alerts, "news"), alerts_path, ALERTS_LAYOUT)
