"""Log retention and compaction jobs. Inputs are not modified, and a rerun overwrites the output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.jobs.backfill import WINDOW_RETENTION_MS
from tillroll.operators import profiles
from tillroll.operators.logs import DEAD_LETTER_RETENTION_MS, is_retained, once_whole
from tillroll.schemas import INPUT_TABLES, PROFILE
from tillroll.sources.tables import Table
from tillroll.sources.workspace import Workspace
from tillroll.streaming import processor, windows


def expire_live_logs(workspace: Workspace, now_us: int) -> dict[str, int]:
    """Apply retention to the streaming logs in `workspace` and return the number of expired messages per log.

    Dead letters are retained for seven days, and per-minute counts and revenue for one day. Safe to call while the
    streaming jobs are running.
    """
    logs = {
        processor.DLQ_NAME: (
            processor.dead_letter_log(workspace),
            DEAD_LETTER_RETENTION_MS,
        )
    }
    logs |= {
        name: (windows.user_window_log(workspace, name), WINDOW_RETENTION_MS)
        for name in windows.USER_WINDOWS
    }
    return {
        name: log.expire(
            F.col("msg_time") >= F.timestamp_micros(F.lit(now_us - retention_ms * 1000))
        )
        for name, (log, retention_ms) in logs.items()
    }


def enforce_retention(
    log: DataFrame, workspace: Workspace, retention_ms: int = DEAD_LETTER_RETENTION_MS
) -> Table:
    """Write the messages within `retention_ms` of the latest message timestamp, regardless of offset."""
    retained = Table(
        workspace.spark, workspace.output_path("retained-log"), dict(log.dtypes)
    )
    retained.overwrite(once_whole(log.filter(is_retained(log, retention_ms))))
    return retained


def compact_profiles(profile_log: DataFrame, workspace: Workspace) -> Table:
    """Write a compacted profile log that keeps the latest message per user and drops deleted users."""
    compacted = Table(
        workspace.spark,
        workspace.output_path("compacted-profiles"),
        INPUT_TABLES["profile_log"],
    )
    compacted.overwrite(profiles.compact_profile_log(profile_log))
    return compacted


def write_profile_history(profile_log: DataFrame, workspace: Workspace) -> Table:
    """Write the history that compaction discards: each user's profile versions with their validity intervals."""
    validity_schema = {"valid_from": "timestamp", "valid_to": "timestamp"}
    schema = {"user_id": "string", "version_no": "bigint"} | PROFILE | validity_schema
    history = Table(workspace.spark, workspace.output_path("profile-history"), schema)
    history.overwrite(profiles.build_history(profile_log))
    return history
