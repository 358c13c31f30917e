"""Stream the live JSON log into the typed order archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import utc_day
from tillroll.jobs.archive import archive_table
from tillroll.jobs.ingest import malformed_log
from tillroll.operators.logs import deduplicate_messages
from tillroll.operators.messages import decode_json
from tillroll.schemas import PAYLOAD, POSITION
from tillroll.session import cached
from tillroll.sources.workspace import Workspace
from tillroll.streaming.deliveries import PositionSet
from tillroll.streaming.runner import start_foreach_batch


def start_archiver(messages: DataFrame, workspace: Workspace) -> StreamingQuery:
    """Archive each parseable message whose position is not yet archived, and quarantine malformed messages.

    A bitmap of archived positions is stored next to the archive, so micro-batches do not have to scan it. The bitmap
    is updated from committed data, so neither a crash nor a new checkpoint creates duplicates.
    """
    archive = archive_table(workspace)
    quarantine = malformed_log(workspace)
    archived_positions = PositionSet(workspace.spark, f"{archive.path}-positions")

    def archive_messages(unseen_df: DataFrame) -> None:
        is_readable = F.col("is_readable")
        with cached(
            decode_json(unseen_df).withColumn(
                "msg_value", F.when(~is_readable, F.col("msg_value"))
            )
        ) as decoded_df:
            quarantine.append_missing(decoded_df.filter(~is_readable), POSITION)
            archive_columns = {
                "archive_day": utc_day("msg_time"),
                "from_log": F.lit(True),
            }
            archive.append(decoded_df.filter(is_readable).withColumns(archive_columns))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        archived_positions.catch_up(archive)
        with archived_positions.unseen(batch_df) as unseen_df:
            archive_messages(deduplicate_messages(unseen_df, "msg_time", *PAYLOAD))

    return start_foreach_batch(messages, workspace, "archiver", process_batch)
