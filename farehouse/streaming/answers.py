"""Score fare requests as they are logged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farehouse.files.batch_log import BatchLog
from farehouse.files.scratch import short_lived_scratch
from farehouse.pricing.model import PricingModel
from farehouse.pricing.scoring import classify_requests, format_responses
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.job import (
    StreamJob,
    ensure_not_batch_table,
    deduplicate_stream,
)

ANSWERS_TABLE = "fare_answers"
_ANSWER_SCHEMA = (
    "request_id long, received_at timestamp_ntz, model_version long, status string, "
    "predictions array<string>"
)


def answers_job(
    warehouse: Warehouse,
    requests: DataFrame,
    model: PricingModel,
    remember: str | None = None,
) -> StreamJob:
    """Create a job that appends one response per ``request_id``, tagged with the model version.

    Each micro-batch is scored like a static request log, so the job can be restarted with any
    model type.
    """
    ensure_not_batch_table(warehouse, ANSWERS_TABLE)
    schema = StructType.fromDDL(_ANSWER_SCHEMA)
    batch_log = BatchLog(warehouse.spark, warehouse.path_of(ANSWERS_TABLE), schema)

    @short_lived_scratch()
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = format_responses(classify_requests(batch_df, model), model)
        version = lit(model.version).cast("long")
        batch_log.write(responses.withColumn("model_version", version), batch_id)

    unique_requests = deduplicate_stream(requests, ["request_id"], remember)
    return StreamJob(
        warehouse,
        ANSWERS_TABLE,
        unique_requests.writeStream.foreachBatch(score_batch),
        batch_log.read,
    )
