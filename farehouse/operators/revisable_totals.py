"""Persisted incremental trip aggregates that handle duplicate updates, corrections and retractions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from farehouse.files.batch_log import BatchLog, UpdateLog
from farehouse.functions.numeric import combine_partial_sums, split_retractable_parts
from farehouse.operators.frames import alias_columns, sum_columns, union_all
from farehouse.operators.selection import get_latest_revisions, filter_to_reported_trips


class IncrementalTotals:
    """Maintains trip counts and sums of ``measures`` grouped by ``keys``, one batch at a time.

    Each update has ``trip_id``, ``revision``, ``counts`` (false retracts the trip), the keys and the
    measures. Two logs are stored under ``state_dir``: the accepted updates, each with the record it
    replaced, and the totals after each batch. A batch depends only on state from earlier batches,
    so an interrupted batch is safe to retry.
    """

    def __init__(
        self,
        state_dir: str,
        template_df: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str],
    ):
        """Initialize the logs from the schema of ``template_df``, a batch or stream of updates."""
        self._keys = list(keys)
        self._amounts = list(measures)
        self._parts = {"trips": lit(1).cast("long")}
        for measure in measures:
            self._parts |= split_retractable_parts(measure)
        spark = template_df.sparkSession
        accepted_df = template_df.withColumn("replaced", struct("*"))
        self._accepted = UpdateLog(
            spark, f"{state_dir}/accepted", accepted_df.schema, ["trip_id"]
        )
        self._totals = BatchLog(
            spark, f"{state_dir}/totals", self._split(template_df).schema
        )

    def steps(self) -> range:
        """Return the completed batch IDs in ascending order."""
        return range(self._totals.length())

    def open_with(self, history_df: DataFrame) -> None:
        """Write batch 0 with the totals of the trips that existed before the first update."""
        self._accepted.write(self._accepted.read(before=0), 0)
        self._write_totals([self._split(history_df)], 0)

    def apply(
        self, updates_df: DataFrame, batch_id: int, history_df: DataFrame
    ) -> None:
        """Apply each trip's latest revision, unless an equal or higher one was already applied.

        The trip's previous contribution, from an earlier update or ``history_df``, is retracted.
        """
        applied_df = self._accepted.read(
            batch_id, narrow=lambda df: filter_to_reported_trips(df, updates_df)
        )
        previous_df = applied_df.select(
            "trip_id", struct(*updates_df.columns).alias("replaced")
        )
        self._accepted.write(
            get_latest_revisions(updates_df)
            .join(previous_df, "trip_id", "left")
            .filter("replaced IS NULL OR revision > replaced.revision"),
            batch_id,
        )

        accepted_df = self._accepted.changes(batch_id)
        superseded_dfs = [
            self._split(accepted_df.select("replaced.*").filter("counts")),
            self._split(
                filter_to_reported_trips(
                    history_df, accepted_df.filter("replaced IS NULL")
                )
            ),
        ]
        retractions_df = union_all(superseded_dfs).withColumns(
            {name: -col(name) for name in self._parts}
        )
        additions_df = self._split(accepted_df.filter("counts"))
        previous_totals_df = self._totals.read([batch_id - 1])
        self._write_totals([previous_totals_df, additions_df, retractions_df], batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the keys, ``trips`` and summed measures as of a batch (default: the latest)."""
        totals_df = self._totals.read(
            self.steps()[-1:] if batch_id is None else [batch_id]
        )
        sum_exprs = {
            measure: combine_partial_sums(measure) for measure in self._amounts
        }
        return totals_df.select(*self._keys, "trips", *alias_columns(sum_exprs))

    def _split(self, trips_df: DataFrame) -> DataFrame:
        return trips_df.select(*self._keys, *alias_columns(self._parts))

    def _write_totals(self, partial_dfs: Sequence[DataFrame], batch_id: int) -> None:
        totals_df = (
            union_all(partial_dfs).groupBy(*self._keys).agg(*sum_columns(self._parts))
        )
        self._totals.write(totals_df.filter("trips > 0"), batch_id)
