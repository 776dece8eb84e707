"""Convert a stream of report revisions into a signed changelog for streaming sum aggregations."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farehouse.streaming.job import deduplicate_within_batches

# Trips with adjacent IDs tend to arrive together, so each range of 64 IDs shares one state key.
_ID_BITS_PER_ENTRY = 6


def build_revision_changelog(reports: DataFrame) -> DataFrame:
    """Emit each trip's newer revision with ``sign`` 1 and retract the previous one with -1.

    Reports must have ``trip_id`` and ``revision``. The latest report per trip is stored in keyed
    state, so a micro-batch only touches the trips it contains, regardless of history size.
    """

    # Nested so that it is serialized by value and workers do not need to import this package.
    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = {row[0]: row for row in zip(*state.get)} if state.exists else {}
        updates = {}
        for batch in batches:
            for row in zip(
                *(batch[name].tolist() for name in ("trip_id", "revision", "report"))
            ):
                current = updates.get(row[0]) or previous.get(row[0])
                if current is None or row[1] > current[1]:
                    updates[row[0]] = row
        if updates:
            state.update(tuple(map(list, zip(*(previous | updates).values()))))
            changes = [(1, row[2]) for row in updates.values()]
            changes += [
                (-1, previous[trip_id][2])
                for trip_id in updates.keys() & previous.keys()
            ]
            yield pd.DataFrame(changes, columns=["sign", "report"])

    # Serialize reports as JSON so that pandas does not conflate NaN and null.
    serialized_df = deduplicate_within_batches(reports, ["trip_id", "revision"]).select(
        shiftright("trip_id", _ID_BITS_PER_ENTRY).alias("entry"),
        "trip_id",
        "revision",
        to_json(struct("*")).alias("report"),
    )
    changelog_df = serialized_df.groupBy("entry").applyInPandasWithState(
        update_state,
        "sign int, report string",
        "trip_ids array<long>, revisions array<int>, reports array<string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    parsed_df = changelog_df.withColumn("report", from_json("report", reports.schema))
    return parsed_df.select("sign", "report.*")
