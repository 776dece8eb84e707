"""Test that results are unchanged after partial shuffle data loss, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from farehouse.files.scratch import materialize
from farehouse.llm.jaccard_join import link_similar
from farehouse.llm.queries import pack_documents
from farehouse.llm.repeated_strings import remove_repeated_strings
from farehouse.llm.similar_passages import remove_similar_passages
from farehouse.sources.inputs import read_input


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Unregister each new shuffle's first map output once; yield the affected shuffle IDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                # Spark may clean up a shuffle at any time.
                with suppress(Py4JJavaError, PySparkException):
                    if (
                        tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()[0]
                        is not None
                    ):
                        tracker.unregisterMapOutput(shuffle_id, 0, server_id)
                        affected_ids.add(shuffle_id)

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
    future.result()


@pytest.fixture(scope="module")
def docs(spark, city_data):
    return materialize(
        read_input(spark, city_data, "documents").repartition(4, "doc_id")
    )


@pytest.mark.parametrize(
    "operator",
    [link_similar, remove_repeated_strings, remove_similar_passages, pack_documents],
)
def test_recomputation_after_shuffle_loss_returns_same_rows(spark, docs, operator):
    expected = sorted(map(repr, operator(docs).collect()))
    with losing_shuffles(spark) as affected_ids:
        actual = sorted(map(repr, operator(docs).collect()))
    assert affected_ids and actual == expected
