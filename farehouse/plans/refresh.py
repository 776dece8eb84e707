"""Scheduled refresh of the bronze, silver and gold layers from the source data."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from farehouse.plans import bronze, gold, silver
from farehouse.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")


def refresh(
    warehouse: Warehouse,
    source_path: str | None,
    layers: Collection[str] = LAYERS,
    **options,
) -> DataFrame:
    """Rebuild the given layers in order and return the size of every table written.

    Each layer reads its upstream layer's table, and a failure stops all downstream layers.
    Every write is a full overwrite, so an interrupted job is safe to rerun. ``options`` are passed
    to ``bronze.ingest_table``.
    """
    if not layers or set(layers) - set(LAYERS):
        raise ValueError(f"choose layers from {LAYERS}, not {layers}")
    written_tables = []
    if "bronze" in layers:
        if source_path is None:
            raise ValueError("the bronze layer needs a source path")
        bronze.ingest_table(warehouse, source_path, **options)
        written_tables.append(bronze.BRONZE)
    if "silver" in layers:
        silver.build_silver(warehouse)
        written_tables.append(silver.SILVER)
    if "gold" in layers:
        gold.publish(warehouse)
        written_tables.extend(gold.GOLD_TABLES)
    return warehouse.summary(written_tables)
