"""Incrementally update the stored layers of daily bars. All jobs are idempotent."""

import contextlib
import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import schemas
from barwright.config import Settings
from barwright.operators import refresh
from barwright.operators.cleaning import get_latest_valid_updates, with_sector
from barwright.operators.joins import with_listed_dates
from barwright.plans.layers import gold_layer, read_sector_map, silver_layer
from barwright.sources.folders import join_path, get_input_bytes
from barwright.sources.layer import Layer
from barwright.sources.scratch import staged

LATEST_UPDATES_SCHEMA = schemas.fields(
    schemas.BAR, withdrawn=schemas.BOOLEAN, update_id=schemas.LONG
)

# Typical size in Parquet of one bar without indicators.
BYTES_PER_BAR = 24


def update_layers(
    updates: DataFrame, settings: Settings, layers: Collection[str] = ("silver", "gold")
) -> None:
    """Merge a batch of new, corrected and withdrawn bars into the given ``layers``.

    Batches may arrive out of order or be replayed. A state table under ``jobs_path`` tracks the
    latest update for each bar, including tombstones, and that update is applied to the layers.
    Stale updates therefore never overwrite newer ones, and the layers themselves hold only bars.
    """
    if settings.is_intraday:
        raise ValueError(
            f"updates are daily bars, but the interval is {settings.interval}"
        )
    spark = updates.sparkSession
    key_cols = list(schemas.BAR_KEY)
    tables = {
        "silver": silver_layer(spark, settings),
        "gold": gold_layer(spark, settings),
    }
    layouts = [tables[name].layout for name in layers]
    state_table = Layer(
        spark,
        join_path(settings.jobs_path, "updates"),
        LATEST_UPDATES_SCHEMA,
        layouts[0],
    )

    batch = get_latest_valid_updates(updates)
    state_table.create_if_missing().upsert(batch, key_cols, version="update_id")
    latest_updates = state_table.read(state_table.cells_of(batch)).join(
        batch, key_cols, "left_semi"
    )
    changes = with_sector(latest_updates, read_sector_map(spark, settings))
    if "silver" in layers:
        with_lineage = changes.withColumns(
            {"source": F.lit("update"), "source_id": F.col("update_id")}
        )
        tables["silver"].upsert(with_lineage, key_cols, delete=F.col("withdrawn"))
    if "gold" in layers:
        apply_bar_changes(tables["gold"], changes.drop("update_id"))


def apply_bar_changes(
    gold: Layer, changes: DataFrame, version: str | None = None
) -> None:
    """Merge one change per bar, an upsert or a delete (``withdrawn``), into an indicator table.

    With ``version``, an upsert applies only if that column exceeds the stored value. The keys in
    the changed tickers' buckets determine which months are needed for recomputation, and only those
    months' bars are shuffled. Unaffected rows are copied directly from the old files to the new.
    """
    gold.finish_merge()
    layout = gold.layout
    month = F.trunc("date", "month")
    partition_cols = layout.columns(gold.schema).values()
    with contextlib.ExitStack() as stack:
        changes = stack.enter_context(staged(changes, "bar-changes"))
        required_spans = refresh.find_required_spans(
            changes, gold.read_histories(changes), month, *partition_cols
        )
        spans = stack.enter_context(staged(required_spans, "spans"))
        candidates = with_listed_dates(
            gold.read(gold.cells_of(spans)), spans.withColumn("date", month)
        )
        history = candidates.filter(F.array_contains("_dates", month))
        bars = history.select(changes.drop("withdrawn").columns)

        num_partitions = layout.tasks_for(
            gold.spark, BYTES_PER_BAR * (spans.agg(F.sum("bars")).first()[0] or 0)
        )
        affected_ranges = refresh.find_affected_date_ranges(
            changes, bars, version, num_partitions, *partition_cols
        )
        ranges = stack.enter_context(staged(affected_ranges, "runs"))
        recomputed = refresh.recompute_affected_rows(
            changes, bars, version, num_partitions
        )
        gold.rewrite(
            gold.cells_of(ranges),
            lambda existing: refresh.exclude_date_ranges(existing, ranges).union(
                recomputed.select(existing.columns)
            ),
            arranged=True,
        )


def backfill_gold(
    gold: Layer, bars: DataFrame, sector_map: DataFrame, start: dt.date, end: dt.date
) -> None:
    """Rebuild gold from ``bars`` for ``start`` to ``end`` inclusive; other dates are unchanged."""
    if start > end:
        raise ValueError(f"the range from {start} to {end} is empty")
    if gold.schema["date"].dataType != schemas.DATE:
        raise ValueError("only a layer of daily bars can be backfilled")
    num_partitions = gold.layout.tasks_for(gold.spark, get_input_bytes(bars))
    enriched = with_sector(
        refresh.recompute_date_range(bars, start, end, num_partitions),
        sector_map,
        num_partitions,
    )
    recomputed = enriched.select(gold.schema.names)
    gold.rewrite(
        gold.cells_between(start, end),
        lambda existing: existing.filter(
            ~F.col("date").between(start, end)
        ).unionByName(recomputed),
        arranged=True,
    )
