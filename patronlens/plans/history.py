"""Jobs that maintain monthly segments and each customer's segment history as validity intervals (SCD Type 2)."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.errors import StoreError
from patronlens.operators.history import (
    filter_months,
    compute_month_digests,
    monthly_segments,
    build_segment_intervals,
    segment_trend,
    get_open_intervals_as_of,
)
from patronlens.sources.store import Release, Store
from patronlens.sources.tables import (
    Source,
    create_local_dataframe,
    read_orders,
    read_snapshot,
)

_MONTHS_PER_BATCH = 36
_OPEN_END_DATE = date.max
_MONTHLY_SCHEMA = "month_start date, master_id string, recency long, frequency double, monetary double, segment string"


def backfill_job(
    spark: SparkSession,
    snapshot: Source,
    orders: Source,
    output: str,
    *,
    redo: Sequence[date] = (),
    months_per_release: int = 6,
    on_computed: Callable[
        [Sequence[date], DataFrame], None
    ] = lambda months, segments_df: None,
) -> DataFrame:
    """Publish every customer's segment at each month end in the order log, and return each segment's trend.

    ``monthly_segments`` is partitioned by month, and each month is published with a digest of its input. A run computes
    new months, months whose input has changed (the current month, and every month from a late-arriving order onward),
    and months whose first day is listed in ``redo``. A restart therefore resumes where the last run stopped, other
    partitions are left untouched, and the result always matches a full recompute. ``on_computed`` is called with each
    batch's months and their segments after the batch is published.
    """
    store = Store(spark, output)
    snapshot_df = read_snapshot(spark, snapshot)
    orders_df = read_orders(spark, orders)
    digests = compute_month_digests(snapshot_df, orders_df)
    published_digests = _read_month_digests(store, "month_inputs")
    pending_months = [
        month
        for month, digest in digests.items()
        if published_digests.get(month) != digest or month in redo
    ]

    def record_input_digests(release: Release, months: Sequence[date]) -> None:
        published_digests.update({month: digests.get(month) for month in months})
        release.notes["month_inputs"] = {
            month.isoformat(): digest
            for month, digest in published_digests.items()
            if digest
        }
        release.notes["segmented_months"] = sorted(release.notes["month_inputs"])

    if removed_months := [
        month for month in _months(store, "segmented_months") if month not in digests
    ]:
        with store.publish() as release:
            empty_df = create_local_dataframe(spark, [], _MONTHLY_SCHEMA)
            release.replace_partitions(
                "monthly_segments", empty_df, "month_start", removed_months
            )
            record_input_digests(release, removed_months)
    for batch_months in batched(pending_months, _MONTHS_PER_BATCH):
        segments_df = monthly_segments(snapshot_df, orders_df, batch_months)
        for months in batched(batch_months, months_per_release):
            with store.publish() as release:
                release.replace_parts(
                    "monthly_segments",
                    filter_months(segments_df, months),
                    "month_start",
                    months,
                )
                record_input_digests(release, months)
        on_computed(batch_months, segments_df)
    return segment_trend(_read_monthly(store))


def history_job(
    spark: SparkSession, snapshot: Source, orders: Source, output: str
) -> DataFrame:
    """Update the monthly segments, rebuild intervals from the earliest changed month, and return the full history."""
    computed_batches = []
    backfill_job(
        spark,
        snapshot,
        orders,
        output,
        on_computed=lambda *batch: computed_batches.append(batch),
    )
    store = Store(spark, output)
    changed_digests = (
        _read_month_digests(store, "month_inputs").items()
        ^ _read_month_digests(store, "history_inputs").items()
    )
    rebuild_from = min((month for month, _ in changed_digests), default=None)
    update_segment_history(
        store,
        _combine_monthly_segments(store, computed_batches),
        _months(store, "segmented_months"),
        rebuild_from,
    )
    return read_history(store)


def update_segment_history(
    store: Store,
    monthly_df: DataFrame,
    months: Sequence[date],
    rebuild_from: date | None = None,
) -> None:
    """Apply ``months`` to the segment history, closing intervals that end and opening those that begin.

    Months already applied are skipped, but everything from ``rebuild_from`` onward is rolled back first. ``stays`` is
    partitioned by closing month, so only open intervals and those closed since then are read and written.
    """
    previous_months = _months(store, "history_months")
    retained_months = [
        month
        for month in previous_months
        if rebuild_from is None or month < rebuild_from
    ]
    new_months = sorted(set(months) - set(retained_months))
    if (
        "stays" in store.tables
        and not new_months
        and retained_months == previous_months
    ):
        return
    if retained_months and new_months and new_months[0] < retained_months[-1]:
        raise StoreError(
            f"the history has passed {new_months[0]} already; redo it from there"
        )
    affected_partitions = [*previous_months[len(retained_months) :], _OPEN_END_DATE]
    open_intervals_df = (
        get_open_intervals_as_of(
            store.read_parts("stays", affected_partitions), retained_months
        )
        if retained_months
        else None
    )
    intervals_df = build_segment_intervals(
        monthly_df, new_months, open_intervals_df
    ).withColumn("closed", F.coalesce("valid_to", F.lit(_OPEN_END_DATE)))
    with store.publish() as release:
        release.replace_partitions(
            "stays", intervals_df, "closed", [*new_months, *affected_partitions]
        )
        applied_months = release.notes["history_months"] = [
            month.isoformat() for month in retained_months + new_months
        ]
        release.notes["history_inputs"] = {
            month: store.notes.get("month_inputs", {}).get(month)
            for month in applied_months
        }


def read_history(store: Store) -> DataFrame:
    """Read the segment intervals of all customers."""
    return store.read("stays").drop("closed")


def _read_month_digests(store: Store, metadata_key: str) -> dict[date, str]:
    return {
        date.fromisoformat(month): digest
        for month, digest in store.notes.get(metadata_key, {}).items()
    }


def _months(store: Store, metadata_key: str) -> list[date]:
    return [date.fromisoformat(month) for month in store.notes.get(metadata_key, [])]


def _combine_monthly_segments(
    store: Store, computed_batches: Sequence[tuple[Sequence[date], DataFrame]]
) -> DataFrame:
    """Union the newly computed batches with the remaining stored partitions of ``monthly_segments``.

    In the batches a customer's months are still co-located, so they collapse into intervals without shuffling every row.
    """
    if not computed_batches:
        return _read_monthly(store)
    month_batches, segment_dfs = zip(*computed_batches)
    unchanged_months = set(_months(store, "segmented_months")).difference(
        *month_batches
    )
    return reduce(
        DataFrame.unionByName,
        segment_dfs,
        store.read_parts("monthly_segments", unchanged_months),
    )


def _read_monthly(store: Store) -> DataFrame:
    if "monthly_segments" in store.tables:
        return store.read("monthly_segments")
    return create_local_dataframe(store.spark, [], _MONTHLY_SCHEMA)
