"""How far a session gets through the steps of a funnel when they count only in their order.

A step is reached at the first view of one of its pages after the view that reached the step
before. A session can be very long, so its views are first thinned out within each hour: only those
that would reach a step from some earlier one can matter, which leaves a few per hour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sequences import hour_number

BATCH_ROWS = 200_000
# Pageviews that one task sorts, about.
TASK_ROWS = 500_000


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables that never split a group, with where each group begins (and the last ends)."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        values = [table[k].to_numpy() for k in keys]
        changed = np.any([x[1:] != x[:-1] for x in values], axis=0) if table.num_rows > 1 else np.zeros(0, bool)
        bounds = np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])
        if not last:
            bounds = bounds[:-1]  # the last group may go on
        return table.slice(0, bounds[-1]), bounds, table.slice(bounds[-1])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(x.num_rows for x in held) >= BATCH_ROWS:
            done, bounds, rest = cut(pa.Table.from_batches(held), False)
            if done.num_rows:
                yield done, bounds
            held = rest.to_batches()
    if held:
        done, bounds, _ = cut(pa.Table.from_batches(held), True)
        yield done, bounds


def _next_views(step: np.ndarray, steps: int, after: np.ndarray, ends: np.ndarray, begun: int) -> list[np.ndarray]:
    """For each group the views that reach the steps beyond ``begun``, from a view on; -1 once one isn't reached."""
    found = []
    for k in range(begun + 1, steps + 1):
        at = np.flatnonzero(step == k)
        view = np.append(at, len(step))[np.searchsorted(at, after, side="right")]
        after = np.where((view < ends) & (after < len(step)), view, len(step))
        found.append(np.where(after < len(step), after, -1))
    return found


def _thinned(steps: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _whole_groups(batches, ["session", "hour"]):
            step, begins, ends = rows["step"].to_numpy(), bounds[:-1], bounds[1:]
            # The session may have come here after any step, or start here.
            kept = [begins, *_next_views(step, steps, begins, ends, 1)]
            for begun in range(1, steps):
                kept += _next_views(step, steps, begins - 1, ends, begun)
            kept = np.unique(np.concatenate(kept))
            yield from rows.take(pa.array(kept[kept >= 0])).select(["session", "at", "view", "step"]).to_batches()

    return run


def _progress(steps: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _whole_groups(batches, ["session"]):
            begins = bounds[:-1]
            at = rows["at"].to_numpy().astype("datetime64[us]").astype(np.int64)
            reached = np.column_stack([begins, *_next_views(rows["step"].to_numpy(), steps, begins, bounds[1:], 1)])
            seconds = np.diff(at[reached], axis=1)[reached[:, 1:] >= 0] / 1e6
            offsets = np.append(0, np.cumsum((reached[:, 1:] >= 0).sum(axis=1)))
            yield pa.RecordBatch.from_arrays(
                [rows["session"].combine_chunks().take(pa.array(begins)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(seconds, pa.float64()))],
                ["session", "seconds"],
            )

    return run


def steps_in_order(pageviews: DataFrame, pages: Sequence[Sequence[str]]) -> DataFrame:
    """One row per session with pageviews: ``website_session_id`` and ``seconds``.

    The first step is the session's first view; ``pages`` lists the pages of the second step and
    each further one. ``seconds`` has one entry for each of those reached: the time since the step
    before. Views are ordered by time, then id; a repeated id counts once.
    """
    steps = len(pages) + 1
    step = F.coalesce(*[F.when(F.col("pageview_url").isin(*own), k) for k, own in enumerate(pages, start=2)], F.lit(0))
    views = pageviews.filter(F.col("website_session_id").isNotNull()).select(
        F.col("website_session_id").alias("session"),
        hour_number("created_at").alias("hour"),
        F.col("created_at").alias("at"),
        F.col("website_pageview_id").alias("view"),
        step.cast("int").alias("step"),
    )
    order = ("at", "view")
    tasks = max(pageviews.sparkSession.sparkContext.defaultParallelism, pageviews.count() // TASK_ROWS + 1)
    spread = views.repartition(tasks, "session", "hour").dropDuplicates(["session", "hour", "view"]).sortWithinPartitions("session", "hour", *order)
    thin = spread.mapInArrow(_thinned(steps), "session long, at timestamp_ntz, view long, step int")
    return (
        thin.repartition(tasks, "session")
        .sortWithinPartitions("session", *order)
        .mapInArrow(_progress(steps), "session long, seconds array<double>")
        .withColumnRenamed("session", "website_session_id")
    )
