"""Search for candidate start times for each combination of placement request and room."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from clubtally.functions.week import MINUTES_PER_DAY
from clubtally.sources.workspace import ship_library

HOURS_PER_WEEK = 7 * 24
# Length of a time cell. Member clashes are counted per cell, and cell-aligned starts are preferred.
CELL_MINUTES = 30
CELLS_PER_WEEK = 7 * MINUTES_PER_DAY // CELL_MINUTES
OPENING_MINUTES = (6 * 60, 22 * 60 + 30)

# One unit of cost is one member having another class during one cell.
UNALIGNED_START_COST = 0.5
CLOSED_HOURS_COST = 1e12

OFFER_SCHEMA = "struct<lot: bigint, start: bigint, cost: double>"


def offers(options: DataFrame) -> DataFrame:
    """Return the lowest-cost free `start` and its `cost` for each option and bucket (`lot`).

    Each option has a slot `length`, hourly bitmasks (`room_booked`, `staff_booked`), counts of
    busy members per cell (`due`), and a `seed` for randomly splitting the week's cells into
    `n_lots` buckets. Starts are in minutes since Monday 00:00. An option blocked only by its
    room yields one row with null offer fields; one with no staff availability is dropped.
    """
    ship_library(options.sparkSession)
    input_cols = ["length", "n_lots", "seed", "room_booked", "staff_booked", "due"]
    passthrough = options.drop(*input_cols)
    schema = f"{passthrough.schema.toDDL()}, offers array<{OFFER_SCHEMA}>"

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(input_cols).append_column(
                "offers", _search_offers(*batch.select(input_cols))
            )

    with_offers = options.select(*passthrough.columns, *input_cols).mapInArrow(
        search_batches, schema
    )
    return with_offers.dropna(subset="offers").select(
        *passthrough.columns, inline_outer("offers")
    )


def _search_offers(
    lengths: pa.Array,
    bucket_counts: pa.Array,
    seeds: pa.Array,
    room_booked: pa.Array,
    staff_booked: pa.Array,
    busy_counts: pa.Array,
) -> pa.Array:
    room_masks, staff_masks = (
        _to_dense_matrix(booked, HOURS_PER_WEEK)
        for booked in (room_booked, staff_booked)
    )
    busy_prefix_sums = np.cumulative_sum(
        _to_dense_matrix(busy_counts, CELLS_PER_WEEK), axis=1, include_initial=True
    )
    results, is_infeasible = [], []
    for row, (length, n_buckets, seed) in enumerate(
        zip(lengths.to_pylist(), bucket_counts.to_pylist(), seeds.to_pylist())
    ):
        starts = _find_free_starts(room_masks[row] | staff_masks[row], length)
        is_infeasible.append(
            not len(starts) and not len(_find_free_starts(staff_masks[row], length))
        )
        random_ranks = np.random.default_rng(abs(seed)).permutation(CELLS_PER_WEEK)[
            starts // CELL_MINUTES
        ]
        costs = _compute_start_costs(starts, length, busy_prefix_sums[row])
        cost_order = np.lexsort((random_ranks, costs))
        buckets, first_indices = np.unique(
            random_ranks[cost_order] % n_buckets, return_index=True
        )
        results.append(
            (
                buckets,
                starts[cost_order[first_indices]],
                costs[cost_order[first_indices]],
            )
        )
    offer_batch = pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["lot", "start", "cost"]
    )
    offsets = pa.array(
        np.cumsum([0, *(len(buckets) for buckets, _, _ in results)]), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, offer_batch.to_struct_array(), mask=pa.array(is_infeasible)
    )


def _to_dense_matrix(sparse_rows: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists of (index, value) pairs to a dense matrix. Null lists become rows of zeros."""
    matrix = np.zeros((len(sparse_rows), width), "<i8")
    indices, values = (field.to_numpy() for field in sparse_rows.flatten().flatten())
    sizes = sparse_rows.value_lengths().fill_null(0).to_numpy()
    matrix[np.repeat(np.arange(len(sparse_rows)), sizes), indices] = values
    return matrix


def _find_free_starts(hourly_masks: np.ndarray, length: int) -> np.ndarray:
    """Return the gap starts and cell boundaries where a slot of `length` minutes fits."""
    bits = np.unpackbits(hourly_masks.view(np.uint8), bitorder="little").reshape(-1, 64)
    booked = np.ones((7, MINUTES_PER_DAY + 2), bool)
    booked[:, 1:-1] = bits[:, :60].reshape(7, -1)
    days, edges = np.divmod(np.flatnonzero(np.diff(booked)), MINUTES_PER_DAY + 1)
    gap_starts, gap_ends = (days * MINUTES_PER_DAY + edges).reshape(-1, 2).T
    starts = np.append(gap_starts, np.arange(CELLS_PER_WEEK) * CELL_MINUTES)
    latest_ends = np.append(0, gap_ends)[np.searchsorted(gap_starts, starts, "right")]
    return starts[starts + length <= latest_ends]


def _compute_start_costs(
    starts: np.ndarray, length: int, busy_prefix_sums: np.ndarray
) -> np.ndarray:
    first_cells = starts // CELL_MINUTES
    last_cells = (starts + length - 1) // CELL_MINUTES
    minute_of_day, (opening_minute, closing_minute) = (
        starts % MINUTES_PER_DAY,
        OPENING_MINUTES,
    )
    return (
        (busy_prefix_sums[last_cells + 1] - busy_prefix_sums[first_cells])
        + UNALIGNED_START_COST * (starts % CELL_MINUTES > 0)
        + CLOSED_HOURS_COST
        * ((minute_of_day < opening_minute) | (minute_of_day + length > closing_minute))
    )
