"""The only sequential step of booking: applying a bounded slice of postings in order. See `booking`.

Postings arrive sorted by slice and transaction and are processed batch by batch. Only the current slice's account
balances are kept in memory. A row with a non-null `opening` is not a posting; it overrides the stored balance of
its account.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UNLIMITED = 2**62


def results(
    batches: Iterator[pa.RecordBatch], transaction: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add `booked`, `failed` and `balance_before` to each row."""
    for _, tables in groupby(
        _rebatch_by_transaction(batches, transaction), _get_slice_id
    ):
        accounts = _SliceAccounts()
        for postings in tables:
            yield from accounts.book(postings, transaction).to_batches()


def balances(
    batches: Iterator[pa.RecordBatch], transaction: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the opening and closing balances, with one row per slice and account."""
    for slice_id, tables in groupby(
        _rebatch_by_transaction(batches, transaction), _get_slice_id
    ):
        accounts = _SliceAccounts()
        for postings in tables:
            accounts.book(postings, transaction)
        yield accounts.balances(slice_id)


class _SliceAccounts:
    """Account state for one slice. Each account is assigned a slot (array index) when first seen."""

    def __init__(self):
        self._slots: dict[str, int] = {}
        self._stored = array("q")
        self._opening = array("q")
        self._balances = array("q")
        self._at_limit = bytearray()

    def book(self, postings: pa.Table, transaction: Sequence[str]) -> pa.Table:
        slots = self._open(postings)
        balances = self._balances
        at_limit = self._at_limit
        changes, floors, ceilings, clamp_flags = (
            postings[name].fill_null(default).to_numpy().tolist()
            for name, default in (
                ("change", 0),
                ("floor", -_UNLIMITED),
                ("ceiling", _UNLIMITED),
                ("clamp", False),
            )
        )
        balances_before = [0] * len(slots)
        booked = np.ones(len(slots), bool)
        failed = np.zeros(len(slots), bool)
        for start, end in pairwise([*_starts(postings, transaction), len(slots)]):
            for i in range(start, end):
                slot = slots[i]
                balances_before[i] = balances[slot]
                new_balance = balances_before[i] + changes[i]
                if not floors[i] <= new_balance <= ceilings[i]:
                    for rollback_index in range(i - 1, start - 1, -1):
                        balances[slots[rollback_index]] = balances_before[
                            rollback_index
                        ]
                    booked[start:end] = False
                    failed[i] = at_limit[slot] = True
                    break
                if new_balance < 0 and clamp_flags[i]:
                    new_balance, at_limit[slot] = 0, True
                balances[slot] = new_balance
        result_columns = {
            "booked": booked,
            "failed": failed,
            "balance_before": pa.array(np.array(balances_before), mask=~booked),
        }
        return pa.table(
            {
                **{name: postings[name] for name in postings.column_names},
                **result_columns,
            }
        )

    def balances(self, slice_id: int) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "slice": np.full(len(self._slots), slice_id, np.int32),
                "account": pa.array([*self._slots], pa.string()),
                "stored": np.asarray(self._stored),
                "opening": np.asarray(self._opening),
                "closing": np.asarray(self._balances),
                "at_limit": np.frombuffer(self._at_limit, bool),
            }
        )

    def _open(self, postings: pa.Table) -> list[int]:
        """Return the slot of each row's account, initializing state for new accounts."""
        num_existing = len(self._slots)
        slots = [
            self._slots.setdefault(account, len(self._slots))
            for account in postings["account"].to_numpy()
        ]
        unique_slots, first_indices = np.unique(slots, return_index=True)
        new_accounts = postings.select(["stored", "opening"]).take(
            first_indices[unique_slots >= num_existing]
        )
        opening_bytes = (
            pc.coalesce(new_accounts["opening"], new_accounts["stored"])
            .to_numpy()
            .astype(np.int64)
            .tobytes()
        )
        self._stored.frombytes(
            new_accounts["stored"].to_numpy().astype(np.int64).tobytes()
        )
        self._opening.frombytes(opening_bytes)
        self._balances.frombytes(opening_bytes)
        self._at_limit.extend(bytes(len(new_accounts)))
        return slots


def _rebatch_by_transaction(
    batches: Iterator[pa.RecordBatch], transaction: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch rows so that no table spans multiple slices and no transaction is split across tables."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_tables([*remainder, pa.Table.from_batches([batch])])
        boundaries = sorted(
            {*_starts(rows, ["slice"]), _starts(rows, ["slice", *transaction])[-1]}
        )
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        remainder = [rows[boundaries[-1] :]]
    yield from remainder


def _starts(rows: pa.Table, columns: Sequence[str]) -> list[int]:
    """Return the start index of each run of equal values in `columns`. Nulls never compare equal."""
    is_start = np.arange(len(rows)) == 0
    for name in columns:
        is_start[1:] |= (
            pc.not_equal(rows[name][1:], rows[name][:-1]).fill_null(True).to_numpy()
        )
    return np.flatnonzero(is_start).tolist()


def _get_slice_id(postings: pa.Table) -> int:
    return postings["slice"][0].as_py()
