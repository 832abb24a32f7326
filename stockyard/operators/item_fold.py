"""The only sequential step of `fulfilment`: apply each item's events in order to its balances and picking tasks."""

from __future__ import annotations

import heapq
from collections import Counter, namedtuple
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

# `closes` marks a completion that finishes this item for the order; `opened` is the delta in its open item count.
RESULT = """struct<outcome: string, location_id: string, new_quantity: bigint, destination_quantity: bigint,
    picks: array<struct<item_id: string, pick_no: int, location_id: string, quantity_to_pick: int>>,
    closes: boolean, opened: int>"""

_NEEDED_STATUS = {"assign": "pending", "start": "assigned", "complete": "in_progress"}

Event = namedtuple(
    "Event",
    """item_id kind location_id quantity fault action destination_id order_id open_tasks missing_units is_last
    is_refused task_id task pick_no assigned_to user_name""",
)


@dataclass
class _OrderItemState:
    """Picking state for one order and item. Stored tasks are keyed by `task_id`, newly allocated ones by `pick_no`."""

    open_tasks: int
    missing_units: int
    is_allocated: bool = False
    tasks: dict[str | int, dict] = field(default_factory=dict)


class _ItemState:
    def __init__(self, item_id: str | None):
        self.item_id = item_id
        self._balances = Counter()
        self._available = 0
        self._fullest = []
        self._inactive = set()
        self._shares = {}

    def apply(self, event: Event) -> dict:
        if event.kind == "stock":
            self._inactive.update([event.location_id] if event.fault else [])
            return {"new_quantity": self._add(event.location_id, event.quantity)}
        if event.kind == "movement":
            return self._move(event)
        share = self._shares.pop(event.order_id, None) or _OrderItemState(
            event.open_tasks, event.missing_units
        )
        if not event.is_last:
            self._shares[event.order_id] = share
        return (
            self._allocate(event, share)
            if event.kind == "allocate"
            else self._work(event, share)
        )

    def _add(self, location_id: str, units: int) -> int:
        """Update and return a location's balance. Stale heap entries are skipped on pop and periodically compacted."""
        old_balance = self._balances[location_id]
        self._balances[location_id] = new_balance = old_balance + units
        self._available += max(new_balance, 0) - max(old_balance, 0)
        heapq.heappush(self._fullest, (-new_balance, location_id))
        if len(self._fullest) > 2 * len(self._balances):
            self._fullest = sorted(
                (-balance, location) for location, balance in self._balances.items()
            )
        return new_balance

    def _move(self, event: Event) -> dict:
        if (
            event.action != "stock_in"
            and self._balances[event.location_id] + event.quantity < 0
        ):
            return {"outcome": "insufficient_stock"}
        destination_balance = (
            self._add(event.destination_id, -event.quantity)
            if event.action == "transfer"
            else None
        )
        new_balance = self._add(event.location_id, event.quantity)
        return {
            "outcome": "applied",
            "new_quantity": new_balance,
            "destination_quantity": destination_balance,
        }

    def _allocate(self, event: Event, share: _OrderItemState) -> dict:
        if share.is_allocated or event.quantity > self._available:
            return {
                "outcome": "refused" if share.is_allocated else "insufficient_stock"
            }
        if event.is_refused:
            return {"outcome": "short_elsewhere"}
        units_by_location, remaining = {}, event.quantity
        while remaining > 0:
            units, location_id = heapq.heappop(self._fullest)
            if (
                -units == self._balances[location_id]
                and location_id not in units_by_location
            ):
                units_by_location[location_id], remaining = (
                    min(remaining, -units),
                    remaining + units,
                )
        picks = [
            (self.item_id, pick_no, *pick)
            for pick_no, pick in enumerate(units_by_location.items(), start=1)
        ]
        for _, pick_no, location_id, units in picks:
            heapq.heappush(self._fullest, (-self._balances[location_id], location_id))
            share.tasks[pick_no] = {
                "location_id": location_id,
                "quantity_to_pick": units,
                "status": "pending",
            }
        opened = bool(picks) and share.open_tasks == 0 and share.missing_units <= 0
        share.is_allocated, share.open_tasks = True, share.open_tasks + len(picks)
        return {"outcome": "applied", "picks": picks, "opened": int(opened)}

    def _work(self, event: Event, share: _OrderItemState) -> dict:
        task = (
            share.tasks.setdefault(event.task_id, event.task)
            if event.task
            else share.tasks.get(event.pick_no)
        )
        if task is None:
            return {"outcome": "unknown_task"}
        result = {"outcome": "applied", "location_id": task["location_id"]}
        if task["status"] != _NEEDED_STATUS[event.kind]:
            return result | {"outcome": "wrong_status"}
        if event.kind == "assign":
            if not event.assigned_to:
                return result | {"outcome": "no_worker"}
            task.update(status="assigned", assigned_to=event.assigned_to)
        elif event.user_name != task["assigned_to"]:
            return result | {"outcome": "wrong_worker"}
        elif event.kind == "start":
            task["status"] = "in_progress"
        else:
            result |= self._complete(event, share, task)
        return result

    def _complete(self, event: Event, share: _OrderItemState, task: dict) -> dict:
        units = event.quantity
        location_id = task["location_id"]
        if units is None or not 0 <= units <= task["quantity_to_pick"]:
            return {"outcome": "invalid_quantity"}
        if units and (event.fault or location_id in self._inactive):
            return {"outcome": event.fault or "unknown_location"}
        closes = share.open_tasks == 1 and share.missing_units <= units
        if closes and event.is_refused:
            return {"outcome": "order_not_in_picking", "closes": closes}
        if units and self._balances[location_id] < units:
            return {"outcome": "insufficient_stock", "closes": closes}
        task["status"] = "completed"
        share.open_tasks, share.missing_units = (
            share.open_tasks - 1,
            share.missing_units - units,
        )
        return {
            "new_quantity": self._add(location_id, -units) if units else None,
            "closes": closes,
            "opened": -closes,
        }


def play(
    batches: Iterator[pa.RecordBatch], result_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Append a `result` column to events sorted by item and time. Only the current item's state is held in memory."""
    state = _ItemState(None)
    for batch in batches:
        results = []
        for event in map(
            Event._make,
            zip(*[_to_python_list(batch[name]) for name in Event._fields], strict=True),
        ):
            state = (
                state if event.item_id == state.item_id else _ItemState(event.item_id)
            )
            results.append(state.apply(event))
        yield batch.append_column("result", pa.array(results, result_type))


def _to_python_list(column: pa.Array) -> list:
    """Like `to_pylist`, but avoids creating an Arrow scalar per value, which costs more than processing the event."""
    non_null = column.drop_null()
    values = np.full(len(column), None, object)
    if pa.types.is_struct(column.type):
        field_names = [struct_field.name for struct_field in column.type]
        field_values = map(_to_python_list, non_null.flatten())
        converted = [
            dict(zip(field_names, row, strict=True))
            for row in zip(*field_values, strict=True)
        ]
    else:
        converted = non_null.to_numpy(zero_copy_only=False)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = converted
    return values.tolist()
