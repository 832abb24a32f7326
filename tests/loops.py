"""Sequential reference implementations of the inventory and alerting rules, used to verify the distributed jobs."""

import hashlib
import json
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from pathlib import Path

from stockyard.plans.alerts_sql import ALERT_RULE_MATCHES
from stockyard.plans.orders_sql import ORDER_INTAKE
from stockyard.plans.stock_sql import MOVEMENT_REQUEST_VALIDATION
from tests import builders
from tests.support import load_rows, run_sql

ALLOWED_TRANSITIONS = {
    "pending": {"confirmed", "cancelled"},
    "confirmed": {"processing", "cancelled"},
    "processing": {"picking", "cancelled"},
    "picking": {"packed", "cancelled"},
    "packed": {"shipped"},
    "shipped": {"delivered"},
    "delivered": {"returned"},
}
REQUEST_KINDS_BY_TABLE = {
    "movement_requests": {"movement"},
    "order_requests": {"create", "set_status", "assign", "start", "complete"},
    "order_followups": {"allocate", "set_status", "assign", "start", "complete"},
}


def replay_ledger(data_dir):
    balances, entries = _balances(data_dir), []
    for request in _load_movement_requests(data_dir):
        if request["reject_reason"] or _would_overdraw(request, balances):
            continue
        hour = request["requested_at"].hour
        for leg, (location_id, quantity) in enumerate(
            _split_into_legs(request), start=1
        ):
            balances[request["item_id"], location_id] += quantity
            balance = balances[request["item_id"], location_id]
            entries.append(
                {
                    "request_id": request["request_id"],
                    "leg": leg,
                    "item_id": request["item_id"],
                    "location_id": location_id,
                    "action": request["action"],
                    "requested_at": request["requested_at"],
                    "quantity": quantity,
                    "previous_quantity": balance - quantity,
                    "new_quantity": balance,
                    "is_business_hours": 8 <= hour < 18,
                    "shift": (
                        "morning"
                        if 6 <= hour < 14
                        else "afternoon" if 14 <= hour < 22 else "night"
                    ),
                }
            )
    return entries


def stock_levels(data_dir):
    levels = {
        (row["item_id"], row["location_id"]): (
            row["quantity"],
            row["quantity"],
            0,
            row["last_updated"],
        )
        for row in load_rows(data_dir, "stock_levels")
    }
    for leg in replay_ledger(data_dir):
        opening, _, count, _ = levels.get(
            (leg["item_id"], leg["location_id"]), (None, 0, 0, None)
        )
        levels[leg["item_id"], leg["location_id"]] = (
            opening,
            leg["new_quantity"],
            count + 1,
            leg["requested_at"],
        )
    columns = (
        "item_id",
        "location_id",
        "opening_quantity",
        "quantity",
        "movement_count",
        "last_updated",
    )
    return [
        dict(zip(columns, key + level, strict=True)) for key, level in levels.items()
    ]


def replay_utilization(data_dir):
    legs, results = replay_ledger(data_dir), []
    for location in load_rows(data_dir, "storage_locations"):
        levels = [location["current_utilization"]]
        overfills = 0
        for leg in legs:
            if leg["location_id"] == location["location_id"]:
                levels.append(max(levels[-1] + leg["quantity"], 0))
                overfills += leg["leg"] == 2 and levels[-1] > location["capacity"]
        results.append(
            {
                "location_id": location["location_id"],
                "final_utilization": levels[-1],
                "peak_utilization": max(levels),
                "movement_count": len(levels) - 1,
                "overfilling_transfers": overfills,
            }
        )
    return results


def replay_strict_ledger(data_dir):
    """Replay atomic transactions with capacity checks; return the outcomes, final balances and final utilization."""
    locations = load_rows(data_dir, "storage_locations")
    capacity = {row["location_id"]: row["capacity"] for row in locations}
    balances = _balances(data_dir)
    utilization = {row["location_id"]: row["current_utilization"] for row in locations}
    transactions, outcomes = defaultdict(list), []
    for request in _load_movement_requests(data_dir):
        if not request["reject_reason"]:
            transactions[
                (
                    request["request_id"]
                    if request["bulk_id"] is None
                    else f"bulk {request['bulk_id']}"
                )
            ].append(request)

    for transaction in transactions.values():
        snapshot, results = (balances.copy(), utilization.copy()), {}
        for request in transaction:
            target, failure = request["destination_id"], None
            if (
                request["action"] == "transfer"
                and utilization[target] - request["signed_quantity"] > capacity[target]
            ):
                failure = "no_capacity"
            elif _would_overdraw(request, balances):
                failure = "insufficient_stock"
            if failure:
                balances, utilization = snapshot
                results = {
                    r["request_id"]: (failure if r is request else "rolled_back", None)
                    for r in transaction
                }
                break
            for location_id, quantity in _split_into_legs(request):
                balances[request["item_id"], location_id] += quantity
                utilization[location_id] = max(utilization[location_id] + quantity, 0)
            results[request["request_id"]] = (
                "applied",
                balances[request["item_id"], request["location_id"]],
            )
        outcomes += [
            {"request_id": i, "outcome": outcome, "new_quantity": balance}
            for i, (outcome, balance) in results.items()
        ]
    return outcomes, balances, utilization


def simulate_token_bucket(times, per_minute, burst):
    tokens, last_refill = burst, None
    for time in times:
        elapsed_minutes = Fraction(
            (time - (last_refill or time)) // timedelta(microseconds=1), 60 * 10**6
        )
        tokens = min(burst, tokens + per_minute * elapsed_minutes)
        yield tokens >= 1
        tokens, last_refill = tokens - (tokens >= 1), time


def find_rule_triggers(data_dir):
    """Yield (broker time, alert ID, severity, offset) for each match of a standard alert rule."""
    messages = {
        (row["topic"], row["partition_no"], row["offset_no"]): row
        for row in load_rows(data_dir, "topic_messages")
    }
    for match in run_sql(data_dir, ALERT_RULE_MATCHES):
        message = messages[match["topic"], match["partition_no"], match["offset_no"]]
        suffix = json.loads(message["payload"], parse_float=str).get("correlation_id")
        alert_id = f"{match['rule_name']}_{'unknown' if suffix is None else suffix}"
        yield message["broker_time"], alert_id, match["severity"], match["offset_no"]


def simulate_alert_service(
    data_dir,
    extra_events=(),
    per_minute=10,
    burst=50,
    escalation_timeout=timedelta(minutes=30),
):
    """Replay (time, tiebreaker, alert ID, action, severity) events in order and return the alert episodes."""
    events = [
        (time, (1, 0), alert_id, "raise", severity)
        for time, alert_id, severity, _ in find_rule_triggers(data_dir)
    ]
    for row in load_rows(data_dir, "alert_actions"):
        events.append(
            (
                row["acted_at"],
                (0, row["action_id"]),
                row["alert_id"],
                row["action"],
                row["severity"],
            )
        )
    episodes = defaultdict(list)
    for time, _, alert_id, action, severity in sorted(
        [*events, *extra_events], key=lambda event: event[:2]
    ):
        alert = episodes[alert_id][-1] if episodes[alert_id] else {"status": "resolved"}
        if action == "raise" and alert["status"] == "active":
            alert["suppressed_count"] += 1
        elif action == "raise":
            alert["status"] = alert["status"].replace("acknowledged", "replaced")
            deadline = (
                time + escalation_timeout
                if time + escalation_timeout <= datetime(2024, 1, 31, tzinfo=UTC)
                else None
            )
            new_episode = {
                "alert_id": alert_id,
                "episode_no": len(episodes[alert_id]) + 1,
                "severity": severity,
            }
            new_episode |= {
                "raised_at": time,
                "status": "active",
                "suppressed_count": 0,
                "acknowledged_at": None,
            }
            new_episode |= {
                "resolved_at": None,
                "escalated_at": deadline,
                "decision": "below_threshold",
            }
            episodes[alert_id].append(new_episode)
        elif action in ("acknowledge", "resolve") and alert["status"] != "resolved":
            alert |= {"status": f"{action}d", f"{action}d_at": time}
            if time <= alert["raised_at"] + escalation_timeout:
                alert["escalated_at"] = None
    alerts = [alert for alert_episodes in episodes.values() for alert in alert_episodes]
    eligible = [
        alert
        for alert in alerts
        if alert["severity"] in ("warning", "error", "critical")
    ]
    eligible.sort(
        key=lambda alert: (alert["raised_at"], alert["alert_id"], alert["episode_no"])
    )
    decisions = simulate_token_bucket(
        [alert["raised_at"] for alert in eligible], per_minute, burst
    )
    for alert, is_sent in zip(eligible, decisions, strict=True):
        alert["decision"] = "send" if is_sent else "rate_limited"
    return alerts


class Warehouse:
    """In-memory model of orders, tasks and stock, built by replaying all request logs sequentially."""

    def __init__(self, data_dir):
        self.balances = _balances(data_dir)
        self.orders = {
            row["order_id"]: row for row in load_rows(data_dir, "customer_orders")
        }
        self.history, self.steps = {}, []
        self._tasks = {
            task["task_id"]: (task, self.orders[order_id])
            for order_id in sorted(self.orders, reverse=True)
            for task in self.orders[order_id]["picking_tasks"]
        }
        self._intake = {
            row["request_id"]: row for row in run_sql(data_dir, ORDER_INTAKE)
        }
        self._items = {
            row["item_id"]
            for row in load_rows(data_dir, "item_catalog")
            if row["is_active"]
        }
        self._places = {
            row["location_id"]
            for row in load_rows(data_dir, "storage_locations")
            if row["is_active"]
        }

        tables = [
            name
            for name in ("order_requests", "order_followups")
            if Path(data_dir, f"{name}.parquet").exists()
        ]
        logs = {name: load_rows(data_dir, name) for name in tables}
        logs["movement_requests"] = _load_movement_requests(data_dir)
        requests = [row | {"log": name} for name, rows in logs.items() for row in rows]
        for request in sorted(
            requests,
            key=lambda r: (
                r["requested_at"],
                [*REQUEST_KINDS_BY_TABLE].index(r["log"]),
                r["request_id"],
            ),
        ):
            if request.get("create_request_id") is not None:
                request["order_id"] = self._intake.get(
                    request["create_request_id"], {}
                ).get("order_id")
            kind = request.get("kind", "movement")
            handler = {
                "movement": self._move,
                "create": self._create,
                "set_status": self._set_status,
                "allocate": self._allocate,
            }.get(kind, self._work)
            self._picks = None
            outcome, *effects = (
                handler(request)
                if kind in REQUEST_KINDS_BY_TABLE[request["log"]]
                else ["unknown_kind"]
            )
            effects = (
                (*effects, self._picks) if outcome == "applied" else (None, None, None)
            )
            self.history[request["log"], request["request_id"]] = (outcome, *effects)

    def _move(self, request):
        if request["reject_reason"] or _would_overdraw(request, self.balances):
            return request["reject_reason"] or "insufficient_stock", None, None
        for location_id, quantity in _split_into_legs(request):
            self.balances[request["item_id"], location_id] += quantity
        return (
            "applied",
            None,
            self.balances[request["item_id"], request["location_id"]],
        )

    def _create(self, request):
        intake = self._intake[request["request_id"]]
        if not intake["reject_reason"]:
            lines = [
                line | {"picked_quantity": 0, "packed_quantity": 0}
                for line in request["request_lines"]
            ]
            self.orders[intake["order_id"]] = builders.order(
                intake["order_id"], "pending", order_lines=lines
            )
            self.steps.append(
                (request["log"], request["request_id"], intake["order_id"], "pending")
            )
        return intake["reject_reason"] or "applied", intake["status"], None

    def _set_status(self, request):
        order = self.orders.get(request["order_id"])
        if order is None:
            return "unknown_order", None, None
        if request["new_status"] not in ALLOWED_TRANSITIONS.get(order["status"], ()):
            return "refused", order["status"], None
        order["status"] = request["new_status"]
        self.steps.append(
            (request["log"], request["request_id"], order["order_id"], order["status"])
        )
        return "applied", order["status"], None

    def _allocate(self, request):
        order = self.orders.get(request["order_id"])
        if (
            order
            and order["status"] == "processing"
            and not self._add_tasks(request, order)
        ):
            return "insufficient_stock", "processing", None
        return self._set_status(request | {"new_status": "picking"})

    def _shelves(self, item_id):
        in_stock = [
            (location, units)
            for (item, location), units in self.balances.items()
            if item == item_id and units > 0
        ]
        return sorted(in_stock, key=lambda entry: (-entry[1], entry[0]))

    def _add_tasks(self, request, order):
        tasks = {}
        for line in order["order_lines"]:
            unallocated = line["quantity"]
            for pick_no, (location_id, units) in enumerate(
                self._shelves(line["item_id"]), start=1
            ):
                if unallocated > 0:
                    hash_input = json.dumps(
                        [order["order_id"], line["item_id"], location_id],
                        separators=",:",
                    )
                    tasks[order["order_id"], line["item_id"], pick_no] = builders.task(
                        f"PICK-{hashlib.sha256(hash_input.encode()).hexdigest()[:32]}",
                        min(unallocated, units),
                        item_id=line["item_id"],
                        location_id=location_id,
                        created_at=request["requested_at"],
                    )
                unallocated -= units
            if unallocated > 0:
                return False
        order["picking_tasks"] += sorted(
            tasks.values(), key=lambda task: task["task_id"]
        )
        self._tasks |= {task_key: (task, order) for task_key, task in tasks.items()}
        self._picks = [
            {
                "item_id": item_id,
                "pick_no": pick_no,
                **{key: task[key] for key in ("location_id", "quantity_to_pick")},
            }
            for (_, item_id, pick_no), task in sorted(tasks.items())
        ]
        return True

    def _work(self, request):
        task_key = request.get(
            "task_id",
            (request["order_id"], request.get("item_id"), request.get("pick_no")),
        )
        kind, (task, order) = request["kind"], self._tasks.get(task_key, (None, None))
        if task is None:
            return "unknown_task", None, None
        if (
            task["status"]
            != {"assign": "pending", "start": "assigned", "complete": "in_progress"}[
                kind
            ]
        ):
            return "wrong_status", None, None
        if kind == "assign":
            if not request["assigned_to"]:
                return "no_worker", None, None
            task.update(status="assigned", assigned_to=request["assigned_to"])
        elif request["user_name"] != task["assigned_to"]:
            return "wrong_worker", None, None
        elif kind == "start":
            task["status"] = "in_progress"
        else:
            return self._complete(request, task, order)
        return "applied", order["status"], None

    def _complete(self, request, task, order):
        units = request["quantity_picked"]
        stock_key = (task["item_id"], task["location_id"])
        new_balance = None
        if units is None or not 0 <= units <= task["quantity_to_pick"]:
            return "invalid_quantity", None, None
        if units:
            if task["item_id"] not in self._items:
                return "unknown_item", None, None
            if task["location_id"] not in self._places:
                return "unknown_location", None, None
        picked = [
            line["picked_quantity"] + units * (line["item_id"] == stock_key[0])
            for line in order["order_lines"]
        ]
        other_tasks_done = all(
            other is task or other["status"] == "completed"
            for other in order["picking_tasks"]
        )
        is_fully_picked = other_tasks_done and all(
            picked[i] >= line["quantity"] for i, line in enumerate(order["order_lines"])
        )
        if is_fully_picked and order["status"] != "picking":
            return "order_not_in_picking", None, None
        if units:
            if self.balances[stock_key] < units:
                return "insufficient_stock", None, None
            new_balance = self.balances[stock_key] = self.balances[stock_key] - units
        task.update(status="completed", quantity_picked=units)
        for line, picked_quantity in zip(order["order_lines"], picked, strict=True):
            line["picked_quantity"] = picked_quantity
        if is_fully_picked:
            self._set_status(
                request | {"order_id": order["order_id"], "new_status": "packed"}
            )
        return "applied", order["status"], new_balance


def _load_movement_requests(data_dir):
    validation_results = {
        row["request_id"]: row for row in run_sql(data_dir, MOVEMENT_REQUEST_VALIDATION)
    }
    requests = [
        row | validation_results[row["request_id"]]
        for row in load_rows(data_dir, "movement_requests")
    ]
    return sorted(
        requests, key=lambda request: (request["requested_at"], request["request_id"])
    )


def _balances(data_dir):
    return Counter(
        {
            (row["item_id"], row["location_id"]): row["quantity"]
            for row in load_rows(data_dir, "stock_levels")
        }
    )


def _split_into_legs(request):
    first_leg = (request["location_id"], request["signed_quantity"])
    return (
        [first_leg, (request["destination_id"], -first_leg[1])]
        if request["action"] == "transfer"
        else [first_leg]
    )


def _would_overdraw(request, balances):
    new_balance = (
        balances[request["item_id"], request["location_id"]]
        + request["signed_quantity"]
    )
    return request["action"] != "stock_in" and new_balance < 0
