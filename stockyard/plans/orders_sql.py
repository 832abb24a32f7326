"""DuckDB SQL equivalents of the order, picking and shipment jobs. Replays use recursive CTEs, one request per step."""

from stockyard.plans.common_sql import AS_OF, days_between

_OPEN_ORDER_STATUSES = "('pending', 'confirmed', 'processing', 'picking', 'packed')"
_OPEN_TASK_STATUSES = "('pending', 'assigned', 'in_progress')"
_ALLOWED_TRANSITIONS = """('pending>confirmed', 'confirmed>processing', 'processing>picking', 'picking>packed', 'packed>shipped',
    'shipped>delivered', 'delivered>returned', 'pending>cancelled', 'confirmed>cancelled', 'processing>cancelled',
    'picking>cancelled')"""
_ORDER_LINES = "(SELECT order_id, status, unnest(order_lines, recursive := true) FROM customer_orders)"
_PICKING_TASKS = "(SELECT order_id, priority, unnest(picking_tasks, recursive := true) FROM customer_orders)"
_STATUS_HISTORY_ENTRIES = """(SELECT order_id, generate_subscripts(status_history, 1) AS place,
    unnest(status_history, recursive := true) FROM customer_orders)"""
_DELIVERY_DAYS = days_between("shipped_date", "actual_delivery_date")


def _count_by_value(column: str, *values: str) -> str:
    return ", ".join(
        f"count(*) FILTER ({column} = '{value}') AS {column}_{value}"
        for value in values
    )


ORDER_INTAKE = """
WITH lines AS (
    SELECT request_id, count(*) AS n, count(DISTINCT line.item_id) AS items, sum(line.quantity) AS units,
           sum(line.quantity::DECIMAL(20, 0) * line.unit_price) AS worth,
           bool_and(coalesce(line.item_id IS NOT NULL AND line.quantity > 0 AND line.unit_price > 0, false)) AS sound,
           bool_and(line.item_id IN (SELECT item_id FROM item_catalog WHERE is_active)) AS known
    FROM (SELECT request_id, unnest(request_lines) AS line FROM order_requests) GROUP BY 1),
checked AS (
    SELECT *, CASE
        WHEN priority NOT IN ('low', 'normal', 'high', 'urgent') THEN 'invalid_priority'
        WHEN n IS NULL THEN 'no_lines' WHEN NOT sound THEN 'invalid_line'
        WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_orders WHERE customer_active)
            THEN 'unknown_customer'
        WHEN NOT known THEN 'unknown_item' WHEN items < n THEN 'repeated_item' END AS reject_reason
    FROM order_requests LEFT JOIN lines USING (request_id) WHERE kind = 'create'),
created AS (
    SELECT request_id, printf('ORD-%s-%08X', strftime(requested_at, '%Y%m%d'), request_id) AS order_id,
           'pending' AS status, coalesce(priority, 'normal') AS priority, n::INT AS line_count,
           units::BIGINT AS total_items, worth AS total_value
    FROM checked WHERE reject_reason IS NULL)
SELECT * FROM (SELECT request_id, reject_reason FROM checked) LEFT JOIN created USING (request_id)"""

ORDER_STATUS_REPLAY = f"""
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY requested_at, request_id) AS step
    FROM order_requests WHERE kind = 'set_status'),
states(order_id, step, status_before, status_after, shipped_date) AS (
    SELECT order_id, 0::BIGINT, status, status, shipped_date FROM customer_orders
    UNION ALL
    SELECT r.order_id, r.step, status_after,
           if(status_after || '>' || new_status IN {_ALLOWED_TRANSITIONS}, new_status, status_after),
           if(status_after = 'packed' AND new_status = 'shipped', requested_at, shipped_date)
    FROM states s JOIN requests r ON r.order_id = s.order_id AND r.step = s.step + 1)
SELECT request_id, order_id,
       CASE WHEN status_after IS NULL THEN 'unknown_order' WHEN status_after <> status_before THEN 'applied'
            ELSE 'refused' END AS outcome,
       status_before, status_after, shipped_date
FROM requests LEFT JOIN states USING (order_id, step)"""

PICKING_ALLOCATION = f"""
WITH shelves AS (
    SELECT item_id, location_id, quantity AS held, row_number() OVER fullest AS pick_no,
           sum(quantity) OVER fullest - quantity AS ahead
    FROM stock_levels WHERE quantity > 0 WINDOW fullest AS (PARTITION BY item_id ORDER BY quantity DESC, location_id)),
lines AS (SELECT * FROM {_ORDER_LINES} WHERE status = 'processing')
SELECT order_id, item_id, location_id, pick_no::INT AS pick_no, least(held, quantity - ahead)::INT AS quantity_to_pick,
       'PICK-' || sha256(to_json([order_id, item_id, location_id])::VARCHAR)[:32] AS task_id
FROM lines JOIN shelves USING (item_id)
WHERE ahead < quantity AND order_id NOT IN (
    SELECT order_id FROM lines
    WHERE quantity > (SELECT coalesce(sum(held), 0) FROM shelves s WHERE s.item_id = lines.item_id))"""

PICKING_TASK_REPLAY = f"""
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY requested_at, request_id) AS step
    FROM order_requests WHERE kind IN ('assign', 'start', 'complete')),
states(order_id, task_id, step, to_pick, applied, status, worker, picked, step_kind, step_time) AS (
    SELECT order_id, task_id, 0::BIGINT, quantity_to_pick, true, status, assigned_to, quantity_picked, '', created_at
    FROM {_PICKING_TASKS}
    UNION ALL
    SELECT s.order_id, s.task_id, r.step, to_pick,
           coalesce(CASE kind WHEN 'assign' THEN status = 'pending' AND assigned_to <> ''
                              WHEN 'start' THEN status = 'assigned' AND user_name = worker
                              ELSE status = 'in_progress' AND user_name = worker
                                   AND quantity_picked BETWEEN 0 AND to_pick
                    END, false) AS ok,
           if(ok, MAP {{'assign': 'assigned', 'start': 'in_progress', 'complete': 'completed'}}[kind], status),
           if(ok AND kind = 'assign', assigned_to, worker), if(ok AND kind = 'complete', quantity_picked, picked),
           kind, requested_at
    FROM states s JOIN requests r ON r.task_id = s.task_id AND r.step = s.step + 1)
SELECT order_id, task_id, max_by(status, step) AS status, max_by(worker, step) AS assigned_to,
       max_by(picked, step) AS quantity_picked, max(step_time) FILTER (applied AND step_kind = 'assign') AS assigned_at,
       max(step_time) FILTER (applied AND step_kind = 'start') AS started_at,
       max(step_time) FILTER (applied AND step_kind = 'complete') AS completed_at,
       count(*) FILTER (NOT applied) AS refused_count
FROM states GROUP BY 1, 2"""

ORDER_STOCK_AVAILABILITY = f"""
WITH lines AS (
    SELECT *, (SELECT coalesce(sum(s.quantity), 0)::BIGINT FROM stock_levels s WHERE s.item_id = l.item_id) AS stock
    FROM {_ORDER_LINES} l)
SELECT order_id, item_id, item_name, quantity::BIGINT AS required_quantity,
       least(stock, quantity) AS available_quantity,
       greatest(quantity - stock, 0) AS shortage, shortage = 0 AS is_available,
       bool_and(stock >= quantity) OVER (PARTITION BY order_id) AS order_fully_available
FROM lines LEFT JOIN item_catalog USING (item_id)"""

ORDER_PACKING_READINESS = """
SELECT order_id, len(picking_tasks)::INT AS total_tasks,
       len([t FOR t IN picking_tasks IF t.status = 'completed'])::INT AS completed_tasks,
       len([t FOR t IN picking_tasks IF t.quantity_picked >= t.quantity_to_pick])::INT AS filled_tasks,
       len(order_lines)::INT AS total_lines,
       len([l FOR l IN order_lines IF l.picked_quantity >= l.quantity])::INT AS picked_lines,
       total_tasks > 0 AND completed_tasks = total_tasks AND picked_lines = total_lines AS ready_to_pack
FROM customer_orders WHERE status = 'picking'"""

PICKING_WORKLISTS = f"""
SELECT order_id, task_id, if(status = 'pending', '', assigned_to) AS worker,
       row_number() OVER (PARTITION BY worker ORDER BY created_at, task_id, order_id) AS queue_no,
       status, priority, item_id, item_name, location_id, warehouse_zone, quantity_to_pick
FROM {_PICKING_TASKS} LEFT JOIN item_catalog USING (item_id) LEFT JOIN storage_locations USING (location_id)
WHERE status IN {_OPEN_TASK_STATUSES}"""

PICKING_TASK_SEARCH = f"""
SELECT row_number() OVER (ORDER BY created_at, task_id, order_id) AS rank_no, t.* EXCLUDE (priority), item_name,
       warehouse_zone
FROM {_PICKING_TASKS} t LEFT JOIN item_catalog USING (item_id) LEFT JOIN storage_locations USING (location_id)"""

ORDER_STATISTICS = f"""
SELECT count(*) AS total_orders,
       {_count_by_value("status", "pending", "confirmed", "processing", "picking", "packed")},
       {_count_by_value("status", "shipped", "delivered", "cancelled", "returned")},
       {_count_by_value("priority", "low", "normal", "high", "urgent")},
       coalesce(100 * status_delivered / nullif(total_orders, 0), 0) AS completion_rate,
       coalesce(avg(total_value), 0) AS average_order_value,
       count(*) FILTER (required_date < {AS_OF} AND status IN {_OPEN_ORDER_STATUSES}) AS overdue_orders,
       (SELECT count(*) FROM {_PICKING_TASKS} WHERE status IN {_OPEN_TASK_STATUSES}) AS pending_picking_tasks
FROM customer_orders"""

OVERDUE_ORDERS = f"""
SELECT order_id, customer_id, status, priority, required_date, {days_between("required_date", AS_OF)} AS days_overdue,
       status IN {_OPEN_ORDER_STATUSES} AS still_open
FROM customer_orders WHERE required_date < {AS_OF} AND status NOT IN ('shipped', 'delivered', 'cancelled')"""

ORDER_SEARCH = f"""
SELECT order_id, row_number() OVER (ORDER BY total_value DESC, order_id) AS rank_no, customer_name, status,
       created_at, total_value
FROM customer_orders
WHERE priority = 'normal' AND created_at BETWEEN TIMESTAMPTZ '2023-09-01 00:00:00+00' AND {AS_OF}
  AND concat_ws(' ', order_id, customer_name, notes) ILIKE '%fragile%'
  AND concat_ws(' ', order_id, customer_name, notes) ILIKE '%trad%'"""

CUSTOMER_DIRECTORY = f"""
SELECT customer_id, last(customer_name ORDER BY created_at, order_id) AS customer_name,
       last(customer_country ORDER BY created_at, order_id) AS customer_country,
       last(customer_active ORDER BY created_at, order_id) AS customer_active, count(*) AS order_count,
       count(*) FILTER (status IN {_OPEN_ORDER_STATUSES}) AS open_orders, max(created_at) AS last_order_at
FROM customer_orders GROUP BY 1"""

CUSTOMER_ORDER_DOCUMENTS = f"""
WITH details AS (
    SELECT order_id, sum(quantity) AS units,
           list(struct_pack(item_id, item_name, quantity, total_price := quantity::DECIMAL(19, 0) * unit_price,
                            is_fully_picked := picked_quantity >= quantity,
                            is_fully_packed := packed_quantity >= quantity) ORDER BY item_id) AS lines
    FROM (SELECT * FROM {_ORDER_LINES} LEFT JOIN item_catalog USING (item_id)) GROUP BY 1),
trails AS (SELECT order_id, list(to_status ORDER BY changed_at DESC, place DESC) AS trail FROM {_STATUS_HISTORY_ENTRIES} GROUP BY 1)
SELECT order_id, customer_id, customer_name, status,
       row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id) AS recency_no,
       coalesce(units, 0)::BIGINT AS total_items, coalesce(lines, []) AS line_details,
       coalesce(trail, []) AS status_trail
FROM customer_orders LEFT JOIN details USING (order_id) LEFT JOIN trails USING (order_id)"""

ORDER_STATUS_HISTORY = f"""
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, place DESC))::INT AS recency_no,
       from_status, to_status, changed_by, changed_at
FROM {_STATUS_HISTORY_ENTRIES}"""

ORDER_RULE_VIOLATIONS = f"""
WITH offences AS (
    SELECT order_id, 'required_date_past' AS rule_name FROM customer_orders WHERE required_date < created_at
    UNION ALL SELECT order_id, 'total_not_positive' FROM customer_orders WHERE total_value <= 0
    UNION ALL SELECT order_id, 'line_not_positive' FROM {_ORDER_LINES} WHERE quantity <= 0 OR unit_price <= 0
    UNION ALL SELECT order_id, 'over_picked' FROM {_ORDER_LINES} WHERE picked_quantity > quantity
    UNION ALL SELECT order_id, 'over_packed' FROM {_ORDER_LINES} WHERE packed_quantity > picked_quantity
    UNION ALL SELECT order_id, 'task_over_picked' FROM {_PICKING_TASKS} WHERE quantity_picked > quantity_to_pick
    UNION ALL SELECT order_id, 'illegal_step' FROM {_STATUS_HISTORY_ENTRIES}
    WHERE from_status || '>' || to_status NOT IN {_ALLOWED_TRANSITIONS} AND NOT (from_status = '' AND to_status = 'pending')
    UNION ALL SELECT order_id, 'history_gap' FROM {_STATUS_HISTORY_ENTRIES}
    QUALIFY from_status <> lag(to_status, 1, '') OVER (PARTITION BY order_id ORDER BY changed_at, place))
SELECT order_id, rule_name, count(*)::INT AS violations FROM offences GROUP BY ALL"""

SHIPMENT_TRACKING_STATUS = f"""
SELECT shipment_id, status = 'delivered' AS is_delivered,
       status IN ('picked_up', 'in_transit', 'out_for_delivery') AS is_in_transit, {_DELIVERY_DAYS} AS delivery_days,
       replace(nullif(tracking_url_template, ''), '{{tracking_number}}', nullif(tracking_number, '')) AS tracking_url,
       len(delivery_attempts)::INT AS attempt_count,
       [a.outcome FOR a IN delivery_attempts
                  IF a.attempt_number = list_max([b.attempt_number FOR b IN delivery_attempts])][-1] AS last_outcome
FROM shipments"""

CARRIER_DELIVERY_PERFORMANCE = f"""
SELECT carrier_code, priority, count(*) AS shipment_count, count(*) FILTER (status = 'delivered') AS delivered_count,
       100 * delivered_count / shipment_count AS success_rate, avg({_DELIVERY_DAYS}) AS avg_delivery_days,
       sum(len([a FOR a IN delivery_attempts IF a.outcome <> 'successful']))::BIGINT AS failed_attempts,
       count(*) FILTER (actual_delivery_date > required_date) AS late_count, sum(shipping_cost) AS shipping_cost
FROM shipments LEFT JOIN (SELECT order_id, required_date FROM customer_orders) USING (order_id) GROUP BY 1, 2"""

ORDER_LINE_LISTING = f"""
SELECT order_id, item_id,
       row_number() OVER (ORDER BY quantity * unit_price::DECIMAL(21, 2) DESC, order_id, item_id) AS rank_no,
       item_name, quantity, unit_price, quantity * unit_price::DECIMAL(21, 2) AS total_price, picked_quantity,
       packed_quantity, picked_quantity >= quantity AS is_fully_picked, packed_quantity >= quantity AS is_fully_packed
FROM {_ORDER_LINES} LEFT JOIN item_catalog USING (item_id)"""

ORDER_TRACKING_STREAM = """
WITH events AS (
    SELECT *, topic = 'orders' AS ordered, 1 = row_number() OVER (
        PARTITION BY order_id, topic ORDER BY event_time DESC, partition_no DESC, offset_no DESC) AS latest
    FROM raw_events WHERE order_id <> '' AND topic IN ('orders', 'shipments'))
SELECT order_id, max(order_status) FILTER (ordered AND latest) AS order_status,
       max(customer_id) FILTER (ordered AND latest) AS customer_id,
       max(order_value) FILTER (ordered AND latest) AS order_value, max(event_time) FILTER (ordered) AS status_time,
       min(event_time) FILTER (ordered) AS first_order_time,
       min(event_time) FILTER (NOT ordered) AS first_shipment_time,
       count(DISTINCT shipment_id) FILTER (NOT ordered AND shipment_id <> '') AS shipment_count,
       max(carrier) FILTER (NOT ordered AND latest) AS carrier,
       max(tracking_number) FILTER (NOT ordered AND latest) AS tracking_number
FROM events GROUP BY order_id"""
