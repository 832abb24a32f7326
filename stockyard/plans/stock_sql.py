"""DuckDB SQL equivalents of the stock jobs. Jobs that book requests are tested against a sequential loop instead."""

MOVEMENT_REQUEST_VALIDATION = """
WITH active AS (SELECT location_id FROM storage_locations WHERE is_active), checked AS (
    SELECT *, CASE
        WHEN action IS NULL OR item_id IS NULL OR location_id IS NULL OR quantity IS NULL THEN 'missing_field'
        WHEN action NOT IN ('stock_in', 'stock_out', 'adjustment', 'transfer') THEN 'invalid_action'
        WHEN quantity = 0 THEN 'zero_quantity'
        WHEN action = 'transfer' AND destination_id IS NULL THEN 'no_destination'
        WHEN action = 'transfer' AND destination_id = location_id THEN 'same_location'
        WHEN item_id NOT IN (SELECT item_id FROM item_catalog WHERE is_active) THEN 'unknown_item'
        WHEN location_id NOT IN (FROM active) OR (action = 'transfer' AND destination_id NOT IN (FROM active))
            THEN 'unknown_location'
    END AS fault
    FROM movement_requests),
judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL OR bulk_id IS NULL THEN fault
                   WHEN count(*) OVER bulk > 100 THEN 'bulk_too_large'
                   WHEN count(fault) OVER bulk > 0 THEN 'bulk_failed' END AS reject_reason
    FROM checked WINDOW bulk AS (PARTITION BY bulk_id))
SELECT request_id, reject_reason,
       CASE WHEN reject_reason IS NOT NULL THEN NULL WHEN action = 'adjustment' THEN quantity
            WHEN action = 'stock_in' THEN abs(quantity::BIGINT) ELSE -abs(quantity::BIGINT) END AS signed_quantity
FROM judged"""

ACTIVE_ITEM_STOCK = """
SELECT item_id, item_name, category, supplier_name, reorder_point, coalesce(sum(quantity), 0)::BIGINT AS total_stock,
       count(stock_id) AS location_count, total_stock <= reorder_point AS needs_reorder
FROM item_catalog LEFT JOIN stock_levels USING (item_id) WHERE is_active GROUP BY 1, 2, 3, 4, 5"""

LOW_STOCK_ITEMS = (
    f"SELECT * EXCLUDE (needs_reorder) FROM ({ACTIVE_ITEM_STOCK}) WHERE needs_reorder"
)

LOCATION_STOCK_REPORT = """
SELECT location_id, warehouse_zone, location_type, capacity, current_utilization,
       coalesce(100 * current_utilization::DOUBLE / nullif(capacity, 0), 0) AS utilization_percentage,
       coalesce(list(struct_pack(item_id := s.item_id, item_name, quantity) ORDER BY s.item_id)
                FILTER (stock_id IS NOT NULL), []) AS stock
FROM storage_locations l LEFT JOIN stock_levels s USING (location_id) LEFT JOIN item_catalog USING (item_id)
WHERE l.is_active GROUP BY ALL"""

ZONE_STOCK_LISTING = """
SELECT item_id, location_id, warehouse_zone,
       row_number() OVER (PARTITION BY warehouse_zone ORDER BY item_name, location_id, item_id) AS line_no,
       item_name, category, quantity, last_updated
FROM stock_levels JOIN item_catalog USING (item_id) JOIN storage_locations USING (location_id)"""

ACTIVE_SUPPLIER_DIRECTORY = """
SELECT row_number() OVER (ORDER BY supplier_name, supplier_id, supplier_country) AS rank_no,
       supplier_id, supplier_name, supplier_country, count(*) FILTER (is_active) AS active_items
FROM item_catalog WHERE supplier_active AND supplier_country ILIKE '%land%'
GROUP BY supplier_id, supplier_name, supplier_country"""
