"""DuckDB SQL for the log jobs. Fuzzy searches are omitted because DuckDB lacks the edit distance they use."""

from stockyard.plans.common_sql import AS_OF

_NEWEST_FIRST = "logged_at DESC, index_name, doc_id"

LOG_TEXT_SEARCH = rf"""
SELECT (row_number() OVER (ORDER BY {_NEWEST_FIRST}))::INT AS rank_no, index_name, doc_id, logged_at, level, message,
       count(*) OVER () AS total_hits
FROM log_documents
WHERE list_has_any(regexp_extract_all(lower(concat_ws(' ', message, description, title)), '[\pL\pN_]+'),
                   ['timeout', 'refused'])
  AND level IN ('warning', 'error', 'critical') AND source = 'intake'
  AND logged_at BETWEEN TIMESTAMPTZ '2023-12-01 00:00:00+00' AND {AS_OF}
QUALIFY rank_no <= 100"""

LOG_BOOLEAN_SEARCH = f"""
SELECT (row_number() OVER (ORDER BY processing_time_ms DESC, {_NEWEST_FIRST}))::INT AS rank_no,
       index_name, doc_id, logged_at, level, source, processing_time_ms, count(*) OVER () AS total_hits
FROM log_documents
WHERE index_name IN ('logs', 'alerts') AND processing_time_ms >= 100
  AND (level IN ('warning', 'error') OR list_contains(tags, 'retry')) AND source IS DISTINCT FROM 'gateway'
QUALIFY rank_no <= 100"""

LOG_SEARCH_EXPORT = f"""
SELECT index_name, doc_id, logged_at, level, coalesce(logger, '') AS logger, coalesce(message, '') AS message,
       coalesce(title, '') AS title, coalesce(to_json(tags)::VARCHAR, '') AS tags_json
FROM log_documents WHERE level IN ('warning', 'error', 'critical') ORDER BY {_NEWEST_FIRST} LIMIT 10000"""

LOG_FIELD_TOP_TERMS = """
WITH terms AS (
    SELECT 'level' AS field_name, level AS term FROM log_documents
    UNION ALL SELECT 'logger', logger FROM log_documents
    UNION ALL SELECT 'user_id', user_id FROM log_documents
    UNION ALL SELECT 'tags', unnest(list_distinct(tags)) FROM log_documents)
SELECT field_name, (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, term))::INT AS rank_no,
       term, count(*) AS doc_count
FROM terms WHERE term IS NOT NULL GROUP BY field_name, term QUALIFY rank_no <= 20"""

LOG_HOURLY_HISTOGRAM = """
WITH counts AS (
    SELECT index_name, date_trunc('hour', logged_at) AS hour_start, count(*) AS docs FROM log_documents GROUP BY ALL),
hours AS (
    SELECT index_name, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counts GROUP BY 1)
SELECT index_name, hour_start, coalesce(docs, 0) AS doc_count
FROM hours LEFT JOIN counts USING (index_name, hour_start)"""

LOG_NESTED_AGGREGATION = """
WITH sources AS (
    SELECT source, count(*) AS source_docs, min(logged_at::DATE) AS first_day, max(logged_at::DATE) AS last_day
    FROM log_documents WHERE source IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5),
days AS (
    SELECT source, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS log_date, source_docs
    FROM sources)
SELECT days.*, count(doc_id) AS doc_count, count(DISTINCT user_id) AS distinct_users,
       avg(processing_time_ms) AS avg_time_ms, max(processing_time_ms) AS max_time_ms
FROM days LEFT JOIN log_documents d ON d.source = days.source AND d.logged_at::DATE = log_date GROUP BY ALL"""

LOG_AGGREGATION_TREE = """
WITH docs AS (
    SELECT *, date_trunc('week', logged_at)::DATE AS week, date_trunc('month', logged_at)::DATE AS month,
           CASE WHEN processing_time_ms < 100 THEN '*-100' WHEN processing_time_ms < 1000 THEN '100-1000'
                WHEN processing_time_ms < 5000 THEN '1000-5000' WHEN processing_time_ms >= 5000 THEN '5000-*'
           END AS latency
    FROM log_documents),
tagged AS (SELECT *, unnest(list_distinct(tags)) AS tag FROM docs),
levels AS (
    SELECT level, min(week) AS first_week, max(week) AS last_week
    FROM docs WHERE level IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5),
ranges AS (SELECT unnest(['*-100', '100-1000', '1000-5000', '5000-*']) AS latency),
buckets(node, parent_key, bucket_key) AS (
    SELECT 'level', '', level FROM levels
    UNION ALL SELECT 'level/week', level, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE::TEXT
    FROM levels
    UNION ALL SELECT 'level/latency', level, latency FROM levels, ranges
    UNION ALL SELECT 'month', '', unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE::TEXT
    FROM docs
    UNION ALL SELECT 'month/tags', month::TEXT, tag FROM tagged GROUP BY month, tag
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, tag) <= 3
    UNION ALL SELECT 'latency', '', latency FROM ranges),
members(node, parent_key, bucket_key, user_id, time_ms, one) AS (
    SELECT unnest(['level', 'level/week', 'level/latency', 'month', 'latency']), unnest(['', level, level, '', '']),
           unnest([level, week::TEXT, latency, month::TEXT, latency]), user_id, processing_time_ms, 1
    FROM docs
    UNION ALL SELECT 'month/tags', month::TEXT, tag, user_id, processing_time_ms, 1 FROM tagged)
SELECT node, parent_key, bucket_key, count(one) AS doc_count, count(DISTINCT user_id) AS distinct_users,
       avg(time_ms) AS avg_time_ms, max(time_ms) AS max_time_ms
FROM buckets LEFT JOIN members USING (node, parent_key, bucket_key) GROUP BY ALL"""

ERROR_EVENT_TRACE = """
SELECT index_name, doc_id, d.correlation_id, count(e.offset_no) AS event_count,
       count(DISTINCT nullif(e.item_id, '')) AS item_count,
       coalesce(sum(abs(e.quantity::BIGINT)), 0)::BIGINT AS total_volume,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM log_documents d LEFT JOIN (SELECT DISTINCT * FROM raw_events WHERE correlation_id <> '') e USING (correlation_id)
WHERE lower(level) IN ('error', 'critical') GROUP BY ALL"""
