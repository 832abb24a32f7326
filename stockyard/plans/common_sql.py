"""DuckDB SQL fragments shared across jobs."""

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

EVENTS_CTE = """events AS (
    SELECT DISTINCT *, abs(quantity::BIGINT) AS size,
           coalesce(abs(quantity::BIGINT)::DECIMAL(20, 0) * unit_price, 0)::DECIMAL(38, 2) AS value
    FROM raw_events WHERE topic = 'inventory')"""

INVENTORY_ROWS = "(SELECT * FROM raw_events WHERE event_type = 'inventory')"


def json_object(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column}::JSON END END"


MESSAGES_CTE = f"messages AS (SELECT *, {json_object('payload')} AS doc FROM (SELECT DISTINCT * FROM topic_messages))"


def text(key: str) -> str:
    return f"""json_extract_string(doc, '$."{key}"')"""


def has_key(key: str) -> str:
    return f"list_contains(json_keys(doc), '{key}')"


def as_number(expression: str) -> str:
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    value = f"try_cast({expression} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expression}, '{pattern}') AND isfinite({value}) THEN {value} END"


def numeric(key: str) -> str:
    """Return SQL that extracts a JSON number or numeric string as a DOUBLE."""
    return as_number(text(key))


def number(key: str) -> str:
    """Return SQL that extracts a JSON number as a DOUBLE. Numeric strings yield NULL."""
    return f"""CASE WHEN json_type(doc, '$."{key}"') <> 'VARCHAR' THEN {numeric(key)} END"""


def cents(key: str) -> str:
    return f"CASE WHEN {numeric(key)} IS NOT NULL THEN trunc(try_cast({text(key)} AS DECIMAL(38, 12)), 2) END"


def parse_iso_timestamp(key: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    return f"CASE WHEN regexp_full_match({text(key)}, '{pattern}') THEN try_cast({text(key)} AS TIMESTAMPTZ) END"


def parse_epoch_timestamp(key: str, seconds: str) -> str:
    micros = f"({text(key)}::DECIMAL(24, 6) * 1000000)::BIGINT"
    return f"CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799.9999 THEN make_timestamptz({micros}) END"


def is_business_hours(timestamp: str) -> str:
    return f"(isodow({timestamp}) <= 5 AND hour({timestamp}) BETWEEN 8 AND 18)"


def shift(timestamp: str) -> str:
    return (
        f"CASE WHEN hour({timestamp}) BETWEEN 6 AND 13 THEN 'morning' "
        f"WHEN hour({timestamp}) BETWEEN 14 AND 21 THEN 'afternoon' ELSE 'night' END"
    )


def days_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::INT"
