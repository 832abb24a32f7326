"""Parse loosely typed JSON records against a declared list of keys.

Producers may send `5`, `"5"` or `null` for the same key, or omit it, and the rules distinguish these cases. Each
declared key is therefore parsed as a variant, which preserves its JSON type, and `JsonField` converts it on demand.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    is_variant_null,
    json_object_keys,
    length,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    schema_of_variant,
    sequence,
    size,
    struct,
    substr,
    timestamp_micros,
    transform,
    try_parse_json,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from stockyard.functions.clock import MICROS_PER_SECOND
from stockyard.functions.evaluation import bind, evaluate_once

RECORD_COLUMN = "record"

# Parsing normalizes `1.50` to `1.5`, but numbers used as IDs or tags must keep their original formatting. Such
# numbers are quoted before parsing and delimited by a Unicode noncharacter, which does not occur in real text.
_NUMBER_MARKER = "\ufdd0"
_LOSSY_NUMBER = r"(?=-0\b(?!\.)|[-\d.]{19}|[-\d.]++[eE]|-?\d++\.\d*0\b)-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_LOSSY_NUMBER_VALUE = _LOSSY_NUMBER + r"(?=\s*+[,}\]])"
# From the end of the previous match, skip JSON syntax, complete strings and other numbers up to the next lossy number.
_UP_TO_LOSSY_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER_VALUE})[-\d][-+.\deE]*+)*+)({_LOSSY_NUMBER})'
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[^"{}\[\],]++|.'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_MANTISSA = r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)"
_NUMERIC = _MANTISSA + r"(?:[eE][+-]?\d++)?\s*\z"
# Shifting digits uses memory proportional to the exponent, so reject values such as `1e99999999` up front.
_DECIMAL = _MANTISSA + r"(?:[eE]([+-]?\d{1,3}))?\s*\z"
_BASIC_TIME = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_YEAR_1_EPOCH_SECONDS = -62_135_596_800
_YEAR_10000_EPOCH_SECONDS = 253_402_300_800


def parse_records(df: DataFrame, column: str, keys: Iterable[str]) -> DataFrame:
    """Add a `record` struct with the given top-level keys. It is null unless `column` is a single JSON object."""
    keys = dict.fromkeys([*keys, _NUMBER_MARKER])
    schema = ArrayType(StructType([StructField(key, VariantType()) for key in keys]))

    # The parsers stop after the first value, so wrap it in an array ending in a sentinel to detect trailing content.
    json_array = concat(
        lit("["), _mark_lossy_numbers(col(column)), lit(f',{{"{_NUMBER_MARKER}":0}}]')
    )
    parsed = coalesce(
        try_parse_json(json_array).try_cast(schema),
        _parse_json_fallback(json_array, schema),
    )
    elements = col(RECORD_COLUMN)
    is_complete = (size(elements) == 2) & get(elements, 1)[_NUMBER_MARKER].isNotNull()
    record = get(elements, 0).cast(
        StructType([StructField(_slot(key), VariantType()) for key in keys])
    )
    return df.withColumn(RECORD_COLUMN, evaluate_once(parsed)).withColumn(
        RECORD_COLUMN, when(is_complete, record)
    )


def may_contain_any(column: str, *words: str) -> Column:
    """Prefilter raw JSON, returning false if no key or value contains any of the words (case-insensitive).

    This is much cheaper than parsing. Input with `\\u` escapes could encode any word, so it always passes.
    """
    return col(column).rlike("(?i)" + "|".join([*words, r"\\u"]))


def is_valid_record() -> Column:
    return col(RECORD_COLUMN).isNotNull()


def field(key: str) -> JsonField:
    """Return the accessor for a key that was passed to `parse_records`."""
    return JsonField(col(RECORD_COLUMN)[_slot(key)])


def coalesce_text(*keys: str, default: str) -> Column:
    """Return the first non-null value among the keys as a string, or `default`. Empty strings are not skipped."""
    return coalesce(*[field(key).text for key in keys], lit(default))


class JsonField:
    """Typed accessors for a JSON value. Conversions return null if the value has an incompatible type."""

    def __init__(self, value: Column):
        self.value = value

    @property
    def exists(self) -> Column:
        """Whether the key exists, even if its value is a JSON null."""
        return self.value.isNotNull()

    @property
    def is_present(self) -> Column:
        """Whether the key exists and its value is not null."""
        return self.exists & ~is_variant_null(self.value)

    @property
    def is_set(self) -> Column:
        """Whether the key exists and its value is neither null nor an empty string."""
        return coalesce(self._string, lit("")) != ""

    def equals(self, other: str | bool | float) -> Column:
        """Compare without type coercion: the number 1, the string "1" and true are all distinct."""
        if isinstance(other, bool):
            return self._string.eqNullSafe(str(other).lower()) & self._is_literal
        if isinstance(other, str):
            return self._string.eqNullSafe(other) & ~self._is_literal
        return self.number.eqNullSafe(other)

    @cached_property
    def text(self) -> Column:
        """The value as a string. Numbers and booleans keep their original formatting; nested values become JSON."""
        return _strip_number_markers(self._string)

    @cached_property
    def numeric(self) -> Column:
        """A finite JSON number or numeric string, as a double."""
        value = self.text.try_cast("double")
        return when(self.text.rlike(_NUMERIC) & (F.abs(value) < float("inf")), value)

    @property
    def number(self) -> Column:
        """A finite JSON number as a double. Numeric strings return null."""
        return when(self._is_literal, self.numeric)

    def whole(self, data_type: str) -> Column:
        """Return `numeric` truncated toward zero, or null if it overflows the integer type."""
        return self._shifted(0).try_cast(data_type)

    def cents(self, data_type: str) -> Column:
        """Return `numeric` truncated to two decimal places. Avoids floating point, so 0.29 stays 0.29."""
        return (self._shifted(2) * Decimal("0.01")).try_cast(data_type)

    @property
    def time(self) -> Column:
        """A timestamp from an ISO-8601 string (UTC by default) or numeric epoch seconds, truncated to microseconds."""
        return when(
            self._is_literal, _timestamp_from_epoch(self._shifted(6))
        ).otherwise(self._iso_time)

    @property
    def lenient_time(self) -> Column:
        """Like `time`, but also accepts epoch seconds as a string and rounds to the nearest microsecond."""
        carry = self._string.rlike(r"\.\d{6}[5-9]").cast("long")
        rounded_micros = F.round(self._shifted(7) * Decimal("0.1")).cast("long")
        return coalesce(
            timestamp_micros(unix_micros(self._iso_time) + carry),
            _timestamp_from_epoch(rounded_micros),
        )

    @property
    def entries(self) -> Column:
        """An object's non-null entries as a map of variants readable by `JsonField`. Empty for non-objects."""
        members = coalesce(
            self.value.try_cast("map<string,variant>"),
            create_map().cast("map<string,variant>"),
        )
        return map_filter(members, lambda _, value: JsonField(value).is_present)

    @property
    def texts(self) -> Column:
        """The elements of a JSON array as strings."""
        return transform(
            self.value.try_cast("array<variant>"),
            lambda element: JsonField(element).text,
        )

    @cached_property
    def _string(self) -> Column:
        return self.value.cast("string")

    @property
    def _is_literal(self) -> Column:
        return (schema_of_variant(self.value) != "STRING") | self._string.startswith(
            _NUMBER_MARKER
        )

    def _shifted(self, places: int) -> Column:
        """Multiply by 10^places and truncate toward zero, using string operations to avoid rounding."""

        def shift_and_truncate(text: Column) -> Column:
            sign, int_part, frac_part, exponent = (
                regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3, 4)
            )
            num_digits = (
                length(int_part)
                + coalesce(nullif(exponent, lit("")).cast("int"), lit(0))
                + places
            )
            digits = rpad(
                concat(int_part, frac_part), greatest(num_digits, lit(0)), "0"
            )
            return when(
                text.rlike(_DECIMAL), concat(sign, lit("0"), digits).try_cast("long")
            )

        return bind(self.text, shift_and_truncate)

    @property
    def _iso_time(self) -> Column:
        def parse_timestamp(text: Column) -> Column:
            """Normalize and cast. Spark requires seconds before an offset and defaults to the session time zone."""
            with_seconds = regexp_replace(text, "^.{16}(?!:)", "$0:00")
            with_utc_suffix = concat(
                text, substr(lit("yyyy-MM-ddT00:00:00"), length(text) + 1), lit("Z")
            )
            normalized = when(
                text.rlike(rf"{_DATE}{_TIME_OF_DAY}{_UTC_OFFSET}\z"), with_seconds
            )
            return normalized.when(
                text.rlike(rf"{_DATE}(?:{_TIME_OF_DAY})?\z"), with_utc_suffix
            ).try_cast("timestamp")

        return bind(
            regexp_replace(self._string, _BASIC_TIME, "$1-$2-$3T$4:$5:$6"),
            parse_timestamp,
        )


def json_to_string_map(json_object: Column | str) -> Column:
    """Parse all non-null top-level entries of a JSON object into a string map, without declaring keys."""

    def deduplicate_keys(parsed: Column) -> Column:
        keys = F.filter(
            array_distinct(map_keys(parsed)), lambda key: parsed[key].isNotNull()
        )
        return map_from_entries(transform(keys, lambda key: struct(key, parsed[key])))

    return bind(from_json(json_object, "map<string,string>"), deduplicate_keys)


def merge_json_objects(json_object: Column, *updates: Column) -> Column:
    """Merge the members of `updates` into a JSON object string, replacing existing members with the same keys.

    Retained members are copied verbatim, and their values are never parsed.
    """

    def strip_braces(text: Column) -> Column:
        return nullif(regexp_extract(text, r"(?s)\{\s*(.*)\}", 1), lit(""))

    def merge(update_array: Column) -> Column:
        def drop_keys(keys: Column) -> Column:
            def has_conflict(text: Column) -> Column:
                return arrays_overlap(json_object_keys(text), keys)

            filtered = F.filter(
                _split_members(strip_braces(json_object)),
                lambda member: ~has_conflict(_wrap_in_braces(member)),
            )
            return when(has_conflict(json_object), filtered).otherwise(
                array(strip_braces(json_object))
            )

        retained_members = bind(
            flatten(transform(update_array, lambda text: json_object_keys(text))),
            drop_keys,
        )
        return _wrap_in_braces(
            concat_ws(",", retained_members, transform(update_array, strip_braces))
        )

    return bind(array(*updates), merge)


def _wrap_in_braces(text: Column) -> Column:
    return concat(lit("{"), text, lit("}"))


def _split_members(body: Column) -> Column:
    """Split a JSON object's body on top-level commas, ignoring those inside strings and nested values."""

    def split_tokens(tokens: Column) -> Column:
        def scan_token(acc: Column, position: Column) -> Column:
            token = element_at(tokens, position)
            depth = acc.depth + when(token.isin("{", "["), 1).when(
                token.isin("}", "]"), -1
            ).otherwise(0)
            split_points = when(
                (token == ",") & (depth == 0), array_append(acc.cuts, position)
            ).otherwise(acc.cuts)
            return struct(depth.alias("depth"), split_points.alias("cuts"))

        def build_members(acc: Column) -> Column:
            ends = array_append(F.slice(acc.cuts, 2, size(acc.cuts)), size(tokens) + 1)
            return zip_with(
                acc.cuts,
                ends,
                lambda a, b: concat_ws("", F.slice(tokens, a + 1, b - a - 1)),
            )

        initial_state = expr("struct(0, array(0))").cast(
            "struct<depth: int, cuts: array<int>>"
        )
        return aggregate(
            sequence(lit(1), size(tokens)), initial_state, scan_token, build_members
        )

    return bind(regexp_extract_all(body, lit(_JSON_TOKEN), 0), split_tokens)


def _mark_lossy_numbers(json_text: Column) -> Column:
    return regexp_replace(
        json_text, _UP_TO_LOSSY_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def _strip_number_markers(text: Column) -> Column:
    """Remove number markers, along with the quotes added around them in nested JSON."""
    for marker in (f'"{_NUMBER_MARKER}', f'{_NUMBER_MARKER}"', _NUMBER_MARKER):
        text = replace(text, lit(marker))
    return text


def _timestamp_from_epoch(micros: Column) -> Column:
    def null_if_out_of_range(value: Column) -> Column:
        return when(
            value.between(
                _YEAR_1_EPOCH_SECONDS * MICROS_PER_SECOND,
                _YEAR_10000_EPOCH_SECONDS * MICROS_PER_SECOND - 1,
            ),
            value,
        )

    return timestamp_micros(bind(micros, null_if_out_of_range))


def _parse_json_fallback(json_text: Column, schema: ArrayType) -> Column:
    """Parse JSON with duplicate keys, which the variant parser rejects."""
    wrapped = concat(lit('{"values":'), json_text, lit("}"))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    parsed = from_json(
        wrapped, StructType().add("values", schema).add("broken", "string"), options
    )
    return bind(
        parsed, lambda result: when(result["broken"].isNull(), result["values"])
    )


def _slot(key: str) -> str:
    """Escape uppercase letters in a key, because JSON keys are case-sensitive and Spark field names are not."""
    return "".join(f"^{char}" if char.isupper() else char for char in key)
