"""Extract typed fields from semi-structured records stored in a ``src`` column as variants or JSON strings.

Keys are case-sensitive. A string is cast only if it is a plain decimal or an ISO timestamp, because
Spark's casts would also read "12d" as 12 and "2024" as 2024-01-01 00:00:00. Integer fields are
rounded half away from zero. All helpers return SQL strings, so DataFrames and catalog views can
share one definition.
"""

from collections.abc import Mapping, Sequence

_PLAIN_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
_WITH_EXPONENT = r"\d[eE][+-]?\d+\z"
_ISO_TIME = r"\A\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?\z"

# Casting to bigint truncates, while casting to decimal rounds.
_READ_AS = {"double": "double", "bigint": "decimal(19,0)"}

# Captures a JSON string after its opening quote. Also matching unterminated strings keeps the search linear.
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"
# JSON types other than number and null, keyed by the first character of the marked value.
_JSON_TYPES_BY_PREFIX = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def evaluate_once(expression: str, alias: str) -> str:
    """Wrap an expensive expression in a generator so Spark does not inline it into every filter that uses it."""
    return f"explode(array({expression})) AS {alias}"


def parse_json_object(data_type: str, alias: str, json_expr: str = "src") -> str:
    """Parse ``json_expr`` into a struct or map column ``alias``; null unless it is a single well-formed object.

    ``from_json`` stops at the first closing brace and returns partial results on error. Wrapping
    the JSON in an envelope detects both cases: the envelope is left unclosed, is flagged as
    corrupt, or has extra keys.
    """
    envelope = f"""concat('{{"record":', {json_expr}, ',"closed":true}}')"""
    parsed = f"from_json({envelope}, 'record {data_type}, closed boolean, broken string', {_STRICT_JSON_OPTIONS})"
    # If the first closing brace is the last character there is no trailing content, so most records skip a second parse.
    is_flat = "startswith(src, '{') AND instr(src, '}') = length(src)"
    is_well_formed = f"e.closed AND e.broken IS NULL AND ({is_flat} OR size(json_object_keys({envelope})) = 2)"
    return evaluate_once(
        f"get(filter(array({parsed}), e -> {is_well_formed}), 0).record", alias
    )


def parse_marked_entries(alias: str) -> str:
    """Parse the top-level entries of ``src``, including duplicate keys, into a string map column ``alias``.

    A string map cannot distinguish "12" from 12. A variant can, but rejects duplicate keys. Every JSON string,
    key or value, is therefore prefixed with a marker before parsing. :func:`strip_string_marker` removes it.
    """
    marked_json = f"""regexp_replace(src, r'{_STRING_TOKEN}', '"{_STRING_MARKER}$1')"""
    return parse_json_object("map<string, string>", alias, marked_json)


def strip_string_marker(marked: str) -> str:
    """Strip the marker from a :func:`parse_marked_entries` key or value; null if it is not a JSON string."""
    return f"if(startswith({marked}, '{_STRING_MARKER}'), substr({marked}, 2), NULL)"


def value_kind(marked: str) -> str:
    """Return the JSON type of a :func:`parse_marked_entries` value: null, string, boolean, array, object or number."""
    cases = " ".join(
        f"WHEN startswith({marked}, '{prefix}') THEN '{json_type}'"
        for prefix, json_type in _JSON_TYPES_BY_PREFIX.items()
    )
    return f"CASE WHEN {marked} IS NULL THEN 'null' {cases} ELSE 'number' END"


class VariantRecords:
    """Field accessors for the variant records written by the file load.

    As with JSON strings, booleans do not convert to numbers and bare dates do not convert to timestamps.
    Every field is extracted with an explicit type, so Spark reads it directly from that field's Parquet column.
    """

    helper_columns: Sequence[str] = ()

    def text(self, key: str) -> str:
        """Return the value as a string; null only if the key is missing or its value is null."""
        return self._get(key, "string")

    def value(self, key: str, data_type: str) -> str:
        """Return the value as ``data_type``, or null if it is missing or cannot be cast."""
        if data_type == "string":
            return self.text(key)
        if data_type == "timestamp_ntz":
            timestamp = f"if({self.text(key)} RLIKE r'{_ISO_TIME}', {self._get(key, data_type)}, NULL)"
            return f"ifnull({timestamp}, {self._get(f'{key}.wall_clock', data_type)})"
        # Only strings cast to binary. Booleans are the only other values that cast to 0 or 1 but not to a timestamp.
        number = self._get(key, _READ_AS[data_type])
        is_numeric_string = (
            f"string({self._get(key, 'binary')}) RLIKE r'{_PLAIN_DECIMAL}'"
        )
        is_number = (
            f"{self._get(key, 'timestamp')} IS NOT NULL OR {number} NOT IN (0, 1)"
        )
        return f"try_cast(if(ifnull({is_numeric_string}, {is_number}), {number}, NULL) AS {data_type})"

    def _get(self, key: str, data_type: str) -> str:
        return f"try_variant_get(src, '$.{key}', '{data_type}')"


class JsonRecords:
    """Field accessors for JSON string records, limited to the keys in ``field_types``.

    The ``helper_columns`` must be added first, in order. The first holds the values as strings, and
    the second holds the numeric fields' values that have a valid number format.
    """

    is_broken = "(src IS NOT NULL AND texts IS NULL)"

    def __init__(self, field_types: Mapping[str, str]) -> None:
        self._numeric_keys = [
            key
            for key, data_type in field_types.items()
            if data_type in ("double", "bigint")
        ]
        string_fields = ", ".join(f"{key}: string" for key in field_types)
        self.helper_columns = (
            parse_json_object(f"struct<{string_fields}>", "texts"),
            self._numerals(),
        )

    def text(self, key: str) -> str:
        """Return the value as a string; null only if the key is missing or its value is null."""
        return f"texts.{key}"

    def value(self, key: str, data_type: str) -> str:
        """Return the value as ``data_type``, or null if it is missing or cannot be cast."""
        if data_type == "string":
            return self.text(key)
        if data_type == "timestamp_ntz":
            return f"if({self.text(key)} RLIKE r'{_ISO_TIME}', try_cast({self.text(key)} AS timestamp_ntz), NULL)"
        numeric_string = f"numerals[{self._numeric_keys.index(key)}]"
        return f"try_cast(try_cast({numeric_string} AS {_READ_AS[data_type]}) AS {data_type})"

    def _numerals(self) -> str:
        values = ", ".join(map(self.text, self._numeric_keys))
        paths = ", ".join(f"'$.{key}'" for key in self._numeric_keys)
        # Only JSON numbers may have an exponent. Exponents are rare enough that reparsing the record is acceptable.
        # Records with duplicate keys cannot be parsed as variants, so fall back to detecting strings by their quotes.
        is_non_string = (
            "schema_of_variant(try_variant_get(try_parse_json(src), path)) != 'STRING'"
        )
        is_number = (
            f"""ifnull({is_non_string}, NOT contains(src, concat('"', text, '"')))"""
        )
        is_valid = f"text RLIKE r'{_PLAIN_DECIMAL}' OR (text RLIKE r'{_WITH_EXPONENT}' AND {is_number})"
        numeric_strings = f"zip_with(array({values}), array({paths}), (text, path) -> if({is_valid}, text, NULL))"
        return evaluate_once(numeric_strings, "numerals")


def is_unconvertible(
    records: VariantRecords | JsonRecords, key: str, data_type: str
) -> str:
    """Return a predicate that is true if ``key`` has a non-null value that cannot be cast to ``data_type``."""
    return (
        f"({records.text(key)} IS NOT NULL AND {records.value(key, data_type)} IS NULL)"
    )
