"""Strict parsing of external JSON. Malformed input yields null instead of raising an error."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_object(body: str, data_type: str) -> str:
    """Parse ``body`` as a struct or map ``data_type``; null unless it is one well-formed object.

    On its own, ``from_json`` accepts trailing garbage and returns partial results for truncated
    input. Wrapping the body in an envelope makes both cases show up in the corrupt-record field.
    The envelope ends with a checksum of the body. The body cannot contain its own checksum, so it
    cannot close the envelope early by injection.
    """
    checksum = f"sha2({body}, 256)"
    envelope = f"""concat('{{"items":[', {body}, '],"seal":"', {checksum}, '"}}')"""
    schema = f"items array<{data_type}>, seal string, _corrupt_record string"
    is_valid = (
        f"e.seal = {checksum} AND e._corrupt_record IS NULL AND size(e.items) = 1"
    )
    parsed = f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), e -> IF({is_valid}, e.items[0], NULL))[0]"


def non_empty_string(variant: str) -> str:
    """Return the value if it is a non-empty JSON string, otherwise null."""
    is_string = f"schema_of_variant({variant}) = 'STRING'"
    return f"IF({is_string}, nullif(CAST({variant} AS STRING), ''), NULL)"


def extract_numbers(variant: str) -> str:
    """Extract the numeric elements of a JSON array as doubles. Non-arrays yield an empty array."""
    items = f"coalesce(try_cast({variant} AS ARRAY<VARIANT>), array())"
    is_number = "left(schema_of_variant(item), 6) IN ('BIGINT', 'DOUBLE', 'DECIMA')"
    return f"CAST(filter({items}, item -> {is_number}) AS ARRAY<DOUBLE>)"


def array_sum(numbers: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({numbers}, 0D, (total, n) -> total + n)"
