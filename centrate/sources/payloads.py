"""Decode the JSON payloads of broker messages into readings, for both batch and streaming DataFrames."""

import math
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from centrate.functions.names import normalize_name
from centrate.functions.parsing import (
    evaluate_once,
    parse_epoch_seconds,
    parse_instant,
    parse_json_number,
)
from centrate.functions.values import is_finite
from centrate.operators.cleaning import filter_parameters
from centrate.operators.small_data import join_lookup
from centrate.schema import MACHINE, PARAMETER, PAYLOAD, RECORDED_AT, VALUE, WIRE_FIELDS

WELL_FORMED = "well_formed"
QUOTED_VALUE = "quoted_value"

# Read every field as a string first, so that a type mismatch in one field does not affect the others.
_JSON_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in WIRE_FIELDS]
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated on each run so that producers cannot spoof it.
_END_SENTINEL = secrets.token_hex(8)

# Above this many names, the substring prefilter costs more than parsing the payload.
_MAX_SEARCHED_NAMES = 8


def decode_payloads(messages: DataFrame, lenient_numbers: bool = False) -> DataFrame:
    """Decode each payload and add the reading columns, without failing on malformed messages.

    ``well_formed`` is true if the payload is exactly one UTF-8 JSON object; if not, all reading columns are
    null. Fields are parsed independently and are null if missing or invalid. A quoted value is invalid unless
    it is ``"NaN"`` or ``lenient_numbers`` is set; its raw text is preserved in ``quoted_value``.
    """
    parsed = F.col("_parsed")
    quoted = F.col(QUOTED_VALUE)
    columns = {
        name.lower(): (
            _parse_json_timestamp(parsed, name)
            if data_type == TimestampType()
            else parsed[name]
        )
        for name, data_type in WIRE_FIELDS.items()
    }
    coerced_value = F.when(quoted == "NaN", math.nan).when(
        F.lit(lenient_numbers), parse_json_number(quoted)
    )
    return (
        _with_json_object(messages, "_parsed")
        .withColumn("_number", evaluate_once(_extract_json_number(parsed, VALUE)))
        .withColumn(QUOTED_VALUE, F.when(F.isnull("_number"), parsed[VALUE]))
        .withColumns(
            {
                **columns,
                VALUE: F.coalesce("_number", coerced_value),
                WELL_FORMED: parsed.isNotNull(),
            }
        )
        .drop("_parsed", "_number")
    )


def may_contain_parameters(parameters: Sequence[str]) -> Column:
    """Build a cheap prefilter, with no false negatives, for payloads that contain any of the given parameters.

    Without backslash escapes, a name has only one JSON representation. A byte search for a few names is several
    times faster than parsing, and most jobs need only a quarter of the messages.
    """
    if len(parameters) > _MAX_SEARCHED_NAMES:
        return F.lit(True)
    substrings = [b"\\", *(name.encode() for name in parameters)]
    return F.exists(F.lit(substrings), lambda substring: F.contains(PAYLOAD, substring))


def decode_parameters(messages: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Decode messages, keeping only readings of the given parameters."""
    return filter_parameters(
        decode_payloads(messages.where(may_contain_parameters(parameters))), parameters
    )


def decode_measurements(messages: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Like ``decode_parameters``, but select only the machine, timestamp, parameter and value.

    The projection is explicit because Spark cannot prune columns across ``foreachBatch``.
    """
    return decode_parameters(messages, parameters).select(
        MACHINE, RECORDED_AT, PARAMETER, VALUE
    )


def repair_readings(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse quoted numbers, map parameters to their canonical catalog names and add a ``status`` column.

    The status is ``malformed``, ``unknown_parameter`` or ``no_value`` for unusable messages,
    ``repaired`` if either fix was applied, and ``ok`` otherwise.
    """
    name_lookup = catalog.groupBy(normalize_name(PARAMETER).alias("_folded")).agg(
        F.min(PARAMETER).alias("_proper")
    )
    normalized = decoded.withColumn("_folded", evaluate_once(normalize_name(PARAMETER)))
    joined = join_lookup(normalized, name_lookup, ["_folded"], "left")
    number = F.coalesce(VALUE, parse_json_number(F.col(QUOTED_VALUE)))
    value = F.when(is_finite(number), number)
    canonical_name = F.col("_proper")
    status = (
        F.when(~F.col(WELL_FORMED), "malformed")
        .when(canonical_name.isNull(), "unknown_parameter")
        .when(value.isNull(), "no_value")
        .when(
            F.isnotnull(QUOTED_VALUE) | (canonical_name != F.col(PARAMETER)), "repaired"
        )
        .otherwise("ok")
    )
    return joined.withColumns(
        {PARAMETER: canonical_name, VALUE: value, "status": status}
    ).drop("_folded", "_proper")


def _with_json_object(messages: DataFrame, output_col: str) -> DataFrame:
    """Parse the payload into a struct column, which is null unless the payload is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is parsed as the
    first element of an array and accepted only if it is immediately followed by the appended sentinel.
    """
    text = F.try_validate_utf8(F.col(PAYLOAD).cast("string"))
    json_array = F.concat(F.lit("["), text, F.lit(f',{{"id":"{_END_SENTINEL}"}}]'))
    elements = F.col(output_col)
    is_single_object = (F.size(elements) == 2) & (
        F.get(elements, 1)["id"] == _END_SENTINEL
    )
    return messages.withColumn(
        output_col,
        evaluate_once(
            F.from_json(
                json_array, ArrayType(_JSON_STRING_SCHEMA), _STRICT_JSON_OPTIONS
            )
        ),
    ).withColumn(output_col, F.when(is_single_object, F.get(elements, 0)))


def _extract_json_number(parsed: Column, name: str) -> Column:
    """Return a field's value if it was sent as a JSON number, otherwise null.

    The string schema cannot distinguish 0 from "0". Only ambiguous payloads are reparsed with a typed schema: those
    containing the field's text in quotes or an escape sequence, and those whose number overflows a double to Infinity.
    """
    payload = F.col(PAYLOAD).cast("string")
    text = parsed[name]
    quoted_text = F.concat(F.lit('"'), text, F.lit('"'))
    is_ambiguous = (
        payload.contains(quoted_text)
        | payload.contains("\\")
        | text.contains("Infinity")
    )
    typed_value = F.from_json(payload, f"{name} double", _STRICT_JSON_OPTIONS)[name]
    return F.when(is_ambiguous, typed_value).otherwise(text.try_cast("double"))


def _parse_json_timestamp(parsed: Column, name: str) -> Column:
    text = parsed[name]
    return F.coalesce(
        parse_instant(text),
        F.when(
            _extract_json_number(parsed, name).isNotNull(), parse_epoch_seconds(text)
        ),
    )
