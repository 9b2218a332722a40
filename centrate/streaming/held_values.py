"""Turning the long message stream into wide rows by holding one value of each parameter.

``pivot`` is not allowed on a stream, and ``first`` depends on the order in which tasks happen to finish.
These aggregates take the least or greatest of a total order instead, so their result does not depend on
batch sizes or retries. Their state is one row for each group, and each task sends one row for each group to
the shuffle, even if the whole fleet is a single group.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.functions.names import wide_column, wide_columns
from centrate.functions.values import is_finite, value_array
from centrate.operators.snapshots import filter_valid_readings
from centrate.schema import (
    MACHINE,
    MESSAGE_ID,
    PARAMETER,
    PAYLOAD,
    RECEIVED_AT,
    RECORDED_AT,
    TOPIC,
    VALUE,
)
from centrate.sources.payloads import (
    decode_parameters,
    decode_payloads,
    may_contain_parameters,
)


def first_values_by_topic(
    messages: DataFrame, parameters: Sequence[str], lenient_numbers: bool = False
) -> DataFrame:
    """For each topic and each of the parameters, the first value from any machine, as long rows.

    All other messages of a topic share one row without a name.
    """
    relevant = messages.withColumn(
        PAYLOAD, F.when(may_contain_parameters(parameters), F.col(PAYLOAD))
    )
    is_wanted = F.col(PARAMETER).isin(list(parameters))
    name = F.when(is_wanted, F.col(PARAMETER)).alias(PARAMETER)
    return (
        decode_payloads(relevant, lenient_numbers)
        .groupBy(TOPIC, name)
        .agg(_first_value(is_wanted).alias(VALUE))
    )


def first_values_by_machine(
    messages: DataFrame, parameters: Sequence[str], finite_only: bool = False
) -> DataFrame:
    """One wide row for each machine: the first value of each parameter, and ``n_messages`` about them.

    A NaN is held like any other value, unless ``finite_only`` leaves such messages out.
    """
    readings = decode_parameters(messages, parameters).dropna(subset=MACHINE)
    if finite_only:
        readings = readings.where(is_finite(VALUE))
    firsts = [
        _first_value(F.col(PARAMETER) == name).alias(wide_column(name))
        for name in dict.fromkeys(parameters)
    ]
    return readings.groupBy(MACHINE).agg(*firsts, F.count("*").alias("n_messages"))


def get_first_value_updates(
    readings: DataFrame, parameters: Sequence[str]
) -> DataFrame:
    """Each decoded message that filled a cell of its machine's wide row of first values, with the row just after it."""
    columns = wide_columns(parameters)
    filled = F.coalesce(
        *[
            F.when(F.col(wide_column(name)) == F.col("filling"), name)
            for name in parameters
        ]
    )
    fillings = F.sort_array(F.array_compact(F.array(*columns)))
    return (
        readings.dropna(subset=MACHINE)
        .groupBy(MACHINE)
        .agg(*_first_value_aggregates(parameters))
        .select("*", F.posexplode(fillings).alias("n_before", "filling"))
        .select(
            MACHINE,
            (F.col("n_before") + 1).alias("n_filled"),
            filled.alias(PARAMETER),
            "filling.*",
            *[
                F.when(F.col(name) <= F.col("filling"), F.col(name)[VALUE]).alias(name)
                for name in columns
            ],
        )
    )


def latest_values_by_machine(
    messages: DataFrame, parameters: Sequence[str]
) -> DataFrame:
    """One wide row for each machine: the most recently recorded finite value of each parameter.

    ``oldest_time`` and ``newest_time`` show how far apart these values were recorded.
    """
    readings = filter_valid_readings(
        decode_parameters(messages, parameters), parameters
    )
    ranked = F.struct(RECORDED_AT, RECEIVED_AT, MESSAGE_ID, VALUE)
    held = readings.groupBy(MACHINE).agg(
        *[
            F.max(F.when(F.col(PARAMETER) == name, ranked)).alias(wide_column(name))
            for name in parameters
        ]
    )
    times = F.array(*[F.col(name)[RECORDED_AT] for name in wide_columns(parameters)])
    return _unwrap_value_structs(
        held.withColumns(
            {"oldest_time": F.array_min(times), "newest_time": F.array_max(times)}
        ),
        parameters,
    )


def count_non_null_parameters(parameters: Sequence[str]) -> Column:
    """How many of the parameters have a value in a wide row."""
    return F.size(F.array_compact(value_array(wide_columns(parameters))))


def _first_value(is_wanted: Column) -> Column:
    """The order of arrival is a single number, so that the aggregate is hashed and no message is sorted."""
    arrival = F.unix_micros(RECEIVED_AT).cast("decimal(18,0)") * F.lit(
        Decimal(2**64)
    ) + F.col(MESSAGE_ID)
    return F.min_by(VALUE, F.when(is_wanted & F.isnotnull(VALUE), arrival))


def _first_value_aggregates(parameters: Sequence[str]) -> list[Column]:
    ranked = F.when(F.isnotnull(VALUE), F.struct(RECEIVED_AT, MESSAGE_ID, VALUE))
    return [
        F.min(F.when(F.col(PARAMETER) == name, ranked)).alias(wide_column(name))
        for name in dict.fromkeys(parameters)
    ]


def _unwrap_value_structs(held: DataFrame, parameters: Sequence[str]) -> DataFrame:
    return held.withColumns(
        {name: F.col(name)[VALUE] for name in wide_columns(parameters)}
    )
