"""Column names and schemas for readings and broker messages."""

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READING_ID = "id"
MACHINE = "id_macchina"
VALUE = "valore"
RECORDED_AT = "data_registrazione"
CREATED_AT = "createdat"
UPDATED_AT = "updatedat"
PARAMETER = "nome_parametro"
TYPE_TAG = "tipo_dato"

# The fields of a reading as named in CSV headers and JSON payloads. Tables use the same names in lowercase.
WIRE_FIELDS = {
    "id": StringType(),
    "id_macchina": StringType(),
    "valore": DoubleType(),
    "data_registrazione": TimestampType(),
    "createdAt": TimestampType(),
    "updatedAt": TimestampType(),
    "nome_parametro": StringType(),
    "tipo_dato": StringType(),
}

READING_SCHEMA = StructType(
    [StructField(name.lower(), data_type) for name, data_type in WIRE_FIELDS.items()]
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

MESSAGE_ID = "message_id"
TOPIC = "topic"
RECEIVED_AT = "received_at"
PAYLOAD = "payload"

MESSAGE_SCHEMA = (
    "message_id bigint, topic string, partition_no int, offset_no bigint, "
    "received_at timestamp, payload binary"
)

# Position of a reading within its series, which is also its row number after alignment.
ROW_ID = "row_id"
PREDICTION = "prediction"
