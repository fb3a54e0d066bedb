"""Reading the six report fields out of a JSON log record."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from topuplens.settings import LOG_FIELDS

# Output names of the parsed fields, in the order of LOG_FIELDS.
SNAKE_NAMES = {
    "serviceName": "service_name",
    "bussinessRst": "bussiness_rst",
    "chargefee": "chargefee",
    "requestId": "request_id",
    "receiveNotifyTime": "receive_notify_time",
    "provinceCode": "province_code",
}


RECORDS_DDL = "array<struct<" + ",".join(f"{name}:string" for name in LOG_FIELDS) + ">>"

# A bare number, by the JSON grammar, as the value of one of the fields.
_BARE_NUMBER = (
    r'("(?:' + "|".join(LOG_FIELDS) + r')"[ \t\r\n]*:[ \t\r\n]*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])"
)


# Closes the array that a text is read in. New in each process, so that no text can hold it.
_END = uuid.uuid4().hex


def parse_record(value: Column) -> Column:
    """Parse one JSON text into an array that holds the six fields as text, or no such record.

    The parser would rewrite a large or fractional number, so bare numbers are quoted first
    and keep their literal digits. The text is read as the first element of an array whose
    second is a mark. Anything before or after the object then shows as a failed parse, more
    elements, or a missing mark. JSON null reads as a missing field.
    """
    quoted = F.regexp_replace(value, _BARE_NUMBER, '$1"$2"')
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    end = F.lit(',{"%s":"%s"}]' % (LOG_FIELDS[0], _END))
    return F.from_json(F.concat(F.lit("["), quoted, end), RECORDS_DDL, strict)


def is_malformed(record: Column) -> Column:
    """True when the value was null, not JSON, or not a single JSON object."""
    closed = (F.size(record) == 2) & (F.get(record, F.lit(1))[LOG_FIELDS[0]] == _END)
    return ~F.coalesce(closed, F.lit(False)) | F.get(record, F.lit(0)).isNull()


def field(record: Column, name: str) -> Column:
    """One field of a parsed record; null when the record is malformed."""
    return F.when(~is_malformed(record), F.get(record, F.lit(0))[name])


def is_notification(service_name: Column, service: str) -> Column:
    """Case-insensitive match of the record kind; white space is significant."""
    return F.lower(service_name) == F.lit(service.lower())
