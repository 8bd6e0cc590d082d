"""Non-blocking data quality checks for clinical messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

from sitesync.functions.payload import PRESENCE, ColumnSpec
from sitesync.functions.text import is_blank

# A result cannot be reported to a doctor without these fields.
CRITICAL_FIELDS = ("Result", "ResultReceivedDate", "CreatedDate")
# A finding's record ID comes from the first of these fields present in the message.
_ID_FIELDS = ("ResultID", "OrderID")
_MISSING_ID = "N/A"

AUDIT_READINGS = {
    **{
        f"raw_{name}": ColumnSpec("string", name)
        for name in (*CRITICAL_FIELDS, *_ID_FIELDS)
    },
    **{f"has_{name}": ColumnSpec(PRESENCE, name) for name in _ID_FIELDS},
}
# Result fields read as raw strings, exactly as they were sent.
TRACE_READINGS = {
    "result_id": ColumnSpec("string", "ResultID"),
    "db_status": ColumnSpec("string", "DbStatus"),
    "result_text": ColumnSpec("string", "Result"),
}


def find_missing_critical_fields(decoded: DataFrame) -> DataFrame:
    """Find well-formed messages, decoded with ``AUDIT_READINGS``, with a missing or blank critical field."""
    missing_fields = [
        when(is_blank(f"raw_{name}"), lit(name)) for name in CRITICAL_FIELDS
    ]
    record_id = lit(_MISSING_ID)
    for name in reversed(_ID_FIELDS):
        record_id = when(col(f"has_{name}"), col(f"raw_{name}")).otherwise(record_id)
    return decoded.filter(
        col("well_formed") & coalesce(*missing_fields).isNotNull()
    ).select(
        "seq",
        "topic",
        record_id.alias("record_id"),
        array_compact(array(*missing_fields)).alias("missing_fields"),
    )
