"""Column expressions shared by the operators; all run inside the JVM."""

from contrail.functions.text import csv_fields, field, integer_text, is_integer_text
from contrail.functions.flags import cancelled_flag, is_cancelled_text
from contrail.functions.messages import message_status, parse_message, json_number, json_text

__all__ = [
    "csv_fields", "field", "integer_text", "is_integer_text",
    "cancelled_flag", "is_cancelled_text",
    "message_status", "parse_message", "json_number", "json_text",
]
