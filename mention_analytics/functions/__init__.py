"""Column expressions shared by the operators: CSV fields, tokens, dates, amounts."""

from mention_analytics.functions.csv_fields import csv_field_values, csv_fields, field_value
from mention_analytics.functions.dates import (
    format_report_date,
    parse_publication_date,
    parse_transaction_date,
    try_transaction_date,
    utc_date,
)
from mention_analytics.functions.money import line_amount
from mention_analytics.functions.text import tokenize

__all__ = [
    "csv_field_values",
    "csv_fields",
    "field_value",
    "format_report_date",
    "line_amount",
    "parse_publication_date",
    "parse_transaction_date",
    "tokenize",
    "try_transaction_date",
    "utc_date",
]
