"""Typed readers and writers for the bank tables."""

from loanlens.sources.bank import (
    BANK_TABLES,
    BankTables,
    load_bank_tables,
    read_delimited,
    read_table,
    write_predictions,
)

__all__ = [
    "BANK_TABLES",
    "BankTables",
    "load_bank_tables",
    "read_delimited",
    "read_table",
    "write_predictions",
]
