"""Convert market symbols to the internal and exchange formats."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, upper


def normalize_symbol(symbol: Column) -> Column:
    """Trim and lowercase a user-entered symbol to match the format used in records."""
    return lower(trim(symbol))


def to_exchange_symbol(symbol: Column) -> Column:
    """Uppercase a symbol for use in exchange requests."""
    return upper(symbol)
