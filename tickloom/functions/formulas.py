"""Row-level indicator formulas as Spark SQL expressions. Division by zero returns null."""

from tickloom.functions.clock import DAY, HOUR, micros

SUNDAY, SATURDAY = 1, 7
CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "day_of_month", "month", "is_weekend")


def finite_or_null(number: str) -> str:
    """Cast `number` to double, replacing NaN and infinities with null."""
    return f"if(abs(double({number})) < double('inf'), double({number}), NULL)"


def flag(condition: str) -> str:
    """Encode `condition` as 1 if true, or 0 if false or null."""
    return f"if({condition}, 1, 0)"


def percent_of(amount: str, base: str) -> str:
    """Compute `amount` as a percentage of `base`."""
    return f"(try_divide({amount}, {base}) * 100)"


def momentum(price: str, lagged_price: str) -> str:
    """Compute the percent change from `lagged_price` to `price`."""
    return f"((try_divide({price}, {lagged_price}) - 1) * 100)"


def price_change(previous: str, current: str, tolerance: float = 0.0) -> str:
    """Compute `current - previous`, or 0 if either is null or they are within relative `tolerance`.

    Two bars traded at the same price can have mean prices that differ by floating-point error,
    which must not count as a price change.
    """
    abs_tolerance = f"greatest(abs({previous}), abs({current})) * {tolerance}D"
    return (
        f"if(abs({current} - {previous}) > {abs_tolerance}, {current} - {previous}, 0D)"
    )


def relative_strength_index(gains: str, losses: str) -> str:
    """Compute RSI from a window's gains and losses. RSI is 100 if there are no losses."""
    return f"coalesce(100 - 100 / (1 + try_divide({gains}, {losses})), 100D)"


def calendar_fields(timestamp: str) -> dict[str, str]:
    """Derive the `CALENDAR_COLUMNS` of a timestamp in UTC, regardless of the session time zone."""
    epoch_micros = f"unix_micros({timestamp})"
    time_of_day = f"pmod({epoch_micros}, {micros(DAY)})"
    date = (
        f"date_from_unix_date(int(({epoch_micros} - {time_of_day}) div {micros(DAY)}))"
    )
    expressions = (
        f"int({time_of_day} div {micros(HOUR)})",
        f"dayofweek({date})",
        f"dayofmonth({date})",
        f"month({date})",
        flag(f"dayofweek({date}) IN ({SATURDAY}, {SUNDAY})"),
    )
    return dict(zip(CALENDAR_COLUMNS, expressions))
