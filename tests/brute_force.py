"""The indicators of one series as plain loops, to check the distributed versions against."""

from statistics import fmean, stdev

from tickloom.operators.indicators import Indicators

Values = list[float | None]


def compute_rolling_statistic(
    values: Values, period: int, statistic=fmean, least: int = 1
) -> Values:
    """A statistic of the values that are present in each row's frame."""
    frames = (values[max(0, end - period) : end] for end in range(1, len(values) + 1))
    present = ([value for value in frame if value is not None] for frame in frames)
    return [statistic(frame) if len(frame) >= least else None for frame in present]


def compute_ema(prices: Values, period: int) -> Values:
    """The mean so far for `period` rows, and the recurrence from there on."""
    levels = compute_rolling_statistic(prices[:period], period)
    for price in prices[period:]:
        level = levels[-1]
        if price is not None:
            level = (
                price if level is None else level + 2 / (period + 1) * (price - level)
            )
        levels.append(level)
    return levels


def shift(values: Values, offset: int) -> Values:
    """The value `offset` rows later."""
    places = range(offset, len(values) + offset)
    return [values[place] if 0 <= place < len(values) else None for place in places]


def apply_elementwise(formula, left: Values, right: Values) -> Values:
    """A formula of two columns; None where a value is missing or it divides by zero."""

    def apply(one, other):
        try:
            return None if one is None or other is None else formula(one, other)
        except ZeroDivisionError:
            return None

    return list(map(apply, left, right))


def compute_expected_indicators(
    prices: Values, wanted: Indicators
) -> dict[str, Values]:
    """All columns but the calendar's, for a set in which every kind of indicator is present."""
    columns = {f"sma_{n}": compute_rolling_statistic(prices, n) for n in wanted.sma}
    columns |= {f"ema_{n}": compute_ema(prices, n) for n in wanted.ema_periods}

    n, width = wanted.bollinger
    middle = compute_rolling_statistic(prices, n)
    deviation = compute_rolling_statistic(prices, n, stdev, least=2)
    columns[f"bb_middle_{n}"] = middle
    columns[f"bb_upper_{n}"] = apply_elementwise(
        lambda m, d: m + width * d, middle, deviation
    )
    columns[f"bb_lower_{n}"] = apply_elementwise(
        lambda m, d: m - width * d, middle, deviation
    )

    moves = [
        move or 0.0
        for move in apply_elementwise(float.__sub__, prices, shift(prices, -1))
    ]
    gains = compute_rolling_statistic([max(move, 0) for move in moves], wanted.rsi)
    losses = compute_rolling_statistic([max(-move, 0) for move in moves], wanted.rsi)
    strength = (
        100 - 100 / (1 + gain / loss) if loss else 100
        for gain, loss in zip(gains, losses)
    )
    columns[f"rsi_{wanted.rsi}"] = list(strength)

    fast, slow, signal = wanted.macd
    line = apply_elementwise(
        float.__sub__, columns[f"ema_{fast}"], columns[f"ema_{slow}"]
    )
    columns |= {
        "macd_line": line,
        "macd_signal": compute_rolling_statistic(line, signal),
    }
    columns["macd_histogram"] = apply_elementwise(
        float.__sub__, line, columns["macd_signal"]
    )

    n = wanted.volatility
    columns[f"volatility_{n}"] = deviation = compute_rolling_statistic(
        prices, n, stdev, least=2
    )
    columns[f"volatility_pct_{n}"] = apply_elementwise(
        lambda d, p: d / p * 100, deviation, prices
    )
    for n in wanted.momentum:
        columns[f"momentum_{n}"] = apply_elementwise(
            _percent_change, shift(prices, -n), prices
        )

    n = wanted.horizon
    changes = apply_elementwise(_percent_change, prices, shift(prices, n))
    columns |= {
        f"target_price_{n}": shift(prices, n),
        f"target_pct_change_{n}": changes,
    }
    columns[f"target_direction_{n}"] = [int((change or 0) > 0) for change in changes]
    return columns


def _percent_change(before: float, after: float) -> float:
    return (after - before) / before * 100
