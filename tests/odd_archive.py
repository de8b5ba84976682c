"""A small archive of edge cases. All records, including the corrupt ones, are synthetic."""

from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.records import (
    ABSENT,
    candle,
    make_page_candle,
    event,
    frame,
    make_trade_message,
    page,
    make_price_point,
    make_raw_message,
    trade,
    write_archive,
)
from tickloom.functions.clock import (
    DAY,
    FOUR_HOURS,
    HOUR,
    MILLISECOND,
    MINUTE,
    epoch_ms,
    utc,
)

# The first symbol is repeated to create key skew.
SYMBOLS = ("aaa", "aaa", "aaa", "bbb", "AAA", " aaa", "", None, "ñé/%=x")
DELAYS = (*[timedelta(0)] * 5, 10 * MINUTE, 10 * MINUTE + MILLISECOND, 6 * DAY)


def write_edge_case_archive(folder: Path) -> str:
    """Write the deterministic edge-case archive and return its path."""
    rng = Random(7)
    watchlist_symbols = (" AAA ", "aaa", "bbb", "ÑÉ", "flat", "never", "", "  ", None)
    return write_archive(
        folder,
        trades=_generate_trades(rng),
        trade_messages=sorted(_messages(rng), key=lambda row: row["appended_at"]),
        feed_frames=_generate_frames(rng),
        price_points=_points(rng),
        candles=_generate_candles(rng),
        candle_pages=_generate_pages(),
        watchlist=[{"symbol": symbol} for symbol in watchlist_symbols],
    )


def _generate_amount(rng: Random) -> float | None:
    return rng.choice([None, 0.0, 5.0, *(rng.randint(1, 4000) / 64 for _ in range(7))])


def _generate_trade_fields(rng: Random) -> dict:
    return {
        "price": _generate_amount(rng),
        "quantity": _generate_amount(rng),
        "trade_id": rng.choice([None, -3, *rng.sample(range(90), 6)]),
        "is_buyer_maker": rng.choice([None, True, False]),
    }


def _generate_trades(rng: Random) -> Iterator[dict]:
    for _ in range(400):
        event_time = (
            utc(2024, 3, 8) + rng.randrange(60) * HOUR - rng.randrange(2) * MILLISECOND
        )
        received_at = event_time + rng.choice([*DELAYS, -HOUR])
        nullable_time = rng.choice([None, *[event_time] * 9])
        symbol = rng.choice(SYMBOLS)
        fields = _generate_trade_fields(rng)
        row = trade(symbol, nullable_time, received_at=received_at, **fields)
        yield from [row] * rng.choice([1, 1, 1, 3])


def _messages(rng: Random) -> Iterator[dict]:
    for _ in range(400):
        event_time = (
            utc(2024, 3, 31)
            + rng.randrange(40) * 8 * HOUR
            + rng.randrange(-2, 3) * MINUTE
        )
        symbol = rng.choice(SYMBOLS)
        fields = _generate_trade_fields(rng)
        for delay in rng.sample(DELAYS, rng.choice([1, 1, 3])):
            yield make_trade_message(symbol, event_time, delay, **fields)
    yield make_trade_message("bbb", utc(2024, 4, 12), late=-10 * DAY)
    yield make_trade_message(
        price="12.5", quantity=ABSENT, trade_id=1.5, is_buyer_maker=1, extra=[{}]
    )
    yield make_trade_message(timestamp=None)
    valid_payload = make_trade_message()["value"]
    for value in (
        None,
        b"",
        b"null",
        b"[]",
        b"\xff\xfe",
        valid_payload[:-9],
        valid_payload + b"x",
        valid_payload * 2,
    ):
        yield make_raw_message(value, key=None)


def _generate_frames(rng: Random) -> Iterator[dict]:
    edge_case_overrides = [
        {key: value}
        for key in "espqTtm"
        for value in (None, ABSENT, "n/a", 12, True, " 1e2 ", "NaN", [1])
    ]
    for overrides in [*edge_case_overrides, *[{}] * 150]:
        event_time = utc(2024, 4, 15, 23) + rng.randrange(200) * MINUTE / 2
        defaults = {
            "s": rng.choice(["AAA", "aaa", "1BB", "ÑÉ", " AAA", ""]),
            "p": rng.random(),
        }
        yield frame(event(event_time, **{**defaults, **overrides}), event_time)
    for payload in (
        None,
        "",
        " ",
        "[]",
        "{}",
        '{"id":1}',
        event()[:-1],
        f"{event()}\n{event()}",
    ):
        yield frame(payload, utc(2024, 4, 16))


def _points(rng: Random) -> list[dict]:
    points = [make_price_point("single", utc(2024, 3, 2), 3.0)]
    for step in range(120):
        event_time = utc(2024, 2, 10) + step * 10 * HOUR
        points.append(make_price_point("flat", event_time, 0.1))
        points.append(make_price_point("unpriced", event_time, None))
        points.append(
            make_price_point(
                "slow start", event_time, None if step < 80 else float(step)
            )
        )
    for _ in range(900):
        event_time = utc(2024, 2, 20) + rng.randrange(240) * FOUR_HOURS
        fields = {
            "volume": _generate_amount(rng),
            "received_at": event_time + rng.choice(DELAYS),
        }
        nullable_time = rng.choice([None, *[event_time] * 40])
        price = rng.choice([900.0, *[_generate_amount(rng)] * 15])
        points.append(
            make_price_point(rng.choice(SYMBOLS), nullable_time, price, **fields)
        )
    rng.shuffle(points)
    return points


def _generate_candles(rng: Random) -> Iterator[dict]:
    edge_case_overrides = (
        {"close": None},
        {"close": 0.0},
        {"close_time": None},
        {"volume": None, "low": None},
        {"volume": 0.0},
        {"high": 0.01, "number_of_trades": -1},
    )
    for symbol in ("aaa", "bbb", "flat", ""):
        price = 20.0
        for step in range(160):
            start = utc(2024, 3, 5, 16) + step * FOUR_HOURS
            price *= 1 if symbol == "flat" else rng.lognormvariate(0, 0.02)
            if rng.random() < 0.95:
                yield candle(symbol, start, price)
            if rng.random() < 0.1:
                yield candle(symbol, start, price + 1, fetched_at=start + HOUR)
            if rng.random() < 0.04 and symbol != "flat":
                yield candle(symbol, start, price, **rng.choice(edge_case_overrides))
    yield candle("aaa", utc(2024, 3, 9), open_time=epoch_ms(utc(2024, 3, 9)) + 1)
    yield candle(
        "unfinished", utc(2024, 3, 9), fetched_at=utc(2024, 3, 9, 4) - MILLISECOND
    )


def _generate_pages() -> Iterator[dict]:
    starts = [utc(2024, 3, 30) + step * FOUR_HOURS for step in range(20)]
    boundary_starts = [
        utc(2024, 1, 17, 20),
        utc(2024, 1, 18),
        utc(2024, 4, 17),
        utc(2024, 4, 17, 4),
    ]
    valid_candle = make_page_candle(starts[0], 7.0)
    yield page([make_page_candle(start) for start in starts + boundary_starts])
    yield page([make_page_candle(start, 20.0) for start in starts], "FLAT")
    yield page(
        [make_page_candle(start) for start in starts], "BBB", fetched_at=starts[5]
    )
    yield page(
        [make_page_candle(starts[1], 1.0), make_page_candle(starts[1], 2.0)], "ÑÉ"
    )
    yield page(
        [
            None,
            valid_candle[:10],
            valid_candle,
            5,
            {},
            [None, *valid_candle[1:]],
            [*valid_candle[:3], "NaN", *valid_candle[4:]],
        ]
    )
    yield page(
        [
            [str(valid_candle[0]), 1.5, *valid_candle[2:8], "4", *valid_candle[9:11]],
            [*valid_candle[:8], 2**31, *valid_candle[9:]],
        ]
    )
    truncated_body = page([valid_candle, valid_candle])["body"][:-20]
    for body in (
        [],
        [None],
        {"code": -11},
        {"code": "7"},
        "<html>",
        "",
        None,
        "3",
        truncated_body,
    ):
        yield page(body)
