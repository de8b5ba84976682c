"""Tests for decoding frames, messages and pages. All malformed payloads are synthetic."""

import json

from tests.records import (
    ABSENT,
    NOON,
    make_page_candle,
    event,
    frame,
    make_trade_message,
    page,
    make_raw_message,
    table,
    trade,
    write_archive,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tickloom.functions.clock import epoch_ms
from tickloom.plans.ingest import feed_trades_decode, trades_encode_messages
from tickloom.schemas import TRADE_SCHEMA
from tickloom.sources.archive import read_archive
from tickloom.sources.feed import classify_frames
from tickloom.sources.messages import decode_trades
from tickloom.sources.pages import (
    extract_candles,
    page_elements,
    get_rejected_page_parts,
)

# Payloads that try to escape the decoder's JSON wrapper. "@" is a placeholder for a valid value.
JSON_INJECTION_TEMPLATES = (
    '@],"x":[1',
    '@],"complete":true} junk',
    "@]}",
    "@,@]}",
    '1],"found":[@',
    '1],"found":[@,@',
    '1],"found":[@,@,@]}',
)
FRAME_VALIDATION_CASES = {
    event(): ("accepted", None),
    event(p=" 1e2 ", q=3, T=None, t=None, m=None): ("accepted", None),
    event(s="12"): ("accepted", None),
    event(s="true"): ("accepted", None),
    event(s=12): ("rejected", "symbol"),
    event(s=True): ("rejected", "symbol"),
    event(s=ABSENT): ("rejected", "symbol"),
    event(p="NaN"): ("rejected", "price"),
    event(p="1e999"): ("rejected", "price"),
    event(p="1d"): ("rejected", "price"),
    event(q="0x1p3"): ("rejected", "quantity"),
    event(T=ABSENT): ("rejected", "timestamp"),
    event(T="1712059200000"): ("rejected", "timestamp"),
    event(t=7.0): ("rejected", "trade_id"),
    event(t=2**63): ("rejected", "trade_id"),
    event(m="true"): ("rejected", "is_buyer_maker"),
    event(e="Trade"): ("other_event", None),
    event(e=None): ("control", None),
    f'{{"data": {event()}}}': ("control", None),
    f"[{event()}]": ("malformed", None),
    f"{event()},{event()}": ("malformed", None),
    f"{event()} x": ("malformed", None),
    event()[:-1]: ("malformed", None),
    event().replace('"', "'"): ("malformed", None),
    "null": ("malformed", None),
    " ": ("malformed", None),
    "": ("empty", None),
    None: ("empty", None),
}


def test_classify_frames_sets_kind_and_bad_field(spark):
    classified = classify_frames(
        table(spark, "feed_frames", map(frame, FRAME_VALIDATION_CASES))
    )
    actual = collect_sorted_tuples(classified, "payload", "kind", "bad_field")
    assert {
        payload: (kind, bad_field) for payload, kind, bad_field in actual
    } == FRAME_VALIDATION_CASES


def test_json_keys_are_case_sensitive(spark):
    classified = classify_frames(table(spark, "feed_frames", [frame(event(s=" ÑA"))]))
    assert collect_sorted_tuples(classified, *TRADE_SCHEMA.names) == [
        (" ña", 10.5, 2.0, epoch_ms(NOON), 7, True)
    ]


def test_filtering_frames_does_not_reparse_json(spark, archive):
    plan = get_physical_plan(feed_trades_decode(spark, archive))
    assert (plan.count("from_json"), plan.count("RLIKE")) == (2, 2)


def test_invalid_message_field_does_not_affect_other_fields(spark):
    messages = [
        make_trade_message(price="10.0", trade_id=ABSENT),
        make_trade_message(timestamp=2**62, is_buyer_maker={"nested": [1]}),
        make_raw_message(b'{"quantity": 2e0, "symbol": [1, 2], "Price": 3}'),
        make_raw_message(make_trade_message()["value"][:-1]),
        make_raw_message('{"symbol": "é", "price": 1}'.encode("latin-1")),
    ]
    decoded = decode_trades(table(spark, "trade_messages", messages))
    assert collect_sorted_tuples(decoded, "log_offset", *TRADE_SCHEMA.names) == [
        (0, "aaa", None, 1.0, NOON, None, False),
        (1, "aaa", 10.0, 1.0, None, 1, None),
        (2, "[1,2]", None, 2.0, None, None, None),
        (3, *[None] * 6),
        (4, *[None] * 6),
    ]


def test_invalid_page_elements_are_rejected_and_valid_ones_kept(spark):
    valid_candle = make_page_candle(NOON)
    mixed = [
        valid_candle[:10],
        valid_candle,
        json.dumps(valid_candle),
        [0.5, *valid_candle[1:]],
        valid_candle,
    ]
    elements = page_elements(
        table(spark, "candle_pages", map(page, (mixed, "<p>", [])))
    )

    assert collect_sorted_tuples(
        extract_candles(elements), "position", "symbol", "close"
    ) == [
        (1, "aaa", 10.0),
        (4, "aaa", 10.0),
    ]
    rejected = collect_sorted_tuples(get_rejected_page_parts(elements))
    assert [row[:3] for row in rejected[:-1]] == [
        (0, position, "bad_element") for position in (0, 2, 3)
    ]
    assert json.loads(rejected[0][3]) == valid_candle[:10]
    assert rejected[-1] == (1, None, "unreadable", "<p>")


def test_json_injection_is_rejected_in_messages_frames_and_pages(spark):
    def build_payloads(value):
        return [template.replace("@", value) for template in JSON_INJECTION_TEMPLATES]

    messages = [
        make_raw_message(text.encode())
        for text in build_payloads(make_trade_message()["value"].decode())
    ]
    decoded = decode_trades(table(spark, "trade_messages", messages))
    frames = classify_frames(
        table(spark, "feed_frames", map(frame, build_payloads(event())))
    )
    pages = table(
        spark,
        "candle_pages",
        map(page, build_payloads(json.dumps([make_page_candle(NOON)]))),
    )

    assert set(collect_sorted_tuples(decoded, *TRADE_SCHEMA.names)) == {(None,) * 6}
    assert set(collect_sorted_tuples(frames, "kind")) == {("malformed",)}
    assert set(collect_sorted_tuples(page_elements(pages), "outcome")) == {
        ("unreadable",)
    }


def test_duplicate_json_key_in_one_element_does_not_drop_candles(spark):
    valid_json = json.dumps(make_page_candle(NOON))
    duplicate_key_json = '{"a":1,"a":2}'
    parts = [
        valid_json,
        duplicate_key_json,
        json.dumps(valid_json),
        "null",
        f"{valid_json[:-1]},{duplicate_key_json}]",
    ]
    elements = page_elements(
        table(spark, "candle_pages", [page(f"[{','.join(parts)}]")])
    )

    assert collect_sorted_tuples(extract_candles(elements), "position", "close") == [
        (0, 10.0),
        (4, 10.0),
    ]
    assert collect_sorted_tuples(get_rejected_page_parts(elements), "position") == [
        (1,),
        (2,),
        (3,),
    ]


def test_integer_validation_matches_for_quoted_and_unquoted_numbers(spark):
    remaining_fields = json.dumps(make_page_candle(NOON)[1:])[1:]
    times = ["1712059200000.0", "1.7120592e12", "1712059200000.5", "1e19"]
    parts = [
        f"[{quote}{time}{quote},{remaining_fields}"
        for time in times
        for quote in ("", '"')
    ]
    elements = page_elements(
        table(spark, "candle_pages", [page(f"[{','.join(parts)}]")])
    )
    expected = [(position, 1712059200000) for position in range(4)]
    assert (
        collect_sorted_tuples(extract_candles(elements), "position", "open_time")
        == expected
    )


def test_trade_encoding_is_lossless(spark, tmp_path):
    trades = [
        trade('ñ "\\\n😀 ', price=0.1 + 0.2, quantity=5e-324, trade_id=2**63 - 1),
        trade("", price=1.7976931348623157e308, quantity=0.0, trade_id=-(2**63)),
        *[dict.fromkeys(TRADE_SCHEMA.names)] * 2,
    ]
    archive = write_archive(tmp_path, trades=trades)
    messages = trades_encode_messages(spark, archive)

    source = read_archive(spark, archive, "trades")
    assert_same_rows(
        messages.select(*TRADE_SCHEMA.names),
        source.select(*TRADE_SCHEMA.names),
        tolerance=0,
    )
    for row in messages.collect():
        non_null_fields = {
            name: row[name] for name in TRADE_SCHEMA.names if row[name] is not None
        }
        assert (row.message_key, json.loads(row.message_value)) == (
            row.symbol,
            non_null_fields,
        )


def test_round_trip_preserves_all_archived_trades(spark, archive):
    source = read_archive(spark, archive, "trades").select(*TRADE_SCHEMA.names)
    assert_same_rows(
        trades_encode_messages(spark, archive).select(*TRADE_SCHEMA.names), source, 0
    )
