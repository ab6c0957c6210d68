"""The page-flow stream processes raw messages only as needed to compute screen transitions."""

import pytest

from clickweir.operators.enrich import SCREEN_VIEW, validate_messages
from clickweir.sources.tables import stream_table
from clickweir.streaming.activity import start_page_flow
from tests.comparing import assert_rows, collect_rows
from tests.measuring import count_input_rows
from tests.samples import body, entity, event, message, messages, write_table

SESSION, SCREEN = (
    f"org.example.tracker/{name}/jsonschema/1-0-0"
    for name in ("client_session", "screen_view")
)
REGISTRY = {f"iglu:{SESSION}": {}, f"iglu:{SCREEN}": {}}


def view(screen, timestamp, session_id="s", **fields):
    return event(
        "e",
        [entity(SESSION, sessionId=session_id)],
        entity(SCREEN, name=screen),
        dtm=str(timestamp),
        **fields,
    )


@pytest.fixture
def moves_after(spark, tmp_path):
    """Return a helper that appends messages, runs the stream until caught up, and returns all transitions."""

    def process_messages(rows):
        write_table(tmp_path, "hub_messages", rows)
        log_df = stream_table(spark, str(tmp_path), "hub_messages")
        return sorted(
            collect_rows(start_page_flow(log_df, REGISTRY, f"{tmp_path}/job").result())
        )

    return process_messages


def test_each_message_is_read_once(spark, moves_after):
    log = [
        message(0, body(view("a", 1), view("b", 2))),
        *(message(n, body(event())) for n in range(1, 1000)),
    ]
    assert 1000 <= count_input_rows(spark, lambda: moves_after(log)) < 1100


def test_incomplete_and_duplicate_views_add_no_transitions(moves_after):
    # The malformed message bodies are synthetic.
    malformed = [
        message(0, None),
        message(1, b""),
        message(2, body(view("cut", 2))[:-1]),
    ]
    incomplete = [
        message(
            3,
            body(
                view(None, 2),
                view("no session", 2, None),
                view("no time", ""),
                view("bad", 2, res="wide"),
            ),
        ),
        message(4, body(view("no arrival", 2)), enqueued_time=None),
    ]
    valid = message(5, body(view("a", 1), view("", 3)))
    assert moves_after([]) == []
    assert moves_after([*malformed, *incomplete, valid, valid]) == [("a", "", 1)]
    assert moves_after([valid, message(6, body(view("late", 2)), "2024-02-05")]) == [
        ("a", "late", 1),
        ("late", "", 1),
    ]


def test_validation_skips_events_that_cannot_be_screen_views(spark):
    cart_event = event("other", custom=entity("com.shop/cart/jsonschema/1-0-0"))
    log_df = messages(
        spark, [body(event("plain"), cart_event, view("a", 1)), body(cart_event), None]
    )
    validated_df = validate_messages(log_df, REGISTRY, custom_event=SCREEN_VIEW)
    assert_rows(validated_df.select("message_offset", "event_index"), [(0, 2)])


def test_screen_views_are_detected_regardless_of_json_escaping(moves_after):
    inner, outer = view("inner", 2), view("outer", 4)
    inner["ue_pr"] = inner["ue_pr"].replace("/screen_view", r"\/screen\u005fview")
    non_view = event(
        "e",
        [entity(SESSION, sessionId="s")],
        entity(SESSION, name="screen_view"),
        dtm="3",
    )
    bodies = [
        body(view("a", 1), inner, non_view),
        body(outer).replace(b"screen_view", rb"\u0073creen_view"),
    ]
    log = [message(offset, payload) for offset, payload in enumerate(bodies)]
    assert moves_after(log) == [("a", "inner", 1), ("inner", "outer", 1)]
