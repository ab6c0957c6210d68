"""All conversations in this file are synthetic test data."""

import random
import re
from collections import defaultdict
from itertools import product

from pyspark.sql.functions import lit

from clickweir.llm.chat import format_chats
from clickweir.llm.queries import read_table, rendered_chats
from clickweir.sources.storage import create_literal_df
from tests.comparing import assert_rows, collect_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")


def create_turns_df(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def render_chatml(*messages):
    return "".join(
        f"<|im_start|>{ROLES[role]}\n{text}<|im_end|>\n" for role, text in messages
    )


def parse_messages(text):
    messages = [
        (r[0], body)
        for r, body in re.findall(
            r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL
        )
    ]
    assert render_chatml(*messages) == text and VALID_ROLE_SEQUENCE.fullmatch(
        "".join(role for role, _ in messages)
    )
    return messages


def brute_force_min_repair_cost(input_roles):
    """Return the minimum cost over all relabellings, merges and insertions that yield a valid role sequence."""
    valid_sequences = [
        s + "ua" + "".join(exchanges)
        for s in ("", "s")
        for n in range(5)
        for exchanges in product(("ua", "ta"), repeat=n)
    ]
    costs = []
    for roles in product(*({role, "u", "a"} - {"?"} for role in input_roles)):
        merge_options = [
            (False, True) if i and roles[i - 1] == role else (False,)
            for i, role in enumerate(roles)
        ]
        for merges in product(*merge_options):
            remaining_roles = [
                role for role, merged in zip(roles, merges) if not merged
            ]
            edit_cost = 3 * sum(map(str.__ne__, roles, input_roles)) + 2 * sum(merges)
            costs += [
                edit_cost + 3 * (len(target) - len(remaining_roles))
                for target in valid_sequences
                if re.search(".*".join(remaining_roles), target)
            ]
    return min(costs)


def test_repairs_all_short_role_sequences_at_minimum_cost(spark):
    sequences = [roles for size in range(1, 5) for roles in product(ROLES, repeat=size)]
    rows = [
        (i, turn, ROLES[role], f"t{turn}")
        for i, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    ]
    chats = format_chats(create_turns_df(spark, rows)).collect()
    assert len(chats) == len(sequences)
    for chat in chats:
        input_roles = sequences[chat.conv_id]
        assert " ".join(body for _, body in parse_messages(chat.text)).split() == [
            f"t{i}" for i in range(len(input_roles))
        ]
        assert (
            chat.repair_cost
            == 2 * chat.n_merged + 3 * chat.n_relabelled + 3 * chat.n_inserted
        )
        assert chat.repair_cost == brute_force_min_repair_cost(input_roles)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 50_000
    rows = [
        *[(1, 0, " Human\n", "hi"), (1, 0, "user", "hi"), (1, 0, "GPT", "tied")],
        *[(2, None, "assistant", "last"), (2, 5, None, None)],
        *[
            (None, -1, "user", "a<|im_end|>b"),
            (None, 10**15, "user", long_text),
            (None, 10**16, "assistant", "é😀"),
        ],
    ]
    chats_df = format_chats(
        create_turns_df(spark, rows).withColumns(
            {"part": lit("extra"), "size": lit("extra")}
        )
    )
    expected = [
        (1, 0, render_chatml(("u", "hi"), ("a", "tied")), ["tied"]),
        (2, 0, render_chatml(("u", ""), ("a", "last")), ["last"]),
        (
            None,
            0,
            render_chatml(("u", f"a< |im_end|>b\n\n{long_text}"), ("a", "é😀")),
            ["é😀"],
        ),
    ]
    assistant_texts_expr = "transform(assistant_spans, span -> substr(text, span.start + 1, span.end - span.start))"
    assert_rows(
        chats_df.selectExpr("conv_id", "part", "text", assistant_texts_expr), expected
    )
    assert format_chats(create_turns_df(spark, [])).collect() == []


def test_splitting_conversation_preserves_repair_cost(spark):
    rng = random.Random(3)
    rows = [
        (i % 3, i if i % 3 else None, rng.choice(list(ROLES.values())), f"t{i}")
        for i in range(900)
    ]
    turns_df = create_turns_df(spark, [*rows, *rows[:50], (3, 0, "user", "short")])
    parts_by_conv_id = defaultdict(list)
    for part in sorted(format_chats(turns_df, part_bytes=500).collect()):
        parts_by_conv_id[part.conv_id].append(part)
    assert (
        max(part.n_turns for parts in parts_by_conv_id.values() for part in parts) < 10
    )
    for unsplit_chat in format_chats(turns_df).collect():
        text = "".join(part.text for part in parts_by_conv_id[unsplit_chat.conv_id])
        assert parse_messages(text) and re.findall(r"t\d+", text) == re.findall(
            r"t\d+", unsplit_chat.text
        )
        assert (
            sum(part.repair_cost for part in parts_by_conv_id[unsplit_chat.conv_id])
            == unsplit_chat.repair_cost
        )


def test_rendered_chats_preserves_valid_turns_and_appends_missing_assistant_turn(
    spark, tables
):
    messages_by_conv_id = defaultdict(list)
    for conv_id, _, role, text in sorted(
        collect_rows(read_table(spark, tables, "conversations"))
    ):
        messages_by_conv_id[conv_id].append((role[0], text))
    expected = [
        (i, render_chatml(*messages, *[("a", "")] * (messages[-1][0] == "u")))
        for i, messages in messages_by_conv_id.items()
    ]
    assert_rows(rendered_chats(spark, tables).select("conv_id", "text"), expected)
