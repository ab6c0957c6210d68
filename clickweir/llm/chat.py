"""Render conversations for training after a minimum-cost repair of their role sequence.

An automaton defines the valid role transitions. Dynamic programming over its states decides, for each turn,
whether to keep it, relabel it, merge it into the previous message, or insert empty messages before it. The
costs of a sequence of turns form a small state-to-state matrix. These matrices compose, so a conversation too
large for one task can be repaired in parts at the same total cost.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    create_map,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    struct,
    try_element_at,
)

from clickweir.llm.arrays import text_or_empty, with_computed_columns
from clickweir.llm.joins import broadcast_if_small
from clickweir.operators.hot_keys import SlicedOrder, Total
from clickweir.sources.scratch import materialize

START_STATE = ""
# Maps role names used by other datasets to canonical roles.
ROLE_ALIASES = {
    "ai": "assistant",
    "bot": "assistant",
    "developer": "system",
    "function": "tool",
    "gpt": "assistant",
    "human": "user",
    "model": "assistant",
}
_TURN_OVERHEAD_BYTES = 64
_PARTS_PER_SLICE = 64


class RepairStep(NamedTuple):
    """A candidate repair of one turn: its cost, role, preceding empty messages, and whether it is merged."""

    cost: int
    role: str
    inserted: tuple[str, ...] = ()
    is_merged: bool = False


@dataclass(frozen=True)
class TurnAutomaton:
    """Defines the valid role transitions, the valid final roles, and the cost of each repair.

    Relabelling is restricted to ``relabel_to`` so that a repair never turns text into a system prompt.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("user", "system"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final_roles: Sequence[str] = ("assistant",)
    relabel_to: Sequence[str] = ("user", "assistant")
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 3

    def steps(self, state: str, role: str | None) -> list[RepairStep]:
        """Return the candidate repair steps from ``state`` for a turn whose ``role`` may be unknown."""
        return self._steps[state, role if role and role in self.follows else None]

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the roles of the fewest empty messages needed to end a conversation from ``state``."""
        if state in self.final_roles:
            return ()
        return min(
            (
                path
                for role, path in self._paths(state).items()
                if role in self.final_roles
            ),
            key=len,
        )

    def cheapest_end(self, costs: Mapping[str, int]) -> str:
        """Return the state with the lowest total cost, including the cost of ending the conversation."""
        return min(
            costs,
            key=lambda state: costs[state] + self.insert_cost * len(self.ending(state)),
        )

    def repairs(self, roles: Iterable[str | None], entry: str) -> "Trellis":
        """Compute the minimum-cost repairs of a role sequence starting in state ``entry``."""
        trellis = Trellis(entry)
        for role in roles:
            trellis.advance(
                (state, step)
                for state in trellis.costs
                for step in self.steps(state, role)
            )
        return trellis

    @cached_property
    def _steps(self) -> dict[tuple[str, str | None], list[RepairStep]]:
        roles = [None, *filter(None, self.follows)]
        return {
            (state, role): list(self._ways(state, role))
            for state in self.follows
            for role in roles
        }

    def _ways(self, state: str, original_role: str | None) -> Iterator[RepairStep]:
        paths = self._paths(state)
        for role in dict.fromkeys(filter(None, (original_role, *self.relabel_to))):
            cost = self.relabel_cost * (role != original_role)
            if role == state:
                yield RepairStep(cost + self.merge_cost, role, is_merged=True)
            if role in paths:
                yield RepairStep(
                    cost + self.insert_cost * (len(paths[role]) - 1),
                    role,
                    paths[role][:-1],
                )

    def _paths(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the shortest valid path from ``state`` to each reachable role, including that role."""
        paths, queue = {}, [(state, ())]
        for current_state, path in queue:
            for role in self.follows[current_state]:
                if role not in paths:
                    paths[role] = (*path, role)
                    queue.append((role, paths[role]))
        return paths


class Trellis:
    """Viterbi trellis of the minimum cost and path to each state. Ties go to the first candidate."""

    def __init__(self, entry: str) -> None:
        self.costs = {entry: 0}
        self._choices = []

    def advance(self, transitions: Iterable[tuple[str, RepairStep]]) -> None:
        """Advance one stage using the given (source state, step) transitions."""
        costs, backpointers = {}, {}
        for state, step in transitions:
            cost = self.costs[state] + step.cost
            if step.role not in costs or cost < costs[step.role]:
                costs[step.role], backpointers[step.role] = cost, (state, step)
        self.costs = costs
        self._choices.append(backpointers)

    def steps_to(self, state: str) -> list[RepairStep]:
        """Return the minimum-cost path from the entry state to ``state``, one step per stage."""
        steps = []
        for backpointers in reversed(self._choices):
            state, step = backpointers[state]
            steps.append(step)
        return steps[::-1]


@dataclass(frozen=True)
class ChatTemplate:
    """The message format, ChatML by default. ``reserved`` markers in message text are escaped."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: Sequence[str] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        """Insert a space after the first character of each reserved marker to prevent turn injection."""
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 2**20,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the rendered ``text``, ``n_turns``, ``n_merged``, ``n_relabelled``,
    ``n_inserted``, ``repair_cost`` and ``assistant_spans``, the code-point ranges of assistant text for the
    loss mask. Each conversation yields one row (part 0) unless it exceeds ``part_bytes``. To reassemble a
    split conversation, concatenate its text in ascending part order and sum its counts.

    Roles are trimmed, lowercased and mapped through ``ROLE_ALIASES``; null or unknown roles are relabelled.
    Null text is treated as empty. Turns are ordered by ``turn`` (nulls last), with ties broken by putting the
    assistant last and then by a hash of the role and text. Rows are deduplicated, and all rows with a null
    ``conv_id`` form one conversation. Repairs never drop text. Other columns are not returned.
    """
    normalized_df = _normalize_turns(turns)
    sizes_df = normalized_df.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized_keys = broadcast_if_small(
        sizes_df.filter(col("size") > part_bytes).drop("size")
    )
    parts_df = _collect_turns(
        normalized_df.join(oversized_keys, "conversation", "left_anti").withColumn(
            "part", expr("0L")
        )
    )
    parts_df = parts_df.withColumns(
        {"entry": lit(START_STATE), "exit": lit(None).cast("string")}
    )
    if not oversized_keys.isEmpty():
        oversized_df = normalized_df.join(oversized_keys, "conversation", "left_semi")
        parts_df = parts_df.unionByName(
            _with_boundary_states(
                _split_into_parts(oversized_df, part_bytes), automaton
            )
        )

    def render_batch(batch: pa.Array) -> list[dict]:
        return [_render_part(automaton, template, **part) for part in batch.to_pylist()]

    schema = """text string, n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint,
        repair_cost bigint, assistant_spans array<struct<start: int, end: int>>"""
    input_col = struct(
        "turns", col("entry").alias("first_state"), col("exit").alias("last_state")
    )
    input_df = parts_df.select("conversation.conv_id", "part", "turns", "entry", "exit")
    return with_computed_columns(
        input_df, input_col, render_batch, schema, _PARTS_PER_SLICE
    ).drop("turns", "entry", "exit")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    cleaned_role = lower(btrim(make_valid_utf8("role"), lit(" \t\r\n")))
    aliases = create_map(*(lit(name) for pair in ROLE_ALIASES.items() for name in pair))
    role = coalesce(try_element_at(aliases, cleaned_role), cleaned_role)
    return turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty("text").alias("text")
    ).selectExpr(
        "struct(conv_id) AS conversation",
        "struct(turn IS NULL, turn, role <=> 'assistant', xxhash64(role, text)) AS place",
        "role",
        "text",
        f"octet_length(text) + {_TURN_OVERHEAD_BYTES}L AS size",
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    return df.groupBy("conversation", "part").agg(
        expr(
            "transform(sort_array(collect_set(struct(place, role, text))), t -> array(t.role, t.text)) AS turns"
        )
    )


def _split_into_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    df = materialize(df.distinct())
    order = SlicedOrder.balanced(df, ["conversation"], ["place"])
    cumulative_df = order.with_running(df, {"reach": Total.sum("size")})
    return materialize(
        _collect_turns(
            cumulative_df.withColumn("part", expr(f"(reach - size) DIV {part_bytes}"))
        )
    )


def _with_boundary_states(parts_df: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    """Add each part's entry and exit states from the globally optimal repair. The last part's exit is null."""

    def compute_transition_costs(batch: pa.Array) -> list[tuple]:
        return [
            (
                [
                    (entry, *exit_and_cost)
                    for entry in automaton.follows
                    for exit_and_cost in automaton.repairs(roles, entry).costs.items()
                ],
            )
            for roles in batch.to_pylist()
        ]

    def compute_boundaries(batch: pa.Array) -> list[tuple]:
        return [
            (_find_boundary_states(part_costs, automaton),)
            for part_costs in batch.to_pylist()
        ]

    roles = expr("transform(turns, turn -> turn[0])")
    costs_df = with_computed_columns(
        parts_df,
        roles,
        compute_transition_costs,
        "ways array<struct<entry: string, exit: string, cost: bigint>>",
    )
    grouped_df = costs_df.groupBy("conversation").agg(
        expr("sort_array(collect_list(struct(part, ways))) AS chain")
    )
    schema = "borders array<struct<part: bigint, entry: string, exit: string>>"
    states_df = with_computed_columns(
        grouped_df, col("chain"), compute_boundaries, schema
    ).select("conversation", inline("borders"))
    return parts_df.join(states_df, ["conversation", "part"])


def _find_boundary_states(
    part_costs: list[dict], automaton: TurnAutomaton
) -> list[tuple[int, str, str | None]]:
    trellis = Trellis(START_STATE)
    for part in part_costs:
        transitions = [
            transition
            for transition in part["ways"]
            if transition["entry"] in trellis.costs
        ]
        trellis.advance(
            (transition["entry"], RepairStep(transition["cost"], transition["exit"]))
            for transition in transitions
        )
    boundary_states = [
        step.role for step in trellis.steps_to(automaton.cheapest_end(trellis.costs))
    ][:-1]
    return list(
        zip(
            (part["part"] for part in part_costs),
            [START_STATE, *boundary_states],
            [*boundary_states, None],
        )
    )


def _render_part(
    automaton: TurnAutomaton,
    template: ChatTemplate,
    turns: list[list[str]],
    first_state: str,
    last_state: str | None,
) -> dict:
    """Render one part. Non-final parts leave their last message open so the next part can merge into it."""
    trellis = automaton.repairs((role for role, _ in turns), first_state)
    state = last_state or automaton.cheapest_end(trellis.costs)
    steps = trellis.steps_to(state)
    trailing_roles = () if last_state else automaton.ending(state)

    def render_delimiters(roles: Iterable[str]) -> str:
        return "".join(
            template.closing + template.opening.format(role=role) for role in roles
        )

    segments, spans, offset = [], [], 0
    for step, (_, text) in zip(steps, turns):
        prefix = (
            template.between_merged
            if step.is_merged
            else render_delimiters((*step.inserted, step.role))
        )
        if first_state == START_STATE and not segments:
            prefix = prefix.removeprefix(template.closing)
        segments.append(prefix + template.defused(text))
        if step.role == "assistant" and text:
            spans.append((offset + len(prefix), offset + len(segments[-1])))
        offset += len(segments[-1])
    return {
        "text": "".join(segments)
        + ("" if last_state else render_delimiters(trailing_roles) + template.closing),
        "n_turns": len(turns),
        "n_merged": sum(step.is_merged for step in steps),
        "n_relabelled": sum(step.role != role for step, (role, _) in zip(steps, turns)),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(trailing_roles),
        "repair_cost": trellis.costs[state]
        + automaton.insert_cost * len(trailing_roles),
        "assistant_spans": spans,
    }
