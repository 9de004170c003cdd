"""Chat formatting: repair each conversation's role sequence at minimum cost, then render it with a template.

A valid conversation is a path through the ``ROLE_TRANSITIONS`` state machine. Dynamic programming decides
whether each turn starts a new message, possibly relabelled or preceded by empty messages, or is merged into
the previous message. Turn text is never dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    map_from_arrays,
    struct,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.llm.tasks import map_batches, map_texts, sanitize_text
from ledgercast.operators.joins import broadcast_if_small
from ledgercast.operators.ordered import running_totals
from ledgercast.operators.relational import union_all
from ledgercast.runtime.scratch import materialize

START, END = "start", "end"
# The state is the role of the latest message. A conversation must end with an assistant message.
ROLE_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
}
# Aliases that chat datasets use for the four canonical roles.
ROLE_ALIASES = {
    "system": ("system", "developer"),
    "user": ("user", "human", "prompter"),
    "assistant": ("assistant", "gpt", "bot", "model", "ai"),
    "tool": ("tool", "function", "observation"),
}
# Maximum number of turns from one conversation that a task holds at once or an output row renders.
TURNS_PER_PART = 1_024

_RENDERED_SCHEMA = """part int, text string, roles array<string>, assistant_spans array<struct<start: int, end: int>>,
    n_turns int, n_merged int, n_relabelled int, n_inserted int, cost long"""
_PART_KEY = ["conversation", "part"]
_TRANSITIONS_SCHEMA = "ways array<struct<entry: string, exit: string, cost: long>>"

RepairPaths = dict[str, tuple[int, bytes]]
"""Maps each reachable state to its minimum cost and the choices that achieve it."""


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair. Changing a turn's role costs ``relabel``, or ``label`` if its role was unknown."""

    merge: int = 2
    insert: int = 3
    relabel: int = 3
    label: int = 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each message. ``markers`` in a turn's text are escaped to prevent turn injection."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defuse(self, text: str) -> str:
        pattern = "|".join(map(re.escape, self.markers))
        return (
            re.sub(pattern, lambda match: f"{match[0][0]} {match[0][1:]}", text)
            if pattern
            else text
        )


class RepairAction(NamedTuple):
    """The repair for one turn, including the empty messages ``inserted`` before it and its assigned ``role``."""

    cost: int
    relabelled: bool
    inserted: tuple[str, ...]
    merged: bool
    role: str


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render ``conv_id, turn, role, text`` rows; other columns are ignored.

    For each conversation, returns the rendered ``text``, the message ``roles``, the ``assistant_spans`` to
    train on, and the repair counts and ``cost``. A conversation longer than ``part_turns`` turns is repaired
    as a whole but returned as several rows, whose texts concatenate in ``part`` order. Text that a repair
    reassigns to the assistant is rendered but excluded from the spans.

    Turns are sorted by turn number, nulls first, then by role in ``ROLE_ALIASES`` order, then by text hash.
    Duplicate rows are removed. Null text is treated as empty, null or unknown roles are assigned by the repair,
    and null ids form one conversation. Among equal-cost repairs, the one that changes later turns is preferred.
    Texts are never truncated, and empty input produces empty output.
    """
    alias_to_role = {
        alias: role for role, aliases in ROLE_ALIASES.items() for alias in aliases
    }
    role_map = map_from_arrays(
        lit(list(alias_to_role)), lit(list(alias_to_role.values()))
    )
    role = coalesce(role_map[lower(trim(sanitize_text("role")))], lit(""))
    role_rank = array_position(lit(list(ROLE_ALIASES)), role)
    tiebreaker = xxhash64(sanitize_text("text"))
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        struct("turn", role_rank.alias("rank"), tiebreaker.alias("tie")).alias("place"),
        role.alias("role"),
        sanitize_text("text").alias("text"),
    )
    turn_counts = turns.groupBy("conversation").agg(count("*").alias("n_rows"))
    long_conversations = broadcast_if_small(
        turn_counts.where(col("n_rows") > part_turns)
    )
    single_part_columns = {"part": lit(0), "entry": lit(START), "exit": lit(END)}
    parts = _collect_turns(
        turns.join(long_conversations, "conversation", "left_anti"), "conversation"
    ).withColumns(single_part_columns)
    if not long_conversations.isEmpty():
        parts = union_all(
            [
                parts,
                _split_long_conversations(
                    turns.join(long_conversations, "conversation", "left_semi"),
                    costs,
                    part_turns,
                ),
            ]
        )
    return _render_parts(parts, template, costs)


@cache
def moves(state: str, role: str, costs: RepairCosts) -> tuple[RepairAction, ...]:
    """Return the repair actions for a ``role`` turn in ``state``, best first. ``END`` closes the conversation."""
    if role == END:
        return (
            RepairAction(
                costs.insert * len(_shortest_insertions(state)[END]),
                False,
                _shortest_insertions(state)[END],
                False,
                END,
            ),
        )

    def build_action(
        cost: int, inserted: tuple[str, ...], merged: bool, new_role: str
    ) -> RepairAction:
        relabel_cost = 0 if new_role == role else costs.relabel if role else costs.label
        return RepairAction(
            cost + relabel_cost, new_role != role, inserted, merged, new_role
        )

    new_message_actions = [
        build_action(costs.insert * len(path), path, False, target)
        for target, path in _shortest_insertions(state).items()
        if target != END
    ]
    return tuple(
        sorted(
            new_message_actions
            if state == START
            else [*new_message_actions, build_action(costs.merge, (), True, state)]
        )
    )


@lru_cache(1_024)
def cheapest_repairs(
    entry: str, roles: tuple[str, ...], costs: RepairCosts
) -> RepairPaths:
    """Return the minimum cost to reach each final state, and the indices into ``moves`` that achieve it."""
    best_paths = {entry: (0, b"")}
    for role in roles:
        next_paths: RepairPaths = {}
        for state, (cost, choices) in best_paths.items():
            for choice, action in enumerate(moves(state, role, costs)):
                candidate = (cost + action.cost, choices + bytes([choice]))
                next_paths[action.role] = min(
                    candidate, next_paths.get(action.role, candidate)
                )
        best_paths = next_paths
    return best_paths


@cache
def _shortest_insertions(state: str) -> dict[str, tuple[str, ...]]:
    """Find the fewest empty messages needed to reach each role from ``state``, using breadth-first search."""
    paths = {role: () for role in ROLE_TRANSITIONS[state]}
    queue = list(paths)
    for role in queue:
        for next_role in ROLE_TRANSITIONS.get(role, ()):
            if next_role not in paths:
                paths[next_role] = (*paths[role], role)
                queue.append(next_role)
    return paths


def _collect_turns(turns: DataFrame, *group_cols: str) -> DataFrame:
    sorted_turns = expr("sort_array(collect_set(struct(place, role, text))) AS turns")
    grouped = turns.repartition(*group_cols).groupBy(*group_cols).agg(sorted_turns)
    return grouped.selectExpr(*group_cols, "turns.role AS roles", "turns.text AS texts")


def _split_long_conversations(
    turns: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Split conversations into parts and find each part's entry and exit states under the optimal repair.

    Each part is summarised in the ``ways`` column as its minimum transition cost between each pair of states.
    """
    numbered = running_totals(
        turns.distinct().withColumn("number", lit(1)),
        ["conversation"],
        "place",
        ["number"],
    )
    numbered = numbered.withColumn(
        "part", expr(f"CAST((number - 1) DIV {part_turns} AS INT)")
    )
    parts = materialize(_collect_turns(numbered, *_PART_KEY))

    def summarise_parts(role_lists: pa.Array) -> list:
        return [
            [
                _transition_costs(partial(_repairs_to_any_end, tuple(roles), costs))
                for roles in role_lists.to_pylist()
            ]
        ]

    summaries = map_texts(
        parts, summarise_parts, [col("roles")], _TRANSITIONS_SCHEMA, _PART_KEY
    )
    return parts.join(
        _resolve_boundary_states(summaries, max(2, part_turns)), _PART_KEY
    )


def _resolve_boundary_states(summaries: DataFrame, fan_in: int) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` states on the minimum-cost path through its conversation.

    A tree reduction merges every ``fan_in`` parts into a parent until one remains, then propagates the states
    back down, so no task holds more than ``fan_in`` summaries of a conversation at once.
    """

    def summarise_groups(groups: pa.Array) -> list:
        return [
            [
                _transition_costs(partial(_min_cost_paths, members.as_py()))
                for members in groups
            ]
        ]

    def resolve_groups(groups: pa.Array, entries: pa.Array, exits: pa.Array) -> list:
        parts = (members.as_py() for members in groups)
        return [
            list(
                map(_select_transitions, parts, entries.to_pylist(), exits.to_pylist())
            )
        ]

    parents = materialize(
        summaries.selectExpr(
            "conversation",
            f"CAST(part DIV {fan_in} AS INT) AS part",
            "struct(part, ways) AS member",
        )
        .groupBy(*_PART_KEY)
        .agg(expr("sort_array(collect_list(member)).ways AS members"))
    )
    if parents.where("part > 0").isEmpty():
        parents = parents.withColumns({"entry": lit(START), "exit": lit(END)})
    else:
        parents = parents.join(
            _resolve_boundary_states(
                map_texts(
                    parents,
                    summarise_groups,
                    [col("members")],
                    _TRANSITIONS_SCHEMA,
                    _PART_KEY,
                ),
                fan_in,
            ),
            _PART_KEY,
        )
    return (
        map_texts(
            parents,
            resolve_groups,
            [col("members"), col("entry"), col("exit")],
            _TRANSITIONS_SCHEMA,
            _PART_KEY,
        )
        .selectExpr(*_PART_KEY, "posexplode(ways) AS (place, way)")
        .selectExpr(
            "conversation", f"part * {fan_in} + place AS part", "way.entry", "way.exit"
        )
    )


def _transition_costs(
    paths_from: Callable[[str], RepairPaths],
) -> list[tuple[str, str, int]]:
    """Return ``(entry, exit, cost)`` for the minimum-cost paths from every state, in tie-breaking order."""
    transitions = (
        (choices, entry, end, cost)
        for entry in ROLE_TRANSITIONS
        for end, (cost, choices) in paths_from(entry).items()
    )
    return [transition[1:] for transition in sorted(transitions)]


def _repairs_to_any_end(
    roles: tuple[str, ...], costs: RepairCosts, entry: str
) -> RepairPaths:
    """Extend ``cheapest_repairs`` with the minimum-cost path that ends the conversation after these turns."""
    paths = cheapest_repairs(entry, roles, costs)
    end_path = min(
        (cost + moves(state, END, costs)[0].cost, choices)
        for state, (cost, choices) in paths.items()
    )
    return paths | {END: end_path}


def _min_cost_paths(parts: list[list[dict]], entry: str) -> RepairPaths:
    """Find minimum-cost paths as in ``cheapest_repairs``, but with each step a transition across a whole part."""
    best_paths = {entry: (0, b"")}
    for transitions in parts:
        next_paths: RepairPaths = {}
        for choice, transition in enumerate(transitions):
            if prefix := best_paths.get(transition["entry"]):
                candidate = (
                    prefix[0] + transition["cost"],
                    prefix[1] + bytes([choice]),
                )
                next_paths[transition["exit"]] = min(
                    candidate, next_paths.get(transition["exit"], candidate)
                )
        best_paths = next_paths
    return best_paths


def _select_transitions(parts: list[list[dict]], entry: str, end: str) -> list[dict]:
    return [
        transitions[choice]
        for transitions, choice in zip(
            parts, _min_cost_paths(parts, entry)[end][1], strict=True
        )
    ]


def _render_parts(
    parts: DataFrame, template: ChatTemplate, costs: RepairCosts
) -> DataFrame:
    parts = parts.select(
        "conversation.conv_id", "part", "roles", "texts", "entry", "exit"
    )
    rendered_schema = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_schema = to_arrow_schema(rendered_schema)

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_render_part(part, template, costs) for part in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema).add_column(
                0, "conv_id", batch["conv_id"]
            )

    return map_batches(
        parts, render_batches, StructType([parts.schema["conv_id"], *rendered_schema])
    )


def _render_part(part: dict, template: ChatTemplate, costs: RepairCosts) -> dict:
    state = part["entry"]
    roles = (*part["roles"], END) if part["exit"] == END else tuple(part["roles"])
    cost, choices = cheapest_repairs(state, roles, costs)[part["exit"]]
    segments = []
    message_roles = []
    spans = []
    actions = []
    length = 0
    for role, choice, text in zip(roles, choices, [*part["texts"], ""]):
        actions.append(action := moves(state, role, costs)[choice])
        prefix = "\n" if action.merged else ""
        text = template.defuse(text)
        for next_state in () if action.merged else (*action.inserted, action.role):
            prefix += template.closing if state != START else ""
            if (state := next_state) != END:
                prefix += template.opening.format(role=state)
                message_roles.append(state)
        segments += [prefix, text]
        length += len(prefix) + len(text)
        if state == role == "assistant" and text:
            spans.append((length - len(text), length))
    return {
        "part": part["part"],
        "text": "".join(segments),
        "roles": message_roles,
        "assistant_spans": spans,
        "n_turns": len(part["roles"]),
        "n_merged": sum(action.merged for action in actions),
        "n_relabelled": sum(action.relabelled for action in actions),
        "n_inserted": sum(len(action.inserted) for action in actions),
        "cost": cost,
    }
