"""Tests for tool call validation and formatting. All chat turns and tools are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.support import get_physical_plan
from txnrisk.llm.json_schema import parse_strict_json, find_violations
from txnrisk.llm.tool_calls import CALL_TYPE, format_tool_chats
from txnrisk.sources.formats import create_small_table

MESSAGES_SCHEMA = f"""conv_id bigint, turn bigint, role string, text string, tool_calls array<{CALL_TYPE}>,
    tool_call_id string"""
PLACE_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"minLength": 2}},
}
TRIP_SCHEMA = {
    "type": "object",
    "required": ["days"],
    "additionalProperties": False,
    "properties": {
        "days": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["rail", 2, None]},
        "note": {"type": ["string", "null"], "maxLength": 3},
        "stops": {"type": "array", "minItems": 1, "items": PLACE_SCHEMA},
    },
}
TOOLS = [
    ("trip", json.dumps(TRIP_SCHEMA)),
    ("any", None),
    ("any", None),
    ("bad", "{"),
    (None, "{}"),
]


def make_tool_call_message(turn: int | None, *calls: tuple) -> tuple:
    return turn, "assistant", None, list(calls), None


def result(turn: int | None, call_id: str | None, text: str = "done") -> tuple:
    return turn, "tool", text, None, call_id


def uses(*call_ids: str) -> str:
    return json.dumps({"inputs": [{"$ref": call_id} for call_id in call_ids]})


def format_conversations(spark, conversations: dict, **options):
    records = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    messages_df = create_small_table(spark, records[::-1], MESSAGES_SCHEMA)
    messages_df = messages_df.selectExpr("*", "1 AS calls", "1 AS name")
    tools_df = create_small_table(spark, TOOLS, "name string, parameters string")
    return format_tool_chats(messages_df, tools_df, **options)


def collect_violations(spark, schema: dict, texts) -> dict:
    pairs = [(text, json.dumps(schema)) for text in texts]
    violations = find_violations(
        parse_strict_json(col("text")), parse_strict_json(col("s")), "$ref"
    )
    return dict(
        create_small_table(spark, pairs, "text string, s string")
        .select("text", violations)
        .collect()
    )


def test_validates_nested_arguments(spark):
    cases = {
        '{"days": 2.0, "mode": null, "note": null, "stops": [{"city": "Rome", "more": 1}]}': [],
        '{"days": {"$ref": "a"}, "stops": [{"$ref": "b"}], "mode": 2}': [],
        '{"Days": 1}': ["$.Days: additionalProperties", "$.days: required"],
        '{"days": "3", "mode": "2", "note": 5}': [
            "$.days: type",
            "$.mode: enum",
            "$.note: type",
        ],
        '{"days": 9.5, "note": "long"}': [
            "$.days: maximum",
            "$.days: type",
            "$.note: maxLength",
        ],
        '{"days": 0, "stops": []}': ["$.days: minimum", "$.stops: minItems"],
        '{"days": 1, "stops": [{"city": "X"}, {}, null]}': [
            "$.stops[0].city: minLength",
            "$.stops[1].city: required",
            "$.stops[2]: type",
        ],
        "[1]": ["$: type"],
    }
    assert collect_violations(spark, TRIP_SCHEMA, cases) == cases


def test_validates_const_multiple_of_exclusive_bounds_and_unique_items(spark):
    properties = {
        "unit": {"const": "km"},
        "share": {"exclusiveMinimum": 0, "exclusiveMaximum": 1, "multipleOf": 0.1},
        "tags": {"uniqueItems": True},
    }
    cases = {
        '{"unit": "km", "share": 0.3}': [],
        '{"tags": [1, "1", [1]], "share": "all"}': [],
        '{"unit": "mi", "share": 0}': ["$.share: exclusiveMinimum", "$.unit: const"],
        '{"share": 1.05}': ["$.share: exclusiveMaximum", "$.share: multipleOf"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}]}': ["$.tags: uniqueItems"],
        '{"a": 1, "b": 2, "c": 3}': ["$: maxProperties"],
        "{}": ["$: minProperties"],
    }
    schema = {"properties": properties, "minProperties": 1, "maxProperties": 2}
    assert collect_violations(spark, schema, cases) == cases


@pytest.mark.parametrize("table", ["$defs", "definitions"])
def test_validates_recursive_definitions_and_optional_arguments(spark, table):
    leg_ref, loop_ref = ({"$ref": f"#/{table}/{name}"} for name in ("Leg", "Loop"))
    properties = {
        "hours": {"oneOf": [{"type": "integer", "minimum": 1}, {"type": "string"}]},
        "then": {"anyOf": [leg_ref, {"type": "null"}]},
        "either": {"anyOf": [{"minimum": 5}, {"maximum": 2}]},
        "loop": loop_ref,
        "lost": {"$ref": "#/nowhere"},
    }
    schema = leg_ref | {
        table: {"Leg": {"type": "object", "properties": properties}, "Loop": loop_ref}
    }
    cases = {
        '{"hours": "few", "then": {"hours": 2, "then": null}}': [],
        '{"either": 1, "lost": 1}': ["$.lost: unsupported_schema"],
        '{"either": 3, "loop": {"a": 1}}': [
            "$.either: anyOf",
            "$.loop: unsupported_schema",
        ],
        '{"hours": 1.5, "then": []}': ["$.hours: type", "$.then: type"],
        '{"then":' * 30
        + '{"hours": 0}'
        + "}" * 30: ["$" + ".then" * 30 + ".hours: minimum"],
    }
    assert collect_violations(spark, schema, cases) == cases


def test_validates_patterns_and_combinators_and_reports_unsupported_schemas(spark):
    subschemas = [
        {"required": ["a"]},
        {"properties": {"b": {"not": {"enum": [1]}}}, "required": ["b"]},
    ]
    properties = {
        "code": {"pattern": "^[A-Z]{3}$"},
        "all": {
            "allOf": [
                {"minimum": 2},
                {"$ref": "#/properties/all/allOf/0", "minimum": 0},
            ]
        },
        "any": {"anyOf": subschemas},
        "one": {"oneOf": subschemas},
        "not": {"not": {"type": "string"}},
        "never": False,
        "always": True,
        "broken": {"pattern": "("},
        "beyond": {"anyOf": [{"contains": {"const": 1}}, {}]},
    }
    cases = {
        '{"code": "EUR", "all": 2, "any": {"a": 0, "b": 2}, "one": {"b": 2}, "not": 1}': [],
        '{"code": "EURO", "all": 1, "always": 1}': [
            "$.all: minimum",
            "$.code: pattern",
        ],
        '{"any": {"b": 1}, "one": {"a": 0, "b": 2}}': ["$.any: anyOf", "$.one: oneOf"],
        '{"not": "x", "never": null, "one": {"a": 0, "b": 1}}': [
            "$.never: false",
            "$.not: not",
        ],
        '{"broken": "x"}': ["$.broken: unsupported_schema"],
        '{"beyond": []}': ["$.beyond: unsupported_schema"],
    }
    assert collect_violations(spark, {"properties": properties}, cases) == cases


@pytest.fixture(scope="module")
def chats(spark) -> dict:
    trip_call = (
        "a",
        "trip",
        '{ "stops": [ {"city": "Gen\\u00e8ve"} ],\n "days": 3.0 }',
    )
    question = (0, "user", 'Plan "it"\n', None, None)
    chained_calls = [(f"c{n}", "any", uses(f"c{n + 1}")) for n in range(40)] + [
        ("c40", "any", "{}")
    ]
    chats_df = format_conversations(
        spark,
        {
            1: [
                question,
                question,
                make_tool_call_message(
                    1, ("c", "any", uses("b", "a")), ("b", "any", uses("a")), trip_call
                ),
                *(result(2, "c"), result(3, "b")),
                *[result(3, "a", "booked")] * 2,
                make_tool_call_message(4, ("d", "any", uses("c"))),
                result(5, "d"),
            ],
            2: [
                result(0, "early"),
                make_tool_call_message(
                    1,
                    ("early", "any", "{}"),
                    ("x", "any", uses("y")),
                    ("y", "any", uses("x")),
                ),
                *(
                    result(2, "x"),
                    result(3, "y"),
                    result(4, "y", "again"),
                    result(5, "none"),
                ),
                make_tool_call_message(
                    6,
                    ("x", "gone", "{}"),
                    (None, "bad", "{}"),
                    ("z", "trip", '{"days":1}x'),
                ),
                make_tool_call_message(
                    7, ("r", "any", uses("later")), None, ("t", "trip", "{}")
                ),
                make_tool_call_message(8, ("later", None, None)),
                *(result(9, call_id) for call_id in ("z", "r", "t", "later", None)),
            ],
            3: [
                make_tool_call_message(0, *chained_calls),
                (1, None, "x" * 10**6, None, None),
            ],
            4: [
                make_tool_call_message(4_095, trip_call),
                result(4_096, "a"),
                (2**60, "user", "", [], None),
            ],
            None: [(None, None, None, None, None)],
        },
    )
    plan = get_physical_plan(chats_df)
    assert "ShuffledHashJoin" in plan and not re.search("Python|Pandas|Arrow", plan)
    return {(row.conv_id, row.part): row for row in chats_df.collect()}


def test_calls_are_ordered_and_followed_by_their_results(chats):
    chat = chats[1, 0]
    assert (chat.n_messages, chat.n_calls, chat.n_linked, chat.is_valid) == (
        7,
        4,
        4,
        True,
    )
    messages = json.loads(chat.json)["messages"]
    assert [call["id"] for call in messages[1]["tool_calls"]] == ["a", "b", "c"]
    assert [m.get("tool_call_id") for m in messages] == [
        None,
        None,
        "a",
        "b",
        "c",
        None,
        "d",
    ]
    assert messages[2] == {
        "content": "booked",
        "name": "trip",
        "role": "tool",
        "tool_call_id": "a",
    }
    assert '{"arguments":{"days":3,"stops":[{"city":"Genève"}]},"id":"a",' in chat.json


def test_output_json_is_canonical(chats):
    for chat in chats.values():
        options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
        assert chat.json == json.dumps(json.loads(chat.json), **options)


def test_reports_all_problems_without_dropping_messages(chats):
    assert (chats[2, 0].n_messages, chats[2, 0].is_valid) == (14, False)
    assert [tuple(problem) for problem in chats[2, 0].problems] == [
        (0, "early", "orphan_result"),
        (1, "early", "missing_result"),
        (1, "x", "circular_reference"),
        (1, "y", "circular_reference"),
        (4, "y", "duplicate_result"),
        (5, "none", "orphan_result"),
        (6, None, "missing_id"),
        (6, None, "unreadable_schema"),
        (6, "x", "missing_result"),
        (6, "x", "unknown_tool"),
        (6, "z", "unreadable_arguments"),
        (7, "later", "unknown_reference"),
        (7, "t", "$.days: required"),
        (8, "later", "unknown_tool"),
        (9, None, "orphan_result"),
    ]


def test_long_call_chain_is_topologically_sorted(chats):
    first, second = json.loads(chats[3, 0].json)["messages"]
    assert [call["id"] for call in first["tool_calls"]] == [
        f"c{n}" for n in range(40, -1, -1)
    ]
    assert second == {"content": "x" * 10**6}


def test_short_chat_is_one_row_regardless_of_turn_numbers(chats):
    assert set(chats) == {(1, 0), (2, 0), (3, 0), (4, 0), (None, 0)}
    assert (chats[4, 0].n_messages, chats[4, 0].n_linked) == (3, 1)
    assert chats[None, 0].json == '{"messages":[{}]}'


def test_messages_with_same_turn_are_split_into_bounded_parts(spark, at_any_size):
    call_ids = [f"c{n}" for n in range(300)]
    user_messages = [
        (n % 3 or None, "user", f"line {n}", None, None) for n in range(300)
    ]
    conversations = {
        1: [make_tool_call_message(0, (call_id, "gone", "{}")) for call_id in call_ids]
        + [result(1, call_id) for call_id in call_ids],
        2: user_messages[1:3] * 100,
        None: user_messages,
    }
    rows = (
        format_conversations(spark, conversations, messages_per_part=25)
        .orderBy("part")
        .collect()
    )
    linked_rows, deduped_rows, null_id_rows = (
        [r for r in rows if r.conv_id == conv_id] for conv_id in conversations
    )
    assert max(row.n_messages - row.n_linked for row in rows) <= 50
    assert all(row.n_calls == row.n_linked == len(row.problems) for row in linked_rows)
    assert sum(row.n_linked for row in linked_rows) == len(call_ids)
    assert [(row.part, row.n_messages) for row in deduped_rows] == [(0, 2)]

    turn_by_text = {text: turn or 0 for turn, _, text, *_ in user_messages}
    texts = [
        message["content"]
        for row in null_id_rows
        for message in json.loads(row.json)["messages"]
    ]
    assert sorted(texts) == sorted(turn_by_text) and texts == sorted(
        texts, key=turn_by_text.get
    )


def test_every_call_id_occurrence_is_linked_or_reported(spark, at_any_size):
    turns = range(0, 80, 2)
    calls = [make_tool_call_message(turn, ("a", "any", "{}")) for turn in turns]
    results = [result(turn + 1, "a") for turn in turns]
    dependents = [
        make_tool_call_message(turn, (f"u{turn}", "any", uses("a"))) for turn in turns
    ]
    dependents += [result(turn + 1, f"u{turn}") for turn in turns]
    tied_messages = [
        make_tool_call_message(0, ("a", "any", "{}"), ("b", "any", uses("a"))),
        *dependents[:2],
    ]
    tied_messages += [result(3, call_id) for call_id in ("a", "b", "u0", "u2")]
    conversations = {
        1: calls + results,
        2: dependents,
        3: dependents + [make_tool_call_message(9, ("a", "any", "{}")), result(9, "a")],
        4: [result(turn, None) for turn in turns],
        5: tied_messages,
        None: calls + results,
    }
    rows = format_conversations(spark, conversations, messages_per_part=10).collect()
    actual = {
        conv_id: sorted(
            tuple(p) for row in rows if row.conv_id == conv_id for p in row.problems
        )
        for conv_id in conversations
    }
    assert actual == {
        1: [],
        2: [(turn, "a", "unknown_reference") for turn in turns],
        3: [(turn, "a", "unknown_reference") for turn in turns if turn < 9],
        4: [(turn, None, "orphan_result") for turn in turns],
        5: [(0, "a", "unknown_reference")],
        None: [],
    }
    assert [(row.n_messages, row.n_linked) for row in rows if row.conv_id == 1] == [
        (10, 5)
    ] * 8


def reference_link_calls(messages: list[tuple]) -> tuple[list, set]:
    """Link calls to results sequentially and return the texts in output order and the problems.

    Assumes no call references the result of another call in the same message.
    """
    latest_calls, entries, problems = {}, [], set()
    for turn, role, text, calls, tool_call_id in messages:
        if role == "tool" and latest_calls.get(tool_call_id, [0])[-1] is None:
            latest_calls[tool_call_id][-1] = text
            continue
        entries.append([turn, None, text])
        if role == "tool":
            kind = (
                "duplicate_result" if tool_call_id in latest_calls else "orphan_result"
            )
            problems.add((turn, tool_call_id, kind))
        referenced_ids = {
            ref["$ref"] for call in calls or [] for ref in json.loads(call[2])["inputs"]
        }
        problems |= {
            (turn, call_id, "unknown_reference")
            for call_id in referenced_ids - set(latest_calls)
        }
        for call_id, *_ in calls or []:
            if call_id is None or latest_calls.get(call_id, [None])[0] == turn:
                problems.add(
                    (turn, call_id, "duplicate_call" if call_id else "missing_id")
                )
            else:
                latest_calls[call_id] = [turn, call_id, None]
                entries.append(latest_calls[call_id])
    problems |= {
        (turn, call_id, "missing_result")
        for turn, call_id, text in entries
        if text is None
    }
    return [text for *_, text in entries if text], problems


def test_linking_matches_sequential_reference_on_random_logs(spark, as_if_huge):
    rng = random.Random(5)
    call_ids = ["a", "b", "c", "d"]

    def make_random_message(turn: int) -> tuple:
        if rng.random() < 0.6:
            return result(turn, rng.choice([*call_ids, None]), f"text {turn}")
        sampled_ids = rng.choices([*call_ids, None], k=rng.randint(0, 3))
        other_ids = sorted(set(call_ids) - set(sampled_ids))
        calls = [
            (call_id, "any", uses(*rng.sample(other_ids, rng.randint(0, 1))))
            for call_id in sampled_ids
        ]
        return turn, "assistant", f"text {turn}", calls, None

    logs = {
        conv_id: [make_random_message(turn * 999) for turn in range(-3, 2 * conv_id)]
        for conv_id in range(40)
    }
    rows = (
        format_conversations(spark, logs, messages_per_part=30)
        .orderBy("part")
        .collect()
    )
    for conv_id, messages in logs.items():
        conv_rows = [row for row in rows if row.conv_id == conv_id]
        texts = [
            message["content"]
            for row in conv_rows
            for message in json.loads(row.json)["messages"]
        ]
        assert (
            texts,
            {p for row in conv_rows for p in row.problems},
        ) == reference_link_calls(messages)


def test_parses_json_calls_and_preserves_and_reports_malformed_calls(spark):
    function = {"name": "any", "arguments": {"b": 1, "a": [True]}}
    nested_call = {
        "id": "a",
        "function": function | {"arguments": json.dumps(function["arguments"])},
    }
    well_formed = [
        json.dumps([{"id": "a", **function}, None]),
        json.dumps([nested_call]),
    ]
    malformed = [well_formed[1][:-9], "[5]", '{"id": "a"}', "[] x"]
    empty = [None, "", "null", "[ ]"]
    records = [
        (n, 0, "assistant", "", x)
        for n, x in enumerate(well_formed + malformed + empty)
    ]
    schema = "conv_id int, turn int, role string, text string, tool_calls string"
    tools_df = create_small_table(spark, TOOLS, "name string, parameters string")
    rows = sorted(
        format_tool_chats(
            create_small_table(spark, records, schema), tools_df
        ).collect()
    )
    for row in rows[:2]:
        assert '[{"arguments":{"a":[true],"b":1},"id":"a","name":"any"}]' in row.json
    for row, text in zip(rows[2:], malformed):
        assert row.problems == [(0, None, "unreadable_calls")]
        assert json.loads(row.json)["messages"][0]["unreadable_calls"] == text
    assert [row.is_valid for row in rows[6:]] == [True] * len(empty)


def test_handles_chats_without_tools_and_empty_input(spark):
    schema = "conv_id int, turn int, role string, text string"
    messages_df = create_small_table(spark, [(1, 0, "user", "hi")], schema)
    tools_df = create_small_table(spark, [], "name string, parameters string")
    (chat,) = format_tool_chats(messages_df, tools_df).collect()
    assert chat.json == '{"messages":[{"content":"hi","role":"user"}]}'
    assert format_conversations(spark, {}).collect() == []
