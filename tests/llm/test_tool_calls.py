"""Test tool call linking, ordering, validation and serialization. All conversations are synthetic."""

import json
import random
from decimal import Decimal
from itertools import batched

import pytest
from pyspark.sql import functions as F

from pressgauge.llm import queries
from pressgauge.llm.json_schema import schema_violations
from pressgauge.llm.json_text import canonical_json
from pressgauge.llm.tool_calls import TOOL_CALLS_SCHEMA, link_tool_calls
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    table,
    add_conflicting_columns,
)

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"

STOP_JSON_SCHEMA = {
    "type": "object",
    "properties": {"at": {"enum": ["dawn", 6]}},
    "required": ["at"],
}
ROUTE_JSON_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 40},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "stops": {"type": "array", "items": STOP_JSON_SCHEMA},
    },
    "required": ["city"],
    "additionalProperties": False,
}


@pytest.fixture(scope="module")
def tools(spark):
    return table(
        spark,
        "name string, parameters string",
        [("route", json.dumps(ROUTE_JSON_SCHEMA)), ("any", None), ("any", None)],
    )


def make_tool_call_message(conv_id: int, turn: int, *calls: tuple) -> tuple:
    return (
        conv_id,
        turn,
        "assistant",
        None,
        [dict(zip(("id", "name", "arguments"), call)) for call in calls],
        None,
    )


def make_tool_result_message(
    conv_id: int, turn: int, call_id: str | None, text: str = "done"
) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def test_validates_nested_arguments(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "stops": [{"at": 6, "why": 1}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": 1.5}': ["required at $.city", "type at $.days"],
        '{"city": 7, "days": 10, "x": {}}': [
            "type at $.city",
            "maximum at $.days",
            "additionalProperties at $.x",
        ],
        '{"city": "O", "stops": [{}, {"at": "6"}]}': [
            "minLength at $.city",
            "required at $.stops[0].at",
            "enum at $.stops[1].at",
        ],
        "[]": ["type at $"],
        "{": [],
    }
    validated_df = create_documents_df(spark, cases).withColumn(
        "found", schema_violations(F.col("text"), F.lit(json.dumps(ROUTE_JSON_SCHEMA)))
    )
    assert collect_ordered_by_id(validated_df, "found") == list(cases.values())


def test_validates_schema_composition_refs_and_constraints(spark):
    nullable_int_schema = {
        "anyOf": [
            {"type": "integer", "exclusiveMinimum": 0, "exclusiveMaximum": 5},
            {"type": "null"},
        ]
    }
    node_schema = {
        "properties": {
            "size": nullable_int_schema,
            "next": {"anyOf": [{"$ref": "#/$defs/link"}, {"type": "null"}]},
        }
    }
    linked_list_schema = {
        "$ref": "#/$defs/link",
        "$defs": {"link": node_schema | {"type": "object"}},
    }
    tags_schema = {"minItems": 1, "maxItems": 2, "uniqueItems": True}
    one_of_schema = {
        "oneOf": [
            {"type": "string", "const": "a"},
            {"type": "integer"},
            {"type": "number", "minimum": 9},
        ]
    }
    cases = [
        (nullable_int_schema, None, []),
        (nullable_int_schema, 4, []),
        (nullable_int_schema, 0, ["exclusiveMinimum at $"]),
        (nullable_int_schema, 5, ["exclusiveMaximum at $"]),
        (nullable_int_schema, "4", ["anyOf at $"]),
        (linked_list_schema, {"next": {"next": None}}, []),
        (linked_list_schema, {"next": 3}, ["type at $.next"]),
        (
            linked_list_schema,
            {"next": {"next": {"next": {"size": 0}}}},
            ["exclusiveMinimum at $.next.next.next.size"],
        ),
        (tags_schema, [1, "1"], []),
        (tags_schema, [], ["minItems at $"]),
        (
            tags_schema,
            [{"a": 1, "b": 2}, 0, {"b": 2, "a": 1}],
            ["maxItems at $", "uniqueItems at $"],
        ),
        (one_of_schema, "b", ["const at $"]),
        (one_of_schema, 3, []),
        (one_of_schema, 3.5, ["minimum at $"]),
        (one_of_schema, [], ["oneOf at $"]),
        ({"const": None}, 0, ["const at $"]),
        ({"minimum": 0, "exclusiveMinimum": False}, 0, []),
        (
            {"type": "array", "items": {"$ref": "#"}},
            [[[[], 1]]],
            ["type at $[0][0][1]"],
        ),
        (
            {"$ref": "#/definitions/a", "definitions": {"a": {"type": "string"}}},
            1,
            ["type at $"],
        ),
        ({"$ref": "#", "type": "string"}, 1, ["type at $"]),
        ({"$ref": "#/$defs/gone"}, 1, ["unchecked $ref at $"]),
        (
            {"allOf": [{"$ref": "#"}, {"$ref": "#"}, {"minimum": 2}]},
            1,
            ["minimum at $"],
        ),
        (
            {"allOf": [{"type": "string"}], "items": {"$ref": "#/allOf/0"}},
            [1],
            ["type at $", "type at $[0]"],
        ),
        ({"pattern": "^[a-z]+$"}, "ab", []),
        ({"pattern": "^[a-z]+$"}, "a1", ["pattern at $"]),
        ({"pattern": "("}, "a", ["unchecked pattern at $"]),
        ({"multipleOf": 0.1}, 0.3, []),
        ({"multipleOf": 5}, 12, ["multipleOf at $"]),
        ({"minimum": 0, "exclusiveMinimum": True}, 0, ["exclusiveMinimum at $"]),
        ({"anyOf": [{"required": ["a"]}, {"required": ["b"]}]}, {"b": 1}, []),
        (
            {"anyOf": [{"required": ["a"]}, {"required": ["b"]}]},
            {"c": 1},
            ["anyOf at $"],
        ),
        (one_of_schema, 12, ["oneOf at $"]),
        ({"not": one_of_schema}, 12, []),
        ({"not": one_of_schema}, 3, ["not at $"]),
        (
            {"anyOf": [{"items": one_of_schema}, {"maxItems": 1}]},
            [3, 12],
            ["anyOf at $"],
        ),
        (
            {"prefixItems": [{"const": 1}], "items": {"const": 2}},
            [1, 2, 1],
            ["const at $[2]"],
        ),
        (
            {"maxProperties": 1, "title": "t", "x-order": 1},
            {"a": 1, "b": 2},
            ["maxProperties at $"],
        ),
        ({"anyOf": [{}, {"contains": {}}]}, [], ["unchecked contains at $"]),
        ({"enum": [10**16]}, 1e16, []),
    ]
    rows = [
        (doc_id, json.dumps(schema), json.dumps(value))
        for doc_id, (schema, value, _) in enumerate(cases)
    ]
    cases_df = table(spark, "doc_id bigint, rules string, text string", rows)
    validated_df = cases_df.withColumn(
        "found", schema_violations(F.col("text"), F.col("rules"))
    )
    assert collect_ordered_by_id(validated_df, "found") == [
        expected for _, _, expected in cases
    ]


def test_canonicalizes_numbers_without_precision_loss(spark):
    rng = random.Random(1)
    exponents = ["", "e2", "E-2", "e+0", "e999", "e-60"]
    parts = [
        ["", "-"],
        ["0", "1", "100", "7" * 42],
        ["", ".0", ".50", ".001"],
        exponents,
    ]
    numbers = ["".join(map(rng.choice, parts)) for _ in range(300)]
    texts = (
        [f'{{"b": "1e2 \\" 3", "a": [{number}, true]}}' for number in numbers]
        + numbers
        + ["01e2", "[1e]"]
    )
    *canonical, leading_zero_result, missing_exponent_result = collect_ordered_by_id(
        create_documents_df(spark, texts).withColumn(
            "json", canonical_json(F.col("text"))
        ),
        "json",
    )
    assert canonical[:300] == [
        f'{{"a":[{number},true],"b":"1e2 \\" 3"}}' for number in canonical[300:]
    ]
    assert (
        list(map(Decimal, canonical[300:])) == list(map(Decimal, numbers))
        and leading_zero_result is missing_exponent_result is None
    )
    assert len(set(canonical[300:])) == len(set(map(Decimal, numbers))) and {
        "100",
        "1e999",
        "0.01",
    } <= set(canonical)


def plain_transcript(rows: list[tuple]) -> tuple[list[tuple], set[str]]:
    """Return the expected (type, ID or text) items in order and any validation errors. Assumes unique turns and call IDs."""
    turn_by_call_id = {
        call["id"]: turn for _, turn, _, _, calls, _ in rows for call in calls or ()
    }
    result_ids = {row[5] for row in rows}
    items = []
    problems = set()
    for _, turn, role, text, calls, result_id in sorted(rows):
        if role != "tool":
            items.append(("message", text))
        elif result_id not in turn_by_call_id:
            items.append(("tool_result", result_id))
            problems.add(f"{result_id}: orphan result")
        pending = {
            call["id"]: {
                dep_id
                for dep_id in turn_by_call_id
                if f"${{{dep_id}}}" in call["arguments"]
            }
            for call in calls or ()
        }
        problems |= {
            f"{call_id}: forward reference"
            for call_id in pending
            if any(turn_by_call_id[dep_id] > turn for dep_id in pending[call_id])
        }
        problems |= {
            f"{call_id}: missing result" for call_id in pending.keys() - result_ids
        }
        while pending:
            batch = [
                call_id
                for call_id, deps in pending.items()
                if not deps & pending.keys()
            ]
            if not batch:
                batch = list(pending)
                problems |= {f"{call_id}: dependency cycle" for call_id in batch}
            items += [("tool_call", call_id) for call_id in batch] + [
                ("tool_result", call_id) for call_id in batch if call_id in result_ids
            ]
            pending = {
                call_id: deps
                for call_id, deps in pending.items()
                if call_id not in batch
            }
    return items, problems


def test_random_conversations_match_reference_and_split_only_by_item_count(
    spark, tools
):
    rng = random.Random(1)
    conversations = {}
    candidate_ids = [*"abcdefg", "HOME"]
    for conv_id in range(120):
        turns, call_ids = iter(rng.sample(range(-600, 600), 20)), rng.sample(
            candidate_ids[:-1], rng.randint(0, 6)
        )
        calls = [
            (
                call_id,
                "any",
                json.dumps(
                    [
                        f"echo ${{{dep_id}}}"
                        for dep_id in candidate_ids
                        if rng.random() < 0.15
                    ]
                ),
            )
            for call_id in call_ids
        ]
        conversations[conv_id] = [(conv_id, next(turns), "user", "hello", None, None)]
        conversations[conv_id] += [
            make_tool_call_message(conv_id, next(turns), *batch)
            for batch in (calls[:4], calls[4:])
            if batch
        ]
        conversations[conv_id] += [
            make_tool_result_message(conv_id, next(turns), call_id)
            for call_id in candidate_ids
            if (call_id in call_ids) != (rng.random() < 0.05)
        ]
    messages_df = table(
        spark,
        MESSAGES_SCHEMA,
        [row for rows in conversations.values() for row in rows * rng.randint(1, 2)],
    )
    transcripts = (
        link_tool_calls(messages_df, tools, part_items=8).orderBy("part").collect()
    )

    for conv_id, (items, problems) in zip(
        conversations, map(plain_transcript, conversations.values())
    ):
        rows, expected_parts = [
            row for row in transcripts if row.conv_id == conv_id
        ], list(map(list, batched(items, 8)))
        actual_parts = [
            [
                (item["type"], item.get("id") or item["content"])
                for item in json.loads(row.transcript)
            ]
            for row in rows
        ]
        assert (
            actual_parts == expected_parts
            and {problem for row in rows for problem in row.problems} == problems
        )
        assert {(row.n_parts, row.valid) for row in rows} == {
            (len(expected_parts), not problems)
        }


def test_sample_transcripts_preserve_messages_in_turn_order(spark, data_dir):
    expected = {}
    for row in (
        queries.read_table(spark, data_dir, "conversations").orderBy("turn").collect()
    ):
        expected.setdefault(row.conv_id, []).append(
            {"content": row.text, "role": row.role, "type": "message"}
        )
    transcripts = queries.chat_transcripts(spark, data_dir).collect()
    assert {row.conv_id: json.loads(row.transcript) for row in transcripts} == expected


def test_orders_calls_topologically_and_emits_canonical_json(spark, tools):
    rng, rows, deps_by_conv = random.Random(1), [], {}
    for conv_id in range(30):
        call_ids = [f"c{number}" for number in range(rng.randint(1, 7))]
        deps_by_conv[conv_id] = {
            call_id: rng.sample(call_ids[:index], rng.randint(0, min(index, 2)))
            for index, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        arguments = {
            call_id: {
                "z": [f"${{{dep_id}.x}}" for dep_id in deps_by_conv[conv_id][call_id]],
                "a": {"é": 1, "b": None},
            }
            for call_id in call_ids
        }
        rows += [
            (conv_id, 0, "user", 'say "é"\n\\', None, None),
            (conv_id, 2, "user", "meanwhile", None, None),
        ]
        rows += [
            make_tool_call_message(
                conv_id,
                1,
                *(
                    (call_id, "any", json.dumps(arguments[call_id], indent=1))
                    for call_id in call_ids
                ),
            )
        ]
        rows += [
            make_tool_result_message(conv_id, rng.randint(2, 2000), call_id)
            for call_id in call_ids
        ]

    linked_df = link_tool_calls(
        add_conflicting_columns(table(spark, MESSAGES_SCHEMA, rows + rows[:9])), tools
    )
    assert not any(
        node in linked_df._jdf.queryExecution().executedPlan().toString()
        for node in ("Python", "Arrow")
    )
    transcripts = linked_df.collect()
    assert len(transcripts) == 30
    for row in transcripts:
        items, deps_by_call = json.loads(row.transcript), deps_by_conv[row.conv_id]
        assert row.transcript == json.dumps(
            items, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert (row.valid, row.n_messages, row.n_calls, row.n_results) == (
            True,
            3,
            len(deps_by_call),
            len(deps_by_call),
        )
        assert (items[0]["content"], items[-1]["content"]) == (
            'say "é"\n\\',
            "meanwhile",
        )
        positions = {
            (item["type"], item.get("id")): index for index, item in enumerate(items)
        }
        for call_id, deps in deps_by_call.items():
            assert all(
                positions["tool_result", dep_id] < positions["tool_call", call_id]
                for dep_id in deps
            )
            assert positions["tool_call", call_id] < positions["tool_result", call_id]


def test_reports_validation_errors_without_dropping_items(spark, tools):
    rows = [
        *(
            make_tool_call_message(
                1, 0, ("a", "any", '"${b}"'), ("b", "any", '"${a}"')
            ),
            make_tool_result_message(1, 1, "a"),
            make_tool_result_message(1, 1, "b"),
        ),
        *(
            make_tool_call_message(2, 0, ("a", "nope", "{oops")),
            make_tool_result_message(2, 1, "b"),
            make_tool_result_message(2, 1, None),
        ),
        *(
            make_tool_call_message(3, turn, ("a", "route", '{"city": "Rome"}'))
            for turn in (0, 2)
        ),
        *(make_tool_result_message(3, 1, "a"), make_tool_result_message(3, 3, "a")),
        *(
            make_tool_call_message(
                4, 0, ("a", "route", '{"city": "${b}${gone}", "days": 0}')
            ),
            make_tool_call_message(4, 1, ("b", "any", "1")),
        ),
        *(make_tool_result_message(4, 2, "a"), make_tool_result_message(4, 2, "b")),
        make_tool_call_message(5, 0, (None, None, None)),
    ]
    transcripts = link_tool_calls(table(spark, MESSAGES_SCHEMA, rows), tools).collect()
    orphan_errors = ["b: orphan result", "orphan result"]
    assert {
        row.conv_id: (len(json.loads(row.transcript)), row.problems)
        for row in transcripts
    } == {
        1: (5, ["a: dependency cycle", "b: dependency cycle"]),
        2: (
            4,
            [
                "a: missing result",
                "a: unknown tool",
                "a: unreadable arguments",
                *orphan_errors,
            ],
        ),
        3: (6, ["a: repeated call id", "a: repeated result"]),
        4: (6, ["a: forward reference", "a: minimum at $.days"]),
        5: (2, ["missing result", "unknown tool", "unreadable arguments"]),
    }


def test_splits_long_conversations_and_oversized_turns_without_data_loss(spark, tools):
    rows = [(1, turn, "user", str(turn)) for turn in range(-5, 25)] + [
        (2, 3, "user", str(n)) for n in range(400)
    ]
    rows += [(None, None, None, text) for text in [*EDGE_CASE_TEXTS, "long " * 100_000]]
    messages_df = table(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    transcripts = (
        link_tool_calls(messages_df, tools, part_items=10).orderBy("part").collect()
    )

    def get_message_contents(conv_id: int | None) -> list:
        return [
            item["content"]
            for row in transcripts
            if row.conv_id == conv_id
            for item in json.loads(row.transcript)
        ]

    assert [(row.part, row.n_parts) for row in transcripts if row.conv_id == 1] == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]
    assert get_message_contents(1) == list(map(str, range(-5, 25)))
    assert (
        sorted(map(int, get_message_contents(2))) == list(range(400))
        and max(row.n_messages for row in transcripts) == 10
    )
    assert set(get_message_contents(None)) == {*EDGE_CASE_TEXTS, "long " * 100_000}
    assert link_tool_calls(messages_df.limit(0), tools.limit(0)).isEmpty()
