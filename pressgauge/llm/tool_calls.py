"""Link tool calls to their results, then order, validate and serialise each chat as canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, an array of (id, name,
arguments as JSON text), or be the result of the call in its ``tool_call_id``. Arguments reference another call's result
by id, as in ``"${call_1}"`` or ``"${call_1.city}"``; a placeholder that matches no call in the chat, such as ``${HOME}``,
is plain text. Logs store results in arrival order. For training, each call must follow the results it depends on, and
each result must follow its call.

Calls and results are hash joined on call id. Message text is shuffled once, to build the transcripts; results twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import null_safe_row_hash
from pressgauge.llm.columns import bind_once, make_struct, with_expensive_column
from pressgauge.llm.json_schema import schema_violations
from pressgauge.llm.json_text import canonical_json, to_json_string
from pressgauge.operators.joins import lookup_join
from pressgauge.operators.ranking import with_group_positions
from pressgauge.sources.scratch import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
REFERENCE_PATTERN = r"\$\{([^${}.]++)[^${}]*+\}"

# Sort key of an item within its chat: its message, its wave (dependency level), and its step in that wave.
ORDER_COLUMNS = ["turn", "digest", "wave", "step", "position"]
MESSAGE_STEP, CALL_STEP, RESULT_STEP = range(3)

# Cap the items per output row so that a very long chat is never collected into a single row.
MAX_ITEMS_PER_PART = 2048


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, part_items: int = MAX_ITEMS_PER_PART
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, splitting each chat into ``n_parts`` of up to ``part_items`` items.

    ``tools`` has each tool's ``name`` and its ``parameters`` as JSON Schema text. ``transcript`` is an ordered JSON
    array of messages, calls and results with sorted keys and no whitespace. A message's calls follow it in waves, one
    per dependency level: independent calls, their results, calls that depend only on those, and so on. ``n_messages``,
    ``n_calls`` and ``n_results`` count the part's items and ``problems`` lists their validation errors. A chat is
    ``valid`` if none of its parts has errors.

    Invalid items are never dropped. Calls that are in or depend on a cycle form the last wave. Unparseable arguments
    are kept as a string. When calls or results share an id, the first of each are linked and the other results stay in
    arrival order. Identical rows are deduplicated, and distinct messages in one turn are ordered by content hash. Null
    ids and turns are treated as ordinary values, null turns sort first, and other nulls are written as ``null``. Extra
    columns are ignored, the two tool columns are optional, and duplicate tool names resolve to the greatest schema string.
    """
    messages = _standardise_messages(messages)
    is_result = F.col("call_id").isNotNull() | F.col("role").eqNullSafe("tool")
    calls = _topologically_sort_calls(messages)
    results = messages.filter(is_result)
    links = materialize(_link_calls_to_results(calls, results), "links")

    message_json = _json_object(
        content=to_json_string(F.col("text")),
        role=to_json_string(F.col("role")),
        type=F.lit('"message"'),
    )
    items = _to_items(messages.filter(~is_result), MESSAGE_STEP, message_json)
    for tool_items in (
        _call_items(calls, tools),
        _result_items(results, links),
        _link_problems(calls, links),
    ):
        items = items.unionByName(tool_items)
    return _build_transcripts(items, messages, part_items)


def _standardise_messages(messages: DataFrame) -> DataFrame:
    """Select and cast the known columns, adding a non-null ``chat`` key, a ``digest`` and a sort key before any wave."""
    input_columns = {name.lower() for name in messages.columns}
    calls = F.lit(None)
    if "tool_calls" in input_columns:
        calls = F.transform(
            "tool_calls",
            lambda call: F.struct(call["id"], call["name"], call["arguments"]),
        )
    call_id = F.col("tool_call_id") if "tool_call_id" in input_columns else F.lit(None)
    typed_df = messages.select(
        F.struct("conv_id").alias("chat"),
        F.col("turn").cast("bigint"),
        F.col("role").cast("string"),
        F.col("text").cast("string"),
        calls.cast(TOOL_CALLS_SCHEMA).alias("calls"),
        call_id.cast("string").alias("call_id"),
    )
    digest = null_safe_row_hash("role", "text", "to_json(calls)", "call_id")
    return typed_df.withColumns(
        {"digest": digest, "wave": F.lit(-1), "position": F.lit(0)}
    )


def _topologically_sort_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call with its dependency ids (``needs``) and its wave, using Kahn's algorithm per message."""

    def parse_call(call: Column, position: Column) -> Column:
        dep_ids = F.array_distinct(
            F.regexp_extract_all(
                F.coalesce(call.arguments, F.lit("")), F.lit(REFERENCE_PATTERN), 1
            )
        )
        return make_struct(
            position=position,
            call_id=call.id,
            name=call["name"],
            arguments=call.arguments,
            needs=dep_ids,
        )

    def with_wave(calls: Column, wave: Column) -> Column:
        return F.transform(calls, lambda call: call.withField("wave", wave))

    def schedule_wave(state: Column, wave: Column) -> Column:
        def schedule_ready_calls(pending_ids: Column) -> Column:
            def is_ready(call: Column) -> Column:
                return ~F.coalesce(
                    F.arrays_overlap(call.needs, pending_ids), F.lit(False)
                )

            ready = F.filter(state.waiting, is_ready)
            blocked = F.filter(state.waiting, lambda call: ~is_ready(call))
            scheduled = F.concat(state.placed, with_wave(ready, wave))
            return make_struct(
                waiting=blocked, placed=scheduled, moving=F.size(ready) > 0
            )

        return F.when(
            state.moving, bind_once(state.waiting.call_id, schedule_ready_calls)
        ).otherwise(state)

    def sort_calls(calls: Column) -> Column:
        initial_state = make_struct(
            waiting=calls,
            placed=with_wave(F.slice(calls, 1, 0), F.lit(0)),
            moving=F.lit(True),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(calls) - 1), initial_state, schedule_wave
        )

    call_messages = messages.filter(F.size("calls") > 0)
    call_messages = with_expensive_column(
        call_messages, "order", bind_once(F.transform("calls", parse_call), sort_calls)
    )
    last_wave = F.size("calls")
    sorted_calls = F.concat(
        "order.placed", with_wave(F.col("order.waiting"), last_wave)
    )
    calls = call_messages.select(
        "chat", "turn", "digest", last_wave.alias("last_wave"), F.inline(sorted_calls)
    )
    return calls.withColumn("in_cycle", F.col("wave") == F.col("last_wave"))


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per chat and call id, with the sort keys of its first ``call`` and ``result`` and duplicate flags."""

    def get_first_occurrences(
        df: DataFrame, name: str, *order_columns: str
    ) -> DataFrame:
        first = F.min(F.struct(*order_columns))
        last = F.max(F.struct(*order_columns))
        return df.groupBy("chat", "call_id").agg(
            first.alias(name), (first != last).alias(f"{name}_repeats")
        )

    first_results = get_first_occurrences(results, "result", "turn", "digest").hint(
        "shuffle_hash"
    )
    return get_first_occurrences(
        calls, "call", "turn", "digest", "wave", "position"
    ).join(first_results, ["chat", "call_id"], "left")


def _call_items(calls: DataFrame, tools: DataFrame) -> DataFrame:
    schema = F.coalesce(F.max("parameters"), F.lit("{}")).alias("schema")
    schemas = tools.groupBy(F.col("name").cast("string").alias("name")).agg(schema)
    enriched_df = with_expensive_column(
        lookup_join(calls, schemas, ["name"]),
        "canonical",
        canonical_json(F.col("arguments")),
    )
    flags = _problem_flags(
        unknown_tool=F.col("schema").isNull(),
        unreadable_schema=F.col("schema").isNotNull()
        & F.try_parse_json("schema").isNull(),
        unreadable_arguments=F.col("canonical").isNull(),
        dependency_cycle=F.col("in_cycle"),
    )
    item = _json_object(
        arguments=F.coalesce("canonical", to_json_string(F.col("arguments"))),
        id=to_json_string(F.col("call_id")),
        name=to_json_string(F.col("name")),
        type=F.lit('"tool_call"'),
    )
    return _to_items(
        enriched_df,
        CALL_STEP,
        item,
        F.concat(flags, schema_violations(F.col("arguments"), F.col("schema"))),
    )


def _result_items(results: DataFrame, links: DataFrame) -> DataFrame:
    """Build result items. A call's first result inherits the call's sort key, one step later."""
    linked_df = results.join(links.hint("shuffle_hash"), ["chat", "call_id"], "left")
    is_first = F.col("result") == F.struct("turn", "digest")
    sort_key = {
        name: F.when(is_first, F.col("call")[name]).otherwise(F.col(name))
        for name in ORDER_COLUMNS
        if name != "step"
    }
    item = _json_object(
        content=to_json_string(F.col("text")),
        id=to_json_string(F.col("call_id")),
        type=F.lit('"tool_result"'),
    )
    return _to_items(
        linked_df.withColumns(sort_key),
        RESULT_STEP,
        item,
        _problem_flags(orphan_result=F.col("call").isNull()),
    )


def _link_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Build items with null content that attach the errors found by the joins to each call's transcript."""
    flags = _problem_flags(
        missing_result=F.col("result").isNull(),
        repeated_call_id=F.col("call_repeats"),
        repeated_result=F.col("result_repeats"),
    )
    link_items = _to_items(links.select("*", "call.*"), CALL_STEP, F.lit(None), flags)

    sources = links.select(
        "chat", F.col("call_id").alias("need"), F.col("call").alias("source")
    )
    references = calls.withColumn("need", F.explode("needs")).join(
        sources.hint("shuffle_hash"), ["chat", "need"]
    )
    flags = _problem_flags(forward_reference=F.col("source.turn") > F.col("turn"))
    return link_items.unionByName(
        _to_items(references, CALL_STEP, F.lit(None), flags)
    ).filter(F.size("problems") > 0)


def _problem_flags(**checks: Column) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(condition, name.replace("_", " "))
                for name, condition in checks.items()
            )
        )
    )


def _json_object(**members: Column) -> Column:
    """Build a JSON object with sorted keys from values that are already JSON-encoded."""
    template = "{" + ",".join(f'"{name}":%s' for name in sorted(members)) + "}"
    return F.format_string(template, *(members[name] for name in sorted(members)))


def _to_items(
    df: DataFrame, step: int, item: Column, problems: Column | None = None
) -> DataFrame:
    prefixed_problems = (
        F.array()
        if problems is None
        else F.transform(problems, lambda x: F.concat_ws(": ", "call_id", x))
    )
    columns = {
        "step": F.lit(step),
        "item": item.cast("string"),
        "problems": prefixed_problems.cast("array<string>"),
    }
    return df.withColumns(columns).select("chat", *ORDER_COLUMNS, "item", "problems")


def _build_transcripts(
    items: DataFrame, messages: DataFrame, part_items: int
) -> DataFrame:
    """Group items into transcript parts, skipping item numbering for chats whose rows and calls fit in one part."""
    chat_sizes = messages.groupBy("chat").agg(
        F.sum(1 + F.zeroifnull(F.array_size("calls"))).alias("most_items")
    )
    long_chats = materialize(
        chat_sizes.filter(F.col("most_items") > part_items), "chats"
    )
    single_part_columns = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
        "faulty": F.lit(False),
    }
    if long_chats.isEmpty():
        return _collect_items(items.withColumns(single_part_columns))
    joined_df = lookup_join(items, long_chats, ["chat"], keys_from=messages)
    short_chat_items = joined_df.filter(F.isnull("most_items")).withColumns(
        single_part_columns
    )
    return _collect_items(short_chat_items).union(
        _collect_items(
            _assign_parts(joined_df.filter(F.isnotnull("most_items")), part_items)
        )
    )


def _assign_parts(items: DataFrame, part_items: int) -> DataFrame:
    """Deduplicate items and add each one's ``part``, plus the chat-level ``n_parts`` and ``faulty`` flag."""
    deduped_df = items.groupBy("chat", F.struct(*ORDER_COLUMNS).alias("place"))
    deduped_df = deduped_df.agg(
        F.max("item").alias("item"),
        F.flatten(F.collect_set("problems")).alias("problems"),
    )
    deduped_df = materialize(deduped_df, "items")
    chat_flags = deduped_df.groupBy("chat").agg(
        F.bool_or(F.size("problems") > 0).alias("faulty")
    )
    numbered_df = lookup_join(
        with_group_positions(deduped_df, ["chat"], "place"),
        chat_flags,
        ["chat"],
        keys_from=deduped_df,
    )
    part_exprs = (
        f"rows_before div {part_items} AS part",
        f"(group_rows - 1) div {part_items} + 1 AS n_parts",
    )
    return numbered_df.selectExpr(
        "chat", "place.*", "item", "problems", "faulty", *part_exprs
    )


def _collect_items(items: DataFrame) -> DataFrame:
    grouped = items.groupBy(
        F.col("chat.conv_id").alias("conv_id"), "part", "n_parts", "faulty"
    )
    parts_df = grouped.agg(
        F.sort_array(F.collect_set(F.struct(*ORDER_COLUMNS, "item", "problems"))).alias(
            "items"
        )
    )
    problems = F.sort_array(F.array_distinct(F.flatten("items.problems")))

    def count_items(step: int) -> Column:
        return F.size(
            F.filter("items", lambda x: (x.step == step) & x.item.isNotNull())
        ).cast("bigint")

    columns = {
        "n_messages": count_items(MESSAGE_STEP),
        "n_calls": count_items(CALL_STEP),
        "n_results": count_items(RESULT_STEP),
    }
    columns |= {
        "valid": (F.size(problems) == 0) & ~F.col("faulty"),
        "problems": problems,
    }
    columns["transcript"] = F.concat(
        F.lit("["), F.array_join("items.item", ","), F.lit("]")
    )
    return parts_df.withColumns(columns).drop("items", "faulty")
