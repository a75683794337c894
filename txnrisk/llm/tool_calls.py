"""Format tool-calling chats using only DataFrame functions.

A message log has the columns ``conv_id``, ``turn``, ``role`` and ``text``, and optionally:

* ``tool_calls``: an array of ``id``, ``name`` and ``arguments`` (a JSON string), or that array as
  JSON. ``name`` and ``arguments`` may also be nested in a ``function`` field. Within the arguments,
  ``{"$ref": "<id>"}`` references the result of another call;
* ``tool_call_id``: for messages with the role "tool", the id of the call being answered.

Call ids can be reused, so a running count first assigns every call, result and reference the
sequence number of the latest call with that id. Calls and results are then hash-joined on
conversation, call id and sequence number. The join key is unique on both sides and the running
count is computed in slices, so neither long conversations nor reused ids cause task skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode_outer,
    expr,
    floor,
    forall,
    inline_outer,
    is_variant_null,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from txnrisk.functions.expressions import evaluate_once
from txnrisk.llm.json_schema import (
    ARRAY_TYPE,
    OBJECT_TYPE,
    parse_strict_json,
    find_violations,
)
from txnrisk.operators.skew import (
    LookupTable,
    skew_safe_left_join,
    plan_slices,
    running_totals,
)
from txnrisk.sources.workspace import materialize

REFERENCE = "$ref"
MESSAGES_PER_PART = 4_096

CALL_TYPE = "struct<id:string,name:string,arguments:string>"
OPTIONAL_COLUMNS = {"tool_calls": f"array<{CALL_TYPE}>", "tool_call_id": "string"}
POSITION_COLUMNS = ["conv_id", "turn", "message"]

# Occurrence types of a call id, in their sort order within a turn.
USE, CALLED, RESULT = range(3)


def format_tool_chats(
    messages: DataFrame, tools: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Return one row per conversation with its canonical ``json`` and validation ``problems``.

    ``tools`` has each tool's ``name`` and its ``parameters`` as a JSON Schema string. The calls in
    a message are sorted topologically, each after the calls it references, and linked results
    follow the message in the same order. The JSON is compact, with sorted keys and no null fields.

    A result is matched to the latest call with the same id in the same or an earlier turn. Each
    entry in ``problems`` has a ``turn``, a ``call_id`` and one of these error codes:

    * ``missing_id``, ``missing_result``, and ``duplicate_call`` when several calls in a message
      share an id, in which case the first is used;
    * ``orphan_result`` if no call matches, and ``duplicate_result`` if the call already has one;
    * ``unknown_reference``, ``circular_reference``: a call uses a result that cannot precede it;
    * ``unknown_tool``, ``unreadable_schema``, ``unreadable_arguments``, or a path and the schema
      keyword it violates (``unsupported_schema`` if the rule cannot be checked);
    * ``unreadable_calls``: ``tool_calls`` is not a list of calls, or is set on a result. The raw
      text is kept in the JSON as ``unreadable_calls``.

    Invalid messages are kept, but identical rows are deduplicated. A null ``turn`` sorts first, and
    ties are broken by message hash. Rows with a null ``conv_id`` form one conversation. To bound
    row size, conversations longer than ``messages_per_part`` are split into rows of roughly that
    many messages, ordered by ``part``. A result is always in the same part as its call. Text is
    never truncated, and a null text or role is omitted from the JSON. Other columns are ignored,
    and empty input produces no rows.
    """
    messages = _cast_messages(messages)
    is_result = col("role").eqNullSafe("tool")
    chat_messages = messages.filter(~is_result)
    results = messages.filter(is_result)
    calls = _with_validation_errors(
        _explode_calls(chat_messages.filter(size("tool_calls") > 0)), tools
    )
    occurrences = _number_occurrences(calls, results)
    links = _links(occurrences)

    entries = [
        _serialise_messages(
            _with_ordered_calls(chat_messages), tool_calls=_format_calls(col("calls"))
        ),
        _serialise_results(results, links),
        *_find_link_problems(occurrences, links),
    ]
    entries = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), entries)
    entries = _with_part_numbers(entries, messages, messages_per_part)
    parts = entries.groupBy("conv_id", "part").agg(
        sort_array(collect_set("entry")).alias("entries"),
        sort_array(collect_set("problem")).alias("problems"),
    )
    return parts.selectExpr(
        "conv_id",
        "part",
        "size(entries) AS n_messages",
        "aggregate(entries.n_calls, 0, (total, n) -> total + n) AS n_calls",
        "size(filter(entries, entry -> entry.answers >= 0)) AS n_linked",
        "size(problems) = 0 AS is_valid",
        "problems",
        """concat('{"messages":[', array_join(entries.json, ','), ']}') AS json""",
    )


def _cast_messages(messages: DataFrame) -> DataFrame:
    """Cast the log to the expected schema and add a row hash as the ``message`` id."""
    missing_cols = {
        name: dtype
        for name, dtype in OPTIONAL_COLUMNS.items()
        if name not in messages.columns
    }
    typed = messages.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_cols.items()}
    )
    dtype = dict(typed.dtypes)["tool_calls"]
    calls = col("tool_calls")
    calls_json = calls if dtype == "string" else to_json(calls)
    calls = (
        calls
        if dtype == OPTIONAL_COLUMNS["tool_calls"]
        else _parse_calls_json(calls_json)
    )
    calls = when(~col("role").cast("string").eqNullSafe("tool"), calls)
    is_malformed = calls.isNull() & ~calls_json.rlike(r"^\s*(null|\[\s*\])?\s*$")
    typed = typed.select(
        "conv_id",
        col("turn").cast("long"),
        *[col(name).cast("string") for name in ("role", "text", "tool_call_id")],
        when(is_malformed, calls_json).alias("unreadable_calls"),
        coalesce(array_compact(calls), array()).alias("tool_calls"),
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    scalar_cols = typed.drop("tool_calls").columns
    row_hash = xxhash64(*map(isnull, scalar_cols), *scalar_cols, to_json("tool_calls"))
    return typed.withColumn("message", row_hash)


def _parse_calls_json(calls_json: Column) -> Column:
    """Parse tool calls from JSON, returning null unless it is an array of objects or nulls."""

    def parse_element(call: Column) -> Column:
        def get_field(name: str) -> Column:
            paths = (f"$.{name}", f"$.function.{name}")
            return coalesce(*[try_variant_get(call, path, "string") for path in paths])

        fields = struct(
            *[get_field(name).alias(name) for name in ("id", "name", "arguments")]
        )
        return when(~is_variant_null(call), fields)

    def parse_array(calls: Column) -> Column:
        is_valid = forall(
            calls, lambda x: is_variant_null(x) | x.try_cast(OBJECT_TYPE).isNotNull()
        )
        return when(is_valid, transform(calls, parse_element))

    return evaluate_once(
        parse_strict_json(calls_json).try_cast(ARRAY_TYPE), parse_array
    )


def _conversation_join_key() -> Column:
    """Return a null-safe join key for ``conv_id``."""
    return to_json(struct("conv_id")).alias("conversation")


def _with_part_numbers(
    entries: DataFrame, messages: DataFrame, part_size: int
) -> DataFrame:
    """Split long conversations into numbered parts of about ``part_size`` messages, without a sort.

    Messages in earlier turns are counted. Within a turn, messages are ordered by a uniformly
    distributed hash, so the hash gives an estimate of a message's position in its turn.
    """
    positions = messages.select(_conversation_join_key(), "turn", "message")
    message_counts = positions.groupBy("conversation").count()
    long_convs = LookupTable(
        message_counts.filter(col("count") > part_size), ["conversation"]
    )
    if long_convs.table.isEmpty():
        return entries.withColumn("part", lit(0).cast("long"))

    turn_key = to_json(struct("conversation", "turn")).alias("turn_key")
    by_turn = (
        long_convs.attach_to(positions)
        .filter("count IS NOT NULL")
        .groupBy("conversation", "turn")
    )
    turns = materialize(by_turn.agg(count_distinct("message").alias("within")))
    turns = running_totals(turns, ["conversation"], ["turn"], ["within"])
    turn_counts = LookupTable(
        turns.select(turn_key, "within", "within_so_far"), ["turn_key"]
    )
    keyed = entries.select("*", _conversation_join_key()).select("*", turn_key)
    remaining_in_turn = col("within") * (0.5 - col("message") / 2.0**64)
    part = zeroifnull(floor((col("within_so_far") - remaining_in_turn) / part_size))
    return turn_counts.attach_to(keyed, source=positions.select(turn_key)).withColumn(
        "part", part
    )


def _with_ordered_calls(messages: DataFrame) -> DataFrame:
    """Add parsed, sorted ``calls``. Calls from index ``orderable`` onwards depend on a cycle."""
    ordered = _topological_order(transform("tool_calls", _parse_call))
    return messages.select(
        *messages.drop("tool_calls").columns, inline_outer(array(ordered))
    )


def _parse_call(call: Column) -> Column:
    def build_struct(arguments: Column) -> Column:
        pattern = lit(r'\{"\$ref":"([^"\\]*)"\}')
        dependencies = coalesce(
            regexp_extract_all(to_json(arguments), pattern), array()
        )
        return struct(
            call["id"].cast("string").alias("call_id"),
            call["name"].alias("name"),
            coalesce(arguments, call["arguments"].cast("variant")).alias("arguments"),
            arguments.try_cast(OBJECT_TYPE).isNotNull().alias("readable"),
            dependencies.alias("needs"),
        )

    return evaluate_once(parse_strict_json(call["arguments"]), build_struct)


def _topological_order(calls: Column) -> Column:
    """Sort a message's calls with Kahn's algorithm, emitting all unblocked calls at each step."""

    def make_state(ordered: Column, pending: Column, progressed: Column) -> Column:
        return struct(
            ordered.alias("placed"),
            pending.alias("waiting"),
            progressed.alias("moving"),
        )

    def step(acc: Column, _: Column) -> Column:
        def advance(pending_ids: Column) -> Column:
            pending = acc["waiting"]
            ready = F.filter(
                pending, lambda call: ~arrays_overlap(call["needs"], pending_ids)
            )
            blocked = F.filter(
                pending, lambda call: arrays_overlap(call["needs"], pending_ids)
            )
            return make_state(concat(acc["placed"], ready), blocked, size(ready) > 0)

        pending_ids = array_compact(acc["waiting"]["call_id"])
        return when(acc["moving"], evaluate_once(pending_ids, advance)).otherwise(acc)

    def finish(acc: Column) -> Column:
        sorted_calls = concat(acc["placed"], acc["waiting"])
        return struct(
            sorted_calls.alias("calls"), size(acc["placed"]).alias("orderable")
        )

    def sort(calls: Column) -> Column:
        return aggregate(
            calls, make_state(F.slice(calls, 1, 0), calls, lit(True)), step, finish
        )

    return evaluate_once(calls, sort)


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Explode to one row per call, with its index (``place``) and all call ids in its message."""
    exploded = posexplode("calls").alias("place", "call")
    sibling_ids = col("calls.call_id").alias("siblings")
    calls = _with_ordered_calls(messages).select(
        *POSITION_COLUMNS, "orderable", sibling_ids, exploded
    )
    return calls.select("*", "call.*").drop("call")


def _number_occurrences(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Assign a ``kind`` and ``call_no`` to each call, result and cross-message reference.

    A call with a missing or duplicate id cannot be matched and does not increment ``call_no``.
    """
    external_refs = "array_except(needs, siblings)"
    call_rows = calls.selectExpr(
        *POSITION_COLUMNS,
        "place",
        "name",
        "faults",
        "(array_position(siblings, call_id) = place + 1) IS TRUE AS is_answerable",
        f"posexplode(array_prepend({external_refs}, call_id)) AS (mention, call_id)",
    ).selectExpr(
        *POSITION_COLUMNS,
        "call_id",
        f"if(mention = 0, {CALLED}, {USE}) AS kind",
        "int(mention = 0 AND is_answerable) AS opens",
        "place",
        "name",
        "if(mention = 0, faults, array()) AS faults",
    )
    result_rows = results.selectExpr(
        *POSITION_COLUMNS, "tool_call_id AS call_id", f"{RESULT} kind", "0 opens"
    )
    occurrences = call_rows.unionByName(
        result_rows, allowMissingColumns=True
    ).distinct()
    occurrences = materialize(occurrences).select("*", _conversation_join_key())
    key_cols = ["conversation", "call_id"]
    order_cols = ["turn", "kind", "message", "place"]
    slices = plan_slices(occurrences, key_cols, order_cols[:-1])
    numbered = running_totals(
        occurrences, key_cols, order_cols, ["opens"], slices
    ).drop("opens_total")
    return materialize(numbered.withColumnRenamed("opens_so_far", "call_no"))


def _links(occurrences: DataFrame) -> DataFrame:
    """Left join each matchable call to the message id of its first ``result``."""
    join_keys = ["conversation", "call_id", "call_no"]
    first_result = F.min(struct("turn", "message"))["message"].alias("result")
    results = (
        occurrences.filter(f"kind = {RESULT}").groupBy(join_keys).agg(first_result)
    )
    return occurrences.filter("opens = 1").join(
        results.hint("shuffle_hash"), join_keys, "left"
    )


def _format_calls(calls: Column) -> Column:
    def format_call(call: Column) -> Column:
        fields = {"arguments": "arguments", "id": "call_id", "name": "name"}
        return struct(*[call[source].alias(name) for name, source in fields.items()])

    return when(size(calls) > 0, transform(calls, format_call))


def _serialise_messages(
    df: DataFrame, call_index: Column | None = None, **extra_fields: Column
) -> DataFrame:
    """Serialise each message to JSON, in a struct whose leading fields are its sort keys."""
    unparsed = col("unreadable_calls")
    fields = {
        "content": col("text"),
        "role": col("role"),
        "unreadable_calls": unparsed,
        **extra_fields,
    }
    message = struct(*[fields[name].alias(name) for name in sorted(fields)])
    entry = struct(
        "turn",
        "message",
        (lit(-1) if call_index is None else call_index).alias("answers"),
        (size("calls") if "tool_calls" in extra_fields else lit(0)).alias("n_calls"),
        to_json(message, {"ignoreNullFields": "true"}).alias("json"),
    )
    problem = expr(
        "struct(turn, string(NULL) AS call_id, 'unreadable_calls' AS problem)"
    )
    problem = when(unparsed.isNotNull(), problem)
    return df.select(*POSITION_COLUMNS, entry.alias("entry"), problem.alias("problem"))


def _serialise_results(results: DataFrame, links: DataFrame) -> DataFrame:
    """Serialise results to sort after their call's message. Unmatched ones keep their position."""
    join_keys = ["conversation", "message"]
    linked = links.filter("result IS NOT NULL").selectExpr(
        "conversation",
        "result AS message",
        "struct(turn, message, place) AS call",
        "name",
    )
    deduped = (
        results.drop("tool_calls")
        .select("*", _conversation_join_key())
        .dropDuplicates(join_keys)
    )
    repositioned = deduped.join(
        linked.hint("shuffle_hash"), join_keys, "left"
    ).withColumns(
        {name: coalesce(col("call")[name], name) for name in ("turn", "message")}
    )
    call_index = coalesce("call.place", lit(-1))
    return _serialise_messages(
        repositioned, call_index, name=col("name"), tool_call_id=col("tool_call_id")
    )


def _with_validation_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate each call and add its errors as ``faults``.

    A tool without a schema accepts any arguments. If a tool name has several schemas, the first in
    sort order is used.
    """
    schema = coalesce(F.min("parameters"), lit("{}")).alias("schema")
    joined = skew_safe_left_join(calls, tools.groupBy("name").agg(schema), ["name"])
    joined = joined.withColumn("rules", parse_strict_json(col("schema")))
    precheck_error = (
        when(col("schema").isNull(), "unknown_tool")
        .when(col("rules").isNull(), "unreadable_schema")
        .when(~col("readable"), "unreadable_arguments")
    )
    violations = when(
        precheck_error.isNull(),
        find_violations(col("arguments"), col("rules"), REFERENCE),
    )
    call_errors = array(
        precheck_error,
        when(col("call_id").isNull(), "missing_id"),
        when(expr("array_position(siblings, call_id) <= place"), "duplicate_call"),
        when(col("place") >= col("orderable"), "circular_reference"),
    )
    errors = concat(array_compact(call_errors), coalesce(violations, array()))
    return joined.withColumn("faults", errors)


def _find_link_problems(occurrences: DataFrame, links: DataFrame) -> list[DataFrame]:
    linked = links.filter("result IS NOT NULL").selectExpr(
        "conversation", "result AS message"
    )
    unmatched = occurrences.filter(f"kind = {RESULT}").join(
        linked, linked.columns, "left_anti"
    )
    unknown_ref_expr = f"if(kind = {USE} AND call_no = 0, 'unknown_reference', NULL)"
    return [
        _explode_problems(occurrences, f"array_append(faults, {unknown_ref_expr})"),
        _explode_problems(links.filter("result IS NULL"), "array('missing_result')"),
        _explode_problems(
            unmatched, "array(if(call_no = 0, 'orphan_result', 'duplicate_result'))"
        ),
    ]


def _explode_problems(df: DataFrame, problems_expr: str) -> DataFrame:
    """Explode the SQL array expression ``problems_expr`` into one row per non-null problem."""
    exploded = explode_outer(expr(problems_expr)).alias("problem")
    problems = df.select(*POSITION_COLUMNS, "call_id", exploded).filter(
        col("problem").isNotNull()
    )
    return problems.select(
        *POSITION_COLUMNS, struct("turn", "call_id", "problem").alias("problem")
    )
