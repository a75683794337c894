"""Validate arbitrarily nested JSON against a JSON Schema using Spark's variant functions.

Supports ``type``, ``enum``, ``const``, ``pattern``, ``properties``, ``required``,
``additionalProperties``, ``items``, ``uniqueItems``, ``multipleOf``, numeric, length and count
bounds, ``allOf``, ``anyOf``, ``oneOf``, ``not``, the ``false`` schema, and ``$ref`` to any part
of the same schema, including recursive references.

Validation fails closed: a value gets an ``unsupported_schema`` violation if its schema has one of
the ``UNSUPPORTED_KEYWORDS``, an unresolvable or circular ``$ref``, or a pattern that Java cannot
compile. Annotation keywords such as ``title`` and ``format`` are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_replace,
    rlike,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    try_parse_json,
    try_reflect,
    when,
    xxhash64,
)

from txnrisk.functions.expressions import evaluate_once

OBJECT_TYPE = "map<string, variant>"
ARRAY_TYPE = "array<variant>"

# Lower and upper bound keywords for each JSON type.
BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
    "object": ("minProperties", "maxProperties"),
}

UNSUPPORTED_KEYWORDS = (
    """$dynamicRef $recursiveRef additionalItems contains dependencies dependentRequired
    dependentSchemas if patternProperties prefixItems propertyNames unevaluatedItems
    unevaluatedProperties""".split()
)

# Limit on chained references and combinators applied to a single value.
MAX_HOPS = 8

# Scope of violations that apply to the whole value rather than to one combinator branch.
ROOT_SCOPE = 0


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant; return null unless it is one JSON value with no duplicate keys."""
    # Spark ignores trailing content, so parse the text in an array between two sentinel values.
    wrapped = try_parse_json(concat(lit("[0,"), text, lit(",0]"))).try_cast(ARRAY_TYPE)
    return evaluate_once(wrapped, lambda values: when(size(values) == 3, values[1]))


def find_violations(value: Column, schema: Column, placeholder: str) -> Column:
    """Return an array of "<path>: <keyword>" messages, one per schema violation in a variant.

    ``schema`` is also a variant. An object whose only key is ``placeholder`` represents a value not
    yet known and matches any schema. The value and schema are traversed together, breadth first.
    Each branch of a choice (``anyOf``, ``oneOf`` or ``not``) collects violations in its own
    *scope*, and choices are resolved after the traversal.
    """

    def validate_level(state: Column, _: Column) -> Column:
        def build_next_state(nodes: Column) -> Column:
            pending, violations, choices = (
                flatten(transform(nodes, func))
                for func in (_child_checks, _node_violations, _unresolved_choices)
            )
            # Prepend new choices so that nested ones are resolved before their parents.
            choices = concat(choices, state["choices"])
            return _make_state(pending, concat(state["broken"], violations), choices)

        nodes = F.filter(
            transform(state["pending"], lambda check: _expand_node(check, schema)),
            lambda node: ~map_keys(node["fields"]).eqNullSafe(array(lit(placeholder))),
        )
        next_state = evaluate_once(nodes, build_next_state)
        return when(size(state["pending"]) > 0, next_state).otherwise(state)

    def collect_messages(state: Column) -> Column:
        violations = aggregate(state["choices"], state["broken"], _resolve_choice)
        root_violations = F.filter(
            violations, lambda violation: violation["scope"] == ROOT_SCOPE
        )
        return sort_array(array_distinct(root_violations["text"]))

    initial_state = _make_state(
        array(
            _make_pending_check(lit("$"), schema, value, lit(ROOT_SCOPE).cast("long"))
        ),
        array().cast("array<struct<scope: bigint, text: string>>"),
        array().cast(
            "array<struct<scope: bigint, path: string, keyword: string, branches: array<bigint>>>"
        ),
    )
    max_depth = regexp_count(to_json(value), lit(r"[\[{]")) + 1
    return aggregate(
        sequence(lit(1), max_depth * (MAX_HOPS + 1)),
        initial_state,
        validate_level,
        collect_messages,
    )


def _make_state(pending: Column, broken: Column, choices: Column) -> Column:
    return struct(
        pending.alias("pending"), broken.alias("broken"), choices.alias("choices")
    )


def _make_pending_check(
    path: Column, schema: Column, value: Column, scope: Column, hops: Column | int = 0
) -> Column:
    fields = {
        "path": path,
        "schema": schema,
        "value": value,
        "scope": scope,
        "hops": lit(hops),
    }
    return struct(*[column.alias(name) for name, column in fields.items()])


def _make_violation(scope: Column, message: Column) -> Column:
    return struct(scope.alias("scope"), message.alias("text"))


def _expand_node(check: Column, root_schema: Column) -> Column:
    """Expand a pending check with its schema's ``rules`` by keyword and referenced subschemas."""
    value = check["value"]
    json_type = evaluate_once(
        left(to_json(value), lit(1)),
        lambda first_char: when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number"),
    )

    def build_node(parsed: Column) -> Column:
        json_type, rules = parsed["kind"], parsed["rules"]

        def allows_type(branch: Column) -> Column:
            branch_rules = branch.try_cast(OBJECT_TYPE)
            type_rules = when(
                branch_rules["type"].isNull(),
                _resolve_ref(branch_rules, root_schema).try_cast(OBJECT_TYPE),
            ).otherwise(branch_rules)
            return ~evaluate_once(
                type_rules, lambda x: _has_type(x, value, json_type)
            ).eqNullSafe(False)

        def build_choice(keyword: Column) -> Column:
            branches = when(keyword == "not", array(rules["not"]))
            branches = branches.otherwise(rules[keyword].try_cast(ARRAY_TYPE))
            return struct(
                keyword.alias("keyword"), F.filter(branches, allows_type).alias("open")
            )

        keywords = F.filter(
            lit(["anyOf", "oneOf", "not"]), lambda name: rules[name].isNotNull()
        )
        return struct(
            *[
                check[name].alias(name)
                for name in ("path", "schema", "value", "scope", "hops")
            ],
            rules.alias("rules"),
            json_type.alias("kind"),
            when(json_type == "object", value.try_cast(OBJECT_TYPE)).alias("fields"),
            when(json_type == "array", value.try_cast(ARRAY_TYPE)).alias("items"),
            _resolve_ref(rules, root_schema).alias("target"),
            transform(keywords, build_choice).alias("choices"),
        )

    rules = check["schema"].try_cast(OBJECT_TYPE)
    return evaluate_once(
        struct(json_type.alias("kind"), rules.alias("rules")), build_node
    )


def _resolve_ref(rules: Column, root_schema: Column) -> Column:
    """Return the subschema that ``$ref`` points to, or null if there is none."""

    def resolve_segment(parent: Column, segment: Column) -> Column:
        name = regexp_replace(regexp_replace(segment, "~1", "/"), "~0", "~")
        item = get(parent.try_cast(ARRAY_TYPE), segment.try_cast("int"))
        return coalesce(parent.try_cast(OBJECT_TYPE)[name], item)

    segments = split(rules["$ref"].cast("string"), "/")
    return when(
        segments[0] == "#",
        aggregate(F.slice(segments, 2, size(segments)), root_schema, resolve_segment),
    )


def _has_single_branch(choice: Column) -> Column:
    """Check whether only one alternative allows the value's type, and so uses the parent scope."""
    return (choice["keyword"] != "not") & size(choice["open"]).eqNullSafe(1)


def _branch_scope(
    node: Column, choice: Column, branch: Column, index: Column
) -> Column:
    choice_key = (node["scope"], node["path"], node["hops"], choice["keyword"])
    scope_id = xxhash64(*choice_key, to_json(branch), index)
    return when(_has_single_branch(choice), node["scope"]).otherwise(scope_id)


def _unresolved_choices(node: Column) -> Column:
    def build_choice_record(choice: Column) -> Column:
        scopes = transform(
            choice["open"], lambda branch, i: _branch_scope(node, choice, branch, i)
        )
        node_fields = [node[name].alias(name) for name in ("scope", "path")]
        return struct(
            *node_fields, choice["keyword"].alias("keyword"), scopes.alias("branches")
        )

    return transform(
        F.filter(node["choices"], lambda choice: ~_has_single_branch(choice)),
        build_choice_record,
    )


def _resolve_choice(broken: Column, choice: Column) -> Column:
    """Append a violation to ``broken`` if the choice has the wrong number of valid branches."""
    keyword = choice["keyword"]
    valid_count = size(array_except(choice["branches"], broken["scope"]))
    is_satisfied = when(keyword == "not", valid_count == 0).when(
        keyword == "oneOf", valid_count == 1
    )
    failed_keyword = when(size(choice["branches"]) == 0, "type").otherwise(keyword)
    violation = _make_violation(
        choice["scope"], concat_ws(": ", choice["path"], failed_keyword)
    )
    return when(is_satisfied.otherwise(valid_count > 0), broken).otherwise(
        array_append(broken, violation)
    )


def _has_type(rules: Column, value: Column, json_type: Column) -> Column:
    """Return whether the value matches the ``type`` keyword, or null if it is absent."""
    single_type = array(rules["type"].cast("string"))
    allowed_types = coalesce(rules["type"].try_cast("array<string>"), single_type)
    is_integer = (json_type == "number") & (value.try_cast("double") % 1 == 0)
    return arrays_overlap(
        allowed_types,
        array(json_type, when(is_integer, "integer").otherwise(json_type)),
    )


def _child_checks(node: Column) -> Column:
    """Return the pending checks for a node's subschemas, object fields and array items."""
    rules = node["rules"]
    path = node["path"]
    scope = node["scope"]

    def make_subschema_check(schema: Column, scope: Column) -> Column:
        return _make_pending_check(path, schema, node["value"], scope, node["hops"] + 1)

    def make_branch_checks(choice: Column) -> Column:
        return transform(
            choice["open"],
            lambda branch, i: make_subschema_check(
                branch, _branch_scope(node, choice, branch, i)
            ),
        )

    def make_field_check(entry: Column) -> Column:
        additional_schema = when(
            ~_forbids_additional_properties(rules), rules["additionalProperties"]
        )
        schema = coalesce(
            rules["properties"].try_cast(OBJECT_TYPE)[entry["key"]], additional_schema
        )
        return _make_pending_check(
            concat_ws(".", path, entry["key"]), schema, entry["value"], scope
        )

    def make_item_check(value: Column, index: Column) -> Column:
        return _make_pending_check(
            format_string("%s[%d]", path, index), rules["items"], value, scope
        )

    check_groups = array(
        array(make_subschema_check(node["target"], scope)),
        transform(
            rules["allOf"].try_cast(ARRAY_TYPE),
            lambda schema: make_subschema_check(schema, scope),
        ),
        flatten(transform(node["choices"], make_branch_checks)),
        transform(map_entries(node["fields"]), make_field_check),
        transform(node["items"], make_item_check),
    )
    checks = flatten(F.filter(check_groups, lambda group: group.isNotNull()))
    return F.filter(
        checks, lambda check: check["schema"].isNotNull() & (check["hops"] <= MAX_HOPS)
    )


def _forbids_additional_properties(rules: Column) -> Column:
    return to_json(rules["additionalProperties"]) == "false"


def _node_violations(node: Column) -> Column:
    rules = node["rules"]
    value = node["value"]
    json_type = node["kind"]
    number = when(json_type == "number", value.try_cast("double"))
    enum_values = transform(
        rules["enum"].try_cast(ARRAY_TYPE), lambda option: to_json(option)
    )
    text = value.cast("string")
    length = F.length(text)
    item_count = size(node["items"])
    distinct_count = size(
        array_distinct(transform(node["items"], lambda item: to_json(item)))
    )
    # Round to absorb floating-point error: 0.3 is not an exact multiple of 0.1 in binary.
    multiplier = F.round(try_divide(number, rules["multipleOf"].try_cast("double")), 6)
    pattern = when(json_type == "string", rules["pattern"].cast("string"))
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    matches = when(pattern.isNotNull() & compiled.isNotNull(), rlike(text, pattern))
    schema_literal = when(rules.isNull(), to_json(node["schema"]))
    is_unsupported = (
        ~schema_literal.isin("true", "false")
        | (node["hops"] == MAX_HOPS)
        | arrays_overlap(map_keys(rules), lit(UNSUPPORTED_KEYWORDS))
        | rules["$ref"].isNotNull() & node["target"].isNull()
        | pattern.isNotNull() & compiled.isNull()
    )
    failure_conditions = {
        "false": schema_literal == "false",
        "pattern": ~matches,
        "type": ~_has_type(rules, value, json_type),
        "enum": ~array_contains(enum_values, to_json(value)),
        "const": to_json(rules["const"]) != to_json(value),
        "exclusiveMinimum": rules["exclusiveMinimum"].try_cast("double") >= number,
        "exclusiveMaximum": rules["exclusiveMaximum"].try_cast("double") <= number,
        "multipleOf": multiplier % 1 != 0,
        "uniqueItems": rules["uniqueItems"].try_cast("boolean").eqNullSafe(True)
        & (distinct_count < item_count),
    }
    field_count = size(node["fields"])
    sizes = {
        "number": number,
        "string": length,
        "array": item_count,
        "object": field_count,
    }
    for type_name, (lower, upper) in BOUND_KEYWORDS.items():
        failure_conditions[lower] = (json_type == type_name) & (
            rules[lower].try_cast("double") > sizes[type_name]
        )
        failure_conditions[upper] = (json_type == type_name) & (
            rules[upper].try_cast("double") < sizes[type_name]
        )

    keys = map_keys(node["fields"])
    declared_keys = coalesce(
        map_keys(rules["properties"].try_cast(OBJECT_TYPE)), array()
    )
    invalid_fields = {
        "required": array_except(rules["required"].try_cast("array<string>"), keys),
        "additionalProperties": when(
            _forbids_additional_properties(rules), array_except(keys, declared_keys)
        ),
    }

    def format_field_suffixes(keyword: str) -> Column:
        names = coalesce(invalid_fields[keyword], array())
        return transform(names, lambda name: format_string(f".%s: {keyword}", name))

    value_suffixes = array(
        *[
            when(condition, f": {keyword}")
            for keyword, condition in failure_conditions.items()
        ]
    )
    suffixes = concat(
        array_compact(value_suffixes), *map(format_field_suffixes, invalid_fields)
    )
    violations = transform(
        suffixes,
        lambda suffix: _make_violation(node["scope"], concat(node["path"], suffix)),
    )
    unsupported_message = concat(node["path"], lit(": unsupported_schema"))
    multiplier = is_unsupported.eqNullSafe(True).cast("int")
    return concat(
        violations,
        array_repeat(
            _make_violation(lit(ROOT_SCOPE).cast("long"), unsupported_message),
            multiplier,
        ),
    )
