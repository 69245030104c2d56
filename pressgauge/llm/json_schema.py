"""JSON Schema validation as a native column expression.

``SUPPORTED_KEYWORDS`` are enforced at any depth, and references are resolved within the schema. ``ANNOTATION_KEYWORDS``
and extensions prefixed with ``x-`` are ignored. Any other keyword that applies to a value is reported as unchecked, so
unsupported constraints never pass silently. Patterns use Java regular expression syntax.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.llm.columns import count_characters, bind_once, make_struct
from pressgauge.llm.json_text import to_json_variant

SUPPORTED_KEYWORDS = (
    "type enum const minimum maximum exclusiveMinimum exclusiveMaximum multipleOf minLength maxLength pattern items "
    "prefixItems minItems maxItems uniqueItems properties additionalProperties required minProperties maxProperties "
    "allOf anyOf oneOf not $ref"
).split()
ANNOTATION_KEYWORDS = (
    "$schema $id $comment $defs definitions title description default examples format deprecated readOnly writeOnly"
).split()

# Minimum and maximum number of branches that a value must match for each combinator.
COMBINATOR_BOUNDS = {"anyOf": (1, None), "oneOf": (1, 1), "not": (0, 0)}

# Keywords that apply another schema to the same value.
REF_OR_COMBINATOR_PATTERN = r'"(?:\$ref|allOf|anyOf|oneOf|not)"'

# A value to validate, its schema, its enclosing combinator (``trial``) and branch if any, and the references followed.
NODE_TYPE = "struct<path: string, value: variant, schema: variant, trial: string, branch: int, refs: array<string>>"
NODE_ARRAY_TYPE = f"array<{NODE_TYPE}>"
FAILURE_TYPE = "struct<trial: string, branch: int, message: string>"
OPEN_COMBINATORS_TYPE = f"array<struct<name: string, size: int, least: int, most: int, failure: {FAILURE_TYPE}>>"
NO_COMBINATOR = ""


def schema_violations(value: Column, schema: Column) -> Column:
    """Return a JSON string's schema violations as ``keyword at path``; empty if either input is invalid JSON.

    The value is traversed breadth-first. Its depth is bounded by its number of opening brackets, and each reference or
    combinator is followed at most once per depth, so traversal terminates even with circular references. A failure
    inside a combinator only counts against its branch. Combinators are resolved afterwards, innermost first.
    """

    def traverse(root: Column) -> Column:
        def validate_step(state: Column, step: Column) -> Column:
            def expand_node(node: Column, index: Column) -> Column:
                return F.concat(
                    _child_nodes(node),
                    _ref_nodes(node, root.schema),
                    _branch_nodes(node, step, index),
                )

            pending = F.flatten(F.transform(state.pending, expand_node))
            failures = F.flatten(
                F.transform(state.pending, lambda node: _node_failures(node, root))
            )
            combinators = F.flatten(
                F.transform(
                    state.pending,
                    lambda node, index: _open_combinators(node, step, index),
                )
            )
            next_state = make_struct(
                pending=pending,
                failures=F.concat(state.failures, failures),
                trials=F.concat(combinators, state.trials),
            )
            return F.when(F.size(state.pending) > 0, next_state).otherwise(state)

        def collect_violations(state: Column) -> Column:
            failures = F.aggregate(state.trials, state.failures, _resolve_combinator)
            return F.array_distinct(
                F.filter(
                    failures, lambda failure: failure.trial == NO_COMBINATOR
                ).message
            )

        parsed_nodes = F.filter(
            F.array(root), lambda node: node.value.isNotNull() & node.schema.isNotNull()
        )
        empty = {
            "failures": F.array().cast(f"array<{FAILURE_TYPE}>"),
            "trials": F.array().cast(OPEN_COMBINATORS_TYPE),
        }
        initial_state = make_struct(pending=parsed_nodes.cast(NODE_ARRAY_TYPE), **empty)
        return F.aggregate(
            F.sequence(F.lit(1), max_steps),
            initial_state,
            validate_step,
            collect_violations,
        )

    max_depth = 1 + count_characters(value, r"{\[").cast("bigint")
    max_steps = F.coalesce(
        max_depth * (1 + F.regexp_count(schema, F.lit(REF_OR_COMBINATOR_PATTERN))),
        F.lit(1),
    )
    defaults = {
        "trial": F.lit(NO_COMBINATOR),
        "branch": F.lit(0),
        "refs": F.array().cast("array<string>"),
    }
    return bind_once(
        make_struct(
            path=F.lit("$"),
            value=to_json_variant(value),
            schema=to_json_variant(schema),
            **defaults,
        ),
        traverse,
    )


def _get_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(node.schema, f"$.{name}", data_type)


def _cast_variant(variant: Column, data_type: str) -> Column:
    return F.try_variant_get(variant, "$", data_type)


def _type_names(value: Column, json_text: Column) -> Column:
    """Return the value's JSON Schema types; an integer has two. Spark serialises very large numbers as strings."""
    first_char = json_text.substr(1, 1)
    is_string = (first_char == '"') & (F.schema_of_variant(value) == "STRING")
    name = (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(is_string, "string")
    )
    name = (
        name.when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )
    is_integer = (name == "number") & (
        F.rint(_cast_variant(value, "double")) == _cast_variant(value, "double")
    )
    return F.when(is_integer, F.lit(["number", "integer"])).otherwise(F.array(name))


def _has_wrong_type(node: Column, types: Column) -> Column:
    allowed = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    return F.arrays_overlap(types, allowed).eqNullSafe(False)


def _to_json_strings(values: Column) -> Column:
    return F.transform(values, lambda value: F.to_json(value))


def _node_failures(node: Column, root: Column) -> Column:
    """Return failures for the node's own keywords. Schema errors are always reported, even inside a combinator."""

    def check_keywords(json_text: Column, types: Column) -> Column:
        missing = F.array_except(
            _get_keyword(node, "required", "array<string>"),
            F.json_object_keys(json_text),
        )
        missing = F.transform(
            missing, lambda key: F.format_string("required at %s.%s", node.path, key)
        )
        return F.concat(
            append_path(
                _failed_check_names(_keyword_violations(node, json_text, types))
            ),
            F.coalesce(missing, F.array()),
        )

    def append_path(keywords: Column) -> Column:
        return F.transform(
            keywords, lambda keyword: F.concat(keyword, F.lit(" at "), node.path)
        )

    unknown = F.filter(
        F.coalesce(
            F.map_keys(_cast_variant(node.schema, "map<string, variant>")), F.array()
        ),
        lambda name: ~name.isin(SUPPORTED_KEYWORDS + ANNOTATION_KEYWORDS)
        & ~name.startswith("x-"),
    )
    invalid = {
        "$ref": F.isnotnull(_get_keyword(node, "$ref"))
        & F.isnull(_resolve_ref(node, root.schema)),
        "pattern": F.isnotnull(_get_keyword(node, "pattern"))
        & F.isnull(_pattern(node)),
    }
    unchecked = F.transform(
        F.concat(unknown, _failed_check_names(invalid)),
        lambda name: F.concat(F.lit("unchecked "), name),
    )
    violations = bind_once(
        F.to_json(node.value),
        lambda text: bind_once(
            _type_names(node.value, text), lambda types: check_keywords(text, types)
        ),
    )
    return F.concat(
        F.transform(
            violations,
            lambda message: make_struct(
                trial=node.trial, branch=node.branch, message=message
            ),
        ),
        F.transform(
            append_path(unchecked),
            lambda message: make_struct(
                trial=F.lit(NO_COMBINATOR), branch=F.lit(0), message=message
            ),
        ),
    )


def _failed_check_names(checks: dict[str, Column]) -> Column:
    return F.filter(
        F.array(*(F.when(failed, name) for name, failed in checks.items())),
        lambda name: name.isNotNull(),
    )


def _keyword_violations(
    node: Column, json_text: Column, types: Column
) -> dict[str, Column]:
    def get_limit(name: str, data_type: str = "double") -> Column:
        return _get_keyword(node, name, "string").try_cast(data_type)

    def get_exclusive_limit(name: str, inclusive_name: str) -> Column:
        """Return the exclusive limit. Older drafts set this keyword to ``true`` and use the inclusive one's value."""
        return F.when(
            _get_keyword(node, name, "string") == "true", get_limit(inclusive_name)
        ).otherwise(get_limit(name))

    number = F.when(types[0] == "number", _cast_variant(node.value, "double"))
    string = F.when(types[0] == "string", _cast_variant(node.value, "string"))
    num_items = F.when(types[0] == "array", F.json_array_length(json_text))
    num_properties = F.array_size(F.json_object_keys(json_text))
    num_distinct = F.size(
        F.array_distinct(_to_json_strings(_cast_variant(node.value, "array<variant>")))
    )
    remainders = (
        F.try_mod(json_text.try_cast(data_type), get_limit("multipleOf", data_type))
        for data_type in ("decimal(38,18)", "double")
    )
    return {
        "additionalProperties": ~_cast_variant(node.schema, "boolean"),
        "type": _has_wrong_type(node, types),
        "enum": ~F.array_contains(
            _to_json_strings(_get_keyword(node, "enum", "array<variant>")), json_text
        ),
        "const": F.to_json(_get_keyword(node, "const")) != json_text,
        "minimum": get_limit("minimum") > number,
        "maximum": get_limit("maximum") < number,
        "exclusiveMinimum": get_exclusive_limit("exclusiveMinimum", "minimum")
        >= number,
        "exclusiveMaximum": get_exclusive_limit("exclusiveMaximum", "maximum")
        <= number,
        "multipleOf": F.coalesce(*remainders) != 0,
        "minLength": get_limit("minLength") > F.length(string),
        "maxLength": get_limit("maxLength") < F.length(string),
        "pattern": ~F.regexp_like(string, _pattern(node)),
        "minItems": get_limit("minItems") > num_items,
        "maxItems": get_limit("maxItems") < num_items,
        "uniqueItems": F.when(
            _get_keyword(node, "uniqueItems", "boolean"), num_distinct
        )
        < num_items,
        "minProperties": get_limit("minProperties") > num_properties,
        "maxProperties": get_limit("maxProperties") < num_properties,
    }


def _pattern(node: Column) -> Column:
    """Return the schema's pattern if it compiles, otherwise null. An invalid pattern would fail the whole job."""
    pattern = _get_keyword(node, "pattern", "string")
    return F.when(
        pattern.isNotNull(),
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern),
    )


def _resolve_ref(node: Column, root_schema: Column) -> Column:
    """Resolve the node's ``$ref`` against the root schema, returning null if there is no target."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        key = F.replace(
            F.replace(segment, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        member = F.try_element_at(_cast_variant(schema, "map<string, variant>"), key)
        return F.coalesce(
            member, F.get(_cast_variant(schema, "array<variant>"), key.try_cast("int"))
        )

    segments = F.split(_get_keyword(node, "$ref", "string"), "/")
    return F.when(
        segments[0] == "#",
        F.aggregate(
            F.slice(segments, 2, F.size(segments)), root_schema, resolve_segment
        ),
    )


def _replace_node_fields(node: Column, **fields: Column) -> Column:
    return make_struct(
        **{
            name: node[name]
            for name in ("path", "value", "schema", "trial", "branch", "refs")
        }
        | fields
    )


def _filter_nodes_with_schema(*alternatives: Column) -> Column:
    return F.filter(
        F.coalesce(*alternatives, F.array().cast(NODE_ARRAY_TYPE)),
        lambda node: node.schema.isNotNull(),
    )


def _child_nodes(node: Column) -> Column:
    """Return a node for each object property or array item that has a subschema."""

    def make_child_node(path: Column, value: Column, schema: Column) -> Column:
        return _replace_node_fields(
            node,
            path=path,
            value=value,
            schema=schema,
            refs=F.array().cast("array<string>"),
        )

    def make_property_node(entry: Column) -> Column:
        declared = F.try_element_at(
            _get_keyword(node, "properties", "map<string, variant>"), entry.key
        )
        schema = F.coalesce(declared, _get_keyword(node, "additionalProperties"))
        return make_child_node(
            F.concat_ws(".", node.path, entry.key), entry.value, schema
        )

    def make_item_node(value: Column, index: Column) -> Column:
        prefix_schemas = F.coalesce(
            *(
                _get_keyword(node, name, "array<variant>")
                for name in ("prefixItems", "items")
            )
        )
        schema = F.coalesce(F.get(prefix_schemas, index), _get_keyword(node, "items"))
        return make_child_node(
            F.format_string("%s[%d]", node.path, index), value, schema
        )

    properties = F.transform(
        F.map_entries(_cast_variant(node.value, "map<string, variant>")),
        make_property_node,
    )
    return _filter_nodes_with_schema(
        properties,
        F.transform(_cast_variant(node.value, "array<variant>"), make_item_node),
    )


def _ref_nodes(node: Column, root_schema: Column) -> Column:
    """Return a node pairing the value with its ``$ref`` target, unless that reference was already followed."""
    reference = _get_keyword(node, "$ref", "string")
    ref_node = _replace_node_fields(
        node,
        schema=_resolve_ref(node, root_schema),
        refs=F.concat(node.refs, F.array(reference)),
    )
    return _filter_nodes_with_schema(
        F.when(~F.array_contains(node.refs, reference), F.array(ref_node))
    )


def _candidate_branches(node: Column, keyword: str) -> Column:
    """Return the combinator branches that allow the value's type, or null if the schema lacks the keyword."""
    if keyword == "not":
        return F.when(
            F.isnotnull(_get_keyword(node, keyword)),
            F.array(_get_keyword(node, keyword)),
        )
    types = _type_names(node.value, F.to_json(node.value))
    return F.filter(
        _get_keyword(node, keyword, "array<variant>"),
        lambda schema: ~_has_wrong_type(make_struct(schema=schema), types),
    )


def _needs_combinator_check(candidates: Column, keyword: str) -> Column:
    """Return whether to count matching branches. A single-candidate union reports that branch's violations instead."""
    return F.array_size(candidates) != COMBINATOR_BOUNDS[keyword][0]


def _branch_nodes(node: Column, *position: Column) -> Column:
    """Return nodes pairing the value with each branch of ``allOf`` and the other combinators."""

    def expand_combinator(keyword: str) -> Column:
        def make_branch_nodes(schemas: Column) -> Column:
            combinator_id = F.concat_ws(" ", F.lit(keyword), *position)
            branches = F.transform(
                schemas,
                lambda schema, index: _replace_node_fields(
                    node, schema=schema, trial=combinator_id, branch=index
                ),
            )
            return F.when(
                _needs_combinator_check(schemas, keyword), branches
            ).otherwise(make_required_nodes(schemas))

        return bind_once(_candidate_branches(node, keyword), make_branch_nodes)

    def make_required_nodes(schemas: Column) -> Column:
        return F.transform(
            schemas, lambda schema: _replace_node_fields(node, schema=schema)
        )

    return F.concat(
        *map(
            _filter_nodes_with_schema,
            [
                make_required_nodes(_get_keyword(node, "allOf", "array<variant>")),
                *map(expand_combinator, COMBINATOR_BOUNDS),
            ],
        )
    )


def _open_combinators(node: Column, *position: Column) -> Column:
    """Return the node's unresolved combinators, each with the failure to report if it is not satisfied."""

    def open_combinator(keyword: str) -> Column:
        def make_combinator(schemas: Column) -> Column:
            min_matches, max_matches = (
                F.lit(bound).cast("int") for bound in COMBINATOR_BOUNDS[keyword]
            )
            failure = make_struct(
                trial=node.trial,
                branch=node.branch,
                message=F.concat(F.lit(f"{keyword} at "), node.path),
            )
            name = F.concat_ws(" ", F.lit(keyword), *position)
            combinator = make_struct(
                name=name,
                size=F.size(schemas),
                least=min_matches,
                most=max_matches,
                failure=failure,
            )
            return F.when(_needs_combinator_check(schemas, keyword), combinator)

        return bind_once(_candidate_branches(node, keyword), make_combinator)

    return F.filter(
        F.array(*map(open_combinator, COMBINATOR_BOUNDS)),
        lambda trial: trial.isNotNull(),
    )


def _resolve_combinator(failures: Column, trial: Column) -> Column:
    failed_branches = F.array_distinct(
        F.filter(failures, lambda failure: failure.trial == trial["name"]).branch
    )
    num_passed = trial["size"] - F.size(failed_branches)
    is_violated = (num_passed < trial.least) | (num_passed > trial.most)
    return F.when(is_violated, F.concat(failures, F.array(trial.failure))).otherwise(
        failures
    )
