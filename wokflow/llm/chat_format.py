"""Turning logged chat turns with tool calls into canonical JSON, with built-in functions only.

A turn has `conv_id`, `turn`, `role` and `text`. It may also have `tool_calls`, a list of `id`, `name` and
`arguments` as JSON text, or a `tool_call_id`, which makes its text the result of that call. An argument
`{"$ref": "<id>"}` stands for the result of another call.

Results are joined to their calls by id and moved directly behind them, wherever the log had them. The
calls of one turn are ordered topologically, in waves: first those that need no other, then their
results, then the calls that needed these.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from wokflow.functions.arrays import bind, or_empty
from wokflow.llm.json_schema import schema_violations
from wokflow.llm.text import text_or_empty
from wokflow.operators.joins import (
    broadcast_stored_if_small,
    broadcast_if_small,
    lookup_join,
)
from wokflow.operators.ranking import rank_within_groups
from wokflow.session import materialize_parquet

ITEMS_PER_PART = 256

_OPTIONAL_COLUMNS = {
    "tool_calls": "array<struct<id string, name string, arguments string>>",
    "tool_call_id": "string",
}
_DEPENDENCY_PATTERN = r'\{"\$ref":"([^"\\]*)"\}'
_LAST_TURN = 2**63 - 1

# The kinds of item, in their order within a wave.
_MESSAGE, _CALL, _RESULT = 0, 1, 2
_SORT_COLUMNS = ["turn", "tie", "wave", "kind", "index", "json"]


def _to_canonical_json(**fields: Column) -> Column:
    """An object with sorted keys and without white space."""
    sorted_fields = struct(
        *[value.alias(name) for name, value in sorted(fields.items())]
    )
    return to_json(sorted_fields, {"ignoreNullFields": "false"})


def _collect_problems(**cases: Column) -> Column:
    return array_compact(
        array(*[when(applies, name) for name, applies in cases.items()])
    )


def _item_sort_columns(wave: Column, index: Column) -> Column:
    """Where an item of the current turn stands. Turns with one number are told apart by a hash of their content."""
    return struct("turn", "tie", wave.alias("wave"), index.alias("index"))


def _normalize_turns(turns: DataFrame) -> DataFrame:
    absent = {
        name: lit(None).cast(kind)
        for name, kind in _OPTIONAL_COLUMNS.items()
        if name not in turns.columns
    }
    return turns.withColumns(absent).select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
        xxhash64("role", "text", *_OPTIONAL_COLUMNS).alias("tie"),
        col("role").cast("string").alias("role"),
        text_or_empty().alias("text"),
        or_empty("tool_calls").alias("calls"),
        col("tool_call_id").cast("string").alias("id"),
    )


def _topological_levels(calls: Column) -> Column:
    """Kahn's algorithm on one turn's calls: the wave in which each has all it needs, or null behind a cycle."""

    def place_ready(waves: Column, wave: Column) -> Column:
        def place(waiting: Column) -> Column:
            ready = transform(
                calls, lambda call: when(~arrays_overlap(call["needs"], waiting), wave)
            )
            return zip_with(waves, ready, lambda earlier, now: coalesce(earlier, now))

        return bind(
            F.filter(
                calls["id"],
                lambda name, index: name.isNotNull() & waves[index].isNull(),
            ),
            place,
        )

    possible = sequence(
        lit(0), size(F.filter(calls, lambda call: size(call["needs"]) > 0))
    )
    return aggregate(
        possible, array_repeat(lit(None).cast("int"), size(calls)), place_ready
    )


def _validate_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, with its slot, its JSON, the ids it `needs`, and the problems that it has on its own."""

    def parsed(call: Column) -> Column:
        needs = regexp_extract_all(
            to_json(try_parse_json(call["arguments"])), lit(_DEPENDENCY_PATTERN), 1
        )
        return call.withField("needs", array_distinct(or_empty(needs)))

    listed = turns.filter(size("calls") > 0).withColumn(
        "calls", transform("calls", parsed)
    )
    placed = posexplode(
        arrays_zip("calls", _topological_levels(col("calls")).alias("wave"))
    ).alias("index", "placed")
    calls = listed.select("conversation", "turn", "tie", placed).select(
        "*", "placed.wave", "placed.calls.*"
    )
    schema = try_parse_json(F.max(coalesce("parameters", lit("{}"))))
    schemas = tools.groupBy("name").agg(
        schema.alias("schema"), count("*").alias("n_declared")
    )
    calls = calls.join(broadcast_if_small(schemas), "name", "left").withColumn(
        "value", try_parse_json("arguments")
    )

    value, wave = col("value"), col("wave")
    problems = _collect_problems(
        missing_id=col("id").isNull(),
        unknown_tool=col("n_declared").isNull(),
        malformed_schema=col("n_declared").isNotNull() & col("schema").isNull(),
        malformed_arguments=value.isNull(),
        dependency_cycle=wave.isNull(),
    )
    violations = when(value.isNotNull(), schema_violations(value, col("schema")))
    arguments = coalesce(value, col("arguments").cast("variant"))
    return calls.select(
        "conversation",
        "id",
        "name",
        "needs",
        _item_sort_columns(coalesce(wave, lit(2**31 - 1)), col("index")).alias("slot"),
        _to_canonical_json(
            type=lit("tool_call"), id=col("id"), name=col("name"), arguments=arguments
        ).alias("json"),
        concat(problems, or_empty(violations)).alias("problems"),
    )


def _link_calls_and_results(calls: DataFrame, results: DataFrame) -> list[DataFrame]:
    """Calls and results as items. Each is joined to one summary row of its id, so repeated ids multiply nothing."""
    key = ["conversation", "id"]
    mentions = calls.select(*key, struct("slot", "name").alias("call")).unionByName(
        results.select(*key), True
    )
    ledger = mentions.groupBy(*key).agg(
        F.min("call").alias("call"),
        count("call").alias("n_calls"),
        count_if(isnull("call")).alias("n_results"),
    )
    ledger = materialize_parquet(ledger)
    called_at = col("call.slot")

    # A call comes once under its own id, and once more under each id that it needs.
    ids = posexplode(array_prepend("needs", col("id"))).alias("mention", "id")
    mentioned = lookup_join(
        calls.select("conversation", "slot", ids),
        ledger.hint("shuffle_hash"),
        key,
        "left",
    )
    own = col("mention") == 0
    link_problems = _collect_problems(
        repeated_id=own & (col("n_calls") > 1),
        no_result=own & (col("n_results") == 0),
        unmet_dependency=~own
        & ~((called_at < col("slot")) & (col("n_results") > 0)).eqNullSafe(True),
    )
    faults = mentioned.select(
        "conversation", "slot", explode(link_problems).alias("problem")
    )
    faults = faults.groupBy("conversation", "slot").agg(
        collect_set("problem").alias("link_problems")
    )
    call_items = lookup_join(
        calls, faults, ["conversation", "slot"], "left"
    ).withColumns(
        {"kind": lit(_CALL), "problems": concat("problems", or_empty("link_problems"))}
    )

    result_items = lookup_join(
        results, ledger.hint("shuffle_hash"), key, "left"
    ).withColumns(
        {
            "kind": lit(_RESULT),
            "slot": coalesce(called_at, _item_sort_columns(lit(0), lit(0))),
            "json": _to_canonical_json(
                type=lit("tool_result"),
                id=col("id"),
                name=col("call.name"),
                content=col("text"),
            ),
            "problems": _collect_problems(
                no_call=called_at.isNull(), repeated_result=col("n_results") > 1
            ),
        }
    )
    return [call_items, result_items]


def _assign_parts(items: DataFrame, turns: DataFrame, part_items: int) -> DataFrame:
    """Add each item's `part`. Only conversations that may need several parts are sorted across tasks for that."""
    sizes = turns.groupBy("conversation").agg(
        F.sum(size("calls") + 1).alias("most_items")
    )
    long = broadcast_stored_if_small(
        materialize_parquet(
            sizes.filter(col("most_items") > part_items).select("conversation")
        )
    )
    short = items.join(long, "conversation", "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    if long.isEmpty():
        return short
    ranked = rank_within_groups(
        items.join(long, "conversation", "left_semi"), ["conversation"], _SORT_COLUMNS
    )
    return short.unionByName(
        ranked.withColumn("part", expr(f"(rank - 1) div {int(part_items)}")).drop(
            "rank"
        )
    )


def format_conversations(
    turns: DataFrame, tools: DataFrame, part_items: int = ITEMS_PER_PART
) -> DataFrame:
    """`(conv_id, part, n_items, n_calls, problems, json)`; `tools` has a `name` and a JSON Schema as `parameters`.

    The JSON has sorted keys at every depth and no white space, so equal conversations give equal text.
    A conversation of more than `part_items` messages, calls and results continues in further parts,
    numbered from 0, so that none has to fit in one task.

    Nothing is dropped: whatever is malformed, unlinked or against its schema stays and is named in
    `problems`, after the id it concerns. A null text is empty, a long one is never cut, and a null role
    is a problem. Turns without a number come last, and those without a `conv_id` form one conversation.
    Repeated rows all stay, and a repeated id refers to its first call. An empty table gives no rows.
    """
    turns = _normalize_turns(turns)
    is_result = col("id").isNotNull() | col("role").eqNullSafe("tool")
    messages = turns.filter(
        ~is_result & ((col("text") != "") | (size("calls") == 0))
    ).withColumns(
        {
            "kind": lit(_MESSAGE),
            "slot": _item_sort_columns(lit(0), lit(0)),
            "json": _to_canonical_json(
                type=lit("message"), role=col("role"), content=col("text")
            ),
            "problems": _collect_problems(missing_role=col("role").isNull()),
        }
    )
    labelled = transform(
        "problems", lambda problem: concat_ws(": ", "id", problem)
    ).alias("problems")
    messages, calls, results = (
        items.select("conversation", "slot.*", "kind", "json", labelled)
        for items in (
            messages,
            *_link_calls_and_results(
                materialize_parquet(_validate_calls(turns, tools)),
                turns.filter(is_result),
            ),
        )
    )
    placed = _assign_parts(messages.union(calls).union(results), turns, part_items)
    parts = placed.groupBy("conversation.conv_id", "part").agg(
        count("*").alias("n_items"),
        count_if(col("kind") == _CALL).alias("n_calls"),
        sort_array(flatten(collect_list("problems"))).alias("problems"),
        array_join(sort_array(collect_list(struct(*_SORT_COLUMNS)))["json"], ",").alias(
            "json"
        ),
    )
    return parts.withColumn("json", concat(lit('{"items":['), "json", lit("]}")))
