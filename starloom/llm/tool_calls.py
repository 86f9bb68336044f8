"""Tool calls in conversations: linked with their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import stored

#: How each type of an argument schema looks in a parsed value.
_KINDS = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}
_KEY = ["conv_id", "call_id"]


def argument_errors(schemas: dict[str, dict[str, str]]) -> Column:
    """What is wrong with column ``arguments`` (parsed as ``parsed``) under the schema of tool ``name``.

    A schema maps each argument to its type, with a question mark if it may be absent.
    """
    names = F.map_keys(F.from_json("arguments", "map<string,string>"))
    errors = F.array(F.lit("unknown tool"))
    for tool, fields in schemas.items():
        found = [F.transform(F.array_except(names, F.array(*map(F.lit, fields))), lambda x: F.concat(F.lit("unknown "), x))]
        for field, kind in fields.items():
            value = F.schema_of_variant(F.try_variant_get("parsed", f"$['{field}']", "variant"))
            wrong = F.when(~value.rlike(f"^{_KINDS[kind.rstrip('?')]}$"), F.lit(f"type of {field}"))
            if not kind.endswith("?"):
                wrong = F.when(value.isNull(), F.lit(f"missing {field}")).otherwise(wrong)
            found.append(F.array(wrong))
        errors = F.when(F.col("name") == tool, F.array_compact(F.concat(*found))).otherwise(errors)
    is_object = F.schema_of_variant("parsed").startswith("OBJECT")
    return F.when(F.coalesce(is_object, F.lit(False)), errors).otherwise(F.array(F.lit("not a JSON object")))


def ordered(calls: DataFrame) -> DataFrame:
    """A step for every call such that each comes after the calls it needs: ``conv_id``, ``call_id``, ``step``, ``circular``.

    Calls keep their turn as step unless one that they need comes no earlier; then they move
    behind it, and so do those that need them, until nothing moves.  Needs that lead back to
    the call itself cannot be met; they are left aside and the call is marked ``circular``.
    """
    needs = calls.select(*_KEY, F.explode("needs").alias("need")).distinct()
    needs = stored(needs.join(calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]), "call-needs")
    steps = stored(calls.select(*_KEY, F.col("turn").alias("step"), F.array("call_id").alias("trail")), "call-steps")
    while True:
        before = steps.select("conv_id", F.col("call_id").alias("need"), F.col("step").alias("need_step"), "trail")
        behind = needs.join(before, ["conv_id", "need"]).join(steps.select(*_KEY, "step"), _KEY)
        behind = behind.where("need_step >= step")
        moves = behind.where(~F.array_contains("trail", F.col("call_id"))).groupBy(_KEY)
        moves = moves.agg(
            F.max(F.struct((F.col("need_step") + 1).alias("step"), F.array_append("trail", F.col("call_id")).alias("trail"))).alias("to")
        )
        moves = stored(moves, "call-moves")
        if moves.isEmpty():
            circular = behind.select(*_KEY).distinct().withColumn("circular", F.lit(True))
            found = steps.select(*_KEY, "step").join(circular, _KEY, "left")
            return found.withColumn("circular", F.coalesce("circular", F.lit(False)))
        steps = steps.join(moves, _KEY, "left").select(
            *_KEY, F.coalesce("to.step", "step").alias("step"), F.coalesce("to.trail", "trail").alias("trail")
        )
        steps = stored(steps, "call-steps")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict[str, str]]) -> DataFrame:
    """Join every tool call with its result and write both as one line of canonical JSON.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON text) and ``needs`` (ids of
    calls whose results it uses); ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``.
    Identifiers count within their conversation; of repeated ones the earliest turn holds.  One row
    per identifier: ``status`` is linked, unanswered, orphan (a result without a call) or
    no_id, for rows without an identifier, which stay as they are.  ``errors`` lists what the tool's
    schema finds wrong, ``step`` gives the order in the conversation, and ``json`` has sorted keys,
    no spaces and plain numbers.  Needs that name no call are ignored.
    """
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = calls.where(has_id).groupBy(_KEY).agg(
        F.min(F.struct(F.coalesce("turn", F.lit(0)).alias("turn"), "name", "arguments", "needs")).alias("call")
    )
    first = stored(first.select(*_KEY, "call.*"), "calls")
    answers = results.where(has_id).groupBy(_KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
    linked = first.join(ordered(first), _KEY).join(answers.hint("shuffle_hash"), _KEY, "full")
    linked = linked.select(
        *_KEY,
        F.coalesce("step", "answer.turn").alias("step"),
        F.coalesce("circular", F.lit(False)).alias("circular"),
        "name",
        "arguments",
        F.col("answer.content").alias("result"),
        F.when(F.col("turn").isNull(), "orphan").when(F.col("answer").isNull(), "unanswered").otherwise("linked").alias("status"),
    )
    rest = [F.lit(False).alias("circular")]
    lost_calls = calls.where(~has_id).select(
        *_KEY, F.col("turn").alias("step"), *rest, "name", "arguments", F.lit(None).cast("string").alias("result"), F.lit("no_id").alias("status")
    )
    lost_results = results.where(~has_id).select(
        *_KEY, F.col("turn").alias("step"), *rest, *[F.lit(None).cast("string").alias(c) for c in ("name", "arguments")],
        F.col("content").alias("result"), F.lit("no_id").alias("status"),
    )
    rows = linked.unionByName(lost_calls).unionByName(lost_results).withColumn("parsed", F.try_parse_json("arguments"))
    record = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    return rows.select(
        *_KEY,
        "step",
        "circular",
        "name",
        "status",
        F.when(F.coalesce("name", "arguments").isNull(), F.array().cast("array<string>")).otherwise(argument_errors(schemas)).alias("errors"),
        record.alias("json"),
    )
