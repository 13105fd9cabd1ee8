"""Tool calls in conversations, linked with their results and ready for training.

A conversation may use an identifier again, so a result belongs to the latest
call before it with its identifier.  A call may name the call whose result it
uses; its depth in that chain is found by pointer doubling, so calls sorted by
depth, then turn, never come before what they need.  Arguments are
checked against the tools' parameters, and each call is written as canonical
JSON: keys in order, no spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_root

#: Type names of JSON values by the kind a parameter asks for.
KINDS = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}


def named_calls(calls: DataFrame, uses: DataFrame, same_turn: bool) -> DataFrame:
    """``uses`` with ``before`` and ``later``: the nearest calls on either side that have their ``conv_id`` and ``call_id``.

    Both are structs of ``call`` and ``turn``.  With ``same_turn``, a call in the
    turn of its use comes before it, otherwise later.  A call without a turn
    comes before all others, a use without one after all.
    """
    at = lambda unknown, kind: F.struct(F.when(F.col("turn").isNull(), unknown).otherwise(1).alias("known"), F.col("turn").cast("bigint").alias("turn"),
                                        F.lit(kind).alias("kind"))
    both = calls.select("conv_id", "call_id", at(0, 1).alias("at"), "tie", F.struct("call", F.col("turn").cast("bigint").alias("turn")).alias("named")).unionByName(
        uses.withColumn("at", at(2, 2 if same_turn else 0)), allowMissingColumns=True)
    same_id, past = Window.partitionBy("conv_id", "call_id"), (Window.unboundedPreceding, -1)
    # Both frames look back, one of them from the end: Spark extends such frames row by row.
    onward, backward = same_id.orderBy("at", "tie").rowsBetween(*past), same_id.orderBy(F.desc("at"), F.desc("tie")).rowsBetween(*past)
    return (both.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
            .withColumn("before", F.last("named", True).over(onward))
            .withColumn("later", F.last("named", True).over(backward))
            .where("named IS NULL").select(*uses.columns, "before", "later"))


def call_depths(calls: DataFrame) -> DataFrame:
    """``(call, depth)``: how many calls come before each one in its chain.

    ``after`` is the identifier of the call that a call depends on: the latest
    one before it or, if there is none, the first one later.  A dependency on an
    unknown call is none.  Calls that depend on themselves, directly or not,
    have no depth.
    """
    checkpoint_root(calls.sparkSession)
    uses = calls.where("after IS NOT NULL").select("conv_id", F.col("after").alias("call_id"), "turn", F.col("call").alias("user"))
    ups = named_calls(calls, uses, same_turn=False).select(F.col("user").alias("call"), F.coalesce("before", "later")["call"].alias("up"))
    state = calls.select("call").join(ups, "call", "left").select(
        "call", "up", F.when(F.col("up").isNotNull(), 1).otherwise(0).cast("bigint").alias("depth")).checkpoint()
    # Doubling reaches the start of any chain of n calls in fewer rounds than n has binary digits, plus one.
    for _ in range(state.count().bit_length() + 1):
        if state.where("up IS NOT NULL").isEmpty():
            break
        above = state.select(F.col("call").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        # Finished calls need no look-up, and would all meet at the missing key.
        done = state.where("up IS NULL")
        state = done.unionByName(state.where("up IS NOT NULL").join(above, "up").select(
            "call", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))).checkpoint()
    return state.select("call", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def valid_arguments(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``(call, valid)``: whether a call's ``arguments`` fit the tool called ``name``.

    ``arguments`` is a JSON value.  It must be an object with every required
    parameter, no unknown one, and values of the right kind.
    """
    spark = calls.sparkSession
    tools = parameters.groupBy("name").agg(F.count_if("required").alias("needed"))
    fields = calls.lateralJoin(spark.tvf.variant_explode(F.col("arguments").outer())).select(
        "call", "name", F.col("key").alias("parameter"), F.schema_of_variant("value").alias("found"))
    fits = F.lit(False)
    for kind, pattern in KINDS.items():
        fits = fits | ((F.col("kind") == kind) & F.col("found").rlike(f"^({pattern})$"))
    checked = (fields.join(parameters, ["name", "parameter"], "left").groupBy("call")
               .agg(F.count_if(~F.coalesce(fits, F.lit(False))).alias("wrong"), F.count_if("required").alias("given")))
    judged = calls.join(tools, "name", "left").join(checked, "call", "left")
    is_object = F.schema_of_variant("arguments").startswith("OBJECT")
    valid = is_object & (F.coalesce("wrong", F.lit(0)) == 0) & (F.coalesce("given", F.lit(0)) == F.col("needed"))
    return judged.select("call", F.coalesce(valid, F.lit(False)).alias("valid"))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """All calls and results: ``conv_id``, ``call_id``, ``depth``, ``turn``, ``result_turn``, ``answered``, ``valid`` and ``json``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON
    text) and ``after``; ``results`` has ``conv_id``, ``turn``, ``call_id`` and
    ``content``; ``parameters`` has ``name``, ``parameter``, ``kind`` and
    ``required``.  A tool without parameters has one row there, with a NULL
    ``parameter``.  Other columns are ignored.

    Each call is a row, together with its first result.  Each further result is
    a row of its own with its call's ``turn``, and so is a result without a call,
    with no ``turn``; neither has ``depth`` or ``valid``.  Rows without an
    identifier are kept unlinked.  ``json`` omits what is missing: a result, a
    call, or arguments that are not JSON.
    """
    checkpoint_root(calls.sparkSession)
    calls = calls.select("conv_id", "turn", "call_id", "name", F.try_parse_json("arguments").alias("arguments"), "after",
                         F.xxhash64("name", "arguments", "after").alias("tie"), F.monotonically_increasing_id().alias("call")).checkpoint()
    results = results.select("conv_id", "call_id", "turn", "content")
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id", "call").orderBy(F.col("turn").asc_nulls_last(), "content"))
    answers = (named_calls(calls, results, same_turn=True).withColumn("call", F.col("before.call")).withColumn("nth", nth)
               .unionByName(results.where("conv_id IS NULL OR call_id IS NULL"), allowMissingColumns=True)
               .select("conv_id", "call_id", "call", "nth", F.col("turn").alias("result_turn"), F.col("before.turn").alias("call_turn"), "content",
                       F.lit(True).alias("is_result")))
    parameters = parameters.select("name", "parameter", "kind", "required").distinct()
    judged = (calls.join(call_depths(calls), "call").join(valid_arguments(calls, parameters), "call")
              .withColumn("nth", F.lit(1)))
    linked = judged.join(answers, ["conv_id", "call_id", "call", "nth"], "full")
    line = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return linked.select("conv_id", "call_id", "depth", F.coalesce("turn", "call_turn").alias("turn"), "result_turn",
                         (F.col("call").isNotNull() & F.col("is_result").isNotNull()).alias("answered"), "valid", line.alias("json"))
