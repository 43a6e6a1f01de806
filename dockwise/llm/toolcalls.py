"""Tool calls of conversations: linked to their results, ordered, validated and serialised.

Everything is DataFrame functions.  Inputs:

- calls: conv_id, call_id, after (the call whose result this one builds on, or
  null), turn, name, arguments (JSON text)
- results: conv_id, call_id, turn, content
- tools: tool, parameter, type (a JSON type, or ``integer``), required

Calls and results meet by (conv_id, call_id), so a conversation of any length
spreads over the cluster.  The place of a call in its chain comes from pointer
jumping: each round doubles how far back every call has looked, so a chain of
a thousand calls takes ten rounds.

Calls repeated under one identifier count once, and so do results: the
earliest turn stays, then the smallest text.  A call or result without an
identifier or conversation links to nothing and is left out.  A result without
a call is left out; a call without a result has none.  Other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.tables import written

KEY = ["conv_id", "call_id"]

# Whether a value's Spark type fits a parameter's JSON type.
FITS = """
CASE p.type
  WHEN 'string' THEN kind = 'STRING'
  WHEN 'boolean' THEN kind = 'BOOLEAN'
  WHEN 'integer' THEN kind RLIKE '^(BIGINT|DECIMAL[(][0-9]+,0[)])$'
  WHEN 'number' THEN kind RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
  WHEN 'array' THEN kind LIKE 'ARRAY%'
  WHEN 'object' THEN kind LIKE 'OBJECT%'
  ELSE false
END
"""


def chain_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 1 for a call that builds on none, else one more than the call it builds on.

    A call that names an unknown one starts a chain.  ``step`` is null for
    calls that build on each other in a circle, and for those behind them.
    """
    state = written(
        calls.alias("c")
        .join(calls.selectExpr("conv_id", "call_id AS after", "true AS found"), ["conv_id", "after"], "left")
        .selectExpr("conv_id", "call_id", "IF(found, after, NULL) AS back", "1L AS step"),
        "call-chains",
    )
    longest = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < 2 * longest and state.where("back IS NOT NULL").limit(1).count():
        earlier = state.selectExpr("conv_id", "call_id AS back", "back AS further", "step AS more")
        state = written(
            state.join(earlier, ["conv_id", "back"], "left").selectExpr(
                "conv_id", "call_id", "further AS back", "step + coalesce(more, 0L) AS step"
            ),
            "call-chains",
        )
        reach *= 2
    return state.selectExpr("conv_id", "call_id", "IF(back IS NULL, step, NULL) AS step")


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call in the order it can be replayed in.

    Returns conv_id, step, turn, call_id, name, answered, problems (what is
    wrong with the arguments, empty if valid) and message, the call and its
    result as canonical JSON: keys sorted, no white space, numbers in their
    shortest form.  Arguments that are no JSON object are a problem and stay
    as text.
    """
    once = written(
        calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
        .groupBy(*KEY)
        .agg(F.expr("min(struct(turn, name, arguments, after)) AS c"))
        .select(*KEY, "c.*"),
        "calls",
    )
    answers = results.groupBy(*KEY).agg(F.expr("min(struct(turn, content)) AS answer"))
    schemas = tools.groupBy(F.col("tool").alias("name")).agg(
        F.expr("collect_set(struct(parameter, type, required)) AS parameters")
    )
    joined = (
        once.join(chain_steps(once), KEY)
        .join(answers, KEY, "left")
        .join(schemas, "name", "left")
        .withColumn("value", F.expr("try_parse_json(arguments)"))
        .withColumn("given", F.expr("IF(value IS NULL, NULL, json_object_keys(arguments))"))
        .withColumn("values", F.expr("IF(given IS NULL, NULL, from_json(arguments, 'map<string,variant>'))"))
        .withColumn(
            "typed",
            F.expr(
                "transform(filter(parameters, p -> array_contains(given, p.parameter)), "
                "p -> struct(p.parameter, p.type, schema_of_variant(values[p.parameter]) AS kind))"
            ),
        )
    )
    problems = f"""
    CASE WHEN parameters IS NULL THEN array('unknown tool')
         WHEN given IS NULL THEN array('arguments are not a JSON object')
         ELSE array_sort(concat(
           transform(filter(parameters, p -> p.required AND NOT array_contains(given, p.parameter)), p -> 'missing ' || p.parameter),
           transform(array_except(given, parameters.parameter), k -> 'unknown ' || k),
           transform(filter(typed, p -> NOT ({FITS.replace("kind", "p.kind")})), p -> 'not ' || p.type || ': ' || p.parameter)))
    END
    """
    message = (
        "to_json(named_struct('arguments', coalesce(IF(given IS NULL, NULL, value), to_variant_object(array(arguments))), "
        "'id', call_id, 'name', name, 'result', answer.content))"
    )
    return joined.selectExpr(
        "conv_id",
        "step",
        "turn",
        "call_id",
        "name",
        "answer IS NOT NULL AS answered",
        f"{problems} AS problems",
        f"{message} AS message",
    ).orderBy("conv_id", F.col("step").asc_nulls_last(), "turn", "call_id")
