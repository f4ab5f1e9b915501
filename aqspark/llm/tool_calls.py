"""Chat formatting of tool use: calls are linked with their results, put in an
order in which every call follows the ones it builds on, checked against the
tools' parameters, and written as canonical JSON messages among the others of
the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.session import shared_root

#: JSON types of a parameter and the variant types that satisfy them.
JSON_TYPES = {
    "string": "^STRING", "integer": "^(TINYINT|SMALLINT|INT|BIGINT)", "boolean": "^BOOLEAN",
    "number": "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)", "object": "^OBJECT", "array": "^ARRAY",
}


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys and no spaces; NULL if ``text`` is not JSON."""
    return F.to_json(F.try_parse_json(text))


def _schemas(parameters: DataFrame) -> DataFrame:
    """(tool, schema): all parameters of a tool in one row, by path, with the path
    of what holds each; the arguments as a whole have the empty path."""
    allowed = F.transform("allowed", canonical_json) if "allowed" in parameters.columns else F.lit(None)
    # What stands before the last name or "[]"; a name may hold characters after a backslash.
    holder = F.regexp_extract("name", r"^((?:\\.|[^\\])*?)(?:\[\]|\.?(?:\\.|[^\\.\[\]])+)$", 1)
    rules = (parameters.where("tool is not null and name is not null")
             .select("tool", "name", "type", F.coalesce("required", F.lit(False)).alias("required"),
                     allowed.cast("array<string>").alias("allowed"), holder.alias("holder"))
             .dropDuplicates(["tool", "name"]))
    whole = rules.select("tool", F.lit(""), F.lit("object"), F.lit(True), F.lit(None).cast("array<string>"),
                         F.lit(None).cast("string")).distinct()
    return rules.union(whole).groupBy("tool").agg(F.map_from_entries(F.collect_list(F.struct(
        "name", F.struct("type", "required", "allowed", "holder")))).alias("schema"))


def _checked() -> Column:
    """What follows from the value ``item`` at the path ``at``: errors, and the
    values that it holds, which are to be checked next."""
    at, item, rule = F.col("at"), F.col("item"), F.try_element_at("schema", F.col("at"))
    kind = F.schema_of_variant(item)

    def error(text: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(None).cast("variant").alias("item"), text.alias("error"))

    def held(path: Column, value: Column) -> Column:
        unknown = F.when(~F.map_contains_key("schema", path), F.concat(F.lit("unknown argument "), path))
        return F.struct(path.alias("at"), value.alias("item"), unknown.alias("error"))

    def path_of(name: Column) -> Column:
        return F.concat(at, F.when(at == "", "").otherwise("."), F.regexp_replace(name, r"([\\.\[\]])", r"\\$1"))

    fits = F.lit(False)
    for name, pattern in JSON_TYPES.items():
        fits = fits | ((rule["type"] == name) & kind.rlike(pattern))
    entries = F.map_entries(F.from_json(F.to_json(item), "map<string,variant>"))
    fields = F.transform(entries, lambda e: held(path_of(e["key"]), e["value"]))
    inner = F.filter(F.map_entries("schema"), lambda e: e["value"]["holder"] == at)
    missing = F.filter(inner, lambda e: e["value"]["required"] & ~F.exists(fields, lambda f: f["at"] == e["key"]))
    items = F.transform(F.from_json(F.to_json(item), "array<variant>"), lambda v: held(F.concat(at, F.lit("[]")), v))
    return (F.when(F.col("error").isNotNull(), F.array(F.struct("at", "item", "error")))
            .when(~F.coalesce(fits, F.lit(False)), F.array(error(
                F.when(at == "", "arguments are not an object").otherwise(F.concat(F.lit("wrong type of "), at)))))
            .when(~F.array_contains(rule["allowed"], F.to_json(item)), F.array(error(F.concat(F.lit("value not allowed for "), at))))
            # An object or array without parameters of its own may hold anything.
            .when((F.size(inner) > 0) & (rule["type"] == "object"), F.concat(
                fields, F.transform(missing, lambda e: error(F.concat(F.lit("missing "), e["key"])))))
            .when((F.size(inner) > 0) & (rule["type"] == "array"), items))


def argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """(conv_id, call_id, errors) for calls whose arguments break the rules.

    ``parameters`` has tool, name, type, required and, if wanted, allowed: the
    JSON texts of the values that it may take.  ``filter.tags`` names a field of
    the object ``filter``, ``tags[]`` the items of the array ``tags``, and a
    backslash goes before a dot, bracket or backslash within a name.  Arguments
    must be a JSON object with every required parameter, no unknown one, and
    values of the stated types; the same holds inside objects and arrays that have
    parameters of their own.  A tool without parameters in the table is unknown.

    A call meets its tool's parameters once; each step then opens one more level
    of its arguments, down to the deepest parameter.
    """
    keys = ["conv_id", "call_id"]
    schemas = _schemas(parameters).checkpoint()
    steps = schemas.select(F.explode("schema").alias("name", "rule")).agg(
        F.max(F.regexp_count("name", F.lit(r"\.|\[\]")))).first()[0]
    found = calls.join(schemas, "tool", "left").select(
        *keys, "schema", F.lit("").alias("at"), F.try_parse_json("arguments").alias("item"),
        F.when(F.col("schema").isNull(), "unknown tool").alias("error"))
    for _ in range((steps or 0) + 2):
        found = found.select(*keys, "schema", F.inline(_checked()))
    return found.where("error is not null").groupBy(*keys).agg(F.sort_array(F.collect_set("error")).alias("errors"))


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth, latest): calls that a call builds on, one after
    the other, and the latest turn of these and itself; NULL if they form a
    circle.  A parent that is not among the calls counts as none.

    Each step doubles the distance to the known ancestor, so the number of
    steps grows with the logarithm of the longest chain.
    """
    own = calls.select("conv_id", "call_id", "parent_id", F.col("turn").alias("latest"))
    known = own.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("known"))
    jumps = (own.join(known, ["conv_id", "parent_id"], "left")
             .select("conv_id", "call_id", F.when(F.col("known"), F.col("parent_id")).alias("above"),
                     F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"), "latest").checkpoint())
    open_now, limit = jumps.where("above is not null").count(), jumps.count()
    reach = 1
    while open_now and reach <= limit:
        further = jumps.select("conv_id", F.col("call_id").alias("above"), F.col("above").alias("next"),
                               F.col("depth").alias("more"), F.col("latest").alias("later"))
        jumps = (jumps.join(further, ["conv_id", "above"], "left")
                 .select("conv_id", "call_id", F.col("next").alias("above"),
                         (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                         F.greatest("latest", "later").alias("latest")).checkpoint())
        open_now, reach = jumps.where("above is not null").count(), reach * 2
    return jumps.select("conv_id", "call_id", *(F.when(F.col("above").isNull(), F.col(c)).alias(c)
                                                for c in ("depth", "latest")))


def format_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame,
                      messages: DataFrame | None = None) -> DataFrame:
    """One row per call, result and plain message, with ``message`` as canonical
    JSON.

    ``calls``: conv_id, turn, call_id, parent_id (the call it builds on, or
    NULL), tool, arguments (JSON text).  ``results``: conv_id, turn, call_id,
    content.  ``messages``, such as those of the system and the user: conv_id,
    turn, role, content.  Other columns are ignored.  Rows sorted by conv_id,
    position, depth, turn, call_id and place are in the order of turns, except
    that a call waits for those it builds on and each result is right after its
    call.  ``status`` is ``ok``; ``invalid`` (see ``errors``); ``circular``;
    ``no result`` for calls; ``no call`` for results without one; or
    ``repeated`` for a further call or result under a used identifier, which
    is kept but not linked.  Rows whose identifiers are NULL are never linked.
    """
    shared_root(calls.sparkSession)
    keys = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()

    def ranked(df: DataFrame, *order: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("nth", F.when(named, nth).otherwise(0))

    calls = ranked(calls.select("conv_id", "turn", "call_id", "parent_id", "tool", "arguments"),
                   "turn", "tool", "arguments", "parent_id").checkpoint()
    results = ranked(results.select("conv_id", "turn", "call_id", "content"), "turn", "content")
    first = calls.where("nth = 1")
    answered = results.where("nth = 1").select(*keys, F.lit(True).alias("answered"))
    linked = (first.join(call_depths(first), keys).join(argument_errors(first, parameters), keys, "left")
              .join(answered, keys, "left").checkpoint())
    status = (F.when(F.col("depth").isNull(), "circular").when(F.col("errors").isNotNull(), "invalid")
              .when(F.col("answered").isNull(), "no result").otherwise("ok"))
    other = (calls.where("nth != 1").withColumn("depth", F.lit(None).cast("long"))
             .withColumn("errors", F.lit(None).cast("array<string>"))
             .withColumn("latest", F.col("turn")))
    linked = linked.withColumn("latest", F.coalesce("latest", "turn"))
    call_columns = ["conv_id", "latest", "turn", "call_id", "tool", "arguments", "depth", "errors", "status"]
    calls_out = (linked.withColumn("status", status).select(call_columns)
                 .union(other.withColumn("status", F.when(F.col("nth") > 1, "repeated").otherwise("no result"))
                        .select(call_columns)))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.array("arguments")))
    calls_out = calls_out.withColumn("message", canonical_json(F.to_json(F.struct(
        F.lit("assistant").alias("role"), F.array(F.struct(
            F.col("call_id").alias("id"), F.lit("function").alias("type"),
            F.struct(F.col("tool").alias("name"), arguments.alias("arguments")).alias("function")))
        .alias("tool_calls")))))
    of_call = linked.select(*keys, "depth", "latest", F.col("turn").alias("call_turn"), F.lit(True).alias("called"))
    results_out = (results.join(of_call, keys, "left").withColumn(
        "status", F.when(F.col("nth") > 1, "repeated").when(F.col("called"), "ok").otherwise("no call"))
        .withColumn("message", canonical_json(F.to_json(F.struct(
            F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id"), "content")))))
    no_errors = F.lit(None).cast("array<string>")
    out = (calls_out.select("conv_id", F.col("latest").alias("position"), "depth", "turn", "call_id",
                            F.lit(0).alias("place"), "status", "errors", "message")
           .union(results_out.select("conv_id", F.coalesce("latest", "turn"), "depth", F.coalesce("call_turn", "turn"),
                                     "call_id", F.lit(1), "status", no_errors, "message")))
    if messages is None:
        return out
    return out.union(messages.select(
        "conv_id", "turn", F.lit(None).cast("long"), "turn", F.lit(None).cast("string"), F.lit(0), F.lit("ok"),
        no_errors, canonical_json(F.to_json(F.struct("role", "content")))))
