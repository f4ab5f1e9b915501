import json

from aqspark.llm.tool_calls import argument_errors, format_tool_calls


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up tool use.
    calls = spark.createDataFrame([
        (1, 5, "a", None, "find", '{"n": 2, "q": "x"}'), (1, 3, "b", "a", "find", '{"q":"y"}'),
        (1, 4, "c", "b", "find", '{"q":1,"z":0}'), (1, 6, "d", "e", "find", '{"q":"x"}'),
        (1, 7, "e", "d", "find", '{"q":"x"}'), (1, 8, "a", None, "find", '{"q":"again"}'),
        (1, 9, "f", "gone", "find", "not json"), (1, 9, "g", None, "other", "{}"), (2, 1, "a", None, "find", None),
        (None, None, None, None, None, None), (1, 10, "h", None, "find", '{"n":1.5}')],
        "conv_id long, turn long, call_id string, parent_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 6, "a", "r"), (1, 9, "a", "more"), (1, 4, "b", None), (3, 1, "a", "lost"),
                                     (None, 1, None, "?")],
                                    "conv_id long, turn long, call_id string, content string")
    rules = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)],
                                  "tool string, name string, type string, required boolean")
    rows = format_tool_calls(calls, results, rules).collect()
    assert len(rows) == calls.count() + results.count()
    own = {(r.conv_id, r.call_id): r for r in rows if r.place == 0 and r.status != "repeated"}
    assert {k[1]: (r.status, r.depth) for k, r in own.items() if k[0] == 1} == {
        "a": ("ok", 0), "b": ("ok", 1), "c": ("invalid", 2), "d": ("circular", None), "e": ("circular", None),
        "f": ("invalid", 0), "g": ("invalid", 0), "h": ("invalid", 0)}
    assert own[1, "c"].errors == ["unknown argument z", "wrong type of q"]
    assert own[1, "f"].errors == own[2, "a"].errors == ["arguments are not an object"]
    assert own[1, "g"].errors == ["unknown tool"]
    assert own[1, "h"].errors == ["missing q", "wrong type of n"]
    assert '"arguments":{"n":2,"q":"x"}' in own[1, "a"].message
    for r in rows:
        assert json.dumps(json.loads(r.message), sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r.message
    assert sorted((r.status, r.call_id or "") for r in rows if r.place == 1) == [
        ("no call", ""), ("no call", "a"), ("ok", "a"), ("ok", "b"), ("repeated", "a")]
    assert format_tool_calls(calls.limit(0), results.limit(0), rules).count() == 0


def test_long_chains(spark):
    calls = spark.range(300).selectExpr("1l conv_id", "id turn", "string(id) call_id", "string(id - 1) parent_id",
                                        "'t' tool", "'{}' arguments")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    rules = spark.createDataFrame([], "tool string, name string, type string, required boolean")
    rows = format_tool_calls(calls, results, rules).collect()
    assert all(r.depth == int(r.call_id) for r in rows)


def test_plain_messages_keep_their_turns(spark):
    # A made-up chat; call b builds on the later call c and waits for it.
    calls = spark.createDataFrame([(1, 2, "a", None, "find", "{}"), (1, 5, "b", "c", "find", "{}"),
                                   (1, 7, "c", "a", "find", "{}")],
                                  "conv_id long, turn long, call_id string, parent_id string, tool string, "
                                  "arguments string")
    results = spark.createDataFrame([(1, 3, "a", "r"), (1, 8, "c", "s")],
                                    "conv_id long, turn long, call_id string, content string")
    rules = spark.createDataFrame([("find", "q", "string", False)],
                                  "tool string, name string, type string, required boolean")
    messages = spark.createDataFrame([(1, 0, "system", "be brief"), (1, 1, "user", "hello"), (1, 4, "user", "and?"),
                                      (1, 6, "user", None), (1, 9, "user", "thanks")],
                                     "conv_id long, turn long, role string, content string")
    rows = (format_tool_calls(calls, results, rules, messages)
            .orderBy("conv_id", "position", "depth", "turn", "call_id", "place").collect())
    told = [json.loads(r.message) for r in rows]
    assert [m.get("content") or m.get("tool_calls", [{}])[0].get("id") for m in told] == [
        "be brief", "hello", "a", "r", "and?", None, "c", "s", "b", "thanks"]
    assert told[0] == {"role": "system", "content": "be brief"}
    assert {r.status for r in rows} == {"ok", "no result"}


def test_nested_arguments_are_checked(spark):
    # Made-up arguments.
    given = {
        "good": '{"filter":{"tags":["a","b"],"range":{"from":1}},"sort":"up","rows":[{"id":1},{"id":2,"x.y":"z"}],"free":{"q":[1]}}',
        "least": '{"filter":{}}', "none": '{}', "inner type": '{"filter":{"tags":["a",1],"range":{"from":"1"}}}',
        "inner missing": '{"filter":{"range":{}},"rows":[{"id":1},{}]}', "inner unknown": '{"filter":{"tag":1,"range":{"from":1,"to":2}}}',
        "value": '{"filter":{},"sort":"sideways"}', "not an array": '{"filter":{},"rows":{"id":1}}',
        "null": '{"filter":null}', "empty list": '{"filter":{"tags":[]},"rows":[]}', "list": "[1]"}
    calls = spark.createDataFrame([(1, k, "find", v) for k, v in given.items()],
                                  "conv_id long, call_id string, tool string, arguments string")
    rules = spark.createDataFrame([
        ("find", "filter", "object", True, None), ("find", "filter.tags", "array", False, None),
        ("find", "filter.tags[]", "string", None, None), ("find", "filter.range", "object", False, None),
        ("find", "filter.range.from", "integer", True, None), ("find", "sort", "string", False, ['"up"', ' "down"']),
        ("find", "rows", "array", False, None), ("find", "rows[]", "object", False, None),
        ("find", "rows[].id", "integer", True, None), ("find", "rows[].x\\.y", "string", False, None),
        ("find", "free", "object", False, None), ("find", "free", "object", False, None), (None, "a", "string", True, None)],
        "tool string, name string, type string, required boolean, allowed array<string>")
    assert {r.call_id: r.errors for r in argument_errors(calls, rules).collect()} == {
        "none": ["missing filter"], "inner type": ["wrong type of filter.range.from", "wrong type of filter.tags[]"],
        "inner missing": ["missing filter.range.from", "missing rows[].id"],
        "inner unknown": ["unknown argument filter.range.to", "unknown argument filter.tag"],
        "value": ["value not allowed for sort"], "not an array": ["wrong type of rows"], "null": ["wrong type of filter"],
        "list": ["arguments are not an object"]}
