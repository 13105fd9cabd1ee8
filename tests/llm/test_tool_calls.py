"""Linked tool calls on conversations made up for the tests."""

import pytest

from feedstar.llm.tool_calls import link_tool_calls

PARAMETERS = [("find", "query", "string", True), ("find", "limit", "integer", False), ("sum", "values", "array", True),
              ("sum", "exact", "boolean", False), ("sum", "scale", "number", False), ("now", None, None, None)]


@pytest.fixture()
def rows(spark):
    def linked(calls, results):
        return link_tool_calls(
            spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string, after string, up int"
                                  if calls and len(calls[0]) == 7 else
                                  "conv_id long, turn int, call_id string, name string, arguments string, after string"),
            spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"),
            spark.createDataFrame(PARAMETERS, "name string, parameter string, kind string, required boolean")).collect()
    return linked


@pytest.fixture()
def link(rows):
    return lambda calls, results: {(r.conv_id, r.call_id): r for r in rows(calls, results)}


@pytest.mark.parametrize("name, arguments, valid", [
    ("find", '{"query": "x"}', True), ("find", '{"limit": 3, "query": "x"}', True), ("find", '{"limit": "3", "query": "x"}', False),
    ("find", '{"limit": 3}', False), ("find", '{"query": "x", "more": 1}', False), ("find", '{"query": null}', False), ("find", "{}", False),
    ("find", "not json", False), ("find", None, False), ("find", '["x"]', False), ("sum", '{"values": [1], "exact": true, "scale": 1.5}', True),
    ("sum", '{"values": [], "scale": 2}', True), ("now", "{}", True), ("now", '{"zone": 1}', False), ("other", "{}", False), (None, "{}", False)])
def test_arguments_are_checked(link, name, arguments, valid):
    assert link([(1, 1, "a", name, arguments, None)], [])[1, "a"].valid is valid


def test_results_join_by_identifier_and_json_is_canonical(rows):
    found = rows([(1, 1, "a", "find", '{ "query":"é",  "limit":1}', None), (2, 1, "a", "find", "{", None), (1, 1, None, "find", "{}", None)],
                 [(1, 2, "a", "first"), (1, 3, "a", "later"), (3, 1, "a", "no call"), (1, 2, None, "no id")])
    assert sorted((r.conv_id, r.turn or 0, r.result_turn or 0, r.answered, r.json) for r in found) == [
        (1, 0, 2, False, '{"result":"no id"}'),
        (1, 1, 0, False, '{"arguments":{},"name":"find"}'),
        (1, 1, 2, True, '{"arguments":{"limit":1,"query":"é"},"id":"a","name":"find","result":"first"}'),
        (1, 1, 3, True, '{"id":"a","result":"later"}'),
        (2, 1, 0, False, '{"id":"a","name":"find"}'),
        (3, 0, 1, False, '{"id":"a","result":"no call"}')]


def test_identifiers_used_again_keep_every_call_with_its_own_result(rows):
    calls = [(1, turn, "call_0", "sum", f'{{"values":[{turn}]}}', "call_0" if turn > 1 else None) for turn in (5, 1, 3)]
    found = rows(calls, [(1, 6, "call_0", "five"), (1, 2, "call_0", "one"), (1, 0, "call_0", "too early"), (1, 7, "call_0", "more")])
    assert sorted((r.turn or 0, r.result_turn or 0, r.depth, r.answered, r.valid) for r in found) == [
        (0, 0, None, False, None), (1, 2, 0, True, True), (3, 0, 1, False, True), (5, 6, 2, True, True), (5, 7, None, True, None)]


def test_calls_come_after_what_they_use(link):
    chain = [(1, 50 - i, f"c{i}", "sum", "{}", f"c{i - 1}" if i else None, 7) for i in range(40)]
    odd = [(2, 1, "x", "sum", "{}", "y", 7), (2, 2, "y", "sum", "{}", "x", 7), (2, 3, "z", "sum", "{}", "gone", 7), (2, None, "w", "sum", "{}", "z", 7)]
    found = link(chain + chain[:3] + odd, [])
    assert [found[1, f"c{i}"].depth for i in range(40)] == list(range(40))
    assert [found[2, c].depth for c in "xyzw"] == [None, None, 0, 1]


def test_many_calls_under_one_identifier(rows):
    calls = [(1, 2 * i, "call_0", "now", "{}", None) for i in range(20_000)]
    found = rows(calls, [(1, 2 * i + 1, "call_0", str(i)) for i in range(20_000)])
    assert len(found) == 20_000 and all(r.answered and r.result_turn == r.turn + 1 for r in found)


def test_empty_tables(link):
    assert link([], []) == {}
