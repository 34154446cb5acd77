"""Full call arguments on made-up payloads, and against Python's JSON reader on strict ones."""

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.operators.arguments import read_arguments
from logweave.operators.parse import extract_call
from logweave.plans.lines import store_full_call_arguments

CASES = {
    "": {},
    " \t": {},
    '"phone":"+49 30", cost : 6.50 ,n:-1': {"/phone": "+49 30", "/cost": "6.50", "/n": "-1"},
    "t:12:30:45,u:true,v:null,w:\"null\"": {"/t": "12:30:45", "/u": "true", "/v": None, "/w": "null"},
    "a:,b: ": {"/a": "", "/b": ""},
    'tags:[a b, "c,d",{x:1}],e:{},f:[]': {"/tags/0": "a b", "/tags/1": "c,d", "/tags/2/x": "1"},
    'a:{b:1,c:2},a:{b:3}': {"/a/b": "3"},
    '"a/b~c":1,"":2,A:3,a:4': {"/a~1b~0c": "1", "/": "2", "/A": "3", "/a": "4"},
    r'a:"q\"\u00e9\n\ud83d"': {"/a": 'q"é\n�'},
    "a": None, ":1": None, "a:1,": None, "a:1,,b:2": None, "a:[1,]": None, "a:[,]": None, "a:{": None, "a:1}": None,
    'a:"x': None, 'a:"x"y': None, 'a:x"y"': None, r'a:"\x"': None, 'a b"c":1': None, "a:[1": None, "[1]": None,
}


@pytest.mark.parametrize("payload", CASES)
def test_payloads(payload):
    got = read_arguments(payload)
    assert (got if got is None else dict(got)) == CASES[payload]


def _leaves(value, path=""):
    if isinstance(value, (dict, list)):
        items = value.items() if isinstance(value, dict) else enumerate(value)
        return {p: v for key, inner in items for p, v in _leaves(inner, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}").items()}
    return {path: value if value is None or isinstance(value, str) else json.dumps(value)}


_JSON = st.recursive(st.none() | st.booleans() | st.integers() | st.text(), lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner), max_leaves=12)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(), _JSON))
def test_strict_json_reads_alike(value):
    assert dict(read_arguments(json.dumps(value)[1:-1])) == _leaves(value)


def test_every_call_is_stored_or_kept_aside(spark, small_tables, scratch):
    lines = spark.read.parquet(f"{small_tables}/log_lines.parquet")
    calls = {(r.file_id, r.line_no): (r.payload, r.line) for r in extract_call(lines).where("methodName is not null").collect()}
    expected = {at: read_arguments(payload) for at, (payload, _) in calls.items()}
    got = store_full_call_arguments(spark, small_tables, os.path.join(scratch, "out")).collect()
    assert {tuple(r) for r in got} == {(*at, *leaf) for at, found in expected.items() for leaf in found or []}
    aside = spark.read.option("lineSep", "\n").text(f"{scratch}/out/unreadable_lines").collect()
    assert sorted(r.value for r in aside) == sorted(calls[at][1] for at, found in expected.items() if found is None)
    assert len(aside) < len(calls) / 10
