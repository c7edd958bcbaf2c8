"""Field states of random JSON values: the Spark parser against the plain-Python one."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import edge_register
from model import ABSENT, parse_body, state
from wardbook.schema import WRITE_OPS
from wardbook.sources.requests import ingest_json_requests

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.sampled_from([0, -0, 1, 2, 10**18, 2**63, -(2**63), 1.5, -2.25, 0.5, 1e5]),
    st.sampled_from(["", " ", "0", "1", "true", " On ", "no", "YES", "abc", "2026-02-28", "2026-02-30",
                     "2026-11-13T08:12:00Z", "2026-11-13 08:12", "2026-11-13T08:12:00+07:00", "+5", "-0", "007",
                     "9223372036854775808", "Đức", "1.5", "t", "f",
                     "1\n", "1\r\n", "\t1", "1\u2028", "2026-11-13 08:12\n", "2026-02-28\n", "true\n"]),
)
values = st.one_of(scalars, st.lists(scalars, max_size=3), st.dictionaries(st.sampled_from(["a", "b"]), scalars, max_size=2))
# insert_meetings covers string, array, timestamp and integer fields; update_attendance a boolean.
OPS = ["insert_meetings", "update_attendance", "insert_residents"]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(OPS), st.dictionaries(
    st.sampled_from(["topic", "tasks", "time", "creator_id", "meeting_id", "attended", "date_of_birth",
                     "household_id", "id_number"]), values, max_size=6)), min_size=20, max_size=40))
def test_states_of_random_values(spark, batch):
    items = [(op, json.dumps(body)) for op, body in batch]
    reg = edge_register(spark, items)
    got = {(r["seq"], r["field"]): r["state"] for r in ingest_json_requests(reg.requests).collect()}
    expected = {}
    for i, (op, text) in enumerate(items, start=1):
        body = parse_body(text)
        for f in WRITE_OPS[op].fields:
            expected[(1000 + i, f)] = state(body.get(f, ABSENT), WRITE_OPS[op].column(f).dtype)
    assert got == expected
