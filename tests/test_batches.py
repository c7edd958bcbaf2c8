"""All operations judged in one pass, against the one-request-at-a-time model of each batch."""

import datetime as dt

import pytest
from fixtures import data_dir
from model import load_tables, run
from test_in_order import made_up_register

from wardbook.operators.batches import judge_all
from wardbook.schema import WRITE_OPS
from wardbook.sources.tables import load_register


def check(reg, tables):
    want = {seq: (op, *found) for op in WRITE_OPS for seq, found in run(tables, op, as_of=dt.datetime(2026, 12, 1))[0].items()}
    assert {r["seq"]: (r["op"], r["outcome"], r["id"]) for r in judge_all(reg).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_whole_log(spark, folder):
    check(load_register(spark, data_dir(folder)), load_tables(data_dir(folder)))


def test_requests_that_fight_over_few_keys(spark):
    check(*made_up_register(spark, 5, 400))
