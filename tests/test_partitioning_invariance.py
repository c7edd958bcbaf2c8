"""Outcomes do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from fixtures import data_dir
from wardbook.operators.changes import judge, outcomes
from wardbook.sources.tables import load_register


@pytest.mark.parametrize("op", ["insert_households", "update_households", "delete_attendance", "insert_attendance"])
def test_repartitioned_input_gives_the_same_outcomes(spark, op):
    reg = load_register(spark, data_dir("odd"))
    base = {tuple(r) for r in outcomes(judge(reg, op)).collect()}
    shuffled = reg.requests.repartition(13, F.rand(5)).orderBy(F.rand(9))
    tables = {name: df.repartition(11) for name, df in reg.tables.items()}
    other = reg.replace(**tables).with_requests(shuffled)
    assert {tuple(r) for r in outcomes(judge(other, op)).collect()} == base
