"""The bronze contract check on rows made up for the test."""

from __future__ import annotations

from quayside.operators.quality import contract_check
from quayside.specs import RESTAURANTS


def test_contract_names_missing_columns_and_empty_batches(spark):
    every = list(RESTAURANTS.columns)
    rows = spark.createDataFrame(
        [("A", every), ("A", every + ["tier"]), ("B", every), ("B", every[1:])],
        "_batch_id string, file_columns array<string>")
    expected = spark.createDataFrame([("A",), ("B",), ("C",)], "_batch_id string")
    got = {r._batch_id: tuple(r)[1:] for r in contract_check(rows, RESTAURANTS, expected).collect()}
    assert got == {"A": (2, sorted(every + ["tier"]), [], True),
                   "B": (2, sorted(every), ["restaurant_id"], False), "C": (0, [], [], False)}
    assert contract_check(rows, RESTAURANTS).count() == 2
