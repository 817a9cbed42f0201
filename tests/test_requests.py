"""Stored cells for streamed product requests."""

from __future__ import annotations

from tabula.streaming import requests as R


def test_only_folders_of_requested_matrices_are_read(spark, tmp_path):
    rows = [(f"m{i}", "r", f"c{k}", i * k) for i in range(40) for k in range(3)] + [(None, "r", "c", 1)]
    cells = R.store_cells(spark.createDataFrame(rows, "matrix_id string, row_id string, col_id string, value long"), f"{tmp_path}/cells")
    asked = spark.createDataFrame([("m3", "m7"), ("m3", None), ("none", "m3")], "left_matrix string, right_matrix string")
    found = R.cells_to_read(asked, cells)
    assert sorted(map(tuple, found.collect())) == sorted(r for r in rows if r[0] in ("m3", "m7"))
    assert cells.count() == len(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part#" in plan or "PartitionFilters: [isnotnull(part#" in plan
