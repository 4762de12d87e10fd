"""The streaming matrix equals the batch matrix, block by block."""

from __future__ import annotations

from chemtab import schemas as S
from chemtab.operators import observations as ob
from chemtab.streaming import compact_cells, current_cells, start_cell_stream
from tests.conftest import as_bag


def test_blocks_in_separate_micro_batches(spark, tmp_path):
    first = [(1, 1, 1, 1, 1, "E", 0.5), (2, 2, 1, 1, 1, "I", 0.25), (3, 3, 1, 1, 1, "X", 0.1)]
    # The second block overrides cell (1, E1-O1-P1), adds cells, and brings an
    # invalid row that must not override anything.
    second = [(4, 1, 1, 1, 1, "N", 0.9), (5, 3, 1, 1, 2, "D", None), (6, 2, 1, 1, 1, "i", 0.7),
              (7, 9, 1, 1, 1, "E", 0.3)]
    source = tmp_path / "obs"
    spark.createDataFrame(first, S.OBSERVATIONS).coalesce(1).write.parquet(str(source / "b1"))
    spark.createDataFrame(second, S.OBSERVATIONS).coalesce(1).write.parquet(str(source / "b2"))
    compounds = spark.createDataFrame([(i, f"c{i}", "C1", 1.0) for i in (1, 2, 3)], S.COMPOUNDS)

    out, chk = str(tmp_path / "cells"), str(tmp_path / "chk")
    query = start_cell_stream(spark, str(source / "*"), out, chk, max_files_per_trigger=1)
    query.awaitTermination()
    batches = sorted(p.name for p in (tmp_path / "cells").iterdir() if p.name.startswith("batch"))
    assert len(batches) == 2

    got = current_cells(spark, out, compounds)
    everything = spark.createDataFrame(first + second, S.OBSERVATIONS)
    assert as_bag(got.collect()) == as_bag(ob.matrix_cells(everything, compounds).collect())
    cells = {(r.compound_id, r.env_org_proj_id): (r.action, r.value) for r in got.collect()}
    assert cells[(1, "eop_E1-O1-P1")] == ("N", None)
    assert cells[(2, "eop_E1-O1-P1")] == ("I", -0.25)

    # A restart with the same checkpoint finds nothing new and changes nothing.
    again = start_cell_stream(spark, str(source / "*"), out, chk)
    again.awaitTermination()
    assert as_bag(current_cells(spark, out, compounds).collect()) == as_bag(got.collect())


def test_compacted_snapshots_read_like_all_batches(spark, tmp_path):
    blocks = [
        [(1, 1, 1, 1, 1, "E", 0.5), (2, 2, 1, 1, 1, "I", 0.25)],
        [(3, 1, 1, 1, 1, "I", 0.75), (4, 3, 1, 1, 2, "N", 0.1)],
        [(5, 2, 1, 1, 1, "D", 0.2), (6, 1, 1, 1, 1, "x", 0.9), (7, 3, 1, 1, 3, "E", 1.0)],
    ]
    source = tmp_path / "obs"
    compounds = spark.createDataFrame([(i, f"c{i}", "C1", 1.0) for i in (1, 2, 3)], S.COMPOUNDS)
    out, chk, snaps = str(tmp_path / "cells"), str(tmp_path / "chk"), str(tmp_path / "snaps")

    def add_block(i):
        spark.createDataFrame(blocks[i], S.OBSERVATIONS).coalesce(1) \
            .write.parquet(str(source / f"b{i}"))

    def expected(n):
        seen = [row for block in blocks[:n] for row in block]
        return as_bag(ob.matrix_cells(spark.createDataFrame(seen, S.OBSERVATIONS),
                                      compounds).collect())

    add_block(0)
    add_block(1)
    start_cell_stream(spark, str(source / "*"), out, chk, max_files_per_trigger=1) \
        .awaitTermination()
    assert as_bag(current_cells(spark, out, compounds, snaps).collect()) == expected(2)
    compact_cells(spark, out, snaps, upto=1)
    assert as_bag(current_cells(spark, out, compounds, snaps).collect()) == expected(2)

    add_block(2)
    query = start_cell_stream(spark, str(source / "*"), out, chk)
    query.awaitTermination()
    last = query.lastProgress["batchId"]
    assert last == 2
    assert as_bag(current_cells(spark, out, compounds, snaps).collect()) == expected(3)
    compact_cells(spark, out, snaps, upto=last)
    assert sorted(p.name for p in (tmp_path / "snaps").iterdir()
                  if p.name.startswith("upto=")) == ["upto=1", "upto=2"]
    assert as_bag(current_cells(spark, out, compounds, snaps).collect()) == expected(3)
    cells = {(r.compound_id, r.env_org_proj_id): (r.action, r.value)
             for r in current_cells(spark, out, compounds, snaps).collect()}
    assert cells[(1, "eop_E1-O1-P1")] == ("I", -0.75)
