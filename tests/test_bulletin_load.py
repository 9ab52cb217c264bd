"""Bulletin parsing and loading on a hand-built sheet, including the archive moves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricetide.operators import bulletins as Bu
from pricetide.plans import bulletins as Pb
from pricetide.sources import tables as Tb

TITLE = "Boletín diario de precios mayoristas"

# A small invented bulletin: prices, footnote stars, a repeated product,
# 'n.d.' cells, a blank cell and one price too large for decimal(10,2).
GRID = [
    [TITLE, None, None, None, None],
    ["Lunes 4 de Marzo de 2024", None, None, None, None],
    ["Precio $/Kg", "Bogotá", None, "Cali", None],
    [None, "Precio", "Var %", "Precio", "Var %"],
    ["Hortalizas", None, None, None, None],
    ["Papa *", "1500", "0.05", "n.d.", "n.d."],
    ["Papa", "1600", "0.07", "1400", "0.01"],
    ["Tomate**", "2500.555", "n.d.", None, "0.02"],
    ["Yuca", "100000000", "0", "900", "-0.1"],
]


def cells_of(spark, name, grid):
    rows = [(name, r, c, v) for r, line in enumerate(grid) for c, v in enumerate(line) if v is not None]
    return spark.createDataFrame(rows, Tb.BULLETIN_CELLS)


def test_parse_fixture(spark):
    got = {
        (r.product_name, r.city_name): (r.price, r.variation, r.report_date)
        for r in Bu.parse_bulletins(cells_of(spark, "b.xls", GRID)).collect()
    }
    assert got == {
        ("Papa", "Bogotá"): (1500.0, 0.05, dt.date(2024, 3, 4)),
        ("Tomate", "Bogotá"): (2500.555, None, dt.date(2024, 3, 4)),
        ("Yuca", "Bogotá"): (100000000.0, 0.0, dt.date(2024, 3, 4)),
        ("Yuca", "Cali"): (900.0, -0.1, dt.date(2024, 3, 4)),
    }


def test_product_names_merge_spellings(spark):
    rows = {r.product_name: (r.raw_names, r.n_rows) for r in Bu.product_names(cells_of(spark, "b.xls", GRID)).collect()}
    assert rows["Papa"] == (["Papa", "Papa *"], 2)
    assert rows["Tomate"] == (["Tomate**"], 1)


@pytest.mark.parametrize("line,problem", [
    ("31 de febrero de 2024", "bad_day"),
    ("5 de setiembre de 2024", "unknown_month"),
    ("5 De Marzo de 2024", "no_match"),
    ("5 de MARZO de 2024", None),
])
def test_report_date_problems(spark, line, problem):
    grid = [row[:] for row in GRID]
    grid[1][0] = line
    row = Bu.report_dates(cells_of(spark, "b.xls", grid)).first()
    assert row.problem == problem
    assert (row.report_date is None) == (problem is not None)


def write_inputs(spark, root, files, log_rows=(), stored_rows=()):
    """An input folder with a landing listing, cells, an ingestion log and a price table."""
    listing = spark.createDataFrame(
        [(name, 1, dt.datetime(2024, 3, 5, i)) for i, name in enumerate(files)], Tb.LANDING_FILES)
    listing.write.parquet(f"{root}/landing_files.parquet")
    cells = None
    for name, grid in files.items():
        part = cells_of(spark, name, grid) if grid else spark.createDataFrame([], Tb.BULLETIN_CELLS)
        cells = part if cells is None else cells.unionByName(part)
    cells.write.parquet(f"{root}/bulletin_cells.parquet")
    spark.createDataFrame(list(log_rows), Tb.INGESTION_LOG).write.parquet(f"{root}/ingestion_log.parquet")
    spark.createDataFrame(list(stored_rows), Tb.WHOLESALE_PRICES).write.parquet(f"{root}/wholesale_prices.parquet")


def test_ingest_job_statuses_log_and_archive(spark):
    base = tempfile.mkdtemp(prefix="bulletin-job-")
    inputs, landing, archive, store = (os.path.join(base, d) for d in ("in", "landing", "archive", "store"))
    no_yuca = GRID[:-1]
    files = {"a.xls": GRID, "b.xls": no_yuca, "c.xls": None, "d.XLS": GRID, "e.xls": [[TITLE], ["sin fecha"]]}
    write_inputs(spark, inputs, files)
    os.makedirs(landing)
    for name in files:
        with open(os.path.join(landing, name), "wb") as fh:
            fh.write(b"made-up test bytes")
    now = dt.datetime(2024, 3, 6, 12)
    result = {r.file_name: r for r in Pb.ingest_bulletins_job(spark, inputs, store, now, landing, archive).collect()}
    assert set(result) == {"a.xls", "b.xls", "c.xls", "e.xls"}
    assert (result["a.xls"].status, result["a.xls"].row_count, result["a.xls"].rejected) == ("completed_with_errors", 3, 1)
    # b.xls repeats a.xls's keys: the smaller file name wins, so all are skipped.
    assert (result["b.xls"].status, result["b.xls"].row_count, result["b.xls"].skipped) == ("success", 0, 2)
    assert result["c.xls"].status == "failed" and result["c.xls"].row_count is None
    assert result["e.xls"].status == "failed"
    assert sorted(os.listdir(archive)) == ["a.xls", "b.xls"]
    assert sorted(os.listdir(landing)) == ["c.xls", "d.XLS", "e.xls"]

    from pricetide.sources.store import TableStore
    tables = TableStore(spark, store, seed=inputs, schemas=Tb.SCHEMAS)
    prices = Pb.read_prices(tables).orderBy("id").collect()
    assert [r.id for r in prices] == [1, 2, 3]
    assert {(r.product_name, r.city_name, str(r.price)) for r in prices} == {
        ("Papa", "Bogotá", "1500.00"), ("Tomate", "Bogotá", "2500.56"), ("Yuca", "Cali", "900.00")}
    log = {r.file_name: r for r in tables.read("ingestion_log").collect()}
    assert log["a.xls"].error_message and log["b.xls"].error_message is None
    assert log["c.xls"].status == "failed" and log["c.xls"].finished_at >= log["c.xls"].processed_at

    again = Pb.ingest_bulletins_job(spark, inputs, store, now, landing, archive).collect()
    assert again == []
    assert Pb.read_prices(tables).count() == 3


def test_resume_finishes_processing_files_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="bulletin-resume-")
    inputs, store = os.path.join(base, "in"), os.path.join(base, "store")
    stopped = (1, "a.xls", "processing", dt.datetime(2024, 3, 5), None, None, None)
    stored = (7, "Papa", "Bogotá", dt.date(2024, 3, 4), None, 0.05, "a.xls")
    from decimal import Decimal
    stored = stored[:4] + (Decimal("1500.00"),) + stored[5:]
    write_inputs(spark, inputs, {"a.xls": GRID}, [stopped], [stored])
    now = dt.datetime(2024, 3, 6)
    first = {r.file_name: r for r in Pb.resume_bulletin_ingestion_job(spark, inputs, store, now).collect()}
    assert first["a.xls"].status == "completed_with_errors"
    assert first["a.xls"].row_count == 3  # the earlier run's row plus two new ones
    second = Pb.resume_bulletin_ingestion_job(spark, inputs, store, now).collect()
    assert second == []
    from pricetide.sources.store import TableStore
    tables = TableStore(spark, store, seed=inputs, schemas=Tb.SCHEMAS)
    assert Pb.read_prices(tables).count() == 3
    assert tables.read("ingestion_log").where(F.col("file_name") == "a.xls").count() == 1
    # As if the run had stopped after writing refused rows and before closing the log.
    refused = tables.read(Pb.REJECT_TABLE).count()
    tables.commit(Pb.LOG_TABLE, tables.read(Pb.LOG_TABLE).withColumn("status", F.lit("processing")))
    Pb.resume_bulletin_ingestion_job(spark, inputs, store, now)
    assert refused == tables.read(Pb.REJECT_TABLE).count() == 1


def test_resume_archives_what_a_stopped_run_had_loaded(spark, tmp_path):
    write_inputs(spark, f"{tmp_path}/in", {"a.xls": GRID, "b.xls": GRID[:-1], "c.xls": [["made-up", "other title"]]})
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("a.xls", "b.xls", "c.xls"):
        (landing / name).write_text("made-up test text")
    now = dt.datetime(2024, 3, 6)
    # The first run has no folder to archive to, as if it had stopped before its moves.
    Pb.ingest_bulletins_job(spark, f"{tmp_path}/in", f"{tmp_path}/store", now)
    assert Pb.resume_bulletin_ingestion_job(
        spark, f"{tmp_path}/in", f"{tmp_path}/store", now, landing_dir=str(landing), archive_dir=f"{tmp_path}/archive").count() == 0
    assert sorted(os.listdir(f"{tmp_path}/archive")) == ["a.xls", "b.xls"] and os.listdir(landing) == ["c.xls"]
