"""Jobs run by name with input and output paths, and the command line."""

import os

import pytest

from cellar.__main__ import main
from cellar.plans import jobs
from cellar.sources.sequence_file import write_sequence_file


@pytest.fixture()
def wine_input(spark, small_wine, tmp_out):
    path = f"{tmp_out}/wine_lines"
    small_wine.write.parquet(path)
    return path


def read_lines(spark, path):
    return sorted(r[0] for r in spark.read.text(path).collect())


def test_text_jobs_and_formats(spark, wine_input, tmp_out):
    jobs.run_job(spark, "wine_sum_by_type_job", wine_input, f"{tmp_out}/sum")
    assert read_lines(spark, f"{tmp_out}/sum") == ["type_1\t6.0", "type_2\t7.0", "type_3\t4.5"]
    jobs.run_job(spark, "wine_projection_job", wine_input, f"{tmp_out}/proj")
    assert "k1\t12.5,1.0,1.0" in read_lines(spark, f"{tmp_out}/proj")
    jobs.run_job(spark, "wine_join_region_job", wine_input, f"{tmp_out}/join")
    pairs = read_lines(spark, f"{tmp_out}/join")
    assert len(pairs) == 2 and all("<->type_2,0," in p for p in pairs)
    with pytest.raises(Exception):
        jobs.run_job(spark, "wine_sum_by_type_job", wine_input, f"{tmp_out}/sum")


def test_sequence_file_input(spark, small_wine, tmp_out):
    write_sequence_file(small_wine, f"{tmp_out}/seq", "rec_key", "line")
    jobs.run_job(spark, "wine_selection_job", f"{tmp_out}/seq", f"{tmp_out}/sel",
                 input_format="sequence")
    assert [line.split("\t")[0] for line in read_lines(spark, f"{tmp_out}/sel")] == ["k1", "k2", "k3"]


def test_validation_job_reports_counts(spark, odd_wine, tmp_out):
    odd_wine.write.parquet(f"{tmp_out}/in")
    report = jobs.run_job(spark, "wine_lines_validate_job", f"{tmp_out}/in", f"{tmp_out}/out")
    assert report == {"valid": 9, "quarantined": 7}
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_out}/out/quarantine").collect()}
    assert reasons == {"null_line", "too_few_fields", "bad_measure", "bad_region"}


def test_command_line_load_scan_upsert_compact_export(spark, data_root, tmp_out):
    odd = os.path.join(data_root, "odd")
    table = f"{tmp_out}/table"
    assert main(["load", "key_design", f"{odd}/wine_records.parquet", table])["cells"] > 0
    main(["scan", "prefix", table, "--output", f"{tmp_out}/scan"])
    lines = [r[0] for r in spark.read.text(f"{tmp_out}/scan").collect()]
    assert lines and all(l.startswith("type_3-0-") for l in lines)
    assert [l.split("\t")[0] for l in lines] == sorted(l.split("\t")[0] for l in lines)
    report = main(["upsert", table, f"{odd}/cell_puts.parquet", f"{tmp_out}/merged"])
    assert report["quarantined"] > 0
    assert main(["compact", f"{tmp_out}/merged/table", f"{tmp_out}/compact"])["cells"] > 0
    exported = main(["export", f"{tmp_out}/compact", f"{tmp_out}/export"])
    compact_rows = spark.read.parquet(f"{tmp_out}/compact").select("row_key").distinct().count()
    assert exported["lines"] == compact_rows
    line = spark.read.text(f"{tmp_out}/export").first()[0]
    assert line.split("\t")[1].count(",") == 14


def test_command_line_incremental_load_resumes(spark, data_root, tmp_out):
    src = os.path.join(data_root, "odd", "wine_records.parquet")
    table = f"{tmp_out}/inc"
    first = main(["load-incremental", src, table, "--max-batches", "2"])
    assert first["batches"] == 2
    rest = main(["load-incremental", src, table])
    assert rest["batches"] >= 1 and rest["cells"] > first["cells"]
    assert main(["load-incremental", src, table])["batches"] == 0


def test_command_line_training_reports_accuracy(spark, data_root, tmp_out):
    report = main(["train", "wine_type", os.path.join(data_root, "sf0.1"), f"{tmp_out}/model"])
    assert report["accuracy"] >= 0.75 and report["held_out"] > 0
    assert os.path.isdir(f"{tmp_out}/model")
