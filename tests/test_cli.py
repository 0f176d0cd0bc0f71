"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import shutil
import uuid

import pytest

from stencilmart.audience.settings import Model
from stencilmart.cli import main
from stencilmart.plans.parameters import ParameterError, write_parameters
from stencilmart.plans.replies import StoredResult
from stencilmart.resources import resource_path
from stencilmart.sources.tsv import write_tsv
from stencilmart.streaming.audience import EVENT_LOGS


def test_renders_template_and_runs_script(spark, tmp_path, capsys):
    template, params_path, script = (
        tmp_path / name for name in ("t.sql", "values.tsv", "out.sql")
    )
    template.write_text("select 1;\nselect ${n} * 7 as answer, :n as bound\n")
    params_path.write_text("variable\tvalue\nn\t6\n")
    main(["render-one", str(template), str(params_path)])
    script.write_text(capsys.readouterr().out)
    main(
        [
            "run-script",
            str(script),
            "--parameters",
            str(params_path),
            "--log",
            str(tmp_path / "log"),
        ]
    )
    assert capsys.readouterr().out == "answer\tbound\n42\t6\n"


def test_run_script_binds_typed_parameters_and_outputs_all_rows(
    spark, tmp_path, capsys
):
    script = tmp_path / "days.sql"
    output = str(tmp_path / "output")
    script.write_text(
        "select :day + int(id) day from range(50) where id not in (:skip) order by 1"
    )
    command = ["run-script", str(script), "--set", "day:date=2025-05-01", "--set"]
    main([*command, "skip:int_list=0, 1"])
    stdout_lines = capsys.readouterr().out.split()
    assert stdout_lines[:2] == ["day", "2025-05-03"] and len(stdout_lines) == 49
    main([*command, "skip:int_list=", "--output", output])
    assert StoredResult(spark, output).count() == 50
    for invalid_arg, message in [
        ("skip:int_list=x", "bad value"),
        ("other=1", "no value for :skip"),
    ]:
        with pytest.raises(ParameterError, match=message):
            main([*command, invalid_arg])


def test_rescores_completed_batches_after_daily_run(spark, odd_folder, tmp_path):
    database = f"cli_{uuid.uuid4().hex}"
    params_path = str(tmp_path / "run.tsv")
    params = {
        "database": database,
        "prefix": "home_",
        "sites": (0, 100),
        "run_date": "2025-05-01",
    }
    write_parameters(spark, params_path, params)
    main(["set-up", database, odd_folder])
    main(["score", params_path])
    published = set(
        spark.table(f"{database}.home_audience").drop("prob_score").collect()
    )
    main(["backfill", params_path, "2025-05-01", "2025-05-01"])
    main(["markets", params_path, resource_path("markets.tsv")])
    main(["refit", params_path, str(tmp_path / "model")])
    main(["calibrate", params_path])
    batch_id = max(row.batch_id for row in published if row.batch_id is not None)
    main(["apply-calibration", params_path, "--batches", str(batch_id)])
    assert Model.load(spark, str(tmp_path / "model")) != Model()
    assert not spark.table(f"{database}.north_audience").isEmpty()
    for name in ("home_audience", "home_audience_history"):
        members = spark.table(f"{database}.{name}").select("user_id", "batch_id")
        assert published <= set(members.collect())
    calibrated = spark.table(f"{database}.home_calibrated_audience").dropna(
        subset="calibrated"
    )
    assert {row.batch_id for row in calibrated.collect()} == {batch_id}


def test_sets_up_database_and_scores_audience(spark, odd_folder, tmp_path, capsys):
    database = f"cli_{uuid.uuid4().hex}"
    params_path = tmp_path / "run.tsv"
    params_path.write_text(
        f"variable\tvalue\ndatabase\t{database}\nprefix\tp_\nsites\t0, 100\nrun_date\t2025-05-01\n"
    )
    main(["set-up", database, odd_folder, "--location", str(tmp_path / "a database")])
    main(["backfill", str(params_path), "2025-05-01", "2025-05-01"])
    main(["markets", str(params_path), resource_path("markets.tsv")])
    main(["refit", str(params_path), str(tmp_path / "model")])
    assert Model.load(spark, str(tmp_path / "model")) != Model()

    landing_dir = tmp_path / "inbox"
    for log in EVENT_LOGS:
        (landing_dir / log).mkdir(parents=True)
        shutil.copy(f"{odd_folder}/{log}.parquet", landing_dir / log)
    main(
        [
            "stream",
            str(params_path),
            str(landing_dir),
            str(tmp_path / "checkpoints"),
            "live_audience",
        ]
    )

    main(["score", str(params_path), "--no-intake"])
    tables = ("p_audience_history", "home_audience", "p_live_audience", "p_audience")
    [row_count] = {spark.table(f"{database}.{name}").count() for name in tables}
    assert row_count > 0
    main(["stale-folders", database])
    assert capsys.readouterr().out.count("/work_queue/version_") == 2


def test_renders_input_folders_to_script_files(spark, tmp_path):
    files = {
        "templates/7.sql": "select 1\n<repeat order=1>, ${column}</repeat>\nfrom ${table};\n",
        "parameters/a.tsv": "set_id\ttemplate_id\tentry_no\tvariable\tvalue\n1\t7\t1\ttable\tt\n",
        "repeats/rows.tsv": (
            "template_id\tspec_no\trow_no\tentry_no\tvariable\tvalue\n"
            "7\t1\t2\t1\tcolumn\tb\n7\t1\t1\t1\tcolumn\ta\n"
        ),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    folders = [
        str(tmp_path / name)
        for name in ("templates", "parameters", "repeats", "output")
    ]
    main(["render", *folders, "--files", str(tmp_path / "files")])
    [script] = (tmp_path / "files").rglob("1.sql")
    assert script.read_text() == "select 1\n, a\n, b\nfrom t;\n"


def test_renders_named_templates_with_wide_repeat_tables(spark, tmp_path):
    files = {
        "templates/my report.sql": "select 1\n<repeat order=1>, ${a}|${b}</repeat>\nfrom ${t};\n",
        "parameters/a.tsv": (
            "set_id\ttemplate_name\tentry_no\tvariable\tvalue\n1\tmy report.sql\t1\tt\tsales\n"
        ),
        "repeats/my report.sql.1.tsv": 'a\tb\r\nNA\t""\r\n\t\r\n"x\t""y""\nz"\t5" nail\r\n\r\n',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text, newline="")
    folders = [
        str(tmp_path / name)
        for name in ("templates", "parameters", "repeats", "output")
    ]
    main(["render", *folders, "--named", "--files", str(tmp_path / "files")])
    [script] = (tmp_path / "files").rglob("1.sql")
    assert (
        script.read_text()
        == 'select 1\n, NA|\n, ${a}|${b}\n, x\t"y"\nz|5" nail\nfrom sales;\n'
    )


def test_loads_extracts_into_database(family, odd, tmp_path):
    extracts_dir = str(tmp_path / "extracts")
    write_tsv(odd["browses"], extracts_dir)
    main(
        [
            "load-extracts",
            extracts_dir,
            family.database,
            "views",
            str(tmp_path / "checkpoint"),
        ]
    )
    assert (
        sum(table.read().count() for table in family.existing_tables())
        == odd["browses"].count()
    )
