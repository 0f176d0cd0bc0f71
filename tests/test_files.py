"""Tests for folder utilities and for TSV and text file I/O."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stencilmart.session import session_option
from stencilmart.sources import text_files
from stencilmart.sources.folders import (
    ScratchFolder,
    glob,
    latest_version_path,
    publish_version,
    read_text,
    get_shared_folder,
    write_text,
)
from stencilmart.sources.text_files import read_documents, write_documents
from stencilmart.sources.tsv import publish_tsv, read_control_table, read_tsv
from stencilmart.templates.job import export_scripts
from tests.odd_tables import EDGE_CASE_CHARACTERS
from tests.support import assert_rows


def test_scratch_folder_uses_checkpoint_dir_and_cleans_up(spark, frame):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    with ScratchFolder(spark, "test") as scratch:
        [first_file, *_] = scratch.store(frame("n int", (1,))).inputFiles()
        assert checkpoint_dir in first_file
    with pytest.raises(FileNotFoundError):
        read_text(spark, first_file)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_uncommitted_version_is_never_read(spark, tmp_path):
    folder = str(tmp_path / "notes[1]{a}")

    def publish(text: str, fail: bool = False) -> None:
        with publish_version(spark, folder) as version_path:
            write_text(spark, f"{version_path}/note.txt", text)
            if fail:
                raise InterruptedError

    publish("first")
    publish("second")
    with pytest.raises(InterruptedError):
        publish("third", fail=True)
    assert (
        read_text(spark, f"{latest_version_path(spark, folder)}/note.txt") == "second"
    )


def test_tsv_round_trips_edge_case_values(spark, frame, tmp_path):
    # Synthetic strings that deliberately exercise edge cases.
    rng = random.Random(3)
    alphabet = [*EDGE_CASE_CHARACTERS, "\n", "\r", "\r\n", "\x00", '""']
    values = [None, "", "NA", "'2025-05-01'", "007", "x" * 100_000]
    values += ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(5000)]
    schema = "id int, a string, b string"
    rows = [(row_id, value, rng.choice(values)) for row_id, value in enumerate(values)]
    publish_tsv(frame(schema, (0, "stale", "stale")), str(tmp_path))
    publish_tsv(frame(schema, *rows), str(tmp_path))
    assert_rows(read_tsv(spark, str(tmp_path), schema), rows)


def test_read_tsv_validates_header_and_infers_schema(spark, tmp_path):
    path = tmp_path / "ranks.tsv"
    path.write_bytes(b"rank\tname\r\n1\tfirst\r\n")
    assert read_tsv(spark, str(path)).first().asDict() == {"rank": 1, "name": "first"}
    assert read_control_table(spark, str(path)) == [{"rank": "1", "name": "first"}]
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_tsv(spark, str(path), "name string, rank string").collect()


def test_document_id_is_parsed_from_file_name(spark, tmp_path):
    (tmp_path / "7.sql").write_bytes(b"a\r\n\r\nno final line end")
    (tmp_path / "8.txt").write_bytes(b"\n\n")
    expected = [
        (7, 1, "a"),
        (7, 2, ""),
        (7, 3, "no final line end"),
        (8, 1, ""),
        (8, 2, ""),
    ]
    assert_rows(read_documents(spark, str(tmp_path), "template_id"), expected)
    (tmp_path / "notes.txt").write_text("x")
    with pytest.raises(PySparkException, match="no id in the file name"):
        read_documents(spark, str(tmp_path), "template_id").collect()


def test_large_file_preserves_line_order_across_partitions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", 1000)
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    lines = [(1, n, f"{bom}line {n}" if n % 5 else "") for n in range(1, 3001)] + [
        (2, 1, "x")
    ]
    folder = str(tmp_path / "100% é")
    write_documents(frame("template_lines", (3, 1, "stale")), folder, "template_id")
    write_documents(
        frame("template_lines", *reversed(lines)), folder, "template_id", "\r\n"
    )
    with session_option(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        assert_rows(read_documents(spark, folder, "template_id"), lines)


@pytest.mark.parametrize("root", ["{local}", "viewfs://store/data"])
def test_edge_case_templates_round_trip_on_any_file_system(spark, odd, tmp_path, root):
    folder = f"{root.format(local=tmp_path)}/templates"
    write_documents(odd["template_lines"], folder, "template_id")
    assert_rows(read_documents(spark, folder, "template_id"), odd["template_lines"])


@pytest.mark.parametrize("root", ["{local}", "viewfs://store/data"])
def test_exported_script_names_match_across_file_systems(spark, frame, tmp_path, root):
    folder = f"{root.format(local=tmp_path)}/scripts"
    scripts = frame("set_id bigint, script string", (5, "é;\n"), (6, ""))
    assert_rows(export_scripts(scripts, folder), [(5, "é;\n".encode()), (6, b"")])
    paths = glob(spark, latest_version_path(spark, folder), "part-*/*")
    assert sorted(path.rsplit("/", 1)[1] for path in paths) == ["5.sql", "6.sql"]


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_line_endings_are_handled_consistently_in_small_and_large_files(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    for template_id, content in enumerate([b"a\r", b"a\rb\r\r\n", b"a\r\n\r"]):
        (tmp_path / f"{template_id}.txt").write_bytes(content)
    expected = [(0, 1, "a"), (1, 1, "a\rb\r"), (2, 1, "a"), (2, 2, "")]
    assert_rows(read_documents(spark, str(tmp_path), "template_id"), expected)


def test_large_tsv_is_read_in_multiple_splits(spark, tmp_path):
    path = tmp_path / "values.tsv"
    path.write_text("n\tvalue\n" + "".join(f'{n}\t"a ""b"""\n' for n in range(2000)))
    with session_option(spark, "spark.sql.files.maxPartitionBytes", "8000"):
        df = read_tsv(spark, str(path), "n int, value string")
        assert df.select("_metadata.file_block_start").distinct().count() > 1
        assert_rows(df, [(n, 'a "b"') for n in range(2000)])
