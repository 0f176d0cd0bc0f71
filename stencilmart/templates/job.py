"""Batch jobs that render scripts from template, parameter and repeat files."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stencilmart.functions.text import PLACEHOLDER, REPEAT_OPENER
from stencilmart.operators.joins import check_no_key_conflicts, find_unmatched
from stencilmart.session import run_concurrently
from stencilmart.sources.dataset import SCHEMAS, Tables, create_local_df
from stencilmart.sources.folders import (
    ScratchFolder,
    latest_version_path,
    publish_version,
    read_text,
)
from stencilmart.sources.text_files import (
    id_from_file_name,
    read_documents,
    read_whole_files,
    write_documents,
)
from stencilmart.sources.tsv import read_control_table
from stencilmart.templates.files import (
    NAMED_PARAMETER_FILES,
    PARAMETER_FILES,
    REPEAT_FILES,
    read_named_repeats,
)
from stencilmart.templates.rendering import SCRIPT_KEY, ScriptRenderer

_UNRESOLVED_PATTERN = re.compile(f"{PLACEHOLDER}|{REPEAT_OPENER}")


class TemplateError(ValueError):
    """Raised when a template cannot be fully rendered from the given files."""


@dataclass(frozen=True)
class TemplateFolders:
    """Input folders for the rendering job."""

    templates: str
    parameters: str
    repeats: str

    @classmethod
    def under(cls, root: str) -> TemplateFolders:
        """Return the default layout of three subfolders under ``root``."""
        return cls(f"{root}/templates", f"{root}/parameters", f"{root}/repeats")

    def export(self, tables: Tables) -> None:
        """Write the template tables as files, replacing any previous export."""
        lines = tables["template_lines"]
        exports = [
            partial(write_documents, lines, self.templates, "template_id"),
            partial(PARAMETER_FILES.write, tables["param_sets"], self.parameters),
            partial(REPEAT_FILES.write, tables["repeat_rows"], self.repeats),
        ]
        run_concurrently(lines.sparkSession, exports)


def run_render_job(
    spark: SparkSession, inputs: TemplateFolders, output: str
) -> DataFrame:
    """Render every parameter set from files keyed by template ID, and return the scripts.

    ``scripts`` and the reports ``malformed_repeats`` and ``sets_without_template`` are published
    together, atomically replacing the previous output.
    """
    readers = [
        partial(read_documents, spark, inputs.templates, "template_id"),
        partial(PARAMETER_FILES.read, spark, inputs.parameters),
        partial(REPEAT_FILES.read, spark, inputs.repeats),
    ]
    return _render_files(spark, readers, "template_id", output)


def run_named_render_job(
    spark: SparkSession, inputs: TemplateFolders, output: str
) -> DataFrame:
    """Render like :func:`run_render_job`, but identify templates by file name.

    Parameter sets reference templates by file name, so the names must be unique. Each repeat
    table is a separate file, as described in :func:`read_named_repeats`.
    """

    def read_templates() -> DataFrame:
        check_no_key_conflicts(
            read_whole_files(spark, inputs.templates).select("name", "path"), ["name"]
        )
        return read_documents(
            spark, inputs.templates, "template_name", key_of=lambda name: name
        )

    readers = [
        read_templates,
        partial(NAMED_PARAMETER_FILES.read, spark, inputs.parameters),
        partial(read_named_repeats, spark, inputs.repeats),
    ]
    return _render_files(spark, readers, "template_name", output)


def _render_files(
    spark: SparkSession,
    readers: Sequence[Callable[[], DataFrame]],
    key: str,
    output: str,
) -> DataFrame:
    """Render the lines, sets and repeat rows from ``readers``, identifying templates by ``key``."""
    with ScratchFolder(spark, "render") as scratch, publish_version(
        spark, output
    ) as version_path:

        def load(reader: Callable[[], DataFrame]) -> DataFrame:
            return scratch.store(reader().withColumnRenamed(key, "template_id"))

        def publish(name: str, build_df: Callable[[], DataFrame]) -> None:
            build_df().withColumnRenamed("template_id", key).write.parquet(
                f"{version_path}/{name}"
            )

        lines, param_sets, repeat_rows = run_concurrently(
            spark, (partial(load, reader) for reader in readers)
        )
        renderer = ScriptRenderer(lines, param_sets, repeat_rows, scratch)
        script_keys = param_sets.select(*SCRIPT_KEY)
        outputs = {
            "scripts": renderer.scripts,
            "malformed_repeats": renderer.marked.problems,
            "sets_without_template": partial(
                find_unmatched, script_keys, lines, ["template_id"]
            ),
        }
        run_concurrently(spark, (partial(publish, *item) for item in outputs.items()))
    return read_output(spark, output)


def read_output(spark: SparkSession, output: str, name: str = "scripts") -> DataFrame:
    """Read the scripts, or one of the reports, from the latest version in ``output``."""
    return spark.read.parquet(f"{latest_version_path(spark, output)}/{name}")


def export_scripts(scripts: DataFrame, folder: str) -> DataFrame:
    """Publish each script, including empty ones, as ``<set_id>.sql`` for file-based tools.

    Returns the ``set_id`` of every file, with its ``content`` read back from storage.
    """
    lines = scripts.selectExpr("set_id", "1 AS line_no", "script AS line_text")
    file_names = write_documents(lines, folder, "set_id", line_end="", extension="sql")
    files = file_names.join(
        read_whole_files(scripts.sparkSession, folder), "name", "left"
    )
    content = coalesce("content", lit(b"")).alias("content")
    return files.select(id_from_file_name(col("name")).alias("set_id"), content)


def render_one(
    spark: SparkSession,
    template_file: str,
    bindings: Sequence[tuple[str, str]],
    repeat_files: Sequence[str] = (),
    strict: bool = True,
) -> str:
    """Render a single hand-written template using the same rules as the batch job.

    ``repeat_files`` are tab-separated, with the placeholder names as their header; the first is
    repeat table 1. If ``strict``, a malformed repeat line or an unresolved placeholder
    raises :class:`TemplateError`.
    """
    raw_lines = re.split(r"\r?\n", read_text(spark, template_file))
    repeats = [
        (0, spec_no, row_no, list(row.items()))
        for spec_no, path in enumerate(repeat_files, 1)
        for row_no, row in enumerate(read_control_table(spark, path), 1)
    ]
    numbered_lines = [(0, line_no, line) for line_no, line in enumerate(raw_lines, 1)]
    lines = create_local_df(spark, numbered_lines, SCHEMAS["template_lines"])
    param_sets = create_local_df(spark, [(0, 0, list(bindings))], SCHEMAS["param_sets"])
    repeat_rows = create_local_df(spark, repeats, SCHEMAS["repeat_rows"])
    with ScratchFolder(spark, "render") as scratch:
        renderer = ScriptRenderer(lines, param_sets, repeat_rows, scratch)
        script = renderer.scripts().first().script
        if strict:
            malformed = renderer.marked.problems().collect()
            problems = [
                f"line {row.line_no}: {row.problem}" for row in sorted(malformed)
            ]
            unresolved = {match[0] for match in _UNRESOLVED_PATTERN.finditer(script)}
            problems += [f"unbound {marker}" for marker in sorted(unresolved)]
            if problems:
                raise TemplateError(f"{template_file}: {'; '.join(problems)}")
    return script
