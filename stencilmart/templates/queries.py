"""Predefined template queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stencilmart.operators.documents import assemble_documents
from stencilmart.sources.dataset import load_folder_tables
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import TableFamily
from stencilmart.templates import checks, lineage, statements
from stencilmart.templates.conflicts import find_conflict_groups
from stencilmart.templates.files import PARAMETER_FILES
from stencilmart.templates.job import TemplateFolders, export_scripts, run_render_job
from stencilmart.templates.levels import compute_run_levels
from stencilmart.templates.nesting import resolve_parameters
from stencilmart.templates.rendering import ScriptRenderer, fill_lines
from stencilmart.templates.repeats import RepeatLines, get_non_repeat_lines


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_folder_tables(spark, sf_dir)["template_lines"]


def _build_renderer(spark: SparkSession, sf_dir: str) -> ScriptRenderer:
    tables = load_folder_tables(spark, sf_dir)
    return ScriptRenderer(
        tables["template_lines"], tables["param_sets"], tables["repeat_rows"]
    )


def render_scripts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export templates, parameters and repeat tables as files, and render one script per set."""
    root = ScratchFolder(spark, "render_job").path
    inputs = TemplateFolders.under(root)
    inputs.export(load_folder_tables(spark, sf_dir))
    return run_render_job(spark, inputs, f"{root}/output")


def export_script_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each rendered script to its own file and return each file's size and checksum."""
    output_dir = ScratchFolder(spark, "script_files").path
    return export_scripts(
        _build_renderer(spark, sf_dir).scripts(), output_dir
    ).selectExpr(
        "set_id", "bigint(length(content)) AS bytes", "sha2(content, 256) AS sha256"
    )


def fill_placeholders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill the placeholders in every template line, once per parameter set of that template."""
    tables = load_folder_tables(spark, sf_dir)
    return fill_lines(tables["template_lines"], tables["param_sets"]).drop(
        "template_id"
    )


def expand_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand the repeat lines in the raw templates and record malformed ones in a table."""
    tables = load_folder_tables(spark, sf_dir)
    repeat_lines = RepeatLines(tables["template_lines"], tables["repeat_rows"])
    TableFamily.scratch(spark, "expansion").table("malformed_repeats").create(
        repeat_lines.problems()
    )
    return repeat_lines.expanded().unionByName(
        get_non_repeat_lines(tables["template_lines"])
    )


def assemble_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each template's non-empty lines into a script, with line and character counts."""
    return assemble_documents(_lines(spark, sf_dir), ["template_id"]).selectExpr(
        "template_id",
        "text AS script",
        "line_count",
        "bigint(length(text)) AS char_count",
    )


def split_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the templates on every semicolon, dropping short fragments."""
    return statements.split_on_semicolons(_lines(spark, sf_dir), ["template_id"])


def split_statements_quoted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the templates into statements, ignoring semicolons inside quotes and comments."""
    return statements.split_runnable_statements(_lines(spark, sf_dir), ["template_id"])


def read_param_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the parameter sets through TSV files and return their entries unchanged."""
    params_dir = ScratchFolder(spark, "parameters").path
    PARAMETER_FILES.write(load_folder_tables(spark, sf_dir)["param_sets"], params_dir)
    records = PARAMETER_FILES.read_records(spark, params_dir)
    return records.where("entry_no IS NOT NULL").drop("template_id")


def unbound_placeholders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the unresolved placeholders in each rendered script."""
    return checks.find_unresolved_placeholders(
        _build_renderer(spark, sf_dir).passages()
    )


def unused_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find parameter entries that have no effect on their script, with the reason for each."""
    tables = load_folder_tables(spark, sf_dir)
    return checks.find_unused_parameters(tables["template_lines"], tables["param_sets"])


def repeat_block_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find repeat lines in the raw templates that would lose text when expanded."""
    tables = load_folder_tables(spark, sf_dir)
    return RepeatLines(tables["template_lines"], tables["repeat_rows"]).problems()


def check_script_structure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check scripts for unclosed quotes or comments, unmatched parentheses and leftover markers."""
    passages = ScratchFolder(spark, "rendered").store(
        _build_renderer(spark, sf_dir).passages()
    )
    return checks.find_structural_problems(passages)


def script_conflict_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group rendered scripts that share a written table and therefore must run sequentially."""
    scratch = ScratchFolder(spark, "conflicts")
    return find_conflict_groups(
        scratch.store(_build_renderer(spark, sf_dir).passages()), scratch
    )


def resolve_nested_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each parameter's references to other parameters, or flag it as cyclic."""
    return resolve_parameters(load_folder_tables(spark, sf_dir)["param_sets"])


def script_table_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the tables that each template statement creates, modifies, reads or drops."""
    return lineage.extract_table_actions(_lines(spark, sf_dir))


def staging_cleanup_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tables that a template fails to clean up, or drops without creating."""
    return lineage.find_cleanup_problems(script_table_lineage(spark, sf_dir))


def statement_run_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each statement's level in the dependency graph and its number of dependencies."""
    return compute_run_levels(script_table_lineage(spark, sf_dir))
