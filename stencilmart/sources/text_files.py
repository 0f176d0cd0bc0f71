"""Write documents as UTF-8 text files, one per document, and read them back as numbered lines."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

from stencilmart.operators.documents import exclusive_running_sum
from stencilmart.session import pickle_module_by_value, target_task_count
from stencilmart.sources.folders import (
    ScratchFolder,
    latest_version_path,
    publish_version,
    resolve_path,
    write_text,
)

pickle_module_by_value(__name__)

WHOLE_FILE_BYTES = 4 * 1024 * 1024
"""Files up to this size are read whole; larger ones are split across tasks."""

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_BEGUN = "_BEGUN"


def _iter_file_buffers(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Pair each file name in a sorted batch with the contiguous buffer holding its rows' text."""
    names = pc.run_end_encode(batch["name"])
    texts = batch["text"].cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset + np.append(0, names.run_ends)
    ].tolist()
    buffers = ((data or b"")[start:end] for start, end in zip(bounds, bounds[1:]))
    return zip(names.values.to_pylist(), buffers)


def _write_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted ``(name, text)`` rows to this task's subfolder and yield the file names.

    Each file is written to a temporary path and renamed when complete, so task retries are safe.
    """
    fs, root = FileSystem.from_uri(uri)
    if not fs.get_file_info(f"{root}/{_BEGUN}").is_file:
        raise OSError(f"{uri} is not shared with the executors")
    folder = f"{root}/part-{TaskContext.get().partitionId():05d}"
    file_names = []
    fs.create_dir(folder)
    for name, chunks in groupby(
        (chunk for batch in batches for chunk in _iter_file_buffers(batch)),
        itemgetter(0),
    ):
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            file.writelines(data for _, data in chunks)
        fs.move(temp_path, f"{folder}/{name}")
        file_names.append(name)
    yield pa.record_batch({"name": pa.array(file_names, pa.string())})


def write_files(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``(name, line_no, text)`` rows as one file per name and return each ``name``.

    Previous output is replaced. Rows are sorted and streamed to their file, and empty text produces
    an empty file. Spark's built-in writers cannot set file names, so tasks write through Arrow
    filesystems: a mounted folder, HDFS, S3, GCS or Azure. The job fails if the folder is not
    visible to a task.
    """
    spark, name = df.sparkSession, col("name")
    name_error = raise_error(concat(lit("not a plain file name: "), name))
    valid_name = (
        when(name.rlike(r"\A[^._/][^/]*\z"), name).otherwise(name_error).alias("name")
    )
    sorted_df = df.repartition(target_task_count(spark), name).sortWithinPartitions(
        name, "line_no"
    )
    with publish_version(spark, folder) as version_path:
        write_text(spark, f"{version_path}/{_BEGUN}", "")
        uri = quote(
            resolve_path(spark, version_path).replace("s3a://", "s3://", 1), safe=":/@"
        )
        write_partition = partial(_write_files, uri)
        names = sorted_df.select(valid_name, "text").mapInArrow(
            write_partition, "name string"
        )
        return ScratchFolder(spark, "file_names").store(names)


def write_documents(
    lines: DataFrame,
    folder: str,
    key: str,
    line_end: Column | str = "\n",
    extension: str = "txt",
) -> DataFrame:
    """Write ``(key, line_no, line_text)`` as ``<id>.<extension>`` files via :func:`write_files`."""
    name = concat(col(key).cast("string"), lit(f".{extension}")).alias("name")
    text = concat("line_text", lit(line_end)).alias("text")
    return write_files(lines.select(name, "line_no", text), folder)


def id_from_file_name(name: Column) -> Column:
    """Extract the id from a file name such as ``7.sql``. Any other format fails the query."""
    id_error = raise_error(concat(lit("no id in the file name "), name))
    return coalesce(
        regexp_extract(name, r"\A(-?\d+)\.\w+\z", 1).try_cast("bigint"), id_error
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the non-empty files in a folder as ``(name, path, content)``."""
    files = spark.read.load(
        latest_version_path(spark, folder), "binaryFile", recursiveFileLookup=True
    )
    name = _file_name_from_uri("_metadata.file_path").alias("name")
    return files.select(name, "path", "content").coalesce(target_task_count(spark))


def read_documents(
    spark: SparkSession,
    folder: str,
    key: str,
    key_of: Callable[[Column], Column] = id_from_file_name,
) -> DataFrame:
    """Read a folder of text files as ``(key, line_no, line_text)``, with lines numbered from 1.

    Files are found recursively, and ``key_of`` derives the key from the file name. Empty lines are
    kept. A carriage return before a line feed or at the end of a file is part of the line ending.
    """
    path = latest_version_path(spark, folder)
    is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
    key_col = key_of(_file_name_from_uri("file")).alias(key)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    lines = _lines_of_whole_files(files.where(is_small), key_col).coalesce(
        target_task_count(spark)
    )
    if files.where(~is_small).isEmpty():
        return lines
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.unionByName(_lines_of_split_files(raw_lines.where(~is_small), key_col))


def _file_name_from_uri(uri: str) -> Column:
    return expr(f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))")


def _lines_of_whole_files(files: DataFrame, key_col: Column) -> DataFrame:
    texts = files.selectExpr("_metadata.file_path AS file", "string(content) AS text")
    terminated_text = r"if(endswith(text, '\n'), text, text || '\n')"
    parts = expr(rf"split(replace({terminated_text}, '\r\n', '\n'), '\n') AS parts")
    lines = expr("slice(parts, 1, size(parts) - 1)")
    numbered = texts.select(key_col, parts).select("*", posexplode(lines)).drop("parts")
    return numbered.selectExpr(
        "* EXCEPT (pos, col)", "pos + 1 AS line_no", "col AS line_text"
    )


def _lines_of_split_files(rows: DataFrame, key_col: Column) -> DataFrame:
    """Number the lines within each file split, offset by the line count of preceding splits."""
    split_keys = ["file", "start"]
    rows = rows.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_size AS size",
        "value",
    )
    splits = rows.groupBy(*split_keys, "size").agg(
        count("*").alias("lines"), F.sum(octet_length("value") + 1).alias("bytes")
    )
    # The text reader strips the byte order mark, so detect it from bytes no line accounts for.
    has_bom = F.sum("bytes").over(Window.partitionBy("file")) < col("size")
    splits = splits.select(
        *split_keys,
        exclusive_running_sum("lines", ["file"], "start").alias("before"),
        has_bom.alias("had_mark"),
    )
    split_line_no = row_number().over(
        Window.partitionBy(*split_keys).orderBy("arrival")
    )
    numbered = rows.withColumn("arrival", monotonically_increasing_id()).join(
        splits, split_keys
    )
    numbered = numbered.withColumn(
        "line_no", (col("before") + split_line_no).cast("int")
    )
    bom = when(expr("had_mark AND line_no = 1"), _BYTE_ORDER_MARK).otherwise("")
    text = concat(bom, regexp_replace("value", r"\r\z", ""))
    return numbered.select(key_col, "line_no", text.alias("line_text"))
