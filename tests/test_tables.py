"""Tests for creating and modifying catalog tables, including failed and retried writes."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from stencilmart.operators.mutations import accumulate, delete_matching, upsert
from stencilmart.sources.folders import glob
from stencilmart.sources.tables import TableFamily, TableExistsError
from tests.support import assert_rows


def test_create_fails_if_table_exists(family, frame):
    df = frame("a int", (1,), (1,), (None,), (None,))
    assert_rows(family.table("all").create(df).read(), df)
    assert_rows(
        family.table("unique").create(df, distinct=True).read(), [(1,), (None,)]
    )
    with pytest.raises(TableExistsError):
        family.table("all").create(df)


def test_append_resolves_columns_by_position(family, frame):
    table = family.table("t").ensure("a int, b int")
    table.append(frame("b int, a int", (1, 2)))
    assert table.read().first().asDict() == {"a": 1, "b": 2}
    with pytest.raises(ValueError, match="2 columns"):
        table.append(frame("a int", (1,)))


@pytest.mark.parametrize("name", ["a b", "a.b", "a;drop", "`a`", "1a", "é", "a\n"])
def test_invalid_identifiers_are_rejected(spark, name):
    with pytest.raises(ValueError, match="plain name"):
        TableFamily(spark, name)
    with pytest.raises(ValueError, match="plain name"):
        TableFamily(spark, "fine", prefix=name)


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_failed_overwrite_preserves_existing_rows(family, frame, partition_by):
    df = frame("n int, part int", (1, 1), (2, 2))
    table = family.table("t").create(df, partition_by)
    overwrite = table.replace_partitions if partition_by else table.replace
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        overwrite(table.read().withColumn("n", expr("int(10 / (2 - n))")))
    assert_rows(table.read(), df)
    overwrite(table.read().withColumn("n", col("n") + 10))
    assert_rows(table.read(), [(11, 1), (12, 2)])


def test_only_specified_partitions_are_replaced(family, frame):
    special_char_value = "it's a/b=c%20\\"
    schema = "n int, part string"
    table = family.table("t").create(
        frame(schema, (1, "a"), (2, None), (3, special_char_value)), ["part"]
    )
    table.replace_partitions(
        frame(schema, (4, special_char_value), (5, "new")), also=[(None,), ("x y",)]
    )
    assert_rows(table.read(), [(1, "a"), (4, special_char_value), (5, "new")])
    assert_rows(
        table.read_partitions([(special_char_value,)]), [(4, special_char_value)]
    )
    assert family.table("t").partitions() == {
        ("a",),
        (None,),
        (special_char_value,),
        ("new",),
        ("x y",),
    }


def test_table_instance_deletes_only_files_it_wrote(family, frame, tmp_path):
    family.table("t").create(frame("n int", (1,)))
    reopened_table = family.table("t")
    reopened_table.replace(frame("n int", (2,))).replace(
        frame("n int", (3,))
    ).remove_superseded()
    [first_version] = reopened_table.stale_folders()
    assert_rows(reopened_table.read(), [(3,)])
    reopened_table.drop()
    assert not reopened_table.exists()
    assert glob(family.spark, f"{first_version}/..", "*") == [first_version]

    frame("n int", (1,)).write.parquet(str(tmp_path / "given"))
    family.table("given").attach(str(tmp_path / "given")).drop()
    assert list((tmp_path / "given").glob("*.parquet"))


@pytest.mark.usefixtures("either_join")
def test_upsert_and_delete_are_idempotent(family, frame):
    schema = "id int, n int, day date"
    day = date(2025, 5, 1)
    initial_df = frame(schema, (1, 1, None), (None, 2, None), (3, 3, day))
    table = family.table("t").create(initial_df, ["day"])
    for _ in range(2):
        upsert(table, frame(schema, (None, 20, None), (4, 4, None)), ["id", "day"])
        delete_matching(table, frame(schema, (3, None, day)), ["id", "day"])
        assert_rows(table.read(), [(1, 1, None), (None, 20, None), (4, 4, None)])


@pytest.mark.usefixtures("either_join")
def test_retrying_partial_increment_does_not_double_count(family, frame):
    table = family.table("t").ensure(
        "n bigint, last_increment bigint, id int, part int", ["part"]
    )
    changes_df = frame("id int, part int, n bigint", (1, 1, 5), (2, 2, 7))
    accumulate(
        table,
        changes_df.union(frame("id int, part int, n bigint", (3, 1, 1))),
        0,
        ["n"],
    )
    accumulate(table, changes_df.where("part = 1"), 1, ["n"])
    accumulate(table, changes_df, 1, ["n"])
    assert_rows(table.read().drop("part"), [(10, 1, 1), (14, 1, 2), (1, 0, 3)])
