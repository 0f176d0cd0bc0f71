"""Generate small random tables covering the edge cases the schemas allow.

All names and texts are synthetic, and the text is intentionally malformed.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stencilmart.sources.dataset import SCHEMAS

RUN_DATE = date(2025, 5, 1)
HOT_USER = 5_000_000_000
HOT_ITEM = 9_000_000_001
HOT_TEMPLATE = -7

EDGE_CASE_CHARACTERS = [
    *"'\"\\\t $#,.é🎈İ",
    "\N{NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "\N{KELVIN SIGN}",
    "\x85",
    "\x0b",
    "NA",
    "$1",
]
SQL_TOKENS = [
    ";",
    ";",
    ";",
    "'",
    '"',
    "--",
    "/*",
    "*/",
    "*",
    "/",
    "-",
    " ",
    "select 1234",
]
_PLACEHOLDERS = [
    "${a}",
    "${b}",
    "${c}",
    "${A}",
    "${n}",
    "${a.b}",
    "${}",
    "${",
    "}",
    "${a b}",
]
_REPEAT_OPEN_TAGS = [
    "<repeat order=1>",
    "${repeat order=1}",
    "${repeat order=2}",
    "<repeat order=002>",
    "${repeat order=${n}}",
    "<repeat order=99999999999999999999>",
    "<Repeat order=1>",
]
_REPEAT_CLOSE_TAGS = ["</repeat>", "${/repeat}"]
_SQL_PHRASES = [
    "create table ",
    "CREATE\tTABLE if not exists ",
    "create table if ",
    "drop table ",
    "drop table if exists ",
    "Insert,Into(",
    "update ",
    "delete from ",
    "delete ",
    "from ",
    "JOIN ",
]
_TABLE_NAMES = ["t1 ", "T1;", "t2;", "t2 ", "${a}.t3;", "t4 ", "İt;", ";", ""]
_VARIABLES = ["a", "b", "c", "A", "n", "a.b", "", "a b", "/repeat"]
INVALID_IDS = [None, "4\t", "5\n", "", "x", "1,2", "-3", "+2", "٣", "1" * 19]
_ATTRIBUTE_VALUES = [" 3 ", "007", "9" * 18, *INVALID_IDS]
_DAY_OFFSETS = [-92, -91, -90, -89, -40, -29, -28, -27, -21, -20, *range(-12, 9)]


class _RowGenerator(random.Random):
    def maybe(self, *values: object) -> object:
        return None if self.random() < 0.06 else self.choice(values)

    def text(self, tokens: Sequence[str], max_tokens: int) -> str:
        return "".join(self.choices(tokens, k=self.randint(0, max_tokens)))

    def user(self) -> int | None:
        return self.maybe(HOT_USER, self.randint(-10, 150), self.randint(-10, 150))

    def item(self) -> int | None:
        return self.maybe(HOT_ITEM, self.randint(1, 70), self.randint(1, 70))

    def category(self) -> int | None:
        return self.maybe(3, self.randint(1, 30), self.randint(1, 30))

    def day(self) -> date | None:
        return self.maybe(RUN_DATE + timedelta(days=self.choice(_DAY_OFFSETS)))

    def site(self) -> int | None:
        return self.maybe(0, 0, 0, 0, 100, 100, 7, 21, 42, 63, -1)

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.randint(-9, 4), microseconds=self.choice([-1, 0, 1])
        )
        return datetime(2025, 5, 1) + offset

    def campaign(self) -> tuple:
        name = self.maybe("Fair", "fair", "Fair ", "${concept}", "$1\t\\ ${user}", "")
        return name, self.maybe("é", "${date}"), self.maybe(RUN_DATE)

    def attribute(self) -> tuple:
        valid_id = str(self.randint(1, 14))
        kind = self.maybe(
            "leaf", "leaf", "leaf", " leaf ", "LEAF", "leaf\t", "brand", ""
        )
        return kind, self.maybe(valid_id, valid_id, self.choice(_ATTRIBUTE_VALUES))

    def bindings(self) -> list:
        def random_value() -> str | None:
            edge_case_text = self.text(
                [*EDGE_CASE_CHARACTERS, *_REPEAT_OPEN_TAGS, "\n", "\r", "\r\n"], 3
            )
            return self.maybe(
                "1", "2", self.text([*_PLACEHOLDERS, "x"], 3), edge_case_text
            )

        return [
            self.maybe((self.maybe(*_VARIABLES), random_value()))
            for _ in range(self.randint(0, 7))
        ]

    def line(self) -> str:
        mixed_tokens = [*SQL_TOKENS, *_PLACEHOLDERS, *EDGE_CASE_CHARACTERS]
        repeat_block = (
            self.choice(_REPEAT_OPEN_TAGS)
            + self.text(_PLACEHOLDERS, 3)
            + self.choice(_REPEAT_CLOSE_TAGS)
        )
        table_refs = "".join(
            self.choice(_SQL_PHRASES) + self.choice(_TABLE_NAMES) for _ in range(3)
        )
        repeat_line = (
            self.text(" \tx", 1)
            + repeat_block
            + self.text([" ", *_REPEAT_OPEN_TAGS, *_REPEAT_CLOSE_TAGS], 1)
        )
        return self.choice(
            [
                "",
                self.text(SQL_TOKENS, 5),
                self.text(mixed_tokens, 8),
                repeat_line,
                table_refs,
            ]
        )

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, with nulls, duplicates, boundary dates and a hot key in each event log."""
    gen = _RowGenerator(seed)
    campaigns = [gen.campaign() for _ in range(8)]
    ranks = [-1, 0, *range(1, 8), 10, 11, 20, 21, 65]
    line_counts = {
        HOT_TEMPLATE: 150,
        **{template: gen.randint(1, 14) for template in range(40)},
    }
    tables_allowing_duplicates = {
        "campaign_requests": [(*gen.campaign(), *gen.attribute()) for _ in range(50)],
        "work_queue": [
            (
                gen.maybe(*range(12), None),
                *gen.attribute(),
                "prob",
                None,
                gen.maybe(0, 0, 1, 2),
            )
            for _ in range(200)
        ]
        + [(1, "leaf", value, "prob", "v2", 0) for value in _ATTRIBUTE_VALUES],
        "related_categories": [
            (gen.randint(1, 12), gen.choice(ranks), *(gen.category() for _ in range(4)))
            for _ in range(130)
        ],
        "cohort_users": [(gen.user(),) for _ in range(300)],
        "listings": [(HOT_ITEM, 3, 0, RUN_DATE)] * 20
        + [(item, gen.category(), gen.site(), gen.day()) for item in range(1, 60)],
        "browses": [
            (
                gen.user(),
                gen.item(),
                gen.category(),
                gen.day(),
                gen.site(),
                gen.moment(),
            )
            for _ in range(2500)
        ],
        "bids": [
            (gen.user(), gen.item(), gen.day(), gen.site(), gen.day(), gen.moment())
            for _ in range(1200)
        ],
        "purchases": [
            (gen.user(), gen.category(), gen.day(), gen.site(), gen.moment())
            for _ in range(1500)
        ],
    }
    return {
        name: gen.with_copies(rows) for name, rows in tables_allowing_duplicates.items()
    } | {
        "campaign_batches": [
            (batch, name, concept, RUN_DATE - timedelta(days=9), day)
            for batch, (name, concept, day) in enumerate(campaigns + campaigns[:2])
        ],
        "template_lines": [(41, 1, ""), (41, 2, "")]
        + [
            (template, i + 1, gen.line())
            for template, n_lines in line_counts.items()
            for i in range(n_lines)
        ],
        "param_sets": [
            (
                key,
                gen.maybe(3, *gen.sample(range(-8, 44), 2)),
                gen.maybe(gen.bindings()),
            )
            for key in range(-5, 150)
        ],
        "repeat_rows": [
            (template, spec, row_number, gen.bindings())
            for template in [HOT_TEMPLATE, *range(28)]
            for spec in range(1, gen.randint(2, 3))
            for row_number in range(1, gen.randint(2, 12))
        ],
    }


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        random.Random(0).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
