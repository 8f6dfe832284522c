"""Build a fuzzed copy of a snapshot. The injected edge-case values are synthetic and most are deliberately invalid."""

import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt import schemas
from forecourt.sources.snapshot import TABLE_SCHEMAS

MISSING_VALUES = [None, "", "None", "nan"]
EDGE_CASE_STRINGS = [
    *MISSING_VALUES,
    " ",
    " None",
    "NaN",
    "null",
    "É",
    "😀",
    "\uffee",
    'a"b',
    "a,b",
    "a\\",
    "a'",
    "x\ny",
    "x\r\ny",
]
EDGE_CASE_NUMERIC_STRINGS = [
    "-",
    "+5",
    " 12 ",
    "5\n",
    "1,2,3",
    "1 000",
    "007",
    "1e3",
    "1.",
    "0x1F",
    "5f",
    "Infinity",
    "9" * 25,
]
MALFORMED_FIELD_VALUES = [
    "L",
    "1.L5",
    "kkmm",
    "5km km",
    "NCT 2023",
    "NCTxx 123",
    "-1 Owner",
    "-01 Owners",
    "Updated:",
    "P.O.A ",
]
EDGE_CASE_DATE_STRINGS = [
    "",
    "nan",
    "2022-9-13",
    "2022-09-13 ",
    "2022-02-29",
    "2020-02-29",
    "2022-10-06",
    "2022-10-07",
    "a=b/c%20",
]
BOUNDARY_TIMESTAMPS = [
    datetime(2022, 9, 1),
    datetime(2022, 10, 3),
    datetime(2022, 10, 3, 0, 0, 0, 1),
    datetime(1969, 12, 31),
]
EDGE_CASE_FOLD_VALUES = [
    [],
    [None],
    [math.nan, 1.0],
    [0.0],
    [0.5, -0.5],
    [1.0, 2.0],
    [-1e-12],
]
MARKUP_FRAGMENTS = [
    "\u00a0",
    "\u2003\n",
    "\u200b",
    "\x85",
    "</div>",
    "</span>",
    "é ",
    "Other",
    "$1",
    "\\",
]

# Maps each table to (columns, values) pairs. The values are injected into random cells of those columns.
REPLACEMENTS = {
    "listings": [
        (
            ["dealer", "make", "model", "nct_month", *schemas.CATEGORICAL_FEATURES],
            EDGE_CASE_STRINGS,
        ),
        (
            ["vehicle_year", "nct_year"],
            [None, math.nan, 2022.0, 2021.0, 2020.5, 1998.0, 1997.0, -5.0],
        ),
        (
            ["mileage", "engine", "doors", "mpg", "owners", "tax"],
            [None, math.nan, 0.0, -0.0, -1.0, 1e9, 5000.0],
        ),
        (["price"], [None, math.nan, 0.0, -5.0, 0.01, 1.0, 1e9]),
        (["download_date"], [date(1999, 12, 31), date(2022, 9, 4), date(2022, 9, 13)]),
    ],
    "raw_listings": [
        (
            schemas.PAGE_FIELDS[1:],
            [
                *MISSING_VALUES,
                " ",
                "a  b\tc",
                *EDGE_CASE_NUMERIC_STRINGS,
                *MALFORMED_FIELD_VALUES,
            ],
        ),
        (["download_date"], EDGE_CASE_DATE_STRINGS),
    ],
    "fetch_log": [
        (["hit_firewall", "page_exists"], [True, False]),
        (["script_start_ts"], BOUNDARY_TIMESTAMPS),
    ],
    "price_requests": [
        (
            schemas.REQUEST_FIELDS.names,
            [
                *EDGE_CASE_STRINGS,
                *EDGE_CASE_NUMERIC_STRINGS,
                "1e400",
                "\u00a05",
                "５",
                "-.5",
            ],
        )
    ],
    "test_results": [
        (
            ["folder"],
            [
                "",
                "a_b",
                "a_b_2022092",
                "__202209200000",
                "é_b_202209200000",
                "a_b_202209100000",
            ],
        ),
        (["make", "model"], EDGE_CASE_STRINGS),
    ],
    "cv_results": [
        (["train_scores", "test_scores"], EDGE_CASE_FOLD_VALUES),
        (schemas.PARAMETER_COLUMNS, [None, 0.0, 1.0]),
    ],
}
REPLACEMENT_RATE = 0.04

# These tables are padded with duplicates of a single row, which then make up a third of all rows.
TABLES_WITH_DUPLICATES = (
    "raw_listings",
    "fetch_log",
    "page_responses",
    "price_requests",
    "test_results",
)


def write_fuzzed_snapshot(snapshot_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    for table_name in TABLE_SCHEMAS:
        table = pq.read_table(Path(snapshot_dir, f"{table_name}.parquet"))
        rows = [
            _fuzz_row(table_name, row, rng)
            for row in _deduplicate(table_name, table.to_pylist())
        ]
        rows = _deduplicate(table_name, rows)
        if table_name in TABLES_WITH_DUPLICATES:
            rows += rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )


def _deduplicate(table_name: str, rows: list[dict]) -> list[dict]:
    """Keep one row per key. Only the listings key is fuzzed; in other tables, equal keys imply exact duplicates."""
    key = (
        (lambda row: (row["page_id"], row["download_date"]))
        if table_name == "listings"
        else repr
    )
    return list({key(row): row for row in rows}.values())


def _fuzz_row(table_name: str, row: dict, rng: random.Random) -> dict:
    for columns, values in REPLACEMENTS.get(table_name, []):
        row |= {
            column: rng.choice(values)
            for column in columns
            if rng.random() < REPLACEMENT_RATE
        }
    if row.get("html") and rng.random() < 0.5:
        parts = row["html"].split("<")
        parts[rng.randrange(len(parts))] += rng.choice(MARKUP_FRAGMENTS)
        row["html"] = "<".join(parts)
    if row.get("file_text") and rng.random() < 0.25:
        row["file_text"] = row["file_text"][: rng.randrange(len(row["file_text"]))]
    return row
