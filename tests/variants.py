"""Generate edge-case variants of the sample tables: dirty data, skewed keys, frequent ties and empty inputs."""

import random
from pathlib import Path

from tallymill.operators.skew import HOT_KEY_ROWS
from tallymill.sources.schemas import SOURCE_COLUMNS
from tests.support import append_source_file, make_lookup, read_rows, write_sources

# Synthetic test values that are deliberately malformed or on a boundary.
_LISTS = [
    " ",
    ",",
    " null",
    "NuLl",
    "2,2, 2",
    " 1 4 ,,3",
    "02",
    "2,99,x",
    "1,2,3,4,5,6,9,10,13,14,15,18,23",
    "\t2",
]
_NUMBERS = ["1234567", "1.234", "-3", ".5", "7.", "5\n", "\t5", "٥", " null", "000000"]
_TIMES = [
    "2020-11-01 01:30:00",
    "2021-03-14 02:30:00",
    "2020-03-08 02:15:00.000001",
    "2020-01-31 23:59:59.999999",
]

EDGE_CASE_VALUES = {
    "exclusions": _LISTS,
    "extras": _LISTS,
    "order_time": _TIMES,
    "event_time": [
        *_TIMES,
        "2020-02-09 00:00:00",
        "2020-01-19 23:59:59.500000",
        "2021-01-06 12:00:00",
    ],
    "pickup_time": [
        "2021-03-14 02:45:00",
        "2020-02-30 10:00:00",
        "2020-07-01 24:00:00",
        "2020-07-01 10:00:60",
        "2020-07-01T10:00:00",
        "2020-7-1 10:00:00",
        "2020-07-01 10:00:00\n",
        "0000-01-01 00:00:00",
    ],
    "distance": [*_NUMBERS, " 999999.99  KM ", "3 k m", "km"],
    "duration": [*_NUMBERS, " 999999MINUTES ", "5 min", "5 minutess"],
    "week_date": [
        "1/1/20",
        "31/12/2018",
        "29/2/19",
        "29/2/2020",
        "1/6/70",
        "1/6/69",
        "1/6/020",
        " 1/6/20",
        "0/6/20",
    ],
    "segment": ["", "c", "F4", "c12", " C1", "X3", "NULL", "f2"],
    "platform": ["RETAIL", " Retail", "Kiosk"],
    "sales": [0, -7, 5 * 10**15],
    "txn_type": ["DEPOSIT", "deposit ", ""],
    "txn_date": ["2019-12-31", "2019-01-15", "2021-01-31"],
    "txn_amount": [0, -1, 2**40],
    "start_date": [
        "2019-01-31",
        "2020-01-31",
        "2020-02-29",
        "2020-12-31",
        "2016-02-29",
    ],
    "end_date": [
        "9999-12-31",
        "2020-01-31",
        "2020-02-28",
        "2020-02-29",
        "2019-06-30",
        "2202-01-01",
    ],
    "join_date": ["2021-01-01", "2020-12-31", "2017-01-01"],
    "plan_id": [0, 1, 2, 3, 4, -1],
    "event_type": [0, 3, 6],
    "qty": [0, -2, 10**6],
    "prod_id": ["", "C9758E", "loop"],
    "_month": ["00", "007", " 7", "13", "12", "7\n"],
    "_year": ["0999", "999", "10000", "2017", "2019 "],
    "index_value": ["0.00", "-0.08", "0.01"],
    "composition": ["9999999.99", "-1.00"],
}

_EDGE_CASE_LOOKUPS = [
    make_lookup(900, "Style", "Looped", code="loop", parent_id=901),
    make_lookup(901, "Division", "Around", parent_id=902),
    make_lookup(902, "Division", "And back", parent_id=901),
    make_lookup(
        903,
        "Campaign",
        "Backwards",
        start_date="2020-06-20 00:00:00",
        end_date="2020-06-01 00:00:00",
    ),
    make_lookup(904, "Campaign", "No end", start_date="2020-01-01 00:00:00"),
    make_lookup(
        905,
        "Campaign",
        "Evergreen",
        start_date="2019-12-31 00:00:00",
        end_date="2120-12-31 00:00:00",
    ),
    make_lookup(906, "Topping", "cheese", code="99"),
]

_LOW_CARDINALITY_VALUES = {
    "plan_id": [0, 1, 2, 3, 4],
    "event_type": [1, 1, 1, 2, 2, 2, 2, 2, 2, 3, 4, 5],
    "txn_amount": [-1, 0, 1, 2],
    "transactions": [0, 1, 8],
    "sales": [-1, 0, 1],
    "qty": [-1, 0, 1, 1],
    "price": ["0.50", "1.00"],
    "composition": ["0.01", "0.03"],
    "index_value": ["0.00", "0.08", "2.00"],
    "ranking": [1, 2],
    "percentile_ranking": ["0.00", "0.01", "0.02"],
}

HOT_COLUMNS = {
    "registrations": ["customer_id", "cookie_id"],
    "customer_orders": ["order_id", "customer_id"],
    "runner_orders": ["order_id", "runner_id"],
    "subscriptions": ["customer_id"],
    "customer_nodes": ["customer_id"],
    "customer_transactions": ["customer_id"],
    "weekly_sales": ["week_date", "region"],
    "web_events": ["visit_id", "cookie_id"],
    "retail_sales": ["txn_id", "prod_id"],
    "interest_metrics": ["interest_id"],
}


def damaged(sample_dir: Path, output_dir: Path, seed: int = 1) -> str:
    """Write the sample tables with injected nulls, edge-case values, duplicates and values copied between rows."""
    rng = random.Random(seed)
    tables = {"lookups": read_rows(sample_dir, "lookups") + _EDGE_CASE_LOOKUPS}
    for table in sorted(SOURCE_COLUMNS.keys() - tables.keys()):
        rows = read_rows(sample_dir, table)
        for row in rows:
            for column in [name for name in row if name != "id"]:
                random_value = rng.random()
                if random_value < 0.04:
                    row[column] = None
                elif random_value < 0.10:
                    row[column] = rng.choice(rows)[column]
                elif random_value < 0.22 and column in EDGE_CASE_VALUES:
                    row[column] = rng.choice(EDGE_CASE_VALUES[column])
        tables[table] = (
            rows
            if table == "interest_map"
            else rows + rng.sample(rows, len(rows) // 10)
        )
    return write_sources(output_dir, **tables)


def skewed(sample_dir: Path, output_dir: Path, seed: int = 1) -> str:
    """Write multi-file tables with many duplicate rows, skewing each key column toward one hot key and null."""
    rng = random.Random(seed)
    hot_keys = {}
    for table in SOURCE_COLUMNS:
        sample_rows = read_rows(sample_dir, table)
        if table not in HOT_COLUMNS:
            append_source_file(output_dir, table, sample_rows)
            continue
        non_null_row = next(row for row in sample_rows if None not in row.values())
        rows = sample_rows + [non_null_row] * (2 * HOT_KEY_ROWS + 1)
        for column in HOT_COLUMNS[table]:
            for value in (hot_keys.setdefault(column, non_null_row[column]), None):
                rows += [
                    row | {column: value}
                    for row in rng.choices(sample_rows, k=HOT_KEY_ROWS + 200)
                ]
        rng.shuffle(rows)
        for file_index in range(3):
            append_source_file(output_dir, table, rows[file_index::3])
    return str(output_dir)


def tied(sample_dir: Path, output_dir: Path, seed: int = 1, num_rows: int = 400) -> str:
    """Write tables with low-cardinality columns to force frequent ties in counts, ranks, dates and rounding."""
    rng = random.Random(seed)
    tables = {table: read_rows(sample_dir, table) for table in SOURCE_COLUMNS}
    values_by_column = dict(_LOW_CARDINALITY_VALUES)
    for table in HOT_COLUMNS:
        for column in SOURCE_COLUMNS[table]:
            sample_size = (
                25
                if column in HOT_COLUMNS[table][:1]
                else 9 if column == "_month" else 5
            )
            values_by_column.setdefault(
                column, [row[column] for row in rng.sample(tables[table], sample_size)]
            )
        value_pools = {
            column: [*values_by_column[column] * 4, None]
            for column in SOURCE_COLUMNS[table]
        }
        tables[table] = [
            {column: rng.choice(pool) for column, pool in value_pools.items()}
            for _ in range(num_rows)
        ]
    return write_sources(output_dir, **tables)


def empty(output_dir: Path) -> str:
    return write_sources(output_dir, **dict.fromkeys(SOURCE_COLUMNS, ()))
