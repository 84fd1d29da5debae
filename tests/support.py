"""Building small inputs and comparing results."""

import csv
import json
import math
import uuid
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fibershift.sinks.rehearsal import accept_all
from fibershift.sinks.transport import RestTransport
from fibershift.sources.schemas import TABLES

START_TIME = datetime(2024, 3, 13, 23, 30, tzinfo=timezone.utc)
PHYSICAL_TABLE_NAMES = sorted(
    {table.stacked_in or name for name, table in TABLES.items()}
)


@cache
def file_schema(file):
    columns = {} if file in TABLES else {"kind": "string"}
    for name, table in TABLES.items():
        if file in (name, table.stacked_in):
            columns |= table.columns
    return pa.schema(
        {name: _to_arrow_type(sql_type) for name, sql_type in columns.items()}
    )


def _to_arrow_type(sql_type):
    outer, _, inner = sql_type.removesuffix(">").partition("<")
    if outer == "array":
        return pa.list_(_to_arrow_type(inner))
    if outer == "struct":
        fields = []
        for piece in inner.split(","):
            if fields and fields[-1].count("<") > fields[-1].count(">"):
                fields[-1] += f",{piece}"
            else:
                fields.append(piece)
        return pa.struct(
            {
                name: _to_arrow_type(rest)
                for name, _, rest in (field.partition(":") for field in fields)
            }
        )
    spelt_otherwise = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    return (
        spelt_otherwise[outer] if outer in spelt_otherwise else pa.type_for_alias(outer)
    )


def append_parquet_file(folder, file, rows):
    """Let one more Parquet file arrive in a table's folder."""
    table = Path(folder) / f"{file}.parquet"
    table.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, file_schema(file)),
        table / f"{len(list(table.iterdir())):04d}.parquet",
    )


def write_tables(folder, **tables):
    """Write rows, given as dicts, in the stacked layout. Left-out columns are null and ``pos`` counts up."""
    files = {file: [] for file in PHYSICAL_TABLE_NAMES}
    for name, rows in tables.items():
        stack = files[TABLES[name].stacked_in or name]
        stack += [
            {"kind": name, "pos": len(stack) + place, **row}
            for place, row in enumerate(rows)
        ]
    for file, rows in files.items():
        append_parquet_file(folder, file, rows)
    return str(folder)


def make_api_call(call_id, minute=0, **fields):
    """A logged call: by default an accepted post of an ONU."""
    time = START_TIME + timedelta(minutes=minute)
    defaults = {
        "run_id": 1,
        "sent_at": time,
        "logged_at": time,
        "method": "POST",
        "resource": "onus",
        "status": 201,
    }
    return {"call_id": call_id, **defaults, **fields}


def query(data_dir, sql):
    """Run DuckDB SQL over a data folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(table):
    """The rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = table if isinstance(table, pa.Table) else table.toArrow()

    def sortable(value):
        return value is not None, (
            str(value) if isinstance(value, (list, dict)) else value
        )

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: tuple(map(sortable, row)),
    )


def assert_same_table(actual, expected):
    def layout(table):
        return [
            (
                field.name,
                "timestamp" if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        ]

    assert layout(actual) == layout(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows(actual), rows(expected)):
        if got != wanted:
            assert got == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in wanted
            )


def read_csv(folder):
    """The header and the sorted records of a report, as an independent parser sees them."""
    headers, records = set(), []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        headers.add(tuple(header))
        records += lines
    (header,) = headers
    return list(header), sorted(records)


def read_log(out, section):
    """The entries of one section, from all logs in an output folder."""
    paths = (Path(out) / "logs").glob(f"*/section={section}/**/*.json")
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def haversine_metres(first, second):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (first, second)
    )
    north = math.sin((lat_b - lat_a) / 2)
    east = math.sin((lon_b - lon_a) / 2)
    haversine = north**2 + math.cos(lat_a) * math.cos(lat_b) * east**2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, haversine)))


def find_connected_components(nodes, edges):
    """The connected groups of a small graph, as a set of frozen sets."""
    group = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in group[a]:
            merged = group[a] | group[b]
            group.update(dict.fromkeys(merged, merged))
    return set(group.values())


class RequestRecorder:
    """Notes in files every request that reaches a sender, whichever Python worker makes it."""

    def __init__(self, folder):
        self.folder = Path(folder) / "wire"
        self.folder.mkdir()
        self.seen = set()

    def transport(self, answer=accept_all, concurrency=2, **options):
        folder = self.folder

        def sender(request):
            (folder / uuid.uuid4().hex).write_text(json.dumps(request._asdict()))
            return answer(request)

        return RestTransport(sender, concurrency, **options)

    def requests(self):
        """The requests made since the last look, in the order of their keys."""
        new = set(self.folder.iterdir()) - self.seen
        self.seen |= new
        return sorted(
            (json.loads(path.read_text()) for path in new),
            key=lambda request: (request["key"], str(request)),
        )

    def documents(self):
        return [json.loads(request["body"]) for request in self.requests()]
