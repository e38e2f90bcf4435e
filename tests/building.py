"""Builders for small input tables. All loans, ids and reviews in the tests are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from creditclose.sources.schemas import REVIEW_LISTS, SCHEMAS

LOADED_AT = datetime(2018, 1, 2, 3, 0)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,4)": pa.decimal128(9, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_loan(
    account_id: str | None, formatted_id: str | None = None, **overrides: object
) -> dict:
    """Build an open mortgage record for the default month-end."""
    return {
        "date_key": 20171231,
        "source_code": "ML",
        "account_id": account_id,
        "formatted_id": formatted_id,
        "category": "Single Family Mtgs 1-4 Units",
        "orig_balance": Decimal(1000),
        "curr_fico": 700,
        "lien_position": 1,
        "orig_date": date(2015, 6, 1),
        "loan_status": "OPEN",
        "loaded_at": LOADED_AT,
    } | overrides


def review(
    code: str,
    account_id: str | None,
    ltv=None,
    orig_score=None,
    curr_score=None,
    status="Y",
    **overrides: object,
) -> dict:
    """Build a record on review list ``code`` for the default month-end."""
    return {
        "source_code": code,
        "account_id": account_id,
        "formatted_id": None if code == "AFS" else account_id,
        "orig_ltv": ltv,
        "orig_fico": orig_score,
        "curr_fico": curr_score,
        "check_status": status,
        "period_suffix": "123117",
        "loaded_at": LOADED_AT,
    } | overrides


def make_review_tables(*reviews: dict) -> dict[str, list[dict]]:
    """Split review records into the three review tables, mapping fields to each table's columns."""
    return {
        review_list.table: [
            record
            | {column: record[field] for field, column in review_list.columns.items()}
            for record in reviews
            if record["source_code"] == review_list.code
        ]
        for review_list in REVIEW_LISTS
    }


def make_sheet(
    sheet_id: int, content: str | None, list_code: str = "ML", **overrides: object
) -> dict:
    return {
        "sheet_id": sheet_id,
        "list_code": list_code,
        "period_suffix": "013118",
        "received_at": LOADED_AT,
        "content": content,
    } | overrides


def write_tables(data_dir: Path, **rows_by_table: list) -> Path:
    """Append one Parquet file to every input table in ``data_dir``; omitted tables get an empty file."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return data_dir


def make_dataframe(spark: SparkSession, rows: list, **schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, with the schema given as ``name="type"``."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def _to_arrow_table(rows: list, schema: dict[str, str]) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))
