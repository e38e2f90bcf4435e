"""Locate the input tables and read them with their declared schemas, in batch or streaming mode."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark import InheritableThread
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from creditclose.functions.periods import to_suffix
from creditclose.operators.conform import union_by_name
from creditclose.sources.casting import InputError, validate_casts, enforce_schema
from creditclose.sources.folders import Folder, PathLike
from creditclose.sources.schemas import CLOSE_INPUTS, REVIEW_LISTS, SCHEMAS

# A folder that holds ``<table>.parquet`` for every input, or a location or DataFrame per input.
InputData = PathLike | Mapping[str, PathLike | DataFrame]

# Placeholder for the MMddyy suffix in the location of a list stored as one table per month-end.
PERIOD_PLACEHOLDER = "{period}"

# By default Spark drops or shifts the fields of a malformed record, and a CSV scan with column
# pruning does not check a record's field count at all.
_STRICT_OPTIONS = {"mode": "FAILFAST"}
_STRICT_CSV_OPTIONS = {
    **_STRICT_OPTIONS,
    "columnPruning": "false",
    "enforceSchema": "false",
}
_MALFORMED_ERROR_PATTERN = re.compile(
    "MALFORMED_|Malformed records|INVALID_JSON|CSV header|in schema inference"
)

_FILE_FORMATS = {
    ".csv": {"format": "csv", "header": "true", "escape": '"', **_STRICT_CSV_OPTIONS},
    ".json": {"format": "json", **_STRICT_OPTIONS},
    ".orc": {"format": "orc"},
}


def get_input_locations(folder: PathLike) -> dict[str, str]:
    """Map each input table name to its Parquet path in a data folder."""
    return {name: f"{os.fspath(folder).rstrip('/')}/{name}.parquet" for name in SCHEMAS}


class Inputs:
    """A job's input tables, opened lazily on first access, e.g. ``inputs["loans"]``.

    A location containing a slash is a path, read as CSV, JSON or ORC based on its extension and
    otherwise as Parquet. Any other location is a catalog name such as ``ledger.loans``. Review
    lists may use their spreadsheet headers as column names, and may be stored as one table per
    month-end, such as ``reviews.afs_{period}``.
    """

    def __init__(self, spark: SparkSession, data: InputData):
        self.spark = spark
        locations = data if isinstance(data, Mapping) else get_input_locations(data)
        self._locations = {
            name: location if isinstance(location, DataFrame) else os.fspath(location)
            for name, location in locations.items()
        }
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return enforce_schema(self._stored(name), name, SCHEMAS[name])

    def open(self, names: Sequence[str] = CLOSE_INPUTS) -> Inputs:
        """Open tables eagerly and in parallel, as each blocks on file listing and schema inference.

        If a table cannot be opened, its error is deferred until the table is accessed.
        """

        def try_open(name: str) -> None:
            with suppress(InputError):
                self._stored(name)

        threads = [
            InheritableThread(try_open, args=[n])
            for n in names
            if n not in self._opened
        ]
        for thread in threads:
            thread.start()
        for thread in threads:
            thread.join()
        return self

    def check(
        self, names: Sequence[str] = CLOSE_INPUTS, as_of: date | None = None
    ) -> Inputs:
        """Fail fast with ``InputError`` on a missing table or column, malformed record or bad value.

        With ``as_of``, a list stored as one table per month-end must have a table for that month.
        """
        self.open(names)
        for name in names:
            df = self._stored(name)
            location = self._locations[name]
            if (
                isinstance(location, str)
                and _is_path(location)
                and "mode" in _file_format(location)
            ):
                with _translate_parse_errors(name, location):
                    df.write.format("noop").mode("append").save()
            validate_casts(df, name, SCHEMAS[name])
            if as_of and _is_per_period(location):
                _read(
                    self.spark,
                    name,
                    location.replace(PERIOD_PLACEHOLDER, to_suffix(as_of)),
                )
        return self

    def loaded_before(self, cutoff: datetime, names: Sequence[str]) -> Inputs:
        """Return a copy with the named tables filtered to rows loaded before ``cutoff``.

        Raises ``InputError`` if any row in those tables has a null ``loaded_at`` timestamp.
        """
        self.open(names)
        timestamps_df = union_by_name(
            self[name].select(lit(name).alias("name"), "loaded_at") for name in names
        )
        if (
            null_timestamp_rows := timestamps_df.filter(isnull("loaded_at"))
            .distinct()
            .collect()
        ):
            table_names = ", ".join(sorted(row.name for row in null_timestamp_rows))
            raise InputError(
                f"{table_names}: rows without loaded_at are neither early nor late"
            )
        is_before_cutoff = col("loaded_at") < lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        return self.replacing(
            **{name: self[name].filter(is_before_cutoff) for name in names}
        )

    def ignoring_stamps(self, names: Sequence[str]) -> Inputs:
        """Return a copy with ``loaded_at`` set to null in the named tables, adding it if absent."""
        null_timestamp = lit(None).cast("timestamp_ntz")
        new_inputs = self.open(names).replacing()
        for name in names:
            new_inputs._opened[name] = self._stored(name).withColumn(
                "loaded_at", null_timestamp
            )
        return new_inputs

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the named tables replaced by the given DataFrames."""
        new_inputs = Inputs(self.spark, {**self._locations, **tables})
        new_inputs._opened = {
            name: df for name, df in self._opened.items() if name not in tables
        }
        return new_inputs

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the table as a streaming DataFrame of its existing and newly arriving rows."""
        location = self._location(name)
        if isinstance(location, DataFrame) and location.isStreaming:
            return self[name]
        if isinstance(location, DataFrame) or _is_per_period(location):
            raise InputError(f"{name} must be one path, one catalog table or a stream")
        reader = self.spark.readStream.options(**options)
        if _is_path(location):
            schema = _read(self.spark, name, location).schema
            df = reader.load(
                _to_stream_path(self.spark, location),
                schema=schema,
                **_file_format(location),
            )
        else:
            df = reader.table(location)
        return enforce_schema(_rename_sheet_headers(df, name), name, SCHEMAS[name])

    def _location(self, name: str) -> str | DataFrame:
        if name not in self._locations:
            raise InputError(f"no location was given for {name}")
        return self._locations[name]

    def _stored(self, name: str) -> DataFrame:
        """Return the table with its declared column names but its source data types."""
        if name not in self._opened:
            location = self._location(name)
            if _is_per_period(location):
                df = _read_periods(self.spark, name, location)
            else:
                df = (
                    location
                    if isinstance(location, DataFrame)
                    else _read(self.spark, name, location)
                )
            self._opened[name] = _rename_sheet_headers(df, name)
        return self._opened[name]


def _read(spark: SparkSession, name: str, place: str) -> DataFrame:
    try:
        if _is_path(place):
            with _translate_parse_errors(name, place):
                return spark.read.load(place, **_file_format(place))
        return spark.table(place)
    except AnalysisException as error:
        raise InputError(
            f"{name} cannot be read from {place}: {error.getCondition()}"
        ) from error


@contextmanager
def _translate_parse_errors(name: str, place: str) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if not _MALFORMED_ERROR_PATTERN.search(str(error)):
            raise
        raise InputError(
            f"{name} has a line that cannot be parsed in {place}"
        ) from error


def _read_periods(spark: SparkSession, name: str, pattern: str) -> DataFrame:
    """Union all month-end tables of one list. Filtering on ``period_suffix`` prunes whole tables."""
    period_dfs = []
    for suffix in _list_periods(spark, pattern):
        df = _rename_sheet_headers(
            _read(spark, name, pattern.replace(PERIOD_PLACEHOLDER, suffix)), name
        )
        if "loaded_at" not in df.columns:
            df = df.withColumn("loaded_at", lit(None).cast("timestamp_ntz"))
        period_dfs.append(
            enforce_schema(
                df.withColumn("period_suffix", lit(suffix)), name, SCHEMAS[name]
            )
        )
    if not period_dfs:
        raise InputError(f"{name} cannot be read: nothing matches {pattern}")
    return union_by_name(period_dfs)


def _list_periods(spark: SparkSession, pattern: str) -> list[str]:
    if _is_path(pattern):
        parent, _, name_template = pattern.rstrip("/").rpartition("/")
        names = Folder(spark, parent).glob("*")
    else:
        database, _, name_template = pattern.rpartition(".")
        names = [table.name for table in spark.catalog.listTables(database or None)]
    name_regex = re.compile(
        "([0-9]{6})".join(map(re.escape, name_template.split(PERIOD_PLACEHOLDER))),
        re.IGNORECASE,
    )
    return sorted(match.group(1) for match in map(name_regex.fullmatch, names) if match)


def _rename_sheet_headers(df: DataFrame, name: str) -> DataFrame:
    """Rename a review list's spreadsheet headers to the declared column names."""
    existing_columns = {column.lower() for column in df.columns}
    renames = {
        header: column
        for review_list in REVIEW_LISTS
        for column, header in review_list.fields.values()
        if review_list.table == name and column not in existing_columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}" if Folder(spark, path).is_file() else path


def _file_format(path: str) -> dict[str, str]:
    return _FILE_FORMATS.get(
        os.path.splitext(path.rstrip("/"))[1].lower(), {"format": "parquet"}
    )


def _is_path(place: str) -> bool:
    return "/" in place


def _is_per_period(place: str | DataFrame) -> bool:
    return isinstance(place, str) and PERIOD_PLACEHOLDER in place
