"""CSV and folder sources of the exports.

The exports are header CSV files in which every column is text. Values are read exactly as
written: no type inference, no trimming; an empty cell reads as NULL, a quoted empty text as itself. Spark splits a CSV file
between tasks only if no quoted cell spans lines, so files are first looked through for such cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from effortlens.sources.tables import MissingColumnsError

# Encoding of the issue export and its four lookups.
EXPORT_ENCODING = "GBK"
# What the reader takes an empty cell for on its way to NULL, so that a quoted empty text stays a text.
NO_CELL = "\u0001"
# Files whose schemas are read at the same time.
SCHEMA_READS = 8
# Spark 4 accepts only a few charsets for CSV unless this setting admits all Java charsets.
JAVA_CHARSETS_SETTING = "spark.sql.legacy.javaCharsets"


def allow_java_charsets(spark: SparkSession) -> None:
    """Admit Java charsets such as GBK for CSV reads and writes in this session.

    The setting is read when a read or write runs, so it is left on.
    """
    spark.conf.set(JAVA_CHARSETS_SETTING, "true")


def csv_options(encoding: str = "UTF-8", cells_span_lines: bool = True) -> dict[str, str]:
    """Reader and writer options for all-text header CSV in ``encoding``."""
    return {
        "header": "true",
        "inferSchema": "false",
        "encoding": encoding,
        "multiLine": str(cells_span_lines).lower(),
        "escape": '"',
        "nullValue": NO_CELL,
        "mode": "FAILFAST",
    }


def _is_plain(encoding: str) -> bool:
    """Whether Spark reads CSV in ``encoding`` without further settings."""
    return encoding.upper().replace("-", "") in ("UTF8", "USASCII", "ISO88591", "UTF16")


def cells_span_lines(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8") -> bool:
    """Whether a quoted cell of the files holds a line break: some line then has an odd number of quotes.

    The lines are counted as bytes by many tasks. In UTF-8, GBK and single-byte encodings, the bytes
    of a quote and a line feed occur in no other character; files in UTF-16 are taken to hold such cells.
    """
    if encoding.upper().startswith("UTF-16") or encoding.upper().startswith("UTF16"):
        return True
    quotes = "octet_length(value) - octet_length(replace(value, '\"', ''))"
    # A file that ends its lines with carriage returns alone is one line here.
    broken = f"({quotes}) % 2 = 1 OR instr(value, '\\r') > 0"
    return not spark.read.option("lineSep", "\n").text(paths).selectExpr("rtrim('\r', value) AS value").filter(broken).isEmpty()


def csv_scan(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8", multi_line: bool | None = None) -> DataFrame:
    """Header CSV files as a table of text columns named by the header.

    ``multi_line`` says whether quoted cells may hold line breaks; if it is not given, the files are
    looked through. Without such cells a large file is read by several tasks.
    """
    if not _is_plain(encoding):
        allow_java_charsets(spark)
    if multi_line is None:
        multi_line = cells_span_lines(spark, path, encoding)
    return spark.read.options(**csv_options(encoding, multi_line)).csv(path)


def csv_scan_gbk(spark: SparkSession, path: str) -> DataFrame:
    """A GBK-encoded header CSV file or folder, as the report inputs are delivered."""
    return csv_scan(spark, path, EXPORT_ENCODING)


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV in ``encoding``; by default fail if ``path`` exists."""
    if not _is_plain(encoding):
        allow_java_charsets(df.sparkSession)
    keep_blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    options = keep_blanks | {k: v for k, v in csv_options(encoding).items() if k not in ("inferSchema", "multiLine", "mode", "nullValue")}
    df.write.mode(mode).options(**options).csv(path)


def named_table_scan(
    spark: SparkSession,
    name: str,
    locations: Mapping[str, str],
    file_format: str = "parquet",
    encoding: str = EXPORT_ENCODING,
    required: Sequence[str] = (),
) -> DataFrame:
    """Every file in the folder of logical table ``name`` whose file name starts with ``name``.

    ``locations`` maps logical names to folders; a name not in it is read as a path. Files
    are header CSV (all text, in ``encoding``) or Parquet (stored types), stacked as one
    table by column name, so rows repeated across files appear once per file. A column that
    some files lack is NULL there; a file that lacks a ``required`` one fails the read by name.
    """
    if name not in locations:
        return _read(spark, name, file_format, encoding, required)
    # The pattern finds files as well as folders of part files.
    return _read(spark, f"{locations[name].rstrip('/')}/{name}*", file_format, encoding, required)


def _read(spark: SparkSession, path: str, file_format: str, encoding: str, required: Sequence[str] = ()) -> DataFrame:
    if file_format == "parquet":
        if required:
            _check_parquet_files(spark, path, required)
        return spark.read.option("mergeSchema", "true").parquet(path)
    if file_format != "csv":
        raise ValueError(f"unknown file format {file_format!r}; expected 'parquet' or 'csv'")
    # Spark binds CSV columns by position, so files are read together only if their headers agree.
    by_header: dict[tuple[str, ...], list[str]] = {}
    for row in spark.read.format("binaryFile").load(path).select("path").orderBy("path").toLocalIterator():
        header = tuple(csv_scan(spark, row.path, encoding, multi_line=True).columns)
        if missing := [c for c in required if c not in header]:
            raise MissingColumnsError(f"{row.path} lacks required columns: {', '.join(missing)}")
        by_header.setdefault(header, []).append(row.path)
    parts = [csv_scan(spark, paths, encoding) for paths in by_header.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _check_parquet_files(spark: SparkSession, path: str, required: Sequence[str]) -> None:
    """Fail if the schema of any Parquet file under ``path`` lacks one of the ``required`` columns.

    Each file's schema is read once, several at a time.
    """
    files = sorted(spark.read.parquet(path).inputFiles())
    with ThreadPoolExecutor(SCHEMA_READS) as pool:
        for file, columns in zip(files, pool.map(lambda file: spark.read.parquet(file).columns, files)):
            if missing := [c for c in required if c not in columns]:
                raise MissingColumnsError(f"{file} lacks required columns: {', '.join(missing)}")
