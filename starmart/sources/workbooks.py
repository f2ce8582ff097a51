"""Parallel ingest of accident workbooks (``.xlsx``) into typed sheet tables.

Spark has no spreadsheet source, so a ``binaryFile`` scan hands each task whole
workbook files and ``mapInArrow`` decodes them with the standard library
(``zipfile`` and ``xml.etree``): sheet list, shared and inline strings, numeric
cells, date-styled cells and blank cells.  A workbook cannot be split, so parallelism is one file
per task slot; a workbook holds at most 1,048,576 rows, which bounds the work
of one file.  All sheets are decoded in one pass into one wide row per sheet
row and one row that describes each sheet; the per-sheet tables and the manifest are selections of it.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping
from functools import lru_cache
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from starmart import schemas

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Text cells holding exactly one of these read as null, as blank cells do.
NULL_TOKENS = frozenset(["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>"])

# Number formats that spreadsheets define without a pattern and that show a calendar date.
DATE_FORMATS = frozenset([*range(14, 18), 22, *range(27, 37), *range(50, 59)])
# Quoted text, escaped characters and bracketed colours or locales of a number format's pattern.
FORMAT_LITERALS = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')

# Sheets of up to this many bytes are parsed whole, which is faster; longer ones row by row.
WHOLE_SHEET_BYTES = 1 << 22
# Rows handed to Spark at a time.
CHUNK_ROWS = 10_000

WIDE_COLUMNS: list[StructField] = []
for _sheet, (_table, _schema) in schemas.SHEETS.items():
    for _f in _schema.fields:
        if _f.name not in [w.name for w in WIDE_COLUMNS]:
            WIDE_COLUMNS.append(StructField(_f.name, _f.dataType))
WIDE_SCHEMA = StructType([StructField("src_file", StringType()), StructField("sheet", StringType()),
                          StructField("src_row", IntegerType())] + WIDE_COLUMNS)
SHEET_SCAN_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("sheet_name", StringType()),
    StructField("columns", ArrayType(StringType())), StructField("row_count", LongType()),
    StructField("file_bytes", LongType()), StructField("landed_at", TimestampNTZType()),
])
# Rows of sheets, in which the columns of the manifest are null, and for each sheet one row of the manifest.
DECODED_SCHEMA = StructType(WIDE_SCHEMA.fields + SHEET_SCAN_SCHEMA.fields)
_LONG_COLUMNS = {f.name for f in WIDE_COLUMNS if isinstance(f.dataType, LongType)}
_TEXT_ITEM = f"{MAIN_NS}t"
_VALUE = f"{MAIN_NS}v"


@lru_cache(maxsize=1 << 15)
def _column_index(letters: str) -> int:
    """Zero-based column of a cell reference such as ``C12``; the row may be left out."""
    n = 0
    for ch in letters:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a string item: plain or in formatted runs, without the reading aids beside it."""
    if len(node) == 1 and node[0].tag == _TEXT_ITEM:
        return node[0].text or ""
    return "".join(t.text or "" for path in ("t", "r/t") for t in node.findall(path, {"": MAIN_NS[1:-1]}))


def _date_styles(styles: bytes) -> set[str]:
    """The cell style numbers whose number format shows a day or a year."""
    root = ElementTree.fromstring(styles)
    custom = {f.get("numFmtId"): FORMAT_LITERALS.sub("", f.get("formatCode", "")).lower()
              for f in root.iter(f"{MAIN_NS}numFmt")}
    dated = {str(i) for i in DATE_FORMATS} | {i for i, code in custom.items() if set(code) & set("yd")}
    formats = root.find(f"{MAIN_NS}cellXfs")
    return {str(i) for i, xf in enumerate(formats if formats is not None else []) if xf.get("numFmtId") in dated}


def _iso_time(serial: str, epoch: dt.datetime) -> str | None:
    """ISO text of a date serial (days since ``epoch``) to the nearest second; null outside years 1 to 9999."""
    try:
        return (epoch + dt.timedelta(seconds=round(float(serial) * 86_400))).isoformat(" ")
    except (ValueError, OverflowError):
        return None


class Workbook:
    """Read-only view of one ``.xlsx`` file held in memory."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        self.shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(self.zip.read("xl/sharedStrings.xml"))
            self.shared = [_text(si) for si in root.iter(f"{MAIN_NS}si")]
        rels = ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_NS}Relationship")}
        book = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        properties = book.find(f"{MAIN_NS}workbookPr")
        from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        self.epoch = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
        self.date_styles = _date_styles(self.zip.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        self.sheets: dict[str, str] = {}
        for sheet in book.iter(f"{MAIN_NS}sheet"):
            target = targets[sheet.get(REL_ID)]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            self.sheets[sheet.get("name")] = path

    def _row_elements(self, sheet: str) -> Iterator[ElementTree.Element]:
        part = self.sheets[sheet]
        if self.zip.getinfo(part).file_size <= WHOLE_SHEET_BYTES:
            yield from ElementTree.fromstring(self.zip.read(part)).iter(f"{MAIN_NS}row")
            return
        with self.zip.open(part) as stream:
            for _, elem in ElementTree.iterparse(stream):
                if elem.tag == f"{MAIN_NS}row":
                    yield elem
                    elem.clear()

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        """``(row number, {column: (kind, text)})`` for every row element of a sheet.

        Kinds are ``s`` (text), ``n`` (number) and ``d`` (a number shown as a date). A row or cell
        that leaves out its place follows the one before.
        """
        number = 0
        for elem in self._row_elements(sheet):
            number = int(elem.get("r") or number + 1)
            cells: dict[int, tuple[str, str]] = {}
            col = -1
            for c in elem.iter(f"{MAIN_NS}c"):
                ref = c.get("r")
                col = _column_index(ref.rstrip("0123456789")) if ref else col + 1
                kind = c.get("t", "n")
                if kind == "inlineStr":
                    is_node = c.find(f"{MAIN_NS}is")
                    cells[col] = ("s", _text(is_node) if is_node is not None else "")
                    continue
                text = c.findtext(_VALUE)
                if not text:
                    continue
                if kind == "s":
                    cells[col] = ("s", self.shared[int(text)])
                elif kind in ("str", "e"):
                    cells[col] = ("s", text)
                else:
                    dated = kind == "n" and c.get("s") in self.date_styles
                    cells[col] = ("d" if dated else "n", text)
            yield number, cells


def _long(text: str) -> int | None:
    """The whole number that ``text`` states, if it fits 64 bits."""
    try:
        number = int(text)
    except ValueError:
        try:
            real = float(text)
        except ValueError:
            return None
        if not real.is_integer():
            return None
        number = int(real)
    return number if -(1 << 63) <= number < 1 << 63 else None


def _cell_value(kind: str, text: str, as_long: bool, epoch: dt.datetime):
    if kind == "s" and text in NULL_TOKENS:
        return None
    if as_long:
        return _long(text)
    if kind == "d":
        return _iso_time(text, epoch)
    if kind == "n" and text.endswith(".0"):
        return text[:-2]
    return text


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _decode(batches: Iterator[Mapping], wanted: dict[str, list[str]], describe: bool = False) -> Iterator[pa.RecordBatch]:
    """The rows of the ``wanted`` sheets and columns; with ``describe`` also a row of the manifest for every sheet."""
    schema = to_arrow_schema(DECODED_SCHEMA)
    slots = {name: i for i, name in enumerate(WIDE_SCHEMA.names)}
    no_row, no_sheet = [None] * len(WIDE_SCHEMA), [None] * len(SHEET_SCAN_SCHEMA)
    out: list[list] = []
    for batch in batches:
        for place, (path, content) in enumerate(zip(batch["path"], batch["content"])):
            file_name = posixpath.basename(path)
            book = Workbook(content)
            for sheet in book.sheets if describe else wanted.keys() & book.sheets.keys():
                columns = wanted.get(sheet, ())
                header: dict[int, str] | None = None
                first_row = count = 0
                for number, cells in book.rows(sheet):
                    if header is None:
                        header = {i: text for i, (_, text) in cells.items()}
                        places = [(i, slots[name], name in _LONG_COLUMNS) for i, name in header.items() if name in columns]
                        first_row = number
                        continue
                    count += 1
                    if sheet not in wanted:
                        continue
                    record = [file_name, sheet, number - first_row, *no_row[3:], *no_sheet]
                    for i, slot, as_long in places:
                        if i in cells:
                            record[slot] = _cell_value(*cells[i], as_long, book.epoch)
                    out.append(record)
                    if len(out) >= CHUNK_ROWS:
                        yield _batch(out, schema)
                        out = []
                if describe:
                    titles = [text for _, text in sorted((header or {}).items())]
                    out.append([*no_row, file_name, sheet, titles, count, batch["length"][place], batch["landed_at"][place]])
    if out:
        yield _batch(out, schema)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder))


def clashing_names(spark: SparkSession, folder: str) -> DataFrame:
    """File names that several workbooks below ``folder`` share, with their paths."""
    return (_files(spark, folder).select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))
            .groupBy("file_name").agg(F.sort_array(F.collect_list("path")).alias("paths"))
            .where(F.size("paths") > 1))


def decode_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """All that a load needs of every workbook below ``folder``, decoded in one pass.

    :func:`workbook_rows` and :func:`sheet_manifest` select the two kinds of rows.  Callers
    that use both should store this once and select from the stored copy.
    """
    wanted = {sheet: [f.name for f in schema.fields] for sheet, (_, schema) in schemas.SHEETS.items()}
    files = _files(spark, folder).select("path", "content", "length", F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"))
    return files.mapInArrow(lambda it: _decode((batch.to_pydict() for batch in it), wanted, describe=True), DECODED_SCHEMA)


def workbook_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where("src_row is not null").select(*WIDE_SCHEMA.names)


def sheet_manifest(decoded: DataFrame) -> DataFrame:
    return decoded.where("row_count is not null").select(*SHEET_SCAN_SCHEMA.names)


def read_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the known sheets of every workbook below ``folder``, in one wide table.

    Columns: ``src_file`` (file name), ``sheet``, ``src_row`` (1-based data row)
    and the union of the sheet columns.  Sheets are matched by exact name and
    columns by exact header text; a column whose header is misspelt stays null.
    """
    return workbook_rows(decode_workbooks(spark, folder))


def read_workbooks(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three sheet tables of a folder of workbooks, each with its explicit schema.

    Returns ``{"accidents": ..., "vehicles": ..., "road_conditions": ...}`` with
    ``src_file``, ``src_row`` and the sheet columns.  Callers that use several
    tables should store :func:`read_workbook_rows` once and split the stored copy.
    """
    wide = read_workbook_rows(spark, folder)
    return split_sheets(wide)


def split_sheets(wide: DataFrame) -> dict[str, DataFrame]:
    out = {}
    for sheet, (table, schema) in schemas.SHEETS.items():
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        out[table] = wide.where(F.col("sheet") == sheet).select("src_file", "src_row", *cols)
    return out


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The landing manifest of a folder: one row per sheet of each workbook, with its header and rows."""
    return sheet_manifest(decode_workbooks(spark, folder))
