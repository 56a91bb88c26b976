"""Reading uploaded ``.xlsx`` workbooks and ``.zip`` archives of workbooks in parallel.

The input is a file listing with the bytes of each file (``path``,
``content``, ``length``, ``modified_at``), as ``spark.read.format("binaryFile")``
produces or as stored in a table. Files are spread over tasks by a hash of
their path and parsed on the executors with ``mapInPandas``; a workbook cannot
be split, so parallelism is per file.

Only the first sheet counts. Its first row names the columns, and cells map
by name to the eight business columns whatever their order. Every cell becomes
text: strings exactly as stored, whole numbers without a decimal point, other
numbers as their shortest round-trip decimal, date-formatted serial numbers as
``yyyy-MM-dd HH:mm:ss`` to the nearest second, absent cells null.

A workbook that cannot be read to the end of its first sheet (a lock file, a
truncated archive) yields one row with ``error`` set and no data; the job goes on. Inputs are never moved or
deleted.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import shutil
import tempfile
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.schema import BUSINESS_COLUMNS
from tillroll.session import ship_package

WORKBOOK_ROWS_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType(), True), T.StructField("member", T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [T.StructField("error", T.StringType(), True)]
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))

_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = dt.datetime(1904, 1, 1)
_ROWS_PER_BATCH = 4096
# Archive members up to this size are unpacked in memory, larger ones to the task's temporary files.
_UNPACK_IN_MEMORY = 64 << 20


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    index = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            index = index * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            index = index * 26 + (ord(ch) - 96)
        else:
            break
    return index - 1


def _is_date_format(code: str) -> bool:
    """True when a custom number format shows date or time parts."""
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhsYMDHS]", cleaned))


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and abs(value) < 1e21:
        return str(int(value))
    text = repr(value)
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    return text


def _serial_text(raw: str, epoch: dt.datetime) -> str:
    seconds = round(float(raw) * 86400)
    return (epoch + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _text_of(node) -> str:
    """Text of a shared or inline string: its own ``t`` plus rich-text runs; phonetic hints are left out."""
    parts = []
    for child in node:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            run = child.find(f"{_MAIN}t")
            parts.append("" if run is None else run.text or "")
    return "".join(parts)


class _Workbook:
    """The parts of one workbook needed to read its first sheet."""

    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        names = set(archive.namelist())
        workbook = ET.fromstring(archive.read("xl/workbook.xml"))
        pr = workbook.find(f"{_MAIN}workbookPr")
        self.epoch = _EXCEL_EPOCH_1904 if pr is not None and pr.get("date1904") in ("1", "true") else _EXCEL_EPOCH
        first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
        if first is None:
            raise ValueError("workbook has no sheet")
        rel_id = first.get(f"{_REL}id")
        targets = {}
        if "xl/_rels/workbook.xml.rels" in names:
            rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
            targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        target = targets.get(rel_id, "worksheets/sheet1.xml")
        self.sheet = target.lstrip("/") if target.startswith("/") else "xl/" + target
        self.shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(archive.read("xl/sharedStrings.xml"))
            self.shared = [_text_of(si) for si in sst.findall(f"{_MAIN}si")]
        self.date_styles = set()
        if "xl/styles.xml" in names:
            styles = ET.fromstring(archive.read("xl/styles.xml"))
            custom = {
                int(f.get("numFmtId")): f.get("formatCode", "")
                for f in styles.iter(f"{_MAIN}numFmt")
                if f.get("numFmtId") is not None
            }
            xfs = styles.find(f"{_MAIN}cellXfs")
            if xfs is not None:
                for i, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
                    fmt = int(xf.get("numFmtId", "0"))
                    if fmt in _BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                        self.date_styles.add(i)

    def cell_text(self, cell) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find(f"{_MAIN}is")
            return None if node is None else _text_of(node)
        value = cell.find(f"{_MAIN}v")
        if value is None or value.text is None:
            return None
        raw = value.text
        if kind == "s":
            return self.shared[int(raw)]
        if kind in ("str", "e"):
            return raw
        if kind == "b":
            return "TRUE" if raw.strip() == "1" else "FALSE"
        if int(cell.get("s", "0")) in self.date_styles:
            return _serial_text(raw, self.epoch)
        return _number_text(raw)

    def rows(self) -> Iterator[list[str | None]]:
        """Cell texts of every row of the first sheet, in sheet order, header row included."""
        with self.archive.open(self.sheet) as stream:
            for _, elem in ET.iterparse(stream, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                values: dict[int, str | None] = {}
                position = -1
                for cell in elem.findall(f"{_MAIN}c"):
                    ref = cell.get("r")
                    position = _column_index(ref) if ref else position + 1
                    values[position] = self.cell_text(cell)
                width = max(values) + 1 if values else 0
                yield [values.get(i) for i in range(width)]
                elem.clear()


def _complete_records(stream: IO[bytes]) -> Iterator[list[str | None]]:
    """Records of a workbook whose first sheet can be read to its end; a damaged one raises before the first record."""
    for _ in _sheet_records(stream):
        pass
    return _sheet_records(stream)


def _sheet_records(stream: IO[bytes]) -> Iterator[list[str | None]]:
    """The eight business cells of every data row of a workbook's first sheet."""
    workbook = _Workbook(zipfile.ZipFile(stream))
    rows = workbook.rows()
    header = next(rows, None)
    if header is None:
        return
    positions = {}
    for i, name in enumerate(header):
        if name is not None and name.strip() in BUSINESS_COLUMNS and name.strip() not in positions:
            positions[name.strip()] = i
    picks = [positions.get(c) for c in BUSINESS_COLUMNS]
    for row in rows:
        yield [row[i] if i is not None and i < len(row) else None for i in picks]


def _file_records(path: str, content: bytes | None) -> Iterator[tuple]:
    """``(member, cells, error)`` for one listed file."""
    lower = path.lower()
    try:
        if content is None:
            raise ValueError("no content")
        if lower.endswith(".xlsx"):
            for cells in _complete_records(io.BytesIO(content)):
                yield None, cells, None
        elif lower.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [m for m in archive.infolist() if m.filename.lower().endswith(".xlsx") and not m.is_dir()]
            for info in members:
                try:
                    with tempfile.SpooledTemporaryFile(_UNPACK_IN_MEMORY) as unpacked:
                        with archive.open(info) as packed:
                            shutil.copyfileobj(packed, unpacked)
                        for cells in _complete_records(unpacked):
                            yield info.filename, cells, None
                except Exception as exc:
                    yield info.filename, None, f"{type(exc).__name__}: {exc}"
    except Exception as exc:
        yield None, None, f"{type(exc).__name__}: {exc}"


def _parse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in WORKBOOK_ROWS_SCHEMA.fields]
    out: list[list] = []
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for member, cells, error in _file_records(path, content):
                if error is not None:
                    out.append([path, member] + [None] * len(BUSINESS_COLUMNS) + [error])
                else:
                    out.append([path, member] + cells + [None])
                if len(out) >= _ROWS_PER_BATCH:
                    yield pd.DataFrame(out, columns=columns, dtype=object)
                    out = []
    if out:
        yield pd.DataFrame(out, columns=columns, dtype=object)


def is_workbook_or_archive(path_col) -> F.Column:
    """Paths the reader handles: ``.xlsx`` workbooks and ``.zip`` archives."""
    lower = F.lower(path_col)
    return lower.endswith(".xlsx") | lower.endswith(".zip")


def parse_workbook_files(files: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Sheet rows and unreadable-file markers of every workbook or archive in a file listing.

    Output: ``path``, ``member`` (archive member, null for a plain workbook),
    the eight business columns as text, and ``error`` (null for data rows).
    An explicit partition count spreads the files over tasks; adaptive
    execution does not merge them back.
    """
    spark = files.sparkSession
    ship_package(spark)
    parts = num_partitions or max(spark.sparkContext.defaultParallelism, 1)
    chosen = files.filter(is_workbook_or_archive(F.col("path"))).select("path", "content")
    spread = chosen.repartition(parts, "path")
    return spread.mapInPandas(_parse_partition, WORKBOOK_ROWS_SCHEMA)


def workbook_rows(parsed: DataFrame) -> DataFrame:
    """Data rows of ``parse_workbook_files``: path, member and the eight text columns."""
    return parsed.filter(F.col("error").isNull()).drop("error")


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Files (or archive members) that could not be read, with the reason."""
    return parsed.filter(F.col("error").isNotNull()).select("path", "member", F.col("error").alias("reason"))


def read_workbooks(spark, path: str, num_partitions: int | None = None) -> DataFrame:
    """Parse every workbook and archive under a folder, listed with Spark's ``binaryFile`` source."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return parse_workbook_files(files, num_partitions)
