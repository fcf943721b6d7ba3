"""P&L workbooks (``.xlsx`` / ``.xlsm``) read directly from a folder of files.

Listing uses Spark's ``binaryFile`` source without its ``content`` column, so
no file is opened. Decoding runs in ``mapInArrow``: each task receives whole
workbooks (one per input row), opens the zipped XML with ``zipfile``, finds
the sheet named ``Data`` through the workbook relations (it need not be the
first sheet), and streams the sheet's cells with ``iterparse``, resolving
shared and inline strings and taking cached formula results. Cell values are
emitted as text and cast in Spark. Parallelism is per workbook.

The result has the shape of the stored tables: :func:`uploads_from_workbooks`
gives a ``report_files`` listing and :func:`lines_from_workbooks` the
``report_lines`` rows, so every job of the package runs on raw workbooks.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from decimal import Decimal
from functools import cache
from xml.etree.ElementTree import ParseError, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.schema import MEASURES, SHEET_COLUMNS

# Sheet layout: 15 banner rows, the header on row 16, data from row 17, columns G to BC.
HEADER_ROW = 16
FIRST_COLUMN = "G"
LAST_COLUMN = "BC"
DATA_SHEET = "Data"

# Raw headers that do not normalise to the canonical column names.
HEADER_OVERRIDES = {
    "fiscal_year/period": "fiscal_year_period",
    "supplies_&_packaging": "supplies_and_packaging",
    "supplies_-_indirect": "supplies_indirect",
}

WORKBOOK_GLOB = "*.xls[xm]"

DECODED_SCHEMA = ("path string, kind string, sheet_row int, "
                  "sheet_names array<string>, cells array<string>")

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def column_index(letters: str) -> int:
    """1-based index of a spreadsheet column name (A = 1, Z = 26, AA = 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def list_files(spark: SparkSession, root: str, glob: str = WORKBOOK_GLOB) -> DataFrame:
    """Every workbook below ``root`` with size and modification time; contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", glob).load(root)
            .select("path", "modificationTime", "length"))


def _text(el) -> str:
    """The text of a string item, its formatted runs joined; phonetic hints are left out."""
    runs = [el, *el.findall(f"{_NS}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_NS}t"))


def plain_number(text: str) -> str:
    """The shortest decimal text, without exponent, that reads back as the same 64-bit number."""
    return format(Decimal(repr(float(text))).normalize(), "f")


def _sheet_targets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) of every sheet, in workbook order."""
    rels = {}
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        for _, el in iterparse(fh):
            if el.tag.endswith("Relationship"):
                target = el.get("Target", "")
                rels[el.get("Id")] = (target.lstrip("/") if target.startswith("/")
                                      else posixpath.normpath(posixpath.join("xl", target)))
    sheets = []
    with zf.open("xl/workbook.xml") as fh:
        for _, el in iterparse(fh):
            if el.tag == f"{_NS}sheet":
                sheets.append((el.get("name"), rels.get(el.get(f"{_REL_NS}id"), "")))
    return sheets


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in iterparse(fh):
            if el.tag == f"{_NS}si":
                out.append(_text(el))
                el.clear()
    return out


def _cell_text(cell, strings) -> str | None:
    """A cell as text by its type; None for blank cells, empty texts and error values."""
    kind, value = cell.get("t", "n"), cell.findtext(f"{_NS}v")
    if kind == "inlineStr":
        item = cell.find(f"{_NS}is")
        return _text(item) or None if item is not None else None
    if not value or kind == "e":
        return None
    if kind == "s":
        return strings()[int(value)] or None
    return plain_number(value) if kind == "n" else value


def decode_workbook(data: bytes, sheet: str = DATA_SHEET, header_row: int = HEADER_ROW,
                    first: str = FIRST_COLUMN, last: str = LAST_COLUMN):
    """Yield ('sheets', names), then ('header' | 'row', sheet_row, cells) of one workbook.

    Cells are the text of columns ``first``..``last``; blank cells are None, and
    rows without any other are left out. Shared strings are read once a cell needs them.
    """
    lo, hi = column_index(first), column_index(last)
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        targets = _sheet_targets(zf)
        yield "sheets", 0, [name for name, _ in targets]
        part = next((p for name, p in targets if name == sheet), None)
        if part is None:
            return
        strings = cache(lambda: _shared_strings(zf))
        row_no = 0
        with zf.open(part) as fh:
            for _, el in iterparse(fh):
                if el.tag != f"{_NS}row":
                    continue
                row_no = int(el.get("r", row_no + 1))
                if row_no >= header_row:
                    cells: list[str | None] = [None] * (hi - lo + 1)
                    at = 0
                    for c in el.iter(f"{_NS}c"):
                        named = _CELL_REF.match(c.get("r", ""))
                        at = column_index(named.group(1)) if named else at + 1
                        if lo <= at <= hi:
                            cells[at - lo] = _cell_text(c, strings)
                    if any(v is not None for v in cells):
                        yield ("header" if row_no == header_row else "row"), row_no, cells
                el.clear()


_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("kind", pa.string()), ("sheet_row", pa.int32()),
    ("sheet_names", pa.list_(pa.string())), ("cells", pa.list_(pa.string()))])

# Decoded rows per output batch, so a large sheet streams out in pieces.
ROWS_PER_BATCH = 8192


def _empty() -> dict:
    return {"path": [], "kind": [], "sheet_row": [], "sheet_names": [], "cells": []}


# What a file that is cut off, damaged or no workbook at all can raise.
DAMAGE = (zipfile.BadZipFile, zlib.error, ParseError, EOFError, OSError, LookupError, ValueError, ArithmeticError,
          NotImplementedError, RuntimeError, struct.error)


def _decode_batches(batches, sheet: str, header_row: int, first: str, last: str):
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            parts, out = [], _empty()
            try:
                for kind, row_no, payload in decode_workbook(content.as_py(), sheet, header_row, first, last):
                    out["path"].append(path)
                    out["kind"].append(kind)
                    out["sheet_row"].append(row_no)
                    out["sheet_names"].append(payload if kind == "sheets" else None)
                    out["cells"].append(None if kind == "sheets" else payload)
                    if len(out["path"]) >= ROWS_PER_BATCH:
                        parts.append(pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA))
                        out = _empty()
            except DAMAGE as problem:  # nothing of a damaged workbook counts
                parts, out = [], {"path": [path], "kind": ["error"], "sheet_row": [0], "sheet_names": [None],
                                  "cells": [[type(problem).__name__]]}
            yield from parts
            if out["path"]:
                yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def decode_files(files: DataFrame, sheet: str = DATA_SHEET, header_row: int = HEADER_ROW,
                 first: str = FIRST_COLUMN, last: str = LAST_COLUMN) -> DataFrame:
    """Decoded cells of workbooks given as (path, content), one output row per sheet row.

    ``kind`` is 'sheets' (one per workbook, with ``sheet_names``), 'header', 'row'
    or 'error' (a damaged file, with the error's name as its only cell and no rows).
    """
    return files.select("path", "content").mapInArrow(
        lambda batches: _decode_batches(batches, sheet, header_row, first, last), DECODED_SCHEMA)


def read_workbooks(spark: SparkSession, root: str, glob: str = WORKBOOK_GLOB,
                   sheet: str = DATA_SHEET, header_row: int = HEADER_ROW,
                   first: str = FIRST_COLUMN, last: str = LAST_COLUMN) -> DataFrame:
    """Decoded cells of every workbook below ``root``, one output row per sheet row.

    Workbooks are decoded in the tasks that read them (file splits spread
    them over tasks), so their bytes are never shuffled. See :func:`decode_files`.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(root))
    return decode_files(files, sheet, header_row, first, last)


def normalize_header(name: str | None) -> str | None:
    """Lower-case, spaces to '_', then the fixed overrides."""
    if name is None:
        return None
    key = name.strip().lower().replace(" ", "_")
    return HEADER_OVERRIDES.get(key, key)


def _relative(path_col, root: str):
    """Path below ``root``, as the upload listing stores it (``COUNTRY/SCENARIO/file``)."""
    prefix = root.rstrip("/") + "/"
    plain = F.regexp_replace(path_col, r"^file:(//)?", "")
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 20)) \
        .otherwise(plain)


def uploads_from_workbooks(decoded: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """A ``report_files`` listing of the workbooks: id, relative path, upload time, size, sheets."""
    sheets = decoded.where(F.col("kind") == "sheets").select("path", "sheet_names")
    return (listing.join(sheets, "path", "left")
            .select(F.xxhash64("path", "modificationTime").alias("file_id"),
                    _relative(F.col("path"), root).alias("path"),
                    F.col("modificationTime").alias("uploaded_at"),
                    F.col("length").alias("n_bytes"),
                    F.coalesce("sheet_names", F.array().cast("array<string>")).alias("sheet_names")))


def sheet_lines(decoded: DataFrame) -> DataFrame:
    """The `Data` rows by path and sheet row, with the stored tables' columns by position.

    Measures are rounded half up to four decimals; text that is no number is NULL.
    """
    cells = F.col("cells")
    texts = len(SHEET_COLUMNS) - len(MEASURES)
    columns = [cells[i] if i < texts else F.trim(cells[i]).try_cast("decimal(24,4)") for i in range(len(SHEET_COLUMNS))]
    return decoded.where(F.col("kind") == "row").select(
        "path", F.col("sheet_row").alias("row_no"), *[c.alias(name) for c, name in zip(columns, SHEET_COLUMNS)])


def workbook_problems(decoded: DataFrame, sheet: str = DATA_SHEET) -> DataFrame:
    """Workbooks that can't give rows: 'unreadable' with the error's name, or 'no_data_sheet'."""
    broken = F.col("kind") == "error"
    return decoded.where(broken | ((F.col("kind") == "sheets") & ~F.array_contains("sheet_names", sheet))).select(
        "path", F.when(broken, "unreadable").otherwise("no_data_sheet").alias("status"), F.when(broken, F.col("cells")[0]).alias("error"))


def lines_from_workbooks(decoded: DataFrame, uploads: DataFrame, root: str) -> DataFrame:
    """``report_lines`` rows of the decoded `Data` sheets, in sheet column order."""
    ids = uploads.select("file_id", "path")
    lines = sheet_lines(decoded).withColumn("path", _relative(F.col("path"), root))
    return lines.join(ids, "path").select("file_id", "row_no", *SHEET_COLUMNS)


def _override(h):
    out = h
    for raw, name in HEADER_OVERRIDES.items():
        out = F.when(h == F.lit(raw), F.lit(name)).otherwise(out)
    return out


def header_names(decoded: DataFrame) -> DataFrame:
    """The normalised header names of every workbook, in column order."""
    names = F.transform(
        "cells", lambda h: _override(F.regexp_replace(F.lower(F.trim(h)), " ", "_")))
    return decoded.where(F.col("kind") == "header").select("path", names.alias("header"))
