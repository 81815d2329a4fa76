"""Land POS export workbooks (.xlsx) as lines.

Spark has no spreadsheet source, so workbooks are listed and read as whole
files with the ``binaryFile`` source and decoded inside ``mapInPandas`` tasks:
a workbook cannot be split, so parallelism is one file per task slot. A sheet
is the XML of an Office Open XML zip: shared strings, inline strings, numbers,
booleans, and date or time numbers recognised by their cell style.

Headers are normalised to snake_case names (see
:func:`tillroll.functions.text.header_name_py`); a file whose sheet is missing
or lacks a required column yields no lines and is reported by
:func:`workbook_problems`.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.text import header_name_py
from tillroll.operators.ids import number_rows
from tillroll.sources.exports import REQUIRED_COLUMNS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = datetime(1899, 12, 30)

DECODED = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("sheet_row", T.LongType()),
    T.StructField("problem", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS],
])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + ord(ch) - 64
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[ymdhs]", code))
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fmt_id = int(xf.get("numFmtId", "0"))
        if fmt_id in _DATE_FORMAT_IDS or custom.get(fmt_id, False):
            styles.add(i)
    return styles


def _serial_text(value: float) -> str:
    """A spreadsheet date/time number as 'yyyy-MM-dd', 'HH:mm:ss' or both."""
    whole = int(value)
    moment = _EPOCH + timedelta(days=value)
    moment = moment.replace(microsecond=0) + timedelta(seconds=round(moment.microsecond / 1e6))
    if whole == 0:
        return moment.strftime("%H:%M:%S")
    if value == whole:
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(raw: str) -> str:
    value = float(raw)
    return str(int(value)) if value.is_integer() and abs(value) < 2 ** 63 else repr(value)


def read_sheet(content: bytes, sheet: str) -> list[list[str | None]] | None:
    """All rows of ``sheet`` as text cells (None for empty); None when the sheet is absent."""
    book = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rel_id = None
    for node in workbook.iterfind("m:sheets/m:sheet", _NS):
        if node.get("name") == sheet:
            rel_id = node.get(f"{{{_NS['r']}}}id")
    if rel_id is None:
        return None
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("p:Relationship", _NS) if r.get("Id") == rel_id)
    target = target.lstrip("/")
    path = target if target.startswith("xl/") else f"xl/{target}"
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.iterfind("m:si", _NS)]
    date_styles = _date_styles(book)
    rows = []
    for row in ElementTree.fromstring(book.read(path)).iterfind("m:sheetData/m:row", _NS):
        cells = {}
        for c in row.iterfind("m:c", _NS):
            kind, style = c.get("t", "n"), int(c.get("s", "0"))
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                value = v.text
            elif style in date_styles:
                value = _serial_text(float(v.text))
            else:
                value = _number_text(v.text)
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decode(sheet: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield _decode_file(path, bytes(content), sheet)
    return run


def _problem(path: str, text: str) -> pd.DataFrame:
    row = {c: [None] for c in REQUIRED_COLUMNS}
    return pd.DataFrame({"src_file": [path], "sheet_row": [0], "problem": [text], **row})


def _decode_file(path: str, content: bytes, sheet: str) -> pd.DataFrame:
    try:
        rows = read_sheet(content, sheet)
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError) as exc:
        return _problem(path, f"unreadable: {type(exc).__name__}")
    if rows is None:
        return _problem(path, f"no sheet named {sheet}")
    header = [header_name_py(h) if isinstance(h, str) else "" for h in (rows[0] if rows else [])]
    missing = [c for c in REQUIRED_COLUMNS if c not in header]
    if missing:
        return _problem(path, "missing columns: " + ", ".join(missing))
    where = {c: header.index(c) for c in REQUIRED_COLUMNS}
    numbered_rows = [(i + 2, r) for i, r in enumerate(rows[1:]) if any(v is not None for v in r)]
    body = [r for _, r in numbered_rows]
    out = {"src_file": [path] * len(body), "sheet_row": [i for i, _ in numbered_rows],
           "problem": [None] * len(body)}
    for c, i in where.items():
        out[c] = [r[i] if i < len(r) else None for r in body]
    return pd.DataFrame(out)


def decode_workbooks(spark: SparkSession, folder: str, sheet: str = "POS") -> DataFrame:
    """Decoded sheet rows of every ``*.xlsx`` under ``folder``, as text, with
    one problem row per file that cannot be landed."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(_decode(sheet), DECODED)


def read_workbooks(spark: SparkSession, folder: str, sheet: str = "POS") -> DataFrame:
    """Lines of every usable workbook with the POS line schema.

    ``src_row`` numbers lines in (file, sheet row) order; ``check_id`` and
    ``gross_revenue`` are cast with NULL for unparseable text.
    """
    decoded = decode_workbooks(spark, folder, sheet).where(F.col("problem").isNull())
    numbered = number_rows(decoded, ["src_file", "sheet_row"], "src_row")
    out = numbered.frame.select(
        "src_row", "src_file", F.col("check_id").try_cast("long").alias("check_id"), "date",
        "sale_time_exact", "item_name", "category", "cost_center", "day_part",
        "is_beverage_on_check", F.col("gross_revenue").try_cast("double").alias("gross_revenue"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.POS_LINES.fields])


def workbook_problems(spark: SparkSession, folder: str, sheet: str = "POS") -> DataFrame:
    """Workbooks that yield no lines, with the reason."""
    return decode_workbooks(spark, folder, sheet).where(F.col("problem").isNotNull()).select(
        "src_file", "problem")
