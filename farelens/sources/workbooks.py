"""Spreadsheet workbooks (.xlsx) written and read on executors.

A workbook is a zip of XML parts; rows are streamed into the sheet part as Arrow batches
arrive, so a task holds one batch at a time, never a whole group. Cells are written as
inline strings or numbers, so no shared-string table has to be built up in memory.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import zipfile
from functools import lru_cache
from xml.sax.saxutils import escape, unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from farelens.session import local_path

# Largest number of rows a sheet can hold, header included.
MAX_SHEET_ROWS = 1_048_576

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '{sheets}</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    '</Relationships>')
_SHEET_HEAD = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
               '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
_SHEET_TAIL = '</sheetData></worksheet>'


def _col_letter(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) or type(value).__name__ == "Decimal":
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


class WorkbookWriter:
    """Streams rows into a one-or-more-sheet workbook file."""

    def __init__(self, path: str, header: list[str]):
        self.path, self.header = path, header
        self.zip = zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED)
        self.sheets = 0
        self.rows = 0
        self._open_sheet()

    def _open_sheet(self):
        self.sheets += 1
        self.sheet_rows = 0
        self.part = self.zip.open(f"xl/worksheets/sheet{self.sheets}.xml", "w", force_zip64=True)
        self.part.write(_SHEET_HEAD.encode())
        self._write_row(self.header)

    def _write_row(self, values):
        self.sheet_rows += 1
        r = self.sheet_rows
        cells = "".join(_cell(f"{_col_letter(i)}{r}", v) for i, v in enumerate(values))
        self.part.write(f'<row r="{r}">{cells}</row>'.encode())

    def write(self, pdf: pd.DataFrame) -> None:
        for values in pdf.itertuples(index=False, name=None):
            if self.sheet_rows >= MAX_SHEET_ROWS:
                self.part.write(_SHEET_TAIL.encode())
                self.part.close()
                self._open_sheet()
            self._write_row(values)
            self.rows += 1

    def close(self) -> None:
        self.part.write(_SHEET_TAIL.encode())
        self.part.close()
        sheets = "".join(f'<sheet name="Sheet{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, self.sheets + 1))
        self.zip.writestr("xl/workbook.xml",
                          '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                          '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                          f'<sheets>{sheets}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                       f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, self.sheets + 1))
        self.zip.writestr("xl/_rels/workbook.xml.rels",
                          '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                          f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
                            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                            for i in range(1, self.sheets + 1))
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES.format(sheets=overrides))
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.close()


def workbook_name(value) -> str:
    if value is None:
        return "group-null.xlsx"
    return "group-" + hashlib.sha1(str(value).encode("utf-8")).hexdigest()[:16] + ".xlsx"


def export_workbooks(df: DataFrame, by: str, path: str) -> DataFrame:
    """One workbook per value of ``by`` (null included), timestamps written as text.
    Returns a manifest: group value, rows written and file path.

    Rows are hash-partitioned by the group and sorted within partitions, so each task
    streams its groups one after another; the path must be a folder every executor can
    write (the local disk in local mode, a shared mount on a cluster).
    """
    folder = local_path(path)
    os.makedirs(folder, exist_ok=True)
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    header = df.columns
    key_type = df.schema[by].dataType
    manifest = StructType([StructField(by, key_type), StructField("row_count", LongType()),
                           StructField("file_path", StringType())])

    def write_groups(batches):
        writer, current, started = None, None, False
        for pdf in batches:
            for key, part in pdf.groupby(pdf[by].astype(object).where(pdf[by].notna(), None), dropna=False, sort=False):
                key = None if (key is None or (isinstance(key, float) and pd.isna(key))) else key
                if not started or key != current:
                    if writer is not None:
                        writer.close()
                        yield pd.DataFrame({by: [current], "row_count": [writer.rows], "file_path": [writer.path]})
                    writer = WorkbookWriter(os.path.join(folder, workbook_name(key)), header)
                    current, started = key, True
                writer.write(part[header])
        if writer is not None:
            writer.close()
            yield pd.DataFrame({by: [current], "row_count": [writer.rows], "file_path": [writer.path]})

    ordered = df.select(*cols).repartition(by).sortWithinPartitions(F.col(by).asc_nulls_first())
    return ordered.mapInPandas(write_groups, manifest)


def read_workbook_rows(data: bytes, sheet: int = 1) -> list[list]:
    """Rows of one sheet of a workbook written by ``WorkbookWriter`` (inline strings and
    numbers), for round-trip checks and small imports."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        xml = z.read(f"xl/worksheets/sheet{sheet}.xml").decode()
    rows = []
    for row in re.findall(r"<row [^>]*>(.*?)</row>", xml):
        vals = []
        for attrs, body in re.findall(r"<c ([^>]*)>(.*?)</c>", row):
            m = re.search(r"<t[^>]*>(.*?)</t>", body) or re.search(r"<v>(.*?)</v>", body)
            vals.append(unescape(m.group(1)) if m else None)
        rows.append(vals)
    return rows


@lru_cache(16384)
def _col_index(letters: str) -> int:
    """Zero-based position of a column by its letters, the reverse of ``_col_letter``."""
    idx = 0
    for ch in re.match(r"[A-Z]+", letters).group():
        idx = idx * 26 + ord(ch) - 64
    return idx - 1


def _sheet_rows(data: bytes, sheet: str | int | None, header_row: int) -> list[list]:
    """Cell values of one sheet (by name or 1-based position), resolving shared and inline
    strings; dates stay as serial numbers. A file may leave out empty rows: those above the header
    are put back, so that it keeps its place."""
    import xml.etree.ElementTree as ET
    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
          "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", ns):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")))
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = wb.findall("m:sheets/m:sheet", ns)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        if sheet is None:
            chosen = sheets[0]
        elif isinstance(sheet, int):
            chosen = sheets[sheet - 1]
        else:
            chosen = next(s for s in sheets if s.get("name") == sheet)
        target = targets[chosen.get(f"{{{ns['r']}}}id")].lstrip("/")
        target = target if target.startswith("xl/") else "xl/" + target
        root = ET.fromstring(z.read(target))
    # Full tag names: unlike prefixed ones, they are looked up without parsing a path for every cell.
    row_tag, cell_tag, value_tag, text_tag = (f"{{{ns['m']}}}{tag}" for tag in ("row", "c", "v", "t"))
    rows = []
    for row in root.iter(row_tag):
        values = {}
        for c in row.findall(cell_tag):
            kind = c.get("t")
            if kind == "inlineStr":
                val = "".join([t.text or "" for t in c.iter(text_tag)])
            else:
                v = c.find(value_tag)
                val = None if v is None else shared[int(v.text)] if kind == "s" else v.text
            values[_col_index(c.get("r").rstrip("0123456789"))] = val
        while len(rows) < min(int(row.get("r", len(rows) + 1)) - 1, header_row):
            rows.append([])
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def header_labels(head: list) -> list[str]:
    """Column names of a header row. A label that occurs more than once carries its position each
    time, and an empty one is named by its position."""
    texts = [None if h is None or str(h).strip() == "" else str(h) for h in head]
    return [f"column_{i}" if t is None else f"{t}{i}" if texts.count(t) > 1 else t for i, t in enumerate(texts)]


def read_workbooks(spark, paths, sheet: str | int | None = None, header_row: int = 0, null_values: list[str] | None = None,
                   columns: list[str] | None = None, types: dict[str, str] | None = None, max_rows: int | None = None) -> DataFrame:
    """Every workbook under ``paths`` decoded on executors (one task per file, since a
    workbook cannot be split), one row per sheet row below the header, which is row
    ``header_row`` of the sheet, counted from 0 with empty rows included. Values are text, or of the
    type in ``types``, where one that doesn't fit becomes null; empty text is null. ``columns`` picks and
    orders the columns and spares a first look at all headers; one that no file has is null.
    ``max_rows`` limits the rows read from each file.

    Columns are matched by their header label: a file that lacks one has nulls there, and a
    column that only some files have is kept. Labels that a header repeats all carry their
    zero-based position as a suffix; cells beyond the header are in ``column_<position>``."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")

    def labels(rows: list) -> list[str]:
        head = rows[header_row] if len(rows) > header_row else []
        width = max([len(head), *map(len, rows[header_row + 1:])])
        return header_labels([*head, *[None] * (width - len(head))])

    def headers(batches):
        for pdf in batches:
            found = {(i, name) for blob in pdf["content"] for i, name in enumerate(labels(_sheet_rows(blob, sheet, header_row)))}
            yield pd.DataFrame(sorted(found), columns=["place", "name"])

    names = columns
    if names is None:
        known = files.mapInPandas(headers, "place int, name string").groupBy("name").agg(F.min("place").alias("place"))
        names = [r.name for r in known.orderBy("place", "name").collect()]
    schema = StructType([StructField(n, StringType()) for n in names] + [StructField("source_file", StringType())])
    nulls = {None, "", *(null_values or [])}

    def decode(batches):
        for pdf in batches:
            for path, blob in zip(pdf["path"], pdf["content"]):
                rows = _sheet_rows(blob, sheet, header_row)
                own = labels(rows)
                below = rows[header_row + 1:][:max_rows]
                cells = [[None if v in nulls else v for v in r] + [None] * (len(own) - len(r)) for r in below]
                table = pd.DataFrame(cells, columns=own, dtype=object)
                yield pd.DataFrame({**{n: table.get(n) for n in names}, "source_file": path}, index=table.index, dtype=object)

    out = files.repartition(F.col("path")).mapInPandas(decode, schema)
    return out.withColumns({name: F.col(name).try_cast(kind) for name, kind in (types or {}).items()})
