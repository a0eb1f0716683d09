"""Release workbooks: read one named sheet of every .xlsx file in a folder as ordered cell lists.

Files are read with Spark's ``binaryFile`` source and unpacked on executors, one workbook per
row, with the standard library's ``zipfile`` and ``xml.etree`` (shared and inline strings,
omitted cells). Nothing is gathered on the driver.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_REL = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELLS_SCHEMA = "path STRING, sheet STRING, row_no BIGINT, cells ARRAY<STRING>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def sheet_rows(data: bytes, sheet: str) -> list[tuple[int, list[str | None]]]:
    """``(row_no, cells)`` of one sheet: rows with a non-empty cell, cells up to the last non-empty."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("r:Relationship", PKG_REL)}
        rid = next((s.get(REL_NS) for s in wb.iter(f"{{{NS['m']}}}sheet") if s.get("name") == sheet), None)
        if rid is None:
            return []
        target = targets[rid].lstrip("/")
        target = target if target.startswith("xl/") else posixpath.normpath(posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
        root = ET.fromstring(z.read(target))
    out = []
    for i, row in enumerate(root.iter(f"{{{NS['m']}}}row")):
        row_no = int(row.get("r")) - 1 if row.get("r") else i
        values: dict[int, str] = {}
        for j, c in enumerate(row.findall("m:c", NS)):
            col = _column_index(c.get("r")) if c.get("r") else j
            kind = c.get("t")
            if kind == "inlineStr":
                is_ = c.find("m:is", NS)
                val = _text(is_) if is_ is not None else None
            else:
                v = c.find("m:v", NS)
                val = None if v is None else v.text
                if kind == "s" and val is not None:
                    val = shared[int(val)]
            if val is not None and val != "":
                values[col] = val
        if values:
            last = max(values)
            out.append((row_no, [values.get(k) for k in range(last + 1)]))
    return out


def read_workbook_cells(spark: SparkSession, folder: str, sheet: str) -> DataFrame:
    """Rows of ``sheet`` from every workbook under ``folder``; ``path`` is relative to the folder."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    root = folder.rstrip("/")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rel = re.sub(r"^file:", "", path)
                rel = rel[rel.find(root) + len(root):].lstrip("/") if root in rel else rel
                for row_no, cells in sheet_rows(bytes(content), sheet):
                    rows.append((rel, sheet, row_no, cells))
            yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "cells"])

    return files.mapInPandas(unpack, CELLS_SCHEMA)
