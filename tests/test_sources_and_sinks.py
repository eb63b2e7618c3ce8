"""Readers and writers: header matching, byte-order marks, workbooks and reruns."""

from __future__ import annotations

import glob
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from roadlens.plans import group, intersection
from roadlens.sources.tables import read_table
from tests.conftest import data_dir


def _write(path: str, text: str, bom: bool = True, crlf: bool = True) -> str:
    body = text.replace("\n", "\r\n") if crlf else text
    with open(path, "wb") as f:
        f.write(("\ufeff" if bom else "").encode() + body.encode("utf-8"))
    return path


def _xlsx(path: str, rows: list[list]) -> str:
    """A minimal workbook with a sheet named RSE (made-up rows for the test)."""
    strings, cells_xml = [], []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            if value is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if isinstance(value, str) and c % 2 == 0:
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            elif isinstance(value, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Other" sheetId="1" r:id="rId2"/>'
                   f'<sheet name="RSE" sheetId="2" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return path


def test_group_plan_file_has_bom_header_and_order(spark, scratch_dir):
    out = f"{scratch_dir}/plans"
    plans = group.group_plans(group.load_counts(spark, data_dir("sf0.01")),
                              group.load_membership(spark, data_dir("sf0.01")))
    group.write_group_plans(plans, out)
    group.write_group_plans(plans, out)  # a rerun replaces the file
    parts = glob.glob(f"{out}/part-*.csv")
    assert len(parts) == 1
    raw = open(parts[0], "rb").read()
    assert raw.startswith("\ufeffsa,day_type,hour,tod_plan".encode())
    lines = raw.decode("utf-8-sig").splitlines()[1:]
    keys = [tuple(int(v) for v in line.split(",")[:3]) for line in lines]
    assert keys == sorted(keys) and len(keys) == 72


def test_intersection_files_are_replaced_on_rerun(spark, scratch_dir):
    out = f"{scratch_dir}/tod"
    for _ in range(2):
        intersection.run_intersection_plans(spark, data_dir("sf0.001"), out)
    plan_dirs = glob.glob(f"{out}/plan/crsrd_id=*")
    assert plan_dirs and all(len(glob.glob(f"{d}/part-*.csv")) == 1 for d in plan_dirs)
    assert len(glob.glob(f"{out}/profile/crsrd_id=*")) == len(plan_dirs)
    back = spark.read.option("header", "true").csv(f"{out}/plan")
    assert back.count() == intersection.intersection_tod_plan(spark, data_dir("sf0.001")).count()
