"""Workbooks decoded from zipped XML built by the test: the Data sheet found by name
(second sheet), shared and inline strings, sparse cells, cached formula results,
a period stored as a float, a customer stored as a number, and an unreadable file."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgercast.operators.ledger import clean_ledger
from ledgercast.schema import MEASURES, SHEET_COLUMNS
from ledgercast.sources import workbooks as wb

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref, value, kind, strings):
    if value is None:
        return ""
    if kind == "s":
        strings.append(value)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    if kind == "formula":
        return f'<c r="{ref}" t="str"><f>CONCAT(A1)</f><v>{value}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def _write_workbook(path, rows, data_first=False):
    """rows: {sheet_row: [(value, kind) for columns G..BC]}"""
    strings: list[str] = []
    body = ['<row r="1"><c r="A1" t="inlineStr"><is><t>Profit &amp; Loss detail</t></is></c></row>']
    for r, cells in sorted(rows.items()):
        xml = "".join(_cell(f"{_col(7 + i)}{r}", v, k, strings) for i, (v, k) in enumerate(cells))
        body.append(f'<row r="{r}">{xml}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    names = [("Data", "rId2"), ("Cover", "rId1")] if data_first else [("Cover", "rId1"), ("Data", "rId2")]
    wbxml = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
             + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="{rid}"/>' for i, (n, rid) in enumerate(names))
             + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/></Relationships>')
    sst = (f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", wbxml)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", sst)
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", sheet)


def _header():
    return [(name.replace("_", " ").title(), "s") for name in SHEET_COLUMNS]


def _line(period, company, customer, material, qty, blank_3p=False):
    cells = [(period, "n"), (company, "s"), ("U0000", "inline"), ("Jarabe DE 18, granel", "formula"),
             ("G0378", "s"), ("PF Sweeteners", "s"), (customer, "n"), (material, "s")]
    for m in MEASURES:
        if m == "sales_qty_3p_total_mt" and blank_3p:
            cells.append((None, "n"))
        elif m == "sales_qty_total_mt":
            cells.append((qty, "n"))
        else:
            cells.append(("1.25", "n"))
    return cells


def _folder():
    # Company, customers, materials and the unreadable file are made up for the test.
    root = tempfile.mkdtemp(prefix="workbooks-")
    first = os.path.join(root, "US/Actuals/01-2020 US Actuals Profit & Loss detail (U0000).xlsm")
    _write_workbook(first, {16: _header(),
                            17: _line("1.2019999999999999574", "Ingredientes S.A.", "3000013", "07252233CO", "4.391"),
                            18: _line(None, "Result", None, None, "9.0"),
                            19: _line("12.2019", "Ingredientes S.A.", "0000116957", "075077-200", "2.5",
                                      blank_3p=True)})
    second = os.path.join(root, "US/LE0/01-2020 US LE0 Profit & Loss detail (U0000).xlsx")
    _write_workbook(second, {16: _header(),
                             17: _line("1.202", "Ingredientes S.A.", "0003000013", "07252233CO", "3")},
                    data_first=True)
    with open(os.path.join(root, "US/LE0/broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip file")
    return root


def test_decode_listing_and_lines(spark):
    root = _folder()
    decoded = wb.read_workbooks(spark, root).persist()
    assert decoded.where("kind = 'error'").count() == 1
    listing = wb.list_files(spark, root)
    assert "content" not in listing.columns and listing.count() == 3
    uploads = wb.uploads_from_workbooks(decoded, listing, root)
    paths = {r["path"]: r["sheet_names"] for r in uploads.collect()}
    assert paths["US/Actuals/01-2020 US Actuals Profit & Loss detail (U0000).xlsm"] == ["Cover", "Data"]
    assert paths["US/LE0/01-2020 US LE0 Profit & Loss detail (U0000).xlsx"] == ["Data", "Cover"]
    lines = wb.lines_from_workbooks(decoded, uploads, root)
    assert lines.columns == ["file_id", "row_no", *SHEET_COLUMNS]
    got = lines.collect()
    assert len(got) == 4
    first = next(r for r in got if r["ship_to_party"] == "3000013")
    assert first["fiscal_year_period"] == "1.202"
    assert first["ship_to_party"] == "3000013" and first["material"] == "07252233CO"
    assert first["commercial_name"] == "Jarabe DE 18, granel" and first["company_code_id"] == "U0000"
    assert first["sales_qty_total_mt"] == Decimal("4.3910") and first["gross_revenue_usd"] == Decimal("1.2500")
    blank = next(r for r in got if r["row_no"] == 19)
    assert blank["sales_qty_3p_total_mt"] is None and blank["ship_to_party"] == "116957"
    assert next(r for r in got if r["row_no"] == 18)["company_name"] == "Result"
    ledger = clean_ledger(uploads, lines)
    dates = sorted((r["scenario"], r["date"]) for r in ledger.collect())
    assert dates == [("Actuals", dt.date(2019, 12, 1)), ("Actuals", dt.date(2020, 1, 1)),
                     ("LE0", dt.date(2020, 1, 1))]
    assert ledger.where(F.col("sales_qty_3p_total_mt").isNull()).count() == 0


def test_header_names_normalise(spark):
    root = _folder()
    names = wb.header_names(wb.read_workbooks(spark, root)).first()["header"]
    assert names[0] == "fiscal_year_period" and names[1] == "company_name"
    assert wb.normalize_header("Supplies & Packaging") == "supplies_and_packaging"


def test_workbook_folder_loads_into_ledger_tables(spark):
    from ledgercast.plans import workbook_jobs

    root = _folder()
    out = tempfile.mkdtemp(prefix="wb-load-")
    assert workbook_jobs.load_workbook_folder(spark, root, out).count() == 3
    again = workbook_jobs.load_workbook_folder(spark, root, out)
    assert again.count() == 3
    assert sorted(r["table_name"] for r in again.select("table_name").distinct().collect()) == [
        "pl_data_actuals", "pl_data_le0"]
    assert workbook_jobs.stage_workbook_folder(spark, root, f"{out}/staged") == 3
    _, _, errors = workbook_jobs.workbook_tables(spark, root)
    assert [r["path"].rsplit("/", 1)[1] for r in errors.collect()] == ["broken.xlsx"]


def test_cells_by_type(spark):
    # Values are made up to show each type of cell.
    root = tempfile.mkdtemp(prefix="cells-")
    path = os.path.join(root, "US/Actuals/x.xlsx")
    row = [("1.2019999999999999574", "n"), ("  Firm ", "s"), ("0012", "s"), ("", "inline"), ("#REF!", "e"), ("1e3", "n"),
           ("0003000013", "inline"), ("-0.5", "n"), ("12.34565", "n"), ("2.5E-1", "n"), ("7", "inline"), ("seven", "inline"),
           ("-1.00005", "n")]
    _write_workbook(path, {17: row, 18: [(None, "n")], 19: [("#N/A", "e")], 20: [(None, "n")] * 48 + [("3", "n")]})
    with zipfile.ZipFile(path) as old:
        parts = {name: old.read(name) for name in old.namelist()}
    sheet = parts["xl/worksheets/sheet2.xml"].replace(b"<v>#REF!</v>", b"<v>#REF!</v>")
    sheet = sheet.replace(b'<c r="K17">', b'<c r="K17" t="e">').replace(b'<c r="G19">', b'<c r="G19" t="e">')
    rows = spark.createDataFrame([(p, _zipped({**parts, **changed})) for p, changed in {
        "good": {"xl/worksheets/sheet2.xml": sheet},
        "cut": {"xl/worksheets/sheet2.xml": sheet[:-60]},
        "no strings": {"xl/worksheets/sheet2.xml": sheet, "xl/sharedStrings.xml": b"<sst>"},
    }.items()] + [("null", None)], "path string, content binary")
    decoded = wb.decode_files(rows).persist()
    got = {r.row_no: r for r in wb.sheet_lines(decoded).collect()}
    assert got.keys() == {17, 20} and {r.path for r in got.values()} == {"good"}
    assert got[17][2:10] == ("1.202", "  Firm ", "0012", None, None, "1000", "0003000013", "-0.5")
    assert got[17][10:15] == (Decimal("12.3457"), Decimal("0.2500"), Decimal("7.0000"), None, Decimal("-1.0001"))
    assert got[20]["group_net_income"] == 3
    assert {r.path: r.status for r in wb.workbook_problems(decoded).collect()} == dict.fromkeys(["cut", "no strings", "null"], "unreadable")


def _zipped(parts: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, data in parts.items():
            zf.writestr(name, data)
    return out.getvalue()


def test_imports_replace_whole_workbooks(spark):
    from ledgercast.plans import workbook_jobs

    def files(quantity: str, broken: bool = False):
        root = tempfile.mkdtemp(prefix="arrived-")
        lines = {17: _line("1.202", "Firm", "1", "a", quantity), 18: _line("13.2020", "Firm", "1", "a", "9"), 19: _line(None, "Result", None, None, "9")}
        _write_workbook(f"{root}/w.xlsx", {**lines, 20: _line("2.202", "Firm", "1", "b", "5")} if quantity == "3" else lines)
        with open(f"{root}/w.xlsx", "rb") as fh:
            data = fh.read()
        return spark.createDataFrame([("US/LE2/w.xlsx", data[:900] if broken else data), ("US/LE2/other.xlsx", b"no workbook")],
                                     "path string, content binary")

    out = tempfile.mkdtemp(prefix="imported-")

    def run(*args) -> tuple:
        result = {r.path: r for r in workbook_jobs.import_files(files(*args), out).collect()}
        assert result["US/LE2/other.xlsx"].status == "unreadable"
        r = result["US/LE2/w.xlsx"]
        spark.catalog.refreshByPath(out)
        stored = workbook_jobs.read_imported(spark, out).collect()
        return r.status, r.n_rows, r.n_rejected, sorted(int(s.sales_qty_total_mt) for s in stored)

    assert run("3") == run("3") == ("loaded", 2, 1, [3, 5])
    assert run("4") == ("loaded", 1, 1, [4])
    assert run("3", True) == ("unreadable", 0, 0, [4])
