"""Readers and writers: workbooks, archives, CSV exports and the stored fact table."""

import io
import os
import zipfile

from tests.helpers import assert_same_rows
from tillroll.functions.schema import CLEAN_COLUMNS
from tillroll.operators.cleaning import clean_transactions
from tillroll.sources.csv_exports import parse_csv_exports, read_csv, write_csv
from tillroll.sources.files import read_fact_table, write_fact_table
from tillroll.sources.tables import read_invoice_lines
from tillroll.sources.workbooks import parse_workbook_files, unreadable_files, workbook_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(header, rows) -> bytes:
    """A minimal workbook: header as shared strings, cells as given (kind, value) or None."""
    shared = list(header)
    cells_xml = []
    for r, row in enumerate([[("s", h) for h in header]] + rows, start=1):
        parts = []
        for c, cell in enumerate(row):
            if cell is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            kind, value = cell
            if kind == "s":
                if value not in shared:
                    shared.append(value)
                parts.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            elif kind == "inline":
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>')
            elif kind == "date":
                parts.append(f'<c r="{ref}" s="1"><v>{value}</v></c>')
            else:
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(parts)}</row>')
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL}><sheets><sheet name="Lines" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{''.join(cells_xml)}</sheetData></worksheet>")
    return buffer.getvalue()


def test_workbooks_and_archives(spark):
    header = ["Country", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]
    data = [
        [("s", "France "), ("n", "30000053"), ("n", "85123"), ("s", " Mug "), ("n", "6"), ("date", "40513.438888888886"),
         ("n", "2.55"), ("n", "12583")],
        [("s", "France"), ("n", "30000053"), ("s", "85123a"), None, ("s", "n/a"), ("s", "pending"), None,
         ("inline", " 512")],
    ]
    book = make_xlsx(header, data)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("export 1/Sheet.xlsx", book)
        z.writestr("readme.txt", "not a sheet")
    files = spark.createDataFrame(
        [("a/one.xlsx", book), ("a/two.zip", archive.getvalue()), ("a/~$lock.xlsx", b"\x00junk"),
         ("a/cut.xlsx", book[: len(book) // 2]), ("a/header.xlsx", make_xlsx(header, [])), ("a/notes.txt", b"x")],
        "path string, content binary",
    )
    parsed = parse_workbook_files(files, num_partitions=3).cache()
    got = sorted(tuple(r) for r in workbook_rows(parsed).collect())
    first = ("30000053", "85123", " Mug ", "6", "2010-12-01 10:32:00", "2.55", "12583", "France ")
    second = ("30000053", "85123a", None, "n/a", "pending", None, " 512", "France")
    assert got == sorted([("a/one.xlsx", None) + first, ("a/one.xlsx", None) + second,
                          ("a/two.zip", "export 1/Sheet.xlsx") + first, ("a/two.zip", "export 1/Sheet.xlsx") + second])
    bad = sorted(r.path for r in unreadable_files(parsed).collect())
    assert bad == ["a/cut.xlsx", "a/~$lock.xlsx"]


def test_csv_round_trip(spark, data_dir, scratch):
    clean = clean_transactions(read_invoice_lines(spark, os.path.join(data_dir, "sf0.001")))
    # Invented descriptions holding a quote, a comma and a line break.
    extra = clean.limit(3).selectExpr(*[c if c != "Description" else "'He said \"hi\", then\\nleft' AS Description"
                                        for c in CLEAN_COLUMNS])
    data = clean.unionByName(extra)
    out = os.path.join(scratch, "csv")
    write_csv(data.coalesce(2), out)
    assert_same_rows(read_csv(spark, out).toPandas(), data.toPandas())
    bodies = spark.read.text(out, wholetext=True).selectExpr("'f' || monotonically_increasing_id() AS path", "value AS body")
    assert_same_rows(parse_csv_exports(bodies).toPandas(), data.toPandas())


def test_csv_null_tokens(spark):
    # Invented export rows with null tokens.
    body = ",".join(CLEAN_COLUMNS) + "\n" + \
        '1,A,NA,2,2011-01-02 10:00:00,1.5,00042,"Fr, ance",3.00,2011,1,Jan,Sunday,10,52\n' + \
        '2,B,,2,2011-01-02 10:00:00,1.5,<NA>,N/A,3.00,2011,1,Jan,Sunday,10,52\n'
    got = parse_csv_exports(spark.createDataFrame([("x.csv", body)], "path string, body string")).collect()
    assert [(r.Description, r.CustomerID, r.Country) for r in got] == [(None, "00042", "Fr, ance"), (None, None, None)]


def test_fact_table_round_trip(spark, data_dir, scratch):
    clean = clean_transactions(read_invoice_lines(spark, os.path.join(data_dir, "sf0.001")))
    path = os.path.join(scratch, "fact")
    write_fact_table(clean, path, num_partitions=4)
    stored = read_fact_table(spark, path)
    assert stored.schema == clean.schema
    assert_same_rows(stored.toPandas(), clean.toPandas())
    assert any(name.startswith("Year=") for name in os.listdir(path))


def test_cleaning_job_reports_match_operators(spark, data_dir, scratch):
    from tillroll.operators import quality
    from tillroll.plans.jobs import run_cleaning

    raw = read_invoice_lines(spark, os.path.join(data_dir, "sf0.001"))
    run = run_cleaning(spark, raw, scratch, csv_dir=os.path.join(scratch, "csv"))
    assert_same_rows(run.funnel.toPandas(), quality.cleaning_funnel(raw).toPandas())
    assert_same_rows(run.raw_profile.toPandas(), quality.profile_columns(raw).toPandas())
    assert_same_rows(run.clean.toPandas(), clean_transactions(raw).toPandas())
    assert spark.read.parquet(run.rejected_path).count() == quality.cleaning_funnel(raw).filter(
        "Step between 1 and 4").groupBy().sum("Removed").first()[0]
