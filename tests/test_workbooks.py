"""Workbook landing: a small spreadsheet written here is read back line for line."""

import os
import zipfile
from xml.sax.saxutils import escape

from tillroll.sources import workbooks


def _cell(ref, value, style=None):
    s = f' s="{style}"' if style is not None else ""
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"{s}><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, tuple):  # shared string index
        return f'<c r="{ref}" t="s"{s}><v>{value[0]}</v></c>'
    return f'<c r="{ref}"{s}><v>{value}</v></c>'


def write_workbook(path, sheet_name, rows, shared=()):
    """A minimal .xlsx: rows of cells (text inline, (i,) for shared string i,
    numbers, or ('date', serial)/('time', serial) using date/time styles)."""
    letters = "ABCDEFGHIJKL"
    body = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{letters[c]}{r}"
            if isinstance(v, tuple) and v and v[0] in ("date", "time"):
                cells.append(_cell(ref, v[1], style=1 if v[0] == "date" else 2))
            else:
                cells.append(_cell(ref, v))
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{main}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="164" formatCode="hh:mm:ss"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
                   '</cellXfs></styleSheet>')


HEADER = ["Check ID", "Item Name", " Date ", "Sale Time - Exact", "Is Beverage on Check?",
          "Cost Center", "Category", "Day Part", "Gross Revenue", "Notes & Comments"]


def test_workbooks_round_trip(spark, scratch):
    folder = os.path.join(scratch, "workbooks")
    os.makedirs(folder)
    # Made-up sales lines: a shared string, a date and a time stored as numbers,
    # a text date, an accented name, a NULL revenue and an empty row.
    write_workbook(os.path.join(folder, "a.xlsx"), "POS", [
        HEADER,
        [101, (0,), ("date", 45658), ("time", 0.5), "Yes", "North", "Food > Entrée", "Lunch", 6.5, "x"],
        [None] * 10,
        [102, "Coffee - Café au Lait", "2025-01-02", "08:15:00", " no ", "North", "Beverage > Hot",
         "Breakfast", None, None],
    ], shared=["Grill - Burger"])
    write_workbook(os.path.join(folder, "b.xlsx"), "Sheet1", [HEADER, [103] + [None] * 9])
    write_workbook(os.path.join(folder, "c.xlsx"), "POS", [HEADER[:7], [104, "Tea"]])
    lines = workbooks.read_workbooks(spark, folder).orderBy("src_row").collect()
    assert [(r.src_row, r.check_id, r.item_name) for r in lines] == [
        (1, 101, "Grill - Burger"), (2, 102, "Coffee - Café au Lait")]
    first = lines[0]
    assert (first.date, first.sale_time_exact, first.gross_revenue) == ("2025-01-01", "12:00:00", 6.5)
    assert first.category == "Food > Entrée" and lines[1].gross_revenue is None
    assert lines[1].is_beverage_on_check == " no "
    problems = {os.path.basename(r.src_file): r.problem
                for r in workbooks.workbook_problems(spark, folder).collect()}
    assert problems == {"b.xlsx": "no sheet named POS",
                        "c.xlsx": "missing columns: day_part, gross_revenue"}
