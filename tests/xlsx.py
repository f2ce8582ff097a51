"""A tiny .xlsx writer for tests: inline-string text cells, numeric cells, dates, blanks."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC_RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _ref(col: int, row: int) -> str:
    letters = ""
    col += 1
    while col:
        col, r = divmod(col - 1, 26)
        letters = chr(65 + r) + letters
    return f"{letters}{row}"


def workbook(sheets: dict[str, list[list]], date_format: str = "dd/mm/yyyy hh:mm",
             placed: bool = True) -> bytes:
    """``{sheet name: rows}``; the first row is the header. Rows and cells name their place only if ``placed``."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{DOC_RELS}"><sheets>'
                   + "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                             for i, n in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{RELS}">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml" Type="worksheet"/>'
                             for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="{date_format}"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        for i, rows in enumerate(sheets.values()):
            body = []
            for r, values in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(values):
                    if v is None:
                        continue
                    if isinstance(v, dt.datetime):  # days since 1899-12-30, in the second cell style
                        days = (v - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)
                        cells.append(f'<c r="{_ref(c, r)}" s="1"><v>{days!r}</v></c>')
                    elif isinstance(v, (int, float)):
                        cells.append(f'<c r="{_ref(c, r)}"><v>{v}</v></c>')
                    else:
                        cells.append(f'<c r="{_ref(c, r)}" t="inlineStr"><is><t xml:space="preserve">'
                                     f'{escape(v)}</t></is></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            body = "".join(body) if placed else re.sub(' r="[A-Z]*[0-9]+"', "", "".join(body))
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()
