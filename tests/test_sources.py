"""Round trips of the file readers and writers, on files the tests build themselves."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from sheetsmith.plans import exports
from sheetsmith.sources import files, workbook
from sheetsmith.sources.sheets import SHEET_SCHEMAS

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_xlsx(path, sheets, shared=None, styles=None):
    """A hand-written workbook: ``sheets`` is [(name, sheetData xml)], ``shared`` the shared strings xml."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/s{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        if shared is not None:
            rels += f'<Relationship Id="rS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{shared}</sst>")
        if styles is not None:
            rels += f'<Relationship Id="rT" Type="{REL}/styles" Target="styles.xml"/>'
            z.writestr("xl/styles.xml", f"<styleSheet {NS}>{styles}</styleSheet>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + rels + "</Relationships>")
        for i, (_, data) in enumerate(sheets):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f"<worksheet {NS}><sheetData>{data}</sheetData></worksheet>")


def test_workbook_cell_kinds(spark, scratch):
    shared = ('<si><t>id</t></si><si><t xml:space="preserve"> padded </t></si>'
              '<si><r><t>rich </t></r><r><t>text</t></r></si><si><t>when</t></si><si><t>flag</t></si>')
    styles = '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
    cover = '<row r="1"><c r="A1" t="inlineStr"><is><t>cover</t></is></c></row>'
    data = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>name</t></is></c>'
            '<c r="C1" t="s"><v>3</v></c><c r="D1" t="s"><v>4</v></c></row>'
            '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" s="1"><v>38763.5</v></c>'
            '<c r="D2" t="b"><v>1</v></c></row>'
            '<row r="3"><c r="A3"><v>8</v></c><c r="C3" s="1"><v>38764</v></c><c r="D3" t="b"><v>0</v></c></row>'
            '<row r="5"><c r="A5"><v>9</v></c><c r="B5" t="s"><v>2</v></c></row>')
    header_only = '<row r="1"><c r="A1" t="inlineStr"><is><t>only</t></is></c></row>'
    path = f"{scratch}/kinds.xlsx"
    write_xlsx(path, [("cover", cover), ("things", data), ("empty", header_only)], shared, styles)
    tables = workbook.read_workbook(spark, scratch)
    assert set(tables) == {"things", "empty"}
    t = tables["things"]
    assert dict(t.dtypes) == {"id": "bigint", "name": "string", "when": "timestamp", "flag": "boolean",
                              "workbook": "string"}
    rows = sorted(t.collect(), key=lambda r: r.id)
    assert [r.name for r in rows] == [" padded ", None, "rich text"]
    assert rows[0].when == dt.datetime(2006, 2, 15, 12, 0)
    assert [r.flag for r in rows] == [True, False, None]
    assert {r.workbook for r in rows} == {"kinds.xlsx"}
    assert tables["empty"].count() == 0
    summary = {(r.sheet_name, r.n_rows) for r in workbook.sheets_read(workbook.decoded_workbooks(spark, scratch)).collect()}
    assert summary == {("things", 3), ("empty", 0)}
    only = workbook.read_sheet(spark, scratch, 1)
    assert only.count() == 3


def test_cells_beyond_the_header_are_kept(spark, scratch):
    cover = '<row r="1"><c r="A1" t="inlineStr"><is><t>c</t></is></c></row>'
    data = ('<row r="1"><c r="A1" t="inlineStr"><is><t>id</t></is></c></row><row r="2"><c r="A2"><v>1</v></c></row>'
            '<row r="3"><c r="A3"><v>2</v></c><c r="C3" t="inlineStr"><is><t>note</t></is></c></row>')
    write_xlsx(f"{scratch}/wide.xlsx", [("cover", cover), ("p", data)])
    table = workbook.read_workbook(spark, scratch)["p"]
    assert table.columns == ["id", "Unnamed: 1", "Unnamed: 2", "workbook"]
    assert [tuple(r)[:3] for r in table.orderBy("id").collect()] == [(1, None, None), (2, None, "note")]


def test_same_column_name_typed_per_sheet(spark, scratch):
    nums = ('<row r="1"><c r="A1" t="inlineStr"><is><t>v</t></is></c></row>'
            '<row r="2"><c r="A2"><v>3</v></c></row><row r="3"><c r="A3"><v>4</v></c></row>')
    texts = ('<row r="1"><c r="A1" t="inlineStr"><is><t>v</t></is></c><c r="B1" t="inlineStr"><is><t>w</t></is></c></row>'
             '<row r="2"><c r="A2" t="inlineStr"><is><t>x</t></is></c></row>')
    cover = '<row r="1"><c r="A1" t="inlineStr"><is><t>c</t></is></c></row>'
    write_xlsx(f"{scratch}/m.xlsx", [("cover", cover), ("p", nums), ("q", texts)])
    tables = workbook.read_workbook(spark, scratch)
    assert dict(tables["p"].dtypes)["v"] == "bigint"
    assert dict(tables["q"].dtypes) == {"v": "string", "w": "string", "workbook": "string"}
    assert sorted(r.v for r in tables["p"].collect()) == [3, 4]
    assert [(r.v, r.w) for r in tables["q"].collect()] == [("x", None)]


def test_workbooks_align_by_header_name(spark, scratch):
    a = ('<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c><c r="B1" t="inlineStr"><is><t>y</t></is></c></row>'
         '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="inlineStr"><is><t>a</t></is></c></row>')
    b = ('<row r="1"><c r="A1" t="inlineStr"><is><t>y</t></is></c><c r="B1" t="inlineStr"><is><t>x</t></is></c></row>'
         '<row r="2"><c r="A2" t="inlineStr"><is><t>b</t></is></c><c r="B2"><v>2.5</v></c></row>')
    cover = '<row r="1"><c r="A1" t="inlineStr"><is><t>c</t></is></c></row>'
    write_xlsx(f"{scratch}/a.xlsx", [("cover", cover), ("t", a)])
    write_xlsx(f"{scratch}/b.xlsx", [("cover", cover), ("t", b)])
    t = workbook.read_workbook(spark, scratch)["t"]
    assert dict(t.dtypes)["x"] == "double"
    assert sorted((r.x, r.y, r.workbook) for r in t.collect()) == [(1.0, "a", "a.xlsx"), (2.5, "b", "b.xlsx")]


INLINE = '<c r="{}" t="inlineStr"><is><t>{}</t></is></c>'


def grid(*rows):
    """Sheet data from rows of values: numbers as they are, text inline, None as no cell."""
    out = []
    for n, row in enumerate(rows, 1):
        cells = [f"{chr(65 + i)}{n}" for i in range(len(row))]
        out.append(f'<row r="{n}">' + "".join(
            "" if v is None else INLINE.format(c, v) if isinstance(v, str) else f'<c r="{c}"><v>{v}</v></c>' for c, v in zip(cells, row)) + "</row>")
    return "".join(out)


def test_large_numbers_and_plan(spark, scratch):
    data = grid(["small", "large", "huge", "mixed"], [1, 2**63, 10**40, 5], [-2**63, 7, 1, 2**70], [3, 4, 5, 0.5])
    write_xlsx(f"{scratch}/n.xlsx", [("cover", grid(["c"])), ("p", data), ("q", grid(["v"], ["x"]))])
    table = workbook.read_workbook(spark, scratch)["p"]
    assert [t for _, t in table.dtypes] == ["bigint", "decimal(38,0)", "double", "double", "string"]
    assert sorted((r.small, int(r.large)) for r in table.collect()) == [(-2**63, 7), (1, 2**63), (3, 4)]
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "map_from" not in plan and "Join" not in plan and "sheet_name" in plan[plan.index("PartitionFilters"):]


def test_sheets_without_a_header_row(spark, scratch):
    write_xlsx(f"{scratch}/blank.xlsx", [("cover", grid(["c"])), ("blank", ""), ("late", '<row r="3"><c r="B3"><v>4</v></c></row>')])
    cells = workbook.decoded_workbooks(spark, scratch)
    assert {(r.sheet_name, r.n_rows) for r in workbook.sheets_read(cells).collect()} == {("blank", 0), ("late", 1)}
    tables = workbook.sheet_tables(cells)
    assert list(tables) == ["late"] and [tuple(r)[:2] for r in tables["late"].collect()] == [(None, 4)]


def test_csv_keeps_padding_and_quoted_commas(spark, scratch):
    path = f"{scratch}/csv"
    os.makedirs(path)
    with open(f"{path}/part-a.csv", "w") as f:
        # made up for the test: padded header and values, a quoted comma, an empty field
        f.write('id, name,store\n1, ANA,"3, east"\n2,,4\n')
    df = files.read_csv(spark, path)
    assert df.columns == ["id", " name", "store"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, " ANA", "3, east"), (2, None, "4")]


def test_csv_quotes_backslashes_and_line_breaks(spark, scratch):
    path = f"{scratch}/quoted"
    os.makedirs(path)
    values = ['said "hi", left', 'C:\\', '"', 'DE\\LEON, "x"', "a,b", 'two\nlines "here"']
    with open(f"{path}/a.csv", "w") as f:
        f.write("id,text,last\n" + "".join('%d,"%s",z\n' % (i, v.replace('"', '""')) for i, v in enumerate(values)))
    rows = files.read_csv(spark, path, line_breaks_in_values=True).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(i, v, "z") for i, v in enumerate(values)]
    rows = files.read_csv(spark, path).where("last = 'z'").collect()
    assert [r.text for r in sorted(rows[:5], key=lambda r: r.id)] == values[:5]


def test_json_lines_union_of_keys(spark, scratch):
    path = f"{scratch}/json"
    os.makedirs(path)
    with open(f"{path}/a.json", "w") as f:
        f.write('{"id": 1, "name": "DE\\\\LEON\\t\\"x\\""}\n{"id": 2}\n')
    df = files.read_json(spark, path)
    assert sorted((r.id, r.name) for r in df.collect()) == [(1, 'DE\\LEON\t"x"'), (2, None)]


def test_read_by_extension_rejects_other_files(spark, scratch):
    for name in ("x.txt", "x.CSV"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("a,b\n1,2\n")
        with pytest.raises(ValueError, match=name):
            files.read_by_extension(spark, f"{scratch}/{name}")
    os.makedirs(f"{scratch}/t.csv")
    with open(f"{scratch}/t.csv/p.csv", "w") as f:
        f.write("a,b\n1,2\n")
    report = {r.path: r for r in files.read_folder_by_extension(spark, scratch, with_errors=True).collect()}
    assert report["t.csv"].status == "read" and report["t.csv"].n_rows == 1
    assert report["x.txt"].status == "rejected" and report["x.CSV"].status == "rejected"
    assert "x.txt" in report["x.txt"].error


def test_single_csv_file_replaces_output(spark, scratch):
    df = spark.createDataFrame([(1, " a "), (2, None)], "id long, v string").repartition(3)
    out = f"{scratch}/one"
    files.write_csv_single(df, out)
    files.write_csv_single(df, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.option("header", True).csv(out)
    assert sorted((r.id, r.v) for r in back.collect()) == [("1", "a"), ("2", None)]


def test_single_csv_file_is_written_and_read_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "_PIECE_BYTES", 1000)
    schema = SHEET_SCHEMAS["rental"]
    rows = spark.range(0, 900, 1, 3).selectExpr(*[f"cast(id as {f.dataType.simpleString()}) as {f.name}" for f in schema.fields])
    for breaks, folder in ((False, "plain"), (True, "broken")):
        # Some made-up dates hold a line break.
        dates = F.when(F.lit(breaks) & (F.col("rental_id") % 300 == 7), F.lit('a\n"b", c')).otherwise(F.col("rental_date"))
        rows.withColumn("rental_date", dates).write.parquet(f"{scratch}/{folder}/rental_sheet.parquet")
        back = exports.rentals_to_csv(spark, f"{scratch}/{folder}", f"{scratch}/{folder}/out")
        want = sorted((str(i), 'a\n"b", c' if breaks and i % 300 == 7 else str(i), str(i)) for i in range(900))
        assert sorted((r.rental_id, r.rental_date, r.source_file) for r in back.collect()) == want
        assert len([p for p in os.listdir(f"{scratch}/{folder}/out") if "part-" in p]) == 1
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        try:
            assert (back.select("*").rdd.getNumPartitions() > 1) != breaks
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sheet_rows_do_not_depend_on_where_the_xml_is_cut(monkeypatch):
    cells = "".join(f'<x:row r="{r}"><x:c r="B{r}"><x:v>{r}</x:v></x:c><x:c t="inlineStr"><x:is><x:t>a&amp;_x0041_{r}</x:t></x:is></x:c></x:row><!-- </x:row> -->'
                    for r in range(1, 8))
    xml = f'<x:worksheet xmlns:x="urn:sheet"><x:cols><x:col/></x:cols><x:sheetData>{cells}</x:sheetData><x:pageMargins/></x:worksheet>'
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as book:
        book.writestr("sheet.xml", xml)
    want = [(r, [None, str(r), f"a&A{r}"], [0, workbook.WHOLE, workbook.TEXT]) for r in range(1, 8)]
    for size in (1, 7, 100, 1 << 18):
        monkeypatch.setattr(workbook, "_PIECE_BYTES", size)
        with zipfile.ZipFile(packed) as book:
            assert list(workbook._sheet_rows(book, "sheet.xml", [], set(), False)) == want


def test_plain_rows_are_read_without_the_xml_parser(monkeypatch):
    cells = ['<c r="A{0}" t="inlineStr"><is><t>a &amp; _x0041_</t></is></c>', '<c r="C{0}"><v>{0}.5</v></c>', '<c r="D{0}" s="1"/>',
             '<c r="AB{0}" t="s"><v>1</v></c>', '<c r="AC{0}" s="1"><v>2</v></c>', '<c r="AD{0}" t="b"><v>1</v></c>',
             '<c r="AE{0}"><v>12345678901234567890</v></c>', '<c r="AF{0}"><v></v></c>']
    rows = [f'<row r="{r}" spans="1:9">' + "".join(c.format(r) for c in cells[r % 4:]) + "</row>" for r in range(1, 30)]
    odd = '<row r="30"><c r="A30"><f>1+1</f><v>2</v></c></row><row r="31"><c r="B31"><v>3</v></c></row>'

    def read(body, pieces):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as book:
            book.writestr("sheet.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>')
        with zipfile.ZipFile(packed) as book:
            parsed = list(parser(book, "sheet.xml", ["x", "y"], {1}, False))
            found = []
            monkeypatch.setattr(workbook, "_PIECE_BYTES", pieces)
            for some in workbook._row_batches(book, "sheet.xml", ["x", "y"], {1}, False, 3):
                kinds = [[0] * len(v) for v in some.values.to_pylist()]
                for row, column, kind in zip(some.owner.tolist(), some.columns.tolist(), some.kinds.tolist()):
                    kinds[row][column] = kind
                found += zip(some.numbers.tolist(), some.values.to_pylist(), kinds)
        assert found == parsed

    parser = workbook._sheet_rows
    for pieces in (200, 1000, 1 << 20):
        read("".join(rows) + odd, pieces)
    monkeypatch.setattr(workbook, "_sheet_rows", None)
    for pieces in (200, 1000, 1 << 20):
        read("".join(rows), pieces)
