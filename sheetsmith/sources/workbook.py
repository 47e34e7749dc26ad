"""Read folders of XLSX workbooks as Spark tables, decoding every file on the executors.

A workbook is a zip of XML parts.  Files are listed with Spark's ``binaryFile`` source and decoded in
``mapInArrow`` with the standard library's ``zipfile``, so parallelism comes from the number of files and
no workbook passes through the driver.  (A zipped part cannot be split, so each single file must fit in a
task's memory; rows leave the decoder in bounded Arrow batches.)  Rows of plain cells, which are nearly all,
are read a piece of XML at a time as arrays; where a piece holds anything else, the streaming XML parser
reads the rest of the sheet.

Every file is decoded once, into a written table partitioned by sheet name and header layout.  Each sheet
becomes a table by reading its own partitions and addressing cells by position; files whose headers differ
are aligned by name.  The decoder also notes, per file and sheet, the data rows and which kinds of values
each column holds, so types need no further pass: whole numbers give ``bigint`` (``decimal`` beyond 64
bits), other numbers ``double``, all dates ``timestamp``, all booleans ``boolean``, anything else
``string``.  Blank cells are null.  Each table gets a ``workbook`` column with the file name.  Only distinct
layouts reach the driver.
"""

from __future__ import annotations

import hashlib
import io
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from sheetsmith.session import new_work_dir

# One row per sheet row below the header, and one per file and sheet with row number 0: its ``values`` are the header,
# blank beyond the last header cell, ``column_kinds`` the kinds of value in each column and ``n_rows`` the data rows.
CELLS_SCHEMA = ("source_file string, sheet_name string, layout string, row_number bigint, values array<string>, "
                "column_kinds array<int>, n_rows bigint")

# Kinds of cell values, as bits: whole numbers of 64 bits and beyond, other numbers, text and errors, booleans, dates.
WHOLE, WIDE, FRACTION, TEXT, BOOLEAN, DATE = 1, 2, 4, 8, 16, 32

# Built-in number formats that display dates or times (ECMA-376, part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])

# Bytes of a sheet's XML read at a time.
_PIECE_BYTES = 1 << 20

# The tags of rows with plain cells, told by the two bytes after "<", and which may follow which.
_TAGS = {"row": b"ro", "/row": b"/r", "c": b"c ", "/c": b"/c", "v": b"v>", "/v": b"/v", "is": b"is", "/is": b"/i",
         "t": b"t>", "/t": b"/t", "c/": b""}
_TAG = {name: i for i, name in enumerate(_TAGS, 1)}
_TAG_OF_BYTES = {int.from_bytes(start): _TAG[name] for name, start in _TAGS.items() if start} | {int.from_bytes(b"t "): _TAG["t"]}
_NEXT_TAGS = {"row": "c c/ /row", "/row": "row", "c": "v is /c", "/c": "c c/ /row", "c/": "c c/ /row", "v": "/v", "/v": "/c",
              "is": "t", "t": "/t", "/t": "/is", "/is": "/c"}

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"([A-Z]+)(\d+)")
_ATTRIBUTES = re.compile(r'(?: [a-z]+="[^"&]*")*')
_ATTRIBUTE = re.compile(r' ([a-z]+)="([^"]*)"')
_ENCODING = re.compile(rb"""<\?xml[^>]*encoding=["']([^"']*)""")
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes spreadsheet XML uses for characters XML cannot hold."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _column_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem: ET.Element) -> str:
    """Text of a string item: its ``t`` children, rich-text runs included, phonetic runs excluded."""
    parts = []
    for node in elem.iter():
        name = _local(node.tag)
        if name == "rPh":
            continue
        if name == "t" and node.text:
            parts.append(node.text)
    return _unescape("".join(parts))


def _shared_strings(zf: zipfile.ZipFile, target: str | None) -> list[str]:
    if not target or target not in zf.namelist():
        return []
    out = []
    with zf.open(target) as f:
        for _, elem in ET.iterparse(f):
            if _local(elem.tag) == "si":
                # phonetic runs sit inside si; drop them before collecting the text
                for ph in [c for c in elem if _local(c.tag) == "rPh"]:
                    elem.remove(ph)
                out.append(_text_of(elem))
                elem.clear()
    return out


def _date_styles(zf: zipfile.ZipFile, target: str | None) -> set[int]:
    """Indexes of cell formats that display a date."""
    if not target or target not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read(target))
    custom = {}
    for e in root.iter():
        if _local(e.tag) == "numFmt":
            code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", e.get("formatCode", ""))
            custom[int(e.get("numFmtId", "0"))] = bool(_DATE_CODE.search(code))
    dates = set()
    for e in root.iter():
        if _local(e.tag) == "cellXfs":
            for i, xf in enumerate(x for x in e if _local(x.tag) == "xf"):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or custom.get(fid, False):
                    dates.add(i)
    return dates


def _serial_to_text(value: str, date1904: bool) -> str:
    import datetime as dt
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    t = base + dt.timedelta(days=float(value))
    t = t.replace(microsecond=(t.microsecond // 1000) * 1000)
    return t.strftime("%Y-%m-%d %H:%M:%S")


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target[1:]
    parts = base.split("/")[:-1] + target.split("/")
    out: list[str] = []
    for p in parts:
        if p == "..":
            out.pop()
        elif p not in ("", "."):
            out.append(p)
    return "/".join(out)


def _workbook_parts(zf: zipfile.ZipFile):
    """Sheets in workbook order as ``(name, part)``, plus shared strings, styles and the date system."""
    rels = {}
    rel_targets = {}
    root = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in root:
        rels[r.get("Id")] = _resolve("xl/workbook.xml", r.get("Target", ""))
        rel_targets[r.get("Type", "").rsplit("/", 1)[-1]] = rels[r.get("Id")]
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    date1904 = any(_local(e.tag) == "workbookPr" and e.get("date1904") in ("1", "true") for e in wb.iter())
    sheets = []
    for e in wb.iter():
        if _local(e.tag) == "sheet":
            rid = next((v for k, v in e.attrib.items() if _local(k) == "id"), None)
            sheets.append((e.get("name"), rels.get(rid)))
    return sheets, rel_targets.get("sharedStrings"), rel_targets.get("styles"), date1904


def _number_kind(raw: str) -> int:
    if "." in raw or "e" in raw or "E" in raw:
        return FRACTION
    return WHOLE if len(raw) < 19 or -(1 << 63) <= int(raw) < 1 << 63 else WIDE if len(raw.lstrip("-0")) < 39 else FRACTION


class _Rows(NamedTuple):
    """Some rows of a sheet; cells are listed with their row's place here, their column and their kind of value."""

    numbers: np.ndarray
    values: pa.ListArray
    owner: np.ndarray
    columns: np.ndarray
    kinds: np.ndarray


def _cell_value(kind: str, raw: str, is_date: bool, strings: list[str], date1904: bool) -> tuple[str, int]:
    """What a cell of this type shows, and the kind of value, from the text of its ``v`` element."""
    if kind == "s":
        return strings[int(raw)], TEXT
    if kind == "str":
        return _unescape(raw), TEXT
    if kind == "b":
        return ("true" if raw.strip() in ("1", "true") else "false"), BOOLEAN
    if kind == "e":
        return raw, TEXT
    if kind == "d":
        return raw.replace("T", " ")[:19], DATE
    return (_serial_to_text(raw, date1904), DATE) if is_date else (raw, _number_kind(raw.strip()))


def _row_elements(zf: zipfile.ZipFile, part: str) -> Iterator[ET.Element]:
    """The ``row`` elements of a sheet, read a piece of the part at a time; each is dropped after its use.

    The tree grows below an element of our own, so no Python code runs for the many elements inside the rows.
    """
    builder = ET.TreeBuilder()
    top = builder.start("top", {})
    parser = ET.XMLParser(target=builder)
    rows = None
    with zf.open(part) as f:
        while piece := f.read(_PIECE_BYTES):
            parser.feed(piece)
            if rows is None:
                rows = next((e for sheet in top for e in sheet if _local(e.tag) == "sheetData"), None)
            if rows is not None and len(rows) > 1:
                # The last one may still be growing.
                yield from (e for e in rows[:-1] if _local(e.tag) == "row")
                del rows[:-1]
    builder.end("top")
    parser.close()
    yield from (e for e in (rows if rows is not None else ()) if _local(e.tag) == "row")


def _sheet_rows(zf: zipfile.ZipFile, part: str, strings: list[str], dates: set[int], date1904: bool):
    """Rows of any sheet as ``(row_number, values, kinds)``; skipped cells are blank (null)."""
    next_row = 1
    columns: dict[str, int] = {}
    for elem in _row_elements(zf, part):
        space = elem.tag[:-len("row")]
        cell_tag, value_tag, inline_tag, text_tag = (space + name for name in ("c", "v", "is", "t"))
        number = int(elem.get("r")) if elem.get("r") else next_row
        next_row = number + 1
        values: list[str | None] = []
        kinds: list[int] = []
        col = 0
        for c in elem:
            if c.tag != cell_tag:
                continue
            ref = c.get("r")
            if ref:
                letters = ref.rstrip("0123456789")
                idx = columns.get(letters)
                if idx is None:
                    idx = columns[letters] = _column_index(ref)
            else:
                idx = col
            col = idx + 1
            t = c.get("t", "n")
            v = None
            kind = None
            if t == "inlineStr":
                is_ = c.find(inline_tag)
                if is_ is not None:
                    plain = len(is_) == 1 and is_[0].tag == text_tag
                    v, kind = _unescape(is_[0].text or "") if plain else _text_of(is_), TEXT
            else:
                raw = c.findtext(value_tag)
                if raw:
                    v, kind = _cell_value(t, raw, int(c.get("s", "0")) in dates, strings, date1904)
            if v is None:
                continue
            while len(values) < idx:
                values.append(None)
                kinds.append(0)
            values.append(v)
            kinds.append(kind)
        yield number, values, kinds


def _gathered(rows: list[tuple[int, list, list]]) -> _Rows:
    lengths = [len(values) for _, values, _ in rows]
    return _Rows(np.array([number for number, _, _ in rows], np.int64), pa.array([values for _, values, _ in rows], pa.list_(pa.string())),
                 np.repeat(np.arange(len(rows)), lengths), np.array([i for n in lengths for i in range(n)], np.int64),
                 np.array([kind for _, _, kinds in rows for kind in kinds], np.int32))


def _parts(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end; the ranges follow one another."""
    if not len(starts):
        return pa.array([], pa.string())
    bounds = np.stack([starts, ends], axis=1).ravel().astype(np.int64)
    both = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return both.take(pa.array(np.arange(0, len(bounds), 2))).cast(pa.string())


def _replaced(values: pa.Array, chosen: np.ndarray, new: list[str]) -> pa.Array:
    return pc.replace_with_mask(values, pa.array(chosen), pa.array(new, pa.string()))


def _tag_tables() -> tuple[np.ndarray, np.ndarray]:
    tags = np.zeros(1 << 16, np.uint8)
    tags[list(_TAG_OF_BYTES)] = list(_TAG_OF_BYTES.values())
    follows = np.zeros((len(_TAG) + 1, len(_TAG) + 1), bool)
    for name, others in _NEXT_TAGS.items():
        follows[_TAG[name], [_TAG[other] for other in others.split()]] = True
    return tags, follows


def _plain_rows(data: bytes, tables: tuple[np.ndarray, np.ndarray], strings: list[str], dates: set[int], date1904: bool) -> _Rows | None:
    """The rows of a piece of XML that holds whole rows; None if anything in it calls for the XML parser."""
    text = np.frombuffer(data, np.uint8)
    low = text[text < 32]
    opened, closed = np.flatnonzero(text == ord("<")), np.flatnonzero(text == ord(">"))
    if (len(opened) != len(closed) or (opened > closed).any() or (closed[:-1] > opened[1:]).any()
            or not np.isin(low, (9, 10, 13)).all()):
        return None
    tag_of_bytes, follows = tables
    tags = tag_of_bytes[text[opened + 1].astype(np.int64) << 8 | text[opened + 2]]
    bare = text[closed - 1] == ord("/")
    if (bare & (tags != _TAG["c"])).any():
        return None
    tags[bare] = _TAG["c/"]
    if tags[0] != _TAG["row"] or not follows[tags[:-1], tags[1:]].all():
        return None
    # Rows and cells must name their place first.
    rows, cells = opened[tags == _TAG["row"]], np.flatnonzero(tags == _TAG["c"])
    cells = cells[tags[cells + 1] != _TAG["/c"]]
    at = opened[cells]
    quotes = np.flatnonzero(text == ord('"'))
    for places in (rows + 5, at + 3):
        if not all((text[places + i] == byte).all() for i, byte in enumerate(b'r="')):
            return None
    numbers = _parts(data, rows + 8, quotes[np.searchsorted(quotes, rows + 8)]).cast(pa.int64()).to_numpy()
    columns, more = np.zeros(len(at), np.int64), np.ones(len(at), bool)
    for i in range(4):
        letter = text[at + 6 + i]
        more = more & (letter >= ord("A")) & (letter <= ord("Z"))
        columns = np.where(more, columns * 26 + letter - 64, columns)
    columns -= 1
    owner = np.searchsorted(rows, at) - 1
    if more.any() or (columns < 0).any() or (np.diff(owner * (1 << 20) + columns) <= 0).any():
        return None
    attributes = _parts(data, quotes[np.searchsorted(quotes, at + 6)] + 1, closed[cells]).dictionary_encode()
    known = attributes.dictionary.to_pylist()
    if not all(_ATTRIBUTES.fullmatch(a) for a in known):
        return None
    found = [dict(_ATTRIBUTE.findall(a)) for a in known]
    types = [a.get("t", "n") for a in found]
    dated = [int(a.get("s", "0")) in dates for a in found]
    style = attributes.indices.to_numpy()
    inline = tags[cells + 1] == _TAG["is"]
    if (np.array([t == "inlineStr" for t in types], bool)[style] != inline).any():
        return None
    before = cells + 1 + inline
    starts, ends = closed[before] + 1, opened[before + 1]
    values = _parts(data, starts, ends)
    if b"&" in data or b"\r" in data:
        marked = pc.match_substring_regex(values, "[&\r]").to_numpy(zero_copy_only=False)
        values = _replaced(values, marked, [ET.fromstring(f"<t>{v}</t>").text for v in values.filter(pa.array(marked)).to_pylist()])
    if b"_x" in data:
        marked = inline & pc.match_substring(values, "_x").to_numpy(zero_copy_only=False)
        values = _replaced(values, marked, [_unescape(v) for v in values.filter(pa.array(marked)).to_pylist()])
    kinds = np.full(len(cells), TEXT, np.int32)
    number = np.array([t == "n" and not d for t, d in zip(types, dated)], bool)[style]
    fraction = pc.match_substring_regex(values.filter(pa.array(number)), "[.eE]").to_numpy(zero_copy_only=False)
    kinds[number] = np.where(fraction, FRACTION, WHOLE)
    filled = inline | (ends > starts)
    other = filled & ~inline & (~number | (ends - starts >= 19))
    if other.any():
        read = [_cell_value(types[s], v, dated[s], strings, date1904)
                for s, v in zip(style[other].tolist(), values.filter(pa.array(other)).to_pylist())]
        values = _replaced(values, other, [v for v, _ in read])
        kinds[other] = [kind for _, kind in read]
    owner, columns, kinds = owner[filled], columns[filled], kinds[filled]
    width = np.zeros(len(rows), np.int64)
    np.maximum.at(width, owner, columns + 1)
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(width)])
    source = np.full(offsets[-1], -1)
    source[offsets[owner] + columns] = np.flatnonzero(filled)
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.take(pa.array(source, mask=source < 0)))
    return _Rows(numbers, lists, owner, columns, kinds)


def _row_batches(zf: zipfile.ZipFile, part: str, strings: list[str], dates: set[int], date1904: bool, most_rows: int) -> Iterator[_Rows]:
    """The rows of one sheet in order, some at a time."""
    tables, n_read = _tag_tables(), 0
    with zf.open(part) as f:
        rest = f.read(_PIECE_BYTES)
        head, found, rest = rest.partition(b"<sheetData>")
        encoding = _ENCODING.search(head)
        plain = found and b"<!" not in head and (not encoding or encoding[1].lower() == b"utf-8")
        while plain:
            end = rest.rfind(b"</row>") + len(b"</row>")
            if end >= len(b"</row>"):
                try:
                    rows = _plain_rows(rest[:end], tables, strings, dates, date1904)
                except pa.ArrowInvalid:
                    rows = None
                if rows is None:
                    break
                yield rows
                rest, n_read = rest[end:], n_read + len(rows.numbers)
            if piece := f.read(_PIECE_BYTES):
                rest += piece
            elif rest.lstrip().startswith(b"</sheetData>") and rest.rstrip().endswith(b"</worksheet>"):
                return
            else:
                break
    others = islice(_sheet_rows(zf, part, strings, dates, date1904), n_read, None)
    while some := list(islice(others, most_rows)):
        yield _gathered(some)


def _layout_name(header: list[str | None]) -> str:
    return hashlib.md5(repr(header).encode("utf-8", "replace"), usedforsecurity=False).hexdigest()


def decode_workbooks(batches: Iterator[pa.RecordBatch], skip_sheets: int = 1, positions: Sequence[int] | None = None,
                     header_row: int = 1, batch_rows: int = 8192) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: binaryFile rows in, the rows of ``CELLS_SCHEMA`` out."""
    waiting: list[pa.RecordBatch] = []

    def add(name: str, sheet: str, layout: str, numbers: np.ndarray, values: pa.Array, kinds: pa.Array, n_rows: pa.Array) -> None:
        same = [pa.repeat(pa.scalar(x, pa.string()), len(numbers)) for x in (name, sheet, layout)]
        waiting.append(pa.RecordBatch.from_arrays([*same, pa.array(numbers, pa.int64()), values, kinds, n_rows], schema=_ARROW_CELLS))

    def flush() -> list[pa.RecordBatch]:
        batches = pa.Table.from_batches(waiting).combine_chunks().to_batches(max_chunksize=batch_rows)
        waiting.clear()
        return batches

    for rb in batches:
        contents = rb.column("content")
        for i, path in enumerate(rb.column("path").to_pylist()):
            name = path.rstrip("/").rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(contents[i].as_py())) as zf:
                sheets, ss, styles, date1904 = _workbook_parts(zf)
                wanted = [k for k in range(len(sheets)) if k >= skip_sheets and (positions is None or k in positions)]
                if not wanted:
                    continue
                strings = _shared_strings(zf, ss)
                dates = _date_styles(zf, styles)
                for k in wanted:
                    sheet_name, part = sheets[k]
                    if part is None or part not in zf.namelist():
                        continue
                    header, layout, found, n_rows = [], _layout_name([]), np.zeros(0, np.int32), 0
                    for rows in _row_batches(zf, part, strings, dates, date1904, batch_rows):
                        for i in np.flatnonzero(rows.numbers == header_row).tolist():
                            header = rows.values[i].as_py()
                            layout = _layout_name(header)
                        below = rows.numbers > header_row
                        n = int(below.sum())
                        if not n:
                            continue
                        n_rows += n
                        cells = below[rows.owner]
                        columns = rows.columns[cells]
                        found = np.pad(found, (0, max(0, int(columns.max(initial=-1)) + 1 - len(found))))
                        np.bitwise_or.at(found, columns, rows.kinds[cells])
                        add(name, sheet_name, layout, rows.numbers[below], rows.values.filter(pa.array(below)),
                            pa.nulls(n, pa.list_(pa.int32())), pa.nulls(n, pa.int64()))
                        if sum(map(len, waiting)) >= batch_rows:
                            yield from flush()
                    width = max(len(header), len(found))
                    add(name, sheet_name, layout, np.zeros(1, np.int64), pa.array([header + [None] * (width - len(header))], pa.list_(pa.string())),
                        pa.array([found.tolist() + [0] * (width - len(found))], pa.list_(pa.int32())), pa.array([n_rows], pa.int64()))
    if waiting:
        yield from flush()


_ARROW_CELLS = pa.schema([
    pa.field("source_file", pa.string()), pa.field("sheet_name", pa.string()), pa.field("layout", pa.string()),
    pa.field("row_number", pa.int64()), pa.field("values", pa.list_(pa.string())),
    pa.field("column_kinds", pa.list_(pa.int32())), pa.field("n_rows", pa.int64()),
])


def workbook_cells(spark: SparkSession, path: str, skip_sheets: int = 1, positions: Sequence[int] | None = None,
                   header_row: int = 1) -> DataFrame:
    """Decoded sheets of every ``*.xlsx`` file under ``path`` (a file or a folder), see ``CELLS_SCHEMA``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    pos = None if positions is None else list(positions)
    # Ship this module's decoder with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.mapInArrow(lambda it: decode_workbooks(it, skip_sheets, pos, header_row), CELLS_SCHEMA)


def decoded_workbooks(spark: SparkSession, path: str, skip_sheets: int = 1, positions: Sequence[int] | None = None,
                      header_row: int = 1) -> DataFrame:
    """:func:`workbook_cells` as a written table, partitioned by sheet and layout.

    It lies in the session's shared folder, so every file is decoded once and nothing is held in memory.
    """
    out = f"{new_work_dir(spark, 'cells')}/cells"
    workbook_cells(spark, path, skip_sheets, positions, header_row).write.partitionBy("sheet_name", "layout").parquet(out)
    # Names that look like numbers or dates stay text, and a folder without workbooks gives an empty table.
    return spark.read.schema(CELLS_SCHEMA).parquet(out)


def _header_names(values: list[str | None]) -> list[str]:
    """Header cells as column names: blank gives ``Unnamed: i``, repeats get ``.1``, ``.2`` suffixes."""
    names, seen = [], {}
    for i, v in enumerate(values):
        base = v if v not in (None, "") else f"Unnamed: {i}"
        name = base
        while name in seen:
            seen[base] += 1
            name = f"{base}.{seen[base]}"
        seen[name] = 0
        names.append(name)
    return names


def _type_of(kinds: int, declared: DataType | None) -> str:
    """The type of a column that holds these kinds of values.

    A declared type holds for a column of blanks, and for numbers if it can take them as they are.
    """
    inferred = {0: "string", WHOLE: "bigint", DATE: "timestamp", BOOLEAN: "boolean"}.get(
        kinds, "string" if kinds & (TEXT | BOOLEAN | DATE) else "double" if kinds & FRACTION else "decimal(38,0)")
    if declared is None:
        return inferred
    takes_numbers = isinstance(declared, StringType) or (isinstance(declared, NumericType) and inferred == "bigint")
    return declared.simpleString() if not kinds or (takes_numbers and inferred in ("bigint", "decimal(38,0)", "double")) else inferred


def _typed(value: Column, kind: str) -> Column:
    if kind == "string":
        return value
    if kind == "timestamp":
        return F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))
    return value.try_cast(kind)


def sheet_tables(cells: DataFrame, declared: Mapping[str, StructType] | None = None) -> dict[str, DataFrame]:
    """One table per sheet name from decoded sheets; files whose headers differ are aligned by header names.

    Cells to the right of the last header cell get columns named ``Unnamed: i``.  ``declared`` may give the usual
    schema of a sheet, so that a column keeps its type in a month in which it is blank or holds whole numbers only.
    """
    layouts: dict[str, dict[str, tuple[list, list]]] = {}
    for r in cells.where("row_number = 0").select("sheet_name", "layout", "values", "column_kinds").distinct().orderBy("sheet_name", "layout").collect():
        header, kinds = layouts.setdefault(r.sheet_name, {}).setdefault(r.layout, ([], []))
        header += r["values"][len(header):]
        kinds += [0] * (len(header) - len(kinds))
        for i, kind in enumerate(r.column_kinds):
            kinds[i] |= kind
    tables = {}
    for sheet, found in layouts.items():
        places = {layout: {name: i for i, name in enumerate(_header_names(header))} for layout, (header, _) in found.items()}
        usual = {} if not declared or sheet not in declared else {f.name: f.dataType for f in declared[sheet].fields}
        kinds: dict[str, int] = {}
        for layout, names in places.items():
            for name, i in names.items():
                kinds[name] = kinds.get(name, 0) | found[layout][1][i]
        if not kinds:
            continue
        types = {name: _type_of(kind, usual.get(name)) for name, kind in kinds.items()}
        rows = cells.where((F.col("sheet_name") == sheet) & (F.col("row_number") > 0))
        parts = [rows.where(F.col("layout") == layout).select(
            *[(_typed(F.get("values", F.lit(names[name])), kind) if name in names else F.lit(None).cast(kind)).alias(name)
              for name, kind in types.items()], F.col("source_file").alias("workbook")) for layout, names in places.items()]
        tables[sheet] = reduce(DataFrame.union, parts)
    return tables


def read_workbook(spark: SparkSession, path: str, skip_sheets: int = 1,
                  positions: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """Every sheet after the first ``skip_sheets`` of every workbook under ``path``, as ``{sheet: table}``.

    Row 1 is the header.  Sheets of the same name in different files are stacked, aligned by header.
    With ``positions`` only the sheets at those zero-based positions are decoded.
    """
    return sheet_tables(decoded_workbooks(spark, path, skip_sheets, positions))


def read_sheet(spark: SparkSession, path: str, position: int) -> DataFrame:
    """The sheet at zero-based ``position`` of every workbook under ``path``, stacked into one table."""
    tables = read_workbook(spark, path, skip_sheets=0, positions=[position])
    if not tables:
        raise ValueError(f"no workbook under {path} has a sheet at position {position}")
    if len(tables) > 1:
        raise ValueError(f"sheets at position {position} have different names: {sorted(tables)}")
    return next(iter(tables.values()))


def sheets_read(cells: DataFrame) -> DataFrame:
    """One row per file and sheet of decoded workbooks: ``source_file, sheet_name, n_rows`` (data rows below the header)."""
    return cells.where("row_number = 0").select("source_file", "sheet_name", "n_rows")
