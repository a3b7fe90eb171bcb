"""A plain sequential reading of the staged CSV rules, used as the yardstick
for the distributed parser in tests."""

from __future__ import annotations

import datetime as dt
import re

NULLS = {"", '""', "NULL", '"NULL"'}


def ends_inside(line: str, inside: bool) -> bool:
    """Is a quoted field open at the end of ``line``? A quote opens one only at its start."""
    i, start = 0, not inside
    while i < len(line):
        if inside:
            i = line.find('"', i)
            if i < 0:
                return True
            inside = line[i + 1:i + 2] == '"'
            i += 2 if inside else 1
            start = False
        else:
            inside = start and line[i] == '"'
            start = line[i] == ","
            i += 1
    return inside


def split_records(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """(first line number, text) of each record, header included."""
    out, buf, start, inside = [], [], None, False
    for no, line in sorted(lines):
        if not buf:
            start = no
        buf.append(line)
        inside = ends_inside(line, inside)
        if not inside:
            out.append((start, "\n".join(buf)))
            buf = []
    if buf:
        out.append((start, "\n".join(buf)))
    return out


def split_fields(record: str) -> list[str] | None:
    """Raw fields, or None when the text is not plain and quoted fields."""
    body = record[:-1] if record.endswith("\r") else record
    fields, i, n = [], 0, len(body)
    while True:
        if i < n and body[i] == '"':
            j = i + 1
            while True:
                k = body.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and body[k + 1] == '"':
                    j = k + 2
                    continue
                break
            fields.append(body[i:k + 1])
            i = k + 1
        else:
            j = i
            while j < n and body[j] != ",":
                j += 1
            fields.append(body[i:j])
            i = j
        if i == n:
            return fields
        if body[i] != ",":
            return None
        i += 1


def value(raw: str) -> str | None:
    if raw in NULLS:
        return None
    if raw.startswith('"'):
        return raw[1:-1].replace('""', '"')
    return raw


def convert(text: str | None, kind: str):
    """(value, ok)."""
    if text is None:
        return None, True
    try:
        if kind == "int":
            if not re.fullmatch(r"[+-]?[0-9]+", text):
                return None, False
            v = int(text)
            return (v, True) if -2**31 <= v < 2**31 else (None, False)
        if kind == "double":
            if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
                return None, False
            return float(text), True
        if kind == "ts":
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
                return dt.datetime.strptime(text, "%Y-%m-%d"), True
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
                return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), True
            return None, False
    except ValueError:
        return None, False
    return text, True


KINDS = {
    "orders": ["str", "str", "str", "ts", "ts", "ts", "ts", "ts"],
    "order_items": ["str", "int", "str", "str", "ts", "double", "double"],
    "order_reviews": ["str", "str", "int", "str", "str", "ts"],
}


def table_of(path: str) -> str:
    m = re.search(r"(?:^|/)landing/([^/]+)/", path)
    return m.group(1) if m else ""


def parse_files(rows) -> tuple[list[tuple], list[tuple]]:
    """(good, rejected) over landing lines (file_path, line_no, line)."""
    files: dict[str, list] = {}
    for path, no, line in rows:
        files.setdefault(path, []).append((no, line))
    good, bad = [], []
    for path, lines in files.items():
        table = table_of(path)
        kinds = KINDS.get(table)
        for start, record in split_records(lines):
            if start == 1:
                continue
            raw = split_fields(record)
            if kinds is None or raw is None or len(raw) != len(kinds):
                bad.append((path, start, table, record))
                continue
            converted = [convert(value(r), k) for r, k in zip(raw, kinds)]
            if all(ok for _, ok in converted):
                good.append((table, path, start, *[v for v, _ in converted]))
            else:
                bad.append((path, start, table, record))
    return good, bad
