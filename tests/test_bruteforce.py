"""Reports without a SQL statement, checked against plain-Python versions of their rules."""

import json
import os
import re
from collections import Counter

import pandas as pd
import pytest

from cardsentry.plans import importing, replay, scans, training
from cardsentry.schemas import TRANSACTION_COLUMNS

NUMERIC = {"unix_time": int, "amt": float, "merch_lat": float, "merch_long": float, "is_fraud": float}
FOLDERS = ["sf0.001", "odd"]


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} tables not present")
    return path


def split_line(line):
    """Fields of one CSV line by the documented rule (quotes kept)."""
    fields, i, n = [], 0, len(line)
    while True:
        j = i
        while j < n and line[j] == " ":
            j += 1
        if j < n and line[j] == '"':
            k = j + 1
            while k < n:
                if line[k] == '"' and k + 1 < n and line[k + 1] == '"':
                    k += 2
                elif line[k] == '"':
                    break
                else:
                    k += 1
            if k < n:
                end = line.find(",", k + 1)
                end = n if end < 0 else end
                fields.append(line[i:end])
                if end == n:
                    return fields
                i = end + 1
                continue
        end = line.find(",", i)
        if end < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:end])
        i = end + 1


def unquote(field):
    m = re.match(r'^ *"((?:[^"]|"")*)"', field)
    return m.group(1).replace('""', '"') if m else field


def data_lines(tables_dir):
    lines = pd.read_parquet(f"{tables_dir}/transaction_csv_lines.parquet")
    for name, group in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        texts = [re.sub("\r$", "", t) for t in group["line"]]
        header = texts[0]
        for no, text in zip(group["line_no"], texts):
            if text != header and text != "":
                yield name, no, header, text


def _number(text, kind):
    if text is None:
        return None
    try:
        value = kind(text.strip())
    except ValueError:
        return None
    return float(value) if kind is float else value


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_by_position(spark, data_root, folder):
    tables_dir = _folder(data_root, folder)
    expected = Counter()
    for _, _, _, text in data_lines(tables_dir):
        values = [unquote(f) for f in split_line(text)]
        row = []
        for i, col in enumerate(TRANSACTION_COLUMNS):
            v = values[i] if i < len(values) and values[i] != "" else None
            row.append(_number(v, NUMERIC[col]) if col in NUMERIC else v)
        expected[tuple(row)] += 1
    got = Counter(tuple(r) for r in scans.csv_scan_transactions(spark, tables_dir).collect())
    assert got == expected


def _by_header(tables_dir, empty):
    out = Counter()
    for _, _, header, text in data_lines(tables_dir):
        names = [unquote(f.lstrip()) for f in split_line(header)]
        values = [unquote(f.lstrip()) for f in split_line(text)]
        row = []
        for col in TRANSACTION_COLUMNS:
            pos = names.index(col) if col in names else -1
            v = values[pos] if 0 <= pos < len(values) else None
            row.append(empty(v))
        out[tuple(row)] += 1
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_by_header(spark, data_root, folder):
    tables_dir = _folder(data_root, folder)
    expected = _by_header(tables_dir, lambda v: None if v == "" else v)
    got = Counter(tuple(r) for r in scans.csv_scan_by_header(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_values(spark, data_root, folder):
    tables_dir = _folder(data_root, folder)
    expected = _by_header(tables_dir, lambda v: v)
    got = Counter()
    for r in replay.job_replay(spark, tables_dir).collect():
        parsed = json.loads(r.value)
        assert list(parsed) == TRANSACTION_COLUMNS
        got[tuple(parsed.values())] += 1
    assert got == expected


def _double_text(v):
    return repr(float(v))


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_history(spark, data_root, folder):
    tables_dir = _folder(data_root, folder)
    tx = pd.read_parquet(f"{tables_dir}/card_transactions.parquet")
    expected = Counter()
    for rec in tx.to_dict("records"):
        row = []
        for col in TRANSACTION_COLUMNS:
            v = rec[col]
            if v is None or (isinstance(v, float) and pd.isna(v)):
                row.append(None)
            elif col == "unix_time":
                row.append(str(int(v)))
            elif col in NUMERIC:
                row.append(_double_text(v))
            else:
                row.append(v)
        expected[tuple(row)] += 1
    got = Counter()
    for r in replay.publish_history(spark, tables_dir).collect():
        parsed = json.loads(r.value)
        assert list(parsed) == TRANSACTION_COLUMNS
        got[tuple(parsed.values())] += 1
    assert got == expected


def test_feature_vectors_follow_the_dictionary(spark, data_root):
    tables_dir = _folder(data_root, "sf0.001")
    dictionary = {(r["column"], r["value"]): r["index"] for r in training.index_fit(spark, tables_dir).collect()}
    sizes = Counter(c for c, _ in dictionary)
    rows = importing.enriched_labelled_rows(spark, tables_dir).toPandas()
    columns = ["cc_num", "category", "merchant", "distance", "amt", "age"]
    expected = Counter()
    for rec in rows.to_dict("records"):
        positions, offset = [], 0
        for c in columns:
            v = rec[c]
            if v is not None and not (isinstance(v, float) and pd.isna(v)):
                text = repr(float(v)) if c in ("distance", "amt") else str(int(v)) if c == "age" else v
                positions.append(offset + dictionary[(c, text)])
            offset += sizes[c]
        expected[(rec["trans_num"], rec["is_fraud"], offset, tuple(positions))] += 1
    got = Counter((r.trans_num, r.label, r.width, tuple(r.positions))
                  for r in training.feature_vectors(spark, tables_dir).collect())
    assert got == expected
