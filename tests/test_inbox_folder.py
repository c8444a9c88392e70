"""Real inbox folders: records of large files from many ranges, landing, processing and watching."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.test_stats import as_dict, assert_same
from txnflow import schemas
from txnflow.functions.csv_record import USUAL_HEADER
from txnflow.session import new_work_dir
from txnflow.streaming.watching import WatchedInbox


def plain_records(text: str) -> list[str]:
    """Records by trying one line, two lines and so on, until every quoted field is closed."""
    lines = text.split("\n")
    if lines[-1] == "":
        lines.pop()
    out, at = [], 0
    while at < len(lines):
        size = next((k for k in range(1, len(lines) - at + 1) if _closed("\n".join(lines[at : at + k]))), 1)
        out.append("\n".join(lines[at : at + size]))
        at += size
    return out


def _closed(record: str) -> bool:
    """Whether every quoted field of ``record`` is closed, character by character."""
    body = record[:-1] if record.endswith("\r") else record
    at = 0
    while True:
        if body[at : at + 1] == '"':
            at += 1
            while True:
                if at >= len(body):
                    return False
                if body[at] == '"' and body[at + 1 : at + 2] == '"':
                    at += 2
                elif body[at] == '"' and body[at + 1 : at + 2] in ("", ","):
                    at += 1
                    break
                else:
                    at += 1
        else:
            end = body.find(",", at)
            at = len(body) if end < 0 else end
        if at >= len(body):
            return True
        at += 1


# Made-up file texts: quoted line breaks, open quotes, lone quotes, carriage returns and marks.
TEXTS = {
    "plain": "a,b\n1,2\n3,4\n",
    "quoted": 'a,b\n1,"x\ny\n\nz"\n2,"p ""q"" r"\r\n"",""\n',
    "open": 'a,b\n1,"open\n2,x\n3,y\n',
    "open then closed": 'a,b\n1,"open\n2,"x",y\n3,"y"\n4,"last\n5,z',
    "lone quotes": 'a"b,c\n"x"y",z\n"x"y\nz",w\n',
    "mark": '\ufeffa,"b\nc"\n1,2\n',
    "mark without end": "\ufeffa,b",
    "long": "h,i\n" + "".join(f'{i},"{"line\n" * (i % 4)}end"\n{i},"o{i % 7 == 0 and "," or chr(34)}\n' for i in range(400)),
}


H = USUAL_HEADER
# Made-up inbox files, by path.
FILES = {
    "in/a.csv": f'{H}\n1,acme,x,1.5,EUR,,\n2,"acme, inc\nwest",x,NaN,EUR,,"m\n\nm"\n',
    "in/deep/er/b+c é;d.csv.part": f"{H}\r\n3,acme,x,2.0,EUR,,\r\n4,acme,x,,EUR,,\r\n",
    "in/bad.csv": f'{H}\n5,acme,x,9.0,EUR,,\n6,"open,x,1.0,EUR,,\n7,acme,x,1.0,EUR,,\n',
    "in/marked.csv": f"\ufeff{H}\n8,acme,x,1.0,EUR,,\n",
    "in/header.csv": H,
    "in/_hidden.csv": f"{H}\n9,acme,x,1.0,EUR,,\n",
    "in/.dot.csv": f"{H}\n9,acme,x,1.0,EUR,,\n",
    "in/upper.CSV": f"{H}\n9,acme,x,1.0,EUR,,\n",
}
REPORT = {
    "in/a.csv": ("PROCESSED", 2, 0, "nan"), "in/deep/er/b+c é;d.csv.part": ("PROCESSED", 2, 0, "2.0"), "in/bad.csv": ("ERROR", 3, 1, "None"),
    "in/marked.csv": ("ERROR", 1, 1, "None"), "in/header.csv": ("PROCESSED", 0, 0, "None"), "in/rows.parquet": ("PROCESSED", 3, 0, "4.0"),
}


def put(folder, path, text):
    target = folder / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(text.encode())


def put_rows(folder, path, rows):
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    names = schemas.TRANSACTION.fieldNames()
    table = pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, (
        pa.int64(), pa.string(), pa.string(), pa.float64(), pa.string(), pa.timestamp("us", "UTC"), pa.string())))})
    pq.write_table(table, folder / path)


ROWS = [(1, "bolt", "x", 4.0, "EUR", datetime(2026, 1, 5, 1, 2, 3, 456, tzinfo=timezone.utc), 'say "hi"'), (2, None, "x", None, "", None, None), (3, "", "x", None, "EUR", None, "a\nb")]


def report(runs):
    return {r.path: (r.status, r.data_records, r.bad_records, str(r.sum_amount)) for r in runs.report().collect()}


def test_watched_inbox_is_the_same_at_any_restart(spark, tmp_path):
    """Files count once, as they arrived, over any number of polls."""
    arrivals = [{p: FILES[p] for p in list(FILES)[k::3]} for k in range(3)]
    whole = None
    for number, polls in enumerate(([arrivals[0] | arrivals[1] | arrivals[2]], arrivals)):
        inbox, root = tmp_path / f"inbox {number}", new_work_dir(spark, "test-watched")
        inbox.mkdir()
        for k, files in enumerate(polls):
            for path, text in files.items():
                put(inbox, path, text)
            if k == 0:
                put_rows(inbox, "in/rows.parquet", ROWS)
            elif k == 2:
                put(inbox, "in/a.csv", f"{H}\n1,acme,x,100.0,EUR,,\n")
            # A new object each time: all that is remembered lies under its root.
            watched = WatchedInbox(spark, str(inbox), root, max_rows=1)
            watched.poll()
        found = as_dict(watched.result())
        whole = whole or found
        assert_same(found, whole)
        assert watched.ledger.read().count() == watched.landing.own_ledger().count() == watched.log.read().count()
    nan = float("nan")
    assert_same(whole, {
        "acme": (1.75, 0.125**0.5, 3.5, 2), "acme, inc\nwest": (nan, None, nan, 1), "bolt": (4.0, None, 4.0, 1), None: (None, None, None, 0)})
    epochs = watched.totals.results.epochs()
    watched.poll()
    assert watched.totals.results.epochs() == epochs
