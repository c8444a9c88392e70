"""Validation of landed records against a plain-Python reading of the same rules."""

import re

from txnflow.functions.csv_record import USUAL_HEADER
from txnflow.operators import validation
from tests.conftest import objects_df, records_df

H = USUAL_HEADER


def reference_fields(record: str):
    """Strict CSV split into unquoted values, or None when not well quoted."""
    text = record[:-1] if record.endswith("\r") else record
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j])
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append("")
            return fields


def reference_valid(record: str) -> bool:
    f = reference_fields(record)
    return (
        f is not None
        and len(f) == 7
        and re.fullmatch(r"[+-]?\d+", f[0]) is not None
        and (f[3] in ("", "NaN") or re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f[3]) is not None)
        and (f[5] == "" or re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", f[5]) is not None)
    )


# Made-up records covering quoting, line breaks, CRLF and each malformed kind.
RECORDS = [
    '1,acme,bolt,12.50,EUR,2026-01-05 10:00:00,memo',
    '2,"Acme, Inc","say ""hi"", ok",-4.00,eur,,',
    '3," padded ",x,,EUR,2026-01-05 10:00:00,"fee\nsecond line"',
    '4,acme,bolt,NaN,EUR,,\r',
    '5,"",x,"7.5",EUR,"2026-01-05 10:00:00",',
    '6,acme,bolt,120',
    '7,acme,bolt,oops,EUR,,',
    '8,"open quote,1.0,EUR,,',
    '9,acme,bolt,1.0,EUR,,memo,extra',
    'x9,acme,bolt,1.0,EUR,,',
    '10,acme,bolt,1.0,EUR,2026-01-05,',
    '11,ac"me,bolt,1.0,EUR,,',
    '12,acme,bolt,1e5,EUR,,',
    '13,Ünïcode,bolt,.5,EUR,,' + "m" * 5000,
]


def test_well_formed_matches_reference(spark):
    recs = records_df(spark, {"a": [H] + RECORDS})
    got = {r.record_no: r.well_formed for r in validation.parse_records(recs).collect() if r.record_no > 0}
    expected = {i + 1: reference_valid(rec) for i, rec in enumerate(RECORDS)}
    assert got == expected


def test_typed_values(spark):
    recs = records_df(spark, {"a": [H] + RECORDS[:5]})
    rows = {r.record_no: r for r in validation.csv_scan(recs).collect()}
    assert rows[2].account_sender_name == "Acme, Inc"
    assert rows[2].account_receiver_name == 'say "hi", ok'
    assert rows[2].amount == -4.0 and rows[2].currency == "eur" and rows[2].sent_at is None
    assert rows[3].account_sender_name == " padded " and rows[3].amount is None
    assert rows[3].memo == "fee\nsecond line"
    assert rows[4].memo is None and rows[4].amount != rows[4].amount
    assert rows[5].account_sender_name is None and rows[5].amount == 7.5
    assert rows[1].sent_at.isoformat().startswith("2026-01-05T10:00:00")


def test_status_rules(spark):
    objects = {
        "good": [H, RECORDS[0], RECORDS[1]],
        "crlf": [H + "\r", RECORDS[3]],
        "bad_row": [H, RECORDS[0], RECORDS[6]],
        "swapped": ["txn_id,amount,account_sender_name,account_receiver_name,currency,sent_at,memo", "1,2.0,a,b,EUR,,"],
        "bom": ["\ufeff" + H, RECORDS[0]],
        "header_only": [H],
    }
    recs = records_df(spark, objects)
    objs = objects_df(spark, list(objects) + ["zero_byte"])
    got = {r.landed_name: (r.status, r.data_records, r.bad_records) for r in validation.file_status(recs, objs).collect()}
    assert got == {
        "good": ("PROCESSED", 2, 0),
        "crlf": ("PROCESSED", 1, 0),
        "bad_row": ("ERROR", 2, 1),
        "swapped": ("ERROR", 1, 1),
        "bom": ("ERROR", 1, 1),
        "header_only": ("PROCESSED", 0, 0),
        "zero_byte": ("PROCESSED", 0, 0),
    }
    rows = validation.transaction_rows(recs).select("landed_name").distinct().collect()
    assert {r.landed_name for r in rows} == {"good", "crlf"}
    quarantined = validation.corrupt_records(recs).collect()
    assert [(r.landed_name, r.record_no, r.record) for r in quarantined] == [("bad_row", 2, RECORDS[6])]
    mismatched = {r.landed_name for r in validation.header_mismatch_files(recs).collect()}
    assert mismatched == {"swapped", "bom"}
