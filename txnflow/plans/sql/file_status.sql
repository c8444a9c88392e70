-- Status of every landed object from its header and records, parsed with RE2.
WITH rec AS (
    SELECT landed_name, record_no,
           CASE WHEN suffix(record, chr(13)) THEN record[1:-2] ELSE record END AS text
    FROM landed_records
),
checks AS (
    SELECT landed_name,
           bool_or(record_no = 0 AND text = 'txn_id,account_sender_name,account_receiver_name,amount,currency,sent_at,memo') AS header_ok,
           count(*) FILTER (WHERE record_no >= 1) AS data_records,
           count(*) FILTER (WHERE record_no >= 1 AND NOT regexp_full_match(text, '(?:[+-]?[0-9]+|"[+-]?[0-9]+"),(?:"(?:[^"]|"")*"|[^",]*),(?:"(?:[^"]|"")*"|[^",]*),(?:(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|NaN)|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|NaN)"|""|),(?:"(?:[^"]|"")*"|[^",]*),(?:[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}|"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"|""|),(?:"(?:[^"]|"")*"|[^",]*)')) AS malformed
    FROM rec GROUP BY landed_name
)
SELECT o.landed_name,
       CASE WHEN c.landed_name IS NULL THEN 'PROCESSED'
            WHEN NOT c.header_ok OR c.malformed > 0 THEN 'ERROR' ELSE 'PROCESSED' END AS status,
       COALESCE(c.data_records, 0) AS data_records,
       CASE WHEN c.landed_name IS NULL THEN 0
            WHEN NOT c.header_ok THEN c.data_records ELSE c.malformed END AS bad_records
FROM landed_objects o LEFT JOIN checks c USING (landed_name)
