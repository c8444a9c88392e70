-- Transaction rows of PROCESSED landed objects, parsed independently with RE2.
WITH rec AS (
    SELECT landed_name, record_no,
           CASE WHEN suffix(record, chr(13)) THEN record[1:-2] ELSE record END AS text
    FROM landed_records
),
checked AS (
    SELECT *, record_no >= 1 AND regexp_full_match(text, '(?:[+-]?[0-9]+|"[+-]?[0-9]+"),(?:"(?:[^"]|"")*"|[^",]*),(?:"(?:[^"]|"")*"|[^",]*),(?:(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|NaN)|"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|NaN)"|""|),(?:"(?:[^"]|"")*"|[^",]*),(?:[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}|"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"|""|),(?:"(?:[^"]|"")*"|[^",]*)') AS well_formed FROM rec
),
status AS (
    SELECT landed_name
    FROM checked
    GROUP BY landed_name
    HAVING bool_or(record_no = 0 AND text = 'txn_id,account_sender_name,account_receiver_name,amount,currency,sent_at,memo')
       AND count(*) FILTER (WHERE record_no >= 1 AND NOT well_formed) = 0
),
fields AS (
    SELECT landed_name, record_no, regexp_extract(text, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', ['c1','c2','c3','c4','c5','c6','c7']) AS f
    FROM checked
    WHERE well_formed AND landed_name IN (SELECT landed_name FROM status)
),
rows AS (
    SELECT landed_name, record_no,
           NULLIF(CASE WHEN starts_with(f.c2, '"') THEN replace(f.c2[2:-2], '""', '"') ELSE f.c2 END, '') AS account_sender_name,
           TRY_CAST(NULLIF(CASE WHEN starts_with(f.c4, '"') THEN replace(f.c4[2:-2], '""', '"') ELSE f.c4 END, '') AS DOUBLE) AS amount
    FROM fields
)
SELECT account_sender_name,
       sum(amount) / NULLIF(count(amount), 0) AS mean_amount,
       stddev_samp(amount) AS std_amount,
       sum(amount) AS sum_amount,
       count(amount) AS count_amount
FROM rows
GROUP BY account_sender_name
