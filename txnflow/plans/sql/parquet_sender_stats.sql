-- Per-sender statistics over inbox Parquet rows.
SELECT account_sender_name, sum(amount) / NULLIF(count(amount), 0) AS mean_amount,
       stddev_samp(amount) AS std_amount, sum(amount) AS sum_amount, count(amount) AS count_amount
FROM inbound_parquet_rows GROUP BY account_sender_name
