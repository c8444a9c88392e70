-- Objects whose header is not the usual one.
SELECT landed_name, record AS header FROM landed_records
WHERE record_no = 0 AND (CASE WHEN suffix(record, chr(13)) THEN record[1:-2] ELSE record END) <> 'txn_id,account_sender_name,account_receiver_name,amount,currency,sent_at,memo'
