-- Published result as mergeable state.
SELECT account_sender_name, count_amount AS n, sum_amount AS total,
       COALESCE(std_amount * std_amount * (count_amount - 1), 0) AS m2
FROM published_results
