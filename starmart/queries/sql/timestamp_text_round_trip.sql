SELECT committed_at, strftime(committed_at, '%Y-%m-%dT%H:%M:%S.%f') AS iso_text,
       committed_at AS read_back, committed_at::DATE AS commit_date
FROM sales_facts
