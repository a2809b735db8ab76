-- The valid requests. Those with equal filters share a number in "choice".
SELECT *, dense_rank() OVER (ORDER BY dataset, start_month, end_month, category, channel) AS choice
FROM ${request_routing}
WHERE outcome IN ('stored', 'recompute')
