WITH asked AS (FROM ${accepted_requests} WHERE dataset = 'kpis')
SELECT * EXCLUDE (dataset, start_month, end_month, category, channel, outcome, choice) FROM ${chosen_headlines}
