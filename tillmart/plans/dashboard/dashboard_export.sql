WITH selected AS ${report_lines}, any_category AS (FROM selected), any_channel AS (FROM selected)
SELECT * FROM ${dashboard_figures}
