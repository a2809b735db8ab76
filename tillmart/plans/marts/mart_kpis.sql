SELECT record.* FROM (SELECT ${headline_record} AS record FROM ${report_lines})
