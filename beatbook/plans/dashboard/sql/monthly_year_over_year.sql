-- uses: monthly_trend
SELECT printf('%d-%02d', this.incident_year, this.month) AS period, this.incident_count,
       earlier.incident_count AS previous_count,
       100 * (this.incident_count - earlier.incident_count) / earlier.incident_count AS change_pct
FROM monthly_trend this
LEFT JOIN monthly_trend earlier ON earlier.incident_year = this.incident_year - 1 AND earlier.month = this.month
