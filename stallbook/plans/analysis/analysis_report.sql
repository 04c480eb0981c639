-- uses: kpi_summary, top_states_by_revenue, rfm_top_customers
SELECT analysis_type, 1 AS row_no, * EXCLUDE (analysis_type) FROM kpi_summary
UNION ALL BY NAME SELECT * FROM top_states_by_revenue
UNION ALL BY NAME SELECT * FROM rfm_top_customers
