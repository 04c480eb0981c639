-- uses: dashboard_kpi_cards, dashboard_sales_map, dashboard_rfm_sheet, dashboard_review_by_delivery
SELECT
    'Total Revenue KPI' AS sheet,
    'Executive Overview' AS dashboard,
    count(*) AS mark_count,
    CAST(sum(total_revenue) AS DOUBLE) AS measure_total
FROM dashboard_kpi_cards
UNION ALL SELECT 'Total Orders KPI', 'Executive Overview', count(*), sum(total_orders) FROM dashboard_kpi_cards
UNION ALL SELECT 'AOV KPI', 'Executive Overview', count(*), sum(average_order_value) FROM dashboard_kpi_cards
UNION ALL SELECT 'Sales by State Map', 'Executive Overview', count(*), sum(total_revenue) FROM dashboard_sales_map
UNION ALL SELECT 'RFM Analysis', 'Customer Deep Dive', count(*), sum(monetary) FROM dashboard_rfm_sheet
UNION ALL SELECT 'Review Score by Delivery', 'Logistics and Reviews', count(*), sum(review_score_sum)
    FROM dashboard_review_by_delivery
