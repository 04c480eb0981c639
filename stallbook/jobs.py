"""Registry of all jobs by name. A job takes a Spark session and folder paths, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.models import (
    clusters,
    evaluation,
    late_delivery,
    repeat_purchase,
    review_score,
)
from stallbook.plans.analysis import headline, report, sql_file
from stallbook.plans.customers import campaigns, cohorts, identity, rfm, segments
from stallbook.plans.dashboard import extracts, sheets, views
from stallbook.plans.deliveries import errors, ingest, inspection, resent
from stallbook.plans.exploration import distributions, lateness, profiles, study
from stallbook.plans.load import (
    colocated,
    delivered_dimensions,
    delivered_sales,
    diagnosis,
    incremental,
    order_changes,
    refresh,
    schema,
    staged,
    upkeep,
)
from stallbook.plans.logistics import backlog, places, promises, times
from stallbook.plans.markets import categories, payments, trends
from stallbook.plans.quality import drift, keys, load_diff, plausibility, totals, values
from stallbook.plans.sellers import performance, rankings
from stallbook.plans.star import summaries
from stallbook.streaming import (
    csv_ingest,
    daily_kpis,
    fact_load,
    order_status,
    weekly_reviews,
)

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Loading the warehouse": (
        refresh.etl_full_refresh,
        schema.warehouse_recreate,
        refresh.dim_customers,
        refresh.dim_products,
        refresh.dim_sellers,
        refresh.dim_geolocation,
        refresh.dim_orders,
        refresh.fact_order_items,
        rfm.customer_rfm_refresh,
        colocated.fact_orders_colocated,
        staged.fact_staging_export,
        staged.star_staging_export,
        staged.staged_table_load,
        order_changes.dim_orders_upsert,
        incremental.fact_incremental_load,
        incremental.rfm_incremental_refresh,
        delivered_sales.delivered_sales_load,
        delivered_dimensions.delivered_dimensions_load,
    ),
    "Working on a loaded warehouse": (
        report.run_report,
        sql_file.run_sql_file,
        extracts.refresh_extracts,
        sheets.read_sheet,
        views.query_view,
        rfm.refresh_stored_rfm,
        colocated.monthly_sales_by_status,
        drift.fact_drift_audit,
        load_diff.compare_warehouses,
        staged.export_table,
        staged.load_staging_files,
        diagnosis.failed_load_errors,
        diagnosis.latest_stored_error,
        delivered_dimensions.quarantined_dimension_lines,
        upkeep.read_table,
        upkeep.publish_views,
        upkeep.compact_table,
        upkeep.superseded_folders,
        upkeep.reclaim_space,
    ),
    "CSV deliveries": (
        inspection.csv_delivery_check,
        inspection.csv_header_normalize,
        inspection.csv_type_inference,
        resent.csv_resent_files,
        ingest.csv_orders_ingest,
        ingest.csv_items_ingest,
        ingest.ingest_feed,
        errors.load_errors,
        errors.latest_load_error,
    ),
    "Analyses and dashboards": (
        report.analysis_report,
        sql_file.analysis_file_run,
        headline.kpi_summary,
        headline.top_states_by_revenue,
        headline.rfm_top_customers,
        extracts.dashboard_refresh,
        sheets.dashboard_kpi_cards,
        sheets.dashboard_sales_map,
        sheets.dashboard_rfm_sheet,
        sheets.dashboard_review_by_delivery,
        views.dashboard_custom_view,
    ),
    "Exploring the feeds": (
        study.exploration_report,
        profiles.orders_preview,
        profiles.orders_profile,
        profiles.profile_feed,
        profiles.numeric_profile,
        profiles.approx_feed_cardinality,
        distributions.order_status_distribution,
        distributions.review_score_distribution,
        distributions.top_product_categories,
        distributions.top_customer_states,
        distributions.top_category_revenue,
        lateness.review_delivery_delays,
        lateness.review_box_by_timeliness,
        summaries.payments_per_order,
        summaries.reviews_per_order,
    ),
    "Data quality": (
        keys.primary_key_audit,
        keys.foreign_key_audit,
        keys.fact_join_audit,
        values.rejected_values,
        totals.payment_reconciliation,
        totals.state_revenue_overcount,
        totals.timeliness_rule_comparison,
        plausibility.order_sequence_audit,
        plausibility.price_outliers,
        plausibility.city_spelling_variants,
    ),
    "Customers": (
        summaries.dim_customers_one_per_id,
        identity.customer_address_history,
        identity.customer_identity_groups,
        identity.buyer_rfm,
        segments.rfm_segment_labels,
        segments.rfm_best_customers,
        segments.rfm_segment_summary,
        segments.rfm_score_ranges,
        segments.rfm_segment_migration,
        campaigns.campaign_audience,
        rfm.approx_rfm_scores,
        cohorts.cohort_retention,
    ),
    "Sellers": (
        performance.seller_scorecard,
        performance.seller_rolling_revenue,
        rankings.seller_top_categories,
        rankings.seller_sales_by_state,
        rankings.seller_customer_rfm,
        rankings.seller_revenue_concentration,
    ),
    "Markets": (
        trends.state_monthly_growth,
        trends.revenue_cube,
        trends.approx_state_month_kpis,
        payments.payment_type_mix,
        categories.category_scorecard,
    ),
    "Logistics": (
        times.delivery_lane_performance,
        times.approx_delivery_quartiles,
        times.delay_score_correlation,
        times.review_score_by_delay,
        promises.late_delivery_causes,
        promises.delivery_promise_advice,
        backlog.order_backlog,
        places.shipping_distance_bands,
        places.zip_median_points,
    ),
    "Streams": (
        csv_ingest.stream_csv_ingest,
        fact_load.stream_fact_load,
        daily_kpis.stream_daily_kpis,
        order_status.stream_order_status,
        weekly_reviews.stream_review_by_timeliness,
    ),
    "Models": (
        clusters.rfm_clusters,
        late_delivery.late_delivery_model,
        review_score.review_score_model,
        review_score.review_score_factors,
        repeat_purchase.repeat_purchase_model,
        evaluation.model_quality,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
