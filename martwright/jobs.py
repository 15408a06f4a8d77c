"""Registry of batch jobs by name. Each job takes a SparkSession and a source, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.models import demand, freight_cost, lateness, recommendations, segments
from martwright.plans import (
    calendar,
    customer_members,
    dimensions,
    fact,
    line_grain,
    load,
    part_keys,
    release_grain,
    release_versions,
)
from martwright.quality import fan_out, keys, orders, profile, releases, timeliness
from martwright.reports import (
    backlog,
    customers,
    deliveries,
    estimates,
    freight,
    products,
    sales,
)
from martwright.sources import registry

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        registry.register_source_views,
        registry.source_status,
        load.sales_mart_full_load,
        load.dimensions_load,
        load.publish_mart,
        dimensions.dim_customer,
        dimensions.dim_shipper,
        dimensions.dim_po,
        dimensions.dim_part,
        dimensions.dim_release,
        fact.fact_sales_release,
        calendar.release_period_lookup,
        calendar.dim_date,
        release_grain.fact_release_grain,
        release_grain.release_price_as_of,
        release_grain.sales_wide_export,
        release_versions.dim_release_history,
        part_keys.dim_part_surrogate_keys,
        customer_members.dim_customer_conformed,
        line_grain.dim_price_history,
        line_grain.fact_line_milestones,
        keys.key_cast_audit,
        keys.orphan_reference_audit,
        keys.duplicate_key_audit,
        keys.approx_hot_join_keys,
        profile.source_column_profile,
        releases.release_quarantine,
        releases.period_coverage_audit,
        releases.release_quantity_outliers,
        releases.shipment_reconciliation,
        releases.sales_attribution_audit,
        timeliness.extract_volume_audit,
        timeliness.closed_period_changes,
        orders.duplicate_customer_orders,
        orders.ship_to_variant_audit,
        orders.price_conflict_audit,
        fan_out.fact_fanout_audit,
        fan_out.fact_overcount_by_period,
        fan_out.fact_reconciliation,
        sales.sales_period_rollup,
        sales.order_mix_cube,
        sales.inside_sales_ranking,
        sales.book_to_bill,
        customers.customer_monthly_trend,
        customers.customer_cohort_retention,
        products.top_parts_per_period,
        products.part_abc_classes,
        products.price_volume_bridge,
        products.part_price_spread,
        products.parts_ordered_together,
        backlog.order_fulfilment_status,
        backlog.backlog_aging,
        backlog.backlog_at_period_end,
        backlog.part_weekly_ship_schedule,
        backlog.superseded_revision_backlog,
        deliveries.on_time_in_full,
        deliveries.order_lead_time_percentiles,
        deliveries.line_cumulative_quantities,
        deliveries.schedule_stability,
        freight.freight_allocation,
        freight.customer_freight_burden,
        freight.shipment_order_groups,
        estimates.approx_period_reach,
        estimates.approx_release_amount_quantiles,
        lateness.late_shipment_model,
        demand.part_demand_forecast,
        freight_cost.freight_cost_model,
        segments.customer_segments,
        recommendations.customer_part_recommendations,
    )
}
