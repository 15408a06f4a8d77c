"""Test that models beat baselines on holdout data, handle edge cases and do not leak data from after the cutoff."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.definitions import with_shared_ctes
from martwright.functions import quantity
from martwright.models.demand import part_demand_forecast
from martwright.models.freight_cost import freight_cost_model
from martwright.models.lateness import late_shipment_model
from martwright.models.recommendations import customer_part_recommendations
from martwright.models.segments import RFM_COLUMNS, customer_segments
from martwright.sources import Sources
from tests.comparison import assert_matches_sql, assert_same_rows, query
from tests.extracts import make_order, make_release, write_extract

DEMAND_SQL = """
    SELECT part_id, date_trunc('month', due_date)::DATE AS month, sum(ordered) AS demand
    FROM sales WHERE ordered > 0 AND part_id NOTNULL AND due_date NOTNULL GROUP BY ALL
"""
SHIPMENTS_SQL = """
    SELECT s.shipper_key, count(DISTINCT release_id) AS release_count, freight_amount,
        coalesce(freight_amount > 0 AND max(ship_date) < DATE '2024-01-01', false) AS is_known
    FROM shipper_rows s JOIN shipper_line_rows USING (shipper_id) JOIN releases_once USING (release_id)
    GROUP BY s.shipper_key, freight_amount
"""
PURCHASES_SQL = """
    SELECT DISTINCT customer_address_no, part_id, po_date < DATE '2024-01-01'
    FROM line_rows JOIN order_rows USING (order_id)
    WHERE customer_address_no NOTNULL AND part_id NOTNULL AND po_date NOTNULL
"""


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def split_purchases(source_dir: str) -> tuple[dict, dict]:
    """Split each customer's purchased parts into train (before the cutoff date) and holdout (on or after it)."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, part, is_train in query(source_dir, PURCHASES_SQL):
        (train if is_train else holdout)[customer].add(part)
    return train, holdout


def get_recommendations(spark, source) -> dict[int, list[int]]:
    recommendations = defaultdict(list)
    for customer, rank, part in sorted(
        customer_part_recommendations(spark, source).collect()
    ):
        recommendations[customer].append(part)
        assert rank == len(recommendations[customer])
    return recommendations


def test_late_shipment_model_beats_chance_and_is_calibrated(spark, sample):
    scored_pdf = late_shipment_model(spark, sample).toArrow().to_pandas()
    n_late = scored_pdf.was_late.sum()
    n_on_time = (~scored_pdf.was_late).sum()
    auc = (
        (
            scored_pdf.late_probability.rank()[scored_pdf.was_late].sum()
            - n_late * (n_late + 1) / 2
        )
        / n_late
        / n_on_time
    )
    assert auc >= 0.6
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.was_late.mean(), abs=0.05
    )


def test_late_shipment_model_scores_all_holdout_rows_without_label_leakage(
    spark, awkward
):
    scored_df = late_shipment_model(spark, awkward)
    expected_sql = """
        SELECT release_key, ship_date::DATE > due_date::DATE AS was_late
        FROM sales WHERE shipped > 0 AND ship_date NOTNULL AND due_date >= DATE '2024-01-01'
    """
    assert (
        assert_matches_sql(
            scored_df.drop("late_probability"), awkward, with_shared_ctes(expected_sql)
        )
        > 0
    )
    probabilities = scored_df.drop("was_late").collect()
    assert all(0 <= row.late_probability <= 1 for row in probabilities)

    sources = Sources.of(spark, awkward)
    is_scored = (F.year("due_date") > 2023) & (quantity("quantity_shipped") > 0)
    outcomes = {
        "ship_date": F.col("ship_date") + F.expr("INTERVAL 400 DAYS"),
        "quantity_shipped": F.lit("1"),
    }
    perturbed_df = sources["sales_release"].withColumns(
        {
            name: F.when(is_scored, value).otherwise(F.col(name))
            for name, value in outcomes.items()
        }
    )
    rescored_df = late_shipment_model(
        spark, sources.replacing(sales_release=perturbed_df)
    )
    assert_same_rows(rescored_df.drop("was_late").collect(), probabilities)


def test_demand_forecast_beats_zero_and_last_month_baselines(spark, sample):
    forecast_pdf = part_demand_forecast(spark, sample).toArrow().to_pandas()
    september_demand = dict(
        query(
            sample,
            f"SELECT part_id, demand FROM ({DEMAND_SQL}) WHERE month = DATE '2024-09-01'",
        )
    )

    def mse(forecast) -> float:
        return ((forecast - forecast_pdf.actual_quantity) ** 2).mean()

    assert mse(forecast_pdf.forecast_quantity) < mse(0)
    assert mse(forecast_pdf.forecast_quantity) < mse(
        forecast_pdf.part_key.map(september_demand).fillna(0)
    )


def test_demand_forecast_covers_all_parts_with_history_without_leakage(spark, awkward):
    forecast_df = part_demand_forecast(spark, awkward)
    expected_sql = f"""
        WITH demand AS ({DEMAND_SQL})
        SELECT part_id AS part_key, month AS forecast_month, coalesce(demand, 0) AS actual_quantity
        FROM (
            SELECT DISTINCT part_id, unnest(['2024-10-01', '2024-11-01', '2024-12-01'])::DATE AS month
            FROM demand WHERE demand.month < DATE '2024-10-01'
        ) LEFT JOIN demand USING (part_id, month)
    """
    assert (
        assert_matches_sql(
            forecast_df.drop("forecast_quantity"),
            awkward,
            with_shared_ctes(expected_sql),
        )
        > 0
    )
    forecasts = forecast_df.drop("actual_quantity").collect()
    assert all(0 <= row.forecast_quantity < np.inf for row in forecasts)

    sources = Sources.of(spark, awkward)
    is_holdout = F.to_date("due_date") >= date(2024, 10, 1)
    perturbed_df = sources["sales_release"].withColumn(
        "quantity", F.when(is_holdout, "1e9").otherwise(F.col("quantity"))
    )
    reforecast_df = part_demand_forecast(
        spark, sources.replacing(sales_release=perturbed_df)
    )
    assert_same_rows(reforecast_df.drop("actual_quantity").collect(), forecasts)


def test_freight_model_beats_median_baseline(spark, sample):
    billed_pdf = (
        freight_cost_model(spark, sample)
        .filter(F.col("freight_amount") > 0)
        .toArrow()
        .to_pandas()
    )
    [(median,)] = query(
        sample, f"SELECT median(freight_amount) FROM ({SHIPMENTS_SQL}) WHERE is_known"
    )
    mae = (billed_pdf.predicted_freight - billed_pdf.freight_amount).abs().mean()
    assert mae <= 0.75 * (median - billed_pdf.freight_amount).abs().mean()


def test_freight_model_scores_all_non_training_shipments_without_label_leakage(
    spark, awkward
):
    scored_df = freight_cost_model(spark, awkward)
    expected_sql = (
        f"SELECT * EXCLUDE (is_known) FROM ({SHIPMENTS_SQL}) WHERE NOT is_known"
    )
    assert (
        assert_matches_sql(
            scored_df.drop("predicted_freight"), awkward, with_shared_ctes(expected_sql)
        )
        > 0
    )
    predictions = scored_df.drop("freight_amount").collect()
    assert all(0 <= row.predicted_freight < np.inf for row in predictions)

    sources = Sources.of(spark, awkward)
    is_scored = F.col("shipper_key").isin([row.shipper_key for row in predictions])
    inflated_freight = F.col("freight_amount") * F.when(is_scored, 100).otherwise(1)
    perturbed = sources.replacing(
        sales_shipper=sources["sales_shipper"].withColumn(
            "freight_amount", inflated_freight
        )
    )
    assert_same_rows(
        freight_cost_model(spark, perturbed).drop("freight_amount").collect(),
        predictions,
    )


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_amount(
    spark, sample
):
    customers_pdf = customer_segments(spark, sample).toArrow().to_pandas()
    features = np.log1p(customers_pdf[list(RFM_COLUMNS)])
    features = (features - features.mean()) / features.std()
    inertia = (
        ((features - features.groupby(customers_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(customers_pdf.segment) == set(range(5))
    assert inertia <= 0.45 * (features**2).to_numpy().sum()
    assert features.amount.groupby(customers_pdf.segment).mean().is_monotonic_increasing


def test_customer_rfm_metrics_match_sql(spark, awkward):
    expected_sql = """
        SELECT customer_address_no, (max(max(po_date::DATE)) OVER () - max(po_date::DATE))::INTEGER AS recency_days,
            count(DISTINCT order_id) AS order_count, greatest(sum(amount), 0) AS amount
        FROM sales WHERE po_date NOTNULL AND customer_address_no NOTNULL GROUP BY customer_address_no
    """
    assert (
        assert_matches_sql(
            customer_segments(spark, awkward).drop("segment"),
            awkward,
            with_shared_ctes(expected_sql),
        )
        > 0
    )


def test_recommendations_beat_popularity_baseline(spark, sample):
    (train, holdout), recommendations = split_purchases(sample), get_recommendations(
        spark, sample
    )
    buyer_counts = Counter(part for parts in train.values() for part in parts)
    best_sellers = sorted(buyer_counts, key=lambda part: (-buyer_counts[part], part))

    def count_hits(recommend) -> int:
        return sum(
            not holdout[customer].isdisjoint(recommend(customer)) for customer in train
        )

    baseline_hits = count_hits(
        lambda customer: islice(
            (part for part in best_sellers if part not in train[customer]), 10
        )
    )
    assert count_hits(lambda customer: recommendations[customer]) > baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_recommends_up_to_ten_unpurchased_parts_per_customer(spark, awkward):
    (train, _), recommendations = split_purchases(awkward), get_recommendations(
        spark, awkward
    )
    known_parts = set().union(*train.values())
    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        parts = recommendations[customer]
        candidates = known_parts - purchased
        assert (
            len(candidates.intersection(parts))
            == len(parts)
            == min(10, len(candidates))
        )


@pytest.mark.parametrize(
    "days",
    [("2024-03-01", "2024-03-01"), ("2023-03-01", "2024-03-01")],
    ids=["none", "one"],
)
def test_models_handle_empty_or_single_row_training_data(spark, tmp_path, days):
    source_dir = write_extract(
        tmp_path,
        sales_release=[
            make_release(key, key, "5", "5", ship=day, due=day)
            for key, day in zip("12", days)
        ],
        sales_po_line=[(key, key, key) for key in "12"],
        sales_po=[make_order(key, customer=int(key)) for key in "12"],
        sales_shipper=[(key, 20.0) for key in "12"],
        sales_shipper_line=[(key, key) for key in "12"],
    )
    assert 0 <= late_shipment_model(spark, source_dir).first().late_probability <= 1
    assert 0 <= freight_cost_model(spark, source_dir).first().predicted_freight < np.inf
    assert [row.segment for row in customer_segments(spark, source_dir).collect()] == [
        0,
        0,
    ]
