WITH years AS (
    SELECT part_id, year(ship_date)::INTEGER AS ship_year, sum(ordered) AS quantity, sum(amount) AS amount
    FROM sales
    WHERE ship_date IS NOT NULL AND ordered > 0 AND price > 0 AND part_id IS NOT NULL
    GROUP BY ALL
)
SELECT this.part_id AS part_key, this.ship_year, prior.amount AS prior_amount,
    prior.amount * (this.quantity / prior.quantity) AS amount_at_prior_price, this.amount,
    this.quantity / prior.quantity AS volume_index, this.amount / amount_at_prior_price AS price_index
FROM years this JOIN years prior ON prior.part_id = this.part_id AND prior.ship_year = this.ship_year - 1
