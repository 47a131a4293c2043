"""Approximate answers against exact ones computed by DuckDB over the same files."""

import pytest

from reelstat.plans import analytics as jobs
from tests.compare import duck
from tests.conftest import data_root

EXACT_RENTERS = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.film_id, count(DISTINCT r.customer_id) AS n FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1
"""

HOURS = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT fc.name AS category, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3.6e9 AS hours
FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film_category fc ON fc.film_id = i.film_id
WHERE r.return_date >= r.rental_date
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_renters_within_bounds(spark, scale):
    root = data_root(scale)
    exact = dict(duck(root).execute(EXACT_RENTERS).fetchall())
    got = {r.film_id: r.renters for r in jobs.distinct_renters_per_film_approx(spark, root).collect()}
    assert set(got) == set(exact)
    small = [f for f, n in exact.items() if n <= 10]
    assert all(got[f] == exact[f] for f in small)
    within = sum(abs(got[f] - n) <= 0.05 * n for f, n in exact.items())
    assert within >= 0.99 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_hour_quantiles_rank_error(spark, scale):
    root = data_root(scale)
    pdf = duck(root).execute(HOURS).fetchdf()
    got = {r.category: r for r in jobs.rental_hours_quantiles_approx(spark, root).collect()}
    assert set(got) == set(pdf["category"])
    for category, group in pdf.groupby("category"):
        values = sorted(group["hours"])
        n = len(values)
        for q, attr in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[category], attr)
            below = sum(x < v - 1e-9 for x in values)
            upto = sum(x <= v + 1e-9 for x in values)
            target = q * n
            assert below - 0.01 * n <= target <= upto + 0.01 * n, (category, q, v)
