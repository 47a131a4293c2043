"""Properties that hold whatever the data: shelf state splits the copies, results ignore partitioning."""

import pytest

from reelstat.operators import reports, stock
from reelstat.sources.tables import Tables
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_in_and_out_split_the_copies(spark, scale):
    t = Tables(spark, data_root(scale))
    on_shelf = stock.film_in_stock(t["inventory"], t["rental"]).select("inventory_id")
    out = stock.film_not_in_stock(t["inventory"], t["rental"]).select("inventory_id")
    assert on_shelf.intersect(out).count() == 0
    both = on_shelf.unionByName(out)
    assert both.count() == t["inventory"].count()
    assert both.exceptAll(t["inventory"].select("inventory_id")).count() == 0


def test_reports_ignore_partitioning(spark):
    t = Tables(spark, data_root("odd"))
    plain = reports.sales_by_film_category(t["payment"], t["rental"], t["inventory"], t["film_category"])
    shuffled = reports.sales_by_film_category(t["payment"].repartition(7), t["rental"].repartition(5, "customer_id"),
                                              t["inventory"].repartition(3), t["film_category"].repartition(2))
    assert plain.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(plain).count() == 0
