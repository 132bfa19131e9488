"""Alert states of a site and SKU whose products and quantities change over days."""

import datetime

from stockpulse.operators import timeline as TL
from stockpulse.operators.stock import ON_HAND_KEY


def day(n):
    return datetime.date(2026, 1, n)


def test_states_of_a_key_are_worked_out_in_one_task(spark):
    key = ("BPN", "FLT-1", "Balikpapan", "Filter", "PCS")
    schema = ("warehouse_code string, sku string, warehouse_name string, product_name string, unit string, "
              "valid_from date, valid_to date, qty long, n long, last_at timestamp, min_stock int")
    pieces = spark.createDataFrame([(*key, day(1), day(3), 5, 1, datetime.datetime(2026, 1, 1), 9), (*key, day(2), None, 7, 1, None, 4)], schema)
    states = TL.key_states(pieces.repartition(4, *ON_HAND_KEY))
    assert sorted(tuple(r) for r in states.select("day", "on_hand", "movement_count", "min_stock").collect()) == [
        (day(1), 5, 1, 9), (day(2), 12, 2, 9), (day(3), 7, 1, 4)]
    assert states._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
