"""Ledger, booking and resend jobs over made-up movements, with results worked out by hand."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import changes, delivery as D
from stockpulse.operators import forecast, ledger as L, stock as S
from stockpulse.operators import requests as R
from stockpulse.sinks.daily import DailyLedger
from stockpulse.sources.schemas import SCHEMAS
from tests import golden as G

OIL = "FLT-OIL-1045"


def at(month, day=1, hour=0):
    return datetime.datetime(2026, month, day, hour)


def move(number, qty, offset, when, kind=None, known=None, deleted=False, site="BPN"):
    """A movement change; ``known`` is when it was captured."""
    row = dict(zip(SCHEMAS["movement_changes"].names, G.movement_row(number, site, OIL, kind or ("in" if qty > 0 else "out"), qty, offset, at=when)))
    captured = (known or when or at(1)).replace(tzinfo=datetime.timezone.utc)
    row.update(__source_ts_ms=int(captured.timestamp() * 1000), created_at=when)
    if deleted:
        row.update(__op="d", __deleted="true")
    return tuple(row.values())


def logs_of(spark, moves):
    return G.seed_logs(spark, moves)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_stock_age_takes_what_is_left_of_the_newest_receipts(spark):
    moves = [move(1, 50, 1, None), move(2, 30, 2, at(1)), move(3, 20, 3, at(3)), move(4, 5, 4, at(3, 9)), move(5, -60, 5, at(4))]
    assert rows(L.stock_age(logs_of(spark, moves)), "received_month", "units") == [
        (datetime.date(2026, 1, 1), 20), (datetime.date(2026, 3, 1), 25)]
    assert rows(L.stock_age(logs_of(spark, moves + [move(6, -45, 6, at(5))])), "units") == []
    assert rows(L.stock_age(logs_of(spark, moves[:1])), "received_month", "units") == [(None, 50)]


def test_closed_period_keeps_stock_and_archives_movements(spark):
    moves = [move(1, 50, 1, at(1)), move(2, -20, 2, at(2)), move(3, 7, 3, at(4)), move(4, 1, 4, None), move(5, 9, 5, at(1), deleted=True)]
    logs = logs_of(spark, moves)
    book = L.close_period(logs.movements, "2026-04-01 00:00:00", tempfile.mkdtemp(prefix="closed-") + "/ledger")
    assert rows(book.ledger(), "kind", "id", "qty", "created_at", "movement_count") == [
        ("movement", 3, 7, at(4), 1), ("movement", 4, 1, None, 1), ("opening", None, 30, at(2), 2)]
    assert rows(book.archive(), "id", "qty") == [(1, 50), (2, -20)]
    again = S.on_hand_from_balance(S.bin_balance(book.ledger()), logs)
    assert again.collect() == S.on_hand(logs).collect() != []


def test_month_ends_show_late_corrected_and_deleted_movements(spark):
    ends = [datetime.date(2026, m, 1) for m in (2, 3, 4)]
    moves = [move(1, 100, 1, at(1)),
             move(2, -10, 2, at(1, 20), known=at(2, 10)),                       # late: missed January's end
             move(3, 5, 3, at(1, 5)), move(3, 8, 4, at(1, 5), known=at(3, 3)),  # corrected in March
             move(4, 1, 5, at(2, 5)), move(4, 1, 6, at(2, 5), known=at(5), deleted=True)]  # deleted after all
    got = rows(L.month_end_restatement(logs_of(spark, moves), ends), "month_end", "reported_on_hand", "restated_on_hand", "difference")
    assert got == [(ends[0], 105, 98, -7), (ends[1], 96, 98, 2), (ends[2], 99, 98, -1)]


def test_month_ends_take_more_tasks_for_a_longer_ledger(spark, monkeypatch, capsys):
    monkeypatch.setattr(changes, "CHANGES_PER_TASK", 1)
    logs = logs_of(spark, [move(i, 1, i, at(1)) for i in range(1, 41)])
    L.month_end_restatement(logs, [datetime.date(2026, 2, 1)]).explain()
    assert capsys.readouterr().out.count(", 40), REPARTITION_BY_NUM") == 2


def test_statements_carry_stock_over_months_without_movements(spark):
    moves = [move(1, 10, 1, None), move(2, 5, 2, at(1, 3)), move(3, -4, 3, at(3, 3)), move(4, -1, 4, at(3, 4), "adjust"), move(5, 2, 5, at(3, 5), "found")]
    got = L.stock_statements(logs_of(spark, moves), [datetime.date(2026, m, 1) for m in (1, 2, 3)])
    assert rows(got, "month", "line_no", "opening", "received", "shipped", "corrected", "other", "closing") == [
        (datetime.date(2026, 1, 1), 1, 10, 5, 0, 0, 0, 15), (datetime.date(2026, 2, 1), 1, 15, 0, 0, 0, 0, 15),
        (datetime.date(2026, 3, 1), 1, 15, 0, 4, -1, 2, 12)]


def lines_of(spark, *lines):
    """Made-up lines: number, quantity, hour and SKU."""
    made = [(i, "B", sku, "BPN", None, "out", qty, "R", 1, at(6, 1, hour)) for i, qty, hour, sku in lines]
    return spark.createDataFrame(made, SCHEMAS["movement_requests"])


def test_stock_is_promised_in_order(spark):
    lines = lines_of(spark, (1, -6, 9, OIL), (2, -6, 8, OIL), (3, -1, 10, OIL), (4, -1, 1, "NONE"), (5, 4, 0, OIL))
    got = L.promise_stock(lines, logs_of(spark, [move(1, 10, 1, at(1))]))
    assert rows(got, "request_id", "promised_qty", "short_qty") == [(1, 4, 2), (2, 6, 0), (3, 0, 1), (4, 0, 1)]


def test_lines_are_booked_once(spark):
    logs, path = logs_of(spark, [move(1, 10, 1, at(1))]), tempfile.mkdtemp(prefix="booked-")
    for lines in (lines_of(spark, (0, -3, 1, OIL)), lines_of(spark, (0, -3, 1, OIL), (1, -2, 2, OIL), (2, -1, 2, "NONE"))) * 2:
        R.book_once(R.resolve_movements(lines, logs), path)
    assert spark.read.parquet(path).count() == 2
    assert rows(R.on_hand_with_bookings(logs, path), "on_hand", "booked_lines", "last_movement_at") == [(5, 2, at(6, 1, 2))]


def test_statements_make_their_months_after_all_rows_have_met(spark):
    plan = L.stock_statements(logs_of(spark, [move(1, 10, 1, at(1))]), [datetime.date(2026, 1, 1)])._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and plan.index("Generate") < plan.index("Join")


def test_reorder_point_covers_the_busiest_weeks(spark):
    # Ten days give four runs of seven; all four hold day 5, one holds day 9 too.
    moves = [move(1, -3, 1, at(1, 5)), move(2, -4, 2, at(1, 10))]
    first, last = datetime.date(2026, 1, 1), datetime.date(2026, 1, 10)
    points = [rows(L.suggest_reorder_points(logs_of(spark, moves), first, last, percent=p), "suggested_min_stock") for p in (75, 95)]
    assert points == [[(3,)], [(7,)]]


def test_reorder_points_need_no_row_per_run(spark):
    points = L.suggest_reorder_points(logs_of(spark, [move(1, -3, 1, at(1, 5))]), datetime.date(2026, 1, 1), datetime.date(2026, 1, 10))
    assert "Generate" not in points._jdf.queryExecution().optimizedPlan().toString()


def test_a_typing_error_is_set_aside(spark):
    moves = [move(i, 10 + i, i, at(1)) for i in range(1, 4)] + [move(9, -2**31, 9, at(2), "in"), move(10, 0, 10, at(2), "in")]
    placed = L.placed_quantities(logs_of(spark, moves))
    assert rows(L.suspect_quantities(placed), "id", "usual_qty", "on_hand", "on_hand_without") == [(9, 12.5, 36 - 2**31, 36)]


def test_undelivered_alerts(spark):
    alerts = spark.createDataFrame([(s, "X") for s in "ABCDE"], "warehouse_code string, sku string")
    posts = spark.createDataFrame([(1, "A", "X", at(1)), (2, "A", "X", at(2)), (3, "B", "X", at(1)), (4, "C", "X", at(1)), (5, "D", "X", at(1))],
                                  SCHEMAS["alert_posts"])
    # A's last post was refused, B's had no answer, C's was never tried, D's arrived at the second attempt; E has none.
    attempts = spark.createDataFrame([(1, 1, at(1), 200, None), (2, 2, at(2), 500, None), (3, 3, at(1), None, "timeout"),
                                      (4, 5, at(1), 503, None), (5, 5, at(1), 204, None)], SCHEMAS["delivery_attempts"])
    assert rows(D.alerts_to_resend(alerts, posts, attempts), "warehouse_code", "last_post_id") == [("A", 2), ("B", 3), ("C", 4)]


def test_daily_ledger_rewrites_touched_days_only(spark):
    ledger = DailyLedger(spark, tempfile.mkdtemp(prefix="daily-"))
    columns = ["movement_day", "added", "removed", "changed", "rows_after"]
    day = [datetime.date(2026, 1, d) for d in (1, 2, 3)]

    def load(*moves):
        return rows(ledger.load(spark.createDataFrame(list(moves), SCHEMAS["movement_changes"])), *columns)

    def files(d):
        return {f for f in ledger._stored().where(F.col("movement_day") == d).select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}

    assert load(move(1, 5, 1, at(1, 1)), move(2, 6, 2, at(1, 2)), move(3, 7, 3, None)) == [
        (None, 1, 0, 0, 1), (day[0], 1, 0, 0, 1), (day[1], 1, 0, 0, 1)]
    untouched = files(day[0])
    assert load(move(2, 6, 5, at(1, 3)), move(3, 8, 6, None)) == [
        (None, 0, 0, 1, 1), (day[1], 0, 1, 0, 0), (day[2], 1, 0, 0, 1)]
    assert load(move(2, 6, 9, at(1, 3), deleted=True)) == [(day[2], 0, 1, 0, 0)]
    # An older version doesn't bring a deleted movement back.
    assert load(move(2, 6, 8, at(1, 3))) == []
    assert files(day[0]) == untouched
    assert rows(ledger.rows(), "id", "qty") == [(1, 5), (3, 8)]


@pytest.mark.parametrize("june", [0, 10**9])
def test_forecast_learns_from_the_history_alone(spark, june):
    series = spark.createDataFrame([("steady", [10, 10, 10, 10, 10, june]), ("typo", [10, 10, 2 * 10**9, 10, 10, june]), ("none", [0, 0, 0, 0, 0, june])],
                                   "sku string, months array<long>")
    got = {r.sku: r.forecast_qty for r in forecast.forecast_next(series, 5).collect()}
    assert got["steady"] == pytest.approx(10) and 10 <= got["typo"] <= 20 and got["none"] == 0
