"""Inventory jobs over the captured change logs under a base folder."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockpulse.operators import audits as A
from stockpulse.operators import changes as C
from stockpulse.operators import delivery as D
from stockpulse.operators import forecast
from stockpulse.operators import ledger as L
from stockpulse.operators import requests as R
from stockpulse.operators import stock as S
from stockpulse.operators import timeline as TL
from stockpulse.session import materialize, new_work_dir
from stockpulse.sources.tables import ChangeLogs, read_table


def _logs(spark: SparkSession, base_dir: str) -> ChangeLogs:
    return ChangeLogs.load(spark, base_dir)


def on_hand(spark: SparkSession, base_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Running stock per site and SKU with names, unit, reorder point and last movement time.

    With ``ledger_path``, movements that :func:`resolve_movements` booked there count too.
    """
    logs = _logs(spark, base_dir)
    return S.on_hand(logs.with_booked(ledger_path) if ledger_path else logs)


def low_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graded reorder alerts for every site and SKU at or below its reorder point."""
    return S.low_stock_alerts(S.on_hand(_logs(spark, base_dir)))


def enriched_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ledger rows with bin, site and product attributes."""
    return S.enriched_movements(_logs(spark, base_dir))


def bin_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock, movement count and last movement time per bin and product id."""
    logs = _logs(spark, base_dir)
    return S.bin_balance(S.current_movements(logs, ["product_id", "location_id", "qty", "created_at"]))


def latest_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 newest current movements."""
    return S.latest_movements(_logs(spark, base_dir), 20)


def outbound_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly units shipped and shipment count per site and SKU."""
    return S.outbound_velocity(_logs(spark, base_dir), "1 hour")


def daily_outbound(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily units shipped and shipment count per site and SKU."""
    return S.daily_outbound(_logs(spark, base_dir))


def adjustment_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock-count correction of 10 units or more in either direction."""
    return S.adjustment_watch(_logs(spark, base_dir), 10)


def current_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product table as it stands, from its change log."""
    return C.current_rows(_logs(spark, base_dir).products, keep_offset=True)


def current_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bin table as it stands, from its change log."""
    return C.current_rows(_logs(spark, base_dir).bins, keep_offset=True)


def current_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site table as it stands, from its change log."""
    return C.current_rows(_logs(spark, base_dir).sites, keep_offset=True)


def current_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movement ledger compacted by id."""
    return C.current_rows(_logs(spark, base_dir).movements, keep_offset=True)


def change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change records per table and operation, with and without repeated reads."""
    return C.change_counts(_logs(spark, base_dir).by_table())


def label_change_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change record labelled with its operation in words."""
    return C.label_change_ops(_logs(spark, base_dir).by_table())


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product version with its validity interval."""
    return C.product_history(_logs(spark, base_dir).products)


def bin_site_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bins re-parented from one site to another."""
    return C.bin_site_moves(_logs(spark, base_dir).bins)


def min_stock_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder point changes per product."""
    return C.min_stock_changes(_logs(spark, base_dir).products)


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement changes published more than once under different offsets."""
    return C.duplicate_deliveries(_logs(spark, base_dir).movements)


def late_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts more than ten minutes behind the stream's event-time progress."""
    return C.late_movements(_logs(spark, base_dir).movements)


def sku_stock_lookup(spark: SparkSession, base_dir: str, sku: str = "BLT-0000001") -> DataFrame:
    """Stock of one SKU at every site where it has moved."""
    return S.sku_stock_lookup(S.on_hand(_logs(spark, base_dir)), sku)


def negative_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site and SKU rows whose ledger balance is below zero."""
    return S.negative_balances(S.on_hand(_logs(spark, base_dir)))


def site_stock_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: SKU rows, units on hand and alerts per grade."""
    return S.site_stock_summary(S.on_hand(_logs(spark, base_dir)))


def top_outbound_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten SKUs shipping most units per site."""
    return S.top_outbound_skus(_logs(spark, base_dir), 10)


def days_of_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days current stock lasts at the shipping rate of the last 28 days of the ledger period."""
    return S.days_of_cover(_logs(spark, base_dir))


def adjustment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock-count corrections per site and month."""
    return S.adjustment_summary(_logs(spark, base_dir))


def sign_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements whose quantity sign contradicts their type, or zero quantities."""
    return S.sign_mismatches(_logs(spark, base_dir))


def unplaced_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current movements that cannot reach on-hand, with the reason."""
    return S.unplaced_movements(_logs(spark, base_dir))


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movement_requests")


def resolve_movements(spark: SparkSession, base_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Proposed movement lines resolved to ledger rows and appended to the ledger in ``ledger_path``.

    Without a path a new ledger is begun in the shared folder. :func:`on_hand` reads it.
    """
    resolved = materialize(R.resolve_movements(_requests(spark, base_dir), _logs(spark, base_dir)), "resolved-movements")
    R.append_to_ledger(resolved, ledger_path or new_work_dir(spark, "booked-movements"))
    return resolved


def unresolved_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed movement lines that cannot be placed, with the reason."""
    return R.unresolved_requests(_requests(spark, base_dir), _logs(spark, base_dir))


def what_if_alerts(spark: SparkSession, base_dir: str, batch_ref: str = "DRY-00-00001") -> DataFrame:
    """Alerts as they would stand if one batch of proposed lines were booked."""
    return R.what_if_alerts(_requests(spark, base_dir), _logs(spark, base_dir), batch_ref)


def what_if_alert_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch of proposed lines, the alerts it would raise, clear or change."""
    return R.what_if_alert_diff(_requests(spark, base_dir), _logs(spark, base_dir))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows breaking the declared constraints of the source tables."""
    return A.constraint_violations(_logs(spark, base_dir))


def reconcile_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys where a plain sum over the change topic differs from the compacted ledger."""
    return A.reconcile_on_hand(_logs(spark, base_dir))


def dimension_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances that change when valued against current rather than at-the-time dimensions."""
    return A.dimension_restatement(_logs(spark, base_dir))


def stock_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """On-hand exactly as the maintained table stood at a past moment (UTC)."""
    moment = datetime.datetime.fromisoformat(as_of).replace(tzinfo=datetime.timezone.utc)
    cutoff = int(moment.timestamp() * 1000)
    logs = _logs(spark, base_dir)
    cut = ChangeLogs(*(df.filter(F.col("__source_ts_ms") <= cutoff)
                       for df in (logs.sites, logs.bins, logs.products, logs.movements)))
    return S.on_hand(cut)


def capture_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of capture delay per day."""
    return A.capture_lag_percentiles(_logs(spark, base_dir).movements)


def daily_closing_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net change and closing stock per site, SKU and day."""
    return A.daily_closing_stock(_logs(spark, base_dir))


def stockout_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which the running stock of a SKU at a site stood at or below zero."""
    return A.stockout_episodes(_logs(spark, base_dir))


def alert_changelog_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert upserts and withdrawals per UTC day of captured changes."""
    return TL.alert_changelog(_logs(spark, base_dir))


def alert_history_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts in force at the end of each captured day, by grade."""
    return TL.alert_history_daily(_logs(spark, base_dir))


def dead_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site and SKU pairs holding stock with no shipment in the last 30 days of the ledger period."""
    return S.dead_stock(_logs(spark, base_dir))


def transfer_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per alerting site and SKU, the sites with surplus to transfer from."""
    return S.transfer_candidates(S.on_hand(_logs(spark, base_dir)))


def operator_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements, units and corrections per operator and day."""
    return S.operator_activity(_logs(spark, base_dir))


def stock_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units on hand per site, SKU and month of receipt."""
    return L.stock_age(_logs(spark, base_dir))


def close_ledger_period(spark: SparkSession, base_dir: str, cutoff: str = "2026-04-01 00:00:00", root: str | None = None) -> DataFrame:
    """The ledger with movements before ``cutoff`` replaced by opening balances, written with its archive to ``root``."""
    book = L.close_period(_logs(spark, base_dir).movements, cutoff, root or f"{new_work_dir(spark, 'closed-ledger')}/ledger")
    return book.ledger().select("kind", "id", "location_id", "product_id", F.col("qty").cast("long").alias("qty"), "created_at", "movement_count")


def month_end_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end stock of January to June 2026 that differs from what was known at the time."""
    return L.month_end_restatement(_logs(spark, base_dir), [datetime.date(2026, m, 1) for m in range(2, 8)])


def stock_statements(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Stock statements of January to June 2026, written to ``path`` with a folder per month and site."""
    lines = L.stock_statements(_logs(spark, base_dir), [datetime.date(2026, m, 1) for m in range(1, 7)])
    target = path or f"{new_work_dir(spark, 'statements')}/lines"
    folders = lines.withColumns({"statement_month": F.col("month"), "site": F.col("warehouse_code")})
    # A large site's statement may take several files, which hold its lines in the order of their names.
    order = ["statement_month", "site", "line_no"]
    folders.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("statement_month", "site").parquet(target)
    return spark.read.schema(lines.schema).parquet(target).select(*lines.columns)


def promise_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock on hand promised to requested shipments, first come first served."""
    return L.promise_stock(_requests(spark, base_dir), _logs(spark, base_dir))


def suggest_reorder_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reorder point per SKU from the weekly shipments of its busiest site, January to June 2026."""
    return L.suggest_reorder_points(_logs(spark, base_dir), datetime.date(2026, 1, 1), datetime.date(2026, 6, 30))


def suspect_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements far out of line for their product, written to a quarantine table, and stock without them."""
    placed = materialize(L.placed_quantities(_logs(spark, base_dir)), "placed-quantities")
    return materialize(L.suspect_quantities(placed), "suspect-movements")


def book_requests(spark: SparkSession, base_dir: str, ledger_path: str | None = None) -> DataFrame:
    """On-hand stock after every proposed line that can be placed is booked in the ledger at ``ledger_path``, once."""
    logs, path = _logs(spark, base_dir), ledger_path or new_work_dir(spark, "booked-requests")
    R.book_once(R.resolve_movements(_requests(spark, base_dir), logs), path)
    return R.on_hand_with_bookings(logs, path)


def alerts_to_resend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low-stock alerts in force whose last post never reached the endpoint."""
    return D.alerts_to_resend(low_stock_alerts(spark, base_dir), read_table(spark, base_dir, "alert_posts"),
                              read_table(spark, base_dir, "delivery_attempts"))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units each SKU is expected to ship in June 2026, from the months before."""
    return forecast.demand_forecast(_logs(spark, base_dir), datetime.date(2026, 1, 1), datetime.date(2026, 6, 1))
