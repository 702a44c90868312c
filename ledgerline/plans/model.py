"""Shared sub-plans of the wholesale model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.versions import latest_per_key
from ledgerline.sources.catalog import Catalog

CURRENT_LINES_TABLE = "order_lines_current"


def current_order_lines(cat: Catalog, *columns: str) -> DataFrame:
    """Order lines, once per ``order_line_id``, in their latest ``last_edited_when`` version.

    The extract carries exact repeats and corrected re-sends of lines; every
    sales report counts a line once, as last edited.  When the caller
    attached a maintained current-lines table (``order_lines_current``, the
    result of the latest-version or merge jobs) it is read directly; otherwise the
    extract is reduced here, carrying only ``columns`` (plus the key)
    through the shuffle.
    """
    keep = list(dict.fromkeys(("order_line_id",) + columns))
    if cat.given(CURRENT_LINES_TABLE):
        return cat.table(CURRENT_LINES_TABLE).select(*keep)
    cols = list(dict.fromkeys(("order_line_id", "last_edited_when") + columns))
    lines = cat.table("order_lines").select(*cols)
    out = latest_per_key(lines, ["order_line_id"], "last_edited_when")
    return out.select(*keep)


def current_lines_of_orders(cat: Catalog, orders: DataFrame, *columns: str) -> DataFrame:
    """Current versions of the lines whose latest version belongs to one of ``orders``.

    For a narrow selection of orders (one day, one customer) this avoids
    shuffling the whole line table: only line ids that ever appeared in one
    of the orders are reduced to their latest version, which is then checked
    against the orders again.  ``orders`` must have an ``order_id`` column.
    """
    order_ids = orders.select("order_id").distinct()
    lines = cat.table("order_lines")
    touched = lines.select("order_line_id", "order_id").join(order_ids, "order_id", "left_semi").select("order_line_id").distinct()
    cols = list(dict.fromkeys(("order_line_id", "last_edited_when", "order_id") + columns))
    candidates = lines.select(*cols).join(touched, "order_line_id", "left_semi")
    latest = latest_per_key(candidates, ["order_line_id"], "last_edited_when")
    keep = list(dict.fromkeys(("order_line_id", "order_id") + columns))
    return latest.join(order_ids, "order_id", "left_semi").select(*keep)


def line_amount(quantity: str = "quantity", price: str = "unit_price"):
    """quantity x unit_price as an exact decimal; NULL when the price is NULL."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(price)
