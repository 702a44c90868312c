"""Groups of linked rows, named by the smallest id among them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components


def node(low: Column, key: Column) -> Column:
    """A graph node for a class of equal rows: its smallest id first, so the smallest node of a component carries
    the component's smallest id.  A class without any id sorts after all others; ``key`` tells classes apart that
    share an id."""
    return F.struct(low.isNull().alias("unnamed"), low.alias("low"), key.alias("key"))


def smallest_nodes(links: DataFrame) -> DataFrame:
    """(node, component) for the linked classes; ``links`` has columns ``u`` and ``v`` made by :func:`node`."""
    return connected_components(links).select("node", "component")


def hashed_share(key: Column, wanted: int, total: int) -> Column:
    """Whether a row belongs to a sample of about ``wanted`` out of ``total`` rows, chosen by a hash of ``key``.

    Every task decides for its own rows, and the same rows are chosen each time; with no more than ``wanted`` all are.
    """
    if total <= wanted:
        return F.lit(True)
    steps = 1 << 30
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(steps)) < int(steps * wanted / total)
