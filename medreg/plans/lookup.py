"""Arranged copies of stored tables, so that a search or a lookup reads a few rows instead
of whole tables.

* The name index holds every product's code and name once for each piece of three characters
  in the name. A search reads the rows of the rarest piece of what it looks for, tests only
  those names, and looks up the products found by their codes. The index has some 35 times the
  rows of the products table, and repays that when searches are more frequent than loads.
* Copies sorted by product code let the records of a few products be read without the rest.

Parquet keeps the range of values of every row group and page, so sorted copies are all that
skipping takes. Copies belong to one version of their table: after a load, the next search or
lookup makes new ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medreg.functions.columns import ascii_upper, ascii_upper_text, like_contains
from medreg.plans.catalog import product_detail
from medreg.plans.reports import search_products
from medreg.schemas import CHILD_TABLES
from medreg.sources.store import Store

PIECE = 3
FEW, AT_ONCE = 100, 10  # codes looked up in a sorted copy, and how many of them one IN can skip rows by
# small row groups and pages, so that little is read beside the rows looked for
LAYOUT = {"parquet.block.size": 16 << 20, "parquet.page.row.count.limit": 2000}


def _arranged(store: Store, name: str, table: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The copy ``name`` of the current version of ``table``, made if it is missing."""
    copy = f"{name}_of_{store.edition(table)}"
    if not store.exists(copy):
        store.write(copy, make(), **LAYOUT)
    return store.table(copy)


def _by_product(store: Store, table: str) -> DataFrame:
    return _arranged(store, f"{table}_by_product", table,
                     lambda: store.table(table).repartitionByRange("cis").sortWithinPartitions("cis"))


# --------------------------------------------------------------------------- search by name
def name_pieces(name: str) -> Column:
    """Distinct pieces of a name, A-Z in capitals; NULL for names shorter than a piece."""
    folded = ascii_upper(name)
    last = F.length(folded) - (PIECE - 1)
    return F.when(last > 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), last), lambda at: F.substring(folded, at, F.lit(PIECE)))))


def pieces_sought(q: str) -> list[str]:
    """Pieces that a name needs to hold to match ``q``; wildcards part them."""
    runs = re.split("[%_]", ascii_upper_text(q))
    return sorted({run[at:at + PIECE] for run in runs for at in range(len(run) - PIECE + 1)})


def name_index(specialites: DataFrame) -> DataFrame:
    """``piece``, ``cis`` and ``denomination``. A piece that most names hold, such as one of
    "comprimé", is spread over many files by the code."""
    return (specialites.select(F.explode(name_pieces("denomination")).alias("piece"), "cis", "denomination")
            .repartitionByRange("piece", "cis").sortWithinPartitions("piece", "cis"))


def search_with_index(store: Store, q: str, **params) -> DataFrame:
    """The rows of ``reports.search_products``, in the same order. A ``q`` without three
    characters in a row between wildcards has no piece to look up and reads all products."""
    sought = pieces_sought(q)
    if not sought:
        return search_products(store.table("specialites"), q=q, **params)
    index = _arranged(store, "name_index", "specialites", lambda: name_index(store.table("specialites")))
    counts = _arranged(store, "name_piece_counts", "specialites",
                       lambda: index.groupBy("piece").count().repartitionByRange("piece").sortWithinPartitions("piece"))
    held = {piece: n for piece, n in counts.filter(F.col("piece").isin(sought)).collect()}  # a row per piece of q at most
    rarest = min(sought, key=lambda piece: held.get(piece, 0))
    named = index.filter((F.col("piece") == rarest) & like_contains("denomination", q)).select("cis").distinct()
    return search_products(_products_of(_by_product(store, "specialites"), named), q=q, **params)


def _products_of(products: DataFrame, named: DataFrame) -> DataFrame:
    """Products with the codes of ``named``. Few codes are looked up, and for more all products are read."""
    codes = [code for code, in named.limit(FEW + 1).collect()]
    if len(codes) > FEW:
        return products.join(named, products.cis.eqNullSafe(named.cis), "left_semi")
    known = sorted(code for code in codes if code is not None)
    wanted = [F.col("cis").isin(known[i:i + AT_ONCE]) for i in range(0, len(known), AT_ONCE)]
    return products.filter(reduce(or_, wanted, F.col("cis").isNull() if None in codes else F.lit(False)))


# --------------------------------------------------------------------------- records by code
def product_records(store: Store, codes: list[str]) -> DataFrame:
    """``catalog.product_detail`` of a few products. Up to ten codes are looked up one by one;
    with more, everything between the smallest and the largest code is read."""
    def rows(table: str) -> DataFrame:
        return _by_product(store, table).filter(F.col("cis").isin(codes))

    return product_detail(rows("specialites"), {name: rows(name) for name in CHILD_TABLES})
