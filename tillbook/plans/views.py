"""Wide reporting views: the sales and stock facts with their dimension attributes.

Each view is a chain of left lookups with no filter or aggregate, so every
fact row appears once (``sales_with_stock`` once per warehouse holding the
product).  Attribute columns carry a prefix naming their dimension.
Small dimensions are broadcast; the others shuffle with NULL keys (every
header row has no product) spread over many tasks.  So are the rows of hot
keys, such as the walk-in customer: ``hot`` lists them by fact column, as
``operators.hot_keys`` finds them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import star_join
from tillbook.plans.calendar import calendar_attributes
from tillbook.plans.ledger import SALES_FACT_COLUMNS, all_columns, essential_columns

HotKeys = Mapping[str, Sequence[int]]


def _fact(fact: DataFrame) -> DataFrame:
    return fact.drop("origin")


def sales_by_customer(fact: DataFrame, customers: DataFrame, stores: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Every sales row with all customer and store attributes."""
    return star_join(_fact(fact), [(customers, {"customer_key": "customer_key"}, "customer_"),
                                   (stores, {"store_key": "store_key"}, "store_")], hot)


def sales_by_product(fact: DataFrame, products: DataFrame, stores: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Every sales row with all product and store attributes."""
    return star_join(_fact(fact), [(products, {"product_key": "product_key"}, "product_"),
                                   (stores, {"store_key": "store_key"}, "store_")], hot)


def sales_by_seller(fact: DataFrame, sellers: DataFrame, stores: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Every sales row with seller and store attributes."""
    return star_join(_fact(fact), [(sellers, {"seller_key": "seller_key"}, "seller_"),
                                   (stores, {"store_key": "store_key"}, "store_")], hot)


def _with_product(fact: DataFrame, catalogue: DataFrame, hot: HotKeys | None) -> DataFrame:
    """The essential columns of all sales rows with those of ``catalogue``; ticket headers have no product and stay out of the lookup."""
    rows, header = essential_columns(fact), F.col("row_kind") == "header"
    found = star_join(rows.where(~header), [(catalogue, {"product_key": "product_key"}, "")], hot)
    return found.unionByName(rows.where(header), allowMissingColumns=True)


def _dated_by_store(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales rows whose products are looked up, with all their columns, the calendar attributes of their own date and their store.

    These come last, as they would only make the rows wider that the lookup of products shuffles.
    """
    dated = all_columns(rows).withColumn("sale_date", F.to_date("sold_at"))
    dated = dated.withColumns({f"calendar_{name}": c for name, c in calendar_attributes("sale_date").items()})
    out = star_join(dated, [(stores, {"store_key": "store_key"}, "store_")])
    found = [c for c in rows.columns if c not in SALES_FACT_COLUMNS]
    return out.select(*[c for c in out.columns if c not in found], *found)


def _catalogue(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products with their suppliers' attributes, named as in the views: the sales rows then need one lookup for both."""
    own = products.select("product_key", *[F.col(c).alias(f"product_{c}") for c in products.columns if c != "product_key"])
    return star_join(own, [(suppliers, {"product_supplier_key": "supplier_key"}, "supplier_")])


def sales_by_date_supplier(fact: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame,
                           hot: HotKeys | None = None) -> DataFrame:
    """Every sales row with calendar attributes, store, product and the product's supplier."""
    return _dated_by_store(_with_product(fact, _catalogue(products, suppliers), hot), stores)


def sales_with_stock(fact: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame,
                     stock: DataFrame, warehouses: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Each sales row with calendar, store, product, supplier, current stock per warehouse and warehouse.

    ``stock`` holds one row per product, store and warehouse, so a sales row
    appears once per warehouse that stocks its product in its store, and
    sales are never summed across warehouses.  A product brings the list of its
    stock in all stores along, so that one lookup finds both.
    """
    named = star_join(stock, [(warehouses, {"warehouse_code": "warehouse_code"}, "")])
    held = [c for c in named.columns if c not in ("product_key", "store_key")]
    lists = named.groupBy("product_key").agg(F.collect_list(F.struct("store_key", *held)).alias("stock"))
    found = _with_product(fact, _catalogue(products, suppliers).join(lists, "product_key", "full"), hot)
    here = F.filter("stock", lambda s: s["store_key"] == F.col("store_code"))
    rows = found.withColumn("stock", F.explode_outer(here)).select(*[c for c in found.columns if c != "stock"], *[f"stock.{c}" for c in held])
    return _dated_by_store(rows, stores)


def stock_by_product(positions: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock positions with every product attribute and the warehouse name."""
    return star_join(positions, [(products, {"product_code": "code"}, "product_"),
                                 (warehouses, {"warehouse_code": "warehouse_code"}, "")])
