"""Store, seller and supplier dimensions and the salon store crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import normalize_code, source_key, strip_hash
from tillbook.operators import latest_per_key, lookup

DIRECTORY_COLUMNS = ("city", "state")
PLACE_COLUMNS = ("chain", "latitude", "longitude", "cluster", "store_supervisor", "salon_supervisor", "area")


def clean_stores(store_register: DataFrame) -> DataFrame:
    """Normalised store code (no ``#``) and name with opening and closing dates."""
    return store_register.select(
        normalize_code(strip_hash("retail_code")).alias("store_code"),
        F.upper(F.rtrim("name")).alias("name"), "opened_at", "closed_at")


def store_last_sale(sales: DataFrame) -> DataFrame:
    """Latest sale time per store, clock-skewed future times included."""
    return sales.groupBy("store_code").agg(F.max("sold_at").alias("last_sale_at"))


def store_directory(store_register: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Register rows for reports: codes, name twice, place, a constant country, chain and the rest."""
    return store_register.select(
        "retail_code", "name", F.col("name").alias("display_name"), *DIRECTORY_COLUMNS,
        F.lit(cfg.country).alias("country"), *PLACE_COLUMNS)


def store_dim(store_register: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The store directory keyed by the retail code without its leading ``#``."""
    directory = store_directory(store_register, cfg)
    key = strip_hash("retail_code")
    return directory.select(key.alias("store_key"), key.alias("branch_code"), *directory.columns)


def _names(register: DataFrame, tag: str) -> DataFrame:
    """Per key the smallest name, cleaned, and how many different ones the register gives it."""
    name = F.upper(F.btrim("name"))
    return register.groupBy(source_key(tag, normalize_code("code")).alias("seller_key")).agg(
        F.min(F.when(name != "", name)).alias("seller_name"), F.count_distinct(F.when(name != "", name)).alias("people"))


def seller_dim(sales: DataFrame, service_tickets: DataFrame, registers: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Retail sellers and salon professionals, one row per ``<source>||<code>`` key.

    Every seller in the sales or in a register has a row.  Stores number their
    sellers anew, so one retail code can mean several people: ``seller_name`` is
    then the smallest of their names, and ``people`` tells how many there are
    (0 for a seller without a name).  Names are trimmed and upper-cased.
    """
    parts = []
    for tag, kind, seen in ((cfg.retail_tag, "SELLER", sales.select("seller_code")),
                            (cfg.services_tag, "PROFESSIONAL", service_tickets.select(F.col("professional_code").alias("seller_code")))):
        register = registers.where(F.col("kind") == kind)
        codes = seen.union(register.select(normalize_code("code"))).where("seller_code is not null").distinct()
        keyed = codes.select(source_key(tag, "seller_code").alias("seller_key"), F.lit(tag).alias("source_system"), "seller_code")
        parts.append(lookup(keyed, _names(register, tag), "seller_key"))
    return parts[0].unionByName(parts[1]).withColumn("people", F.coalesce("people", F.lit(0)))


def supplier_dim(products: DataFrame, registers: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Suppliers keyed ``RETAIL||<code>`` with name, place, status and registration time.

    The salon's services have one generic supplier.  Suppliers that only the
    product master names keep a row, without attributes.
    """
    register = registers.where(F.col("kind") == "SUPPLIER").select(
        normalize_code("code").alias("supplier_code"), F.upper("name").alias("supplier_name"), "city", "state",
        F.upper("status").alias("status"), "registered_at")
    codes = products.select(normalize_code("supplier_code").alias("supplier_code")).union(register.select("supplier_code")) \
        .where("supplier_code is not null").distinct()
    retail = lookup(codes, latest_per_key(register, ["supplier_code"], []), "supplier_code")
    generic = products.sparkSession.range(1).select(F.lit("GENERICO").alias("supplier_code"))
    both = retail.withColumn("source_system", F.lit(cfg.retail_tag)).unionByName(
        generic.withColumn("source_system", F.lit(cfg.services_tag)), allowMissingColumns=True)
    return both.select(F.concat_ws("||", "source_system", "supplier_code").alias("supplier_key"), "source_system", *retail.columns)
