"""What belongs together: customer records of one person, and products of one ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import normalize_code, source_key
from tillbook.functions.codes import WHITE_SPACE
from tillbook.operators.groups import connected_components

#: Lines whose tickets one task pairs.
LINES_PER_TASK = 200_000
#: Stands for the ticket itself among its products: no normalised code ends in white space.
TICKET = " "


def _tidy(text: str) -> Column:
    """Lower-cased text without white space around it, each run inside as one space."""
    return F.btrim(F.regexp_replace(F.lower(text), f"[{WHITE_SPACE}]+", " "))


def customer_identity_groups(shoppers: DataFrame, service_customers: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Each customer of both registers with the smallest key, and the number, of the customers that are one person.

    Customers are linked by a usable email, or by a full name with a birth date.
    Every value links its customers to the smallest of them only, so a value that
    many share makes no more links than it has customers.
    """
    def register(customers: DataFrame, key: Column) -> DataFrame:
        return customers.select(key.alias("customer_key"), F.btrim(F.lower("email"), F.lit(WHITE_SPACE)).alias("email"),
                                _tidy("name").alias("name"), F.to_date("born_at").alias("born_on"))

    rows = register(shoppers, source_key(cfg.retail_tag, normalize_code("code"))).unionByName(
        register(service_customers, source_key(cfg.services_tag, "code")))
    email = F.when(F.col("email").like("%@%") & F.col("email").like("%.%") & ~F.col("email").contains(cfg.house_token),
                   F.struct("email", F.lit(None).cast("date").alias("born_on")))
    person = F.when(F.col("name").contains(" ") & F.col("born_on").isNotNull(), F.struct(F.col("name").alias("email"), "born_on"))
    values = rows.select("customer_key", F.posexplode(F.array(email, person)).alias("kind", "value")).where("value is not null") \
        .select("customer_key", "kind", F.col("value.email").alias("text"), F.coalesce("value.born_on", F.lit("0001-01-01").cast("date")).alias("day"))
    shared = values.groupBy("kind", "text", "day").agg(F.min("customer_key").alias("first"), F.max("customer_key").alias("last")) \
        .where("first < last").drop("last")
    links = values.join(shared, ["kind", "text", "day"]).select("customer_key", "first")
    persons = connected_components(links, "customer_key", "first").toDF("customer_key", "person_key")
    found = rows.select("customer_key").distinct().join(persons, "customer_key", "left") \
        .select("customer_key", F.coalesce("person_key", "customer_key").alias("person_key"))
    sizes = found.groupBy("person_key").agg(F.count(F.lit(1)).alias("customers"))
    return found.join(sizes, "person_key").select("customer_key", "person_key", "customers")


def products_bought_together(ticket_lines: DataFrame) -> DataFrame:
    """Every two products found on one ticket: tickets with both and with each, and the lift over chance.

    Tickets are dealt to as many tasks as their lines need, so the memory of a task doesn't grow with the table.
    Each ticket's products meet as one list, which is paired product by product.  All tickets are counted
    along with those of each product, so the lines are shuffled once.
    """
    tasks = -(-ticket_lines.count() // LINES_PER_TASK) or 1
    ticket = ["store_code", "sale_code"]
    baskets = ticket_lines.select(*[normalize_code(c).alias(c) for c in (*ticket, "product_code")]) \
        .repartition(tasks, *ticket).groupBy(*ticket).agg(F.collect_set("product_code").alias("products"))
    each = baskets.select(*ticket, "products", F.explode("products").alias("product_a"))
    known = F.col("store_code").isNotNull() & F.col("sale_code").isNotNull()
    pairs = each.select("product_a", F.explode(F.filter("products", lambda p: known & (p > F.col("product_a")))).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("tickets"))
    sizes = baskets.select(F.explode(F.concat("products", F.array(F.lit(TICKET)))).alias("product")) \
        .groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    every = sizes.agg(F.max(F.when(F.col("product") == TICKET, F.col("n"))).cast("double")).scalar()
    return pairs.join(sizes.toDF("product_a", "tickets_a"), "product_a").join(sizes.toDF("product_b", "tickets_b"), "product_b") \
        .select("product_a", "product_b", "tickets", "tickets_a", "tickets_b",
                (F.col("tickets") * every / (F.col("tickets_a").cast("double") * F.col("tickets_b"))).alias("lift"))
