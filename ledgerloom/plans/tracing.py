"""Where every feed line ended up, and why it isn't in the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import bounded_broadcast
from ledgerloom.operators.quality import REASONS
from ledgerloom.plans import normalized as nds
from ledgerloom.plans.star import dense_dimensions, tag_orders
from ledgerloom.schemas import ORDER_RANK_COLUMNS

LINE = ["load_file", "line_no"]
# An order without its customer or product takes over the reasons why that was rejected.
ENTITIES = {"customer": "unknown_customer", "product": "unknown_product"}


def trace_lines(screened: DataFrame, calendar: DataFrame, as_of) -> DataFrame:
    """Outcome, reasons and counted revenue of every distinct feed line.

    ``screened`` is the stored feed of one full load.  Copies of a line are
    loaded each on its own but end alike, so one of them is followed and its
    amount counted for all.
    """
    store = nds.build_normalized_store(nds.accepted_sales(screened))
    dims = dense_dimensions(store, calendar)
    fields = [*ORDER_RANK_COLUMNS, "_reason"]
    lines = screened.groupBy(*LINE).agg(F.count("*").alias("copies"), F.first(F.struct(*fields)).alias("line")).select(*LINE, "copies", "line.*")
    aside = lines.where("_reason IS NOT NULL").select(
        *LINE, "copies", F.lit("quarantine").alias("outcome"), F.array("_reason").alias("reasons"), F.lit(0).cast("decimal(30,4)").alias("counted")
    )

    loaded = lines.where("_reason IS NULL").drop("_reason")
    keyed = nds.attach_order_keys(loaded, store.branch_natural, store.customer_natural, store.product_natural, store.paymenttype, store.sizes)
    judged = tag_orders(keyed.select(*LINE, "copies", "invoice", "dt", "quantity", "tax", *(f"{t}_id" for t in ("branch", "customer", "product", "paymenttype"))), dims, as_of)
    why = F.filter(REASONS, lambda r: ~r.isin(list(ENTITIES.values())))
    for entity, unknown in ENTITIES.items():
        profiles = getattr(dims, f"{entity}_profiles").select(f"{entity}_id", F.col(REASONS).alias(f"{entity}_reasons"))
        judged = judged.join(bounded_broadcast(profiles, rows=store.sizes[entity]), f"{entity}_id", "left")
        theirs = F.when(F.array_contains(REASONS, unknown), F.col(f"{entity}_reasons"))
        why = F.concat(why, F.coalesce(theirs, F.array().cast("array<string>")))
    is_fact = F.size(REASONS) == 0
    placed = judged.select(
        *LINE,
        "copies",
        F.when(is_fact, "fact").otherwise("rejected_order").alias("outcome"),
        F.array_sort(F.array_distinct(why)).alias("reasons"),
        F.when(is_fact, F.col("total") * F.col("copies")).otherwise(0).cast("decimal(30,4)").alias("counted"),
    )
    return aside.unionByName(placed)
