"""Job 1 logic: raw feed -> typed rows -> quarantine + normalized store (NDS).

The normalized store holds five lookups (city, gender, customer type,
product line, payment type), three entities (branch, product, customer) and
one row per accepted sale (order).  The feed has no product or customer code:
a product is a product line at a unit price and a customer is a profile of
type, gender and rating.  Surrogate keys are dense 0-based ranks in a stated
order, so they never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import (
    blank_to_null,
    parse_decimal,
    parse_int,
    parse_sale_time,
)
from ledgerloom.operators.keys import SINGLE_TASK_ROWS, assign_dense_ids
from ledgerloom.operators.lookup import bounded_broadcast, lookup_key
from ledgerloom.operators.quality import REASONS, any_null
from ledgerloom.sources.tables import materialize
from ledgerloom.schemas import LOOKUPS as LOOKUP_TABLES
from ledgerloom.schemas import (
    ACCEPTED_COLUMNS,
    NDS_COLUMNS,
    NDS_IDENTITY,
    NDS_WRITE_ORDER,
    ORDER_RANK_COLUMNS,
    REQUIRED_TYPED,
    TYPED_COLUMNS,
)

NULL_VALUE = "null_value"
BAD_TIMESTAMP = "bad_timestamp"


def typed_feed(raw: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Type the raw export text; a field that fails its type becomes NULL.

    ``total``, ``cogs``, ``gross_margin_pct`` and ``gross_income`` are dropped
    unchecked.  Labels keep their exact text except that empty text is NULL.
    ``carry`` maps extra output names to raw fields copied as they are.
    """
    c = F.col
    extra = [c(src).alias(name) for name, src in (carry or {}).items()]
    return raw.select(
        c("load_file"),
        c("line_no"),
        blank_to_null(c("invoice_id")).alias("invoice"),
        blank_to_null(c("branch")).alias("branch"),
        blank_to_null(c("city")).alias("city"),
        blank_to_null(c("customer_type")).alias("customertype"),
        blank_to_null(c("gender")).alias("gender"),
        blank_to_null(c("product_line")).alias("productline"),
        parse_decimal(c("unit_price"), 20, 2).alias("unitprice"),
        parse_int(c("quantity")).alias("quantity"),
        parse_decimal(c("tax_5pct"), 20, 4).alias("tax"),
        blank_to_null(c("date")).alias("date"),
        blank_to_null(c("time")).alias("time"),
        blank_to_null(c("payment")).alias("paymenttype"),
        parse_decimal(c("rating"), 3, 1).alias("rating"),
        *extra,
    )


def screen(typed: DataFrame) -> DataFrame:
    """Typed rows plus ``dt`` and the quarantine reason (NULL when accepted).

    ``null_value`` wins over ``bad_timestamp``; the sale time is only judged
    on rows with every required field present.
    """
    # A column of its own first: inside the reason, the sale time would be parsed a second time.
    timed = typed.select("*", parse_sale_time(F.col("date"), F.col("time")).alias("dt"))
    reason = (
        F.when(any_null(REQUIRED_TYPED), F.lit(NULL_VALUE))
        .when(F.col("dt").isNull(), F.lit(BAD_TIMESTAMP))
    )
    return timed.select("*", reason.alias("_reason"))


def count_quarantined(screened: DataFrame, observation) -> DataFrame:
    """``screened`` reporting its quarantined-row count to ``observation``.

    The count is gathered while the rows flow through whatever action runs
    next (typically storing the screened feed), so no extra scan is needed.
    """
    return screened.observe(
        observation, F.count_if(F.col("_reason").isNotNull()).alias("quarantined")
    )


def sale_columns_only(screened: DataFrame, unread: list[str]) -> DataFrame:
    """``screened`` with the columns ``unread`` left only to quarantined rows, for storing it.

    Nothing reads the text of an accepted sale's time again, and few steps its place in the feed.
    """
    return screened.withColumns({c: F.when(F.col("_reason").isNotNull(), F.col(c)) for c in unread})


def quarantined_rows(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("_reason").isNotNull()).select(
        *TYPED_COLUMNS, F.array(F.col("_reason")).alias(REASONS)
    )


def accepted_sales(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("_reason").isNull()).select(*ACCEPTED_COLUMNS)


# The eight keyed tables of the store and their natural identities, in
# ranking order; all are distinct-value domains of the accepted sales.
DOMAINS = ["city", "gender", "customertype", "productline", "paymenttype", "branch", "product", "customer"]
# The tables that an order refers to, and the lookups that those refer to.
ORDER_PARENTS = ["branch", "customer", "product", "paymenttype"]
ENTITY_PARENTS = {"branch": ["city"], "product": ["productline"], "customer": ["gender", "customertype"]}
DOMAIN_COLUMNS = [
    "city",
    "gender",
    "customertype",
    "productline",
    "paymenttype",
    "branch",
    "unitprice",
    "rating",
]


def _grouping_id(identity: list[str]) -> int:
    """``grouping_id()`` of a grouping set over ``DOMAIN_COLUMNS``."""
    n = len(DOMAIN_COLUMNS)
    return sum(
        1 << (n - 1 - i) for i, c in enumerate(DOMAIN_COLUMNS) if c not in identity
    )


def value_domains(accepted: DataFrame, first: str | None = None) -> DataFrame:
    """Every distinct natural key of the eight keyed tables, in one pass.

    A single grouping-sets aggregation (partial aggregation before the
    shuffle, so a hot value collapses on the map side) finds the keys that an
    order refers to; the other lookups' values are taken from those.  Columns:
    ``domain`` plus the union of the identity columns, NULL where a column is not
    part of that domain, and the smallest value of the column ``first``, if given.
    """
    smallest = [F.min(first).alias(first)] if first else []
    sets = [[F.col(c) for c in NDS_IDENTITY[name]] for name in ORDER_PARENTS]
    found = accepted.groupingSets(sets, *DOMAIN_COLUMNS).agg(F.grouping_id().alias("_gid"), *smallest)
    tables = F.array().cast("array<string>")
    for name in ORDER_PARENTS:
        its_tables = F.array(*[F.lit(d) for d in [name, *ENTITY_PARENTS.get(name, [])]])
        tables = F.when(F.col("_gid") == _grouping_id(NDS_IDENTITY[name]), its_tables).otherwise(tables)
    named = found.select(F.explode(tables).alias("domain"), *DOMAIN_COLUMNS, *([first] if first else []))
    parts = {c: F.when(F.col("domain").isin([d for d in DOMAINS if c in NDS_IDENTITY[d]]), F.col(c)) for c in DOMAIN_COLUMNS}
    keys = named.withColumns(parts)
    return keys.groupBy("domain", *DOMAIN_COLUMNS).agg(*smallest) if first else keys.distinct()


def domain_sizes(domains: DataFrame) -> dict[str, int]:
    """Row count of each domain (at most eight numbers reach the driver)."""
    sizes = {d: 0 for d in DOMAINS}
    for row in domains.groupBy("domain").count().collect():
        sizes[row["domain"]] = int(row["count"])
    return sizes


# Lookups whose ids the entity tables carry as foreign keys.
FOREIGN_LOOKUPS = ["city", "productline", "gender", "customertype"]
# Largest domain ranked inside one task (the same bound as for any table).
SINGLE_DOMAIN_ROWS = SINGLE_TASK_ROWS


def _sort_keys() -> list:
    """Two shared text sort keys that, followed by unitprice and rating, rank every domain.

    Within one domain every other column is NULL, so ordering by
    (s1, s2, unitprice, rating) ranks each domain by its own identity.
    """
    d = F.col("domain")
    s1 = F.coalesce(
        F.when(d == "branch", F.col("branch")),
        F.when(d == "product", F.col("productline")),
        F.when(d == "customer", F.col("customertype")),
        F.col("city"),
        F.col("gender"),
        F.col("customertype"),
        F.col("productline"),
        F.col("paymenttype"),
    )
    s2 = F.coalesce(
        F.when(d == "branch", F.col("city")), F.when(d == "customer", F.col("gender"))
    )
    return [s1.alias("_s1"), s2.alias("_s2")]


def key_domains(domains: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Dense 0-based ``id`` of every domain value, ranked by the domain's identity.

    All domains whose measured size is at most ``SINGLE_DOMAIN_ROWS`` are
    ranked by one window partitioned by domain (one bounded task each); a
    larger domain is numbered by the distributed range sort instead.
    """
    keyed = domains.select("*", *_sort_keys())
    order = ["_s1", "_s2", "unitprice", "rating"]
    small = [d for d in DOMAINS if sizes[d] <= SINGLE_DOMAIN_ROWS]
    large = [d for d in DOMAINS if sizes[d] > SINGLE_DOMAIN_ROWS]
    parts = []
    if small:
        w = Window.partitionBy("domain").orderBy(*order)
        parts.append(
            keyed.where(F.col("domain").isin(small)).withColumn(
                "id", (F.row_number().over(w) - 1).cast("long")
            )
        )
    for d in large:
        values = keyed.where(F.col("domain") == d)
        parts.append(assign_dense_ids(values, "id", order, split_ties=False, rows=None).select(*values.columns, "id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.drop(*order[:2])


def attach_foreign_ids(keyed: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Add city_id, productline_id, gender_id and customertype_id to every row."""
    out = keyed
    for lookup in FOREIGN_LOOKUPS:
        ids = keyed.where(F.col("domain") == lookup).select(
            F.col(lookup), F.col("id").alias(f"{lookup}_id")
        )
        out = out.join(bounded_broadcast(ids, rows=sizes[lookup]), lookup, "left")
    return out


class NormalizedStore:
    """The nine normalized tables built from accepted sales.

    The value domains are computed in one pass, keyed and stored once with
    their foreign-key ids, so every lookup and entity table is a pruned scan
    of one small stored table.  Ids are dense and 0-based by construction.
    The order table (a global numbering of every sale) is built on first use.
    """

    dense_ids = True

    def __init__(self, accepted: DataFrame, keyed: DataFrame, sizes: dict[str, int]):
        self.accepted = accepted
        self.keyed = keyed
        self.sizes = dict(sizes)
        self.sizes.setdefault("order", None)

        def domain(name: str) -> DataFrame:
            return keyed.where(F.col("domain") == F.lit(name))

        for name in LOOKUP_TABLES:
            setattr(self, name, domain(name).select(F.col("id").alias(f"{name}_id"), name))
        self.branch_natural = domain("branch").select(
            F.col("id").alias("branch_id"), "branch", "city", "city_id"
        )
        self.product_natural = domain("product").select(
            F.col("id").alias("product_id"), "productline", "unitprice", "productline_id"
        )
        self.customer_natural = domain("customer").select(
            F.col("id").alias("customer_id"),
            "customertype",
            "gender",
            "rating",
            "gender_id",
            "customertype_id",
        )
        self.branch = self.branch_natural.select(*NDS_COLUMNS["branch"])
        self.product = self.product_natural.select(*NDS_COLUMNS["product"])
        self.customer = self.customer_natural.select(*NDS_COLUMNS["customer"])
        self._order: DataFrame | None = None

    @property
    def order(self) -> DataFrame:
        """The order table with its global ``order_id`` numbering."""
        if self._order is None:
            self._order = order_table(
                self.accepted,
                self.branch_natural,
                self.customer_natural,
                self.product_natural,
                self.paymenttype,
                self.sizes,
            )
        return self._order

    @property
    def order_rows(self) -> DataFrame:
        """Orders with their foreign keys but without ``order_id``.

        The star schema never outputs the order id, so the fact and every
        report read these rows and skip the global sort that numbering needs.
        """
        return attach_order_keys(
            self.accepted.select(*ORDER_RANK_COLUMNS),
            self.branch_natural,
            self.customer_natural,
            self.product_natural,
            self.paymenttype,
            self.sizes,
        ).select(*[c for c in NDS_COLUMNS["order"] if c != "order_id"])

    @property
    def sales(self) -> DataFrame:
        """Orders that name their parents by natural keys, for joining dimensions directly."""
        return self.accepted.select(*ORDER_RANK_COLUMNS)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in NDS_WRITE_ORDER}


def order_table(
    accepted: DataFrame,
    branch: DataFrame,
    customer: DataFrame,
    product: DataFrame,
    paymenttype: DataFrame,
    sizes: dict[str, int | None] | None = None,
) -> DataFrame:
    """One keyed row per accepted sale with its four foreign keys.

    The four parents are attached first, by broadcast when their proven size
    allows, otherwise by shuffle join.  Their ids are ranks of the natural keys,
    so numbering by ids gives the stated order while only narrow rows are sorted.
    Identical sales are split across partitions by a positional tag, so a flood
    of copies never lands in one task.
    """
    keyed = attach_order_keys(accepted.select(*ORDER_RANK_COLUMNS), branch, customer, product, paymenttype, sizes)
    order = ["invoice", "dt", "branch_id", "customer_id", "product_id", "paymenttype_id", "quantity", "tax"]
    return assign_dense_ids(keyed.select(*order), "order_id", order, split_ties=True).select(*NDS_COLUMNS["order"])


def attach_order_keys(
    rows: DataFrame,
    branch: DataFrame,
    customer: DataFrame,
    product: DataFrame,
    paymenttype: DataFrame,
    sizes: dict[str, int | None] | None = None,
) -> DataFrame:
    """Replace an order's natural keys by the ids of its four parents."""
    sizes = sizes or {}
    joined = lookup_key(
        rows,
        branch.select("branch_id", "branch", "city"),
        ["branch", "city"],
        rows=sizes.get("branch"),
    )
    joined = lookup_key(
        joined,
        customer.select("customer_id", "customertype", "gender", "rating"),
        ["customertype", "gender", "rating"],
        rows=sizes.get("customer"),
    )
    joined = lookup_key(
        joined,
        product.select("product_id", "productline", "unitprice"),
        ["productline", "unitprice"],
        rows=sizes.get("product"),
    )
    return lookup_key(joined, paymenttype, ["paymenttype"], rows=sizes.get("paymenttype"))


def build_normalized_store(accepted: DataFrame) -> NormalizedStore:
    """Compute the value domains, key them and store them once with their foreign keys."""
    domains = materialize(value_domains(accepted), "value-domains", partition_by=["domain"])
    sizes = domain_sizes(domains)
    keyed = attach_foreign_ids(key_domains(domains, sizes), sizes)
    # One folder per domain: each table reads only its own values.
    stored = materialize(keyed, "keyed-domains", partition_by=["domain"])
    return NormalizedStore(accepted, stored, sizes)


def denormalize(store_tables: dict[str, DataFrame], sizes: dict | None = None) -> DataFrame:
    """Join every order back to its labels (the inverse of normalization)."""
    t = store_tables
    n = (sizes or {}).get

    def side(df: DataFrame, name: str) -> DataFrame:
        return bounded_broadcast(df, rows=n(name))

    branch = t["branch"].join(side(t["city"], "city"), "city_id", "left").drop("city_id")
    customer = (
        t["customer"]
        .join(side(t["gender"], "gender"), "gender_id", "left")
        .join(side(t["customertype"], "customertype"), "customertype_id", "left")
        .drop("gender_id", "customertype_id")
    )
    product = (
        t["product"]
        .join(side(t["productline"], "productline"), "productline_id", "left")
        .drop("productline_id")
    )
    rows = (
        t["order"]
        .join(side(branch, "branch"), "branch_id", "left")
        .join(side(customer, "customer"), "customer_id", "left")
        .join(side(product, "product"), "product_id", "left")
        .join(side(t["paymenttype"], "paymenttype"), "paymenttype_id", "left")
    )
    return rows.select(
        "order_id",
        "invoice",
        "dt",
        "branch",
        "city",
        "customertype",
        "gender",
        "rating",
        "productline",
        "unitprice",
        "paymenttype",
        "quantity",
        "tax",
    )
