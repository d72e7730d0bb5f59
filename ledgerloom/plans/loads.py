"""The two load jobs and the full rebuild, writing through a ``TableCatalog``.

Job 1 (``load_nds``) types and screens the feed, keys the normalized store,
checks it and writes quarantine and nine tables, parents first.  Job 2
(``load_dds``) reads the nine tables whole, builds the four dimensions, the
fact and the three reject tables, and writes the dimensions before the fact.
Both write into an unpublished run folder; ``full_warehouse_rebuild``
publishes only after every step has succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import integrity, quality
from ledgerloom.plans import calendar as cal
from ledgerloom.plans import normalized as nds
from ledgerloom.plans import star
from ledgerloom.schemas import FACT_COLUMNS, LOOKUPS, NDS_WRITE_ORDER, REJECTED_ORDER_COLUMNS
from ledgerloom.sources.catalog import TableCatalog
from ledgerloom.sources.csv import fitted_lines, read_export_csv, unreadable_lines, write_csv_if_any
from ledgerloom.sources.tables import materialize

QUARANTINE = "quarantine"
UNREADABLE = "unreadable"
# Rejected orders by id, so that they can be judged again.
REJUDGE = "rejudge.order"
FACT_KEYS = ["date_key", "branch_key", "customer_key", "product_key", "paymenttype_key"]
CALENDAR = "dds.dim_calendar"

# The three layers of the warehouse, their tables and the columns of each.
MEASURES = "unitprice decimal(20,2), quantity int, salesprice decimal(20,2), tax decimal(20,4), total decimal(20,4)"
LAYERS = {
    "nds": {
        **{name: f"{name}_id long, {name} string" for name in LOOKUPS},
        "branch": "branch_id long, city_id long, branch string",
        "product": "product_id long, productline_id long, unitprice decimal(20,2)",
        "customer": "customer_id long, gender_id long, customertype_id long, rating decimal(3,1)",
        "order": "order_id long, branch_id long, customer_id long, product_id long, paymenttype_id long, "
        "invoice string, quantity int, tax decimal(20,4), dt timestamp_ntz",
    },
    "dds": {
        "dim_calendar": "id int, date date, ansi_date string, day int, week_number int, month int, year int, "
        "work_day int, weekend int, holiday int",
        "dim_branch": "id long, branch_id long, branch string, city string",
        "dim_customer": "id long, customer_id long, gender string, customertype string, rating decimal(3,1)",
        "dim_product": "id long, product_id long, productline string, unitprice decimal(20,2)",
        "dim_paymenttype": "id long, paymenttype_id long, paymenttype string",
        "fact_order": "date_key int, branch_key long, customer_key long, product_key long, paymenttype_key long, "
        f"dt timestamp_ntz, invoice string, {MEASURES}",
    },
    "rejected": {
        "customer": "customer_id long, gender string, customertype string, rating decimal(3,1), reject_reasons array<string>",
        "product": "product_id long, productline string, unitprice decimal(20,2), reject_reasons array<string>",
        "order": f"dt timestamp_ntz, invoice string, {MEASURES}, reject_reasons array<string>",
    },
}


class LoadRefused(RuntimeError):
    """A pre-write check found violations; nothing was written."""


def create_warehouse_layers(catalog: TableCatalog, calendar: DataFrame | None = None) -> list[str]:
    """Publish an empty table for every declared one that the catalog lacks; returns their names.

    Readers can then use any table before its first load.  A new calendar table
    holds ``calendar``, if given.  Published tables stay as they are.
    """
    published = {row["table_name"] for row in catalog.current()}
    declared = {f"{layer}.{table}": columns for layer, tables in LAYERS.items() for table, columns in tables.items()}
    missing = {name: columns for name, columns in declared.items() if name not in published}
    if missing:
        run_id = catalog.new_run()
        tables = {name: catalog.spark.createDataFrame([], columns) for name, columns in missing.items()}
        if calendar is not None and CALENDAR in tables:
            tables[CALENDAR] = calendar
        for name, table in tables.items():
            catalog.write(run_id, name, table)
        catalog.publish(run_id)
    return list(missing)


def describe_layers(catalog: TableCatalog) -> DataFrame:
    """One row per column of every published layer table, with the table's row count."""
    rows = []
    for entry in catalog.current():
        name = entry["table_name"]
        if name.split(".")[0] not in LAYERS:
            continue
        for position, field in enumerate(catalog.read(name).schema, 1):
            required = not name.startswith("rejected.") and (name, field.name) != (CALENDAR, "date")
            rows.append((name, position, field.name, field.dataType.simpleString(), required, entry["row_count"]))
    schema = "table_name string, position int, column_name string, data_type string, required boolean, row_count long"
    return catalog.spark.createDataFrame(rows, schema)


def nds_violations(store: nds.NormalizedStore, accepted: DataFrame) -> DataFrame:
    """Violations that must stop job 1 before its first write.

    All rules over the keyed tables run as three aggregations of the one
    stored keyed-domain table: null or repeated ids and repeated labels
    (grouped per domain), a branch seen with two cities, and labels over
    250 characters.  Only the invoice length reads the accepted sales
    (one pruned column).
    """
    keyed = store.keyed
    table = F.concat(F.lit("nds."), F.col("domain"))
    label = F.coalesce(*[F.col(c) for c in LOOKUPS])
    ids = keyed.groupBy("domain", "id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("id").isNull() | (F.col("_n") > 1)
    ).select(table.alias("table_name"), F.lit("primary_key").alias("rule"), F.coalesce(F.col("id").cast("string"), F.lit("NULL")).alias("detail"))
    labels = (
        keyed.where(F.col("domain").isin(LOOKUPS))
        .groupBy("domain", label.alias("_label"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(table.alias("table_name"), F.lit("unique").alias("rule"), F.col("_label").alias("detail"))
    )
    branches = (
        keyed.where(F.col("domain") == "branch")
        .groupBy("branch")
        .agg(F.count(F.lit(1)).alias("_cities"))
        .where(F.col("_cities") > 1)
        .select(F.lit("nds.branch").alias("table_name"), F.lit("unique").alias("rule"), F.col("branch").alias("detail"))
    )
    text = [*LOOKUPS, "branch"]
    lengths = keyed.agg(*[F.max(F.char_length(c)).alias(c) for c in text])
    too_long = lengths.unpivot([], text, "detail", "_len").where(F.col("_len") > 250).select(
        F.lit("nds").alias("table_name"), F.lit("too_long").alias("rule"), "detail"
    )
    invoices = integrity.check_text_length(accepted, ["invoice"], "nds.order")
    return integrity.union_all([ids, labels, branches, too_long, invoices])


def _refuse_if_any(violations: DataFrame, job: str) -> None:
    found = violations.limit(20).collect()
    if found:
        listed = ", ".join(f"{r['table_name']}:{r['rule']}:{r['detail']}" for r in found)
        raise LoadRefused(f"{job} refused before writing: {listed}")


def load_nds(
    catalog: TableCatalog, run_id: str, screened: DataFrame, quarantined: int | None = None
) -> dict[str, int]:
    """Job 1 into ``run_id``: quarantine and the nine tables.

    Without quarantined rows no file is written, but the empty quarantine still
    replaces that of an earlier load.  ``quarantined`` is its row count when it was
    already observed while the screened feed was stored; 0 saves reading the feed
    for it.
    """
    accepted = nds.accepted_sales(screened)
    store = nds.build_normalized_store(accepted)
    _refuse_if_any(nds_violations(store, accepted), "load_nds")

    counts: dict[str, int] = {}
    rows = nds.quarantined_rows(screened)
    counts[QUARANTINE] = catalog.write(run_id, QUARANTINE, rows.limit(0) if quarantined == 0 else rows, skip_empty=True)
    for name in NDS_WRITE_ORDER:
        counts[f"nds.{name}"] = catalog.write(run_id, f"nds.{name}", store.table(name))
    return counts


def load_exports(catalog: TableCatalog, path: str, quarantine_csv: str | None = None) -> dict[str, int]:
    """Job 1 over the register exports (CSV) under ``path``, published as one run.

    Lines with too few or too many fields are padded or cut and judged like the
    others; their text is also published, as the table ``unreadable``.  With
    ``quarantine_csv``, quarantined rows are written there for review too, as CSV
    with a header, if there are any.
    """
    run_id = catalog.new_run()
    lines = materialize(read_export_csv(catalog.spark, path), "exports")
    unreadable = catalog.write(run_id, UNREADABLE, unreadable_lines(lines))
    screened = nds.screen(nds.typed_feed(fitted_lines(lines)))
    counts = {UNREADABLE: unreadable} | load_nds(catalog, run_id, screened)
    if quarantine_csv and counts[QUARANTINE]:
        write_csv_if_any(catalog.run_table(run_id, QUARANTINE), quarantine_csv)
    catalog.publish(run_id)
    return counts


def read_nds(catalog: TableCatalog, run_id: str | None = None) -> dict[str, DataFrame]:
    """The nine normalized tables, from a run or from the published catalog."""
    if run_id is None:
        return {name: catalog.read(f"nds.{name}") for name in NDS_WRITE_ORDER}
    return {name: catalog.run_table(run_id, f"nds.{name}") for name in NDS_WRITE_ORDER}


def read_star_view(catalog: TableCatalog) -> DataFrame:
    """The published star with readable labels, as every function of ``plans.reports`` takes it.

    A dashboard then reads the fact and its dimensions instead of loading the feed.
    """
    dims = {name: catalog.read(f"dds.dim_{name}") for name in ("branch", "customer", "product", "paymenttype", "calendar")}
    profiles = {"customer_profiles": dims["customer"], "product_profiles": dims["product"]}
    return star.star_view_from_tables(catalog.read("dds.fact_order"), star.StarDimensions(**dims, **profiles, sizes={}))


def load_dds(
    catalog: TableCatalog,
    run_id: str,
    tables: dict[str, DataFrame],
    calendar: DataFrame,
    calendar_rows: int,
    as_of=None,
) -> dict[str, int]:
    """Job 2 into ``run_id``: dimensions, then the fact, then the reject tables.

    Every fact key must resolve; otherwise nothing is written.  The ids of
    rejected orders are kept in the table ``rejudge.order``.
    """
    sizes = {name: tables[name].count() for name in NDS_WRITE_ORDER if name != "order"}
    dims = star.build_dimensions(tables, calendar, sizes, calendar_rows)
    # The fact and the rejects are two parts of the same rows, tagged once.
    columns = dict.fromkeys(["order_id", *FACT_COLUMNS, *REJECTED_ORDER_COLUMNS])
    tagged = materialize(star.tag_orders(tables["order"], dims, as_of).select(*columns), "tagged-orders")
    unresolved = quality.accepted(tagged).where(quality.any_null(FACT_KEYS)).count()
    if unresolved:
        raise LoadRefused(f"load_dds refused before writing: {unresolved} facts with unresolved keys")

    counts: dict[str, int] = {}
    counts["dds.dim_branch"] = catalog.write(run_id, "dds.dim_branch", dims.branch)
    counts["dds.dim_customer"] = catalog.write(run_id, "dds.dim_customer", dims.customer)
    counts["dds.dim_product"] = catalog.write(run_id, "dds.dim_product", dims.product)
    counts["dds.dim_paymenttype"] = catalog.write(run_id, "dds.dim_paymenttype", dims.paymenttype)

    counts["dds.fact_order"] = catalog.write(run_id, "dds.fact_order", star.fact_order(tagged))
    counts["rejected.customer"] = catalog.write(
        run_id, "rejected.customer", star.rejected_customer(dims.customer_profiles)
    )
    counts["rejected.product"] = catalog.write(
        run_id, "rejected.product", star.rejected_product(dims.product_profiles)
    )
    counts["rejected.order"] = catalog.write(run_id, "rejected.order", star.rejected_order(tagged))
    catalog.write(run_id, REJUDGE, quality.rejected(tagged).select("order_id", quality.REASONS))
    return counts


def full_warehouse_rebuild(
    spark: SparkSession,
    catalog: TableCatalog,
    screened: DataFrame,
    holidays: DataFrame,
    *,
    quarantined: int | None = None,
    start=cal.DEFAULT_START,
    end=cal.DEFAULT_END,
    as_of=None,
) -> dict[str, int]:
    """Layers, job 1, calendar, job 2; publish the run only when all succeed."""
    create_warehouse_layers(catalog)
    run_id = catalog.new_run()
    counts = load_nds(catalog, run_id, screened, quarantined)
    calendar = cal.build_calendar(spark, start, end, holidays)
    counts["dds.dim_calendar"] = catalog.write(run_id, "dds.dim_calendar", calendar)
    stored_calendar = catalog.run_table(run_id, "dds.dim_calendar")
    counts.update(
        load_dds(
            catalog,
            run_id,
            read_nds(catalog, run_id),
            stored_calendar,
            counts["dds.dim_calendar"],
            as_of,
        )
    )
    catalog.publish(run_id)
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(name, int(n)) for name, n in counts.items()], "table_name string, row_count long"
    )


def integrity_report(catalog: TableCatalog) -> DataFrame:
    """All warehouse constraints over the published tables; empty when they hold."""
    t = {name: catalog.read(f"nds.{name}") for name in NDS_WRITE_ORDER}
    d = {name: catalog.read(f"dds.{name}") for name in LAYERS["dds"]}
    frames = []
    for name, df in t.items():
        frames.append(integrity.check_not_null(df, df.columns, f"nds.{name}"))
        frames.append(integrity.check_primary_key(df, [f"{name}_id"], f"nds.{name}"))
    for name in LOOKUPS:
        frames.append(integrity.check_unique(t[name], [name], f"nds.{name}"))
    frames.append(integrity.check_unique(t["branch"], ["branch"], "nds.branch"))
    fks = [
        ("branch", "city_id", "city"),
        ("product", "productline_id", "productline"),
        ("customer", "gender_id", "gender"),
        ("customer", "customertype_id", "customertype"),
        ("order", "branch_id", "branch"),
        ("order", "customer_id", "customer"),
        ("order", "product_id", "product"),
        ("order", "paymenttype_id", "paymenttype"),
    ]
    for child, column, parent in fks:
        frames.append(integrity.check_foreign_key(t[child], column, t[parent], column, f"nds.{child}"))
    for name, df in d.items():
        required = [c for c in df.columns if not (name == "dim_calendar" and c == "date")]
        frames.append(integrity.check_not_null(df, required, f"dds.{name}"))
        if name != "fact_order":
            frames.append(integrity.check_primary_key(df, ["id"], f"dds.{name}"))
    fact = d["fact_order"]
    for column, parent in [
        ("date_key", "dim_calendar"),
        ("branch_key", "dim_branch"),
        ("customer_key", "dim_customer"),
        ("product_key", "dim_product"),
        ("paymenttype_key", "dim_paymenttype"),
    ]:
        frames.append(integrity.check_foreign_key(fact, column, d[parent], "id", "dds.fact_order"))
    return integrity.union_all(frames)
