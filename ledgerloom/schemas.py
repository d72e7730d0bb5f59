"""Declared schemas and column names of the feed and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of a register export, in file order, followed by the two
# landing columns (the landed file path and the data line in that file).
EXPORT_FIELDS = [
    "invoice_id",
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "quantity",
    "tax_5pct",
    "total",
    "date",
    "time",
    "payment",
    "cogs",
    "gross_margin_pct",
    "gross_income",
    "rating",
]
LANDING_FIELDS = ["load_file", "line_no"]
FEED_FIELDS = EXPORT_FIELDS + LANDING_FIELDS

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in EXPORT_FIELDS]
    + [
        T.StructField("load_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
)

# Header line written by the registers (the CSV files bind by position, so the
# header text is informational only).
EXPORT_HEADER = [
    "Invoice ID",
    "Branch",
    "City",
    "Customer type",
    "Gender",
    "Product line",
    "Unit price",
    "Quantity",
    "Tax 5%",
    "Total",
    "Date",
    "Time",
    "Payment",
    "cogs",
    "gross margin percentage",
    "gross income",
    "Rating",
]

PRICE = T.DecimalType(20, 2)
AMOUNT = T.DecimalType(20, 4)
RATING = T.DecimalType(3, 1)

# Export field -> typed column name.  The four fields missing here (total,
# cogs, gross_margin_pct, gross_income) are dropped by the load.
TYPED_NAMES = {
    "invoice_id": "invoice",
    "branch": "branch",
    "city": "city",
    "customer_type": "customertype",
    "gender": "gender",
    "product_line": "productline",
    "unit_price": "unitprice",
    "quantity": "quantity",
    "tax_5pct": "tax",
    "date": "date",
    "time": "time",
    "payment": "paymenttype",
    "rating": "rating",
}

TYPED_COLUMNS = [
    "load_file",
    "line_no",
    "invoice",
    "branch",
    "city",
    "customertype",
    "gender",
    "productline",
    "unitprice",
    "quantity",
    "tax",
    "date",
    "time",
    "paymenttype",
    "rating",
]

# Fields that must be present for a line to enter the normalized store.
REQUIRED_TYPED = [
    "invoice",
    "branch",
    "city",
    "customertype",
    "gender",
    "productline",
    "unitprice",
    "quantity",
    "tax",
    "date",
    "time",
    "paymenttype",
    "rating",
]

ACCEPTED_COLUMNS = [
    "load_file",
    "line_no",
    "invoice",
    "branch",
    "city",
    "customertype",
    "gender",
    "productline",
    "unitprice",
    "quantity",
    "tax",
    "paymenttype",
    "rating",
    "dt",
]

# Order in which normalized orders are numbered.
ORDER_RANK_COLUMNS = [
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
]

LOOKUPS = ["city", "gender", "customertype", "productline", "paymenttype"]

NDS_COLUMNS = {
    "city": ["city_id", "city"],
    "gender": ["gender_id", "gender"],
    "customertype": ["customertype_id", "customertype"],
    "productline": ["productline_id", "productline"],
    "paymenttype": ["paymenttype_id", "paymenttype"],
    "branch": ["branch_id", "city_id", "branch"],
    "product": ["product_id", "productline_id", "unitprice"],
    "customer": ["customer_id", "gender_id", "customertype_id", "rating"],
    "order": [
        "order_id",
        "branch_id",
        "customer_id",
        "product_id",
        "paymenttype_id",
        "invoice",
        "quantity",
        "tax",
        "dt",
    ],
}

# Natural identity of each normalized table, in ranking order.
NDS_IDENTITY = {
    "city": ["city"],
    "gender": ["gender"],
    "customertype": ["customertype"],
    "productline": ["productline"],
    "paymenttype": ["paymenttype"],
    "branch": ["branch", "city"],
    "product": ["productline", "unitprice"],
    "customer": ["customertype", "gender", "rating"],
}

# Parents are written before children.
NDS_WRITE_ORDER = [
    "city",
    "gender",
    "customertype",
    "productline",
    "paymenttype",
    "branch",
    "product",
    "customer",
    "order",
]

FACT_COLUMNS = [
    "date_key",
    "branch_key",
    "customer_key",
    "product_key",
    "paymenttype_key",
    "dt",
    "invoice",
    "unitprice",
    "quantity",
    "salesprice",
    "tax",
    "total",
]

REJECTED_ORDER_COLUMNS = [
    "dt",
    "invoice",
    "unitprice",
    "quantity",
    "salesprice",
    "tax",
    "total",
    "reject_reasons",
]

CALENDAR_COLUMNS = [
    "id",
    "date",
    "ansi_date",
    "day",
    "week_number",
    "month",
    "year",
    "work_day",
    "weekend",
    "holiday",
]
