"""Reference SQL (DuckDB dialect) stating what the warehouse tables contain.

Each constant is a complete query over the landed tables ``sales_feed``,
``feed_files`` and ``holiday_list`` registered as views.  They are written
straight from the table definitions, independently of the Spark plans, and
the test suite compares every Spark job with its constant.  Whole-table
window functions are fine here: these queries check small test tables, they
are not the production path.
"""

from __future__ import annotations

import datetime as dt

DECIMAL_TEXT = r"-?[0-9]+(\.[0-9]+)?"

# Shared chain: typing, screening, the normalized store, calendar, dimensions
# and tagged orders.  Every query below appends its own final SELECT.
FEED_CHAIN = r"""
typed AS MATERIALIZED (
  SELECT load_file, line_no,
    NULLIF(invoice_id, '') AS invoice,
    NULLIF(branch, '') AS branch,
    NULLIF(city, '') AS city,
    NULLIF(customer_type, '') AS customertype,
    NULLIF(gender, '') AS gender,
    NULLIF(product_line, '') AS productline,
    CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(unit_price AS DECIMAL(20,2)) END AS unitprice,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+')
         THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(tax_5pct, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(tax_5pct AS DECIMAL(20,4)) END AS tax,
    NULLIF(date, '') AS date,
    NULLIF(time, '') AS time,
    NULLIF(payment, '') AS paymenttype,
    CASE WHEN regexp_full_match(rating, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(rating AS DECIMAL(3,1)) END AS rating
  FROM sales_feed
),
screened AS MATERIALIZED (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
          AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}')
          AND CAST(substr(time, 1, 2) AS INTEGER) <= 23
          AND CAST(substr(time, 4, 2) AS INTEGER) <= 59
         THEN try(make_timestamp(
            CAST(split_part(date, '/', 3) AS BIGINT), CAST(split_part(date, '/', 1) AS BIGINT),
            CAST(split_part(date, '/', 2) AS BIGINT), CAST(substr(time, 1, 2) AS BIGINT),
            CAST(substr(time, 4, 2) AS BIGINT), 0.0)) END AS dt
  FROM typed
),
reasoned_feed AS MATERIALIZED (
  SELECT *,
    CASE WHEN invoice IS NULL OR branch IS NULL OR city IS NULL OR customertype IS NULL
           OR gender IS NULL OR productline IS NULL OR unitprice IS NULL OR quantity IS NULL
           OR tax IS NULL OR date IS NULL OR time IS NULL OR paymenttype IS NULL OR rating IS NULL
         THEN 'null_value'
         WHEN dt IS NULL THEN 'bad_timestamp' END AS reason
  FROM screened
),
accepted AS MATERIALIZED (
  SELECT load_file, line_no, invoice, branch, city, customertype, gender, productline,
         unitprice, quantity, tax, paymenttype, rating, dt
  FROM reasoned_feed WHERE reason IS NULL
)
"""


def feed_chain(source: str = "sales_feed", carry: str = "") -> str:
    """CTEs typed, screened, reasoned_feed and accepted over ``source``.

    ``carry`` is a comma-led list of extra source columns kept throughout.
    """
    return FEED_CHAIN.replace("FROM sales_feed", f"FROM {source}").replace(
        "SELECT load_file, line_no,", f"SELECT load_file, line_no{carry},", 1
    ).replace(
        "unitprice, quantity, tax, paymenttype, rating, dt\n  FROM reasoned_feed",
        f"unitprice, quantity, tax, paymenttype, rating, dt{carry}\n  FROM reasoned_feed",
    )


def _calendar_row(day: dt.date) -> str:
    year, week, weekday = day.isocalendar()
    return f"({day:%Y%m%d}, DATE '{day}', '{day}', {weekday}, {week}, {day.month}, {year}, {int(weekday < 6)}, {int(weekday > 5)})"


# The loaded quarter as Python's own calendar gives it; only the holidays come from a table.
CALENDAR = f"""calendar AS MATERIALIZED (
  SELECT c.*, CAST(c.id IN (SELECT holiday_key FROM holiday_list WHERE holiday_key IS NOT NULL) AS INTEGER) AS holiday
  FROM (VALUES {", ".join(_calendar_row(dt.date(2019, 1, 1) + dt.timedelta(days=n)) for n in range(89))})
    AS c(id, date, ansi_date, day, week_number, month, year, work_day, weekend)
),
"""

WAREHOUSE_CTES = "WITH " + feed_chain() + r""",
city AS (
  SELECT CAST(row_number() OVER (ORDER BY city) - 1 AS BIGINT) AS city_id, city
  FROM (SELECT DISTINCT city FROM accepted)
),
gender AS (
  SELECT CAST(row_number() OVER (ORDER BY gender) - 1 AS BIGINT) AS gender_id, gender
  FROM (SELECT DISTINCT gender FROM accepted)
),
customertype AS (
  SELECT CAST(row_number() OVER (ORDER BY customertype) - 1 AS BIGINT) AS customertype_id, customertype
  FROM (SELECT DISTINCT customertype FROM accepted)
),
productline AS (
  SELECT CAST(row_number() OVER (ORDER BY productline) - 1 AS BIGINT) AS productline_id, productline
  FROM (SELECT DISTINCT productline FROM accepted)
),
paymenttype AS (
  SELECT CAST(row_number() OVER (ORDER BY paymenttype) - 1 AS BIGINT) AS paymenttype_id, paymenttype
  FROM (SELECT DISTINCT paymenttype FROM accepted)
),
branch_n AS (
  SELECT CAST(row_number() OVER (ORDER BY branch, city) - 1 AS BIGINT) AS branch_id, branch, city
  FROM (SELECT DISTINCT branch, city FROM accepted)
),
product_n AS (
  SELECT CAST(row_number() OVER (ORDER BY productline, unitprice) - 1 AS BIGINT) AS product_id,
         productline, unitprice
  FROM (SELECT DISTINCT productline, unitprice FROM accepted)
),
customer_n AS (
  SELECT CAST(row_number() OVER (ORDER BY customertype, gender, rating) - 1 AS BIGINT) AS customer_id,
         customertype, gender, rating
  FROM (SELECT DISTINCT customertype, gender, rating FROM accepted)
),
branch AS (
  SELECT b.branch_id, c.city_id, b.branch FROM branch_n b JOIN city c USING (city)
),
product AS (
  SELECT p.product_id, l.productline_id, p.unitprice FROM product_n p JOIN productline l USING (productline)
),
customer AS (
  SELECT c.customer_id, g.gender_id, t.customertype_id, c.rating
  FROM customer_n c JOIN gender g USING (gender) JOIN customertype t USING (customertype)
),
numbered AS MATERIALIZED (
  SELECT CAST(row_number() OVER (ORDER BY invoice, dt, branch, city, customertype, gender, rating,
                                 productline, unitprice, paymenttype, quantity, tax) - 1 AS BIGINT) AS order_id,
         *
  FROM accepted
),
nds_order AS MATERIALIZED (
  SELECT o.order_id, b.branch_id, c.customer_id, p.product_id, t.paymenttype_id,
         o.invoice, o.quantity, o.tax, o.dt
  FROM numbered o
  JOIN branch_n b USING (branch, city)
  JOIN customer_n c USING (customertype, gender, rating)
  JOIN product_n p USING (productline, unitprice)
  JOIN paymenttype t USING (paymenttype)
),
""" + CALENDAR + r"""dim_branch AS (
  SELECT CAST(row_number() OVER (ORDER BY b.branch_id) - 1 AS BIGINT) AS id, b.branch_id, b.branch, c.city
  FROM branch b LEFT JOIN city c USING (city_id)
),
customer_all AS (
  SELECT CAST(row_number() OVER (ORDER BY c.customer_id) - 1 AS BIGINT) AS id, c.customer_id,
         g.gender, t.customertype, c.rating
  FROM customer c LEFT JOIN gender g USING (gender_id) LEFT JOIN customertype t USING (customertype_id)
),
dim_customer AS (SELECT * FROM customer_all WHERE rating BETWEEN 1 AND 10),
product_all AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product_id) - 1 AS BIGINT) AS id, p.product_id,
         l.productline, p.unitprice
  FROM product p LEFT JOIN productline l USING (productline_id)
),
dim_product AS (SELECT * FROM product_all WHERE unitprice > 0),
dim_paymenttype AS (
  SELECT CAST(row_number() OVER (ORDER BY paymenttype_id) - 1 AS BIGINT) AS id, paymenttype_id, paymenttype
  FROM paymenttype
),
joined_orders AS MATERIALIZED (
  SELECT o.*, CAST(year(o.dt) * 10000 + month(o.dt) * 100 + day(o.dt) AS INTEGER) AS date_key,
         db.id AS branch_key, db.branch, db.city,
         dc.id AS customer_key, dc.gender, dc.customertype, dc.rating,
         dp.id AS product_key, dp.productline, dp.unitprice,
         dt2.id AS paymenttype_key, dt2.paymenttype,
         cal.id AS cal_id, cal.day, cal.week_number, cal.month, cal.year, cal.work_day, cal.weekend, cal.holiday,
         dp.unitprice * o.quantity AS sp_exact
  FROM nds_order o
  LEFT JOIN dim_branch db USING (branch_id)
  LEFT JOIN dim_customer dc USING (customer_id)
  LEFT JOIN dim_product dp USING (product_id)
  LEFT JOIN dim_paymenttype dt2 USING (paymenttype_id)
  LEFT JOIN calendar cal ON cal.id = CAST(year(o.dt) * 10000 + month(o.dt) * 100 + day(o.dt) AS INTEGER)
),
measured AS MATERIALIZED (
  SELECT *, TRY_CAST(sp_exact AS DECIMAL(20,2)) AS salesprice,
         TRY_CAST(sp_exact + tax AS DECIMAL(20,4)) AS total,
         sp_exact + tax AS total_exact
  FROM joined_orders
),
tagged AS MATERIALIZED (
  SELECT *, list_sort(list_filter([
      CASE WHEN dt > TIMESTAMP '2019-03-30 00:00:00' THEN 'future_date' END,
      CASE WHEN quantity <= 0 THEN 'nonpositive_quantity' END,
      CASE WHEN tax < 0 OR (sp_exact IS NOT NULL AND tax > sp_exact) THEN 'tax_range' END,
      CASE WHEN NOT regexp_full_match(invoice, '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN 'invoice_format' END,
      CASE WHEN cal_id IS NULL THEN 'unknown_date' END,
      CASE WHEN branch_key IS NULL THEN 'unknown_branch' END,
      CASE WHEN customer_key IS NULL THEN 'unknown_customer' END,
      CASE WHEN product_key IS NULL THEN 'unknown_product' END,
      CASE WHEN paymenttype_key IS NULL THEN 'unknown_paymenttype' END,
      CASE WHEN (sp_exact IS NOT NULL AND salesprice IS NULL)
             OR (total_exact IS NOT NULL AND total IS NULL) THEN 'amount_overflow' END
    ], lambda x: x IS NOT NULL)) AS reject_reasons
  FROM measured
),
star AS (
  SELECT date_key, dt, invoice, quantity, unitprice, salesprice, tax, total, branch, city,
         customertype, gender, rating, productline, paymenttype, day, week_number, month, year,
         work_day, weekend, holiday, branch_key, customer_key, product_key, paymenttype_key
  FROM tagged WHERE len(reject_reasons) = 0
)
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


TYPED_FEED_SQL = _q("SELECT * FROM typed")

QUARANTINED_ROWS_SQL = _q(
    """SELECT load_file, line_no, invoice, branch, city, customertype, gender, productline, unitprice,
       quantity, tax, date, time, paymenttype, rating, [reason] AS reject_reasons
FROM reasoned_feed WHERE reason IS NOT NULL"""
)

ACCEPTED_SALES_SQL = _q("SELECT * FROM accepted")

NDS_CITY_SQL = _q("SELECT * FROM city")
NDS_GENDER_SQL = _q("SELECT * FROM gender")
NDS_CUSTOMERTYPE_SQL = _q("SELECT * FROM customertype")
NDS_PRODUCTLINE_SQL = _q("SELECT * FROM productline")
NDS_PAYMENTTYPE_SQL = _q("SELECT * FROM paymenttype")
NDS_BRANCH_SQL = _q("SELECT * FROM branch")
NDS_PRODUCT_SQL = _q("SELECT * FROM product")
NDS_CUSTOMER_SQL = _q("SELECT * FROM customer")
NDS_ORDER_SQL = _q("SELECT * FROM nds_order")

BUILD_CALENDAR_SQL = _q("SELECT * FROM calendar ORDER BY date")

DIM_BRANCH_SQL = _q("SELECT * FROM dim_branch")
DIM_CUSTOMER_SQL = _q("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _q("SELECT * FROM dim_product")
DIM_PAYMENTTYPE_SQL = _q("SELECT * FROM dim_paymenttype")

REJECTED_CUSTOMER_SQL = _q(
    """SELECT customer_id, gender, customertype, rating, ['rating_range'] AS reject_reasons
FROM customer_all WHERE rating < 1 OR rating > 10"""
)
REJECTED_PRODUCT_SQL = _q(
    """SELECT product_id, productline, unitprice, ['nonpositive_price'] AS reject_reasons
FROM product_all WHERE unitprice <= 0"""
)

FACT_ORDER_SQL = _q(
    """SELECT date_key, branch_key, customer_key, product_key, paymenttype_key, dt, invoice,
       unitprice, quantity, salesprice, tax, total
FROM star"""
)

REJECTED_ORDER_SQL = _q(
    """SELECT dt, invoice, unitprice, quantity, salesprice, tax, total, reject_reasons
FROM tagged WHERE len(reject_reasons) > 0"""
)

SALES_STAR_VIEW_SQL = _q(
    """SELECT date_key, dt, invoice, quantity, unitprice, salesprice, tax, total, branch, city,
       customertype, gender, rating, productline, paymenttype, day, week_number, month, year,
       work_day, weekend, holiday
FROM star"""
)

DENORMALIZE_NDS_SQL = _q(
    """SELECT order_id, invoice, dt, branch, city, customertype, gender, rating, productline,
       unitprice, paymenttype, quantity, tax
FROM numbered"""
)


# ---------------------------------------------------------------- reports

HOURLY_SALES_PROFILE_SQL = _q(
    """SELECT day, CAST(hour(dt) AS INTEGER) AS hour, count(*) AS lines,
       CAST(sum(total) AS DECIMAL(30,4)) AS total
FROM star GROUP BY day, hour(dt)"""
)

PRODUCT_LINE_SHARE_BY_BRANCH_SQL = _q(
    """SELECT branch, productline, CAST(sum(total) AS DECIMAL(30,4)) AS total,
       CAST(sum(total) AS DOUBLE) / CAST(sum(sum(total)) OVER (PARTITION BY branch) AS DOUBLE) AS share
FROM star GROUP BY branch, productline"""
)

SALES_ROLLUP_CITY_BRANCH_SQL = _q(
    """SELECT city, branch, count(*) AS lines, CAST(sum(total) AS DECIMAL(30,4)) AS total
FROM star GROUP BY ROLLUP (city, branch)"""
)

RATING_BY_BRANCH_SQL = _q(
    """SELECT branch, count(*) AS lines, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM star GROUP BY branch"""
)

DAILY_SALES_BY_BRANCH_SQL = _q(
    """SELECT date_key, branch, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(salesprice) AS DECIMAL(30,2)) AS salesprice, CAST(sum(tax) AS DECIMAL(30,4)) AS tax,
       CAST(sum(total) AS DECIMAL(30,4)) AS total
FROM star GROUP BY date_key, branch"""
)

MONTHLY_SALES_BY_PRODUCT_LINE_SQL = _q(
    """SELECT CAST(date_key // 100 AS INTEGER) AS month_key, productline, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(salesprice) AS DECIMAL(30,2)) AS salesprice,
       CAST(sum(total) AS DECIMAL(30,4)) AS total
FROM star GROUP BY 1, 2"""
)

WEEKLY_SALES_ISO_SQL = _q(
    """SELECT year, week_number, count(DISTINCT invoice) AS invoices, count(*) AS lines,
       CAST(sum(total) AS DECIMAL(30,4)) AS total
FROM star GROUP BY year, week_number"""
)

PAYMENT_MIX_BY_CITY_SQL = _q(
    """SELECT city, paymenttype, count(*) AS lines, CAST(sum(total) AS DECIMAL(30,4)) AS total,
       CAST(sum(total) AS DOUBLE) / CAST(sum(sum(total)) OVER (PARTITION BY city) AS DOUBLE) AS share
FROM star GROUP BY city, paymenttype"""
)

CUSTOMER_SEGMENT_SPEND_SQL = _q(
    """SELECT customertype, gender, count(DISTINCT invoice) AS invoices, count(*) AS lines,
       CAST(sum(total) AS DECIMAL(30,4)) AS total,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_line_total
FROM star GROUP BY customertype, gender"""
)

INVOICE_BASKETS_SQL = _q(
    """SELECT invoice, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(salesprice) AS DECIMAL(30,2)) AS salesprice, CAST(sum(tax) AS DECIMAL(30,4)) AS tax,
       CAST(sum(total) AS DECIMAL(30,4)) AS total, min(dt) AS first_dt,
       count(DISTINCT branch) AS branches
FROM star GROUP BY invoice"""
)

TOP_PRODUCTS_BY_LINE_SQL = _q(
    """, revenue AS (
  SELECT product_key, CAST(sum(total) AS DECIMAL(30,4)) AS revenue FROM star GROUP BY product_key
), ranked AS (
  SELECT p.productline,
         CAST(row_number() OVER (PARTITION BY p.productline ORDER BY r.revenue DESC, r.product_key) AS INTEGER)
           AS product_rank,
         r.product_key, p.unitprice, r.revenue
  FROM revenue r JOIN dim_product p ON p.id = r.product_key
)
SELECT * FROM ranked WHERE product_rank <= 10"""
)

HOLIDAY_VS_WORKDAY_SALES_SQL = _q(
    """, daily AS (
  SELECT date_key, count(*) AS lines, sum(total) AS total FROM star GROUP BY date_key
)
SELECT c.holiday, c.work_day, count(*) AS days, CAST(coalesce(sum(d.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(d.total), 0) AS DECIMAL(30,4)) AS total,
       CAST(CAST(coalesce(sum(d.total), 0) AS DECIMAL(30,4)) AS DOUBLE) / count(*) AS avg_total_per_day
FROM calendar c LEFT JOIN daily d ON d.date_key = c.id
GROUP BY c.holiday, c.work_day"""
)

BRANCH_RUNNING_TOTALS_SQL = _q(
    """, daily AS (
  SELECT date_key, branch, CAST(sum(total) AS DECIMAL(30,4)) AS day_total FROM star GROUP BY date_key, branch
)
SELECT date_key, branch, day_total,
       CAST(sum(day_total) OVER (PARTITION BY branch ORDER BY date_key
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_total
FROM daily"""
)

BRANCH_MONTHLY_RANK_SQL = _q(
    """, monthly AS (
  SELECT CAST(date_key // 100 AS INTEGER) AS month_key, branch, CAST(sum(total) AS DECIMAL(30,4)) AS total
  FROM star GROUP BY 1, 2
)
SELECT month_key, branch, total,
       CAST(rank() OVER (PARTITION BY month_key ORDER BY total DESC) AS INTEGER) AS month_rank
FROM monthly"""
)

PRICE_POINTS_BY_LINE_SQL = _q(
    """SELECT productline, count(*) AS products, min(unitprice) AS min_price, max(unitprice) AS max_price
FROM dim_product GROUP BY productline"""
)

REJECT_RATE_BY_BRANCH_SQL = _q(
    """, per_branch AS (
  SELECT branch_id, count(*) AS orders, count(*) FILTER (WHERE len(reject_reasons) > 0) AS rejected
  FROM tagged GROUP BY branch_id
)
SELECT b.branch, coalesce(p.orders, 0) AS orders, coalesce(p.rejected, 0) AS rejected,
       CAST(coalesce(p.rejected, 0) AS DOUBLE) / coalesce(p.orders, 0) AS rejected_share
FROM branch b LEFT JOIN per_branch p USING (branch_id)"""
)

REJECT_REASON_COUNTS_SQL = _q(
    """, reasons AS (
  SELECT 'quarantine' AS stage, reason FROM reasoned_feed WHERE reason IS NOT NULL
  UNION ALL SELECT 'customer', 'rating_range' FROM customer_all WHERE rating < 1 OR rating > 10
  UNION ALL SELECT 'product', 'nonpositive_price' FROM product_all WHERE unitprice <= 0
  UNION ALL SELECT 'order', unnest(reject_reasons) FROM tagged WHERE len(reject_reasons) > 0
)
SELECT stage, reason, count(*) AS row_count FROM reasons GROUP BY stage, reason"""
)

LOAD_RECONCILIATION_SQL = _q(
    """SELECT f.n AS feed_rows, q.n AS quarantined, o.n AS orders, fa.n AS facts, r.n AS rejected_orders,
       (f.n = q.n + o.n AND o.n = fa.n + r.n) AS balanced
FROM (SELECT count(*) AS n FROM typed) f,
     (SELECT count(*) AS n FROM reasoned_feed WHERE reason IS NOT NULL) q,
     (SELECT count(*) AS n FROM nds_order) o,
     (SELECT count(*) AS n FROM tagged WHERE len(reject_reasons) = 0) fa,
     (SELECT count(*) AS n FROM tagged WHERE len(reject_reasons) > 0) r"""
)

# ---------------------------------------------------------------- feed checks

REQUIRED_VALUE_CHECK_SQL = _q(
    """SELECT load_file, line_no, unnest(list_filter([
    CASE WHEN invoice IS NULL THEN 'invoice' END, CASE WHEN branch IS NULL THEN 'branch' END,
    CASE WHEN city IS NULL THEN 'city' END, CASE WHEN customertype IS NULL THEN 'customertype' END,
    CASE WHEN gender IS NULL THEN 'gender' END, CASE WHEN productline IS NULL THEN 'productline' END,
    CASE WHEN unitprice IS NULL THEN 'unitprice' END, CASE WHEN quantity IS NULL THEN 'quantity' END,
    CASE WHEN tax IS NULL THEN 'tax' END, CASE WHEN date IS NULL THEN 'date' END,
    CASE WHEN time IS NULL THEN 'time' END, CASE WHEN paymenttype IS NULL THEN 'paymenttype' END,
    CASE WHEN rating IS NULL THEN 'rating' END], lambda x: x IS NOT NULL)) AS column_name
FROM typed"""
)

REPEATED_LINE_KEYS_SQL = """SELECT load_file, line_no, count(*) AS copies
FROM sales_feed GROUP BY load_file, line_no HAVING count(*) > 1"""

BRANCH_CITY_CONFLICTS_SQL = _q(
    """SELECT branch, list_sort(list(DISTINCT city)) AS cities, count(*) AS sales
FROM accepted GROUP BY branch HAVING count(DISTINCT city) > 1"""
)

ORPHAN_FEED_LINES_SQL = """SELECT s.load_file, s.line_no FROM sales_feed s
WHERE NOT EXISTS (SELECT 1 FROM feed_files f WHERE f.load_file = s.load_file)"""


def _overflow_sql() -> str:
    numeric = {
        "unit_price": "DECIMAL(20,2)",
        "quantity": "INTEGER",
        "tax_5pct": "DECIMAL(20,4)",
        "rating": "DECIMAL(3,1)",
    }
    parts = []
    for field, target in numeric.items():
        shape = "-?[0-9]+" if target == "INTEGER" else DECIMAL_TEXT
        parts.append(
            f"SELECT load_file, line_no, '{field}' AS column_name, {field} AS raw_value, "
            f"'unreadable' AS problem FROM sales_feed WHERE {field} IS NOT NULL AND {field} <> '' "
            f"AND (NOT regexp_full_match({field}, '{shape}') OR TRY_CAST({field} AS {target}) IS NULL)"
        )
    for field in ["invoice_id", "branch", "city", "customer_type", "gender", "product_line", "payment"]:
        parts.append(
            f"SELECT load_file, line_no, '{field}', {field}, 'too_long' FROM sales_feed "
            f"WHERE length({field}) > 250"
        )
    return "\nUNION ALL\n".join(parts)


FEED_FIELD_OVERFLOW_SQL = _overflow_sql()

FEED_ROW_COUNT_MISMATCH_SQL = """WITH found AS (
  SELECT load_file, count(DISTINCT line_no) AS found_lines FROM sales_feed GROUP BY load_file
)
SELECT f.delivery_id, f.load_file, f.row_count, CAST(coalesce(x.found_lines, 0) AS BIGINT) AS found_lines,
       CASE WHEN f.row_count IS NULL THEN 'undeclared' ELSE 'mismatch' END AS status
FROM feed_files f LEFT JOIN found x USING (load_file)
WHERE f.row_count IS NULL OR f.row_count <> coalesce(x.found_lines, 0)"""

DUPLICATE_FEED_LINES_SQL = """WITH lines AS (
  SELECT DISTINCT ON (load_file, line_no) * FROM sales_feed
), firsts AS (
  SELECT load_file, line_no,
         min(line_no) OVER (PARTITION BY load_file, invoice_id, branch, city, customer_type, gender,
             product_line, unit_price, quantity, tax_5pct, total, date, time, payment, cogs,
             gross_margin_pct, gross_income, rating) AS first_line_no
  FROM lines
)
SELECT load_file, line_no, first_line_no FROM firsts WHERE line_no > first_line_no"""

DISTINCT_LANDED_LINES_SQL = "SELECT DISTINCT * FROM sales_feed"

FEED_COLUMNS = [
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
    "load_file",
    "line_no",
]


def _profile_sql() -> str:
    parts = []
    for c in FEED_COLUMNS:
        value = f"CAST({c} AS VARCHAR)"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {value} IS NULL OR {value} = '') AS missing, "
            f"count(DISTINCT {value}) FILTER (WHERE {value} <> '') AS distinct_values, "
            f"CAST(max(length({value})) FILTER (WHERE {value} <> '') AS INTEGER) AS max_length "
            f"FROM sales_feed"
        )
    return "\nUNION ALL\n".join(parts)


FEED_FIELD_PROFILE_SQL = _profile_sql()

TAX_RATE_DEVIATIONS_SQL = _q(
    """SELECT load_file, line_no, invoice, tax,
       TRY_CAST(unitprice * quantity * 0.05 AS DECIMAL(20,4)) AS expected_tax,
       TRY_CAST(tax - unitprice * quantity * 0.05 AS DECIMAL(20,4)) AS difference
FROM accepted WHERE tax <> unitprice * quantity * 0.05"""
)

REGISTER_TOTAL_MISMATCHES_SQL = _q(
    """, raw AS (SELECT DISTINCT load_file, line_no, total AS total_text FROM sales_feed),
matched AS (
  SELECT a.load_file, a.line_no,
         CASE WHEN regexp_full_match(r.total_text, '-?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(r.total_text AS DECIMAL(20,4)) END AS register_total,
         a.unitprice * a.quantity + a.tax AS exact
  FROM accepted a JOIN raw r USING (load_file, line_no)
)
SELECT load_file, line_no, register_total, TRY_CAST(exact AS DECIMAL(20,4)) AS computed
FROM matched WHERE register_total IS NULL OR register_total <> exact"""
)

LATE_SALE_LINES_SQL = _q(
    """, dated AS (
  SELECT load_file, line_no, CAST(dt AS DATE) AS sale_date,
         try_strptime(regexp_extract(load_file, '^pos/([0-9]{8})/', 1), '%Y%m%d')::DATE AS file_date
  FROM accepted
)
SELECT load_file, line_no, sale_date, file_date, CAST(file_date - sale_date AS INTEGER) AS days_late
FROM dated WHERE sale_date < file_date"""
)

DELIVERY_LATENESS_SQL = """SELECT delivery_id, load_file, business_date,
       CAST(CAST(delivered_at AS DATE) - business_date AS INTEGER) AS days_after,
       EXISTS (SELECT 1 FROM feed_files e WHERE e.load_file = f.load_file
               AND (e.delivered_at < f.delivered_at
                    OR (e.delivered_at = f.delivered_at AND e.delivery_id < f.delivery_id))) AS redelivery
FROM feed_files f"""

QUARANTINE_BY_FILE_SQL = _q(
    """SELECT load_file, count(*) AS lines, count(reason) AS quarantined,
       count(*) FILTER (WHERE reason = 'null_value') AS null_value,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
       CAST(count(reason) AS DOUBLE) / count(*) AS quarantined_share
FROM reasoned_feed GROUP BY load_file"""
)

HOLIDAY_LIST_CHECK_SQL = """WITH keys AS (
  SELECT holiday_key, count(*) AS rows,
         CASE WHEN regexp_full_match(CAST(holiday_key AS VARCHAR), '[0-9]{8}')
              THEN try_strptime(CAST(holiday_key AS VARCHAR), '%Y%m%d')::DATE END AS day
  FROM holiday_list GROUP BY holiday_key
)
SELECT holiday_key,
       CASE WHEN day IS NULL OR strftime(day, '%Y%m%d') <> CAST(holiday_key AS VARCHAR) THEN 'not_a_date'
            WHEN day < DATE '2019-01-01' OR day > DATE '2019-03-30' THEN 'out_of_range'
            WHEN rows > 1 THEN 'repeated' END AS problem,
       rows
FROM keys
WHERE day IS NULL OR strftime(day, '%Y%m%d') <> CAST(holiday_key AS VARCHAR)
   OR day < DATE '2019-01-01' OR day > DATE '2019-03-30' OR rows > 1"""

# ---------------------------------------------------------------- loads

_NDS_COUNTS = """SELECT 'quarantine' AS table_name, count(*) AS row_count FROM reasoned_feed WHERE reason IS NOT NULL
UNION ALL SELECT 'nds.city', count(*) FROM city
UNION ALL SELECT 'nds.gender', count(*) FROM gender
UNION ALL SELECT 'nds.customertype', count(*) FROM customertype
UNION ALL SELECT 'nds.productline', count(*) FROM productline
UNION ALL SELECT 'nds.paymenttype', count(*) FROM paymenttype
UNION ALL SELECT 'nds.branch', count(*) FROM branch
UNION ALL SELECT 'nds.product', count(*) FROM product
UNION ALL SELECT 'nds.customer', count(*) FROM customer
UNION ALL SELECT 'nds.order', count(*) FROM nds_order"""

_DDS_COUNTS = """SELECT 'dds.dim_branch' AS table_name, count(*) AS row_count FROM dim_branch
UNION ALL SELECT 'dds.dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dds.dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dds.dim_paymenttype', count(*) FROM dim_paymenttype
UNION ALL SELECT 'dds.fact_order', count(*) FROM tagged WHERE len(reject_reasons) = 0
UNION ALL SELECT 'rejected.customer', count(*) FROM customer_all WHERE rating < 1 OR rating > 10
UNION ALL SELECT 'rejected.product', count(*) FROM product_all WHERE unitprice <= 0
UNION ALL SELECT 'rejected.order', count(*) FROM tagged WHERE len(reject_reasons) > 0"""

LOAD_NDS_SQL = _q(_NDS_COUNTS)
LOAD_DDS_SQL = _q(_DDS_COUNTS)
FULL_WAREHOUSE_REBUILD_SQL = _q(
    _NDS_COUNTS + "\nUNION ALL " + _DDS_COUNTS + "\nUNION ALL SELECT 'dds.dim_calendar', count(*) FROM calendar"
)
STAR_INTEGRITY_CHECK_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS rule, "
    "CAST(NULL AS VARCHAR) AS detail WHERE false"
)

# ---------------------------------------------------------------- store edits and exports

DELETE_CITY_RESTRICT_SQL = _q(
    """, cities AS (
  SELECT city_id, city FROM city
  UNION ALL SELECT (SELECT coalesce(max(city_id) + 1, 0) FROM city), 'Unused Town'
), refs AS (
  SELECT city_id, count(*) AS n FROM branch GROUP BY city_id
), r1 AS (
  SELECT 'R1' AS request, c.city, CAST(coalesce(r.n, 0) AS BIGINT) AS blocking_branches
  FROM cities c LEFT JOIN refs r USING (city_id)
), r1_out AS (
  SELECT *, CASE WHEN max(blocking_branches) OVER () > 0 THEN 'refused' ELSE 'deleted' END AS outcome FROM r1
)
SELECT * FROM r1_out
UNION ALL
SELECT 'R2', 'Unused Town', CAST(0 AS BIGINT), 'deleted'
WHERE EXISTS (SELECT 1 FROM r1_out WHERE outcome = 'refused')"""
)

CITY_KEY_CASCADE_SQL = _q("SELECT branch_id, city_id + 1000 AS city_id, branch FROM branch")

PUBLISH_FACT_BY_MONTH_SQL = _q(
    """SELECT date_key, branch_key, customer_key, product_key, paymenttype_key, dt, invoice,
       unitprice, quantity, salesprice, tax, total, CAST(date_key // 100 AS INTEGER) AS month_key
FROM star"""
)

QUARANTINE_CSV_EXPORT_SQL = _q(
    """SELECT load_file, CAST(line_no AS VARCHAR) AS line_no, invoice, branch, city, customertype, gender,
       productline, CAST(unitprice AS VARCHAR) AS unitprice, CAST(quantity AS VARCHAR) AS quantity,
       CAST(tax AS VARCHAR) AS tax, date, time, paymenttype, CAST(rating AS VARCHAR) AS rating,
       reason AS reject_reasons
FROM reasoned_feed WHERE reason IS NOT NULL"""
)

JDBC_ROUND_TRIP_SQL = _q(
    """SELECT table_name, row_count, true AS same FROM ("""
    + _NDS_COUNTS
    + """) WHERE table_name <> 'quarantine'"""
)

# ---------------------------------------------------------------- streaming results

STREAM_FEED_INGEST_SQL = ACCEPTED_SALES_SQL

STREAM_DAILY_BRANCH_TOTALS_SQL = _q(
    """SELECT CAST(dt AS DATE) AS sale_date, branch, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(unitprice * quantity) AS DECIMAL(38,2)) AS gross
FROM accepted GROUP BY CAST(dt AS DATE), branch"""
)

STREAM_QUARANTINE_MONITOR_SQL = _q(
    """, dated AS (
  SELECT try_strptime(regexp_extract(load_file, '^pos/([0-9]{8})/', 1), '%Y%m%d')::DATE AS file_date, reason
  FROM reasoned_feed
), per_day AS (
  SELECT file_date, count(*) AS lines,
         count(*) FILTER (WHERE reason = 'null_value') AS null_value,
         count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp
  FROM dated GROUP BY file_date
)
SELECT file_date, 'null_value' AS reason, lines, null_value AS quarantined FROM per_day WHERE null_value > 0
UNION ALL
SELECT file_date, 'bad_timestamp', lines, bad_timestamp FROM per_day WHERE bad_timestamp > 0"""
)


# ---------------------------------------------------------------- incremental load

DAILY_INCREMENTAL_LOAD_SQL = (
    """WITH lines AS (SELECT DISTINCT ON (load_file, line_no) * FROM sales_feed),
batch AS (
  SELECT l.*, CAST(f.delivered_at AS DATE) AS batch_day
  FROM lines l JOIN feed_files f USING (load_file) WHERE f.delivered_at IS NOT NULL
),
"""
    + feed_chain("batch", ", batch_day")
    + """,
firsts AS (
  SELECT 'city' AS table_name, city AS natural_key, min(batch_day) AS first_day,
         row_number() OVER (PARTITION BY 'city' ORDER BY min(batch_day), city) AS r
  FROM accepted GROUP BY city
  UNION ALL
  SELECT 'gender', gender, min(batch_day), row_number() OVER (ORDER BY min(batch_day), gender)
  FROM accepted GROUP BY gender
  UNION ALL
  SELECT 'customertype', customertype, min(batch_day), row_number() OVER (ORDER BY min(batch_day), customertype)
  FROM accepted GROUP BY customertype
  UNION ALL
  SELECT 'productline', productline, min(batch_day), row_number() OVER (ORDER BY min(batch_day), productline)
  FROM accepted GROUP BY productline
  UNION ALL
  SELECT 'paymenttype', paymenttype, min(batch_day), row_number() OVER (ORDER BY min(batch_day), paymenttype)
  FROM accepted GROUP BY paymenttype
  UNION ALL
  SELECT 'branch', branch || '|' || city, min(batch_day),
         row_number() OVER (ORDER BY min(batch_day), branch, city)
  FROM accepted GROUP BY branch, city
  UNION ALL
  SELECT 'product', productline || '|' || CAST(unitprice AS VARCHAR), min(batch_day),
         row_number() OVER (ORDER BY min(batch_day), productline, unitprice)
  FROM accepted GROUP BY productline, unitprice
  UNION ALL
  SELECT 'customer', customertype || '|' || gender || '|' || CAST(rating AS VARCHAR), min(batch_day),
         row_number() OVER (ORDER BY min(batch_day), customertype, gender, rating)
  FROM accepted GROUP BY customertype, gender, rating
)
SELECT table_name, natural_key, CAST(r - 1 AS BIGINT) AS id, first_day FROM firsts"""
)

QUARANTINE_TREND_BY_REGISTER_SQL = _q(
    """, tagged_files AS (
  SELECT NULLIF(regexp_extract(load_file, '^pos/[0-9]{8}/(.+)_[0-9]+\\.csv$', 1), '') AS store_code,
         try_strptime(regexp_extract(load_file, '^pos/([0-9]{8})/', 1), '%Y%m%d')::DATE AS day, reason
  FROM reasoned_feed
)
SELECT store_code, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       count(*) AS lines, count(reason) AS quarantined,
       CAST(count(reason) AS DOUBLE) / count(*) AS quarantined_share
FROM tagged_files GROUP BY 1, 2, 3"""
)
