"""Reference SQL (DuckDB dialect) for the report queries, used to cross-check them.

Each constant states in plain SQL what one query returns, over the feed
tables registered as views under their own names (invoice_feed,
supplier_feed, gl_feed, invoice_export, feed_files).  The date rule is
written independently of the Spark version: regular expressions pick the
shape and ``try_strptime`` checks the calendar.
"""

# Whitespace Python's str.strip() removes, as an RE2 class.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({_strip(x)}, '[+-]?[0-9]+') THEN TRY_CAST({_strip(x)} AS INTEGER) END"


def _dbl(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({_strip(x)}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({_strip(x)} AS DOUBLE) END")


def _bad(raw: str, typed: str) -> str:
    return f"({raw} IS NOT NULL AND {_strip(raw)} <> '' AND {typed} IS NULL)"


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(trim({x}, ' '), ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


_M = "(1[0-2]|0[1-9]|[1-9])"
_D = "(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"

# Shapes of the flexible date rule in the order tried: (order, pattern, group names, year offset).
_SHAPES = [
    (1, f"^{_M}/{_D}/([0-9]{{4}})$", "['m','d','y']", 0),
    (2, f"^{_M}/{_D}/(69|[7-9][0-9])$", "['m','d','y']", 1900),
    (2, f"^{_M}/{_D}/([0-5][0-9]|6[0-8])$", "['m','d','y']", 2000),
    (3, f"^([0-9]{{4}})-{_M}-{_D}$", "['y','m','d']", 0),
    (4, f"^{_D}/{_M}/([0-9]{{4}})$", "['d','m','y']", 0),
]


def _candidates() -> str:
    parts = []
    for order, pattern, names, offset in _SHAPES:
        parts.append(
            f"SELECT raw, {order} AS o, p, regexp_extract(t, '{pattern}', {names}) AS g, {offset} AS off "
            f"FROM texts WHERE regexp_full_match(t, '{pattern}')")
    return "\n    UNION ALL ".join(parts)


# Every distinct date text of the invoice feed and its parsed date.
PARSED_DATES_CTE = f"""
texts0 AS (
  SELECT DISTINCT raw FROM (
    SELECT InvoiceDate AS raw FROM invoice_feed UNION ALL SELECT DueDate FROM invoice_feed
    UNION ALL SELECT PaidDate FROM invoice_feed) WHERE raw IS NOT NULL),
stripped AS (SELECT raw, {_strip('raw')} AS s FROM texts0),
texts AS (
  SELECT raw, 0 AS p, s AS t FROM stripped WHERE s <> ''
  UNION ALL SELECT raw, 1 AS p, regexp_replace(s, '\\b0([0-9])', '\\1', 'g') AS t FROM stripped WHERE s <> ''),
cands AS (
    {_candidates()}),
valid AS (
  SELECT raw, o, p,
         CAST(try_strptime(printf('%04d-%02d-%02d', CAST(g.y AS INTEGER) + off, CAST(g.m AS INTEGER),
                                  CAST(trim(g.d) AS INTEGER)), '%Y-%m-%d') AS DATE) AS d,
         CAST(g.y AS INTEGER) + off AS yy
  FROM cands),
parsed_dates AS (
  SELECT t.raw, arg_min(v.d, v.o * 2 + v.p) AS parsed
  FROM texts0 t LEFT JOIN (SELECT * FROM valid WHERE d IS NOT NULL AND yy >= 1) v ON t.raw = v.raw
  GROUP BY t.raw)"""

# The invoice feed typed by its hints, with the original text of values that did not fit.
TYPED_INVOICES_CTE = f"""
typed_invoices AS (
  SELECT InvoiceID, InvoiceDate, DueDate, PaidDate, {_int('SupplierID')} AS SupplierID, Category, CostCenter,
         {_dbl('InvoiceAmount')} AS InvoiceAmount, Currency, POID, {_int('Quantity')} AS Quantity,
         {_dbl('UnitPrice_PO')} AS UnitPrice_PO, {_dbl('UnitPrice_Invoice')} AS UnitPrice_Invoice,
         {_dbl('TaxAmount')} AS TaxAmount,
         SupplierID AS r_sup, InvoiceAmount AS r_amt, Quantity AS r_qty, UnitPrice_PO AS r_po,
         UnitPrice_Invoice AS r_inv, TaxAmount AS r_tax, file_id
  FROM invoice_feed),
staged_invoices AS (
  SELECT *, CASE WHEN rescued_parts <> '' THEN '{{' || rescued_parts || '}}' END AS _rescued_data FROM (
    SELECT *, concat_ws(',',
      CASE WHEN {_bad('r_sup', 'SupplierID')} THEN '"SupplierID":' || to_json(r_sup) END,
      CASE WHEN {_bad('r_amt', 'InvoiceAmount')} THEN '"InvoiceAmount":' || to_json(r_amt) END,
      CASE WHEN {_bad('r_qty', 'Quantity')} THEN '"Quantity":' || to_json(r_qty) END,
      CASE WHEN {_bad('r_po', 'UnitPrice_PO')} THEN '"UnitPrice_PO":' || to_json(r_po) END,
      CASE WHEN {_bad('r_inv', 'UnitPrice_Invoice')} THEN '"UnitPrice_Invoice":' || to_json(r_inv) END,
      CASE WHEN {_bad('r_tax', 'TaxAmount')} THEN '"TaxAmount":' || to_json(r_tax) END) AS rescued_parts
    FROM typed_invoices))"""

# Silver invoices: parsed dates, cleaned text, as-of date and derived measures.
SILVER_INVOICES_CTE = f"""{PARSED_DATES_CTE},
{TYPED_INVOICES_CTE},
dated AS (
  SELECT upper(trim(s.InvoiceID, ' ')) AS invoice_id, pi.parsed AS invoice_date, pd.parsed AS due_date,
         pp.parsed AS paid_date, s.SupplierID AS supplier_id, {_title('s.Category')} AS category,
         upper(trim(s.CostCenter, ' ')) AS cost_center, s.InvoiceAmount AS invoice_amount,
         upper(trim(s.POID, ' ')) AS poid, s.Quantity AS quantity, s.UnitPrice_PO AS unit_price_po,
         s.UnitPrice_Invoice AS unit_price_inv, s.TaxAmount AS taxamount, s.file_id
  FROM staged_invoices s
  LEFT JOIN parsed_dates pi ON s.InvoiceDate = pi.raw
  LEFT JOIN parsed_dates pd ON s.DueDate = pd.raw
  LEFT JOIN parsed_dates pp ON s.PaidDate = pp.raw),
as_of AS (SELECT greatest(max(invoice_date), max(paid_date)) AS as_of FROM dated),
silver_invoices AS (
  SELECT d.*, d.quantity * d.unit_price_po AS po_amount,
         CASE WHEN d.due_date IS NULL THEN NULL
              WHEN d.paid_date IS NOT NULL THEN d.paid_date <= d.due_date
              WHEN d.due_date <= a.as_of THEN FALSE END AS on_time_payment,
         CAST(date_diff('day', d.invoice_date, coalesce(d.paid_date, a.as_of)) AS INTEGER) AS aging_days,
         strftime(d.invoice_date, '%Y-%m') AS month
  FROM dated d CROSS JOIN as_of a)"""

SILVER_SUPPLIERS_CTE = f"""
silver_suppliers AS (
  SELECT {_int('SupplierID')} AS supplier_id, {_title('Supplier')} AS supplier, file_id FROM supplier_feed)"""

SILVER_GL_CTE = """
silver_gl AS (SELECT GL_Approved_Spend AS gl_approved_spend, Month AS month, file_id FROM gl_feed)"""

MONTHLY_CTE = """
monthly AS (SELECT month, round(sum(invoice_amount), 2) AS actual_spend FROM silver_invoices GROUP BY month)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


SILVER_INVOICES = _with(SILVER_INVOICES_CTE) + "SELECT * FROM silver_invoices"

STANDARDIZE_DATES = _with(PARSED_DATES_CTE) + "SELECT raw, parsed FROM parsed_dates"

RESCUED_DATA = _with(TYPED_INVOICES_CTE) + (
    "SELECT file_id, InvoiceID, _rescued_data FROM staged_invoices WHERE _rescued_data IS NOT NULL")

UNPARSED_INVOICE_DATE_ROWS = _with(PARSED_DATES_CTE) + """
SELECT f.file_id, f.InvoiceID, f.InvoiceDate AS raw
FROM invoice_feed f LEFT JOIN parsed_dates p ON f.InvoiceDate = p.raw WHERE p.parsed IS NULL"""

SILVER_SUPPLIERS = _with(SILVER_SUPPLIERS_CTE) + "SELECT * FROM silver_suppliers"

SILVER_GL_TOTALS = _with(SILVER_GL_CTE) + "SELECT * FROM silver_gl"

GOLD_AP_GL_VARIANCE = _with(SILVER_INVOICES_CTE, MONTHLY_CTE, SILVER_GL_CTE) + """
SELECT m.month, m.actual_spend, g.gl_approved_spend, m.actual_spend - g.gl_approved_spend AS difference
FROM monthly m JOIN silver_gl g ON m.month = g.month ORDER BY m.month"""

GOLD_INVOICE_SUPPLIER = _with(SILVER_INVOICES_CTE, SILVER_SUPPLIERS_CTE) + """
SELECT i.invoice_id, i.invoice_date, i.due_date, i.paid_date, s.supplier, i.category, i.cost_center,
       i.invoice_amount, i.poid, i.quantity, i.unit_price_po, i.unit_price_inv, i.taxamount, i.file_id,
       i.po_amount, i.on_time_payment, i.aging_days, i.month
FROM silver_invoices i JOIN silver_suppliers s ON i.supplier_id = s.supplier_id"""

MONTHLY_SPEND = _with(SILVER_INVOICES_CTE, MONTHLY_CTE) + "SELECT * FROM monthly"

AS_OF_DATE = _with(SILVER_INVOICES_CTE) + "SELECT as_of FROM as_of"

NULL_DATE_AUDIT = _with(SILVER_INVOICES_CTE) + """
SELECT "column", nulls, nulls > 0 AS warn FROM (
  SELECT 'invoice_date' AS "column", count(*) FILTER (WHERE invoice_date IS NULL) AS nulls FROM silver_invoices
  UNION ALL SELECT 'due_date', count(*) FILTER (WHERE due_date IS NULL) FROM silver_invoices
  UNION ALL SELECT 'paid_date', count(*) FILTER (WHERE paid_date IS NULL) FROM silver_invoices)"""

SUPPLIER_SPEND_SUMMARY = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, count(*) AS invoices, coalesce(round(sum(invoice_amount), 2), 0.0) AS total_amount,
       coalesce(round(sum(invoice_amount) FILTER (WHERE paid_date IS NOT NULL), 2), 0.0) AS paid_amount,
       coalesce(round(sum(invoice_amount) FILTER (WHERE paid_date IS NULL), 2), 0.0) AS open_amount,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM silver_invoices GROUP BY supplier_id"""

AP_AGING_BUCKETS = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, bucket, count(*) AS invoices, coalesce(round(sum(invoice_amount), 2), 0.0) AS open_amount
FROM (SELECT i.*, CASE WHEN due_date IS NULL THEN 'no_due_date'
                       WHEN date_diff('day', due_date, a.as_of) <= 0 THEN 'current'
                       WHEN date_diff('day', due_date, a.as_of) <= 30 THEN '1-30'
                       WHEN date_diff('day', due_date, a.as_of) <= 60 THEN '31-60'
                       WHEN date_diff('day', due_date, a.as_of) <= 90 THEN '61-90'
                       ELSE 'over_90' END AS bucket
      FROM silver_invoices i CROSS JOIN as_of a WHERE paid_date IS NULL)
GROUP BY supplier_id, bucket"""

ON_TIME_RATE_BY_SUPPLIER = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, count(*) AS paid_invoices, count(*) FILTER (WHERE paid_date <= due_date) AS on_time,
       (count(*) FILTER (WHERE paid_date <= due_date)) / count(*) AS on_time_rate,
       avg(greatest(0, date_diff('day', due_date, paid_date))) AS avg_days_late
FROM silver_invoices WHERE paid_date IS NOT NULL AND due_date IS NOT NULL GROUP BY supplier_id"""

DAYS_TO_PAY_BY_MONTH = _with(SILVER_INVOICES_CTE) + """
SELECT strftime(paid_date, '%Y-%m') AS pay_month, count(*) AS paid_invoices,
       avg(date_diff('day', invoice_date, paid_date)) AS avg_days_to_pay,
       CAST(quantile_disc(date_diff('day', invoice_date, paid_date), 0.5) AS INTEGER) AS median_days_to_pay,
       avg(date_diff('day', due_date, paid_date)) AS avg_days_past_due
FROM silver_invoices WHERE paid_date IS NOT NULL GROUP BY 1"""

UPCOMING_PAYMENTS_BY_DUE_MONTH = _with(SILVER_INVOICES_CTE) + """
SELECT strftime(due_date, '%Y-%m') AS due_month, count(*) AS invoices,
       coalesce(round(sum(invoice_amount), 2), 0.0) AS amount
FROM silver_invoices CROSS JOIN as_of WHERE paid_date IS NULL AND due_date > as_of GROUP BY 1"""

CASH_OUT_BY_WEEK = _with(SILVER_INVOICES_CTE) + """
SELECT CAST(date_trunc('week', paid_date) AS DATE) AS week_start, count(*) AS payments,
       coalesce(round(sum(invoice_amount), 2), 0.0) AS amount
FROM silver_invoices WHERE paid_date IS NOT NULL GROUP BY 1"""

PAID_BEFORE_INVOICE = _with(SILVER_INVOICES_CTE) + """
SELECT invoice_id, supplier_id, invoice_date, paid_date,
       CAST(date_diff('day', paid_date, invoice_date) AS INTEGER) AS days_early
FROM silver_invoices WHERE paid_date < invoice_date"""

CREDIT_NOTES_BY_SUPPLIER = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, count(*) AS invoices, count(*) FILTER (WHERE invoice_amount < 0) AS credit_notes,
       coalesce(round(sum(invoice_amount) FILTER (WHERE invoice_amount < 0), 2), 0.0) AS credit_amount,
       (count(*) FILTER (WHERE invoice_amount < 0)) / count(*) AS credit_share
FROM silver_invoices GROUP BY supplier_id"""

SPEND_BY_CATEGORY_MONTH = _with(SILVER_INVOICES_CTE) + """
SELECT category, month, count(*) AS invoices, coalesce(round(sum(invoice_amount), 2), 0.0) AS spend
FROM silver_invoices GROUP BY category, month"""

PO_BILLING_CHECK = _with(SILVER_INVOICES_CTE) + """
SELECT poid, invoices, billed, ordered, round(billed - ordered, 2) AS gap, round(billed - ordered, 2) > 0 AS over_billed
FROM (SELECT poid, count(*) AS invoices, coalesce(round(sum(invoice_amount), 2), 0.0) AS billed,
             coalesce(round(sum(po_amount), 2), 0.0) AS ordered
      FROM silver_invoices WHERE poid IS NOT NULL AND poid <> '' GROUP BY poid)"""

PO_PRICE_VARIANCE = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, count(*) AS lines, count(*) FILTER (WHERE unit_price_inv > unit_price_po) AS over_lines,
       count(*) FILTER (WHERE unit_price_inv < unit_price_po) AS under_lines,
       coalesce(round(sum(quantity * (unit_price_inv - unit_price_po)) FILTER (WHERE unit_price_inv > unit_price_po), 2), 0.0)
         AS over_billed
FROM silver_invoices
WHERE quantity IS NOT NULL AND unit_price_po IS NOT NULL AND unit_price_inv IS NOT NULL GROUP BY supplier_id"""

ORPHAN_INVOICES = _with(SILVER_INVOICES_CTE, SILVER_SUPPLIERS_CTE) + """
SELECT supplier_id, count(*) AS invoices, coalesce(round(sum(invoice_amount), 2), 0.0) AS amount
FROM silver_invoices i
WHERE supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_suppliers s WHERE s.supplier_id = i.supplier_id)
GROUP BY supplier_id"""

GL_MONTH_VALIDATION = """
SELECT file_id, Month, GL_Approved_Spend,
       list_filter([CASE WHEN Month IS NULL THEN 'missing_month' END,
                    CASE WHEN Month IS NOT NULL AND NOT regexp_full_match(Month, '[0-9]{4}-(0[1-9]|1[0-2])')
                         THEN 'bad_month' END,
                    CASE WHEN GL_Approved_Spend IS NULL THEN 'missing_amount' END], lambda x: x IS NOT NULL) AS reasons
FROM gl_feed
WHERE Month IS NULL OR GL_Approved_Spend IS NULL OR NOT regexp_full_match(Month, '[0-9]{4}-(0[1-9]|1[0-2])')"""

HEADER_DRIFT_REPORT = """
SELECT feed, header, count(*) AS files, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       CAST(len(string_split(header, ',')) AS INTEGER) AS columns
FROM feed_files WHERE header IS NOT NULL GROUP BY feed, header"""

DUPLICATE_GL_MONTHS = """
SELECT g.Month AS month, count(*) AS rows, count(DISTINCT g.GL_Approved_Spend) AS amounts,
       min(g.GL_Approved_Spend) AS min_amount, max(g.GL_Approved_Spend) AS max_amount,
       arg_max(g.GL_Approved_Spend, (f.arrived_at, f.file_id)) AS latest_amount
FROM gl_feed g LEFT JOIN feed_files f ON g.file_id = f.file_id
WHERE g.Month IS NOT NULL GROUP BY g.Month HAVING count(*) > 1"""

CURRENCY_MIX_BY_MONTH = _with(PARSED_DATES_CTE, TYPED_INVOICES_CTE) + f"""
SELECT strftime(p.parsed, '%Y-%m') AS month, upper({_strip('s.Currency')}) AS currency, count(*) AS invoices,
       coalesce(round(sum(s.InvoiceAmount), 2), 0.0) AS amount
FROM staged_invoices s LEFT JOIN parsed_dates p ON s.InvoiceDate = p.raw GROUP BY 1, 2"""

FEED_QUALITY_BY_FILE = _with(PARSED_DATES_CTE, TYPED_INVOICES_CTE) + """
SELECT f.file_id, coalesce(q.rows, 0) AS rows, f.rows_declared, coalesce(q.rows, 0) = f.rows_declared AS count_ok,
       coalesce(q.rescued_rows, 0) AS rescued_rows, coalesce(q.null_supplier, 0) AS null_supplier,
       coalesce(q.bad_invoice_date, 0) AS bad_invoice_date
FROM feed_files f LEFT JOIN (
  SELECT s.file_id, count(*) AS rows, count(*) FILTER (WHERE s._rescued_data IS NOT NULL) AS rescued_rows,
         count(*) FILTER (WHERE s.SupplierID IS NULL) AS null_supplier,
         count(*) FILTER (WHERE p.parsed IS NULL) AS bad_invoice_date
  FROM staged_invoices s LEFT JOIN parsed_dates p ON s.InvoiceDate = p.raw GROUP BY s.file_id) q
ON f.file_id = q.file_id WHERE f.feed = 'invoices'"""

QUARANTINE_BAD_INVOICE_ROWS = _with(PARSED_DATES_CTE, TYPED_INVOICES_CTE) + f"""
SELECT file_id, InvoiceID, reasons, _rescued_data FROM (
  SELECT s.file_id, s.InvoiceID, s._rescued_data,
         list_filter([CASE WHEN s.InvoiceID IS NULL OR {_strip('s.InvoiceID')} = '' THEN 'missing_invoice_id' END,
                      CASE WHEN p.parsed IS NULL THEN 'bad_invoice_date' END,
                      CASE WHEN s.SupplierID IS NULL THEN 'bad_supplier_id' END,
                      CASE WHEN s.InvoiceAmount IS NULL THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM staged_invoices s LEFT JOIN parsed_dates p ON s.InvoiceDate = p.raw)
WHERE len(reasons) > 0"""

TOP_SUPPLIERS_PER_MONTH = _with(SILVER_INVOICES_CTE) + """
SELECT month, supplier_id, spend, CAST(rank AS INTEGER) AS rank FROM (
  SELECT month, supplier_id, spend, rank() OVER (PARTITION BY month ORDER BY spend DESC) AS rank
  FROM (SELECT month, supplier_id, coalesce(round(sum(invoice_amount), 2), 0.0) AS spend FROM silver_invoices
        WHERE month IS NOT NULL AND supplier_id IS NOT NULL GROUP BY month, supplier_id))
WHERE rank <= 5"""

PAYMENT_TERMS_PROFILE = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, rows, CAST(usual_terms AS INTEGER) AS usual_terms, n / rows AS share FROM (
  SELECT supplier_id, sum(n) OVER (PARTITION BY supplier_id) AS rows, terms AS usual_terms, n,
         row_number() OVER (PARTITION BY supplier_id ORDER BY n DESC, terms ASC) AS r
  FROM (SELECT supplier_id, date_diff('day', invoice_date, due_date) AS terms, count(*) AS n
        FROM silver_invoices WHERE invoice_date IS NOT NULL AND due_date IS NOT NULL GROUP BY 1, 2))
WHERE r = 1"""

SPEND_ROLLUP_CATEGORY_COST_CENTER = _with(SILVER_INVOICES_CTE) + """
SELECT category, cost_center, CAST(2 - grouping(category) - grouping(cost_center) AS INTEGER) AS level,
       count(*) AS invoices, round(sum(invoice_amount), 2) AS spend
FROM silver_invoices GROUP BY ROLLUP (category, cost_center)"""

SPEND_CUBE = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, category, CAST(year(invoice_date) AS INTEGER) AS year,
       CAST(grouping(supplier_id, category, year(invoice_date)) AS INTEGER) AS grouping,
       count(*) AS invoices, round(sum(invoice_amount), 2) AS spend
FROM silver_invoices GROUP BY CUBE (supplier_id, category, year(invoice_date))"""

RUNNING_SPEND_YTD = _with(SILVER_INVOICES_CTE, MONTHLY_CTE) + """
SELECT month, actual_spend,
       round(sum(coalesce(actual_spend, 0)) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month), 2) AS ytd_spend
FROM monthly WHERE month IS NOT NULL"""

MOVING_AVERAGE_SPEND = _with(SILVER_INVOICES_CTE, MONTHLY_CTE) + """
SELECT a.month, a.actual_spend,
       (SELECT sum(coalesce(b.actual_spend, 0)) FROM monthly b
        WHERE b.month IN (a.month, strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'),
                          strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 2 MONTH, '%Y-%m'))) / 3.0 AS avg_3m
FROM monthly a WHERE a.month IS NOT NULL"""

SPEND_MONTH_OVER_MONTH = _with(SILVER_INVOICES_CTE, MONTHLY_CTE) + """
SELECT a.month, a.actual_spend, b.actual_spend AS prev_spend, a.actual_spend - b.actual_spend AS change,
       CASE WHEN b.actual_spend IS NOT NULL AND b.actual_spend <> 0
            THEN (a.actual_spend - b.actual_spend) / abs(b.actual_spend) END AS pct_change
FROM monthly a LEFT JOIN monthly b
  ON b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE a.month IS NOT NULL"""

AP_GL_RECONCILIATION_FULL = _with(SILVER_INVOICES_CTE, MONTHLY_CTE, SILVER_GL_CTE) + """
SELECT coalesce(m.month, g.month) AS month, m.actual_spend, g.gl_approved_spend,
       CASE WHEN m.month IS NOT NULL AND g.month IS NOT NULL THEN m.actual_spend - g.gl_approved_spend END AS difference,
       CASE WHEN m.month IS NOT NULL AND g.month IS NOT NULL THEN 'matched'
            WHEN g.month IS NOT NULL THEN 'gl_only' ELSE 'ap_only' END AS status
FROM (SELECT * FROM monthly WHERE month IS NOT NULL) m
FULL OUTER JOIN (SELECT * FROM silver_gl WHERE month IS NOT NULL) g ON m.month = g.month"""

GL_VARIANCE_ALERTS = _with(SILVER_INVOICES_CTE, MONTHLY_CTE, SILVER_GL_CTE) + """
SELECT month, actual_spend, gl_approved_spend, difference,
       CASE WHEN gl_approved_spend <> 0 THEN difference / gl_approved_spend END AS ratio
FROM (SELECT m.month, m.actual_spend, g.gl_approved_spend, m.actual_spend - g.gl_approved_spend AS difference
      FROM monthly m JOIN silver_gl g ON m.month = g.month)
WHERE difference IS NOT NULL AND gl_approved_spend IS NOT NULL AND abs(difference) > 0.05 * abs(gl_approved_spend)"""

BENFORD_FIRST_DIGIT = _with(SILVER_INVOICES_CTE) + """
SELECT d.digit, coalesce(c.rows, 0) AS rows,
       coalesce(c.rows, 0) / sum(coalesce(c.rows, 0)) OVER () AS share, log10(1 + 1 / d.digit) AS expected
FROM (SELECT CAST(range AS INTEGER) AS digit FROM range(1, 10)) d
LEFT JOIN (SELECT CAST(regexp_extract(CAST(abs(invoice_amount) AS VARCHAR), '[1-9]') AS INTEGER) AS digit,
                  count(*) AS rows
           FROM silver_invoices WHERE invoice_amount IS NOT NULL AND invoice_amount <> 0 GROUP BY 1) c
ON d.digit = c.digit"""

SPLIT_INVOICE_CANDIDATES = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, invoice_date, count(*) AS invoices, round(sum(amount), 2) AS total FROM (
  SELECT supplier_id, invoice_date, invoice_id, max(invoice_amount) AS amount FROM silver_invoices
  WHERE supplier_id IS NOT NULL AND invoice_date IS NOT NULL AND invoice_id IS NOT NULL
    AND invoice_amount > 0 AND invoice_amount < 1000.0
  GROUP BY 1, 2, 3)
GROUP BY supplier_id, invoice_date HAVING count(*) >= 2 AND sum(amount) >= 1000.0"""

DUPLICATE_INVOICE_CANDIDATES = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, norm_id, count(*) AS rows, count(DISTINCT file_id) AS files,
       count(DISTINCT invoice_amount) AS amounts, count(paid_date) AS paid_versions,
       round(sum(invoice_amount), 2) AS total_amount
FROM (SELECT *, regexp_replace(upper(invoice_id), '[^A-Z0-9]', '', 'g') AS norm_id FROM silver_invoices)
WHERE supplier_id IS NOT NULL AND norm_id IS NOT NULL AND norm_id <> ''
GROUP BY supplier_id, norm_id HAVING count(*) > 1"""

SUPPLIER_ACTIVITY_SPAN = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, min(month) AS first_month, max(month) AS last_month, count(*) AS active_months,
       CAST(max(idx) - min(idx) + 1 AS INTEGER) AS span_months, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM (SELECT supplier_id, month, idx, idx - lag(idx) OVER (PARTITION BY supplier_id ORDER BY idx) - 1 AS gap
      FROM (SELECT DISTINCT supplier_id, month,
                   CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS idx
            FROM silver_invoices WHERE supplier_id IS NOT NULL AND month IS NOT NULL))
GROUP BY supplier_id"""

INVOICE_FILE_LINEAGE = _with(SILVER_INVOICES_CTE) + """
SELECT i.invoice_id, i.supplier_id, i.file_id, f.path, f.arrived_at,
       CAST(date_diff('day', i.invoice_date, CAST(f.arrived_at AS DATE)) AS INTEGER) AS lag_days
FROM silver_invoices i LEFT JOIN feed_files f ON i.file_id = f.file_id"""

LATE_ARRIVAL_PROFILE = _with(SILVER_INVOICES_CTE) + """
SELECT month, count(*) AS rows, count(*) FILTER (WHERE lag_days > 30) AS late_rows,
       (count(*) FILTER (WHERE lag_days > 30)) / count(*) AS late_share,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag_days
FROM (SELECT i.month, date_diff('day', i.invoice_date, CAST(f.arrived_at AS DATE)) AS lag_days
      FROM silver_invoices i LEFT JOIN feed_files f ON i.file_id = f.file_id)
WHERE lag_days IS NOT NULL GROUP BY month"""

SUPPLIER_CURRENT_NAMES_CTE = f"""{SILVER_SUPPLIERS_CTE.strip()},
supplier_current AS (
  SELECT s.supplier_id,
         arg_max(s.supplier, (f.arrived_at, f.file_id, s.supplier)) FILTER (WHERE s.supplier IS NOT NULL) AS supplier,
         coalesce(max(f.arrived_at) FILTER (WHERE s.supplier IS NOT NULL), max(f.arrived_at)) AS updated_at
  FROM silver_suppliers s LEFT JOIN feed_files f ON s.file_id = f.file_id
  WHERE s.supplier_id IS NOT NULL GROUP BY s.supplier_id)"""

SUPPLIER_CURRENT_NAMES = _with(SUPPLIER_CURRENT_NAMES_CTE) + "SELECT * FROM supplier_current"

SUPPLIERS_WITHOUT_INVOICES = _with(SILVER_INVOICES_CTE, SUPPLIER_CURRENT_NAMES_CTE) + """
SELECT k.supplier_id, c.supplier
FROM (SELECT DISTINCT supplier_id FROM silver_suppliers WHERE supplier_id IS NOT NULL) k
LEFT JOIN supplier_current c ON k.supplier_id = c.supplier_id
WHERE NOT EXISTS (SELECT 1 FROM silver_invoices i WHERE i.supplier_id = k.supplier_id)"""

SUPPLIER_SPEND_PARETO = _with(SILVER_INVOICES_CTE) + """
SELECT supplier_id, spend, share, cum_share, position,
       CASE WHEN cum_share - share < 0.8 THEN 'A' WHEN cum_share - share < 0.95 THEN 'B' ELSE 'C' END AS class
FROM (SELECT supplier_id, spend, spend / sum(spend) OVER () AS share,
             sum(spend) OVER (ORDER BY spend DESC, supplier_id ROWS UNBOUNDED PRECEDING) / sum(spend) OVER () AS cum_share,
             row_number() OVER (ORDER BY spend DESC, supplier_id) AS position
      FROM (SELECT supplier_id, round(sum(invoice_amount), 2) AS spend FROM silver_invoices
            WHERE supplier_id IS NOT NULL GROUP BY supplier_id) WHERE spend > 0)"""

AMOUNT_OUTLIERS_BY_CATEGORY = _with(SILVER_INVOICES_CTE) + """
, base AS (SELECT invoice_id, file_id, category, invoice_amount FROM silver_invoices
           WHERE category IS NOT NULL AND invoice_amount IS NOT NULL),
med AS (SELECT category, median(invoice_amount) AS median FROM base GROUP BY category),
mad AS (SELECT b.category, median(abs(b.invoice_amount - m.median)) AS mad
        FROM base b JOIN med m USING (category) GROUP BY b.category)
SELECT b.invoice_id, b.file_id, b.category, b.invoice_amount, m.median,
       CASE WHEN d.mad <> 0 THEN (b.invoice_amount - m.median) / (1.4826 * d.mad) END AS z
FROM base b JOIN med m USING (category) JOIN mad d USING (category)
WHERE (d.mad <> 0 AND abs((b.invoice_amount - m.median) / (1.4826 * d.mad)) > 3.5)
   OR (d.mad = 0 AND b.invoice_amount <> m.median)"""

# Query name -> reference SQL.
BY_QUERY = {
    "silver_invoices": SILVER_INVOICES,
    "silver_suppliers": SILVER_SUPPLIERS,
    "silver_gl_totals": SILVER_GL_TOTALS,
    "standardize_dates": STANDARDIZE_DATES,
    "rescued_data": RESCUED_DATA,
    "unparsed_date_rows": UNPARSED_INVOICE_DATE_ROWS,
    "gold_ap_gl_variance": GOLD_AP_GL_VARIANCE,
    "gold_invoice_supplier": GOLD_INVOICE_SUPPLIER,
    "monthly_spend": MONTHLY_SPEND,
    "as_of_date": AS_OF_DATE,
    "null_date_audit": NULL_DATE_AUDIT,
    "supplier_spend_summary": SUPPLIER_SPEND_SUMMARY,
    "ap_aging_buckets": AP_AGING_BUCKETS,
    "on_time_rate_by_supplier": ON_TIME_RATE_BY_SUPPLIER,
    "days_to_pay_by_month": DAYS_TO_PAY_BY_MONTH,
    "upcoming_payments_by_due_month": UPCOMING_PAYMENTS_BY_DUE_MONTH,
    "cash_out_by_week": CASH_OUT_BY_WEEK,
    "paid_before_invoice": PAID_BEFORE_INVOICE,
    "credit_notes_by_supplier": CREDIT_NOTES_BY_SUPPLIER,
    "spend_by_category_month": SPEND_BY_CATEGORY_MONTH,
    "po_billing_check": PO_BILLING_CHECK,
    "po_price_variance": PO_PRICE_VARIANCE,
    "orphan_invoices": ORPHAN_INVOICES,
    "gl_month_validation": GL_MONTH_VALIDATION,
    "header_drift_report": HEADER_DRIFT_REPORT,
    "duplicate_gl_months": DUPLICATE_GL_MONTHS,
    "currency_mix_by_month": CURRENCY_MIX_BY_MONTH,
    "feed_quality_by_file": FEED_QUALITY_BY_FILE,
    "quarantine_bad_invoice_rows": QUARANTINE_BAD_INVOICE_ROWS,
    "top_suppliers_per_month": TOP_SUPPLIERS_PER_MONTH,
    "payment_terms_profile": PAYMENT_TERMS_PROFILE,
    "spend_rollup_category_cost_center": SPEND_ROLLUP_CATEGORY_COST_CENTER,
    "spend_cube": SPEND_CUBE,
    "running_spend_ytd": RUNNING_SPEND_YTD,
    "moving_average_spend": MOVING_AVERAGE_SPEND,
    "spend_month_over_month": SPEND_MONTH_OVER_MONTH,
    "ap_gl_reconciliation_full": AP_GL_RECONCILIATION_FULL,
    "gl_variance_alerts": GL_VARIANCE_ALERTS,
    "benford_first_digit": BENFORD_FIRST_DIGIT,
    "split_invoice_candidates": SPLIT_INVOICE_CANDIDATES,
    "duplicate_invoice_candidates": DUPLICATE_INVOICE_CANDIDATES,
    "supplier_activity_span": SUPPLIER_ACTIVITY_SPAN,
    "invoice_file_lineage": INVOICE_FILE_LINEAGE,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "supplier_current_names": SUPPLIER_CURRENT_NAMES,
    "suppliers_without_invoices": SUPPLIERS_WITHOUT_INVOICES,
    "supplier_spend_pareto": SUPPLIER_SPEND_PARETO,
    "amount_outliers_by_category": AMOUNT_OUTLIERS_BY_CATEGORY,
}
