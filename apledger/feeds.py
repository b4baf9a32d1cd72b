"""Descriptions of the landed feeds: format, column hints and name maps.

A feed is a folder of arriving files.  Its hints pin the types of the known
columns; columns a feed adds later are typed by inference when first seen and
keep that type afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSpec:
    name: str                      # feed name as it appears in the landing manifest
    fmt: str                       # "csv" or "json"
    columns: tuple[str, ...]       # hinted columns in their usual file order
    hints: dict[str, str]          # column -> int / bigint / double / string
    table: str                     # base name of the tables built from the feed
    bronze_renames: dict[str, str] = field(default_factory=dict)
    bronze_drops: tuple[str, ...] = ("_rescued_data",)


INVOICES = FeedSpec(
    name="invoices",
    fmt="csv",
    columns=("InvoiceID", "InvoiceDate", "DueDate", "PaidDate", "SupplierID", "Category",
             "CostCenter", "InvoiceAmount", "Currency", "POID", "Quantity", "UnitPrice_PO",
             "UnitPrice_Invoice"),
    hints={"InvoiceID": "string", "InvoiceDate": "string", "DueDate": "string",
           "PaidDate": "string", "SupplierID": "int", "Category": "string",
           "CostCenter": "string", "InvoiceAmount": "double", "Currency": "string",
           "POID": "string", "Quantity": "int", "UnitPrice_PO": "double",
           "UnitPrice_Invoice": "double"},
    table="ap_invoices",
    # Bronze names after lower-casing; poid, quantity, category keep theirs.
    bronze_renames={"invoiceid": "invoice_id", "invoicedate": "invoice_date",
                    "duedate": "due_date", "paiddate": "paid_date",
                    "supplierid": "supplier_id", "costcenter": "cost_center",
                    "invoiceamount": "invoice_amount", "unitprice_po": "unit_price_po",
                    "unitprice_invoice": "unit_price_inv"},
    bronze_drops=("_rescued_data", "currency"),
)

SUPPLIERS = FeedSpec(
    name="suppliers",
    fmt="csv",
    columns=("SupplierID", "Supplier"),
    hints={"SupplierID": "int", "Supplier": "string"},
    table="suppliers",
    bronze_renames={"supplierid": "supplier_id"},
)

GL_TOTALS = FeedSpec(
    name="gl_control_totals",
    fmt="json",
    columns=("GL_Approved_Spend", "Month"),
    hints={"GL_Approved_Spend": "double", "Month": "string"},
    table="gl_control_totals",
)

# The feeds one refresh stages, in the order it stages them.
ALL_FEEDS = (INVOICES, SUPPLIERS, GL_TOTALS)

# The denormalized invoice export of a second system: invoice columns plus the
# supplier's name as typed there.  It is read for comparisons, never staged.
INVOICE_EXPORT_HINTS = {k: v for k, v in INVOICES.hints.items()}
INVOICE_EXPORT_HINTS["Supplier"] = "string"
