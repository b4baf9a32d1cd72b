"""Typing raw text by hints and rescuing what does not fit."""

import json

from pyspark.sql import functions as F

from apledger.feeds import INVOICES
from apledger.functions.hints import WIDTHS, apply_hints, narrowest_type, value_width
from apledger.sources.tables import staged_view


def test_int_and_double_rules(spark):
    rows = [(" 17", "1,234.50", "3"), ("17a", "12.50 USD", "3.0"), ("x", " -736.02", "+4"), ("", "1e3", " "),
            (None, None, None), ("99999999999", ".5", "-0"), ("1.7e1", "5.", "007")]
    df = spark.createDataFrame(rows, "SupplierID string, InvoiceAmount string, Quantity string")
    out = apply_hints(df, {"SupplierID": "int", "InvoiceAmount": "double", "Quantity": "int"}).collect()
    assert [r.SupplierID for r in out] == [17, None, None, None, None, None, None]
    assert [r.InvoiceAmount for r in out] == [None, None, -736.02, 1000.0, None, None, None]
    assert [r.Quantity for r in out] == [3, None, 4, None, None, 0, 7]
    rescued = [json.loads(r._rescued_data) if r._rescued_data else None for r in out]
    assert rescued[0] == {"InvoiceAmount": "1,234.50"}
    assert rescued[1] == {"SupplierID": "17a", "InvoiceAmount": "12.50 USD", "Quantity": "3.0"}
    assert rescued[2] == {"SupplierID": "x"}
    assert rescued[3] is None          # empty and blank values are NULL, not rescued
    assert rescued[4] is None
    assert rescued[5] == {"SupplierID": "99999999999", "InvoiceAmount": ".5"}
    assert rescued[6] == {"SupplierID": "1.7e1", "InvoiceAmount": "5."}


def test_narrowest_type(spark):
    df = spark.createDataFrame([("1", "1", "1.5", "a", None), (" 2 ", "3000000000", "2", "1", ""),
                                (None, "", None, None, None)], "a string, b string, c string, d string, e string")
    assert narrowest_type(df, ["a", "b", "c", "d", "e"]) == {"a": "int", "b": "bigint", "c": "double",
                                                            "d": "string", "e": None}


def test_narrowest_type_of_values_at_the_edges(spark):
    columns = {"largest int": ["2147483647", "\u00a0-5\n"], "over int": ["2147483648", "1"], "over bigint": ["9223372036854775808"],
               "exponent": ["1e5", "7"], "no fraction": ["5."], "blank": [" ", "\t", None], "inner space": ["1 2"], "letters": ["3", "e"]}
    found = {name: narrowest_type(spark.createDataFrame([(v,) for v in values], "v string"), ["v"])["v"] for name, values in columns.items()}
    assert found == {"largest int": "int", "over int": "bigint", "over bigint": "double", "exponent": "double", "no fraction": "string",
                     "blank": None, "inner space": "string", "letters": "string"}


def test_every_value_has_a_width(spark):
    df = spark.createDataFrame([("1", "x", "2.5")], "a string, b string, c string")
    widths = df.select(*[value_width(F.col(c)).alias(c) for c in df.columns]).first()
    assert [WIDTHS[w] for w in widths] == ["int", "string", "double"]


def test_staged_view_orders_columns_and_infers_extra(spark):
    cols = list(INVOICES.columns) + ["TaxAmount", "file_id"]
    row = ["INV-1", "01/05/2025", "2/4/25", None, "1", "IT services", "cc-1", "100.10", "usd", "po-1",
           "2", "50.0", "50.05", " 3.5", 7]
    df = spark.createDataFrame([tuple(row)], ", ".join(f"{c} string" for c in cols[:-1]) + ", file_id bigint")
    out = staged_view(df, INVOICES)
    assert out.columns == list(INVOICES.columns) + ["TaxAmount", "_rescued_data", "file_id"]
    assert dict(out.dtypes)["TaxAmount"] == "double"
    r = out.first()
    assert (r.SupplierID, r.Quantity, r.InvoiceAmount, r.TaxAmount) == (1, 2, 100.1, 3.5)


def test_types_known_to_be_needed_never_change_the_result(spark):
    df = spark.createDataFrame([("1", "2.5", "x", None, "7"), ("2", "3", "4", " ", "1.5")], "a string, b string, c string, d string, e string")
    known = narrowest_type(df.limit(1), df.columns)
    assert narrowest_type(df, df.columns, known) == narrowest_type(df, df.columns) == {"a": "int", "b": "double", "c": "string", "d": None, "e": "double"}
