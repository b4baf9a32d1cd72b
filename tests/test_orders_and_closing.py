"""Purchase orders and month-end close against plain recomputations; all invoices are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from apledger.operators import closing, lineage, orders

D = dt.date
SILVER = ("invoice_id string, invoice_date date, paid_date date, supplier_id int, invoice_amount double, poid string, month string, "
          "currency string, file_id bigint")


def cents(x):
    return round(x + 1e-9, 2)


def made_up(seed, count=600):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        date = rng.choice([None, D(2023, 1, 1) + dt.timedelta(rng.randrange(500))])
        paid = date and rng.choice([None, date + dt.timedelta(rng.randrange(-20, 90))])
        poid = rng.choice(["PO-HOT", "PO-HOT", f"PO-{rng.randrange(60)}", None, ""])
        rows.append((rng.choice([None, "", f"INV-{rng.randrange(count)}"]) if rng.random() < 0.1 else f"INV-{rng.randrange(count)}", date, paid,
                     rng.choice([None, 1, 2, 3]), rng.choice([None, rng.randrange(-5000, 50000) / 100]), poid, date and f"{date:%Y-%m}",
                     rng.choice([None, "", "USD", "EUR"]), rng.randrange(1, 9)))
    files = [(i, f"f{i}", dt.datetime(2023, 1, 1) + dt.timedelta(60 * (i // 2))) for i in range(1, 9)]
    return rows + rows[:40], files


@pytest.fixture(scope="module", params=[1, 2])
def invoices(request, spark):
    rows, files = made_up(request.param)
    return rows, files, spark.createDataFrame(rows, SILVER), spark.createDataFrame(files, "file_id bigint, path string, arrived_at timestamp_ntz")


def canonically(rows, files):
    """Each numbered invoice once, from its latest file, greatest values first; the others as they are."""
    arrived, versions = {f[0]: (f[2], f[0]) for f in files}, defaultdict(list)
    for r in rows:
        if r[0]:
            versions[r[0]].append(r)
    found = []
    for group in versions.values():
        last = max(arrived[r[-1]] for r in group)
        columns = zip(*(r for r in group if arrived[r[-1]] == last))
        found.append(tuple(max((v for v in c if v is not None), default=None) for c in columns))
    return found + [r for r in rows if not r[0]]


def ordering(rows):
    return sorted(rows, key=repr)


def test_canonical_invoices(invoices):
    rows, files, silver, manifest = invoices
    found = lineage.canonical_invoices(silver, manifest)
    assert found.columns == silver.columns and ordering(map(tuple, found.collect())) == ordering(canonically(rows, files))
    again = silver.union(silver.where("invoice_id != ''"))
    assert ordering(map(tuple, lineage.canonical_invoices(again, manifest).collect())) == ordering(canonically(rows, files))


def order_lines(spark):
    lines = [(1, " po-hot ", D(2023, 1, 2), 10, 100.0), (2, "PO-HOT", None, 2, None), (3, None, D(2023, 1, 1), 1, 1.0), (4, " ", None, 1, 1.0)]
    lines += [(10 + i, f"po-{i}", D(2022, 5, 1 + i % 20), i % 7, 150.25) for i in range(80) if i % 9]
    return lines, spark.createDataFrame(lines, "order_line_id bigint, POID string, OrderDate date, Quantity bigint, UnitPrice double")


def ordered(lines):
    found = defaultdict(float)
    for _, poid, _, quantity, price in lines:
        if poid and poid.strip(" "):
            found[poid.strip(" ").upper()] += quantity * price if price is not None else 0.0
    return found


def test_open_po_exposure(spark, invoices):
    rows, files, silver, manifest = invoices
    lines, table = order_lines(spark)
    invoiced = defaultdict(float)
    for r in canonically(rows, files):
        invoiced[r[5]] += r[4] or 0.0
    found = {r.poid: r for r in orders.open_po_exposure(table, lineage.canonical_invoices(silver, manifest)).collect()}
    assert set(found) == set(ordered(lines)) and found["PO-HOT"].first_ordered == D(2023, 1, 2)
    for poid, value in ordered(lines).items():
        assert (found[poid].ordered_value, found[poid].invoiced_value) == pytest.approx((value, invoiced[poid]), abs=0.006)
        assert found[poid].open_value == pytest.approx(max(0.0, value - invoiced[poid]), abs=0.006)


def test_po_invoice_match_with_one_order_holding_many_invoices(spark, invoices):
    rows, files, silver, manifest = invoices
    lines, table = order_lines(spark)
    once, value = [r for r in canonically(rows, files) if r[0]], ordered(lines)
    expected, billed = {}, defaultdict(float)
    for r in sorted(once, key=lambda r: (r[1] is None, r[1] or D(1, 1, 1), r[0])):
        if not r[5]:
            expected[r[0]] = (None, None, None, "no_order")
            continue
        billed[r[5]] += r[4] or 0.0
        total = cents(billed[r[5]])
        status = "unknown_order" if r[5] not in value else "over_ordered" if total > cents(value[r[5]]) else "covered"
        expected[r[0]] = (r[5], cents(value[r[5]]) if r[5] in value else None, total, status)
    found = orders.po_invoice_match(table, lineage.canonical_invoices(silver, manifest).where("invoice_id != ''")).collect()
    assert len(found) == len(expected) and {r.status for r in found} == {"no_order", "unknown_order", "over_ordered", "covered"}
    for r in found:
        poid, ordered_value, total, status = expected[r.invoice_id]
        assert (r.poid, r.status) == (poid, status)
        assert (r.ordered_value, r.billed_to_date) == (pytest.approx(ordered_value, abs=1e-6), pytest.approx(total, abs=1e-6)), r


def test_po_invoice_match_reads_invoices_once(spark, invoices, scratch):
    invoices[2].write.parquet(f"{scratch}/invoices")
    found = orders.po_invoice_match(order_lines(spark)[1], spark.read.parquet(f"{scratch}/invoices"))
    assert not [f for f in found.inputFiles() if "/invoices/" in f] and found.count() == invoices[2].count()


def test_payables_rollforward(invoices):
    rows, files, silver, manifest = invoices
    once = [r for r in canonically(rows, files) if r[1]]
    found = closing.payables_rollforward(lineage.canonical_invoices(silver, manifest)).orderBy("month").collect()
    dates = [d for r in once for d in r[1:3] if d]
    months = [f"{y}-{m:02d}" for y in range(2022, 2026) for m in range(1, 13) if f"{min(dates):%Y-%m}" <= f"{y}-{m:02d}" <= f"{max(dates):%Y-%m}"]
    assert [r.month for r in found] == months
    before = 0.0
    for r in found:
        total = lambda i: sum(x[4] or 0.0 for x in once if x[i] and f"{x[i]:%Y-%m}" == r.month)
        assert (r.opening, r.invoiced, r.paid) == pytest.approx((before, total(1), total(2)), abs=0.006)
        assert r.closing == pytest.approx(r.opening + r.invoiced - r.paid, abs=0.011)
        before = r.closing
    assert before == pytest.approx(sum(r[4] or 0.0 for r in once if not r[2]), abs=0.006)


def test_variance_drivers_add_up(spark, invoices):
    rows, files, silver, manifest = invoices
    suppliers = spark.createDataFrame([(1, "A"), (1, "B"), (2, None), (None, "C")], "supplier_id int, supplier string")
    ledger = spark.createDataFrame([("2023-02", 10.0, 1), ("2023-02", 20.0, 7), ("2023-02", 25.0, 7), ("2023-02", 99.0, 6), ("2019-01", None, 1), (None, 5.0, 1)],
                                   "month string, gl_approved_spend double, file_id bigint")
    found = {r.month: r for r in closing.ap_gl_variance_drivers(
        silver, lineage.canonical_invoices(silver, manifest), suppliers, ledger, manifest).collect()}
    once = canonically(rows, files)
    assert set(found) == {r[6] for r in rows} | {"2023-02", "2019-01"}
    for month, r in found.items():
        mine = [x for x in once if x[6] == month]
        add = lambda fits: sum(x[4] or 0.0 for x in mine if fits(x))
        foreign = lambda x: x[7] not in (None, "", "USD")
        actual = sum(x[4] or 0.0 for x in rows if x[6] == month)
        expected = (actual, actual - add(lambda x: True), add(foreign), add(lambda x: not foreign(x) and x[3] not in (1, 2)))
        assert (r.actual_spend, r.resent_amount, r.foreign_amount, r.orphan_amount) == pytest.approx(expected, abs=0.011)
        assert r.own_spend == pytest.approx(expected[0] - sum(expected[1:]), abs=0.02)
        assert r.unexplained == (pytest.approx(r.own_spend - 25.0, abs=0.006) if month == "2023-02" else None)


def test_accrual_ignores_files_that_arrive_later(spark):
    # Every month 100 arrives in time and 10 in each of the two following months.
    months = [D(2022 + m // 12, m % 12 + 1, 1) for m in range(30)]
    rows = [(f"{m:%Y-%m}", amount, 12 * m.year + m.month + late) for m in months for late, amount in ((0, 100.0), (1, 10.0), (2, 10.0))]
    files = spark.createDataFrame([(k, str(k), dt.datetime((k - 1) // 12, (k - 1) % 12 + 1, 28, 23)) for k in sorted({r[2] for r in rows})],
                                  "file_id bigint, path string, arrived_at timestamp_ntz")
    run = lambda rows: {r.month: r for r in closing.month_end_accrual(
        spark.createDataFrame(rows + [(None, 5.0, rows[0][2])], "month string, invoice_amount double, file_id bigint"), files).collect()}
    found = run(rows)
    assert found["2022-01"][1:] == (100.0, 100.0, 0.0, 120.0)
    assert [found[f"{m:%Y-%m}"].estimated_spend for m in months[3:]] == [120.0] * 27 and found["2023-05"].accrual == 20.0
    close = 12 * 2023 + 6
    other = run([r for r in rows if r[2] <= close] + [("2001-01", 1e6, close + 1), ("2023-03", -500.0, close + 2)])
    assert all(other[m].estimated_spend == r.estimated_spend for m, r in found.items() if m <= "2023-06")


def test_accruals_read_invoices_once(spark, scratch):
    files = spark.createDataFrame([(1, "f1", dt.datetime(2022, 2, 5))], "file_id bigint, path string, arrived_at timestamp_ntz")
    spark.createDataFrame([("2022-01", 10.0, 1)], "month string, invoice_amount double, file_id bigint").write.parquet(f"{scratch}/silver")
    found = closing.month_end_accrual(spark.read.parquet(f"{scratch}/silver"), files)
    assert found.inputFiles() == [] and found.first().final_spend == 10.0
