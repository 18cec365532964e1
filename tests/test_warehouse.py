"""All-or-nothing loads, idempotent reloads, run logging and restarts.

The source rows are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from ordersmith import schemas as S
from ordersmith.plans import etl
from ordersmith.session import new_work_dir
from ordersmith.sources.raw import SourceSpec
from ordersmith.sources.warehouse import RunIdError, Warehouse
from tests.conftest import text_frame


class Stop(BaseException):
    """Simulates the process being killed: bypasses every handler."""


def _clock():
    t = [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)]

    def tick():
        t[0] += dt.timedelta(seconds=1)
        return t[0]

    return tick


def _write_sources(spark, customers, orders, rates) -> dict[str, SourceSpec]:
    folder = new_work_dir(spark, "sources")
    text_frame(spark, ["_src_seq", "customer_id", "full_name", "email", "phone", "signup_date"], customers,
               {"_src_seq": "bigint"}).write.parquet(f"{folder}/raw_customers.parquet")
    text_frame(spark, ["_src_seq", "order_id", "customer_id", "order_date", "total_amount", "currency", "status"], orders,
               {"_src_seq": "bigint"}).write.parquet(f"{folder}/raw_orders.parquet")
    text_frame(spark, ["date", "currency", "rate_to_usd"], rates).write.parquet(f"{folder}/exchange_rates.parquet")
    return {n: SourceSpec(f"{folder}/{n}.parquet") for n in S.RAW_SOURCES}


@pytest.fixture()
def small_sources(spark):
    return _write_sources(
        spark,
        [(0, "1", "Ann", "A@X.COM", "555", "2023-01-01"), (1, "2", "Bo", None, None, "2023-01-05")],
        [
            (0, "1", "1", "2023-01-02", "10", "USD", "COMPLETED"),
            (1, "2", "2", "2023-01-02", "20", "eur", "PENDING"),
            (2, "3", "99", "2023-01-02", "5", "USD", None),
            (3, "X", "1", "2023-01-02", "5", "USD", None),
        ],
        [("2023-01-02", "EUR", "1.5")],
    )


def _contents(wh: Warehouse):
    dim = sorted(tuple(r) for r in wh.dim_customers().collect())
    facts = sorted(tuple(r) for r in wh.fct_orders().collect())
    return dim, facts


def test_reload_is_idempotent_and_audit_grows(spark, small_sources):
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    clock = _clock()
    first = etl.etl_run(wh, small_sources, run_id="run-1", clock=clock)
    assert (first.customers_upserted, first.orders_upserted, first.rejected_orders) == (2, 2, 2)
    before = _contents(wh)
    etl.etl_run(wh, small_sources, run_id="run-2", clock=clock)
    assert _contents(wh) == before
    assert wh.quarantine().count() == 4
    log = {r["run_id"]: r for r in wh.run_log().collect()}
    assert {k: v["status"] for k, v in log.items()} == {"run-1": "success", "run-2": "success"}
    assert log["run-1"]["source_orders"] == 4 and log["run-1"]["rejected_orders"] == 2
    facts = {r["order_id"]: r for r in wh.fct_orders().collect()}
    assert facts[2]["usd_amount"] == 30.0 and facts[2]["currency"] == "EUR"


def test_used_run_id_is_refused_before_writing(spark, small_sources):
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    etl.etl_run(wh, small_sources, run_id="run-1", clock=_clock())
    with pytest.raises(RunIdError):
        etl.etl_run(wh, small_sources, run_id="run-1", clock=_clock())
    assert wh.run_log().count() == 1


def test_orphans_are_listed_until_the_log_row_is_full(spark):
    """More unknown customers than the message holds: it is cut at 2,000 characters, the findings have all."""
    ids = [70_000 + 3 * i for i in range(700)]
    sources = _write_sources(
        spark,
        [(0, "70000", "Known", None, None, "2022-05-01")],
        [(i, str(i + 1), str(c), "2022-05-02", "3", "USD", None) for i, c in enumerate(reversed(ids))],
        [],
    )
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    with pytest.raises(etl.LoadRefusedError):
        etl.etl_run(wh, sources, run_id="unknown", clock=_clock(), check_known_customers=False)
    assert wh.fct_orders().count() == 0 and wh.quarantine().count() == 0
    row = wh.run_log().collect()[0]
    expected = "Refusing to load orders for missing customers: [" + ", ".join(map(str, ids[1:]))
    assert (row["status"], row["source_orders"], row["error_message"]) == ("failed", 700, expected[:2000])
    found = spark.read.parquet(f"{wh.root}/_findings/run_id=unknown")
    assert sorted(r[0] for r in found.select("customer_id").collect()) == ids[1:]


@pytest.mark.parametrize("seconds", [0, -5])
def test_the_later_commit_is_published_whatever_the_clock_says(spark, small_sources, seconds):
    """The clock stands still or runs backwards between two runs."""
    now = [dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)]

    def clock():
        now[0] += dt.timedelta(seconds=seconds)
        return now[0]

    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    etl.etl_run(wh, small_sources, run_id="z-first", clock=clock)
    before = wh.at_latest()
    etl.etl_run(wh, small_sources, run_id="a-second", clock=clock)
    assert wh.published_run() == "a-second"
    # A reader that started before the second commit keeps seeing the first run only.
    assert before.published_run() == "z-first"
    assert before.quarantine().count() == 2 and wh.quarantine().count() == 4
    assert [r["run_id"] for r in before.run_log().collect()] == ["z-first"]


def test_an_error_after_the_commit_is_no_failed_load(spark, small_sources):
    def fail(step):
        if step == "etl_run_log":
            raise OSError("progress report lost")

    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    with pytest.raises(OSError):
        etl.etl_run(wh, small_sources, run_id="r", clock=_clock(), after_step=fail)
    assert [r["status"] for r in wh.run_log().collect()] == ["success"] and wh.published_run() == "r"


def test_repeated_rate_keys_fail_the_run(spark):
    sources = _write_sources(
        spark,
        [(0, "1", "Ann", None, None, "2023-01-01")],
        [(0, "1", "1", "2023-01-02", "10", "EUR", None)],
        [("2023-01-02", "EUR", "1.1"), ("2023-01-02", "eur ", "1.1")],
    )
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    with pytest.raises(ValueError, match="Duplicate exchange-rate keys"):
        etl.etl_run(wh, sources, run_id="r", clock=_clock())
    assert [r["status"] for r in wh.run_log().collect()] == ["failed"]


def test_error_text_is_truncated(spark):
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    row = etl.log_failure(wh, "r1", now, now, 3, 4, "é" * 2500).collect()[0]
    assert len(row["error_message"]) == 2000


@pytest.mark.parametrize("stop_after", ["dim_customers", "fct_orders", "etl_quarantine"])
def test_stopped_load_publishes_nothing_and_rerun_matches(spark, small_sources, stop_after):
    uninterrupted = Warehouse(spark, new_work_dir(spark, "wh"))
    etl.etl_run(uninterrupted, small_sources, run_id="ok", clock=_clock())

    wh = Warehouse(spark, new_work_dir(spark, "wh"))

    def stop(step):
        if step == stop_after:
            raise Stop()

    with pytest.raises(Stop):
        etl.etl_run(wh, small_sources, run_id="stopped", clock=_clock(), after_step=stop)
    assert wh.published_run() is None
    assert wh.dim_customers().count() == 0 and wh.quarantine().count() == 0
    summary = etl.etl_run(wh, small_sources, run_id=str(uuid.uuid4()), clock=_clock())
    assert summary.orders_upserted == 2
    assert _contents(wh) == _contents(uninterrupted)
    assert sorted(r["record_key"] for r in wh.quarantine().collect()) == sorted(
        r["record_key"] for r in uninterrupted.quarantine().collect()
    )


def test_upsert_overwrites_matches_and_keeps_the_rest(spark):
    from ordersmith.operators.upserts import upsert

    target = spark.createDataFrame(
        [(1, "old", "o@x", None, None), (1, "old2", "o@x", None, None), (3, "keep", None, None, None)],
        S.DIM_CUSTOMERS_SCHEMA,
    )
    batch = spark.createDataFrame([(1, None, "new@x", "5", dt.date(2020, 1, 1)), (2, "ins", None, None, None)],
                                  S.DIM_CUSTOMERS_SCHEMA)
    merged = sorted(tuple(r) for r in upsert(target, batch, "customer_id", S.DIM_CUSTOMERS).collect())
    assert merged == [(1, None, "new@x", "5", dt.date(2020, 1, 1)), (2, "ins", None, None, None), (3, "keep", None, None, None)]
    again = sorted(tuple(r) for r in upsert(upsert(target, batch, "customer_id", S.DIM_CUSTOMERS), batch,
                                            "customer_id", S.DIM_CUSTOMERS).collect())
    assert again == merged


def test_batch_without_status_keeps_stored_status(spark):
    from ordersmith.operators.upserts import upsert

    d = dt.date(2023, 1, 1)
    target = spark.createDataFrame([(1, 1, d, 5.0, "USD", "SHIPPED", 1.0, 5.0)], S.FCT_ORDERS_SCHEMA)
    batch = spark.createDataFrame([(1, 1, d, 7.0, "USD", 1.0, 7.0), (2, 1, d, 3.0, "USD", 1.0, 3.0)],
                                  "order_id bigint, customer_id bigint, order_date date, total_amount double, "
                                  "currency string, exchange_rate_used double, usd_amount double")
    out = {r["order_id"]: r for r in upsert(target, batch, "order_id", S.FCT_ORDERS).collect()}
    assert out[1]["status"] == "SHIPPED" and out[1]["total_amount"] == 7.0 and out[2]["status"] is None


def test_change_preview_counts(spark):
    from ordersmith.operators.upserts import change_counts

    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None), (4, "x")], "k bigint, v string")
    batch = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (5, "n")], "k bigint, v string")
    out = [(r["change_kind"], r["n"]) for r in change_counts(target, batch, "k", ["v"]).collect()]
    assert out == [("insert", 1), ("update", 1), ("unchanged", 2), ("keep", 1)]


def test_csv_sources_without_sequence_column(spark):
    folder = new_work_dir(spark, "csv-sources")
    # Made-up extract rows for the test, written as CSV text without a sequence column.
    spark.createDataFrame([("1", "Ann", " A@X.COM", "+1 555", "2023-01-01"), ("1.0", "Ann B", None, None, "2023-02-01")],
                          "customer_id string, full_name string, email string, phone string, signup_date string") \
        .write.option("header", "true").csv(f"{folder}/customers")
    spark.createDataFrame([("007", "1", "2023-03-01", "12.50", " usd", "COMPLETED"), ("8", "2", "2023-03-01", "1", "USD", None)],
                          "order_id string, customer_id string, order_date string, total_amount string, currency string, "
                          "status string").write.option("header", "true").csv(f"{folder}/orders")
    spark.createDataFrame([("2023-03-01", "EUR", "1.1")], "date string, currency string, rate_to_usd string") \
        .write.option("header", "true").csv(f"{folder}/rates")
    specs = {
        S.RAW_CUSTOMERS: SourceSpec(f"{folder}/customers", "csv"),
        S.RAW_ORDERS: SourceSpec(f"{folder}/orders", "csv"),
        S.EXCHANGE_RATES: SourceSpec(f"{folder}/rates", "csv"),
    }
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    summary = etl.etl_run(wh, specs, run_id="csv-1", clock=_clock())
    assert (summary.customers_upserted, summary.orders_upserted, summary.rejected_orders) == (1, 1, 1)
    dim = wh.dim_customers().collect()
    assert [(r["customer_id"], r["full_name"], r["email"]) for r in dim] == [(1, "Ann B", "unknown@domain.com")]
    fact = wh.fct_orders().collect()[0]
    assert (fact["order_id"], fact["currency"], fact["usd_amount"]) == (7, "USD", 12.5)
    assert [r["record_key"] for r in wh.quarantine().collect()] == ["8"]


def test_failed_run_reports_no_row_and_logs_failure(spark, odd):
    from ordersmith.plans import queries as Q

    # The odd tables repeat usable exchange-rate keys, so the run must fail before loading.
    assert Q.etl_run(spark, odd).count() == 0
    wh = Warehouse(spark, new_work_dir(spark, "wh"), odd)
    with pytest.raises(ValueError, match="Duplicate exchange-rate keys"):
        etl.etl_run(wh, {n: SourceSpec(f"{odd}/{n}.parquet") for n in S.RAW_SOURCES}, run_id="odd-1")
    failed = wh.written_run_log().collect()
    assert [(r["run_id"], r["status"], r["orders_upserted"]) for r in failed] == [("odd-1", "failed", 0)]
    assert failed[0]["source_orders"] == spark.read.parquet(f"{odd}/raw_orders.parquet").count()
    assert wh.published_run() is None


def test_source_without_status_keeps_stored_statuses(spark):
    folder = new_work_dir(spark, "no-status")
    text_frame(spark, ["_src_seq", "customer_id", "full_name", "email", "phone", "signup_date"],
               [(0, "1", "Ann", None, None, "2023-01-01")], {"_src_seq": "bigint"}).write.parquet(f"{folder}/raw_customers.parquet")
    text_frame(spark, ["_src_seq", "order_id", "customer_id", "order_date", "total_amount", "currency"],
               [(0, "5", "1", "2023-01-02", "9", "USD"), (1, "6", "1", "2023-01-02", "3", "USD")],
               {"_src_seq": "bigint"}).write.parquet(f"{folder}/raw_orders.parquet")
    text_frame(spark, ["date", "currency", "rate_to_usd"], []).write.parquet(f"{folder}/exchange_rates.parquet")
    d = dt.date(2023, 1, 2)
    spark.createDataFrame([(5, 1, d, 1.0, "USD", "SHIPPED", 1.0, 1.0)], S.FCT_ORDERS_SCHEMA).write.parquet(f"{folder}/fct_orders.parquet")
    wh = Warehouse(spark, new_work_dir(spark, "wh"), folder)
    etl.etl_run(wh, {n: SourceSpec(f"{folder}/{n}.parquet") for n in S.RAW_SOURCES}, run_id="r1", clock=_clock())
    facts = {r["order_id"]: (r["total_amount"], r["status"]) for r in wh.fct_orders().collect()}
    assert facts == {5: (9.0, "SHIPPED"), 6: (3.0, None)}


def test_published_report_equals_recomputation(spark, small_sources):
    from ordersmith.operators.reports import clv_report

    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    assert wh.clv_report() is None
    etl.etl_run(wh, small_sources, run_id="run-1", clock=_clock())
    stored = sorted(tuple(r) for r in wh.clv_report().collect())
    assert stored == sorted(tuple(r) for r in clv_report(wh.dim_customers(), wh.fct_orders()).collect())
    assert stored == [(1, "Ann", 1, 10.0, "2023-01"), (2, "Bo", 0, 0.0, "2023-01")]


def test_batch_with_nulls_in_not_null_columns_is_refused(spark):
    from ordersmith.plans.etl import Batch, LoadRefusedError, atomic_load

    # Made-up staged batch whose valid order has no currency, which the facts forbid.
    classified = spark.createDataFrame(
        [(1, "1", "1", "2023-01-01", "5", None, None, 1, 1, dt.date(2023, 1, 1), 5.0, None, None, None)],
        "_src_seq bigint, order_id string, customer_id string, order_date string, total_amount string, currency string, "
        "status string, _oid bigint, _cid bigint, _day date, _amount double, _cur string, _rate double, rejection_reason string",
    )
    customers = spark.createDataFrame([(1, "A", None, None, None)], S.DIM_CUSTOMERS_SCHEMA)
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    with pytest.raises(LoadRefusedError, match="currency=1"):
        atomic_load(wh, Batch(customers, classified), "r-null", now, 1, 1)
    assert [r["status"] for r in wh.run_log().collect()] == ["failed"] and wh.published_run() is None
