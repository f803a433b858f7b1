"""The footer-based storage report counts exactly the rows each current table holds."""

from wattline.operators import reports
from wattline.plans import jobs, loading, model_build
from wattline.sources import footers
from wattline.sources.store import TableStore


def test_store_report_rows_match_tables(spark, sf0001, scratch):
    store = TableStore(spark, f"{scratch}/store")
    r = jobs.readings(spark, sf0001)
    loading.load_store_readings(r, store)
    model_build.build_gap_filled_series(r, store, "2014-03-02 02:00:00")
    model_build.compact_series_table(store)  # a second version of the series table
    report = {(x.database, x.table_name): x for x in
              reports.storage_report(footers.store_parts(spark, store), ("",)).collect()}
    for (db, name), row in report.items():
        assert row.rows == store.read(db, name).count(), (db, name)
        assert row.bytes_size > 0 and 0 < row.compression_ratio <= 1.5
    assert ("main", "timeseries") in report
    parts = footers.store_parts(spark, store)
    assert parts.where("table_name = 'timeseries' and not active").count() > 0
