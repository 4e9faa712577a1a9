"""Archive listing, safe extraction, stock-file discovery, by-name and
by-position CSV parsing, and the CSV round trip of the bar table."""

import csv
import io
import os
import zipfile


def _line(date, base, n_fields=59):
    vals = [date] + [f"{base + i * 0.5:.2f}" for i in range(n_fields - 1)]
    return ",".join(vals)


def _evil_bytes():
    """A ZIP made up for the test whose only member escapes its folder."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("../escape.csv", "date,open\n2020-01-02 09:30:00,1.0\n")
    return buf.getvalue()


def test_tickers_lose_all_surrounding_white_space(spark):
    from tickloom.sources.ticks import normalized_symbol

    row = spark.createDataFrame([("\t ab c\n",)], "symbol string").select(normalized_symbol("symbol")).first()
    assert row[0] == "AB C"


def test_feature_table_replaces_the_one_at_its_path(spark, sf_tiny, scratch):
    from tickloom.plans.features import slot_names, stored_feature_table

    path = os.path.join(scratch, "features")
    first = stored_feature_table(spark, sf_tiny, path).count()
    again = stored_feature_table(spark, sf_tiny, path)
    assert again.count() == first and len(slot_names(spark.read.parquet(path))) == 57
