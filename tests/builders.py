"""Small input tables built inside tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brewfleet.feeds import FEEDS


def bronze(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    """A bronze table of one feed; unspecified fields are NULL."""
    cols = list(FEEDS[feed].raw_columns)
    data = []
    for r in rows:
        data.append(tuple(r.get(c) for c in cols)
                    + (r.get("source_file", "f1.dat"), r.get("ingest_date", dt.date(2024, 3, 1))))
    schema = ", ".join(f"{c} string" for c in cols) + ", source_file string, ingest_date date"
    return spark.createDataFrame(data, schema)


def product(machine="7", ts="2024-01-05 10:00:05", prod_type="3", water="100", **kw) -> dict:
    base = {"machine_id": machine, "timestamp": ts, "prod_type": prod_type, "water_qnty": water,
            "ext_time": "20.5", "water_temp": "92", "boiler_temp": "120", "press_final": "1.5",
            "stopped": "0", "double_prod": "0", "bean_hopper": "1", "outlet_side": "0"}
    base.update(kw)
    return base


def seeds(spark: SparkSession) -> DataFrame:
    rows = [("product_type", c, f"P{c}", f"drink {c}") for c in range(0, 21)] + [
        ("product_type", 255, "Undefined", "undefined")]
    rows += [("bean_hopper", c, f"H{c}", None) for c in (0, 1, 2, 3, 255)]
    rows += [("outlet_side", c, f"O{c}", None) for c in (0, 1)]
    rows += [("stopped", c, f"S{c}", None) for c in (0, 1, 2, 3)]
    rows += [("powder_status", c, f"W{c}", None) for c in range(5)]
    rows += [("tabs_status", c, f"T{c}", None) for c in range(8)]
    rows += [("detergent_status", c, f"D{c}", None) for c in range(10)]
    rows += [("rinse_type", c, f"R{c}", None) for c in list(range(8)) + [255]]
    rows += [("rinse_status", c, f"RS{c}", None) for c in range(7)]
    rows += [("nozzle_status", c, f"N{c}", None) for c in list(range(7)) + [255]]
    return spark.createDataFrame(rows, "list_name string, code int, label string, description string")
