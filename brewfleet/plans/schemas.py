"""Declared schemas of every stored table, taken from the jobs' own plans.

The schemas come from analysing the DataFrame plans (nothing runs), so the
tables created empty before a first load always match what the loads write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from brewfleet.operators import facts
from brewfleet.plans.star import ALL_FEEDS, Star
from brewfleet.plans.warehouse import FACT_TABLE, LOG_TABLE, dated


def declared_schemas(spark: SparkSession, data_dir: str) -> dict[str, StructType]:
    s = Star(spark, data_dir)
    out: dict[str, StructType] = {}
    for f in ALL_FEEDS:
        out[f"bronze_{f}"] = s.bronze(f).schema
    for f in ALL_FEEDS:
        out[f"silver_{f}"] = s.silver(f).schema
    out["machine_names"] = s.machine_names().schema
    for f in ALL_FEEDS:
        out[LOG_TABLE[f]] = dated(f, s.log(f)).schema
    out["dim_machine"] = s.dim_machine().schema
    out["dim_date"] = s.dim_date().schema
    out["dim_time"] = s.dim_time().schema
    out["dim_code"] = s.members().schema
    for f, build in (("product", facts.fact_product), ("rinse", facts.fact_rinse), ("cleaning", facts.fact_cleaning)):
        out[FACT_TABLE[f]] = build(s.log(f), s.members()).schema
    out[FACT_TABLE["info"]] = facts.fact_info(s.log("info")).schema
    return out
