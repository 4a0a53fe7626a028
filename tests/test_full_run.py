"""The run from landing files to the star: its accounts, and going on after a stop at every step."""

from __future__ import annotations

import datetime as dt

import pytest

from brewfleet.feeds import BRONZE_TABLE, FEEDS
from brewfleet.plans.full_run import FullRun
from brewfleet.plans.warehouse import FACT_TABLE, LOG_TABLE, Lake
from builders import bronze, product, seeds


class Stopped(Exception):
    pass


class StoppingRun(FullRun):
    """Stops when a step has done its work but isn't recorded yet."""

    def __init__(self, *args, stop: str | None):
        super().__init__(*args)
        self.stop = stop

    def steps(self):
        def stopping(step):
            step()
            raise Stopped

        return [(name, (lambda s=step: stopping(s)) if name == self.stop else step) for name, step in super().steps()]


def test_accounts_and_stops(spark, tmp_folder):
    # Made-up deliveries: drinks with a repeated record, a bad machine, no time and a repeated key.
    drinks = [product(), product(), product(machine="x"), product(ts="never"), product(ext_time="9"), product(machine="8")]
    name = f"2024-{FEEDS['rinse'].kind}.dat"
    lines = [(name, 1, "machine_id;timestamp;rinse_type"), (name, 2, "7;2024-01-05 10:00:00;1"), (name, 3, "7;;1"), (name, 4, "7")]
    tables = {BRONZE_TABLE[f]: bronze(spark, f, drinks if f == "product" else []) for f in FEEDS} | {
        "landing_files": spark.createDataFrame([(name, 99, dt.datetime(2024, 6, 1))],
                                               "file_path string, size_bytes long, modified_at timestamp_ntz"),
        "landing_lines": spark.createDataFrame(lines, "file_path string, line_no int, line string"),
        "processed_files": spark.createDataFrame([], "file_name string"),
        "machine_changes": spark.createDataFrame([(7, "Lobby", "2024-01-01")],
                                                 "machine_id int, machine_name string, changed_at string"),
        "code_seeds": seeds(spark),
    }
    expected = {"product": (0, 6, 1, 1, 4, 1, 1, 2, 2), "rinse": (2, 2, 0, 0, 2, 1, 0, 1, 1),
                "cleaning": (0,) * 9, "info": (0,) * 9}

    def accounts(run):
        return {r["feed"]: tuple(r)[1:] for r in run.account().collect()}

    lake = Lake(spark, tmp_folder)
    args = (tables.__getitem__, "first", "2024-07-01")
    names = [step for step, _ in FullRun(lake, *args).steps()]
    for step in names:
        with pytest.raises(Stopped):
            StoppingRun(Lake(spark, tmp_folder), *args, stop=step).run()
    run = FullRun(Lake(spark, tmp_folder), *args)
    assert run.run() == names[-1:]
    assert accounts(run) == expected
    ids = {f: {r[0] for r in run.lake.read(LOG_TABLE[f]).select("log_id").collect()} for f in FEEDS}

    again = FullRun(Lake(spark, tmp_folder), tables.__getitem__, "second", "2024-07-02")
    assert again.run() == names
    assert accounts(again) == {f: (0, *counts[1:]) for f, counts in expected.items()}
    assert ids == {f: {r[0] for r in again.lake.read(LOG_TABLE[f]).select("log_id").collect()} for f in FEEDS}
    assert again.lake.count(FACT_TABLE["product"]) == 2
