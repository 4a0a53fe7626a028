"""Declarative specs of the four telemetry feeds.

A feed spec lists the raw columns in file order and, per silver column, the
rule that types it.  One generic code path (``operators.cleanse``) applies
any spec, so a new feed is a new spec rather than a new script.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewfleet.functions import values as V


@dataclass(frozen=True)
class Rule:
    """How one raw column becomes one or two typed silver columns.

    kind: 'ts', 'int' (boolean or truncated number), 'dec2', 'ranged',
    'sentinel', 'strict', 'pair' or 'text'.
    """

    raw: str
    kind: str
    lo: int = V.INT_MIN
    hi: int = V.INT_MAX
    sql_type: str = "int"
    sentinel: int | None = None

    @property
    def outputs(self) -> list[str]:
        if self.kind == "pair":
            return [f"{self.raw}_1", f"{self.raw}_2"]
        return [self.raw]

    def plain(self, c: Column) -> Column:
        """The typed value of a raw text that is plain and accepted, else NULL (see ``typed``)."""
        if self.kind == "ts":
            return V.plain_timestamp(c)
        if self.kind == "dec2":
            return V.plain_rounded_2(c)
        if self.kind in ("text", "pair"):
            return F.lit(None).cast("string")
        v = V.plain_int(c)
        if self.kind == "sentinel":
            return F.nullif(v, F.lit(self.sentinel))
        return v if self.kind == "int" else F.when(v.between(self.lo, self.hi), v)

    def prepared(self, c: Column) -> list[Column]:
        """Helper columns computed once from the cleaned text c (see ``typed``)."""
        if self.kind in ("int", "dec2", "ranged", "sentinel"):
            return [V.number_double(c).alias(f"_d_{self.raw}")]
        if self.kind == "pair":
            n, a, b = V.pair_split(c)
            return [n.alias(f"_pn_{self.raw}"), a.alias(f"_pa_{self.raw}"), b.alias(f"_pb_{self.raw}")]
        return []

    def _pair(self) -> tuple[Column, Column]:
        r = self.raw
        return V.pair_parts(F.col(f"_pn_{r}"), F.col(f"_pa_{r}"), F.col(f"_pb_{r}"))

    def typed(self) -> list[Column]:
        """Typed silver column(s): the plain value ``_p_<raw>``, else from the cleaned text ``_c_<raw>`` and its helpers."""
        k = self.kind
        c = F.col(f"_c_{self.raw}")
        d = F.col(f"_d_{self.raw}")
        if k == "ts":
            out = V.parse_timestamp(c)
        elif k == "int":
            out = V.boolean_or_int(c, d)
        elif k == "dec2":
            out = V.rounded_2(c, d)
        elif k == "ranged":
            v = V.truncated_int(c, d=d)
            out = F.when(v.between(self.lo, self.hi), v)
        elif k == "sentinel":
            out = F.nullif(V.truncated_int(c, d=d), F.lit(self.sentinel))
        elif k == "strict":
            out = V.strict_int(c, self.lo, self.hi)
        elif k == "pair":
            a, b = self._pair()
            return [a.alias(f"{self.raw}_1"), b.alias(f"{self.raw}_2")]
        else:
            out = c
        if k != "text":
            out = F.coalesce(F.col(f"_p_{self.raw}"), out).cast(self.sql_type)
        return [out.alias(self.raw)]

    def warning(self) -> Column | None:
        """Reason text when the cleaned value ``_c_<raw>`` is rejected, else NULL (as for plain values)."""
        k = self.kind
        c = F.col(f"_c_{self.raw}")
        d = F.col(f"_d_{self.raw}")
        filled = c.isNotNull() & (c != "")
        if k == "text":
            return None
        if k == "ts":
            return F.when(filled & V.parse_timestamp(c).isNull(), F.lit("bad_datetime"))
        if k == "pair":
            a, b = self._pair()
            return F.when(filled & (a.isNull() | b.isNull()), F.lit("bad_pair"))
        if k == "dec2":
            return F.when(filled & V.rounded_2(c, d).isNull(), F.lit("bad_number"))
        if k == "int":
            is_bool = F.lower(c).isin("true", "false")
            return F.when(filled & ~is_bool & d.isNull(), F.lit("bad_number")).when(
                filled & ~is_bool & V.truncated_int(c, d=d).isNull(), F.lit("out_of_range"))
        if k == "strict":
            return F.when(filled & ~c.rlike(V.INTEGER_RE), F.lit("bad_number")).when(
                filled & V.strict_int(c, self.lo, self.hi).isNull(), F.lit("out_of_range"))
        # 'ranged' and 'sentinel' both parse a truncated 32-bit number first.
        t = V.truncated_int(c, d=d)
        bad = F.when(filled & d.isNull(), F.lit("bad_number"))
        if k == "ranged":
            return bad.when(filled & (t.isNull() | ~t.between(self.lo, self.hi)),
                            F.lit("out_of_range"))
        return bad.when(filled & t.isNull(), F.lit("out_of_range"))


@dataclass(frozen=True)
class FeedSpec:
    name: str
    kind: str  # the file-name kind that routes a landing file to this feed
    raw_columns: tuple[str, ...]
    rules: tuple[Rule, ...]
    machine_lo: int
    machine_hi: int
    machine_mode: str  # 'bool_or_number', 'strict_stripped' or 'strict_cleaned'
    keep_single_quote: bool = False
    event_time: str = "timestamp"
    time_columns: tuple[str, ...] = ("timestamp",)
    code_columns: dict = field(default_factory=dict)

    def clean(self, c: Column) -> Column:
        return V.clean_text(c, keep_single_quote=self.keep_single_quote)

    def machine_id(self) -> Column:
        """The machine id by the feed's rule, NULL when the row must be dropped."""
        raw = F.col("machine_id")
        text = V.strip_ws(raw) if self.machine_mode == "strict_stripped" else self.clean(raw)
        other = (V.small_number(text) if self.machine_mode == "bool_or_number" else V.small_int(text)).cast("int")
        v = F.coalesce(V.plain_int(raw), other)
        return F.when(v.between(self.machine_lo, self.machine_hi), v)

    @property
    def silver_columns(self) -> list[str]:
        cols = ["machine_id"]
        for r in self.rules:
            cols.extend(r.outputs)
        return cols


def _ints(*names: str, kind: str = "int") -> list[Rule]:
    return [Rule(n, kind) for n in names]


PRODUCT = FeedSpec(
    name="product",
    kind="Product_History",
    raw_columns=(
        "machine_id", "timestamp", "press_before", "press_after", "press_final", "grind_time",
        "ext_time", "water_qnty", "water_temp", "prod_type", "double_prod", "bean_hopper",
        "outlet_side", "stopped", "milk_temp", "steam_pressure", "grind_adjust_left",
        "grind_adjust_right", "milk_time", "boiler_temp",
    ),
    rules=tuple(
        [Rule("timestamp", "ts", sql_type="timestamp_ntz")]
        + [Rule(n, "dec2", sql_type="double") for n in
           ("press_before", "press_after", "press_final", "grind_time", "ext_time")]
        + _ints("water_qnty", "water_temp", "prod_type", "double_prod", "bean_hopper",
                "outlet_side", "stopped", "milk_temp")
        + [Rule("steam_pressure", "dec2", sql_type="double")]
        + _ints("grind_adjust_left", "grind_adjust_right")
        + [Rule("milk_time", "dec2", sql_type="double"), Rule("boiler_temp", "int")]
    ),
    machine_lo=0,
    machine_hi=32767,
    machine_mode="bool_or_number",
    keep_single_quote=True,
)

RINSE = FeedSpec(
    name="rinse",
    kind="Rinse_History",
    raw_columns=(
        "machine_id", "timestamp", "rinse_type", "flow_rate_left", "flow_rate_right",
        "status_left", "status_right", "pump_pressure", "nozzle_flow_rate_left",
        "nozzle_flow_rate_right", "nozzle_status_left", "nozzle_status_right",
    ),
    rules=(
        Rule("timestamp", "ts", sql_type="timestamp_ntz"),
        Rule("rinse_type", "ranged", 0, 255),
        Rule("flow_rate_left", "sentinel", sentinel=65535),
        Rule("flow_rate_right", "sentinel", sentinel=65535),
        Rule("status_left", "ranged", 0, 6),
        Rule("status_right", "ranged", 0, 6),
        Rule("pump_pressure", "ranged", 0, 1000),
        Rule("nozzle_flow_rate_left", "sentinel", sentinel=65535),
        Rule("nozzle_flow_rate_right", "sentinel", sentinel=65535),
        Rule("nozzle_status_left", "ranged", 0, 255),
        Rule("nozzle_status_right", "ranged", 0, 255),
    ),
    machine_lo=0,
    machine_hi=32767,
    machine_mode="strict_stripped",
)

_SMALL = dict(lo=V.SMALLINT_MIN, hi=V.SMALLINT_MAX, sql_type="smallint")

CLEANING = FeedSpec(
    name="cleaning",
    kind="Cleaning_History",
    raw_columns=(
        "machine_id", "timestamp_start", "timestamp_end", "powder_clean_status",
        "tabs_status_left", "tabs_status_right", "detergent_status_left",
        "detergent_status_right", "milk_pump_error_left", "milk_pump_error_right",
        "milk_temp_left_1", "milk_temp_left_2", "milk_temp_right_1", "milk_temp_right_2",
        "milk_rpm_left_1", "milk_rpm_left_2", "milk_rpm_right_1", "milk_rpm_right_2",
        "milk_clean_temp_left", "milk_clean_temp_right", "milk_clean_rpm_left",
        "milk_clean_rpm_right", "milk_seq_cycle_left", "milk_seq_cycle_right",
    ),
    rules=tuple(
        [Rule("timestamp_start", "ts", sql_type="timestamp_ntz"),
         Rule("timestamp_end", "ts", sql_type="timestamp_ntz"),
         Rule("powder_clean_status", "ranged", 0, 4, "smallint"),
         Rule("tabs_status_left", "ranged", 0, 7, "smallint"),
         Rule("tabs_status_right", "ranged", 0, 7, "smallint"),
         Rule("detergent_status_left", "ranged", 0, 9, "smallint"),
         Rule("detergent_status_right", "ranged", 0, 9, "smallint"),
         Rule("milk_pump_error_left", "ranged", 0, 1, "smallint"),
         Rule("milk_pump_error_right", "ranged", 0, 1, "smallint")]
        + [Rule(f"milk_{m}_{s}_{i}", "ranged", **_SMALL)
           for m in ("temp", "rpm") for s in ("left", "right") for i in (1, 2)]
        + [Rule(f"milk_{p}_{s}", "pair")
           for p in ("clean_temp", "clean_rpm", "seq_cycle") for s in ("left", "right")]
    ),
    machine_lo=0,
    machine_hi=32767,
    machine_mode="strict_cleaned",
    event_time="timestamp_start",
    time_columns=("timestamp_start", "timestamp_end"),
)

INFO = FeedSpec(
    name="info",
    kind="Info_Message_History",
    raw_columns=("machine_id", "timestamp", "number", "typography", "type_number"),
    rules=(
        Rule("timestamp", "ts", sql_type="timestamp_ntz"),
        Rule("number", "text"),
        Rule("typography", "text"),
        Rule("type_number", "strict"),
    ),
    machine_lo=-32768,
    machine_hi=32767,
    machine_mode="strict_cleaned",
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (PRODUCT, RINSE, CLEANING, INFO)}
FEED_BY_KIND: dict[str, str] = {f.kind: f.name for f in FEEDS.values()}
BRONZE_TABLE = {name: f"bronze_{name}" for name in FEEDS}
