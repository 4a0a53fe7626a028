"""Finding credentials in texts, whole ones by their form and split ones by linking their parts.

Three kinds of span are reported wherever they stand: a value assigned to a
password-like name, an access key id, and a long hexadecimal run.  Other parts of
a credential are too common to report alone: account names, endpoints and bare
random-looking tokens.  Those are joined by interval: every part covers the scopes
around its position, and a weak part is reported only if parts that complete it
cover one of the same scopes.

All work stays inside the row with built-in functions, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.llm.common import read_documents, whole_text

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""[A-Za-z0-9+/_.=-]+""")
ASSIGNED_VALUE = r"""^[^:=]*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Parts that count only together: an account name, a bare token, and where they apply.
ACCOUNT = r"""(?i:user|user_?name|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}"""
TOKEN = r"(?<![A-Za-z0-9+/])(?=[a-z+/A-Z]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{20,}+"
ENDPOINT = r"(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mongodb|mysql|redis|amqp|s3)://[^\s\"'<>]+"

KINDS = ["assign", "access", "hex", "account", "token", "endpoint"]
MIN_VALUE = 8
SCOPE = 300  # parts at most this many characters apart share a scope
MASK = "[SECRET]"
FOLDED = 256  # numbers of a list folded at a time
BLOCK = 1000  # characters
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _none() -> Column:
    return F.array().cast(_SPANS)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _fold(numbers: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``start``, and then each number combined with all before it."""
    return F.aggregate(numbers, F.array(start), lambda done, x: F.array_append(done, combine(F.get(done, F.size(done) - 1), x)))


def _running(numbers: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it (sum, maximum).

    A list that grows is copied at every step, so blocks of bounded length are folded, then their ends.
    """
    def fold(numbers: Column) -> Column:
        last = F.floor((F.size(numbers) - 1) / FOLDED).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(_fold(F.slice(
            numbers, b * FOLDED + 1, F.lit(FOLDED)), start, combine), F.lit(2), F.lit(FOLDED)))

    def join(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.coalesce(F.get(block, F.size(block) - 1), start))
        return F.flatten(F.zip_with(blocks, F.slice(_fold(ends, start, combine), F.lit(1), F.size(blocks)),
                                    lambda block, before: F.transform(block, lambda x: combine(x, before))))

    return _once(_once(numbers, fold), join)


def find_spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Leftmost non-overlapping matches of a pattern, as (start, kind, end) in characters.

    Each match is taken together with the text since the one before it; the lengths of
    all these pieces add up to its position.  ``keep`` tells from a match's text whether it counts.
    """
    chained = F.lit(rf"(?s)\G.*?({pattern})")
    lengths = F.transform(F.regexp_extract_all(text, chained, F.lit(0)), F.length)

    def span(end: Column, hit: Column) -> Column:
        counts = F.lit(True) if keep is None else keep(hit)
        return F.when(counts, F.struct((end - F.length(hit)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                       end.alias("end")))

    found = F.zip_with(_running(lengths, F.lit(0), lambda a, b: a + b), F.regexp_extract_all(text, chained, F.lit(1)), span)
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s.isNotNull()).cast(_SPANS)).otherwise(_none())


def _scopes(spans: Column) -> Column:
    """The scopes that the starts of spans fall into; neighbouring scopes overlap by half."""
    def around(span: Column) -> Column:
        scope = F.floor(span["start"] / F.lit(SCOPE))
        return F.array(scope, scope + 1)

    return F.array_distinct(F.flatten(F.transform(spans, around)))


def _linked(weak: Column, scopes: Column) -> Column:
    """The weak parts that share a scope with those given.

    Parts and scopes are sorted together.  The last scope up to a part's second one is then
    the running maximum, and the part is linked if that is one of its two.
    """
    def event(at: Column, span: Column) -> Column:
        return F.struct(at.cast("long").alias("at"), span.cast("struct<start:int,kind:int,end:int>").alias("span"))

    events = F.array_sort(F.concat(F.transform(scopes, lambda s: event(s, F.lit(None))), F.transform(
        weak, lambda s: event(F.floor(s["start"] / F.lit(SCOPE)) + 1, s))), _scopes_first)

    def link(events: Column) -> Column:
        last = _running(F.transform(events, lambda e: F.when(e["span"].isNull(), e["at"]).otherwise(-2)),
                        F.lit(-2).cast("long"), F.greatest)
        linked = F.zip_with(events, last, lambda e, scope: F.when(scope >= e["at"] - 1, e["span"]))
        return F.filter(linked, lambda s: s.isNotNull())

    return F.when(F.size(weak) > 0, _once(events, link)).otherwise(_none())


def _scopes_first(a: Column, b: Column) -> Column:
    def order(e: Column) -> Column:
        return e["at"] * 2 + e["span"].isNotNull().cast("long")

    return F.signum(order(a) - order(b)).cast("int")


def _scanned(docs: DataFrame) -> DataFrame:
    """(doc, base, spans): every row as it is, its base spans and all its spans."""
    long_value = lambda hit: F.length(F.regexp_extract(hit, ASSIGNED_VALUE, 1)) >= MIN_VALUE
    texts = docs.select(F.struct("*").alias("doc"), whole_text("text").alias("text"))
    text = F.col("text")
    found = texts.withColumns({
        "assign": find_spans(text, ASSIGN, "assign", long_value),
        "access": find_spans(text, ACCESS, "access"),
        "hex": find_spans(text, HEX, "hex"),
        "account": find_spans(text, ACCOUNT, "account"),
    })
    # Bare tokens and endpoints need an identifier beside them, so only texts with one are searched.
    named = (F.size("access") > 0) | (F.size("account") > 0)
    parts = found.withColumns({
        "token": F.when(named, find_spans(text, TOKEN, "token")).otherwise(_none()),
        "endpoint": F.when(named, find_spans(text, ENDPOINT, "endpoint")).otherwise(_none()),
        "ids": F.when(named, _scopes(F.concat("access", "account"))).otherwise(F.array().cast("array<bigint>")),
    })
    tokens = parts.withColumn("token", _linked(F.col("token"), F.col("ids")))
    secrets = tokens.withColumn("secrets", _scopes(F.concat("assign", "hex", "token")))
    both = F.array_intersect("ids", "secrets")
    spans = F.concat("assign", "access", "hex", "token", _linked(F.col("account"), F.col("secrets")),
                     _linked(F.col("endpoint"), both))
    return secrets.select("doc", F.array_sort(F.concat("assign", "access", "hex")).alias("base"),
                          F.array_sort(spans).alias("spans"))


def scan(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` to a table with a ``text`` column.

    Both are arrays of (start, kind, end), sorted, positions in characters and the end
    excluded; ``kind`` is a place in ``KINDS``.  ``secret_spans`` also has the linked
    parts: an account with a secret in scope, a bare token with an account or key id
    in scope, an endpoint with both.  Null and empty texts have no spans.  Columns that already have
    these two names are replaced, all others stay.
    """
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("base_spans", "secret_spans")]
    return _scanned(docs).select(*kept, F.col("base").alias("base_spans"), F.col("spans").alias("secret_spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by a mask; overlapping spans become one.

    The text is cut into blocks, so that taking a piece doesn't count characters from its beginning.
    """
    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
        return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), start % BLOCK + 1, end - start)

    def fill(held: Column) -> Column:
        blocks, spans, ends = held["blocks"], held["spans"], held["ends"]

        def gap(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(span["start"] >= before, F.concat(piece(blocks, before, span["start"]), F.lit(MASK))).otherwise("")

        last = F.get(ends, F.size(ends) - 1)
        return F.concat(F.array_join(F.transform(spans, gap), ""), piece(blocks, last, held["length"]))

    ends = _running(F.transform(spans, lambda s: s["end"]), F.lit(0), F.greatest)
    held = F.struct(blocks.alias("blocks"), spans.alias("spans"), ends.alias("ends"), F.length(text).alias("length"))
    return F.when(F.size(spans) > 0, _once(held, fill)).otherwise(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with their secrets masked; texts without any and all other columns stay as they are."""
    text = masked(F.col("doc.text"), F.col("spans"))
    return _scanned(docs).select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def _as_text(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind and all spans as ``kind:start:end``."""
    found = scan(read_documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_as_text(F.col("base_spans")), 256).alias("base_sha256"),
                        _as_text(F.col("secret_spans")).alias("spans"))
