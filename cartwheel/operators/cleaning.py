"""Cleaning the raw tables: repeats, incomplete orders and messy places.

Exact repeats of an order or a session always share their id (a re-sent row
is a copy), so repeats are removed by keying on the id alone: one hash
shuffle on a near-unique key, no wide row comparison and no skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import blank_to_null, outer_trimmed, title_words
from cartwheel.sources.sinks import checkpoint_root

SESSION_COLUMNS = (
    "session_id",
    "customer_id",
    "session_date",
    "channel",
    "source",
    "medium",
    "campaign_id",
)
#: Texts that say where a session came from, such as a long address. Many sessions may share them.
ORIGIN_COLUMNS = ("channel", "source", "medium")
#: Distinct origins, and characters in them, that are sent to every task at most.
MOST_ORIGINS = 200_000
MOST_ORIGIN_TEXT = 20_000_000
LINE_COLUMNS = (
    "order_id",
    "order_line_id",
    "product_id",
    "qty",
    "list_price",
    "discount_rate",
    "net_price",
    "unit_cogs",
    "gross_profit",
)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Each order once (re-sent copies share the order_id)."""
    return orders.dropDuplicates(["order_id"])


def incomplete_order_rule() -> Column:
    """Orders the source declares incomplete: no customer or no order date."""
    return F.col("customer_id").isNull() | F.col("order_date").isNull()


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders once each, without rows lacking a customer or an order date.

    The filter runs before the de-duplication, so it is pushed into the
    Parquet scan.
    """
    return distinct_orders(orders.where(~incomplete_order_rule()))


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """Each session_id once (re-delivered rows are identical copies)."""
    return sessions.dropDuplicates(["session_id"])


def number_origins(sessions: DataFrame, most: int = MOST_ORIGINS) -> DataFrame | None:
    """The sessions' distinct origins with a number each, or None if they are too many or too long to send to every task."""
    if sessions.agg(F.approx_count_distinct(F.struct(*ORIGIN_COLUMNS))).first()[0] > most:
        return None
    checkpoint_root(sessions.sparkSession)
    origins = sessions.select(*ORIGIN_COLUMNS).distinct().checkpoint()
    if (origins.agg(F.sum(F.length(F.concat_ws("", *ORIGIN_COLUMNS)))).first()[0] or 0) > MOST_ORIGIN_TEXT:
        return None
    return origins.coalesce(1).withColumn("origin", F.monotonically_increasing_id())


def dedupe_sessions(sessions: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """One row per visit, keeping the lowest session_id.

    A visit sent twice gets a new session_id but keeps every other column, so
    rows are grouped on all columns except the id (NULL matches NULL, text
    exactly) and the smallest id survives. ``min`` combines map-side, so a
    very frequent visit never lands whole in one task. With the sessions'
    ``origins``, as :func:`number_origins` gives them, rows are shuffled with an
    origin's number in place of its texts.
    """
    keys = [c for c in SESSION_COLUMNS if c != "session_id"]
    if origins is not None:
        texts = F.broadcast(origins.withColumnsRenamed({c: f"_{c}" for c in ORIGIN_COLUMNS}))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORIGIN_COLUMNS))
        slim = [c for c in keys if c not in ORIGIN_COLUMNS]
        first = sessions.join(texts, same).groupBy(*slim, "origin").agg(F.min("session_id").alias("session_id"))
        return first.join(F.broadcast(origins), "origin").select(*SESSION_COLUMNS)
    return (
        sessions.groupBy(*keys)
        .agg(F.min("session_id").alias("session_id"))
        .select(*SESSION_COLUMNS)
    )


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """One line per order and product: highest qty, then a fixed tie-break.

    Ties on qty go to the lowest order_line_id, list_price, discount_rate,
    net_price, unit_cogs and gross_profit, in that order, NULL first. The
    winner is the minimum of a struct whose first field is the negated qty,
    which is a combinable aggregate; the chosen row is returned unchanged.
    """
    rest = [c for c in LINE_COLUMNS if c not in ("order_id", "product_id", "qty")]
    best = F.min(F.struct((-F.col("qty")).alias("neg_qty"), *rest)).alias("best")
    return lines.groupBy("order_id", "product_id").agg(best).select(
        "order_id",
        F.col("best.order_line_id").alias("order_line_id"),
        "product_id",
        (-F.col("best.neg_qty")).alias("qty"),
        *[F.col(f"best.{c}").alias(c) for c in rest[1:]],
    )


def squeeze_blanks(c: str | Column) -> Column:
    """Trim white space at both ends and turn inner runs into one space."""
    return blank_to_null(F.regexp_replace(outer_trimmed(c), r"(?U)\s+", " "))


def normalize_city(c: str | Column) -> Column:
    """Title case without the combining dot that lower-casing ``İ`` leaves, so a second pass changes nothing."""
    return F.replace(title_words(squeeze_blanks(c)), F.lit("i\u0307"), F.lit("i"))


def normalize_code(c: str | Column) -> Column:
    return F.upper(squeeze_blanks(c))


PLACE_NORMALIZERS = {
    "city": normalize_city,
    "state": normalize_code,
    "country": normalize_code,
}


def normalize_places(df: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Normalise city, state and country in place on any order-shaped frame.

    ``aliases`` (kind, raw, canonical) maps a normalised value of one kind
    ('city', 'state' or 'country') to its canonical text. Alias tables are
    small reference data; each kind is attached by a left join whose strategy
    (broadcast or shuffle) the planner picks from the table's measured size.
    """
    out = df.withColumns({k: f(k) for k, f in PLACE_NORMALIZERS.items()})
    if aliases is None:
        return out
    for kind, f in PLACE_NORMALIZERS.items():
        a = (
            aliases.where(F.lower(F.trim("kind")) == kind)
            .select(f("raw").alias("_raw"), F.col("canonical").alias("_canon"))
            .where(F.col("_raw").isNotNull())
            .dropDuplicates(["_raw"])
        )
        out = (
            out.join(a, out[kind] == a["_raw"], "left")
            .withColumn(kind, F.coalesce("_canon", kind))
            .drop("_raw", "_canon")
        )
    return out


def normalize_locations(orders: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Normalised ship-to city, state and country, one row per order_id."""
    places = distinct_orders(orders).select("order_id", "city", "state", "country")
    return normalize_places(places, aliases)


def session_bucket() -> Column:
    """Traffic bucket of a session without a campaign: Organic or Direct."""
    return F.when(F.lower(F.trim("medium")) == "organic", "Organic").otherwise("Direct")


def bucket_untagged_sessions(sessions: DataFrame) -> DataFrame:
    """Each untagged session once, bucketed Organic or Direct."""
    return (
        distinct_sessions(sessions.where(F.col("campaign_id").isNull()))
        .select("session_id", "session_date", session_bucket().alias("bucket"))
    )
