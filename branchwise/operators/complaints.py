"""Customer-complaint report: decode the packed complaint text and count its parts.

A stored complaint row packs its fields into one text, ``Type: a, b; Product: x; Quality Detail: ...;
Order Error: ...``. Decoding is done with native regular expressions and higher-order array
functions, so it runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.catalogue import (
    COMPLAINT_KEYS,
    NO_COMPLAINT_DETAILS,
    NOT_PRODUCT_RELATED,
    ORDER_ERROR_TYPE,
    QUALITY_TYPE,
)
from branchwise.functions.dates import week_start
from branchwise.functions.text import clean_label, ustrip
from branchwise.operators.general import count_labels, given


def _key_value(text: Column, key: str) -> Column:
    """Stripped value after the first case-blind ``key:``, up to the next ``;`` or the end.

    Flags: ``i`` case-blind, ``d`` only the line feed ends a line (so ``.`` stops at it and ``$`` matches
    at the end or before a final line feed), ``U`` Unicode white space for ``\\s``.
    """
    pattern = rf"(?idU){key}:\s*(.*?)(?:;|$)"
    return ustrip(F.regexp_extract(text, pattern, 1))


def _split_list(value: Column) -> Column:
    """Split on ASCII commas, strip each piece and drop empty pieces; order and repeats are kept."""
    pieces = F.transform(F.split(F.coalesce(value, F.lit("")), ","), lambda x: ustrip(x))
    return F.filter(pieces, lambda x: x != "")


def complaint_types(text: Column | None = None) -> Column:
    """The ``types`` list of a packed complaint text, as a column expression."""
    return _split_list(_key_value(F.col("issues") if text is None else text, COMPLAINT_KEYS[0][1]))


def parse_complaints(rows: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Decode complaint rows into ``types``, ``product``, ``quality_details`` and ``order_errors``.

    A missing key or an empty value gives an empty list, or NULL for the product. NULL text gives
    empty lists and NULL.
    """
    text = F.col("issues")
    values = {name: _key_value(text, key) for name, key in COMPLAINT_KEYS}
    product = values["product"]
    return rows.select(
        *keep,
        _split_list(values["types"]).alias("types"),
        F.when(product != "", product).alias("product"),
        _split_list(values["quality_details"]).alias("quality_details"),
        _split_list(values["order_errors"]).alias("order_errors"),
    )


def pack_complaint(type_: Column, product: Column, quality: Column, order_error: Column) -> Column:
    """Pack the four complaint cells as ``Key: value`` parts joined by ``; ``, skipping NULL cells."""
    parts = [
        F.when(cell.isNotNull(), F.concat(F.lit(f"{key}: "), ustrip(cell)))
        for cell, (_, key) in zip((type_, product, quality, order_error), COMPLAINT_KEYS)
    ]
    all_null = type_.isNull() & product.isNull() & quality.isNull() & order_error.isNull()
    return F.when(all_null, F.lit(NO_COMPLAINT_DETAILS)).otherwise(F.concat_ws("; ", *parts))


def _count_labels(labels: DataFrame, label: str, weight: str | None = None) -> DataFrame:
    raw = labels.withColumnRenamed(label, "_value")
    return count_labels(raw, [], "_value", label, weight)


def complaint_type_counts(parsed: DataFrame, weight: str | None = None) -> DataFrame:
    """Each element of ``types`` counts once, so one complaint can count under several types."""
    return _count_labels(parsed.select(F.explode("types").alias("complaint_type"), *given(weight)), "complaint_type", weight)


def complaint_product_counts(parsed: DataFrame, weight: str | None = None) -> DataFrame:
    """Complaints per product, leaving out those not about a product."""
    about_product = parsed.where(F.col("product").isNotNull() & (F.col("product") != NOT_PRODUCT_RELATED))
    return _count_labels(about_product.select("product", *given(weight)), "product", weight)


def complaint_drilldown(parsed: DataFrame, type_value: str, detail_col: str, label: str, weight: str | None = None) -> DataFrame:
    """Detail counts within complaints of one type; a type listed twice counts its details twice."""
    times = F.size(F.filter("types", lambda t: t == type_value)) * (F.lit(1) if weight is None else F.col(weight))
    weighted = parsed.select(times.alias("w"), detail_col).where(F.col("w") > 0)
    exploded = weighted.select("w", F.explode(detail_col).alias(label))
    return _count_labels(exploded, label, weight="w")


def complaint_quality_details(parsed: DataFrame, weight: str | None = None) -> DataFrame:
    """Quality-problem counts within complaints of the quality type."""
    return complaint_drilldown(parsed, QUALITY_TYPE, "quality_details", "detail", weight)


def complaint_order_errors(parsed: DataFrame, weight: str | None = None) -> DataFrame:
    """Order-error kind counts within complaints of the order-error type."""
    return complaint_drilldown(parsed, ORDER_ERROR_TYPE, "order_errors", "order_error", weight)


def complaint_detail(parsed: DataFrame) -> DataFrame:
    """Decoded complaint rows with the lists joined by ``, `` for review and export."""
    return parsed.select(
        "id", "date", "branch", "code",
        F.array_join("types", ", ").alias("types_text"),
        "product",
        F.array_join("quality_details", ", ").alias("quality_text"),
        F.array_join("order_errors", ", ").alias("order_errors_text"),
    )


def weekly_type_trend(parsed: DataFrame) -> DataFrame:
    """Complaint-type counts per week starting Monday; weeks without a type are absent."""
    exploded = parsed.select(week_start(F.col("date")).alias("week_start"), F.explode("types").alias("_value"))
    return count_labels(exploded, ["week_start"], "_value", "complaint_type")



def complaint_items(parsed: DataFrame) -> DataFrame:
    """Everything a complaint names as one set of ``items``, such as ``type: x``; missing values give none."""
    def named(prefix: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}: "), clean_label(value)))

    product = F.when(ustrip("product") != NOT_PRODUCT_RELATED, F.col("product"))
    items = F.concat(named("type", F.col("types")), named("product", F.array(product)),
                     named("quality", F.col("quality_details")), named("order", F.col("order_errors")))
    return parsed.select(F.array_distinct(F.array_compact(items)).alias("items"))


def complaint_patterns(parsed: DataFrame, least_percent: int = 1, least_confidence: float = 0.5) -> DataFrame:
    """Which items tend to occur in complaints that hold certain others.

    One row per ``condition`` (items joined by line feeds) and ``outcome`` that at least ``least_percent`` of all complaints
    hold together: their number ``n``, its share of the complaints with the condition (``confidence``, at least
    ``least_confidence``), and how many times as likely that makes the outcome (``lift``).
    """
    items = complaint_items(parsed).persist()
    try:
        total = items.count()
        # Half a complaint less than the smallest number allowed, so that rounding can't exclude it.
        least = max(-(-total * least_percent // 100), 1) - 0.5
        model = FPGrowth(itemsCol="items", minSupport=least / max(total, 1), minConfidence=least_confidence).fit(items)
    finally:
        items.unpersist()
    return model.associationRules.select(
        F.array_join(F.sort_array("antecedent"), "\n").alias("condition"), F.col("consequent")[0].alias("outcome"),
        F.round(F.col("support") * total).cast("long").alias("n"), "confidence", "lift")
