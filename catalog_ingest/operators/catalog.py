"""Reports over product versions and the current catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_ingest.operators.ordered import with_neighbors
from catalog_ingest.operators.versions import HISTORY_ORDER, version_numbers
from catalog_ingest.schema import PRODUCT

def canonical_category(c: Column) -> Column:
    """Category with Unicode white space trimmed at both ends, lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC unless it names its own offset."""
    t = text.strip()
    if not (t.endswith("Z") or t[-6:-5] in ("+", "-") and t[-3:-2] == ":"):
        t += "Z"
    return F.lit(t.replace(" ", "T", 1)).cast("timestamp")


def version_counts(versions: DataFrame) -> DataFrame:
    return (versions.groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_payloads"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count_distinct("partition").cast("int").alias("partitions")))


def hot_products(versions: DataFrame, k: int = 10) -> DataFrame:
    """Top k ids by version count; the ranking runs over one row per id."""
    counts = versions.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    total = versions.agg(F.count(F.lit(1)).alias("_total"))
    top = counts.orderBy(F.desc("versions"), F.asc("id")).limit(k).withColumn("_one", F.lit(1))
    w = Window.orderBy(F.desc("versions"), F.asc("id"))  # at most k rows
    return (top.join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
            .select(F.row_number().over(w).cast("int").alias("rank"), "id", "versions",
                    (F.col("versions") / F.col("_total")).alias("share")))


def version_history(versions: DataFrame) -> DataFrame:
    numbered = version_numbers(versions)
    linked = with_neighbors(numbered, ["id"], HISTORY_ORDER, ["timestamp"],
                            previous=False, following=True)
    return linked.select(
        "id", "version_no", "partition", "offset", F.col("timestamp").alias("valid_from"),
        F.col("next_timestamp").alias("valid_to"), (~F.col("has_next")).alias("is_current"),
        F.col("priceInfo.price").alias("price"), F.col("priceInfo.currency").alias("currency"),
        "stock", "available")


def snapshot_as_of(versions: DataFrame, as_of: str) -> DataFrame:
    """Each id's last version at or before ``as_of`` (history order)."""
    before = versions.where(F.col("timestamp") <= utc_timestamp(as_of))
    cols = ["partition", "offset", "timestamp", "name", "category", "priceInfo", "stock",
            "available", "discount"]
    w = before.groupBy("id").agg(F.max_by(F.struct(*cols), F.struct(*HISTORY_ORDER)).alias("_v"))
    return w.select("id", "_v.partition", "_v.offset", "_v.timestamp", "_v.name", "_v.category",
                    F.col("_v.priceInfo.price").alias("price"),
                    F.col("_v.priceInfo.currency").alias("currency"),
                    "_v.stock", "_v.available", "_v.discount")


def price_changes(versions: DataFrame) -> DataFrame:
    v = versions.select("id", *HISTORY_ORDER, F.col("priceInfo.price").alias("price"),
                        F.col("priceInfo.currency").alias("currency"))
    linked = with_neighbors(v, ["id"], HISTORY_ORDER, ["price", "currency"])
    changed = linked.where(F.col("has_prev") & (~F.col("prev_price").eqNullSafe(F.col("price"))
                                                | ~F.col("prev_currency").eqNullSafe(F.col("currency"))))
    return changed.select("id", F.col("timestamp").alias("changed_at"), "partition", "offset",
                          F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
                          F.col("prev_currency").alias("old_currency"),
                          F.col("currency").alias("new_currency"))


def _comparable(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def field_changes(versions: DataFrame, product: T.StructType = PRODUCT) -> DataFrame:
    """Names of the top-level fields that changed between consecutive versions.

    Values are compared whole and null-safe; maps are compared as their
    sorted entries, since Spark cannot compare maps directly.
    """
    others = [f for f in product.fields if f.name != "id"]
    v = versions.select("id", *HISTORY_ORDER,
                        *[_comparable(f.name, f.dataType).alias(f"_c_{f.name}") for f in others])
    linked = with_neighbors(v, ["id"], HISTORY_ORDER, [f"_c_{f.name}" for f in others])
    changed = F.filter(F.array(*[F.when(~F.col(f"prev__c_{f.name}").eqNullSafe(F.col(f"_c_{f.name}")),
                                        F.lit(f.name)) for f in others]), lambda x: x.isNotNull())
    return linked.where("has_prev").select("id", "partition", "offset",
                                            F.col("timestamp").alias("changed_at"),
                                            changed.alias("changed"))


def category_stock_summary(latest: DataFrame) -> DataFrame:
    d = latest.where(F.col("category").isNotNull()).withColumn("category", canonical_category(F.col("category")))
    return d.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("available"), 1)).alias("available_products"),
        F.sum(F.col("stock").cast("bigint")).alias("total_stock"),
        F.avg("priceInfo.price").alias("avg_price"))


def manufacturer_directory(latest: DataFrame) -> DataFrame:
    d = latest.where(F.col("manufacturer.name").isNotNull())
    return (d.groupBy(F.regexp_replace("manufacturer.name", r"^\s+|\s+$", "").alias("name"))
            .agg(F.count(F.lit(1)).alias("products"),
                 F.array_sort(F.collect_set(F.lower("manufacturer.email"))).alias("emails"),
                 F.count_distinct("details.originCountry").cast("int").alias("countries")))


def tags_exploded(latest: DataFrame) -> DataFrame:
    return latest.select("id", F.posexplode("tags").alias("pos", "tag")).select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), "tag")


def category_variants(versions: DataFrame) -> DataFrame:
    d = versions.where(F.col("category").isNotNull())
    return (d.groupBy(canonical_category(F.col("category")).alias("canonical"))
            .agg(F.array_sort(F.collect_set("category")).alias("spellings"),
                 F.count(F.lit(1)).alias("records")))


def duplicate_barcodes(latest: DataFrame) -> DataFrame:
    g = (latest.where(F.col("barcode").isNotNull()).groupBy("barcode")
         .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).cast("int").alias("products")))
    return g.where(F.col("products") >= 2)


def ean13_valid(barcode: Column) -> Column:
    """EAN-13 check: 13 ASCII digits whose last is the check digit."""
    digits = [F.substring(barcode, i, 1).cast("int") for i in range(1, 13)]
    s = sum(d * (1 if i % 2 == 0 else 3) for i, d in enumerate(digits))
    check = (10 - s % 10) % 10
    shaped = barcode.rlike("^[0-9]{13}\\z")
    return F.when(barcode.isNull(), F.lit(None).cast("boolean")).when(
        ~shaped, F.lit(False)).otherwise(check == F.substring(barcode, 13, 1).cast("int"))


def barcode_validation(latest: DataFrame) -> DataFrame:
    return latest.select("id", "barcode", ean13_valid(F.col("barcode")).alias("valid"))


def _outside(c: Column, lo: float, hi: float, hi_inclusive: bool = False) -> Column:
    upper = c > hi if hi_inclusive else c >= hi
    return c.isNotNull() & ((c < lo) | upper)


def field_domain_violations(versions: DataFrame) -> DataFrame:
    """One row per (record, broken rule) against the catalog's value domains."""
    p, dm = F.col("priceInfo"), F.col("dimensions")
    rat = F.col("ratings")
    rules = {
        "tags_count": F.col("tags").isNotNull() & (F.size("tags") != 3),
        "price_range": _outside(p["price"], 0, 100, hi_inclusive=True),
        "tax_range": _outside(p["tax"], 0, 20),
        "shipping_range": _outside(p["shippingCost"], 0, 10),
        "size_domain": F.col("details.size").isNotNull() & ~F.col("details.size").isin("S", "M", "L", "XL"),
        "stock_range": _outside(F.col("stock"), 0, 9999, hi_inclusive=True),
        "weight_range": _outside(F.col("weight"), 0, 100),
        "dimension_range": (_outside(dm["length"], 0, 100) | _outside(dm["width"], 0, 100)
                            | _outside(dm["height"], 0, 100)),
        "unit_domain": dm["unit"].isNotNull() & ~dm["unit"].isin("cm", "m", "in"),
        "ratings_shape": rat.isNotNull() & ((F.size(rat) != 2) | F.exists(
            rat, lambda x: x.isNull() | (x < 0) | (x >= 5))),
        "images_count": F.col("images").isNotNull() & (F.size("images") != 2),
        "discount_range": _outside(F.col("discount"), 0, 50),
        "created_after_updated": F.col("createdDate") > F.col("updatedDate"),
        "expiry_before_updated": F.col("expiryDate") < F.col("updatedDate"),
    }
    broken = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]),
                      lambda x: x.isNotNull())
    return versions.select("topic", "partition", "offset", "id", F.explode(broken).alias("rule"))


def upsert_order_conflicts(versions: DataFrame) -> DataFrame:
    g = versions.groupBy("id").agg(
        F.max_by(F.struct("partition", "offset", F.sha2("value", 256).alias("h")),
                 F.struct("offset", "partition")).alias("o"),
        F.max_by(F.struct("partition", "offset", F.sha2("value", 256).alias("h")),
                 F.struct("timestamp", "partition", "offset")).alias("t"))
    d = g.where((F.col("o.partition") != F.col("t.partition")) | (F.col("o.offset") != F.col("t.offset")))
    return d.select("id", F.col("o.partition").alias("offset_partition"),
                    F.col("o.offset").alias("offset_offset"),
                    F.col("t.partition").alias("time_partition"), F.col("t.offset").alias("time_offset"),
                    (F.col("o.h") == F.col("t.h")).alias("same_payload"))


def id_gap_ranges(versions: DataFrame) -> DataFrame:
    ids = versions.select("id").distinct().withColumn("_all", F.lit(0))
    linked = with_neighbors(ids, ["_all"], ["id"], ["id"])
    gaps = linked.where(F.col("has_prev") & (F.col("id") > F.col("prev_id") + 1))
    return gaps.select((F.col("prev_id") + 1).alias("gap_start"), (F.col("id") - 1).alias("gap_end"),
                       (F.col("id") - F.col("prev_id") - 1).alias("missing"))


def daily_stock_history(versions: DataFrame) -> DataFrame:
    """Products, available ones and stock by category, on every UTC day that has a version.

    A product counts with its last version up to the day's end. Only changes are
    added up: a version enters its category on its day and leaves it on the day of the
    product's next one. So no product is repeated for days on which nothing happens to it.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    states = (versions.groupBy("id", day.alias("day"))
              .agg(F.max_by(F.struct(canonical_category(F.col("category")).alias("category"), "available", "stock"),
                            F.struct(*HISTORY_ORDER)).alias("_s")).select("id", "day", "_s.*")).checkpoint()
    last = states.agg(F.max("day")).first()[0]
    figures = [F.lit(1).cast("long").alias("products"), F.col("available").cast("long").alias("available_products"),
               F.col("stock").cast("long").alias("total_stock")]
    names = ["products", "available_products", "total_stock"]
    spans = states.withColumn("until", F.lead("day").over(Window.partitionBy("id").orderBy("day")))  # a row for each day at most
    entering = spans.where("category IS NOT NULL").select("category", "day", "until", *figures)
    leaving = entering.where("until IS NOT NULL").select("category", F.col("until").alias("day"),
                                                         *[(-F.col(name)).alias(name) for name in names])
    changes = entering.drop("until").union(leaving).groupBy("category", "day").agg(
        *[F.sum(name).alias(name) for name in names])
    by_day = Window.partitionBy("category").orderBy("day")
    totals = changes.select("category", "day", F.lead("day", 1).over(by_day).alias("until"),
                            *[F.sum(name).over(by_day).alias(name) for name in names])
    until = F.coalesce(F.date_sub("until", 1), F.lit(last))
    return (totals.where("products > 0").withColumn("day", F.explode(F.sequence("day", until)))
            .join(states.select("day").distinct(), "day").select("day", "category", *names))


def search_index(latest: DataFrame) -> DataFrame:
    """``term, id, occurrences, products, weight``: the words of every product's texts.

    Words are runs of letters, combining marks and digits in lower case. The weight
    ``occurrences * ln(all products / products with the term)`` is 0 for a term that all have.
    """
    texts = latest.select("id", F.concat(F.array("name", "description", "category"),
                                         F.coalesce("tags", F.array().cast("array<string>"))).alias("texts")).checkpoint()
    found = F.flatten(F.transform(F.filter("texts", lambda text: text.isNotNull()),
                                  lambda text: F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))))
    counts = (texts.select("id", F.explode(found).alias("term")).groupBy(F.lower("term").alias("term"), "id")
              .agg(F.count("*").alias("occurrences")))
    spread = counts.groupBy("term").agg(F.count("*").alias("products"))
    return counts.join(spread, "term").select(
        "term", "id", "occurrences", "products",
        (F.col("occurrences") * F.log(F.lit(texts.count()) / F.col("products"))).alias("weight"))
