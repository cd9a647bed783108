"""Content: the registry of content types and the content catalogue.

All content types live in one table with a type column, so the catalogue is
built in one pass: per-type differences are column expressions driven by the
registry, and tags and activities are scanned once for all types.  Adding a
type means adding a :class:`ContentType` record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.text import truncate_text
from reachlens.operators.lookups import dimension


@dataclass(frozen=True)
class ContentType:
    """One content type.

    ``category`` is where its category name comes from: ``lookup`` (the
    ``content_category`` dictionary by ``category_id``), ``column``
    (``category_text``) or ``literal`` (the text ``none``).  ``keyed_extract``
    types are read by positive key only, so their items with id 0 or below
    never reach the catalogue.  ``report_name`` is how the campaign service
    names the type when the reports look up its publication date, and
    ``service`` is the campaign service that promotes the type.  The two
    differ for surveys: the reports look them up as ``SPQS`` while campaigns
    name the service ``SPQs``, so survey campaigns find no publication date
    and stay out of the content reports.
    """

    label: str
    tag_type: int
    activity_type: int
    report_name: str
    service: str
    category: str
    keyed_extract: bool
    has_description: bool = False


# The content registry: label, tag type, activity type, name used by the
# reports' publication lookup, campaign service name, category source,
# extracted by positive key, has a description.
REGISTRY: tuple[ContentType, ...] = (
    ContentType("MedWiki", 1, 2, "MedWiki", "MedWiki", "lookup", True, True),
    ContentType("Clinical_Video", 2, 11, "Clinical Videos", "Clinical Videos", "lookup", True),
    ContentType("Digital CME", 3, 3, "Digital CME", "Digital CME", "lookup", True),
    ContentType("E-Pub", 6, 13, "E-Paper", "E-Paper", "column", False),
    ContentType("SPQs", 5, 7, "SPQS", "SPQs", "column", False),
    ContentType("Grand Round", 4, 6, "Grand Rounds", "Grand Rounds", "column", False),
    ContentType("Training", 7, 15, "Training", "Training", "literal", False),
)


def corrected_registry(registry=REGISTRY) -> tuple[ContentType, ...]:
    """The registry with every type looked up under its campaign service name,
    which lets survey campaigns into the content reports."""
    from dataclasses import replace

    return tuple(replace(t, report_name=t.service) for t in registry)

CATALOG_COLUMNS = (
    "type_id",
    "title",
    "description",
    "category_name",
    "publication_date",
    "status",
    "specialities",
    "type",
    "primary_tag",
    "secondary_tag",
    "reach",
    "popularity",
)


def _labels(registry, pred) -> list[str]:
    return [t.label for t in registry if pred(t)]


def _code_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def tag_type_label(col: Column | str, registry=REGISTRY) -> Column:
    return F.try_element_at(_code_map((t.tag_type, t.label) for t in registry), F.col(col) if isinstance(col, str) else col)


def activity_type_label(col: Column | str, registry=REGISTRY) -> Column:
    return F.try_element_at(
        _code_map((t.activity_type, t.label) for t in registry), F.col(col) if isinstance(col, str) else col
    )


def report_name(col: Column | str, registry=REGISTRY) -> Column:
    """The service name under which the reports refer to a content type."""
    return F.try_element_at(_code_map((t.label, t.report_name) for t in registry), F.col(col) if isinstance(col, str) else col)


def union_content_types(items: DataFrame, registry=REGISTRY) -> DataFrame:
    """All registered content in one table, each type with only its own fields.

    Types extracted by positive key lose their items with id 0 or below;
    description is kept only where the type has one, ``category_id`` only for
    lookup categories, ``category_text`` only for column categories.
    """
    t = F.col("content_type")
    keyed = _labels(registry, lambda x: x.keyed_extract)
    kept = items.where(
        t.isin(_labels(registry, lambda x: True)) & ~(t.isin(keyed) & (F.col("item_id") <= 0))
    )
    return kept.select(
        "content_type",
        "item_id",
        "title",
        F.when(t.isin(_labels(registry, lambda x: x.has_description)), F.col("description")).alias("description"),
        F.when(t.isin(_labels(registry, lambda x: x.category == "lookup")), F.col("category_id")).alias("category_id"),
        F.when(t.isin(_labels(registry, lambda x: x.category == "column")), F.col("category_text")).alias("category_text"),
        "published_at",
        "status",
    )


def content_category(items: DataFrame, lookups: DataFrame, registry=REGISTRY) -> DataFrame:
    """Category name of every item: a dictionary name, a stored text or ``none``."""
    cats = dimension(lookups, "content_category", "__cat_id", "__cat_name")
    t = F.col("content_type")
    joined = items.join(cats, items["category_id"] == cats["__cat_id"], "left")
    name = (
        F.when(t.isin(_labels(registry, lambda x: x.category == "lookup")), F.col("__cat_name"))
        .when(t.isin(_labels(registry, lambda x: x.category == "column")), F.col("category_text"))
        .when(t.isin(_labels(registry, lambda x: x.category == "literal")), F.lit("none"))
    )
    return joined.withColumn("category_name", name).drop("__cat_id", "__cat_name")


def content_specialities(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per item, its distinct known speciality names sorted by code point and
    joined by ', '.  Items without a known speciality get no row."""
    specs = dimension(lookups, "speciality", "__spec_id", "__spec_name")
    exploded = items.select(
        "content_type", "item_id", F.explode("speciality_ids").alias("__spec_id")
    ).distinct()
    return (
        exploded.join(specs, "__spec_id", "inner")
        .groupBy("content_type", "item_id")
        .agg(F.array_join(F.array_sort(F.collect_set("__spec_name")), ", ").alias("specialities"))
    )


def _joined_or_null(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ", "))


def content_tag_lists(tags: DataFrame, lookups: DataFrame, registry=REGISTRY) -> DataFrame:
    """Per (type, content id), the primary (status 1) and secondary (status 2)
    tag names, sorted, ', '-joined, repeats kept; null when none."""
    mesh = dimension(lookups, "mesh", "__mesh_id", "__mesh_name")
    t = tags.where(F.col("tag_status").isin(1, 2)).withColumn(
        "__type", tag_type_label("content_type", registry)
    ).where(F.col("__type").isNotNull())
    named = t.join(mesh, t["mesh_id"] == mesh["__mesh_id"], "inner")
    return named.groupBy(F.col("__type").alias("content_type"), "content_id").agg(
        _joined_or_null(F.collect_list(F.when(F.col("tag_status") == 1, F.col("__mesh_name")))).alias("primary_tag"),
        _joined_or_null(F.collect_list(F.when(F.col("tag_status") == 2, F.col("__mesh_name")))).alias("secondary_tag"),
    )


def registered_activities(activities: DataFrame, registry=REGISTRY) -> DataFrame:
    """Activities on registered content types by real users (not 0, not null)."""
    return activities.where(
        F.col("activity_service_type_id").isin([t.activity_type for t in registry])
        & F.col("user_data_id").isNotNull()
        & (F.col("user_data_id") != 0)
    ).withColumn("content_type", activity_type_label("activity_service_type_id", registry))


def content_reach(activities: DataFrame, registry=REGISTRY) -> DataFrame:
    """All-time reach (distinct users) and popularity (activities) per item."""
    return (
        registered_activities(activities, registry)
        .groupBy("content_type", F.col("activity_page_id").alias("type_id"))
        .agg(
            F.countDistinct("user_data_id").alias("reach"),
            F.count(F.lit(1)).alias("popularity"),
        )
    )


def content_catalog(
    items: DataFrame, lookups: DataFrame, tags: DataFrame, activities: DataFrame, registry=REGISTRY
) -> DataFrame:
    """Catalogue of all registered content with category, specialities, tags,
    reach and popularity; no filter on status or date."""
    base = content_category(union_content_types(items, registry), lookups, registry)
    specs = content_specialities(items, lookups)
    tag_lists = content_tag_lists(tags, lookups, registry).withColumnRenamed("content_id", "item_id")
    reach = content_reach(activities, registry).withColumnRenamed("type_id", "item_id")
    keys = ["content_type", "item_id"]
    joined = base.join(specs, keys, "left").join(tag_lists, keys, "left").join(reach, keys, "left")
    return joined.select(
        F.col("item_id").alias("type_id"),
        "title",
        truncate_text("description").alias("description"),
        "category_name",
        F.col("published_at").alias("publication_date"),
        "status",
        "specialities",
        F.col("content_type").alias("type"),
        "primary_tag",
        "secondary_tag",
        F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach"),
        F.coalesce("popularity", F.lit(0)).cast("bigint").alias("popularity"),
    )


def service_content_type(col: Column | str, registry=REGISTRY) -> Column:
    """Content type promoted by a campaign service name (null for other services)."""
    return F.try_element_at(_code_map((t.service, t.label) for t in registry), F.col(col) if isinstance(col, str) else col)


def content_publication(items: DataFrame, registry=REGISTRY) -> DataFrame:
    """(report service name, content id, publication date) of dated catalogue items."""
    u = union_content_types(items, registry).where(F.col("published_at").isNotNull())
    return u.select(
        report_name("content_type", registry).alias("__service"),
        F.col("item_id").alias("__content_id"),
        F.col("published_at").alias("publication_date"),
    )
