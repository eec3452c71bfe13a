"""Entity linking: match English and Korean text against the analysts' list of known entities."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from feedbrief.functions.names import NameMatcher, lowercase_texts, find_mentioned_names
from feedbrief.functions.text import trim_whitespace
from feedbrief.operators.frames import union_all
from feedbrief.operators.joins import skew_safe_join
from feedbrief.operators.ranking import top_per_group
from feedbrief.plans.model_log import CHAPTER_START_PATTERN
from feedbrief.plans.store import deduplicate_stories
from feedbrief.workspace import materialize_as_table

_ARTICLES_PER_TILE = 5_000
_SPELLINGS_PER_TILE = 100_000


def explode_entity_names(entities: DataFrame) -> DataFrame:
    """Return one ``entity_id``, ``kind``, ``name`` row per distinct lowercased entity name or alias."""
    name_or_alias = explode(array_prepend(coalesce("aliases", array()), col("name")))
    names = entities.select("entity_id", "kind", name_or_alias.alias("name")).filter(
        col("name") != ""
    )
    return names.withColumn("name", lower("name")).distinct()


def briefing_grounding(
    drafts: DataFrame, report_rows: DataFrame, entities: DataFrame
) -> DataFrame:
    """Count the report articles that mention each organization and chapter subject in a draft.

    An item that matches an entity's name or alias is also searched under that entity's other names, so a Korean
    draft can be checked against English articles. Items that no article mentions are flagged ``unsupported``.
    """
    names = explode_entity_names(entities)
    organizations = find_mentioned_names(
        names.filter("kind = 'organization'"), lowercase_texts("text")
    )
    headings = regexp_extract_all(lower("text"), lit(CHAPTER_START_PATTERN + "(.*)"), 1)
    subjects = array_distinct(
        transform(
            headings, lambda line: trim_whitespace(replace(line, lit("*"), lit("")))
        )
    )
    extracted = drafts.select(
        "draft_id",
        "report_id",
        organizations.alias("organization"),
        subjects.alias("subject"),
    )
    items = extracted.unpivot(
        ["draft_id", "report_id"], None, "kind", "item"
    ).withColumn("item", explode("item"))
    items = materialize_as_table(items.filter(col("item") != ""), "draft-items")

    item_key = ["report_id", "kind", "item"]
    distinct_items = items.select(*item_key).distinct()
    linked_items = skew_safe_join(
        distinct_items,
        names.withColumnRenamed("name", "item"),
        ["kind", "item"],
        "inner",
    )
    aliases = skew_safe_join(
        linked_items, names.select("entity_id", "name"), ["entity_id"], "inner"
    ).drop("entity_id")
    search_names = materialize_as_table(
        union_all(distinct_items.withColumn("name", col("item")), aliases), "spellings"
    )
    mentions = _find_report_mentions(
        report_rows, search_names.select("report_id", "name").distinct()
    )
    item_mentions = skew_safe_join(
        mentions, search_names.distinct(), ["report_id", "name"], "inner"
    )
    article_counts = item_mentions.groupBy(*item_key).agg(
        count_distinct("article_no").alias("n_articles")
    )
    with_counts = skew_safe_join(items, article_counts, item_key).fillna(
        0, ["n_articles"]
    )
    return with_counts.select(
        "draft_id",
        *item_key,
        "n_articles",
        (col("n_articles") == 0).alias("unsupported"),
    )


def threat_group_profiles(
    articles: DataFrame, entities: DataFrame, n_products: int = 3
) -> DataFrame:
    """Profile each threat group mentioned in the stories by its co-occurring organizations and products."""
    names = explode_entity_names(entities)
    mentioned_names = find_mentioned_names(
        names, lowercase_texts("title", "summary"), nested=False
    )
    mentions = deduplicate_stories(articles).select(
        "article_id", "collected_at", mentioned_names.alias("name")
    )
    story_entities = skew_safe_join(
        mentions.withColumn("name", explode("name")), names, ["name"], "inner"
    ).drop("name")
    story_entities = materialize_as_table(
        story_entities.filter("kind != 'subject'").distinct(), "story-entities"
    )

    group_mentions = story_entities.filter("kind = 'group'").drop("kind")
    other_mentions = story_entities.filter("kind != 'group'").select(
        "article_id", "kind", col("entity_id").alias("other_id")
    )
    cooccurrences = (
        group_mentions.join(other_mentions, "article_id")
        .groupBy("entity_id", "kind", "other_id")
        .count()
    )
    kind_counts = cooccurrences.groupBy("entity_id").agg(
        *(
            count_if(col("kind") == kind).alias(f"n_{kind}s")
            for kind in ("organization", "product")
        )
    )
    frequency_order = [desc("count"), "other_id"]
    ranked_products = top_per_group(
        cooccurrences.filter("kind = 'product'"),
        ["entity_id"],
        frequency_order,
        n_products,
        "no",
    )
    top_products = (
        ranked_products.join(
            entities.selectExpr("entity_id AS other_id", "name"), "other_id"
        )
        .groupBy("entity_id")
        .agg(
            sort_array(collect_list(struct("no", "name")))["name"].alias("top_products")
        )
    )
    activity = group_mentions.groupBy("entity_id").agg(
        count("*").alias("n_stories"),
        F.min("collected_at").alias("first_at"),
        F.max("collected_at").alias("last_at"),
    )
    profiles = entities.select("entity_id", "name").join(activity, "entity_id")
    profiles = (
        profiles.join(kind_counts, "entity_id", "left")
        .join(top_products, "entity_id", "left")
        .fillna(0)
    )
    return profiles.withColumn("top_products", coalesce("top_products", array()))


def _find_report_mentions(report_rows: DataFrame, search_names: DataFrame) -> DataFrame:
    """Return ``report_id``, ``article_no`` and ``name`` for each of a report's search names that an article mentions.

    Drafts introduce their own names, so a static name list is not enough. A report's articles and names are both
    hash-partitioned into blocks, and each tile (one article block and one name block) is searched independently.
    """

    def count_blocks(df: DataFrame, output_col: str, block_size: int) -> DataFrame:
        return df.groupBy("report_id").agg(
            ceil(count("*") / block_size).alias(output_col)
        )

    def assign_tiles(
        df: DataFrame,
        key: str,
        block_col: str,
        other_block_col: str,
        value_cols: Sequence,
    ) -> DataFrame:
        block_id = pmod(xxhash64(key), col(block_col)).alias(block_col)
        other_block_ids = explode(expr(f"sequence(0L, {other_block_col} - 1)")).alias(
            other_block_col
        )
        with_counts = skew_safe_join(df, block_counts, ["report_id"], "inner")
        return with_counts.select(
            col("report_id").alias("report_id"),
            block_id,
            other_block_ids,
            key,
            *value_cols,
        )

    def search_tile(articles: pa.Table, names: pa.Table) -> pa.Table:
        matcher = NameMatcher(names["name"].to_pylist())
        matches = pa.array(
            [matcher.mentioned(texts) for texts in articles["texts"].to_pylist()],
            pa.list_(pa.string()),
        )
        return articles.select(["report_id", "article_no"]).append_column(
            "name", matches
        )

    block_counts = count_blocks(report_rows, "row_block", _ARTICLES_PER_TILE)
    block_counts = block_counts.join(
        count_blocks(search_names, "name_block", _SPELLINGS_PER_TILE), "report_id"
    )
    tile_key = ["report_id", "row_block", "name_block"]
    articles = assign_tiles(
        report_rows,
        "article_no",
        "row_block",
        "name_block",
        [lowercase_texts("title", "summary").alias("texts")],
    )
    tiles = articles.groupBy(*tile_key).cogroup(
        assign_tiles(search_names, "name", "name_block", "row_block", []).groupBy(
            *tile_key
        )
    )
    mentions = tiles.applyInArrow(
        search_tile, "report_id long, article_no long, name array<string>"
    )
    return mentions.withColumn("name", explode("name"))
