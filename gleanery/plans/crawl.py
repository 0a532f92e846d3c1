"""Analyses of crawled news pages: article dates, links, paragraphs and trending words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import web
from gleanery.functions.text import descending
from gleanery.functions.times import month_index
from gleanery.operators.columns import compute_once
from gleanery.operators.frequencies import word_frequencies, word_totals
from gleanery.operators.ranking import collect_ranked_lists
from gleanery.operators.trends import rank_trending, velocity
from gleanery.sources.arc import read_arc_permissive
from gleanery.sources.datasets import load, resolve_dataset_path, table
from gleanery.sources.sinks import write_outputs, write_partitioned
from gleanery.storage.scratch import new_scratch_path, materialize

# Shorter paragraphs tend to be captions and notices, and shorter words are rarely topics.
MIN_PARAGRAPH_WORDS = 10
MIN_WORD_LENGTH = 5


def extract_article_dates(pages: DataFrame) -> DataFrame:
    """Return each URL's fetch count and the year, month and day it contains, if any."""
    date = F.col("date")
    return (
        pages.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count("*").alias("fetches"))
        .withColumn("date", web.extract_article_date(F.col("url")))
        .withColumns(
            {
                "year": date.substr(1, 4),
                "month": date.substr(5, 2),
                "day": date.substr(7, 2),
            }
        )
        .drop("date")
    )


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch and the total fetch count for each URL."""
    fetch_cols = ["fetch_time", "status_code", "content_length", "html"]
    sort_key = F.struct(descending(F.col("fetch_time")), *fetch_cols)
    by_url = pages.filter(F.col("url").isNotNull()).groupBy("url")
    latest = by_url.agg(F.min(sort_key).alias("latest"), F.count("*").alias("fetches"))
    return latest.select(
        "url", *(F.col("latest")[name].alias(name) for name in fetch_cols), "fetches"
    )


def inbound_links(pages: DataFrame) -> DataFrame:
    """Count the pages and sites that link to each ``target``, and flag whether it was crawled.

    A self-link is added for each page to mark it as crawled in the same scan. Counts are
    pre-aggregated by site to avoid skew, so a heavily linked target is summed in parallel.
    """
    url = F.col("url")
    site = F.col("site")
    target = F.col("target")
    site_pages = pages.select("url", "html", web.site(url).alias("site")).filter(
        site.isNotNull()
    )
    targets = F.coalesce(web.extract_links(F.col("html"), site), F.array())
    links = site_pages.select(
        "url", F.explode(F.array_append(targets, url)).alias("target")
    ).distinct()
    by_site = links.groupBy("target", web.site(url).alias("site")).agg(
        F.count_if(url != target).alias("pages"),
        F.bool_or(url == target).alias("crawled"),
    )
    external_pages = F.when(site != web.site(target), F.col("pages")).otherwise(0)
    link_counts = by_site.groupBy("target").agg(
        F.sum("pages").alias("num_pages"),
        F.count_if(F.col("pages") > 0).alias("num_sites"),
        F.sum(external_pages).alias("external_pages"),
        F.bool_or("crawled").alias("crawled"),
    )
    return link_counts.filter("num_pages > 0")


def extract_html_paragraphs(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Explode each page into plain-text paragraphs with a zero-based ``position``."""
    other_cols = [name for name in pages.columns if name != html_col]
    exploded = F.posexplode(web.extract_paragraphs(F.col(html_col))).alias(
        "position", "paragraph"
    )
    paragraphs = pages.select(*other_cols, exploded)
    return paragraphs.withColumn("paragraph", web.plain_text(F.col("paragraph")))


def _filter_dated_pages(pages: DataFrame) -> DataFrame:
    year = F.col("date").substr(1, 4)
    month = F.col("date").substr(5, 2)
    return (
        compute_once(pages, "date", web.extract_article_date(F.col("url")))
        .filter(month.between("01", "12") & F.col("html").isNotNull())
        .select(F.concat_ws("-", year, month).alias("period"), "html")
    )


def extract_article_paragraphs(
    pages: DataFrame,
    min_paragraph_words: int = MIN_PARAGRAPH_WORDS,
    min_word_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Return the ``period`` (yyyy-MM) and ``words`` of each long paragraph in the dated pages."""
    text = F.col("paragraph")
    is_long = web.has_min_tokens(text, min_paragraph_words)
    words = F.when(is_long, web.extract_alpha_words(text, min_word_length))
    tokenized = compute_once(
        extract_html_paragraphs(_filter_dated_pages(pages)), "words", words
    )
    return tokenized.filter(F.col("words").isNotNull()).select("period", "words")


def extract_article_words(pages: DataFrame) -> DataFrame:
    """Return each dated page's ``period`` and the combined ``words`` of its long paragraphs."""
    paragraphs = F.transform(web.extract_paragraphs(F.col("html")), web.plain_text)
    long_paragraphs = F.filter(
        paragraphs, lambda text: web.has_min_tokens(text, MIN_PARAGRAPH_WORDS)
    )
    words = web.extract_alpha_words(F.array_join(long_paragraphs, " "), MIN_WORD_LENGTH)
    return _filter_dated_pages(pages).select("period", words.alias("words"))


def monthly_word_totals(
    pages: DataFrame,
    min_paragraph_words: int = MIN_PARAGRAPH_WORDS,
    min_word_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Count each word's occurrences in articles per month."""
    paragraphs = extract_article_paragraphs(pages, min_paragraph_words, min_word_length)
    return word_totals(paragraphs, F.col("words"), by=["period"])


def monthly_phrase_totals(
    pages: DataFrame, min_word_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Count bigrams of long words per month, with the bigram in the ``word`` column."""
    marked_pages = _filter_dated_pages(pages).withColumn(
        "html", web.mark_entities(F.col("html"))
    )
    text = F.col("paragraph")
    is_long = web.has_min_tokens(text, MIN_PARAGRAPH_WORDS)
    bigrams = F.when(is_long, web.extract_bigrams(text, min_word_length))
    return word_totals(extract_html_paragraphs(marked_pages), bigrams, by=["period"])


def period_number() -> Column:
    """Convert the ``period`` column to an index in which consecutive months differ by one."""
    return month_index(F.col("period").substr(1, 4), F.col("period").substr(6, 2))


def word_velocities(monthly_totals: DataFrame) -> DataFrame:
    """Return each word's monthly frequency and velocity, including decreases."""
    velocities = velocity(
        word_frequencies(monthly_totals, ["period"]), "word", period_number()
    )
    return velocities.select(
        "word", "period", "frequency", "abs_vel", "rel_vel", "velocity"
    )


def trending_words(monthly_totals: DataFrame, list_size: int = 25) -> DataFrame:
    """Rank the fastest-rising words per month."""
    frequencies = word_frequencies(monthly_totals, ["period"])
    ranked = rank_trending(frequencies, "word", "period", period_number(), list_size)
    return ranked.select("period", "rank", "word", "velocity")


def report_trending_words(
    monthly_totals: DataFrame, output_path: str, list_size: int = 25
) -> DataFrame:
    """Write one line per month with its trending words in rank order, and return the rankings."""
    ranked = materialize(trending_words(monthly_totals, list_size))
    words_by_month = collect_ranked_lists(ranked, ["period"], F.col("word"), "words")
    write_outputs({"trending_words": words_by_month.orderBy("period")}, output_path)
    return ranked


def run_trending_words(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_paragraph_words: int = MIN_PARAGRAPH_WORDS,
    min_word_length: int = MIN_WORD_LENGTH,
    list_size: int = 25,
) -> DataFrame:
    """Report the fastest-rising words per month in news articles from web archives."""
    pages = load(spark, "crawl", input_path)
    totals = monthly_word_totals(pages, min_paragraph_words, min_word_length)
    return report_trending_words(materialize(totals), output_path, list_size)


def run_inbound_links(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Report URLs by descending inbound link count, and whether each was crawled."""
    link_counts = materialize(inbound_links(load(spark, "crawl", input_path)))
    write_outputs(
        {"inbound_links": link_counts.orderBy(F.desc("num_pages"), "target")},
        output_path,
    )
    return link_counts


def run_crawl_load(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load pages from web archives into the ``crawl`` table, and record any corrupt archives.

    Pages read before the corruption are kept. Partitions are ``kind=pages`` and ``kind=damaged``.
    """
    kind = F.when(F.col("damaged_archive").isNull(), "pages").otherwise("damaged")
    records = read_arc_permissive(spark.read, input_path).withColumn("kind", kind)
    return write_partitioned(records, f"{output_path}/crawl", "kind")


def trending_words_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Run the trending words job and return the top 25 words per month."""
    output_path = new_scratch_path(spark, "trending-words")
    return run_trending_words(
        spark, resolve_dataset_path(spark, folder, "crawl"), output_path
    )


def trending_phrases_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 fastest-rising bigrams, such as names, per month."""
    totals = materialize(monthly_phrase_totals(table(spark, folder, "crawl")))
    return trending_words(totals).withColumnRenamed("word", "phrase")


def monthly_word_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the month-over-month frequency change of every word in the articles."""
    return word_velocities(
        materialize(monthly_word_totals(table(spark, folder, "crawl")))
    )


def page_article_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article date from each crawled URL."""
    return extract_article_dates(table(spark, folder, "crawl"))


def page_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the plain text and token count of every paragraph on every page."""
    paragraphs = extract_html_paragraphs(
        table(spark, folder, "crawl").select("url", "fetch_time", "html")
    )
    return paragraphs.withColumn("num_tokens", F.size(web.tokens(F.col("paragraph"))))


def latest_fetch_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest fetch for each crawled URL."""
    return get_latest_fetches(table(spark, folder, "crawl"))


def crawl_inbound_links(spark: SparkSession, folder: str) -> DataFrame:
    """Run the inbound links job on the crawled pages."""
    return run_inbound_links(
        spark,
        resolve_dataset_path(spark, folder, "crawl"),
        new_scratch_path(spark, "links"),
    )
